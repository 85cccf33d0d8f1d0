"""Segment loans with k-means clustering on income, amount and rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.columns import cast_columns
from loanloom.sources import tables
from loanloom.sources.scratch import eager_checkpoint, staged

Point = Sequence[float]

_MEASURES = ("annual_income", "funded_amt", "int_rate")
_FEATURE_EXPRESSIONS = ("ln(annual_income)", "ln(funded_amt)", "double(int_rate)")

# Grid cell width in standard deviations. K-means trains on the cells, whose count barely grows with the input size.
CELL_WIDTH = 0.1

# Maximum acceptable ratio of within-cluster to total sum of squares.
ACCEPTABLE_SPREAD = 0.45

# Maximum fraction of loans that may be closer to another segment's centroid than to their own.
CONVERGENCE_TOLERANCE = 0.03


def _weighted_mean_sql(value: str) -> str:
    """Return a SQL aggregate for the mean of ``value`` weighted by ``record_count``."""
    return f"sum({value} * record_count) / sum(record_count)"


def _centroid() -> Column:
    return F.array(
        *(
            F.expr(_weighted_mean_sql(f"point[{axis}]"))
            for axis in range(len(_FEATURE_EXPRESSIONS))
        )
    )


def _with_scaled_features(loan_counts: DataFrame) -> DataFrame:
    """Add ``point``, the feature array standardized to zero mean and unit variance over all loans."""

    def inverse_stddev_sql(feature: str) -> str:
        variance = f"{_weighted_mean_sql(f'power({feature}, 2)')} - power({_weighted_mean_sql(feature)}, 2)"
        return f"if(min({feature}) < max({feature}) AND {variance} > 0, power({variance}, -0.5), 0)"

    stats = loan_counts.selectExpr(
        *(
            f"array({_weighted_mean_sql(feature)}, {inverse_stddev_sql(feature)})"
            for feature in _FEATURE_EXPRESSIONS
        )
    ).first()
    point = F.array(
        *(
            (F.expr(feature) - mean) * scale
            for feature, (mean, scale) in zip(_FEATURE_EXPRESSIONS, stats)
        )
    )
    return loan_counts.withColumn("point", point)


def _fit_centroids(points: DataFrame, num_clusters: int, seed: int) -> Sequence[Point]:
    """Fit up to ``num_clusters`` centroids.

    Random initialization favors dense regions. The k-means|| initialization favors distant points and tends to
    waste clusters on a few outliers, so it is tried only if the first fit leaves too much variance unexplained.
    """
    grid = points.groupBy(
        *(
            F.expr(f"floor(point[{axis}] / {CELL_WIDTH})")
            for axis in range(len(_FEATURE_EXPRESSIONS))
        )
    )
    cells = eager_checkpoint(
        grid.agg(_centroid().alias("point"), F.expr("sum(record_count) AS loans"))
    )
    num_cells, total_sum_of_squares = cells.selectExpr(
        "count(*)", "sum(loans * aggregate(point, 0D, (sum, x) -> sum + x * x))"
    ).first()
    if num_cells <= num_clusters:
        return [cell.point for cell in cells.collect()]

    train_df = cells.withColumn("features", array_to_vector("point"))
    kmeans = KMeans(k=num_clusters, weightCol="loans", maxIter=50, tol=0.02, seed=seed)
    models = [kmeans.setInitMode("random").fit(train_df)]
    if models[0].summary.trainingCost > ACCEPTABLE_SPREAD * total_sum_of_squares:
        models.append(kmeans.setInitMode("k-means||").fit(train_df))
    return min(models, key=lambda model: model.summary.trainingCost).clusterCenters()


def _assign_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster``, and the squared ``distance`` to it."""
    distance_exprs = (
        " + ".join(
            f"power(point[{axis}] - {float(value)!r}D, 2)"
            for axis, value in enumerate(centroid)
        )
        for centroid in centroids
    )
    return (
        points.withColumn("distances", F.expr(f"array({', '.join(distance_exprs)})"))
        .withColumn("distance", F.array_min("distances"))
        .withColumn("cluster", F.expr("int(array_position(distances, distance)) - 1"))
    )


def _summarize_clusters(assignments: DataFrame) -> list[Row]:
    """Return the centroid, mean rate and farthest point of each non-empty cluster, sorted by cluster index."""
    cluster_stats = assignments.groupBy("cluster").agg(
        _centroid().alias("mean"),
        F.expr(_weighted_mean_sql("double(int_rate)")).alias("rate"),
        F.expr("max(struct(distance, point)) AS farthest"),
    )
    return sorted(cluster_stats.collect())


def _refine_clusters(
    points: DataFrame, centroids: Sequence[Point], num_clusters: int
) -> tuple[DataFrame, list[Row]]:
    """Correct for grid quantization error and return the point assignments and cluster summaries.

    A missing cluster is seeded at the point farthest from its centroid, and k-means iterates on the unbinned points
    until the fraction of loans reassigned is within ``CONVERGENCE_TOLERANCE``. Usually neither step is needed.
    """
    while True:
        assignments = _assign_clusters(points, centroids)
        clusters = _summarize_clusters(assignments)
        farthest = max(cluster.farthest for cluster in clusters)
        if len(clusters) < num_clusters and farthest.distance > 0:
            centroids = [centroids[cluster.cluster] for cluster in clusters] + [
                farthest.point
            ]
            continue
        centroids = [cluster.mean for cluster in clusters]
        next_assignments = _assign_clusters(
            assignments.withColumnRenamed("cluster", "before"), centroids
        )
        if (
            len(clusters) < num_clusters
            or next_assignments.selectExpr(
                _weighted_mean_sql("int(cluster != before)")
            ).first()[0]
            <= CONVERGENCE_TOLERANCE
        ):
            return assignments, clusters


def segment_loans(loans: DataFrame, num_segments: int = 6, seed: int = 1) -> DataFrame:
    """Return each distinct combination of income, amount and rate with its ``record_count`` and ``segment``.

    Segments are numbered from 1 by ascending mean rate. Loans with equal values are clustered as one weighted point.
    """
    valid_df = cast_columns(loans.selectExpr(*_MEASURES)).where(
        " AND ".join(f"{name} > 0" for name in _MEASURES)
    )
    loan_counts = staged(
        valid_df.groupBy(*_MEASURES).agg(F.expr("count(*) AS record_count"))
    )
    if loan_counts.isEmpty():
        return loan_counts.selectExpr("*", "int(NULL) AS segment")

    points = _with_scaled_features(loan_counts)
    assignments, clusters = _refine_clusters(
        points, _fit_centroids(points, num_segments, seed), num_segments
    )
    cluster_ids_by_rate = [
        cluster.cluster
        for cluster in sorted(clusters, key=lambda cluster: cluster.rate)
    ]
    segment = F.array_position(F.lit(cluster_ids_by_rate), F.col("cluster")).cast("int")
    return assignments.select(*loan_counts.columns, segment.alias("segment"))


def loan_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archived loans into six segments."""
    return segment_loans(tables.loan_archive(spark, data_dir))
