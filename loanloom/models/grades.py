"""Impute missing or invalid risk grades."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import grade_rank
from loanloom.layout import GRADES, ORIGIN_COLUMNS
from loanloom.operators.ingest import typed_records
from loanloom.sources import tables
from loanloom.sources.scratch import eager_checkpoint, staged

_FEATURES = ("rate", "month_no", "term")


def impute_grades(lines: DataFrame) -> DataFrame:
    """Return the known, predicted and imputed grade for each record with an interest rate.

    Each grade is priced within a rate band that moves with the market, so a decision tree on rate, issue
    month and term can recover the grade. The tree is trained on distinct combinations weighted by loan
    count, which keeps the training set small regardless of the number of loans.
    """
    records = typed_records(lines, "grade", "int_rate", "issue_month", "term").where(
        "int_rate IS NOT NULL"
    )
    # Encode a missing month or term as 0, a sentinel that the tree can separate from all valid values.
    examples = staged(
        records.select(
            *ORIGIN_COLUMNS,
            (grade_rank("upper(grade)") - 1).alias("label"),
            F.expr("double(int_rate) AS rate"),
            F.expr(
                "double(coalesce(12 * year(issue_month) + month(issue_month), 0)) AS month_no"
            ),
            F.expr("double(coalesce(term, 0)) AS term"),
        )
    )
    features = array_to_vector(F.array(*_FEATURES))
    train_df = eager_checkpoint(
        examples.where("label IS NOT NULL").groupBy("label", *_FEATURES).count()
    )
    if train_df.isEmpty():
        predictions = examples.selectExpr("*", "double(NULL) AS prediction")
    else:
        tree = DecisionTreeClassifier(
            weightCol="count",
            maxDepth=8,
            maxBins=256,
            minWeightFractionPerNode=5e-4,
            seed=1,
        )
        predictions = tree.fit(train_df.withColumn("features", features)).transform(
            examples.withColumn("features", features)
        )

    grade_letters = F.lit(list(GRADES))
    known_grade = F.get(grade_letters, "label")
    predicted_grade = F.get(grade_letters, F.expr("int(prediction)"))
    return predictions.select(
        *ORIGIN_COLUMNS,
        known_grade.alias("known_grade"),
        predicted_grade.alias("predicted_grade"),
        F.coalesce(known_grade, predicted_grade).alias("filled_grade"),
    )


def grade_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a known or imputed grade for every loan in the exports that has an interest rate."""
    return impute_grades(tables.loan_feed(spark, data_dir))
