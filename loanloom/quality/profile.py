"""Column-level data profiling for the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import number
from loanloom.layout import RECORD_WIDTH
from loanloom.operators.ingest import drop_noise_lines, with_fields
from loanloom.sources import tables


def profile_fields(lines: DataFrame) -> DataFrame:
    """Compute completeness, exact distinct count, numeric range, maximum length and mode for each of the 52 fields.

    All statistics come from one table of value counts. Partial aggregation means a frequent value is
    shuffled only once per task, and numeric parsing runs once per distinct value.
    """
    records = with_fields(drop_noise_lines(lines), range(RECORD_WIDTH))
    field_values = records.selectExpr("posexplode(fields) AS (field_pos, value)")
    value_counts = field_values.groupBy("field_pos", "value").agg(
        F.expr("count(*) AS records")
    )
    profile = (
        value_counts.withColumn("number", number("value"))
        .groupBy("field_pos")
        .agg(
            F.expr("sum(if(value = '', records, 0)) AS empty_count"),
            F.expr("count_if(value != '') AS distinct_count"),
            F.expr("sum(if(number IS NULL, 0, records)) AS number_count"),
            F.expr("min(number) AS min_number"),
            F.expr("max(number) AS max_number"),
            F.expr("bigint(max(length(value))) AS max_length"),
            F.expr(
                "min(if(value = '', NULL, struct(-records, value))).value AS top_value"
            ),
            F.expr("max(if(value = '', 0, records)) AS top_count"),
        )
    )
    return profile.withColumn("field_pos", F.expr("bigint(field_pos)"))


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column across all export records."""
    return profile_fields(tables.loan_feed(spark, data_dir))
