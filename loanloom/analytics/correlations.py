"""Pairwise correlations between loan amounts, income, interest rate and term."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import AMOUNT
from loanloom.operators.columns import cast_columns
from loanloom.operators.running import value_block, with_sums_before
from loanloom.operators.skew import join_lookup
from loanloom.sources import tables
from loanloom.sources.scratch import eager_checkpoint, staged

MEASURES = ("annual_income", "funded_amt", "int_rate", "loan_amt", "term")
_PAIRS = dict(enumerate(combinations(MEASURES, 2)))


def _centred_ranks(df: DataFrame) -> DataFrame:
    """Return one row per ``measure`` and ``value``, with its ``ranks`` among rows where each other measure is non-null.

    Ties get their average rank. Ranks are doubled and centred on 0, which keeps them integers
    without affecting the correlations.
    """
    counts = eager_checkpoint(
        df.selectExpr(
            f"posexplode(array({', '.join(MEASURES)})) AS (measure, value)", *MEASURES
        )
        .where("value IS NOT NULL")
        .groupBy("measure", "value")
        .agg(*(F.count(name).alias(name) for name in MEASURES))
    )
    cumulative = with_sums_before(
        counts, MEASURES, by=["measure"], blocks=[value_block("value")], order="value"
    )
    ranks_sql = ", ".join(
        f"double(2 * {name}_before + {name} - {name}_overall) AS {name}"
        for name in MEASURES
    )
    return eager_checkpoint(
        cumulative.selectExpr("measure", "value", f"struct({ranks_sql}) AS ranks")
    )


def _compute_pair_correlations(ranked: DataFrame) -> DataFrame:
    """Compute the row count and both correlations for each pair of measures with at least one complete observation."""
    stack_args = ", ".join(
        f"{pair_id}, {a}, {b}, {a}_ranks.{b}, {b}_ranks.{a}"
        for pair_id, (a, b) in _PAIRS.items()
    )
    # Exactly 0 if either measure is constant; rounding errors make the variance unreliable for this check.
    rank_norm = F.expr("sqrt(sum(rank_x * rank_x) * sum(rank_y * rank_y))")
    pearson = F.expr("try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))")
    return (
        ranked.withColumns({name: F.expr(f"double({name})") for name in MEASURES})
        .selectExpr(
            f"stack({len(_PAIRS)}, {stack_args}) AS (pair, x, y, rank_x, rank_y)"
        )
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("pair_count"),
            F.when(rank_norm > 0, pearson).alias("pearson"),
            F.try_divide(F.expr("sum(rank_x * rank_y)"), rank_norm).alias("spearman"),
        )
    )


def correlate_measures(loans: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations for each pair of measures, over loans where both are non-null.

    Ranks are computed once per distinct value and joined back, so the loans are never sorted.
    """
    measures = cast_columns(loans.selectExpr(*MEASURES)).withColumn(
        "term", F.col("term").cast(AMOUNT)
    )
    # The row id is a salt that spreads even duplicate loans; staging it keeps it stable across task retries.
    rows = staged(measures.withColumn("row_no", F.monotonically_increasing_id()))
    ranks = _centred_ranks(rows)
    ranked = rows
    for index, name in enumerate(MEASURES):
        rank_lookup = ranks.where(f"measure = {index}").selectExpr(
            f"value AS {name}", f"ranks AS {name}_ranks"
        )
        ranked = join_lookup(
            ranked, rank_lookup, name, spread_by=["row_no"], census=rows
        )

    values_sql = ", ".join(
        f"({pair_id}, '{a}', '{b}')" for pair_id, (a, b) in _PAIRS.items()
    )
    pairs = loans.sparkSession.sql(
        f"VALUES {values_sql} AS pairs(pair, field_a, field_b)"
    )
    return (
        pairs.join(_compute_pair_correlations(ranked), "pair", "left")
        .drop("pair")
        .fillna(0, "pair_count")
    )


def field_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the loan archive's five numeric fields."""
    return correlate_measures(tables.loan_archive(spark, data_dir))
