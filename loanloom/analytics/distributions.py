"""Distributions of rates, incomes and amounts: percentiles, deciles, outliers and concentration.

The exact reports never sort the loans. They count rows per value, with partial aggregation before the
shuffle, and then derive each value's rank range from the cumulative counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.values import AMOUNT, TOTAL, ratio, total
from loanloom.layout import GRADES
from loanloom.operators.columns import cast_columns
from loanloom.operators.running import value_block, with_sums_before
from loanloom.operators.selection import filter_known_states
from loanloom.operators.skew import join_lookup, task_group
from loanloom.sources import tables
from loanloom.sources.scratch import eager_checkpoint

HOME_OWNERSHIPS = ("MORTGAGE", "RENT", "OWN")

# A KLL sketch of this size takes about 50 KB and has a rank error below 0.2%.
QUANTILE_SKETCH_SIZE = 2048


def value_counts(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Compute and checkpoint the row count (``records``) and sum (``mass``) for each group and value."""
    counts = df.groupBy(*by, value).agg(F.expr("count(*) AS records"))
    return eager_checkpoint(
        counts.selectExpr("*", f"CAST({value} * records AS {TOTAL}) AS mass")
    )


def _with_cumulative_counts(
    counts: DataFrame, value: str, by: Sequence[str] = (), ties: bool = False
) -> DataFrame:
    """Add the count of records in the group with a smaller value, and the group's total count."""
    return with_sums_before(
        counts, ["records"], by=by, blocks=[value_block(value)], order=value, ties=ties
    )


def _value_at_sql(value: str, position: str) -> str:
    """Build a SQL aggregate for the value at a zero-based position in the sorted group."""
    return f"min({value}) FILTER (WHERE records_before + records > {position})"


def _percentile(value: str, pct: int) -> Column:
    """Build an aggregate for the exact percentile, linearly interpolated between adjacent values."""
    position = f"{pct} * (records_overall - 1)"
    lower = _value_at_sql(value, f"{position} DIV 100")
    upper = _value_at_sql(value, f"({position} + 99) DIV 100")
    return F.expr(
        f"double({lower}) + double({upper} - {lower}) * max({position} % 100) / 100 AS p{pct}"
    )


def compute_rate_percentiles(
    loans: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute the minimum, maximum and exact percentiles of the interest rate by grade and term."""
    group_cols = ["grade", "term_months"]
    graded_loans = loans.where(F.col("grade").isin(*GRADES)).selectExpr(
        "grade", "term", "int_rate"
    )
    rates = cast_columns(graded_loans).dropna().withColumnRenamed("term", "term_months")
    cumulative = _with_cumulative_counts(
        value_counts(rates, "int_rate", group_cols), "int_rate", group_cols
    )
    return cumulative.groupBy(*group_cols).agg(
        F.expr("sum(records) AS record_count"),
        F.expr("min(int_rate) AS min_rate"),
        *(_percentile("int_rate", pct) for pct in percentiles),
        F.expr("max(int_rate) AS max_rate"),
    )


def rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interest rate percentiles by grade and term for the loan archive."""
    return compute_rate_percentiles(tables.loan_archive(spark, data_dir))


def funding_by_income(loans: DataFrame) -> DataFrame:
    """Compute funding and mean loan-to-income ratio by income decile and home ownership. Ties share a decile."""
    ownership_upper = F.upper("home_ownership")
    ownership = (
        F.when(ownership_upper.isin(*HOME_OWNERSHIPS), ownership_upper)
        .otherwise("OTHER")
        .alias("home_ownership")
    )
    valid_loans = cast_columns(
        loans.select("annual_income", "funded_amt", ownership)
    ).where("annual_income > 0 AND funded_amt > 0")
    totals_by_income = valid_loans.groupBy("annual_income", "home_ownership").agg(
        F.expr("count(*) AS records"), F.expr("sum(funded_amt) AS funded")
    )
    cumulative = _with_cumulative_counts(
        eager_checkpoint(totals_by_income), "annual_income", ties=True
    )
    decile = F.expr("int(10 * records_before DIV records_overall) + 1 AS decile")
    return cumulative.groupBy(decile, "home_ownership").agg(
        F.expr("sum(records) AS record_count"),
        F.expr("min(annual_income) AS min_income"),
        F.expr("max(annual_income) AS max_income"),
        total("funded").alias("funded_total"),
        F.expr(
            "sum(double(funded) / double(annual_income)) / sum(records) AS mean_loan_to_income"
        ),
    )


def income_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the loan archive's funding by income decile and home ownership."""
    return funding_by_income(tables.loan_archive(spark, data_dir))


def find_income_outliers(
    loans: DataFrame, state_codes: DataFrame, iqr_multiplier: int = 3
) -> DataFrame:
    """Find incomes that are non-positive or more than ``iqr_multiplier`` IQRs outside their state's quartiles."""
    incomes = cast_columns(
        filter_known_states(loans, state_codes).selectExpr(
            "state_code", "annual_income"
        )
    ).dropna()
    counts = value_counts(incomes, "annual_income", ["state_code"])
    quartiles = (
        _with_cumulative_counts(counts, "annual_income", ["state_code"])
        .groupBy("state_code")
        .agg(
            F.expr(_value_at_sql("annual_income", "(records_overall - 1) DIV 4")).alias(
                "q1"
            ),
            F.expr(
                _value_at_sql("annual_income", "(3 * records_overall - 1) DIV 4")
            ).alias("q3"),
        )
    )
    margin = f"{iqr_multiplier} * (q3 - q1)"
    return (
        join_lookup(
            counts,
            eager_checkpoint(quartiles),
            "state_code",
            spread_by=["annual_income"],
        )
        .where(
            f"annual_income <= 0 OR annual_income NOT BETWEEN q1 - {margin} AND q3 + {margin}"
        )
        .selectExpr(
            "state_code", "annual_income", "records AS record_count", "q1", "q3"
        )
    )


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-state outliers among the stated incomes in the loan archive."""
    return find_income_outliers(
        tables.loan_archive(spark, data_dir), tables.state_codes(spark, data_dir)
    )


def measure_concentration(loans: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Compute each state's Gini coefficient, top-decile share and minimum loan count covering half its funding."""
    amounts = cast_columns(
        filter_known_states(loans, state_codes).selectExpr("state_code", "funded_amt")
    ).where("funded_amt > 0")
    cumulative_desc = with_sums_before(
        value_counts(amounts, "funded_amt", ["state_code"]),
        ["records", "mass"],
        by=["state_code"],
        blocks=[value_block("-funded_amt")],
        order="funded_amt DESC",
    )
    # Over all pairs, an amount is added once for each smaller one and subtracted once for each larger one.
    pairwise_diff_sum = (
        "sum(double(mass) * (records_overall - records - 2 * records_before))"
    )
    top_decile_count = (
        "greatest(0, least(records, (records_overall + 9) DIV 10 - records_before))"
    )
    doubled_gap = (
        "(CAST(mass_overall AS decimal(30,2)) - 2 * CAST(mass_before AS decimal(30,2)))"
    )
    count_for_half = f"if({doubled_gap} > 0, least(records, ({doubled_gap} - 0.01) DIV (2 * funded_amt) + 1), 0)"
    return cumulative_desc.groupBy("state_code").agg(
        F.expr("sum(records) AS record_count"),
        total("mass").alias("funded_total"),
        ratio(pairwise_diff_sum, "sum(records) * double(sum(mass))").alias("gini"),
        ratio(f"sum(funded_amt * {top_decile_count})", "sum(mass)").alias(
            "top_tenth_share"
        ),
        F.expr(f"sum({count_for_half}) AS loans_for_half"),
    )


def funding_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funding concentration metrics by state for the loan archive."""
    return measure_concentration(
        tables.loan_archive(spark, data_dir), tables.state_codes(spark, data_dir)
    )


def estimate_funded_quantiles(
    loans: DataFrame,
    state_codes: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate funded amount quantiles for each state and for ``All``, in a single pass with bounded memory.

    The sketches store integer cents, so every estimate is an amount present in the data. The overall sketch is
    merged from the per-state sketches.
    """
    amounts = cast_columns(
        filter_known_states(loans, state_codes).selectExpr("state_code", "funded_amt")
    ).dropna()
    partial_sketches = amounts.groupBy("state_code", task_group()).agg(
        F.expr("count(*) AS records"),
        F.expr(
            f"kll_sketch_agg_bigint(bigint(funded_amt * 100), {QUANTILE_SKETCH_SIZE}) AS sketch"
        ),
    )
    merged_sketches = partial_sketches.rollup("state_code").agg(
        F.expr("sum(records) AS record_count"),
        F.expr(f"kll_merge_agg_bigint(sketch, {QUANTILE_SKETCH_SIZE}) AS sketch"),
    )
    stack_args = ", ".join(
        f"{pct}, kll_sketch_get_quantile_bigint(sketch, {pct / 100}D)"
        for pct in percentiles
    )
    return merged_sketches.selectExpr(
        "*", f"stack({len(percentiles)}, {stack_args}) AS (pct, cents)"
    ).selectExpr(
        "coalesce(state_code, 'All') AS state_code",
        "pct",
        "record_count",
        f"CAST(cents * 0.01 AS {AMOUNT}) AS amount",
    )


def approx_funded_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate funded amount quantiles for the loan archive, per state and overall."""
    return estimate_funded_quantiles(
        tables.loan_archive(spark, data_dir), tables.state_codes(spark, data_dir)
    )
