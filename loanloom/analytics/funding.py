"""Funding reports: funded totals by state, territory, grade, term and policy code.

Each report aggregates before it ranks, joins or rolls up, so it shuffles only one partial
aggregate per task and group, regardless of data skew across states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions.values import ratio, total, total_or_zero
from loanloom.layout import GRADES, ORIGIN_COLUMNS
from loanloom.operators.columns import cast_columns
from loanloom.operators.ingest import typed_records
from loanloom.operators.running import value_block, with_sums_before
from loanloom.operators.selection import filter_known_states
from loanloom.operators.totals import aggregate_funding
from loanloom.sources import tables
from loanloom.sources.scratch import eager_checkpoint


def rank_states(loans: DataFrame) -> DataFrame:
    """Compute the funded total, share and rank of each upper-cased state.

    ``exact_case_total`` is the subtotal a case-sensitive filter would match. Every value gets a row, and malformed
    records make the cardinality unbounded, so distinct totals are ranked in blocks rather than in a single task.
    """
    raw_state_totals = aggregate_funding(
        loans.fillna("", "address_state"), "address_state"
    )
    states = raw_state_totals.groupBy(F.upper("address_state").alias("state")).agg(
        F.expr("sum(record_count) AS record_count"),
        total("total").alias("funded_total"),
        total(F.expr("if(address_state = upper(address_state), total, NULL)")).alias(
            "exact_case_total"
        ),
        F.expr("sum(unparsed_count) AS unparsed_count"),
    )
    states = eager_checkpoint(states)
    by_total = states.where("funded_total IS NOT NULL").groupBy("funded_total")
    distinct_totals = by_total.agg(
        F.expr("count(*) AS states"), total("funded_total").alias("funded")
    )
    ranks = with_sums_before(
        distinct_totals,
        ["states", "funded"],
        blocks=[value_block("-funded_total")],
        order="funded_total DESC",
    )
    return states.join(ranks, "funded_total", "left").select(
        F.expr("state AS address_state"),
        *states.columns[1:],
        ratio("funded_total", "funded_overall").alias("funded_share"),
        F.expr("states_before + 1 AS state_rank"),
    )


def funded_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the states in the loan archive by funded total."""
    return rank_states(tables.loan_archive(spark, data_dir))


def funding_cube(loans: DataFrame) -> DataFrame:
    """Build a cube of funding, shortfall and amount-weighted rate over policy code, grade and term.

    Rolled-up dimensions are null; nulls in the source become empty strings. The cube runs on pre-aggregated
    totals, because running it on the loans would expand every row eight times.
    """
    dimensions = ["policy_code", "grade", "stated_term"]
    raw_loans = loans.selectExpr(
        "policy_code",
        "grade",
        "term AS stated_term",
        "loan_amt",
        "funded_amt",
        "int_rate",
    )
    valid_loans = cast_columns(raw_loans.fillna("", dimensions)).where(
        "loan_amt > 0 AND funded_amt > 0"
    )
    base_totals = valid_loans.groupBy(*dimensions).agg(
        F.expr("count(*) AS records"),
        F.expr("sum(funded_amt) AS funded"),
        F.expr("count_if(funded_amt < loan_amt) AS underfunded"),
        F.expr("sum(greatest(loan_amt - funded_amt, 0)) AS shortfall"),
        F.expr("sum(double(int_rate) * double(funded_amt)) AS rate_mass"),
        F.expr("sum(funded_amt) FILTER (WHERE int_rate IS NOT NULL) AS rated"),
    )
    cube = base_totals.cube(*dimensions).agg(
        F.expr("sum(records) AS record_count"),
        total("funded").alias("funded_total"),
        F.expr("sum(underfunded) AS underfunded_count"),
        total("shortfall").alias("shortfall_total"),
        ratio("sum(rate_mass)", "sum(rated)").alias("weighted_rate"),
    )
    return cube.withColumnRenamed("stated_term", "term")


def funded_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the loan archive's funding by policy code, grade and term, with all subtotals."""
    return funding_cube(tables.loan_archive(spark, data_dir))


def roll_up_territories(loans: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Compute totals by state, territory and market, plus a grand total. Rolled-up levels are null.

    States without loans have zero totals. Unknown states, territories and markets are labelled ``Unassigned``.
    """
    levels = ["market", "territory", "state_code"]
    raw_state_totals = aggregate_funding(loans, "address_state")
    joined = raw_state_totals.join(
        state_codes, F.expr("upper(address_state) = state_code"), "left"
    )
    states = joined.unionByName(state_codes, allowMissingColumns=True)
    return (
        states.fillna(tables.UNASSIGNED, levels)
        .rollup(*levels)
        .agg(
            F.expr("coalesce(sum(record_count), 0) AS record_count"),
            total_or_zero("total").alias("funded_total"),
        )
    )


def territory_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the loan archive's funding along the sales hierarchy."""
    return roll_up_territories(
        tables.loan_archive(spark, data_dir), tables.state_codes(spark, data_dir)
    )


def pivot_grades(loans: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Pivot funded totals to one row per known state, with a column per grade and one for all other grades."""
    normalized_loans = filter_known_states(loans, state_codes).withColumn(
        "grade", F.upper("grade")
    )
    base_totals = aggregate_funding(normalized_loans, "state_code", "grade")
    grade, amount = F.col("grade"), F.col("total")
    return base_totals.groupBy("state_code").agg(
        *(
            total_or_zero(F.when(grade == letter, amount)).alias(
                f"grade_{letter.lower()}"
            )
            for letter in GRADES
        ),
        total_or_zero(F.when(grade.isin(*GRADES), None).otherwise(amount)).alias(
            "grade_other"
        ),
        total_or_zero(amount).alias("funded_total"),
    )


def state_grade_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the loan archive's funded amounts by state and grade."""
    return pivot_grades(
        tables.loan_archive(spark, data_dir), tables.state_codes(spark, data_dir)
    )


def get_top_loans_by_state(
    lines: DataFrame, state_codes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` largest loans in each known state, breaking ties by earliest file and line.

    Spark applies the per-state limit within each task before the shuffle, so large states do not
    cause shuffle skew.
    """
    records = typed_records(
        lines, "loan_id", "grade", "funded_amt", "address_state"
    ).where("funded_amt IS NOT NULL")
    window = Window.partitionBy("state_code").orderBy(
        F.desc("funded_amt"), *ORIGIN_COLUMNS
    )
    return (
        filter_known_states(records, state_codes)
        .select(
            "state_code",
            F.row_number().over(window).alias("place"),
            *ORIGIN_COLUMNS,
            "loan_id",
            "grade",
            "funded_amt",
        )
        .where(F.col("place") <= top_n)
    )


def top_loans_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest loans per state in the loan feed."""
    return get_top_loans_by_state(
        tables.loan_feed(spark, data_dir), tables.state_codes(spark, data_dir)
    )
