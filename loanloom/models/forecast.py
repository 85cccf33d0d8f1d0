"""Forecast each state's monthly funded total."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.analytics.trends import parse_issued_loans
from loanloom.functions.values import TOTAL, months_between_dates
from loanloom.sources import tables
from loanloom.sources.scratch import eager_checkpoint

FIRST_FORECAST_MONTH = date(2023, 10, 1)

# Lookback windows, in months, for estimating the portfolio's level and growth.
LEVEL_MONTHS = 3
GROWTH_MONTHS = 24

# Backtest error, in standard deviations, above which the latest month starts to count as a level shift.
SHIFT_DEVIATIONS = 2

# Monthly exponential decay factor for weighting history in each state's share of the portfolio.
SHARE_DECAY = 0.8


def _estimate_portfolio_trend(history: DataFrame) -> tuple[float, float]:
    """Return the portfolio's expected total for the first forecast month and its monthly growth factor.

    Growth comes from the median of recent year-over-year ratios, which is robust to seasonality and outliers. The level
    is a trailing moving average. To handle level shifts, it is blended with the latest month, whose weight increases
    the further its error exceeds the moving average's typical backtest error.
    """
    monthly_totals = history.groupBy("age").agg(F.expr("double(sum(funded)) AS funded"))
    prior_year_sql = (
        "sum(funded) OVER (ORDER BY age RANGE BETWEEN 12 FOLLOWING AND 12 FOLLOWING)"
    )
    trailing_mean_sql = f"avg(funded) OVER (ORDER BY age RANGE BETWEEN 1 FOLLOWING AND {LEVEL_MONTHS} FOLLOWING)"
    backtest_filter = f"FILTER (WHERE age BETWEEN 2 AND {GROWTH_MONTHS})"
    stats = (
        monthly_totals.selectExpr(
            "*",
            f"funded / {prior_year_sql} AS yearly_ratio",
            f"ln(funded / {trailing_mean_sql}) AS miss",
        )
        .selectExpr(
            f"coalesce(avg(funded) FILTER (WHERE age <= {LEVEL_MONTHS}), 0) AS level",
            f"coalesce(avg(age) FILTER (WHERE age <= {LEVEL_MONTHS}), 0) AS level_age",
            f"power(coalesce(median(yearly_ratio) FILTER (WHERE age <= {GROWTH_MONTHS}), 1), 1 / 12) AS growth",
            "coalesce(sum(funded) FILTER (WHERE age = 1), 0) AS last",
            f"coalesce(sum(miss) FILTER (WHERE age = 1) - avg(miss) {backtest_filter}, 0) AS jump",
            f"coalesce(stddev_pop(miss) {backtest_filter}, 0) AS usual_miss",
        )
        .first()
    )
    shift_weight = (
        max(0.0, 1 - (SHIFT_DEVIATIONS * stats.usual_miss / stats.jump) ** 2)
        if stats.jump
        else 0.0
    )
    baseline = stats.level * stats.growth**stats.level_age
    return (
        1 - shift_weight
    ) * baseline + shift_weight * stats.last * stats.growth, stats.growth


def forecast_funding(
    lines: DataFrame,
    state_codes: DataFrame,
    first_month: date = FIRST_FORECAST_MONTH,
    horizon_months: int = 3,
) -> DataFrame:
    """Return forecast and actual funded totals per state and month, forecasting only from loans before ``first_month``.

    State-level series are too noisy to extrapolate, so the portfolio total is forecast and allocated by recent share.
    The window functions run over state and month aggregates, whose row count does not grow with the number of loans.
    """
    start_date_sql = f"DATE '{first_month.replace(day=1)}'"
    totals = eager_checkpoint(
        parse_issued_loans(lines, state_codes)
        .where("funded_amt > 0")
        .groupBy("state_code", "issue_month")
        .agg(F.expr("sum(funded_amt) AS funded"))
    )
    history = totals.withColumn(
        "age", months_between_dates("issue_month", start_date_sql)
    ).where("age > 0")
    level, growth = _estimate_portfolio_trend(history)

    weighted_total_sql = f"sum(funded * power({SHARE_DECAY}D, age))"
    shares = history.groupBy("state_code").agg(
        F.expr(f"{weighted_total_sql} / sum({weighted_total_sql}) OVER () AS share")
    )
    forecasts = shares.selectExpr(
        "*", f"explode(sequence(0, {horizon_months - 1})) AS ahead"
    ).select(
        "state_code",
        F.expr(f"add_months({start_date_sql}, ahead) AS issue_month"),
        (F.col("share") * level * F.pow(growth, "ahead")).alias("forecast_total"),
    )
    return forecasts.join(totals, ["state_code", "issue_month"], "left").selectExpr(
        "state_code",
        "issue_month",
        f"CAST(coalesce(funded, 0) AS {TOTAL}) AS actual_total",
        "forecast_total",
    )


def funding_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the Q4 2023 funding forecast against the actuals in the exports."""
    return forecast_funding(
        tables.loan_feed(spark, data_dir), tables.state_codes(spark, data_dir)
    )
