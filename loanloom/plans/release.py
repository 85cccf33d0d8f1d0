"""Publish a k-anonymized release of the loan archive for external analysts."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.columns import cast_columns
from loanloom.operators.skew import join_lookup
from loanloom.sources import tables
from loanloom.sources.extracts import replace_table
from loanloom.sources.scratch import eager_checkpoint, create_scratch_folder

log = logging.getLogger(__name__)

# Geographic levels from finest to coarsest, mapped to the SQL expression for a profile's area at that level.
_AREAS = {
    "state": "profile.state_code",
    "territory": "profile.territory",
    "market": "profile.market",
    "all": "'All'",
}


class Release(NamedTuple):
    rows: DataFrame
    withheld: int


def _generalize_areas(profiles: DataFrame, k: int) -> DataFrame:
    """Assign each profile the finest ``area_level`` and ``area`` where its group has at least ``k`` unassigned rows.

    Profiles are pre-aggregated, so a window holds at most one row per state regardless of the number of loans.
    """
    profiles = profiles.selectExpr(
        "*", "string(NULL) AS area_level", "string(NULL) AS area"
    )
    for level, area in _AREAS.items():
        window = f"PARTITION BY profile.income_band, profile.home_ownership ORDER BY {area} RANGE CURRENT ROW"
        meets_k = f"area IS NULL AND {area} IS NOT NULL AND sum(if(area IS NULL, count, 0)) OVER ({window}) >= {k}"
        profiles = profiles.withColumn("fits", F.expr(meets_k)).selectExpr(
            "profile",
            "count",
            f"if(fits, '{level}', area_level) AS area_level",
            f"if(fits, {area}, area) AS area",
        )
    return profiles


def publish_release(
    loans: DataFrame,
    state_codes: DataFrame,
    output_path: str,
    k: int = 10,
    band_width: int = 10_000,
) -> Release:
    """Overwrite ``output_path`` with loans that are k-anonymous on area, income band and home ownership.

    The area is generalized from state to territory, market and the whole portfolio until at least ``k`` released rows
    share those values. Returns the release read back from storage and the number of rows suppressed for falling short.
    """
    if k < 1 or band_width < 1:
        raise ValueError("k and the width of an income band must be at least 1")
    profile_sql = f"""struct(
        state_code, territory, market, upper(home_ownership) AS home_ownership,
        if(annual_income >= 0, annual_income DIV {band_width} * {band_width}, NULL) AS income_band) AS profile"""
    value_columns = ("grade", "funded_amt", "int_rate")
    profiled_loans = (
        cast_columns(
            loans.select(
                "address_state", "annual_income", "home_ownership", *value_columns
            )
        )
        .join(state_codes, F.expr("upper(address_state) = state_code"), "left")
        .selectExpr(profile_sql, *value_columns)
    )
    profiles = eager_checkpoint(
        _generalize_areas(profiled_loans.groupBy("profile").count(), k)
    )
    released = join_lookup(
        profiled_loans, profiles, "profile", spread_by=value_columns
    ).where("area IS NOT NULL")
    output_columns = (
        "area_level",
        "area",
        "profile.income_band",
        "profile.home_ownership",
        *value_columns,
    )
    stored = replace_table(released.select(*output_columns), output_path)
    suppressed_count = (
        profiles.where("area IS NULL").agg(F.sum("count")).first()[0] or 0
    )
    log.info("%d rows were withheld from the release", suppressed_count)
    return Release(stored, suppressed_count)


def k_anonymous_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived loans with incomes banded and areas generalized so at least ten rows share each profile."""
    loans = tables.loan_archive(spark, data_dir)
    states = tables.state_codes(spark, data_dir)
    return publish_release(loans, states, create_scratch_folder(spark, "release")).rows
