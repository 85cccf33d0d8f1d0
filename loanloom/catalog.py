"""Registry of the reports that run on a data folder, indexed by category and by name.

A report is any public function of the modules below whose first parameters are ``spark`` and ``data_dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from loanloom.analytics import (
    borrowers,
    cash_flows,
    correlations,
    distributions,
    funding,
    job_titles,
    trends,
)
from loanloom.book import current, history, monthly_totals, reserve
from loanloom.models import (
    anomalies,
    charge_off,
    forecast,
    grades,
    pricing,
    segmentation,
)
from loanloom.plans import (
    archive_jobs,
    file_load,
    funding_report,
    listings,
    raw_scan,
    release,
    state_extracts,
)
from loanloom.plans import steps as batch_steps
from loanloom.quality import (
    broken_lines,
    consistency,
    duplicates,
    footers,
    headers,
    profile,
    readings,
    sampling,
    validation,
)
from loanloom.streaming import (
    archiving,
    dedup,
    pickup,
    recovery,
    routing,
    status,
    totals,
)
from loanloom.streaming import steps as stream_steps

Report = Callable[[SparkSession, str], DataFrame]


def _discover_reports(*modules: ModuleType) -> tuple[Report, ...]:
    return tuple(
        function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    )


REPORTS_BY_CATEGORY: dict[str, tuple[Report, ...]] = {
    "Batch jobs and listings": _discover_reports(
        raw_scan,
        funding_report,
        listings,
        file_load,
        archive_jobs,
        state_extracts,
        release,
    ),
    "Streams": _discover_reports(
        archiving, pickup, recovery, totals, routing, dedup, status
    ),
    "Data quality": _discover_reports(
        footers,
        readings,
        headers,
        broken_lines,
        profile,
        validation,
        duplicates,
        sampling,
        consistency,
    ),
    "Loan book": _discover_reports(current, history, monthly_totals, reserve),
    "Analytics": _discover_reports(
        funding, distributions, correlations, trends, cash_flows, borrowers, job_titles
    ),
    "Models": _discover_reports(
        pricing, charge_off, grades, segmentation, forecast, anomalies
    ),
    "Single steps": _discover_reports(batch_steps, stream_steps),
}

REPORTS: dict[str, Report] = {
    report.__name__: report
    for reports in REPORTS_BY_CATEGORY.values()
    for report in reports
}
