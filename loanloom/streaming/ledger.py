"""Incremental tracking of the archive's record count and one state's funded total, without rescanning files."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.text import equals_ignoring_case
from loanloom.functions.values import TOTAL, number, total_or_zero
from loanloom.operators.running import with_sums_before
from loanloom.sources.archive import Archive
from loanloom.sources.filesystem import decode_path
from loanloom.sources.segments import TableVersion

# Maximum number of new files to read by name. Above this limit, the whole folder is rescanned.
MOST_NAMED_FILES = 100_000

_COUNTS_SCHEMA = f"file string, records bigint, amounts bigint, total {TOTAL}"


class Tally(NamedTuple):
    """The record count across all states, plus the count and sum of one state's non-null funded amounts."""

    records: int = 0
    amounts: int = 0
    total: Decimal = Decimal("0.00")

    @classmethod
    def sum_of(cls, subtotals: Iterable[Tally]) -> Tally:
        return cls(*map(sum, zip(*subtotals)))

    @classmethod
    def of_table(cls, df: DataFrame) -> Tally:
        """Sum a DataFrame of subtotals into a single :class:`Totals`."""
        sums = df.agg(*map(F.sum, cls._fields)).first()
        return cls() if sums[0] is None else cls(*sums)

    def without(self, other: Tally) -> Tally:
        return Tally(*(value - other_value for value, other_value in zip(self, other)))


def totals_aggregates(state: str) -> list[Column]:
    """Return the aggregate expressions for the :class:`Totals` of loan records. State matching is case-insensitive."""
    amount = F.when(equals_ignoring_case("address_state", state), number("funded_amt"))
    return [
        F.count("*").alias("records"),
        F.count(amount).alias("amounts"),
        total_or_zero(amount).alias("total"),
    ]


def with_running_totals(
    df: DataFrame, initial: Tally, time_col: str, *tiebreakers: str
) -> DataFrame:
    """Add ``cumulative_count`` and ``cumulative_total``: inclusive running sums by time, starting from ``initial``."""
    order_by = ", ".join([time_col, *tiebreakers])
    hour_bucket = f"floor(unix_seconds({time_col}) / 3600)"
    prefix_sums = with_sums_before(
        df, Tally._fields, order=order_by, blocks=[hour_bucket]
    )
    running = Tally(
        *(
            F.expr(f"{name}_before + {name}") + F.lit(value)
            for name, value in initial._asdict().items()
        )
    )
    total = F.when(running.amounts > 0, running.total.cast(TOTAL))
    return prefix_sums.select(
        *df.columns,
        running.records.alias("cumulative_count"),
        total.alias("cumulative_total"),
    )


class Ledger:
    """Appends to the archive and updates its totals incrementally, at a cost independent of the archive's size.

    The cached totals stay valid while the archive's version shows no external writes. On first use or after such a
    write, the archive's files are compared with a stored table of per-file totals, and only new files are scanned.
    """

    def __init__(self, archive: Archive, state: str) -> None:
        self.archive = archive
        self.state = state
        self.path = f"{archive.work}/ledger-{state.encode().hex()}"
        self._held: Tally | None = None
        self._stamp: TableVersion | None = None

    def append(self, segment: str, records: DataFrame, totals: Tally) -> None:
        """Append records with precomputed totals to the archive."""
        old_version, new_version = self.archive.add(segment, records) or (None, None)
        is_cache_valid = (
            self._held is not None
            and old_version is not None
            and old_version == self._stamp
        )
        self._held, self._stamp = (
            Tally.sum_of([self._held, totals]) if is_cache_valid else None
        ), new_version

    def whole_archive(self) -> Tally:
        """Return the totals for the entire archive as of the last append."""
        if self._held is None:
            self._held = Tally.of_table(self._count_files())
        return self._held

    def _count_files(self) -> DataFrame:
        """Store and return the totals for each file currently in the archive."""
        archive, spark = self.archive, self.archive.spark
        archive.settle()
        archive.require_flat()
        file_col = decode_path("_metadata.file_name").alias("file")
        current_files = (
            spark.read.format("binaryFile").load(archive.path).select(file_col)
        )
        success_markers = archive.files.glob(f"{self.path}/*/_SUCCESS")
        stored_totals = spark.createDataFrame([], _COUNTS_SCHEMA).limit(0)
        if success_markers:
            latest_snapshot = spark.read.schema(_COUNTS_SCHEMA).parquet(
                success_markers[-1].removesuffix("_SUCCESS")
            )
            stored_totals = latest_snapshot.join(current_files, "file", "left_semi")
        new_files = [
            row.file
            for row in current_files.join(stored_totals, "file", "left_anti").take(
                MOST_NAMED_FILES + 1
            )
        ]
        if not new_files:
            return stored_totals

        is_incremental = len(new_files) <= MOST_NAMED_FILES
        new_totals = (
            (archive.scan(new_files) if is_incremental else archive.read())
            .groupBy(file_col)
            .agg(*totals_aggregates(self.state))
        )
        snapshot_path = f"{self.path}/{len(success_markers):010d}-{uuid.uuid4().hex}"
        (
            new_totals.union(stored_totals) if is_incremental else new_totals
        ).write.parquet(snapshot_path)
        return spark.read.schema(_COUNTS_SCHEMA).parquet(snapshot_path)
