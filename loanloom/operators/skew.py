"""Joins and aggregations for skewed data, where a few hot keys may hold a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum number of hot keys to salt across tasks. Any other key holds at most 1/HOT_KEYS of the rows,
# which is no more than an even share per task on a cluster with that many cores.
HOT_KEYS = 10_000
SALTS = 256

# Broadcast size threshold, and the estimated in-memory size of a narrow row excluding its key.
BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_BYTES = 100

# Target number of groups per task when nearly every key is unique.
GROUPS_PER_TASK = 500_000


def _key_bytes(key: str) -> Column:
    return F.expr(f"coalesce(octet_length(string({key})), 0)")


def _fits_broadcast(table: DataFrame, extra_bytes: Column) -> bool:
    return (
        table.agg(F.sum(extra_bytes + _ROW_BYTES)).first()[0] or 0
    ) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame, extra_bytes: Column) -> DataFrame:
    """Add a broadcast hint to a materialized table if it fits, counting ``extra_bytes`` on top of each row's base size."""
    return F.broadcast(table) if _fits_broadcast(table, extra_bytes) else table


def _find_hot_keys(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return up to ``HOT_KEYS`` of the most frequent keys, each with its row count (``_rows``) and aggregates."""
    key_stats = df.groupBy(key).agg(F.count("*").alias("_rows"), *aggregates)
    return F.broadcast(
        key_stats.where(f"_rows > {SALTS}")
        .orderBy(F.desc("_rows"), key)
        .limit(HOT_KEYS)
    )


def _salt(spread_by: Sequence[str]) -> Column:
    """Return the salt, 0 for non-hot keys. It is deterministic, so a retried task partitions its rows the same way."""
    return F.expr(f"if(_rows IS NULL, 0, pmod(hash({', '.join(spread_by)}), {SALTS}))")


def with_group_aggregate(
    df: DataFrame, key: str, name: str, aggregate: Column, *, spread_by: Sequence[str]
) -> DataFrame:
    """Add a per-key aggregate to each row. The key must not be null.

    Hot keys use partial aggregation, and their rows are salted across tasks by the ``spread_by``
    columns. The remaining groups are small enough for a window function.
    """
    hot_keys = _find_hot_keys(df, key, aggregate.alias(name))
    salted_df = df.join(hot_keys, key, "left").withColumn("_salt", _salt(spread_by))
    group_aggregate = F.coalesce(name, aggregate.over(Window.partitionBy(key, "_salt")))
    return salted_df.withColumn(name, group_aggregate).drop("_rows", "_salt")


def aggregate_many_groups(
    table: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate a materialized table by high-cardinality keys with bounded memory per task.

    A plain ``groupBy`` holds every group of an input split in memory, which can be many millions for well-compressed
    files. Instead, rows are repartitioned first, with the partition count scaled to the row count. Only hot keys, which
    would overload a task, are aggregated map-side. Hashes are used only to route rows; grouping uses the exact keys.
    """
    num_partitions = max(
        table.count() // GROUPS_PER_TASK + 1,
        table.sparkSession.sparkContext.defaultParallelism,
    )
    key_hash = F.xxhash64(*keys)
    hot_hashes = (
        table.select(key_hash.alias("digest"))
        .freqItems(["digest"], 1 / min(2 * num_partitions, HOT_KEYS))
        .first()[0]
    )
    is_hot = key_hash.isin(hot_hashes)
    hot_df = table.where(is_hot)
    non_hot_df = table.where(~is_hot).repartition(num_partitions, *keys)
    return (
        non_hot_df.groupBy(*keys)
        .agg(*aggregates)
        .union(hot_df.groupBy(*keys).agg(*aggregates))
    )


def join_lookup(
    df: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: Sequence[str],
    census: DataFrame | None = None,
    row_bytes: Column | int = 0,
) -> DataFrame:
    """Left-join a materialized lookup table with few rows per key. ``row_bytes`` adds to the estimated row size.

    The table is broadcast if its estimated size is small enough. Otherwise both sides are shuffled, with hot
    keys salted by the ``spread_by`` columns. Pass ``census`` to detect hot keys from a DataFrame that has the
    same keys as ``df`` but is cheaper to read.
    """
    if _fits_broadcast(table, _key_bytes(key) + row_bytes):
        return df.join(F.broadcast(table), key, "left")
    hot_keys = _find_hot_keys(df if census is None else census, key).withColumnRenamed(
        key, "_hot_key"
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        flagged_df = side_df.join(
            hot_keys, F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return flagged_df.withColumn("_salt", salt).drop("_hot_key", "_rows")

    all_salts = F.expr(f"explode(sequence(0, if(_rows IS NULL, 0, {SALTS - 1})))")
    return (
        add_salt(df, _salt(spread_by))
        .join(add_salt(table, all_salts), [key, "_salt"], "left")
        .drop("_salt")
    )


def join_groups(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    size: str,
    *,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows to a materialized group summary whose ``size`` column holds each group's row count.

    The ``HOT_KEYS`` largest groups are salted by the ``spread_by`` columns into buckets of about ``SALTS`` rows, up to
    ``HOT_KEYS`` buckets per group, and the summary row is replicated for each bucket. Only the keys of these groups
    are broadcast, so the query plan does not depend on data size. A left join also salts rows with a null key.
    """
    num_salts = F.expr(f"int(least(greatest(ceil({size} / {SALTS}), 1), {HOT_KEYS}))")
    hot_keys = (
        summary_df.where(num_salts > 1)
        .orderBy(F.desc(size), *keys)
        .limit(HOT_KEYS)
        .select(*keys, num_salts.alias("_parts"))
    )
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt = F.expr(
        f"pmod(hash({', '.join(spread_by)}), coalesce(_parts, if({has_null_key}, {HOT_KEYS}, 1)))"
    )
    salted_df = (
        df.join(F.broadcast(hot_keys), list(keys), "left")
        .withColumn("_part", salt)
        .drop("_parts")
    )
    replicated_df = summary_df.withColumn(
        "_part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(
        replicated_df.hint("shuffle_hash"), [*keys, "_part"], how
    ).drop("_part")


def semi_join_increment(table: DataFrame, increment: DataFrame, key: str) -> DataFrame:
    """Semi-join a large table with few rows per key to the keys of a materialized increment.

    If the increment is small, its keys are broadcast to avoid shuffling the table.
    """
    keys = increment.select(key).distinct()
    return table.join(
        F.broadcast(keys) if _fits_broadcast(increment, _key_bytes(key)) else keys,
        key,
        "left_semi",
    )


def task_group() -> Column:
    """Return an extra grouping key so that no single task has to merge the large sketches from every partition."""
    return F.expr(f"spark_partition_id() % {SALTS} AS task_group")
