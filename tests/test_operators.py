"""Correctness tests for the operators that mitigate skew by distributing large groups across tasks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loanloom.catalog import REPORTS
from loanloom.operators import components, skew
from loanloom.operators.increments import split_by_arrival
from loanloom.operators.running import (
    value_block,
    with_maximum_before,
    with_sums_before,
)
from loanloom.sources import scratch
from tests import plain
from tests.datasets import drop_rows
from tests.support import (
    NO_AQE_NO_BROADCAST_CONF,
    assert_same_rows,
    create_df_from_columns,
    create_table_df,
    get_max_partition_share,
    get_physical_plan,
    settings,
    run_reference_sql,
)


def test_running_sum_handles_ties_negatives_and_nulls(spark):
    rng = random.Random(1)
    values = [rng.randint(-9, 9) * 10 ** rng.randint(0, 9) for _ in range(300)]
    rows = [(rng.choice("ab"), value, rng.choice([None, 1, 5])) for value in values]
    rows += [("c", 1000 + index % 7, 2) for index in range(20)]
    df = create_df_from_columns(
        spark, **dict(zip(["part", "value", "weight"], zip(*rows)))
    )

    def sum_weights(group_key, upper_bound=float("inf")):
        return sum(
            row[2] or 0 for row in rows if row[0] == group_key and row[1] < upper_bound
        )

    result_df = with_sums_before(
        df,
        ["weight"],
        by=["part"],
        blocks=[value_block("value")],
        order="value",
        ties=True,
    )
    assert_same_rows(
        result_df, [(*row, sum_weights(*row[:2]), sum_weights(row[0])) for row in rows]
    )


def test_running_max_carries_across_all_null_blocks(spark):
    rng = random.Random(2)
    values = [
        rng.randint(0, index) if rng.random() < 0.1 else None for index in range(200)
    ]
    df = create_df_from_columns(spark, place=range(200), value=values)
    result_df = with_maximum_before(df, "value", blocks=["place DIV 5"], order="place")
    expected = [
        max((value for value in values[:index] if value is not None), default=None)
        for index in range(200)
    ]
    assert_same_rows(result_df, zip(range(200), values, expected))


def test_running_sum_distributes_single_group_across_partitions(spark):
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        result_df = with_sums_before(
            spark.range(20_000), ["id"], blocks=[value_block("id")], order="id"
        )
        assert get_max_partition_share(result_df) < 0.2


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which key 0 has half of the rows and every other key has five."""
    return spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 0, id DIV 10 + 1) AS key", "id"
    )


def test_group_aggregate_distributes_hot_key_across_partitions(spark, skewed):
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        result_df = skew.with_group_aggregate(
            skewed, "key", "size", F.count("*"), spread_by=["id"]
        )
        assert_same_rows(result_df, skewed.selectExpr("*", "if(key = 0, 10000, 5)"))
        assert get_max_partition_share(result_df) < 0.2


def test_group_aggregate_is_exact_when_hot_keys_exceed_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEYS", 2)
    df = spark.range(5000).selectExpr("id % 5 AS key", "id")
    result_df = skew.with_group_aggregate(
        df, "key", "least", F.min("id"), spread_by=["id"]
    )
    assert_same_rows(result_df, df.selectExpr("*", "key AS least"))


def test_lookup_join_is_salted_above_broadcast_threshold(spark, skewed, monkeypatch):
    df = skewed.union(spark.range(3000).selectExpr("NULL", "id"))
    lookup_df = spark.range(1000).selectExpr("id AS key", "-id AS found")
    expected_df = df.selectExpr("*", "if(key < 1000, -key, NULL)")
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        broadcast_df = skew.join_lookup(df, lookup_df, "key", spread_by=["id"])
        monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
        salted_df = skew.join_lookup(df, lookup_df, "key", spread_by=["id"])
        assert "SortMergeJoin" not in get_physical_plan(
            broadcast_df
        ) and "SortMergeJoin" in get_physical_plan(salted_df)
        assert_same_rows(broadcast_df, expected_df)
        assert_same_rows(salted_df, expected_df)
        assert get_max_partition_share(salted_df) < 0.2


@pytest.mark.parametrize("hot_keys", [skew.HOT_KEYS, 2])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_groups_matches_plain_join_and_splits_large_groups(
    spark, monkeypatch, how, hot_keys
):
    monkeypatch.setattr(skew, "HOT_KEYS", hot_keys)
    key_expr = "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL WHEN 2 THEN id % 100 ELSE id END AS key"
    df = spark.range(100_000).selectExpr(key_expr, "'same' AS kind", "id")
    agg_df = (
        df.groupBy("key", "kind")
        .agg(F.min("id").alias("first"), F.count("*").alias("size"))
        .where("size > 1")
    )
    with settings(spark, NO_AQE_NO_BROADCAST_CONF):
        joined_df = skew.join_groups(
            df, agg_df, ["key", "kind"], "size", spread_by=["id"], how=how
        )
        assert joined_df.toArrow().sort_by("id") == df.join(
            agg_df, ["key", "kind"], how
        ).toArrow().sort_by("id")
        assert hot_keys == 2 or get_max_partition_share(joined_df) < 0.2


@pytest.mark.parametrize(
    "name",
    [
        "header_mapped_records",
        "broken_line_recovery",
        "field_correlations",
        "stream_status_changes",
    ],
)
def test_reports_match_reference_sql_when_tables_exceed_broadcast_threshold(
    spark, awkward_data, monkeypatch, name
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(skew, "SALTS", 3)
    assert_same_rows(
        REPORTS[name](spark, awkward_data),
        run_reference_sql(REPORTS[name], awkward_data),
    )


@pytest.mark.parametrize(
    "chain, broadcast_bytes", [(600, skew.BROADCAST_BYTES), (20, 0)]
)
def test_connected_components_on_path_star_and_random_graphs(
    spark, tmp_path, monkeypatch, chain, broadcast_bytes
):
    def count_checkpoints():
        return len(list(tmp_path.glob("edges-*")))

    def contract_spy(*args):
        checkpoint_counts.append(count_checkpoints())
        return original_contract(*args)

    checkpoint_counts = []
    original_contract = components._contracted
    monkeypatch.setattr(components, "_contracted", contract_spy)
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    path_nodes = rng.sample(range(chain), chain)
    edges = [*zip(path_nodes, path_nodes[1:]), (5000, 5000), (5001, 5002), (5002, 5001)]
    edges += [(1500, leaf) for leaf in range(1000, 2000)]
    edges += [(rng.randrange(3000, 3040), rng.randrange(3000, 3040)) for _ in range(25)]
    result_df = components.connected_components(
        create_df_from_columns(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    assert_same_rows(
        result_df,
        [
            (node, root)
            for node, root in plain.find_connected_components(edges).items()
            if node != root
        ],
    )
    assert (
        len(checkpoint_counts) <= 2 * chain.bit_length()
        and max(checkpoint_counts) == 2
        and count_checkpoints() == 0
    )


@pytest.mark.parametrize(
    "seconds, sizes",
    [([], []), ([5, 5], [2]), ([0, 1e-6], [1, 1]), ([0, 1, 90, 50], [2, 1, 1])],
)
def test_split_by_arrival_assigns_each_line_to_one_batch_in_order(
    spark, seconds, sizes
):
    lines_df = create_table_df(
        spark,
        "loan_drops",
        [
            drop_rows(f"f{index}", offset, ["x"])[0]
            for index, offset in enumerate(seconds)
        ],
    )
    assert [batch_df.count() for batch_df in split_by_arrival(lines_df, 3)] == sizes


def test_high_cardinality_aggregation_is_exact_and_preaggregates_hot_key(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "GROUPS_PER_TASK", 200)
    group_sizes = {(str(number), "x"): 1 + number % 2 for number in range(2_000)}
    group_sizes |= {("a", None): 3_000, (None, "a"): 2, (None, None): 3, ("", ""): 4}
    first_keys, second_keys = zip(
        *(key for key, size in group_sizes.items() for _ in range(size))
    )
    df = create_df_from_columns(spark, first=first_keys, second=second_keys)
    shuffled_dfs = []
    repartition = type(df).repartition
    monkeypatch.setattr(
        type(df),
        "repartition",
        lambda *args: shuffled_dfs.append(repartition(*args)) or shuffled_dfs[-1],
    )
    agg_df = skew.aggregate_many_groups(df, df.columns, F.count("*"))
    assert_same_rows(agg_df, [(*key, size) for key, size in group_sizes.items()])
    assert (
        get_max_partition_share(agg_df) < 0.1
        and get_max_partition_share(*shuffled_dfs) < 0.1
    )
