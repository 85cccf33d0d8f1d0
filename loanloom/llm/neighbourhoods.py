"""Similarity joins within arbitrarily large neighbourhoods of ordered sets.

Each neighbourhood is partitioned into tiles of bounded size. A task builds a prefix tree from one tile and probes it
with the sets of another. A link is counted exactly once, in the neighbourhood of the first key its sets share.

Two kinds of member need no pairwise comparison among themselves, and one of them usually dominates a large
neighbourhood:

- A *core* contains the sets within half the maximum distance of a pivot made of their majority keys, such as the
  near-duplicates of one page. By the triangle inequality for Jaccard distance they are all linked, so their links
  are counted with a sum.
- *Late* sets have too many keys before their first key in this neighbourhood to link to each other, for example
  when they share only a long passage.

Tiles of the largest such group are paired only with the remaining tiles.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import flatten_lists
from loanloom.llm.prefix_tree import PrefixTree, ProbeBatch
from loanloom.operators.skew import join_groups, join_lookup
from loanloom.sources.scratch import staged

# Target tile size in shingles or in sets, whichever limit is reached first.
TILE_SHINGLES = 1 << 18
TILE_SETS = 512


def _tile_weight(size: Column) -> Column:
    return F.least(
        F.greatest(size, F.lit(TILE_SHINGLES // TILE_SETS)), F.lit(TILE_SHINGLES)
    )


def assign_routes(
    memberships: DataFrame, threshold: Fraction, scratch: str
) -> DataFrame:
    """Return each ``node`` with its ``routes`` and ``home`` (the large neighbourhood with most of its keys, if any).

    A route is pruned if the neighbourhood's members of similar size are all late or all in the same ``family``.
    """
    band_width = 1.001 * max(-math.log(threshold), 0.001)
    banded = memberships.withColumn("band", F.floor(F.ln("size") / band_width))
    window = "OVER (PARTITION BY leader ORDER BY band RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING)"
    bands = (
        banded.groupBy("leader", "band")
        .agg(
            F.min("family").alias("lowest"),
            F.max("family").alias("highest"),
            F.min("is_late").alias("all_late"),
            F.sum(_tile_weight(F.col("size"))).alias("weight"),
            F.count("*").alias("members"),
        )
        .selectExpr(
            "*",
            f"min(lowest) {window} < max(highest) {window} AND NOT min(all_late) {window} AS is_needed",
        )
        .where("is_needed")
        .selectExpr(
            "leader",
            "band",
            "members",
            "sum(weight) OVER (PARTITION BY leader) AS weight",
        )
    )
    home_sql = f"struct(size(entries), leader, ceil(weight / {TILE_SHINGLES}) AS tiles)"
    routes = join_groups(
        banded,
        staged(bands, scratch),
        ["leader", "band"],
        "members",
        spread_by=["node"],
    )
    return routes.groupBy("node").agg(
        F.expr("collect_list(struct(leader, entries, is_late)) AS routes"),
        F.expr(f"max({home_sql}) FILTER (WHERE weight > {TILE_SHINGLES}) AS home"),
    )


def _compute_majority_pivot(tile: pa.Table) -> pa.Table:
    keys, counts = np.unique(
        flatten_lists(tile["shingles"].combine_chunks())[0], return_counts=True
    )
    return pa.table(
        {
            "core": tile["core"][:1],
            "pivot": pa.array([keys[2 * counts > len(tile)]], pa.list_(pa.int64())),
        }
    )


def _with_cores(members: DataFrame, threshold: Fraction, scratch: str) -> DataFrame:
    """Add each set's ``core``, if any. Results are correct for any pivot, so one tile's majority keys are enough."""
    candidates = members.where("home IS NOT NULL").withColumn(
        "core", F.col("home.leader")
    )
    first_tiles = candidates.where("pmod(xxhash64(node), home.tiles) = 0").select(
        "core", "shingles"
    )
    pivots = staged(
        first_tiles.groupBy("core").applyInArrow(
            _compute_majority_pivot, "core long, pivot array<long>"
        ),
        scratch,
    )
    numerator, denominator = ((1 + threshold) / 2).as_integer_ratio()
    overlap = "size(array_intersect(shingles, pivot))"
    total_size = "(size(shingles) + size(pivot))"
    core = F.expr(
        f"if(pivot IS NOT NULL AND {numerator + denominator}L * {overlap} >= {numerator}L * {total_size}, core, NULL)"
    )
    with_pivot = join_lookup(
        candidates,
        pivots,
        "core",
        spread_by=["node"],
        row_bytes=8 * F.size("pivot").cast("long"),
    )
    with_core = with_pivot.withColumn("core", core).drop("pivot")
    return with_core.unionByName(
        members.where("home IS NULL"), allowMissingColumns=True
    )


def _core_links(members: DataFrame, scratch: str) -> DataFrame:
    core_members = members.where("core IS NOT NULL").select("node", "copies", "core")
    cores = core_members.groupBy("core").agg(
        F.min("node").alias("root"), F.sum("copies").alias("documents")
    )
    with_totals = join_lookup(
        core_members, staged(cores, scratch), "core", spread_by=["node"]
    )
    return with_totals.selectExpr("node", "root", "documents - copies AS links")


def _pairings(members: DataFrame, scratch: str) -> DataFrame:
    """Replicate each member to every tile pair (``leader``, ``stored``, ``probing``) that includes its ``tile``."""
    routed = members.select("node", "copies", "core", "shingles", F.inline("routes"))
    routed = routed.withColumn("kind", F.expr("if(is_late, 'late', string(core))"))
    layouts = (
        routed.groupBy("leader", "kind")
        .agg(F.sum(_tile_weight(F.size("shingles"))).alias("weight"))
        .groupBy("leader")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("max(struct(nvl2(kind, weight, 0) AS weight, kind)) AS settled"),
        )
        .where(f"weight > {TILE_SHINGLES}")
        .selectExpr(
            "leader",
            "settled.kind AS settled_kind",
            f"ceil(settled.weight / {TILE_SHINGLES}) AS settled_tiles",
            f"ceil((weight - settled.weight) / {TILE_SHINGLES}) AS open_tiles",
        )
    )
    tile = "if(kind = settled_kind, open_tiles + pmod(xxhash64(node), settled_tiles), pmod(xxhash64(node), open_tiles))"
    return (
        join_lookup(routed, staged(layouts, scratch), "leader", spread_by=["node"])
        .fillna({"open_tiles": 1, "settled_tiles": 0})
        .selectExpr(
            "*",
            f"{tile} AS tile",
            "open_tiles + if(kind = settled_kind, 0, settled_tiles) AS partners",
        )
        .withColumn(
            "other",
            F.expr("explode(if(partners > 0, sequence(0, partners - 1), NULL))"),
        )
        .selectExpr(
            "*", "least(tile, other) AS stored", "greatest(tile, other) AS probing"
        )
        .select(
            "leader",
            "stored",
            "probing",
            "tile",
            "node",
            "copies",
            "core",
            "shingles",
            "entries",
        )
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    for start in range(len(adjacency)):
        frontier = adjacency[start] & (roots > roots[start])
        while frontier.any():
            roots[frontier] = start
            frontier = adjacency[frontier].any(axis=0) & (roots > start)
    return roots


def _join_tiles(members: pa.Table, threshold: Fraction) -> pa.Table:
    """Return each linked node's root and link count for one tile pair, excluding links within a core."""
    members = members.take(pc.array_sort_indices(members["node"].combine_chunks()))
    keys, offsets = flatten_lists(members["shingles"].combine_chunks())
    sets = np.split(keys, offsets[1:-1])
    tiles = members["tile"].to_numpy()
    build_rows, probe_rows = (
        np.flatnonzero(tiles == members[side][0].as_py())
        for side in ("stored", "probing")
    )
    adjacency = np.zeros((len(sets), len(sets)), bool)
    if len(build_rows) and len(probe_rows):
        tree = PrefixTree([sets[index] for index in build_rows])
        probes = ProbeBatch([sets[index] for index in probe_rows])
        for build_index, matches in tree.join(
            probes,
            threshold,
            np.sort(flatten_lists(members["entries"].combine_chunks())[0]),
        ):
            adjacency[build_rows[build_index], probe_rows[matches]] = True
    cores = members["core"].fill_null(0).to_numpy()
    has_no_core = members["core"].is_null().to_numpy()
    adjacency = (adjacency | adjacency.T) & (
        (cores[:, None] != cores) | has_no_core[:, None] | has_no_core
    )
    np.fill_diagonal(adjacency, False)
    roots = members["node"].take(_find_component_roots(adjacency))
    links = adjacency @ members["copies"].to_numpy()
    return pa.table({"node": members["node"], "root": roots, "links": links}).filter(
        links > 0
    )


def find_links(members: DataFrame, threshold: Fraction, scratch: str) -> DataFrame:
    """Return rows of ``node``, a reachable ``root`` and a partial ``links`` count, without emitting the linked pairs.

    ``members`` is the materialised output of ``assign_routes``, with each set's ``shingles`` and ``copies`` count.
    """
    members = _with_cores(members, threshold, scratch)
    tile_pairs = _pairings(members, scratch).groupBy("leader", "stored", "probing")
    node_type = members.schema["node"].dataType.simpleString()
    tile_links = tile_pairs.applyInArrow(
        lambda tiles: _join_tiles(tiles, threshold),
        f"node {node_type}, root {node_type}, links long",
    )
    return tile_links.union(_core_links(members, scratch))
