"""Exact Jaccard similarity self-join of word-shingle sets using prefix trees.

1. Convert each text to an ordered shingle set. Identical sets are deduplicated, so later stages process one row per
   group of exact duplicates.
2. Apply prefix filtering: similar sets share keys in their prefixes. Each shared key is assigned a *leader*, one of
   the sets containing it, and each set is assigned to the neighbourhoods of its keys' leaders. Near-duplicates share
   most keys but have few leaders, so a set is replicated to few neighbourhoods, and most sets to none.
3. Find links within each neighbourhood using prefix trees (see ``neighbourhoods``). Tasks emit link counts and
   spanning forests instead of pairs, and the forests are merged into connected components.

Shingles are compared by 56-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    as_lists,
    lengths_to_offsets,
    row_indices,
    flatten_lists,
)
from loanloom.llm.neighbourhoods import find_links, assign_routes
from loanloom.llm.shingles import Shingler, compute_word_log_frequencies
from loanloom.llm.tasks import map_batches, map_texts, make_struct_array
from loanloom.operators.components import connected_components
from loanloom.operators.skew import HOT_KEYS, join_groups
from loanloom.sources.scratch import passing_folder, staged

# Extend each prefix beyond its minimum length by one key per this many shingles. Linked sets must then share that
# many more prefix keys, which filters out most sets that have only a passage in common.
_EXTRA_KEY_INTERVAL = 20

# Composite key that identifies a row even if its id is not unique. A set's ``node`` is the minimum key of its rows.
_ROW_KEY_COLUMNS = ("doc_id", "text_hash")
_ROW_KEY_EXPRS = ("bigint(doc_id) AS doc_id", "hash(string(text)) AS text_hash")


def _as_lists(sets: list[np.ndarray]) -> pa.ListArray:
    return as_lists(
        np.concatenate(sets), lengths_to_offsets([len(keys) for keys in sets])
    )


def _build_set_signatures(
    docs: DataFrame, shingler: Broadcast, threshold: Fraction
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text_hash`` with its shingle set's ``size``, ``digest`` and ``prefix``."""

    def prefix_length(size: int) -> int:
        return (
            size
            + size * -threshold.numerator // threshold.denominator
            + 1
            + size // _EXTRA_KEY_INTERVAL
        )

    def compute_signatures(texts: pa.Array) -> pa.Array:
        sets = list(shingler.value.sets(texts))
        return make_struct_array(
            size=[len(keys) for keys in sets],
            digest=[xxhash.xxh3_128_digest(keys) for keys in sets],
            prefix=_as_lists([keys[: prefix_length(len(keys))] for keys in sets]),
        )

    signature = map_texts(
        "text", compute_signatures, "size long, digest binary, prefix array<long>"
    )
    return docs.select(*_ROW_KEY_COLUMNS, signature.alias("set")).select(
        *_ROW_KEY_COLUMNS, "set.*"
    )


def _find_hot_keys(sets: DataFrame) -> DataFrame:
    """Return up to ``HOT_KEYS`` frequent prefix keys, estimated from per-batch counts, each with a ``leader``."""

    def count_frequent_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, offsets = flatten_lists(batch["prefix"])
            keys, first_indices, counts = np.unique(
                keys, return_index=True, return_counts=True
            )
            nodes = batch["doc_id"].to_numpy()[row_indices(offsets)[first_indices]]
            is_frequent = counts > 3
            yield pa.record_batch(
                {
                    "key": keys[is_frequent],
                    "node": nodes[is_frequent],
                    "sets": counts[is_frequent],
                }
            )

    counts = map_batches(
        sets.select("node.doc_id", "prefix"),
        count_frequent_keys,
        "key long, node long, sets long",
    )
    totals = counts.groupBy("key").agg(
        F.min("node").alias("leader"), F.sum("sets").alias("sets")
    )
    return totals.orderBy(F.desc("sets"), "key").limit(HOT_KEYS).drop("sets")


def _assign_neighbourhoods(
    sets: DataFrame, threshold: Fraction, scratch: str
) -> DataFrame:
    """Return one row per ``node`` and ``leader``, with the set's ``size`` and its keys under that leader (``entries``).

    Sets in the same ``family`` have the same first shared key, which belongs to a different leader. ``is_late`` marks
    a set with so many keys before its entries that it can only link to a smaller set in that neighbourhood.
    """
    hot_keys = F.broadcast(staged(_find_hot_keys(sets), scratch))
    keys = sets.select(
        "node.*", "size", F.posexplode("prefix").alias("place", "key")
    ).join(hot_keys, "key", "left")
    # Hot keys already have a leader, so their rows need not be co-located. Salt them by doc_id to avoid skew.
    key_window = Window.partitionBy("key", F.expr("if(leader IS NULL, NULL, doc_id)"))
    keys_with_leaders = keys.withColumns(
        {
            "is_shared": F.col("leader").isNotNull()
            | (F.count("*").over(key_window) > 1),
            "leader": F.coalesce("leader", F.min("doc_id").over(key_window)),
        }
    )
    numerator, denominator = threshold.as_integer_ratio()
    return (
        keys_with_leaders.where("is_shared")
        .groupBy(F.struct(*_ROW_KEY_COLUMNS).alias("node"), "size", "leader")
        .agg(
            F.collect_list("key").alias("entries"),
            F.min("key").alias("entry"),
            F.min("place").alias("skipped"),
        )
        .selectExpr(
            "*",
            "sum(size(entries)) OVER (PARTITION BY node) AS shared_keys",
            "min(entry) OVER (PARTITION BY node) AS first_key",
        )
        .where(
            f"shared_keys > size * {numerator} DIV {denominator * _EXTRA_KEY_INTERVAL}"
        )
        .where(f"{denominator}L * skipped <= {denominator - numerator} * size")
        .selectExpr(
            "node",
            "size",
            "leader",
            "entries",
            "if(entry = first_key, xxhash64(node), first_key) AS family",
            f"{denominator + numerator}L * skipped > {denominator - numerator} * size AS is_late",
        )
    )


def _build_routed_sets(
    docs: DataFrame, sets: DataFrame, routes: DataFrame, shingler: Broadcast
) -> DataFrame:
    """Return the sets that have routes, with their ``copies`` count and full ``shingles`` recomputed from the text."""
    texts = docs.select(
        F.struct(*_ROW_KEY_COLUMNS).alias("node"), "text"
    ).dropDuplicates(["node"])
    shingles = map_texts(
        "text", lambda texts: _as_lists(list(shingler.value.sets(texts))), "array<long>"
    )
    members = texts.join(routes.join(sets.select("node", "copies"), "node"), "node")
    return members.withColumn("shingles", shingles).drop("text")


def _assign_components(
    docs: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each row's key, ``n_shingles``, ``n_links`` and the minimum row key in its component (``first``)."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    spark = docs.sparkSession
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    docs = docs.selectExpr(*_ROW_KEY_EXPRS, "string(text) AS text")
    shingler = spark.sparkContext.broadcast(
        Shingler(shingle_words, compute_word_log_frequencies(docs))
    )
    with passing_folder(spark, "jaccard") as scratch:
        with passing_folder(spark, "profiles") as signatures_dir:
            signatures = staged(
                _build_set_signatures(docs, shingler, min_similarity), signatures_dir
            )
            is_eligible = "size > 0 AND doc_id IS NOT NULL"
            rows = staged(
                signatures.selectExpr(
                    *_ROW_KEY_COLUMNS,
                    "size",
                    f"if({is_eligible}, digest, NULL) AS digest",
                ),
                scratch,
            )
            sets = signatures.where(is_eligible).groupBy("digest", "size", "prefix")
            sets = staged(
                sets.agg(
                    F.min(F.struct(*_ROW_KEY_COLUMNS)).alias("node"),
                    F.count("*").alias("copies"),
                ),
                scratch,
            )

        routes = assign_routes(
            staged(_assign_neighbourhoods(sets, min_similarity, scratch), scratch),
            min_similarity,
            scratch,
        )
        links = staged(
            find_links(
                staged(_build_routed_sets(docs, sets, routes, shingler), scratch),
                min_similarity,
                scratch,
            ),
            scratch,
        )
        components = (
            sets.select("digest", "node", "copies")
            .join(
                links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
            )
            .join(
                connected_components(links.select("node", "root"), scratch),
                "node",
                "left",
            )
        )
        return staged(
            join_groups(
                rows,
                staged(components, scratch),
                ["digest"],
                "copies",
                spread_by=_ROW_KEY_COLUMNS,
                how="left",
            ).select(
                *_ROW_KEY_COLUMNS,
                F.col("size").alias("n_shingles"),
                F.expr("coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"),
                F.coalesce("parent", "node", F.struct(*_ROW_KEY_COLUMNS)).alias(
                    "first"
                ),
            )
        )


def cluster_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Two documents are linked if the exact Jaccard similarity of their shingle sets is at least ``threshold``, and
    ``component_id`` is the smallest id in the connected component. Texts are split on ASCII whitespace, with A to Z
    lowercased, and are never truncated. A text with fewer than ``shingle_words`` words forms a single shingle. Null
    texts and texts without words have no links.

    Each row counts as a document, so repeated rows are duplicates of each other, while different texts with the same
    id are not. Rows with a null id have no links or component. Empty input returns no rows. Other columns are ignored.
    """
    components = _assign_components(docs, shingle_words, threshold)
    return components.selectExpr(
        "doc_id", "n_shingles", "first.doc_id AS component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each cluster (see ``cluster_near_duplicates``), preserving all columns.

    Ties on id are broken by text hash. Rows with a null id and documents without words are kept.
    """
    duplicates = (
        _assign_components(docs, shingle_words, threshold)
        .where(F.col("first") != F.struct(*_ROW_KEY_COLUMNS))
        .select(*_ROW_KEY_COLUMNS)
    )
    rows = (
        docs.where("doc_id IS NOT NULL")
        .selectExpr(*_ROW_KEY_EXPRS, "struct(*) AS row")
        .dropDuplicates(list(_ROW_KEY_COLUMNS))
    )
    return (
        rows.join(duplicates, list(_ROW_KEY_COLUMNS), "left_anti")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )
