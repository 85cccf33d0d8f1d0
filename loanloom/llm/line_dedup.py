"""Corpus-wide removal of lines that are exact or near-duplicates of an earlier line.

Exact duplicates are collapsed first, so each boilerplate line costs one row. The distinct lines then go through a
deletion-neighbourhood join (see ``edit_keys``): each line emits its variants as hashed keys, lines are joined on those
keys, matches are verified by word-level edit distance, and the earliest line is kept. A line has about as many
variants as words, so a few anchors serve as a prefilter: a line with no shared anchor cannot share a variant, and
emits none.

Each group is reduced to its earliest line by partial aggregation, and joins on large groups are split across tasks.
No task collects a whole group, and no all-pairs comparison is done within one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    as_lists,
    lengths_to_offsets,
    row_indices,
    positions_in_row,
    split_words,
    text_slices,
)
from loanloom.llm.edit_keys import LineKeys, anchor_kinds, is_within_edit_distance
from loanloom.llm.tasks import map_batches
from loanloom.operators.skew import join_groups
from loanloom.sources.scratch import passing_folder, staged

# Composite line id, in the sort order that defines "earlier". The text hash distinguishes rows with the same doc_id.
_LINE_ID_COLUMNS = ("doc_id", "text_hash", "line_no")
_LINE_ID_TYPE = "struct<doc_id: long, text_hash: long, line_no: long>"


def _with_text_hash(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        text.alias("text"),
        *extra_columns,
    )


def _build_line_keys(
    docs: DataFrame, max_edits: int, min_fuzzy_words: int
) -> DataFrame:
    """Return the id (``place``), digest (``high``, ``low``) and ``anchors`` of each non-blank line.

    Short lines get only the anchors of variants they can share with a long line, which are the first anchor kinds.
    """
    min_words_by_kind = np.array(
        [
            min_fuzzy_words - max_edits + deletions
            for deletions, _, _ in anchor_kinds(max_edits)
        ]
    )

    def compute_line_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for texts in text_slices(batch["text"]):
                lines = pc.split_pattern(texts, "\n")
                keys = LineKeys(split_words(lines.flatten()), max_edits)
                offsets = lines.offsets.to_numpy()
                non_blank = np.flatnonzero(keys.lengths)
                rows = row_offset + row_indices(offsets)[non_blank]
                id_fields = [
                    batch["doc_id"].take(rows),
                    batch["text_hash"].take(rows),
                    positions_in_row(offsets)[non_blank],
                ]
                anchors = keys.anchors(non_blank)
                can_match = keys.lengths[non_blank, None] >= min_words_by_kind
                high, low = keys.digests()
                yield pa.record_batch(
                    {
                        "place": pa.StructArray.from_arrays(
                            id_fields, _LINE_ID_COLUMNS
                        ),
                        "high": high[non_blank],
                        "low": low[non_blank],
                        "anchors": as_lists(
                            anchors[can_match],
                            lengths_to_offsets(can_match.sum(axis=1)),
                        ),
                    }
                )
                row_offset += len(texts)

    schema = f"place {_LINE_ID_TYPE}, high long, low long, anchors array<long>"
    return map_batches(
        _with_text_hash(docs).where("doc_id IS NOT NULL"), compute_line_keys, schema
    )


def _filter_duplicate_keys(df: DataFrame, key: str, scratch: str) -> DataFrame:
    """Keep only rows whose key occurs more than once."""
    duplicate_keys = staged(
        df.groupBy(key).agg(F.count("*").alias("size")).where("size > 1"), scratch
    )
    return join_groups(df, duplicate_keys, [key], "size", spread_by=["place"]).drop(
        "size"
    )


def _find_later_occurrences(
    df: DataFrame, groups: DataFrame, *join_keys: str
) -> DataFrame:
    """Return each row's ``place`` with its group's ``earliest`` line id, excluding the earliest line itself."""
    joined = join_groups(df, groups, join_keys, "size", spread_by=["place"])
    return joined.where("place != earliest").select("place", "earliest")


def _match_earliest_lines(variants: DataFrame, scratch: str) -> DataFrame:
    """Pair each line's ``place`` with the ``earliest`` preceding line for each of its variants.

    Two short lines are never near-duplicates, so a short line is matched to the earliest long line.
    """
    keys = variants.select("place", "is_long", F.explode("variants").alias("variant"))
    shared_variants = staged(_filter_duplicate_keys(keys, "variant", scratch), scratch)
    earliest_aggs = (
        F.min("place").alias("first_line"),
        F.expr("min(if(is_long, place, NULL)) AS first_long_line"),
    )
    groups = staged(
        shared_variants.groupBy("variant").agg(
            *earliest_aggs, F.count("*").alias("size")
        ),
        scratch,
    )
    return (
        join_groups(shared_variants, groups, ["variant"], "size", spread_by=["place"])
        .selectExpr("place", "if(is_long, first_line, first_long_line) AS earliest")
        .where("earliest < place")
    )


def _find_candidate_lines(
    docs: DataFrame, distinct_lines: DataFrame, scratch: str
) -> DataFrame:
    """Return ``place``, ``line`` and the shared anchor ``kinds`` for each line that shares an anchor with another."""
    anchors = distinct_lines.select(
        "place", F.posexplode("anchors").alias("kind", "anchor")
    )
    lines = (
        _filter_duplicate_keys(anchors, "anchor", scratch)
        .groupBy("place")
        .agg(F.collect_set("kind").alias("kinds"))
    )
    by_text = lines.groupBy("place.doc_id", "place.text_hash")
    candidates = by_text.agg(F.collect_list(F.struct("place", "kinds")).alias("wanted"))
    return (
        _with_text_hash(docs)
        .join(staged(candidates, scratch).hint("shuffle_hash"), ["doc_id", "text_hash"])
        .select("wanted", F.explode(F.array(F.split("text", "\n"))).alias("lines"))
        .select("lines", F.inline("wanted"))
        .selectExpr("place", "kinds", "lines[int(place.line_no)] AS line")
        .distinct()
    )


def _generate_variant_keys(
    candidates: DataFrame, max_edits: int, min_fuzzy_words: int
) -> DataFrame:
    """Return each candidate's ``place``, ``is_long`` flag and the hashed ``variants`` for its shared anchors."""
    kinds = anchor_kinds(max_edits)

    def compute_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_offset = 0
            for lines in text_slices(batch["line"]):
                keys, shared_kinds = (
                    LineKeys(split_words(lines), max_edits),
                    batch["kinds"][row_offset : row_offset + len(lines)],
                )
                variants = [
                    np.concatenate(
                        [
                            keys.variants(line, *kind)
                            for kind in {kinds[index][:2] for index in kind_indices}
                        ]
                    )
                    for line, kind_indices in enumerate(shared_kinds.to_pylist())
                ]
                variant_lists = as_lists(
                    np.concatenate(variants),
                    lengths_to_offsets([len(hashes) for hashes in variants]),
                )
                line_ids = batch["place"].take(row_offset + np.arange(len(lines)))
                yield pa.record_batch(
                    {
                        "place": line_ids,
                        "is_long": keys.lengths >= min_fuzzy_words,
                        "variants": variant_lists,
                    }
                )
                row_offset += len(lines)

    return map_batches(
        candidates,
        compute_variants,
        f"place {_LINE_ID_TYPE}, is_long boolean, variants array<long>",
    )


def _join_line_text(pairs: DataFrame, candidates: DataFrame, scratch: str) -> DataFrame:
    """Return ``place``, ``line`` and ``earliest_line`` per distinct pair. The ``earliest`` join key may be skewed."""
    pairs = staged(pairs.distinct(), scratch)
    lines = candidates.select("place", "line")
    match_counts = pairs.groupBy("earliest").agg(F.count("*").alias("size"))
    originals = staged(
        match_counts.join(lines.toDF("earliest", "earliest_line"), "earliest"), scratch
    )
    joined = join_groups(
        pairs.join(lines, "place"), originals, ["earliest"], "size", spread_by=["place"]
    )
    return joined.select("place", "line", "earliest_line")


def _verified(pairs: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``place`` of each ``line`` that is within ``max_edits`` word edits of its ``earliest_line``."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_pairs = zip(
                *(
                    batch[name].cast(pa.binary()).to_pylist()
                    for name in ("line", "earliest_line")
                )
            )
            is_match = [
                is_within_edit_distance(line.split(), other.split(), max_edits)
                for line, other in line_pairs
            ]
            yield batch.select(["place"]).filter(pa.array(is_match, pa.bool_()))

    return map_batches(pairs, verify, f"place {_LINE_ID_TYPE}")


def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, min_fuzzy_words: int
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the sorted ``removed`` line numbers for each text with lines to remove."""
    if not 0 <= max_edits < min_fuzzy_words:
        raise ValueError("max_edits must be at least 0 and below near_words")
    with passing_folder(docs.sparkSession, "line-dedup") as scratch:
        lines = staged(_build_line_keys(docs, max_edits, min_fuzzy_words), scratch)
        aggregations = (
            F.min("place").alias("place"),
            F.first("anchors").alias("anchors"),
            F.count("*").alias("size"),
        )
        groups = staged(lines.groupBy("high", "low").agg(*aggregations), scratch)
        originals = groups.where("size > 1").selectExpr(
            "high", "low", "place AS earliest", "size"
        )
        exact_duplicates = _find_later_occurrences(
            lines, originals, "high", "low"
        ).select("place")

        candidates = staged(_find_candidate_lines(docs, groups, scratch), scratch)
        variants = staged(
            _generate_variant_keys(candidates, max_edits, min_fuzzy_words), scratch
        )
        near_duplicates = _verified(
            _join_line_text(
                _match_earliest_lines(variants, scratch), candidates, scratch
            ),
            max_edits,
        )
        by_text = exact_duplicates.union(near_duplicates).groupBy(
            "place.doc_id", "place.text_hash"
        )
        return staged(
            by_text.agg(
                F.sort_array(F.collect_set(F.col("place.line_no").cast("int"))).alias(
                    "removed"
                )
            )
        )


def _apply_line_dedup(
    docs: DataFrame, max_edits: int, min_fuzzy_words: int, *extra_columns: Column
) -> DataFrame:
    """Return each document's key, its ``text`` without duplicate lines, and the ``removed`` line numbers."""
    removals = _find_lines_to_remove(docs, max_edits, min_fuzzy_words).hint(
        "shuffle_hash"
    )
    remaining_lines_sql = """transform(array(split(text, '\\n')), lines -> flatten(zip_with(
        array_prepend(removed, -1), array_append(removed, size(lines)),
        (after, until) -> slice(lines, after + 2, until - after - 1))))[0]"""
    return (
        _with_text_hash(docs, *extra_columns)
        .join(removals, ["doc_id", "text_hash"], "left")
        .withColumn(
            "text",
            F.expr(
                f"if(removed IS NULL, text, array_join({remaining_lines_sql}, '\\n'))"
            ),
        )
        .withColumn("removed", F.coalesce("removed", F.array()))
    )


def dedup_lines(docs: DataFrame, max_edits: int = 1, near_words: int = 5) -> DataFrame:
    """Deduplicate lines, returning ``doc_id``, the cleaned ``text``, ``n_removed`` and zero-based ``removed_lines``.

    A line is removed if an earlier line, ordered by ``doc_id`` and then position, has the same words when split on
    ASCII whitespace. If the longer line has at least ``near_words`` words, the two may also differ by up to
    ``max_edits`` word insertions, deletions or substitutions; with the defaults, at least 80% of the longer line must
    match. The earlier line may itself have been removed. The number of keys per line is O(length ** ``max_edits``).

    Blank lines are kept, null texts stay null, and no text or line is truncated. Each input row produces one output
    row. Duplicate rows count as one document and get the same result; different texts with the same id are ordered by
    hash. Rows with a null id are excluded from matching and pass through unchanged. Empty input returns no rows. Other
    columns are ignored.
    """
    return _apply_line_dedup(docs, max_edits, near_words).selectExpr(
        "doc_id",
        "text",
        "bigint(size(removed)) AS n_removed",
        "removed AS removed_lines",
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = 1, near_words: int = 5
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, preserving all columns and dropping documents that become blank.

    If an ``n_chars`` column exists, it is recomputed for each modified text.
    """
    other_columns = [name for name in docs.columns if name != "text"]
    deduplicated = _apply_line_dedup(
        docs,
        max_edits,
        near_words,
        F.struct(*(docs[f"`{name}`"] for name in other_columns)).alias("row"),
    )
    is_changed = F.size("removed") > 0
    columns = {name: F.col("row")[name] for name in other_columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_changed, length).otherwise(columns["n_chars"])
    remaining_docs = deduplicated.where(
        ~is_changed | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    )
    return remaining_docs.select(*(columns[name].alias(name) for name in docs.columns))
