"""Analytics on borrowers' free-text job titles: frequent titles and canonical spellings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.operators.ingest import text_records
from loanloom.sources import tables
from loanloom.sources.scratch import eager_checkpoint

# Shorter titles, such as "cfo" and "ceo", are often one edit apart without either being misspelt.
MIN_CORRECTABLE_LENGTH = 5

# Longer titles are compared in chunks of this length.
PIECE_LENGTH = 64


def count_titles(lines: DataFrame) -> DataFrame:
    """Return each lower-cased, non-empty ``job_title`` with its ``record_count``."""
    records = text_records(lines, "emp_title").where("emp_title != ''")
    return records.groupBy(F.expr("lower(emp_title) AS job_title")).agg(
        F.expr("count(*) AS record_count")
    )


def find_frequent_titles(lines: DataFrame, one_in: int = 200) -> DataFrame:
    """Find titles that account for at least ``1 / one_in`` of the records with a title.

    At most ``one_in`` titles can meet this threshold, so they and the grand total are all among the
    top ``one_in + 1`` counts. Partial aggregation before the shuffle keeps exact counts cheap.
    """
    with_total = (
        count_titles(lines)
        .rollup("job_title")
        .agg(F.expr("sum(record_count) AS estimated_count"))
    )
    top_counts = with_total.orderBy(F.desc("estimated_count")).limit(one_in + 1)
    candidates = top_counts.selectExpr("*", "max(estimated_count) OVER () AS titled")
    return candidates.where(
        f"job_title IS NOT NULL AND estimated_count * {one_in} >= titled"
    ).drop("titled")


def frequent_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find job titles that account for at least 0.5% of the loan feed records with a title."""
    return find_frequent_titles(tables.loan_feed(spark, data_dir))


def _compact_key_sql(text: str) -> str:
    """Build SQL for a key of at most 64 bytes: the text itself if short, otherwise its SHA-256 hash."""
    return f"if(octet_length({text}) < 64, {text}, sha2({text}, 256))"


def _generate_deletion_variants(titles: DataFrame) -> DataFrame:
    """Generate every single-character deletion of each title, plus the unchanged title at ``place`` 0.

    A ``variant`` stores only the chunk containing the deletion verbatim. The surrounding text is reduced to a
    compact key once per chunk, so rows stay small for any title length and the title is not copied per character.
    """

    def context_key_sql(chunk_length: int) -> str:
        return _compact_key_sql(f"overlay(job_title, '', start, {chunk_length})")

    chunks_sql = f"""inline(transform(sequence(1, length(job_title) + 1, {PIECE_LENGTH}), start -> struct(
        start AS start,
        substr(job_title, start, {PIECE_LENGTH + 1}) AS piece,
        {context_key_sql(PIECE_LENGTH)} AS around_whole,
        {context_key_sql(PIECE_LENGTH + 1)} AS around_shortened
    )))"""
    original_sql = (
        f"struct(start, around_whole AS around, left(piece, {PIECE_LENGTH}) AS text)"
    )
    deletion_sql = "struct(start, around_shortened AS around, overlay(piece, '', place, 1) AS text)"
    return (
        titles.selectExpr("key", "record_count", chunks_sql)
        .selectExpr(
            "*", f"explode(sequence(0, least(length(piece), {PIECE_LENGTH}))) AS place"
        )
        .selectExpr(
            "*",
            "substr(piece, place, 1) AS letter",
            f"if(place = 0, {original_sql}, {deletion_sql}) AS variant",
        )
    )


def _find_similar_title_pairs(titles: DataFrame) -> DataFrame:
    """Find (``key``, ``near_key``) pairs at edit distance 1, including each title's most frequent neighbour.

    Two titles differ by an insertion if one is a deletion variant of the other, and by a substitution if they share
    a variant at the same position. In a substitution group, only the most frequent title is paired with the rest.
    The alphabet bounds how many titles can share a variant, so group size does not grow with the record count.
    """
    matches = _generate_deletion_variants(
        titles.where(F.length("job_title") >= MIN_CORRECTABLE_LENGTH)
    ).selectExpr(
        "key",
        "max(if(place = 0, key, NULL)) OVER (PARTITION BY variant) AS shorter",
        "first(key) OVER (PARTITION BY variant, place ORDER BY record_count DESC, letter) AS best",
    )
    pairs = matches.selectExpr(
        "stack(3, key, best, key, shorter, shorter, key) AS (key, near_key)"
    )
    return pairs.where("key != near_key").distinct()


def find_canonical_spellings(lines: DataFrame) -> DataFrame:
    """Map each title to the most frequent title within one edit, itself included, breaking ties lexicographically."""
    titles = eager_checkpoint(
        count_titles(lines).selectExpr("*", f"{_compact_key_sql('job_title')} AS key")
    )
    neighbours = _find_similar_title_pairs(titles).join(
        titles.withColumnRenamed("key", "near_key"), "near_key"
    )
    candidates = neighbours.unionByName(titles.selectExpr("*", "key AS near_key"))
    best_matches = candidates.groupBy("key").agg(
        F.expr("max(if(key = near_key, struct(job_title, record_count), NULL)) AS own"),
        F.expr("min(struct(-record_count, job_title, record_count)) AS usual"),
    )
    return best_matches.selectExpr(
        "own.*", "usual.job_title AS usual_title", "usual.record_count AS usual_count"
    )


def job_title_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the canonical spelling of every job title in the loan feed."""
    return find_canonical_spellings(tables.loan_feed(spark, data_dir))
