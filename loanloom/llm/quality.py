"""Document quality filters: two fixed rules, plus robust outlier detection per language and source.

Uses only built-in Spark functions. The texts are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.expressions import WORD_PATTERN, let, once
from loanloom.llm.robust import RobustEstimator, chi_square_quantile
from loanloom.operators.skew import join_lookup
from loanloom.sources.scratch import passing_folder, staged

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Maps each feature, transformed to be approximately normal, to its minimum standard deviation. The smoothing
# constants in the denominators prevent a single character or line from making a short text an outlier.
_FEATURES = {
    "ln((word_chars + 50) / (n_words + 10))": 0.05,
    "sqrt(n_symbols / (word_chars + 200))": 0.04,
    "sqrt(n_capitals / (word_chars + 200))": 0.05,
    "sqrt(n_non_letters / (word_chars + 200))": 0.06,
    "sqrt(n_dup_lines / (n_lines + 5))": 0.09,
    "sqrt(n_repeat_words / (n_words + 20))": 0.09,
}


@dataclass(frozen=True)
class OutlierRule:
    """A document is an outlier if its squared Mahalanobis distance exceeds the chi-square ``quantile``.

    Estimates are fitted on the ``support``, the fraction of a group assumed to be inliers. A source with fewer than
    ``least_documents`` in a language falls back to the language-level estimate. If the language also has too few
    documents, none are flagged as outliers.
    """

    quantile: float = 0.9999
    support: float = 0.75
    least_documents: int = 50


def _count_covered_words(keys: Column) -> Column:
    """Count the words covered by n-grams with duplicate keys. Sorting by key makes duplicates adjacent."""

    def get_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            equals_prev, equals_next = (
                F.get(sorted_ngrams, index + step)["key"] == ngram["key"]
                for step in (-1, 1)
            )
            return equals_prev | equals_next

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def sum_coverage(starts: Column) -> Column:
        gaps = F.transform(
            starts, lambda start, index: start - F.get(starts, index - 1)
        )
        return F.aggregate(
            gaps,
            F.lit(0),
            lambda total, gap: total + F.least(gap, F.lit(REPEAT_WINDOW)),
        )

    ngrams = F.sort_array(
        F.transform(
            keys, lambda key, start: F.struct(key.alias("key"), start.alias("start"))
        )
    )
    return let(let(ngrams, get_duplicate_starts), sum_coverage)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams, compared by 64-bit hash. Only texts with duplicate hashes need sorting."""

    def hash_ngrams(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - REPEAT_WINDOW)
        return F.transform(
            starts,
            lambda start: F.xxhash64(
                *(hashes[start + step] for step in range(REPEAT_WINDOW))
            ),
        )

    def count_repeats(keys: Column) -> Column:
        return F.when(
            F.size(F.array_distinct(keys)) < F.size(keys), _count_covered_words(keys)
        ).otherwise(0)

    keys = let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams)
    return F.when(F.size(words) > REPEAT_WINDOW, let(keys, count_repeats)).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, counts over the full text, and whether the text fails a fixed rule."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    parts = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    split_docs = docs.select(
        "doc_id", "lang", "source", text.alias("text"), once(parts).alias("parts")
    )
    counts = {
        "n_words": F.size("parts.words"),
        "word_chars": F.length(F.array_join("parts.words", "")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("parts.lines") - F.size(F.array_distinct("parts.lines")),
        "n_repeat_words": _count_repeated_words(F.col("parts.words")),
        "n_lines": F.size("parts.lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\s\p{M}]")),
    }
    columns = (count.cast("long").alias(name) for name, count in counts.items())
    return split_docs.select("doc_id", "lang", "source", *columns).withColumn(
        "base_failed",
        F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )


def evaluate_quality(docs: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Return each row's ``text_statistics``, robust Mahalanobis ``distance`` and ``kept`` flag.

    Texts that fail a fixed rule, including null or empty ones, are rejected and excluded from fitting. ``distance``
    is null when there are too few documents for an estimate. A null language or source forms its own group. Every
    input row, including duplicates and null ids, is counted and produces one output row. Identical texts in a group
    get the same result. Empty input gives empty output. Other columns are ignored.
    """
    statistics = staged(text_statistics(docs))
    points = statistics.selectExpr(
        "*",
        "xxhash64(doc_id, word_chars, n_words) AS point",
        "to_json(array(string(lang))) AS language",
        "to_json(array(string(lang), string(source))) AS cohort",
        *(f"{feature} AS x{axis}" for axis, feature in enumerate(_FEATURES)),
    )
    estimator = RobustEstimator(list(_FEATURES.values()), rule.support)
    with passing_folder(docs.sparkSession, "quality") as scratch_dir:
        train_points = points.where("NOT base_failed").withColumn(
            "cohort", F.explode(F.array("language", "cohort"))
        )
        train_points = staged(
            train_points.drop("language", *statistics.columns), scratch_dir
        )
        estimates = staged(
            estimator.fit(train_points, rule.least_documents, scratch_dir)
        )

    joined = join_lookup(
        points,
        estimates.selectExpr("cohort", "cohort AS fitted"),
        "cohort",
        spread_by=["point"],
    )
    scored = estimator.with_distance(
        joined.withColumn("cohort", F.coalesce("fitted", "language")), estimates
    )
    is_outlier = F.coalesce(
        F.col("distance") > chi_square_quantile(rule.quantile, len(_FEATURES)),
        F.lit(False),
    )
    return scored.select(
        *statistics.columns,
        F.sqrt("distance").alias("distance"),
        (~F.col("base_failed") & ~is_outlier).alias("kept"),
    )
