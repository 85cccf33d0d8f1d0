"""Detect benchmark contamination in a corpus, including copies with changed numbers, names and units.

Items and documents are converted to templates that mask those three token types with typed placeholders (slots).
Sliding windows over the templates are hash-joined. Windows that match an item to a document at the same relative
offset form an alignment, which counts only if its slot substitutions are consistent: a value repeated in the item
must also repeat in the document, and distinct names must stay distinct. Windows that match the item's original
values always count.

Names are detected by capitalisation alone, which may differ in a copy, so each text also gets a second template
with its names left unmasked.

Only built-in Spark functions are used. The item windows are broadcast if their measured size is small, so that only
matches are shuffled. Otherwise, windows shared by many documents are spread across tasks to mitigate skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.llm.expressions import once
from loanloom.operators.skew import broadcast_if_small, join_lookup
from loanloom.sources.scratch import passing_folder, staged

# Matches a number with its separators, a run of letters, or a unit symbol. All other characters are delimiters.
_TOKEN = r"\p{L}[\p{L}\p{M}]*+|\p{N}++(?:[.,]\p{N}++)*+|[%°\p{Sc}]"

# Placeholder codes. Any other token is encoded as the hash of its lowercase form.
NUMBER, NAME, UNIT = 0, 1, 2

# English numerals.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion"""

# Units of length, mass, volume, time, speed, temperature, money and proportion.
_UNIT_WORDS = """mm cm km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles mg kg gram grams kilogram kilograms ton tons oz
    ounce ounces lb lbs pound pounds ml liter liters litre litres cup cups pint pints gallon gallons second seconds
    minute minutes hour hours day days week weeks month months year years mph kph degree degrees celsius fahrenheit
    cent cents dollar dollars euro euros yen percent % ° $ € £ ¥"""

# English words that often start a sentence, so capitalisation does not imply a name.
_SENTENCE_STARTERS = """a after all an and as at before but by each every find for from given he her his how i if in is it
    let of on she so that the their then there they this to we what when where which while who why with you"""


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding that a document contains a benchmark item.

    Consistent alignments must cover at least ``least_tokens`` of the item's tokens, or a fraction ``least_share`` of
    them. Items shorter than ``window`` are matched whole. Items with fewer than ``shortest_item`` tokens are skipped
    because they would match everywhere. A run of placeholders has the same problem, so substituted values count only
    if the whole alignment has at least half a window (rounded down) of unmasked words.
    """

    window: int = 8
    least_tokens: int = 13
    least_share: float = 0.7
    shortest_item: int = 4


def _mask_token(token: Column, lower: Column) -> Column:
    is_name = (
        (token != lower)
        & token.rlike(r"^\p{Lu}\p{M}*\p{Ll}")
        & ~lower.isin(_SENTENCE_STARTERS.split())
    )
    return (
        F.when(
            ((token >= "0") & (token < ":")) | lower.isin(_NUMBER_WORDS.split()), NUMBER
        )
        .when(lower.isin(_UNIT_WORDS.split()), UNIT)
        .when(is_name, NAME)
        .otherwise(F.xxhash64(lower))
    )


def _build_templates(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with lowercase ``tokens`` and their ``codes``.

    A text that contains names produces two rows: one with the names masked and one with them unmasked.
    """
    other_cols = [name for name in texts.columns if name != "text"]
    names_unmasked = f"zip_with(codes, tokens, (code, token) -> if(code = {NAME}, xxhash64(token), code))"
    variants = f"if(array_contains(codes, {NAME}L), array(codes, {names_unmasked}), array(codes))"
    return (
        texts.select(
            *other_cols,
            once(F.regexp_extract_all("text", F.lit(_TOKEN), 0)).alias("written"),
        )
        .select(
            "*",
            once(F.expr("transform(written, token -> lower(token))")).alias("tokens"),
        )
        .select("*", once(F.zip_with("written", "tokens", _mask_token)).alias("codes"))
        .selectExpr(*other_cols, "tokens", f"explode({variants}) AS codes")
    )


def _sliding_windows(templates_df: DataFrame) -> DataFrame:
    """Explode templates into windows of ``width`` codes, each with ``start``, ``key``, ``tokens`` and ``codes``."""
    start_expr = "explode(if(size(codes) >= width, sequence(1, size(codes) - width + 1), NULL)) AS start"
    sliced_cols = {
        name: F.slice(name, F.col("start"), F.col("width"))
        for name in ("tokens", "codes")
    }
    return (
        templates_df.selectExpr("*", start_expr)
        .withColumns(sliced_cols)
        .withColumn("key", F.xxhash64("codes"))
    )


def _item_windows(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the distinct windows of each item, with the original placeholder values in ``slots``."""
    texts_df = items.select("item_id", F.col("text").cast("string")).distinct()
    size_exprs = (
        "size(codes) AS item_tokens",
        f"least(size(codes), {config.window}) AS width",
    )
    templates_df = _build_templates(
        texts_df.withColumn("item_hash", F.xxhash64("text"))
    ).selectExpr("*", *size_exprs)
    return (
        _sliding_windows(
            templates_df.where(F.col("item_tokens") >= max(1, config.shortest_item))
        )
        .selectExpr(
            "key",
            "width",
            "item_id",
            "item_hash",
            "item_tokens",
            "start AS item_start",
            f"""filter(
                transform(codes, (code, offset) -> struct(code, offset, tokens[offset] AS value)),
                slot -> slot.code IN ({NUMBER}, {NAME}, {UNIT})) AS slots""",
        )
        .distinct()
    )


def _matches(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Join document windows to matching item windows, recording slot substitutions in ``fillings``.

    ``places`` holds the item token positions that a window covers, and ``fixed_places`` holds the unmasked ones.
    """
    widths = sorted(row.width for row in windows.select("width").distinct().collect())
    templates_df = _build_templates(texts).withColumn(
        "width", F.explode(F.lit(widths).cast("array<int>"))
    )
    probe_df = _sliding_windows(templates_df).drop("width", "codes")
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    substitutions = "transform(slots, slot -> struct(slot.code, slot.value, tokens[slot.offset] AS found))"
    return (
        join_lookup(
            probe_df,
            windows,
            "key",
            spread_by=["doc_id", "text_hash", "start"],
            row_bytes=row_bytes,
        )
        .where("item_hash IS NOT NULL")
        .select("*", once(F.expr(substitutions)).alias("fillings"))
        .withColumn(
            "is_literal", F.expr("forall(fillings, slot -> slot.value = slot.found)")
        )
        .withColumn("places", F.expr("sequence(item_start, item_start + width - 1)"))
        .withColumn(
            "fixed_places",
            F.expr(
                "array_except(places, transform(slots, slot -> item_start + slot.offset))"
            ),
        )
    )


def _collect_distinct_elements(column: str, condition: str = "true") -> Column:
    """Collect the distinct elements of an array column from the rows of a group that meet the condition."""
    return F.expr(
        f"array_distinct(flatten(collect_set(if({condition}, {column}, NULL))))"
    )


def _is_consistent(substitutions: str) -> Column:
    """Check that each item value maps to one document value, and that distinct names stay distinct."""
    value_count = f"size(array_distinct(transform({substitutions}, slot -> struct(slot.code, slot.value))))"
    names = f"transform(filter({substitutions}, slot -> slot.code = {NAME}), slot -> slot.found)"
    return F.expr(
        f"{value_count} = size({substitutions}) AND size(array_distinct({names})) = size({names})"
    )


def _find_matches(texts: DataFrame, items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the ``doc_id``, ``text_hash`` and match summary of each contaminated text."""
    doc_keys = ["doc_id", "text_hash"]
    item_keys = ["item_id", "item_hash", "item_tokens"]
    has_enough_unmasked = "size(fixed_places) >= greatest(width DIV 2, 1)"

    def collect_alignment(condition: str) -> Column:
        return F.struct(
            *(
                _collect_distinct_elements(name, condition).alias(name)
                for name in ("places", "fillings")
            )
        )

    # If placeholder-heavy windows conflict, fall back to the windows that have enough unmasked words on their own.
    valid_alignment = F.when(
        F.expr(has_enough_unmasked) & _is_consistent("whole.fillings"), F.col("whole")
    )
    valid_alignment = valid_alignment.when(
        _is_consistent("wordy.fillings"), F.col("wordy")
    )
    with passing_folder(texts.sparkSession, "benchmark") as temp_dir:
        alignments_df = (
            _matches(texts, staged(_item_windows(items, config), temp_dir))
            .groupBy(
                *doc_keys, *item_keys, "width", F.col("start") - F.col("item_start")
            )
            .agg(
                collect_alignment("true").alias("whole"),
                collect_alignment(has_enough_unmasked).alias("wordy"),
                _collect_distinct_elements("fixed_places").alias("fixed_places"),
                _collect_distinct_elements("places", "is_literal").alias(
                    "literal_places"
                ),
            )
            .withColumn("fitting", valid_alignment)
        )
        coverage_df = alignments_df.groupBy(*doc_keys, *item_keys).agg(
            F.size(
                _collect_distinct_elements(
                    "coalesce(fitting.places, array()) || literal_places"
                )
            ).alias("covered"),
            F.expr(
                "count_if(exists(fitting.fillings, slot -> slot.value != slot.found)) > 0 AS changed"
            ),
        )
        is_match = (F.col("covered") >= config.least_tokens) | (
            F.expr("covered / item_tokens") >= config.least_share
        )
        return staged(
            coverage_df.where(is_match)
            .groupBy(*doc_keys)
            .agg(
                F.expr("sort_array(collect_set(item_id)) AS item_ids"),
                F.expr("max(covered / item_tokens) AS coverage"),
                F.expr("bool_or(changed) AS reparameterised"),
            )
        )


def _join_matches(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig,
    how: str,
    *extra_cols: Column,
) -> DataFrame:
    text = F.col("text").cast("string")
    keyed_df = docs.select(
        "doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"), *extra_cols
    )
    matches_df = _find_matches(
        keyed_df.select("doc_id", "text_hash", "text"), items, config
    )
    matches_df = matches_df.withColumnsRenamed(
        {"doc_id": "found_id", "text_hash": "found_hash"}
    )
    lookup_df = broadcast_if_small(matches_df, F.octet_length(F.to_json("item_ids")))
    return keyed_df.drop("text").join(
        lookup_df, F.expr("doc_id <=> found_id AND text_hash = found_hash"), how
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the ``doc_id``, a ``contaminated`` flag and the matching ``item_ids`` for every row.

    ``coverage`` is the largest fraction of a matched item found in the text, and ``reparameterised`` flags slot
    values that differ from the item's. Matching ignores case, punctuation and whitespace. Null or empty documents and
    items never match, and texts are never truncated. Each row is evaluated on its own text, even if its id is
    duplicated or null. An item with a null id still flags documents but is omitted from ``item_ids``. If there are no
    items, all rows are clean. Other columns are ignored.
    """
    return _join_matches(docs, items, config, "left").selectExpr(
        "doc_id",
        "found_hash IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(coverage, 0D) AS coverage",
        "coalesce(reparameterised, false) AS reparameterised",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` and return the rest with all columns unchanged."""
    return _join_matches(
        docs, items, config, "left_anti", F.struct("*").alias("row")
    ).select("row.*")
