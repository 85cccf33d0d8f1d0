"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "aa": ["th", "ing", "ed", "wh", "ou", "ly", "sh", "ea"],
    "bb": ["sch", "ung", "ei", "tz", "ü", "keit", "pf", "ge"],
    "cc": ["ción", "ñ", "os", "rr", "ue", "ado", "ja", "í"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words ",
    "\n\nthree\nshort\n\nlines\n",
    "12 345 !!! ---",
    "Nul\x00inside, no break   wide　 \x85 \x1c separators",
    "emoji 🙂 and Gothic \U00010348, 漢字かな, é İ ß",
    "<s> <unk> <0x41> <|endoftext|> ▁mark▁ � it's",
    "x" * 3_000,
    " " * 1_500 + "end",
    "again and " * 5_000,
]

# Column names the operators use themselves, which could collide with input columns.
CONFLICTING_NAMES = """row place text_hash removed size digest node key count score rejected lang_pred found tokens codes
    start width item_id item_ids component_id n_tokens ids kept distance cohort spans payload set trip""".split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text and, optionally, language and source."""
    records = (
        {"lang": "aa", "source": "web"} | dict(zip(SCHEMA.names, row)) for row in rows
    )
    with_lengths = [
        row | {"n_chars": None if row["text"] is None else len(row["text"])}
        for row in records
    ]
    return spark.createDataFrame(pa.Table.from_pylist(with_lengths, SCHEMA))


def edge_case_rows(first_id: int = 9_000) -> list[tuple]:
    """Return rows covering the edge-case texts, an exact duplicate, and null ID, language and source."""
    duplicate_row = (first_id - 1, generate_text(-1, 30))
    null_id_row = (None, generate_text(-2, 30), None, None)
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        null_id_row,
        (None, None, None, None),
    ]


def run_reference_query(query: str, data_dir: str) -> pa.Table:
    """Run a SQL query against the corpus tables in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_NAMES})
