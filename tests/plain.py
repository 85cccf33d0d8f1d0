"""Pure-Python, character-by-character reference for the parsing rules, used to verify the Spark expressions."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache

import pyarrow.parquet as pq

from loanloom.layout import POSITIONS

TRIM_CHARS = "".join(map(chr, range(33)))


def clean_field(value: str) -> str:
    return value.replace('"', "").replace("%", "").strip(TRIM_CHARS)


def split_csv_fields(line: str) -> list[str]:
    fields, state = [""], "start"
    for char in line:
        if char == "," and state != "open":
            fields.append("")
            state = "start"
            continue
        fields[-1] += char
        if char == '"':
            state = {"start": "open", "open": "just closed", "just closed": "open"}.get(
                state, state
            )
        elif state != "open":
            state = "plain"
    return fields


def split_legacy_fields(line: str) -> list[str]:
    fields = re.sub("[a-z],", "", line.replace(", ", "|")).split(',"')
    while fields and not fields[-1]:
        fields.pop()
    return fields


def record(line: str, parse_mode: str = "csv") -> list[str] | None:
    if not line or "member_id" in line or "Total amount funded in policy code" in line:
        return None
    fields = (
        split_csv_fields(line) if parse_mode == "csv" else split_legacy_fields(line)
    )
    if len(fields) < 52 or (parse_mode == "csv" and not fields[51]):
        return None
    return [clean_field(field) for field in fields]


def number(text: str | None) -> Decimal | None:
    trimmed = (text or "").strip(TRIM_CHARS)
    if (
        not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", trimmed)
        or abs(float(trimmed)) > 1e17
    ):
        return None
    value = Decimal(trimmed).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return value if abs(value) < 10**16 else None


def parse_term(text: str | None) -> int | None:
    match = re.fullmatch("([1-9][0-9]{0,2}) months", (text or "").strip(TRIM_CHARS))
    return int(match[1]) if match else None


def month(text: str) -> date | None:
    try:
        parsed_date = datetime.strptime(text, "%b-%Y").date()
    except ValueError:
        return None
    return (
        parsed_date
        if 1900 <= parsed_date.year <= 2099 and parsed_date.strftime("%b-%Y") == text
        else None
    )


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@cache
def feed_records(data_dir: str) -> list[dict]:
    """Parse the loan feed in CSV mode and return each record's source row plus its standard fields as strings."""
    parsed = ((row, record(row["line"])) for row in table(data_dir, "loan_feed"))
    return [
        row | {name: fields[index] for name, index in POSITIONS.items()}
        for row, fields in parsed
        if fields
    ]


def find_connected_components(edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        larger, smaller = sorted((components[a], components[b]), key=len, reverse=True)
        if larger is not smaller:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}
