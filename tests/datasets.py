"""Builders for test export lines and data directories. All loans, people and corrupted lines are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loanloom.layout import NAME_ORDER, POSITIONS

NEW_YEAR = datetime(2024, 1, 1, tzinfo=UTC)
FOOTER = "Total amount funded in policy code 1: 9975"

DEFAULT_VALUES = {
    "loan_id": "1001",
    "member_id": "7001",
    "loan_amt": "10000",
    "funded_amt": "9975",
    "term": " 36 months",
    "int_rate": " 7.35%",
    "installment": "309.60",
    "grade": "A",
    "emp_title": "Teacher",
    "home_ownership": "RENT",
    "annual_income": "55000",
    "issue_month": "Mar-2021",
    "loan_status": "Current",
    "address_state": "IL",
    "open_principal": "1200.50",
    "as_of_date": "2023-12-31",
    "policy_code": "1",
}
DEFAULT_RECORD = dict(
    zip(
        NAME_ORDER,
        ["IL", "55000", "9975", "A", "RENT", "7.35", "10000", "1", "36 months"],
    )
)

FIELD_NAMES = [
    {pos: name for name, pos in POSITIONS.items()}.get(pos, f"extra_{pos}")
    for pos in range(56)
]
_KINDS = {
    "loan_amt": "number",
    "funded_amt": "number",
    "dti": "number",
    "extra_53": "number",
}
_KINDS |= {
    "term": "term",
    "issue_month": "month",
    "last_payment_month": "month",
    "as_of_date": "date",
}
FIELDS = [
    (pos, name, _KINDS.get(name, "text"), name in DEFAULT_VALUES)
    for pos, name in enumerate(FIELD_NAMES)
]
STATES = [
    ("IL", "Midland", "Lakeshore"),
    ("OH", "Midland", "Lakeshore"),
    ("NY", "Sunrise", None),
    ("CA", None, "Breakers"),
    ("GU", None, None),
]

_TEXT, _LONG = pa.string(), pa.int64()
SCHEMAS = {
    "loan_feed": {
        "file_name": _TEXT,
        "line_no": _LONG,
        "export_quarter": _TEXT,
        "line": _TEXT,
    },
    "loan_drops": {
        "file_name": _TEXT,
        "line_no": _LONG,
        "arrived_at": pa.timestamp("us", "UTC"),
        "line": _TEXT,
    },
    "loan_archive": dict.fromkeys(NAME_ORDER, _TEXT),
    "feed_fields": {
        "field_pos": _LONG,
        "field_name": _TEXT,
        "field_kind": _TEXT,
        "is_required": pa.bool_(),
    },
    "state_codes": {"state_code": _TEXT, "market": _TEXT, "territory": _TEXT},
}


def field_values(width: int = 52, **overrides: object) -> list[str]:
    """Return the default field values with overrides. Unset fields hold ``F<position>`` to expose column shifts."""
    values = DEFAULT_VALUES | overrides
    return [
        str(values.get(FIELD_NAMES[pos] if pos < 56 else "", f"F{pos}"))
        for pos in range(width)
    ]


def quote(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'


def loan_line(width: int = 52, **overrides: object) -> str:
    return ",".join(map(quote, field_values(width, **overrides)))


HEADER = ",".join(map(quote, FIELD_NAMES))


def arrow_table(table: str, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(SCHEMAS[table])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def feed_rows(lines: Iterable[str], file_name: str = "export.csv") -> list[tuple]:
    return [
        (file_name, line_no, "2023Q4", line) for line_no, line in enumerate(lines, 1)
    ]


def drop_rows(file_name: str, seconds: float, lines: Iterable[str]) -> list[tuple]:
    return [
        (file_name, line_no, NEW_YEAR + timedelta(seconds=seconds), line)
        for line_no, line in enumerate(lines, 1)
    ]


def archive_row(**overrides: object) -> tuple:
    return tuple(
        None if value is None else str(value)
        for value in (DEFAULT_RECORD | overrides).values()
    )


def write_tables(
    data_dir: Path, feed: Sequence = (), drops: Sequence = (), archive: Sequence = ()
) -> str:
    """Write each table as a directory of three Parquet part files and return the data directory path."""
    for table, rows in zip(SCHEMAS, (feed, drops, archive, FIELDS, STATES)):
        (data_dir / f"{table}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                arrow_table(table, rows[part::3]),
                data_dir / f"{table}.parquet" / f"part-{part}.parquet",
            )
    return str(data_dir)


def drop_file(
    landing_dir: Path, name: str, seconds: float, lines: Iterable[str]
) -> None:
    """Write a text file to a landing directory, with its arrival time (mtime) ``seconds`` after the start of 2024."""
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    os.utime(landing_dir / name, (NEW_YEAR.timestamp() + seconds,) * 2)


_EDGE_CASE_NUMBERS = [
    "",
    "n/a",
    "NaN",
    "10d",
    "12,000",
    "-500",
    "0",
    "0.004",
    "1.2E4",
    "9975.005",
    "+.5",
    "5.",
    "\t7 ",
    "１２",
]
_EDGE_CASE_NUMBERS += ["9999999999999999.99", "9999999999999999.995"]
_EDGE_CASE_VALUES = {
    "loan_id": ["", " 7 ", "007"],
    "member_id": [""],
    "term": ["", "36", "0 months", "60 Months", "1 months", "036 months", "999 months"],
    "grade": ["", "c", "H", "\tB ", "A,B", "AB"],
    "emp_title": [
        "",
        "RN,",
        "manager,",
        "Director, Sales",
        'the "boss"',
        "member_id clerk",
        "back\\",
        "CAFÉ 😀",
    ],
    "home_ownership": ["", "own,joint", "OWN, JOINT", "50%OWN", "rent", "#OWN"],
    "issue_month": ["", "SEP-2021", "2022-07", "Jan-1899", "Dec-2017"],
    "last_payment_month": ["", "Jan-2018", "Foo-2022"],
    "loan_status": ["", "current", "New", "No News"],
    "address_state": [
        "",
        "il",
        " IL",
        "Il",
        "IL\N{NO-BREAK SPACE}",
        "ZZ",
        "606xx",
        "OTHER",
    ],
    "as_of_date": [
        "",
        "2024-02-30",
        "01/15/2024",
        "2024-1-5",
        "1900-01-01",
        "2099-12-31",
    ],
    "policy_code": ["", "3", "01", "1.0"],
    "description": ["a, b, " * 4000, '""', ",", '","'],
}


def _generate_edge_case_values(rng: random.Random) -> dict[str, object]:
    """Generate one loan's fields, with edge cases. Loan ID, member and state each get a hot key a third of the time."""

    def choose_skewed(hot_key: str, others: Sequence) -> object:
        return hot_key if rng.random() < 1 / 3 else rng.choice(others)

    def choose_month(*years: int) -> str:
        return f"{rng.choice(['Jan', 'Apr', 'Jul', 'Sep', 'Oct', 'Dec'])}-{rng.choice(years)}"

    amount = 500 * rng.randint(2, 60)
    numeric_values = {
        "loan_amt": amount + rng.choice([0, 0, 250]),
        "funded_amt": amount,
        "int_rate": rng.randint(20, 100) / 4,
        "installment": amount // rng.randint(20, 40),
        "annual_income": 5000 * rng.choice([*range(4, 30), 900]),
        "dti": rng.randint(0, 40),
        "inquiries": rng.randint(0, 4),
        "revolving_use": rng.randint(0, 100),
        "open_principal": amount * rng.randint(0, 4) / 4,
        "total_paid": amount * rng.randint(1, 6) / 4,
        "principal_paid": amount * rng.randint(0, 5) / 4,
    }
    values = numeric_values | {
        "loan_id": choose_skewed("77", range(1, 400)),
        "member_id": choose_skewed("9", range(100, 900)),
        "term": rng.choice([" 36 months", " 60 months"]),
        "grade": rng.choice("ABCDEFG"),
        "emp_title": choose_skewed(
            "Teacher",
            ["teacher", "Techer", "Teachers", "Teachar", "Nurse", "Nurs", "Purse"],
        ),
        "home_ownership": rng.choice(["RENT", "OWN", "MORTGAGE"]),
        "issue_month": choose_month(2020, 2021, 2022, 2023),
        "last_payment_month": choose_month(2022, 2023),
        "loan_status": rng.choice(["Current", "Late", "Fully Paid", "Charged Off"]),
        "description": "mend the roof",
        "zip_prefix": rng.choice(["606xx", "100xx", ""]),
        "first_credit_month": choose_month(2001),
        "address_state": choose_skewed("IL", ["OH", "NY", "CA", "TX"]),
        "as_of_date": (NEW_YEAR + timedelta(days=7 * rng.randint(-1, 13))).date(),
        "policy_code": rng.choice("112"),
    }
    for name in values:
        if rng.random() < 0.06:
            values[name] = rng.choice(
                _EDGE_CASE_NUMBERS
                if name in numeric_values
                else _EDGE_CASE_VALUES.get(name, [""])
            )
    return values


def _generate_edge_case_file(
    rng: random.Random,
    num_loans: int,
    columns: Sequence[int],
    sparing_quotes: bool = False,
) -> list[str]:
    """Generate CSV lines, some deliberately malformed. ``columns`` selects positions from the standard layout."""

    def format_line(values: Sequence[str]) -> str:
        selected = (values[pos] for pos in columns)
        return ",".join(
            value if sparing_quotes and not {",", '"'} & set(value) else quote(value)
            for value in selected
        )

    lines = [format_line(FIELD_NAMES)] if rng.random() < 0.8 else []
    for _ in range(num_loans):
        line = format_line(field_values(56, **_generate_edge_case_values(rng)))
        offset = rng.randrange(len(line))
        corruptions = [
            [line[:offset]],
            [line[:offset] + rng.choice(['"', ",", '" ', "a,"]) + line[offset:]],
            line.replace("mend the", "mend\n\nall, of\nthe").split("\n"),
            [line, line],
            ["", "  ", "Quarterly extract", line],
        ]
        lines += rng.choice(corruptions) if rng.random() < 0.15 else [line]
    footers = [
        FOOTER,
        f"{FOOTER}0",
        "Total amount funded in policy code 2: n/a",
        f" {FOOTER}",
        HEADER,
    ]
    return lines + rng.sample(footers, rng.randint(0, 3))


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write a small dataset with edge-case values, malformed lines, schema drift, hot keys and shuffled rows."""
    rng = random.Random(seed)
    standard_layout = list(range(56))
    exports = {
        "big.csv": _generate_edge_case_file(rng, 300, standard_layout),
        "Old.csv": _generate_edge_case_file(rng, 150, standard_layout[:52]),
        "plain é.csv": _generate_edge_case_file(
            rng, 120, standard_layout, sparing_quotes=True
        ),
        "swapped.csv": _generate_edge_case_file(
            rng, 60, [0, 1, 3, 2, *standard_layout[4:]]
        ),
        "added.csv": _generate_edge_case_file(rng, 40, [0, 1, 4, *standard_layout[2:]]),
        "narrow.csv": [
            "mem%ber_id,,funded_amt,grade,funded_amt",
            "1,2,300,B,9",
            "1,2,400,",
            '1,2,"",""',
        ],
        "unrelated.csv": ["member_id,name", loan_line()],
        "empty.csv": [""],
    }
    # Use sparse line numbers so that files span multiple line blocks.
    feed = [
        (name, 9000 * index - 20_000, f"2023Q{len(name) % 4 + 1}", line)
        for name, lines in exports.items()
        for index, line in enumerate(lines)
    ]

    files = [
        _generate_edge_case_file(rng, size, standard_layout)
        for size in (200, 60, 40, 40, 30, 20, 10, 5, 1, 0)
    ]
    files += [
        files[2],
        files[2][::-1],
        [HEADER, *files[3], ""],
        files[4] + files[4][1:2],
    ]
    arrival_offsets = [
        0,
        0,
        4.5,
        9.999999,
        10,
        31 * 86_400 - 1e-6,
        31 * 86_400,
        60 * 86_400,
        80 * 86_400,
    ]
    drops = [
        row
        for index, lines in enumerate(files)
        for row in drop_rows(f"d{rng.random():.4f}", arrival_offsets[index % 9], lines)
    ]

    archive = []
    for _ in range(500):
        values = _generate_edge_case_values(rng)
        row = archive_row(
            **{
                name: None if rng.random() < 0.03 else values[name]
                for name in NAME_ORDER
            }
        )
        archive += [row] * rng.choice([1, 1, 1, 2])
    archive += [
        (None,) * 9,
        archive_row(grade='a "b",\r\nc\\', home_ownership=" \t", term="\r"),
    ]

    for rows in (feed, drops, archive):
        rng.shuffle(rows)
    return write_tables(data_dir, feed, drops, archive)
