"""Record layout of the export files: header and footer markers, field positions and column orders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql.types import StringType, StructField, StructType

# Maps column names to their zero-based field positions in a line.
Layout = Mapping[str, int]

# Substrings that identify a header or footer when they appear anywhere in a line.
HEADER_MARKER = "member_id"
FOOTER_MARKER = "Total amount funded in policy code"
NOISE_MARKERS = {"header": HEADER_MARKER, "footer": FOOTER_MARKER}

# Minimum number of fields in a record. Additional fields are optional.
RECORD_WIDTH = 52

# Standard positions of the fields that the library uses.
POSITIONS = {
    "loan_id": 0,
    "member_id": 1,
    "loan_amt": 2,
    "funded_amt": 3,
    "term": 5,
    "int_rate": 6,
    "installment": 7,
    "grade": 8,
    "emp_title": 10,
    "home_ownership": 12,
    "annual_income": 13,
    "issue_month": 15,
    "loan_status": 16,
    "description": 19,
    "zip_prefix": 22,
    "address_state": 23,
    "dti": 24,
    "first_credit_month": 26,
    "inquiries": 27,
    "revolving_use": 33,
    "open_principal": 36,
    "total_paid": 38,
    "principal_paid": 40,
    "last_payment_month": 45,
    "as_of_date": 48,
    "policy_code": 51,
}

# The nine fields of a loan record. Parquet extracts store them in source order; headerless CSV
# extracts and the archive store them in alphabetical order.
DECLARED_ORDER = (
    "loan_amt",
    "funded_amt",
    "term",
    "int_rate",
    "grade",
    "home_ownership",
    "annual_income",
    "address_state",
    "policy_code",
)
NAME_ORDER = tuple(sorted(DECLARED_ORDER))

# The key columns that identify a line, and the sort key that orders dropped lines by arrival.
ORIGIN_COLUMNS = ("file_name", "line_no")
ARRIVAL_ORDER = ("arrived_at", *ORIGIN_COLUMNS)

GRADES = ("A", "B", "C", "D", "E", "F", "G")
POLICY_CODES = ("1", "2")

# Default filter values for reports.
DEFAULT_STATE = "IL"
DEFAULT_POLICY_CODE = "1"


def standard_layout(names: Iterable[str]) -> Layout:
    """Build a layout that maps the given fields to their standard positions."""
    return {name: POSITIONS[name] for name in names}


LOAN_LAYOUT = standard_layout(DECLARED_ORDER)


def parse_names(name_list: str) -> list[str]:
    """Split a comma-separated list into trimmed column names.

    Rejects empty and duplicate names, including names that differ only in case, as Spark cannot distinguish them.
    """
    names = [name.strip() for name in name_list.split(",")]
    if not all(names):
        raise ValueError(f"empty column name in {name_list!r}")
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"repeated column name in {name_list!r}")
    return names


def parse_layout(name_list: str, positions: Sequence[int]) -> Layout:
    """Build a layout from comma-separated column names and one field position per name."""
    names = parse_names(name_list)
    if len(names) != len(positions):
        raise ValueError(f"{len(names)} names for {len(positions)} positions")
    if min(positions) < 0:
        raise ValueError("positions count from 0")
    return dict(zip(names, positions))


def string_schema(names: Iterable[str]) -> StructType:
    """Build a schema of nullable string columns."""
    return StructType([StructField(name, StringType()) for name in names])
