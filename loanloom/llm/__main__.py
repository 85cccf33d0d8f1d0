"""Run a corpus report on a data folder, and show it or save it as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from loanloom.llm import queries
from loanloom.session import build_session

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m loanloom.llm",
        description=__doc__,
        epilog="\n".join(
            f"  {name:26}{inspect.getdoc(report)}" for name, report in REPORTS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report",
        choices=REPORTS,
        metavar="report",
        help="one of the reports listed below",
    )
    parser.add_argument("data", help="data folder with the tables")
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    args = parser.parse_args(argv)
    result_df = REPORTS[args.report](build_session(), args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()
