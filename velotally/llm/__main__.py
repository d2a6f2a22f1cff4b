"""Write a corpus report: ``python -m velotally.llm REPORT DATA_FOLDER OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from velotally.llm.queries import REPORTS
from velotally.session import build_session
from velotally.storage import materialize


def main(argv: Sequence[str] | None = None) -> None:
    """Write a report to a new Parquet table and show its first rows."""
    parser = argparse.ArgumentParser(
        "velotally.llm", description="Store a report on a corpus."
    )
    parser.add_argument("--master", help="Spark master, if not that of spark-submit")
    subparsers = parser.add_subparsers(required=True, metavar="report")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument("input", help="folder with the Parquet tables")
        subparser.add_argument(
            "output", help="path of the result, which must not exist yet"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    materialize(args.report(spark, args.input), args.output).show()


if __name__ == "__main__":
    main()
