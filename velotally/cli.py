"""Run a job or a query from the command line."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from velotally.ml.registry import MODEL_NAME, ModelStore
from velotally.ml.serving import score_requests
from velotally.ml.tuning import DEFAULT_GRIDS, Grids, build_grids
from velotally.plans import prepare
from velotally.plans.dashboard import refresh_dashboard
from velotally.plans.explore import build_exploration_tables
from velotally.plans.prepare import HOURLY, Outliers
from velotally.plans.rebuild import rebuild
from velotally.plans.refresh import HourlyRefresh
from velotally.plans.train import train_and_explain
from velotally.session import build_session
from velotally.sources.csv_files import stream_counts
from velotally.sources.manifest import STUDY_RANGE, DateRange
from velotally.sources.tables import Tables
from velotally.streaming.counts import HourlyCountsJob

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def _get_date_range(args: argparse.Namespace) -> DateRange:
    return DateRange(args.first_day, args.last_day)


def _prepare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn readings into the stored hourly and daily tables."""
    options = {
        "dates": _get_date_range(args),
        "outliers": args.outliers,
        "weather_once_per_hour": args.weather_once_per_hour,
        "whole_end_day": args.whole_end_day,
    }
    if args.raw is None:
        return prepare.prepare_tables(spark, args.input, args.output, **options).daily
    weather = Tables(spark, args.input).read("weather")
    return prepare.prepare_from_files(
        spark, args.raw, weather, args.output, **options
    ).daily


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the tables behind the exploratory charts."""
    weather = Tables(spark, args.input).read("weather")
    return build_exploration_tables(
        spark, Tables(spark, args.prepared).path(HOURLY), weather, args.output
    )


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Tune and compare the model families, then save and explain the best."""
    daily = spark.read.parquet(args.daily)
    options = (args.choose_on, args.explained_rows, args.name, args.experiment)
    return train_and_explain(daily, args.output, args.grids, *options)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Prepare and then train, resuming at training if the last attempt stopped there."""
    return rebuild(
        spark,
        args.input,
        args.output,
        _get_date_range(args),
        args.grids,
        not args.from_scratch,
    )


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the dashboard's tables."""
    sites = Tables(spark, args.input).read("sites")
    return refresh_dashboard(
        Tables(spark, args.prepared), sites, Tables(spark, args.output)
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge the readings of some monthly files into stored hourly counts."""
    refresh = HourlyRefresh(Tables(spark, args.output))
    refresh.merge(Tables(spark, args.input).read("readings"), args.files)
    return refresh.read().groupBy("change").count()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Bring stored hourly counts up to date with the raw count files that are new in a folder."""
    job = HourlyCountsJob(Tables(spark, args.output))
    job.catch_up(stream_counts(spark, args.raw, args.files_per_batch))
    return job.table.read()


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Score a table of requests with the latest registered model."""
    model = ModelStore(Tables(spark, args.models)).load_latest(args.name).model
    results = score_requests(model, spark.read.parquet(args.requests))
    return Tables(spark, args.output).write("predictions", results)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Answer one of the questions in velotally.queries."""
    result = args.query(spark, args.input)
    return (
        Tables(spark, args.save).write(args.query.__name__, result)
        if args.save
        else result
    )


def _parse_grids(text: str) -> Grids:
    try:
        return build_grids(json.loads(text))
    except (ValueError, TypeError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _find_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(resolve_name(f"velotally.queries.{module}"), function)
    except (ValueError, ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"there is no query {name}") from error


_PATH_ARG_HELP = {
    "input": "folder of source tables",
    "raw": "folder of raw CSV files",
    "prepared": "output folder of prepare or rebuild",
    "daily": "Parquet table of site days",
    "models": "output folder of train or rebuild",
    "requests": "Parquet table of prediction requests",
    "output": "folder for the results",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="velotally", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that is configured"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Command, *paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for path in paths:
            added.add_argument(path, help=_PATH_ARG_HELP[path])
        return added

    preparing = command(_prepare, "input", "output")
    preparing.add_argument(
        "--raw", help="take readings and sites from this folder of CSV files"
    )
    preparing.add_argument(
        "--outliers", type=Outliers, choices=Outliers, default=Outliers.DROP
    )
    preparing.add_argument("--weather-once-per-hour", action="store_true")
    preparing.add_argument("--whole-end-day", action="store_true")
    command(_explore, "input", "prepared", "output")
    training = command(_train, "daily", "output")
    training.add_argument(
        "--choose-on", choices=["test_mae", "cv_mae"], default="test_mae"
    )
    training.add_argument(
        "--explained-rows", type=int, help="explain on a sample of this size"
    )
    training.add_argument(
        "--name", default=MODEL_NAME, help="register the models under this name"
    )
    training.add_argument(
        "--experiment", default=MODEL_NAME, help="log the runs under this name"
    )
    rebuilding = command(_rebuild, "input", "output")
    rebuilding.add_argument("--from-scratch", action="store_true", help="never resume")
    command(_dashboard, "input", "prepared", "output")
    command(_refresh, "input", "output").add_argument(
        "files", nargs="+", help="source_file names"
    )
    command(_ingest, "raw", "output").add_argument("--files-per-batch", type=int)
    command(_predict, "models", "requests", "output").add_argument(
        "--name", default=MODEL_NAME
    )
    querying = command(_query, "input")
    querying.add_argument(
        "query", type=_find_query, help="such as exploration.yearly_totals"
    )
    querying.add_argument("--save", help="folder in which to store the result")
    for dated in (preparing, rebuilding):
        dated.add_argument(
            "--first-day", type=date.fromisoformat, default=STUDY_RANGE.first_day
        )
        dated.add_argument(
            "--last-day", type=date.fromisoformat, default=STUDY_RANGE.last_day
        )
    for tuned in (training, rebuilding):
        example = 'JSON such as {"ridge": {"alpha": [1, 10]}}'
        tuned.add_argument(
            "--grids", type=_parse_grids, default=DEFAULT_GRIDS, help=example
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of its result."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("velotally").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    args.run(spark, args).show(truncate=False)
