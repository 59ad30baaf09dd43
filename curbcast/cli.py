"""Command-line interface with one subcommand per job. Each prints a summary of its output."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import SparkSession

from curbcast.models.boosting import Boosting
from curbcast.plans import training
from curbcast.plans.backfill import DailyDemand
from curbcast.plans.dashboard import build_dashboard, build_dashboard_from_files
from curbcast.plans.end_to_end import run_all_stages
from curbcast.plans.feature_tables import build_features
from curbcast.plans.preparation import prepare_demand
from curbcast.plans.promotion import ModelRegistry
from curbcast.queries.catalogue import all_queries
from curbcast.session import build_session
from curbcast.settings import PICKUPS, TEST_START, EventSpec, Period
from curbcast.sources.tables import read_parquet
from curbcast.sources.versions import Version, VersionedFolder
from curbcast.streaming.accuracy import AccuracyMonitor
from curbcast.streaming.demand import DemandStream, SurgeAlerts
from curbcast.streaming.features import FeatureStream
from curbcast.streaming.feed import FeedStream
from curbcast.streaming.job import BATCH_BYTES

TRIP_STREAM_JOBS = {"demand": DemandStream, "alerts": SurgeAlerts, "feed": FeedStream}
HOURLY_STREAM_JOBS = {"features": FeatureStream, "accuracy": AccuracyMonitor}


def _cmd_prepare(spark: SparkSession, args: Namespace) -> dict:
    """Ingest raw trips and aggregate them into a gap-free hourly demand table."""
    return _summarize_version(
        prepare_demand(
            spark, args.trips, args.raw, args.demand, _event_config_from_args(args)
        )
    )


def _cmd_features(spark: SparkSession, args: Namespace) -> dict:
    """Build the feature table from a demand table."""
    return _summarize_version(build_features(spark, args.demand, args.features))


def _cmd_train(spark: SparkSession, args: Namespace) -> dict:
    """Train the model on a feature table and evaluate it against the weekly baseline."""
    run = training.train_and_evaluate(
        spark, args.features, args.runs, args.cutoff, _boosting_params_from_args(args)
    )
    return _summarize_run(run)


def _run(spark: SparkSession, args: Namespace) -> dict:
    """Run or resume the full pipeline, from raw trips to metrics."""
    spec = _event_config_from_args(args)
    params = _boosting_params_from_args(args)
    return _summarize_run(
        run_all_stages(spark, args.trips, args.folder, spec, args.cutoff, params)
    )


def _cmd_score(spark: SparkSession, args: Namespace) -> dict:
    """Forecast the next hour for every zone with the latest run's model."""
    model = training.TrainingRun.latest(spark, args.runs).model()
    demand = read_parquet(spark, args.demand)
    forecasts = training.forecast_next_hour(model, demand)
    return _summarize_version(VersionedFolder(spark, args.forecasts).write(forecasts))


def _cmd_dashboard(spark: SparkSession, args: Namespace) -> dict:
    """Write the dashboard tables from the latest run's predictions and all runs' reports."""
    predictions = training.TrainingRun.latest(spark, args.runs).predictions()
    reports = training.collect_run_reports(spark, args.runs)
    return _summarize_version(build_dashboard(predictions, reports, args.panels))


def _cmd_dashboard_from_files(spark: SparkSession, args: Namespace) -> dict:
    """Write the dashboard tables from external Parquet, JSON and CSV result files."""
    paths = args.predictions, args.metrics, args.importance
    return _summarize_version(
        build_dashboard_from_files(spark, *paths, args.panels, args.model_key)
    )


def _cmd_current(spark: SparkSession, args: Namespace) -> dict:
    """Show the path of an output's current version, for use by downstream tools."""
    return _summarize_version(VersionedFolder(spark, args.folder).require())


def _cmd_backfill(spark: SparkSession, args: Namespace) -> dict:
    """Backfill incomplete days of the daily demand table, or rebuild a single day."""
    table = DailyDemand(spark, args.trips, args.folder, _event_config_from_args(args))
    if args.rebuild:
        table.rebuild(args.rebuild)
    return {"written": [args.rebuild] if args.rebuild else table.backfill()}


def _cmd_retrain(spark: SparkSession, args: Namespace) -> dict:
    """Train a new model version and promote it if it outperforms the current one."""
    features = read_parquet(spark, args.features)
    report = ModelRegistry(spark, args.registry).retrain(
        features, args.cutoff, _boosting_params_from_args(args)
    )
    return {"versions": [row.asDict() for row in report.collect()]}


def _cmd_stream(spark: SparkSession, args: Namespace) -> dict:
    """Run or resume a streaming job on Parquet files arriving in an input directory."""
    if args.job in TRIP_STREAM_JOBS:
        job = TRIP_STREAM_JOBS[args.job](
            spark, args.folder, _event_config_from_args(args)
        )
    else:
        job = HOURLY_STREAM_JOBS[args.job](spark, args.folder)
    job.start(
        args.inbox, args.every, max_bytes_per_batch=args.batch_bytes
    ).awaitTermination()
    return {"path": job.folder, "rows": job.read().count()}


def _cmd_query(spark: SparkSession, args: Namespace) -> dict:
    """Run a built-in query on a data directory and save the result; see `query --help`."""
    return _summarize_version(
        VersionedFolder(spark, args.output).write(args.query(spark, args.data))
    )


def _summarize_version(version: Version) -> dict:
    counts = {
        name: value for name, value in version.notes.items() if isinstance(value, int)
    }
    return {"path": version.path, **counts}


def _summarize_run(run: training.TrainingRun) -> dict:
    return _summarize_version(run.version) | run.metrics().first().asDict(
        recursive=True
    )


def _event_config_from_args(args: Namespace) -> EventSpec:
    period = Period(args.start, args.end)
    return EventSpec(args.time_column, args.zone_column, period, tuple(args.zones))


def _boosting_params_from_args(args: Namespace) -> Boosting:
    return Boosting(
        **{field.name: getattr(args, field.name) for field in fields(Boosting)}
    )


def _build_trip_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parse_datetime = datetime.fromisoformat
    add = parser.add_argument_group("valid trips").add_argument
    add(
        "--start",
        type=parse_datetime,
        default=PICKUPS.period.start,
        help="included (%(default)s)",
    )
    add(
        "--end",
        type=parse_datetime,
        default=PICKUPS.period.end,
        help="excluded (%(default)s)",
    )
    add(
        "--zones",
        type=int,
        nargs=2,
        default=PICKUPS.key_range,
        help="first and last %(default)s",
    )
    add("--time-column", default=PICKUPS.time, help="(%(default)s)")
    add("--zone-column", default=PICKUPS.key, help="(%(default)s)")
    return parser


def _build_model_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument_group("model").add_argument
    add(
        "--cutoff",
        type=date.fromisoformat,
        default=TEST_START,
        help="test start (%(default)s)",
    )
    for field in fields(Boosting):
        flag = "--" + field.name.replace("_", "-")
        add(flag, type=type(field.default), default=field.default, help="(%(default)s)")
    return parser


def _add_query_subparsers(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        help_text = query.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text.replace("%", "%%"), description=help_text
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data", help="the folder with the input tables")
        subparser.add_argument("output", help="the folder for the result")


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(
        prog="curbcast", description="Demand forecasting jobs on Spark."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave it out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, path_args: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(handler=handler)
        for path_arg in path_args.split():
            subparser.add_argument(path_arg, help="path or URI")
        return subparser

    trip_parser = _build_trip_parser()
    model_parser = _build_model_parser()
    add_command("run", _run, "trips folder", trip_parser, model_parser)
    add_command("prepare", _cmd_prepare, "trips raw demand", trip_parser)
    add_command("features", _cmd_features, "demand features")
    add_command("train", _cmd_train, "features runs", model_parser)
    add_command("score", _cmd_score, "runs demand forecasts")
    add_command("dashboard", _cmd_dashboard, "runs panels")
    dashboard_path_args = "predictions metrics importance panels"
    dashboard_files_parser = add_command(
        "dashboard-files", _cmd_dashboard_from_files, dashboard_path_args
    )
    dashboard_files_parser.add_argument(
        "--model-key", default="model", help="of the model's scores (%(default)s)"
    )
    add_command("current", _cmd_current, "folder")
    add_command("retrain", _cmd_retrain, "features registry", model_parser)
    backfill_parser = add_command(
        "backfill", _cmd_backfill, "trips folder", trip_parser
    )
    backfill_parser.add_argument("--rebuild", type=date.fromisoformat, metavar="DAY")
    stream_parser = add_command("stream", _cmd_stream, "inbox folder", trip_parser)
    stream_parser.add_argument(
        "--job", choices=[*TRIP_STREAM_JOBS, *HOURLY_STREAM_JOBS], required=True
    )
    stream_parser.add_argument(
        "--every", help="keep polling, such as '1 minute'; else stop when done"
    )
    help_text = (
        "most bytes of files in a batch, for all jobs but features (%(default)s)"
    )
    stream_parser.add_argument(
        "--batch-bytes", type=int, default=BATCH_BYTES, help=help_text
    )
    _add_query_subparsers(add_command("query", _cmd_query, ""))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print its summary as JSON."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if not all("=" in setting for setting in args.conf):
        parser.error("--conf takes KEY=VALUE")
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("curbcast").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    print(json.dumps(args.handler(spark, args), indent=2, default=str))
