"""Engagement analytics for trending videos: run a single job or a pipeline stage."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import is_dataclass, replace
from datetime import date, datetime, timezone
from functools import wraps

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chartpulse.deployment import AUXILIARY_JOBS, Deployment
from chartpulse.jobs import JOBS
from chartpulse.migration import import_database
from chartpulse.plans.dashboard.explorer import filter_history
from chartpulse.plans.warehouse.load import InvalidUploadDate
from chartpulse.schemas import POLLS
from chartpulse.session import build_session
from chartpulse.sources.catalog import Catalog, MissingTable, PublishConflict
from chartpulse.sources.database import SETTINGS_PREFIX, configured_database
from chartpulse.sources.tables import read_stored_tables, stream_table
from chartpulse.sources.topic import DEFAULT_TOPIC_NAME, BrokerTopic
from chartpulse.sources.workspace import temporary_workspaces
from chartpulse.streaming.ingest import stream_payload_lines

# Errors reported to the user as a message only, without a traceback.
_USER_FACING_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    InvalidUploadDate,
    MissingTable,
    PublishConflict,
)


def _with_spark_session(
    action: Callable[[SparkSession, Namespace], None],
) -> Callable[[Namespace], None]:
    """Pass a SparkSession to a command and clean up its intermediate tables on exit."""

    @wraps(action)
    def wrapper(args: Namespace) -> None:
        spark = build_session(args.master)
        with temporary_workspaces(spark):
            action(spark, args)

    return wrapper


def _create_deployment(spark: SparkSession, args: Namespace) -> Deployment:
    topic = None
    if servers := getattr(args, "broker", None):
        topic = BrokerTopic(
            servers, args.topic, args.starting_offsets, args.max_messages
        )
    return Deployment(spark, args.home, topic, configured_database(spark))


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.rows, truncate=60)


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _get_default_params(job: Callable) -> dict[str, object]:
    """Return a job's optional parameters and their defaults."""
    parameters = inspect.signature(job).parameters.values()
    return {
        param.name: param.default
        for param in parameters
        if param.default is not param.empty
    }


def _parse_value(text: str, default: object) -> object:
    """Parse a parameter from JSON or plain text, using its default to determine the type."""
    value = text
    with suppress(json.JSONDecodeError):
        value = json.loads(text)
    if value is None:
        return None
    if isinstance(default, datetime):
        if isinstance(value, dict):
            return {int(partition): offset for partition, offset in value.items()}
        timestamp = datetime.fromisoformat(text)
        return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)
    if isinstance(default, date):
        return date.fromisoformat(text)
    if isinstance(default, tuple):
        return tuple(value) if isinstance(value, list) else (text,)
    return replace(default, **value) if is_dataclass(default) else value


def _parse_job_options(args: Namespace) -> dict[str, object]:
    defaults = _get_default_params(JOBS[args.job])
    options = {}
    for setting in args.set:
        name, _, text = setting.partition("=")
        if name not in defaults:
            raise SystemExit(
                f"{args.job} has no parameter {name}; `describe` lists what it has"
            )
        try:
            options[name] = _parse_value(text, defaults[name])
        except (TypeError, ValueError) as error:
            raise SystemExit(f"{text!r} is no value for {name}: {error}") from error
    if args.output:
        if "output" not in defaults:
            raise SystemExit(
                f"{args.job} keeps no tables of its own; --save stores its result"
            )
        options["output"] = args.output
    return options


def list_jobs(args: Namespace) -> None:
    """List the jobs available to `run`, with a summary of each."""
    for name, job in JOBS.items():
        print(f"{name:30} {_get_doc_summary(job)}")


def describe(args: Namespace) -> None:
    """Print a job's documentation and parameters."""
    print(inspect.getdoc(JOBS[args.job]))
    if defaults := _get_default_params(JOBS[args.job]):
        print("\nParameters, with their defaults:")
        for name, default in defaults.items():
            print(f"  {name} = {default}")


@_with_spark_session
def run(spark: SparkSession, args: Namespace) -> None:
    """Run a single job on a directory of input tables."""
    _save_or_show(
        JOBS[args.job](spark, args.data_dir, **_parse_job_options(args)), args
    )


@_with_spark_session
def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on the tables in an input directory or a deployment's home directory."""
    tables = (
        read_stored_tables(spark, args.folder) | Deployment(spark, args.folder).tables()
    )
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    _save_or_show(spark.sql(args.query), args)


@_with_spark_session
def import_tables(spark: SparkSession, args: Namespace) -> None:
    """Import the history and star schema from the configured database as input tables."""
    database = configured_database(spark)
    if not database:
        raise SystemExit(f"set {SETTINGS_PREFIX}url to the database to import from")
    import_database(spark, database, args.data_dir, args.time_column)


@_with_spark_session
def take_over(spark: SparkSession, args: Namespace) -> None:
    """Bootstrap a new deployment from existing history, star schema and leaderboard tables."""
    _create_deployment(spark, args).take_over(args.data_dir)


@_with_spark_session
def unlisted(spark: SparkSession, args: Namespace) -> None:
    """List published table directories that are no longer referenced and can be deleted."""
    for path in Catalog(spark, args.folder).unlisted_folders():
        print(path)


@_with_spark_session
def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the chart responses that land in <data_dir>/chart_polls.parquet as messages."""
    polls = stream_table(spark, args.data_dir, POLLS, args.max_files)
    _create_deployment(spark, args).publish(polls, args.every)


@_with_spark_session
def monitor(spark: SparkSession, args: Namespace) -> None:
    """Monitor incoming chart responses and show unhealthy extractors."""
    deployment = _create_deployment(spark, args)
    deployment.monitor(
        stream_table(spark, args.data_dir, POLLS, spread=False), args.every
    )
    _save_or_show(deployment.extractors.read().where("state != 'healthy'"), args)


@_with_spark_session
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish the JSON-lines files that land in <landing_dir>/region_code=<region>/."""
    lines = stream_payload_lines(spark, args.landing_dir, args.max_files)
    _create_deployment(spark, args).ingest(lines, args.every)


@_with_spark_session
def consume(spark: SparkSession, args: Namespace) -> None:
    """Consume the topic to update the history and the leaderboard."""
    _create_deployment(spark, args).consume(args.every)


@_with_spark_session
def watch(spark: SparkSession, args: Namespace) -> None:
    """Run auxiliary streaming jobs on the topic, such as alerts and health metrics."""
    _create_deployment(spark, args).watch(args.jobs, args.every)


@_with_spark_session
def load(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new history rows into the star schema."""
    print(f"{_create_deployment(spark, args).load(args.strict).count()} facts added")


@_with_spark_session
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Publish and show the dashboard tables."""
    for name, df in _create_deployment(spark, args).refresh().items():
        print(name)
        df.show(truncate=60)


@_with_spark_session
def explore(spark: SparkSession, args: Namespace) -> None:
    """List history records filtered by upload date range and platform."""
    history = _create_deployment(spark, args).history()
    platforms = [*args.platform, None] if args.without_platform else args.platform
    filtered_df = filter_history(history, args.date_from, args.date_to, platforms)
    _save_or_show(filtered_df if args.save else filtered_df.orderBy("place"), args)


def _build_parser() -> ArgumentParser:
    job_args = ArgumentParser(add_help=False)
    job_args.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name that `list` shows"
    )
    home_args = ArgumentParser(add_help=False)
    home_args.add_argument(
        "home", help="the folder of the system's tables and progress"
    )
    data_args = ArgumentParser(add_help=False)
    data_args.add_argument("data_dir", help="the folder of the input tables")
    broker_args = ArgumentParser(add_help=False)
    broker_args.add_argument(
        "--broker", metavar="SERVERS", help="use Kafka instead of a topic folder"
    )
    broker_args.add_argument(
        "--topic", default=DEFAULT_TOPIC_NAME, help="the Kafka topic's name"
    )
    broker_args.add_argument(
        "--starting-offsets",
        default="latest",
        help="on Kafka: latest, earliest or offsets as JSON",
    )
    broker_args.add_argument(
        "--max-messages", type=int, help="on Kafka: at most so many per batch"
    )
    trigger_args = ArgumentParser(add_help=False)
    trigger_args.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running, at this pace"
    )
    file_args = ArgumentParser(add_help=False)
    file_args.add_argument(
        "--max-files", type=int, help="take at most so many files per cycle"
    )
    result_args = ArgumentParser(add_help=False)
    result_args.add_argument(
        "--save", metavar="PATH", help="write the whole result as Parquet"
    )
    result_args.add_argument(
        "--rows", type=int, default=20, help="otherwise, show so many rows"
    )

    parser = ArgumentParser(prog="chartpulse", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = _get_doc_summary(action)
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", list_jobs)
    add_command("describe", describe, job_args)
    run_parser = add_command("run", run, job_args, data_args, result_args)
    run_parser.add_argument(
        "--output", metavar="FOLDER", help="where the job keeps its tables"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    sql_parser = add_command("sql", sql, result_args)
    sql_parser.add_argument(
        "folder", help="a folder of input tables, or a system's home"
    )
    sql_parser.add_argument("query")
    add_command("import", import_tables, data_args).add_argument(
        "--time-column",
        default="timestamp",
        help="the history's column for the time of sighting",
    )
    add_command("take-over", take_over, home_args, data_args)
    add_command("unlisted", unlisted).add_argument(
        "folder", help="a folder with `releases` in it"
    )
    add_command(
        "publish", publish, home_args, data_args, broker_args, trigger_args, file_args
    )
    add_command("monitor", monitor, home_args, data_args, trigger_args, result_args)
    add_command("ingest", ingest, home_args, trigger_args, file_args).add_argument(
        "landing_dir"
    )
    add_command("consume", consume, home_args, broker_args, trigger_args)
    add_command("watch", watch, home_args, broker_args, trigger_args).add_argument(
        "jobs", nargs="+", choices=AUXILIARY_JOBS
    )
    add_command("load", load, home_args).add_argument(
        "--strict", action="store_true", help="fail on an invalid upload date"
    )
    add_command("refresh", refresh, home_args)
    explore_parser = add_command("explore", explore, home_args, result_args)
    explore_parser.add_argument(
        "--from", dest="date_from", type=date.fromisoformat, metavar="DATE"
    )
    explore_parser.add_argument(
        "--to", dest="date_to", type=date.fromisoformat, metavar="DATE"
    )
    explore_parser.add_argument(
        "--platform", action="append", default=[], help="may be repeated"
    )
    explore_parser.add_argument(
        "--without-platform", action="store_true", help="match a null platform"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chartpulse").setLevel(logging.INFO)
    try:
        args.action(args)
    except _USER_FACING_ERRORS as error:
        raise SystemExit(str(error)) from error
