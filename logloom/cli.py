"""The command line: set up the table, load or watch a log folder, and run jobs or SQL."""

import argparse
import dataclasses
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from logloom.ingest import LoadOptions, UsageTable, load_folder, watch_folder
from logloom.ingest.usage_table import MissingTableError
from logloom.job_index import get_all_jobs
from logloom.schema import SchemaError
from logloom.session import SERVICE_NAME_KEY, build_session
from logloom.sources.paths import StoragePath
from logloom.sources.results import publish
from logloom.sources.tables import stream_table, table_path
from logloom.streaming import MONITORS
from logloom.views import Days, create_views


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("logloom").setLevel(logging.INFO)
    try:
        return args.command(args) or 0
    except (
        AnalysisException,
        FileNotFoundError,
        MissingTableError,
        SchemaError,
    ) as error:
        print(f"logloom: {error}", file=sys.stderr)
        return 1


def _setup(args: argparse.Namespace) -> None:
    """Create the usage table and the views over it."""
    spark = _create_session(args)
    UsageTable(spark, args.table).create(args.location)
    database = args.table.rpartition(".")[0] or spark.catalog.currentDatabase()
    create_views(spark, args.table, database=database)


def _load(args: argparse.Namespace) -> int:
    """Load a folder's finished log files and archive them."""
    report = load_folder(_create_session_with_table(args), _build_load_options(args))
    return int(report.has_failures)


def _watch(args: argparse.Namespace) -> None:
    """Watch a folder and load new files as they arrive."""
    spark = _create_session_with_table(args)
    watch_folder(
        spark, _build_load_options(args), args.state, args.interval
    ).awaitTermination()


def _sql(args: argparse.Namespace) -> None:
    """Run a SQL query over the usage table and its views."""
    spark = _create_session_with_table(args)
    UsageTable(spark, args.table).require()
    create_views(spark, args.table, days=args.days and Days(*args.days))
    _output_results(spark.sql(args.query), args)


def _jobs(args: argparse.Namespace) -> None:
    """List the jobs that can be run."""
    for name, job in get_all_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a report, maintenance job or model over a data folder."""
    job = get_all_jobs()[args.job]
    spark = _create_session(args)
    parameters = inspect.signature(job).parameters
    options = {}
    for name, _, value in (option.partition("=") for option in args.option):
        if name not in parameters:
            sys.exit(f"logloom: {args.job} has no option {name}")
        options[name] = (
            date.fromisoformat(value) if parameters[name].annotation is date else value
        )
    if "output" in parameters:
        job(spark, args.data, output=args.output, **options).show(
            args.rows, truncate=60
        )
    else:
        _output_results(job(spark, args.data, **options), args)


def _monitor(args: argparse.Namespace) -> None:
    """Stream a table from a data folder and keep a monitor's output table up to date."""
    spark = _create_session(args)
    monitor = MONITORS[args.monitor](spark, args.state)
    monitor.start(
        stream_table(spark, args.data, monitor.source), args.interval
    ).awaitTermination()


def _create_session(args: argparse.Namespace) -> SparkSession:
    return build_session({SERVICE_NAME_KEY: args.service} if args.service else {})


def _create_session_with_table(args: argparse.Namespace) -> SparkSession:
    """Create a session and register any existing table, as the catalog may not be persistent."""
    spark = _create_session(args)
    if (
        args.location
        and StoragePath(spark, table_path(args.location, "usage_log")).is_folder()
    ):
        UsageTable(spark, args.table).create(args.location)
    return spark


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    field_names = (field.name for field in dataclasses.fields(LoadOptions))
    return LoadOptions(
        **{name: getattr(args, name) for name in field_names if name in args}
    )


def _output_results(df: DataFrame, args: argparse.Namespace) -> None:
    (publish(df, args.output) if args.output else df).show(args.rows, truncate=60)


def _add_table_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "-t", "--table", default="usage_log", help="name of the usage table"
    )
    parser.add_argument(
        "--location", help="folder of its data, unless the catalog manages it"
    )


def _add_load_arguments(parser: argparse.ArgumentParser) -> None:
    _add_table_arguments(parser)
    add = parser.add_argument_group(
        "load options", argument_default=argparse.SUPPRESS
    ).add_argument
    add("-s", "--source", required=True, help="folder that the service logs to")
    add(
        "-o",
        "--archive",
        help="folder for loaded files (default: 'archive' in the source)",
    )
    add("-n", "--no-archive", action="store_true", help="leave loaded files in place")
    add("-f", "--specific-file", help="load just this file of the source folder")
    add("-i", "--ignored-templates", help="comma-separated templates to leave out")
    add("-b", "--files-per-batch", type=int, help="files to store and archive together")
    add(
        "--include-current",
        dest="ignore_current",
        action="store_false",
        help="load today's too",
    )
    add(
        "--today",
        type=date.fromisoformat,
        help="the day whose files are still being written",
    )
    add("--copy-all", help="remote folder to fetch all new log files from")
    add("--copy-latest", help="remote folder to fetch the latest new log file from")
    add(
        "--zone",
        help="time zone of the stored times, such as America/Chicago (default: UTC)",
    )
    add(
        "--line-mode",
        action="store_true",
        help="take each line as a record, in any key order",
    )


def _add_stream_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--state", required=True, help="folder that keeps the stream's progress"
    )
    parser.add_argument(
        "--interval", help="such as '1 minute'; without it, catch up and stop"
    )


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", help="folder to store the whole result in")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--service", help="name under which the service logs (default: Portal)"
        )
        subparser.set_defaults(command=handler)
        return subparser

    _add_table_arguments(add_command("setup", _setup))
    _add_load_arguments(add_command("load", _load))

    watch_parser = add_command("watch", _watch)
    _add_load_arguments(watch_parser)
    _add_stream_arguments(watch_parser)

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--days", nargs=2, type=date.fromisoformat, help="first and last day to view"
    )
    _add_table_arguments(sql_parser)
    _add_output_arguments(sql_parser)

    add_command("jobs", _jobs)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", choices=get_all_jobs(), metavar="job")
    run_parser.add_argument("--data", required=True, help="folder of the input tables")
    run_parser.add_argument(
        "--option", action="append", default=[], help="name=value, passed to the job"
    )
    _add_output_arguments(run_parser)

    monitor_parser = add_command("monitor", _monitor)
    monitor_parser.add_argument("monitor", choices=MONITORS)
    monitor_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    _add_stream_arguments(monitor_parser)
    return parser
