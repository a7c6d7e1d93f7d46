"""Command-line interface: ``python -m starforge <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from starforge.catalog import Query, get_all_queries
from starforge.landing.watcher import LandingWatcher
from starforge.monitoring.calls import summarize_refresh_calls
from starforge.plans import refresh
from starforge.plans.job_log import JobLog
from starforge.plans.lake import Lake
from starforge.plans.ledger import EXTRACT, LOAD, STAGES, Run, summarize_runs
from starforge.plans.selective import refresh_changed
from starforge.session import build_session
from starforge.sources.compaction import TARGET_FILE_BYTES, compact
from starforge.sources.files import Folder
from starforge.sources.places import open_source, open_warehouse
from starforge.sources.store import TableStore
from starforge.star.fact import FACT
from starforge.streaming.logs import ALERTS, start_error_alarm
from starforge.streaming.refresh import POLLING_INTERVAL, start_lake_refresh
from starforge.streaming.runtime import start_polling

_WAREHOUSE_HELP = (
    "a versioned store's folder, or a .json file with the settings of a JDBC database"
)
_SOURCE_HELP = f"a folder of tables, {_WAREHOUSE_HELP}"
_INTERVAL_HELP = "how often to poll, or '' to catch up and end; default: %(default)s"
_OPTION_TYPES = {int: int, float: float, date: date.fromisoformat}


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, args.log)


def _print_runs(runs: Sequence[Run]) -> None:
    print(
        "\n".join(f"{run.stage}: run {run.run_id}" for run in runs)
        or "nothing was pending"
    )


def _cmd_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    source = open_source(spark, args.source) if EXTRACT in args.stages else None
    warehouse = open_warehouse(spark, args.warehouse) if LOAD in args.stages else None
    _print_runs(
        refresh.refresh(source, _open_lake(spark, args), warehouse, args.stages)
    )


def _cmd_refresh_changed(spark: SparkSession, args: argparse.Namespace) -> None:
    source = open_source(spark, args.source)
    warehouse = open_warehouse(spark, args.warehouse)
    reloaded = refresh_changed(source, _open_lake(spark, args), warehouse)
    print("\n".join(f"reloaded {table}" for table in reloaded) or "nothing has changed")


def _cmd_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    source = open_source(spark, args.source) if args.source else None
    _print_runs(
        refresh.resume(
            _open_lake(spark, args), open_warehouse(spark, args.warehouse), source
        )
    )


def _cmd_follow(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = open_warehouse(spark, args.warehouse)
    start_lake_refresh(
        _open_lake(spark, args), warehouse, args.interval
    ).awaitTermination()


def _cmd_runs(spark: SparkSession, args: argparse.Namespace) -> None:
    latest_runs = summarize_runs(_open_lake(spark, args).ledger.entries()).filter(
        "is_latest"
    )
    latest_runs.drop("is_latest").orderBy("stage").show(truncate=False)


def _cmd_alarm(spark: SparkSession, args: argparse.Namespace) -> None:
    log = JobLog(spark, args.log)
    store = TableStore(spark, args.alerts)
    start_error_alarm(
        log.stream(), store, args.stage, interval=args.interval
    ).awaitTermination()
    if store.holds(ALERTS):
        calls = summarize_refresh_calls(log.lines(), store.read(ALERTS), args.stage)
        calls.orderBy(F.desc("started_at")).show(truncate=False)


def _cmd_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    watcher = LandingWatcher(
        Folder(spark, args.folder), TableStore(spark, args.outcomes)
    )
    if args.interval:
        start_polling(spark, watcher.poll, args.interval).awaitTermination()
    else:
        watcher.poll()


def _cmd_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    groups = compact(TableStore(spark, args.store), args.table, args.file_bytes)
    print(
        "\n".join(f"compacted {group}" for group in groups)
        or "nothing needed compacting"
    )


def _cmd_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    folders = (
        Lake(spark, args.lake).superseded_deliveries(args.keep) if args.lake else []
    )
    for root in args.store:
        folders += TableStore(spark, root).superseded_folders()
    for folder in folders:
        print(folder)


def _options(query: Query) -> list[inspect.Parameter]:
    """Return a query's parameters after the session and data directory. All have defaults."""
    return list(inspect.signature(query).parameters.values())[2:]


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        option.name: getattr(args, option.name) for option in _options(args.query)
    }
    result = args.query(spark, args.data, **options)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def add_query_subcommands(
    parser: argparse.ArgumentParser, queries: Mapping[str, Query]
) -> None:
    """Add a subcommand to ``parser`` for each query, exposing its parameters as options."""
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, query in queries.items():
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--data", required=True, help="a folder of <table>.parquet tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; else its start is shown"
        )
        for option in _options(query):
            subparser.add_argument(
                "--" + option.name.replace("_", "-"),
                type=_OPTION_TYPES.get(option.annotation, str),
                default=option.default,
                help="default: %(default)s",
            )
        subparser.set_defaults(run=_query, query=query)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starforge", description="Build a sales warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, uses_lake: bool = True
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=help_text)
        command.set_defaults(run=handler)
        if uses_lake:
            command.add_argument("--lake", required=True, help="the lake's root folder")
            command.add_argument(
                "--log", help="the log's folder; default: <lake>/job_log.parquet"
            )
        return command

    command = add_command(
        "refresh", _cmd_refresh, "run extract, transform and load, or some of them"
    )
    command.add_argument("--source", help=_SOURCE_HELP)
    command.add_argument("--warehouse", help=_WAREHOUSE_HELP)
    command.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)

    command = add_command(
        "refresh-changed", _cmd_refresh_changed, "reload only what has new source data"
    )
    command.add_argument("--source", required=True, help=_SOURCE_HELP)
    command.add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)

    command = add_command("resume", _cmd_resume, "finish a refresh that stopped midway")
    command.add_argument(
        "--source", help="needed only to repeat an extract that broke off"
    )
    command.add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)

    command = add_command(
        "follow", _cmd_follow, "transform and load whenever an extract finishes"
    )
    command.add_argument("--warehouse", required=True, help=_WAREHOUSE_HELP)
    command.add_argument("--interval", default=POLLING_INTERVAL, help=_INTERVAL_HELP)

    add_command("runs", _cmd_runs, "show each stage's latest run")

    command = add_command(
        "alarm",
        _cmd_alarm,
        "raise an alert when the refresh logs an error",
        uses_lake=False,
    )
    command.add_argument("--log", required=True, help="the refresh's log folder")
    command.add_argument(
        "--alerts", required=True, help="the store for the table of alerts"
    )
    command.add_argument(
        "--stage", choices=STAGES, default=EXTRACT, help="the stage to watch"
    )
    command.add_argument("--interval", default="1 minute", help=_INTERVAL_HELP)

    command = add_command(
        "watch",
        _cmd_watch,
        "archive deliveries and read texts as they land",
        uses_lake=False,
    )
    command.add_argument(
        "--folder", required=True, help="the landing folder, which is not a lake"
    )
    command.add_argument(
        "--outcomes", required=True, help="the store for the table of outcomes"
    )
    command.add_argument("--interval", default="1 minute", help=_INTERVAL_HELP)

    command = add_command(
        "compact", _cmd_compact, "merge a stored table's small files", uses_lake=False
    )
    command.add_argument(
        "--store", required=True, help="a warehouse or a job's root folder"
    )
    command.add_argument("--table", default=FACT, help="default: %(default)s")
    command.add_argument(
        "--file-bytes", type=int, default=TARGET_FILE_BYTES, help="the target"
    )

    command = add_command(
        "superseded",
        _cmd_superseded,
        "list the folders that may expire",
        uses_lake=False,
    )
    command.add_argument("--lake", help="the lake's root folder")
    command.add_argument(
        "--keep", type=int, default=1, help="processed runs to keep per zone"
    )
    command.add_argument(
        "--store", nargs="+", default=[], help="warehouses or jobs' root folders"
    )

    command = subparsers.add_parser(
        "query", help="run a query; 'query --help' lists them"
    )
    add_query_subcommands(command, get_all_queries())
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Cluster configuration comes from ``spark-submit``."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "refresh":
        for stage, option in ((EXTRACT, "source"), (LOAD, "warehouse")):
            if stage in args.stages and not getattr(args, option):
                parser.error(f"the {stage} stage needs --{option}")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("starforge").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
