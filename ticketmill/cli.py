"""Export an issue tracker's tables to a warehouse, keep them current and report on them."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from ticketmill.catalogue import LIVE_TABLES, QUERIES
from ticketmill.loads.dumps import ingest_dump
from ticketmill.loads.inventory import build_load_status_report, read_stored_issues
from ticketmill.loads.per_project import issue_export_per_project_datasets
from ticketmill.loads.read_back import reconcile
from ticketmill.loads.refresh import SharedExport, upsert_export
from ticketmill.loads.replace import (
    DATASET_PREFIX,
    resolve_dataset_name,
    load_database_query,
    run_load,
)
from ticketmill.loads.sharing import publish_shared_issues
from ticketmill.operators.unnesting import MAX_NESTING
from ticketmill.plans.export import validate_project_key, export_project
from ticketmill.plans.tables import PARENT_TABLE, build_project_tables
from ticketmill.quality.dropped import export_dropped_rows
from ticketmill.sinks.datasets import (
    SESSION_CATALOG,
    Dataset,
    resolve_catalog,
    validate_table_name,
)
from ticketmill.sinks.layered import KeyedTable, LayeredTable
from ticketmill.sinks.retention import find_superseded_folders
from ticketmill.sources.database import Database
from ticketmill.sources.saved_query import read_query
from ticketmill.sources.schemas import SCHEMAS
from ticketmill.sources.snapshot import Snapshot
from ticketmill.sources.tracker import Tracker
from ticketmill.streaming.following import read_source_stream

log = logging.getLogger(__name__)

# The types of parameter that can be set from a command line, each with the way to read it.
PARAM_PARSERS = {
    str: str,
    int: int,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Any failure is logged and gives status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(args.log_level)
    try:
        if "project_key" in args:
            validate_project_key(args.project_key)
        if "table" in args:
            validate_table_name(args.table)
        spark = SparkSession.builder.getOrCreate()
        if "catalog" in args:
            args.catalog = resolve_catalog(spark, args.catalog)
        args.run(spark, args)
    except Exception:
        log.exception("Command %s failed", args.command)
        return 1
    return 0


def load(spark: SparkSession, args: Namespace) -> None:
    """replace a parent table and its child tables by one project's export"""
    run_load(
        spark,
        _build_tracker(spark, args),
        args.project_key,
        catalog=args.catalog,
        dataset=args.dataset,
        table=args.table,
        prefix=args.prefix,
        location=args.location,
        query_file=args.query_file,
        max_nesting=args.max_nesting,
    ).show(truncate=False)


def load_nested(spark: SparkSession, args: Namespace) -> None:
    """replace a single table by one project's export, with the lists nested"""
    rows = export_project(spark, _build_tracker(spark, args), args.project_key)
    _build_dataset(spark, args).replace_tables({args.table: rows})


def load_query(spark: SparkSession, args: Namespace) -> None:
    """like load, for a query that the database runs in its own dialect"""
    name = resolve_dataset_name(args.project_key, args.dataset, args.prefix)
    load_database_query(
        _load_database_config(args),
        args.project_key,
        Dataset(spark, name, args.catalog, args.location),
        read_query(args.query_file),
        args.table,
        args.json_columns,
        args.max_nesting,
    )


def load_all(spark: SparkSession, args: Namespace) -> None:
    """load every project into a dataset of its own"""
    issue_export_per_project_datasets(
        spark,
        _build_tracker(spark, args),
        catalog=args.catalog,
        table=args.table,
        prefix=args.prefix,
        location=args.location,
    )


def verify(spark: SparkSession, args: Namespace) -> None:
    """fail unless a project's loaded tables match the source"""
    name = resolve_dataset_name(args.project_key, args.dataset, args.prefix)
    expected = build_project_tables(
        _build_tracker(spark, args), args.project_key, args.table
    )
    dataset = Dataset(spark, name, args.catalog, args.location)
    dataset.check_complete(list(expected))
    verdicts = reconcile(expected, dataset)
    if stale := verdicts.filter("issues_differing > 0").collect():
        raise ValueError(f"dataset {name} differs from the source: {stale}")
    log.info("Dataset %s matches the source", name)


def inventory(spark: SparkSession, args: Namespace) -> None:
    """print what earlier loads have left in a destination, without reading the source"""
    if args.catalog == SESSION_CATALOG:
        issues = read_stored_issues(spark, args.location, args.table)
        report = issues.groupBy("dataset", "project_code").count()
    else:
        report = build_load_status_report(spark, args.catalog, args.prefix, args.table)
    for row in report.orderBy(report.columns).toLocalIterator():
        print(*row, sep="\t")


def share(spark: SparkSession, args: Namespace) -> None:
    """publish the history without restricted issues and free text, and with users pseudonymised"""
    secret = Path(args.secret_file).read_text(encoding="utf-8").strip()
    publish_shared_issues(
        _build_tracker(spark, args), secret, _build_dataset(spark, args)
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """insert, rewrite and delete the changed issues of a nested export of all projects"""
    upsert_export(
        _build_tracker(spark, args),
        KeyedTable(_build_dataset(spark, args), args.table),
        args.since,
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """fold the changes that refresh or follow have added to a table into its base"""
    LayeredTable(_build_dataset(spark, args), args.table).compact()


def refresh_project(spark: SparkSession, args: Namespace) -> None:
    """replace one project's rows in a nested export that projects share"""
    export = export_project(spark, _build_tracker(spark, args), args.project_key)
    SharedExport(_build_dataset(spark, args), args.table).replace_project(
        args.project_key, export
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """keep a live table current from arriving Parquet files"""
    if args.database:
        raise ValueError(
            "a database is read only once, so a stream needs another source"
        )
    live = LIVE_TABLES[args.name]
    arrivals = read_source_stream(
        spark, args.arrivals, live.follows, args.files_per_batch
    )
    tracker = _build_tracker(spark, args)
    dataset = _build_dataset(spark, args)
    live.start(
        arrivals, tracker, dataset, args.every, args.compact_every
    ).awaitTermination()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """load a source table from a text dump"""
    ingest_dump(args.dump, args.table, _build_dataset(spark, args), args.quarantine)


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """copy the source into folders by project, to export projects from one by one"""
    Snapshot.take(_build_tracker(spark, args), args.to)


def superseded(spark: SparkSession, args: Namespace) -> None:
    """print the folders of earlier loads that no table reads any more"""
    for folder in find_superseded_folders(
        spark, timedelta(days=args.min_age_days), args.location
    ):
        print(folder)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """store the source rows that no export holds, with the reason"""
    export_dropped_rows(spark, _build_tracker(spark, args), _build_dataset(spark, args))


def query(spark: SparkSession, args: Namespace) -> None:
    """store an export, check, report or prediction as a table of its name"""
    run = QUERIES[args.name]
    rows = run(spark, _build_tracker(spark, args), **_parse_kwargs(run, args.set))
    log.info(
        "Rows stored: %s", _build_dataset(spark, args).replace_tables({args.name: rows})
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="ticketmill", description=__doc__)
    levels = ["DEBUG", "INFO", "WARNING", "ERROR"]
    parser.add_argument("--log-level", type=str.upper, choices=levels, default="INFO")
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *groups: Callable, epilog: str | None = None
    ) -> Callable:
        sub = commands.add_parser(
            run.__name__.replace("_", "-"),
            help=run.__doc__,
            description=run.__doc__,
            epilog=epilog,
            formatter_class=RawDescriptionHelpFormatter,
        )
        sub.set_defaults(run=run)
        for add_group in groups:
            add_group(sub)
        return sub.add_argument

    option = command(load, _source, _project, _project_target, _table)
    option(
        "--query-file",
        help="a saved SQL file to export instead of the standard columns",
    )
    option(
        "--max-nesting", type=int, default=MAX_NESTING, help="levels of child tables"
    )

    command(load_nested, _source, _project, _target, _table)

    option = command(load_query, _project, _project_target, _table)
    option(
        "--database",
        required=True,
        metavar="FILE",
        help="a JSON file with the database's url",
    )
    option("--query-file", required=True, help="a query with %%s for the project key")
    option(
        "--json-columns",
        nargs="*",
        help="default: those called like the standard lists",
    )
    option(
        "--max-nesting", type=int, default=MAX_NESTING, help="levels of child tables"
    )

    option = command(load_all, _source, _warehouse, _table)
    option(
        "--prefix",
        default=DATASET_PREFIX,
        help="goes before each key to name its dataset",
    )

    command(verify, _source, _project, _project_target, _table)

    option = command(inventory, _warehouse, _table)
    option(
        "--prefix",
        default=DATASET_PREFIX,
        help="starts the names of a connector's datasets",
    )

    option = command(share, _source, _target)
    option(
        "--secret-file",
        required=True,
        help="holds the secret from which pseudonyms derive",
    )

    option = command(refresh, _source, _target, _table)
    option(
        "--since",
        type=datetime.fromisoformat,
        required=True,
        help="the last export's time",
    )

    command(compact, _target, _table)

    command(refresh_project, _source, _project, _target, _table)

    contents = {name: live.rows for name, live in LIVE_TABLES.items()}
    option = command(follow, _source, _target, epilog=_format_function_help(contents))
    option("name", choices=LIVE_TABLES)
    option("--arrivals", required=True, help="the folder in which new rows land")
    option("--every", help="an interval such as '1 minute'; default: catch up and stop")
    option("--files-per-batch", type=int)
    option("--compact-every", type=int, metavar="BATCHES", help="default: never")

    option = command(ingest, _target)
    option("table", choices=SCHEMAS)
    option("--dump", required=True, help="the dump's file or folder")
    option("--quarantine", required=True, help="the folder for malformed records")

    option = command(snapshot, _source)
    option("--to", required=True, help="a new folder")

    option = command(superseded, _location)
    option("--min-age-days", type=float, default=7, help="default: %(default)s")

    command(quarantine, _source, _target)

    option = command(query, _source, _target, epilog=_format_function_help(QUERIES))
    option("name", choices=QUERIES, metavar="name", help="one of those below")
    option(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a query's parameter",
    )
    return parser


def _format_function_help(functions: Mapping[str, Callable]) -> str:
    """Each name with its settable parameters and the first line of its docstring."""
    lines = []
    for name, function in functions.items():
        parameters = [
            f"[{key}={value}]" for key, value in _get_param_defaults(function).items()
        ]
        lines += [
            " ".join([name, *parameters]),
            f"    {inspect.getdoc(function).splitlines()[0]}",
        ]
    return "\n".join(lines).replace("``", "")


def _source(parser: ArgumentParser) -> None:
    option = parser.add_mutually_exclusive_group(required=True).add_argument
    option("--source", help="a folder with one <table>.parquet per table")
    option("--source-dataset", help="a catalog database with the tables")
    option("--source-snapshot", help="a folder that the command snapshot filled")
    option(
        "--database",
        metavar="FILE",
        help="a JSON file with the url of the tracker's database",
    )


def _project(parser: ArgumentParser) -> None:
    parser.add_argument("--project-key", required=True, help="matched exactly")


def _table(parser: ArgumentParser) -> None:
    parser.add_argument("--table", default=PARENT_TABLE, help="default: %(default)s")


def _target(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--dataset", required=required, help="created when absent")
    _warehouse(parser)


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("--catalog", help="default: the session's current one")
    _location(parser)


def _location(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--location", help="the folder of the datasets; default: Spark's warehouse"
    )


def _project_target(parser: ArgumentParser) -> None:
    _target(parser, required=False)
    parser.add_argument(
        "--prefix", default=DATASET_PREFIX, help="starts the default dataset name"
    )


def _build_tracker(spark: SparkSession, args: Namespace) -> Tracker:
    if args.database:
        return _load_database_config(args).tracker(
            spark, getattr(args, "project_key", None)
        )
    if args.source_dataset:
        catalog, _, name = args.source_dataset.rpartition(".")
        return Tracker.from_catalog(
            spark, Dataset(spark, name, catalog or None).namespace
        )
    if args.source_snapshot:
        return Snapshot(spark, args.source_snapshot)
    return Tracker.from_parquet(spark, args.source)


def _load_database_config(args: Namespace) -> Database:
    """From a file rather than an option, because a command line is no place for a password."""
    return Database(**json.loads(Path(args.database).read_text(encoding="utf-8")))


def _build_dataset(spark: SparkSession, args: Namespace) -> Dataset:
    return Dataset(spark, args.dataset, args.catalog, args.location)


def _parse_kwargs(run: Callable, settings: Sequence[str]) -> dict[str, object]:
    """``NAME=VALUE`` texts as keyword arguments, each of the type of that parameter's default."""
    defaults, keywords = _get_param_defaults(run), {}
    for name, _, text in (setting.partition("=") for setting in settings):
        if name not in defaults:
            raise ValueError(
                f"{run.__name__} has no parameter {name}, only {list(defaults)}"
            )
        keywords[name] = PARAM_PARSERS[type(defaults[name])](text)
    return keywords


def _get_param_defaults(run: Callable) -> dict[str, object]:
    parameters = inspect.signature(run).parameters.values()
    return {p.name: p.default for p in parameters if type(p.default) in PARAM_PARSERS}
