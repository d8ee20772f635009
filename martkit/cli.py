"""Run the warehouse's jobs from a shell or a scheduler.

The exit status is 0 for success, 1 if the job failed, 2 for wrong arguments and 3 if the job ran
but a data check did not pass.
"""

import inspect
import json
import logging
from argparse import (
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module
from pathlib import Path
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martkit import plans
from martkit.functions.json import allow_duplicate_keys
from martkit.operators.checks import BrokenChecksError
from martkit.plans.accounts import documents
from martkit.plans.catalog import docs, ingest, postgres
from martkit.plans.catalog.enrichment import DEFAULT_TAG_CLASSIFICATION
from martkit.plans.catalog.morning import run_daily_pipeline
from martkit.plans.catalog.physical import DatabaseMetadata, ScanSettings
from martkit.plans.dumps import inspection, restore
from martkit.plans.dumps.blocks import DumpText
from martkit.plans.dumps.constraints import check_constraints
from martkit.plans.dumps.restore_all import restore_all
from martkit.plans.flights import changes, quality, refresh, reports
from martkit.plans.flights.project import DATABASE, MART, SOURCE
from martkit.session import build_session
from martkit.sources.dump_files import by_file, by_folder, read_dump_files
from martkit.sources.jdbc import Database
from martkit.sources.tables import SCHEMAS, read_with_schema, read_source
from martkit.sources.warehouse import Warehouse
from martkit.streaming import flights as live_flights
from martkit.streaming import runs as live_runs
from martkit.streaming.runner import LiveTable, StreamRunner, read_source_stream

log = logging.getLogger(__name__)

SUCCEEDED, FAILED, CHECKS_FAILED = 0, 1, 3

_PROPERTIES_HELP = "a JSON file with the JDBC user, password and options"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martkit").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"martkit {args.command}")
    allow_duplicate_keys(spark)
    try:
        return args.run(spark, args) or SUCCEEDED
    except Exception as error:
        if isinstance(error, BrokenChecksError):
            error.report.show(truncate=False)
        log.exception("%s failed", args.command)
        return FAILED


def available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public reports in each plan's `queries` module, keyed by `package.function`."""
    queries = {}
    for package in iter_modules(plans.__path__):
        module = import_module(f"{plans.__name__}.{package.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_api = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if (
                is_public_api
                and inspect.signature(function).return_annotation is DataFrame
            ):
                queries[f"{package.name}.{name}"] = function
    return queries


def _preflight(spark: SparkSession, args: Namespace) -> None:
    """Inspect dump files without loading them."""
    _write_or_show(inspection.preflight(_dumps(spark, args)), args)


def _restore(spark: SparkSession, args: Namespace) -> int:
    """Restore dump files into typed tables, and optionally build the models on them."""
    warehouse = Warehouse(spark, args.warehouse)
    dumps = _dumps(spark, args)
    if args.all or args.by_database:
        report = restore_all(warehouse, dumps, args.by_database)
    else:
        report = restore.restore(warehouse, dumps)
    if not report.plain_dumps:
        return FAILED
    return _get_exit_code(refresh.refresh(warehouse)) if args.refresh else SUCCEEDED


def _check_dumps(spark: SparkSession, args: Namespace) -> int:
    """Validate each dump's rows against its declared key and not-null constraints."""
    report = check_constraints(Warehouse(spark, args.warehouse), _dumps(spark, args))
    _write_or_show(report.filter("NOT passed"), args)
    return _get_exit_code(report)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Copy a table from a relational database into the warehouse."""
    df = _build_database(spark, args).read_table(
        args.table, args.key, args.connections, args.then_by
    )
    Warehouse(spark, args.warehouse).replace(args.into, df)


def _refresh(spark: SparkSession, args: Namespace) -> int:
    """Build the staging view and the mart, then check and document them."""
    warehouse = _warehouse(spark, args, SOURCE.table, "flights")
    return _get_exit_code(
        refresh.refresh(warehouse, args.layers, args.at, args.zone, args.database)
    )


def _morning(spark: SparkSession, args: Namespace) -> int:
    """Refresh the models, then catalog them with their owners and lineage."""
    warehouse = _warehouse(spark, args, SOURCE.table, "flights")
    status = run_daily_pipeline(
        warehouse, args.at, args.zone, args.database
    ).exit_status
    return status or _get_exit_code(warehouse.read(refresh.CHECK_RESULTS_TABLE))


def _apply_updates(spark: SparkSession, args: Namespace) -> None:
    """Merge a change feed into the flights table, and refresh the affected days in the mart."""
    updates_df = read_with_schema(spark, args.updates, SCHEMAS["flight_updates"])
    warehouse = _warehouse(spark, args, SOURCE.table, "flights")
    changes.apply_updates(warehouse, updates_df, args.at, args.zone)


def _quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the flights into a clean table and a quarantine table."""
    warehouse = _warehouse(spark, args, SOURCE.table, "flights")
    quality.quarantine_flights(warehouse, warehouse.read(SOURCE.table))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the mart to files sorted for reporting, and print the output path."""
    warehouse = Warehouse(spark, args.warehouse)
    reports.export_mart(warehouse, warehouse.read(MART.table))
    print(warehouse.location(reports.MART_EXPORT))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Replace the copy of the mart in a relational database."""
    mart_df = Warehouse(spark, args.warehouse).read(MART.table)
    _build_database(spark, args).replace_table(args.table, mart_df, args.connections)


def _sync_catalog(spark: SparkSession, args: Namespace) -> int:
    """Ingest database metadata, model artifacts or both into the catalog."""
    if not (args.metadata or args.url or args.artifacts):
        raise ValueError("give --metadata or --url, --artifacts, or both")
    metadata = artifact_settings = None
    if args.metadata:
        metadata = DatabaseMetadata.read(spark, args.metadata)
    elif args.url:
        metadata = postgres.read_metadata(_build_database(spark, args), args.database)
    if args.artifacts:
        artifact_settings = ingest.ArtifactSettings(
            args.artifacts,
            args.classification,
            args.overwrite,
            args.service,
            args.project,
            args.column_lineage,
        )
    scan_settings = ScanSettings(
        args.service, args.schemas, args.kinds, args.mark_deleted
    )
    warehouse = _warehouse(spark, args, ingest.ENTITIES_TABLE, "catalog_entities")
    return ingest.sync_catalog(
        warehouse, metadata, scan_settings, artifact_settings
    ).exit_status


def _generate_docs(spark: SparkSession, args: Namespace) -> None:
    """Write each model project's catalog document, and print the output path."""
    nodes_df = read_source(spark, args.sources, "model_nodes")
    metadata = DatabaseMetadata.read(spark, args.sources)
    print(
        docs.generate_docs(
            Warehouse(spark, args.warehouse), nodes_df, metadata, args.service
        )
    )


def _reset_passwords(spark: SparkSession, args: Namespace) -> None:
    """Lock accounts until their owners set a new password, and show the affected accounts."""
    warehouse = _warehouse(spark, args, documents.ACCOUNTS, "catalog_users")
    email_filter = col("email").startswith(args.email_prefix)
    _write_or_show(
        documents.reset_passwords(warehouse, email_filter, lit(documents.RESET_MARKER)),
        args,
    )


def _observed_lineage(runner: StreamRunner, deliveries: DataFrame) -> LiveTable:
    entities_df = runner.warehouse.read(ingest.ENTITIES_TABLE)
    return live_runs.maintain_observed_lineage(runner, deliveries, entities_df)


# Maps each stream name to its source table and the function that starts it.
STREAMS = {
    "staged-flights": ("flights", live_flights.keep_staged_flights),
    "daily-stats": ("flights", live_flights.keep_daily_stats),
    "flight-checks": ("flights", live_flights.keep_check_report),
    "flight-state": ("flight_updates", live_flights.keep_flight_state),
    "run-events": ("run_events", live_runs.keep_events),
    "runs": ("run_events", live_runs.keep_runs),
    "hourly-outcomes": ("run_events", live_runs.keep_hourly_outcomes),
    "overdue-runs": ("run_events", live_runs.keep_overdue_runs),
    "observed-lineage": ("run_events", _observed_lineage),
}


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from the Parquet files that arrive in a folder."""
    source, start_stream = STREAMS[args.name]
    runner = StreamRunner(Warehouse(spark, args.warehouse), args.interval)
    start_stream(
        runner, read_source_stream(spark, args.feed, source, args.files_per_batch)
    ).wait()


def _report(spark: SparkSession, args: Namespace) -> None:
    """Run one report on a folder of source tables."""
    _write_or_show(available_reports()[args.name](spark, args.sources), args)


def _format_report_list() -> str:
    summaries = {
        name: query.__doc__.splitlines()[0]
        for name, query in available_reports().items()
    }
    return "reports:\n" + "\n".join(
        f"  {name}\n      {text}" for name, text in summaries.items()
    )


def _warehouse(
    spark: SparkSession, args: Namespace, table: str, source: str
) -> Warehouse:
    """The warehouse, in which `table` starts as `--start-from` if it has never been stored."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.start_from:
        warehouse.attach(table, args.start_from, SCHEMAS[source])
    return warehouse


def _dumps(spark: SparkSession, args: Namespace) -> DumpText:
    return DumpText(
        read_dump_files(spark, args.dumps, by_folder if args.in_parts else by_file)
    )


def _build_database(spark: SparkSession, args: Namespace) -> Database:
    properties = (
        json.loads(Path(args.properties).read_text()) if args.properties else {}
    )
    return Database(spark, args.url, properties)


def _get_exit_code(check_report: DataFrame) -> int:
    return SUCCEEDED if check_report.filter("NOT passed").isEmpty() else CHECKS_FAILED


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("martkit", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *shared_options: Callable, **kwargs: object
    ) -> Callable:
        """Register a subcommand with shared options, and return its `add_argument` method."""
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        for add_options in shared_options:
            add_options(subparser)
        return subparser.add_argument

    add_command("preflight", _preflight, _dump_options, _output_option)

    add_arg = add_command("restore", _restore, _dump_options, _warehouse_option)
    add_arg(
        "--all", action="store_true", help="load every table, as the dumps define it"
    )
    add_arg(
        "--by-database",
        action="store_true",
        help="like --all, but keep databases apart",
    )
    add_arg("--refresh", action="store_true", help="then build and check the models")

    add_command(
        "check-dumps", _check_dumps, _dump_options, _warehouse_option, _output_option
    )

    add_arg = add_command("extract", _extract, _warehouse_option, _database_options)
    add_arg("--key", help="an integer column by which to split the read")
    add_arg("--then-by", help="a second one, for the rows of a very common or null key")
    add_arg("--into", default=SOURCE.table, help="the warehouse table to replace")

    add_arg = add_command(
        "refresh", _refresh, _warehouse_option, _start_option, _time_options
    )
    add_arg("--layers", nargs="+", choices=refresh.LAYERS, default=refresh.LAYERS)
    add_arg(
        "--database", default=DATABASE, help="the database name in the documentation"
    )

    add_arg = add_command(
        "morning", _morning, _warehouse_option, _start_option, _time_options
    )
    add_arg("--database", default=DATABASE, help="the database name in the catalog")

    add_arg = add_command(
        "apply-updates", _apply_updates, _warehouse_option, _start_option, _time_options
    )
    add_arg("updates", help="Parquet with the flight changes")

    add_command("quarantine", _quarantine, _warehouse_option, _start_option)
    add_command("export", _export, _warehouse_option)
    add_command("publish", _publish, _warehouse_option, _database_options)

    scan_defaults = ScanSettings()
    add_arg = add_command(
        "sync-catalog", _sync_catalog, _warehouse_option, _start_option
    )
    add_arg("--metadata", help="a folder with db_schemas, db_relations and db_columns")
    add_arg(
        "--url", help="instead of that, the JDBC URL of a PostgreSQL database to scan"
    )
    add_arg("--properties", help=_PROPERTIES_HELP)
    add_arg("--database", default=DATABASE, help="that database's name in the catalog")
    add_arg(
        "--artifacts",
        help="a folder with manifests/ and catalogs/, or with a manifest.json",
    )
    add_arg(
        "--project", help="whose manifest.json that is, if it does not say so itself"
    )
    add_arg(
        "--column-lineage",
        action="store_true",
        help="also trace columns through the SQL",
    )
    add_arg(
        "--service", default=scan_defaults.service, help="what table names start with"
    )
    add_arg(
        "--schemas",
        nargs="+",
        default=scan_defaults.schema_patterns,
        help="regular expressions",
    )
    add_arg(
        "--kinds",
        nargs="+",
        default=scan_defaults.kinds,
        help="r for tables, v for views",
    )
    add_arg(
        "--mark-deleted",
        action=BooleanOptionalAction,
        default=scan_defaults.mark_deleted,
    )
    add_arg(
        "--classification",
        default=DEFAULT_TAG_CLASSIFICATION,
        help="what tags are filed under",
    )
    add_arg(
        "--overwrite",
        action=BooleanOptionalAction,
        default=True,
        help="replace descriptions",
    )

    add_arg = add_command("generate-docs", _generate_docs, _warehouse_option)
    add_arg("sources", help="a folder with model_nodes and the three metadata tables")
    add_arg(
        "--service", default=scan_defaults.service, help="what table names start with"
    )

    add_arg = add_command(
        "reset-passwords",
        _reset_passwords,
        _warehouse_option,
        _start_option,
        _output_option,
    )
    add_arg("--email-prefix", default=documents.ADMIN_PREFIX)

    add_arg = add_command("stream", _stream, _warehouse_option)
    add_arg("name", choices=STREAMS)
    add_arg("feed", help="the folder in which files arrive")
    add_arg(
        "--interval",
        help="such as '1 minute'; without it, stop once the feed is drained",
    )
    add_arg("--files-per-batch", type=int, default=1_000)

    help_kwargs = {
        "epilog": _format_report_list(),
        "formatter_class": RawDescriptionHelpFormatter,
    }
    add_arg = add_command("report", _report, _output_option, **help_kwargs)
    add_arg(
        "name",
        choices=available_reports(),
        metavar="name",
        help="one of the reports below",
    )
    add_arg("sources", help="a folder of source tables")
    return parser


def _warehouse_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )


def _start_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start-from", help="Parquet to use while the warehouse lacks the input"
    )


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a new folder for all rows; without it, some are shown"
    )


def _dump_options(parser: ArgumentParser) -> None:
    parser.add_argument("dumps", help="a dump file, or a folder of them")
    parser.add_argument(
        "--in-parts", action="store_true", help="a folder's files are one dump"
    )


def _time_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--zone", default="UTC", help="the time zone of the mart's days"
    )
    parser.add_argument(
        "--at", type=datetime.fromisoformat, help="the time to stamp rows with"
    )


def _database_options(parser: ArgumentParser) -> None:
    parser.add_argument("url", help="a JDBC URL")
    parser.add_argument("table", help="the table in that database")
    parser.add_argument("--properties", help=_PROPERTIES_HELP)
    parser.add_argument("--connections", type=int, default=8)
