"""The daily model run: publish staging, rebuild the mart, run checks and write documentation."""

import logging
from collections.abc import Collection
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit

from martkit.functions.aggregates import count_where
from martkit.operators.checks import READ_ERRORS, BrokenChecksError, run_checks
from martkit.plans.flights.models import (
    daily_flight_stats,
    build_mart_query,
    build_staging_query,
)
from martkit.plans.flights.project import (
    CHECKS,
    DATABASE,
    MART,
    MODELS,
    PROJECT_NAME,
    SOURCE,
    STAGING,
)
from martkit.sources.artifacts import write_project_artifacts
from martkit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LAYERS = ("staging", "marts")
CHECK_RESULTS_TABLE = "audit.check_results"
ARTIFACTS = f"artifacts.{PROJECT_NAME}"


def refresh(
    warehouse: Warehouse,
    layers: Collection[str] = LAYERS,
    refreshed_at: datetime | None = None,
    zone: str = "UTC",
    database: str = DATABASE,
) -> DataFrame:
    """Build `layers` from the warehouse's flights table and return the check report.

    Failed checks do not drop rows or roll back the build. If the build fails, the checks still run
    on the published relations and the build error is then re-raised, so that stale data cannot mask
    the failure. A check that cannot be executed also fails the job, after the other results are
    reported. `database` is the database name used in the generated documentation.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise ValueError(f"unknown layers: {', '.join(sorted(unknown_layers))}")
    try:
        warehouse.register(SOURCE.table)
        # Without a shared catalog, the view does not persist across sessions.
        if "staging" in layers or not warehouse.is_published(STAGING.table):
            publish_staging(warehouse, zone)
        if "marts" in layers:
            rebuild_mart(warehouse, refreshed_at)
    except Exception:
        with suppress(BrokenChecksError):
            _run_and_store_checks(
                warehouse,
                _load_published_relations(warehouse),
                mart_is_due="marts" in layers,
            )
        raise
    relations = _load_published_relations(warehouse)
    report = _run_and_store_checks(warehouse, relations, mart_is_due="marts" in layers)
    _write_documentation(warehouse, relations, database, zone)
    return report


def publish_staging(warehouse: Warehouse, zone: str = "UTC") -> DataFrame:
    """Publish the staging model as a view over the published flights table."""
    query = build_staging_query(warehouse.sql_name(SOURCE.table), zone)
    return warehouse.publish_view(STAGING.table, query)


def rebuild_mart(
    warehouse: Warehouse, refreshed_at: datetime | None = None
) -> DataFrame:
    """Fully rebuild the mart from the staging view. On failure, the existing mart is unchanged."""
    staged = warehouse.table(STAGING.table)
    return warehouse.replace(MART.table, daily_flight_stats(staged, refreshed_at))


def summarize_checks(report: DataFrame) -> DataFrame:
    """Summarize a check report by relation: materialization, row count, checks and failures."""
    storage_map_entries = [
        lit(value) for model in MODELS for value in (model.name, model.stored_as)
    ]
    stored_as = create_map(*storage_map_entries)[col("relation")].alias("stored_as")
    return report.groupBy("relation", stored_as).agg(
        F.max("row_count").alias("row_count"),
        count("failures").cast("int").alias("checks_run"),
        count_where("NOT passed").cast("int").alias("checks_failed"),
        F.sum("failures").alias("failures"),
    )


def _load_published_relations(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Load the readable relations. Checks on the others are later reported as unable to run."""
    relations = {}
    for model in MODELS:
        read_relation = warehouse.table if model.stored_as == "view" else warehouse.read
        try:
            relations[model.name] = read_relation(model.table)
        except READ_ERRORS as error:
            log.warning("%s is not available: %s", model.table, error)
    return relations


def _run_and_store_checks(
    warehouse: Warehouse, relations: dict[str, DataFrame], mart_is_due: bool
) -> DataFrame:
    """Run the checks, then write and log the results.

    Mart checks are skipped if the mart was not requested in this run and does not exist yet.
    """
    skip_mart_checks = (
        not mart_is_due and warehouse.folder(MART.table).current() is None
    )
    checks = [
        check
        for check in CHECKS
        if not (skip_mart_checks and check.relation == MART.name)
    ]
    try:
        return _write_check_report(
            warehouse, run_checks(warehouse.spark, relations, checks)
        )
    except BrokenChecksError as error:
        _write_check_report(warehouse, error.report)
        raise


def _write_check_report(warehouse: Warehouse, report: DataFrame) -> DataFrame:
    stored = warehouse.replace(CHECK_RESULTS_TABLE, report)
    for relation, column, check_name, failures, *_ in stored.take(len(CHECKS)):
        outcome = "could not run" if failures is None else f"{failures} failures"
        log.info("%s on %s.%s: %s", check_name, relation, column, outcome)
    return stored


def _write_documentation(
    warehouse: Warehouse, relations: dict[str, DataFrame], database: str, zone: str
) -> None:
    model_sql = {
        STAGING.name: build_staging_query(SOURCE.table, zone),
        MART.name: build_mart_query(STAGING.table),
    }
    schemas = {name: df.schema for name, df in relations.items()}
    location = warehouse.folder(ARTIFACTS).replace(
        lambda path: write_project_artifacts(
            warehouse.spark,
            path,
            PROJECT_NAME,
            database,
            MODELS,
            CHECKS,
            schemas,
            model_sql,
        )
    )
    log.info("documentation written to %s", location)
