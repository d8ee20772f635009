"""Entry points that run the listings on a folder of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_json

from martkit.functions import sql
from martkit.functions.aggregates import count_where, rounded_mean, row_count
from martkit.functions.json import json_value
from martkit.functions.scalars import pretty_size, refresh_timestamp, to_row_count
from martkit.operators.relational import top_k, upsert
from martkit.plans import AS_OF
from martkit.plans.catalog import artifacts, physical
from martkit.plans.catalog.physical import TABLE, VIEW, DatabaseMetadata, ScanSettings
from martkit.plans.catalog.queries import named_relations
from martkit.plans.catalog.storage import with_sizes
from martkit.plans.flights.models import (
    ACTIVE_STATUSES,
    DELAY_COLUMN,
    daily_stats,
    sort_for_reporting,
)
from martkit.plans.flights.queries import read_staged
from martkit.sources.tables import read_source
from martkit.sources.warehouse import Warehouse

_DEPARTURE_TIMES = ("scheduled_departure", "actual_departure")


def source_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `flights` source table with its declared schema."""
    return read_source(spark, folder, "flights")


def staging_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the staged flights to a snapshot table and read them back."""
    staged_df = read_staged(spark, folder)
    return Warehouse.scratch(spark).replace(
        "public_staging.stg_flights_snapshot", staged_df
    )


def active_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each flight has an active status."""
    is_active_sql = f"{sql.in_set_flag('status', ACTIVE_STATUSES)} AS is_active"
    return source_flights(spark, folder).selectExpr(
        "flight_id", "status", is_active_sql
    )


def late_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag flights known to have departed late. The flag is null, not false, until departure."""
    is_late_sql = sql.when_not_null(
        "actual_departure", "(actual_departure > scheduled_departure) <=> true"
    )
    return source_flights(spark, folder).selectExpr(
        "flight_id", f"{is_late_sql} AS left_late"
    )


def local_dates(
    spark: SparkSession, folder: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Return the local date of each scheduled departure in time zone `zone`."""
    date_sql = f"{sql.local_date('scheduled_departure', zone)} AS flight_date"
    return source_flights(spark, folder).selectExpr(
        "flight_id", "scheduled_departure", date_sql
    )


def local_hours(
    spark: SparkSession, folder: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Return the local hour of each scheduled departure in time zone `zone`."""
    hour_sql = f"{sql.local_hour('scheduled_departure', zone)} AS departure_hour"
    return source_flights(spark, folder).selectExpr(
        "flight_id", "scheduled_departure", hour_sql
    )


def precise_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each flight's departure delay in minutes, to six decimal places."""
    delay_sql = sql.to_decimal(sql.elapsed_minutes(*_DEPARTURE_TIMES, scale=6), 18, 6)
    return source_flights(spark, folder).selectExpr(
        "flight_id", f"{delay_sql} AS delay_minutes"
    )


def rounded_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Return each departure delay in microseconds and as the rounded minutes the models use."""
    micros_sql = sql.elapsed_micros(*_DEPARTURE_TIMES)
    minutes_sql = sql.to_decimal(
        f"CAST({micros_sql} AS DECIMAL(20, 0)) / {sql.MICROS_PER_MINUTE}"
    )
    select_exprs = [
        "flight_id",
        f"{micros_sql} AS delay_micros",
        f"{minutes_sql} AS {DELAY_COLUMN}",
    ]
    return source_flights(spark, folder).selectExpr(*select_exprs)


def flights_per_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count flights by raw status value, including null."""
    return (
        source_flights(spark, folder)
        .groupBy("status")
        .agg(row_count().alias("flight_count"))
    )


def stamped_status_counts(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Return `flights_per_status` with a constant `refreshed_at` timestamp for snapshotting."""
    return flights_per_status(spark, folder).withColumn(
        "refreshed_at", refresh_timestamp(at)
    )


def active_flights_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Count active flights per route."""
    active_count = count_where("is_active").alias("active_count")
    return read_staged(spark, folder).groupBy("route_no").agg(active_count)


def mean_active_delay_per_route(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean delay of active flights per route."""
    avg_delay = rounded_mean(DELAY_COLUMN, where=col("is_active")).alias(
        "avg_delay_min"
    )
    return read_staged(spark, folder).groupBy("route_no").agg(avg_delay)


def worst_delay_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the maximum delay per day."""
    max_delay = F.max(DELAY_COLUMN).alias("max_delay_min")
    return read_staged(spark, folder).groupBy("flight_date").agg(max_delay)


def mart_in_reporting_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily mart sorted by date and then count, both descending."""
    return sort_for_reporting(daily_stats(read_staged(spark, folder)))


def delivery_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the UTC date on which each run event was received, as a string."""
    run_date_sql = f"{sql.run_date('received_at')} AS run_date"
    return read_source(spark, folder, "run_events").selectExpr(
        "delivery_id", run_date_sql
    )


def emails_as_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each user's email address as a JSON string."""
    email_json = to_json(json_value(col("email"))).alias("email_json")
    return read_source(spark, folder, "catalog_users").select("email", email_json)


def scanned_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the schemas that match the default scan patterns."""
    return DatabaseMetadata.read(spark, folder).scanned_schemas(ScanSettings())


def relation_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return the database, schema and table name of each relation with a known namespace."""
    columns = ["relation_id", "database_name", "schema_name", "table_name", "kind"]
    return named_relations(spark, folder).select(*columns)


def user_tables_and_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables and views outside the system schemas."""
    user_relations_df = physical.filter_relations(
        named_relations(spark, folder), [TABLE, VIEW]
    )
    return user_relations_df.select("relation_id", "fqn", "kind")


def file_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each storage file with its human-readable size."""
    files_df = read_source(spark, folder, "relation_files")
    return files_df.withColumn("size", pretty_size(col("file_bytes")))


def row_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each relation's estimated row count as an integer."""
    estimated_rows = to_row_count(col("est_rows")).alias("est_rows")
    return read_source(spark, folder, "db_relations").select(
        "relation_id", estimated_rows
    )


def largest_tables_overall(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return the `k` largest user tables across all databases."""
    tables_df = physical.filter_relations(named_relations(spark, folder), [TABLE])
    table_sizes_df = with_sizes(tables_df, read_source(spark, folder, "relation_files"))
    largest_df = top_k(table_sizes_df, "total_bytes", k, tie_break=["relation_id"])
    return largest_df.select(
        "fqn", "total_bytes", pretty_size(col("total_bytes")).alias("size")
    )


def declared_and_built_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the documented and built columns of each model and source in the artifacts."""
    manifests_df, catalogs_df = artifacts.read_parsed_artifacts(spark, folder)
    join_keys = ["project_name", "node_id"]
    column_count = expr("int(count(column_name)) AS built_columns")
    built_counts_df = (
        artifacts.extract_catalog_columns(catalogs_df)
        .groupBy(*join_keys)
        .agg(column_count)
    )
    return (
        artifacts.flatten_nodes(artifacts.extract_manifest_nodes(manifests_df))
        .join(built_counts_df, join_keys, "left")
        .selectExpr(
            *join_keys,
            "fqn",
            "size(column_names) AS documented_columns",
            "built_columns",
        )
    )


def harvested_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the entities found by a scan, before they are merged into the catalog."""
    return physical.scan_entities(DatabaseMetadata.read(spark, folder), ScanSettings())


def upserted_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the catalog's physical fields after upserting the scanned entities."""
    scanned_df = harvested_entities(spark, folder)
    current_df = read_source(spark, folder, "catalog_entities").select(
        *scanned_df.columns
    )
    return upsert(current_df, scanned_df, ["fqn"])


def deletion_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each catalog entity's soft-delete flag after a scan."""
    metadata = DatabaseMetadata.read(spark, folder)
    settings = ScanSettings()
    flagged_df = physical.mark_deleted(
        read_source(spark, folder, "catalog_entities"),
        seen=metadata.scanned_relations(settings),
        swept_schemas=metadata.scanned_schemas(settings),
    )
    return flagged_df.select("fqn", "deleted")
