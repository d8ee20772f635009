"""Flight data quality diagnostics that go beyond the declared checks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, sequence, sort_array, weekday

from martkit.functions.aggregates import row_count
from martkit.operators.checks import (
    count_rule_failures,
    find_duplicate_keys,
    find_null_rows,
)
from martkit.operators.skew import lookup_join
from martkit.plans.flights.project import REQUIRED_STAGING_COLUMNS
from martkit.scratch import checkpoint, scratch_table
from martkit.session import overridden
from martkit.sources.tables import FLIGHT_COLUMNS
from martkit.sources.warehouse import Warehouse

VALIDATED_FLIGHTS_TABLE = "audit.judged_flights"
CLEAN_FLIGHTS_TABLE = "public_staging.clean_flights"
FLIGHT_QUARANTINE_TABLE = "quarantine.flights"

_DERIVED_COLUMN_SOURCES = {"flight_date": "scheduled_departure"}
_NOT_DEPARTED_STATUSES = "'Scheduled', 'On Time', 'Delayed', 'Boarding', 'Cancelled'"
_DEPARTED_STATUSES = "'Departed', 'Arrived'"

# Each predicate is true for rows that violate the rule. A null result is not a violation.
CONSISTENCY_RULES = {
    "unknown_status": f"status NOT IN ({_NOT_DEPARTED_STATUSES}, {_DEPARTED_STATUSES})",
    "scheduled_order": "scheduled_arrival <= scheduled_departure",
    "actual_order": "actual_arrival <= actual_departure",
    "missing_departure": f"status IN ({_DEPARTED_STATUSES}) AND actual_departure IS NULL",
    "missing_arrival": "status = 'Arrived' AND actual_arrival IS NULL",
    "unexpected_departure": f"status IN ({_NOT_DEPARTED_STATUSES}) AND actual_departure IS NOT NULL",
}


def find_incomplete_flights(flights: DataFrame) -> DataFrame:
    """Return the rows that fail the staging layer's not-null checks, once per null column.

    `flight_date` is checked through its source column, so the scan can skip files without nulls.
    """
    source_to_staging = {
        _DERIVED_COLUMN_SOURCES.get(name, name): name
        for name in REQUIRED_STAGING_COLUMNS
    }
    return find_null_rows(flights, list(source_to_staging)).replace(
        source_to_staging, subset="column_name"
    )


def find_duplicate_flight_ids(flights: DataFrame) -> DataFrame:
    """Return duplicate flight ids. `n_versions` is 1 for exact duplicates and higher for conflicts.

    The ids are found first by scanning only the key column, so only their rows are compared in full.
    """
    duplicate_ids = scratch_table(find_duplicate_keys(flights, ["flight_id"]))
    duplicate_rows = lookup_join(
        flights.select(*FLIGHT_COLUMNS), duplicate_ids, ["flight_id"], "inner"
    )
    versions = duplicate_rows.distinct()
    return versions.groupBy("flight_id", "n_records").agg(
        row_count().alias("n_versions")
    )


def check_consistency(flights: DataFrame) -> DataFrame:
    """Count the flights that violate each status and timestamp consistency rule."""
    return count_rule_failures(flights, CONSISTENCY_RULES)


def with_quarantine_reasons(flights: DataFrame) -> DataFrame:
    """Add `reasons`, the declared checks each row fails. All rows of a duplicate id are flagged."""
    duplicate_ids = scratch_table(find_duplicate_keys(flights, ["flight_id"]))
    reasons_expr = """array_compact(array(
        if(flight_id IS NULL, 'null_flight_id', NULL),
        if(n_records IS NOT NULL, 'duplicate_flight_id', NULL),
        if(scheduled_departure IS NULL, 'null_flight_date', NULL),
        if(status IS NULL, 'null_status', NULL))) AS reasons"""
    return lookup_join(flights, duplicate_ids, ["flight_id"]).selectExpr(
        *FLIGHT_COLUMNS, reasons_expr
    )


def quarantine_flights(warehouse: Warehouse, flights: DataFrame) -> DataFrame:
    """Overwrite the clean and quarantine tables and return their union with `accepted` and `reasons`.

    The tables are two partitions of a single write, so the flights are validated once and both
    tables always come from the same run.
    """
    validated = with_quarantine_reasons(flights)
    writer = validated.selectExpr(
        "*", "size(reasons) = 0 AS accepted"
    ).write.partitionBy("accepted")
    # Concurrent writers let each task keep both files open, avoiding a sort by partition column.
    with overridden(warehouse.spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        writer.parquet(output_path := warehouse.data_folder(VALIDATED_FLIGHTS_TABLE))
    clean = warehouse.adopt(
        CLEAN_FLIGHTS_TABLE,
        f"{output_path}/accepted=true",
        validated.drop("reasons").schema,
    )
    quarantined = warehouse.adopt(
        FLIGHT_QUARANTINE_TABLE, f"{output_path}/accepted=false", validated.schema
    )
    accepted = clean.selectExpr("*", "true AS accepted", "array() AS reasons")
    return accepted.unionByName(quarantined.selectExpr("*", "false AS accepted"))


def check_daily_volume(
    staged: DataFrame, min_ratio: float = 0.5, max_ratio: float = 1.5
) -> DataFrame:
    """Compare each calendar day's count with the median for that weekday over the prior four weeks.

    An empty, low or high day suggests a missed, partial or duplicate load. After the first
    aggregation there is only one row per day, regardless of the input size.
    """
    counts = checkpoint(
        staged.filter("flight_date IS NOT NULL").groupBy("flight_date").count()
    )
    date_range = counts.agg(
        sequence(F.min("flight_date"), F.max("flight_date")).alias("days")
    )
    daily_counts = (
        date_range.selectExpr("explode(days) AS flight_date")
        .join(counts, "flight_date", "left")
        .selectExpr("flight_date", "coalesce(count, 0) AS flight_count")
    )
    weekday_window = (
        Window.partitionBy(weekday("flight_date"))
        .orderBy("flight_date")
        .rowsBetween(-4, -1)
    )
    median_expr = "if(size(earlier) = 4, (earlier[1] + earlier[2]) / 2, NULL)"
    verdict_expr = f"""CASE
        WHEN flight_count = 0 THEN 'empty'
        WHEN flight_count < {min_ratio} * expected_count THEN 'low'
        WHEN flight_count > {max_ratio} * expected_count THEN 'high'
        ELSE 'ok' END AS verdict"""
    return (
        daily_counts.withColumn(
            "earlier", sort_array(collect_list("flight_count").over(weekday_window))
        )
        .withColumn("expected_count", expr(median_expr))
        .selectExpr("flight_date", "flight_count", "expected_count", verdict_expr)
    )
