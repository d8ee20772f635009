"""The flight staging model and daily mart. Both also support streaming DataFrames."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martkit.functions import sql
from martkit.functions.aggregates import count_where, rounded_mean, row_count
from martkit.functions.scalars import refresh_timestamp
from martkit.operators.relational import sort_desc
from martkit.sources.tables import FLIGHT_COLUMNS

# The statuses that count as active. Note that Delayed is excluded.
ACTIVE_STATUSES = ("Arrived", "Departed", "On Time", "Boarding", "Scheduled")
IS_CANCELLED = "status <=> 'Cancelled'"
DELAY_COLUMN = "departure_delay_min"


def build_staging_columns(
    zone: str = "UTC", active: Sequence[str] = ACTIVE_STATUSES
) -> list[str]:
    """Build the staging model's SQL select list over the flight columns."""
    delay_expr = sql.to_decimal(
        sql.elapsed_minutes("scheduled_departure", "actual_departure")
    )
    return [
        *FLIGHT_COLUMNS,
        f"{sql.local_date('scheduled_departure', zone)} AS flight_date",
        f"{sql.local_hour('scheduled_departure', zone)} AS departure_hour",
        f"{delay_expr} AS {DELAY_COLUMN}",
        f"{sql.in_set_flag('status', active)} AS is_active",
    ]


def build_staging_query(source_table: str, zone: str = "UTC") -> str:
    """Build the staging model's SQL query over `source_table`."""
    return f"SELECT {', '.join(build_staging_columns(zone))} FROM {source_table}"


def build_mart_query(staging_table: str) -> str:
    """Build the SQL equivalent of `daily_flight_stats` over `staging_table`, for documentation."""
    return f"""SELECT flight_date, status, count(*) AS flight_count,
    count_if(is_active) AS active_count,
    CAST(round(try_divide(sum({DELAY_COLUMN}), count({DELAY_COLUMN})), 1) AS DECIMAL(8, 1)) AS avg_delay_min,
    max({DELAY_COLUMN}) AS max_delay_min, current_timestamp() AS refreshed_at
FROM {staging_table} GROUP BY flight_date, status"""


def stage_flights(
    flights: DataFrame, zone: str = "UTC", active: Sequence[str] = ACTIVE_STATUSES
) -> DataFrame:
    """Add each flight's scheduled date and hour in `zone`, departure delay and `is_active` flag.

    No rows are filtered or cleaned. A flight that has not departed has a null delay, not zero.
    """
    return flights.selectExpr(*build_staging_columns(zone, active))


def build_traffic_measures() -> list[Column]:
    """Build the mart's aggregate expressions, for use with any grouping of staged flights."""
    return [
        row_count().alias("flight_count"),
        count_where("is_active").alias("active_count"),
        rounded_mean(DELAY_COLUMN).alias("avg_delay_min"),
        F.max(DELAY_COLUMN).alias("max_delay_min"),
    ]


def daily_stats(staged: DataFrame) -> DataFrame:
    """Aggregate counts and delays per observed date and status. Null keys form their own groups."""
    return staged.groupBy("flight_date", "status").agg(*build_traffic_measures())


def daily_flight_stats(
    staged: DataFrame, refreshed_at: datetime | None = None
) -> DataFrame:
    """Build the mart: `daily_stats` plus the run's `refreshed_at` timestamp."""
    return daily_stats(staged).withColumn(
        "refreshed_at", refresh_timestamp(refreshed_at)
    )


def sort_for_reporting(mart: DataFrame) -> DataFrame:
    """Sort by date, then flight count, both descending. Null dates come first for visibility."""
    return sort_desc(mart, "flight_date", "flight_count", tie_break=["status"])
