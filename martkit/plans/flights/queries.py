"""Entry points that run the flight jobs and reports on a folder of source tables.

Jobs that write tables use a scratch warehouse and return the data they wrote.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.checks import run_checks
from martkit.operators.sketches import profile_columns
from martkit.plans import AS_OF
from martkit.plans.flights import changes, estimates, models, quality, refresh, reports
from martkit.sources.tables import read_source
from martkit.sources.warehouse import Warehouse


def read_staged(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Read the folder's flights and apply the staging model without publishing it."""
    return models.stage_flights(read_source(spark, folder, "flights"), zone)


def build_local_daily_mart(
    spark: SparkSession, folder: str, zone: str = "Europe/Berlin"
) -> DataFrame:
    """Build the daily mart using calendar days in the given reporting time zone."""
    return models.daily_stats(read_staged(spark, folder, zone))


def export_daily_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Export the mart as numbered rows in reporting order."""
    mart = models.daily_stats(read_staged(spark, folder))
    return reports.export_mart(Warehouse.scratch(spark), mart)


def incomplete_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flights that fail a not-null check."""
    return quality.find_incomplete_flights(read_source(spark, folder, "flights"))


def repeated_flight_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the flight ids that fail the uniqueness check."""
    return quality.find_duplicate_flight_ids(read_source(spark, folder, "flights"))


def split_clean_and_quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Split the flights into a clean table and a quarantine table."""
    flights = read_source(spark, folder, "flights")
    return quality.quarantine_flights(Warehouse.scratch(spark), flights)


def run_consistency_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the flights with an unknown status or inconsistent timestamps."""
    return quality.check_consistency(read_source(spark, folder, "flights"))


def run_daily_volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each day's flight count for volume anomalies."""
    return quality.check_daily_volume(read_staged(spark, folder))


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each flight's status history, with one row per validity period."""
    return changes.build_status_history(read_source(spark, folder, "flight_updates"))


def compute_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic and delays by weekday and hour."""
    return reports.hourly_profile(read_staged(spark, folder))


def compute_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic and delays by month and status, with subtotals."""
    return reports.monthly_rollup(read_staged(spark, folder))


def route_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic, cancellations and delays by route."""
    return reports.route_stats(read_staged(spark, folder))


def compute_route_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling seven-day traffic and delays for each route."""
    return reports.route_weekly_trend(read_staged(spark, folder))


def most_delayed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most delayed departures of each day."""
    return reports.get_most_delayed_flights(read_staged(spark, folder))


def profile_flight_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute null counts and approximate distinct counts for each flight column."""
    return profile_columns(read_source(spark, folder, "flights"))


def busy_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the routes that account for a large share of all flights, with estimated counts."""
    return estimates.find_frequent_routes(read_source(spark, folder, "flights"))


def delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile delay for each route."""
    return estimates.estimate_delay_percentiles(read_staged(spark, folder))


def routes_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """Write daily route summaries and use them to estimate routes per day, month and year."""
    staged = read_staged(spark, folder)
    summaries = estimates.write_route_summaries(Warehouse.scratch(spark), staged)
    return estimates.estimate_routes_per_period(summaries)
