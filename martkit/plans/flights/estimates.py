"""Approximate reports that shuffle sketches instead of rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from martkit.functions.aggregates import row_count
from martkit.operators.sketches import (
    distinct_sketch,
    frequent_values,
    merged_distinct_count,
)
from martkit.plans.flights.models import DELAY_COLUMN
from martkit.sources.warehouse import Warehouse

ROUTE_SUMMARIES_TABLE = "public_marts.daily_route_summaries"
PERCENTILES = (50, 90, 99)


def find_frequent_routes(flights: DataFrame, min_share: float = 1 / 500) -> DataFrame:
    """Return the routes with at least `min_share` of all flights.

    The result may include false positives just below the threshold.
    """
    frequent_routes = frequent_values(flights, col("route_no"), min_share)
    return frequent_routes.withColumnRenamed("value", "route_no")


def estimate_delay_percentiles(staged: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate delay percentiles per route.

    Each estimate is an observed delay with a relative rank error of at most 1/`accuracy`.
    """
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    percentile_exprs = [
        f"found[{i}] AS p{percentile}_delay_min"
        for i, percentile in enumerate(PERCENTILES)
    ]
    return (
        staged.dropna(subset=["scheduled_departure", "actual_departure"])
        .groupBy("route_no")
        .agg(
            row_count().alias("delay_count"),
            percentile_approx(DELAY_COLUMN, quantiles, accuracy).alias("found"),
        )
        .selectExpr("route_no", "delay_count", *percentile_exprs)
    )


def write_route_summaries(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Write one row per day with its flight count and a distinct-count sketch of its routes."""
    summaries = (
        staged.filter("flight_date IS NOT NULL")
        .groupBy("flight_date")
        .agg(
            row_count().alias("flight_count"),
            distinct_sketch("route_no").alias("routes"),
        )
    )
    return warehouse.replace(ROUTE_SUMMARIES_TABLE, summaries)


def estimate_routes_per_period(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries to flight and approximate route counts per day, month and year."""
    periods_expr = """stack(3,
        'day', flight_date,
        'month', trunc(flight_date, 'month'),
        'year', trunc(flight_date, 'year')) AS (grain, period_start)"""
    return (
        summaries.selectExpr(periods_expr, "flight_count", "routes")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("flight_count").alias("flight_count"),
            merged_distinct_count("routes").alias("approx_routes"),
        )
    )
