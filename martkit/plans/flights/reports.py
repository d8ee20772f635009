"""Exact (non-approximate) reports over staged flights."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    expr,
    trunc,
    unix_date,
)

from martkit.functions.aggregates import count_where, rounded_ratio, row_count
from martkit.operators.medians import flag_median_rows, median_from_flagged
from martkit.operators.ordered import add_row_numbers
from martkit.operators.relational import top_k_per_group
from martkit.plans.flights.models import (
    DELAY_COLUMN,
    IS_CANCELLED,
    sort_for_reporting,
    build_traffic_measures,
)
from martkit.session import get_shuffle_partitions
from martkit.sources.warehouse import Warehouse

MART_EXPORT = "exports.daily_flight_stats"


def export_mart(warehouse: Warehouse, mart: DataFrame) -> DataFrame:
    """Write the mart with a `row_no`. Reading the files in name order gives the reporting order."""
    numbered = add_row_numbers(sort_for_reporting(mart), "row_no")
    return warehouse.replace(MART_EXPORT, numbered.sortWithinPartitions("row_no"))


def hourly_profile(staged_flights: DataFrame) -> DataFrame:
    """Aggregate the mart's measures by scheduled departure weekday (1 is Monday) and hour."""
    weekday = expr("weekday(flight_date) + 1 AS weekday")
    return staged_flights.groupBy(weekday, "departure_hour").agg(
        *build_traffic_measures()
    )


def monthly_rollup(staged_flights: DataFrame) -> DataFrame:
    """Cube the mart's measures by month and status, labeling each grouping set with `grain`.

    Flights are pre-aggregated at the finest grain, so the cube only expands partial aggregates.
    """
    month = trunc("flight_date", "month").alias("flight_month")
    partial_aggs = staged_flights.groupBy(month, "status").agg(
        *_build_partial_aggregates()
    )
    grain_expr = (
        "array('month_status', 'month', 'status', 'total')[int(grouping_id())] AS grain"
    )
    totals = partial_aggs.cube("flight_month", "status").agg(
        expr(grain_expr), *_merge_partial_aggregates()
    )
    return totals.selectExpr("grain", "* EXCEPT (grain)")


def route_stats(staged_flights: DataFrame) -> DataFrame:
    """Compute the mart's measures, cancellation count and exact median delay for each route.

    All metrics come from one delay histogram, so even the busiest route is reduced to one row per
    0.1-minute bucket before the shuffle. Flights in a bucket share the same delay, so the delay
    count, sum and maximum are derived from it instead of being aggregated and shuffled.
    """
    histogram = staged_flights.groupBy("route_no", DELAY_COLUMN).agg(
        *_build_partial_aggregates(), count_where(IS_CANCELLED).alias("cancelled_count")
    )
    # Fix the partition count: counts compress well, so coalescing partitions by size would give
    # each task more rows to sort.
    by_route = histogram.repartition(
        get_shuffle_partitions(staged_flights.sparkSession), "route_no"
    )
    counts = by_route.withColumn(
        "delay_count", expr(f"if({DELAY_COLUMN} IS NULL, 0, flight_count)")
    )
    # A wider decimal type would leave too little scale to round the mean correctly after division.
    delay_sum = (col(DELAY_COLUMN) * col("delay_count")).cast(
        histogram.schema["delay_sum"].dataType
    )
    return (
        flag_median_rows(counts, ["route_no"], DELAY_COLUMN, "delay_count")
        .withColumns({"delay_sum": delay_sum, "max_delay_min": col(DELAY_COLUMN)})
        .groupBy("route_no")
        .agg(
            *_merge_partial_aggregates(),
            F.sum("cancelled_count").alias("cancelled_count"),
            median_from_flagged(DELAY_COLUMN)
            .cast("decimal(9,2)")
            .alias("median_delay_min"),
        )
    )


def route_weekly_trend(staged_flights: DataFrame) -> DataFrame:
    """Compute the rolling 7-calendar-day flight count and mean delay per route and flight date."""
    daily_aggs = (
        staged_flights.filter("route_no IS NOT NULL AND flight_date IS NOT NULL")
        .groupBy("route_no", "flight_date")
        .agg(*_build_partial_aggregates())
    )
    window_7d = (
        Window.partitionBy("route_no")
        .orderBy(unix_date("flight_date"))
        .rangeBetween(-6, 0)
    )
    mean_delay = rounded_ratio(
        F.sum("delay_sum").over(window_7d), F.sum("delay_count").over(window_7d)
    )
    return daily_aggs.select(
        "route_no",
        "flight_date",
        "flight_count",
        F.sum("flight_count").over(window_7d).alias("flights_7d"),
        mean_delay.alias("avg_delay_7d"),
    )


def get_most_delayed_flights(staged_flights: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` flights by departure delay for each day."""
    flight_columns = ["flight_id", "route_no", "status"]
    departed = staged_flights.dropna(subset=["scheduled_departure", "actual_departure"])
    order_by = [desc(DELAY_COLUMN), *map(asc_nulls_last, flight_columns)]
    ranked = top_k_per_group(departed, ["flight_date"], order_by, k, "delay_rank")
    return ranked.select("flight_date", "delay_rank", *flight_columns, DELAY_COLUMN)


def _build_partial_aggregates() -> list[Column]:
    """Return partial aggregates that merge into the mart's exact measures at any coarser grain."""
    return [
        row_count().alias("flight_count"),
        count_where("is_active").alias("active_count"),
        F.sum(DELAY_COLUMN).alias("delay_sum"),
        count(DELAY_COLUMN).alias("delay_count"),
        F.max(DELAY_COLUMN).alias("max_delay_min"),
    ]


def _merge_partial_aggregates() -> list[Column]:
    return [
        F.sum("flight_count").alias("flight_count"),
        F.sum("active_count").alias("active_count"),
        rounded_ratio(F.sum("delay_sum"), F.sum("delay_count")).alias("avg_delay_min"),
        F.max("max_delay_min").alias("max_delay_min"),
    ]
