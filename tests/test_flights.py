"""Tests for the flight models, mart export, quarantine job and route statistics."""

from datetime import date
from decimal import Decimal

import pytest
from pyarrow import parquet

from martkit.plans.flights import duckdb_sql, models, quality, queries, refresh, reports
from martkit.session import overridden
from martkit.sources.tables import read_source
from tests.compare import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    to_local_path,
    collect_sorted_rows,
)
from tests.samples import CLEAN_FLIGHTS, DIRTY_FLIGHTS, at, flight


def collect_failure_counts(report_df):
    return {row[:3]: row.failures for row in report_df.collect()}


class TestModels:
    def test_staged_columns(self, frame):
        staged_rows = sorted(
            models.stage_flights(frame(CLEAN_FLIGHTS, "flights")).collect()
        )
        assert [row.departure_hour for row in staged_rows[:7]] == [
            8,
            9,
            10,
            11,
            23,
            12,
            0,
        ]
        delays = [str(row.departure_delay_min) for row in staged_rows[:6]]
        assert delays == ["10.0", "0.1", "-0.1", "0.0", "30.0", "None"]
        assert [row.status for row in staged_rows if not row.is_active] == [
            "Delayed",
            "Cancelled",
        ]

    def test_time_zone_and_active_statuses_are_configurable(self, frame):
        late_evening_df = frame([CLEAN_FLIGHTS[4]], "flights")
        [row] = models.stage_flights(
            late_evening_df, "Europe/Moscow", active=["Delayed"]
        ).collect()
        assert (row.flight_date, row.departure_hour, row.is_active) == (
            date(2025, 9, 2),
            2,
            False,
        )

    def test_mart_is_sorted_for_reporting(self, frame):
        flights_df = frame([*CLEAN_FLIGHTS, flight(14, "Scheduled", None)], "flights")
        mart_df = models.sort_for_reporting(
            models.daily_stats(models.stage_flights(flights_df))
        )
        first_day = date(2025, 9, 1)
        second_day = date(2025, 9, 2)
        assert mart_df.collect() == [
            (None, "Scheduled", 1, 1, None, None),
            (second_day, "Scheduled", 2, 2, None, None),
            (second_day, "Boarding", 1, 1, None, None),
            (second_day, "Cancelled", 1, 0, None, None),
            (second_day, "Delayed", 1, 0, None, None),
            (second_day, "On Time", 1, 1, None, None),
            (first_day, "Arrived", 4, 4, Decimal("13.4"), Decimal("30.0")),
            (first_day, "Departed", 2, 2, Decimal("-0.1"), Decimal("0.0")),
        ]

    def test_export_preserves_row_order_across_sorted_part_files(
        self, spark, warehouse, typical
    ):
        mart_df = models.daily_stats(
            models.stage_flights(read_source(spark, typical, "flights"))
        )
        with overridden(spark, LARGE_DATA_SETTINGS):
            exported_df = reports.export_mart(warehouse, mart_df)
        files = sorted(
            to_local_path(warehouse.location(reports.MART_EXPORT)).glob("part-*")
        )
        row_numbers = [
            n for file in files for n in parquet.read_table(file)["row_no"].to_pylist()
        ]
        assert len(files) > 1 and row_numbers == list(range(1, mart_df.count() + 1))
        assert_matches_sql(exported_df, duckdb_sql.NUMBERED_MART, typical)


def test_quarantine_rerun_overwrites_both_tables(spark, warehouse, frame):
    quality.quarantine_flights(
        warehouse, frame(CLEAN_FLIGHTS + DIRTY_FLIGHTS, "flights")
    )
    assert spark.table(quality.CLEAN_FLIGHTS_TABLE).count() == 11
    assert spark.table(quality.FLIGHT_QUARANTINE_TABLE).count() == 7
    quality.quarantine_flights(warehouse, frame(CLEAN_FLIGHTS, "flights"))
    assert spark.table(quality.CLEAN_FLIGHTS_TABLE).count() == 12
    assert spark.table(quality.FLIGHT_QUARANTINE_TABLE).isEmpty()


class TestRouteStats:
    def test_counts_null_routes_null_delays_and_duplicates(self, frame):
        late_flight = flight(1, "Arrived", "2025-09-01 08:00", "2025-09-01 08:10")
        flights = [
            *[late_flight] * 2,
            flight(2, "Cancelled", "2025-09-01 08:00", "2025-09-01 08:00:06"),
            flight(3, None, "2025-09-01 08:00", "2025-09-01 07:59:54"),
            flight(4, "Cancelled", "2025-09-01 08:00"),
            flight(5, "Arrived", "2025-09-01 08:00", "2025-09-01 07:59:54", route=None),
            flight(6, "Delayed", "2025-09-01 08:00", "2025-09-01 07:59:48", route=None),
            flight(None, "Scheduled", None, route=""),
        ]
        stats_df = reports.route_stats(models.stage_flights(frame(flights, "flights")))
        assert collect_sorted_rows(stats_df) == [
            ("", 1, 1, None, None, 0, None),
            ("RT1", 5, 2, Decimal("5.0"), Decimal("10.0"), 2, Decimal("5.05")),
            (None, 2, 1, Decimal("-0.2"), Decimal("-0.1"), 0, Decimal("-0.15")),
        ]
        assert (
            collect_sorted_rows(
                reports.route_stats(models.stage_flights(frame([], "flights")))
            )
            == []
        )

    def test_mean_just_below_midpoint_rounds_down(self, spark):
        staged_df = spark.range(200_001).selectExpr(
            "'RT1' AS route_no",
            "'Arrived' AS status",
            "true AS is_active",
            f"CAST(id % 2 / 10 AS DECIMAL(8, 1)) AS {models.DELAY_COLUMN}",
        )
        assert reports.route_stats(staged_df).first().avg_delay_min == Decimal("0.0")
