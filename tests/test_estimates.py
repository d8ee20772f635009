"""Tests that approximate reports stay within their error bounds relative to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from martkit.operators.sketches import frequent_values
from martkit.plans.flights import queries
from martkit.sources.tables import FLIGHT_COLUMNS


@pytest.fixture
def staged(spark, folder):
    return queries.read_staged(spark, folder).toArrow().to_pylist()


def approx_cardinality(values):
    exact_count = len(set(values) - {None})
    return pytest.approx(
        exact_count, abs=max(0.05 * exact_count, 2) if exact_count else 0
    )


def test_column_profile(spark, folder, staged):
    expected = []
    for name in FLIGHT_COLUMNS:
        values = [row[name] for row in staged]
        expected.append(
            (name, len(values), values.count(None), approx_cardinality(values))
        )
    assert queries.profile_flight_columns(spark, folder).collect() == expected


def test_routes_per_period(spark, folder, staged):
    routes_by_period = defaultdict(list)
    for row in staged:
        if day := row["flight_date"]:
            period_starts = {
                "day": day,
                "month": day.replace(day=1),
                "year": day.replace(month=1, day=1),
            }
            for period in period_starts.items():
                routes_by_period[period].append(row["route_no"])
    actual = {
        row[:2]: row[2:] for row in queries.routes_per_period(spark, folder).collect()
    }
    assert actual == {
        period: (len(routes), approx_cardinality(routes))
        for period, routes in routes_by_period.items()
    }


def test_frequent_routes(spark, folder, staged):
    counts = Counter(row["route_no"] for row in staged if row["route_no"] is not None)
    estimates = dict(queries.busy_routes(spark, folder).collect())
    assert {
        route for route, n in counts.items() if n >= counts.total() / 500
    } <= estimates.keys()
    for route, estimate in estimates.items():
        assert counts[route] >= counts.total() / 1_000 >= abs(estimate - counts[route])


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(1_000_000, numPartitions=100)
    value_col = expr(
        "CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1100 = 1 THEN -2 ELSE id END"
    )
    [(frequent_value, estimate)] = frequent_values(df, value_col, 1 / 500).collect()
    assert frequent_value == -1 and 2_000 <= estimate <= 2_250


def test_delay_percentiles(spark, folder, staged):
    delays_by_route = defaultdict(list)
    for row in staged:
        if row["departure_delay_min"] is not None:
            delays_by_route[row["route_no"]].append(row["departure_delay_min"])
    actual = queries.delay_percentiles(spark, folder).collect()
    assert Counter(row.route_no for row in actual) == Counter(delays_by_route.keys())
    for route, n, *estimates in actual:
        sorted_delays = sorted(delays_by_route[route])
        assert n == len(sorted_delays) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            ranks = range(
                bisect_left(sorted_delays, estimate) + 1,
                bisect_right(sorted_delays, estimate) + 1,
            )
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)
