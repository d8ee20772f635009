"""Edge case tests for scalar and aggregate expressions."""

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, expr

from martkit.functions import sql
from martkit.functions.aggregates import count_where, rounded_mean
from martkit.functions.scalars import (
    has_text,
    pretty_size,
    refresh_timestamp,
    to_row_count,
)
from martkit.session import overridden
from tests.compare import collect_sorted_rows
from tests.samples import at


@pytest.fixture(scope="module")
def evaluate(frame):
    """Return a function that evaluates an expression for each given value of column `x`."""

    def evaluate_expression(expression, data_type, values):
        column = expr(expression) if isinstance(expression, str) else expression
        df = frame([(value,) for value in values], f"x {data_type}")
        return df.select(column).toArrow().column(0).to_pylist()

    return evaluate_expression


@pytest.mark.parametrize("session_zone", ["UTC", "Pacific/Auckland"])
def test_dates_and_hours_ignore_session_time_zone(spark, evaluate, session_zone):
    times = [at("2025-09-01 23:59:59.999999"), at("1969-12-31 23:30"), None]
    with overridden(spark, {"spark.sql.session.timeZone": session_zone}):
        dates = evaluate(sql.local_date("x"), "timestamp", times)
        assert dates == [date(2025, 9, 1), date(1969, 12, 31), None]
        assert evaluate(sql.local_hour("x"), "timestamp", times) == [23, 23, None]
        assert evaluate(sql.local_hour("x", "Europe/Moscow"), "timestamp", times) == [
            2,
            2,
            None,
        ]
        assert evaluate(sql.run_date("x"), "timestamp", times) == [
            "2025-09-01",
            "1969-12-31",
            None,
        ]
        hour_starts = evaluate(sql.hour_start("x"), "timestamp", times)
        assert hour_starts == [at("2025-09-01 23:00"), at("1969-12-31 23:00"), None]


def test_elapsed_minutes_is_unaffected_by_dst_transition(spark, frame):
    times_df = frame(
        [(at("2025-10-26 00:30"), at("2025-10-26 01:30"))], "a timestamp, b timestamp"
    )
    with overridden(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert collect_sorted_rows(
            times_df.selectExpr(sql.elapsed_minutes("a", "b"))
        ) == [(Decimal(60),)]


@settings(max_examples=8, deadline=None, derandomize=True)
@given(st.lists(st.integers(-(10**15), 10**15), max_size=50), st.integers(0, 7))
def test_elapsed_minutes_matches_decimal_half_up_rounding(evaluate, micros, scale):
    micros = [*micros, 3_000_000, -3_000_000, 2_999_999, -2_999_999, 30_000_000, -3, 0]
    expression = sql.elapsed_minutes(
        "timestamp_micros(0)", "timestamp_micros(x)", scale
    )
    quantum = Decimal(1).scaleb(-scale)
    expected = [
        (Decimal(m) / 60_000_000).quantize(quantum, ROUND_HALF_UP) for m in micros
    ]
    assert evaluate(expression, "bigint", micros) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimal_overflow_raises_regardless_of_ansi_mode(spark, evaluate, ansi):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        in_range_values = evaluate(
            sql.to_decimal("x"), "decimal(12,2)", [Decimal("-0.05"), None]
        )
        assert in_range_values == [Decimal("-0.1"), None]
        with pytest.raises(PySparkException, match="out of range"):
            evaluate(sql.to_decimal("x"), "decimal(12,2)", [Decimal("9999999.95")])


def test_in_set_flag_matches_exactly_and_is_never_null(evaluate):
    flag = sql.in_set_flag("x", ["it's", "a\\b"])
    assert evaluate(flag, "string", ["it's", "a\\b", "It's", None]) == [
        True,
        True,
        False,
        False,
    ]
    assert evaluate(sql.in_set_flag("x", []), "string", ["a"]) == [False]


def test_rounded_mean_avoids_double_rounding(spark):
    df = spark.range(20_001).selectExpr(
        "CAST(if(id < 10000, 0.1, 0) AS DECIMAL(8, 1)) AS x"
    )
    assert collect_sorted_rows(df.agg(rounded_mean("x"))) == [(Decimal("0.0"),)]
    assert collect_sorted_rows(df.agg(rounded_mean("x", where=col("x") > 0))) == [
        (Decimal("0.1"),)
    ]
    assert collect_sorted_rows(
        df.limit(0).agg(rounded_mean("x"), count_where("x > 0"))
    ) == [(None, 0)]


def test_pretty_size_switches_unit_at_ten_of_next_unit(evaluate):
    sizes = {
        0: "0 bytes",
        10_239: "10239 bytes",
        10_240: "10 kB",
        10_752: "11 kB",
        10_485_247: "10239 kB",
        10_485_248: "10 MB",
        2**63 - 1: "8192 PB",
        None: None,
    }
    assert evaluate(pretty_size(col("x")), "bigint", sizes) == list(sizes.values())


def test_to_row_count_rounds_half_to_even(evaluate):
    estimates = [2.5, 3.5, 2.7, -1.0, -(2.0**63), 2.0**63, float("nan"), float("-inf")]
    expected = [2, 4, 3, -1, -(2**63), None, None, None]
    assert evaluate(to_row_count(col("x")), "double", estimates) == expected


def test_refresh_timestamp_treats_naive_datetime_as_utc(evaluate):
    assert evaluate(refresh_timestamp(datetime(2026, 1, 1)), "int", [1]) == [
        at("2026-01-01")
    ]
    assert len(set(evaluate(refresh_timestamp(), "int", [1, 2, 3]))) == 1


def test_has_text_treats_only_ascii_whitespace_as_blank(evaluate):
    texts = [None, "", " \t\r\n", "\u00a0", " a"]
    assert evaluate(has_text(col("x")), "string", texts) == [
        False,
        False,
        False,
        True,
        True,
    ]
