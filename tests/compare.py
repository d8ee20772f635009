"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import duckdb
import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

# Disable automatic broadcast joins and partition coalescing so small data gets large-data plans.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def to_local_path(location: str) -> Path:
    """Convert a test warehouse location to a local filesystem path."""
    return Path(location.removeprefix("file:"))


def run_sql(sql: str, data_dir: str) -> pyarrow.Table:
    """Run `sql` in DuckDB with the source tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
    return pyarrow.table(connection.sql(sql))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_table_matches_sql(df.toArrow(), sql, data_dir)


def assert_table_matches_sql(actual: pyarrow.Table, sql: str, data_dir: str) -> None:
    _assert_equal_tables(actual, run_sql(sql, data_dir))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    _assert_equal_tables(actual.toArrow(), expected.toArrow())


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, ordered by `sort_rows`. Timestamps are timezone-aware."""
    return _table_to_sorted_rows(df.toArrow())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort `rows` deterministically, handling nulls and ignoring floating-point error."""
    return sorted(rows, key=lambda row: [_to_sort_key(value) for value in row])


def _assert_equal_tables(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    schemas = [
        from_arrow_schema(table.schema).simpleString() for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    if not any(map(pyarrow.types.is_nested, actual.schema.types)):
        sort_keys = [(name, "ascending") for name in actual.column_names]
        column_pairs = zip(
            actual.sort_by(sort_keys).columns, expected.sort_by(sort_keys).columns
        )
        if all(
            actual_col.equals(expected_col.cast(actual_col.type))
            for actual_col, expected_col in column_pairs
        ):
            return
    # Much slower, but handles nested types and floating-point error and reports the first mismatch.
    for actual_row, expected_row in zip(
        _table_to_sorted_rows(actual), _table_to_sorted_rows(expected)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"


def _table_to_sorted_rows(table: pyarrow.Table) -> list[tuple]:
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _to_sort_key(value: Any) -> str:
    return f"{value:.6g}" if isinstance(value, float) else f"{value is None}{value}"


def _is_close(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted
