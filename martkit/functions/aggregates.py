"""Aggregate helpers that avoid null-handling and rounding pitfalls in Spark's built-ins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    sort_array,
    try_divide,
    when,
)


def row_count() -> Column:
    """Count all rows in a group, including rows with nulls."""
    return F.count(lit(1))


def count_where(condition: Column | str) -> Column:
    """Count the rows matching `condition`, a column or SQL expression. Never returns null."""
    return count_if(expr(condition) if isinstance(condition, str) else condition)


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def rounded_ratio(
    total: Column, count: Column, precision: int = 8, scale: int = 1
) -> Column:
    """Divide a decimal total by a count and round once (HALF_UP). Null if `count` is 0 or null."""
    return F.round(try_divide(total, count), scale).cast(
        f"decimal({precision},{scale})"
    )


def rounded_mean(
    column: str, precision: int = 8, scale: int = 1, where: Column | None = None
) -> Column:
    """Return the mean of a decimal column's non-null values, optionally filtered by `where`.

    Avoids double rounding: `avg` first rounds to four extra decimal places, which can cause a mean
    just below the midpoint to be rounded up.
    """
    value = col(column) if where is None else when(where, col(column))
    return rounded_ratio(F.sum(value), F.count(value), precision, scale)


def sorted_set(value: Column | str) -> Column:
    """Collect a group's distinct non-null values in ascending order."""
    return sort_array(collect_set(value))
