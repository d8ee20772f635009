"""Column helpers for timestamps, byte sizes, strings and arrays."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    current_timestamp,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    rint,
    shiftright,
    transform,
    when,
)

# Human-readable size units, each 1024 times the previous one, and the threshold for switching to
# the next unit.
SIZE_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
SIZE_UNIT_LIMIT = 10240


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` references it repeatedly."""
    return transform(F.array(value), body)[0]


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp literal. Naive datetimes are treated as UTC, not system local time."""
    return lit(timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC))


def refresh_timestamp(run_time: datetime | None = None) -> Column:
    """Return one timestamp for all rows of a run: `run_time` if given, else the query start."""
    return current_timestamp() if run_time is None else timestamp_literal(run_time)


def strict_cast(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type` if it fully matches `pattern` and is valid, else return null.

    A plain cast is more lenient: it trims, rounds and fills in missing timestamp fields.
    """
    return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))


def pretty_size(n_bytes: Column) -> Column:
    """Format a byte count as a string such as `10239 bytes` or `10 MB`, rounding half up."""
    labels = []
    for power, unit in enumerate(SIZE_UNITS):
        scaled = (
            shiftright(shiftright(n_bytes, 10 * power - 1) + 1, 1) if power else n_bytes
        )
        label = concat(scaled.cast("string"), lit(f" {unit}"))
        labels.append(
            label if unit == SIZE_UNITS[-1] else when(scaled < SIZE_UNIT_LIMIT, label)
        )
    return coalesce(*labels)


def to_row_count(estimate: Column) -> Column:
    """Round a floating-point estimate to a bigint (HALF_EVEN). Return null if out of range."""
    in_range = (estimate >= -(2.0**63)) & (estimate < 2.0**63)
    return when(in_range, rint(estimate).cast("bigint"))


def non_empty(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def has_text(text: Column) -> Column:
    """Check whether `text` contains anything other than spaces, tabs and line breaks."""
    return coalesce(text.rlike(r"[^ \t\r\n]"), lit(False))


def words(text: Column | str) -> Column:
    """Tokenize `text` into lowercase alphanumeric words."""
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{N}]+"), 0)
    return transform(tokens, lambda word: lower(word))


def join_with_dots(*parts: Column | str) -> Column:
    """Concatenate `parts` with dots. Return null if any part is null."""
    tokens = [token for part in parts for token in (lit("."), part)]
    return concat(*tokens[1:])


def array_or_empty(array: Column | str) -> Column:
    """Return `array`, or an empty array if it is null."""
    return coalesce(array, F.array())
