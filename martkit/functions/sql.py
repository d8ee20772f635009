"""Builders for SQL expression strings.

Persistent views must be defined in SQL, so the helpers used by staging models take and return SQL
fragments. The same definition then works in a view, a DataFrame (`selectExpr`, `expr`) and a
stream. None of them depends on the session time zone or on ANSI mode.
"""

from collections.abc import Iterable
from decimal import Decimal

MICROS_PER_MINUTE = 60_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(*parts: str) -> str:
    """Build a backtick-quoted identifier, joining multiple parts with dots."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def when_not_null(expr: str, value: str) -> str:
    """Return `value` if `expr` is not null, else null."""
    return f"CASE WHEN ({expr}) IS NOT NULL THEN {value} END"


def in_set_flag(expr: str, values: Iterable[str]) -> str:
    """Check whether `expr` equals one of `values`. Unlike a plain `IN`, null yields false."""
    in_list = ", ".join(map(literal, values))
    return f"coalesce(({expr}) IN ({in_list}), false)" if in_list else "false"


def local_date(timestamp: str, zone: str = "UTC") -> str:
    """Return the calendar date of a timestamp in `zone`."""
    epoch_days = f"floor({_wall_clock_seconds(timestamp, zone)} / {SECONDS_PER_DAY})"
    return f"date_from_unix_date(CAST({epoch_days} AS INT))"


def local_hour(timestamp: str, zone: str = "UTC") -> str:
    """Return the hour of a timestamp in `zone`, from 0 to 23."""
    second_of_day = f"pmod({_wall_clock_seconds(timestamp, zone)}, {SECONDS_PER_DAY})"
    return f"CAST({second_of_day} DIV {SECONDS_PER_HOUR} AS INT)"


def hour_start(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    seconds = f"unix_seconds({timestamp})"
    return f"timestamp_seconds({seconds} - pmod({seconds}, {SECONDS_PER_HOUR}))"


def run_date(timestamp: str) -> str:
    """Format the UTC date of a timestamp as `yyyy-MM-dd`."""
    return f"CAST({local_date(timestamp)} AS STRING)"


def elapsed_micros(start: str, end: str) -> str:
    """Return the signed microseconds between two timestamps, unaffected by DST transitions."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def elapsed_minutes(start: str, end: str, scale: int = 1) -> str:
    """Return the signed minutes between two timestamps, rounded to `scale` decimals (HALF_UP).

    Rounding uses integer arithmetic, which is exact and much cheaper than decimal division.
    """
    if not 0 <= scale <= 7:
        raise ValueError(f"scale must lie between 0 and 7, not {scale}")
    unit_micros = MICROS_PER_MINUTE // 10**scale
    micros = elapsed_micros(start, end)
    unscaled = f"({micros} + if({micros} < 0, {-unit_micros // 2}, {unit_micros // 2})) DIV {unit_micros}"
    return f"(CAST({unscaled} AS DECIMAL({12 + scale}, 0)) * {Decimal(1).scaleb(-scale):f}BD)"


def to_decimal(expr: str, precision: int = 8, scale: int = 1) -> str:
    """Cast `expr` to a decimal with HALF_UP rounding. Overflow fails the job."""
    decimal_type = f"DECIMAL({precision}, {scale})"
    overflow_error = f"raise_error('value out of range for {decimal_type}')"
    return f"coalesce(try_cast({expr} AS {decimal_type}), {when_not_null(expr, overflow_error)})"


def _wall_clock_seconds(timestamp: str, zone: str) -> str:
    local_ts = (
        timestamp
        if zone == "UTC"
        else f"from_utc_timestamp({timestamp}, {literal(zone)})"
    )
    return f"unix_seconds({local_ts})"
