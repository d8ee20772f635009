"""Parse a dump's data lines into typed rows, and flag invalid lines with a rejection reason."""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    forall,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from martkit.functions import sql
from martkit.functions.patterns import find_all
from martkit.functions.scalars import strict_cast
from martkit.operators.relational import with_costly_column
from martkit.plans.dumps.blocks import DumpText
from martkit.sources.tables import FLIGHT_TYPES

# Lineage column that records the source dump of each loaded row.
DUMP_ID_COLUMN = "_dump_id"
REJECT_COLUMNS = ("dump_id", "line_no", "table_name", "raw_line", "reason")

# Null marker and backslash escape sequences of the COPY text format.
NULL_MARKER = r"\N"
ESCAPES = {r"\t": "\t", r"\n": "\n", r"\r": "\r", r"\b": "\b", r"\f": "\f", r"\v": "\v"}

# Patterns for each type in the COPY text format. Decimal patterns derive from precision and scale.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"{_DATE_PATTERN} \d\d:\d\d:\d\d(?:\.\d{{1,6}})?+"
FIELD_PATTERNS = {
    "smallint": r"-?\d+",
    "int": r"-?\d+",
    "bigint": r"-?\d+",
    "double": r"-?(\d+(\.\d+)?([eE][+-]?\d+)?|Infinity)|NaN",
    "boolean": r"[tf]",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _TIMESTAMP_PATTERN,
    "timestamp": rf"{_TIMESTAMP_PATTERN}[+-]\d\d(?::\d\d)?+",
}
# Array elements are quoted or unquoted. An unquoted NULL represents a null element.
ARRAY_ELEMENT_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|[^{},"\\]++)'
_DECIMAL_TYPE = r"decimal\((\d+), ?(\d+)\)"
_DECIMAL_DIGITS = r"\A-?(\d+)(?:\.(\d+))?\z"


@dataclass(frozen=True)
class DumpTable:
    """Schema of a table to load: its Spark column types and the legacy names in older dumps."""

    name: str
    types: Mapping[str, str]
    former_names: Mapping[str, str] = field(default_factory=dict)

    def header_names(self) -> list[tuple[str, str]]:
        """Return each column's current and legacy name. A COPY header may use either."""
        return [(name, self.former_names.get(name, name)) for name in self.types]


FLIGHTS = DumpTable(
    "bookings.flights", FLIGHT_TYPES, former_names={"route_no": "flight_no"}
)
TICKETS = DumpTable(
    "bookings.tickets",
    {
        "ticket_no": "string",
        "flight_id": "bigint",
        "passenger_name": "string",
        "outbound": "boolean",
        "price": "decimal(10,2)",
        "remark": "string",
    },
)
DECLARED_TABLES = (FLIGHTS, TICKETS)


def get_data_lines(dumps: DumpText, tables: Sequence[DumpTable]) -> DataFrame:
    """Return the data lines of `tables` as input for `decode`.

    Each line has its header's column count (`width`) and the header positions of the table's
    columns (`places`).
    """
    header_names_json = sql.literal(
        json.dumps({table.name: table.header_names() for table in tables})
    )
    positions_sql = f"""transform(
        from_json({header_names_json}, 'map<string, array<array<string>>>')[table_name],
        column -> int(coalesce(
            nullif(array_position(header_columns, column[0]), 0),
            nullif(array_position(header_columns, column[1]), 0)))) AS places"""
    spans_df = dumps.spans.selectExpr(
        "*", "size(header_columns) AS width", positions_sql
    )
    return dumps.data_lines(spans_df.filter("places IS NOT NULL")).drop(
        "header_columns"
    )


def decode(lines_df: DataFrame, table: DumpTable) -> DataFrame:
    """Parse the table's lines into typed values, setting `raw_line` and `reason` on invalid ones.

    The reason is `field_count` or `bad_value`. Columns missing from a block's header are null.
    """
    field_exprs = {}
    value_exprs = {}
    invalid_conditions = ["false"]
    for i, data_type in enumerate(table.types.values()):
        field_sql = f"try_element_at(fields, places[{i}])"
        field_exprs[f"field_{i}"] = expr(
            f"nullif({field_sql}, {sql.literal(NULL_MARKER)})"
        )
        value_exprs[f"value_{i}"] = try_cast_field(col(f"field_{i}"), data_type)
        if data_type != "string":
            invalid_conditions.append(f"field_{i} IS NOT NULL AND value_{i} IS NULL")
    reason_sql = f"""CASE
        WHEN size(fields) != width THEN 'field_count'
        WHEN true IN ({", ".join(invalid_conditions)}) THEN 'bad_value' END"""
    return (
        lines_df.filter(col("table_name") == table.name)
        .withColumn("fields", split("line_text", "\t"))
        .withColumns(field_exprs)
        .withColumns(value_exprs)
        .transform(with_costly_column, "reason", expr(reason_sql))
        .withColumn("raw_line", expr(sql.when_not_null("reason", "line_text")))
        .select(*REJECT_COLUMNS, *value_exprs)
    )


def build_column_exprs(table: DumpTable) -> list[str]:
    """Build SQL expressions that alias the decoded values to the table's column names."""
    column_exprs = [
        f"value_{i} AS {sql.identifier(name)}" for i, name in enumerate(table.types)
    ]
    return [f"dump_id AS {DUMP_ID_COLUMN}", *column_exprs]


def loaded_rows(decoded_df: DataFrame, table: DumpTable) -> DataFrame:
    """Return the valid rows of a decoded table."""
    return decoded_df.filter("reason IS NULL").selectExpr(*build_column_exprs(table))


def get_rejected_lines(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected lines of a decoded table with their raw text."""
    return decoded_df.filter("reason IS NOT NULL").select(*REJECT_COLUMNS)


def parse_table_rows(dumps: DumpText, table: DumpTable) -> DataFrame:
    """Return one table's valid, typed rows from all dumps."""
    return loaded_rows(decode(get_data_lines(dumps, [table]), table), table)


def unescape(text: Column) -> Column:
    """Decode a field's backslash escapes from left to right, without double-unescaping."""
    # Fields never contain a raw tab, so a tab can mask escaped backslashes from later replacements.
    replacements = [("\\\\", "\\\t"), *ESCAPES.items(), ("\\\t", "\\")]
    unescaped = text
    for old, new in replacements:
        unescaped = replace(unescaped, lit(old), lit(new))
    return when(text.contains("\\"), unescaped).otherwise(text)


def try_cast_field(text: Column, data_type: str) -> Column:
    """Cast a non-null field to `data_type`, returning null if the value is invalid."""
    if data_type == "string":
        return unescape(text)
    return strict_cast(text, _get_field_pattern(data_type), data_type)


def fits(text: Column, data_type: Column) -> Column:
    """Check whether a nullable field is valid for `data_type`, which may vary by row."""
    element_type = regexp_extract(data_type, r"array<(.*)>", 1)
    is_valid_array = forall(
        parse_array_elements(text),
        lambda element: _is_valid_scalar(element, element_type),
    )
    is_valid = when(data_type.startswith("array<"), is_valid_array)
    return text.isNull() | is_valid.otherwise(
        _is_valid_scalar(text, data_type)
    ).eqNullSafe(True)


def cast_valid_field(text: Column, data_type: str) -> Column:
    """Cast an already validated field to `data_type`."""
    is_array = data_type.startswith("array<")
    return (parse_array_elements(text) if is_array else unescape(text)).cast(data_type)


def parse_array_elements(text: Column) -> Column:
    """Parse an array literal into string elements, returning null if the field is not an array."""

    def parse_element(element: Column) -> Column:
        unquoted = regexp_replace(element, r'(?s)\\(.)|"', "$1")
        return when(element != "NULL", unquoted)

    is_array = unescape(text).rlike(
        rf"(?s)\A\{{(?:{ARRAY_ELEMENT_PATTERN}(?:,{ARRAY_ELEMENT_PATTERN})*+)?\}}\z"
    )
    return when(
        is_array,
        transform(
            find_all(unescape(text), f"(?s){ARRAY_ELEMENT_PATTERN}"), parse_element
        ),
    )


def _is_valid_scalar(text: Column, data_type: Column) -> Column:
    is_valid = when(text.isNull() | (data_type == "string"), True)
    for type_name in FIELD_PATTERNS:
        is_valid = is_valid.when(
            data_type == type_name, try_cast_field(text, type_name).isNotNull()
        )
    precision, scale = (
        regexp_extract(data_type, _DECIMAL_TYPE, i).cast("int") for i in (1, 2)
    )
    integer_digits, fraction_digits = (
        length(regexp_extract(text, _DECIMAL_DIGITS, i)) for i in (1, 2)
    )
    return is_valid.otherwise(
        integer_digits.between(1, precision - scale) & (fraction_digits <= scale)
    )


def _get_field_pattern(data_type: str) -> str:
    if decimal_match := re.fullmatch(_DECIMAL_TYPE, data_type):
        precision, scale = map(int, decimal_match.groups())
        fraction_pattern = rf"(?:\.\d{{1,{scale}}})?+" if scale else ""
        return rf"-?\d{{1,{max(precision - scale, 1)}}}{fraction_pattern}"
    if data_type not in FIELD_PATTERNS:
        raise ValueError(f"cannot load a column of type {data_type} from a dump")
    return FIELD_PATTERNS[data_type]
