"""Parse table definitions (columns, types and constraints) from the DDL in dumps.

Definitions are extracted from `CREATE TABLE` and `ALTER TABLE` statements with regexes. Identifiers
are resolved as the database would resolve them. Unknown types map to string, which is lossless.
"""

import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    format_string,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    transform,
    when,
)

from martkit.functions.patterns import (
    GROUP,
    LIST_ITEM,
    IDENTIFIER,
    QUOTED,
    find_all,
    prune_nested_brackets,
    resolved_name,
    resolved_names,
)
from martkit.plans.dumps.blocks import DumpText, parse_header_columns
from martkit.plans.dumps.restore import DEFINITION_QUARANTINE_TABLE
from martkit.plans.dumps.statements import extract_table_statements, with_database
from martkit.scratch import checkpoint
from martkit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TABLE_KEY = ["dump_id", "database_name", "table_name"]

# Maps PostgreSQL type name patterns to the Spark type that represents their values exactly.
SPARK_TYPES = {
    r"smallint|int2": "smallint",
    r"integer|int4?|serial": "int",
    r"bigint|int8|bigserial": "bigint",
    r"double precision|real|float[48]": "double",
    r"boolean|bool": "boolean",
    r"date": "date",
    r"timestamptz(\(\d\))?|timestamp(\(\d\))? with time zone": "timestamp",
    r"timestamp(\(\d\))?( without time zone)?": "timestamp_ntz",
}
_DECIMAL_PATTERN = r"\A(?:numeric|decimal)\((\d\d?)(?:,(\d\d?))?\)\z"
# Keywords that terminate a column's type, and keywords that start a table-level constraint.
_COLUMN_OPTION_KEYWORDS = (
    "not|null|default|primary|unique|references|check|constraint|collate|generated"
)
_CONSTRAINT_KEYWORDS = (
    r"constraint|primary|unique|foreign|check|like|exclude(?=\s*(?:using\b|\())"
)

_TABLE_NAME_PATTERN = rf"{IDENTIFIER}\s*\.\s*{IDENTIFIER}"
_CREATE_TABLE_PATTERN = (
    rf"(?is)\Acreate\s+(?:unlogged\s+)?table\s+(?:if\s+not\s+exists\s+)?({_TABLE_NAME_PATTERN})\s*"
    rf"\(((?:{LIST_ITEM}(?:,{LIST_ITEM})*+)?)\)(?!\s*as\b).*;\z"
)
_ALTER_TABLE_PATTERN = (
    rf"(?is)\Aalter\s+table\s+(?:only\s+)?({_TABLE_NAME_PATTERN})\s+(add\s.*);\z"
)
_COLUMN_PATTERN = rf"(?is)\A\s*(?!(?:{_CONSTRAINT_KEYWORDS})\b)({IDENTIFIER})\s*(.*)"
_KEY_CONSTRAINT_PATTERN = rf"(?is)\A\s*(?:constraint\s+{IDENTIFIER}\s+)?(primary|unique|foreign)\b[\w\s]*({GROUP})"
_REFERENCES_PATTERN = rf"(?i)\breferences\s+({_TABLE_NAME_PATTERN})\s*({GROUP})"


class DumpDefinitions:
    """Table definitions for each dump and database, keyed by `TABLE_KEY`."""

    def __init__(self, dumps: DumpText) -> None:
        self._dumps = dumps

    def columns(self) -> DataFrame:
        """Return the `position`, `column_name` and Spark `data_type` of each defined column."""
        declared_type = lower(
            regexp_replace("clauses", rf"(?is)\b({_COLUMN_OPTION_KEYWORDS})\b.*", "")
        )
        normalized_type = regexp_replace(
            declared_type, r"\s+(?=[(),\[\]]|\z)|(?<=[(,\[\s])\s+", ""
        )
        return (
            self._items.filter("column_name != ''")
            .withColumn("declared", regexp_replace(normalized_type, r"\s", " "))
            .withColumn("base", regexp_replace("declared", r"\[\d*\]\z", ""))
            .withColumn("one", _to_spark_type(col("base")))
            .withColumn(
                "data_type", expr("if(base = declared, one, 'array<' || one || '>')")
            )
            .select(*TABLE_KEY, "position", "column_name", "data_type")
        )

    def constraints(self) -> DataFrame:
        """Return each distinct `check_name` (not_null, unique or foreign_key) with its `columns`.

        Foreign keys also have a `target_table` and `target_columns`. A primary key expands to one
        unique check plus a not-null check per column.
        """
        keywords = regexp_replace("clauses", f"{QUOTED}|{GROUP}", " ")
        key_type = lower(regexp_extract("item", _KEY_CONSTRAINT_PATTERN, 1))
        key_columns = resolved_names(regexp_extract("item", _KEY_CONSTRAINT_PATTERN, 2))
        is_primary = (key_type == "primary") | keywords.rlike(r"(?i)\bprimary\s+key\b")
        has_not_null = (
            size(find_all(keywords, r"(?i)\bis\s+not\b|\b(not)\s+null\b", 1)) > 0
        )
        references = find_all("item", f"({_REFERENCES_PATTERN})|{QUOTED}|{GROUP}", 1)
        items_df = self._items.filter(
            (key_type != "") | (col("column_name") != "")
        ).select(
            *TABLE_KEY,
            when(key_type != "", key_columns)
            .otherwise(array("column_name"))
            .alias("columns"),
            (is_primary | has_not_null).alias("not_null"),
            (
                is_primary | (key_type == "unique") | keywords.rlike(r"(?i)\bunique\b")
            ).alias("is_unique"),
            references.alias("targets"),
        )
        checks_sql = """inline(concat(
            transform(if(not_null, columns, array()), name -> struct(
                'not_null' AS check_name, array(name) AS columns, '' AS target)),
            if(is_unique, array(struct('unique' AS check_name, columns, '' AS target)), array()),
            transform(targets, t -> struct('foreign_key' AS check_name, columns, t AS target))))"""
        target_exprs = {
            "target_table": _normalize_table_name(
                regexp_extract("target", _REFERENCES_PATTERN, 1)
            ),
            "target_columns": resolved_names(
                regexp_extract("target", _REFERENCES_PATTERN, 2)
            ),
        }
        return (
            items_df.selectExpr(*TABLE_KEY, checks_sql)
            .withColumns(target_exprs)
            .drop("target")
            .distinct()
        )

    @cached_property
    def spans(self) -> DataFrame:
        """The dumps' `spans` with `database_name` added and table and column names resolved."""
        name_exprs = {
            "table_name": _normalize_table_name(col("table_name")),
            "header_columns": transform(parse_header_columns("header"), resolved_name),
        }
        spans_df = self._dumps.spans.withColumns(name_exprs).withColumnRenamed(
            "block_line", "line_no"
        )
        return checkpoint(
            with_database(self._dumps, spans_df.drop("header")).drop("line_no")
        )

    def report_unreadable(self, warehouse: Warehouse) -> None:
        """Quarantine the incomplete or unsupported `CREATE` statements, which define no table."""
        unparsed_df = self._statements.filter(
            "text ILIKE 'create%' AND NOT is_definition"
        )
        quarantine_df = unparsed_df.select(
            "dump_id", "database_name", "line_no", "text"
        )
        if count := warehouse.replace_all({DEFINITION_QUARANTINE_TABLE: quarantine_df})[
            DEFINITION_QUARANTINE_TABLE
        ]:
            log.warning(
                "%d definitions could not be read: see %s",
                count,
                DEFINITION_QUARANTINE_TABLE,
            )

    @cached_property
    def _statements(self) -> DataFrame:
        # Type arguments and key column lists are the deepest nesting that needs to be parsed.
        pruned_df = extract_table_statements(self._dumps).withColumn(
            "outline", prune_nested_brackets(col("text"), 2)
        )
        is_definition = col("outline").rlike(_CREATE_TABLE_PATTERN).eqNullSafe(True)
        return checkpoint(pruned_df.withColumn("is_definition", is_definition))

    @cached_property
    def _items(self) -> DataFrame:
        """One row per `item`: a column definition (`column_name`, `clauses`) or a constraint."""

        def extract_group(group: int) -> Column:
            alter_match = regexp_extract(
                prune_nested_brackets(col("outline"), 1), _ALTER_TABLE_PATTERN, group
            )
            return concat(
                regexp_extract("outline", _CREATE_TABLE_PATTERN, group), alter_match
            )

        added_item = regexp_extract("item", r"(?is)\A\s*add\s(.*)", 1)
        create_item = when(col("is_definition"), col("item")).otherwise("")
        return checkpoint(
            self._statements.withColumn(
                "table_name", _normalize_table_name(extract_group(1))
            )
            .select(
                "*",
                posexplode(find_all(extract_group(2), LIST_ITEM)).alias(
                    "position", "item"
                ),
            )
            .select(
                *TABLE_KEY,
                "position",
                when(col("is_definition"), col("item"))
                .otherwise(added_item)
                .alias("item"),
                resolved_name(regexp_extract(create_item, _COLUMN_PATTERN, 1)).alias(
                    "column_name"
                ),
                regexp_extract(create_item, _COLUMN_PATTERN, 2).alias("clauses"),
            )
        )


def _normalize_table_name(raw_name: Column) -> Column:
    parts = find_all(raw_name, r'(?:"[^"]*+")++|[^\s."]++')
    return array_join(transform(parts, resolved_name), ".")


def _to_spark_type(declared_type: Column) -> Column:
    precision = regexp_extract(declared_type, _DECIMAL_PATTERN, 1).try_cast("int")
    scale = coalesce(
        regexp_extract(declared_type, _DECIMAL_PATTERN, 2).try_cast("int"), lit(0)
    )
    decimal_type = format_string("decimal(%d,%d)", precision, scale)
    type_expr = when(precision.between(scale + 1, 38), decimal_type)
    for pattern, spark_type in SPARK_TYPES.items():
        type_expr = type_expr.when(declared_type.rlike(rf"\A({pattern})\z"), spark_type)
    return type_expr.otherwise("string")
