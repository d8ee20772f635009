"""Validate dumps against their declared key and NOT NULL constraints, as a restore would.

All checks on all tables are evaluated together. Each row emits one key per check it participates
in, and failures are derived from the counts per key. Foreign keys and their parent keys are counted
in the same aggregation, so a heavily referenced parent does not cause data skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, split

from martkit.functions import sql
from martkit.operators.relational import with_costly_column
from martkit.plans.dumps.blocks import DumpText
from martkit.plans.dumps.definitions import TABLE_KEY, DumpDefinitions
from martkit.plans.dumps.fields import NULL_MARKER
from martkit.scratch import broadcast_if_small, checkpoint
from martkit.sources.warehouse import Warehouse

CONSTRAINT_RESULTS_TABLE = "audit.dump_constraints"


def check_constraints(warehouse: Warehouse, dumps: DumpText) -> DataFrame:
    """Write and return one result row per declared check, evaluated per dump and database.

    Only data lines with the same field count as their header are checked, and values are compared
    as raw text. `failures` counts null rows for not_null, duplicated values for unique, and orphan
    rows for foreign_key. Keys containing a null never count as duplicates or orphans.
    """
    definitions = DumpDefinitions(dumps)
    definitions.report_unreadable(warehouse)
    constraints_df = definitions.constraints().withColumn(
        "check_id", monotonically_increasing_id()
    )
    checks_df = checkpoint(constraints_df)
    counts_df = (
        _extract_constraint_keys(dumps, definitions.spans, checks_df)
        .groupBy("check_id", "key")
        .agg(
            expr("count_if(NOT is_parent) AS rows"),
            expr("any(is_parent) AS has_parent"),
        )
        .groupBy("check_id")
        .agg(
            expr("sum(rows) AS row_count"),
            expr("sum(rows) FILTER (WHERE key IS NULL) AS nulls"),
            expr("count_if(key IS NOT NULL AND rows > 1) AS repeats"),
            expr(
                "sum(rows) FILTER (WHERE key IS NOT NULL AND NOT has_parent) AS orphans"
            ),
        )
    )
    target_sql = "target_table || '(' || array_join(target_columns, ',') || ')'"
    report_df = checks_df.join(counts_df, "check_id", "left").selectExpr(
        *TABLE_KEY,
        "check_name",
        "array_join(columns, ',') AS column_names",
        f"if(check_name = 'foreign_key', {target_sql}, '') AS target",
        "nvl(row_count, 0) AS row_count",
        "nvl(decode(check_name, 'not_null', nulls, 'unique', repeats, orphans), 0) AS failures",
        "failures = 0 AS passed",
    )
    return warehouse.replace(CONSTRAINT_RESULTS_TABLE, report_df)


def _extract_constraint_keys(
    dumps: DumpText, spans_df: DataFrame, checks_df: DataFrame
) -> DataFrame:
    """Return each row's `key` per `check_id`, as either a checked row or a foreign key parent."""
    roles_df = checks_df.selectExpr(
        "dump_id",
        "database_name",
        "check_id",
        "check_name != 'not_null' AS compares",
        """stack(2, false, table_name, columns, true, target_table, target_columns)
            AS (is_parent, table_name, columns)""",
    ).filter("table_name != ''")
    table_roles_df = roles_df.groupBy(*TABLE_KEY).agg(
        expr("collect_list(struct(check_id, compares, is_parent, columns)) AS roles")
    )
    span_roles_df = spans_df.join(table_roles_df, TABLE_KEY).selectExpr(
        "* EXCEPT (roles, header_columns)",
        "size(header_columns) AS width",
        """transform(roles, role -> struct(
            role.check_id, role.compares, role.is_parent,
            transform(role.columns, name -> int(array_position(header_columns, name)) - 1) AS places
        )) AS roles""",
    )
    values_sql = f"transform(places, place -> nullif(get(fields, place), {sql.literal(NULL_MARKER)}))"
    key_sql = r"""CASE
        WHEN exists(values, value -> value IS NULL) THEN NULL
        WHEN compares THEN array_join(values, '\t') ELSE '' END AS key"""
    return (
        dumps.data_lines(broadcast_if_small(span_roles_df))
        .transform(with_costly_column, "fields", split("line_text", "\t"))
        .filter("size(fields) = width")
        .selectExpr("fields", "inline(roles)")
        .withColumn("values", expr(values_sql))
        .selectExpr("check_id", "is_parent", key_sql)
    )
