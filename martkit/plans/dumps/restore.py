"""Restore dumps into the warehouse, quarantining invalid rows instead of failing."""

import hashlib
import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from martkit.functions.scalars import pretty_size
from martkit.operators.relational import literal_rows, union_all
from martkit.plans.dumps.blocks import DumpText
from martkit.plans.dumps.fields import (
    DECLARED_TABLES,
    FLIGHTS,
    REJECT_COLUMNS,
    DumpTable,
    decode,
    get_data_lines,
    get_rejected_lines,
    build_column_exprs,
    parse_table_rows,
)
from martkit.plans.flights.project import MODELS
from martkit.plans.flights.refresh import refresh
from martkit.scratch import save_and_measure
from martkit.session import overridden
from martkit.sources.files import FilePath
from martkit.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

LINE_QUARANTINE_TABLE = "quarantine.dump_lines"
DUMP_QUARANTINE_TABLE = "quarantine.dumps"
DEFINITION_QUARANTINE_TABLE = "quarantine.dump_definitions"
BINARY_DUMP_MESSAGE = (
    "this is a binary archive; convert it to plain SQL with pg_restore and load that"
)
TABLE_SIZES_SCHEMA = "table_name string, row_count bigint, total_bytes bigint"
# Maximum number of rejected dumps or restored tables to log. The report includes all of them.
MAX_LOGGED_ROWS = 100


@dataclass(frozen=True)
class RestoreReport:
    """Summary of a restore run."""

    # loaded_rows, rejected_rows and skipped_rows per dump_id and table_name.
    lines: DataFrame
    # row_count, total_bytes and a human-readable size per restored table_name, largest first.
    tables: DataFrame
    # The dump_id and error message of each rejected binary dump.
    refused: DataFrame
    # Number of plain-text dumps read. If zero, no existing table was overwritten.
    plain_dumps: int


def restore(
    warehouse: Warehouse, dumps: DumpText, tables: Sequence[DumpTable] = DECLARED_TABLES
) -> RestoreReport:
    """Overwrite `tables` with their rows from all dumps, and quarantine invalid lines.

    Blocks of other tables are skipped and binary dumps are rejected. If no dump remains, existing
    tables are left unchanged. Otherwise every table is fully overwritten, so the restore is
    idempotent: rerunning it, even after a partial run, neither loses nor duplicates rows.
    """
    for model in MODELS:
        warehouse.create_schema(model.schema)
    plain_dump_count = reject_binary_dumps(warehouse, dumps)
    tables_to_load = [
        t
        for t in tables
        if plain_dump_count
        or warehouse.location(to_warehouse_table_name(t.name)) is None
    ]
    # Allow concurrent writers for both output partitions so tasks can skip the pre-write sort.
    with overridden(warehouse.spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        results = warehouse.side_by_side(
            partial(_write_table_and_rejects, warehouse, dumps), tables_to_load
        )
    if plain_dump_count:
        rejected_df = warehouse.replace(
            LINE_QUARANTINE_TABLE, union_all(df for _, df in results)
        )
    else:
        rejected_df = _union_rejected_lines(dumps, tables)
    is_declared = col("table_name").isin([table.name for table in tables])
    sizes_df = literal_rows(
        warehouse.spark, [size_row for size_row, _ in results], TABLE_SIZES_SCHEMA
    )
    line_counts_df = count_lines_by_outcome(
        dumps.table_totals().withColumn("declared", is_declared), rejected_df
    )
    return build_restore_report(warehouse, line_counts_df, sizes_df, plain_dump_count)


def reject_binary_dumps(warehouse: Warehouse, dumps: DumpText) -> int:
    """Quarantine and log the binary dumps, and return the number of plain-text dumps."""

    def write_quarantine(dumps_df: DataFrame) -> DataFrame:
        binary_df = dumps_df.filter("is_binary").select(
            "dump_id", lit(BINARY_DUMP_MESSAGE).alias("message")
        )
        return warehouse.replace(DUMP_QUARANTINE_TABLE, binary_df)

    rejected_df, metrics = save_and_measure(
        dumps.dumps(), write_quarantine, plain="count_if(NOT is_binary)"
    )
    for dump_id, message in rejected_df.take(MAX_LOGGED_ROWS):
        log.warning("refused dump %s: %s", dump_id, message)
    if not metrics["plain"]:
        log.error(
            "there is no plain dump to restore from, so the stored tables stay as they are"
        )
    return metrics["plain"]


def count_lines_by_outcome(totals_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Split `data_lines` per dump and table into loaded, rejected and skipped (not `declared`)."""
    join_keys = ["dump_id", "table_name"]
    return totals_df.join(
        rejected_df.groupBy(*join_keys).count(), join_keys, "left"
    ).selectExpr(
        *join_keys,
        "if(declared, data_lines - coalesce(count, 0), 0) AS loaded_rows",
        "coalesce(count, 0) AS rejected_rows",
        "if(declared, 0, data_lines) AS skipped_rows",
    )


def build_restore_report(
    warehouse: Warehouse,
    line_counts_df: DataFrame,
    sizes_df: DataFrame,
    plain_dump_count: int,
) -> RestoreReport:
    """Build the restore report and log the largest tables."""
    tables_df = sizes_df.withColumn("size", pretty_size(col("total_bytes")))
    tables_df = tables_df.orderBy(desc("total_bytes"), "table_name")
    for table_name, row_count, _, size in tables_df.take(MAX_LOGGED_ROWS):
        log.info("restored %s: %d rows, %s", table_name, row_count, size)
    log.info("lines that did not load are in %s", LINE_QUARANTINE_TABLE)
    return RestoreReport(
        line_counts_df,
        tables_df,
        warehouse.read(DUMP_QUARANTINE_TABLE),
        plain_dump_count,
    )


def load_table(warehouse: Warehouse, dumps: DumpText, table: DumpTable) -> DataFrame:
    """Overwrite one table with its rows from all dumps, and return it."""
    return warehouse.replace(
        to_warehouse_table_name(table.name), parse_table_rows(dumps, table)
    )


def quarantine_rejects(
    warehouse: Warehouse, dumps: DumpText, tables: Sequence[DumpTable] = DECLARED_TABLES
) -> DataFrame:
    """Overwrite the quarantine table with the rejected lines of `tables`, and return it."""
    return warehouse.replace(
        LINE_QUARANTINE_TABLE, _union_rejected_lines(dumps, tables)
    )


def set_up_warehouse(
    warehouse: Warehouse, dumps: DumpText, refreshed_at: datetime | None = None
) -> DataFrame:
    """Restore the flights, build the downstream models, and return the data quality report."""
    restore(warehouse, dumps, [FLIGHTS])
    return refresh(warehouse, refreshed_at=refreshed_at)


def to_warehouse_table_name(table_name: str) -> str:
    """Return the warehouse table name. Invalid or reserved names are sanitized and hash-suffixed."""
    sanitized = ".".join(
        re.sub(r"[^a-z0-9_]", "_", part.lower()) for part in table_name.split(".", 1)
    )
    if sanitized == table_name and sanitized not in (
        LINE_QUARANTINE_TABLE,
        DUMP_QUARANTINE_TABLE,
        DEFINITION_QUARANTINE_TABLE,
    ):
        return sanitized
    return f"{sanitized}_{hashlib.sha256(table_name.encode()).hexdigest()[:8]}"


def _write_table_and_rejects(
    warehouse: Warehouse, dumps: DumpText, table: DumpTable
) -> tuple[tuple, DataFrame]:
    """Write a table and its rejected lines in one pass, and return its size and those lines."""
    table_name = to_warehouse_table_name(table.name)
    spark = warehouse.spark
    data_dir = warehouse.data_folder(table_name)
    decoded_df = decode(get_data_lines(dumps, [table]), table)
    rejection_sql = (
        f"if(reason IS NULL, NULL, struct({', '.join(REJECT_COLUMNS)})) AS _rejection"
    )
    output_df = decoded_df.selectExpr(
        *build_column_exprs(table), rejection_sql, "reason IS NULL AS is_loaded"
    )

    def write_and_register(df: DataFrame) -> DataFrame:
        df.write.partitionBy("is_loaded").parquet(data_dir)
        return warehouse.adopt(
            table_name, f"{data_dir}/is_loaded=true", output_df.schema[:-2]
        )

    _, metrics = save_and_measure(
        output_df, write_and_register, rows="count_if(is_loaded)"
    )
    size_row = (
        table_name,
        metrics["rows"],
        FilePath(spark, warehouse.location(table_name)).total_bytes(),
    )
    written_df = spark.read.schema(output_df.schema).parquet(data_dir)
    return size_row, written_df.filter("NOT is_loaded").select("_rejection.*")


def _union_rejected_lines(dumps: DumpText, tables: Sequence[DumpTable]) -> DataFrame:
    lines_df = get_data_lines(dumps, tables)
    return union_all(get_rejected_lines(decode(lines_df, table)) for table in tables)
