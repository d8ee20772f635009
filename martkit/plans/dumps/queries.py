"""Entry points for the dump jobs, which read the `dump_lines` table from a source directory."""

from pyspark.sql import DataFrame, SparkSession

from martkit.operators.relational import union_all
from martkit.plans.dumps import inspection, restore
from martkit.plans.dumps.blocks import DumpText
from martkit.plans.dumps.fields import DECLARED_TABLES, DUMP_ID_COLUMN, parse_table_rows
from martkit.plans.dumps.restore_all import restore_all
from martkit.sources.tables import read_source
from martkit.sources.warehouse import Warehouse


def build_preflight_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each dump's format, its block count and whether it is truncated."""
    return inspection.preflight(_read_dumps(spark, source_dir))


def load_typed_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the valid rows of all declared tables, tagged with their `table_name`."""
    dumps = _read_dumps(spark, source_dir)
    table_dfs = (
        parse_table_rows(dumps, table).selectExpr(f"'{table.name}' AS table_name", "*")
        for table in DECLARED_TABLES
    )
    return union_all(table_dfs).withColumnRenamed(DUMP_ID_COLUMN, "dump_id")


def quarantine_rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine invalid lines with their rejection reason."""
    dumps = _read_dumps(spark, source_dir)
    return restore.quarantine_rejects(Warehouse.scratch(spark), dumps).drop("line_no")


def reconcile_dumps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each dump's flights against the live table."""
    flights_df = read_source(spark, source_dir, "flights")
    return inspection.reconcile_flights(_read_dumps(spark, source_dir), flights_df)


def restore_with_dump_schemas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restore every table using the dumps' own schemas, and report row counts and column types."""
    return restore_all(Warehouse.scratch(spark), _read_dumps(spark, source_dir)).lines


def _read_dumps(spark: SparkSession, source_dir: str) -> DumpText:
    return DumpText(read_source(spark, source_dir, "dump_lines"))
