"""Inspect dumps without restoring them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, struct

from martkit.operators.skew import lookup_join
from martkit.plans.dumps.blocks import DumpText
from martkit.plans.dumps.fields import FLIGHTS, DUMP_ID_COLUMN, parse_table_rows
from martkit.scratch import checkpoint, scratch_table
from martkit.sources.tables import FLIGHT_COLUMNS


def preflight(dumps: DumpText) -> DataFrame:
    """Report each dump's format and size, plus block counts and truncation for plain dumps."""
    totals_df = (
        dumps.table_totals()
        .groupBy("dump_id")
        .agg(expr("sum(block_count) AS blocks"), expr("sum(data_lines) AS lines"))
    )
    return (
        dumps.dumps()
        .join(totals_df, "dump_id", "left")
        .selectExpr(
            "dump_id",
            "if(is_binary, 'custom', 'plain') AS dump_format",
            "line_count",
            "if(is_binary, NULL, coalesce(blocks, 0)) AS block_count",
            "if(is_binary, NULL, coalesce(lines, 0)) AS data_lines",
            "if(is_binary, NULL, cut_off) AS cut_off",
        )
    )


def reconcile_flights(dumps: DumpText, flights_df: DataFrame) -> DataFrame:
    """Reconcile each dump's flights against the live table and count rows by match status.

    Only live flights whose ID appears in a dump are compared. Both sides are deduplicated by row
    and then by ID, so a join key matches at most one row per dump however often it is repeated.
    """
    flight_struct = struct(*FLIGHT_COLUMNS).alias("flight")
    dump_id = col(DUMP_ID_COLUMN).alias("dump_id")
    dump_rows_df = scratch_table(
        parse_table_rows(dumps, FLIGHTS).groupBy(dump_id, flight_struct).count()
    )
    dump_flight_ids_df = scratch_table(
        dump_rows_df.select("flight.flight_id").distinct()
    )
    matched_df = lookup_join(flights_df, dump_flight_ids_df, ["flight_id"], "left_semi")
    live_rows_df = checkpoint(
        matched_df.select(flight_struct, lit(True).alias("same")).distinct()
    )
    live_ids_df = live_rows_df.selectExpr(
        "flight.flight_id", "true AS known"
    ).distinct()
    counts_by_id_df = (
        dump_rows_df.join(live_rows_df, "flight", "left")
        .groupBy("dump_id", "flight.flight_id")
        .agg(expr("sum(count) AS lines"), expr("sum(if(same, count, 0)) AS identical"))
    )
    return (
        counts_by_id_df.join(live_ids_df, "flight_id", "left")
        .groupBy("dump_id")
        .agg(
            expr("sum(lines) AS dump_rows"),
            expr("sum(identical) AS identical"),
            expr("sum(if(known, lines - identical, 0)) AS different"),
            expr("sum(if(known OR flight_id IS NULL, 0, lines)) AS not_in_table"),
            expr("sum(if(flight_id IS NULL, lines, 0)) AS without_id"),
        )
    )
