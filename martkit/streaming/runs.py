"""Incrementally maintain job run tables from a stream of run event deliveries."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, unix_micros

from martkit.functions import sql
from martkit.operators.relational import upsert
from martkit.operators.skew import HotKeys, lookup_join
from martkit.plans.runs.events import (
    EVENT_KEY,
    RUN_KEY,
    get_invalid_deliveries,
    get_valid_events,
)
from martkit.plans.runs.history import build_run_lineage
from martkit.scratch import save_and_measure, scratch_table
from martkit.sources.warehouse import Warehouse
from martkit.streaming.runner import (
    LiveTable,
    StreamRunner,
    UpsertTable,
    deduplicate_stream,
)

EVENTS = "live.run_events"
INVALID_DELIVERIES = "quarantine.run_events"
RUNS = "live.runs"
OBSERVED_EDGES = "live.observed_lineage"
HOURLY_OUTCOMES = "live.hourly_run_outcomes"
WATCHED_RUNS = "live.watched_runs"
OVERDUE_RUNS = "live.overdue_runs"

# Maps each event type counted in the hourly table to its output column.
OUTCOME_COLUMNS = {
    "START": "started",
    "COMPLETE": "completed",
    "FAIL": "failed",
    "ABORT": "aborted",
}


def keep_events(runner: StreamRunner, deliveries: DataFrame) -> LiveTable:
    """Deduplicate and store valid events, and quarantine invalid deliveries."""
    events = runner.append(
        EVENTS, deduplicate_stream(get_valid_events(deliveries).select(*EVENT_KEY))
    )
    quarantine = runner.append(INVALID_DELIVERIES, get_invalid_deliveries(deliveries))
    return LiveTable(events.queries + quarantine.queries, events.read)


def keep_runs(runner: StreamRunner, deliveries: DataFrame) -> LiveTable:
    """Maintain one row per run with its state, timestamps and datasets."""
    table = UpsertTable(runner.warehouse, RUNS, RUN_KEY)
    return runner.upsert(table, build_run_lineage(get_valid_events(deliveries)))


def keep_hourly_outcomes(runner: StreamRunner, deliveries: DataFrame) -> LiveTable:
    """Count the distinct runs that started or ended, per namespace and hour of event time."""
    keys = ["job_namespace", "hour_start"]
    outcomes_df = (
        get_valid_events(deliveries)
        .filter(col("event_type").isin(*OUTCOME_COLUMNS))
        .selectExpr(
            *RUN_KEY, "event_type", f"{sql.hour_start('event_time')} AS hour_start"
        )
    )
    counts = [
        count_if(col("event_type") == event_type).alias(name)
        for event_type, name in OUTCOME_COLUMNS.items()
    ]
    table = UpsertTable(runner.warehouse, HOURLY_OUTCOMES, keys)
    return runner.upsert(
        table, deduplicate_stream(outcomes_df).groupBy(*keys).agg(*counts)
    )


def maintain_observed_lineage(
    runner: StreamRunner, deliveries: DataFrame, entities: DataFrame
) -> LiveTable:
    """Maintain the lineage edges that completed runs report between non-deleted `entities`.

    Each edge records when it was first and last seen.
    """
    edge_keys = ["upstream", "downstream"]
    observed_edges_df = (
        get_valid_events(deliveries)
        .filter("event_type = 'COMPLETE'")
        .selectExpr(
            "event_time", "outputs", "explode(array_distinct(inputs)) AS upstream"
        )
        .selectExpr(
            "event_time", "upstream", "explode(array_distinct(outputs)) AS downstream"
        )
        .filter("upstream != downstream")
        .groupBy(*edge_keys)
        .agg(
            F.min("event_time").alias("first_seen_at"),
            F.max("event_time").alias("last_seen_at"),
        )
    )
    table = UpsertTable(runner.warehouse, OBSERVED_EDGES, edge_keys)
    active_df = entities.filter("NOT deleted")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        edges_df = batch_df = scratch_table(batch_df)
        for key in edge_keys:
            hot_keys = HotKeys.find(batch_df, [key])
            edges_df = lookup_join(
                edges_df,
                active_df.selectExpr(f"fqn AS {key}"),
                [key],
                "left_semi",
                hot_keys,
            )
        table.apply(edges_df.select(*batch_df.columns), batch_id)

    return LiveTable(
        (runner.for_each_batch(OBSERVED_EDGES, observed_edges_df, process_batch),),
        table.read,
    )


def keep_overdue_runs(
    runner: StreamRunner,
    deliveries: DataFrame,
    allowed: timedelta = timedelta(minutes=30),
) -> LiveTable:
    """Maintain a view of the runs with no terminal event within `allowed` of their start.

    The current time is the maximum event time across all runs, tracked in a grand total row with
    a null run key. Only runs that are open or ended late are stored, which limits how much each
    micro-batch rewrites.
    """
    is_terminal = "event_type IN ('COMPLETE', 'FAIL', 'ABORT')"
    timings_df = (
        get_valid_events(deliveries)
        .groupingSets([RUN_KEY, []], *RUN_KEY)
        .agg(
            expr("min(if(event_type = 'START', event_time, NULL)) AS started_at"),
            expr(f"min(if({is_terminal}, event_time, NULL)) AS first_end_at"),
            expr("max(unix_micros(event_time)) AS latest_micros"),
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        _update_watched_runs(runner.warehouse, batch_df, allowed)
        publish_overdue_view()

    def publish_overdue_view() -> DataFrame:
        runner.warehouse.register(WATCHED_RUNS)
        watched_table = runner.warehouse.sql_name(WATCHED_RUNS)
        overdue_sql = f"SELECT * EXCEPT (overdue) FROM {watched_table} WHERE overdue"
        return runner.warehouse.publish_view(OVERDUE_RUNS, overdue_sql)

    return LiveTable(
        (runner.for_each_batch(OVERDUE_RUNS, timings_df, process_batch),),
        publish_overdue_view,
    )


def _update_watched_runs(
    warehouse: Warehouse, batch_df: DataFrame, allowed: timedelta
) -> None:
    batch_df, metrics = save_and_measure(
        batch_df, scratch_table, now="max(latest_micros)"
    )
    table_exists = warehouse.location(WATCHED_RUNS) is not None
    if table_exists and metrics["now"] is None:
        return
    runs_df = batch_df.filter("run_id IS NOT NULL").drop("latest_micros")
    if table_exists:
        runs_df = upsert(warehouse.read(WATCHED_RUNS).drop("overdue"), runs_df, RUN_KEY)
    deadline = unix_micros("started_at") + allowed // timedelta(microseconds=1)
    end_or_now = coalesce(unix_micros("first_end_at"), lit(metrics["now"]))
    flagged_df = runs_df.filter("started_at IS NOT NULL").withColumn(
        "overdue", end_or_now > deadline
    )
    warehouse.replace(
        WATCHED_RUNS, flagged_df.filter("overdue OR first_end_at IS NULL")
    )
