"""Aggregate valid events into one row per run.

Only min, max and set aggregates are used. They support partial aggregation before the shuffle,
work in streaming queries, and are unaffected by duplicate or out-of-order events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, greatest

from martkit.functions.aggregates import sorted_set
from martkit.plans.runs.events import RUN_KEY

RUN_LINEAGE_COLUMNS = (*RUN_KEY, "state", "started_at", "ended_at", "inputs", "outputs")


def get_run_outcomes(events_df: DataFrame) -> DataFrame:
    """Return one row per run with its state and timestamps.

    `started_at` is the earliest START. `state` and `ended_at` come from the latest terminal event,
    with ties resolved in the order FAIL, ABORT, COMPLETE. A run with no terminal event is RUNNING.
    `completed_at` is the latest COMPLETE, regardless of any later events.
    """
    return _add_run_state(
        events_df.groupBy(*RUN_KEY).agg(*_build_event_time_aggregates())
    )


def get_runs_with_datasets(events_df: DataFrame) -> DataFrame:
    """Return `get_run_outcomes` plus the sorted, distinct `inputs` and `outputs` of each run's events."""
    exploded_df = events_df.selectExpr(
        "* EXCEPT (inputs, outputs)",
        "inline_outer(arrays_zip(inputs, outputs)) AS (input, output)",
    )
    dataset_aggregates = [
        sorted_set("input").alias("inputs"),
        sorted_set("output").alias("outputs"),
    ]
    return _add_run_state(
        exploded_df.groupBy(*RUN_KEY).agg(
            *_build_event_time_aggregates(), *dataset_aggregates
        )
    )


def build_run_lineage(events_df: DataFrame) -> DataFrame:
    """Select the published run lineage columns from `get_runs_with_datasets`."""
    return get_runs_with_datasets(events_df).select(*RUN_LINEAGE_COLUMNS)


def _build_event_time_aggregates() -> list[Column]:
    return [
        expr("min(if(event_type = 'START', event_time, NULL)) AS started_at"),
        expr("max(if(event_type = 'COMPLETE', event_time, NULL)) AS completed_at"),
        expr("max(if(event_type = 'FAIL', event_time, NULL)) AS failed_at"),
        expr("max(if(event_type = 'ABORT', event_time, NULL)) AS aborted_at"),
    ]


def _add_run_state(event_times_df: DataFrame) -> DataFrame:
    state_sql = """CASE ended_at
        WHEN failed_at THEN 'FAIL'
        WHEN aborted_at THEN 'ABORT'
        WHEN completed_at THEN 'COMPLETE'
        ELSE 'RUNNING' END"""
    return (
        event_times_df.withColumn(
            "ended_at", greatest("completed_at", "failed_at", "aborted_at")
        )
        .withColumn("state", expr(state_sql))
        .drop("failed_at", "aborted_at")
    )
