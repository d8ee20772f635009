"""Streaming jobs that maintain the flight models, data quality checks and latest flight state."""

from functools import partial

from pyspark.sql import DataFrame

from martkit.functions.aggregates import count_where, row_count
from martkit.operators.checks import CheckKind
from martkit.operators.relational import aggregates_as_rows
from martkit.plans.flights.changes import get_latest_updates
from martkit.plans.flights.models import daily_stats, stage_flights
from martkit.plans.flights.project import REQUIRED_STAGING_COLUMNS
from martkit.sources.tables import FLIGHT_COLUMNS
from martkit.streaming.runner import LiveTable, StreamRunner, UpsertTable

STAGED_FLIGHTS = "live.stg_flights"
DAILY_STATS = "live.daily_flight_stats"
CHECK_REPORT = "live.flight_checks"
FAILING_IDS = "live.failing_flight_ids"
FLIGHT_STATE = "live.flight_state"


def keep_staged_flights(runner: StreamRunner, flights: DataFrame) -> LiveTable:
    """Stage incoming flights and append them to the staging table."""
    return runner.append(STAGED_FLIGHTS, stage_flights(flights))


def keep_daily_stats(runner: StreamRunner, flights: DataFrame) -> LiveTable:
    """Maintain the daily stats mart. The streaming state holds one row per day and status."""
    return runner.replace(DAILY_STATS, daily_stats(stage_flights(flights)))


def keep_flight_state(runner: StreamRunner, updates: DataFrame) -> LiveTable:
    """Upsert each flight's latest update. Deletes stay as tombstones to supersede older updates."""
    latest_df = get_latest_updates(updates).select(
        *FLIGHT_COLUMNS, "update_id", "changed_at", "removed"
    )
    table = UpsertTable(
        runner.warehouse, FLIGHT_STATE, ["flight_id"], removal_flag="removed"
    )
    return runner.upsert(table, latest_df)


def keep_check_report(runner: StreamRunner, flights: DataFrame) -> LiveTable:
    """Run the staging checks continuously, detecting duplicate IDs across micro-batches.

    The stream counts rows and nulls per flight ID. Only failing IDs are written to a table, and
    the report is aggregated from that table after each micro-batch.
    """
    null_conditions = {
        f"null_{name}": f"{name} IS NULL" for name in REQUIRED_STAGING_COLUMNS
    }
    failing_df = (
        stage_flights(flights)
        .groupBy("flight_id")
        .agg(
            row_count().alias("n_records"),
            *(
                count_where(condition).alias(name)
                for name, condition in null_conditions.items()
            ),
        )
        .filter(f"n_records > 1 OR {' + '.join(null_conditions)} > 0")
    )
    failing_table = UpsertTable(runner.warehouse, FAILING_IDS, ["flight_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        runner.warehouse.replace(
            CHECK_REPORT, _build_check_report(failing_table.apply(batch_df, batch_id))
        )

    query = runner.for_each_batch(CHECK_REPORT, failing_df, write_batch)
    return LiveTable((query,), partial(runner.warehouse.read, CHECK_REPORT))


def _build_check_report(failing_df: DataFrame) -> DataFrame:
    failure_exprs = {
        ("flight_id", CheckKind.UNIQUE): "count(flight_id) FILTER (WHERE n_records > 1)"
    }
    for name in REQUIRED_STAGING_COLUMNS:
        failure_exprs[name, CheckKind.NOT_NULL] = f"coalesce(sum(null_{name}), 0)"
    result_exprs = [
        f"struct('{column}' AS column_name, '{kind}' AS check_name, {count_expr} AS failures)"
        for (column, kind), count_expr in failure_exprs.items()
    ]
    return aggregates_as_rows(failing_df, result_exprs).selectExpr(
        "*", "failures = 0 AS passed"
    )
