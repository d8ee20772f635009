"""Reports on job reliability, run duration and data freshness."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, unix_micros, when

from martkit.functions import sql
from martkit.functions.scalars import timestamp_literal
from martkit.operators.medians import banded_median
from martkit.operators.ordered import OrderedGroups
from martkit.operators.skew import HotKeys, lookup_join
from martkit.plans.runs.events import JOB_KEY, RUN_KEY
from martkit.scratch import checkpoint

HAS_VALID_DURATION = "state = 'COMPLETE' AND started_at <= ended_at"
RUN_DURATION_MICROS = sql.elapsed_micros("started_at", "ended_at")


def count_daily_runs(runs_df: DataFrame) -> DataFrame:
    """Count runs and distinct jobs by UTC start date and state."""
    run_date = expr(f"{sql.run_date('started_at')} AS run_date")
    return runs_df.groupBy(run_date, "state").agg(
        expr("count(*) AS run_count"), count_distinct(*JOB_KEY).alias("job_count")
    )


def compute_job_reliability(runs_df: DataFrame) -> DataFrame:
    """Compute each job's run counts by state, mean duration, and failures since its last success."""
    runs_df = checkpoint(runs_df.select(*JOB_KEY, "state", "started_at", "ended_at"))
    job_stats_df = runs_df.groupBy(*JOB_KEY).agg(
        expr("count(*) AS run_count"),
        expr("count_if(state = 'COMPLETE') AS completed"),
        expr("count_if(state = 'FAIL') AS failed"),
        expr("count_if(state = 'ABORT') AS aborted"),
        expr("count_if(state = 'RUNNING') AS running"),
        expr(
            f"avg({RUN_DURATION_MICROS}) FILTER (WHERE {HAS_VALID_DURATION}) / 1e6 AS avg_seconds"
        ),
        expr("max(ended_at) FILTER (WHERE state = 'COMPLETE') AS last_success_at"),
    )
    failure_streaks_df = (
        lookup_join(
            runs_df.filter("state = 'FAIL'"),
            job_stats_df.select(*JOB_KEY, "last_success_at"),
            JOB_KEY,
        )
        .filter("last_success_at IS NULL OR ended_at > last_success_at")
        .groupBy(*JOB_KEY)
        .agg(expr("count(*) AS failures_since"))
    )
    return job_stats_df.join(failure_streaks_df, list(JOB_KEY), "left").fillna(
        {"failures_since": 0}
    )


def find_slow_runs(
    runs_df: DataFrame, factor: float = 3, min_runs: int = 5
) -> DataFrame:
    """Find completed runs that took more than `factor` times their job's exact median duration."""
    durations_df = checkpoint(
        runs_df.filter(HAS_VALID_DURATION).selectExpr(
            *RUN_KEY, f"{RUN_DURATION_MICROS} AS micros"
        )
    )
    medians_df = banded_median(durations_df, JOB_KEY, "micros").filter(
        f"group_size >= {min_runs}"
    )
    return (
        lookup_join(durations_df, medians_df, JOB_KEY, "inner")
        .filter(f"micros > {factor} * median")
        .selectExpr(
            *RUN_KEY, "micros / 1e6 AS run_seconds", "median / 1e6 AS median_seconds"
        )
    )


def find_stale_input_runs(runs_df: DataFrame) -> DataFrame:
    """Find runs that started while the latest build of an input was unfinished or had failed.

    This is an as-of join: each dataset's reads and writes are ordered by start time, and each read
    is matched to the latest preceding write. Reads sort first, so a write with the same timestamp
    is not matched. Hot datasets that are only read or only written cannot have stale reads, so
    they are filtered out before the shuffle.
    """
    started_runs_df = checkpoint(runs_df.filter("started_at IS NOT NULL"))
    unpivot_sql = "stack(2, false, inputs, true, outputs) AS (writes, datasets)"
    accesses_df = started_runs_df.selectExpr(
        *RUN_KEY, "state", "started_at", "ended_at", unpivot_sql
    ).selectExpr("* EXCEPT (datasets)", "explode(datasets) AS dataset")
    hot_keys = HotKeys.find(accesses_df, ["dataset"])
    read_or_write_only_keys = hot_keys.having(
        accesses_df, F.min("writes") == F.max("writes")
    )
    accesses_df = accesses_df.filter(~read_or_write_only_keys.contain_row())
    stale_reason_sql = """CASE
        WHEN writer.ended_at IS NULL OR writer.ended_at > started_at THEN 'unfinished'
        WHEN writer.state IN ('FAIL', 'ABORT') THEN 'failed' END AS problem"""
    return (
        OrderedGroups.of(
            accesses_df,
            ["dataset"],
            ["started_at", "writes", "run_id", *JOB_KEY],
            hot_keys,
        )
        .with_last_before(
            "writer", expr("if(writes, struct(run_id, state, ended_at), NULL)")
        )
        .rows.filter("NOT writes AND writer IS NOT NULL")
        .selectExpr(
            *RUN_KEY, "dataset", "writer.run_id AS writer_run_id", stale_reason_sql
        )
        .filter("problem IS NOT NULL")
    )


def compute_table_freshness(
    entities_df: DataFrame,
    events_df: DataFrame,
    at: datetime,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each non-deleted table's last build time and freshness status as of `at`."""
    latest_builds_df = (
        events_df.filter(
            (col("event_type") == "COMPLETE")
            & (col("event_time") <= timestamp_literal(at))
        )
        .selectExpr("explode(outputs) AS fqn", "event_time")
        .groupBy("fqn")
        .agg(F.max("event_time").alias("last_built_at"))
    )
    age_micros = unix_micros(timestamp_literal(at)) - unix_micros("last_built_at")
    is_stale = age_micros > max_age // timedelta(microseconds=1)
    freshness = when(is_stale, "stale").when(~is_stale, "fresh").otherwise("unknown")
    return (
        entities_df.filter("NOT deleted")
        .join(latest_builds_df, "fqn", "left")
        .select("fqn", "owner_name", "last_built_at", freshness.alias("freshness"))
    )
