"""Apply a change data capture (CDC) feed to the flights table and the mart.

Each update is either a flight's full new state or a delete marker. Updates may be late, duplicated
or out of order, so the latest one is determined only by `changed_at`, then `update_id`. This also
holds across batches, because applied updates are recorded in an audit table.

Once the flights table is partitioned by day, a merge scans two columns of the whole table to find
the matching flights, then fully reads and rewrites only the affected partitions. A merge partitions
the table automatically unless it is small.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from martkit.functions import sql
from martkit.operators.ordered import OrderedGroups
from martkit.operators.relational import last_per_key
from martkit.operators.skew import HotKeys, lookup_join
from martkit.plans.flights.models import daily_flight_stats, stage_flights
from martkit.plans.flights.project import MART, SOURCE
from martkit.scratch import checkpoint, estimate_size_bytes, scratch_table
from martkit.sources.tables import FLIGHT_COLUMNS
from martkit.sources.warehouse import Warehouse

UPDATE_ORDER = ("changed_at", "update_id")
APPLIED_UPDATES_TABLE = "audit.applied_flight_updates"
# The partition column of the flights table: the UTC date of the scheduled departure, or "none".
DEPARTURE_DAY_COLUMN = "departure_day"
# Below this size, rewriting the whole table is faster than opening one file per daily partition.
PARTITION_THRESHOLD_BYTES = 256 * 1024 * 1024


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per flight, which may be a delete. Null flight ids are ignored."""
    return last_per_key(
        updates.filter("flight_id IS NOT NULL"), ["flight_id"], UPDATE_ORDER
    )


def write_flights_by_day(
    warehouse: Warehouse,
    flights: DataFrame,
    overwrite_days: Collection[str] | None = None,
) -> DataFrame:
    """Overwrite the flights table, or only the given day partitions, and return the full table."""
    flights_with_day = flights.withColumn(
        DEPARTURE_DAY_COLUMN,
        _day_partition_value(sql.local_date("scheduled_departure")),
    )
    stored = warehouse.replace_partitions(
        SOURCE.table, flights_with_day, DEPARTURE_DAY_COLUMN, overwrite_days
    )
    return stored.drop(DEPARTURE_DAY_COLUMN)


class FlightMerge:
    """A merge of one batch of updates into the flights table, as upserts and deletes."""

    def __init__(self, warehouse: Warehouse, updates: DataFrame) -> None:
        self._warehouse = warehouse
        flights = warehouse.read(SOURCE.table).select(
            "flight_id", "scheduled_departure"
        )
        # Materialize so that Spark knows the size and shuffles the flights only for a large batch.
        self._latest = _drop_stale_updates(
            warehouse, scratch_table(get_latest_updates(updates))
        )
        self._hot_ids = HotKeys.find(flights, ["flight_id"])
        self._taken_out = checkpoint(self._against_updates(flights, "left_semi"))
        self._put_in = self._latest.filter("NOT removed").select(*FLIGHT_COLUMNS)

    def touched_days(self, zone: str = "UTC", margin: int = 0) -> set[str]:
        """Return the days in `zone` with removed or added rows, plus `margin` days on each side."""
        changed_rows = self._taken_out.union(
            self._put_in.select(self._taken_out.columns)
        )
        with_offsets = changed_rows.selectExpr(
            "*", f"explode(sequence({-margin}, {margin})) AS shift"
        )
        day_col = _day_partition_value(
            f"{sql.local_date('scheduled_departure', zone)} + shift"
        )
        return {day for (day,) in with_offsets.select(day_col).distinct().collect()}

    def result(self, partition_days: Collection[str] | None = None) -> DataFrame:
        """Return the upserted flights, plus the unchanged ones for at least the given UTC days."""
        flights = self._warehouse.read(SOURCE.table, partition_days).select(
            *FLIGHT_COLUMNS
        )
        return self._against_updates(flights, "left_anti").unionByName(self._put_in)

    def store(self) -> DataFrame:
        """Write the merge and return all flights with their `origin`: kept, updated or inserted.

        Updates are written to the audit table first. A retry still applies those already recorded.
        """
        self._warehouse.append(
            APPLIED_UPDATES_TABLE, self._latest.select("flight_id", *UPDATE_ORDER)
        )
        if self._warehouse.files(SOURCE.table).partitioned_by:
            affected_days = self.touched_days()
            stored = write_flights_by_day(
                self._warehouse, self.result(affected_days), affected_days
            )
        elif (
            estimate_size_bytes(self._warehouse.read(SOURCE.table))
            >= PARTITION_THRESHOLD_BYTES
        ):
            stored = write_flights_by_day(self._warehouse, self.result())
        else:
            stored = self._warehouse.replace(SOURCE.table, self.result())
        matched_ids = self._taken_out.selectExpr(
            "flight_id", "'updated' AS origin"
        ).distinct()
        origins = self._put_in.select("flight_id").join(
            matched_ids, "flight_id", "left"
        )
        merged = stored.join(
            origins.fillna({"origin": "inserted"}), "flight_id", "left"
        )
        return merged.fillna({"origin": "kept"})

    def _against_updates(self, flights: DataFrame, how: str) -> DataFrame:
        changed_ids = self._latest.select("flight_id")
        return lookup_join(flights, changed_ids, ["flight_id"], how, self._hot_ids)


def merge_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Merge `updates` into the flights table and return it. On failure, the table is unchanged."""
    return FlightMerge(warehouse, updates).store()


def refresh_affected_days(
    warehouse: Warehouse,
    merge: FlightMerge,
    refreshed_at: datetime | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Refresh the mart incrementally, recomputing only the days affected by `merge`.

    Returns the stored mart with a `touched` flag. The result matches a full rebuild after the merge.
    """
    affected_days = merge.touched_days(zone)
    is_affected = _day_partition_value("flight_date").isin(*sorted(affected_days))
    flights = merge.result(
        affected_days if zone == "UTC" else merge.touched_days(zone, margin=1)
    )
    recomputed = daily_flight_stats(
        stage_flights(flights, zone).filter(is_affected), refreshed_at
    )
    unchanged = warehouse.read(MART.table).filter(~is_affected)
    mart = warehouse.replace(MART.table, unchanged.unionByName(recomputed))
    return mart.withColumn("touched", is_affected)


def apply_updates(
    warehouse: Warehouse,
    updates: DataFrame,
    refreshed_at: datetime | None = None,
    zone: str = "UTC",
) -> DataFrame:
    """Apply `updates` to the mart, if it exists, and to the flights table. Return the flights.

    The mart is refreshed first because only the pre-merge table has a rescheduled flight's previous
    date. This makes it safe to retry a run that fails between the two writes.
    """
    merge = FlightMerge(warehouse, updates)
    if warehouse.location(MART.table):
        refresh_affected_days(warehouse, merge, refreshed_at, zone)
    return merge.store()


def build_status_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each flight's status, with periods numbered from 1.

    A period is valid from its first update until the next period starts. The last is open-ended.
    """
    changes = updates.filter("flight_id IS NOT NULL").selectExpr(
        "flight_id", *UPDATE_ORDER, "struct(status, removed) AS state"
    )
    hot_keys = HotKeys.find(changes, ["flight_id"])
    is_period_start = "NOT state <=> previous_state"
    with_period_no = (
        OrderedGroups.of(changes.distinct(), ["flight_id"], UPDATE_ORDER, hot_keys)
        .with_last_before("previous_state", col("state"))
        .with_running_count("period_no", expr(is_period_start))
        .rows
    )
    # An update that starts a new period is emitted twice, so that it also closes the previous one.
    membership_expr = f"explode(if({is_period_start} AND period_no > 1, array(true, false), array(true)))"
    return (
        with_period_no.selectExpr("*", f"{membership_expr} AS is_member")
        .groupBy("flight_id", expr("int(period_no - if(is_member, 0, 1)) AS period_no"))
        .agg(
            expr("max(state.status) FILTER (WHERE is_member) AS status"),
            expr("max(state.removed) FILTER (WHERE is_member) AS removed"),
            expr("min(changed_at) AS valid_from"),
            expr("max(changed_at) FILTER (WHERE NOT is_member) AS valid_to"),
            expr("count_if(is_member) AS update_count"),
        )
    )


def _day_partition_value(date_expr: str) -> Column:
    return expr(f"nvl(string({date_expr}), 'none')")


def _drop_stale_updates(warehouse: Warehouse, latest_updates: DataFrame) -> DataFrame:
    """Drop updates for flights that already have a newer update in the audit table."""
    if warehouse.location(APPLIED_UPDATES_TABLE) is None:
        return latest_updates
    order_key = f"struct({', '.join(UPDATE_ORDER)})"
    applied_updates = warehouse.read(APPLIED_UPDATES_TABLE).selectExpr(
        "flight_id", f"{order_key} AS applied"
    )
    stale_ids = (
        applied_updates.join(latest_updates, "flight_id")
        .filter(f"applied > {order_key}")
        .select("flight_id")
    )
    return scratch_table(latest_updates.join(stale_ids, "flight_id", "left_anti"))
