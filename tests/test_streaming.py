"""Tests that streaming jobs match their batch results after a restart that replays a micro-batch."""

from itertools import count
from random import Random

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count_distinct, date_trunc

from martkit.plans.flights import duckdb_sql as flights_sql
from martkit.plans.runs import duckdb_sql as runs_sql
from martkit.plans.runs.events import EVENT_KEY, read_valid_events
from martkit.sources.tables import read_source, get_source_path
from martkit.sources.warehouse import Warehouse
from martkit.streaming import flights, runs
from martkit.streaming.runner import StreamRunner, UpsertTable, read_source_stream
from tests.awkward import build_arrow_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_local_path,
    collect_sorted_rows,
)
from tests.samples import (
    CENTURY_LATE_FLIGHT,
    CLEAN_FLIGHTS,
    at,
    make_deliveries,
    make_event,
)


class StreamSourceFolder:
    """Streaming input directory for one source table, read as one file per micro-batch."""

    def __init__(self, warehouse, base_dir, source):
        self._warehouse = warehouse
        self._folder = base_dir / "feed"
        self._source = source
        self._numbers = count()
        self._folder.mkdir()

    def add(self, rows):
        table = (
            build_arrow_table(rows, self._source) if isinstance(rows, list) else rows
        )
        temp_path = self._folder / "_arriving"
        parquet.write_table(table, temp_path)
        temp_path.rename(self._folder / f"{next(self._numbers)}.parquet")

    def start(self, job, interval=None):
        """Start `job` from only the warehouse root path, simulating a new process."""
        spark = self._warehouse.spark
        runner = StreamRunner(
            Warehouse(spark, self._warehouse.root), interval, state_partitions=2
        )
        return job(
            runner,
            read_source_stream(
                spark, str(self._folder), self._source, files_per_batch=1
            ),
        )

    def crash_before_the_last_commit(self):
        for commits_dir in to_local_path(self._warehouse.root).glob("**/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def streamed(warehouse, tmp_path, awkward):
    """Return a function that streams shuffled edge-case data through a job, simulating a crash midway."""

    def run_stream(job, source):
        table = parquet.read_table(get_source_path(awkward, source))
        shuffled_indices = Random(0).sample(range(table.num_rows), table.num_rows)
        source_folder = StreamSourceFolder(warehouse, tmp_path, source)
        source_folder.add(table.take(shuffled_indices[0::3]))
        source_folder.add(table.take(shuffled_indices[1::3]))
        source_folder.start(job).wait()
        source_folder.crash_before_the_last_commit()
        source_folder.add(table.take(shuffled_indices[2::3]))
        source_folder.add(table.slice(0, 0))
        return source_folder.start(job).wait().read()

    return run_stream


def test_staged_flights(streamed, awkward):
    result_df = streamed(flights.keep_staged_flights, "flights")
    assert_matches_sql(result_df, flights_sql.STAGED_FLIGHTS, awkward)


def test_daily_stats(streamed, awkward):
    result_df = streamed(flights.keep_daily_stats, "flights")
    assert_matches_sql(result_df, flights_sql.DAILY_STATS, awkward)


def test_check_report(streamed, awkward):
    expected_sql = f"""SELECT * EXCLUDE (relation) FROM ({flights_sql.CHECK_REPORT})
        WHERE relation = 'stg_flights'"""
    assert_matches_sql(
        streamed(flights.keep_check_report, "flights"), expected_sql, awkward
    )


def test_flight_state(streamed, awkward):
    result_df = streamed(flights.keep_flight_state, "flight_updates")
    expected_sql = f"""SELECT {", ".join(result_df.columns)} FROM ({flights_sql.LATEST_UPDATES})
        WHERE NOT removed"""
    assert_matches_sql(result_df, expected_sql, awkward)


def test_runs(streamed, awkward):
    assert_matches_sql(
        streamed(runs.keep_runs, "run_events"), runs_sql.RUN_LINEAGE, awkward
    )


def test_event_ingestion_deduplicates_and_quarantines(spark, streamed, awkward):
    valid_df = read_valid_events(spark, awkward)
    assert_same_rows(
        streamed(runs.keep_events, "run_events"), valid_df.select(*EVENT_KEY).distinct()
    )
    spark.catalog.refreshTable(runs.INVALID_DELIVERIES)
    quarantined_df = spark.table(runs.INVALID_DELIVERIES)
    raw_df = read_source(spark, awkward, "run_events")
    assert quarantined_df.exceptAll(raw_df).isEmpty()
    assert quarantined_df.count() == raw_df.count() - valid_df.count() > 0


def test_hourly_outcomes(spark, streamed, awkward):
    expected_df = (
        read_valid_events(spark, awkward)
        .groupBy("job_namespace", date_trunc("hour", "event_time").alias("hour_start"))
        .pivot("event_type", list(runs.OUTCOME_COLUMNS))
        .agg(count_distinct("job_name", "run_id"))
        .dropna("all", subset=list(runs.OUTCOME_COLUMNS))
        .fillna(0)
        .withColumnsRenamed(runs.OUTCOME_COLUMNS)
    )
    assert_same_rows(streamed(runs.keep_hourly_outcomes, "run_events"), expected_df)


def test_observed_lineage(spark, streamed, awkward):
    entities_df = read_source(spark, awkward, "catalog_entities")
    active_fqns = {row.fqn for row in entities_df.collect() if not row.deleted}
    times_by_edge = {}
    for *_, event_type, event_time, inputs, outputs in collect_sorted_rows(
        read_valid_events(spark, awkward)
    ):
        for upstream in active_fqns.intersection(
            inputs if event_type == "COMPLETE" else []
        ):
            for downstream in active_fqns.intersection(outputs) - {upstream}:
                times_by_edge.setdefault((upstream, downstream), []).append(event_time)
    result_df = streamed(
        lambda *args: runs.maintain_observed_lineage(*args, entities_df), "run_events"
    )
    assert times_by_edge
    assert collect_sorted_rows(result_df) == sorted(
        (*edge, min(ts), max(ts)) for edge, ts in times_by_edge.items()
    )


def test_overdue_runs_use_event_time_not_processing_time(warehouse, tmp_path):
    source_folder = StreamSourceFolder(warehouse, tmp_path, "run_events")

    def ingest_and_get_overdue(*payloads):
        source_folder.add(make_deliveries(*payloads))
        overdue_df = source_folder.start(runs.keep_overdue_runs).wait().read()
        source_folder.crash_before_the_last_commit()
        return collect_sorted_rows(overdue_df.select("run_id", "first_end_at"))

    start_events = [make_event(run_id, "START", "06:00:00") for run_id in ("a", "b")]
    assert (
        ingest_and_get_overdue(*start_events, make_event("x", "OTHER", "06:30:00"))
        == []
    )
    assert ingest_and_get_overdue(make_event("x", "OTHER", "06:30:01")) == [
        ("a", None),
        ("b", None),
    ]
    assert ingest_and_get_overdue(None) == [("a", None), ("b", None)]
    late_events = [
        make_event("a", "FAIL", "06:30:00"),
        make_event("c", "START", "06:00:00.5"),
    ]
    assert ingest_and_get_overdue(*late_events) == [("b", None), ("c", None)]
    abort_event = make_event("b", "ABORT", "07:00:00")
    assert ingest_and_get_overdue(abort_event) == [
        ("b", at("2026-08-14 07:00")),
        ("c", None),
    ]


def test_running_stream_updates_table_and_propagates_failure(
    spark, warehouse, tmp_path
):
    source_folder = StreamSourceFolder(warehouse, tmp_path, "flights")
    stream = source_folder.start(flights.keep_daily_stats, interval="50 milliseconds")
    for expected_count in (12, 24):
        source_folder.add(CLEAN_FLIGHTS)
        stream.queries[0].processAllAvailable()
        total_df = spark.table(flights.DAILY_STATS).selectExpr("sum(flight_count)")
        assert collect_sorted_rows(total_df) == [(expected_count,)]
    source_folder.add([CENTURY_LATE_FLIGHT])
    with pytest.raises(StreamingQueryException, match="out of range"):
        stream.wait()


def test_compaction_drops_only_superseded_rows(warehouse, frame):
    table = UpsertTable(
        warehouse, "tests.keyed", ["k"], "gone", batches_per_compaction=2
    )
    schema = "k int, v string, gone boolean"
    table.apply(
        frame([(key, "old", False) for key in (1, 2, None)], schema), batch_id=0
    )
    for _ in range(2):
        table.apply(frame([(2, "new", True), (None, "new", False)], schema), batch_id=1)
        assert collect_sorted_rows(table.read()) == [(1, "old"), (None, "new")]
        assert warehouse.read("tests.keyed_changes").count() == 3
