"""Test edge cases in aggregating run events into runs, and in the run reports."""

import pytest

from martkit.operators.ordered import OrderedGroups
from martkit.operators.skew import MIN_HOT_ROWS
from martkit.plans.runs import history, reports
from martkit.plans.runs.events import get_valid_events
from tests.compare import collect_sorted_rows
from tests.samples import at, make_deliveries, make_event


@pytest.fixture
def runs_of(frame):
    def build_runs(*payloads):
        return history.get_runs_with_datasets(
            get_valid_events(frame(make_deliveries(*payloads), "run_events"))
        )

    return build_runs


def make_run_events(run_id, start, end, end_state="COMPLETE", **kwargs):
    return make_event(run_id, "START", start, **kwargs), make_event(
        run_id, end_state, end, **kwargs
    )


def test_latest_terminal_event_sets_state_and_fail_wins_ties(runs_of):
    runs_df = runs_of(
        make_event("retried", "COMPLETE", "06:02:00", outputs="b"),
        make_event("retried", "FAIL", "06:01:00", outputs="b a"),
        make_event("tied", "COMPLETE", "06:01:00"),
        make_event("tied", "FAIL", "06:01:00"),
        make_event("tied", "ABORT", "06:01:00"),
        make_event("open", "START", "06:00:00"),
        None,
    )
    assert collect_sorted_rows(
        runs_df.select("run_id", "state", "ended_at", "outputs")
    ) == [
        ("open", "RUNNING", None, []),
        ("retried", "COMPLETE", at("2026-08-14 06:02"), ["db.a", "db.b"]),
        ("tied", "FAIL", at("2026-08-14 06:01"), []),
    ]


def test_slow_runs_strictly_exceed_three_times_median_duration(runs_of):
    end_seconds = ["01", "01", "02", "04", "09", "09.000001"]
    payloads = [
        p
        for i, end in enumerate(end_seconds)
        for p in make_run_events(str(i), "06:00:00", f"06:00:{end}")
    ]
    assert collect_sorted_rows(reports.find_slow_runs(runs_of(*payloads))) == [
        ("jobs", "job", "5", 9.000001, 3.0)
    ]


def test_input_staleness_uses_latest_write_started_before_the_read(runs_of):
    runs_df = runs_of(
        *make_run_events("w1", "06:00:00", "06:10:00", "FAIL", outputs="t"),
        *make_run_events("w2", "07:00:00", "07:10:00", outputs="t"),
        make_event("too early", "START", "06:00:00", inputs="t"),
        make_event("during w1", "START", "06:05:00", inputs="t"),
        make_event("with w2", "START", "07:00:00", inputs="t"),
        make_event("as w2 ends", "START", "07:10:00", inputs="t"),
    )
    assert collect_sorted_rows(
        reports.find_stale_input_runs(runs_df).select(
            "run_id", "writer_run_id", "problem"
        )
    ) == [
        ("during w1", "w1", "unfinished"),
        ("with w2", "w1", "failed"),
    ]


def test_read_only_and_write_only_hot_datasets_are_not_sorted(runs_of, monkeypatch):
    sorted_datasets = set()
    original_of = OrderedGroups.of

    def spy_of(df, *args):
        sorted_datasets.update(row.dataset for row in df.collect())
        return original_of(df, *args)

    monkeypatch.setattr(OrderedGroups, "of", spy_of)
    start_events = [
        make_event(str(i), "START", "06:00:00", "calendar", "log")
        for i in range(MIN_HOT_ROWS)
    ]
    runs_df = runs_of(
        *start_events,
        make_event("writer", "START", "05:00:00", outputs="t"),
        make_event("reader", "START", "07:00:00", inputs="t calendar"),
    )
    assert collect_sorted_rows(reports.find_stale_input_runs(runs_df)) == [
        ("jobs", "job", "reader", "db.t", "writer", "unfinished")
    ]
    assert sorted_datasets == {"db.t"}


def test_single_writer_or_reader_of_hot_dataset_is_detected_despite_bad_events(runs_of):
    run_ids = [str(i) for i in range(MIN_HOT_ROWS)]
    payloads = [
        *(
            make_event(run_id, "START", "06:00:00", "calendar rates", "log")
            for run_id in run_ids
        ),
        *make_run_events("writer", "05:00:00", "05:10:00", "ABORT", outputs="calendar"),
        make_event("never started", "FAIL", "05:00:00", outputs="rates"),
        make_event("reader", "START", "07:00:00", inputs="log"),
        make_event(None, "START", "05:30:00", outputs="calendar rates"),
        None,
        "",
    ]
    stale_df = reports.find_stale_input_runs(runs_of(*payloads, *payloads))
    assert collect_sorted_rows(stale_df.drop("job_namespace", "job_name")) == [
        *((run_id, "db.calendar", "writer", "failed") for run_id in sorted(run_ids)),
        ("reader", "db.log", max(run_ids), "unfinished"),
    ]
    assert collect_sorted_rows(reports.find_stale_input_runs(runs_of())) == []
