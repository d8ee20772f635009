"""Synthetic sample rows whose expected results can be computed by hand."""

import json
from datetime import UTC, datetime


def at(text: str | None) -> datetime | None:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return None if text is None else datetime.fromisoformat(text).replace(tzinfo=UTC)


def flight(
    flight_id: int | None,
    status: str | None,
    scheduled: str | None,
    actual: str | None = None,
    route: str | None = "RT1",
) -> tuple:
    return flight_id, route, status, at(scheduled), None, at(actual), None


def node(
    name: str,
    depends_on: str = "",
    resource_type: str = "model",
    meta: tuple | None = None,
    fqn: str | None = None,
) -> tuple:
    """Build a `model_nodes` row with `name` as its ID. The table name is `fqn`, defaulting to `name`."""
    return (
        name,
        "project",
        resource_type,
        fqn or name,
        None,
        depends_on.split(),
        None,
        meta,
        None,
    )


def make_event(
    run: str,
    event_type: str,
    event_time: str,
    inputs: str = "",
    outputs: str = "",
    job: str = "job",
) -> str:
    """Build the JSON payload of a run event at a UTC time of day, with datasets in the `db` namespace."""
    return json.dumps(
        {
            "eventType": event_type,
            "eventTime": f"2026-08-14T{event_time}Z",
            "run": {"runId": run},
            "job": {"namespace": "jobs", "name": job},
            "inputs": [{"namespace": "db", "name": name} for name in inputs.split()],
            "outputs": [{"namespace": "db", "name": name} for name in outputs.split()],
        }
    )


def make_deliveries(*payloads: str | None) -> list[tuple]:
    return [(i, at("2026-08-15"), payload) for i, payload in enumerate(payloads)]


CLEAN_FLIGHTS = [
    flight(1, "Arrived", "2025-09-01 08:00", "2025-09-01 08:10"),
    flight(2, "Arrived", "2025-09-01 09:00", "2025-09-01 09:00:03"),
    flight(3, "Departed", "2025-09-01 10:00", "2025-09-01 09:59:57"),
    flight(4, "Departed", "2025-09-01 11:00", "2025-09-01 11:00:02.999999"),
    flight(5, "Arrived", "2025-09-01 23:59:59", "2025-09-02 00:29:59"),
    flight(6, "Arrived", "2025-09-01 12:00"),
    flight(7, "Delayed", "2025-09-02 00:00"),
    flight(8, "Cancelled", "2025-09-02 06:00"),
    flight(9, "Boarding", "2025-09-02 07:00"),
    flight(10, "On Time", "2025-09-02 08:00"),
    flight(11, "Scheduled", "2025-09-02 09:00"),
    flight(12, "Scheduled", "2025-09-02 10:00"),
]

# Appending these rows to CLEAN_FLIGHTS makes every declared data quality check fail.
DIRTY_FLIGHTS = [
    flight(1, "Arrived", "2025-09-01 08:00"),
    flight(None, "Scheduled", "2025-09-02 09:00"),
    flight(None, "Scheduled", "2025-09-02 09:00"),
    flight(13, None, "2025-09-02 09:00"),
    flight(14, "Scheduled", None),
    flight(15, "Scheduled", None),
]

# This flight's delay overflows the models' decimal type, so any job that computes it fails.
CENTURY_LATE_FLIGHT = flight(99, "Arrived", "2025-09-01", "2125-09-01")
