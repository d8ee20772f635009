"""End-to-end tests for CLI commands, covering arguments, exit codes and output tables."""

import pytest

from martkit import cli
from martkit.plans.catalog import ingest
from martkit.plans.flights import duckdb_sql
from martkit.plans.flights.refresh import CHECK_RESULTS_TABLE
from martkit.sources.tables import read_source, get_source_path
from martkit.streaming.flights import DAILY_STATS
from tests.compare import assert_matches_sql
from tests.samples import CLEAN_FLIGHTS


@pytest.fixture
def run(warehouse):
    """Return a function that runs a CLI command against the test warehouse."""
    return lambda *args: cli.main([*map(str, args), "--warehouse", warehouse.root])


def test_catalog_jobs(run, warehouse, awkward, tmp_path):
    assert run("sync-catalog") == cli.FAILED
    assert run("sync-catalog", "--artifacts", tmp_path / "absent") == cli.FAILED
    assert run("sync-catalog", "--metadata", awkward, "--kinds", "v") == cli.SUCCEEDED
    assert {row.kind for row in warehouse.read(ingest.ENTITIES_TABLE).collect()} == {
        "v"
    }
    assert run("generate-docs", awkward) == cli.SUCCEEDED
    users_path = get_source_path(awkward, "catalog_users")
    assert run("reset-passwords", "--start-from", users_path) == cli.SUCCEEDED


def test_stream_processes_all_available_input(spark, run, warehouse, awkward, tmp_path):
    read_source(spark, awkward, "flights").write.parquet(str(tmp_path / "feed"))
    assert run("stream", "daily-stats", tmp_path / "feed") == cli.SUCCEEDED
    assert_matches_sql(warehouse.read(DAILY_STATS), duckdb_sql.DAILY_STATS, awkward)


def test_report_writes_output_but_does_not_overwrite(spark, awkward, tmp_path):
    command = [
        "report",
        "flights.route_stats",
        awkward,
        "--output",
        str(tmp_path / "routes"),
    ]
    assert cli.main(command) == cli.SUCCEEDED
    assert cli.main(command) == cli.FAILED
    assert_matches_sql(spark.read.parquet(command[-1]), duckdb_sql.ROUTE_STATS, awkward)
