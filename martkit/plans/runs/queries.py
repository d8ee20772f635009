"""Entry points that build the run reports from a folder of source tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from martkit.plans import AS_OF
from martkit.plans.runs import history, reports
from martkit.plans.runs.events import read_valid_events
from martkit.sources.tables import read_source


def run_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run with its state, start and end times, and input and output datasets."""
    return history.build_run_lineage(read_valid_events(spark, folder))


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count runs by start date and state."""
    return reports.count_daily_runs(_read_run_outcomes(spark, folder))


def job_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each job's success and failure counts, mean duration and current failure streak."""
    return reports.compute_job_reliability(_read_run_outcomes(spark, folder))


def slow_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find completed runs that took much longer than their job's median duration."""
    return reports.find_slow_runs(_read_run_outcomes(spark, folder))


def stale_input_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs that started while the latest build of an input was unfinished or had failed."""
    return reports.find_stale_input_runs(
        history.get_runs_with_datasets(read_valid_events(spark, folder))
    )


def table_freshness(
    spark: SparkSession, folder: str, at: datetime = AS_OF
) -> DataFrame:
    """Return each catalog table's last build time and whether it missed its daily refresh."""
    entities_df = read_source(spark, folder, "catalog_entities")
    return reports.compute_table_freshness(
        entities_df, read_valid_events(spark, folder), at
    )


def _read_run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return history.get_run_outcomes(read_valid_events(spark, folder))
