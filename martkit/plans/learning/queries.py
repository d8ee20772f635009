"""Train the models on a folder of source tables and score unseen rows."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martkit.functions.scalars import timestamp_literal
from martkit.plans.flights.models import DELAY_COLUMN, IS_CANCELLED, stage_flights
from martkit.plans.learning.clusters import cluster_routes
from martkit.plans.learning.forecasts import CancellationModel, DelayModel
from martkit.plans.learning.tagging import NameModel, build_labeled_examples
from martkit.sources.tables import read_source

# Flights scheduled before this cutoff form the training set; the rest form the test set.
TRAINING_END = datetime(2026, 3, 1, tzinfo=UTC)

_FLIGHT_COLUMNS = ("flight_id", "route_no", "scheduled_departure")


def delay_forecast(
    spark: SparkSession, folder: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Return the predicted and actual delay for each flight in the test set."""
    train, test = _split_train_test(spark, folder, split)
    return (
        DelayModel.fit(train)
        .predict(test)
        .select(*_FLIGHT_COLUMNS, DELAY_COLUMN, "predicted_delay_min")
    )


def cancellation_risk(
    spark: SparkSession, folder: str, split: datetime = TRAINING_END
) -> DataFrame:
    """Return the cancellation risk and actual outcome for each flight in the test set."""
    train, test = _split_train_test(spark, folder, split)
    scored = CancellationModel.fit(train).predict(test)
    return scored.selectExpr(*_FLIGHT_COLUMNS, f"{IS_CANCELLED} AS cancelled", "risk")


def compute_route_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group routes into four clusters by delay, cancellation rate and flight duration."""
    return cluster_routes(read_source(spark, folder, "flights"))


def suggest_pii_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Score every physical column by name similarity to PII-tagged source columns."""
    sources = read_source(spark, folder, "model_nodes").filter(
        "resource_type = 'source'"
    )
    columns = read_source(spark, folder, "db_columns").select(
        "relation_id", "column_name"
    )
    return NameModel.fit(build_labeled_examples(sources)).predict(columns)


def _split_train_test(
    spark: SparkSession, folder: str, split: datetime
) -> tuple[DataFrame, DataFrame]:
    staged_flights = stage_flights(read_source(spark, folder, "flights"))
    is_train = col("scheduled_departure") < timestamp_literal(split)
    return staged_flights.filter(is_train), staged_flights.filter(~is_train)
