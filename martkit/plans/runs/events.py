"""Parse and validate run event deliveries, for both batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_compact, col, expr

from martkit.functions import json
from martkit.functions.scalars import array_or_empty, strict_cast
from martkit.operators.relational import repartition_if_small, with_costly_column
from martkit.sources.tables import read_source

JOB_KEY = ("job_namespace", "job_name")
RUN_KEY = (*JOB_KEY, "run_id")
EVENT_KEY = (*RUN_KEY, "event_type", "event_time")

# Fields that must be JSON strings are read as binary because, unlike the string type, it rejects
# numbers and objects.
PAYLOAD_SCHEMA = """struct<
    eventType: binary, eventTime: string,
    run: struct<runId: binary>, job: struct<namespace: binary, name: binary>,
    inputs: array<struct<namespace: string, name: string>>,
    outputs: array<struct<namespace: string, name: string>>>"""
ISO_TIMESTAMP_PATTERN = (
    r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?+(?:Z|[+-]\d\d:\d\d)"
)


def parse_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Parse each payload and add the `EVENT_KEY` columns, `inputs`, `outputs` and `is_valid`.

    A payload is valid if it is a JSON object whose event type, run ID, job namespace and job name
    are strings and whose event time is a valid ISO 8601 timestamp with a UTC offset. Datasets are
    named `namespace.name`.
    """
    parsed_payload = json.parse(col("payload"), PAYLOAD_SCHEMA, name=col("delivery_id"))
    parsed_df = with_costly_column(deliveries_df, "body", parsed_payload)
    flattened_df = parsed_df.withColumns(
        {
            "job_namespace": col("body.job.namespace").cast("string"),
            "job_name": col("body.job.name").cast("string"),
            "run_id": col("body.run.runId").cast("string"),
            "event_type": col("body.eventType").cast("string"),
            "event_time": strict_cast(
                col("body.eventTime"), ISO_TIMESTAMP_PATTERN, "timestamp"
            ),
            "inputs": _extract_dataset_names("body.inputs"),
            "outputs": _extract_dataset_names("body.outputs"),
        }
    )
    is_valid_sql = " AND ".join(f"{name} IS NOT NULL" for name in EVENT_KEY)
    return with_costly_column(flattened_df.drop("body"), "is_valid", expr(is_valid_sql))


def get_valid_events(deliveries_df: DataFrame) -> DataFrame:
    """Return the events parsed from valid deliveries. Redelivered events are not deduplicated."""
    return (
        parse_deliveries(deliveries_df)
        .filter("is_valid")
        .select(*EVENT_KEY, "inputs", "outputs")
    )


def get_invalid_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the deliveries that fail validation, with their original columns."""
    return (
        parse_deliveries(deliveries_df)
        .filter("NOT is_valid")
        .select(*deliveries_df.columns)
    )


def read_valid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid events from the `run_events` source table."""
    json.allow_duplicate_keys(spark)
    return get_valid_events(
        repartition_if_small(read_source(spark, folder, "run_events"))
    )


def _extract_dataset_names(datasets_col: str) -> Column:
    names = expr(
        f"transform({datasets_col}, entry -> concat(entry.namespace, '.', entry.name))"
    )
    return array_or_empty(array_compact(names))
