"""Schemas and readers for the source tables.

All columns are nullable so that invalid rows reach the data quality checks instead of failing
the scan.
"""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from martkit.sources.files import FilePath

FLIGHT_TYPES = {
    "flight_id": "bigint",
    "route_no": "string",
    "status": "string",
    "scheduled_departure": "timestamp",
    "scheduled_arrival": "timestamp",
    "actual_departure": "timestamp",
    "actual_arrival": "timestamp",
}
FLIGHT_COLUMNS = tuple(FLIGHT_TYPES)
_FLIGHT_SCHEMA_DDL = ", ".join(
    f"{name} {dtype}" for name, dtype in FLIGHT_TYPES.items()
)

SCHEMAS = {
    "flights": _FLIGHT_SCHEMA_DDL,
    "flight_updates": f"update_id bigint, changed_at timestamp, removed boolean, {_FLIGHT_SCHEMA_DDL}",
    "dump_lines": "dump_id bigint, line_no bigint, line_text string",
    "db_schemas": "namespace_id bigint, database_name string, schema_name string",
    "db_relations": """
        relation_id bigint, namespace_id bigint, table_name string, kind string,
        est_rows double, description string""",
    "db_columns": """
        relation_id bigint, ordinal int, column_name string, data_type string,
        description string""",
    "relation_files": "relation_id bigint, file_path string, file_bytes bigint",
    "catalog_entities": """
        fqn string, database_name string, schema_name string, table_name string, kind string,
        description string, deleted boolean,
        column_list array<struct<
            ordinal: int, column_name: string, data_type: string, description: string>>,
        owner_name string, contains_pii boolean, refresh_schedule string""",
    "model_nodes": """
        node_id string, project_name string, resource_type string, fqn string,
        description string, depends_on array<string>, tags array<string>,
        meta struct<owner: string, contains_pii: boolean, refresh_schedule: string>,
        column_docs array<struct<column_name: string, description: string, tags: array<string>>>""",
    "model_artifacts": "project_name string, manifest_json string, catalog_json string",
    "run_events": "delivery_id bigint, received_at timestamp, payload string",
    "catalog_users": "email string, doc string",
}
# Full database dumps and subsequent artifact releases reuse the schemas above.
SCHEMAS |= {
    "full_dump_lines": SCHEMAS["dump_lines"],
    "model_releases": SCHEMAS["model_artifacts"],
}


class MissingColumnError(ValueError):
    """Raised when stored data is missing a column from its declared schema."""


def get_source_path(source_dir: str, name: str) -> str:
    """Return the path of a source table's Parquet file or directory."""
    return f"{str(source_dir).rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one of the tables in `SCHEMAS` from `source_dir`."""
    return read_with_schema(spark, get_source_path(source_dir, name), SCHEMAS[name])


def read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet with an explicit schema. Missing columns raise instead of reading as null."""
    df = spark.read.schema(schema).parquet(path)
    stored_columns = _read_stored_columns(
        spark, path, FilePath(spark, path).modified_at()
    )
    missing_columns = [
        name for name in df.columns if name.lower() not in stored_columns
    ]
    if missing_columns:
        raise MissingColumnError(
            f"{path} lacks the declared columns: {', '.join(missing_columns)}"
        )
    return df


@lru_cache(maxsize=256)
def _read_stored_columns(
    spark: SparkSession, path: str, modified_at: int
) -> frozenset[str]:
    """Return lowercase column names, cached by `modified_at` since reading a footer runs a job."""
    return frozenset(name.lower() for name in spark.read.parquet(path).columns)
