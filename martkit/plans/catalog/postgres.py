"""Read metadata from the system catalogs of a live PostgreSQL database."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from martkit.plans.catalog.physical import DatabaseMetadata
from martkit.scratch import checkpoint
from martkit.sources.jdbc import Database
from martkit.sources.tables import SCHEMAS

# The fixed OID of pg_class, which identifies comments on relations and their columns.
_PG_CLASS_OID = 1259

# One system catalog query per metadata table. Column order must match the target schema.
_SCHEMAS_QUERY = "SELECT oid, nspname FROM pg_catalog.pg_namespace"
_RELATIONS_QUERY = f"""
    SELECT r.oid, r.relnamespace, r.relname, r.relkind, r.reltuples, d.description
    FROM pg_catalog.pg_class r
    LEFT JOIN pg_catalog.pg_description d
        ON d.classoid = {_PG_CLASS_OID} AND d.objoid = r.oid AND d.objsubid = 0"""
_COLUMNS_QUERY = f"""
    SELECT a.attrelid, a.attnum, a.attname, t.typname, d.description
    FROM pg_catalog.pg_attribute a
    JOIN pg_catalog.pg_type t ON t.oid = a.atttypid
    LEFT JOIN pg_catalog.pg_description d
        ON d.classoid = {_PG_CLASS_OID} AND d.objoid = a.attrelid AND d.objsubid = a.attnum
    WHERE a.attnum > 0 AND NOT a.attisdropped"""


def read_metadata(database: Database, database_name: str) -> DatabaseMetadata:
    """Read a database's schemas, relations and columns. Each is queried once and checkpointed."""

    def read_query(sql: str) -> DataFrame:
        return database.read_table(f"({sql}) listed")

    namespaces_df = read_query(_SCHEMAS_QUERY)
    schemas_df = namespaces_df.select(
        namespaces_df[0], lit(database_name), namespaces_df[1]
    )
    return DatabaseMetadata(
        _checkpoint_with_schema(schemas_df, "db_schemas"),
        _checkpoint_with_schema(read_query(_RELATIONS_QUERY), "db_relations"),
        _checkpoint_with_schema(read_query(_COLUMNS_QUERY), "db_columns"),
    )


def _checkpoint_with_schema(df: DataFrame, source_name: str) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[source_name])
    return checkpoint(df.toDF(*schema.names).to(schema))
