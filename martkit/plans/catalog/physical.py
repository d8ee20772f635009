"""Scan physical database metadata and merge it into the catalog."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from martkit.functions.scalars import join_with_dots, array_or_empty
from martkit.operators.relational import filter_by_patterns
from martkit.sources.tables import read_source

# The default service prefix for fully qualified names, the system schemas, and the relation kind
# codes stored in the catalog.
DEFAULT_SERVICE = "demo_postgres"
SYSTEM_SCHEMAS = ("pg_catalog", "information_schema")
TABLE, VIEW = "r", "v"

SCANNED_FIELDS = ("database_name", "schema_name", "table_name", "kind", "description")
CURATED_FIELDS = ("owner_name", "contains_pii", "refresh_schedule")


@dataclass(frozen=True)
class ScanSettings:
    """Scope of a metadata scan. A schema name must fully match one of the patterns."""

    service: str = DEFAULT_SERVICE
    schema_patterns: Sequence[str] = ("bookings", "public_staging", "public_marts")
    kinds: Sequence[str] = (TABLE, VIEW)
    mark_deleted: bool = True


@dataclass(frozen=True)
class DatabaseMetadata:
    """Schema, relation and column metadata for any number of databases.

    All three DataFrames grow with the number of databases, so no join here forces a broadcast.
    """

    schemas: DataFrame
    relations: DataFrame
    columns: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "DatabaseMetadata":
        source_names = ("db_schemas", "db_relations", "db_columns")
        return cls(*(read_source(spark, folder, name) for name in source_names))

    def named_relations(self, service: str = DEFAULT_SERVICE) -> DataFrame:
        """Return relations of all kinds in known schemas, with their database, schema and `fqn`."""
        return with_namespace(self.relations, self.schemas, service)

    def scanned_schemas(self, settings: ScanSettings) -> DataFrame:
        """Return the schemas in scope for a scan, including empty ones."""
        return filter_by_patterns(self.schemas, "schema_name", settings.schema_patterns)

    def scanned_relations(self, settings: ScanSettings) -> DataFrame:
        """Return the relations in scope for a scan."""
        relations_df = with_namespace(
            self.relations, self.scanned_schemas(settings), settings.service
        )
        return filter_relations(relations_df, settings.kinds, exclude_schemas=())


def build_table_fqn(service: str, *name_parts: Column | str) -> Column:
    """Build a fully qualified table name of the form `service.database.schema.table`."""
    return join_with_dots(lit(service), *name_parts)


def with_namespace(
    relations_df: DataFrame, schemas_df: DataFrame, service: str = DEFAULT_SERVICE
) -> DataFrame:
    """Add each relation's database, schema and `fqn`, dropping relations in unknown schemas."""
    fqn = build_table_fqn(service, "database_name", "schema_name", "table_name")
    return relations_df.join(schemas_df, "namespace_id").withColumn("fqn", fqn)


def filter_relations(
    relations_df: DataFrame,
    kinds: Sequence[str] | None = None,
    exclude_schemas: Sequence[str] = SYSTEM_SCHEMAS,
) -> DataFrame:
    """Drop relations in the excluded schemas, and filter by `kinds` if provided."""
    filtered_df = relations_df.filter(~col("schema_name").isin(*exclude_schemas))
    return (
        filtered_df if kinds is None else filtered_df.filter(col("kind").isin(*kinds))
    )


def with_column_list(
    relations_df: DataFrame, columns_df: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Add each relation's columns as an ordered `column_list`, empty if it has none.

    `relations_df` is evaluated twice unless `ids` provides a cheaper source of its `relation_id`s.
    """
    column_struct = struct("ordinal", "column_name", "data_type", "description")
    column_lists_df = (
        columns_df.join(
            relations_df if ids is None else ids, "relation_id", "left_semi"
        )
        .groupBy("relation_id")
        .agg(sort_array(collect_list(column_struct)).alias("column_list"))
    )
    joined_df = relations_df.join(column_lists_df, "relation_id", "left")
    return joined_df.withColumn("column_list", array_or_empty("column_list"))


def scan_entities(
    metadata: DatabaseMetadata,
    settings: ScanSettings,
    existing_df: DataFrame | None = None,
) -> DataFrame:
    """Return one entity per scanned relation, with the fields available from database metadata.

    If provided, `existing_df` is left joined on `fqn`. The join runs before the column lists are
    built to avoid shuffling them a second time.
    """
    relations_df = metadata.scanned_relations(settings).select(
        "relation_id", "fqn", *SCANNED_FIELDS
    )
    joined_df = (
        relations_df
        if existing_df is None
        else relations_df.join(existing_df, "fqn", "left")
    )
    entities_df = with_column_list(joined_df, metadata.columns, ids=relations_df).drop(
        "relation_id"
    )
    # Rebuild the fqn so that the join above does not have to carry both it and its parts.
    fqn = build_table_fqn(
        settings.service, "database_name", "schema_name", "table_name"
    )
    return entities_df.withColumn("fqn", fqn)


def merge_scan(
    current_df: DataFrame, metadata: DatabaseMetadata, settings: ScanSettings
) -> DataFrame:
    """Upsert scanned entities into the catalog and record the merge `action` for each entity.

    Scanned entities are `added`, `restored` or `refreshed`, with curated fields preserved. Entities
    missing from the scan are `kept`, or soft-deleted as `vanished` if `mark_deleted` is set and
    their schema was scanned. A duplicate schema row in the deletion scope duplicates that schema's
    stored entities, whether or not the scan found them.
    """
    deletion_scope_df = metadata.scanned_schemas(settings).filter(
        lit(settings.mark_deleted)
    )
    existing_df = _with_deletion_scope_flag(current_df, deletion_scope_df).selectExpr(
        "fqn", *CURATED_FIELDS, "deleted IS TRUE AS was_deleted"
    )
    action_sql = """CASE
        WHEN was_deleted IS NULL THEN 'added'
        WHEN was_deleted THEN 'restored'
        ELSE 'refreshed' END"""
    upserts_df = scan_entities(metadata, settings, existing_df).withColumns(
        {"deleted": lit(False), "action": expr(action_sql)}
    )
    # Use a shuffle hash join: hashing a partition's distinct fqns takes less memory than sorting
    # its full entity rows.
    scanned_fqns_df = (
        metadata.scanned_relations(settings).select("fqn").hint("shuffle_hash")
    )
    unmatched_df = current_df.join(scanned_fqns_df, "fqn", "left_anti")
    missing_df = _with_deletion_scope_flag(unmatched_df, deletion_scope_df).withColumns(
        {
            "deleted": expr("deleted OR swept"),
            "action": expr("if(swept AND NOT deleted, 'vanished', 'kept')"),
        }
    )
    output_cols = [
        "fqn",
        *SCANNED_FIELDS,
        "deleted",
        "column_list",
        *CURATED_FIELDS,
        "action",
    ]
    return upserts_df.select(*output_cols).unionByName(missing_df.select(*output_cols))


def mark_deleted(
    current_df: DataFrame, seen: DataFrame, swept_schemas: DataFrame
) -> DataFrame:
    """Update only the `deleted` flags: a cheaper `merge_scan` that needs no column metadata."""
    return (
        _with_deletion_scope_flag(current_df, swept_schemas)
        .join(seen.selectExpr("fqn", "true AS seen"), "fqn", "left")
        .withColumn("deleted", expr("seen IS NULL AND (deleted OR swept)"))
        .select(*current_df.columns)
    )


def _with_deletion_scope_flag(
    entities_df: DataFrame, swept_schemas: DataFrame
) -> DataFrame:
    join_keys = ["database_name", "schema_name"]
    deletion_scope_df = swept_schemas.selectExpr(*join_keys, "true AS swept")
    return entities_df.join(deletion_scope_df, join_keys, "left").fillna(
        {"swept": False}
    )
