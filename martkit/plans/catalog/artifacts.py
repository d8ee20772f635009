"""Parse project manifest and catalog documents into typed rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    explode_outer,
    expr,
    inline,
    map_entries,
    sort_array,
    when,
)

from martkit.functions import json
from martkit.functions.scalars import array_or_empty
from martkit.operators.relational import repartition_if_small, with_costly_column
from martkit.plans.catalog.physical import DEFAULT_SERVICE, build_table_fqn
from martkit.plans.lineage.declared import IS_MODEL_OR_SOURCE
from martkit.sources.artifacts import CATALOGS, MANIFESTS, read_artifacts
from martkit.sources.tables import read_source

# Explicit schemas for the entries under `nodes` and `sources` in manifest and catalog documents.
MANIFEST_NODE_SCHEMA = """struct<
    resource_type: string, database: string, schema: string, name: string, alias: string,
    description: string, tags: array<string>, compiled_code: string,
    meta: struct<owner: string, contains_pii: boolean, refresh_schedule: string>,
    columns: map<string, struct<description: string, tags: array<string>>>,
    depends_on: struct<nodes: array<string>>>"""
CATALOG_NODE_SCHEMA = """struct<
    metadata: struct<type: string, database: string, schema: string, name: string>,
    columns: map<string, struct<type: string, index: int, comment: string>>>"""


def parse_documents(documents: DataFrame, node_schema: str) -> DataFrame:
    """Parse each project's JSON `document` and return `project_name`, `state` and `entries`.

    `state` is missing, malformed or ok. `entries` holds the `key` and `value` of every item under
    `nodes` and `sources`, and is null unless the state is ok.
    """
    document_schema = f"struct<nodes: map<string, {node_schema}>, sources: map<string, {node_schema}>>"
    parsed_json = json.parse(col("document"), document_schema, name=col("project_name"))
    parsed_df = with_costly_column(documents, "parsed", parsed_json)
    entries = concat(
        *(array_or_empty(map_entries(f"parsed.{key}")) for key in ("nodes", "sources"))
    )
    return parsed_df.select(
        "project_name",
        expr(
            "if(document IS NULL, 'missing', if(parsed IS NULL, 'malformed', 'ok')) AS state"
        ),
        when(col("parsed").isNotNull(), entries).alias("entries"),
    )


def read_manifests(
    spark: SparkSession, location: str, project: str | None = None
) -> DataFrame:
    """Read and parse the manifests at `location`. `project` names the project for a plain location."""
    json.allow_duplicate_keys(spark)
    return parse_documents(
        read_artifacts(spark, location, MANIFESTS, project), MANIFEST_NODE_SCHEMA
    )


def read_catalogs(
    spark: SparkSession, location: str, project: str | None = None
) -> DataFrame:
    """Read and parse the catalogs at `location`. `project` names the project for a plain location."""
    json.allow_duplicate_keys(spark)
    return parse_documents(
        read_artifacts(spark, location, CATALOGS, project), CATALOG_NODE_SCHEMA
    )


def read_parsed_artifacts(
    spark: SparkSession, folder: str, table: str = "model_artifacts"
) -> tuple[DataFrame, DataFrame]:
    """Read a source table of JSON documents and return the parsed manifests and catalogs."""
    json.allow_duplicate_keys(spark)
    artifacts_df = read_source(spark, folder, table)

    def parse_column(column: str, node_schema: str) -> DataFrame:
        documents = artifacts_df.selectExpr("project_name", f"{column} AS document")
        return parse_documents(repartition_if_small(documents), node_schema)

    return parse_column("manifest_json", MANIFEST_NODE_SCHEMA), parse_column(
        "catalog_json", CATALOG_NODE_SCHEMA
    )


def extract_manifest_nodes(
    manifests: DataFrame, service: str = DEFAULT_SERVICE
) -> DataFrame:
    """Extract models and sources from parsed manifests, in the `model_nodes` source table's schema.

    The result also includes `compiled_code`. A `node_id` is unique only within its project.
    """
    return (
        extract_manifest_entries(manifests, service)
        .filter(IS_MODEL_OR_SOURCE)
        .drop("state")
    )


def extract_manifest_entries(
    manifests: DataFrame, service: str = DEFAULT_SERVICE
) -> DataFrame:
    """Return one row per entry with its manifest's `state`.

    A manifest without entries yields a single row with null entry fields.
    """
    column_docs_sql = """transform(
        map_entries(columns), c -> struct(c.key AS column_name, c.value.description, c.value.tags)
    ) AS column_docs"""
    return (
        manifests.selectExpr(
            "project_name", "state", "inline_outer(entries) AS (node_id, value)"
        )
        .select("*", "value.*")
        .select(
            "node_id",
            "project_name",
            "resource_type",
            build_table_fqn(
                service, "database", "schema", coalesce("alias", "name")
            ).alias("fqn"),
            "description",
            col("depends_on.nodes").alias("depends_on"),
            "tags",
            "meta",
            expr(column_docs_sql),
            "compiled_code",
            "state",
        )
    )


def flatten_nodes(nodes: DataFrame) -> DataFrame:
    """Flatten nested node fields into top-level columns, replacing null arrays with empty ones."""
    return nodes.select(
        "project_name",
        "node_id",
        "resource_type",
        "fqn",
        "description",
        col("meta.owner").alias("owner_name"),
        "meta.contains_pii",
        "meta.refresh_schedule",
        array_or_empty("depends_on").alias("depends_on"),
        array_or_empty("tags").alias("tags"),
        array_or_empty(sort_array("column_docs.column_name")).alias("column_names"),
    )


def extract_catalog_columns(
    catalogs: DataFrame, service: str = DEFAULT_SERVICE
) -> DataFrame:
    """Return one row per node and physical column in parsed catalogs.

    A node without columns yields a single row with null column fields.
    """
    fqn = build_table_fqn(
        service, "metadata.database", "metadata.schema", "metadata.name"
    )
    return (
        _explode_entries(catalogs)
        .select(
            "*",
            fqn.alias("fqn"),
            explode_outer("columns").alias("column_name", "details"),
        )
        .selectExpr(
            "project_name",
            "node_id",
            "fqn",
            "metadata.type AS relation_type",
            "column_name",
            "details.index AS ordinal",
            "details.type AS data_type",
            "details.comment AS column_comment",
        )
    )


def validate_artifacts(manifests: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Report each project's manifest and catalog state, resource counts and unbuilt nodes."""
    manifest_summary_df = manifests.select(
        "project_name",
        col("state").alias("manifest_state"),
        *(
            _count_resource_type(resource_type)
            for resource_type in ("model", "source", "test")
        ),
        expr(f"filter(entries, e -> e.value.{IS_MODEL_OR_SOURCE}).key AS declared"),
    )
    catalog_summary_df = catalogs.selectExpr(
        "project_name", "state AS catalog_state", "entries.key AS built"
    )
    return manifest_summary_df.join(
        catalog_summary_df, "project_name", "full"
    ).selectExpr(
        "project_name",
        "coalesce(manifest_state, 'missing') AS manifest_state",
        "coalesce(catalog_state, 'missing') AS catalog_state",
        "model_count",
        "source_count",
        "test_count",
        "sort_array(array_except(declared, built)) AS unbuilt_nodes",
    )


def _explode_entries(documents: DataFrame) -> DataFrame:
    entries_df = documents.select("project_name", inline("entries"))
    return entries_df.selectExpr("project_name", "key AS node_id", "value.*")


def _count_resource_type(resource_type: str) -> Column:
    matches = F.filter(
        "entries.value.resource_type", lambda entry_type: entry_type == resource_type
    )
    return array_size(matches).alias(f"{resource_type}_count")
