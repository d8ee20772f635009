"""Generate each model project's catalog document from database metadata.

Documents are written with one line per node, so even a very large project can be streamed to its
file and read back in parallel without loading the whole document into memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    create_map,
    expr,
    length,
    lit,
    map_entries,
    substr,
    to_json,
)

from martkit.functions import json
from martkit.operators.relational import with_costly_column
from martkit.operators.skew import HotKeys, lookup_join
from martkit.plans.catalog.artifacts import CATALOG_NODE_SCHEMA, extract_catalog_columns
from martkit.plans.catalog.physical import (
    DEFAULT_SERVICE,
    TABLE,
    VIEW,
    DatabaseMetadata,
    filter_relations,
    with_column_list,
)
from martkit.plans.lineage.declared import filter_table_nodes
from martkit.session import get_shuffle_partitions
from martkit.sources.artifacts import CATALOGS, read_documents
from martkit.sources.warehouse import Warehouse

GENERATED_DOCS = "artifacts.generated"

# The JSON envelope lines, with `part` as the sort key. Parts 0 and 3 each open a section and are
# followed by its first entry, then by the remaining entries in any order, each with a leading comma.
_JSON_ENVELOPE_SQL = """stack(3,
    0, concat('{"metadata": ', to_json(struct(project_name)), ', "nodes": {'),
    3, '}, "sources": {',
    6, '}}') AS (part, text)"""


def generate_docs(
    warehouse: Warehouse,
    nodes: DataFrame,
    metadata: DatabaseMetadata,
    service: str = DEFAULT_SERVICE,
) -> str:
    """Overwrite the generated documents, one per project, and return the output folder."""
    envelope_df = (
        nodes.select("project_name")
        .distinct()
        .selectExpr("project_name", _JSON_ENVELOPE_SQL)
    )
    lines_df = (
        _build_node_entries(nodes, metadata, service)
        .unionByName(envelope_df)
        .repartition(get_shuffle_partitions(warehouse.spark), "project_name")
        .sortWithinPartitions("project_name", "part")
        .selectExpr("project_name AS project", "text AS value")
    )
    writer = lines_df.write.partitionBy("project")
    version_path = warehouse.folder(GENERATED_DOCS).replace(
        lambda path: writer.text(f"{path}/{CATALOGS}")
    )
    return f"{version_path}/{CATALOGS}"


def read_generated_docs(
    spark: SparkSession, folder: str, service: str = DEFAULT_SERVICE
) -> DataFrame:
    """Read the physical columns from the documents that `generate_docs` wrote to `folder`."""
    lines_df = read_documents(spark, folder, by_line=True).filter(
        "startswith(document, ' ')"
    )
    entry_json = expr("concat('{', substr(document, 3), '}')")
    parsed_entry = json.parse(entry_json, f"map<string, {CATALOG_NODE_SCHEMA}>")
    return extract_catalog_columns(
        with_costly_column(lines_df, "entries", map_entries(parsed_entry)), service
    )


def _build_node_entries(
    nodes: DataFrame, metadata: DatabaseMetadata, service: str
) -> DataFrame:
    """Build the `part` sort key and `text` line for each model and source whose table exists."""
    relations_df = filter_relations(
        metadata.named_relations(service), [TABLE, VIEW], ()
    ).select("relation_id", "fqn", "database_name", "schema_name", "table_name", "kind")
    table_nodes_df = filter_table_nodes(nodes).select(
        "project_name", "resource_type", "node_id", "fqn"
    )
    hot_keys = HotKeys.find(table_nodes_df, ["fqn"])
    first_nodes_df = (
        lookup_join(
            table_nodes_df, relations_df.select("fqn"), ["fqn"], "left_semi", hot_keys
        )
        .groupBy("project_name", "resource_type")
        .agg(expr("min(node_id) AS node_id"), expr("true AS is_first"))
    )
    flagged_df = table_nodes_df.join(
        first_nodes_df, ["project_name", "resource_type", "node_id"], "left"
    )
    relation_columns_df = with_column_list(relations_df, metadata.columns)
    return lookup_join(
        flagged_df, relation_columns_df, ["fqn"], "inner", hot_keys
    ).select(
        "project_name",
        expr("if(resource_type = 'model', 0, 3) + if(is_first, 1, 2) AS part"),
        concat(expr("if(is_first, '  ', ' ,')"), _serialize_entry()).alias("text"),
    )


def _serialize_entry() -> Column:
    node = expr(f"""struct(
        struct(
            if(kind = '{VIEW}', 'VIEW', 'BASE TABLE') AS type,
            database_name AS database, schema_name AS schema, table_name AS name
        ) AS metadata,
        map_from_entries(transform(column_list, c -> struct(c.column_name, struct(
            c.column_name AS name, c.data_type AS type, c.ordinal AS index, c.description AS comment
        )))) AS columns)""")
    entry_json = to_json(create_map("node_id", node), {"ignoreNullFields": "false"})
    return substr(entry_json, lit(2), length(entry_json) - 2)
