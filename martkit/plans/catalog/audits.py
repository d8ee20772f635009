"""Audit the catalog and model projects for schema drift, coverage and referential integrity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_size, col, expr, try_divide

from martkit.functions.aggregates import count_where, row_count, sum_or_zero
from martkit.functions.scalars import has_text
from martkit.operators.relational import union_all
from martkit.plans.catalog.enrichment import explode_distinct_columns
from martkit.plans.catalog.physical import (
    DatabaseMetadata,
    ScanSettings,
    with_column_list,
)
from martkit.plans.lineage.declared import (
    IS_MODEL_OR_SOURCE,
    explode_dependencies,
    filter_table_nodes,
)


def detect_schema_drift(
    entities: DataFrame,
    metadata: DatabaseMetadata,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Return the columns added, dropped, retyped or moved since each table was last cataloged."""
    scanned_df = metadata.scanned_relations(settings).select("relation_id", "fqn")
    old_columns_df = explode_distinct_columns(
        entities.join(scanned_df, "fqn", "left_semi"), "column_list", "old"
    )
    new_columns_df = (
        scanned_df.join(entities, "fqn", "left_semi")
        .join(metadata.columns, "relation_id")
        .selectExpr("fqn", "column_name", "struct(data_type, ordinal) AS new")
    )
    diff_df = old_columns_df.join(
        new_columns_df, ["fqn", "column_name"], "full"
    ).selectExpr(
        "fqn",
        "column_name",
        """CASE
            WHEN old IS NULL THEN 'added'
            WHEN new IS NULL THEN 'dropped'
            WHEN NOT old.data_type <=> new.data_type THEN 'retyped'
            WHEN NOT old.ordinal <=> new.ordinal THEN 'moved' END AS drift""",
        "old.data_type AS old_type",
        "new.data_type AS new_type",
        "old.ordinal AS old_ordinal",
        "new.ordinal AS new_ordinal",
    )
    return diff_df.filter("drift IS NOT NULL")


def find_rename_candidates(
    entities: DataFrame,
    metadata: DatabaseMetadata,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Pair missing tables with new tables that have the same database, schema, kind and columns.

    The full column set is part of the join key, so the joined pairs need no further filtering.
    """
    join_keys = ["database_name", "schema_name", "kind"]
    scanned_df = metadata.scanned_relations(settings).select(
        "relation_id", "fqn", *join_keys
    )
    missing_df = entities.filter("NOT deleted").join(scanned_df, "fqn", "left_anti")
    new_df = with_column_list(
        scanned_df.join(entities, "fqn", "left_anti"), metadata.columns
    )
    column_set_sql = """sort_array(array_distinct(transform(
        filter(column_list, c -> c.column_name IS NOT NULL AND c.data_type IS NOT NULL),
        c -> array(c.column_name, c.data_type)))) AS column_set"""
    return (
        missing_df.selectExpr("fqn AS old_fqn", *join_keys, column_set_sql)
        .filter("size(column_set) > 0")
        .join(
            new_df.selectExpr("fqn AS new_fqn", *join_keys, column_set_sql),
            [*join_keys, "column_set"],
        )
        .selectExpr("old_fqn", "new_fqn", "size(column_set) AS column_count")
    )


def compute_documentation_coverage(entities: DataFrame) -> DataFrame:
    """Compute description and ownership coverage of active tables per database and schema."""
    described_column_count = array_size(F.filter("column_list.description", has_text))
    return (
        entities.filter("NOT deleted")
        .groupBy("database_name", "schema_name")
        .agg(
            row_count().alias("table_count"),
            count_where(has_text(col("description"))).alias("described_tables"),
            count_where(has_text(col("owner_name"))).alias("owned_tables"),
            count_where("contains_pii").alias("pii_tables"),
            sum_or_zero(array_size(array_compact("column_list"))).alias("column_count"),
            sum_or_zero(described_column_count).alias("described_columns"),
        )
        .withColumn("column_coverage", try_divide("described_columns", "column_count"))
    )


def compute_test_coverage(nodes: DataFrame) -> DataFrame:
    """Count the tested models and sources in each project and list the untested ones."""
    testable_df = nodes.filter(IS_MODEL_OR_SOURCE).select("project_name", "node_id")
    tests_df = explode_dependencies(nodes.filter("resource_type = 'test'")).selectExpr(
        "node_id AS test_id", "dependency AS node_id"
    )
    tested_df = tests_df.selectExpr("node_id", "true AS tested").distinct()
    node_counts_df = (
        testable_df.join(tested_df, "node_id", "left")
        .groupBy("project_name")
        .agg(
            expr("count(*) AS node_count"),
            expr("count(tested) AS tested_count"),
            expr(
                "sort_array(collect_list(if(tested, NULL, node_id))) AS untested_nodes"
            ),
        )
    )
    test_counts_df = (
        tests_df.join(testable_df, "node_id")
        .groupBy("project_name")
        .agg(expr("count(DISTINCT test_id) AS test_count"))
    )
    return node_counts_df.join(test_counts_df, "project_name", "left").selectExpr(
        "project_name",
        "node_count",
        "tested_count",
        "coalesce(test_count, 0) AS test_count",
        "untested_nodes",
    )


def check_referential_integrity(
    metadata: DatabaseMetadata, files: DataFrame, nodes: DataFrame, entities: DataFrame
) -> DataFrame:
    """Count orphaned references for each of five foreign keys between the metadata tables."""
    relations = metadata.relations
    dependencies = explode_dependencies(nodes).selectExpr("dependency AS node_id")
    return union_all(
        [
            _check_foreign_key(
                "relation_schema", relations, metadata.schemas, "namespace_id"
            ),
            _check_foreign_key(
                "column_relation", metadata.columns, relations, "relation_id"
            ),
            _check_foreign_key("file_relation", files, relations, "relation_id"),
            _check_foreign_key("node_dependency", dependencies, nodes, "node_id"),
            _check_foreign_key(
                "node_entity",
                filter_table_nodes(nodes),
                entities.filter("NOT deleted"),
                "fqn",
            ),
        ]
    )


def _check_foreign_key(
    check_name: str, child_df: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Count the child rows whose `key` is missing from the parent.

    References are aggregated per key rather than joined, so a hot key reduces to one row.
    """
    keys_df = child_df.selectExpr(key, "true AS is_link").union(
        parent_df.selectExpr(key, "false")
    )
    key_counts_df = keys_df.groupBy(key).agg(
        expr("count_if(is_link) AS links"), expr("every(is_link) AS dangling")
    )
    return key_counts_df.selectExpr(
        f"'{check_name}' AS check_name",
        "coalesce(sum(links), 0) AS checked",
        "coalesce(sum(links) FILTER (WHERE dangling), 0) AS failures",
        "count_if(dangling) AS missing_keys",
    )
