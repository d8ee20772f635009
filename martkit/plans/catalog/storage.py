"""Database storage usage reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, expr

from martkit.functions.scalars import pretty_size, to_row_count
from martkit.operators.relational import top_k_per_group
from martkit.plans.catalog.physical import TABLE, filter_relations
from martkit.plans.lineage.declared import explode_dependencies, filter_table_nodes


def with_sizes(relations_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add each relation's `file_count` and `total_bytes`, both 0 if it has no files."""
    sizes_df = files_df.groupBy("relation_id").agg(
        expr("count(*) AS file_count"), expr("sum(file_bytes) AS total_bytes")
    )
    return relations_df.join(sizes_df, "relation_id", "left").fillna(
        0, ["file_count", "total_bytes"]
    )


def get_largest_tables(
    relations_df: DataFrame, files_df: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` largest user tables per database, with a formatted size and row estimate."""
    tables_df = with_sizes(filter_relations(relations_df, [TABLE]), files_df)
    order_by = [desc("total_bytes"), asc("relation_id")]
    return top_k_per_group(
        tables_df, ["database_name"], order_by, k, "size_rank"
    ).select(
        "database_name",
        "size_rank",
        "schema_name",
        "table_name",
        "total_bytes",
        pretty_size(col("total_bytes")).alias("size"),
        to_row_count(col("est_rows")).alias("est_rows"),
    )


def storage_rollup(relations_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Roll up user relation counts, file counts and bytes at schema, database and total `grain`."""
    totals_df = (
        with_sizes(filter_relations(relations_df), files_df)
        .rollup("database_name", "schema_name")
        .agg(
            expr("decode(grouping_id(), 0, 'schema', 1, 'database', 'total') AS grain"),
            expr("count(*) AS relation_count"),
            expr("sum(file_count) AS file_count"),
            expr("sum(total_bytes) AS total_bytes"),
        )
    )
    return totals_df.selectExpr("grain", "* EXCEPT (grain)")


def unused_tables(
    tables_df: DataFrame, files_df: DataFrame, nodes_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Return the tables that no model depends on and no valid run event lists as an input."""
    dependencies_df = explode_dependencies(nodes_df.filter("resource_type = 'model'"))
    dependency_ids_df = dependencies_df.selectExpr("dependency AS node_id").distinct()
    referenced_df = (
        filter_table_nodes(nodes_df)
        .join(dependency_ids_df, "node_id", "left_semi")
        .select("fqn")
    )
    used_df = referenced_df.union(events_df.selectExpr("explode(inputs)")).distinct()
    unused_df = tables_df.join(used_df, "fqn", "left_anti")
    return with_sizes(unused_df, files_df).select("relation_id", "fqn", "total_bytes")
