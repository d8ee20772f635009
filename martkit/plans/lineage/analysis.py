"""Graph analyses of declared table lineage. Traversals have no depth limit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from martkit.functions import sql
from martkit.functions.aggregates import sorted_set
from martkit.functions.scalars import non_empty
from martkit.operators import paths
from martkit.operators.components import (
    connected_components,
    strongly_connected_components,
)
from martkit.operators.pagerank import pagerank
from martkit.operators.skew import join_aggregate
from martkit.plans.lineage.declared import (
    get_declared_tables,
    lineage_edges,
    filter_table_nodes,
)
from martkit.scratch import checkpoint, scratch_table


def compute_build_order(nodes: DataFrame) -> DataFrame:
    """Return each table's 0-based topological level. Cycles block their tables and descendants."""
    weighted_nodes = _get_graph_nodes(nodes).withColumn("weight", lit(1))
    return paths.longest_weighted_paths(
        weighted_nodes, lineage_edges(nodes)
    ).selectExpr(
        "node AS fqn", "int(total) - 1 AS build_level", "total IS NULL AS blocked"
    )


def compute_critical_path(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each table's mean `build_seconds` in `runs` and earliest finish in a full build."""
    duration_micros = sql.elapsed_micros("started_at", "completed_at")
    mean_durations = (
        runs.filter("completed_at >= started_at")
        .selectExpr("explode(outputs) AS node", f"{duration_micros} AS micros")
        .groupBy("node")
        .agg(expr("avg(micros) / 1e6 AS weight"))
    )
    tables = checkpoint(
        _get_graph_nodes(nodes)
        .join(mean_durations, "node", "left")
        .fillna({"weight": 0.0})
    )
    finish_times = paths.longest_weighted_paths(tables, lineage_edges(nodes))
    return tables.join(finish_times, "node").toDF(
        "fqn", "build_seconds", "ready_seconds"
    )


def find_cycles(nodes: DataFrame) -> DataFrame:
    """Find tables with circular dependencies, using each group's smallest fqn as its `cycle_id`."""
    return strongly_connected_components(lineage_edges(nodes)).toDF(
        "fqn", "cycle_id", "cycle_size"
    )


def find_connected_components(nodes: DataFrame) -> DataFrame:
    """Assign each table to its weakly connected component in the lineage graph."""
    components = connected_components(_get_graph_nodes(nodes), lineage_edges(nodes))
    return components.toDF("fqn", "component_id", "component_size")


def rank_tables_by_importance(nodes: DataFrame) -> DataFrame:
    """Score tables with PageRank on reversed edges, so rank flows from downstream to upstream."""
    reversed_edges = lineage_edges(nodes).selectExpr(
        "downstream AS giver", "upstream AS taker"
    )
    return pagerank(_get_graph_nodes(nodes), reversed_edges).withColumnRenamed(
        "node", "fqn"
    )


def trace_pii_propagation(nodes: DataFrame) -> DataFrame:
    """Find tables that declare PII or inherit it from upstream, with the nearest origin of each.

    `declared_pii` comes from the table's own nodes; a false value does not stop propagation.
    """
    pii_flags = checkpoint(
        filter_table_nodes(nodes)
        .groupBy(col("fqn").alias("node"))
        .agg(F.max("meta.contains_pii").alias("declared_pii"))
    )
    edges = scratch_table(lineage_edges(nodes))
    return (
        paths.nearest_origins(pii_flags.filter("declared_pii"), edges)
        .join(pii_flags, "node")
        .selectExpr(
            "node AS fqn",
            "depth AS distance",
            "origin AS nearest_origin",
            "declared_pii",
        )
    )


def compute_missing_table_impact(
    nodes: DataFrame, named_relations: DataFrame
) -> DataFrame:
    """Summarize affected downstream tables and their owners for each declared but missing table."""
    existing = named_relations.selectExpr("fqn AS node")
    missing = checkpoint(_get_graph_nodes(nodes).join(existing, "node", "left_anti"))
    reachable = paths.distances_from(missing, scratch_table(lineage_edges(nodes)))
    owners = (
        filter_table_nodes(nodes)
        .groupBy(col("fqn").alias("node"))
        .agg(collect_set(non_empty("meta.owner")).alias("owners"))
    )
    # Exploding yields one row per owner, so count only each table's first row.
    return (
        join_aggregate(reachable, owners, "node")
        .selectExpr("origin AS fqn", "depth", "posexplode_outer(owners) AS (i, owner)")
        .groupBy("fqn")
        .agg(
            expr("count_if(depth > 0 AND coalesce(i, 0) = 0) AS affected_count"),
            expr("max(depth) AS max_depth"),
            sorted_set(expr("if(depth > 0, owner, NULL)")).alias("owners"),
        )
    )


def drift(nodes: DataFrame, runs: DataFrame) -> DataFrame:
    """Compare declared edges with those observed in `runs`, for tables written by any run."""
    # Most runs of a job list the same datasets, so aggregate identical lists before exploding them.
    run_counts = checkpoint(runs.groupBy("inputs", "outputs").count())
    writes = run_counts.selectExpr("inputs", "count", "explode(outputs) AS downstream")
    observed = (
        writes.selectExpr("explode(inputs) AS upstream", "downstream", "count")
        .filter("upstream != downstream")
        .groupBy("upstream", "downstream")
        .agg(expr("sum(count) AS runs"))
    )
    edges = lineage_edges(nodes).withColumn("declared", lit(True))
    declared = join_aggregate(
        edges, writes.select("downstream").distinct(), "downstream"
    )
    return declared.join(observed, ["upstream", "downstream"], "full").selectExpr(
        "upstream",
        "downstream",
        "if(runs IS NULL, 'declared_only', if(declared, 'both', 'observed_only')) AS presence",
        "coalesce(runs, 0) AS run_count",
    )


def _get_graph_nodes(nodes: DataFrame) -> DataFrame:
    return get_declared_tables(nodes).withColumnRenamed("fqn", "node")
