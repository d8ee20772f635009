"""PageRank for a fixed number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from martkit.operators.skew import join_aggregate
from martkit.scratch import checkpoint_iteration, scratch_table


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of each distinct `node` over edges from `giver` to `taker`.

    Dangling nodes (no outgoing edges) distribute their score uniformly, and the scores sum to 1.

    Each score is a base score shared by all nodes plus the contributions `received` over incoming
    edges. The base score is derived from the remaining rank mass, so an iteration needs only one
    join and one sum, and dangling nodes need no separate handling.
    """
    nodes, metrics = checkpoint_iteration(nodes.select("node"), nodes="count(*)")
    node_count = max(metrics["nodes"], 1)
    edge_weights = edges.groupBy("giver").agg(expr(f"{damping!r}D / count(*) AS share"))
    edges = scratch_table(join_aggregate(edges, edge_weights, "giver"))

    base_score = 1 / node_count
    contributions = nodes.limit(0).withColumn("received", lit(0.0))
    for _ in range(iterations):
        contributions, metrics = checkpoint_iteration(
            edges.join(
                contributions.withColumnRenamed("node", "giver"), "giver", "left"
            )
            .groupBy(expr("taker AS node"))
            .agg(expr(f"sum(share * {_score_sql(base_score)}) AS received")),
            received="coalesce(sum(received), 0)",
        )
        base_score = (1 - metrics["received"]) / node_count
    return nodes.join(contributions, "node", "left").selectExpr(
        "node", f"{_score_sql(base_score)} AS score"
    )


def _score_sql(base_score: float) -> str:
    return f"({base_score!r}D + coalesce(received, 0))"
