"""Shortest and longest paths in a directed graph, to any depth.

Edges are distinct (`upstream`, `downstream`) rows with no self-loops. Each algorithm runs iterative
joins and checkpoints its state after every iteration; only counts are collected to the driver.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, lit, log2, struct

from martkit.operators.relational import union_all
from martkit.operators.skew import join_aggregate
from martkit.scratch import checkpoint_iteration

# A search that has not converged after this many iterations also uses pointer jumping (doubling).
PASSES_BEFORE_DOUBLING = 8
MAX_JUMP_LENGTH = 2**24
# Up to this many rows, the cost of an iteration is dominated by fixed overhead.
SMALLEST_TERM_BUDGET = 200_000
# Up to this many paths, running the self-join is cheaper than estimating its cost.
SMALL_PATH_COUNT = 30_000


def transitive_closure(edges: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Return each pair of distinct nodes connected by a path, with the shortest path's `depth`.

    Each iteration extends the frontier (the deepest pairs so far) and checkpoints only new pairs.
    It advances by one edge where many paths lead to the same pairs, and jumps along known paths
    where few do, as in a chain.
    """
    direct_paths, metrics = checkpoint_iteration(
        edges.withColumn("depth", lit(1)), longest="count(*)"
    )
    path_batches = [direct_paths]
    current_depth = 1
    path_count = metrics["longest"]
    while metrics["longest"] and (max_depth is None or current_depth < max_depth):
        paths = union_all(path_batches)
        frontier = path_batches[-1].filter(f"depth = {current_depth}")
        jump = (
            current_depth
            if path_count <= SMALL_PATH_COUNT
            else _max_jump_within_budget(frontier, paths, metrics["longest"])
        )
        new_paths = (
            _extended(
                frontier,
                direct_paths if jump == 1 else paths.filter(f"depth <= {jump}"),
            )
            .groupBy("upstream", "downstream")
            .agg(expr("min(depth) AS depth"))
            .join(paths, ["upstream", "downstream"], "left_anti")
        )
        current_depth += jump
        new_paths, metrics = checkpoint_iteration(
            new_paths, longest=f"count_if(depth = {current_depth})", new="count(*)"
        )
        path_batches = [*path_batches, new_paths]
        path_count = path_count + metrics["new"]
    paths = union_all(path_batches)
    return paths if max_depth is None else paths.filter(f"depth <= {max_depth}")


def distances_from(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the shortest `depth` from each `origin` to every reachable `node`, itself included."""
    return _propagate_labels(
        _origins_to_seeds(origins), edges, ["origin", "node"], edge_length=1
    )


def nearest_origins(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `origin` (smallest on ties) and `depth`."""
    return _propagate_labels(_origins_to_seeds(origins), edges, ["node"], edge_length=1)


def propagate_min_labels(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each `node` the minimum `origin` label among itself and its ancestors."""
    return _propagate_labels(labels, edges, ["node"], edge_length=0).drop("depth")


def longest_weighted_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the maximum `total` of non-negative `weight`s over paths ending at each `node`.

    The total is null for nodes on a cycle or downstream of one.

    A node's total is the maximum of its terms: one constant term, plus pending terms that add a
    constant to the total of another node, `via`. Substituting each node's terms into the terms that
    depend on it halves the depth of the graph. To stay within a row budget, each iteration
    substitutes only nodes with few enough terms. If an iteration resolves no new node, all
    remaining nodes depend on a cycle.
    """
    incoming_edges = edges.selectExpr("downstream AS node", "upstream AS via")
    terms = join_aggregate(incoming_edges, nodes, "node").unionByName(
        nodes, allowMissingColumns=True
    )
    terms, metrics = checkpoint_iteration(
        terms.selectExpr("node", "via", "double(weight) AS weight"),
        waiting="count(via)",
    )
    term_budget = max(2 * metrics["waiting"], SMALLEST_TERM_BUDGET)
    resolved_count = None
    while metrics["waiting"]:
        terms, metrics = checkpoint_iteration(
            _substitute_terms(
                terms, most_terms=max(term_budget // metrics["waiting"], 2)
            ),
            waiting="count(via)",
            settled="count_if(was_settled)",
        )
        if metrics["settled"] == resolved_count:
            break
        resolved_count = metrics["settled"]
    return terms.groupBy("node").agg(
        expr("if(count(via) = 0, max(weight), NULL) AS total")
    )


def _extended(prefixes: DataFrame, suffixes: DataFrame) -> DataFrame:
    extensions = suffixes.selectExpr(
        "upstream AS via", "downstream", "depth AS further"
    )
    joined = prefixes.withColumnRenamed("downstream", "via").join(extensions, "via")
    pairs = joined.selectExpr("upstream", "downstream", "depth + further AS depth")
    return pairs.filter("upstream != downstream")


def _max_jump_within_budget(
    frontier: DataFrame, paths: DataFrame, frontier_size: int
) -> int:
    """Return the longest jump within a budget of two joined rows per frontier row and edge."""
    endpoint_counts = frontier.groupBy(col("downstream").alias("upstream")).count()
    by_log_depth = join_aggregate(paths, endpoint_counts, "upstream").groupBy(
        ceil(log2("depth"))
    )
    jump, joined_rows = 1, 0
    for _, depth, row_count in sorted(
        by_log_depth.agg(F.max("depth"), F.sum("count")).collect()
    ):
        joined_rows += row_count
        if joined_rows > max(2 * depth * frontier_size, SMALLEST_TERM_BUDGET):
            break
        jump = depth
    return jump


def _substitute_terms(terms: DataFrame, most_terms: int) -> DataFrame:
    terms_with_counts = join_aggregate(terms, terms.groupBy("node").count(), "node")
    constants = terms_with_counts.filter("via IS NULL").withColumn(
        "was_settled", expr("count = 1")
    )
    substitutions = terms_with_counts.filter(f"count <= {most_terms}").selectExpr(
        "node AS via", "via AS next_via", "weight AS next_weight"
    )
    return (
        terms.filter("via IS NOT NULL")
        .join(substitutions, "via", "left")
        .selectExpr(
            "node",
            "if(next_weight IS NULL, via, next_via) AS via",
            "weight + coalesce(next_weight, 0) AS weight",
        )
        .unionByName(constants.drop("count"), allowMissingColumns=True)
        .groupBy("node", "via")
        .agg(expr("max(weight) AS weight"), expr("max(was_settled) AS was_settled"))
    )


def _origins_to_seeds(origins: DataFrame) -> DataFrame:
    return origins.selectExpr("node", "node AS origin")


def _propagate_labels(
    seeds: DataFrame, edges: DataFrame, keys: list[str], edge_length: int
) -> DataFrame:
    """Propagate `origin` labels over materialized edges to convergence, keeping the best per key."""
    weighted_edges = edges.withColumn("length", lit(edge_length))
    # Jumps follow a single incoming edge per node, so they never outnumber the nodes.
    jumps = weighted_edges.groupBy("downstream", "length").agg(
        expr("min(upstream) AS upstream")
    )
    rank_columns = (
        ["depth", "improved"] if "origin" in keys else ["depth", "origin", "improved"]
    )
    labels = seeds.selectExpr("node", "origin", "0 AS depth", "true AS improved")
    can_jump = True
    for iteration in count():
        active_labels = labels.filter("improved")
        active_edges = weighted_edges
        if iteration >= PASSES_BEFORE_DOUBLING and can_jump:
            jumps, metrics = checkpoint_iteration(
                _double_jumps(jumps), leaps="count(*)"
            )
            can_jump = metrics["leaps"] > 0
            active_labels = labels
            active_edges = weighted_edges.unionByName(jumps)
        candidates = active_labels.join(
            active_edges, expr("node = upstream")
        ).selectExpr(
            "downstream AS node",
            "origin",
            "depth + length AS depth",
            "true AS improved",
        )
        # Ties keep the existing label, because false sorts before true.
        best_labels = (
            labels.withColumn("improved", lit(False))
            .unionByName(candidates)
            .groupBy(*keys)
            .agg(F.min(struct(*rank_columns)).alias("best"))
        )
        labels, metrics = checkpoint_iteration(
            best_labels.select(*keys, "best.*"), improved="count_if(improved)"
        )
        if not metrics["improved"]:
            break
    return labels.select("node", "origin", "depth")


def _double_jumps(leaps: DataFrame) -> DataFrame:
    prefixes = leaps.selectExpr(
        "upstream", "downstream AS via", "length AS head_length"
    )
    return (
        prefixes.join(leaps.withColumnRenamed("upstream", "via"), "via")
        .selectExpr("upstream", "downstream", "head_length + length AS length")
        .filter(f"upstream != downstream AND length <= {MAX_JUMP_LENGTH}")
    )
