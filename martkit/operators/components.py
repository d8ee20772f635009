"""Connected and strongly connected components, using the edge schema of `martkit.operators.paths`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martkit.operators.paths import propagate_min_labels
from martkit.operators.relational import union_all
from martkit.operators.skew import join_aggregate, lookup_join
from martkit.scratch import checkpoint, checkpoint_iteration

# Keep trimming dead ends while each pass retains less than this fraction of the edges.
TRIM_RATIO_THRESHOLD = 0.9


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` id (the smallest member) and the component's `size`.

    Edges are treated as undirected. In each pass, every node picks its lowest neighbour under a
    newly seeded hash, and merges into the lower of that neighbour and the neighbour's own pick. The
    graph shrinks by a constant factor, so a long chain takes a logarithmic number of passes and a
    hub's leaves take one. This is a variant of randomised contraction
    (Bögeholz, Brand and Todor, 2020).
    """
    merges = []
    active_edges, metrics = checkpoint_iteration(
        edges.select("upstream", "downstream"), links="count(*)"
    )
    while metrics["links"]:
        leaders, _ = checkpoint_iteration(
            _elect_leaders(active_edges, seed=len(merges))
        )
        active_edges, metrics = checkpoint_iteration(
            _contract_edges(active_edges, leaders), links="count(*)"
        )
        merges.append(leaders)
    # Apply the merges in reverse order, so that each join is only as large as its pass was.
    members = None
    for leaders in reversed([nodes.selectExpr("node", "node AS label"), *merges]):
        members = leaders if members is None else _relabel_members(leaders, members)
    return _assign_component_ids(checkpoint(members))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle, with its `component` and `size` as in `connected_components`.

    After dead ends are trimmed, every node is labelled with its lowest-hash ancestor and descendant.
    If both are the same node, it belongs to that node's component. An edge whose endpoints differ
    in either label cannot be on a cycle and is dropped, and the search repeats on the rest.
    """
    resolved = [edges.limit(0).selectExpr("upstream AS node", "upstream AS label")]
    while (edges := _trim_dead_ends(edges)) is not None:
        labels, _ = checkpoint_iteration(_find_min_reachable_labels(edges))
        is_resolved = "relatives.ancestor = relatives.descendant"
        resolved.append(
            labels.filter(is_resolved).selectExpr("node", "relatives.ancestor AS label")
        )
        unresolved = labels.filter(f"NOT ({is_resolved})")
        edges = edges.join(
            unresolved.withColumnRenamed("node", "upstream"), "upstream"
        ).join(
            unresolved.withColumnRenamed("node", "downstream"),
            ["downstream", "relatives"],
        )
    return _assign_component_ids(union_all(resolved)).filter("size > 1")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    adjacency = edges.selectExpr(
        "stack(2, upstream, downstream, downstream, upstream) AS (node, other)"
    )
    min_neighbour = expr(
        f"min(struct(xxhash64({seed}, other) AS hash, other AS name)) AS pick"
    )
    picks = adjacency.groupBy("node").agg(min_neighbour)
    next_picks = picks.selectExpr("node AS picked", "pick AS next_pick")
    candidates = join_aggregate(
        picks.selectExpr("*", "pick.name AS picked"), next_picks, "picked"
    )
    return candidates.selectExpr("node", "least(pick, next_pick).name AS label")


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.selectExpr("node AS upstream", "label AS a"), "upstream")
        .join(leaders.selectExpr("node AS downstream", "label AS b"), "downstream")
        .filter("a != b")
        .selectExpr("least(a, b) AS upstream", "greatest(a, b) AS downstream")
        .distinct()
    )


def _relabel_members(members: DataFrame, final_labels: DataFrame) -> DataFrame:
    label_mapping = final_labels.selectExpr("node AS label", "label AS final")
    return members.join(label_mapping, "label", "left").selectExpr(
        "node", "nvl(final, label) AS label"
    )


def _trim_dead_ends(edges: DataFrame) -> DataFrame | None:
    """Drop most edges that have no predecessor or no successor. Return None if no edges remain."""
    edges, metrics = checkpoint_iteration(
        edges.select("upstream", "downstream"), edges="count(*)"
    )
    previous_count = float("inf")
    while 0 < metrics["edges"] < TRIM_RATIO_THRESHOLD * previous_count:
        previous_count = metrics["edges"]
        internal_nodes = (
            edges.selectExpr(
                "stack(2, upstream, true, downstream, false) AS (node, leaves)"
            )
            .groupBy("node")
            .agg(expr("min(leaves) != max(leaves) AS passable"))
            .filter("passable")
        )
        for endpoint in ("upstream", "downstream"):
            edges = join_aggregate(
                edges,
                internal_nodes.selectExpr(f"node AS {endpoint}"),
                endpoint,
                "left_semi",
            )
        edges, metrics = checkpoint_iteration(edges, edges="count(*)")
    return edges if metrics["edges"] else None


def _find_min_reachable_labels(edges: DataFrame) -> DataFrame:
    """Propagate minimum labels through the graph and its transpose, combined into one graph."""
    combined_edges = edges.selectExpr(
        "stack(2, true, upstream, downstream, false, downstream, upstream) AS (forward, a, b)"
    ).selectExpr(
        "struct(forward, a AS name) AS upstream",
        "struct(forward, b AS name) AS downstream",
    )
    nodes = combined_edges.selectExpr(
        "explode(array(upstream, downstream)) AS node"
    ).distinct()
    initial_labels = nodes.selectExpr(
        "node", "struct(xxhash64(node.name) AS h, node.name) AS origin"
    )
    relatives_sql = """struct(
        max(origin.name) FILTER (WHERE forward) AS ancestor,
        max(origin.name) FILTER (WHERE NOT forward) AS descendant) AS relatives"""
    labels = propagate_min_labels(initial_labels, combined_edges)
    return (
        labels.selectExpr("node.name AS node", "node.forward", "origin")
        .groupBy("node")
        .agg(expr(relatives_sql))
    )


def _assign_component_ids(members: DataFrame) -> DataFrame:
    components = members.groupBy("label").agg(
        expr("min(node) AS component"), expr("count(*) AS size")
    )
    return lookup_join(members, components, ["label"], "inner").drop("label")
