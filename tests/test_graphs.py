"""Test the graph operators against pure-Python reference implementations on several graphs."""

from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from random import Random

import pytest

from martkit import scratch
from martkit.operators import paths
from martkit.operators.components import (
    connected_components,
    strongly_connected_components,
)
from martkit.operators.pagerank import pagerank


@dataclass(frozen=True)
class Graph:
    edges: frozenset[tuple[int, int]]

    @cached_property
    def nodes(self):
        return sorted({-1, *(node for edge in self.edges for node in edge)})

    @cached_property
    def reach(self):
        """Map each node to its shortest distance to every reachable node, including itself."""
        successors = {
            node: [b for a, b in self.edges if a == node] for node in self.nodes
        }
        distances = {}
        for start in self.nodes:
            depths, queue = {start: 0}, [start]
            for node in queue:
                for successor in successors[node]:
                    if successor not in depths:
                        depths[successor] = depths[node] + 1
                        queue.append(successor)
            distances[start] = depths
        return distances

    def circle(self, node):
        return [other for other in self.reach[node] if node in self.reach[other]]


def tangle():
    """Build a sparse random graph with a hub, diamonds and interconnected cycles."""
    rng = Random(3)
    dag_edges = {tuple(sorted(rng.sample(range(60), 2))) for _ in range(55)}
    hub_edges = {(60, node) for node in range(40, 70, 2) if node != 60}
    cycles = [
        (70, 71),
        (71, 70),
        (71, 72),
        (72, 73),
        (73, 74),
        (74, 75),
        (75, 73),
        (75, 50),
    ]
    return Graph(
        frozenset(
            [*dag_edges, *hub_edges, *cycles, (80, 81), (81, 80), (81, 82), (82, 81)]
        )
    )


def make_long_chain_and_cycle():
    cycle = Random(5).sample(range(200, 330), 130)
    return Graph(
        frozenset([*pairwise(range(150)), *pairwise([*cycle, cycle[0]]), (3, 40)])
    )


SAMPLE_GRAPHS = {
    "tangle": tangle(),
    "long": make_long_chain_and_cycle(),
    "no edges": Graph(frozenset()),
}
START_NODES = [-1, 0, 2, 60, 70, 200]


@pytest.fixture(params=SAMPLE_GRAPHS)
def graph(request):
    return SAMPLE_GRAPHS[request.param]


@pytest.fixture
def edges(frame, graph):
    return frame(sorted(graph.edges), "upstream int, downstream int")


@pytest.fixture
def nodes(frame, graph):
    return frame([(node,) for node in graph.nodes], "node int")


@pytest.fixture(autouse=True)
def far_fewer_passes_than_depth(monkeypatch):
    save_calls = []
    original_save = scratch.save_and_measure

    def spy_save(*args, **kwargs):
        save_calls.append(args)
        return original_save(*args, **kwargs)

    monkeypatch.setattr(scratch, "save_and_measure", spy_save)
    yield
    assert len(save_calls) < 50


def collect_as_set(df):
    rows = df.collect()
    assert len(set(rows)) == len(rows)
    return set(rows)


def test_transitive_closure_returns_all_shortest_distances(graph, edges):
    expected = {
        (a, b, depth)
        for a in graph.nodes
        for b, depth in graph.reach[a].items()
        if depth
    }
    assert collect_as_set(paths.transitive_closure(edges)) == expected
    assert collect_as_set(paths.transitive_closure(edges, 3)) == {
        p for p in expected if p[2] <= 3
    }


def test_distances_from_each_origin(graph, nodes, edges):
    result_df = paths.distances_from(nodes.filter(nodes.node.isin(START_NODES)), edges)
    assert collect_as_set(result_df) == {
        (node, origin, depth)
        for origin in START_NODES
        for node, depth in graph.reach.get(origin, {}).items()
    }


def test_nearest_origins_breaks_ties_by_smallest_id(graph, nodes, edges):
    expected = set()
    for node in graph.nodes:
        candidates = [
            (graph.reach[o][node], o)
            for o in START_NODES
            if node in graph.reach.get(o, ())
        ]
        if candidates:
            depth, origin = min(candidates)
            expected.add((node, origin, depth))
    assert (
        collect_as_set(
            paths.nearest_origins(nodes.filter(nodes.node.isin(START_NODES)), edges)
        )
        == expected
    )


def test_longest_weighted_paths_are_null_in_or_downstream_of_cycles(
    graph, nodes, edges
):
    cyclic_nodes = [node for node in graph.nodes if len(graph.circle(node)) > 1]
    blocked = {node for start in cyclic_nodes for node in graph.reach[start]}

    @cache
    def max_path_weight(node):
        return node % 5 + max(
            (max_path_weight(a) for a, b in graph.edges if b == node), default=0
        )

    result_df = paths.longest_weighted_paths(
        nodes.selectExpr("node", "pmod(node, 5) AS weight"), edges
    )
    assert collect_as_set(result_df) == {
        (n, None if n in blocked else max_path_weight(n)) for n in graph.nodes
    }


@pytest.mark.parametrize(
    ("levels", "budget"), [(100, paths.SMALLEST_TERM_BUDGET), (8, 0)]
)
def test_longest_weighted_paths_with_two_parents_per_node(
    frame, monkeypatch, levels, budget
):
    monkeypatch.setattr(paths, "SMALLEST_TERM_BUDGET", budget)
    edge_rows = [(a, b) for b in range(levels) for a in (b - 1, b - 2) if a >= 0]
    nodes_df = frame([(node, 1) for node in range(levels)], "node int, weight int")
    result_df = paths.longest_weighted_paths(
        nodes_df, frame(edge_rows, "upstream int, downstream int")
    )
    assert collect_as_set(result_df) == {(node, node + 1) for node in range(levels)}


def test_strongly_connected_components(graph, edges):
    components = {node: graph.circle(node) for node in graph.nodes}
    expected = {
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    }
    assert collect_as_set(strongly_connected_components(edges)) == expected


def test_connected_components(graph, nodes, edges):
    undirected = Graph(graph.edges | {(b, a) for a, b in graph.edges})
    expected = {
        (node, min(members), len(members)) for node, members in undirected.reach.items()
    }
    assert collect_as_set(connected_components(nodes, edges)) == expected


def test_pagerank_matches_power_iteration(graph, nodes, edges):
    scores = dict.fromkeys(graph.nodes, 1 / len(graph.nodes))
    for _ in range(5):
        contributions = dict.fromkeys(graph.nodes, 0.0)
        for source, score in scores.items():
            targets = [b for a, b in graph.edges if a == source] or graph.nodes
            for target in targets:
                contributions[target] += score / len(targets)
        scores = {
            node: 0.15 / len(scores) + 0.85 * total
            for node, total in contributions.items()
        }
    result_df = pagerank(nodes, edges.toDF("giver", "taker"), iterations=5)
    assert dict(result_df.collect()) == pytest.approx(scores, rel=1e-12)
