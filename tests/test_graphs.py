"""Test connected components and root distances against pure Python reference implementations."""

import random
from collections import defaultdict, deque
from itertools import pairwise
from unittest.mock import create_autospec

from courtstar.operators.graphs import connected_components, compute_root_distances
from courtstar.sources.scratch import IterationCheckpointer
from tests.compare import assert_same_rows
from tests.tables import create_df


def test_connected_components_on_chain_hub_and_random_edges(either_spark):
    rng = random.Random(3)
    chain_edges = list(pairwise(rng.sample(range(1_000, 1_200), 200)))
    hub_edges = [(2_250, spoke) for spoke in range(2_000, 2_500)]
    random_edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    edges = chain_edges + hub_edges + random_edges + random_edges[:10]

    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    actual_df = connected_components(
        create_df(either_spark, "a bigint, b bigint", *edges)
    )
    assert_same_rows(actual_df, expected)


def assert_equals_breadth_first_search(spark, graphs):
    expected = []
    for name, edges in graphs.items():
        adjacency = defaultdict(list)
        for source, target, _ in edges:
            adjacency[source].append(target)
        distances = {source: 0 for source, _, is_root in edges if is_root}
        queue = deque(distances)
        while queue:
            node = queue.popleft()
            unvisited = [
                target for target in adjacency[node] if target not in distances
            ]
            distances |= dict.fromkeys(unvisited, distances[node] + 1)
            queue += unvisited
        nodes = {node for *endpoints, _ in edges for node in endpoints}
        expected += [(name, node, distances.get(node)) for node in nodes]

    rows = ((name, *edge) for name, edges in graphs.items() for edge in edges)
    edges_df = create_df(
        spark, "graph string, source bigint, target bigint, root boolean", *rows
    )
    assert_same_rows(compute_root_distances(edges_df), expected)


def test_root_distances_match_breadth_first_search(either_spark):
    rng = random.Random(4)
    graphs = {
        "chain": [(node, node + 1, node == 0) for node in range(6)],
        "cycle": [
            (0, 1, True),
            (1, 2, False),
            (2, 0, False),
            (2, 2, False),
            (5, 0, False),
        ],
        "rootless": [(0, 1, False)],
        "copies": [(0, 1, True)] * 30,
    }
    for edge_count in range(10, 70):
        edges = [
            (rng.randrange(30), rng.randrange(30), i < 2) for i in range(edge_count)
        ]
        graphs[f"random {edge_count}"] = edges
    assert_equals_breadth_first_search(either_spark, graphs)


def test_long_chains_with_cycles_converge_in_few_iterations(spark, monkeypatch):
    nodes = random.Random(5).sample(range(10**9), 20_000)
    chain_edges = [
        (source, target, source == nodes[0]) for source, target in pairwise(nodes)
    ]
    graphs = {
        "ring": [*chain_edges, (nodes[-1], nodes[0], False)],
        "small cycles": chain_edges
        + [(nodes[i + 5], nodes[i], False) for i in range(1, 19_990, 10)],
        "both ways": chain_edges
        + [(target, source, False) for source, target, _ in chain_edges],
    }
    advance_spy = create_autospec(
        IterationCheckpointer.advance, side_effect=IterationCheckpointer.advance
    )
    monkeypatch.setattr(IterationCheckpointer, "advance", advance_spy)
    assert_equals_breadth_first_search(spark, graphs)
    assert advance_spy.call_count <= 24
