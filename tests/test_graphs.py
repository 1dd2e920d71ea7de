"""Test graph algorithms and two-level window functions against pure Python reference implementations."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from daytide.operators.graphs import connected_components, find_shortest_paths
from daytide.operators.ordering import with_next_value, with_row_number
from tests.compare import to_multiset
from tests.stores import create_df


def compute_reference_reachability(edges, start_nodes):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    visited, frontier, hops = {}, {start: start for start in start_nodes}, 0
    while frontier:
        visited |= {node: (hops, start) for node, start in frontier.items()}
        candidates = sorted(
            (
                (start, target)
                for node, start in frontier.items()
                for target in adjacency[node] - set(visited)
            ),
            reverse=True,
        )
        frontier, hops = {target: start for start, target in candidates}, hops + 1
    return [(node, *rest) for node, rest in visited.items()]


def make_test_graphs():
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(150), 150)
    return {
        "none": [],
        "loops only": [(1, 1)],
        "a rising chain": list(pairwise(range(70))),
        "a shuffled chain": list(pairwise(shuffled_nodes)),
        "a hub with repeats": [(500, leaf) for leaf in range(60)] * 2
        + [(leaf, 500) for leaf in range(5)],
        "a sparse tangle": [
            (rng.randrange(120), rng.randrange(120)) for _ in range(110)
        ],
    }


@pytest.mark.parametrize("links", make_test_graphs().values(), ids=make_test_graphs())
def test_connected_components_match_reference(spark, links):
    undirected_edges = [
        (a, b) for edge in links if edge[0] != edge[1] for a, b in (edge, edge[::-1])
    ]
    nodes = {a for a, _ in undirected_edges}
    expected = [
        (
            node,
            min(
                other
                for other, *_ in compute_reference_reachability(
                    undirected_edges, [node]
                )
            ),
        )
        for node in nodes
    ]
    assert to_multiset(
        connected_components(create_df(spark, "a long, b long", links))
    ) == to_multiset(expected)


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(10_000).selectExpr("id", "id + 1")
    assert to_multiset(
        connected_components(chain_df).groupBy("component").count()
    ) == to_multiset([(0, 10_001)])


@pytest.mark.parametrize("links", make_test_graphs().values(), ids=make_test_graphs())
def test_shortest_paths_match_reference(spark, links):
    start_nodes = [*range(0, 150, 23), 23, 500, 999]
    result_df = find_shortest_paths(
        create_df(spark, "a long, b long", links),
        create_df(spark, "node long", [(node,) for node in start_nodes]),
    )
    assert to_multiset(result_df) == to_multiset(
        compute_reference_reachability(links, start_nodes)
    )


def test_shortcuts_preserve_shortest_paths_through_chains_branches_and_cycles(spark):
    chain = list(pairwise(range(1000, 1600)))
    cycle = list(pairwise([*range(2000, 2040), 2000]))
    edges = [
        *make_test_graphs()["a sparse tangle"],
        *chain,
        *cycle,
        (1100, 1300),
        (1599, 2020),
        (7, 1250),
        (2039, 1005),
    ]
    start_nodes = [0, 7, 23, 1000, 1240]
    result_df = find_shortest_paths(
        create_df(spark, "a long, b long", edges),
        create_df(spark, "node long", zip(start_nodes)),
        1,
    )
    assert to_multiset(result_df) == to_multiset(
        compute_reference_reachability(edges, start_nodes)
    )


def test_next_value_and_row_number_span_bucket_boundaries(spark):
    rng = random.Random(5)
    sequences = {
        key: sorted(rng.sample(range(-200, 200), size))
        for key, size in (("hot", 120), ("few", 3), ("one", 1))
    }
    df = create_df(
        spark,
        "key string, n long",
        [(key, n) for key, sequence in sequences.items() for n in sequence],
    )
    bucket_col = F.shiftright("n", 4)
    expected_next_values = [
        (key, *pair)
        for key, sequence in sequences.items()
        for pair in pairwise([*sequence, None])
    ]
    expected_row_numbers = [
        (key, n, i)
        for key, sequence in sequences.items()
        for i, n in enumerate(sequence, 1)
    ]
    assert to_multiset(
        with_next_value(df, "key", "n", bucket_col, "next")
    ) == to_multiset(expected_next_values)
    assert to_multiset(
        with_row_number(df, "key", "n", bucket_col, "position")
    ) == to_multiset(expected_row_numbers)
