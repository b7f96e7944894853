import random
from itertools import pairwise

import numpy as np
import pytest

from medley.operators import graph
from tests.comparison import assert_same_rows

EDGES_SCHEMA = "product string, item_id string, candidate_id string, score double"


@pytest.mark.parametrize("steps", [1, 7])
def test_pagerank_matches_power_iteration(frame, steps):
    rng = random.Random(0)
    nodes = ["", "#", *map(str, range(10))]
    weights = np.array([[rng.choice([0, 0, 1, 2.5]) for _ in nodes] for _ in nodes])
    weights[0], weights[-4:] = 1, 0
    edges = [
        ("mix", nodes[i], nodes[j], float(weights[i, j]))
        for i, j in np.argwhere(weights)
    ]

    weights[-4:] = 1
    ranks = np.full(len(nodes), 1 / len(nodes))
    for _ in range(steps):
        ranks = 0.2 / len(nodes) + 0.8 * ranks @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    in_degrees = np.count_nonzero(weights[:-4], axis=0).tolist()
    expected = [
        ("mix", *row) for row in zip(nodes, ranks.tolist(), in_degrees, strict=True)
    ]

    actual_df = graph.compute_pagerank(
        frame(EDGES_SCHEMA, [*edges, ("loop", "1", "1", 3.0)]), steps, damping=0.8
    )
    assert_same_rows(actual_df, [*expected, ("loop", "1", 1.0, 1)])


def test_long_chain_of_mutual_edges_forms_one_connected_component(frame):
    chain = [str(n) for n in random.Random(0).sample(range(1, 9_999), 600)]
    edges = [
        ("mix", *edge, 1.0) for pair in pairwise(chain) for edge in (pair, pair[::-1])
    ]
    edges += [
        ("mix", "0", chain[0], 1),
        ("other", chain[0], "0", 1),
        ("other", "me", "me", 1),
    ]
    expected = [("mix", item, min(chain), 600) for item in chain]
    expected += [
        ("mix", "0", "0", 1),
        ("other", chain[0], chain[0], 1),
        ("other", "me", "me", 1),
    ]
    assert_same_rows(graph.find_mutual_clusters(frame(EDGES_SCHEMA, edges)), expected)


def test_finds_shortest_paths_up_to_max_hops(frame):
    edges = ["sb", "sa", "ac", "bc", "cs", "cd", "de", "xs"]
    edges_df = frame(EDGES_SCHEMA, [("mix", *edge, 1.0) for edge in edges])
    start_nodes_df = frame("product string, item_id string", [("mix", "s")])
    actual_df = graph.shortest_paths(edges_df, start_nodes_df, max_hops=3)
    assert_same_rows(
        actual_df.select("item_id", "hops", "previous_id"),
        [("s", 0, None), ("a", 1, "s"), ("b", 1, "s"), ("c", 2, "a"), ("d", 3, "c")],
    )
