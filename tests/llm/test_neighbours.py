from itertools import product
from math import inf, nan

import numpy as np
import pytest

from medley.llm.documents import read_table
from medley.llm.neighbours import SearchSettings, find_nearest_neighbours
from medley.llm.queries import embedding_neighbours
from medley.llm.stable_hashing import HashTables
from tests.comparison import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(matches, matrix: np.ndarray, spacing: int, k: int) -> float:
    """Return recall@k, asserting exact scores and ordered ranks. IDs are ``matrix`` row indices."""
    matrix, hits = matrix.astype(np.float64), 0
    for query_id in range(0, len(matrix), spacing):
        scores = (matrix * matrix[query_id]).sum(axis=1)
        scores[query_id] = -inf
        neighbours = sorted(row[1:] for row in matches if row.query_id == query_id)
        assert neighbours == sorted(neighbours, key=lambda row: (-row[2], row[1]))
        assert [row[2] for row in neighbours] == pytest.approx(
            scores[[row[1] for row in neighbours]], rel=1e-12
        )
        hits += len(
            {row[1] for row in neighbours} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / (k * len(matrix[::spacing]))


def test_probe_sequence_lists_lowest_cost_perturbations_in_order():
    rng = np.random.default_rng(0)
    tables = HashTables(
        rng.normal(size=(3, 1, 4)), rng.random((1, 4)), 100 ** np.arange(4), 20
    )
    point = rng.normal(size=(1, 3))
    slots, fractions = np.divmod(
        (point @ tables.directions[:, 0] + tables.offsets)[0], 1
    )

    def compute_cost(perturbation):
        return sum(
            {-1: z, 0: 0, 1: 1 - z}[delta] ** 2
            for delta, z in zip(perturbation, fractions)
        )

    best_perturbations = sorted(product((-1, 0, 1), repeat=4), key=compute_cost)[:20]
    expected = (slots + best_perturbations) @ tables.multipliers
    assert tables.probe_sequences(point)[0, 0].tolist() == expected.tolist()


@pytest.mark.parametrize("shape", ["uneven lengths", "hot spots"])
def test_maintains_recall_with_small_cells(frame, shape):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4_000, 24)).astype(np.float32)
    if shape == "uneven lengths":
        matrix *= rng.lognormal(0, 0.5, (len(matrix), 1))
    else:
        matrix[::3] = matrix[0]
        matrix[1::3] = matrix[1] + 0.01 * matrix[1::3]
    vectors = frame(VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    settings = SearchSettings(sample_size=128, cell_rows=400)
    matches, reported_recall = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), 10, settings
    )
    recall = compute_recall(matches.collect(), matrix, 20, 10)
    assert recall >= 0.9
    assert reported_recall == pytest.approx(recall, abs=0.05)


def test_finds_neighbours_for_query_far_from_all_buckets(frame):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(40, 16)).repeat(10, axis=0) + rng.normal(
        0, 0.001, (400, 16)
    )
    matrix[0] = rng.normal(size=16)
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)
    vectors = frame(VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    matches = find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 4 = 0"), 3
    ).matches.collect()
    assert len(matches) == 100 * 3
    assert compute_recall(matches, matrix, spacing=400, k=3) == 1


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(corpus):
    valid_rows = [(0, [1, 0]), (3, [2, 5]), (2, [2]), (2, [2]), (1, [-1, 0])]
    invalid_vectors = [None, [], [0, 0], [1, None], [nan, 1], [inf, 1]]
    vectors = corpus(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])], VECTORS_SCHEMA
    )
    matches = find_nearest_neighbours(
        vectors, vectors.filter("vec_id = 0 OR vec_id >= 10"), 20
    ).matches
    assert_same_rows(matches, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_matches_without_candidates(corpus, rows):
    vectors = corpus(rows, VECTORS_SCHEMA)
    assert find_nearest_neighbours(vectors, vectors, 3).matches.isEmpty()


def test_recall_on_sample_data(spark, larger_sample_dir):
    rows = sorted(read_table(spark, larger_sample_dir, "embeddings").collect())
    matches = embedding_neighbours(spark, larger_sample_dir).collect()
    assert (
        compute_recall(matches, np.array([row.embedding for row in rows]), 20, 20)
        >= 0.9
    )
