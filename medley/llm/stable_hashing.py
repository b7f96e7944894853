"""Multiprobe p-stable LSH (Datar et al., 2004; Lv et al., 2007) for inner-product search.

Each hash quantises a Gaussian projection into a slot, and each bucket is a tuple of slots, so
points that are close in Euclidean distance tend to collide. Augmenting vectors to lie on a sphere
(Neyshabur and Srebro, 2015) reduces maximum inner-product search to nearest-neighbour search.
"""

from typing import NamedTuple

import numpy as np

MAX_PROBES = 64

_HASHES_PER_TABLE = (2, 4, 6, 8, 10, 12, 14, 16, 20, 24, 32, 40, 48)

# Slot width, as a multiple of the true-neighbour distance at the target recall quantile.
_WIDTH_IN_DISTANCES = 3

# Below this many vectors in a query's bucket, probing overhead exceeds the cost of scanning.
_SMALL_BUCKET = 256


class HashTables(NamedTuple):
    """Parameters for a set of LSH tables.

    ``directions`` has shape (dimensions + 1, tables, hashes) and is divided by the slot width. A
    bucket key is the dot product of its slots and ``multipliers``, with 64-bit wraparound.
    """

    directions: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    probes: int

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return the bucket key of each point in each table."""
        return np.floor(self._positions(points)).astype(np.int64) @ self.multipliers

    def probe_sequences(self, points: np.ndarray) -> np.ndarray:
        """Return the buckets to probe per point and table, most likely to hold neighbours first.

        The probability that a neighbour crosses a slot boundary at distance z decays as exp(-z^2),
        so a perturbation's cost is the sum of z^2 over the boundaries it crosses. Costs are
        additive, so pruning to the lowest-cost perturbations after each hash is exact.
        """
        fractions = self._positions(points) % 1
        keys = self.buckets(points)[..., None]
        costs = np.zeros(keys.shape)
        for i, multiplier in enumerate(self.multipliers):
            fraction = fractions[..., i, None]
            keys = np.concatenate([keys, keys - multiplier, keys + multiplier], axis=-1)
            costs = np.concatenate(
                [costs, costs + fraction**2, costs + (1 - fraction) ** 2], axis=-1
            )
            top_indices = np.argsort(costs)[..., : self.probes]
            keys, costs = (
                np.take_along_axis(array, top_indices, -1) for array in (keys, costs)
            )
        return keys

    def probes_needed(
        self, queries: np.ndarray, query_indices: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        """Return the probes per table for ``queries[query_indices[i]]`` to find ``neighbours[i]``.

        The count is infinity if the neighbour is not found within the probe limit.
        """
        hits = (
            self.probe_sequences(queries)[query_indices]
            == self.buckets(neighbours)[..., None]
        ).any(axis=1)
        return np.where(hits.any(axis=1), hits.argmax(axis=1) + 1, np.inf)

    def single_bucket(self) -> "HashTables":
        """Return one table with no hash functions, equivalent to brute-force search."""
        return HashTables(
            self.directions[:, :1, :0], self.offsets[:1, :0], self.multipliers[:0], 1
        )

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, 1) + self.offsets


def augment_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    """Scale vectors into the unit ball and append a coordinate that gives them unit norm."""
    scaled = vectors / radius
    return np.column_stack([scaled, np.sqrt((1 - (scaled**2).sum(axis=1)).clip(0))])


def augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.pad(
        queries / np.linalg.norm(queries, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


def tune_tables(
    queries: np.ndarray,
    query_indices: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
    index_size: int,
    num_tables: int,
    target_recall: float,
) -> HashTables:
    """Return the most selective tables, with the fewest probes, that reach ``target_recall``.

    ``neighbours[i]`` is a ground-truth neighbour of ``queries[query_indices[i]]``, and ``sample``
    is drawn from the ``index_size`` indexed points. All vectors must already be augmented. Falls
    back to a single bucket if no configuration reaches the target.
    """
    rng = np.random.default_rng(0)
    distances = np.linalg.norm(neighbours - queries[query_indices], axis=1)
    slot_width = _WIDTH_IN_DISTANCES * max(np.quantile(distances, target_recall), 1e-6)
    max_hashes = _HASHES_PER_TABLE[-1]
    hash_params = (
        rng.standard_normal((queries.shape[1], num_tables, max_hashes)) / slot_width,
        rng.random((num_tables, max_hashes)),
        rng.integers(2**63, size=max_hashes),
    )
    best = HashTables(*hash_params, probes=1).single_bucket()
    for num_hashes in _HASHES_PER_TABLE:
        candidate = HashTables(
            *(param[..., :num_hashes].copy() for param in hash_params),
            probes=MAX_PROBES
        )
        probe_counts = np.sort(
            candidate.probes_needed(queries, query_indices, neighbours)
        )
        num_probes = probe_counts[int(np.ceil(target_recall * len(probe_counts))) - 1]
        if num_probes > MAX_PROBES:
            break
        best = candidate._replace(probes=max(2, int(num_probes)))
        collision_rate = np.mean(
            candidate.buckets(queries)[:, None] == candidate.buckets(sample)
        )
        if collision_rate * index_size < min(_SMALL_BUCKET, index_size / 16):
            break
    return best
