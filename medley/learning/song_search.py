"""Approximate nearest-neighbour search for songs by cosine similarity, using a k-means IVF index.

Each song is assigned to the cell of its nearest centroid and also probes the next nearest cells.
The probe count is tuned against the exact neighbours of a sample of songs, so it grows with the
catalog size and the uniformity of the vectors while recall stays constant.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, explode, expr, xxhash64

from medley.operators.joins import spread_join
from medley.operators.ranking import top_k
from medley.shipping import pickle_module_by_value
from medley.sources.frames import small_frame
from medley.sources.workspace import stage

pickle_module_by_value(__name__)

TARGET_RECALL = 0.96

# Target number of songs per cell. At MAX_CELLS, cells grow instead and are searched in blocks.
BLOCK_SONGS = 1_024
MAX_CELLS = 2**14

# Sample sizes for fitting the centroids (per cell) and for the exact ground-truth search.
_SAMPLE_PER_CELL = 32
_RECALL_SAMPLE_SONGS = 512

_KMEANS_STEPS = 8
_QUERIES_PER_TASK = 2**15
_COSINES_PER_BATCH = 2**21
_MATCH_SCHEMA = "item_id string, candidate_id string, score double"


class SongSearchResult(NamedTuple):
    """The ranked neighbours, total cell count, cells probed per song, and measured recall.

    Recall is measured on a holdout sample that was not used to tune the probe count.
    """

    neighbours: DataFrame
    cells: int
    probes: int
    recall: float


def find_nearest_songs(
    vectors: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    block_songs: int = BLOCK_SONGS,
) -> SongSearchResult:
    """Find the approximate ``k`` nearest neighbours of each (song_id, vector), excluding itself."""
    num_songs = vectors.count()
    if num_songs < 2:
        return SongSearchResult(
            small_frame(vectors.sparkSession, [], f"{_MATCH_SCHEMA}, rank int"),
            0,
            0,
            1.0,
        )
    num_cells = min(math.ceil(num_songs / block_songs), MAX_CELLS)
    sample_modulus = max(
        num_songs // max(_SAMPLE_PER_CELL * num_cells, 2 * _RECALL_SAMPLE_SONGS), 1
    )
    sampled = vectors.withColumn("draw", xxhash64("song_id")).filter(
        f"pmod(draw, {sample_modulus}) = 0"
    )
    sample = sampled.toArrow().sort_by("draw")
    centroids = _fit_centroids(_to_unit_vectors(sample), num_cells)
    tuning_probes, holdout_probes = _count_required_probes(
        vectors, sample[:_RECALL_SAMPLE_SONGS], centroids, k
    )
    num_probes = int(np.quantile(tuning_probes, target_recall, method="higher"))

    @arrow_udf("array<bigint>")
    def find_nearest_cells(batch: pa.Array) -> pa.Array:
        _, cell_ids, _ = _top_k_matches(
            _to_unit_vectors({"vector": batch}), centroids, num_probes
        )
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * num_probes, cell_ids
        )

    assigned = stage(
        vectors.select("song_id", "vector", find_nearest_cells("vector").alias("cells"))
    )
    indexed_songs = assigned.selectExpr(
        "song_id", "vector", "cells[0] AS cell", "-2D AS to_beat"
    )
    neighbours = stage(
        top_k(
            _search_cells(indexed_songs, indexed_songs, k, block_songs), ["item_id"], k
        )
    )
    if num_probes > 1:
        # Prune matches from other cells that score below the k-th neighbour in the song's own cell.
        thresholds = neighbours.filter(f"rank = {k}").selectExpr(
            "item_id AS song_id", "score AS to_beat"
        )
        probes = assigned.join(thresholds, "song_id", "left").fillna({"to_beat": -2.0})
        probes = probes.withColumn(
            "cell", explode(F.slice("cells", 2, num_probes))
        ).drop("cells")
        cross_cell_matches = _search_cells(probes, indexed_songs, k, block_songs)
        neighbours = top_k(
            neighbours.drop("rank").unionByName(cross_cell_matches), ["item_id"], k
        )
    return SongSearchResult(
        neighbours, num_cells, num_probes, float(np.mean(holdout_probes <= num_probes))
    )


def _fit_centroids(unit_vectors: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit centroids with spherical k-means. An empty cluster keeps its previous centroid."""
    centroids = unit_vectors[:num_cells]
    for _ in range(_KMEANS_STEPS):
        sums = 1e-9 * centroids
        np.add.at(sums, _top_k_matches(unit_vectors, centroids, 1)[1], unit_vectors)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-300)
    return centroids


def _count_required_probes(
    vectors: DataFrame, sample: pa.Table, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the probes needed to reach each exact neighbour, for each half of the sample."""
    query_vectors = _to_unit_vectors(sample)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ranks = (
            np.argsort(np.argsort(-query_vectors @ centroids.T, kind="stable")) + 1
        )
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch)
            query_idx, match_idx, cosines = _top_k_matches(
                query_vectors, unit_vectors, k + 1
            )
            required_probes = cell_ranks[
                query_idx, _top_k_matches(unit_vectors[match_idx], centroids, 1)[1]
            ]
            matches = pa.record_batch(
                {"asker": query_idx, "score": cosines, "needed": required_probes}
            )
            ids = sample["song_id"].take(query_idx).combine_chunks(), batch[
                "song_id"
            ].take(match_idx)
            yield matches.filter(pc.not_equal(*ids))

    candidates = vectors.mapInArrow(scan, "asker bigint, score double, needed bigint")
    ground_truth = top_k(candidates, ["asker"], k, ["-score", "needed"]).toArrow()
    required_probes = ground_truth["needed"].to_numpy()
    is_odd = ground_truth["asker"].to_numpy() % 2 == 1
    return required_probes[~is_odd], required_probes[is_odd]


def _search_cells(
    probes: DataFrame, indexed_songs: DataFrame, k: int, block_songs: int
) -> DataFrame:
    """Search each probed cell. Cells with many songs or queries are tiled to limit skew."""
    rows = probes.selectExpr("*", "true asks").unionByName(
        indexed_songs.selectExpr("*", "false asks")
    )
    grid_sizes = rows.groupBy("cell").agg(
        expr(f"ceil(count_if(NOT asks) / {4 * block_songs}) AS width"),
        expr(f"ceil(count_if(asks) / {_QUERIES_PER_TASK}) AS height"),
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        queries = tile.filter(tile["asks"])
        candidates = tile.filter(pc.invert(tile["asks"])).sort_by("song_id")
        query_idx, match_idx, cosines = _top_k_matches(
            _to_unit_vectors(queries), _to_unit_vectors(candidates), k + 1
        )
        keep_mask = cosines >= queries["to_beat"].to_numpy()[query_idx]
        ids = queries["song_id"].take(query_idx[keep_mask]), candidates["song_id"].take(
            match_idx[keep_mask]
        )
        return pa.table(
            [*ids, cosines[keep_mask]], ["item_id", "candidate_id", "score"]
        )

    # Fix the partition count, because a tile costs far more compute than its byte size suggests.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        spread_join(rows, grid_sizes.filter("width > 0 AND height > 0"), ["cell"])
        .withColumn("own", expr("pmod(xxhash64(song_id), if(asks, height, width))"))
        .withColumn("other", expr("explode(sequence(0, if(asks, width, height) - 1))"))
        .withColumn("tile", expr("if(asks, own * width + other, other * width + own)"))
        .select(*rows.columns, "tile")
        .repartition(num_partitions, "cell", "tile")
        .groupBy("cell", "tile")
        .applyInArrow(search_tile, _MATCH_SCHEMA)
        .filter("item_id <> candidate_id")
    )


def _to_unit_vectors(rows) -> np.ndarray:
    vectors = (
        pc.list_flatten(rows["vector"]).to_numpy().reshape(len(rows["vector"]), -1)
    )
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-300)


def _top_k_matches(
    left: np.ndarray, right: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return (left index, right index, cosine) of each left row's top ``k`` matches, best first."""
    k = min(k, len(right))
    batch_size = max(1, _COSINES_PER_BATCH // len(right))
    right_idx, cosines = [], []
    for start in range(0, len(left), batch_size):
        similarities = left[start : start + batch_size] @ right.T
        top_idx = np.sort(np.argpartition(similarities, -k)[:, -k:])
        # Rounding makes a pair's score the same whichever block it was computed in.
        scores = np.take_along_axis(similarities, top_idx, 1).round(9)
        order = np.argsort(-scores, kind="stable")
        right_idx.append(np.take_along_axis(top_idx, order, 1).ravel())
        cosines.append(np.take_along_axis(scores, order, 1).ravel())
    return (
        np.arange(len(left)).repeat(k),
        np.concatenate(right_idx),
        np.concatenate(cosines),
    )
