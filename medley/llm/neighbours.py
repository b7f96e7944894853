"""Approximate nearest neighbour search by inner product, using LSH tuned to a measured recall.

The buckets of each hash table are partitioned into cells. A vector is assigned to one cell per
table, and a query only to the cells of the buckets it probes. Each cell scores its candidates
exactly and emits the top k, and the results from all tables are merged. Queries whose buckets hold
too few vectors fall back to a tiled brute-force search.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, size, xxhash64

from medley.llm.arrays import segment_ids, segment_positions
from medley.llm.documents import hash_sample
from medley.llm.stable_hashing import (
    HashTables,
    augment_queries,
    augment_vectors,
    tune_tables,
)
from medley.operators.joins import spread_join
from medley.operators.ranking import top_k
from medley.sources.frames import small_frame
from medley.sources.workspace import stage

log = logging.getLogger(__name__)

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_SCORES_PER_BATCH = 2**20
_POINTS_PER_BATCH = 512


class SearchSettings(NamedTuple):
    """Settings for tuning and partitioning the index.

    ``sample_size`` queries are searched by brute force: half tune the tables to ``recall``, and the
    other half measure it. One task holds up to about twice ``cell_rows`` vectors and queries.
    """

    recall: float = 0.96
    tables: int = 8
    sample_size: int = 256
    cell_rows: int = 2**15


class NeighbourSearchResult(NamedTuple):
    """The matches and the recall measured on sample queries (None if no search was run)."""

    matches: DataFrame
    recall: float | None


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> NeighbourSearchResult:
    """Find each query's ``k`` approximate nearest neighbours, as (query_id, rank, vec_id, score).

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the exact inner product in
    double precision. Ties go to the smaller id, and a query never matches its own id. Rows with a
    null id are ignored, as are vectors that are null, empty or zero or have a null or non-finite
    component. Shorter vectors are zero-padded, and rows are deduplicated. The result is empty if
    there are no valid queries or no valid vectors.
    """
    vectors, queries = stage(
        _drop_excess_duplicates(_filter_valid_vectors(vectors), k)
    ), stage(_filter_valid_vectors(queries))
    stats_exprs = count("*"), F.max(size("embedding")), F.max("norm")
    num_vectors, dimensions, max_norm = vectors.agg(*stats_exprs).first()
    num_queries, query_dimensions, _ = queries.agg(*stats_exprs).first()
    if not num_vectors or not num_queries:
        return NeighbourSearchResult(
            _merge(small_frame(vectors.sparkSession, [], _MATCH_SCHEMA), k), None
        )

    read_vectors = partial(_read_vectors, max(dimensions, query_dimensions))
    tables, recall = _tune_index(
        vectors, queries, read_vectors, max_norm, num_vectors, k, settings
    )
    log.info(
        "%d hashes, %d probes: recall %.3f",
        len(tables.multipliers),
        tables.probes,
        recall,
    )

    def search(query_df: DataFrame, hash_tables: HashTables) -> DataFrame:
        def get_index_buckets(matrix: np.ndarray) -> np.ndarray:
            return hash_tables.buckets(augment_vectors(matrix, max_norm))[..., None]

        def get_probe_buckets(matrix: np.ndarray) -> np.ndarray:
            return hash_tables.probe_sequences(augment_queries(matrix))

        cells_per_table = math.ceil(num_vectors / settings.cell_rows)
        vector_entries = _assign_buckets(
            vectors, read_vectors, get_index_buckets, cells_per_table
        ).withColumn("asks", lit(False))
        query_entries = _assign_buckets(
            query_df, read_vectors, get_probe_buckets, cells_per_table
        ).withColumn("asks", lit(True))
        tiles = _assign_tiles(
            stage(vector_entries.union(query_entries)), 2 * settings.cell_rows
        )
        by_tile = tiles.groupBy("cell", "across", "down")
        return _merge(
            by_tile.applyInArrow(
                lambda tile: _search_tile(tile, read_vectors, k), _MATCH_SCHEMA
            ),
            k,
        )

    matches = stage(search(queries, tables))
    complete_query_ids = matches.filter(col("rank") == k).select("query_id")
    incomplete_queries = queries.join(
        complete_query_ids.toDF("vec_id"), "vec_id", "left_anti"
    )
    if not incomplete_queries.isEmpty():
        matches = matches.join(complete_query_ids, "query_id", "left_semi")
        matches = matches.union(search(incomplete_queries, tables.single_bucket()))
    return NeighbourSearchResult(matches, recall)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    norm_expr = (
        "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x)) AS norm"
    )
    rows = rows.selectExpr("bigint(vec_id) AS vec_id", "embedding", norm_expr)
    return rows.filter(
        "vec_id IS NOT NULL AND norm > 0 AND norm < double('inf')"
    ).distinct()


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids for each distinct embedding.

    Identical vectors tie, so only the first k can rank. The extra one covers a query's own id.
    """
    hashed_vectors = vectors.withColumn("digest", xxhash64("embedding"))
    return top_k(hashed_vectors, ["digest", "embedding"], k + 1, ["vec_id"]).select(
        *vectors.columns
    )


def _merge(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked = top_k(deduplicated, ["query_id"], k, ["-score", "vec_id"])
    return ranked.select("query_id", "rank", "vec_id", "score")


def _tune_index(
    vectors: DataFrame,
    queries: DataFrame,
    read_vectors: Callable[[pa.Table], _Vectors],
    max_norm: float,
    num_vectors: int,
    k: int,
    settings: SearchSettings,
) -> tuple[HashTables, float]:
    """Tune hash tables on a query sample's exact neighbours, and return them with their recall."""
    query_sample, vector_sample = (
        read_vectors(
            hash_sample(df, settings.sample_size, "vec_id", "embedding").toArrow()
        )
        for df in (queries, vectors)
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            all_pairs = [(np.arange(len(query_sample.ids)), np.arange(batch.num_rows))]
            query_indices, vector_indices, scores = _top_k_pairs(
                query_sample, read_vectors(batch), all_pairs, k
            )
            top_matches = batch.take(vector_indices).append_column(
                "asker", pa.array(query_indices)
            )
            yield top_matches.append_column("score", pa.array(scores))

    vectors = vectors.select("vec_id", "embedding")
    candidates = vectors.mapInArrow(
        scan_partition, f"{vectors.schema.toDDL()}, asker bigint, score double"
    )
    ground_truth = top_k(candidates, ["asker"], k, ["-score", "vec_id"]).toArrow()
    query_points, query_indices = (
        augment_queries(query_sample.matrix),
        ground_truth["asker"].to_numpy(),
    )
    neighbours = augment_vectors(read_vectors(ground_truth).matrix, max_norm)
    if not len(query_indices):
        query_indices, neighbours = np.arange(len(query_points)), query_points

    # A sample smaller than sample_size contains every query, so no holdout split is needed.
    num_splits = 2 if len(query_points) == settings.sample_size > 1 else 1
    train_mask = query_indices % num_splits == 0
    eval_mask = query_indices % num_splits == num_splits - 1
    train_data = (
        query_points[::num_splits],
        query_indices[train_mask] // num_splits,
        neighbours[train_mask],
    )
    sample_points = augment_vectors(vector_sample.matrix, max_norm)
    tables = tune_tables(
        *train_data, sample_points, num_vectors, settings.tables, settings.recall
    )
    probes_needed = tables.probes_needed(
        query_points, query_indices[eval_mask], neighbours[eval_mask]
    )
    return tables, float(np.isfinite(probes_needed).mean())


def _assign_buckets(
    rows: DataFrame,
    read_vectors: Callable[[pa.Table], _Vectors],
    get_buckets: Callable[[np.ndarray], np.ndarray],
    cells_per_table: int,
) -> DataFrame:
    """Add ``visits``: each row's buckets in every table, from ``get_buckets``, grouped by cell."""

    def add_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _POINTS_PER_BATCH):
                chunk = batch.slice(start, _POINTS_PER_BATCH)
                assignments = _group_buckets_by_cell(
                    get_buckets(read_vectors(chunk).matrix), cells_per_table
                )
                yield chunk.append_column("visits", assignments)

    rows = rows.select("vec_id", "embedding")
    assignments_ddl = "visits array<struct<cell: bigint, buckets: array<bigint>>>"
    return rows.mapInArrow(add_buckets, f"{rows.schema.toDDL()}, {assignments_ddl}")


def _group_buckets_by_cell(buckets: np.ndarray, cells_per_table: int) -> pa.Array:
    num_points, num_tables, num_probes = buckets.shape
    cells = buckets % cells_per_table + cells_per_table * np.arange(num_tables)[:, None]
    order = np.argsort(cells)
    cells, buckets = (
        np.take_along_axis(array, order, -1) for array in (cells, buckets)
    )
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    bucket_lists = pa.ListArray.from_arrays(
        np.append(starts, buckets.size), buckets.ravel()
    )
    assignments = pa.StructArray.from_arrays(
        [cells.ravel()[starts], bucket_lists], ["cell", "buckets"]
    )
    offsets = np.searchsorted(
        starts, np.arange(num_points + 1) * num_tables * num_probes
    )
    return pa.ListArray.from_arrays(offsets, assignments)


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Explode entries into one row per cell assignment and tile.

    Oversized cells are split into a grid of tiles, with vectors partitioned by grid column
    (``across``) and queries by grid row (``down``).
    """
    assignments = entries.selectExpr("vec_id", "embedding", "asks", "inline(visits)")
    grid_sizes = assignments.groupBy("cell").agg(
        expr(f"ceil(count_if(NOT asks) / {tile_rows}) AS width"),
        expr(f"ceil(count_if(asks) / {tile_rows}) AS height"),
    )
    tile_exprs = "if(asks, other, own) AS across", "if(asks, own, other) AS down"
    return (
        spread_join(
            assignments, stage(grid_sizes.filter("width > 0 AND height > 0")), ["cell"]
        )
        .withColumn("own", expr("pmod(xxhash64(vec_id), if(asks, height, width))"))
        .withColumn("other", expr("explode(sequence(0, if(asks, width, height) - 1))"))
        .selectExpr(*assignments.columns, *tile_exprs)
    )


def _read_vectors(dimensions: int, rows: pa.Table | pa.RecordBatch) -> _Vectors:
    has_value = (
        np.arange(dimensions)
        < pc.list_value_length(rows["embedding"]).to_numpy()[:, None]
    )
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = pc.list_flatten(rows["embedding"]).to_numpy()
    return _Vectors(rows["vec_id"].to_numpy(), matrix)


def _search_tile(
    tile: pa.Table, read_vectors: Callable[[pa.Table], _Vectors], k: int
) -> pa.Table:
    query_entries = tile.filter(tile["asks"])
    vector_entries = tile.filter(pc.invert(tile["asks"])).sort_by("vec_id")
    query_buckets = _group_rows_by_bucket(query_entries)
    vector_buckets = _group_rows_by_bucket(vector_entries)
    # Process large buckets first, since they raise the score threshold for later candidates.
    shared_buckets = sorted(
        query_buckets.keys() & vector_buckets.keys(),
        key=lambda bucket: -len(vector_buckets[bucket]),
    )
    queries = read_vectors(query_entries)
    vectors = read_vectors(vector_entries)
    query_indices, vector_indices, scores = _top_k_pairs(
        queries,
        vectors,
        ((query_buckets[b], vector_buckets[b]) for b in shared_buckets),
        k,
    )
    return pa.table(
        {
            "query_id": queries.ids[query_indices],
            "vec_id": vectors.ids[vector_indices],
            "score": scores,
        }
    )


def _group_rows_by_bucket(rows: pa.Table) -> dict[int, np.ndarray]:
    buckets = pc.list_flatten(rows["buckets"]).to_numpy()
    order = np.argsort(buckets, kind="stable")
    keys, starts = np.unique(buckets[order], return_index=True)
    row_indices = segment_ids(pc.list_value_length(rows["buckets"]).to_numpy())[order]
    return dict(zip(keys.tolist(), np.split(row_indices, starts[1:])))


def _top_k_pairs(
    queries: _Vectors,
    vectors: _Vectors,
    blocks: Iterable[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query indices, vector indices, scores) for each query's top k candidates.

    Each block pairs query row indices with the vector row indices to score them against. The vector
    rows must be ordered by id.
    """
    thresholds = np.full(len(queries.ids), -np.finfo(float).max)
    candidate_pairs = [np.empty((2, 0), np.int64)]
    for query_rows, vector_rows in blocks:
        candidates = vectors.matrix[vector_rows].T
        batch_size = max(1, _SCORES_PER_BATCH // len(vector_rows))
        for start in range(0, len(query_rows), batch_size):
            batch_rows = query_rows[start : start + batch_size]
            scores = queries.matrix[batch_rows] @ candidates
            scores[queries.ids[batch_rows, None] == vectors.ids[vector_rows]] = -np.inf
            if len(vector_rows) >= k:
                thresholds[batch_rows] = np.maximum(
                    thresholds[batch_rows], np.partition(scores, -k)[:, -k]
                )
            keep_mask = scores >= thresholds[batch_rows, None]
            if np.count_nonzero(keep_mask) > k * len(batch_rows):
                tie_mask = scores == thresholds[batch_rows, None]
                keep_mask &= ~tie_mask | (tie_mask.cumsum(axis=1) <= k)
            query_indices, vector_indices = np.divmod(
                np.flatnonzero(keep_mask), len(vector_rows)
            )
            candidate_pairs.append(
                np.stack([batch_rows[query_indices], vector_rows[vector_indices]])
            )

    # Rounding in matrix products depends on the matrix shape. Rescore with a left-to-right sum so
    # that a pair gets the same score in every table.
    query_indices, vector_indices = np.hstack(candidate_pairs)
    scores = np.zeros(len(query_indices))
    for query_column, vector_column in zip(
        queries.matrix.T.copy(), vectors.matrix.T.copy()
    ):
        scores += query_column[query_indices] * vector_column[vector_indices]
    order = np.lexsort([vector_indices, -scores, query_indices])
    top_indices = order[segment_positions(np.bincount(query_indices)) < k]
    return query_indices[top_indices], vector_indices[top_indices], scores[top_indices]
