"""Connected components of a graph with 64-bit node ids, by iterative local contraction.

Each task runs union-find on its edges and labels every local component with one of its nodes, the
root. A node assigned several roots connects them, which gives a much smaller graph of roots for
the next iteration. A task emits a node once per million edges, so even the hub of a huge component
does not become a hot key.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, lit, sort_array, struct, xxhash64

from medley.llm.arrays import find_roots
from medley.operators.joins import spread_join
from medley.sources.workspace import stage

MEMBERSHIP_SCHEMA = "node bigint, root bigint"

_EDGES_PER_BATCH = 2**20


def find_local_components(
    edge_batches: Iterable[np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield (node, root) rows for the local components of edge arrays of shape (2, n)."""
    buffer, num_edges = [], 0
    for edges in edge_batches:
        buffer.append(edges)
        num_edges += edges.shape[1]
        if num_edges >= _EDGES_PER_BATCH:
            yield _compute_memberships(np.hstack(buffer))
            buffer, num_edges = [], 0
    if num_edges:
        yield _compute_memberships(np.hstack(buffer))


def connected_components(memberships: DataFrame) -> DataFrame:
    """Merge the output of ``find_local_components`` into global components.

    Returns one (node, root) row per node, with one root per component. Roots merge into a neighbour
    chosen by hash, so that even a long chain shrinks by a constant factor in each iteration.
    """
    levels = []
    while True:
        hashed_root = struct(xxhash64(lit(len(levels)), "root"), "root")
        roots = sort_array(collect_set(hashed_root))["root"].alias("roots")
        level = stage(memberships.groupBy("node").agg(roots))
        levels.append(level.selectExpr("node", "roots[0] AS root"))
        multi_root_nodes = level.filter("size(roots) > 1")
        if multi_root_nodes.isEmpty():
            break
        edges = multi_root_nodes.selectExpr(
            "roots[0] AS hub", "explode(roots) AS spoke"
        )
        edges = edges.filter("hub <> spoke").hint("rebalance", "hub")
        memberships = edges.mapInArrow(_merge_batches, MEMBERSHIP_SCHEMA)

    labels = levels.pop()
    for level in reversed(levels):
        labels = spread_join(level, labels.toDF("root", "later"), ["root"], "left")
        labels = labels.selectExpr("node", "coalesce(later, root) AS root")
    return labels


def _merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return find_local_components(
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    )


def _compute_memberships(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        parents = find_roots(parents)
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return pa.record_batch({"node": nodes, "root": nodes[parents]})
