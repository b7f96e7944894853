"""Assign documents to shards of nearly equal byte size, co-locating identical texts.

Groups of identical texts are assigned with the Karmarkar-Karp largest differencing method. To
parallelise the work, groups are split into tiers by size, and each tier is hash-partitioned into
bundles. Tiers are assigned sequentially, largest groups first. Each bundle starts from its
proportional share of the current shard loads, so the tier evens out imbalance from earlier tiers.
"""

import heapq
import math
from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
)

from medley.llm.arrays import find_roots
from medley.llm.documents import document_key, text_digest, utf8
from medley.operators.joins import spread_join
from medley.operators.ranking import rank_in_groups
from medley.sources.frames import small_frame
from medley.sources.workspace import save, stage

# Storage overhead of a document's id, added to the byte size of its text.
ID_BYTES = 8

# Target number of groups per task, increased if there would be too few groups per shard.
BUNDLE_GROUPS = 4096
_GROUPS_PER_SHARD = 64

_TIER_GROWTH = 128
_PLACEMENT_SCHEMA = "digest bigint, size bigint, shard int"


def assign_shards(
    documents: DataFrame, num_shards: int, bundle_groups: int | None = None
) -> DataFrame:
    """Return a manifest with one row per input row: doc_id, digest, crc32, size, shard and slot.

    Slots are zero-based positions within a shard, ordered by id with nulls last. Null and empty
    texts form one group, and duplicate rows each get a slot. Groups are never split: one that
    exceeds the average shard size (a very long text or many duplicates) gets a dedicated shard, and
    the remaining shards are balanced. Empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    bundle_groups = bundle_groups or max(BUNDLE_GROUPS, _GROUPS_PER_SHARD * num_shards)
    doc_metadata = stage(
        documents.select(
            col("doc_id").cast("bigint"),
            text_digest().alias("digest"),
            crc32(utf8()).alias("crc32"),
            (length(utf8()).cast("bigint") + ID_BYTES).alias("size"),
        )
    )
    groups = doc_metadata.groupBy("digest").agg(F.sum("size").alias("size"))
    groups = stage(groups.withColumn("grade", expr("floor(8 * log2(size))")))

    assignments = small_frame(documents.sparkSession, [], _PLACEMENT_SCHEMA)
    loads = np.zeros(num_shards, np.int64)
    for tier, num_groups, tier_bytes in _iter_size_tiers(groups, bundle_groups):
        tier_assignments = stage(
            _assign_tier_to_shards(
                tier,
                math.ceil(num_groups / bundle_groups),
                (loads - loads.min()) / tier_bytes,
            )
        )
        for shard, added_bytes in (
            tier_assignments.groupBy("shard").sum("size").collect()
        ):
            loads[shard] += added_bytes
        assignments = assignments.union(tier_assignments)

    sharded_df = spread_join(doc_metadata, assignments.drop("size"), ["digest"])
    sharded_df = stage(sharded_df.withColumn("copy", monotonically_increasing_id()))
    order_by = ["doc_id IS NULL", "coalesce(doc_id, 0)", "digest", "copy"]
    ranked_df = rank_in_groups(sharded_df, ["shard"], order_by)
    return ranked_df.selectExpr(*doc_metadata.columns, "shard", "rank - 1 AS slot")


def write_shards(documents: DataFrame, manifest: DataFrame, path: str) -> DataFrame:
    """Write (slot, doc_id, text) partitioned by shard, with a contiguous slot range per file."""
    texts = documents.select(document_key().alias("document"), "text").dropDuplicates(
        ["document"]
    )
    slots = manifest.withColumn("document", struct("doc_id", "digest"))
    joined_df = spread_join(slots, texts, ["document"]).select(
        "shard", "slot", "doc_id", "text"
    )
    sorted_df = joined_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return save(sorted_df, path, ["shard"])


def largest_differencing(sizes: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Return the shard index for each item, given the existing shard ``loads``.

    Each item starts as a partial partition with one non-empty bin. The existing loads form another,
    with a placeholder in every bin. The two partitions with the largest spread are repeatedly
    merged, pairing the heaviest bins with the lightest, until one remains. Bin membership is
    tracked with a union-find forest.
    """
    num_items, num_shards = len(sizes), len(loads)
    parents = list(range(num_items + num_shards))

    def make_heap_entry(bins: list[tuple[int, int]], tiebreaker: int) -> tuple:
        """Order by descending spread. ``bins`` holds only non-empty bins, in ascending load."""
        return (
            (bins[0][0] if len(bins) == num_shards else 0) - bins[-1][0],
            tiebreaker,
            bins,
        )

    heap = [
        make_heap_entry([(size, item)], item)
        for item, size in enumerate(sizes.tolist())
    ]
    heap.append(
        make_heap_entry(
            sorted(zip(loads.tolist(), range(num_items, num_items + num_shards))),
            num_items,
        )
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        source_bins, target_bins = sorted((first, second), key=len)
        # The heaviest bins on each side pair with empty bins, so only the lightest need merging.
        num_merges = max(len(source_bins) + len(target_bins) - num_shards, 0)
        for i, (other_load, other_root) in enumerate(
            reversed(target_bins[:num_merges])
        ):
            load, root = source_bins[i]
            parents[min(root, other_root)] = max(root, other_root)
            source_bins[i] = load + other_load, max(root, other_root)
        del target_bins[:num_merges]
        for source_bin in source_bins:
            insort(target_bins, source_bin)
        heapq.heappush(heap, make_heap_entry(target_bins, tiebreaker))
    return find_roots(np.array(parents))[:num_items] - num_items


def _iter_size_tiers(
    groups: DataFrame, initial_capacity: int
) -> Iterator[tuple[DataFrame, int, int]]:
    """Yield (tier, group count, total bytes) for tiers of growing capacity, largest groups first.

    There are at most 512 size buckets (``grade`` values), so collecting them is cheap.
    """
    histogram = sorted(groups.groupBy("grade").agg(count("*"), F.sum("size")).collect())
    capacity = initial_capacity
    while histogram:
        max_bucket, num_groups, tier_bytes = histogram.pop()
        min_bucket = max_bucket
        while histogram and num_groups + histogram[-1][1] <= capacity:
            min_bucket, bucket_groups, bucket_bytes = histogram.pop()
            num_groups = num_groups + bucket_groups
            tier_bytes = tier_bytes + bucket_bytes
        yield groups.filter(
            col("grade").between(min_bucket, max_bucket)
        ), num_groups, tier_bytes
        capacity *= _TIER_GROWTH


def _assign_tier_to_shards(
    tier: DataFrame, num_bundles: int, loads_per_byte: np.ndarray
) -> DataFrame:
    def assign_bundle(bundle: pa.Table) -> pa.Table:
        bundle = bundle.select(["digest", "size"]).sort_by("digest")
        sizes = bundle["size"].to_numpy()
        shard_ids = largest_differencing(sizes, np.rint(loads_per_byte * sizes.sum()))
        return bundle.append_column("shard", pa.array(shard_ids, pa.int32()))

    bundles = tier.withColumn("bundle", pmod("digest", lit(num_bundles))).groupBy(
        "bundle"
    )
    return bundles.applyInArrow(assign_bundle, _PLACEMENT_SCHEMA)
