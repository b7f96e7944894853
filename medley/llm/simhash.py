"""Detect near-duplicate documents with SimHash and an inverted index on (position, byte).

Two 64-bit fingerprints at Hamming distance d match in at least 8 - d byte positions. Matching bytes
are counted for each candidate pair, and pairs that reach this minimum are verified by their exact
Hamming distance.

With only 256 values per position, a single corpus-wide index would make a fixed fraction of all
pairs candidates. However, at least half of the matching bytes fall in one half of the fingerprint,
so the index is sharded by every such byte combination. Each close pair shares at least one shard.
Shards skewed by many near-duplicates are split further on the full number of required bytes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from medley.llm.arrays import chunks, segment_ids, segment_positions
from medley.llm.components import (
    MEMBERSHIP_SCHEMA,
    connected_components,
    find_local_components,
)
from medley.llm.documents import document_key, pack_rows, unpack_rows, utf8
from medley.operators.joins import spread_join
from medley.sources.workspace import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

# Shards that remain skewed are split into slices of about this size, which are indexed pairwise.
SLICE_SIZE = 512

_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**19


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash fingerprint of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and words are split on ASCII whitespace. Text shorter than ``shingle_words`` words
    forms a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted_words = [
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED)
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for batch in batched(hashes, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.array(batch, "<u8").view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate group (``component_id``).

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``. Each
    group is a connected component, identified by its smallest id. Texts are not truncated, and null
    or blank texts share fingerprint 0. Duplicate rows are preserved. Rows with a null id are still
    grouped; ``component_id`` is null only if all ids in the group are. Empty input returns no rows.
    """
    groups = _assign_groups(documents, shingle_words, max_distance)
    return groups.selectExpr(
        "document.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row, the one with the smallest id, per near-duplicate group.

    Groups are defined as in ``find_near_duplicate_groups``. Full rows are joined only against the
    keys that have rows to drop, which are usually a small fraction of the corpus.
    """
    groups = _assign_groups(documents, shingle_words, max_distance)
    key_counts = groups.groupBy(
        "document", expr("document = keeper AS is_keeper")
    ).count()
    duplicate_keys = stage(key_counts.filter("NOT is_keeper OR count > 1"))
    deduped_df = spread_join(
        pack_rows(documents), duplicate_keys, ["document"], "left_anti"
    )
    duplicate_canonical_keys = duplicate_keys.filter("is_keeper")
    if not duplicate_canonical_keys.isEmpty():
        canonical_copies = spread_join(
            pack_rows(documents), duplicate_canonical_keys, ["document"], "left_semi"
        )
        deduped_df = deduped_df.unionByName(
            canonical_copies.dropDuplicates(["document"])
        )
    return unpack_rows(deduped_df)


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return (fingerprint, root) for each fingerprint within ``max_distance`` bits of another.

    Input fingerprints must be distinct. Those in the same connected component share a root. Pairs
    are merged into local components within each task, so they are never shuffled.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError(
            "shared bytes can find fingerprints that differ in 0 to 6 bits"
        )
    num_key_bytes = math.ceil((8 - max_distance) / 2)
    half_masks = concat(
        _build_byte_masks(range(4), num_key_bytes),
        _build_byte_masks(range(4, 8), num_key_bytes),
    )
    postings = fingerprints.select("fingerprint", explode(half_masks).alias("mask"))
    skewed_shards = _find_skewed_shards(postings, 2 * slice_size)
    postings = _with_shard_counts(postings, skewed_shards)
    if not skewed_shards.isEmpty():
        mask = col("mask")
        superset_masks = F.filter(
            _build_byte_masks(range(8), 8 - max_distance),
            lambda m: m.bitwiseAND(mask) == mask,
        )
        resharded_df = postings.filter("count > 0").select(
            "fingerprint", explode(superset_masks).alias("mask")
        )
        resharded_df = stage(resharded_df.distinct())
        resharded_df = _with_shard_counts(
            resharded_df, _find_skewed_shards(resharded_df, 2 * slice_size)
        )
        postings = postings.filter("count IS NULL").unionByName(resharded_df)
    tiles = (
        postings.withColumn("slices", expr(f"coalesce(ceil(count / {slice_size}), 2)"))
        .withColumn("own", expr("pmod(xxhash64(fingerprint), slices)"))
        .withColumn("other", expr("explode(sequence(0, slices - 1))"))
        .filter("own <> other")
        .groupBy("shard", "mask", least("own", "other"), greatest("own", "other"))
        .agg(collect_list("fingerprint").alias("fingerprints"))
        .filter("size(fingerprints) > 1")
        .select("mask", "fingerprints")
    )
    memberships = tiles.mapInArrow(
        partial(_link_tiles, max_distance), MEMBERSHIP_SCHEMA
    )
    return connected_components(memberships).toDF("fingerprint", "root")


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (document, fingerprint, keeper) for each row.

    ``keeper`` is the group's canonical document: the one with the smallest id, nulls last.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = [
                compute_fingerprint(text.as_py(), shingle_words)
                for text in batch["text"]
            ]
            yield batch.set_column(1, "fingerprint", pa.array(fingerprints, pa.int64()))

    texts = documents.select(document_key().alias("document"), utf8().alias("text"))
    schema = "document struct<doc_id: bigint, digest: bigint>, fingerprint bigint"
    doc_fingerprints = stage(texts.mapInArrow(fingerprint_batches, schema))

    min_document = expr(
        "min(struct(document.doc_id IS NULL, document)).document AS document"
    )
    distinct_df = stage(doc_fingerprints.groupBy("fingerprint").agg(min_document))
    linked_df = stage(
        link_fingerprints(distinct_df, max_distance).join(distinct_df, "fingerprint")
    )
    canonical_df = spread_join(
        linked_df.drop("document"),
        linked_df.groupBy("root").agg(min_document),
        ["root"],
    )
    unlinked_df = distinct_df.join(linked_df, "fingerprint", "left_anti")
    canonical_df = unlinked_df.unionByName(canonical_df.drop("root")).withColumnRenamed(
        "document", "keeper"
    )
    return spread_join(doc_fingerprints, canonical_df, ["fingerprint"])


def _build_byte_masks(positions: range, num_bytes: int) -> Column:
    """Return an array column with a bit mask for each combination of ``num_bytes`` positions."""
    masks = (
        sum(0xFF << 8 * pos for pos in subset)
        for subset in combinations(positions, num_bytes)
    )
    return array(*(lit((mask ^ 2**63) - 2**63).cast("bigint") for mask in masks))


def _find_skewed_shards(postings: DataFrame, threshold: int) -> DataFrame:
    shard_counts = postings.groupBy(expr("fingerprint & mask AS shard"), "mask").count()
    return stage(shard_counts.filter(col("count") > threshold))


def _with_shard_counts(postings: DataFrame, skewed_shards: DataFrame) -> DataFrame:
    """Add each posting's ``shard`` and that shard's ``count``, which is null unless skewed."""
    sharded_df = postings.withColumn("shard", expr("fingerprint & mask"))
    return spread_join(sharded_df, skewed_shards, ["shard", "mask"], "left")


def _link_tiles(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_edges() -> Iterator[np.ndarray]:
        for batch in batches:
            sizes = batch["fingerprints"].value_lengths().to_numpy().astype(np.int64)
            for row_slice in chunks(sizes * sizes // 2, _PAIRS_PER_BATCH):
                fingerprints = batch["fingerprints"][row_slice].flatten().to_numpy()
                masks = np.repeat(batch["mask"][row_slice].to_numpy(), sizes[row_slice])
                yield _find_close_pairs(
                    fingerprints, segment_ids(sizes[row_slice]), masks, max_distance
                )

    return find_local_components(iter_edges())


def _find_close_pairs(
    fingerprints: np.ndarray, tile_ids: np.ndarray, masks: np.ndarray, max_distance: int
) -> np.ndarray:
    """Index bytes outside the shard key, filter pairs by match count, and verify their distance."""
    # If the shard key covers all required bytes, unmask one so that every pair is still generated.
    is_full_mask = np.bitwise_count(masks.view(np.uint64)) // 8 >= 8 - max_distance
    masks = np.where(is_full_mask, masks & ~((masks & -masks) * 0xFF), masks)
    candidates = []
    for shift in range(0, 64, 8):
        indices = np.flatnonzero((masks >> shift) & 0xFF == 0)
        keys = tile_ids[indices] << 8 | (fingerprints[indices] >> shift) & 0xFF
        order = np.argsort(keys, kind="stable")
        indices, keys = indices[order], keys[order]
        pair_counts = (
            np.searchsorted(keys, keys, side="right") - np.arange(len(keys)) - 1
        )
        left = segment_ids(pair_counts)
        candidates.append(
            indices[left] << 32 | indices[left + 1 + segment_positions(pair_counts)]
        )
    pairs, match_counts = np.unique(np.concatenate(candidates), return_counts=True)
    num_key_bytes = np.bitwise_count(masks.view(np.uint64))[pairs >> 32] // 8
    pairs = pairs[match_counts + num_key_bytes >= 8 - max_distance]
    edges = np.stack([fingerprints[pairs >> 32], fingerprints[pairs & 0xFFFFFFFF]])
    return edges[
        :, np.bitwise_count((edges[0] ^ edges[1]).view(np.uint64)) <= max_distance
    ]
