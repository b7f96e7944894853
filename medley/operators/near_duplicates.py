"""Detect items with near-duplicate candidate lists within a model.

MinHash with LSH banding (Broder 1997; Leskovec et al., Mining of Massive Datasets, ch. 3) generates
candidate pairs, which are then verified exactly. Lists are processed only through aggregations and
joins, never collected into one row, so they can be any length.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, explode, expr, struct, xxhash64

from medley.operators.joins import spread_join, tiled_pairs
from medley.operators.ranking import rank_in_groups
from medley.operators.scores import filter_valid_scores
from medley.sources.workspace import stage

_LIST_KEY = ["item_id", "model_id"]

# The band count is chosen so that a pair exactly at the threshold is missed with probability at
# most FALSE_NEGATIVE_RATE; more similar pairs are missed far less often.
HASHES_PER_BAND = 4
FALSE_NEGATIVE_RATE = 0.002

# Unrelated lists collide when a few very common candidates determine a band. Buckets with more
# lists than this are split by the lists' rare members before pairs are generated.
MAX_BUCKET_LISTS = 64


def find_similar_lists(scores: DataFrame, threshold: float, min_size: int) -> DataFrame:
    """Return (model_id, item_a, item_b, shared, similarity) where Jaccard index >= ``threshold``.

    One pass over the scores finds the few lists that share a band with another. Identical lists
    among them are deduplicated to one representative, so each duplicate group is compared once and
    expanded again only for the output.
    """
    valid_rows = filter_valid_scores(scores).select(*_LIST_KEY, "candidate_id")
    colliding = stage(
        _find_colliding_lists(
            stage(_minhash_signatures(valid_rows, _band_count(threshold), min_size))
        )
    )
    members = stage(
        spread_join(valid_rows, colliding, _LIST_KEY, "left_semi").distinct()
    )
    digests = _content_digests(members).filter(f"size >= {min_size}")
    unique_lists = digests.groupBy("content", "model_id", "size").agg(
        F.min("item_id").alias("item_id"), count("*").alias("copies")
    )
    unique_lists = stage(unique_lists.join(colliding, _LIST_KEY))
    item_digests = digests.select("content", "item_id")

    candidate_pairs = _candidate_pairs(
        _build_lsh_buckets(unique_lists, members, threshold), threshold
    )
    matches = _count_shared(candidate_pairs, members).filter(
        f"similarity >= {threshold}D"
    )
    for side in "ab":
        matches = matches.join(
            item_digests.toDF(f"content_{side}", side), f"content_{side}"
        )
    similar_pairs = matches.selectExpr(
        "model_id",
        "least(a, b) AS item_a",
        "greatest(a, b) AS item_b",
        "shared",
        "similarity",
    )

    duplicate_groups = unique_lists.filter("copies > 1").selectExpr(
        "content", "copies", "struct(content, model_id, size) AS crowd"
    )
    duplicates = spread_join(
        item_digests.toDF("content", "member"), duplicate_groups, ["content"]
    )
    identical_pairs = tiled_pairs(duplicates, "crowd", "copies").selectExpr(
        "crowd.model_id",
        "low AS item_a",
        "high AS item_b",
        "crowd.size AS shared",
        "1D AS similarity",
    )
    return similar_pairs.unionByName(identical_pairs)


def _band_count(threshold: float) -> int:
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    band_miss_rate = 1 - threshold**HASHES_PER_BAND
    return (
        math.ceil(math.log(FALSE_NEGATIVE_RATE, band_miss_rate))
        if band_miss_rate
        else 1
    )


def _minhash_signatures(
    members: DataFrame, band_count: int, min_size: int
) -> DataFrame:
    """Compute band hashes for lists that may reach ``min_size``. Duplicates do not affect them."""
    seeds = range(band_count * HASHES_PER_BAND)
    minhashes = (
        members.selectExpr(*_LIST_KEY, "xxhash64(candidate_id) AS member")
        .groupBy(*_LIST_KEY)
        .agg(
            count("*").alias("n"),
            *(expr(f"min(hash({s}, member)) AS h{s}") for s in seeds),
        )
    )
    bands = [
        f"xxhash64(model_id, {', '.join(f'h{seed}' for seed in seeds[band::band_count])})"
        for band in range(band_count)
    ]
    eligible = minhashes.filter(f"n >= {min_size}")
    return eligible.selectExpr(*_LIST_KEY, f"array({', '.join(bands)}) AS bands")


def _find_colliding_lists(signatures: DataFrame) -> DataFrame:
    """Return the lists that share a band with another list, keeping only the shared bands."""
    banded = signatures.selectExpr(*_LIST_KEY, "explode(bands) AS band")
    return (
        _filter_shared_bands(banded)
        .groupBy(*_LIST_KEY)
        .agg(collect_set("band").alias("bands"))
    )


def _filter_shared_bands(banded: DataFrame) -> DataFrame:
    """Keep rows whose band occurs more than once, adding the bucket size as ``count``."""
    return spread_join(
        banded, banded.groupBy("band").count().filter("count > 1"), ["band"]
    )


def _content_digests(members: DataFrame) -> DataFrame:
    """Compute each list's exact size and a 128-bit digest of its members as ``content``."""
    hashes = ", ".join(
        f"hex(bit_xor(xxhash64({seed}, candidate_id)))" for seed in (0, 1)
    )
    digest = expr(f"concat_ws(':', string(model_id), {hashes}) AS content")
    return members.groupBy(*_LIST_KEY).agg(count("*").alias("size"), digest)


def _build_lsh_buckets(
    unique_lists: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Bucket lists by ``band``, splitting oversized buckets without losing any similar pair."""
    banded = _filter_shared_bands(
        unique_lists.withColumn("band", explode("bands")).drop("bands")
    )
    oversized = banded.filter(f"count > {MAX_BUCKET_LISTS}").drop("count")
    if oversized.isEmpty():
        return banded
    with_size = spread_join(
        members, oversized.select(*_LIST_KEY, "size").distinct(), _LIST_KEY
    )
    split = spread_join(
        _prefix_filter_members(with_size, threshold), oversized, _LIST_KEY
    )
    split = split.withColumn("band", xxhash64("band", "candidate_id")).drop(
        "candidate_id"
    )
    return banded.filter(f"count <= {MAX_BUCKET_LISTS}").unionByName(
        _filter_shared_bands(stage(split))
    )


def _prefix_filter_members(members: DataFrame, threshold: float) -> DataFrame:
    """Keep enough of each list's rarest members that any two similar lists must share one.

    This is the prefix filter of Chaudhuri, Ganti and Kaushik, ICDE 2006.
    """
    counted = stage(
        spread_join(members, members.groupBy("candidate_id").count(), ["candidate_id"])
    )
    ranked = rank_in_groups(counted, _LIST_KEY, ["count", "candidate_id"])
    rarest = ranked.filter(f"rank <= size - floor({threshold}D * size) + 1")
    return rarest.select(*_LIST_KEY, "candidate_id")


def _candidate_pairs(buckets: DataFrame, threshold: float) -> DataFrame:
    """Return distinct list pairs that share a bucket and have a size ratio >= ``threshold``."""
    member = struct("item_id", "model_id", "size", "content")
    return (
        tiled_pairs(buckets.withColumn("member", member), "band", "count")
        .filter("low.model_id = high.model_id")
        .filter(
            f"least(low.size, high.size) / greatest(low.size, high.size) >= {threshold}D"
        )
        .selectExpr(
            "low.model_id",
            "low.item_id",
            "high.item_id AS other_id",
            "low.content AS content_a",
            "high.content AS content_b",
            "low.size + high.size AS sizes",
        )
        .distinct()
    )


def _count_shared(proposals: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the exact intersection size and Jaccard index of each candidate pair."""
    left_members = spread_join(members, proposals, _LIST_KEY)
    right_members = members.withColumnRenamed("item_id", "other_id")
    return (
        left_members.join(
            right_members, ["other_id", "model_id", "candidate_id"], "left_semi"
        )
        .groupBy("model_id", "content_a", "content_b", "sizes")
        .agg(count("*").alias("shared"))
        .withColumn("similarity", expr("shared / (sizes - shared)"))
    )
