"""Additional models for the blend, derived from a song model or from the feedback log."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, size

from medley.operators.joins import spread_join, tiled_pairs
from medley.operators.ranking import top_k
from medley.operators.scores import PAIR_KEY
from medley.shipping import pickle_module_by_value
from medley.sources.workspace import stage

pickle_module_by_value(__name__)

# Two songs are similar only if at least this many users listened to both.
MIN_SHARED_USERS = 2

# Lower bound on the default heavy-user threshold, in songs, regardless of log size.
HEAVY_USER_SONGS = 256

# Tile dimensions (songs by candidates) that one task compares by their heavy listeners.
_TILE_SONGS = 1_024
_TILE_CANDIDATES = 8_192
_USERS_PER_BATCH = 1_024


def roll_up(song_scores: DataFrame, songs: DataFrame) -> DataFrame:
    """Aggregate distinct song pairs into album pairs and singer pairs.

    A pair's score is the sum of its song pair scores, divided by the number of songs of the album
    or singer on the item side.
    """
    pairs = song_scores
    for side in ("item", "candidate"):
        parents = songs.selectExpr(
            f"song_id AS {side}_id",
            f"album_id AS {side}_album",
            f"singer_id AS {side}_singer",
        )
        pairs = spread_join(pairs, parents, [f"{side}_id"])
    pair_totals = (
        pairs.selectExpr(
            "stack(2, 'album', item_album, candidate_album,"
            " 'singer', item_singer, candidate_singer)"
            " AS (entity_class, item_id, candidate_id)",
            "score",
        )
        .filter("item_id <> candidate_id")
        .groupBy("entity_class", *PAIR_KEY)
        .agg(count("*").alias("song_pairs"), F.sum("score").alias("total"))
    )
    song_counts = (
        songs.selectExpr("stack(2, 'album', album_id, 'singer', singer_id)")
        .toDF("entity_class", "item_id")
        .groupBy("entity_class", "item_id")
        .agg(count("*").alias("songs"))
    )
    return spread_join(
        pair_totals, song_counts, ["item_id", "entity_class"]
    ).selectExpr("entity_class", *PAIR_KEY, "song_pairs", "total / songs AS score")


def listener_jaccard_similarity(
    history: DataFrame, cap: int, heavy_user_songs: int | None = None
) -> DataFrame:
    """Return each song's ``cap`` most similar songs by exact Jaccard index of their listeners.

    ``history`` holds distinct (user_id, song_id) rows. Generating pairs per user is quadratic in
    history size, which is too expensive for crawlers. Pairs are therefore generated only for
    regular users. Each song stores an array of its heavy listeners, and the arrays are intersected
    to complete each pair's count. Pairs sharing only heavy listeners come from
    ``_heavy_only_pairs``.

    By default a user is heavy if their song count exceeds both ``HEAVY_USER_SONGS`` and
    sqrt(total listens) / 4. This bounds the pairs per regular user and the number of heavy users.
    """
    listener_counts = history.groupBy("song_id").agg(count("*").alias("listeners"))
    listener_counts = listener_counts.filter(f"listeners >= {MIN_SHARED_USERS}")
    listens = stage(spread_join(history, listener_counts, ["song_id"]))
    threshold = heavy_user_songs or max(
        HEAVY_USER_SONGS, math.isqrt(listens.count()) // 4
    )
    song_counts = listens.groupBy("user_id").agg(count("*").alias("songs"))
    listens = spread_join(listens, song_counts, ["user_id"])
    heavy_users = expr(
        f"sort_array(collect_list(if(songs > {threshold}, user_id, NULL))) AS heavy"
    )
    songs = stage(listens.groupBy("song_id", "listeners").agg(heavy_users))
    max_heavy_users = songs.agg(F.max(size("heavy"))).first()[0] or 0

    regular_listens = listens.filter(f"songs <= {threshold}").withColumnRenamed(
        "song_id", "member"
    )
    pairs = (
        tiled_pairs(regular_listens, "user_id", "songs")
        .groupBy("low", "high")
        .agg(count("*").alias("users"))
        .filter(f"users >= {MIN_SHARED_USERS - max_heavy_users}")
    )
    for side in ("low", "high"):
        pairs = spread_join(
            pairs, songs.toDF(side, f"{side}_listeners", f"{side}_heavy"), [side]
        )
        pairs = pairs.filter(f"users + size({side}_heavy) >= {MIN_SHARED_USERS}")
    scored = (
        pairs.selectExpr(
            "*", "users + size(array_intersect(low_heavy, high_heavy)) shared_users"
        )
        .filter(f"shared_users >= {MIN_SHARED_USERS}")
        .selectExpr(
            "stack(2, low, high, high, low) AS (item_id, candidate_id)",
            "shared_users",
            "shared_users / (low_listeners + high_listeners - shared_users) AS score",
        )
    )
    if max_heavy_users >= MIN_SHARED_USERS:
        # A pair found by both paths also shares regular listeners, so the higher count is correct.
        grouped = scored.unionByName(_heavy_only_pairs(songs, cap)).groupBy(*PAIR_KEY)
        scored = grouped.agg(
            *(F.max(name).alias(name) for name in ("shared_users", "score"))
        )
    return top_k(scored, ["item_id"], cap)


def _heavy_only_pairs(songs: DataFrame, cap: int) -> DataFrame:
    """Return all pairs that could rank in a song's top ``cap`` on heavy listeners alone.

    Songs with identical heavy listeners have the same overlap with any given song. Within such a
    group the score decreases with listener count, so only the first ``cap + 1`` are candidates.
    Songs are compared with candidates in tiles, each a matrix multiplication pruned to the top
    ``cap`` per song within the task. Pruning is safe because regular listeners only raise scores.
    """
    eligible = songs.filter(f"size(heavy) >= {MIN_SHARED_USERS}")
    top_candidates = stage(
        top_k(eligible, ["heavy"], cap + 1, ["listeners", "song_id"]).drop("rank")
    )
    row_tiles = math.ceil(eligible.count() / _TILE_SONGS)
    col_tiles = math.ceil(top_candidates.count() / _TILE_CANDIDATES)
    # Fix the partition count, because a tile needs far more compute than its byte size suggests.
    num_partitions = int(songs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = df.withColumn(
            bucket_col, expr(f"int(pmod(xxhash64(song_id), {num_buckets}))")
        )
        replicated = bucketed.withColumn(
            replica_col, expr(f"explode(sequence(0, {num_replicas - 1}))")
        )
        return replicated.repartition(num_partitions, "down", "across").groupBy(
            "down", "across"
        )

    def score_tile(items: pa.Table, candidates: pa.Table) -> pa.Table:
        return _top_k_by_heavy_listeners(items, candidates.sort_by("song_id"), cap)

    items = group_by_tile(eligible, "down", row_tiles, "across", col_tiles)
    tiles = items.cogroup(
        group_by_tile(top_candidates, "across", col_tiles, "down", row_tiles)
    )
    schema = "item_id string, candidate_id string, shared_users bigint, score double"
    return tiles.applyInArrow(score_tile, schema)


def _top_k_by_heavy_listeners(
    items: pa.Table, candidates: pa.Table, cap: int
) -> pa.Table:
    heavy_lists = pa.concat_arrays(
        [*items["heavy"].chunks, *candidates["heavy"].chunks]
    )
    song_idx = pc.list_parent_indices(heavy_lists).to_numpy()
    users, user_idx = np.unique(heavy_lists.flatten().to_numpy(), return_inverse=True)
    overlap = np.zeros((len(items), len(candidates)), np.float32)
    for start in range(0, len(users), _USERS_PER_BATCH):
        in_batch = (user_idx >= start) & (user_idx < start + _USERS_PER_BATCH)
        incidence = np.zeros(
            (len(heavy_lists), min(_USERS_PER_BATCH, len(users) - start)), np.float32
        )
        incidence[song_idx[in_batch], user_idx[in_batch] - start] = 1
        overlap += incidence[: len(items)] @ incidence[len(items) :].T

    listener_sums = (
        items["listeners"].to_numpy()[:, None] + candidates["listeners"].to_numpy()
    )
    keep_mask = overlap >= MIN_SHARED_USERS
    scores = np.where(keep_mask, overlap / (listener_sums - overlap), 0)
    if len(candidates) > cap + 1:
        # Keep cap + 1 to allow for a self-match. Break ties by lowest id.
        cutoff = np.partition(scores, -cap - 1)[:, [-cap - 1]]
        tied = scores == cutoff
        keep_mask &= (scores > cutoff) | (
            tied & (tied.cumsum(axis=1, dtype=np.int32) <= cap + 1)
        )
    rows, cols = np.nonzero(keep_mask)
    ids = items["song_id"].take(rows), candidates["song_id"].take(cols)
    arrays = [*ids, overlap[rows, cols].astype(np.int64), scores[rows, cols]]
    return pa.table(arrays, [*PAIR_KEY, "shared_users", "score"]).filter(
        pc.not_equal(*ids)
    )
