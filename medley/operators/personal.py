"""Personalization: reranking, history-based recommendations and the taste model."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, when

from medley.config import STATIC_ORDER, PERSONALIZED_ORDER, Product
from medley.functions.numbers import finite_or_zero
from medley.operators.events import (
    deduplicate_events,
    drop_null_events,
    filter_song_events,
    join_products_by_source,
)
from medley.operators.joins import salted_fan_out_join, spread_join
from medley.operators.ranking import with_store_key_hash, top_k

TASTE_KEY = ["user_id", "genre"]

# A rule returns the personal score. It may use the columns score, old_rank, affinity, genre,
# entity_class, product, user_id, item_id and candidate_id.
RerankRule = Callable[[], Column]


def keep_order() -> Column:
    return col("score")


def suit_user() -> Column:
    """Weight a song's score by the user's affinity for its genre."""
    return expr("score * (1 + affinity)")


RERANK_RULES: Mapping[int, RerankRule] = {
    STATIC_ORDER: keep_order,
    PERSONALIZED_ORDER: suit_user,
}


def rerank(
    events: DataFrame,
    members: DataFrame,
    songs: DataFrame,
    tastes: DataFrame,
    products: Sequence[Product],
    cap: int,
    extra_rules: Mapping[int, RerankRule] | None = None,
) -> DataFrame:
    """Rerank each list a user requested, using the rule for its product's rerank mode.

    ``extra_rules`` adds or overrides modes; a mode without a rule keeps the original order. Lists
    are capped and joined to genres once per key, before the fan-out join with requests.
    """
    requests = drop_null_events(
        events.filter("action = 'request'"), "user_id", "item_id"
    )
    requests = requests.select("user_id", "source", "item_id").distinct()
    product_requests = join_products_by_source(
        requests, products, "entity_class", "rerank_mode"
    )

    lists = top_k(*with_store_key_hash(members), cap, rank="old_rank")
    genres = songs.selectExpr("song_id AS candidate_id", "genre")
    lists = spread_join(lists, genres, ["candidate_id"], "left")

    # Album and singer ids may collide with song ids, but only songs have a genre.
    candidates = salted_fan_out_join(product_requests, lists, "store_key", "user_id")
    candidates = candidates.withColumn(
        "genre", expr("if(entity_class = 'song', genre, NULL)")
    )
    candidates = spread_join(candidates, tastes, TASTE_KEY, "left")

    personal_score = keep_order()
    for mode, rule in {**RERANK_RULES, **(extra_rules or {})}.items():
        personal_score = when(col("rerank_mode") == mode, rule()).otherwise(
            personal_score
        )
    window = Window.partitionBy("user_id", "item_id", "product")
    return (
        candidates.withColumn("affinity", finite_or_zero("affinity"))
        .withColumn("personal_score", personal_score)
        .select(
            "user_id",
            "product",
            "item_id",
            "candidate_id",
            "old_rank",
            "personal_score",
        )
        .withColumn(
            "rank",
            row_number().over(window.orderBy(desc("personal_score"), "candidate_id")),
        )
    )


def recommend(history: DataFrame, similarities: DataFrame, k: int) -> DataFrame:
    """Return each user's top ``k`` unheard songs by total score across their heard songs' lists.

    ``history`` is distinct (user_id, song_id); ``similarities`` is (item_id, candidate_id, score).
    """
    seed_items = history.withColumnRenamed("song_id", "item_id")
    lists = similarities.select("item_id", "candidate_id", "score")
    candidates = salted_fan_out_join(seed_items, lists, "item_id", "user_id")
    # Union heard songs with a null score so they can be filtered out without an anti join.
    heard = history.withColumnRenamed("song_id", "candidate_id")
    unheard = (
        candidates.unionByName(heard, allowMissingColumns=True)
        .groupBy("user_id", "candidate_id")
        .agg(
            expr("sum(score) AS score"),
            expr("count(score) AS supporting_songs"),
            expr("any(score IS NULL) AS is_heard"),
        )
        .filter("NOT is_heard")
        .drop("is_heard")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    return top_k(unheard, ["user_id"], k, ["-round(score, 9)", "candidate_id"])


def compute_taste_updates(
    tastes: DataFrame,
    events: DataFrame,
    songs: DataFrame,
    products: Sequence[Product],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return updated taste rows for users who clicked songs in the interval ``[start, end)``.

    Each new affinity is the mean of its previous value and the genre's share of the user's clicks.
    """
    clicks = drop_null_events(filter_song_events(events, products, "click"), "user_id")
    clicks = clicks.filter((col("event_time") >= start) & (col("event_time") < end))
    genres = drop_null_events(songs, "genre").selectExpr(
        "song_id AS candidate_id", "genre"
    )
    genre_clicks = (
        spread_join(
            deduplicate_events(clicks, "user_id", "candidate_id"),
            genres,
            ["candidate_id"],
        )
        .groupBy(*TASTE_KEY)
        .agg(count("*").alias("clicks"))
    )
    user_clicks = genre_clicks.groupBy("user_id").agg(
        F.sum("clicks").alias("all_clicks")
    )
    active_tastes = spread_join(
        tastes.join(genre_clicks, TASTE_KEY, "full"), user_clicks, ["user_id"]
    )
    click_share = expr("coalesce(clicks, 0) / all_clicks")
    return active_tastes.select(
        *TASTE_KEY, ((finite_or_zero("affinity") + click_share) / 2).alias("affinity")
    )
