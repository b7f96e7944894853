"""Feedback log transformations shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr

from medley.config import Product
from medley.operators.joins import spread_join
from medley.operators.ownership import product_table

ACTIONS = ("request", "view", "click", "purchase")

# Listening time per event. It applies only to clicks, and devices can report negative values.
PLAY_SECONDS_EXPR = "if(action = 'click' AND play_seconds > 0, play_seconds, 0)"


def deduplicate_events(log: DataFrame, *columns: str) -> DataFrame:
    """Return ``event_id`` and the given columns, with one row per event.

    Redelivered events are exact duplicates, so deduplicating on the selected columns is enough.
    """
    return log.select("event_id", *columns).distinct()


def drop_null_events(log: DataFrame, *columns: str) -> DataFrame:
    """Drop events with a null in any of the given columns."""
    return log.filter(" AND ".join(f"{name} IS NOT NULL" for name in columns))


def action_counts(*actions: str) -> list[Column]:
    """Build a count expression for each action, aliased to the action's plural."""
    return [expr(f"count_if(action = '{action}') AS {action}s") for action in actions]


def filter_song_events(
    log: DataFrame, products: Sequence[Product], action: str
) -> DataFrame:
    """Return ``action`` events from song product sources that have a non-null candidate."""
    sources = [product.source for product in products if product.entity_class == "song"]
    events = log.filter(col("source").isin(sources)).filter(f"action = '{action}'")
    return drop_null_events(events, "candidate_id")


def get_listening_history(log: DataFrame, products: Sequence[Product]) -> DataFrame:
    """Return the distinct (user_id, song_id) pairs where the user clicked the song."""
    clicks = drop_null_events(filter_song_events(log, products, "click"), "user_id")
    return clicks.selectExpr("user_id", "candidate_id AS song_id").distinct()


def join_products_by_source(
    events: DataFrame, products: Sequence[Product], *extra_columns: str
) -> DataFrame:
    """Join each event to every product with the same source, adding the product's ``store_key``."""
    product_lookup = product_table(
        events.sparkSession, products, "source", "key_prefix", *extra_columns
    )
    joined = events.join(product_lookup, "source")
    return joined.withColumn("store_key", concat("key_prefix", "item_id")).drop(
        "key_prefix"
    )


def aggregate_user_activity(log: DataFrame) -> DataFrame:
    """Aggregate views, clicks, purchases and listening time per experiment, source and user."""
    keys = ("experiment", "source", "user_id")
    events = drop_null_events(log, "experiment").withColumn(
        "listened", expr(PLAY_SECONDS_EXPR)
    )
    return (
        deduplicate_events(events, *keys, "action", "listened")
        .groupBy(*keys)
        .agg(
            *action_counts("view", "click", "purchase"),
            F.sum("listened").alias("play_seconds"),
        )
    )


def labelled_views(
    log: DataFrame, products: Sequence[Product], *columns: str
) -> DataFrame:
    """Label each distinct view on a song page with whether it was ``clicked`` in that request."""
    join_keys = ["request_id", "candidate_id"]
    views = drop_null_events(filter_song_events(log, products, "view"), "item_id")
    views = deduplicate_events(views, *join_keys, "item_id", *columns)
    clicks = (
        log.filter("action = 'click'")
        .selectExpr(*join_keys, "true AS clicked")
        .distinct()
    )
    return spread_join(views, clicks, join_keys, "left").fillna({"clicked": False})
