"""Personalise, diversify and backfill served recommendation lists."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from medley.defaults import LIST_CAP, MAIN_PRODUCT, PAGE_SIZE, RUN_AT
from medley.functions.times import DAY
from medley.operators import list_repair, personal
from medley.operators.blend import blend
from medley.operators.events import get_listening_history
from medley.operators.serving import live
from medley.plans.shared import served_lists
from medley.sources.stored import open_tastes_table
from medley.sources.tables import Tables
from medley.sources.workspace import output_dir


def rerank_for_users(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    cap: int = LIST_CAP,
    extra_rules: Mapping[int, personal.RerankRule] | None = None,
) -> DataFrame:
    """Rerank each requested list for its user without adding or removing candidates.

    The product's rerank code selects the rule: 1 preserves the order, and 2 multiplies a song's
    score by 1 plus the user's affinity for its genre. ``extra_rules`` registers additional codes.
    The output includes both the original and new ranks.
    """
    tables = Tables(spark, data_dir)
    return personal.rerank(
        tables["feedback_log"],
        live(tables.served, run_at),
        tables["song_attributes"],
        tables.tastes,
        tables.products,
        cap,
        extra_rules,
    )


def recommend_from_history(
    spark: SparkSession,
    data_dir: str,
    *,
    product: str = MAIN_PRODUCT,
    run_at: datetime = RUN_AT,
    cap: int = LIST_CAP,
    size: int = 20,
) -> DataFrame:
    """Recommend songs to each user by aggregating the served lists of the songs they clicked.

    Candidate scores are summed across those lists, and ``supporting_songs`` counts the contributing
    lists. Returns the top ``size`` candidates per user, excluding songs they already clicked.
    """
    tables = Tables(spark, data_dir)
    lists = served_lists(
        tables, run_at, cap, [p for p in tables.products if p.name == product]
    )
    return personal.recommend(
        get_listening_history(tables["feedback_log"], tables.products), lists, size
    )


def refresh_user_tastes(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_at: datetime = RUN_AT,
    period: timedelta = 7 * DAY,
) -> DataFrame:
    """Upsert user genre affinities based on clicks in the ``period`` before ``run_at``.

    For users with clicks, each affinity is averaged with that genre's share of their clicks. The
    job is idempotent per period. Returns the full table, with ``updated`` marking the rows written
    for this period.
    """
    tables = Tables(spark, data_dir)
    tastes_table = open_tastes_table(spark, output_dir(spark, out_dir))
    if tastes_table.is_unwritten():
        null_timestamp = lit(None).cast("timestamp")
        tastes_table.replace(
            tables.tastes.withColumn("refreshed_at", null_timestamp), "copy"
        )
    label = f"until-{int(run_at.timestamp())}"
    if not tastes_table.has(label):
        log = tables["feedback_log"]
        songs = tables["song_attributes"]
        updates = personal.compute_taste_updates(
            tastes_table.read(), log, songs, tables.products, run_at - period, run_at
        )
        tastes_table.upsert(updates.withColumn("refreshed_at", lit(run_at)), label)
    is_updated = col("refreshed_at").eqNullSafe(run_at).alias("updated")
    return tastes_table.read().select(*personal.TASTE_KEY, "affinity", is_updated)


def diversify_by_singer(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    per_singer: int = 2,
    cap: int = LIST_CAP,
) -> DataFrame:
    """Diversify song lists by limiting each singer to ``per_singer`` songs.

    Keeps each singer's top-ranked songs; songs with no known singer are exempt from the limit.
    Ranks are renumbered in the original order.
    """
    tables = Tables(spark, data_dir)
    song_products = [
        product for product in tables.products if product.entity_class == "song"
    ]
    lists = served_lists(tables, run_at, only=song_products)
    return list_repair.diversify(lists, tables["song_attributes"], per_singer, cap)


def extend_short_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Find two-hop candidates to backfill lists shorter than one page.

    New candidates come from the first pages of a list's existing candidates. Each is scored by
    multiplying the two edge scores on its best path, with ``via_id`` as the intermediate item.
    Returns only the new rows, ranked after the existing members.
    """
    return list_repair.backfill_short_pages(
        served_lists(Tables(spark, data_dir), run_at, page_size), page_size
    )


def fallback_for_cold_songs(
    spark: SparkSession,
    data_dir: str,
    *,
    product: str = MAIN_PRODUCT,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Build fallback lists for cold-start songs that have no positively scored candidates.

    Uses the catalog songs with the most listeners, first by the same singer and then from the same
    genre. ``reason`` records which rule matched.
    """
    tables = Tables(spark, data_dir)
    blends = [b for b in tables.blends if b.product.name == product]
    return list_repair.build_fallback_lists(
        tables.catalog.filter("entity_class = 'song'"),
        blend(tables["model_scores"], tables.catalog, blends),
        tables["song_attributes"],
        get_listening_history(tables["feedback_log"], tables.products),
        page_size,
    )
