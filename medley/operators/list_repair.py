"""Diversification, backfill and cold-start fallbacks for recommendation lists."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from medley.operators.blend import PRODUCT_LIST_KEYS
from medley.operators.events import drop_null_events
from medley.operators.joins import spread_join
from medley.operators.ranking import collect_ranked_lists, top_k
from medley.operators.scores import PAIR_KEY


def diversify(
    lists: DataFrame, songs: DataFrame, max_per_singer: int, cap: int
) -> DataFrame:
    """Limit each ranked list to ``max_per_singer`` songs per singer, then rerank it."""
    ranked = lists.selectExpr("product", "item_id", "candidate_id", "rank AS old_rank")
    singers = songs.selectExpr("song_id AS candidate_id", "singer_id")
    enriched = spread_join(ranked, singers, ["candidate_id"], "left")
    # A song without a known singer gets its own group, so the per-singer limit never drops it.
    enriched = enriched.withColumn("loner", expr("if(singer_id IS NULL, old_rank, 0)"))
    diversified = top_k(
        enriched,
        [*PRODUCT_LIST_KEYS, "singer_id", "loner"],
        max_per_singer,
        ["old_rank"],
        "turn",
    )
    diversified = diversified.select(
        "product", "item_id", "candidate_id", "singer_id", "old_rank"
    )
    return top_k(diversified, PRODUCT_LIST_KEYS, cap, ["old_rank"])


def backfill_short_pages(edges: DataFrame, page_size: int) -> DataFrame:
    """Return two-hop candidates to fill short pages, each with its intermediate item, ``via_id``.

    ``edges`` holds ranked first pages, so an item has fewer than ``page_size`` squared paths.
    """
    pages = collect_ranked_lists(
        edges, PRODUCT_LIST_KEYS, "struct(candidate_id, score)", "page"
    )
    first_hops = pages.filter(f"size(page) < {page_size}").selectExpr(
        *PRODUCT_LIST_KEYS,
        "page.candidate_id AS listed",
        "inline(page) AS (via_id, first_score)",
    )
    second_hops = pages.withColumnRenamed("item_id", "via_id")
    candidates = (
        spread_join(first_hops, second_hops, ["via_id", "product"])
        .selectExpr(
            *PRODUCT_LIST_KEYS, "listed", "via_id", "first_score", "inline(page)"
        )
        .filter("candidate_id <> item_id AND NOT array_contains(listed, candidate_id)")
        .groupBy(*PRODUCT_LIST_KEYS, F.size("listed").alias("length"), "candidate_id")
        .agg(expr("min(struct(-(first_score * score) AS cost, via_id)) AS best"))
    )
    rank_window = Window.partitionBy(*PRODUCT_LIST_KEYS).orderBy(
        "best.cost", "candidate_id"
    )
    backfill_rank = row_number().over(rank_window)
    return (
        candidates.withColumn("rank", col("length") + backfill_rank)
        .filter(f"rank <= {page_size}")
        .selectExpr("product", *PAIR_KEY, "best.via_id", "-best.cost AS score", "rank")
    )


def build_fallback_lists(
    catalog_songs: DataFrame,
    blended: DataFrame,
    songs: DataFrame,
    history: DataFrame,
    size: int,
) -> DataFrame:
    """Recommend popular songs by singer or genre for catalog songs with no positive blended score.

    This avoids a self-join on singer or genre. The top ``size + 1`` songs of each are enough,
    because a song excludes only itself and songs already selected for its singer.
    """
    in_catalog = songs.join(
        catalog_songs.selectExpr("item_id AS song_id"), "song_id", "left_semi"
    )
    scored_songs = (
        blended.filter("score > 0").selectExpr("item_id AS song_id").distinct()
    )
    cold_start = in_catalog.join(scored_songs, "song_id", "left_anti")

    listener_counts = history.groupBy("song_id").agg(count("*").alias("listeners"))
    popularity = in_catalog.join(listener_counts, "song_id").withColumnRenamed(
        "song_id", "candidate_id"
    )
    for reason, column in (("singer", "singer_id"), ("genre", "genre")):
        top_songs = top_k(
            drop_null_events(popularity, column),
            [column],
            size + 1,
            ["-listeners", "candidate_id"],
        )
        entry = f"struct(candidate_id, singer_id AS singer, '{reason}' AS reason, listeners)"
        chart = collect_ranked_lists(top_songs, [column], entry, f"{reason}_chart")
        cold_start = spread_join(cold_start, chart, [column], "left")

    other_singers = (
        "filter(genre_chart, entry -> (entry.singer = singer_id) IS NOT TRUE)"
    )
    candidates = (
        f"concat(coalesce(singer_chart, array()), coalesce({other_singers}, array()))"
    )
    selected = f"slice(filter({candidates}, entry -> entry.candidate_id <> song_id), 1, {size})"
    return cold_start.selectExpr(
        "song_id", f"posexplode({selected}) AS (place, pick)"
    ).selectExpr(
        "song_id AS item_id",
        "pick.candidate_id",
        "pick.reason",
        "pick.listeners",
        "place + 1 AS rank",
    )
