"""Track list changes across a series of snapshots.

The input is ranked snapshot rows: (product, run_date, store_key, candidate_id, score, rank).
Every window runs over dates only, so window partitions are bounded by the number of run days.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, lead, max_by, row_number

from medley.config import Product
from medley.functions.times import utc_date
from medley.operators.events import (
    deduplicate_events,
    drop_null_events,
    join_products_by_source,
)
from medley.operators.joins import spread_join
from medley.operators.text_snapshots import explode_list_members
from medley.operators.timelines import IMPRESSION_KEY

_DAY_PAIR_KEY = ["product", "run_date", "previous_date"]
_LIST_KEY = ["store_key", "product"]


def compute_daily_churn(snapshots: DataFrame) -> DataFrame:
    """Compute each product's churn in keys and positive-score members between run days."""
    members = snapshots.filter("score > 0")
    run_dates = members.select("product", "run_date").distinct()
    date_window = Window.partitionBy("product").orderBy("run_date")
    run_dates = run_dates.withColumns(
        {
            "before": lag("run_date").over(date_window),
            "after": lead("run_date").over(date_window),
        }
    )
    # Each row is the new side of one comparison and the old side of the next.
    comparisons = spread_join(members, run_dates, ["product", "run_date"]).selectExpr(
        *_LIST_KEY,
        "candidate_id",
        "rank",
        "stack(2, run_date, before, true, after, run_date, false)"
        " AS (run_date, previous_date, is_new)",
    )
    per_member = (
        comparisons.filter("run_date IS NOT NULL AND previous_date IS NOT NULL")
        .groupBy(*_DAY_PAIR_KEY, "store_key", "candidate_id")
        .agg(
            expr("any(is_new) AS new"),
            expr("any(NOT is_new) AS old"),
            expr("max(rank) AS worst_rank"),
        )
    )
    per_key = per_member.groupBy(*_DAY_PAIR_KEY, "store_key").agg(
        expr("any(new) AS new"),
        expr("any(old) AS old"),
        expr("count_if(NOT old) AS added"),
        expr("count_if(NOT new) AS dropped"),
        expr("count_if(new AND old) / count(*) AS overlap"),
        expr("any(new AND old AND worst_rank = 1) AS same_best"),
    )
    return per_key.groupBy(*_DAY_PAIR_KEY).agg(
        expr("count_if(NOT old) AS keys_added"),
        expr("count_if(NOT new) AS keys_dropped"),
        expr("count_if(new AND old) AS keys_common"),
        expr("count_if(new AND old AND NOT same_best) AS best_changed"),
        expr("sum(if(new AND old, added, 0)) AS members_added"),
        expr("sum(if(new AND old, dropped, 0)) AS members_dropped"),
        expr("avg(if(new AND old, overlap, NULL)) AS mean_overlap"),
    )


def membership_intervals(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive list versions in which a candidate scores above 0.

    A list is unchanged on days without a version, so ``valid_to`` is the date of the first
    version without the candidate, or null if the candidate is still present.
    """
    date_window = Window.partitionBy(*_LIST_KEY).orderBy("run_date")
    versions = snapshots.filter("rank = 1").select(
        *_LIST_KEY,
        "run_date",
        row_number().over(date_window).alias("version_no"),
        lead("run_date").over(date_window).alias("next_date"),
    )
    members = spread_join(
        snapshots.filter("score > 0"), versions, [*_LIST_KEY, "run_date"]
    )
    # Gaps and islands: version number minus appearance number is constant within a consecutive run.
    appearance_no = row_number().over(
        Window.partitionBy(*_LIST_KEY, "candidate_id").orderBy("run_date")
    )
    return (
        members.withColumn("stretch", col("version_no") - appearance_no)
        .groupBy("product", "store_key", "candidate_id", "stretch")
        .agg(
            F.min("run_date").alias("valid_from"),
            max_by("next_date", "run_date").alias("valid_to"),
            count("*").alias("versions"),
            F.min("rank").alias("best_rank"),
        )
        .drop("stretch")
    )


def match_views_to_snapshots(
    events: DataFrame, lists: DataFrame, products: Sequence[Product], ttl_days: int
) -> DataFrame:
    """Join each view to its key's list as of the view date, for every product with its source.

    ``lists`` holds unparsed lists from text snapshots. A key's versions, at most one per product
    and day, are collected into one row so that a view does not fan out over the key's history.
    """
    views = drop_null_events(
        events.filter("action = 'view'"), "item_id", "candidate_id", "event_time"
    )
    views = deduplicate_events(
        views, *IMPRESSION_KEY, "source", "item_id", "event_time"
    )
    views = join_products_by_source(views, products).withColumn(
        "day", utc_date("event_time")
    )
    versions = lists.groupBy("store_key").agg(
        expr("collect_list((run_date, line_no)) versions")
    )
    latest = expr("array_max(filter(versions, version -> version.run_date <= day))")
    versioned = spread_join(views, versions, ["store_key"], "left").withColumn(
        "list", latest
    )
    versioned = versioned.select(
        "event_id", "product", *IMPRESSION_KEY, "day", "list.*"
    )

    members = explode_list_members(lists).filter("score > 0")
    members = members.select("line_no", "candidate_id", "score", "rank")
    clicks = (
        events.filter("action = 'click'")
        .selectExpr(*IMPRESSION_KEY, "true AS clicked")
        .distinct()
    )
    enriched = spread_join(versioned, members, ["candidate_id", "line_no"], "left")
    return spread_join(enriched, clicks, IMPRESSION_KEY, "left").selectExpr(
        *("event_id", "product", "run_date"),
        f"""CASE WHEN run_date IS NULL THEN 'no_list'
                 WHEN datediff(day, run_date) >= {ttl_days} THEN 'expired'
                 WHEN score IS NULL THEN 'not_listed' ELSE 'listed' END AS status""",
        "if(status = 'listed', score, NULL) AS score",
        "if(status = 'listed', rank, NULL) AS rank",
        "coalesce(clicked, false) AS clicked",
    )
