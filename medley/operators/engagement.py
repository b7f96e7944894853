"""Dashboard tables built from the feedback log: funnel, retention, reach and unserved requests."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    concat,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    unix_date,
)

from medley.config import Product
from medley.functions.times import utc_date
from medley.operators.events import (
    ACTIONS,
    PLAY_SECONDS_EXPR,
    action_counts,
    deduplicate_events,
    drop_null_events,
    join_products_by_source,
)
from medley.operators.serving import is_live

# 2**14 registers give a standard error of 0.8% in a sketch of at most 16 KB.
HLL_LG_CONFIG_K = 14


def funnel_cube(log: DataFrame) -> DataFrame:
    """Cube funnel metrics by day, source and platform; ``level`` names the grouping set.

    Events are pre-aggregated per user, so the cube expands those rows instead of raw events.
    """
    dimensions = ("event_day", "source", "platform")
    count_cols = [f"{action}s" for action in ACTIONS]
    events = drop_null_events(log, "event_time").withColumns(
        {"event_day": utc_date("event_time"), "listened": expr(PLAY_SECONDS_EXPR)}
    )
    per_user = (
        deduplicate_events(events, *dimensions, "user_id", "action", "listened")
        .groupBy(*dimensions, "user_id")
        .agg(*action_counts(*ACTIONS), F.sum("listened").alias("listened"))
    )
    grouping_sql = ", ".join(
        f"if(grouping({name}) = 0, '{name}', NULL)" for name in dimensions
    )
    cube = per_user.cube(*dimensions).agg(
        expr(
            f"if(grouping_id() = 7, 'total', concat_ws('+', {grouping_sql})) AS level"
        ),
        *(F.sum(name).alias(name) for name in count_cols),
        count_distinct("user_id").alias("users"),
        F.sum("listened").alias("play_seconds"),
    )
    return cube.select("level", *dimensions, *count_cols, "users", "play_seconds")


def retention_cohorts(log: DataFrame) -> DataFrame:
    """Count total and returning users per experiment, by source and day of their first request."""
    user_keys = ["user_id", "experiment"]
    requests = drop_null_events(
        log.filter("action = 'request'"), *user_keys, "source", "event_time"
    )
    # Pre-aggregate to one row per user and day to keep window partitions small, even for crawlers.
    user_days = requests.groupBy(*user_keys, utc_date("event_time").alias("day")).agg(
        expr("min(struct(event_time, event_id, source)).source AS source")
    )
    users = (
        user_days.withColumn(
            "first_day", F.min("day").over(Window.partitionBy(*user_keys))
        )
        .groupBy(*user_keys, "first_day")
        .agg(
            expr("min_by(source, day) AS source"),
            expr("min(nullif(datediff(day, first_day), 0)) AS days_away"),
        )
    )
    return users.groupBy("experiment", "source", "first_day").agg(
        expr("count(*) AS users"),
        expr("count_if(days_away = 1) AS back_next_day"),
        expr("count_if(days_away <= 7) AS back_within_week"),
    )


def click_rate_by_tenure(log: DataFrame) -> DataFrame:
    """Aggregate users, views and clicks by experiment, source and week since first exposure."""
    user_keys = ["user_id", "experiment", "source"]
    events = drop_null_events(
        log.filter("action IN ('view', 'click')"), *user_keys, "event_time"
    )
    user_days = (
        deduplicate_events(
            events.withColumn("day", utc_date("event_time")),
            *user_keys,
            "day",
            "action",
        )
        .groupBy(*user_keys, "day")
        .agg(*action_counts("view", "click"))
        .withColumn("first_day", F.min("day").over(Window.partitionBy(*user_keys)))
    )
    week_no = expr("int(datediff(day, first_day) div 7) + 1 AS week_no")
    weekly_totals = user_days.groupBy("experiment", "source", week_no).agg(
        count_distinct("user_id").alias("users"),
        F.sum("views").alias("views"),
        F.sum("clicks").alias("clicks"),
    )
    return weekly_totals.withColumn("click_rate", try_divide("clicks", "views"))


def daily_reach_sketches(log: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of viewing users and viewed candidates per source and day."""
    views = drop_null_events(log.filter("action = 'view'"), "source", "event_time")
    # Sketches ignore empty strings, so prefix the ids to ensure they are counted.
    prefixed_id = concat(lit("#"), "candidate_id")
    return views.groupBy("source", utc_date("event_time").alias("event_day")).agg(
        hll_sketch_agg("user_id", HLL_LG_CONFIG_K).alias("user_sketch"),
        hll_sketch_agg(prefixed_id, HLL_LG_CONFIG_K).alias("candidate_sketch"),
    )


def estimate_reach(sketches: DataFrame, span_days: int) -> DataFrame:
    """Estimate daily distinct users and candidates, plus ``span_users`` over a trailing window."""
    day_window = Window.partitionBy("source").orderBy(unix_date("event_day"))
    span_sketch = hll_union_agg("user_sketch").over(
        day_window.rangeBetween(1 - span_days, 0)
    )
    return sketches.select(
        "source",
        "event_day",
        hll_sketch_estimate("user_sketch").alias("users"),
        hll_sketch_estimate("candidate_sketch").alias("candidates"),
        hll_sketch_estimate(span_sketch).alias("span_users"),
    )


def find_unserved_requests(
    log: DataFrame, served: DataFrame, products: Sequence[Product], as_of: datetime
) -> DataFrame:
    """Find requested items for which a product has no live list, labeled absent or expired."""
    requests = drop_null_events(log.filter("action = 'request'"), "source", "item_id")
    request_stats = (
        deduplicate_events(requests, "source", "item_id", "user_id", "event_time")
        .groupBy("source", "item_id")
        .agg(
            count("*").alias("requests"),
            count_distinct("user_id").alias("users"),
            F.max("event_time").alias("last_requested_at"),
        )
    )
    key_status = served.groupBy("store_key").agg(
        bool_or(is_live(as_of)).alias("is_live")
    )
    return (
        join_products_by_source(request_stats, products)
        .join(key_status, "store_key", "left")
        .filter("is_live IS NOT TRUE")
        .withColumn("reason", expr("if(is_live IS NULL, 'absent', 'expired')"))
        .select(
            "product", "item_id", "reason", "requests", "users", "last_requested_at"
        )
    )
