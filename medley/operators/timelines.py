"""Event-time operators: click attribution and sessionization.

Skewed keys (a crawler or a stuck request id) are spread over many groups rather than sorted in a
single task: attribution splits them into bounded chunks, and sessionization pre-aggregates them by
period.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, expr, when

from medley.functions.times import to_micros, micros_between, period_index
from medley.operators.events import PLAY_SECONDS_EXPR
from medley.operators.ranking import running_max
from medley.sources.workspace import stage

IMPRESSION_KEY = ["request_id", "candidate_id"]

SESSION_SCHEMA = (
    "user_id bigint, started_at timestamp, ended_at timestamp, events bigint, clicks bigint,"
    " play_seconds bigint,"
    " first_source struct<event_time: timestamp, event_id: bigint, source: string>"
)


def attribute_clicks(events: DataFrame, window: timedelta) -> DataFrame:
    """Attribute each click to the latest prior view of its request and candidate within ``window``.

    ``events`` must be deduplicated views and clicks with non-null timestamps. The latest view is
    forward-filled in event-time order, which avoids joining views to clicks.
    """
    view_expr = (
        "if(action = 'view', struct(event_time, event_id, source, slot), NULL) AS view"
    )
    events = stage(
        events.selectExpr(
            *IMPRESSION_KEY, "event_id", "action", "event_time", view_expr
        )
    )
    delay_micros = micros_between("view.event_time", "event_time")
    return (
        running_max(
            events,
            IMPRESSION_KEY,
            ["event_time", "action = 'click'", "event_id"],
            "view",
        )
        .filter("action = 'click'")
        .withColumn("view", when(delay_micros <= to_micros(window), col("view")))
        .select(
            col("event_id").alias("click_id"),
            col("view.event_id").alias("view_id"),
            "view.source",
            "view.slot",
            (delay_micros / 1e6).alias("delay_seconds"),
        )
    )


def build_partial_sessions(events: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate deduplicated events by user and period of length ``gap``.

    A user's events within one period always belong to the same session.
    """
    return (
        events.groupBy("user_id", period_index("event_time", gap).alias("period"))
        .agg(
            expr("min(event_time) AS started_at"),
            expr("max(event_time) AS ended_at"),
            expr("count(*) AS events"),
            expr("count_if(action = 'click') AS clicks"),
            expr(f"sum({PLAY_SECONDS_EXPR}) AS play_seconds"),
            expr(
                "min(if(source IS NULL, NULL, struct(event_time, event_id, source)))"
            ).alias("first_source"),
        )
        .drop("period")
    )


def merge_sessions(
    stored_sessions: DataFrame, partial_sessions: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge ``partial_sessions`` with ``stored_sessions`` and return the new or updated sessions.

    Sessions at most ``gap`` apart are merged. ``absorbed`` lists the start times of the stored
    sessions merged into each result. A user has at most two input rows per ``gap`` interval.
    """
    sessions = partial_sessions.unionByName(
        stored_sessions.withColumn("stored_start", col("started_at")),
        allowMissingColumns=True,
    )
    user_window = Window.partitionBy("user_id").orderBy("started_at", "stored_start")
    preceding_window = user_window.rowsBetween(Window.unboundedPreceding, -1)
    is_new_session = micros_between("reached", "started_at") > to_micros(gap)
    return (
        sessions.withColumn("reached", F.max("ended_at").over(preceding_window))
        .withColumn("session_no", count_if(is_new_session).over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(F.sum(name).alias(name) for name in ("events", "clicks", "play_seconds")),
            F.min("first_source").alias("first_source"),
            collect_list("stored_start").alias("absorbed"),
            expr("any(stored_start IS NULL) AS is_changed"),
        )
        .filter("is_changed")
        .drop("session_no", "is_changed")
    )
