"""Streaming jobs for the feedback log: ingestion, hourly totals, click attribution and sessions."""

import math
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from medley.functions.times import (
    DAY,
    to_micros,
    micros_between,
    period_index,
    utc_date,
    utc_hour,
)
from medley.operators import timelines
from medley.operators.events import (
    ACTIONS,
    PLAY_SECONDS_EXPR,
    action_counts,
    drop_null_events,
)
from medley.operators.joins import spread_join
from medley.sources.frames import small_frame
from medley.sources.schemas import TABLE_SCHEMAS
from medley.sources.versioned import (
    CLUSTER_COLUMN,
    REMOVED_COLUMN,
    VersionedTable,
    key_bucket,
)
from medley.streaming.ledger import RING_DAYS, EventLedger, ring_day
from medley.streaming.runner import batch_label


class FeedbackIngestor:
    """Validates and deduplicates events, routing them to a day-partitioned table or quarantine."""

    def __init__(self, spark: SparkSession, out_dir: str, late_after: timedelta):
        self.spark = spark
        self.late_after = late_after
        self.accepted = EventLedger(spark, f"{out_dir}/events")
        # Invalid events may lack an event time, so partition the quarantine by arrival date.
        self.quarantine = EventLedger(spark, f"{out_dir}/quarantine", "received_day")

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        accepted, rejected = self._judge(events)
        self.accepted.admit(accepted, batch_id)
        self.quarantine.admit(rejected, batch_id)

    def result(self) -> DataFrame:
        """Return accepted and quarantined events, with the validation result in ``verdict``."""
        accepted, rejected = self._judge(
            small_frame(self.spark, [], TABLE_SCHEMAS["feedback_log"])
        )
        accepted = self.accepted.read(accepted).withColumn("verdict", lit("accepted"))
        return accepted.unionByName(self.quarantine.read(rejected).drop("received_day"))

    def _judge(self, events: DataFrame) -> tuple[DataFrame, DataFrame]:
        rejection_reason = f"""
            CASE WHEN event_time IS NULL THEN 'no_time'
                 WHEN event_time > received_at THEN 'future_time'
                 WHEN action IS NULL OR action NOT IN {ACTIONS} THEN 'unknown_action'
                 WHEN item_id IS NULL THEN 'missing_id'
                 WHEN candidate_id IS NULL AND action <> 'request' THEN 'missing_id' END"""
        validated = events.withColumns(
            {
                "event_day": utc_date("event_time"),
                "late": micros_between("event_time", "received_at")
                > to_micros(self.late_after),
                "verdict": expr(rejection_reason),
            }
        )
        rejected = validated.filter("verdict IS NOT NULL")
        return (
            validated.filter("verdict IS NULL").drop("verdict"),
            rejected.withColumn("received_day", utc_date("received_at")),
        )


class HourlyFeedback:
    """Adds each batch's new events to stored totals per experiment, source and hour."""

    _KEY = ("experiment", "source", "hour_start")
    _COUNTED = ("view", "click", "purchase")

    def __init__(self, spark: SparkSession, out_dir: str, late_after: timedelta):
        self.late_after = late_after
        self.ledger = EventLedger(spark, f"{out_dir}/counted_events", "ring_day")
        schema = (
            "experiment string, source string, hour_start timestamp,"
            " views bigint, clicks bigint, purchases bigint"
        )
        self.totals = VersionedTable(
            spark,
            f"{out_dir}/hourly_totals",
            schema,
            self._KEY,
            cluster=key_bucket("hour_start"),
        )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        if self.totals.has(batch_label(batch_id)):
            return
        valid_events = (
            drop_null_events(events, "experiment", "source")
            .filter(f"action IN {self._COUNTED}")
            .filter(
                micros_between("event_time", "received_at")
                <= to_micros(self.late_after)
            )
            .withColumn("hour_start", utc_hour("event_time"))
            .select("event_id", *self._KEY, "action", ring_day("event_time"))
        )
        new_events, _ = self.ledger.admit(valid_events, batch_id)
        batch_counts = new_events.groupBy(*self._KEY).agg(
            *action_counts(*self._COUNTED)
        )
        combined = batch_counts.unionByName(
            self.totals.look_up(batch_counts.select(*self._KEY))
        )
        sums = (F.sum(f"{action}s").alias(f"{action}s") for action in self._COUNTED)
        self.totals.upsert(
            combined.groupBy(*self._KEY).agg(*sums), batch_label(batch_id)
        )

    def result(self) -> DataFrame:
        return self.totals.read().withColumn(
            "click_rate", try_divide("clicks", "views")
        )


class ClickAttribution:
    """Attributes each click to a view, and reattributes it if a better match arrives late."""

    def __init__(self, spark: SparkSession, out_dir: str, window: timedelta):
        self.window = window
        self.ledger = EventLedger(spark, f"{out_dir}/views_and_clicks", "ring_day")
        schema = "click_id bigint, view_id bigint, source string, slot int, delay_seconds double"
        self.clicks = VersionedTable(
            spark, f"{out_dir}/attributed_clicks", schema, ["click_id"]
        )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        if self.clicks.has(batch_label(batch_id)):
            return
        valid_events = drop_null_events(events, "candidate_id", "event_time").filter(
            "action IN ('view', 'click')"
        )
        columns = (
            "event_id",
            *timelines.IMPRESSION_KEY,
            "action",
            "source",
            "slot",
            "event_time",
        )
        new_events, days = self.ledger.admit(
            valid_events.select(*columns, ring_day("event_time")), batch_id
        )
        # Look ahead for clicks that new views may match, then back for those clicks' views.
        window_days = math.ceil(self.window / DAY)
        click_days = _expand_ring_days(days, range(window_days + 1))
        in_window = self.ledger.read(
            new_events, _expand_ring_days(click_days, range(-window_days, 1))
        )
        in_window = in_window.filter(
            expr("action = 'view'") | col("ring_day").isin(list(click_days))
        )
        affected = spread_join(
            in_window, new_events, timelines.IMPRESSION_KEY, "left_semi"
        )
        self.clicks.upsert(
            timelines.attribute_clicks(affected, self.window), batch_label(batch_id)
        )

    def result(self) -> DataFrame:
        return self.clicks.read()


class ListeningSessions:
    """Sessionizes events incrementally, creating, extending or merging stored sessions."""

    def __init__(self, spark: SparkSession, out_dir: str, gap: timedelta):
        self.gap = gap
        self.ledger = EventLedger(spark, f"{out_dir}/session_events", "ring_day")
        # A session's end time never decreases, so a batch can safely skip sessions that ended
        # more than one session gap before its first event.
        self.sessions = VersionedTable(
            spark,
            f"{out_dir}/sessions",
            timelines.SESSION_SCHEMA,
            ["user_id", "started_at"],
            cluster=period_index("ended_at", DAY),
        )

    def __call__(self, events: DataFrame, batch_id: int) -> None:
        if self.sessions.has(batch_label(batch_id)):
            return
        valid_events = drop_null_events(events, "user_id", "event_time").select(
            *("event_id", "user_id", "action", "source", "event_time"),
            expr(PLAY_SECONDS_EXPR).alias("play_seconds"),
            ring_day("event_time"),
        )
        new_events, _ = self.ledger.admit(valid_events, batch_id)
        first_day = new_events.agg(F.min(period_index("event_time", DAY))).first()[0]
        if first_day is None:
            return
        cluster_filter = col(CLUSTER_COLUMN) >= first_day - math.ceil(self.gap / DAY)
        existing = self.sessions.read(new_events.select("user_id"), cluster_filter)
        merged = timelines.merge_sessions(
            existing, timelines.build_partial_sessions(new_events, self.gap), self.gap
        )
        # Upsert each session by its start time and delete the stored sessions merged into it.
        keys = expr("explode(array_union(array(started_at), absorbed))")
        changes = merged.withColumn("key", keys).withColumns(
            {REMOVED_COLUMN: expr("key <> started_at"), "started_at": col("key")}
        )
        self.sessions.upsert(changes, batch_label(batch_id))

    def result(self) -> DataFrame:
        return self.sessions.read().withColumn(
            "first_source", col("first_source.source")
        )


def _expand_ring_days(days: Iterable[int], offsets: range) -> set[int]:
    return {(day + offset) % RING_DAYS for day in days for offset in offsets}
