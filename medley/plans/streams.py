"""Streaming jobs. Each processes all available input, stops, and returns its output table.

When rerun with the same ``out_dir``, a job resumes from its checkpoint, even after a failure, and
processes only new data. Results are independent of arrival order and batch size. ``batches`` is
the number of micro-batches that a single-file table is split into.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from medley.config import get_blend_by_name
from medley.defaults import LIFETIME, LIST_CAP, MAIN_PRODUCT, RUN_AT
from medley.sources.tables import Tables
from medley.sources.workspace import output_dir
from medley.streaming.feedback import (
    ClickAttribution,
    FeedbackIngestor,
    HourlyFeedback,
    ListeningSessions,
)
from medley.streaming.lists import BlendRefresh, SnapshotPublisher
from medley.streaming.runner import BatchHandler, drain, table_stream

_BATCHES = 3
_LATE_AFTER = timedelta(hours=2)
_HALF_HOUR = timedelta(minutes=30)


def stream_blend_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = _BATCHES,
    product: str = MAIN_PRODUCT,
    cap: int = LIST_CAP,
) -> DataFrame:
    """Update a product's lists as scores arrive, instead of once a day.

    Each batch replaces the stored lists of the affected items. The final lists match the
    product's rows in ``top_candidates_per_item``.
    """
    tables = Tables(spark, data_dir)
    job_dir = f"{output_dir(spark, out_dir)}/blend_refresh"
    refresh = BlendRefresh(
        job_dir, tables.catalog, get_blend_by_name(tables.blends, product), cap
    )
    _process_backlog(tables, "model_scores", refresh, job_dir, batches)
    return refresh.result()


def stream_publish_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = _BATCHES,
    run_at: datetime = RUN_AT,
    cap: int = LIST_CAP,
    lifetime: timedelta = LIFETIME,
) -> DataFrame:
    """Publish text snapshot lines as they arrive, or replay them all to rebuild the lists.

    Each key keeps its latest non-empty line and expires ``lifetime`` after that line's run date.
    Malformed lines are quarantined. Returns the rows that have not expired as of ``run_at``.
    """
    job_dir = f"{output_dir(spark, out_dir)}/snapshot_publisher"
    publisher = SnapshotPublisher(spark, job_dir, cap, lifetime)
    _process_backlog(
        Tables(spark, data_dir), "snapshot_lines", publisher, job_dir, batches
    )
    return publisher.result(run_at)


def stream_feedback_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = _BATCHES,
    late_after: timedelta = _LATE_AFTER,
) -> DataFrame:
    """Ingest raw feedback into a validated, deduplicated table of events by day.

    Events with a missing or future timestamp, an unknown action or a missing id are quarantined.
    Returns each event's validation result, its date, and whether it arrived late.
    """
    job_dir = f"{output_dir(spark, out_dir)}/feedback_intake"
    ingestor = FeedbackIngestor(spark, job_dir, late_after)
    _process_backlog(
        Tables(spark, data_dir), "feedback_log", ingestor, job_dir, batches
    )
    return ingestor.result().select("event_id", "verdict", "event_day", "late")


def stream_hourly_feedback(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = _BATCHES,
    late_after: timedelta = _LATE_AFTER,
) -> DataFrame:
    """Aggregate hourly views, clicks and purchases per experiment and source.

    The counts help detect an underperforming arm early. An event is dropped only if the collector
    received it more than ``late_after`` after its event time.
    """
    job_dir = f"{output_dir(spark, out_dir)}/hourly_feedback"
    aggregator = HourlyFeedback(spark, job_dir, late_after)
    _process_backlog(
        Tables(spark, data_dir), "feedback_log", aggregator, job_dir, batches
    )
    return aggregator.result()


def stream_click_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = _BATCHES,
    window: timedelta = _HALF_HOUR,
) -> DataFrame:
    """Attribute each click to the source and slot in which its candidate was last viewed.

    Uses the latest view in the same request, at most ``window`` before the click. A late-arriving
    view is still matched; until it arrives, the click's attribution columns are null.
    """
    job_dir = f"{output_dir(spark, out_dir)}/click_attribution"
    attribution = ClickAttribution(spark, job_dir, window)
    _process_backlog(
        Tables(spark, data_dir), "feedback_log", attribution, job_dir, batches
    )
    return attribution.result()


def stream_listening_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = _BATCHES,
    gap: timedelta = _HALF_HOUR,
) -> DataFrame:
    """Maintain listening sessions, which end when a user is inactive for longer than ``gap``.

    Each session has its time range, event and click counts, listening time and first source. Late
    events may extend a session or merge two sessions.
    """
    job_dir = f"{output_dir(spark, out_dir)}/listening_sessions"
    sessions = ListeningSessions(spark, job_dir, gap)
    _process_backlog(
        Tables(spark, data_dir), "feedback_log", sessions, job_dir, batches
    )
    return sessions.result()


def _process_backlog(
    tables: Tables, table_name: str, handler: BatchHandler, job_dir: str, batches: int
) -> None:
    drain(
        table_stream(tables, table_name, f"{job_dir}/inbox", batches),
        handler,
        f"{job_dir}/checkpoint",
    )
