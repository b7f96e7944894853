"""Migrate text snapshots from earlier runs and analyze how lists change over time.

If ``snapshot_dir`` is set, a job reads the typed snapshots in that folder instead of text lines.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from medley.defaults import LIFETIME, RUN_AT
from medley.functions.times import DAY, to_utc_date
from medley.operators import history
from medley.operators.text_snapshots import (
    explode_list_members,
    get_latest_lists,
    rejected_lines,
    snapshot_lists,
)
from medley.plans.shared import snapshot_history
from medley.sources.files import Folder
from medley.sources.frames import small_frame
from medley.sources.retention import find_stale_folders
from medley.sources.snapshots import IMPORTED_SCHEMA, SnapshotId, SnapshotStore
from medley.sources.tables import Tables
from medley.sources.workspace import output_dir, save, stage


def import_text_snapshots(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Convert text snapshots from earlier runs to Parquet, partitioned by product and run date.

    Malformed lines are written to ``rejected_lines``. Duplicate keys within a partition keep the
    last list, and duplicate ids within a list keep the highest score. Returns the stored rows with
    their ranks.
    """
    lines = Tables(spark, data_dir)["snapshot_lines"]
    out_dir = output_dir(spark, out_dir)
    save(rejected_lines(lines), f"{out_dir}/rejected_lines")
    partitions = lines.select("product", to_date("run_day", "yyyyMMdd")).distinct()
    snapshots = [SnapshotId(*partition) for partition in partitions.collect()]
    store = SnapshotStore(spark, f"{out_dir}/imported_snapshots", IMPORTED_SCHEMA)
    store.write(explode_list_members(snapshot_lists(lines)), snapshots)
    return store.read(snapshots).select(
        "product", "run_date", "store_key", "line_no", "candidate_id", "score", "rank"
    )


def latest_list_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest non-empty list for each key across all text snapshots, without truncation.

    The latest run date is selected, with ties broken by the last line written. ``versions`` counts
    the key's lists across all products and dates.
    """
    lists = snapshot_lists(Tables(spark, data_dir)["snapshot_lines"])
    return explode_list_members(get_latest_lists(lists, ["store_key"])).select(
        "store_key", "candidate_id", "product", "run_date", "score", "rank", "versions"
    )


def snapshot_churn(
    spark: SparkSession, data_dir: str, *, snapshot_dir: str | None = None
) -> DataFrame:
    """Measure list churn per product, since a sudden spike suggests a broken input.

    Compares each snapshot with the product's previous one, using positive scores only. Reports
    added, removed and retained keys and, for retained keys, top candidate changes, added and
    removed members, and the mean Jaccard similarity.
    """
    return history.compute_daily_churn(
        snapshot_history(Tables(spark, data_dir), snapshot_dir)
    )


def member_history(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Collapse snapshots into validity intervals for point-in-time queries on list membership.

    Each row covers one continuous period of a candidate's membership, with its best rank.
    ``valid_to`` is the date of the first snapshot without the candidate, or null if it is still a
    member. The result is saved as ``member_history``.
    """
    snapshots = snapshot_history(Tables(spark, data_dir), snapshot_dir)
    intervals = history.membership_intervals(snapshots)
    return save(intervals, f"{output_dir(spark, out_dir)}/member_history")


def trace_views_to_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    unpublished_from: date = to_utc_date(RUN_AT) - DAY,
    lifetime: timedelta = LIFETIME,
) -> DataFrame:
    """Match each logged view to the daily run that produced its list, for feedback attribution.

    A view is matched to its key's latest list as of the view's UTC date, among text snapshots
    before ``unpublished_from``. ``status`` is no_list, expired, listed or not_listed; listed views
    include the candidate's score and rank. ``clicked`` indicates whether the candidate was clicked
    in the same request.
    """
    tables = Tables(spark, data_dir)
    lines = tables["snapshot_lines"].filter(f"run_day < '{unpublished_from:%Y%m%d}'")
    lists = stage(snapshot_lists(lines))
    return history.match_views_to_snapshots(
        tables["feedback_log"], lists, tables.products, lifetime.days
    )


def report_dead_storage(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    today: date = to_utc_date(RUN_AT),
    keep: timedelta = LIFETIME,
    quiet_for: timedelta = DAY,
) -> DataFrame:
    """List stale folders from reruns, crashes and old runs that a retention policy can delete.

    Scans the snapshots and the serving table under ``out_dir``, which defaults to ``data_dir``.
    A folder is ``superseded`` if a later complete version exists, ``aged`` if its run date is at
    least ``keep`` before ``today`` and is not the product's latest, or ``abandoned`` if it is
    incomplete and unmodified for at least ``quiet_for``. Nothing is deleted. Returns each path with
    its ``verdict`` and size in bytes.
    """
    stale_folders = find_stale_folders(
        spark, out_dir or data_dir, today - keep, datetime.now(UTC) - quiet_for
    )
    rows = [
        (path, reason, Folder(spark, path).size()) for path, reason in stale_folders
    ]
    return small_frame(spark, rows, "path string, verdict string, bytes bigint")
