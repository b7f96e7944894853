"""Publish to, repair and inspect the serving table.

Jobs that take ``out_dir`` use the serving table stored there, which defaults to served_members
until its first write. Jobs that share an ``out_dir`` therefore see each other's changes.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from medley.defaults import LIFETIME, LIST_CAP, MAIN_PRODUCT, RUN_AT
from medley.functions.times import DAY, to_utc_date
from medley.operators import ownership, serving, text_snapshots
from medley.operators.joins import hash_prefixed_join
from medley.operators.partitioning import sized_shuffle_partitions
from medley.plans.shared import served_lists, snapshot_history
from medley.sources import json_lines
from medley.sources.file_store import FileStore
from medley.sources.files import Folder
from medley.sources.recording_store import (
    create_recording_store,
    read_recorded_commands,
)
from medley.sources.store import ConnectionFactory, fetch_members, send_updates
from medley.sources.tables import Tables
from medley.sources.workspace import output_dir, save
from medley.store_sync import guard_live_store, push_table

_UNPUBLISHED_DAY = to_utc_date(RUN_AT) - DAY
_LAST_PUBLISHED_DAY = _UNPUBLISHED_DAY - DAY


def publish_text_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_day: date = _UNPUBLISHED_DAY,
    run_at: datetime = RUN_AT,
    cap: int | None = LIST_CAP,
    lifetime: timedelta = LIFETIME,
) -> DataFrame:
    """Publish a day available only as text snapshots and return the ranked serving table.

    Each key is overwritten with its list's top positively scored members; an empty list only
    refreshes the key's expiry. Malformed lines are quarantined under ``reports``.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir(spark, out_dir)
    lines = tables["snapshot_lines"]
    rejected = text_snapshots.rejected_lines(
        text_snapshots.filter_lines_by_day(lines, run_day)
    )
    save(rejected, f"{out_dir}/reports/rejected_lines/run_date={run_day}")
    table = tables.serving_in(out_dir)
    updates = text_snapshots.get_updates_for_day(lines, run_day, cap)
    table.replace(
        serving.apply_updates(table.read(), updates, run_at, lifetime),
        f"text-{run_day}",
    )
    return serving.with_ranks(table.read())


def export_store_commands(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_day: date = _UNPUBLISHED_DAY,
    run_at: datetime = RUN_AT,
    cap: int | None = LIST_CAP,
    lifetime: timedelta = LIFETIME,
    connect: ConnectionFactory | None = None,
) -> DataFrame:
    """Push a day's text snapshots to a sorted-set store, or perform a dry run.

    Each key gets a delete (unless its list is empty), an add per served member, and an expire.
    Commands are always sent to a recording stub, and the recorded commands are returned. With
    ``connect``, they are then also sent to the live store.
    """
    updates = text_snapshots.get_updates_for_day(
        Tables(spark, data_dir)["snapshot_lines"], run_day, cap
    )
    folder = Folder(
        spark, f"{output_dir(spark, out_dir)}/store_commands/run_date={run_day}"
    )
    with folder.new_version() as recording_path:
        send_updates(
            updates, create_recording_store(spark, recording_path), run_at + lifetime
        )
    if connect:
        guard_live_store(connect, run_at + lifetime)
        send_updates(updates, connect, run_at + lifetime)
    return read_recorded_commands(spark, recording_path)


def roll_back_product(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
    product: str = MAIN_PRODUCT,
    run_day: date = _LAST_PUBLISHED_DAY,
    run_at: datetime = RUN_AT,
    cap: int = LIST_CAP,
    lifetime: timedelta = LIFETIME,
    connect: ConnectionFactory | None = None,
) -> DataFrame:
    """Roll back the lists that a product published on ``run_day``.

    Each affected key is restored to its latest prior list with that list's original expiry, or
    deleted if there is none. Lists are read from ``snapshot_dir`` if set, otherwise from the text
    snapshots. With ``connect``, the store is then synced. Returns the live serving table, with
    ``restored`` marking the restored rows.
    """
    tables = Tables(spark, data_dir)
    history = snapshot_history(tables, snapshot_dir, product)
    table = tables.serving_in(output_dir(spark, out_dir))
    with sized_shuffle_partitions(spark, table.most_rows()):
        rollback = serving.roll_back(
            table.read(), history, run_day, run_at, cap, lifetime
        )
        table.amend(rollback.dropped, f"undo-{run_day}", added=rollback.restored)
    if connect:
        push_table(table, connect, run_at)
    unchanged = rollback.kept.withColumn("restored", lit(False))
    return unchanged.unionByName(rollback.restored.withColumn("restored", lit(True)))


def expire_served_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_at: datetime = RUN_AT,
    notice: timedelta = 7 * DAY,
) -> DataFrame:
    """Evict expired rows from the serving table and report lists that expire soon.

    Returns one row per key with expired and live row counts, the next expiry, and a ``status``:
    expired, no_expiry, expiring (within ``notice``) or live.
    """
    table = Tables(spark, data_dir).serving_in(output_dir(spark, out_dir))
    served = table.read()
    table.replace(serving.live(served, run_at), f"sweep-{to_utc_date(run_at)}")
    return serving.expiry_report(served, run_at, notice)


def purge_delisted(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_at: datetime = RUN_AT,
    connect: ConnectionFactory | None = None,
) -> DataFrame:
    """Delete delisted content from the serving table without waiting for it to expire.

    A row is deleted if its key maps to no product and catalog item (orphan_key), or its candidate
    is no longer in the catalog (delisted_candidate). Deleted rows are returned and saved to
    ``purged``. With ``connect``, the store is then synced as of ``run_at``.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir(spark, out_dir)
    table = tables.serving_in(out_dir)
    flagged = ownership.with_removal_reason(
        table.read(), tables.catalog, tables.products
    )
    with sized_shuffle_partitions(spark, table.most_rows()):
        removed = save(flagged.filter("reason IS NOT NULL"), f"{out_dir}/purged")
        table.amend(removed, "purge")
    if connect:
        push_table(table, connect, run_at)
    return removed.select(*serving.MEMBER_KEY, "reason")


def push_serving_table(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_at: datetime = RUN_AT,
    connect: ConnectionFactory | None = None,
) -> DataFrame:
    """Sync the online store with the live rows of the serving table.

    Only keys that differ are written, and keys that were never served are left untouched. Without
    ``connect``, performs a dry run on a copy of served_members under ``serving_store``. Returns one
    row per key with the ``action`` (create, delete, replace, expire or none) and the size, score
    sum and expiry read back from the store.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir(spark, out_dir)
    table = tables.serving_in(out_dir)

    def summarize_members(members: DataFrame) -> DataFrame:
        return members.groupBy(*serving.LIST_KEY).agg(
            count("*").alias("members"),
            F.sum("score").alias("score_sum"),
            F.max("expires_at").alias("expires_at"),
        )

    with sized_shuffle_partitions(spark, table.most_rows()):
        if connect is None:
            initial_state = serving.to_store_state(tables.served, run_at)
            connect = FileStore(spark, f"{out_dir}/serving_store").start_from_members(
                initial_state
            )
        actions = push_table(table, connect, run_at)
        summaries = fetch_members(actions, connect, per_key=summarize_members)
    return hash_prefixed_join(actions, summaries, serving.LIST_KEY, "left").fillna(0)


def push_repairs_to_store(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
    product: str = MAIN_PRODUCT,
    run_day: date = _LAST_PUBLISHED_DAY,
    run_at: datetime = RUN_AT,
    connect: ConnectionFactory | None = None,
) -> DataFrame:
    """Roll back a product's daily publish, purge delisted rows, then sync the store once.

    The single push ensures that users never see a restored candidate that has since been delisted.
    Returns the report from ``push_serving_table``.
    """
    common_kwargs = {"out_dir": output_dir(spark, out_dir), "run_at": run_at}
    rollback_kwargs = {
        "snapshot_dir": snapshot_dir,
        "product": product,
        "run_day": run_day,
    }
    roll_back_product(spark, data_dir, **common_kwargs, **rollback_kwargs)
    purge_delisted(spark, data_dir, **common_kwargs)
    return push_serving_table(spark, data_dir, **common_kwargs, connect=connect)


def export_json_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Export the live lists as JSON Lines under ``json_lines`` for downstream systems.

    Each line holds a key and all its members in rank order, so a list must fit in a task's memory.
    Returns the data read back from the exported files.
    """
    out_dir = output_dir(spark, out_dir)
    served = Tables(spark, data_dir).serving_in(out_dir).read()
    lists = serving.collect_full_lists(serving.live(served, run_at))
    json_lines.write_lists(lists, f"{out_dir}/json_lines")
    return json_lines.read_lists(spark, f"{out_dir}/json_lines")


def reconcile_store(
    spark: SparkSession, data_dir: str, *, run_day: date = _LAST_PUBLISHED_DAY
) -> DataFrame:
    """Reconcile the serving table with the lists published on ``run_day``.

    For each key in that day's text snapshots, compares positively scored members with the served
    rows and counts them as matching, changed, missing or extra.
    """
    tables = Tables(spark, data_dir)
    lines = text_snapshots.filter_lines_by_day(tables["snapshot_lines"], run_day)
    lists = text_snapshots.get_latest_lists(
        text_snapshots.snapshot_lists(lines), serving.LIST_KEY
    )
    return serving.reconcile(tables.served, text_snapshots.explode_list_members(lists))


def tag_served_sources(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Tag each live served row with its product and item so it can be joined to feedback.

    Rows include their list rank and the ``source`` code that the product logs under. Keys with no
    matching product are dropped.
    """
    tagged = served_lists(Tables(spark, data_dir), run_at)
    return tagged.select(
        "product", "item_id", "candidate_id", "source", "score", "rank"
    )


def output_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find collisions where product key templates generate the same key for different items.

    This happens when one prefix extends another and ids contain underscores. Returns one row per
    product and item that maps to a colliding key; ``wins`` marks the product that runs last.
    """
    tables = Tables(spark, data_dir)
    output_keys = ownership.key_claims(tables.catalog, tables.products)
    return ownership.find_key_collisions(output_keys, tables.products)
