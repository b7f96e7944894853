"""The daily pipeline, from model scores to published lists."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from medley.config import Blend, Product, get_blend_by_name, get_valid_products
from medley.daily_run import DailyRun
from medley.defaults import LIFETIME, LIST_CAP, MAIN_PRODUCT, RUN_AT
from medley.functions.times import DAY, to_utc_date
from medley.operators import serving
from medley.operators.blend import (
    blend,
    blend_as_of,
    blend_staged,
    truncate_long_lists,
    plan_item_layout,
)
from medley.operators.ownership import with_store_key
from medley.operators.partitioning import transform_per_list, sized_shuffle_partitions
from medley.operators.store_lookup import blend_keys, lookup_lists
from medley.sources.catalog_files import read_catalog_folder, write_catalog_folder
from medley.sources.file_store import FileStore
from medley.sources.frames import small_frame
from medley.sources.snapshots import OPEN_SNAPSHOTS, SnapshotId, SnapshotStore
from medley.sources.store import ConnectionFactory, fetch_keys, fetch_members
from medley.sources.tables import Tables
from medley.sources.workspace import output_dir, stage

log = logging.getLogger(__name__)

# Maximum number of days to backfill in one pass over the scores.
_DAYS_PER_PASS = 7


def run_all_products(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    id_files: Mapping[str, str] | None = None,
    run_at: datetime = RUN_AT,
    cap: int | None = LIST_CAP,
    lifetime: timedelta = LIFETIME,
    strict: bool = False,
    connect: ConnectionFactory | None = None,
) -> DataFrame:
    """Blend the model scores and publish the day's lists for all products.

    Invalid products are reported and skipped; with ``strict``, any product issue fails the run.
    Valid products are blended into dated snapshots, and each key is overwritten with its list's
    top positive scores. If two products write the same key, the last write wins and the collision
    is reported. Items come from catalog_lines, or from ``id_files`` (one text file per entity
    class). Returns the new serving table with ranks. Reruns return the same result.
    """
    tables = Tables(spark, data_dir, id_files)
    out_dir = output_dir(spark, out_dir)
    run = DailyRun(spark, out_dir, run_at, cap, lifetime, tables)
    run.check(tables.blends, tables.models, strict)
    products = get_valid_products(tables.blends)
    blended = blend(tables["model_scores"], tables.catalog, tables.blends, ranked=True)
    run.snapshot(blended, products)
    return run.publish(products, connect, ranked=True).drop("published")


def continue_run(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    id_files: Mapping[str, str] | None = None,
    run_at: datetime = RUN_AT,
    cap: int | None = LIST_CAP,
    lifetime: timedelta = LIFETIME,
    max_products: int | None = None,
    products_per_step: int | None = None,
    connect: ConnectionFactory | None = None,
) -> DataFrame:
    """Start or resume the daily run, processing only the remaining work.

    Completed products are skipped and incomplete snapshots are overwritten. Once all products are
    complete, lists are published, including to a live store if ``connect`` is given. Returns the
    run record: for each product, the attempt that completed it and its output counts.
    """
    tables = Tables(spark, data_dir, id_files)
    out_dir = output_dir(spark, out_dir)
    run = DailyRun(spark, out_dir, run_at, cap, lifetime, tables)
    run.check(tables.blends, tables.models)
    blend_fn = partial(blend, tables["model_scores"], tables.catalog, ranked=True)
    return run.resume(blend_fn, tables.blends, max_products, products_per_step, connect)


def run_product_from_store(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    product: str = MAIN_PRODUCT,
    catalog_dir: str | None = None,
    id_files: Mapping[str, str] | None = None,
    run_at: datetime = RUN_AT,
    cap: int | None = LIST_CAP,
    lifetime: timedelta = LIFETIME,
    connect: ConnectionFactory | None = None,
) -> DataFrame:
    """Blend and publish one product from its model lists in the key-value store.

    Items come from ``id_files`` or from the files in ``catalog_dir``, which by default are generated
    from the catalog_lines table. Model lists come from the store_dump table or, with ``connect``,
    from a live store that also receives the result. Malformed members are reported, and an unknown
    product raises an error. Other served keys are unchanged. Returns the published rows with ranks.
    """
    tables = Tables(spark, data_dir, id_files)
    product_blend = get_blend_by_name(tables.blends, product)
    run = DailyRun(spark, output_dir(spark, out_dir), run_at, cap, lifetime, tables)
    if product_blend.faults:
        log.warning(
            "product %s gets no lists: %s", product, ", ".join(product_blend.faults)
        )
    if catalog_dir is None and not id_files:
        lines = tables["catalog_lines"].filter(
            col("entity_class") == product_blend.product.entity_class
        )
        catalog_dir = write_catalog_folder(lines, f"{run.out_dir}/catalog_files")
    catalog = tables.catalog if id_files else read_catalog_folder(spark, catalog_dir)

    products = get_valid_products([product_blend])
    run.snapshot(
        _blend_from_store(run, tables, catalog, connect, [product_blend]), products
    )
    return run.publish_changes(products, connect)


def run_between_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    id_files: Mapping[str, str] | None = None,
    run_at: datetime = RUN_AT,
    cap: int = LIST_CAP,
    lifetime: timedelta = LIFETIME,
    connect_models: ConnectionFactory | None = None,
    connect: ConnectionFactory | None = None,
) -> DataFrame:
    """Blend all products from the model store into the serving store as a resumable run.

    Each key is replaced atomically, and a retry after a failure republishes the stored snapshots
    without reblending. Without ``connect_models``, the store_dump table is read. Without
    ``connect``, this is a dry run against a copy of the served lists under ``serving_store``.
    Returns the serving store's resulting contents for currently or previously served keys, with ranks.
    """
    tables = Tables(spark, data_dir, id_files)
    run = DailyRun(spark, output_dir(spark, out_dir), run_at, cap, lifetime, tables)
    run.check(tables.blends, tables.models)
    if connect is None:
        initial_state = serving.to_store_state(tables.served, run_at)
        connect = FileStore(spark, f"{run.out_dir}/serving_store").start_from_members(
            initial_state
        )
    blend_fn = partial(_blend_from_store, run, tables, tables.catalog, connect_models)
    run.resume(blend_fn, tables.blends, connect=connect)
    return serving.with_ranks(
        fetch_members(run.serving.ever_held(*serving.LIST_KEY), connect)
    )


def publish_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
    product: str = MAIN_PRODUCT,
    run_day: date = to_utc_date(RUN_AT),
    run_at: datetime = RUN_AT,
    cap: int | None = LIST_CAP,
    lifetime: timedelta = LIFETIME,
    connect: ConnectionFactory | None = None,
) -> DataFrame:
    """Publish a stored snapshot after review, without reblending.

    Reads the product's snapshot for ``run_day`` from ``snapshot_dir``, or from ``out_dir`` by default.
    Scores, catalog and weights are not read. A missing or incomplete snapshot is reported and
    overwrites nothing. Returns the serving table as of ``run_at``, with ranks; ``published``
    flags the snapshot's rows.
    """
    tables = Tables(spark, data_dir)
    run = DailyRun(spark, output_dir(spark, out_dir), run_at, cap, lifetime, tables)
    store = SnapshotStore(spark, snapshot_dir) if snapshot_dir else run.snapshots
    snapshot_ids = [SnapshotId(product, run_day)]
    if not store.is_complete(*snapshot_ids):
        log.error(
            "no complete snapshot of %s for %s in %s", product, run_day, store.root
        )
        run.report(
            "missing_snapshots",
            small_frame(spark, snapshot_ids, "product string, run_day date"),
        )
        snapshot_ids = []
    # The snapshot already contains its store keys, so only the product name is needed.
    return run.publish([Product(product, "", "")], connect, store.read(snapshot_ids))


def write_daily_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    run_at: datetime = RUN_AT,
) -> DataFrame:
    """Snapshot the day's blends without publishing them, so that they can be reviewed first.

    Snapshots include all scores, even non-positive ones. Returns a summary of each list read back
    from the snapshots: its key, size and top candidate.
    """
    tables = Tables(spark, data_dir)
    run = DailyRun(spark, output_dir(spark, out_dir), run_at)
    products = get_valid_products(tables.blends)
    run.snapshot(blend(tables["model_scores"], tables.catalog, tables.blends), products)
    top_candidate_expr = "min(struct(-score AS cost, candidate_id))"

    def summarize_lists(lists: DataFrame) -> DataFrame:
        return lists.groupBy("item_id", "product", "run_date", "store_key").agg(
            expr("count(*) AS members"),
            expr("count_if(score > 0) AS positive_members"),
            expr(f"{top_candidate_expr}.candidate_id AS best_candidate"),
            expr("max(score) AS best_score"),
        )

    return transform_per_list(
        run.read_snapshots(products), "item_id", summarize_lists
    ).select(
        *("product", "run_date", "item_id", "store_key"),
        *("members", "positive_members", "best_candidate", "best_score"),
    )


def backfill_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    first_day: date = to_utc_date(RUN_AT) - 6 * DAY,
    last_day: date = to_utc_date(RUN_AT) - 4 * DAY,
) -> DataFrame:
    """Backfill snapshots from ``first_day`` to ``last_day``, inclusive.

    Each day is blended from the scores loaded before it began, using the current catalog and
    weights. Nothing is published. Returns the size and score sum of each non-empty snapshot.
    """
    tables = Tables(spark, data_dir)
    store = SnapshotStore(spark, f"{output_dir(spark, out_dir)}/snapshots")
    all_days = [first_day + n * DAY for n in range((last_day - first_day).days + 1)]
    products = get_valid_products(tables.blends)
    written_ids = []
    num_active_blends = sum(bool(b.contributing) for b in tables.blends)
    max_open_days = max(1, OPEN_SNAPSHOTS // max(1, num_active_blends))
    for days in batched(all_days, min(_DAYS_PER_PASS, max_open_days)):
        blended = blend_as_of(
            tables["model_scores"], tables.catalog, tables.blends, days
        )
        snapshot_ids = [
            SnapshotId(product.name, day) for product in products for day in days
        ]
        store.write(with_store_key(blended, tables.products), snapshot_ids)
        written_ids += snapshot_ids
    snapshots = store.read(written_ids)
    summary = snapshots.groupBy("product", "run_date").agg(
        expr("count(DISTINCT item_id) AS lists"),
        expr("count(*) AS members"),
        expr("count_if(score > 0) AS positive_members"),
        expr("sum(score) AS score_sum"),
    )
    with sized_shuffle_partitions(spark, snapshots.count()):
        return stage(summary)


def publish_change_report(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    cap: int | None = LIST_CAP,
) -> DataFrame:
    """Dry-run the daily publish to catch a run that would change too many lists.

    Returns one row per key: whether it would be created, replaced, deleted or kept, its old, new
    and shared member counts, and whether its top candidate would change. Nothing is published.
    """
    tables = Tables(spark, data_dir)
    scores = tables["model_scores"]
    layout = plan_item_layout(scores, tables.blends)
    blended = stage(blend(scores, tables.catalog, tables.blends, layout=layout))
    blended, num_rows = truncate_long_lists(blended, layout, tables.blends, cap)
    keyed = with_store_key(blended, tables.products)
    lists = serving.winning_lists(keyed, tables.products, cap, short_rows=num_rows)
    return serving.change_report(serving.live(tables.served, run_at), lists, num_rows)


def _blend_from_store(
    run: DailyRun,
    tables: Tables,
    catalog: DataFrame,
    connect: ConnectionFactory | None,
    blends: Sequence[Blend],
) -> DataFrame:
    """Blend model lists from a live store or its dump, reading it once for all blends."""
    keys = blend_keys(catalog, blends)
    store_entries = (
        stage(fetch_keys(keys, connect)) if connect else tables["store_dump"]
    )
    scores, malformed_members = lookup_lists(keys, store_entries)
    run.report("unreadable_members", malformed_members)
    return blend_staged(scores, blends)
