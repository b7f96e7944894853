"""Daily run steps and the layout of their output directory.

snapshots/product=<name>/run_date=<day>/    all blended scores, uncapped
serving/                                    published lists, as a versioned table
progress/run_date=<day>/                    products completed by a resumable run
reports/<name>/run_date=<day>/              validation issues, key collisions, rejected input
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from medley.config import (
    VALIDATION_ISSUE_SCHEMA,
    Blend,
    ConfigurationError,
    Model,
    Product,
    validate_products,
    get_valid_products,
)
from medley.defaults import LIFETIME, LIST_CAP
from medley.functions.times import to_utc_date
from medley.operators import serving
from medley.operators.joins import spread_join
from medley.operators.ownership import find_key_collisions, with_store_key
from medley.operators.partitioning import sized_shuffle_partitions, union_all
from medley.sources.files import Folder
from medley.sources.frames import small_frame
from medley.sources.snapshots import RANKED_SCHEMA, SnapshotId, SnapshotStore
from medley.sources.store import ConnectionFactory, send_updates
from medley.sources.stored import open_serving_table
from medley.sources.tables import Tables
from medley.sources.versioned import REMOVED_COLUMN, VersionedTable
from medley.sources.workspace import save, stage
from medley.store_sync import guard_live_store

log = logging.getLogger(__name__)

_PROGRESS_SCHEMA = "product string, attempt int, lists bigint, snapshot_rows bigint, publishable_rows bigint"


class DailyRun:
    """Blends, snapshots and publishes the recommendation lists for one run date.

    ``cap`` is the maximum number of candidates per published list, or None for no limit.
    The serving table in ``out_dir`` is initialized from the serving data in ``tables``.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        run_at: datetime,
        cap: int | None = LIST_CAP,
        lifetime: timedelta = LIFETIME,
        tables: Tables | None = None,
    ):
        if cap is not None and cap < 1:
            raise ConfigurationError(f"a cap of {cap} would empty every list")
        if lifetime <= timedelta(0):
            raise ConfigurationError(
                f"a lifetime of {lifetime} would expire every list at once"
            )
        self.spark = spark
        self.out_dir = out_dir
        self.run_at = run_at
        self.run_date = to_utc_date(run_at)
        self.cap = cap
        self.lifetime = lifetime
        self.snapshots = SnapshotStore(spark, f"{out_dir}/snapshots")
        self._ranked = SnapshotStore(spark, self.snapshots.root, RANKED_SCHEMA)
        self.serving = (
            tables.serving_in(out_dir) if tables else open_serving_table(spark, out_dir)
        )

    def check(
        self, blends: Sequence[Blend], models: Sequence[Model], strict: bool = False
    ) -> None:
        """Validate the products and write a report. If ``strict``, raise on any issue."""
        issues = validate_products(blends, models)
        self.report(
            "problems", small_frame(self.spark, issues, VALIDATION_ISSUE_SCHEMA)
        )
        if strict and issues:
            raise ConfigurationError(
                ", ".join(f"{i.subject}: {i.problem}" for i in issues)
            )
        for blend in filter(lambda b: b.faults, blends):
            log.warning(
                "skipping product %s: %s", blend.product.name, ", ".join(blend.faults)
            )

    def report(self, name: str, df: DataFrame) -> None:
        """Write the named report's partition for this run date."""
        save(df, f"{self.out_dir}/reports/{name}/run_date={self.run_date}")

    def snapshot(self, blended_df: DataFrame, products: Sequence[Product]) -> None:
        """Overwrite this run date's snapshots of ``products`` with their blended scores.

        The ``rank`` column is stored if present, so publishing does not have to recompute it.
        """
        df = with_store_key(blended_df, products).withColumn(
            "run_date", lit(self.run_date)
        )
        store = self._ranked if "rank" in df.columns else self.snapshots
        store.write(df, map(self.snapshot_id, products))

    def snapshot_id(self, product: Product) -> SnapshotId:
        return SnapshotId(product.name, self.run_date)

    def read_snapshots(self, products: Sequence[Product]) -> DataFrame:
        return self.snapshots.read(map(self.snapshot_id, products))

    def publish(
        self,
        products: Sequence[Product],
        connect: ConnectionFactory | None = None,
        snapshots_df: DataFrame | None = None,
        ranked: bool = False,
    ) -> DataFrame:
        """Merge snapshots into the serving table, and into the live store if ``connect`` is set.

        ``snapshots_df`` defaults to this run date's snapshots, which must be complete for all
        ``products`` before anything is published. Returns the updated serving table with ranks and
        a ``published`` flag on the new rows. ``ranked`` skips the row count used to size the
        shuffle, since pre-ranked snapshots leave few lists to shuffle.
        """
        if connect:
            self._guard(connect)
        if snapshots_df is None:
            snapshots_df = self._read_ranked(products)
        list_keys_df = serving.written_lists(snapshots_df)
        row_count = 0 if ranked else snapshots_df.count()
        serving_df = self._merge(
            snapshots_df, list_keys_df, row_count, products, f"publish-{self.run_date}"
        )
        if connect:
            self._send(snapshots_df, products, connect)
        return serving_df

    def publish_changes(
        self, products: Sequence[Product], connect: ConnectionFactory | None = None
    ) -> DataFrame:
        """Publish incrementally, upserting only the keys of ``products``, and return their rows."""
        if connect:
            self._guard(connect)
        snapshots_df = self.read_snapshots(products)
        lists_df = stage(serving.winning_lists(snapshots_df, products, self.cap))
        expiry = lit(self.run_at + self.lifetime)
        upserts_df = lists_df.filter("score > 0").withColumn("expires_at", expiry)
        existing_df = spread_join(
            self.serving.read(),
            lists_df.filter("rank = 1"),
            serving.LIST_KEY,
            "left_semi",
        )
        deletes_df = existing_df.join(
            upserts_df, serving.MEMBER_KEY, "left_anti"
        ).withColumn(REMOVED_COLUMN, lit(True))
        changes_df = (
            upserts_df.drop("rank")
            .withColumn(REMOVED_COLUMN, lit(False))
            .unionByName(deletes_df)
        )
        self.serving.upsert(changes_df, f"publish-{self.run_date}")
        if connect:
            self._send(snapshots_df, products, connect)
        return upserts_df

    def resume(
        self,
        blend_fn: Callable[[Sequence[Blend]], DataFrame],
        blends: Sequence[Blend],
        max_products: int | None = None,
        batch_size: int | None = None,
        connect: ConnectionFactory | None = None,
    ) -> DataFrame:
        """Process the pending products and return the progress table, one row per product.

        ``blend_fn`` computes the blended scores for a batch. Progress is checkpointed every
        ``batch_size`` products: smaller batches lose less work on failure, larger ones share more
        scans. Each attempt processes at most ``max_products``. Once all products are complete, the
        lists are merged into the serving table once; later calls retry the live store write until
        it succeeds.
        """
        if connect:
            self._guard(connect)
        progress_dir = Folder(
            self.spark, f"{self.out_dir}/progress/run_date={self.run_date}"
        )
        progress = VersionedTable(
            self.spark, progress_dir.path, _PROGRESS_SCHEMA, ["product"]
        )
        progress_rows = progress.read().collect()
        attempts = {row.product: row.attempt for row in progress_rows}
        pending = [
            b
            for b in blends
            if b.product.name not in attempts
            or not (b.faults or self.snapshots.is_complete(self.snapshot_id(b.product)))
        ]
        attempt = max(attempts.values(), default=0) + bool(pending)

        to_process = pending[:max_products]
        is_final_attempt = len(to_process) == len(pending)
        new_key_dfs = []
        for batch in batched(to_process, batch_size or max(len(to_process), 1)):
            valid_products = get_valid_products(batch)
            self.snapshot(blend_fn(batch), valid_products)
            list_sizes_df = self._list_sizes(valid_products)
            if is_final_attempt:
                # Materialize the list keys so that publishing need not rescan these snapshots.
                list_sizes_df = stage(list_sizes_df)
                new_key_dfs.append(
                    with_store_key(
                        list_sizes_df.select("product", "item_id"), valid_products
                    )
                )
            stats_df = self._snapshot_sizes(batch, list_sizes_df).withColumn(
                "attempt", lit(attempt)
            )
            progress.upsert(stats_df, f"attempt-{attempt}")

        if is_final_attempt:
            label = f"publish-{self.run_date}-attempt-{attempt}"
            products = get_valid_products(blends)
            if not self.serving.has(label):
                previous_df = self._read_ranked(
                    get_valid_products(b for b in blends if b not in to_process)
                )
                list_keys_df = union_all(
                    [serving.written_lists(previous_df), *new_key_dfs]
                )
                row_count = sum(row.snapshot_rows for row in progress_rows)
                self._merge(
                    self._read_ranked(products),
                    list_keys_df,
                    row_count,
                    products,
                    label,
                )
            if connect and not progress_dir.exists(f"_sent-{label}"):
                self._send(self.read_snapshots(products), products, connect)
                progress_dir.touch(f"_sent-{label}")
        return progress.read()

    def _read_ranked(self, products: Sequence[Product]) -> DataFrame:
        return self._ranked.read(map(self.snapshot_id, products))

    def _guard(self, connect: ConnectionFactory) -> None:
        guard_live_store(connect, self.run_at + self.lifetime)
        if self.cap is None:
            raise ConfigurationError(
                "a list goes to the store in one piece and needs a cap"
            )

    def _merge(
        self,
        snapshots_df: DataFrame,
        list_keys_df: DataFrame,
        max_shuffle_rows: int,
        products: Sequence[Product],
        label: str,
    ) -> DataFrame:
        """Merge snapshots into the serving table.

        ``list_keys_df`` identifies the snapshots' lists; computing it shuffles at most
        ``max_shuffle_rows`` rows.
        """
        with sized_shuffle_partitions(self.spark, max_shuffle_rows):
            list_keys_df = stage(list_keys_df)
        with sized_shuffle_partitions(
            self.spark, self.serving.most_rows() + list_keys_df.count()
        ):
            if len(products) > 1:
                self.report("shared_keys", find_key_collisions(list_keys_df, products))
            serving_df = self.serving.read()
            merged_df = serving.publish_lists(
                serving_df,
                snapshots_df,
                list_keys_df,
                products,
                self.run_at,
                self.cap,
                self.lifetime,
            )
            return self.serving.replace(merged_df, label)

    def _send(
        self,
        snapshots_df: DataFrame,
        products: Sequence[Product],
        connect: ConnectionFactory,
    ) -> None:
        aggregate_fn = partial(serving.positive_lists, keys=serving.LIST_KEY)
        lists_df = serving.winning_lists(
            snapshots_df, products, self.cap, per_key=aggregate_fn
        )
        updates_df = lists_df.withColumn("replaces", lit(True))
        with sized_shuffle_partitions(self.spark, snapshots_df.count()):
            sent_count = send_updates(updates_df, connect, self.run_at + self.lifetime)
        log.info("sent %d keys to the store", sent_count)

    def _list_sizes(self, products: Sequence[Product]) -> DataFrame:
        grouped = self.read_snapshots(products).groupBy("product", "item_id")
        return grouped.agg(
            expr("count(*) AS members"), expr("count_if(score > 0) AS positive")
        )

    def _snapshot_sizes(
        self, blends: Sequence[Blend], list_sizes_df: DataFrame
    ) -> DataFrame:
        publishable_sql = (
            "positive" if self.cap is None else f"least(positive, {self.cap})"
        )
        stats_df = list_sizes_df.groupBy("product").agg(
            expr("count(*) AS lists"),
            expr("sum(members) AS snapshot_rows"),
            expr(f"sum({publishable_sql}) AS publishable_rows"),
        )
        products_df = small_frame(
            self.spark, [[b.product.name] for b in blends], "product string"
        )
        return products_df.join(stats_df, "product", "left").fillna(0)
