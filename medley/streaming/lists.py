"""Streaming updates to ranked lists. Each capped list is one row, so it is replaced atomically."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medley.config import Blend
from medley.functions.times import after_midnight
from medley.operators import text_snapshots
from medley.operators.blend import blend_catalog_scores, get_catalog_scores
from medley.operators.joins import spread_join
from medley.operators.ranking import top_k
from medley.operators.scores import PAIR_KEY
from medley.operators.serving import LIST_KEY, live, positive_lists
from medley.sources.files import Folder
from medley.sources.versioned import VersionedTable, key_bucket
from medley.sources.workspace import save, stage
from medley.streaming.runner import batch_label

_MEMBERS_SCHEMA = "members array<struct<candidate_id: string, score: double>>"
_SCORE_KEY = [*PAIR_KEY, "model_id", "entity_class"]
_SCORES_SCHEMA = "item_id string, candidate_id string, model_id bigint, entity_class string, score double"


class BlendRefresh:
    """Batch handler that incrementally updates one product's ranked lists from model deliveries.

    Only the pairs in a batch are re-blended and merged into the stored lists, so a hot item that
    appears in every batch costs only its new rows. The exception is a full list in which a score
    drops to the cutoff or below: a previously truncated candidate may then qualify, so the list is
    rebuilt from the item's stored scores. Only the highest score per model and pair is stored.
    """

    def __init__(self, out_dir: str, catalog: DataFrame, blend: Blend, cap: int):
        self.catalog = catalog
        self.blend = blend
        self.cap = cap
        spark = catalog.sparkSession
        item_bucket = key_bucket("item_id")
        self.scores = VersionedTable(
            spark,
            f"{out_dir}/best_scores",
            _SCORES_SCHEMA,
            _SCORE_KEY,
            cluster=item_bucket,
        )
        self.lists = VersionedTable(
            spark,
            f"{out_dir}/lists",
            f"item_id string, {_MEMBERS_SCHEMA}",
            ["item_id"],
            cluster=item_bucket,
        )

    def __call__(self, deliveries: DataFrame, batch_id: int) -> None:
        if self.lists.has(batch_label(batch_id)):
            return
        scores = stage(get_catalog_scores(deliveries, self.catalog, [self.blend]))
        if batch_id:
            existing = self.scores.look_up(scores.select(*PAIR_KEY))
            ranking_input = scores.unionByName(existing).groupBy(*_SCORE_KEY)
            scores = stage(ranking_input.agg(F.max("score").alias("score")))
        # A replayed batch upserts its scores again, which leaves each pair's maximum unchanged.
        self.scores.upsert(scores, batch_label(batch_id))
        candidates = self._merged(scores) if batch_id else self._blended(scores)
        # Rank before filtering by score, so an item that lost its last member gets an empty list.
        ranking_input = top_k(candidates, ["item_id"], self.cap)
        self.lists.upsert(
            positive_lists(ranking_input, ["item_id"]), batch_label(batch_id)
        )

    def result(self) -> DataFrame:
        """Return the stored lists as (item_id, candidate_id, score, rank) rows."""
        return _explode_ranked_members(self.lists.read(), "item_id")

    def _blended(self, scores: DataFrame) -> DataFrame:
        return blend_catalog_scores(scores, [self.blend]).drop("product")

    def _merged(self, scores: DataFrame) -> DataFrame:
        """Return the candidates for a batch's items, given all models' scores for its pairs."""
        updates = self._blended(scores)
        existing = self.lists.look_up(scores.select("item_id")).selectExpr(
            "item_id",
            f"get(members, {self.cap - 1}).score AS bottom",
            "inline(members) AS (candidate_id, old_score)",
        )
        merged = stage(
            updates.join(existing, PAIR_KEY, "full").selectExpr(
                *PAIR_KEY,
                "score < old_score AND score <= bottom AS has_sunk",
                "coalesce(score, old_score) AS score",
            )
        )
        items_to_rebuild = merged.filter("has_sunk").select("item_id")
        merged = merged.drop("has_sunk")
        if items_to_rebuild.isEmpty():
            return merged
        items_to_rebuild = stage(items_to_rebuild.distinct())
        rebuilt = self._blended(self.scores.look_up(items_to_rebuild))
        return spread_join(
            merged, items_to_rebuild, ["item_id"], "left_anti"
        ).unionByName(rebuilt)


class SnapshotPublisher:
    """Batch handler that upserts serving lists from text snapshot lines.

    Each key stores the run date and line number of its source line, even if that line left the
    list empty, so a late-arriving older line can neither overwrite nor restore the list.
    """

    def __init__(
        self, spark: SparkSession, out_dir: str, cap: int, lifetime: timedelta
    ):
        self.cap = cap
        self.lifetime = lifetime
        self.quarantine = f"{out_dir}/quarantine"
        schema = f"store_key string, run_date date, line_no bigint, {_MEMBERS_SCHEMA}"
        self.lists = VersionedTable(
            spark,
            f"{out_dir}/serving_lists",
            schema,
            LIST_KEY,
            cluster=key_bucket(*LIST_KEY),
        )

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        if self.lists.has(batch_label(batch_id)):
            return
        quarantine = Folder(
            lines.sparkSession, f"{self.quarantine}/batch_no={batch_id}"
        )
        if quarantine.newest_version() is None:
            save(text_snapshots.rejected_lines(lines), quarantine.path)
        parsed = text_snapshots.drop_empty_lists(
            text_snapshots.parse_snapshot_lines(lines)
        )
        incoming = stage(text_snapshots.get_latest_lists(parsed, LIST_KEY))
        existing = self.lists.look_up(incoming.select("store_key"))
        existing = existing.selectExpr("store_key", "struct(run_date, line_no) AS held")
        updates = incoming.join(existing, "store_key", "left")
        updates = updates.filter("held IS NULL OR struct(run_date, line_no) > held")
        self.lists.upsert(
            text_snapshots.to_list_updates(updates, self.cap), batch_label(batch_id)
        )

    def result(self, as_of: datetime) -> DataFrame:
        """Return the serving rows that are live at ``as_of``, with rank and expiry time."""
        expires_at = after_midnight("run_date", self.lifetime)
        lists = self.lists.read().withColumn("expires_at", expires_at)
        return _explode_ranked_members(live(lists, as_of), "store_key", "expires_at")


def _explode_ranked_members(lists: DataFrame, key: str, *extra_cols: str) -> DataFrame:
    members = lists.selectExpr(
        key, *extra_cols, "posexplode(members) AS (place, member)"
    )
    return members.selectExpr(key, "member.*", "place + 1 AS rank", *extra_cols)
