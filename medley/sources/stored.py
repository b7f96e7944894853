"""Persistent tables that jobs maintain across runs under an output directory."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from medley.config import Experiment
from medley.sources.files import Folder
from medley.sources.frames import small_frame
from medley.sources.schemas import TABLE_SCHEMAS
from medley.sources.versioned import VersionedTable
from medley.sources.workspace import save

_SPLIT_SCHEMA = "experiment string, arm_no int, configured_rate string, rate bigint, buckets array<int>"


def open_serving_table(
    spark: SparkSession, out_dir: str, initial: DataFrame | None = None
) -> VersionedTable:
    """Open the table of published lists, which contains ``initial`` until its first write."""
    key = ["store_key", "candidate_id"]
    return VersionedTable(
        spark, f"{out_dir}/serving", TABLE_SCHEMAS["served_members"], key, initial
    )


def open_blend_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Open the table of uncapped blends for all products, maintained by incremental runs."""
    schema = "product string, item_id string, candidate_id string, score double"
    return VersionedTable(
        spark, f"{out_dir}/blend", schema, ["item_id", "candidate_id", "product"]
    )


def open_tastes_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    """Open the user model. ``refreshed_at`` is the end of the period that last updated each row."""
    schema = f"{TABLE_SCHEMAS['user_tastes']}, refreshed_at timestamp"
    return VersionedTable(spark, f"{out_dir}/user_tastes", schema, ["user_id", "genre"])


def save_splits(
    spark: SparkSession, out_dir: str, experiments: Sequence[Experiment]
) -> None:
    """Save the rate and bucket assignments of each experiment arm."""
    rows = [
        (e.name, a.arm_no, a.rate_text, a.rate, a.buckets)
        for e in experiments
        for a in e.arms
    ]
    save(
        small_frame(spark, rows, _SPLIT_SCHEMA).coalesce(1), f"{out_dir}/bucket_owners"
    )


def load_active_splits(
    spark: SparkSession, out_dir: str, experiments: Sequence[Experiment]
) -> list[Experiment]:
    """Apply the latest ``save_splits`` output, one row per configured arm, to the experiments.

    An experiment whose arms or rates have been edited since that save is returned unchanged.
    """
    path = Folder(spark, f"{out_dir}/bucket_owners").newest_version()
    stored = (
        spark.read.schema(_SPLIT_SCHEMA).parquet(path).sort("arm_no").collect()
        if path
        else []
    )

    def apply_stored_split(experiment: Experiment) -> Experiment:
        rows = [row for row in stored if row.experiment == experiment.name]
        configured_rates = [(arm.arm_no, arm.rate_text) for arm in experiment.arms]
        if configured_rates != [(row.arm_no, row.configured_rate) for row in rows]:
            return experiment
        pairs = zip(experiment.arms, rows, strict=True)
        arms = (
            replace(arm, applied_rate=r.rate, buckets=tuple(r.buckets))
            for arm, r in pairs
        )
        return Experiment(experiment.name, tuple(arms))

    return list(map(apply_stored_split, experiments))
