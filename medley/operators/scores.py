"""Validate and deduplicate the scores delivered by models."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when

from medley.config import Model
from medley.functions.numbers import is_finite

PAIR_KEY = ["item_id", "candidate_id"]
MODEL_LIST_KEY = ["model_id", "item_id"]

_REJECT_REASONS = ("unknown_model", "missing_id", "bad_score")


def filter_valid_scores(
    scores: DataFrame, model_ids: Iterable[int] | None = None
) -> DataFrame:
    """Return rows with both ids and a finite score, optionally restricted to ``model_ids``."""
    if model_ids is not None:
        scores = scores.filter(col("model_id").isin(list(model_ids)))
    scores_with_ids = scores.filter("item_id IS NOT NULL AND candidate_id IS NOT NULL")
    return scores_with_ids.filter(is_finite("score"))


def deduplicate_scores(scores: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by model, item, candidate and any ``extra_keys``, keeping the highest score."""
    return scores.groupBy("model_id", *PAIR_KEY, *extra_keys).agg(
        F.max("score").alias("score")
    )


def validate_deliveries(
    scores: DataFrame, models: Iterable[Model]
) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into deduplicated valid rows and rejected rows.

    Valid rows hold the highest score, the number of ``deliveries`` and the latest load time per
    model, item and candidate. Rejected rows hold the rejection reason in ``verdict``.
    """
    model_ids = [model.model_id for model in models]
    reject_reason = (
        when(~col("model_id").isin(model_ids), "unknown_model")
        .when(expr("item_id IS NULL OR candidate_id IS NULL"), "missing_id")
        .when(isnull("score") | ~is_finite("score"), "bad_score")
    )
    rejected = scores.withColumn("verdict", reject_reason).filter("verdict IS NOT NULL")
    valid = (
        filter_valid_scores(scores, model_ids)
        .groupBy("model_id", *PAIR_KEY)
        .agg(
            F.max("score").alias("score"),
            F.max("loaded_at").alias("loaded_at"),
            count("*").alias("deliveries"),
        )
    )
    return valid, rejected


def delivery_counts(valid: DataFrame, rejected: DataFrame) -> DataFrame:
    """Count all delivered rows by model and outcome from the output of ``validate_deliveries``."""
    valid_counts = valid.groupBy(*MODEL_LIST_KEY).agg(
        expr("sum(deliveries) AS rows_read"),
        expr("sum(deliveries - 1) AS superseded"),
        expr("count(*) AS accepted"),
        expr("1 AS lists"),
        expr("sum(score) AS score_sum"),
    )
    rejected_counts = rejected.selectExpr(
        "model_id",
        "1 AS rows_read",
        *(f"int(verdict = '{name}') AS {name}" for name in _REJECT_REASONS),
    )
    metric_cols = (
        "rows_read",
        *_REJECT_REASONS,
        "superseded",
        "accepted",
        "lists",
        "score_sum",
    )
    return (
        valid_counts.unionByName(rejected_counts, allowMissingColumns=True)
        .groupBy("model_id")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_cols))
    )
