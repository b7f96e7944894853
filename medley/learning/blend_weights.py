"""Blend weights learned from clicks."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count

from medley.learning import click_model
from medley.operators.blend import model_column
from medley.operators.scores import PAIR_KEY
from medley.sources.workspace import stage


@dataclass(frozen=True)
class LearnedWeights:
    """Weights and training example counts by model id, with AUC metrics for the test period."""

    weights: dict[int, float]
    scored_examples: dict[int, int]
    test_auc: float | None = None
    equal_weights_auc: float | None = None


def learn_weights(
    views_df: DataFrame,
    scores_df: DataFrame,
    model_ids: Sequence[int],
    test_from: datetime,
) -> LearnedWeights:
    """Fit a non-negative logistic regression of clicks on model scores before ``test_from``.

    Blends and logistic models both rank candidates by a weighted sum, so the weights are the
    coefficients normalized to sum to 1. Models with no scored training examples are omitted.
    Falls back to equal weights if all coefficients are zero.
    """
    split_df = views_df.select(
        *PAIR_KEY, "clicked", (col("event_time") < test_from).alias("is_training")
    )
    examples_df = stage(
        click_model.with_model_scores(stage(split_df), scores_df, model_ids).drop(
            *PAIR_KEY
        )
    )
    train_df = examples_df.filter("is_training")
    counts_row = train_df.select(
        array(*(count(model_column(m)) for m in model_ids))
    ).first()
    example_counts = (
        {m: n for m, n in zip(model_ids, counts_row[0], strict=True) if n}
        if model_ids
        else {}
    )
    if not example_counts:
        return LearnedWeights({}, {})

    feature_cols = [model_column(model_id) for model_id in example_counts]
    model = click_model.fit(train_df.fillna(0.0), feature_cols, non_negative=True)
    coefficients = model.stages[-1].coefficients.toArray().clip(min=0.0).tolist()
    equal_weights = [1 / len(feature_cols)] * len(feature_cols)
    weights = (
        [c / sum(coefficients) for c in coefficients]
        if sum(coefficients) > 0
        else equal_weights
    )

    def build_blend_sql(model_weights: Sequence[float]) -> str:
        return " + ".join(
            f"{w!r}D * {name}"
            for w, name in zip(model_weights, feature_cols, strict=True)
        )

    test_df = examples_df.filter("NOT is_training").fillna(0.0)
    aucs = click_model.compute_roc_aucs(
        test_df, [build_blend_sql(weights), build_blend_sql(equal_weights)]
    )
    return LearnedWeights(
        dict(zip(example_counts, weights, strict=True)), example_counts, *aucs
    )
