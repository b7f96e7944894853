"""Calibrate raw model scores to click probabilities with isotonic regression."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from medley.operators.scores import PAIR_KEY, deduplicate_scores, filter_valid_scores
from medley.shipping import pickle_module_by_value

pickle_module_by_value(__name__)

# Scores fall into bins of width 1 / BINS_PER_UNIT, numbered from -MAX_BIN to MAX_BIN.
BINS_PER_UNIT = 64
MAX_BIN = 6_400

_SCHEMA = (
    "model_id bigint, score_bin int, views bigint, clicks bigint, probability double"
)


def calibrate(
    views_df: DataFrame, scores_df: DataFrame, model_ids: Sequence[int]
) -> DataFrame:
    """Return views, clicks and a non-decreasing click probability per model and score bin.

    Spark aggregates the examples into bins first, so the isotonic fit has a bounded input size.
    """
    pair_counts_df = views_df.groupBy(*PAIR_KEY).agg(
        count("*").alias("views"), count_if("clicked").alias("clicks")
    )
    scaled_score_sql = (
        f"greatest(least(score * {BINS_PER_UNIT}, {MAX_BIN}), -{MAX_BIN})"
    )
    bins = (
        deduplicate_scores(
            filter_valid_scores(scores_df, model_ids).join(pair_counts_df, PAIR_KEY),
            "views",
            "clicks",
        )
        .groupBy("model_id", expr(f"int(floor({scaled_score_sql})) AS score_bin"))
        .agg(F.sum("views").alias("views"), F.sum("clicks").alias("clicks"))
    )
    return bins.groupBy("model_id").applyInPandas(_fit_model, _SCHEMA)


def fit_isotonic_rates(clicks: Sequence[int], views: Sequence[int]) -> np.ndarray:
    """Fit non-decreasing click rates with the pool adjacent violators algorithm (PAVA)."""
    pools: list[tuple[int, int, int]] = []
    for n_clicks, n_views in zip(clicks, views, strict=True):
        n_bins = 1
        while pools and pools[-1][0] * n_views > n_clicks * pools[-1][1]:
            prev_clicks, prev_views, prev_bins = pools.pop()
            n_clicks, n_views, n_bins = (
                n_clicks + prev_clicks,
                n_views + prev_views,
                n_bins + prev_bins,
            )
        pools.append((n_clicks, n_views, n_bins))
    return np.repeat(
        [n_clicks / n_views for n_clicks, n_views, _ in pools],
        [n_bins for *_, n_bins in pools],
    )


def _fit_model(bins: pd.DataFrame) -> pd.DataFrame:
    bins = bins.sort_values("score_bin")
    return bins.assign(
        probability=fit_isotonic_rates(bins["clicks"].tolist(), bins["views"].tolist())
    )
