"""Monitor upstream models and derive new models from existing data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medley.config import get_model_ids_by_name
from medley.defaults import LIST_CAP, MAIN_MODEL
from medley.operators import derived_models, model_audit
from medley.operators.events import get_listening_history
from medley.operators.near_duplicates import find_similar_lists
from medley.operators.scores import PAIR_KEY, filter_valid_scores
from medley.operators.store_lookup import lookup_lists, model_keys
from medley.sources.tables import Tables


def model_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catalog coverage for each model.

    A model covers an item if it gives it a positive score. Counts covered catalog items, those
    covered by no other model of the same class, and covered items outside the catalog.
    """
    tables = Tables(spark, data_dir)
    return model_audit.compute_catalog_coverage(
        tables["model_scores"], tables.catalog, tables.models
    )


def model_score_drift(
    spark: SparkSession, data_dir: str, *, prior_days: int = 7
) -> DataFrame:
    """Detect daily score drift, which changes a model's effective weight in every blend.

    Returns the score mean and spread per model and delivery date. ``drifted`` is set if the mean
    differs from that of the preceding ``prior_days`` by more than 0.25 standard deviations.
    """
    return model_audit.compute_score_drift(
        Tables(spark, data_dir)["model_scores"], prior_days
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise model agreement to identify models that are redundant in a blend.

    For any two models of the same class that share an item-candidate pair, returns shared item and
    pair counts, the Jaccard ``overlap`` of pairs, and the Pearson ``correlation`` of shared scores.
    """
    tables = Tables(spark, data_dir)
    return model_audit.compute_model_agreement(tables["model_scores"], tables.models)


def reconcile_model_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each model's stored lists with its delivered scores for catalog items.

    A product can be built from either source, so discrepancies affect what is served. Members are
    ``missing`` if delivered but not stored, and ``extra`` if stored but not delivered.
    """
    tables = Tables(spark, data_dir)
    keys = model_keys(
        tables.catalog, [m for m in tables.models if m.store_type == "zset"]
    )
    stored_scores, _ = lookup_lists(keys, tables["store_dump"])
    return model_audit.diff_store_against_deliveries(
        stored_scores, tables["model_scores"], keys
    )


def approx_score_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (1, 10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate score quantiles per model to show scale differences that blend weights must offset.

    Each ``score`` is an observed value with a percentile rank within about 0.1 of its ``percent``.
    """
    return model_audit.estimate_quantiles(
        Tables(spark, data_dir)["model_scores"], percents
    )


def approx_frequent_candidates(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: candidates that a model recommends for many different items.

    Returns all candidates that make up at least ``share`` of a model's rows, and none below half
    that share.
    """
    return model_audit.find_frequent_candidates(
        Tables(spark, data_dir)["model_scores"], share
    )


def near_duplicate_lists(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8, min_size: int = 10
) -> DataFrame:
    """Detect likely duplicate items by finding near-identical candidate lists.

    Within each model, lists with at least ``min_size`` candidates are paired if their Jaccard
    similarity is at least ``threshold``. Returned values are exact, but the false negative rate is
    1 in 500 for pairs right at the threshold.
    """
    return find_similar_lists(
        Tables(spark, data_dir)["model_scores"], threshold, min_size
    )


def roll_up_song_scores(
    spark: SparkSession, data_dir: str, *, model: str = MAIN_MODEL
) -> DataFrame:
    """Derive album and singer models by aggregating a song model's pair scores.

    The score from one album or singer to another is the sum over their song pairs, divided by the
    source album's or singer's song count.
    """
    tables = Tables(spark, data_dir)
    scores = filter_valid_scores(
        tables["model_scores"], get_model_ids_by_name(tables.models, model)
    )
    max_scores = scores.groupBy(*PAIR_KEY).agg(F.max("score").alias("score"))
    return derived_models.roll_up(max_scores, tables["song_attributes"])


def coclick_similarity(
    spark: SparkSession, data_dir: str, *, cap: int = LIST_CAP
) -> DataFrame:
    """Compute song similarity from co-clicks.

    The score is the Jaccard similarity of two songs' listener sets, with no users excluded. Pairs
    need at least two shared listeners, and each song keeps its top ``cap`` candidates.
    """
    tables = Tables(spark, data_dir)
    return derived_models.listener_jaccard_similarity(
        get_listening_history(tables["feedback_log"], tables.products), cap
    )
