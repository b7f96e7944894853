"""A personalized reranker trained on clicks."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from medley.functions.numbers import finite_or_zero
from medley.learning import click_model
from medley.operators.joins import spread_join
from medley.operators.personal import TASTE_KEY
from medley.operators.ranking import top_k
from medley.operators.scores import PAIR_KEY
from medley.sources.frames import small_frame

# Pseudo-count of views used to smooth a pair's historical click rate toward the global rate.
PRIOR_VIEWS = 10


def with_train_test_split(views_df: DataFrame, test_from: datetime) -> DataFrame:
    """Replace ``event_time`` with an ``is_training`` flag, dropping rows with a null timestamp."""
    split_df = views_df.withColumn("is_training", col("event_time") < test_from)
    return split_df.filter("is_training IS NOT NULL").drop("event_time")


def compute_training_click_rate(examples_df: DataFrame) -> float:
    """Return the training click rate, Laplace-smoothed so that it is never exactly 0 or 1."""
    smoothed_rate = expr("(count_if(clicked) + 1) / (count(*) + 2)")
    return examples_df.filter("is_training").agg(smoothed_rate).first()[0]


def with_features(
    examples_df: DataFrame,
    scores_df: DataFrame,
    songs_df: DataFrame,
    affinities_df: DataFrame,
    model_ids: Sequence[int],
    base_rate: float,
) -> tuple[DataFrame, list[str]]:
    """Return the examples with the features available at ranking time, and the feature names.

    Position is not a feature because it is the reranker's output. To avoid label leakage, a pair's
    historical click rate uses only training examples and excludes the example itself.
    """
    click_history_df = (
        examples_df.filter("is_training")
        .groupBy(*PAIR_KEY)
        .agg(count("*").alias("past_views"), count_if("clicked").alias("past_clicks"))
    )
    enriched_df = click_model.with_model_scores(examples_df, scores_df, model_ids)
    for lookup_df, join_keys in (
        (click_history_df, PAIR_KEY),
        (
            songs_df.selectExpr("song_id AS item_id", "singer_id AS item_singer"),
            ["item_id"],
        ),
        (
            songs_df.selectExpr("song_id AS candidate_id", "singer_id", "genre"),
            ["candidate_id"],
        ),
        (affinities_df.withColumn("affinity", finite_or_zero("affinity")), TASTE_KEY),
    ):
        enriched_df = spread_join(enriched_df, lookup_df, join_keys, "left")

    other_views = "(past_views - int(is_training))"
    other_clicks = "(past_clicks - int(is_training AND clicked))"
    ctr_lift = f"({other_clicks} - {base_rate!r}D * {other_views}) / ({other_views} + {PRIOR_VIEWS})"
    features = {
        **click_model.build_score_features(model_ids),
        "taste": "coalesce(affinity, 0D)",
        "same_singer": "double((singer_id = item_singer) IS TRUE)",
        "track_record": f"coalesce({ctr_lift}, 0D)",
    }
    feature_exprs = (f"{sql} AS {name}" for name, sql in features.items())
    passthrough_cols = ("event_id", "request_id", "clicked", "is_training")
    return enriched_df.selectExpr(*passthrough_cols, *feature_exprs), list(features)


def rank_pages(predictions_df: DataFrame) -> DataFrame:
    """Rank the views within each request by descending click probability."""
    return top_k(predictions_df, ["request_id"], None, ["-probability", "event_id"])


def evaluate_predictions(predictions_df: DataFrame, base_rate: float) -> DataFrame:
    """Return one row of test metrics comparing the model with a constant ``base_rate`` baseline."""

    def build_log_loss_sql(probability: str) -> str:
        return f"-avg(ln(if(clicked, {probability}, 1 - {probability})))"

    losses_df = predictions_df.selectExpr(
        "count(*)",
        build_log_loss_sql("probability"),
        build_log_loss_sql(f"{base_rate}D"),
    )
    metrics_row = (
        *losses_df.first(),
        *click_model.compute_roc_aucs(predictions_df, ["probability"]),
    )
    schema = "test_examples bigint, log_loss double, base_log_loss double, auc double"
    return small_frame(predictions_df.sparkSession, [metrics_row], schema)
