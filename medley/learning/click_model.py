"""Logistic regression click model: feature preparation, training, prediction and evaluation."""

from collections.abc import Iterable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, lit, posexplode

from medley.config import Model
from medley.functions.numbers import score_bucket
from medley.operators.blend import model_column, build_model_columns, build_score_matrix
from medley.operators.joins import spread_join
from medley.operators.scores import PAIR_KEY, filter_valid_scores
from medley.sources.frames import small_frame

# Predicted probabilities are clipped to [epsilon, 1 - epsilon].
_PROBABILITY_EPSILON = 1e-6


def get_song_model_ids(models: Iterable[Model]) -> list[int]:
    return [model.model_id for model in models if model.serves("song")]


def with_model_scores(
    views_df: DataFrame, scores_df: DataFrame, model_ids: Sequence[int]
) -> DataFrame:
    """Add one column per model with its highest score for the item-candidate pair, or null.

    Only viewed pairs are pivoted, so ``views_df`` is scanned twice.
    """
    viewed_scores_df = filter_valid_scores(scores_df, model_ids).join(
        views_df.select(*PAIR_KEY).distinct(), PAIR_KEY, "left_semi"
    )
    return spread_join(
        views_df,
        build_score_matrix(viewed_scores_df, PAIR_KEY, build_model_columns(model_ids)),
        PAIR_KEY,
        "left",
    )


def build_score_features(model_ids: Iterable[int]) -> dict[str, str]:
    """Map feature names to SQL: a zero-imputed score and a non-null indicator for each model."""
    features = {}
    for column in map(model_column, model_ids):
        features[f"{column}_score"] = f"coalesce({column}, 0D)"
        features[f"{column}_known"] = f"double({column} IS NOT NULL)"
    return features


def fit(
    examples_df: DataFrame, feature_cols: Sequence[str], non_negative: bool = False
) -> PipelineModel:
    """Fit a logistic regression of ``clicked`` on numeric features, with light L2 regularization.

    One all-zero example per class is added as a prior, so the fit succeeds even when the input is
    empty or has no clicks.
    """
    schema = ", ".join(f"{name} double" for name in ("label", *feature_cols))
    prior_rows = [[label, *(0.0 for _ in feature_cols)] for label in (0.0, 1.0)]
    train_df = examples_df.selectExpr("double(clicked) AS label", *feature_cols)
    regression = LogisticRegression(regParam=1e-4, tol=1e-5)
    if non_negative:
        lower_bounds = Matrices.dense(1, len(feature_cols), [0.0] * len(feature_cols))
        regression.setLowerBoundsOnCoefficients(lower_bounds)
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        regression,
    ]
    prior_df = small_frame(examples_df.sparkSession, prior_rows, schema).coalesce(1)
    return Pipeline(stages=stages).fit(train_df.unionByName(prior_df))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a click ``probability`` column, clipped to lie strictly between 0 and 1."""
    probability = vector_to_array(col("probability"))[1]
    clipped = greatest(
        least(probability, lit(1 - _PROBABILITY_EPSILON)), lit(_PROBABILITY_EPSILON)
    )
    return model.transform(df).select(*df.columns, clipped.alias("probability"))


def compute_roc_aucs(
    examples_df: DataFrame, score_exprs: Sequence[str]
) -> list[float | None]:
    """Return the exact ROC AUC of each SQL score expression, or None if a class is missing.

    Ties count as half, and all scores are evaluated in one pass. Positives are compared with
    negatives within narrow score buckets, then across the buckets, which number under 40,000.
    """

    def count_concordant_pairs(*partition_cols: str, order_col: str) -> Column:
        """Multiply a row's positives by its partition's lower-scored negatives; ties count half."""
        cumulative_negatives = F.sum("misses").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        )
        return col("hits") * (cumulative_negatives - col("misses") / 2)

    score_array = array(*(F.expr(f"double({expr})") for expr in score_exprs))
    sum_exprs = [F.sum(name).alias(name) for name in ("hits", "misses", "wins")]
    auc_df = (
        examples_df.select(
            posexplode(score_array).alias("score_no", "score"), "clicked"
        )
        .groupBy("score_no", "score")
        .agg(
            F.expr("double(count_if(clicked)) AS hits"),
            F.expr("count_if(NOT clicked) AS misses"),
        )
        .withColumn("band", score_bucket("score"))
        .withColumn(
            "wins", count_concordant_pairs("score_no", "band", order_col="score")
        )
        .groupBy("score_no", "band")
        .agg(*sum_exprs)
        .withColumn(
            "wins",
            F.expr("wins - hits * misses / 2")
            + count_concordant_pairs("score_no", order_col="band"),
        )
        .groupBy("score_no")
        .agg(F.expr("try_divide(sum(wins), sum(hits) * sum(misses))"))
    )
    return list(map(dict(auc_df.collect()).get, range(len(score_exprs))))
