"""Data quality checks on upstream model scores before blending."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    struct,
    try_divide,
    unix_date,
)

from medley.config import Blend, Model
from medley.functions.numbers import SCORE_TOLERANCE, is_finite
from medley.functions.times import utc_date
from medley.operators.blend import model_column, build_model_columns, build_score_matrix
from medley.operators.joins import spread_join
from medley.operators.partitioning import repartition_for_rows
from medley.operators.scores import PAIR_KEY, deduplicate_scores, filter_valid_scores
from medley.sources.frames import small_frame

# Flag drift when a daily mean is more than this many standard deviations from the prior days' mean.
DRIFT_THRESHOLD_STDDEVS = 0.25

# A KLL sketch of this size has a rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4_096

# Per-task sketches are merged into this many groups per model before the final merge.
_SKETCH_GROUPS = 256


def find_models_without_scores(scores: DataFrame, blends: Sequence[Blend]) -> DataFrame:
    """Return the distinct (product, model_id) entries whose model has no valid scores."""
    entries = sorted(
        {(b.product.name, entry.model_id) for b in blends for entry in b.entries}
    )
    expected = small_frame(
        scores.sparkSession, entries, "product string, model_id bigint"
    )
    return expected.join(
        filter_valid_scores(scores).select("model_id").distinct(),
        "model_id",
        "left_anti",
    )


def compute_catalog_coverage(
    scores: DataFrame, catalog: DataFrame, models: Sequence[Model]
) -> DataFrame:
    """Count each model's covered, uniquely covered and non-catalog items, using scores above 0."""
    classes = _model_classes(scores, models)
    positive_scores = _usable_scores_with_class(scores, models).filter("score > 0")
    items = (
        positive_scores.unionByName(catalog, allowMissingColumns=True)
        .select("entity_class", "item_id", "model_id")
        .distinct()
        .groupBy("entity_class", "item_id")
        .agg(
            expr("collect_list(model_id) AS models"),
            expr("any(model_id IS NULL) AS listed"),
        )
    )
    per_model = (
        items.withColumn("model_id", explode("models"))
        .groupBy("model_id")
        .agg(
            expr("count_if(listed) AS covered_items"),
            expr("count_if(listed AND size(models) = 1) AS sole_items"),
            expr("count_if(NOT listed) AS outside_items"),
        )
    )
    sizes = catalog.groupBy("entity_class").agg(
        count_distinct("item_id").alias("catalog_items")
    )
    counts = classes.join(sizes, "entity_class", "left").join(
        per_model, "model_id", "left"
    )
    return counts.fillna(0).withColumn(
        "coverage", try_divide("covered_items", "catalog_items")
    )


def compute_score_drift(scores: DataFrame, lookback_days: int) -> DataFrame:
    """Compare each model's mean score per load day with the preceding ``lookback_days``.

    The baseline is pooled from daily moments, so the scores are read only once.
    """
    daily = (
        repartition_for_rows(
            filter_valid_scores(scores), [*PAIR_KEY, "loaded_at"], scores.count()
        )
        .distinct()
        .groupBy("model_id", utc_date("loaded_at").alias("load_day"))
        .agg(
            expr("count(*) AS n"),
            expr("avg(score) AS mean"),
            expr("var_pop(score) AS variance"),
            expr("count_if(score <= 0) AS nonpositive"),
        )
    )
    date_window = Window.partitionBy("model_id").orderBy(unix_date("load_day"))
    moments = collect_list(struct("n", "mean", "variance"))
    daily = daily.withColumn(
        "prior", moments.over(date_window.rangeBetween(-lookback_days, -1))
    )

    def pooled_mean(value: str) -> str:
        weighted_sum = (
            f"aggregate(prior, 0D, (total, day) -> total + day.n * ({value}))"
        )
        return f"try_divide({weighted_sum}, aggregate(prior, 0L, (total, day) -> total + day.n))"

    prior_std = f"sqrt({pooled_mean('day.variance + pow(day.mean - prior_mean, 2)')})"
    return daily.withColumn("prior_mean", expr(pooled_mean("day.mean"))).selectExpr(
        "model_id",
        "load_day",
        "n AS scores",
        "mean AS mean_score",
        "sqrt(variance) AS std_score",
        "nonpositive",
        "prior_mean",
        f"abs(mean - prior_mean) > {DRIFT_THRESHOLD_STDDEVS}D * {prior_std} AS drifted",
    )


def compute_model_agreement(scores: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute overlap and score correlation for each pair of models in the same entity class.

    Scores are pivoted to one row per item-candidate pair to avoid a self-join.
    """
    classes = {
        model.model_id: model.entity_class for model in models if model.entity_class
    }
    model_pairs = [
        (a, b) for a, b in combinations(sorted(classes), 2) if classes[a] == classes[b]
    ]
    pairs_schema = (
        "array<struct<model_a: bigint, model_b: bigint, a: double, b: double>>"
    )
    structs = ", ".join(
        f"struct({a}L AS model_a, {b}L AS model_b, {model_column(a)} AS a, {model_column(b)} AS b)"
        for a, b in model_pairs
    )
    explode_pairs = f"inline(CAST(array({structs}) AS {pairs_schema}))"

    valid_scores = _usable_scores_with_class(scores, models)
    columns = build_model_columns(classes)
    both_scored = "a IS NOT NULL AND b IS NOT NULL"
    item_stats = (
        build_score_matrix(valid_scores, ["item_id", "entity_class"], columns)
        .selectExpr(explode_pairs)
        .groupBy("model_a", "model_b")
        .agg(expr(f"count_if({both_scored}) AS shared_items"))
    )
    pair_stats = (
        build_score_matrix(
            repartition_for_rows(valid_scores, PAIR_KEY, scores.count()),
            [*PAIR_KEY, "entity_class"],
            columns,
        )
        .selectExpr(explode_pairs)
        .filter("coalesce(a, b) IS NOT NULL")
        .selectExpr(
            "model_a",
            "model_b",
            f"if({both_scored}, a, NULL) AS x",
            f"if({both_scored}, b, NULL) AS y",
        )
        .groupBy("model_a", "model_b")
        .agg(
            expr("count(x) AS shared_pairs"),
            expr("count(x) / count(*) AS overlap"),
            expr(
                "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS correlation"
            ),
            expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
        )
    )
    return (
        item_stats.join(pair_stats.filter("shared_pairs > 0"), ["model_a", "model_b"])
        .withColumn("correlation", expr("if(varies, correlation, NULL)"))
        .drop("varies")
    )


def diff_store_against_deliveries(
    stored: DataFrame, delivered: DataFrame, keys: DataFrame
) -> DataFrame:
    """Reconcile the stored lists for ``keys`` with the delivered scores, summarised per model."""
    expected = deduplicate_scores(filter_valid_scores(delivered))
    expected = spread_join(expected, keys, ["item_id", "model_id"], "left_semi")
    actual = stored.selectExpr("model_id", *PAIR_KEY, "score AS stored")
    per_list = (
        expected.join(actual, [*PAIR_KEY, "model_id"], "full")
        .groupBy("item_id", "model_id")
        .agg(
            expr(f"count_if(abs(score - stored) <= {SCORE_TOLERANCE}) AS matching"),
            expr(f"count_if(abs(score - stored) > {SCORE_TOLERANCE}) AS changed"),
            expr("count_if(stored IS NULL) AS missing"),
            expr("count_if(score IS NULL) AS extra"),
        )
    )
    return per_list.groupBy("model_id").agg(
        expr("count(*) AS lists"),
        expr("count_if(changed + missing + extra = 0) AS lists_in_sync"),
        expr("count_if(matching + changed + extra = 0) AS lists_not_stored"),
        *(
            F.sum(name).alias(name)
            for name in ("matching", "changed", "missing", "extra")
        ),
    )


def estimate_quantiles(scores: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Estimate percentiles of each model's finite scores, using a KLL sketch to avoid a sort."""
    sketches = _build_model_sketches(
        scores.filter(is_finite("score")),
        build=f"kll_sketch_agg_double(score, {QUANTILE_SKETCH_SIZE})",
        merge=f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})",
    )
    values = kll_sketch_get_quantile_double(
        "sketch", lit([p / 100 for p in percentiles])
    )
    quantiles = inline(arrays_zip(lit(list(percentiles)), values)).alias(
        "percent", "score"
    )
    return sketches.select("model_id", "model_rows", quantiles).selectExpr(
        "model_id", "percent", "model_rows AS scores", "score"
    )


def find_frequent_candidates(scores: DataFrame, share: float) -> DataFrame:
    """Return all candidates in at least ``share`` of a model's rows, and none below half of that.

    A frequent-items sketch per task avoids shuffling every candidate. A sketch tracking m items
    has an error below 3 / m of the rows; m is chosen to keep that under a quarter of ``share``.
    """
    max_tracked = round(16 / share)
    k = round(2 / share)
    sketches = _build_model_sketches(
        scores.filter("candidate_id IS NOT NULL"),
        build=f"approx_top_k_accumulate(candidate_id, {max_tracked})",
        merge=f"approx_top_k_combine(sketch, {max_tracked})",
    )
    top_candidates = (
        f"inline(approx_top_k_estimate(sketch, {k})) AS (candidate_id, estimated_rows)"
    )
    return (
        sketches.selectExpr("model_id", "model_rows", top_candidates)
        .filter(f"estimated_rows >= {0.75 * share}D * model_rows")
        .select("model_id", "candidate_id", "model_rows", "estimated_rows")
    )


def _build_model_sketches(scores: DataFrame, build: str, merge: str) -> DataFrame:
    """Return (model_id, model_rows, sketch), merged in two stages so no task gets every sketch."""
    grouped = scores.withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
    return (
        grouped.groupBy("model_id", "group")
        .agg(count("*").alias("model_rows"), expr(build).alias("sketch"))
        .groupBy("model_id")
        .agg(F.sum("model_rows").alias("model_rows"), expr(merge).alias("sketch"))
    )


def _model_classes(scores: DataFrame, models: Sequence[Model]) -> DataFrame:
    rows = [
        (model.model_id, model.entity_class) for model in models if model.entity_class
    ]
    return small_frame(
        scores.sparkSession, rows, "model_id bigint, entity_class string"
    )


def _usable_scores_with_class(scores: DataFrame, models: Sequence[Model]) -> DataFrame:
    return filter_valid_scores(scores).join(
        broadcast(_model_classes(scores, models)), "model_id"
    )
