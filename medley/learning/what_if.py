"""Counterfactual evaluation: estimate the click-through rate of unserved blends from view logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from medley.config import Blend
from medley.learning import click_model
from medley.operators.blend import (
    build_catalog_matrix,
    build_blend_formula,
    mix,
    get_model_ids,
)
from medley.operators.joins import spread_join
from medley.operators.partitioning import repartition_for_rows, transform_per_list
from medley.operators.ranking import top_k_per_list
from medley.operators.scores import PAIR_KEY
from medley.sources.frames import small_frame
from medley.sources.workspace import stage

# Smoothing prior: above this many expected clicks, a pair's observed clicks outweigh the model.
PRIOR_CLICKS = 5


def replay_blends(
    views: DataFrame, scores: DataFrame, catalog: DataFrame, blends: Sequence[Blend]
) -> DataFrame:
    """Replay one product's logged views with each blend's candidates and predict the click rate.

    A logistic regression on model scores and slot, fitted to all logged views, predicts the click
    probability of any candidate in any slot. For previously shown pairs, the prediction is scaled
    by the smoothed ratio of clicks over expected clicks (COEC).

    Returns one row per ``formula_no``, the index into ``blends``. The ``click_rate`` denominator is
    all of the product's logged views, so a blend gains nothing by leaving poor slots empty.
    ``evidence`` is the fraction of filled views whose candidate has been shown for that item.
    """
    views = stage(
        views.filter("slot > 0").select(*PAIR_KEY, "slot", "source", "clicked")
    )
    viewed_items = stage(spread_join(catalog, views, ["item_id"], "left_semi"))
    matrix = stage(build_catalog_matrix(scores, viewed_items, blends))
    features = {
        **click_model.build_score_features(get_model_ids(blends)),
        "depth": "ln(slot)",
    }
    feature_columns = {name: expr(sql) for name, sql in features.items()}

    viewed_pairs = views.select(*PAIR_KEY).distinct()
    viewed_scores = repartition_for_rows(matrix, PAIR_KEY, matrix.count()).join(
        viewed_pairs, PAIR_KEY, "left_semi"
    )
    examples = stage(spread_join(views, viewed_scores, PAIR_KEY, "left")).withColumns(
        feature_columns
    )
    model = click_model.fit(examples, list(features))
    coec_sql = (
        f"(count_if(clicked) + {PRIOR_CLICKS}) / (sum(probability) + {PRIOR_CLICKS})"
    )
    corrections = click_model.predict(model, examples).groupBy(*PAIR_KEY)
    corrections = corrections.agg(expr(f"{coec_sql} AS correction"))
    product_views = views.filter(col("source") == blends[0].product.source)
    total_views, max_slot = product_views.agg(count("*"), F.max("slot")).first()
    view_counts = product_views.groupBy("item_id", "slot").agg(
        count("*").alias("views")
    )

    def build_first_pages(matrix_part: DataFrame) -> DataFrame:
        """Return one row per pair and slot, listing the blends that rank the pair in that slot."""
        blended = mix(
            matrix_part, [build_blend_formula(blend) for blend in blends]
        ).filter("score > 0")
        ranked = top_k_per_list(
            blended, ["item_id", "formula_no"], max_slot or 1, rank="slot"
        )
        return ranked.groupBy(*matrix.columns, "slot").agg(
            expr("collect_list(formula_no) blends")
        )

    pages = stage(transform_per_list(matrix, "item_id", build_first_pages))
    num_rows = pages.count()
    filled_slots = repartition_for_rows(pages, ["item_id", "slot"], num_rows).join(
        view_counts, ["item_id", "slot"]
    )
    with_corrections = repartition_for_rows(filled_slots, PAIR_KEY, num_rows).join(
        corrections, PAIR_KEY, "left"
    )
    totals = (
        click_model.predict(model, with_corrections.withColumns(feature_columns))
        .withColumn("formula_no", explode("blends"))
        .groupBy("formula_no")
        .agg(
            expr("sum(views) AS filled"),
            expr("sum(if(correction IS NULL, 0, views)) AS witnessed"),
            expr(
                "sum(views * least(probability * coalesce(correction, 1), 1)) AS clicks"
            ),
        )
    )
    blend_rows = [(formula_no, total_views) for formula_no in range(len(blends))]
    all_blends = small_frame(
        views.sparkSession, blend_rows, "formula_no int, views bigint"
    )
    totals = all_blends.join(totals, "formula_no", "left").fillna(0)
    return totals.selectExpr(
        "formula_no",
        "views",
        "try_divide(filled, views) AS fill_rate",
        "try_divide(witnessed, filled) AS evidence",
        "try_divide(clicks, views) AS click_rate",
    )
