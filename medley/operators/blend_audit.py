"""Explain and evaluate blends offline, before they receive live traffic.

Blend variants are additional formulas over the same score matrix, so comparing many of them
still reads and pivots the scores only once.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    get,
    lit,
    posexplode,
    row_number,
    try_divide,
    when,
)

from medley.config import Blend, Product
from medley.operators.blend import (
    build_catalog_matrix,
    build_blend_formula,
    formula_label,
    mix,
    model_column,
    product_label,
    build_score_matrix,
    weighted_mean,
)
from medley.operators.events import (
    deduplicate_events,
    drop_null_events,
    filter_song_events,
)
from medley.operators.ownership import product_table
from medley.operators.partitioning import repartition_for_rows, transform_per_list
from medley.operators.ranking import top_k_per_list, collect_ranked_lists
from medley.operators.scores import PAIR_KEY, filter_valid_scores
from medley.sources.frames import small_frame
from medley.sources.workspace import stage

_VARIANT_LIST_KEYS = ["item_id", "formula_no"]


def compute_contributions(
    scores: DataFrame, catalog: DataFrame, blends: Sequence[Blend], cap: int
) -> DataFrame:
    """Count the published rows each model scores and its share of their total, per product."""
    blends = [b for b in blends if b.contributing]
    select_top = partial(
        _select_top_candidates,
        formulas=[build_blend_formula(b) for b in blends],
        cap=cap,
    )
    published = build_catalog_matrix(scores, catalog, blends, per_item=select_top)

    amounts = lit(None).cast("array<struct<model_id: bigint, amount: double>>")
    for formula_no, blend in enumerate(blends):
        amounts = when(
            expr(f"formula_no = {formula_no}"), _model_contributions(blend)
        ).otherwise(amounts)
    per_model = (
        published.withColumn("amounts", amounts)
        .selectExpr("formula_no", "size(amounts) = 1 AS alone", "inline_outer(amounts)")
        .groupBy("formula_no", "model_id")
        .agg(
            expr("count(*) AS rows_scored"),
            expr("count_if(alone) AS rows_alone"),
            expr("sum(amount) AS contribution"),
        )
    )
    total = F.sum("contribution").over(Window.partitionBy("formula_no"))
    shares = per_model.withColumn("share", try_divide("contribution", total))
    return shares.select(product_label(blends), "*").drop("formula_no")


def run_ablation(
    scores: DataFrame, catalog: DataFrame, blends: Sequence[Blend], page_size: int
) -> DataFrame:
    """Measure how removing each model changes the first pages of multi-model products."""
    blends = [b for b in blends if len(b.model_ids) > 1]
    variants = [(b, ablated_id) for b in blends for ablated_id in (None, *b.model_ids)]
    formulas = [
        build_blend_formula(b.reweighted(ablated_id, 0)) for b, ablated_id in variants
    ]

    def collect_variant_pages(matrix: DataFrame) -> DataFrame:
        top_rows = _select_top_candidates(matrix, formulas, page_size)
        pages = collect_ranked_lists(
            top_rows, _VARIANT_LIST_KEYS, "candidate_id", "page"
        ).select(
            "item_id",
            product_label([b for b, _ in variants]),
            formula_label([ablated_id for _, ablated_id in variants], "bigint").alias(
                "left_out"
            ),
            "page",
        )
        return pages.groupBy("item_id", "product").agg(
            expr("flatten(collect_list(if(left_out IS NULL, page, NULL))) AS whole"),
            expr(
                "map_from_entries(collect_list(if(left_out IS NULL, NULL, struct(left_out, page))))"
            ).alias("reduced"),
        )

    variant_pages = build_catalog_matrix(
        scores, catalog, blends, per_item=collect_variant_pages
    )
    rows = [
        (b.product.name, ablated_id)
        for b, ablated_id in variants
        if ablated_id is not None
    ]
    ablations = small_frame(
        scores.sparkSession, rows, "product string, model_id bigint"
    )
    metrics = (
        variant_pages.filter("size(whole) > 0")
        .join(broadcast(ablations), "product")
        .withColumn(
            "page", expr("coalesce(try_element_at(reduced, model_id), array())")
        )
        .groupBy(*ablations.columns)
        .agg(
            expr("count(*) AS pages"),
            expr("count_if(size(page) = 0) AS pages_lost"),
            expr("count_if(get(page, 0) <> whole[0]) AS best_changed"),
            expr(
                "sum(size(array_intersect(whole, page))) / sum(size(whole)) AS kept_share"
            ),
        )
    )
    count_cols = ["pages", "pages_lost", "best_changed"]
    return ablations.join(metrics, ablations.columns, "left").fillna(0, count_cols)


def evaluate_ranking(
    pages: DataFrame, log: DataFrame, products: Sequence[Product], page_size: int
) -> DataFrame:
    """Compute hit rate, recall, MRR and NDCG per product, using clicks as ground truth.

    Metrics are averaged over all items in the product's entity class that led to a click, so a
    product cannot improve them by omitting the page for a hard item.
    """
    spark = pages.sparkSession
    item_keys = ["item_id", "entity_class"]
    relevant_pairs = (
        drop_null_events(log.filter("action = 'click'"), *PAIR_KEY)
        .join(product_table(spark, products, "source", "entity_class"), "source")
        .select(*item_keys, "candidate_id")
        .distinct()
    )
    relevant_counts = relevant_pairs.groupBy(*item_keys).agg(
        count("*").alias("relevant")
    )
    judged_counts = relevant_counts.groupBy("entity_class").agg(
        count("*").alias("judged_items")
    )

    classes = product_table(spark, products, "entity_class")
    pages = stage(pages.select("product", *PAIR_KEY, "rank"))
    join_keys = [*item_keys, "candidate_id"]
    # A page without a hit adds 0 to every metric, so keep only the hits.
    per_page = (
        repartition_for_rows(pages.join(classes, "product"), join_keys, pages.count())
        .join(relevant_pairs, join_keys)
        .groupBy("product", *item_keys)
        .agg(
            expr("count(*) AS hits"),
            expr("min(rank) AS first_hit"),
            expr("sum(1 / log2(rank + 1)) AS gain"),
        )
    )
    ideal_dcgs = list(
        accumulate(1 / math.log2(rank + 1) for rank in range(1, page_size + 1))
    )
    ideal_dcg = get(lit(ideal_dcgs), expr(f"int(least(relevant, {page_size})) - 1"))
    metrics = {
        "hit_rate": expr("int(hits > 0)"),
        "recall": expr("hits / relevant"),
        "mrr": expr("1 / first_hit"),
        "ndcg": col("gain") / ideal_dcg,
    }
    sums = (
        per_page.join(relevant_counts, item_keys, "left")
        .groupBy("product")
        .agg(*(F.sum(metric).alias(name) for name, metric in metrics.items()))
    )
    sums = (
        pages.select("product")
        .distinct()
        .join(classes, "product")
        .join(sums, "product", "left")
    )
    return sums.join(judged_counts, "entity_class", "left").selectExpr(
        "product",
        "coalesce(judged_items, 0) AS judged_items",
        *(f"coalesce({name}, 0) / judged_items AS {name}" for name in metrics),
    )


def sweep_weights(
    scores: DataFrame,
    log: DataFrame,
    products: Sequence[Product],
    first_model_ids: Sequence[int],
    second_model_ids: Sequence[int],
    steps: int,
    page_size: int,
) -> DataFrame:
    """Sweep the first model's ``weight`` from 0 to ``steps``, counting clicks the pages cover.

    The second model's weight is ``steps - weight``. Each model is specified by its version ids.
    """
    flagged_scores = filter_valid_scores(
        scores, [*first_model_ids, *second_model_ids]
    ).withColumns(
        {
            "is_first": col("model_id").isin(list(first_model_ids)),
            "is_second": col("model_id").isin(list(second_model_ids)),
        }
    )
    weights = range(steps + 1)
    formulas = [weighted_mean([("a", w), ("b", steps - w)], steps) for w in weights]

    def rank_pairs(part: DataFrame) -> DataFrame:
        """Return one row per pair that appears on any page, with its rank at each weight."""
        matrix = build_score_matrix(part, PAIR_KEY, {"a": "is_first", "b": "is_second"})
        ranks_sql = ", ".join(f"max(if(formula_no = {w}, rank, NULL))" for w in weights)
        top_rows = _select_top_candidates(matrix, formulas, page_size)
        return top_rows.groupBy(*PAIR_KEY).agg(expr(f"array({ranks_sql}) AS ranks"))

    ranked_pairs = stage(transform_per_list(flagged_scores, "item_id", rank_pairs))
    clicks = deduplicate_events(
        drop_null_events(filter_song_events(log, products, "click"), "item_id"),
        *PAIR_KEY,
    )
    hits_by_weight = (
        repartition_for_rows(ranked_pairs, PAIR_KEY, ranked_pairs.count())
        .join(clicks.groupBy(*PAIR_KEY).count(), PAIR_KEY, "left")
        .select("count", posexplode("ranks").alias("weight", "rank"))
        .filter("rank IS NOT NULL")
        .groupBy("weight")
        .agg(expr("count_if(rank = 1) AS pages"), F.sum("count").alias("hits"))
    )
    weight_grid = clicks.agg(count("*").alias("clicks")).selectExpr(
        "clicks", f"explode(sequence(0, {steps})) AS weight"
    )
    rank = row_number().over(
        Window.partitionBy("clicks").orderBy(desc("hits"), "weight")
    )
    return (
        weight_grid.join(hits_by_weight, "weight", "left")
        .fillna(0)
        .selectExpr(
            "weight", "pages", "clicks", "hits", "try_divide(hits, clicks) AS hit_rate"
        )
        .withColumn("best", rank == 1)
    )


def _select_top_candidates(
    matrix: DataFrame, formulas: Sequence[Column], cap: int
) -> DataFrame:
    return top_k_per_list(
        mix(matrix, formulas).filter("score > 0"), _VARIANT_LIST_KEYS, cap
    )


def _model_contributions(blend: Blend) -> Column:
    """Build an array of each model's contribution to a row's blended score, omitting nulls."""
    structs = []
    for model_id in blend.model_ids:
        weight = sum(
            entry.weight for entry in blend.contributing if entry.model_id == model_id
        )
        amount = f"{model_column(model_id)} * {weight!r}D / {blend.total_weight!r}D"
        structs.append(f"struct({model_id}L AS model_id, {amount} AS amount)")
    return expr(f"filter(array({', '.join(structs)}), part -> part.amount IS NOT NULL)")
