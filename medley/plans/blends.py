"""Jobs that compute blended scores and rankings for all products, for queries or downstream use."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from medley.defaults import LIST_CAP, RUN_AT
from medley.functions.numbers import SCORE_TOLERANCE
from medley.functions.times import DAY
from medley.operators.blend import (
    assemble_lists,
    best_candidates,
    blend,
    blend_by_rank,
    blend_rescaled,
    estimate_max_blended_rows,
    blend_incrementally,
)
from medley.operators.ownership import product_table, with_store_key
from medley.operators.partitioning import task_count
from medley.operators.ranking import number_rows
from medley.operators.scores import PAIR_KEY
from medley.sources.stored import open_blend_table
from medley.sources.tables import Tables
from medley.sources.workspace import output_dir, stage


def blend_all_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted mean of model scores per product, catalog item and candidate.

    Missing scores count as 0. Non-positive results, self-pairs and candidates outside the catalog
    are all kept. Products with an unregistered model or a negative weight produce no rows.
    """
    tables = Tables(spark, data_dir)
    return blend(tables["model_scores"], tables.catalog, tables.blends)


def top_candidates_per_item(
    spark: SparkSession, data_dir: str, *, cap: int | None = LIST_CAP
) -> DataFrame:
    """Return the top candidates with positive blended scores per product and item, highest first.

    Ties are broken by id in ascending byte order. The cap applies after blending, so model lists
    are not truncated beforehand and negative model scores have their full effect.
    """
    tables = Tables(spark, data_dir)
    select_top = partial(best_candidates, cap=cap)
    return blend(
        tables["model_scores"], tables.catalog, tables.blends, per_item=select_top
    )


def album_singer_lists(
    spark: SparkSession, data_dir: str, *, cap: int = LIST_CAP
) -> DataFrame:
    """Build the album and singer lists for a key-value store, with one row per key.

    ``members`` holds the top positive candidates in rank order, and ``cut`` counts those beyond the
    cap. Only models and catalog ids of the product's entity class are used, even if ids overlap
    across classes.
    """
    tables = Tables(spark, data_dir)
    blends = [b for b in tables.blends if b.product.entity_class in ("album", "singer")]
    lists = assemble_lists(blend(tables["model_scores"], tables.catalog, blends), cap)
    return (
        with_store_key(lists, tables.products)
        .join(product_table(spark, tables.products, "entity_class"), "product")
        .select("product", "entity_class", "item_id", "store_key", "members", "cut")
    )


def global_score_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each product's blended pairs across all items by ascending score.

    ``sort_no`` starts at 1 and has no gaps, so it shows how many pairs a score threshold would drop.
    Ties are broken by item, then by candidate.
    """
    tables = Tables(spark, data_dir)
    num_tasks = task_count(
        spark, estimate_max_blended_rows(tables["model_scores"], tables.blends)
    )
    blended = blend_all_products(spark, data_dir)
    return number_rows(blended, "product", ["score", *PAIR_KEY], "sort_no", num_tasks)


def blend_rescaled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend min-max normalized scores so that no model dominates because of its scale.

    Scores are scaled to [0, 1] per model and item; if all scores in a list are equal, they become 1.
    Covers the same rows as ``blend_all_products``.
    """
    tables = Tables(spark, data_dir)
    return blend_rescaled(tables["model_scores"], tables.catalog, tables.blends)


def blend_rank_fusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend with reciprocal rank fusion, using each model's ranks instead of its scores.

    A candidate at rank r contributes 1 / (60 + r), and tied scores share a rank. Covers the same
    rows as ``blend_all_products``.
    """
    tables = Tables(spark, data_dir)
    return blend_by_rank(tables["model_scores"], tables.catalog, tables.blends)


def incremental_reblend(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    since: datetime = RUN_AT - DAY,
) -> DataFrame:
    """Incrementally update the stored blend with scores loaded at or after ``since``.

    The first run initializes the table from all earlier scores. The catalog and weights must not
    change afterwards. Returns new or changed pairs with their old and new scores; reapplying the
    same scores returns no rows.
    """
    tables = Tables(spark, data_dir)
    scores = tables["model_scores"]
    is_new = col("loaded_at") >= since
    blend_table = open_blend_table(spark, output_dir(spark, out_dir))
    if blend_table.is_unwritten():
        blend_table.replace(
            blend(scores.filter(~is_new), tables.catalog, tables.blends), "start"
        )
    updates = blend_incrementally(
        blend_table.read(),
        scores.filter(~is_new),
        scores.filter(is_new),
        tables.catalog,
        tables.blends,
    )
    updates = stage(updates)
    blend_table.upsert(updates, f"since-{since:%Y%m%dT%H%M%S}")
    changed = updates.filter(
        f"old_score IS NULL OR abs(score - old_score) > {SCORE_TOLERANCE}"
    )
    return changed.selectExpr("product", *PAIR_KEY, "old_score", "score AS new_score")
