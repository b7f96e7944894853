"""Jobs that evaluate and compare blends and their served lists."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from medley.config import get_model_ids_by_name
from medley.defaults import LIST_CAP, MAIN_MODEL, PAGE_SIZE, RUN_AT
from medley.operators import blend_audit, exposure
from medley.operators.blend import best_candidates, blend
from medley.plans.shared import served_lists
from medley.sources.tables import Tables


def model_contribution(
    spark: SparkSession, data_dir: str, *, cap: int = LIST_CAP
) -> DataFrame:
    """Measure each model's contribution to a product's lists, which may differ from its weight.

    Of the rows that would be published, reports how many each model scores, how many it scores
    exclusively, and its share of the total score.
    """
    tables = Tables(spark, data_dir)
    return blend_audit.compute_contributions(
        tables["model_scores"], tables.catalog, tables.blends, cap
    )


def model_ablation(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Run a leave-one-out ablation to find the models that each product depends on.

    The product is reblended without each model in turn. Reports how many first pages become empty,
    how many change their top candidate, and the share of entries that remain on their page.
    """
    tables = Tables(spark, data_dir)
    return blend_audit.run_ablation(
        tables["model_scores"], tables.catalog, tables.blends, page_size
    )


def offline_ranking_quality(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Evaluate the current blends on historical clicks, as a cheap check before a live experiment.

    A candidate is relevant to an item if any user clicked it in that item's list. Returns the hit
    rate, recall, mean reciprocal rank and NDCG of each product's first pages.
    """
    tables = Tables(spark, data_dir)
    select_first_page = partial(best_candidates, cap=page_size)
    pages = blend(
        tables["model_scores"],
        tables.catalog,
        tables.blends,
        per_item=select_first_page,
    )
    return blend_audit.evaluate_ranking(
        pages, tables["feedback_log"], tables.products, page_size
    )


def weight_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    first_model: str = MAIN_MODEL,
    second_model: str = "lyric_match",
    steps: int = 8,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Grid-search two models' weights over all integer pairs that sum to ``steps``.

    Each pair is scored by the number of historical song clicks its first pages contain, and ``best``
    flags the highest. The first column, ``<first_model>_weight``, holds the first model's weight.
    """
    tables = Tables(spark, data_dir)
    sweep = blend_audit.sweep_weights(
        tables["model_scores"],
        tables["feedback_log"],
        tables.products,
        get_model_ids_by_name(tables.models, first_model),
        get_model_ids_by_name(tables.models, second_model),
        steps,
        page_size,
    )
    return sweep.withColumnRenamed("weight", f"{first_model}_weight")


def arm_list_overlap(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Measure first-page overlap to detect experiments with arms too similar to show an effect.

    For each pair of arms, counts the items served by both or only one. For shared items, reports
    how many have the same top candidate and the mean Jaccard similarity.
    """
    tables = Tables(spark, data_dir)
    return exposure.arm_overlap(
        served_lists(tables, run_at, page_size), tables.experiments
    )


def candidate_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Measure each product's catalog coverage and exposure concentration.

    An item's exposure is the number of first pages it appears on. Returns the number of exposed
    items, the exposure share of the top 1%, and the Gini coefficient per product.
    """
    tables = Tables(spark, data_dir)
    return exposure.exposure_concentration(
        served_lists(tables, run_at, page_size), tables.catalog
    )
