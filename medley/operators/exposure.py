"""Aggregate exposure metrics for the first pages of the served lists.

The input is ranked pages: (product, entity_class, item_id, candidate_id, rank).
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, expr

from medley.config import Experiment
from medley.operators.blend import PRODUCT_LIST_KEYS
from medley.operators.ranking import collect_ranked_lists
from medley.sources.frames import small_frame


def arm_overlap(pages: DataFrame, experiments: Sequence[Experiment]) -> DataFrame:
    """Compute item coverage and page similarity for each pair of arms in an experiment."""
    arm_pair_keys = ["experiment", "arm_a", "arm_b"]
    rows = [
        (
            e.name,
            a.arm_no,
            b.arm_no,
            arm is a,
            arm.product.name if arm.product else None,
        )
        for e in experiments
        for a, b in combinations(e.arms, 2)
        for arm in (a, b)
    ]
    schema = "experiment string, arm_a int, arm_b int, is_a boolean, product string"
    arm_lookup = small_frame(pages.sparkSession, rows, schema)
    in_both_arms = "size(a) > 0 AND size(b) > 0"
    jaccard = "size(array_intersect(a, b)) / size(array_union(a, b))"
    metrics = (
        collect_ranked_lists(pages, PRODUCT_LIST_KEYS, "candidate_id", "page")
        .join(broadcast(arm_lookup), "product")
        .groupBy("item_id", *arm_pair_keys)
        .agg(
            expr("flatten(collect_list(if(is_a, page, NULL))) AS a"),
            expr("flatten(collect_list(if(is_a, NULL, page))) AS b"),
        )
        .groupBy(*arm_pair_keys)
        .agg(
            expr(f"count_if({in_both_arms}) AS both_items"),
            expr("count_if(size(b) = 0) AS only_a"),
            expr("count_if(size(a) = 0) AS only_b"),
            expr("count_if(get(a, 0) = get(b, 0)) AS same_best"),
            expr(f"avg(if({in_both_arms}, {jaccard}, NULL)) AS mean_overlap"),
        )
    )
    all_pairs = (
        arm_lookup.filter("is_a")
        .select(*arm_pair_keys)
        .join(metrics, arm_pair_keys, "left")
    )
    return all_pairs.fillna(0, ["both_items", "only_a", "only_b", "same_best"])


def exposure_concentration(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute catalog coverage and exposure concentration (top 1% share, Gini) per product.

    Both concentration metrics need sorted exposure counts. They are computed from a histogram of
    those counts, which has at most about sqrt(2 * page rows) distinct values.
    """
    catalog_items = catalog.selectExpr(
        "item_id AS candidate_id", "entity_class", "1 AS listed"
    ).distinct()
    class_sizes = catalog_items.groupBy("entity_class").agg(count("*").alias("n"))
    histogram = (
        pages.groupBy("product", "entity_class", "candidate_id")
        .agg(count("*").alias("x"))
        .join(catalog_items, ["candidate_id", "entity_class"], "left")
        .groupBy("product", "entity_class", "x")
        .agg(count("listed").alias("items"))
        .join(class_sizes, "entity_class")
    )
    cumulative_items = F.sum("items").over(
        Window.partitionBy("product").orderBy(desc("x"))
    )
    top_item_count = "greatest(least(items, (n + 99) div 100 - above), 0)"
    # Items with exposure x occupy ascending ranks n - above - items + 1 through n - above.
    gini_weight = "double(n - 2 * above - items)"
    return (
        histogram.withColumn("above", cumulative_items - col("items"))
        .groupBy("product")
        .agg(
            expr("max(n) AS catalog_items"),
            expr("sum(items) AS exposed_items"),
            expr("max(if(items > 0, x, 0)) AS max_exposure"),
            expr(f"try_divide(sum({top_item_count} * x), sum(items * x)) AS top_share"),
            expr(
                f"try_divide(sum({gini_weight} * items * x), sum(double(n) * items * x)) AS gini"
            ),
        )
    )
