"""Weighted blending of model scores.

    blended(item, candidate) = sum of weight * score / sum of all the product's weights

A missing model score counts as 0. All products share a single aggregation: scores are pivoted to
one row per pair with a column per model, which also deduplicates redelivered scores, and each
product is an expression over that row. Scores are shuffled once, by item, using a ``ListLayout``.
Terms are added in the configured order, so results are bit-identical regardless of partitioning.

The ``per_item`` argument is a transform that processes each item independently, such as ranking.
Passing it is equivalent to applying it to the result, but avoids another shuffle.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from medley.config import Blend
from medley.functions.times import start_of_day
from medley.operators.joins import spread_join
from medley.operators.partitioning import (
    ListLayout,
    ListTransform,
    repartition_for_rows,
    transform_per_list,
    unchanged,
    union_all,
)
from medley.operators.ranking import (
    RANK_ORDER,
    top_k_per_list,
    rank_in_groups,
    collect_ranked_lists,
    get_slice_rows,
    top_k,
)
from medley.operators.scores import PAIR_KEY, deduplicate_scores, filter_valid_scores
from medley.sources.frames import small_frame
from medley.sources.workspace import stage

# item_id comes first because Spark sorts compare a prefix of the first sort key before the rest.
PRODUCT_LIST_KEYS = ["item_id", "product"]
_CLASSIFIED_PAIR_KEYS = [*PAIR_KEY, "entity_class"]

# In reciprocal rank fusion, rank r scores 1 / (FUSION_OFFSET + r). Cormack et al., SIGIR 2009.
FUSION_OFFSET = 60


def blend(
    scores: DataFrame,
    catalog: DataFrame,
    blends: Sequence[Blend],
    per_item: ListTransform = unchanged,
    ranked: bool = False,
    layout: ListLayout | None = None,
) -> DataFrame:
    """Return (product, item_id, candidate_id, score) for each valid product's catalog items.

    If ``ranked``, add each row's ``rank`` within its list where that needs no extra shuffle. The
    rank is null for long lists, which span multiple partitions. Pass ``layout`` to reuse an
    existing ``plan_item_layout`` result for these scores.
    """
    parts = _split_by_list_size(scores, catalog, blends, layout)
    short_df, *long_dfs = (blend_catalog_scores(part, blends) for part in parts)
    if ranked:
        rank_window = Window.partitionBy(*PRODUCT_LIST_KEYS).orderBy(
            *map(expr, RANK_ORDER)
        )
        short_df = short_df.withColumn("rank", row_number().over(rank_window))
        long_dfs = [part.withColumn("rank", expr("int(NULL)")) for part in long_dfs]
    return union_all(map(per_item, [short_df, *long_dfs]))


def plan_item_layout(scores: DataFrame, blends: Sequence[Blend]) -> ListLayout:
    """Plan how to partition the contributing models' scores by item."""
    return ListLayout.of(
        scores.filter(col("model_id").isin(get_model_ids(blends))), "item_id"
    )


def truncate_long_lists(
    staged: DataFrame, layout: ListLayout, blends: Sequence[Blend], cap: int | None
) -> tuple[DataFrame, int | None]:
    """Truncate long lists in a staged ``blend`` result to their top ``cap`` rows to remove skew.

    Returns the rows and an upper estimate of the row count, based on the blend's ``layout``. If
    ``cap`` is None or too high to make a list short, returns the input unchanged and None.
    """
    if cap is None or cap > get_slice_rows(staged):
        return staged, None
    products_per_model = Counter(model_id for b in blends for model_id in b.model_ids)
    rows_per_score = max(products_per_model.values(), default=0)
    estimated_rows = rows_per_score * (layout.rows - layout.long_rows)
    if not layout.long_keys:
        return staged, estimated_rows
    is_long = col("item_id").isin(layout.long_keys)
    long_df = repartition_for_rows(
        staged.filter(is_long), PAIR_KEY, rows_per_score * layout.long_rows
    )
    truncated = stage(top_k_per_list(long_df, PRODUCT_LIST_KEYS, cap).drop("rank"))
    estimated_rows += len(layout.long_keys) * len(blends) * cap
    return staged.filter(~is_long).unionByName(truncated), estimated_rows


def blend_catalog_scores(
    catalog_scores: DataFrame, blends: Sequence[Blend]
) -> DataFrame:
    """Blend scores that already have ``entity_class`` and are filtered to catalog items."""
    return _score_products(
        build_score_matrix(
            catalog_scores, _CLASSIFIED_PAIR_KEYS, _build_blend_model_columns(blends)
        ),
        blends,
    )


def blend_staged(catalog_scores: DataFrame, blends: Sequence[Blend]) -> DataFrame:
    """Stage a full catalog's scores, partition them by item and apply ``blend_catalog_scores``."""
    scores = stage(catalog_scores.select("model_id", *_CLASSIFIED_PAIR_KEYS, "score"))
    return transform_per_list(
        scores, "item_id", lambda part: blend_catalog_scores(part, blends)
    )


def get_catalog_scores(
    scores: DataFrame, catalog: DataFrame, blends: Sequence[Blend]
) -> DataFrame:
    """Return catalog items' max score per contributing model and pair, with ``entity_class``."""
    return _apply_to_catalog_scores(
        scores, catalog, blends, lambda part: deduplicate_scores(part, "entity_class")
    )


def build_catalog_matrix(
    scores: DataFrame,
    catalog: DataFrame,
    blends: Sequence[Blend],
    columns: Mapping[str, str] | None = None,
    per_item: ListTransform = unchanged,
) -> DataFrame:
    """Build a score matrix for the catalog items' pairs, with one column per model by default."""
    columns = _build_blend_model_columns(blends) if columns is None else columns
    return _apply_to_catalog_scores(
        scores,
        catalog,
        blends,
        lambda part: per_item(build_score_matrix(part, _CLASSIFIED_PAIR_KEYS, columns)),
    )


def estimate_max_blended_rows(scores: DataFrame, blends: Sequence[Blend]) -> int:
    """Return an upper bound on ``blend`` output rows: one per score and product that uses it."""
    contributing_scores = scores.filter(col("model_id").isin(get_model_ids(blends)))
    counts_by_model = dict(contributing_scores.groupBy("model_id").count().collect())
    return sum(
        counts_by_model.get(model_id, 0) for b in blends for model_id in b.model_ids
    )


def get_model_ids(blends: Sequence[Blend]) -> list[int]:
    return sorted({model_id for b in blends for model_id in b.model_ids})


def model_column(model_id: int) -> str:
    """Return the name of a model's column in a score matrix."""
    return f"model_{model_id}".replace("-", "minus_")


def build_model_columns(model_ids: Iterable[int]) -> dict[str, str]:
    """Build the ``columns`` mapping for a score matrix with one column per model."""
    return {model_column(model_id): f"model_id = {model_id}" for model_id in model_ids}


def build_score_matrix(
    scores: DataFrame, keys: Sequence[str], columns: Mapping[str, str]
) -> DataFrame:
    """Pivot to one row per key. Each column is the max score of rows matching its SQL condition."""
    aggs = [
        expr(f"max(if({cond}, score, NULL)) AS {name}")
        for name, cond in columns.items()
    ]
    return scores.groupBy(*keys).agg(*aggs) if aggs else scores.select(*keys).limit(0)


def build_blend_formula(blend_: Blend) -> Column:
    """Build a blend's expression over a matrix row; null if none of its models has a score."""
    terms = [(model_column(e.model_id), e.weight) for e in blend_.contributing]
    matches_class = col("entity_class") == blend_.product.entity_class
    return when(matches_class, weighted_mean(terms, blend_.total_weight))


def weighted_mean(terms: Sequence[tuple[str, float]], total_weight: float) -> Column:
    """Sum (column, weight) terms in order and divide by ``total_weight``; null if all are null."""
    if not terms:
        return expr("double(NULL)")
    has_score = f"coalesce({', '.join(name for name, _ in terms)}) IS NOT NULL"
    weighted_sum = " + ".join(
        f"{weight!r}D * coalesce({name}, 0D)" for name, weight in terms
    )
    return expr(f"if({has_score}, (0D + {weighted_sum}) / {total_weight!r}D, NULL)")


def mix(matrix: DataFrame, formulas: Sequence[Column]) -> DataFrame:
    """Explode matrix rows to one per non-null formula result, with ``formula_no`` and ``score``."""
    results = array(*formulas).cast("array<double>")
    exploded = matrix.select("*", posexplode(results).alias("formula_no", "score"))
    return exploded.filter("score IS NOT NULL")


def formula_label(values: Sequence, data_type: str) -> Column:
    """Look up ``values[formula_no]`` for rows returned by ``mix``."""
    return get(lit(list(values)).cast(f"array<{data_type}>"), "formula_no")


def product_label(blends: Sequence[Blend]) -> Column:
    return formula_label([b.product.name for b in blends], "string").alias("product")


def best_candidates(blended: DataFrame, cap: int | None) -> DataFrame:
    """Return the rows to serve: the top positive scores per product and item, with ``rank``."""
    return top_k_per_list(blended.filter("score > 0"), PRODUCT_LIST_KEYS, cap)


def assemble_lists(blended: DataFrame, cap: int) -> DataFrame:
    """Collect the top ``cap`` positive-score candidates per product and item into ``members``.

    ``cut`` is the number of positive-score candidates dropped by the cap.
    """
    positive_scores = stage(blended.filter("score > 0"))
    top_rows = top_k(positive_scores, PRODUCT_LIST_KEYS, cap)
    lists = collect_ranked_lists(
        top_rows, PRODUCT_LIST_KEYS, "struct(candidate_id, score)", "members"
    )
    sizes = positive_scores.groupBy(*PRODUCT_LIST_KEYS).agg(
        count("*").alias("positive")
    )
    return lists.join(sizes, PRODUCT_LIST_KEYS).selectExpr(
        "product", "item_id", "members", "positive - size(members) AS cut"
    )


def blend_rescaled(
    scores: DataFrame, catalog: DataFrame, blends: Sequence[Blend]
) -> DataFrame:
    """Blend after min-max scaling scores per item and model; constant lists scale to 1."""
    deduped = stage(get_catalog_scores(scores, catalog, blends))
    keys = ["item_id", "model_id"]
    ranges = deduped.groupBy(*keys).agg(
        F.min("score").alias("low"), F.max("score").alias("high")
    )
    rescaled = expr("if(high = low, 1D, (score - low) / (high - low))")
    return blend_staged(
        spread_join(deduped, ranges, keys).withColumn("score", rescaled), blends
    )


def blend_by_rank(
    scores: DataFrame,
    catalog: DataFrame,
    blends: Sequence[Blend],
    offset: int = FUSION_OFFSET,
) -> DataFrame:
    """Blend using reciprocal rank fusion. Tied scores share a rank."""
    deduped = stage(get_catalog_scores(scores, catalog, blends))
    ranked = rank_in_groups(
        deduped, ["item_id", "model_id", "entity_class"], ["-score"], "place"
    )
    return blend_staged(
        ranked.withColumn("score", expr(f"1D / ({offset} + place)")), blends
    )


def blend_as_of(
    scores: DataFrame, catalog: DataFrame, blends: Sequence[Blend], days: Sequence[date]
) -> DataFrame:
    """Compute the point-in-time blend at the start of each day, labeled with ``run_date``.

    All days share one scan and one shuffle: the matrix has a column per model and day. It is
    unpivoted by day before the formulas are applied, so more days do not mean more formulas.
    """
    loaded_scores = scores.filter(col("loaded_at") < start_of_day(max(days)))
    columns = {
        f"{model_column(model_id)}_{day:%Y%m%d}": (
            f"model_id = {model_id} AND loaded_at < TIMESTAMP '{start_of_day(day).isoformat()}'"
        )
        for day in days
        for model_id in get_model_ids(blends)
    }

    def build_day_struct(day: date) -> Column:
        score_cols = (
            col(f"{name}_{day:%Y%m%d}").alias(name)
            for name in _build_blend_model_columns(blends)
        )
        return struct(lit(day).alias("run_date"), *score_cols)

    matrix = build_catalog_matrix(loaded_scores, catalog, blends, columns)
    daily_matrix = matrix.select(
        *_CLASSIFIED_PAIR_KEYS, inline(array(*map(build_day_struct, days)))
    )
    return _score_products(daily_matrix, blends, "run_date")


def blend_incrementally(
    stored_blend: DataFrame,
    previous_scores: DataFrame,
    new_scores: DataFrame,
    catalog: DataFrame,
    blends: Sequence[Blend],
) -> DataFrame:
    """Return the rows that new scores insert or update in a stored blend, with ``old_score``.

    A blended score depends only on its own pair, so only the pairs in ``new_scores`` are
    recomputed, even if their item has a very long list.
    """
    affected_pairs = stage(
        filter_valid_scores(new_scores, get_model_ids(blends))
        .select(*PAIR_KEY)
        .distinct()
    )

    def filter_affected_pairs(df: DataFrame) -> DataFrame:
        # Spark may push a semi join below its left side's shuffle, so repartition both sides.
        row_count = df.count()
        return repartition_for_rows(df, PAIR_KEY, row_count).join(
            repartition_for_rows(affected_pairs, PAIR_KEY, row_count),
            PAIR_KEY,
            "left_semi",
        )

    new_blend = blend(
        stage(filter_affected_pairs(previous_scores).unionByName(new_scores)),
        catalog,
        blends,
    )
    old_blend = filter_affected_pairs(stored_blend).withColumnRenamed(
        "score", "old_score"
    )
    return new_blend.join(old_blend, [*PAIR_KEY, "product"], "left").filter(
        "NOT score <=> old_score"
    )


def _with_entity_class(scores: DataFrame, blends: Sequence[Blend]) -> DataFrame:
    classes = {
        (model_id, b.product.entity_class) for b in blends for model_id in b.model_ids
    }
    lookup = small_frame(
        scores.sparkSession, sorted(classes), "model_id long, entity_class string"
    )
    return filter_valid_scores(scores, get_model_ids(blends)).join(
        broadcast(lookup), "model_id"
    )


def _apply_to_catalog_scores(
    scores: DataFrame,
    catalog: DataFrame,
    blends: Sequence[Blend],
    transform: ListTransform,
) -> DataFrame:
    """Apply ``transform`` to the catalog items' scores after adding ``entity_class``."""
    return union_all(map(transform, _split_by_list_size(scores, catalog, blends)))


def _split_by_list_size(
    scores: DataFrame,
    catalog: DataFrame,
    blends: Sequence[Blend],
    layout: ListLayout | None = None,
) -> list[DataFrame]:
    """Split catalog scores, with ``entity_class``, into short lists, then long lists if any."""
    layout = layout or plan_item_layout(scores, blends)
    scores = _with_entity_class(scores, blends)
    catalog_items = catalog.selectExpr(
        "item_id AS listed_id", "entity_class AS listed_class"
    ).distinct()
    # An equality on entity_class would make it a second join key and shuffle the scores again.
    in_catalog = expr(
        "item_id = listed_id AND array_contains(array(listed_class), entity_class)"
    )
    parts = [
        layout.short(scores).join(
            layout.short(catalog_items, "listed_id"), in_catalog, "left_semi"
        )
    ]
    if layout.long_keys:
        skewed_items = catalog_items.filter(col("listed_id").isin(layout.long_keys))
        parts.append(
            layout.long(scores.join(broadcast(skewed_items), in_catalog, "left_semi"))
        )
    return parts


def _build_blend_model_columns(blends: Sequence[Blend]) -> dict[str, str]:
    return build_model_columns(get_model_ids(blends))


def _score_products(
    matrix: DataFrame, blends: Sequence[Blend], *extra_columns: str
) -> DataFrame:
    blends = [b for b in blends if b.contributing]
    scored = mix(matrix, [build_blend_formula(b) for b in blends])
    return scored.select(product_label(blends), *extra_columns, *PAIR_KEY, "score")
