"""Look up catalog items in the model keyspace of the key-value store.

A lookup joins keys built from the catalog and models to the store's contents. Both sides have
about one row per key, so the join cannot be skewed; lists are exploded afterwards.
"""

from collections.abc import Iterable
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    expr,
    inline,
    is_valid_utf8,
    isnull,
    when,
)

from medley.config import Blend, Model
from medley.functions.numbers import is_finite
from medley.operators.joins import spread_join
from medley.sources.frames import small_frame


def model_keys(catalog: DataFrame, models: Iterable[Model]) -> DataFrame:
    """Build a ``store_key`` for each model and each catalog item of its entity class."""
    return _build_store_keys(
        catalog, {(model, model.entity_class) for model in models if model.entity_class}
    )


def blend_keys(catalog: DataFrame, blends: Iterable[Blend]) -> DataFrame:
    """Build store keys for each blend's contributing models, using its product's entity class."""
    model_classes = {
        (entry.model, b.product.entity_class)
        for b in blends
        for entry in b.contributing
    }
    return _build_store_keys(catalog, model_classes)


def lookup_lists(keys: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Look up the sorted sets for ``keys`` and return valid scores and rejected members.

    A member is rejected if it is invalid UTF-8 or its score is infinite, as recorded in ``reason``.
    Missing keys and keys of another type produce no rows.
    """
    lists = store.filter("store_type = 'zset'").select("store_key", "members")
    members = keys.join(lists, "store_key").select(*keys.columns, inline("members"))
    is_utf8 = is_valid_utf8(expr("string(member)"))
    scores = members.filter(is_utf8 & is_finite("score")).selectExpr(
        *keys.columns, "string(member) AS candidate_id", "score"
    )
    reason = when(~is_utf8, "not_utf8").when(~is_finite("score"), "infinite_score")
    return scores, members.withColumn("reason", reason).filter("reason IS NOT NULL")


def lookup_strings(keys: DataFrame, store: DataFrame) -> DataFrame:
    """Return each key's raw string value with a ``status`` of found, wrong_type or missing."""
    values = store.select("store_key", "store_type", "text_value")
    return keys.join(values, "store_key", "left").selectExpr(
        *keys.columns,
        "CASE WHEN store_type = 'string' THEN 'found'"
        " WHEN store_type IS NOT NULL THEN 'wrong_type' ELSE 'missing' END AS status",
        "if(store_type = 'string', text_value, NULL) AS text_value",
    )


def summarize_lists(store: DataFrame) -> DataFrame:
    """Return each sorted set's size, score sum and top candidate. A set may span several rows."""
    to_sort_key = "m -> struct(-m.score AS cost, string(m.member) AS candidate_id)"
    partial_stats = store.filter("size(members) > 0").selectExpr(
        "store_key",
        "size(members) AS members",
        "aggregate(members.score, 0D, (total, score) -> total + score) AS score_sum",
        f"array_min(transform(members, {to_sort_key})) AS best",
    )
    return partial_stats.groupBy("store_key").agg(
        expr("sum(members) AS members"),
        expr("sum(score_sum) AS score_sum"),
        expr("min(best).candidate_id AS best_candidate"),
    )


def with_model_store_key(scores: DataFrame, models: Iterable[Model]) -> DataFrame:
    """Add ``store_key``, and a rejection ``reason`` for rows that cannot be written to the store.

    If the keys of two models collide, the higher model id takes precedence.
    """
    model_prefixes = [
        (model.model_id, model.key_prefix(model.entity_class))
        for model in models
        if model.store_type == "zset" and model.entity_class
    ]
    prefixes = small_frame(
        scores.sparkSession, model_prefixes, "model_id bigint, key_prefix string"
    )
    reason = (
        when(isnull("key_prefix"), "not_a_list_model")
        .when(isnull("item_id") | isnull("candidate_id"), "missing_id")
        .when(isnull("score") | ~is_finite("score"), "bad_score")
    )
    keyed = scores.join(broadcast(prefixes), "model_id", "left").select(
        *("model_id", "item_id", "candidate_id", "score", reason.alias("reason")),
        concat("key_prefix", "item_id").alias("store_key"),
    )
    # Keys can only collide if one model's prefix starts with another model's prefix.
    overlapping_ids = {
        m
        for (a, x), (b, y) in permutations(model_prefixes, 2)
        if x.startswith(y)
        for m in (a, b)
    }
    collisions = (
        keyed.filter(isnull("reason") & col("model_id").isin(sorted(overlapping_ids)))
        .groupBy("store_key")
        .agg(F.max("model_id").alias("owner"), F.min("model_id").alias("rival"))
        .filter("rival < owner")
        .drop("rival")
    )
    final_reason = expr("coalesce(reason, if(model_id < owner, 'key_taken', NULL))")
    joined = spread_join(keyed, collisions, ["store_key"], "left")
    return joined.withColumn("reason", final_reason).drop("owner")


def _build_store_keys(
    catalog: DataFrame, model_classes: set[tuple[Model, str]]
) -> DataFrame:
    prefixes = small_frame(
        catalog.sparkSession,
        sorted(
            (model.model_id, name, model.key_prefix(name))
            for model, name in model_classes
        ),
        "model_id bigint, entity_class string, key_prefix string",
    )
    items = catalog.filter(
        col("entity_class").isin(sorted({name for _, name in model_classes}))
    )
    keyed = items.distinct().join(broadcast(prefixes), "entity_class")
    return keyed.selectExpr(
        "model_id",
        "entity_class",
        "item_id",
        "concat(key_prefix, item_id) AS store_key",
    )
