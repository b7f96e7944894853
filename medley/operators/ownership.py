"""Resolve which product and item a store key belongs to.

Every product claims one key for each catalog id of its class. Ids may contain underscores and one
product's prefix may extend another's, so keys can collide. The product that runs last owns the
key, since it would overwrite the others.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import permutations
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, explode, expr, lit, startswith

from medley.config import Product
from medley.operators.joins import spread_join
from medley.operators.ranking import with_store_key_hash, top_k
from medley.sources.frames import small_frame


def product_table(
    spark: SparkSession, products: Sequence[Product], *columns: str
) -> DataFrame:
    """Build a broadcast lookup table of ``product`` and the given configuration columns."""
    rows = [
        (p.name, p.entity_class, p.key_prefix, p.source, p.rerank_mode, p.run_order)
        for p in products
    ]
    schema = (
        "product string, entity_class string, key_prefix string, source string,"
        " rerank_mode int, run_order int"
    )
    return broadcast(small_frame(spark, rows, schema).select("product", *columns))


def with_store_key(df: DataFrame, products: Sequence[Product]) -> DataFrame:
    """Add the ``store_key`` of each row's product and item; null if either is missing."""
    prefixes = product_table(df.sparkSession, products, "key_prefix")
    with_prefix = df.join(prefixes, "product", "left")
    return with_prefix.selectExpr(
        *df.columns, "concat(key_prefix, item_id) AS store_key"
    )


def key_claims(catalog: DataFrame, products: Sequence[Product]) -> DataFrame:
    """Return (store_key, product, item_id) for every product and catalog row of its class."""
    prefixes = product_table(
        catalog.sparkSession, products, "entity_class", "key_prefix"
    )
    claims = catalog.join(prefixes, "entity_class")
    return claims.selectExpr(
        "concat(key_prefix, item_id) AS store_key", "product", "item_id"
    )


def find_key_collisions(claims: DataFrame, products: Sequence[Product]) -> DataFrame:
    """Return the distinct claims on colliding keys, with a ``claims`` count and a ``wins`` flag.

    Two products can collide only if one's prefix starts with the other's, and only on keys under
    the longer prefix. All other claims are dropped before the shuffle.
    """
    overlaps = [
        (a, b)
        for a, b in permutations(products, 2)
        if a.key_prefix.startswith(b.key_prefix)
    ]
    at_risk = claims.filter(
        col("product").isin([p.name for pair in overlaps for p in pair])
    )
    at_risk = at_risk.filter(
        _has_product_prefix([longer for longer, _ in overlaps])
    ).distinct()
    key_window = Window.partitionBy("store_key")
    return (
        at_risk.join(
            product_table(claims.sparkSession, products, "run_order"), "product"
        )
        .select(
            "store_key",
            "product",
            "item_id",
            count("*").over(key_window).alias("claims"),
            (col("run_order") == F.max("run_order").over(key_window)).alias("wins"),
        )
        .filter("claims > 1")
    )


def resolve_key_owners(
    members: DataFrame, catalog: DataFrame, products: Sequence[Product]
) -> DataFrame:
    """Return (store_key, product, entity_class, source, item_id) for owned keys in ``members``.

    Each key is matched against the product prefixes and its suffix is looked up in the catalog.
    This is much cheaper than generating every product's keys for the whole catalog.
    """
    prefixes = lit(sorted({product.key_prefix for product in products})).cast(
        "array<string>"
    )
    matching_prefixes = F.filter(
        prefixes, lambda prefix: startswith("store_key", prefix)
    )
    product_cols = ("entity_class", "key_prefix", "source", "run_order")
    parsed_keys = (
        members.select("store_key")
        .distinct()
        .withColumn("key_prefix", explode(matching_prefixes))
        .join(
            product_table(members.sparkSession, products, *product_cols), "key_prefix"
        )
        .withColumn("item_id", expr("substring(store_key, length(key_prefix) + 1)"))
    )
    owner = expr(
        "max_by(struct(product, entity_class, source, item_id), run_order) AS owner"
    )
    claims = parsed_keys.join(catalog, ["item_id", "entity_class"], "left_semi")
    return claims.groupBy("store_key").agg(owner).select("store_key", "owner.*")


def with_rank_and_owner(
    members: DataFrame,
    catalog: DataFrame,
    products: Sequence[Product],
    cap: int | None = None,
    owner_filter: Sequence[Product] | None = None,
) -> DataFrame:
    """Add rank and key owner columns to served rows, keeping ranks up to ``cap``.

    Keys without an owner are dropped, as are those whose owner is not in ``owner_filter``, if set.
    """
    selected = products if owner_filter is None else owner_filter
    members = members.filter(_has_product_prefix(selected)).select(
        "store_key", "candidate_id", "score"
    )
    owners = resolve_key_owners(members, catalog, products)
    if owner_filter is not None:
        owners = owners.filter(
            col("product").isin([product.name for product in owner_filter])
        )
    ranked = top_k(*with_store_key_hash(members), cap).drop("key_hash")
    return spread_join(ranked, owners, ["store_key"])


def with_removal_reason(
    members: DataFrame, catalog: DataFrame, products: Sequence[Product]
) -> DataFrame:
    """Add a removal ``reason`` to served rows; null for rows that should be kept."""
    classes = resolve_key_owners(members, catalog, products).select(
        "store_key", "entity_class"
    )
    catalog_ids = catalog.selectExpr(
        "item_id AS candidate_id", "entity_class", "true AS listed"
    )
    with_class = spread_join(members, classes, ["store_key"], "left")
    joined = spread_join(
        with_class, catalog_ids.distinct(), ["candidate_id", "entity_class"], "left"
    )
    return joined.selectExpr(
        *members.columns,
        "CASE WHEN entity_class IS NULL THEN 'orphan_key'"
        " WHEN listed IS NULL THEN 'delisted_candidate' END AS reason",
    )


def _has_product_prefix(products: Sequence[Product]) -> Column:
    key = col("store_key")
    prefixes = sorted({product.key_prefix for product in products})
    return reduce(or_, map(key.startswith, prefixes), lit(False))
