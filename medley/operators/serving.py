"""Operations on the serving table: (store_key, candidate_id, score, expires_at).

Publishing overwrites lists by key. A new list replaces all of its key's existing rows, which
deletes the key if none of the new scores is positive. A key without a new list keeps its rows
until they expire.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    inline_outer,
    isnull,
    lit,
    struct,
    when,
)

from medley.config import Product
from medley.functions.numbers import SCORE_TOLERANCE, score_bucket
from medley.functions.times import after_midnight
from medley.operators.joins import hash_prefixed_join, spread_join
from medley.operators.ownership import product_table
from medley.operators.partitioning import (
    ListTransform,
    repartition_for_rows,
    transform_per_list,
    unchanged,
)
from medley.operators.ranking import (
    RANK_ORDER,
    with_store_key_hash,
    rank_in_groups,
    collect_ranked_lists,
    get_slice_rows,
    top_k,
)
from medley.sources.workspace import stage

LIST_KEY = ["store_key"]
MEMBER_KEY = ["store_key", "candidate_id"]
SERVING_COLUMNS = [*MEMBER_KEY, "score", "expires_at"]


def is_live(as_of: datetime) -> Column:
    """Return whether a row is unexpired at ``as_of``. Rows with a null expiry never expire."""
    return isnull("expires_at") | (col("expires_at") > as_of)


def live(served: DataFrame, as_of: datetime) -> DataFrame:
    return served.filter(is_live(as_of))


def with_ranks(served: DataFrame) -> DataFrame:
    """Add each row's rank within its key. Lists that predate the cap may be very long."""
    ranked = rank_in_groups(served, LIST_KEY)
    return ranked.selectExpr(*MEMBER_KEY, "score", "int(rank) AS rank", "expires_at")


def written_lists(snapshots: DataFrame) -> DataFrame:
    """Return (store_key, product, item_id) for each list in one day's snapshots."""
    columns = ["store_key", "product", "item_id"]
    if "rank" not in snapshots.columns:
        return snapshots.select(*columns).distinct()
    unranked = snapshots.filter("rank IS NULL").select(*columns).distinct()
    return snapshots.filter("rank = 1").select(*columns).union(unranked)


def winning_lists(
    snapshots: DataFrame,
    products: Sequence[Product],
    cap: int | None,
    per_key: ListTransform = unchanged,
    short_rows: int | None = None,
) -> DataFrame:
    """Select one list per key from a day's snapshots and return its top ``cap`` rows with ranks.

    If several products write the same key, only the list of the last to run is used. Non-positive
    scores are retained so that keys to be deleted still have rows. ``snapshots`` is evaluated more
    than once. ``per_key`` is applied to the result within its existing partitioning. See
    ``transform_per_list`` for ``short_rows``.
    """
    run_orders = product_table(snapshots.sparkSession, products, "run_order")
    lists = snapshots.join(run_orders, "product").select(
        *MEMBER_KEY, "score", "run_order"
    )
    if cap is None:
        last_runs = lists.groupBy(*LIST_KEY).agg(F.max("run_order").alias("run_order"))
        return per_key(
            top_k(
                spread_join(lists, last_runs, last_runs.columns).drop("run_order"),
                LIST_KEY,
                cap,
            )
        )

    def select_top_rows(df: DataFrame) -> DataFrame:
        # Rank later products first to resolve key conflicts and apply the cap in a single shuffle.
        df, keys = with_store_key_hash(df)
        order_by = ["-bigint(run_order)", *RANK_ORDER]
        ranked = top_k(df, keys, cap, order_by, input_files=len(snapshots.inputFiles()))
        ranked = ranked.withColumn(
            "last", F.max("run_order").over(Window.partitionBy(*keys))
        )
        return per_key(
            ranked.filter("run_order = last").select(*MEMBER_KEY, "score", "rank")
        )

    return transform_per_list(lists, "store_key", select_top_rows, short_rows)


def publish_lists(
    served: DataFrame,
    snapshots: DataFrame,
    written_keys: DataFrame,
    products: Sequence[Product],
    as_of: datetime,
    cap: int | None,
    lifetime: timedelta,
) -> DataFrame:
    """Return the ranked serving table after publishing one day's snapshots.

    ``published`` flags new rows. ``written_keys`` is the output of ``written_lists(snapshots)``.
    New lists are ranked when they are capped, so only retained rows are ranked separately.
    """
    new_rows = _capped_lists(snapshots, written_keys, products, cap).filter("score > 0")
    # A key appears at most once per product, so deduplicating before the join is not worthwhile.
    replaced = written_keys.select(*LIST_KEY, lit(True).alias("replaced"))
    retained = spread_join(live(served, as_of), replaced, LIST_KEY, "left").filter(
        "replaced IS NULL"
    )
    retained = with_ranks(stage(retained.drop("replaced"))).withColumn(
        "published", lit(False)
    )
    publish_cols = {"expires_at": lit(as_of + lifetime), "published": lit(True)}
    return retained.unionByName(new_rows.withColumns(publish_cols))


def positive_lists(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect capped, ranked rows into possibly empty arrays of positive-score ``members``."""
    lists = collect_ranked_lists(ranked, keys, "struct(candidate_id, score)", "members")
    return lists.withColumn(
        "members", expr("filter(members, member -> member.score > 0)")
    )


def apply_updates(
    served: DataFrame, updates: DataFrame, as_of: datetime, lifetime: timedelta
) -> DataFrame:
    """Apply (store_key, replaces, members) updates and refresh the expiry of every key in them."""
    expires_at = lit(as_of + lifetime)
    updated_expiry = when(isnull("replaces"), col("expires_at")).otherwise(expires_at)
    retained = (
        spread_join(
            live(served, as_of), updates.select(*LIST_KEY, "replaces"), LIST_KEY, "left"
        )
        .filter("replaces IS NOT TRUE")
        .withColumn("expires_at", updated_expiry)
    )
    new_rows = updates.select(
        *LIST_KEY, inline_outer("members"), expires_at.alias("expires_at")
    )
    return retained.select(*SERVING_COLUMNS).unionByName(
        new_rows.filter("candidate_id IS NOT NULL")
    )


class Rollback(NamedTuple):
    """The serving rows that a rollback keeps, drops and restores from snapshots."""

    kept: DataFrame
    dropped: DataFrame
    restored: DataFrame


def roll_back(
    served: DataFrame,
    history: DataFrame,
    bad_run_date: date,
    as_of: datetime,
    cap: int,
    lifetime: timedelta,
) -> Rollback:
    """Roll back one daily run of a product, given its ranked snapshot rows in ``history``.

    Each key written on ``bad_run_date`` reverts to its most recent earlier list, with that list's
    original expiry. Rows that have expired by ``as_of`` are also dropped, regardless of key.
    """
    history = history.filter(col("run_date") <= bad_run_date)
    history = stage(history.select(*MEMBER_KEY, "score", "rank", "run_date"))
    affected_keys = stage(
        history.groupBy(*LIST_KEY)
        .agg(
            F.max("run_date").alias("last_date"),
            F.max(when(col("run_date") < bad_run_date, col("run_date"))).alias(
                "run_date"
            ),
        )
        .filter(col("last_date") == bad_run_date)
    )
    publishable = history.filter(f"score > 0 AND rank <= {cap}")
    restored = publishable.join(affected_keys, [*LIST_KEY, "run_date"], "left_semi")
    restored = live(
        restored.withColumn("expires_at", after_midnight("run_date", lifetime)), as_of
    )
    joined = spread_join(served, affected_keys, LIST_KEY, "left")
    should_keep = isnull("last_date") & is_live(as_of)
    kept, dropped = (
        joined.filter(condition).select(*SERVING_COLUMNS)
        for condition in (should_keep, ~should_keep)
    )
    return Rollback(kept, dropped, stage(restored.select(*SERVING_COLUMNS)))


def expiry_report(
    served: DataFrame, as_of: datetime, warning_period: timedelta
) -> DataFrame:
    """Count expired and live rows per key, and flag keys expiring within ``warning_period``."""
    is_unexpired = is_live(as_of)
    status = (
        when(expr("live_members = 0"), "expired")
        .when(isnull("next_expiry"), "no_expiry")
        .when(col("next_expiry") <= as_of + warning_period, "expiring")
        .otherwise("live")
    )
    counts = served.groupBy(*LIST_KEY).agg(
        count_if(~is_unexpired).alias("expired_members"),
        count_if(is_unexpired).alias("live_members"),
        F.min(when(is_unexpired, col("expires_at"))).alias("next_expiry"),
    )
    return counts.withColumn("status", status)


def change_report(
    before: DataFrame, incoming: DataFrame, max_rows: int | None = None
) -> DataFrame:
    """Report per key how the output of ``winning_lists`` would change the live rows in ``before``.

    Partitions are sized for ``max_rows`` incoming rows; if it is omitted, the rows are counted.
    """
    incoming = incoming.selectExpr(
        *MEMBER_KEY, "score > 0 AS is_fresh", "rank = 1 AS is_first"
    )
    incoming = stage(incoming.filter("is_fresh OR is_first"))
    new_stats = incoming.groupBy(*LIST_KEY).agg(
        expr("count_if(is_fresh) AS fresh"),
        expr("any(is_fresh AND is_first) AS has_best"),
        expr("true AS has_list"),
    )
    publishable = incoming.filter("is_fresh")
    old_best = expr(
        "min(struct(-score AS cost, candidate_id)).candidate_id AS old_best"
    )
    old_members = expr("count(*) AS old_members")
    before = before.filter("score IS NOT NULL")
    old_stats = transform_per_list(
        before, "store_key", lambda df: df.groupBy(*LIST_KEY).agg(old_members, old_best)
    )
    # The top candidate can only be unchanged if it appears in both the old and the new list.
    common_best = expr("max(if(is_first, candidate_id, NULL)) AS common_best")
    common_stats = (
        repartition_for_rows(
            publishable.select(*MEMBER_KEY, "is_first"),
            MEMBER_KEY,
            max_rows or incoming.count(),
        )
        .join(before, MEMBER_KEY)
        .groupBy(*LIST_KEY)
        .agg(expr("count(*) AS common"), common_best)
    )
    key_stats = (
        new_stats.join(common_stats, LIST_KEY, "left")
        .join(old_stats, LIST_KEY, "full")
        .fillna({"has_list": False, "old_members": 0, "fresh": 0, "common": 0})
    )
    return key_stats.filter("old_members + fresh > 0").selectExpr(
        "store_key",
        "CASE WHEN NOT has_list THEN 'kept' WHEN old_members = 0 THEN 'created'"
        " WHEN fresh = 0 THEN 'deleted' ELSE 'replaced' END AS outcome",
        "old_members",
        "if(has_list, fresh, old_members) AS new_members",
        "if(has_list, common, old_members) AS common_members",
        "CASE WHEN NOT has_list THEN false WHEN has_best AND old_best IS NOT NULL"
        " THEN old_best IS DISTINCT FROM common_best END AS best_changed",
    )


def reconcile(served: DataFrame, lists: DataFrame) -> DataFrame:
    """For each key in ``lists``, compare the served rows with the list's positive-score rows."""
    score_diff = "if(new_score > 0, abs(new_score - old_score), NULL)"
    key_stats = (
        _join_old_and_new(served, lists)
        .groupBy(*LIST_KEY)
        .agg(
            expr("count(new_score) > 0 AS has_list"),
            expr(f"count_if({score_diff} <= {SCORE_TOLERANCE}) AS matching"),
            expr(f"count_if({score_diff} > {SCORE_TOLERANCE}) AS changed"),
            expr("count_if(new_score > 0 AND old_score IS NULL) AS missing"),
            expr(
                "count_if(old_score IS NOT NULL AND (new_score > 0) IS NOT TRUE) AS extra"
            ),
        )
    )
    in_sync = expr("changed + missing + extra = 0")
    return key_stats.filter("has_list").drop("has_list").withColumn("in_sync", in_sync)


def to_store_state(served: DataFrame, as_of: datetime) -> DataFrame:
    """Return live rows with the store's key-level expiry: the latest expiry among a key's rows.

    Only keys with mixed expiries are joined back. ``served`` is evaluated more than once.
    """
    live_rows = live(served, as_of).filter("store_key IS NOT NULL")
    expiries = live_rows.groupBy(*LIST_KEY).agg(
        expr("min(expires_at) AS earliest"),
        expr("if(every(expires_at IS NOT NULL), max(expires_at), NULL) AS latest"),
    )
    mixed_expiries = stage(expiries.filter("NOT earliest <=> latest"))
    expiry = "if(earliest IS NULL, expires_at, latest) AS expires_at"
    return spread_join(live_rows, mixed_expiries, LIST_KEY, "left").selectExpr(
        *MEMBER_KEY, "score", expiry
    )


def diff_store_states(current: DataFrame, target: DataFrame) -> DataFrame:
    """Return the per-key ``action`` and new expiry needed to turn ``current`` into ``target``."""
    action = """
        CASE WHEN count(old) = 0 THEN 'create'
             WHEN count(new) = 0 THEN 'delete'
             WHEN NOT every(old.score <=> new.score) THEN 'replace'
             WHEN NOT every(old.expires_at <=> new.expires_at) THEN 'expire'
             ELSE 'none' END"""
    old = current.select(*MEMBER_KEY, struct("score", "expires_at").alias("old"))
    new = target.select(*MEMBER_KEY, struct("score", "expires_at").alias("new"))
    by_key = hash_prefixed_join(old, new, MEMBER_KEY, "full").groupBy(*LIST_KEY)
    return by_key.agg(
        expr(action).alias("action"), F.max("new.expires_at").alias("expires_at")
    )


def collect_first_pages(members: DataFrame, page_size: int) -> DataFrame:
    """Return each key's number of ``members`` and the candidate ids on its first ``page``."""
    members, keys = with_store_key_hash(members)
    pages = collect_ranked_lists(
        top_k(members, keys, page_size), keys, "candidate_id", "page"
    )
    sizes = members.groupBy(*keys).agg(count("*").alias("members"))
    return sizes.join(pages, keys).select(*LIST_KEY, "members", "page")


def collect_full_lists(members: DataFrame) -> DataFrame:
    """Return one row per key with all of its ``members``, sorted by descending score.

    This is the only place that collects uncapped lists, for formats with one list per line.
    Long lists are split into score buckets, which are sorted in parallel and then concatenated.
    """
    sizes = members.groupBy(*LIST_KEY).count()
    long_keys = stage(sizes.filter(col("count") > get_slice_rows(members)))
    sorted_expr = "sort_array(collect_list(struct(-score AS cost, candidate_id)))"
    restore_score = (
        "member -> struct(member.candidate_id AS candidate_id, -member.cost AS score)"
    )
    sorted_members = expr(f"transform({sorted_expr}, {restore_score}) AS members")
    short_lists = (
        spread_join(members, long_keys, LIST_KEY, "left_anti")
        .groupBy(*LIST_KEY)
        .agg(sorted_members)
    )
    return short_lists.union(
        spread_join(members, long_keys, LIST_KEY, "left_semi")
        .groupBy(*LIST_KEY, score_bucket("-score").alias("band"))
        .agg(sorted_members)
        .groupBy(*LIST_KEY)
        .agg(expr("flatten(sort_array(collect_list(struct(band, members))).members)"))
    )


def _capped_lists(
    snapshots: DataFrame,
    written_keys: DataFrame,
    products: Sequence[Product],
    cap: int | None,
) -> DataFrame:
    """Compute ``winning_lists``, skipping the shuffle for pre-ranked lists with no key conflict."""
    if cap is None or "rank" not in snapshots.columns:
        return winning_lists(snapshots, products, cap)
    duplicate_keys = stage(written_keys.groupBy(*LIST_KEY).count().filter("count > 1"))
    top_rows = snapshots.filter(f"rank <= {cap}")
    unresolved = snapshots.filter("rank IS NULL")
    first, last = duplicate_keys.agg(F.min("store_key"), F.max("store_key")).first()
    if first is not None:
        # A product's keys share a prefix, so Parquet statistics can prune data outside this range.
        in_range = top_rows.filter(_key_range(first, last))
        unresolved = unresolved.unionByName(
            stage(spread_join(in_range, duplicate_keys, LIST_KEY, "left_semi"))
        )
        top_rows = spread_join(top_rows, duplicate_keys, LIST_KEY, "left_anti")
    resolved = winning_lists(unresolved, products, cap)
    return resolved.union(top_rows.select(*resolved.columns))


def _key_range(first: str, last: str) -> Column:
    # Invalid UTF-8 bytes are replaced when a key is collected, making it unreliable as a bound.
    if "\N{REPLACEMENT CHARACTER}" in first + last:
        return lit(True)
    return col("store_key").between(first, last)


def _join_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    old = old.selectExpr(*MEMBER_KEY, "score AS old_score")
    return old.join(
        new.selectExpr(*MEMBER_KEY, "score AS new_score"), MEMBER_KEY, "full"
    )
