"""Assignment of users to experiment arms.

A user's arm is derived from a hash of the experiment name and user id. It can be computed on any
row with both columns, without joining an assignment table, and is stable as users are added or
removed.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace
from fractions import Fraction
from itertools import accumulate, islice, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    try_divide,
)

from medley.config import Experiment, Product, get_active_experiments
from medley.operators.events import (
    deduplicate_events,
    drop_null_events,
    aggregate_user_activity,
)
from medley.operators.joins import spread_join
from medley.operators.ownership import with_store_key
from medley.operators.serving import collect_first_pages
from medley.sources.frames import small_frame

NUM_BUCKETS = 10_000
ARM_KEY = ["experiment", "arm_no"]

# Proposed traffic rates are integers that sum to this total.
RATE_POINTS = 100

_DIGEST_EXPR = "md5(concat(experiment, ':', string(user_id)))"
_BUCKET_EXPR = (
    f"int(bigint(conv(substring({_DIGEST_EXPR}, 1, 8), 16, 10)) % {NUM_BUCKETS})"
)
_IN_ARM_EXPR = "getbit(owned[int(bucket div 32)], bucket % 32) = 1"


def get_arm_buckets(experiment: Experiment) -> list[Sequence[int]]:
    """Return each arm's assigned buckets, defaulting to consecutive ranges sized by rate."""
    if experiment.arms[0].buckets is not None:
        return [arm.buckets for arm in experiment.arms]
    cumulative_rates = accumulate((arm.rate for arm in experiment.arms), initial=0)
    bounds = [
        math.ceil(Fraction(total * NUM_BUCKETS, experiment.total_rate))
        for total in cumulative_rates
    ]
    return [range(start, end) for start, end in pairwise(bounds)]


def arm_table(spark: SparkSession, experiments: Sequence[Experiment]) -> DataFrame:
    """Return one row per arm of each active experiment, with a bitmap of its buckets."""
    rows = []
    for experiment in get_active_experiments(experiments):
        for arm, buckets in zip(
            experiment.arms, get_arm_buckets(experiment), strict=True
        ):
            bitmap = [0] * math.ceil(NUM_BUCKETS / 32)
            for bucket in buckets:
                bitmap[bucket // 32] |= 1 << bucket % 32
            rows.append(
                (
                    experiment.name,
                    arm.arm_no,
                    arm.product.name,
                    arm.source,
                    arm.rate,
                    bitmap,
                )
            )
    schema = (
        "experiment string, arm_no int, product string, arm_source string, rate bigint,"
        " owned array<bigint>"
    )
    return small_frame(spark, rows, schema)


def with_arm(
    df: DataFrame, experiments: Sequence[Experiment], how: str = "inner"
) -> DataFrame:
    """Add bucket, arm_no, product and arm_source columns based on experiment and user_id."""
    arms = arm_table(df.sparkSession, experiments).withColumnRenamed(
        "experiment", "arm_of"
    )
    bucketed = df.withColumn("bucket", expr(_BUCKET_EXPR))
    assigned = bucketed.join(
        broadcast(arms), expr(f"experiment = arm_of AND {_IN_ARM_EXPR}"), how
    )
    return assigned.select(*df.columns, "bucket", "arm_no", "product", "arm_source")


def assign_users(
    feedback_log: DataFrame, experiments: Sequence[Experiment]
) -> DataFrame:
    """Assign every user in the log to an arm of each active experiment."""
    names = lit(
        [experiment.name for experiment in get_active_experiments(experiments)]
    ).cast("array<string>")
    users = drop_null_events(feedback_log, "user_id").select("user_id").distinct()
    enrolled = users.select(explode(names).alias("experiment"), "user_id")
    return with_arm(enrolled, experiments).drop("arm_source")


def route_to_arms(
    feedback_log: DataFrame,
    members: DataFrame,
    experiments: Sequence[Experiment],
    products: Sequence[Product],
    page_size: int,
) -> DataFrame:
    """Route each request to its user's arm and look up that product's first page in ``members``."""
    requests = deduplicate_events(
        feedback_log.filter("action = 'request'"), "experiment", "user_id", "item_id"
    )
    keyed = with_store_key(with_arm(requests, experiments, "left"), products)
    return spread_join(
        keyed, collect_first_pages(members, page_size), ["store_key"], "left"
    ).selectExpr(
        "event_id",
        "product",
        "store_key",
        "coalesce(members, 0) AS members",
        "coalesce(page, array()) AS page",
    )


def find_crossover_users(
    feedback_log: DataFrame, experiments: Sequence[Experiment]
) -> DataFrame:
    """Return users with a request served by a source other than their assigned arm's."""
    requests = drop_null_events(
        feedback_log.filter("action = 'request'"), "source", "user_id"
    )
    requests_by_source = (
        deduplicate_events(requests, "experiment", "user_id", "source", "event_time")
        .groupBy("experiment", "user_id", "source")
        .agg(count("*").alias("answers"), F.min("event_time").alias("first_at"))
    )
    return (
        with_arm(requests_by_source, experiments)
        .withColumn("is_foreign", expr("NOT source <=> arm_source"))
        .groupBy("experiment", "user_id", "product")
        .agg(
            expr("sum(answers) AS requests"),
            expr("sum(if(is_foreign, answers, 0)) AS foreign_requests"),
            expr("count_if(is_foreign) AS foreign_sources"),
            expr("min(if(is_foreign, first_at, NULL)) AS first_foreign_at"),
        )
        .filter("foreign_requests > 0")
    )


def feedback_by_arm(
    feedback_log: DataFrame, experiments: Sequence[Experiment]
) -> DataFrame:
    """Count users, views, clicks and purchases per arm.

    Events are attributed to arms by their logged source, falling back to the user's assigned arm
    only when the source is null.
    """
    arms = arm_table(feedback_log.sparkSession, experiments)
    count_cols = ("views", "clicks", "purchases")
    totals = (
        aggregate_user_activity(feedback_log)
        .withColumn("bucket", expr(f"if(source IS NULL, {_BUCKET_EXPR}, NULL)"))
        .join(broadcast(arms), "experiment")
        .filter(f"source = arm_source OR ({_IN_ARM_EXPR})")
        .groupBy(*ARM_KEY)
        .agg(
            count_distinct("user_id").alias("users"),
            *(F.sum(c).alias(c) for c in count_cols),
        )
    )
    arm_metrics = (
        arms.select(*ARM_KEY, "product").join(totals, ARM_KEY, "left").fillna(0)
    )
    return arm_metrics.withColumn("click_rate", try_divide("clicks", "views"))


def allocate_rate_points(click_rates: Sequence[Fraction]) -> list[int]:
    """Allocate 1 point per arm and the rest by click rate, using the largest remainder method."""
    remaining_points = RATE_POINTS - len(click_rates)
    shares = [remaining_points * rate / sum(click_rates) for rate in click_rates]
    points = [1 + math.floor(share) for share in shares]
    by_remainder = sorted(
        range(len(shares)), key=lambda arm_index: -(shares[arm_index] % 1)
    )
    for arm_index in by_remainder[: RATE_POINTS - sum(points)]:
        points[arm_index] += 1
    return points


def rebalance(
    feedback_log: DataFrame, experiments: Sequence[Experiment]
) -> list[Experiment]:
    """Return the active experiments with traffic reallocated by observed click rate."""
    # Collects at most one row per configured arm. Exact fractions ensure that equal remainders tie.
    click_rates = {
        (row.experiment, row.arm_no): Fraction(row.clicks, row.views)
        for row in feedback_by_arm(feedback_log, experiments)
        .filter("views > 0")
        .collect()
    }
    return [
        _rebalance_experiment(experiment, click_rates)
        for experiment in get_active_experiments(experiments)
    ]


def propose_rates(
    feedback_log: DataFrame, experiments: Sequence[Experiment]
) -> DataFrame:
    """Return each arm's current and proposed rate, and the number of users who would leave it."""
    spark = feedback_log.sparkSession
    new_arms = arm_table(spark, rebalance(feedback_log, experiments))
    new_arms = new_arms.selectExpr(*ARM_KEY, "rate AS new_rate", "owned")
    reassigned_counts = (
        assign_users(feedback_log, experiments)
        .join(broadcast(new_arms), ARM_KEY)
        .groupBy(*ARM_KEY)
        .agg(expr(f"count_if(NOT ({_IN_ARM_EXPR})) AS users_leaving"))
    )
    old_arms = arm_table(spark, experiments).selectExpr(
        *ARM_KEY, "product", "rate AS old_rate"
    )
    rates = old_arms.join(new_arms.select(*ARM_KEY, "new_rate"), ARM_KEY)
    return rates.join(reassigned_counts, ARM_KEY, "left").fillna(0)


def with_fewest_moves(present: Experiment, proposed: Experiment) -> Experiment:
    """Apply the proposed rates while reassigning as few buckets as possible.

    Shrinking arms release their highest buckets, which are assigned to the growing arms in order.
    """
    current_buckets = get_arm_buckets(present)
    quotas = [len(buckets) for buckets in get_arm_buckets(proposed)]
    released = iter(
        sorted(
            b
            for buckets, quota in zip(current_buckets, quotas)
            for b in buckets[quota:]
        )
    )
    arms = []
    for arm, buckets, quota in zip(proposed.arms, current_buckets, quotas, strict=True):
        new_buckets = sorted(
            [*buckets[:quota], *islice(released, max(quota - len(buckets), 0))]
        )
        arms.append(replace(arm, applied_rate=arm.rate, buckets=tuple(new_buckets)))
    return Experiment(proposed.name, tuple(arms))


def _rebalance_experiment(
    experiment: Experiment, click_rates: Mapping[tuple[str, int], Fraction]
) -> Experiment:
    """Return the experiment with traffic reallocated by click rate.

    It is unchanged if any arm has no views, no arm has clicks, or there are more arms than points.
    """
    arm_click_rates = [
        click_rates.get((experiment.name, arm.arm_no)) for arm in experiment.arms
    ]
    if (
        None in arm_click_rates
        or not any(arm_click_rates)
        or len(arm_click_rates) > RATE_POINTS
    ):
        return experiment
    return experiment.with_rates(allocate_rate_points(arm_click_rates))
