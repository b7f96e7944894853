"""Detect bots by their unusually low click-through rate (CTR)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from medley.operators.events import action_counts
from medley.sources.workspace import stage


def flag_robot_users(
    events: DataFrame, min_views: int, max_ctr_ratio: Fraction
) -> DataFrame:
    """Return event counts, the CTR of all other users and a ``robot`` flag per non-null user.

    ``events`` must be deduplicated. A bot has at least ``min_views`` views and a CTR below
    ``max_ctr_ratio`` times that baseline. Each user is excluded from their own baseline so that a
    high-volume crawler cannot lower its own threshold.
    """
    counts = count("*").alias("events"), *action_counts("view", "click")
    user_counts = stage(events.groupBy("user_id").agg(*counts))
    views, clicks = (
        total or 0 for total in user_counts.agg(F.sum("views"), F.sum("clicks")).first()
    )
    other_views = f"({views}L - views)"
    other_clicks = f"({clicks}L - clicks)"
    # Cross-multiply as decimals to avoid rounding and overflow.
    scaled_ctr = (
        f"CAST(clicks AS decimal(38)) * {other_views} * {max_ctr_ratio.denominator}"
    )
    scaled_threshold = (
        f"CAST(views AS decimal(38)) * {other_clicks} * {max_ctr_ratio.numerator}"
    )
    return user_counts.filter("user_id IS NOT NULL").selectExpr(
        "*",
        f"try_divide({other_clicks}, {other_views}) AS others_rate",
        f"views >= {min_views} AND {other_views} > 0 AND {scaled_ctr} < {scaled_threshold} AS robot",
    )


def click_rates_by_source(events: DataFrame) -> DataFrame:
    """Return each source's CTR before and after excluding events flagged as ``robot``."""

    def build_ctr_expr(condition: str) -> str:
        return (
            f"try_divide(count_if(action = 'click' AND {condition}),"
            f" count_if(action = 'view' AND {condition}))"
        )

    return events.groupBy("source").agg(
        expr(f"{build_ctr_expr('true')} AS rate_before"),
        expr(f"{build_ctr_expr('NOT robot')} AS rate_after"),
    )
