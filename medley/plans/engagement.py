"""Reports on user engagement with served recommendations."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from medley.defaults import RUN_AT
from medley.operators import engagement, robots
from medley.operators.joins import spread_join
from medley.sources.tables import Tables
from medley.sources.workspace import output_dir, save, stage


def feedback_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a cube of funnel metrics by day, source and platform for dashboards.

    Metrics are requests, views, clicks, purchases, distinct users and listening time. ``level``
    names each row's grouping columns, which distinguishes subtotals from null values.
    """
    return engagement.funnel_cube(Tables(spark, data_dir)["feedback_log"])


def arm_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure user retention per blend, which clicks alone do not capture.

    Users are grouped into cohorts by the source and day of their first request in an experiment.
    Each cohort counts the users with another request on the next day, and within seven days.
    """
    return engagement.retention_cohorts(Tables(spark, data_dir)["feedback_log"])


def arm_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each blend's click rate over its users' first weeks to detect novelty effects."""
    return engagement.click_rate_by_tenure(Tables(spark, data_dir)["feedback_log"])


def approx_source_reach(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Estimate each source's daily and weekly distinct users, and the distinct candidates it shows.

    Estimates are based on views and have a standard error under 1%. The daily sketches are saved
    to ``reach_sketches``, so other date ranges can be computed without rescanning the log.
    """
    sketches = engagement.daily_reach_sketches(Tables(spark, data_dir)["feedback_log"])
    sketches = save(sketches, f"{output_dir(spark, out_dir)}/reach_sketches")
    return engagement.estimate_reach(sketches, span_days=7).withColumnRenamed(
        "span_users", "week_users"
    )


def unserved_demand(
    spark: SparkSession, data_dir: str, *, run_at: datetime = RUN_AT
) -> DataFrame:
    """Report coverage gaps: requested items for which a product has no live list.

    ``reason`` is ``expired`` if the key still has rows and ``absent`` otherwise. Request counts,
    user counts and the last request time help prioritize the gaps.
    """
    tables = Tables(spark, data_dir)
    feedback_log = tables["feedback_log"]
    served = tables.served
    return engagement.find_unserved_requests(
        feedback_log, served, tables.products, run_at
    )


def screen_robot_users(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    min_views: int = 100,
    max_share: float = 0.2,
) -> DataFrame:
    """Filter bot events out of the feedback log so that they do not bias experiments.

    Users with at least ``min_views`` views and a click rate below ``max_share`` times that of all
    other users are flagged as bots. Deduplicated events are written to either ``screened_log`` or
    ``robot_events``, and ``screening_effect`` holds each source's click rate before and after
    filtering. Returns the counts and ``robot`` flag per user.
    """
    out_dir = output_dir(spark, out_dir)
    events = stage(Tables(spark, data_dir)["feedback_log"].distinct())
    users = robots.flag_robot_users(events, min_views, Fraction(str(max_share)))
    robot_users = stage(users.filter("robot").select("user_id", "robot"))
    flagged_events = spread_join(events, robot_users, ["user_id"], "left").fillna(
        {"robot": False}
    )
    save(
        flagged_events.filter("NOT robot").select(*events.columns),
        f"{out_dir}/screened_log",
    )
    save(
        flagged_events.filter("robot").select(*events.columns),
        f"{out_dir}/robot_events",
    )
    save(robots.click_rates_by_source(flagged_events), f"{out_dir}/screening_effect")
    return users
