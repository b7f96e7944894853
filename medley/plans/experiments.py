"""Assign traffic to experiment arms and evaluate the arms from user feedback."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from medley.config import (
    VALIDATION_ISSUE_SCHEMA,
    validate_experiments,
    get_active_experiments,
)
from medley.defaults import PAGE_SIZE, RUN_AT
from medley.operators import arm_statistics, traffic
from medley.operators.serving import live
from medley.sources.files import Folder
from medley.sources.frames import small_frame
from medley.sources.schemas import TABLE_SCHEMAS
from medley.sources.stored import save_splits, load_active_splits
from medley.sources.tables import Tables
from medley.sources.workspace import output_dir, save


def assign_users_to_arms(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Assign each known user to an arm in each experiment and save the assignments.

    Each (experiment, user) pair is hashed into one of 10,000 buckets, which are allocated to arms
    by rate. Assignments are therefore deterministic and independent across experiments. Invalid
    experiments are skipped and reported in ``invalid_experiments``.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir(spark, out_dir)
    issues = small_frame(
        spark, validate_experiments(tables.experiments), VALIDATION_ISSUE_SCHEMA
    )
    save(issues, f"{out_dir}/invalid_experiments")
    assignments = traffic.assign_users(tables["feedback_log"], tables.experiments)
    return save(assignments, f"{out_dir}/assignments")


def route_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    run_at: datetime = RUN_AT,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Replay logged requests against the current traffic split and served lists.

    Returns each request with its assigned product, lookup key, list length and first page.
    Anonymous requests and requests outside an active experiment have no product.
    """
    tables = Tables(spark, data_dir)
    log = tables["feedback_log"]
    members = live(tables.served, run_at)
    return traffic.route_to_arms(
        log, members, tables.experiments, tables.products, page_size
    )


def arm_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users, views, clicks and purchases per arm of each active experiment.

    Events are attributed by source code to the arm whose product served them. Only events without
    a source fall back to the user's assigned arm.
    """
    tables = Tables(spark, data_dir)
    return traffic.feedback_by_arm(tables["feedback_log"], tables.experiments)


def propose_arm_rates(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Propose traffic rates that favour arms with higher click-through rates (CTR).

    Each arm gets a 1% floor, and the remainder is allocated by CTR. Experiments with an unviewed
    arm or no clicks keep their rates. ``users_leaving`` counts users who would be reassigned. The
    proposal is written to ``proposed_rates``; the configuration is not modified.
    """
    tables = Tables(spark, data_dir)
    proposal = traffic.propose_rates(tables["feedback_log"], tables.experiments)
    return save(proposal, f"{output_dir(spark, out_dir)}/proposed_rates")


def apply_arm_rates(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Apply the rates from ``propose_arm_rates`` while minimising user reassignment.

    Buckets move only from shrinking arms to growing arms. The bucket-to-arm mapping is saved to
    ``bucket_owners`` as the baseline for the next rebalance. The rates are written to a new version
    of ``arm_rates`` in the experiment_arms schema; the initial run saves the old rates first.
    Returns the new ``assignments``, including each user's previous arm.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir(spark, out_dir)
    log = tables["feedback_log"]
    current = get_active_experiments(
        load_active_splits(spark, out_dir, tables.experiments)
    )
    proposed = traffic.rebalance(log, tables.experiments)
    applied = list(map(traffic.with_fewest_moves, current, proposed))

    is_first_run = Folder(spark, f"{out_dir}/arm_rates").newest_version() is None
    is_inactive = ~col("experiment").isin([experiment.name for experiment in current])
    for splits in [current, applied] if is_first_run else [applied]:
        arms = [
            (e.name, a.arm_no, a.product.name, str(a.rate))
            for e in splits
            for a in e.arms
        ]
        rates = small_frame(spark, arms, TABLE_SCHEMAS["experiment_arms"])
        save(
            rates.union(tables["experiment_arms"].filter(is_inactive)),
            f"{out_dir}/arm_rates",
        )
    save_splits(spark, out_dir, applied)

    old_assignments = traffic.assign_users(log, current)
    old_assignments = old_assignments.selectExpr(
        "experiment", "user_id", "arm_no AS old_arm_no"
    )
    new_assignments = traffic.with_arm(old_assignments, applied)
    columns = ("experiment", "user_id", "bucket", "old_arm_no", "arm_no", "product")
    return save(new_assignments.select(*columns), f"{out_dir}/assignments")


def sample_ratio_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sample ratio mismatch (SRM), which invalidates an experiment's results.

    An arm is flagged ``suspicious`` if the number of users logged under its source is more than
    three binomial standard errors from the count expected at its configured rate.
    """
    tables = Tables(spark, data_dir)
    return arm_statistics.compute_sample_ratios(
        tables["feedback_log"], tables.experiments
    )


def arm_crossover_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users served outside their assigned arm so that analyses can exclude them.

    A crossover is a request logged under any source other than the assigned product's. Returns one
    row per affected user with request counts and the time of the first crossover.
    """
    tables = Tables(spark, data_dir)
    return traffic.find_crossover_users(tables["feedback_log"], tables.experiments)


def arm_lift_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each arm's CTR against the control (the first arm) at 95% confidence.

    Standard errors are clustered by user because a user's views are not independent. Significance
    is not reported if either arm has fewer than two users.
    """
    tables = Tables(spark, data_dir)
    return arm_statistics.compute_lift_over_control(
        tables["feedback_log"], tables.experiments
    )


def arm_detectable_lift(
    spark: SparkSession, data_dir: str, *, target_lift: float = 0.05, power: float = 0.8
) -> DataFrame:
    """Compute the minimum detectable CTR lift and required sample size for each arm.

    A non-significant result is inconclusive while the minimum detectable lift is still large.
    """
    tables = Tables(spark, data_dir)
    log = tables["feedback_log"]
    return arm_statistics.compute_min_detectable_lifts(
        log, tables.experiments, target_lift, power
    )


def false_alarm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run A/A tests on each blend's traffic to validate the significance test.

    A false positive rate well above 5% means that small samples or outlier users make the test
    unreliable.
    """
    return arm_statistics.run_aa_tests(Tables(spark, data_dir)["feedback_log"])


def bootstrap_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean play time per user by experiment and source, with a 95% confidence interval.

    A few heavy listeners dominate the mean, so the interval is bootstrapped over users rather than
    derived analytically. It is deterministic, and omitted for groups with fewer than 100 users.
    """
    return arm_statistics.bootstrap_play_time_intervals(
        Tables(spark, data_dir)["feedback_log"]
    )


def best_arm_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each arm converts best, to guide when to stop an experiment.

    Conversion rate is the share of an arm's viewers who purchased, modelled with a uniform prior.
    Probabilities sum to 1 within an experiment, and each is accurate to about 0.003.
    """
    tables = Tables(spark, data_dir)
    return arm_statistics.estimate_probability_of_best(
        tables["feedback_log"], tables.experiments
    )
