"""Statistics for validating experiments and comparing their arms.

The unit of analysis is always the user, since randomization is by user rather than by page view.
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    getbit,
    row_number,
    struct,
    try_divide,
    xxhash64,
)

from medley.config import Experiment
from medley.operators.events import drop_null_events, aggregate_user_activity
from medley.operators.traffic import ARM_KEY, arm_table
from medley.shipping import pickle_module_by_value
from medley.sources.frames import small_frame

pickle_module_by_value(__name__)

# Z-score thresholds for statistical significance and for sample ratio mismatch.
SIGNIFICANT_Z = 1.96
SAMPLE_RATIO_MISMATCH_Z = 3

# Number of random splits in an A/A test: one per bit of a 15-digit hex hash prefix.
AA_TEST_SPLITS = 60

MIN_BOOTSTRAP_USERS = 100
RESAMPLES = 2_000
POSTERIOR_DRAWS = 200_000

_BLEND_KEYS = ["experiment", "source"]

# Width of the range of play-time totals per resampling task, which bounds its input size.
_TOTALS_PER_TASK = 512


def compute_sample_ratios(
    events: DataFrame, experiments: Sequence[Experiment]
) -> DataFrame:
    """Compare observed and expected users per arm; a mismatch signals an assignment or logging bug."""
    observed = (
        drop_null_events(events, *_BLEND_KEYS, "user_id")
        .groupBy("experiment", col("source").alias("arm_source"))
        .agg(count_distinct("user_id").alias("users"))
    )
    arms = arm_table(events.sparkSession, experiments)
    experiment_window = Window.partitionBy("experiment")
    return (
        arms.join(observed, ["experiment", "arm_source"], "left")
        .fillna({"users": 0})
        .withColumn("n", F.sum("users").over(experiment_window))
        .withColumn("p", col("rate") / F.sum("rate").over(experiment_window))
        .selectExpr(
            *ARM_KEY,
            "users",
            "n * p AS expected_users",
            f"abs(users - n * p) > {SAMPLE_RATIO_MISMATCH_Z} * sqrt(n * p * (1 - p)) AS suspicious",
        )
    )


def compute_lift_over_control(
    events: DataFrame, experiments: Sequence[Experiment]
) -> DataFrame:
    """Compare each arm's click rate to the control (the first arm) and test for significance."""
    return _compare_to_control(events, experiments).selectExpr(
        *ARM_KEY,
        "users",
        "click_rate",
        "control_rate",
        "if(std_error IS NULL, NULL, click_rate - control_rate) AS difference",
        "std_error",
        f"abs(difference) > {SIGNIFICANT_Z}D * std_error AS significant",
    )


def compute_min_detectable_lifts(
    events: DataFrame,
    experiments: Sequence[Experiment],
    target_lift: float,
    power: float,
) -> DataFrame:
    """Compute each arm's minimum detectable relative lift over the control at the given ``power``.

    ``users_needed`` is the sample size required to detect ``target_lift``, assuming all arms grow
    proportionally.
    """
    required_z = SIGNIFICANT_Z + NormalDist().inv_cdf(power)
    return _compare_to_control(events, experiments).selectExpr(
        *ARM_KEY,
        "users",
        f"try_divide({required_z}D * std_error, control_rate) AS detectable_lift",
        f"ceil(users * pow(detectable_lift / {target_lift}D, 2)) AS users_needed",
    )


def run_aa_tests(events: DataFrame) -> DataFrame:
    """Estimate the false positive rate per experiment and source from random 50/50 user splits.

    Both halves saw the same blend, so a calibrated test finds about 5% of the splits significant.
    Each split uses one bit of the user's hash, so all splits are computed in one pass.
    """
    user_hash_sql = "md5(concat_ws(':', experiment, source, string(user_id)))"
    assignments = (
        _get_viewers(events)
        .withColumn(
            "bits",
            expr(
                f"bigint(conv(substring({user_hash_sql}, 1, {AA_TEST_SPLITS // 4}), 16, 10))"
            ),
        )
        .withColumn("split", expr(f"explode(sequence(0, {AA_TEST_SPLITS - 1}))"))
        .withColumn("half", getbit("bits", "split"))
    )
    rate_diff_sql = "max(click_rate) - min(click_rate)"
    return (
        _compute_click_rates(assignments, [*_BLEND_KEYS, "split", "half"])
        .groupBy(*_BLEND_KEYS, "split")
        .agg(
            expr("count(variance) = 2 AS is_testable"),
            expr(
                f"{rate_diff_sql} > {SIGNIFICANT_Z}D * sqrt(sum(variance)) AS is_alarm"
            ),
        )
        .groupBy(*_BLEND_KEYS)
        .agg(
            expr("count_if(is_testable) AS splits"),
            expr("count_if(is_testable AND is_alarm) AS alarms"),
        )
        .withColumn("alarm_rate", try_divide("alarms", "splits"))
    )


def bootstrap_play_time_intervals(
    events: DataFrame, n_resamples: int = RESAMPLES
) -> DataFrame:
    """Compute mean play time per user by experiment and source, with a 95% bootstrap interval.

    In a Poisson bootstrap each user is drawn a Poisson(1) number of times, so k users with the
    same total are drawn Poisson(k) times. Resampling thus runs on the histogram of totals, and its
    cost does not grow with the number of users. Seeds are derived from the data, so results are
    reproducible.
    """
    histogram = (
        drop_null_events(aggregate_user_activity(events), "source", "user_id")
        .groupBy(*_BLEND_KEYS, "play_seconds")
        .agg(count("*").alias("users"))
        .withColumn("stretch", expr(f"play_seconds div {_TOTALS_PER_TASK}"))
        .withColumn("seed", xxhash64(*_BLEND_KEYS, "stretch"))
    )
    partial_sums = histogram.groupBy(*_BLEND_KEYS, "stretch").applyInPandas(
        lambda chunk: _resample(chunk, n_resamples),
        "experiment string, source string, resample int, users bigint, seconds bigint",
    )
    means = partial_sums.groupBy(*_BLEND_KEYS, "resample").agg(
        expr("sum(users) AS drawn"),
        expr("try_divide(sum(seconds), sum(users)) AS mean"),
    )
    summary = means.groupBy(*_BLEND_KEYS).agg(
        expr("max(if(resample = 0, drawn, NULL)) AS users"),
        expr("max(if(resample = 0, mean, NULL)) AS mean_seconds"),
        expr("percentile(if(resample > 0, mean, NULL), array(0.025, 0.975)) AS bounds"),
    )
    return summary.selectExpr(
        *_BLEND_KEYS,
        "users",
        "mean_seconds",
        f"if(users >= {MIN_BOOTSTRAP_USERS}, bounds[0], NULL) AS low",
        f"if(users >= {MIN_BOOTSTRAP_USERS}, bounds[1], NULL) AS high",
    )


def estimate_probability_of_best(
    events: DataFrame, experiments: Sequence[Experiment]
) -> DataFrame:
    """Return each arm's viewers, buyers and ``probability`` of having the best conversion rate."""
    funnel = (
        drop_null_events(events, *_BLEND_KEYS, "user_id")
        .where("action IN ('view', 'purchase')")
        .groupBy(*_BLEND_KEYS, "user_id")
        .agg(
            expr("any(action = 'view') AS viewed"),
            expr("any(action <> 'view') AS bought"),
        )
        .where("viewed")
        .groupBy(*_BLEND_KEYS)
        .agg(count("*").alias("users"), count_if("bought").alias("buyers"))
    )
    arms = funnel.join(
        broadcast(_build_arm_sources(events.sparkSession, experiments)), _BLEND_KEYS
    )
    return (
        arms.select(*ARM_KEY, "users", "buyers")
        .groupBy("experiment")
        .applyInPandas(
            _simulate_win_probabilities,
            "experiment string, arm_no int, users bigint, buyers bigint, probability double",
        )
    )


def _get_viewers(events: DataFrame) -> DataFrame:
    return drop_null_events(aggregate_user_activity(events), "source", "user_id").where(
        "views > 0"
    )


def _compute_click_rates(viewers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's user count, click rate and delta-method variance of the rate.

    A user's views are not independent, so the variance is based on per-user residuals,
    ``clicks - rate * views``. Their sum of squares is expanded so it can be aggregated in one pass.
    """
    sums = viewers.groupBy(*keys).agg(
        expr("count(*) AS users"),
        expr("sum(views) AS v"),
        expr("sum(clicks) / sum(views) AS r"),
        expr("sum(double(views) * views) AS vv"),
        expr("sum(double(views) * clicks) AS vc"),
        expr("sum(double(clicks) * clicks) AS cc"),
    )
    sum_squares_sql = "greatest(cc - 2 * r * vc + r * r * vv, 0)"
    variance_sql = (
        f"try_divide(users, users - 1) * {sum_squares_sql} / pow(v, 2) AS variance"
    )
    return sums.selectExpr(*keys, "users", "r AS click_rate", variance_sql)


def _compare_to_control(
    events: DataFrame, experiments: Sequence[Experiment]
) -> DataFrame:
    """Return treatment and control click rates per arm, and the standard error of the difference."""
    experiment_window = Window.partitionBy("experiment").orderBy("arm_no")
    return (
        _build_arm_sources(events.sparkSession, experiments)
        .join(
            _compute_click_rates(_get_viewers(events), _BLEND_KEYS), _BLEND_KEYS, "left"
        )
        .withColumn("place", row_number().over(experiment_window))
        .withColumn(
            "control", first(struct("click_rate", "variance")).over(experiment_window)
        )
        .where("place > 1")
        .selectExpr(
            *ARM_KEY,
            "coalesce(users, 0) AS users",
            "click_rate",
            "control.click_rate AS control_rate",
            "sqrt(variance + control.variance) AS std_error",
        )
    )


def _build_arm_sources(
    spark: SparkSession, experiments: Sequence[Experiment]
) -> DataFrame:
    """Return all arms, even for experiments that cannot run now, as their past events still count."""
    rows = [(e.name, arm.arm_no, arm.source) for e in experiments for arm in e.arms]
    return small_frame(spark, rows, "experiment string, arm_no int, source string")


def _resample(chunk: pd.DataFrame, n_resamples: int) -> pd.DataFrame:
    """Sum users and seconds per resample for one histogram chunk. Resample 0 is the observed data."""
    chunk = chunk.sort_values("play_seconds")
    user_counts = chunk["users"].to_numpy()
    rng = np.random.default_rng(int(chunk["seed"].iloc[0]) % 2**64)
    weights = np.vstack(
        [user_counts, rng.poisson(user_counts, (n_resamples, len(user_counts)))]
    )
    return pd.DataFrame(
        {
            "experiment": chunk["experiment"].iloc[0],
            "source": chunk["source"].iloc[0],
            "resample": np.arange(n_resamples + 1),
            "users": weights.sum(axis=1),
            "seconds": weights @ chunk["play_seconds"].to_numpy(),
        }
    )


def _simulate_win_probabilities(arms: pd.DataFrame) -> pd.DataFrame:
    """Estimate win probabilities by sampling each arm's conversion rate from its Beta posterior."""
    arms = arms.sort_values("arm_no")
    buyers = arms["buyers"].to_numpy()
    non_buyers = (arms["users"] - arms["buyers"]).to_numpy()
    rates = np.random.default_rng(0).beta(
        1 + buyers, 1 + non_buyers, (POSTERIOR_DRAWS, len(arms))
    )
    wins = np.bincount(rates.argmax(axis=1), minlength=len(arms))
    return arms.assign(probability=wins / POSTERIOR_DRAWS)
