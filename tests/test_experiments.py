import hashlib
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from medley.config import Arm, Experiment, Product
from medley.operators.arm_statistics import (
    estimate_probability_of_best,
    run_aa_tests,
    bootstrap_play_time_intervals,
)
from medley.operators.traffic import assign_users, allocate_rate_points
from medley.sources.schemas import TABLE_SCHEMAS
from tests.made_up import Event

FEEDBACK_LOG_SCHEMA = TABLE_SCHEMAS["feedback_log"]


def experiment(name, *rates):
    products = [
        Product(f"p{n}", "song", f"p{n}_songid", source=str(n))
        for n in range(len(rates))
    ]
    return Experiment(
        name, tuple(Arm(n, str(rate), products[n]) for n, rate in enumerate(rates))
    )


def test_assigns_arm_by_hash_of_experiment_and_user(frame):
    users = [None, -(2**63), 2**63 - 1, *range(500), 7]
    log_df = frame(
        FEEDBACK_LOG_SCHEMA, [Event(n, user_id=user) for n, user in enumerate(users)]
    )
    assignments = assign_users(
        log_df, [experiment("电台", 1, 0, 2), experiment("paused", 0)]
    ).collect()
    assert len(assignments) == 502
    for row in assignments:
        bucket = (
            int(hashlib.md5(f"电台:{row.user_id}".encode()).hexdigest()[:8], 16)
            % 10_000
        )
        assert (row.bucket, row.arm_no) == (bucket, 0 if bucket * 3 < 10_000 else 2)


@settings(derandomize=True, database=None)
@given(
    st.lists(st.fractions(0, 2, max_denominator=50), min_size=1, max_size=100).filter(
        any
    )
)
def test_rate_points_sum_to_100_and_scale_with_click_rates(click_rates):
    points = allocate_rate_points(click_rates)
    assert sum(points) == 100
    for rate, arm_points in zip(click_rates, points, strict=True):
        assert abs(arm_points - 1 - (100 - len(points)) * rate / sum(click_rates)) < 1


def test_remainder_ties_are_broken_by_arm_order():
    assert allocate_rate_points([Fraction(1, 3), Fraction(2, 6), Fraction(11, 33)]) == [
        34,
        33,
        33,
    ]


def test_aa_false_positive_requires_split_separating_clickers_from_non_clickers(frame):
    events = [
        Event(user, user_id=user, source="mix", action="view") for user in range(4)
    ]
    events += [
        Event(10 + user, user_id=user, source="mix", action="click")
        for user in range(2)
    ]
    events += [Event(20, source="alone", action="view")]
    name = events[0].experiment
    digests = [
        hashlib.md5(f"{name}:mix:{user}".encode()).hexdigest() for user in range(4)
    ]
    splits = [
        [int(digest[:15], 16) >> bit & 1 for digest in digests] for bit in range(60)
    ]
    balanced_splits = [split for split in splits if sum(split) == 2]
    false_positives = sum(split[0] == split[1] for split in balanced_splits)

    assert 0 < false_positives < len(balanced_splits)
    assert sorted(run_aa_tests(frame(FEEDBACK_LOG_SCHEMA, events * 2)).collect()) == [
        (name, "alone", 0, 0, None),
        (
            name,
            "mix",
            len(balanced_splits),
            false_positives,
            false_positives / len(balanced_splits),
        ),
    ]


def test_confidence_interval_matches_reference_bootstrap_and_is_deterministic(frame):
    rng = np.random.default_rng(0)
    play_times = (rng.lognormal(5, 1.5, 300) * (rng.random(300) < 0.6)).astype(int)
    events = [
        Event(user, user_id=user, action="click", play_seconds=int(seconds) or -3)
        for user, seconds in enumerate(play_times)
    ]
    small_sample_event = Event(-1, source="few", action="click", play_seconds=40)
    ignored = [
        Event(-2, user_id=None, action="click", play_seconds=9),
        Event(-3, play_seconds=9),
    ]
    log_df = frame(
        FEEDBACK_LOG_SCHEMA, [*events, *events[:50], small_sample_event, *ignored]
    )

    intervals = sorted(bootstrap_play_time_intervals(log_df).collect())
    assert intervals == sorted(
        bootstrap_play_time_intervals(log_df.repartition(5)).collect()
    )
    assert intervals[1] == ("radio", "few", 1, 40.0, None, None)
    assert (intervals[0].users, intervals[0].mean_seconds) == (
        300,
        pytest.approx(play_times.mean()),
    )
    bounds = np.percentile(
        rng.choice(play_times, (20_000, 300)).mean(axis=1), [1, 5, 95, 99]
    )
    assert bounds[0] < intervals[0].low < bounds[1]
    assert bounds[2] < intervals[0].high < bounds[3]


def test_probability_of_best_matches_numerical_integration(frame):
    funnels = [(40, 10), (60, 18), (3, 0)]
    event_fields = [
        {"source": str(arm), "user_id": user, "action": action}
        for arm, (users, buyers) in enumerate(funnels)
        for action, count in (("view", users), ("view", 2), ("purchase", buyers))
        for user in range(count)
    ]
    event_fields.append({"source": "0", "user_id": 999, "action": "purchase"})
    event_fields.append({"source": "0", "experiment": "lone"})
    log_df = frame(
        FEEDBACK_LOG_SCHEMA,
        [Event(n, **fields) for n, fields in enumerate(event_fields)],
    )
    experiments = [experiment("radio", 1, 1, 0, 1), experiment("lone", 1)]
    single_arm, *arms = sorted(
        estimate_probability_of_best(log_df, experiments).collect()
    )

    rates = np.linspace(0, 1, 20_001)
    densities = np.array(
        [rates**buyers * (1 - rates) ** (n - buyers) for n, buyers in funnels]
    )
    densities /= densities.sum(axis=1, keepdims=True)
    cdfs = densities.cumsum(axis=1)
    expected = [
        (densities[arm] * np.delete(cdfs, arm, 0).prod(axis=0)).sum()
        for arm in range(3)
    ]
    assert [(row.users, row.buyers) for row in arms] == funnels
    assert [row.probability for row in arms] == pytest.approx(expected, abs=0.005)
    assert single_arm.probability == 1
