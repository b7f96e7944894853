"""Check each report against hand-computed results for a small synthetic dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from hashlib import md5
from math import ceil, log2, sqrt

import pytest

from medley.defaults import RUN_AT
from medley.functions.times import DAY
from medley.plans import JOBS
from medley.sources.workspace import load
from tests.comparison import assert_same_rows
from tests.made_up import Event, make_minimal_tables, write_tables

MAIN_PRODUCT = "related_songs"
SEEN_AT = RUN_AT - 10 * DAY
MARCH = {day: date(2025, 3, day) for day in range(1, 32)}


def build_service_tables() -> dict[str, list]:
    """Build the input tables for a synthetic recommendation service.

    Blended scores for the main product:
        s1: a=0.875, b=0.375, e=0.375, c=0.25, s1=0.1875, d=0
        s2: a=-0.75
    """
    tables = make_minimal_tables()
    tables["model_registry"].append((30, "albums", "1", "1", "zset", "third_albumid"))
    tables["blend_products"].append(("other", "song", "other_songid", "42", 1, 1))
    tables["blend_products"].append(("albums", "album", "al_albumid", "43", 1, 2))
    tables["blend_weights"].append(("albums", 0, 30, 2.0))
    tables["catalog_lines"].append(("album", "s1"))
    for album, score in {"x": 0.5, "y": 1.0, "z": -1.0}.items():
        tables["model_scores"].append((30, "s1", album, score, RUN_AT - 5 * DAY))
    request_fields = {"action": "request", "candidate_id": None}
    return tables | {
        "experiment_arms": [
            ("radio", 0, MAIN_PRODUCT, "1"),
            ("radio", 1, "other", "0"),
        ],
        "store_dump": [
            ("first_s1", "zset", [(b"a", 1.0), (b"b", 0.75), (b"q", 1.0)], None)
        ],
        "served_members": [
            ("out_s1", "s2", 0.5, None),
            ("out_s1", "a", 0.25, None),
            ("out_s1", "b", 0.125, None),
            ("out_s2", "c", 0.5, None),
            ("out_s3", "a", 1.0, RUN_AT),
            ("other_s1", "s2", 1.0, None),
            ("other_s1", "c", 0.5, None),
        ],
        "snapshot_lines": [
            (1, MAIN_PRODUCT, "20250320", "('out_s1', [('a', 1), ('z', 0.5)])"),
            (
                2,
                MAIN_PRODUCT,
                "20250329",
                "('out_s1', [('a', 0.25), ('s2', 0.75), ('y', 0.1)])",
            ),
            (3, MAIN_PRODUCT, "20250329", "('out_s2', [('c', 0.5)])"),
            (4, MAIN_PRODUCT, "20250330", "('cut"),
        ],
        "song_attributes": [
            ("s1", "A", "X", "pop"),
            ("s2", "A", "X", "rock"),
            ("a", "B", "X", "pop"),
            ("b", "B", "X", "pop"),
            ("c", "C", "Y", "rock"),
        ],
        "feedback_log": [
            Event(1, 1, 1, **request_fields),
            Event(2, 1, 1, candidate_id="a"),
            Event(3, 1, 1, candidate_id="b"),
            *[Event(4, 1, 1, action="click", candidate_id="b", play_seconds=30)] * 2,
            Event(5, 2, 2, source="42", **request_fields),
            Event(6, 2, 2, source="42", candidate_id="c"),
            Event(
                7, 2, 2, source="42", action="click", candidate_id="c", play_seconds=10
            ),
            Event(8, 3, 1, item_id="s3", event_time=SEEN_AT + DAY, **request_fields),
            Event(9, 4, 3, candidate_id="a"),
            Event(10, 5, 4, source="42", candidate_id="c"),
            Event(11, 2, 2, source=None, action="purchase"),
            Event(12, 6, None, item_id="s2", **request_fields),
        ],
    }


STD_ERROR = sqrt(4 / 81 + 1 / 4)
MIN_DETECTABLE_EFFECT = (1.96 + 0.8416212335729143) * STD_ERROR * 3

EXPECTED = {
    "route_requests": [
        *(
            (event_id, MAIN_PRODUCT, "out_s1", 3, ["s2", "a", "b"])
            for event_id in (1, 5)
        ),
        (8, MAIN_PRODUCT, "out_s3", 0, []),
        (12, None, None, 0, []),
    ],
    "arm_feedback": [
        ("radio", 0, MAIN_PRODUCT, 3, 3, 1, 1, 1 / 3),
        ("radio", 1, "other", 2, 2, 1, 0, 0.5),
    ],
    "sample_ratio_check": [("radio", 0, 2, 4.0, True), ("radio", 1, 2, 0.0, True)],
    "arm_crossover_audit": [("radio", 2, MAIN_PRODUCT, 1, 1, 1, SEEN_AT)],
    "arm_lift_significance": [("radio", 1, 2, 0.5, 1 / 3, 1 / 6, STD_ERROR, False)],
    "arm_detectable_lift": [
        (
            "radio",
            1,
            2,
            MIN_DETECTABLE_EFFECT,
            ceil(2 * (MIN_DETECTABLE_EFFECT / 0.05) ** 2),
        )
    ],
    "arm_retention": [
        ("radio", "41", MARCH[21], 1, 1, 1),
        ("radio", "42", MARCH[21], 1, 0, 0),
    ],
    "arm_novelty": [
        ("radio", "41", 1, 2, 3, 1, 1 / 3),
        ("radio", "42", 1, 2, 2, 1, 0.5),
    ],
    "unserved_demand": [(MAIN_PRODUCT, "s3", "expired", 1, 1, SEEN_AT + DAY)],
    "feedback_rollup": [("total", None, None, None, 4, 5, 2, 1, 4, 40)],
    "ingest_model_scores": [
        (18, 6, 0, 0, 0, 0, 6, 3, 2.0),
        (19, 4, 0, 0, 0, 0, 4, 1, 2.25),
        (30, 3, 0, 0, 0, 0, 3, 1, 0.5),
    ],
    "model_catalog_coverage": [
        (18, "song", 3, 1, 0, 1, 1 / 3),
        (19, "song", 3, 1, 0, 0, 1 / 3),
        (30, "album", 1, 1, 1, 0, 1.0),
    ],
    "model_agreement": [(18, 19, 1, 2, 2 / 8, 1.0)],
    "model_contribution": [
        (MAIN_PRODUCT, 18, 3, 2, 1.3125, 1.3125 / 2.0625),
        (MAIN_PRODUCT, 19, 3, 2, 0.75, 0.75 / 2.0625),
        ("albums", 30, 2, 2, 1.5, 1.0),
    ],
    "model_ablation": [
        (MAIN_PRODUCT, 18, 1, 0, 1, 0.6),
        (MAIN_PRODUCT, 19, 1, 0, 0, 0.6),
    ],
    "model_score_drift": [
        (30, MARCH[26], 3, 1 / 6, sqrt(0.75 - 1 / 36), 1, None, None)
    ],
    "reconcile_model_store": [
        (18, 2, 0, 1, 1, 1, 3, 1),
        (19, 1, 0, 1, 0, 0, 4, 0),
        (30, 1, 0, 1, 0, 0, 3, 0),
    ],
    "roll_up_song_scores": [("album", "A", "B", 3, 0.25)],
    "album_singer_lists": [
        (
            *("albums", "album", "s1", "al_s1"),
            [{"candidate_id": "y", "score": 1.0}, {"candidate_id": "x", "score": 0.5}],
            0,
        )
    ],
    "backfill_snapshots": [
        *((MAIN_PRODUCT, MARCH[day], 2, 7, 5, 1.3125) for day in (25, 26, 27)),
        ("albums", MARCH[27], 1, 3, 2, 0.5),
    ],
    "publish_change_report": [
        ("out_s1", "replaced", 3, 5, 2, True),
        ("out_s2", "deleted", 1, 0, 0, None),
        ("other_s1", "kept", 2, 2, 2, False),
        ("al_s1", "created", 0, 2, 0, None),
    ],
    "latest_list_per_key": [
        ("out_s1", "s2", MAIN_PRODUCT, MARCH[29], 0.75, 1, 2),
        ("out_s1", "a", MAIN_PRODUCT, MARCH[29], 0.25, 2, 2),
        ("out_s1", "y", MAIN_PRODUCT, MARCH[29], 0.1, 3, 2),
        ("out_s2", "c", MAIN_PRODUCT, MARCH[29], 0.5, 1, 1),
    ],
    "snapshot_churn": [(MAIN_PRODUCT, MARCH[29], MARCH[20], 1, 0, 1, 1, 2, 1, 0.25)],
    "member_history": [
        (MAIN_PRODUCT, "out_s1", "a", MARCH[20], None, 2, 1),
        (MAIN_PRODUCT, "out_s1", "z", MARCH[20], MARCH[29], 1, 2),
        (MAIN_PRODUCT, "out_s1", "s2", MARCH[29], None, 1, 1),
        (MAIN_PRODUCT, "out_s1", "y", MARCH[29], None, 1, 3),
        (MAIN_PRODUCT, "out_s2", "c", MARCH[29], None, 1, 1),
    ],
    "reconcile_store": [("out_s1", 1, 1, 1, 1, False), ("out_s2", 1, 0, 0, 0, True)],
    "trace_views_to_snapshots": [
        *(
            (event_id, MAIN_PRODUCT, MARCH[20], "listed", 1.0, 1, False)
            for event_id in (2, 9)
        ),
        (3, MAIN_PRODUCT, MARCH[20], "not_listed", None, None, True),
        *(
            (event_id, "other", None, "no_list", None, None, event_id == 6)
            for event_id in (6, 10)
        ),
    ],
    "diversify_by_singer": [
        (MAIN_PRODUCT, "s1", "s2", "X", 1, 1),
        (MAIN_PRODUCT, "s1", "a", "X", 2, 2),
        (MAIN_PRODUCT, "s2", "c", "Y", 1, 1),
        ("other", "s1", "s2", "X", 1, 1),
        ("other", "s1", "c", "Y", 2, 2),
    ],
    "extend_short_lists": [(MAIN_PRODUCT, "s1", "c", "s2", 0.25, 4)],
    "fallback_for_cold_songs": [
        ("s2", "b", "singer", 1, 1),
        ("s2", "c", "genre", 1, 2),
    ],
    "recommend_from_history": [
        (1, "c", 0.5, 1, 1),
        (1, "a", 0.25, 1, 2),
        (1, "b", 0.125, 1, 3),
    ],
    "offline_ranking_quality": [
        (
            MAIN_PRODUCT,
            1,
            1.0,
            1.0,
            0.5,
            (1 / log2(3) + 1 / log2(5)) / (1 + 1 / log2(3)),
        ),
        ("albums", 0, None, None, None, None),
    ],
    "weight_sweep": [
        (0, 1, 2, 1, 0.5, False),
        *((weight, 2, 2, 2, 1.0, weight == 1) for weight in range(1, 8)),
        (8, 2, 2, 1, 0.5, False),
    ],
    "arm_list_overlap": [("radio", 0, 1, 1, 1, 0, 1, 0.25)],
    "candidate_exposure": [
        (product, 3, 1, 1, 1.0, 2 / 3) for product in (MAIN_PRODUCT, "other")
    ],
    "calibrate_model_scores": [
        (18, 32, 1, 1, 1 / 3),
        (18, 64, 2, 0, 1 / 3),
        (19, 32, 2, 0, 0.0),
        (19, 64, 2, 1, 0.5),
    ],
}

# For large reports, expected results cover only the rows matching these filters.
RESULT_FILTERS = {
    "feedback_rollup": "level = 'total'",
    "model_score_drift": "model_id = 30",
}

# Input table overrides for jobs that would otherwise return no rows.
TABLE_OVERRIDES = {
    "fallback_for_cold_songs": {
        "catalog_lines": [("song", id_) for id_ in ("s1", "s2", "b", "c")]
    },
    "recommend_from_history": {
        "feedback_log": [Event(n, action="click", candidate_id=f"s{n}") for n in (1, 2)]
    },
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_job(job, tmp_dir):
        data_dir = write_tables(
            tmp_dir, **build_service_tables() | TABLE_OVERRIDES.get(job, {})
        )
        result_df = JOBS[job](spark, data_dir).filter(RESULT_FILTERS.get(job, "true"))
        return [row.values() for row in result_df.toArrow().to_pylist()]

    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(run_job, job, tmp_path_factory.mktemp(job))
            for job in EXPECTED
        }


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(results[job].result(), EXPECTED[job])


def test_side_outputs_contain_expected_rows(spark, make_tables, out_dir):
    tables = build_service_tables()
    tables["experiment_arms"].append(("typo", 0, "realted_songs", "1"))
    data_dir = make_tables(**tables)
    JOBS["assign_users_to_arms"](spark, data_dir, out_dir=out_dir)
    JOBS["publish_text_snapshot"](spark, data_dir, out_dir=out_dir)
    JOBS["learn_slot_bias"](spark, data_dir, out_dir=out_dir, iterations=1)
    expected_outputs = {
        "invalid_experiments": [("experiment", "typo", "unknown_product")],
        "reports/rejected_lines/run_date=2025-03-30": tables["snapshot_lines"][-1:],
        "pair_appeal": [
            ("s1", "a", 2, 0, 1 / 3),
            ("s1", "b", 1, 1, 1.0),
            ("s1", "c", 2, 1, 2 / 3),
        ],
    }
    for name, expected in expected_outputs.items():
        assert_same_rows(load(spark, f"{out_dir}/{name}"), expected)


def test_applied_arm_rates_persist_and_rerun_does_not_reassign_users(
    spark, make_tables
):
    def get_expected_arm(user_id):
        """Return the user's expected arm.

        Click rates of 1/3 and 1/2 give a 40/60 split, so arm 0 keeps 4,000 of 10,000 hash buckets.
        """
        return int(
            int(md5(b"radio:%d" % user_id).hexdigest()[:8], 16) % 10_000 >= 4_000
        )

    data_dir = make_tables(**build_service_tables())
    user_ids = range(1, 5)
    for was_applied in (False, True):
        reassigned_df = JOBS["apply_arm_rates"](spark, data_dir, out_dir=data_dir)
        expected = [
            (
                user_id,
                was_applied * get_expected_arm(user_id),
                get_expected_arm(user_id),
            )
            for user_id in user_ids
        ]
        assert_same_rows(
            reassigned_df.select("user_id", "old_arm_no", "arm_no"), expected
        )
    assigned_df = JOBS["assign_users_to_arms"](spark, data_dir).select(
        "user_id", "arm_no"
    )
    assert_same_rows(
        assigned_df, [(user_id, get_expected_arm(user_id)) for user_id in user_ids]
    )
    for version, rates in {1: ["1", "0"], 2: ["40", "60"]}.items():
        arms_df = spark.read.parquet(f"{data_dir}/arm_rates/version={version}").sort(
            "arm_no"
        )
        assert [row.rate for row in arms_df.collect()] == rates


def test_quarantines_robot_but_not_user_exactly_at_threshold(
    spark, make_tables, out_dir
):
    counts_by_user = {None: (10, 9), 1: (10, 1), 2: (10, 0), 3: (2, 2), 4: (10, 5)}
    actions = [
        (user_id, action)
        for user_id, (views, clicks) in counts_by_user.items()
        for action in ["view"] * views + ["click"] * clicks
    ]
    events = [
        Event(n, user_id=user_id, action=action)
        for n, (user_id, action) in enumerate(actions)
    ]
    data_dir = make_tables(feedback_log=events * 2)
    classified_df = JOBS["screen_robot_users"](
        spark, data_dir, out_dir=out_dir, min_views=10
    )
    assert classified_df.filter("robot").collect() == [(2, 10, 10, 0, 17 / 32, True)]
    assert classified_df.filter("user_id = 1").first().others_rate == 0.5
    for name, is_robot in {"screened_log": False, "robot_events": True}.items():
        expected = [event for event in events if (event.user_id == 2) == is_robot]
        assert_same_rows(load(spark, f"{out_dir}/{name}"), expected)
    assert_same_rows(
        load(spark, f"{out_dir}/screening_effect"), [("41", 17 / 42, 17 / 32)]
    )
