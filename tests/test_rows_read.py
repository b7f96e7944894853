"""Tests for the daily jobs' read amplification and edge-case handling, on synthetic song data."""

from math import nan
from uuid import uuid4

import pytest

from medley.config import Product
from medley.daily_run import DailyRun
from medley.defaults import LIFETIME, RUN_AT
from medley.operators.ranking import SLICE_ROWS_SETTING
from medley.plans import sql
from medley.plans.daily import continue_run, publish_change_report, run_all_products
from medley.sources.stored import open_serving_table
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.made_up import make_minimal_tables, write_tables

# The first product's item 2_7 and the second product's item 7 map to the same store key.
PREFIXES = ["out_", "out_2_", *(f"more{n}_" for n in range(6))]
ITEMS = [*map(str, range(9)), "2_7"]
SCORES = [
    (18, item, f"c{n}", (n - 9) / 128, RUN_AT) for item in ITEMS for n in range(150)
]
BLENDED_ROW_COUNT = len(PREFIXES) * len(SCORES)

EDGE_CASE_SERVED_ROWS = [
    (None, "a", 1.0, 1, None),
    ("out_2_7", "b", 0.75, 1, RUN_AT + LIFETIME),
    ("out_2_7", "c", 0.25, 2, RUN_AT + LIFETIME),
    ("out_9", "", 0.5, 1, RUN_AT + LIFETIME),
    ("other", "a", 1.0, 1, None),
    ("other", "a", 1.0, 1, None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    tables = make_minimal_tables() | {
        "blend_products": [
            (f"p{n}", "song", f"{prefix}songid", None, 1, n)
            for n, prefix in enumerate(PREFIXES)
        ],
        "blend_weights": [(f"p{n}", 0, 18, 1.0) for n in range(len(PREFIXES))],
        "catalog_lines": [("song", item) for item in ITEMS],
        "model_scores": SCORES,
    }
    return write_tables(tmp_path_factory.mktemp("songs"), **tables)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Tables with null and empty IDs, duplicate rows, and two key collisions (one delete-only)."""
    scores = [
        *[
            (18, "2_7", "a", 1.0),
            (18, "2_8", "a", 1.0),
            (18, "9", "", 0.5),
            (18, None, "a", 1.0),
        ],
        *[
            (19, "7", "b", 0.5),
            (19, "7", "b", 0.75),
            (19, "7", "c", 0.25),
            (19, "8", "b", -0.5),
        ],
        *[(19, "7", None, 1.0), (19, "7", "d", None), (19, "7", "e", nan)],
    ]
    served_rows = [
        *[
            (None, "a", 1.0),
            ("other", "a", 1.0),
            ("other", "a", 1.0),
            ("out_2_8", "a", 1.0),
        ],
        *[("out_2_7", "b", 1.0), ("out_2_7", "b", 1.0)],
        *[("out_2_7", None, 0.5), ("out_2_7", "c", None)],
    ]
    tables = make_minimal_tables() | {
        "blend_products": [
            ("early", "song", "out_songid", "41", 1, 0),
            ("late", "song", "out_2_songid", "42", 1, 1),
            ("unweighted", "song", "none_songid", "43", 1, 2),
        ],
        "blend_weights": [("early", 0, 18, 1.0), ("late", 0, 19, 1.0)],
        "catalog_lines": [
            ("song", id_) for id_ in ("7", "7", "2_7", "8", "2_8", "9", "")
        ],
        "model_scores": [(*row, RUN_AT) for row in scores],
        "served_members": [(*row, None) for row in served_rows],
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def passes_of(spark, data_dir):
    """Provide a runner that returns a job's result and its ratio of rows read to blended rows."""

    def run_with_metrics(job, **job_kwargs):
        sc, job_group = spark.sparkContext, uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            result = job(spark, data_dir, **job_kwargs).toArrow()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        status_store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = filter(
            tracker.getStageInfo, {id_ for info in jobs for id_ in info.stageIds}
        )
        rows_read = sum(
            status_store.lastStageAttempt(id_).inputRecords() for id_ in stage_ids
        )
        return result, rows_read / BLENDED_ROW_COUNT

    return run_with_metrics


def test_resumed_run_computes_lists_for_new_snapshots_once(
    spark, data_dir, out_dir, passes_of
):
    continue_run(spark, data_dir, out_dir=out_dir, max_products=1)
    _, passes = passes_of(continue_run, out_dir=out_dir)
    expected = run_sql(data_dir, sql.get_statement("run_all_products")).drop_columns(
        "rank"
    )
    assert_same_table(open_serving_table(spark, out_dir).read(), expected)
    assert 1 < passes < 3.5


def test_resumed_run_handles_edge_cases_and_key_collisions_across_attempts(
    spark, odd_dir, out_dir
):
    continue_run(spark, odd_dir, out_dir=out_dir, max_products=1)
    summary_df = continue_run(spark, odd_dir, out_dir=out_dir, products_per_step=1)
    expected_summary = [
        ("early", 1, 3, 3, 3),
        ("late", 2, 2, 3, 2),
        ("unweighted", 2, 0, 0, 0),
    ]
    assert_same_rows(summary_df, expected_summary)
    served_df = open_serving_table(spark, out_dir).read()
    assert_same_rows(served_df, [(*row[:3], row[4]) for row in EDGE_CASE_SERVED_ROWS])


def test_change_report_reads_blend_once_and_top_candidates_twice(data_dir, passes_of):
    report, passes = passes_of(publish_change_report)
    assert_same_table(
        report, run_sql(data_dir, sql.get_statement("publish_change_report"))
    )
    assert 1 < passes < 3.5


@pytest.mark.parametrize("cap", [200, None])
def test_change_report_counts_duplicate_rows_and_preserves_null_keys(
    spark, odd_dir, cap
):
    expected = [
        (None, "kept", 1, 1, 1, False),
        ("other", "kept", 2, 2, 2, False),
        ("out_2_7", "replaced", 3, 2, 2, False),
        ("out_2_8", "deleted", 1, 0, 0, None),
        ("out_9", "created", 0, 1, 0, None),
    ]
    assert_same_rows(publish_change_report(spark, odd_dir, cap=cap), expected)


@pytest.mark.parametrize(
    ("cap", "new", "common"), [(3, 3, 1), (60, 60, 2), (None, 79, 3)]
)
def test_change_report_truncates_long_lists_to_cap(
    spark, make_tables, configure, cap, new, common
):
    configure({SLICE_ROWS_SETTING: "50"})
    signs = {"s1": 1, "s2": -1, "s3": 1}
    scores = [
        (18, s, f"c{n}", signs[s] * n / 4, RUN_AT) for s in signs for n in range(80)
    ]
    served_rows = [("out_s1", f"c{n}", 1 / n, None) for n in (1, 40, 79)]
    served_rows += [("out_s2", "c1", 1.0, None), ("out_s3", None, 1.0, None)]
    data_dir = make_tables(
        **make_minimal_tables()
        | {"model_scores": scores, "served_members": served_rows}
    )
    expected = [
        ("out_s1", "replaced", 3, new, common, True),
        ("out_s2", "deleted", 1, 0, 0, None),
        ("out_s3", "replaced", 1, new, 0, None),
    ]
    assert_same_rows(publish_change_report(spark, data_dir, cap=cap), expected)


def test_daily_run_reads_snapshots_without_key_collisions_only_twice(
    data_dir, passes_of
):
    served, passes = passes_of(run_all_products)
    assert_same_table(served, run_sql(data_dir, sql.get_statement("run_all_products")))
    result_read_passes = served.num_rows / BLENDED_ROW_COUNT
    assert 1 < passes - result_read_passes < 3


def test_daily_run_preserves_null_keys_and_duplicates_in_unreplaced_rows(
    spark, odd_dir
):
    assert_same_rows(run_all_products(spark, odd_dir), EDGE_CASE_SERVED_ROWS)


def test_products_with_same_run_order_merge_lists_on_key_collision(spark, make_tables):
    tables = make_minimal_tables() | {
        "blend_products": [
            ("one", "song", "out_songid", "41", 1, 0),
            ("other", "song", "out_2_songid", "42", 1, 0),
        ],
        "blend_weights": [("one", 0, 18, 1.0), ("other", 0, 19, 1.0)],
        "catalog_lines": [("song", "é"), ("song", "2_é")],
        "model_scores": [(18, "2_é", "a", 0.5, RUN_AT), (19, "é", "b", 1.0, RUN_AT)],
        "served_members": [],
    }
    served_df = run_all_products(spark, make_tables(**tables)).drop("expires_at")
    assert_same_rows(served_df, [("out_2_é", "b", 1.0, 1), ("out_2_é", "a", 0.5, 2)])


def test_colliding_key_with_invalid_utf8_is_published(spark, frame, out_dir):
    products = [
        Product("early", "song", "k_id"),
        Product("late", "song", "k_2_id", run_order=1),
    ]
    # These malformed IDs are synthetic test data.
    rows = [("early", b"2_\xff", "a", 1.0, 1), ("late", b"\xff", "b", 0.5, 1)]
    lists_df = frame(
        "product string, id binary, candidate_id string, score double, rank int", rows
    )
    run = DailyRun(spark, out_dir, RUN_AT)
    run.snapshot(lists_df.selectExpr("*", "string(id) AS item_id"), products)
    assert_same_rows(
        run.publish(products, ranked=True).select("candidate_id"), [("b",)]
    )
