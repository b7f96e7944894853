"""Jobs scale their task count with row count, and their results do not depend on task count."""

from pathlib import Path
from uuid import uuid4

import pytest

from medley.defaults import RUN_AT
from medley.functions.times import DAY
from medley.operators.partitioning import TASK_ROWS_SETTING, ListLayout, unchanged
from medley.operators.ranking import SLICE_ROWS_SETTING
from medley.plans import JOBS, sql
from medley.shipping import pickle_module_by_value
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.made_up import make_minimal_tables, write_tables

pickle_module_by_value(__name__)

SMALL_TASK_CONF = {
    TASK_ROWS_SETTING: "40",
    SLICE_ROWS_SETTING: "50",
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write synthetic data: 30 songs with 20 candidates each and one hot key with 60."""
    pairs = [
        (f"s{i}", f"s{c}", i + c) for i in range(31) for c in range(20 if i else 60)
    ]
    scores = [
        (model, item, candidate, (n * model % 17 - 2) / 16, RUN_AT - n % 9 * DAY)
        for item, candidate, n in pairs
        for model in (18, 19)
        if n % 3 != model % 3
    ]
    lists = {}
    for model, item, candidate, score, _ in scores:
        key = f"first_{item}" if model == 18 else f"second_{item}"
        lists.setdefault(key, []).append((candidate.encode(), score))
    events = [
        (
            2 * request_id + step,
            request_id,
            1,
            None,
            "41",
            action,
            item,
            candidate,
            1 + n % 3,
            None,
            None,
        )
        for request_id, (item, candidate, n) in enumerate(pairs[::7])
        for step, action in enumerate(["view", "click"][: 1 + request_id % 2])
    ]
    tables = make_minimal_tables() | {
        "catalog_lines": [("song", f"s{i}") for i in range(30)],
        "model_scores": scores,
        "store_dump": [(key, "zset", members, None) for key, members in lists.items()],
        "served_members": [
            (f"out_{item}", candidate, 1.0 + n % 5, None)
            for item, candidate, n in pairs
        ],
        "feedback_log": [(*event, RUN_AT - DAY, RUN_AT - DAY) for event in events],
    }
    return write_tables(tmp_path_factory.mktemp("songs"), **tables)


@pytest.fixture
def run_in_small_tasks(spark, data_dir, configure):
    """Return a job runner that asserts the job scales beyond the two shuffle partitions."""

    def run_job(job, **job_kwargs):
        configure(SMALL_TASK_CONF)
        sc, group_id = spark.sparkContext, uuid4().hex
        sc.setLocalProperty("spark.jobGroup.id", group_id)
        try:
            result = JOBS[job](spark, data_dir, **job_kwargs).toArrow()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        tracker = sc.statusTracker()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stages = [
            tracker.getStageInfo(stage_id)
            for info in job_infos
            if info
            for stage_id in info.stageIds
        ]
        assert max(stage.numTasks for stage in stages if stage) >= 12
        return result

    return run_job


@pytest.fixture
def check_job(spark, data_dir, run_in_small_tasks):
    """Compare a job run in small tasks with its SQL, or with a default run if it has no SQL."""

    def check(job):
        if job in sql.names():
            expected = run_sql(data_dir, sql.get_statement(job))
        else:
            expected = JOBS[job](spark, data_dir).toArrow()
        assert expected.num_rows > 0
        assert_same_table(run_in_small_tasks(job), expected)

    return check


def test_list_layout_splits_only_long_lists_and_preserves_rows(frame, configure):
    configure(SMALL_TASK_CONF)
    sizes = {"hit": 200, "short": 30, None: 60}
    rows = [(item, str(i // 2)) for item, size in sizes.items() for i in range(size)]
    lists_df = frame("item_id string, candidate_id string", rows)
    partitioned_df = ListLayout.of(lists_df, "item_id").apply(lists_df, unchanged)
    actual = partitioned_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert_same_rows([row[:2] for row in actual], rows)
    assert len({row.task for row in actual if row.item_id == "hit"}) == 5
    assert len({row.task for row in actual if row.item_id == "short"}) == 1


def test_run_between_stores_scales_tasks_with_row_count(data_dir, run_in_small_tasks):
    expected = run_sql(data_dir, sql.get_statement("run_all_products"))
    assert_same_table(run_in_small_tasks("run_between_stores"), expected)


def test_weight_sweep_scales_tasks_with_row_count(check_job):
    check_job("weight_sweep")


def test_model_contribution_scales_tasks_with_row_count(check_job):
    check_job("model_contribution")


def test_resumed_run_scales_tasks_with_row_count(
    spark, data_dir, out_dir, run_in_small_tasks
):
    JOBS["continue_run"](spark, data_dir, out_dir=out_dir, max_products=0)
    (record,) = run_in_small_tasks("continue_run", out_dir=out_dir).to_pylist()
    assert (record["lists"], record["snapshot_rows"]) == (30, 29 * 20 + 60)


def test_offline_ranking_quality_scales_tasks_with_row_count(check_job):
    check_job("offline_ranking_quality")


def test_backfill_snapshots_scales_tasks_with_row_count(data_dir, run_in_small_tasks):
    day_after_run = (RUN_AT + DAY).date()
    summary = run_in_small_tasks("backfill_snapshots", last_day=day_after_run)
    expected = run_sql(data_dir, sql.get_statement("backfill_snapshots"))
    assert_same_table(summary.sort_by("run_date")[:3], expected)


def test_run_all_products_scales_tasks_with_row_count(check_job):
    check_job("run_all_products")


def test_top_candidates_per_item_scales_tasks_with_row_count(check_job):
    check_job("top_candidates_per_item")


def test_publish_change_report_scales_tasks_with_row_count(check_job):
    check_job("publish_change_report")


def test_publish_snapshot_scales_tasks_with_row_count(
    spark, data_dir, out_dir, run_in_small_tasks
):
    JOBS["write_daily_snapshots"](spark, data_dir, out_dir=out_dir)
    served = run_in_small_tasks("publish_snapshot", out_dir=out_dir).drop_columns(
        "published"
    )
    assert_same_table(served, run_sql(data_dir, sql.get_statement("run_all_products")))


def test_write_daily_snapshots_scales_tasks_with_row_count(check_job):
    check_job("write_daily_snapshots")


def test_estimate_unlaunched_blend_scales_tasks_with_row_count(check_job):
    check_job("estimate_unlaunched_blend")


def test_model_ablation_scales_tasks_with_row_count(check_job):
    check_job("model_ablation")


def test_model_agreement_scales_tasks_with_row_count(check_job):
    check_job("model_agreement")


def test_candidate_centrality_scales_tasks_with_row_count(check_job):
    check_job("candidate_centrality")


def test_global_score_order_scales_tasks_with_row_count(check_job):
    check_job("global_score_order")


def test_incremental_reblend_scales_tasks_with_row_count(check_job):
    check_job("incremental_reblend")


def test_model_score_drift_scales_tasks_with_row_count(check_job):
    check_job("model_score_drift")
