"""Tests for the physical plan properties that jobs need to scale to large, skewed data."""

import io
from contextlib import redirect_stdout
from itertools import combinations
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from medley.operators.joins import salted_fan_out_join, spread_join, tiled_pairs
from medley.operators.ranking import top_k
from medley.plans.blends import (
    album_singer_lists,
    blend_rescaled_scores,
    global_score_order,
    top_candidates_per_item,
)
from medley.sources.workspace import shared_dir, stage
from tests.comparison import assert_same_rows


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def test_ranking_all_products_scans_scores_once_without_python_udfs(
    spark, sample_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = get_physical_plan(top_candidates_per_item(spark, sample_dir))
    (scan,) = (line for line in plan.splitlines() if "model_scores.parquet" in line)
    assert "In(model_id" in scan
    assert "loaded_at" not in scan
    assert "200, Partial" in plan
    for forbidden_operator in (
        "Python",
        "rangepartitioning",
        "NestedLoop",
        "Cartesian",
    ):
        assert forbidden_operator not in plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_join_key_is_split_between_operations_on_same_key(spark, configure, how):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    counts_df = df.groupBy("key").count()

    def run_with_join(join_fn):
        top_df = top_k(join_fn(df, counts_df, ["key"], how), ["key"], 2, ["id"])
        return top_df.collect(), get_physical_plan(top_df)

    spread_rows, spread_plan = run_with_join(spread_join)
    baseline_rows, baseline_plan = run_with_join(
        lambda left_df, *args: left_df.join(*args)
    )
    assert_same_rows(spread_rows, baseline_rows)
    assert "skew=true" in spread_plan
    assert "skew=true" not in baseline_plan


def test_spread_join_does_not_broadcast_skewed_side(spark):
    skewed_df = spark.range(100).selectExpr("id % 2 AS id")
    large_df = spark.range(10**9)
    assert "BuildLeft" in get_physical_plan(skewed_df.join(large_df, "id"))
    assert "BuildLeft" not in get_physical_plan(
        spread_join(skewed_df, large_df, ["id"])
    )


def test_spread_join_matches_int_and_bigint_keys_but_not_nulls(frame):
    left_df = frame("key int", [[1], [2], [None]])
    right_df = frame("key bigint, found boolean", [(1, True), (None, True)])
    joined_df = spread_join(left_df, right_df, ["key"], "left")
    assert_same_rows(joined_df, [(1, True), (2, None), (None, None)])


def test_fan_out_join_salts_skewed_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    requests_df = spark.range(300).selectExpr(
        "if(id < 200, 0, id) AS key", "id AS user"
    )
    lists_df = spark.range(750).selectExpr("id div 3 AS key", "id AS member")
    joined_df = salted_fan_out_join(requests_df, lists_df, "key", "user", task_rows=20)
    actual = joined_df.withColumn("task", spark_partition_id()).collect()
    assert_same_rows(
        [row[:3] for row in actual], requests_df.join(lists_df, "key").collect()
    )
    assert len({row.task for row in actual if row.key == 0}) > 2


def test_global_order_scans_sorted_rows_and_counts_once_each(spark, sample_dir):
    plan = get_physical_plan(global_score_order(spark, sample_dir))
    assert plan.count("FileScan") == 2
    assert "model_scores" not in plan


@pytest.mark.parametrize("job", [album_singer_lists, blend_rescaled_scores])
def test_jobs_that_reuse_scores_do_not_rescan_source(spark, sample_dir, job):
    assert not any(
        "model_scores" in path for path in job(spark, sample_dir).inputFiles()
    )


def test_tiled_pairs_emits_each_pair_once_and_splits_large_group_across_partitions(
    frame,
):
    groups = {"large": range(40), "small": range(2), "lone": range(1)}
    rows = [
        (name, member, len(members))
        for name, members in groups.items()
        for member in members
    ]
    members_df = frame("name string, member int, size int", rows)
    pairs_df = tiled_pairs(members_df, "name", "size", tile_rows=7)
    actual = pairs_df.withColumn("task", spark_partition_id()).collect()

    expected = [
        (name, *pair) for name in groups for pair in combinations(groups[name], 2)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert len({row.task for row in actual if row.name == "large"}) > 1


def test_intermediate_tables_are_staged_in_checkpoint_dir(spark):
    staged_df = stage(spark.range(5))
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert staged_df.count() == 5
    assert all(
        base_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )


def test_shared_dir_raises_on_cluster_without_checkpoint_dir():
    session = Mock(**{"sparkContext.master": "yarn"})
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session)
