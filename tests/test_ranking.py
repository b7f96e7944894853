import random
from bisect import bisect_left
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from medley.operators.ranking import (
    SLICE_ROWS_SETTING,
    rank_in_groups,
    collect_ranked_lists,
    running_max,
    top_k,
)
from tests.comparison import assert_same_rows
from tests.made_up import EDGE_CASE_IDS

SCHEMA = "item_id string, candidate_id string, score double"


def make_skewed_rows(scores):
    """Generate 3,000 rows for one hot key and 1,000 rows spread across many small groups."""
    rng = random.Random(0)
    items = ["hit"] * 3_000 + [
        rng.choice([None, *map(str, range(150))]) for _ in range(1_000)
    ]
    return [
        (item, f"{rng.choice(EDGE_CASE_IDS)}#{n}", rng.choice(scores))
        for n, item in enumerate(items)
    ]


def compute_expected_ranks(rows, sort_key):
    groups = defaultdict(list)
    for row in sorted(rows, key=sort_key):
        groups[row[0]].append(sort_key(row))
    return [(*row, 1 + bisect_left(groups[row[0]], sort_key(row))) for row in rows]


def best_first(row):
    return -row[2], row[1].encode()


@pytest.mark.parametrize("slice_rows", [1, 200, 10_000])
def test_ranks_are_exact_for_any_slice_size(frame, configure, slice_rows):
    configure({SLICE_ROWS_SETTING: str(slice_rows)})
    rows = make_skewed_rows([-1.5, -0.0, 0.0, 0.25, 7.0])
    ranked_df = rank_in_groups(frame(SCHEMA, rows), ["item_id"])
    assert_same_rows(ranked_df, compute_expected_ranks(rows, best_first))


@pytest.mark.parametrize("slice_rows", [1, 200, 10_000])
def test_running_max_is_exact_for_any_slice_size(frame, configure, slice_rows):
    configure({SLICE_ROWS_SETTING: str(slice_rows)})
    rows = make_skewed_rows([None] * 20_000 + [n / 10 for n in range(-500, 500)])
    scores_by_item, expected = defaultdict(list), []
    for item, candidate, score in sorted(rows, key=lambda row: row[1].encode()):
        if score is not None:
            scores_by_item[item].append(score)
        expected.append((item, candidate, max(scores_by_item[item], default=None)))
    actual_df = running_max(frame(SCHEMA, rows), ["item_id"], ["candidate_id"], "score")
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("scores", [[0.5], [0.5] * 300 + [n / 100 for n in range(300)]])
def test_large_tie_group_shares_rank_without_partition_skew(frame, configure, scores):
    configure(
        {
            SLICE_ROWS_SETTING: "200",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    configure({"spark.sql.shuffle.partitions": "16"})
    rows = make_skewed_rows(scores)
    ranked_df = rank_in_groups(frame(SCHEMA, rows), ["item_id"], ["-score"])
    actual = ranked_df.withColumn("task", spark_partition_id()).collect()

    assert_same_rows(
        [row[:4] for row in actual], compute_expected_ranks(rows, lambda row: -row[2])
    )
    partition_ids = [row.task for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < len(rows) / 5


@pytest.mark.parametrize(
    ("k", "slice_rows"), [(3, 500), (50, 1), (1_500, 500), (None, 500)]
)
def test_top_k_is_prefix_of_full_ranking(frame, configure, k, slice_rows):
    configure({SLICE_ROWS_SETTING: str(slice_rows)})
    rows = make_skewed_rows([0.25, 0.5, 1.0])
    expected = [
        row
        for row in compute_expected_ranks(rows, best_first)
        if k is None or row[3] <= k
    ]
    assert_same_rows(top_k(frame(SCHEMA, rows), ["item_id"], k), expected)


def test_score_ties_are_broken_by_candidate_id_byte_order(frame):
    ranked_df = top_k(
        frame(SCHEMA, [("s", id_, 1.0) for id_ in EDGE_CASE_IDS]), ["item_id"], 99
    )
    lists_df = collect_ranked_lists(ranked_df, ["item_id"], "candidate_id", "ids")
    assert lists_df.first().ids == sorted(EDGE_CASE_IDS, key=str.encode)
