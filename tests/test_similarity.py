import itertools
import random
from collections import defaultdict
from unittest.mock import Mock

import pytest

from medley.operators import derived_models, near_duplicates
from medley.operators.derived_models import listener_jaccard_similarity
from medley.operators.near_duplicates import find_similar_lists
from medley.plans import sql
from medley.plans.models import near_duplicate_lists
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import EDGE_CASE_IDS

HISTORY_SCHEMA = "user_id bigint, song_id string"
SCORES_SCHEMA = "model_id bigint, item_id string, candidate_id string, score double"


def compute_expected_neighbors(history, cap):
    listeners_by_song = defaultdict(set)
    for user, song in history:
        listeners_by_song[song].add(user)
    for song, users_a in listeners_by_song.items():
        neighbors = [
            (
                song,
                other,
                len(users_a & users_b),
                len(users_a & users_b) / len(users_a | users_b),
            )
            for other, users_b in listeners_by_song.items()
            if other != song and len(users_a & users_b) >= 2
        ]
        neighbors.sort(key=lambda row: (-row[3], row[1].encode()))
        yield from ((*row, rank) for rank, row in enumerate(neighbors[:cap], 1))


@pytest.mark.parametrize("crawlers", [0, 1, 2, 5, 70])
def test_jaccard_similarity_is_exact_with_any_number_of_crawlers(frame, crawlers):
    rng = random.Random(crawlers)
    songs = [*EDGE_CASE_IDS, *(f"s{n}" for n in range(110))]
    history = [
        (user, song)
        for user in range(-crawlers, 80)
        for song in (
            rng.sample(songs, 90) if user < 0 else rng.sample(songs[:40], 1 + user % 7)
        )
    ]
    actual_df = listener_jaccard_similarity(
        frame(HISTORY_SCHEMA, history), cap=3, heavy_user_songs=10
    )
    assert_same_rows(actual_df, list(compute_expected_neighbors(history, cap=3)))


def test_shuffled_pair_count_is_bounded_for_many_uncorrelated_heavy_users(
    frame, monkeypatch
):
    rng = random.Random(0)
    songs = [f"s{n}" for n in range(600)]
    cap = 3
    history = [(user, song) for user in range(300) for song in rng.sample(songs, 260)]
    captured_dfs = []

    def capture_results(func):
        return lambda *args: captured_dfs.append(func(*args)) or captured_dfs[-1]

    for name in ("tiled_pairs", "_heavy_only_pairs"):
        monkeypatch.setattr(
            derived_models, name, capture_results(getattr(derived_models, name))
        )
    monkeypatch.setattr(derived_models, "_TILE_SONGS", 200)
    monkeypatch.setattr(derived_models, "_TILE_CANDIDATES", 300)
    actual_df = listener_jaccard_similarity(frame(HISTORY_SCHEMA, history), cap)
    assert_same_rows(actual_df, list(compute_expected_neighbors(history, cap)))
    assert sum(pairs_df.count() for pairs_df in captured_dfs) <= 4 * (cap + 1) * len(
        songs
    )


def test_two_crawlers_of_large_catalog_do_not_cause_pair_explosion(spark):
    num_songs = 40_000
    df = spark.range(2 * num_songs).selectExpr(
        "id % 2 AS user_id", "string(id div 2) AS song_id"
    )
    assert (
        listener_jaccard_similarity(df, cap=2).filter("score = 1").count()
        == 2 * num_songs
    )


@pytest.mark.parametrize("bucket_size", [1, near_duplicates.MAX_BUCKET_LISTS])
def test_near_duplicates_are_exact_for_copies_and_at_threshold(
    frame, monkeypatch, bucket_size
):
    monkeypatch.setattr(near_duplicates, "MAX_BUCKET_LISTS", bucket_size)
    lists = {
        "original": range(18),
        "copy": range(18),
        "𝄞 copy": range(18),
        "just alike": range(2, 20),
        "not quite": range(3, 21),
        "short": range(9),
        "short copy": range(9),
        "hit": range(5_000),
        "hit reissue": range(100, 5_000),
    }
    rows = [
        (1, item, str(member), -1.0)
        for item, members in lists.items()
        for member in members
    ]
    edge_cases = [(2, "other model", str(member), 1.0) for member in range(18)]
    edge_cases += [
        (1, "short", "0", 2.0),
        (1, "copy", "99", float("nan")),
        (1, "copy", None, 1.0),
    ]

    expected = []
    for a, b in itertools.combinations(sorted(lists, key=str.encode), 2):
        intersection_size = len({*lists[a]} & {*lists[b]})
        union_size = len({*lists[a], *lists[b]})
        if (
            intersection_size / union_size >= 0.8
            and min(len(lists[a]), len(lists[b])) >= 10
        ):
            expected.append(
                (1, a, b, intersection_size, intersection_size / union_size)
            )
    assert_same_rows(
        find_similar_lists(frame(SCORES_SCHEMA, rows + edge_cases), 0.8, 10), expected
    )


def test_comparison_count_stays_below_list_count_with_popular_candidates(
    spark, monkeypatch
):
    # Every list has the same 8 popular songs (hubs) plus 4 others; lists 0 and 1 share 3 of the 4.
    scores_df = spark.range(5_000 * 12).selectExpr(
        "1L AS model_id",
        "string(id div 12) AS item_id",
        "if(id % 12 < 8, concat('hub', id % 12), string(if(id < 11, id + 12, id))) AS candidate_id",
        "1D AS score",
    )
    count_shared_spy = Mock(wraps=near_duplicates._count_shared)
    monkeypatch.setattr(near_duplicates, "_count_shared", count_shared_spy)
    assert find_similar_lists(scores_df, 0.8, 10).collect() == [
        (1, "0", "1", 11, 11 / 13)
    ]
    assert count_shared_spy.call_args.args[0].count() < 5_000


def test_near_duplicate_precision_and_recall_on_sample_data(spark, larger_sample_dir):
    all_pairs = run_sql(
        larger_sample_dir, sql.get_statement("all_near_duplicates")
    ).to_pylist()
    expected = {tuple(row.values()) for row in all_pairs}
    actual = near_duplicate_lists(spark, larger_sample_dir).collect()
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected) > 0
