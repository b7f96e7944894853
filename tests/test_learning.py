import random
from collections import defaultdict
from functools import partial
from statistics import fmean

import numpy as np
import pandas as pd
import pytest

from medley.config import ConfigurationError
from medley.defaults import RUN_AT
from medley.functions.times import DAY
from medley.learning import click_model, slot_bias, song_search
from medley.plans import learning, sql
from medley.sources.workspace import load
from tests.comparison import assert_same_rows, run_sql
from tests.made_up import Event, make_minimal_tables


def compute_roc_auc(labels, scores) -> float:
    labels = np.asarray(labels)
    num_positives = labels.sum()
    u_statistic = (
        pd.Series(scores).rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    )
    return u_statistic / num_positives / (~labels).sum()


def simulate_service_tables(last_week_is_noise: bool = False) -> dict[str, list]:
    """Simulate random pages where click probability depends on the slot and model 18's score."""
    rng = random.Random(0)
    noise_rng = random.Random(1)
    items = [f"s{n}" for n in range(30)]
    songs = [f"c{n}" for n in range(12)]
    scores = {
        (m, item, song): rng.random()
        for m in (18, 19)
        for item in items
        for song in songs
    }
    events = []
    for request_id in range(2_500):
        item, event_time = rng.choice(items), RUN_AT - rng.randint(1, 28) * DAY
        for slot, song in enumerate(rng.sample(songs, 3), 1):
            clicked = rng.random() < 0.8 * scores[18, item, song] / slot
            if last_week_is_noise and event_time >= RUN_AT - 7 * DAY:
                clicked = noise_rng.random() < 0.5
            view = Event(
                10 * request_id + slot, request_id, item_id=item, candidate_id=song
            )
            events.append(view._replace(slot=slot, event_time=event_time))
            if clicked:
                events.append(
                    events[-1]._replace(event_id=-view.event_id, action="click")
                )
    return make_minimal_tables() | {
        "catalog_lines": [("song", item) for item in items],
        "model_scores": [(*key, score, RUN_AT) for key, score in scores.items()],
        "feedback_log": events,
    }


def test_learned_weights_favour_predictive_model_and_ignore_holdout_week(
    spark, make_tables
):
    clean_dir = make_tables(**simulate_service_tables())
    learned = sorted(learning.learn_blend_weights(spark, clean_dir).collect())
    assert learned[0].weight > 0.9
    assert learned[1].weight == pytest.approx(1 - learned[0].weight)
    noisy_dir = make_tables(**simulate_service_tables(last_week_is_noise=True))
    assert_same_rows(learning.learn_blend_weights(spark, noisy_dir), learned)


def test_learned_weights_outperform_equal_weights_on_holdout(
    spark, larger_sample_dir, out_dir
):
    learned = learning.learn_blend_weights(
        spark, larger_sample_dir, out_dir=out_dir
    ).collect()
    examples_query = """
        SELECT event_id, clicked, event_day < DATE '2025-03-24' AS is_training, model_id, score
        FROM labelled_views LEFT JOIN best_scores USING (item_id, candidate_id)
        WHERE event_time IS NOT NULL"""
    examples = run_sql(
        larger_sample_dir, sql.prepend_dependencies(examples_query)
    ).to_pandas()
    for row in learned:
        assert row.weight >= 0
        assert (
            row.scored_examples
            == (examples.is_training & (examples.model_id == row.model_id)).sum()
        )

    def compute_holdout_auc(weights):
        holdout = examples.assign(part=examples.score * examples.model_id.map(weights))[
            ~examples.is_training
        ]
        views = holdout.groupby("event_id")
        return compute_roc_auc(views.clicked.first(), views.part.sum().to_numpy())

    aucs = {
        "learned": compute_holdout_auc({row.model_id: row.weight for row in learned}),
        "equal": compute_holdout_auc({row.model_id: 1 for row in learned}),
    }
    assert aucs["learned"] > aucs["equal"]
    assert dict(load(spark, f"{out_dir}/weights_quality").collect()) == pytest.approx(
        aucs
    )
    weights_df = load(spark, f"{out_dir}/learned_weights")
    assert (
        weights_df.schema
        == spark.read.parquet(f"{larger_sample_dir}/blend_weights.parquet").schema
    )


def test_reranker_predicts_holdout_clicks(spark, larger_sample_dir, out_dir):
    predictions = learning.learn_click_reranker(
        spark, larger_sample_dir, out_dir=out_dir
    ).toPandas()
    views = run_sql(larger_sample_dir, sql.get_statement("labelled_views")).to_pandas()
    holdout = views[views.event_time >= RUN_AT - 7 * DAY]
    label_cols = ["event_id", "clicked"]
    assert sorted(predictions[label_cols].values.tolist()) == sorted(
        holdout[label_cols].values.tolist()
    )

    def compute_log_loss(probability):
        return -np.log(
            np.where(predictions.clicked, probability, 1 - probability)
        ).mean()

    base_rate = views[views.event_time < RUN_AT - 7 * DAY].clicked.mean()
    auc = compute_roc_auc(predictions.clicked, predictions.probability)
    loss = compute_log_loss(predictions.probability)
    assert auc >= 0.6
    assert loss <= 0.98 * compute_log_loss(base_rate)
    report = load(spark, f"{out_dir}/reranker_quality").first()
    assert (report.auc, report.log_loss) == pytest.approx((auc, loss))
    ranked = predictions.sort_values(
        ["probability", "event_id"], ascending=[False, True]
    )
    assert (ranked["rank"] == ranked.groupby("request_id").cumcount() + 1).all()


def test_reranker_has_no_label_leakage(spark, make_tables):
    def predict_clicks(tables):
        reranked_df = learning.learn_click_reranker(spark, make_tables(**tables))
        return reranked_df.select("event_id", "probability")

    noisy_df = predict_clicks(simulate_service_tables(last_week_is_noise=True))
    assert_same_rows(predict_clicks(simulate_service_tables()), noisy_df.collect())


@pytest.mark.parametrize("deepest", [3, 300])
def test_slot_bias_matches_per_view_em_reference(frame, deepest):
    rng, iterations = random.Random(0), 20
    songs = rng.choices("abcdefgh", k=20 * deepest)
    views = [("s", song, rng.randint(1, deepest), rng.random() < 0.4) for song in songs]
    views += [
        ("t", "always", 9, True),
        *((item, "never", 2**31 - 1, False) for item in "tu"),
    ]
    examination, attractiveness = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for _ in range(iterations):
        by_slot, by_pair = defaultdict(list), defaultdict(list)
        for item, song, slot, clicked in views:
            e, a = examination[slot], attractiveness[item, song]
            by_slot[slot].append(1 if clicked else e * (1 - a) / (1 - e * a))
            by_pair[item, song].append(1 if clicked else a * (1 - e) / (1 - e * a))
        examination = {slot: fmean(posteriors) for slot, posteriors in by_slot.items()}
        attractiveness = {
            pair: fmean(posteriors) for pair, posteriors in by_pair.items()
        }

    invalid_slot_views = [("s", "a", None, True), ("s", "a", -1, True)]
    schema = "item_id string, candidate_id string, slot int, clicked boolean"
    examples_df = frame(schema, views + invalid_slot_views)
    slots_df, pairs_df = slot_bias.fit(examples_df, iterations)
    assert_same_rows(slots_df.select("slot", "examination"), list(examination.items()))
    assert_same_rows(
        pairs_df.drop("views", "clicks"),
        [(*pair, a) for pair, a in attractiveness.items()],
    )
    assert slots_df.groupBy().sum("views", "clicks").first() == (
        len(views),
        sum(v[3] for v in views),
    )


def test_song_embeddings_recover_listener_clusters(spark, make_tables):
    rng = random.Random(0)
    clicks = [
        (user, f"{user % 4}_{n}")
        for user in range(120)
        for n in rng.sample(range(15), 6)
    ]
    make_click = partial(Event, action="click")
    events = [
        make_click(n, user_id=user, candidate_id=song)
        for n, (user, song) in enumerate(clicks)
    ]
    dirty_events = [
        *events[:9],
        make_click(-1, user_id=None),
        make_click(-2, candidate_id=None),
    ]
    data_dir = make_tables(**make_minimal_tables(), feedback_log=events + dirty_events)

    neighbours = learning.learn_factor_similarity(
        spark, data_dir, neighbours=5, dimensions=4
    ).collect()
    assert len(neighbours) == 60 * 5
    assert all(row.item_id != row.candidate_id for row in neighbours)
    assert fmean(row.item_id[0] == row.candidate_id[0] for row in neighbours) > 0.95


@pytest.mark.parametrize(("block_songs", "recall"), [(2_000, 1.0), (125, 0.9)])
def test_nearest_neighbour_search_meets_recall_target(frame, block_songs, recall):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(25, 8)).repeat(40, axis=0)
    vectors = (centroids + 0.4 * rng.normal(size=centroids.shape)).astype(np.float32)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    exact_neighbours = np.argsort(-similarities, axis=1)[:, 1:6]

    rows = [
        (str(n), vector.tolist()) for n, vector in enumerate([*vectors, np.zeros(8)])
    ]
    songs_df = frame("song_id string, vector array<float>", rows)
    actual = song_search.find_nearest_songs(
        songs_df, 5, block_songs=block_songs
    ).neighbours
    actual = actual.where("'1000' NOT IN (item_id, candidate_id)").collect()
    pairs = [(int(row.item_id), int(row.candidate_id)) for row in actual]
    assert (
        sum(candidate in exact_neighbours[song] for song, candidate in pairs)
        >= recall * exact_neighbours.size
    )
    assert [row.score for row in actual] == pytest.approx(
        [similarities[p] for p in pairs], abs=1e-5
    )


def test_unlaunched_blend_estimates_approximate_true_click_rates(spark, make_tables):
    tables = simulate_service_tables()
    scores = {row[:3]: row[3] for row in tables["model_scores"]}
    songs = {song for _, _, song in scores}

    def compute_true_click_rate(weights):
        def rank_songs(item):
            blended = {
                s: sum(w * scores[m, item, s] for m, w in weights.items())
                for s in songs
            }
            return sorted(songs, key=blended.get, reverse=True)

        views = [event for event in tables["feedback_log"] if event.action == "view"]
        impressions = [
            (view.item_id, rank_songs(view.item_id)[view.slot - 1], view.slot)
            for view in views
        ]
        return fmean(
            0.8 * scores[18, item, song] / slot for item, song, slot in impressions
        )

    blends = {
        "18: 3, 19: 1": {18: 3, 19: 1},
        "18: 1, 19: 2": {18: 1, 19: 2},
        "19: 1": {19: 1},
    }
    proposals = list(blends.values())[1:]
    data_dir = make_tables(**tables)
    estimates_df = learning.estimate_unlaunched_blend(
        spark, data_dir, proposals=proposals
    )
    rows = estimates_df.orderBy(estimates_df.click_rate.desc()).collect()
    assert [row.weights for row in rows] == list(blends)
    assert [row.is_present for row in rows] == [True, False, False]
    for row in rows:
        assert row.click_rate == pytest.approx(
            compute_true_click_rate(blends[row.weights]), rel=0.1
        )
        assert row.lift == pytest.approx(row.click_rate / rows[0].click_rate - 1)
        assert (row.views, row.evidence) == (7_500, 1)


def test_rejects_proposal_with_unregistered_model(spark, messy_dir):
    with pytest.raises(ConfigurationError, match="unknown_model"):
        learning.estimate_unlaunched_blend(spark, messy_dir, proposals=[{1: 1, 99: 1}])


def test_search_meets_recall_target_on_unclustered_vectors_in_many_blocks(frame):
    vectors = np.random.default_rng(0).normal(size=(12_800, 16)).astype(np.float32)
    rows = [(str(n), vector) for n, vector in enumerate(vectors.tolist())]
    songs_df = frame("song_id string, vector array<float>", rows)
    result = song_search.find_nearest_songs(songs_df, 20, block_songs=64)
    assert result.probes < result.cells / 4 == 50

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    exact_neighbours = np.argsort(-unit_vectors[:500] @ unit_vectors.T)[:, 1:21]
    actual = result.neighbours.where("int(item_id) < 500").collect()
    recall = (
        sum(
            int(row.candidate_id) in exact_neighbours[int(row.item_id)]
            for row in actual
        )
        / exact_neighbours.size
    )
    assert recall >= 0.9
    assert result.recall == pytest.approx(recall, abs=0.02)


def test_unfilled_slots_do_not_contribute_to_lift(spark, make_tables):
    tables = simulate_service_tables()
    sorted_scores = sorted(
        (row for row in tables["model_scores"] if row[0] == 18), key=lambda row: row[3]
    )
    tables["model_scores"] += {row[1]: (20, *row[1:]) for row in sorted_scores}.values()
    tables["model_registry"].append((20, "sparse", "1", "1", "zset", "third_songid"))
    tables["blend_products"].append(("other", "song", "other_songid", "42", 1, 1))
    tables["feedback_log"] += [
        Event(10**6 + n, -1, slot=12, candidate_id="c1") for n in range(500)
    ]
    tables["feedback_log"] += [Event(10**7 + n, -1, source="42") for n in range(300)]

    data_dir = make_tables(**tables)
    estimates_df = learning.estimate_unlaunched_blend(
        spark, data_dir, proposals=[{20: 1}]
    )
    sparse, baseline = estimates_df.orderBy("is_present").collect()
    assert (baseline.views, baseline.fill_rate) == (8_000, 1)
    assert (sparse.views, sparse.fill_rate) == (8_000, 2_500 / 8_000)
    assert sparse.lift < 0


def test_roc_auc_is_exact_with_ties_and_extreme_scores(frame):
    rng = random.Random(0)
    scores = [
        rng.choice([0.0, -0.0, 1e300, -1e-300, rng.gauss(1, 0.01)]) for _ in range(500)
    ]
    labels = [rng.random() < 0.3 + 0.3 * (score > 1) for score in scores]
    examples_df = frame(
        "score double, clicked boolean", zip(scores, labels, strict=True)
    )
    expected_auc = compute_roc_auc(labels, scores)
    actual = click_model.compute_roc_aucs(examples_df, ["score", "-score", "1"])
    assert actual == pytest.approx([expected_auc, 1 - expected_auc, 0.5])
