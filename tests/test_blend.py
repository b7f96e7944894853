from collections import defaultdict
from math import inf, isfinite, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from medley.config import Blend, Model, Product
from medley.operators.blend import best_candidates, blend, blend_by_rank, blend_rescaled
from medley.plans import sql
from medley.plans.blends import blend_all_products, incremental_reblend
from medley.sources.catalog_files import read_catalog_files
from medley.sources.frames import small_frame
from medley.sources.stored import open_blend_table
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.made_up import make_minimal_tables

SCORES_SCHEMA = "model_id bigint, item_id string, candidate_id string, score double"
CATALOG_SCHEMA = "entity_class string, item_id string"
MODELS = [Model(0, "zero_songid"), Model(1, "one_songid"), Model(2, "two_albumid")]
PRODUCT = Product("mix", "song", "mix_songid")


def test_blend_matches_hand_computed_scores(spark, make_tables):
    blended = blend_all_products(spark, make_tables(**make_minimal_tables())).drop(
        "product"
    )
    assert_same_rows(
        blended,
        [
            ("s1", "a", 0.875),
            ("s1", "b", 0.375),
            ("s1", "e", 0.375),
            ("s1", "c", 0.25),
            ("s1", "s1", 0.1875),
            ("s1", "d", 0.0),
            ("s2", "a", -0.75),
        ],
    )


def test_identical_model_scores_are_preserved_exactly_and_zeros_dropped(frame):
    shared_scores = [
        1.0,
        0.74039967,
        0.51873546,
        0.2947744,
        0.04231242,
        0.01703224,
        0.00075973,
        0.0,
    ]
    scores = [
        (model, "s", f"c{n}", score)
        for model in (0, 1)
        for n, score in enumerate(shared_scores)
    ]
    equal_weights = Blend.of(PRODUCT, (MODELS[0], 2), (MODELS[1], 2))
    blended = blend(
        frame(SCORES_SCHEMA, scores),
        frame(CATALOG_SCHEMA, [("song", "s")]),
        [equal_weights],
    )
    top_candidates = best_candidates(blended, 200)
    assert [
        row.score for row in top_candidates.orderBy("rank").collect()
    ] == shared_scores[:-1]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    scores=st.lists(
        st.tuples(
            st.integers(0, 3),
            st.sampled_from(["a", "a_b", "outside", None]),
            st.sampled_from(["a", "b_c", None]),
            st.floats(-4, 4) | st.sampled_from([None, nan, inf]),
        ),
        min_size=10,
    ),
    weighted=st.lists(
        st.tuples(st.sampled_from(MODELS), st.sampled_from([0, 0.1, 1, 3])),
        min_size=1,
        max_size=4,
    ),
)
def test_blend_matches_reference_exactly(spark, scores, weighted):
    max_scores = {}
    for model_id, item, candidate, score in scores:
        if item in ("a", "a_b") and candidate and score is not None and isfinite(score):
            key = model_id, item, candidate
            max_scores[key] = max(score, max_scores.get(key, -inf))
    weighted_sums = defaultdict(float)
    for model, weight in weighted:
        for (model_id, *pair), score in max_scores.items():
            if (
                model_id == model.model_id
                and weight > 0
                and model.entity_class == "song"
            ):
                weighted_sums[*pair] += weight * score
    total_weight = sum(float(weight) for _, weight in weighted)

    catalog = [("song", "a"), ("song", "a"), ("song", "a_b"), ("album", "outside")]
    blended = blend(
        small_frame(spark, scores, SCORES_SCHEMA).repartition(3),
        small_frame(spark, catalog, CATALOG_SCHEMA),
        [Blend.of(PRODUCT, *weighted)],
    )
    assert sorted(blended.collect()) == sorted(
        ("mix", *p, s / total_weight) for p, s in weighted_sums.items()
    )


@pytest.mark.parametrize(
    ("method", "distortion"),
    [(blend_rescaled, "score * 64"), (blend_by_rank, "exp(score) - 9")],
)
def test_rescaled_and_rank_blends_are_scale_invariant(frame, method, distortion):
    scores = frame(
        SCORES_SCHEMA, [(n % 2, "s", f"c{n % 7}", n % 5 - 1.0) for n in range(14)]
    )
    distorted = scores.withColumn(
        "score", expr(f"if(model_id = 1, {distortion}, score)")
    )
    common_args = frame(CATALOG_SCHEMA, [("song", "s")]), [
        Blend.of(PRODUCT, (MODELS[0], 1), (MODELS[1], 2))
    ]
    assert_same_rows(
        method(distorted, *common_args), method(scores, *common_args).collect()
    )


def test_empty_product_table_returns_no_rows(spark, make_tables):
    tables = make_minimal_tables() | {"blend_products": []}
    assert blend_all_products(spark, make_tables(**tables)).collect() == []


def test_incremental_reblend_is_idempotent_and_matches_full_recompute(
    spark, messy_dir, out_dir
):
    assert not incremental_reblend(spark, messy_dir, out_dir=out_dir).isEmpty()
    assert incremental_reblend(spark, messy_dir, out_dir=out_dir).isEmpty()
    expected = run_sql(messy_dir, sql.get_statement("blend_all_products"))
    assert_same_table(open_blend_table(spark, out_dir).read(), expected)


def test_reads_catalog_files_from_arbitrary_paths(spark, tmp_path):
    (tmp_path / "songs.txt").write_bytes(b" 007\t\r\n\r\na b\n")
    (tmp_path / "albums.txt").write_text("é", encoding="utf-8")
    paths = {"song": str(tmp_path / "songs.txt"), "album": str(tmp_path / "albums.txt")}
    expected = [("song", "007"), ("song", "a b"), ("album", "é")]
    assert_same_rows(read_catalog_files(spark, paths), expected)
