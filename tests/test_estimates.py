"""Test that approximate jobs match the exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from medley.operators.model_audit import find_frequent_candidates
from medley.plans import sql
from medley.plans.engagement import approx_source_reach
from medley.plans.models import approx_frequent_candidates, approx_score_quantiles
from tests.comparison import run_sql


@pytest.fixture(params=["larger_sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, statement):
    return [
        tuple(row.values())
        for row in run_sql(data_dir, sql.prepend_dependencies(statement)).to_pylist()
    ]


def test_approx_reach_is_within_relative_error(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        """
        WITH views AS (FROM logged_events WHERE action = 'view')
        SELECT source, d.event_day,
               count(DISTINCT user_id) FILTER (v.event_day = d.event_day),
               count(DISTINCT candidate_id) FILTER (v.event_day = d.event_day),
               count(DISTINCT user_id)
        FROM (SELECT DISTINCT source, event_day FROM views) d JOIN views v USING (source)
        WHERE d.event_day - v.event_day BETWEEN 0 AND 6
        GROUP BY 1, 2""",
    )
    estimates = approx_source_reach(spark, data_dir).collect()
    for estimate, exact in zip(sorted(estimates), sorted(exact_counts), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05)


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    query = """
        SELECT model_id, list(score ORDER BY score)
        FROM model_scores WHERE isfinite(score) GROUP BY 1"""
    scores_by_model = dict(run_exact_query(data_dir, query))
    estimates = sorted(approx_score_quantiles(spark, data_dir).collect())
    assert len(estimates) == 7 * len(scores_by_model)
    assert estimates == sorted(estimates, key=lambda row: (row.model_id, row.score))
    for model_id, percentile, count, score in estimates:
        assert count == len(scores_by_model[model_id])
        assert score in scores_by_model[model_id]
        assert (
            100 * bisect_left(scores_by_model[model_id], score) / count
            <= percentile + 0.5
        )
        assert (
            100 * bisect_right(scores_by_model[model_id], score) / count
            >= percentile - 0.5
        )


def test_approx_frequent_candidates_are_within_error_bounds(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        """
        SELECT model_id, candidate_id, count(*), sum(count(*)) OVER (PARTITION BY model_id)::BIGINT
        FROM model_scores WHERE candidate_id IS NOT NULL GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in approx_frequent_candidates(spark, data_dir).collect()
    }
    assert estimates.keys() <= {
        row[:2] for row in exact_counts if row[2] >= 0.001 * row[3]
    }
    assert estimates.keys() >= {
        row[:2] for row in exact_counts if row[2] >= 0.002 * row[3]
    }
    for *key, count, total in (row for row in exact_counts if row[:2] in estimates):
        assert estimates[*key] == (total, pytest.approx(count, abs=0.001 * total))


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    candidate_expr = "if(id % 500 = 0, 'hub', if(id % 1100 = 1, 'minor', string(id))) AS candidate_id"
    scores_df = spark.range(0, 600_000, 1, 6).selectExpr(
        "1L AS model_id", candidate_expr
    )
    actual = find_frequent_candidates(scores_df, share=0.002).collect()
    assert actual == [(1, "hub", 600_000, pytest.approx(1_200, abs=600))]
