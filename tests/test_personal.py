from pyspark.sql.functions import col

from medley.defaults import RUN_AT
from medley.functions.times import DAY
from medley.plans.lists import refresh_user_tastes, rerank_for_users
from tests.comparison import assert_same_rows
from tests.made_up import Event, make_minimal_tables

SONGS = [("a", None, None, "pop"), ("b", None, None, "Pop"), ("c", None, None, None)]


def test_each_product_is_reranked_by_its_configured_rule(spark, make_tables):
    rule_codes = (1, 2, 7, 8)
    data_dir = make_tables(
        blend_products=[
            (f"p{code}", "song", "out_songid", "41", code, code) for code in rule_codes
        ],
        served_members=[
            ("out_s1", song, 3.0 - n, None) for n, song in enumerate("abc")
        ],
        feedback_log=[Event(1, action="request"), Event(2, action="request")],
        song_attributes=SONGS,
        user_tastes=[(1, "pop", -0.9), (2, "Pop", -1.0)],
    )
    reranked_df = rerank_for_users(
        spark, data_dir, extra_rules={7: lambda: -col("score")}
    )
    rows = reranked_df.orderBy("rank").collect()
    rankings = [
        "".join(r.candidate_id for r in rows if r.product == f"p{code}")
        for code in rule_codes
    ]
    assert rankings == ["abc", "bca", "cba", "abc"]


def test_weekly_taste_refresh_is_idempotent_and_incremental(
    spark, make_tables, out_dir
):
    def make_click(event_id, song, day_offset):
        return Event(
            event_id,
            action="click",
            candidate_id=song,
            event_time=RUN_AT + day_offset * DAY,
        )

    data_dir = make_tables(
        **make_minimal_tables(),
        song_attributes=SONGS,
        user_tastes=[(1, "jazz", 1.0), (2, "jazz", None)],
        feedback_log=[
            make_click(1, "a", -7),
            make_click(1, "a", -7),
            make_click(2, "c", -1),
            make_click(3, "b", 0),
        ],
    )
    first_week = [
        (1, "jazz", 0.5, True),
        (1, "pop", 0.5, True),
        (2, "jazz", None, False),
    ]
    assert_same_rows(refresh_user_tastes(spark, data_dir, out_dir=out_dir), first_week)
    assert_same_rows(refresh_user_tastes(spark, data_dir, out_dir=out_dir), first_week)
    assert_same_rows(
        refresh_user_tastes(spark, data_dir, out_dir=out_dir, run_at=RUN_AT + 7 * DAY),
        [
            (1, "jazz", 0.25, True),
            (1, "pop", 0.25, True),
            (1, "Pop", 0.5, True),
            first_week[2],
        ],
    )
