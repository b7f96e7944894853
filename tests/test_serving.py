import json
from pathlib import Path

import pytest

from medley.defaults import LIFETIME, RUN_AT
from medley.functions.times import DAY
from medley.operators.ranking import SLICE_ROWS_SETTING
from medley.operators.serving import collect_full_lists
from medley.plans import serving, sql
from medley.plans.daily import run_all_products
from medley.sources.stored import open_serving_table
from medley.sources.tables import Tables
from medley.sources.workspace import latest_version_path
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.made_up import make_minimal_tables


def test_empty_list_refreshes_ttl_without_restoring_expired_keys(spark, make_tables):
    lines = [
        "('new', [('a', 1)])",
        "('gone', [('a', 0)])",
        "('renewed', [])",
        "('lapsed', [])",
    ]
    data_dir = make_tables(
        snapshot_lines=[
            (line_no, "mix", "20250330", line) for line_no, line in enumerate(lines)
        ],
        served_members=[
            ("new", "z", 9.0, None),
            ("gone", "z", 9.0, None),
            ("renewed", "z", 9.0, None),
            ("lapsed", "z", 9.0, RUN_AT),
            ("other", "z", 9.0, RUN_AT + DAY),
        ],
    )
    assert_same_rows(
        serving.publish_text_snapshot(spark, data_dir),
        [
            ("new", "a", 1.0, 1, RUN_AT + LIFETIME),
            ("renewed", "z", 9.0, 1, RUN_AT + LIFETIME),
            ("other", "z", 9.0, 1, RUN_AT + DAY),
        ],
    )


@pytest.mark.parametrize(
    "job", [serving.publish_text_snapshot, serving.roll_back_product]
)
def test_publish_and_rollback_are_idempotent(spark, messy_dir, out_dir, job):
    first_result = job(spark, messy_dir, out_dir=out_dir).toArrow()
    assert_same_table(job(spark, messy_dir, out_dir=out_dir), first_result)


def test_bad_daily_run_is_visible_downstream_and_can_be_rolled_back(spark, make_tables):
    def get_s1_candidates():
        tagged_df = serving.tag_served_sources(spark, base_dir).filter("item_id = 's1'")
        return [row.candidate_id for row in tagged_df.orderBy("rank").collect()]

    base_dir = make_tables(**make_minimal_tables())
    run_all_products(spark, base_dir, out_dir=base_dir, run_at=RUN_AT - DAY)
    bad_data_dir = make_tables(
        **make_minimal_tables() | {"model_scores": [(18, "s1", "junk", 1.0, RUN_AT)]}
    )
    run_all_products(spark, bad_data_dir, out_dir=base_dir)
    assert get_s1_candidates() == ["junk"]

    serving.roll_back_product(
        spark,
        base_dir,
        out_dir=base_dir,
        snapshot_dir=f"{base_dir}/snapshots",
        run_day=RUN_AT.date(),
    )
    assert get_s1_candidates() == ["a", "b", "e", "c", "s1"]


def test_expiration_preserves_live_rows_and_is_idempotent(spark, messy_dir, out_dir):
    serving.expire_served_keys(spark, messy_dir, out_dir=out_dir)
    expected = run_sql(messy_dir, sql.get_statement("live_members"))
    assert_same_table(open_serving_table(spark, out_dir).read(), expected)
    rerun_df = serving.expire_served_keys(spark, messy_dir, out_dir=out_dir)
    assert rerun_df.filter("expired_members > 0").isEmpty()


def test_purge_archives_delisted_rows_and_is_idempotent(spark, messy_dir, out_dir):
    purged_count = serving.purge_delisted(spark, messy_dir, out_dir=out_dir).count()
    assert serving.purge_delisted(spark, messy_dir, out_dir=out_dir).isEmpty()
    assert spark.read.parquet(f"{out_dir}/purged").count() == purged_count
    retained_sql = (
        "FROM served_members ANTI JOIN purge_delisted USING (store_key, candidate_id)"
    )
    assert_same_table(
        open_serving_table(spark, out_dir).read(),
        run_sql(messy_dir, sql.prepend_dependencies(retained_sql)),
    )


@pytest.mark.parametrize("job", [serving.purge_delisted, serving.roll_back_product])
def test_repairing_stored_table_does_not_rewrite_unaffected_rows(
    spark, messy_dir, tmp_path, job
):
    full_dir = str(tmp_path / "whole")
    incremental_dir = str(tmp_path / "amended")
    table = open_serving_table(spark, incremental_dir)
    table.replace(Tables(spark, messy_dir).served, "copy")
    for out_dir in (full_dir, incremental_dir):
        job(spark, messy_dir, out_dir=out_dir)
    assert_same_table(
        table.read(), open_serving_table(spark, full_dir).read().toArrow()
    )

    (changes_path,) = Path(incremental_dir).glob("serving/*-changes-*")
    assert (
        not table.read()
        .join(spark.read.parquet(str(changes_path)), table.key, "anti")
        .isEmpty()
    )


def test_export_writes_valid_json_and_replaces_prior_export(
    spark, messy_dir, make_tables, out_dir
):
    serving.export_json_lines(spark, messy_dir, out_dir=out_dir)
    members = [
        {"candidate_id": '𝄞 "\n', "score": 0.1 + 0.2},
        {"candidate_id": "007", "score": 5e-324},
    ]
    data_dir = make_tables(
        served_members=[("key", *m.values(), None) for m in reversed(members)]
    )
    (row,) = serving.export_json_lines(spark, data_dir, out_dir=out_dir).collect()

    files = Path(latest_version_path(spark, f"{out_dir}/json_lines")).glob("*.json")
    (line,) = b"".join(path.read_bytes() for path in files).splitlines()
    assert (
        json.loads(line) == row.asDict(True) == {"store_key": "key", "members": members}
    )


def test_long_list_sorted_in_score_buckets_is_fully_ordered(frame, configure):
    configure({SLICE_ROWS_SETTING: "50"})
    rows = [("hit", f"c{n}", 1.5 ** (n % 40 - 20) + n % 3 / 1e4) for n in range(300)]
    df = frame(
        "store_key string, candidate_id string, score double", [*rows, ("k", "a", 1.0)]
    )
    sorted_members = sorted(
        (row[1:] for row in rows), key=lambda member: (-member[1], member[0])
    )
    assert dict(collect_full_lists(df).collect()) == {
        "hit": sorted_members,
        "k": [("a", 1.0)],
    }
