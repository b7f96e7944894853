import shutil
from pathlib import Path

import pytest

from medley.config import ConfigurationError
from medley.daily_run import DailyRun
from medley.defaults import LIFETIME, RUN_AT
from medley.functions.times import DAY
from medley.plans import sql
from medley.plans.daily import (
    continue_run,
    publish_snapshot,
    run_all_products,
    run_product_from_store,
    write_daily_snapshots,
)
from medley.plans.snapshots import report_dead_storage
from medley.sources.snapshots import ATTEMPTS_DIR, IncompleteSnapshot, SnapshotStore
from medley.sources.stored import open_serving_table
from medley.sources.tables import Tables
from medley.sources.workspace import load
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.made_up import make_minimal_tables

EXPECTED_PUBLISHED_ROWS = [
    ("out_s1", "a", 0.875, 1, RUN_AT + LIFETIME),
    ("out_s1", "b", 0.375, 2, RUN_AT + LIFETIME),
    ("out_s1", "e", 0.375, 3, RUN_AT + LIFETIME),
    ("out_s1", "c", 0.25, 4, RUN_AT + LIFETIME),
    ("out_s1", "s1", 0.1875, 5, RUN_AT + LIFETIME),
    ("out_s3", "z", 9.0, 1, RUN_AT + 10 * DAY),
]


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


def test_run_idempotently_replaces_deletes_retains_and_expires_keys(
    spark, make_tables, out_dir
):
    data_dir = make_tables(**make_minimal_tables())
    assert_same_rows(
        run_all_products(spark, data_dir, out_dir=out_dir), EXPECTED_PUBLISHED_ROWS
    )
    assert_same_rows(
        run_all_products(spark, data_dir, out_dir=out_dir), EXPECTED_PUBLISHED_ROWS
    )


def test_later_run_merges_into_published_table(spark, make_tables, out_dir):
    run_all_products(spark, make_tables(**make_minimal_tables()), out_dir=out_dir)
    later_dir = make_tables(
        **make_minimal_tables() | {"model_scores": [(19, "s2", "b", 2.0, RUN_AT)]}
    )
    served_df = run_all_products(
        spark, later_dir, out_dir=out_dir, run_at=RUN_AT + 10 * DAY, lifetime=DAY
    )
    assert_same_rows(
        served_df,
        [*EXPECTED_PUBLISHED_ROWS[:5], ("out_s2", "b", 0.5, 1, RUN_AT + 11 * DAY)],
    )


@pytest.mark.parametrize(("cap", "lowest"), [(200, 51), (None, 1)])
def test_cap_applies_to_serving_table_but_not_snapshots(
    spark, make_tables, out_dir, cap, lowest
):
    scores = [(18, "s1", f"c{n:03}", n / 256, RUN_AT) for n in range(1, 251)]
    data_dir = make_tables(
        **make_minimal_tables() | {"model_scores": scores, "served_members": []}
    )
    served_rows = (
        run_all_products(spark, data_dir, out_dir=out_dir, cap=cap)
        .orderBy("rank")
        .collect()
    )
    assert [row.candidate_id for row in served_rows] == [
        f"c{n:03}" for n in range(250, lowest - 1, -1)
    ]
    assert spark.read.parquet(f"{out_dir}/snapshots").count() == 250


@pytest.mark.parametrize("cap", [200, None])
def test_key_collision_resolves_to_later_product_and_is_reported(
    spark, make_tables, out_dir, cap
):
    tables = make_minimal_tables() | {
        "blend_products": [
            ("early", "song", "out_songid", "41", 1, 0),
            ("late", "song", "out_2_songid", "42", 1, 1),
        ],
        "blend_weights": [("early", 0, 18, 1.0), ("late", 0, 19, 1.0)],
        "catalog_lines": [("song", id_) for id_ in ("7", "2_7", "8", "2_8")],
        "model_scores": [
            (18, "2_7", "a", 1.0, RUN_AT),
            (19, "7", "b", 0.5, RUN_AT),
            (18, "2_8", "a", 1.0, RUN_AT),
            (19, "8", "b", -0.5, RUN_AT),
        ],
        "served_members": [],
    }
    served_df = run_all_products(spark, make_tables(**tables), out_dir=out_dir, cap=cap)
    assert_same_rows(served_df, [("out_2_7", "b", 0.5, 1, RUN_AT + LIFETIME)])
    overridden_df = load(
        spark, f"{out_dir}/reports/shared_keys/run_date=2025-03-31"
    ).filter("NOT wins")
    assert_same_rows(
        overridden_df.select("product", "item_id"), [("early", "2_7"), ("early", "2_8")]
    )


def test_invalid_product_is_skipped_or_raises_in_strict_mode(
    spark, make_tables, out_dir
):
    tables = make_minimal_tables()
    tables["blend_products"].append(("draft", "song", "draft_songid", "42", 1, 1))
    tables["blend_weights"] += [("draft", 0, 18, 1.0), ("draft", 1, 99, 1.0)]
    data_dir = make_tables(**tables)

    with pytest.raises(ConfigurationError, match="draft: unknown_model"):
        run_all_products(spark, data_dir, out_dir=out_dir, strict=True)
    assert not Path(out_dir, "snapshots").exists()

    assert_same_rows(
        run_all_products(spark, data_dir, out_dir=out_dir), EXPECTED_PUBLISHED_ROWS
    )
    problems_df = load(spark, f"{out_dir}/reports/problems/run_date=2025-03-31")
    assert problems_df.collect() == [("product", "draft", "unknown_model")]


def test_incomplete_snapshot_is_not_published(spark, make_tables, out_dir):
    data_dir = make_tables(**make_minimal_tables())
    run_all_products(spark, data_dir, out_dir=out_dir)
    current_run, next_run = (
        DailyRun(spark, out_dir, run_at) for run_at in (RUN_AT, RUN_AT + DAY)
    )
    products = Tables(spark, data_dir).products

    failing_df = (
        current_run.read_snapshots(products)
        .drop("store_key")
        .filter("raise_error('no space') = 0")
    )
    for run in (current_run, next_run):
        with pytest.raises(Exception, match="no space"):
            run.snapshot(failing_df, products)
    with pytest.raises(IncompleteSnapshot):
        next_run.publish(products)
    assert next_run.serving.read().count() == len(EXPECTED_PUBLISHED_ROWS)
    assert_same_rows(
        current_run.publish(products).drop("published"), EXPECTED_PUBLISHED_ROWS
    )


def test_resumed_run_skips_completed_work(spark, messy_dir, out_dir):
    first_progress = continue_run(
        spark, messy_dir, out_dir=out_dir, max_products=2
    ).collect()
    assert {(row.product, row.attempt) for row in first_progress} == {
        ("bare", 1),
        ("007", 1),
    }
    assert not Path(out_dir, "serving").exists()
    completed_files = list_parquet_files(f"{out_dir}/snapshots")

    second_progress = continue_run(
        spark, messy_dir, out_dir=out_dir, products_per_step=5
    ).collect()
    assert sorted(row.attempt for row in second_progress) == [1] * 2 + [2] * 8
    assert completed_files < list_parquet_files(f"{out_dir}/snapshots")
    expected = run_sql(
        messy_dir,
        sql.prepend_dependencies("SELECT * EXCLUDE rank FROM run_all_products"),
    )
    assert_same_table(open_serving_table(spark, out_dir).read(), expected)

    def list_output_files():
        return [
            list_parquet_files(f"{out_dir}/{name}")
            for name in ("snapshots", "serving", "progress")
        ]

    files_before = list_output_files()
    assert_same_rows(continue_run(spark, messy_dir, out_dir=out_dir), second_progress)
    assert list_output_files() == files_before


def test_rejects_unknown_product(spark, messy_dir):
    with pytest.raises(ConfigurationError, match="unknown product 'related_song'"):
        run_product_from_store(spark, messy_dir, product="related_song")


@pytest.mark.parametrize("setting", [{"cap": 0}, {"lifetime": 0 * DAY}])
def test_rejects_settings_that_would_empty_the_store(spark, messy_dir, setting):
    with pytest.raises(ConfigurationError):
        run_all_products(spark, messy_dir, **setting)


def snapshot_rows(spark, out_dir) -> list:
    store = SnapshotStore(spark, f"{out_dir}/snapshots")
    return sorted(store.read(store.completed()).collect())


def test_snapshot_excludes_committed_task_output_from_crashed_run(
    spark, make_tables, tmp_path
):
    data_dir = make_tables(**make_minimal_tables())
    clean_dir = tmp_path / "a"
    crashed_dir = tmp_path / "b"
    write_daily_snapshots(spark, data_dir, out_dir=str(clean_dir))
    partition = "product=related_songs"
    task_dir = "_temporary/0/task_202503310000_0001_m_000000"
    for root in (
        crashed_dir / "snapshots",
        crashed_dir / "snapshots" / ATTEMPTS_DIR / "dead",
    ):
        shutil.copytree(
            clean_dir / "snapshots" / partition, root / task_dir / partition
        )

    continue_run(spark, data_dir, out_dir=str(crashed_dir))
    assert snapshot_rows(spark, crashed_dir) == snapshot_rows(spark, clean_dir)
    served_df = open_serving_table(spark, str(crashed_dir)).read()
    assert_same_rows(served_df, [(*row[:3], row[4]) for row in EXPECTED_PUBLISHED_ROWS])


def test_rerun_with_unknown_model_preserves_existing_snapshot(
    spark, make_tables, out_dir
):
    tables = make_minimal_tables()
    run_all_products(spark, make_tables(**tables), out_dir=out_dir)
    rows_before = snapshot_rows(spark, out_dir)
    tables["blend_weights"].append(("related_songs", 2, 99, 1.0))
    for job in (
        run_all_products,
        run_product_from_store,
        write_daily_snapshots,
        continue_run,
    ):
        job(spark, make_tables(**tables), out_dir=out_dir)
    assert snapshot_rows(spark, out_dir) == rows_before != []


def test_publishing_one_product_to_data_dir_preserves_other_keys(spark, make_tables):
    dump = [
        ("first_s1", "zset", [(b"a", 1.0)], None),
        ("first_s2", "zset", [(b"a", 1.0)], None),
    ]
    data_dir = make_tables(**make_minimal_tables(), store_dump=dump)
    Path(data_dir, "songs.txt").write_text("s1\n")
    id_files = {"song": f"{data_dir}/songs.txt"}
    published_df = run_product_from_store(
        spark, data_dir, out_dir=data_dir, id_files=id_files
    )
    assert_same_rows(published_df, [("out_s1", "a", 0.75, 1, RUN_AT + LIFETIME)])
    served_df = Tables(spark, data_dir).served.select("store_key", "candidate_id")
    assert_same_rows(
        served_df, [("out_s1", "a"), *((f"out_s{n}", "z") for n in (2, 3, 4))]
    )


def test_stored_snapshot_is_published_regardless_of_later_input_changes(
    spark, make_tables, out_dir
):
    write_daily_snapshots(spark, make_tables(**make_minimal_tables()), out_dir=out_dir)
    served_only_dir = make_tables(
        served_members=make_minimal_tables()["served_members"]
    )
    no_snapshot_df = publish_snapshot(
        spark, served_only_dir, out_dir=out_dir, product="other"
    )
    assert [row.published for row in no_snapshot_df.collect()] == [False] * 3
    report_df = load(spark, f"{out_dir}/reports/missing_snapshots/run_date=2025-03-31")
    assert report_df.collect() == [("other", RUN_AT.date())]
    for _ in range(2):
        served_df = publish_snapshot(spark, served_only_dir, out_dir=out_dir)
        assert_same_rows(
            served_df, [(*row, row[0] == "out_s1") for row in EXPECTED_PUBLISHED_ROWS]
        )


def test_stale_directories_are_reported_but_not_deleted(spark, make_tables, out_dir):
    data_dir = make_tables(**make_minimal_tables())
    write_daily_snapshots(spark, data_dir, out_dir=out_dir, run_at=RUN_AT - 30 * DAY)
    for _ in range(2):
        run_all_products(spark, data_dir, out_dir=out_dir)
    root = Path(out_dir, "snapshots")
    shutil.copytree(root / "product=related_songs", root / ATTEMPTS_DIR / "dead")
    files_before = list_parquet_files(out_dir)

    def get_verdicts_by_path(**settings):
        rows = report_dead_storage(
            spark, data_dir, out_dir=out_dir, **settings
        ).collect()
        assert all(row.bytes > 0 for row in rows)
        return {"/".join(Path(row.path).parts[-2:]): row.verdict for row in rows}

    expected = {
        "run_date=2025-03-01/version=1": "aged",
        "run_date=2025-03-31/version=1": "superseded",
        "serving/0000000001-full-publish-2025-03-31": "superseded",
    }
    assert get_verdicts_by_path() == expected
    assert get_verdicts_by_path(keep=0 * DAY, quiet_for=0 * DAY) == expected | {
        f"{ATTEMPTS_DIR}/dead": "abandoned"
    }
    assert list_parquet_files(out_dir) == files_before
