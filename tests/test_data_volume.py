"""Test the shuffle and write volume of the daily jobs on synthetic song data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from medley.defaults import RUN_AT
from medley.functions.times import DAY
from medley.operators import serving
from medley.operators.ranking import SLICE_ROWS_SETTING
from medley.plans import JOBS, daily, sql
from medley.session import setting
from medley.sources.snapshots import SnapshotStore
from medley.sources.stored import open_serving_table
from tests.comparison import assert_same_table, run_sql
from tests.made_up import make_minimal_tables, write_tables

# Store keys for the second product's items 7 and hit collide with the first's 2_7 and 2_hit.
LIST_SIZES = dict.fromkeys([*map(str, range(30)), "2_7", "2_hit"], 60) | {
    "big": 250,
    "hit": 900,
}
PREFIXES = {"first": "out_", "second": "out_2_", "third": "more_", "fourth": "most_"}
LONG_OR_COLLIDING_KEYS = {"out_2_7", *(f"{prefix}hit" for prefix in PREFIXES.values())}
SCORES = [
    (18 + n % 2, item, f"c{n}", (n % 17 - 2) / 16, RUN_AT - n % 9 * DAY)
    for item, size in LIST_SIZES.items()
    for n in range(size)
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tables = make_minimal_tables() | {
        "blend_products": [
            (name, "song", f"{prefix}songid", "41", 1, order)
            for order, (name, prefix) in enumerate(PREFIXES.items())
        ],
        "blend_weights": [
            (name, entry, 18 + entry, 1.0 + entry * (2**order - 1) * 2)
            for order, name in enumerate(PREFIXES)
            for entry in range(2)
        ],
        "catalog_lines": [("song", item) for item in LIST_SIZES],
        "model_scores": SCORES,
    }
    return write_tables(tmp_path_factory.mktemp("songs"), **tables)


@pytest.fixture
def shuffled_again(configure, monkeypatch):
    """Record the store keys whose snapshot rows are reshuffled for ranking at publish time."""
    configure({SLICE_ROWS_SETTING: "500"})
    shuffled_keys = set()
    original_winning_lists = serving.winning_lists

    def spy_winning_lists(snapshots_df, *args):
        shuffled_keys.update(row.store_key for row in snapshots_df.collect())
        return original_winning_lists(snapshots_df, *args)

    monkeypatch.setattr(serving, "winning_lists", spy_winning_lists)
    return shuffled_keys


def test_resumed_run_reshuffles_only_long_lists_and_colliding_keys(
    spark, data_dir, out_dir, shuffled_again
):
    JOBS["continue_run"](spark, data_dir, out_dir=out_dir, max_products=2)
    JOBS["continue_run"](spark, data_dir, out_dir=out_dir)
    expected = run_sql(data_dir, sql.get_statement("run_all_products")).drop_columns(
        "rank"
    )
    assert_same_table(open_serving_table(spark, out_dir).read(), expected)
    assert shuffled_again == LONG_OR_COLLIDING_KEYS


@pytest.mark.parametrize("before", [None, "3"])
def test_spark_setting_is_restored_after_exception(spark, configure, before):
    key = "spark.sql.maxConcurrentOutputFileWriters"
    configure({key: before} if before else {})
    with pytest.raises(OSError, match="no space"), setting(spark, key, 9):
        assert spark.conf.get(key) == "9"
        raise OSError("no space")
    assert spark.conf.get(key, None) == before


def test_backfill_writes_zstd_files_in_batches_within_open_writer_limit(
    spark, data_dir, out_dir, monkeypatch
):
    batch_sizes = []
    original_write = SnapshotStore.write

    def spy_write(store, df, snapshots):
        batch_sizes.append(len(snapshots))
        original_write(store, df, snapshots)

    monkeypatch.setattr(SnapshotStore, "write", spy_write)
    monkeypatch.setattr(daily, "OPEN_SNAPSHOTS", 9)
    summary_df = JOBS["backfill_snapshots"](spark, data_dir, out_dir=out_dir)
    assert_same_table(
        summary_df, run_sql(data_dir, sql.get_statement("backfill_snapshots"))
    )
    assert batch_sizes == [8, 4]
    file_metadata = map(pq.read_metadata, Path(out_dir).rglob("*.parquet"))
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"ZSTD"}


def test_daily_run_reshuffles_only_long_lists_and_colliding_keys(
    spark, data_dir, shuffled_again
):
    served_df = JOBS["run_all_products"](spark, data_dir)
    assert_same_table(
        served_df, run_sql(data_dir, sql.get_statement("run_all_products"))
    )
    assert shuffled_again == LONG_OR_COLLIDING_KEYS
