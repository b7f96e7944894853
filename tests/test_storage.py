from datetime import date

import pytest

from medley.sources import versioned
from medley.sources.snapshots import (
    BLENDED_SCHEMA,
    IncompleteSnapshot,
    SnapshotId,
    SnapshotStore,
)
from medley.sources.versioned import VersionedTable, key_bucket
from tests.comparison import assert_same_rows

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
ROWS_SCHEMA = "name string, value int"
CHANGES_SCHEMA = f"{ROWS_SCHEMA}, removed boolean"


@pytest.fixture
def table(spark, out_dir):
    return VersionedTable(spark, out_dir, ROWS_SCHEMA, ["name"])


@pytest.mark.parametrize("product", ["mix", "007", "a/b=c: 100% [é] {x}*"])
def test_rerun_overwrites_only_target_snapshot_even_when_empty(
    spark, frame, out_dir, product
):
    def write_snapshots(candidate_id, snapshots, targets=None):
        rows = [("s", "key", candidate_id, 1.0, *snapshot) for snapshot in snapshots]
        store.write(frame(BLENDED_SCHEMA, rows), targets or snapshots)

    def read_snapshots():
        return store.read(store.completed()).select(
            "product", "run_date", "candidate_id"
        )

    store = SnapshotStore(spark, out_dir)
    target, *others = map(
        SnapshotId._make, [(product, MONDAY), (product, TUESDAY), ("other", MONDAY)]
    )
    unchanged_rows = [(*snapshot, "old") for snapshot in others]
    write_snapshots("old", [target, *others])
    write_snapshots("new", [target])
    assert_same_rows(read_snapshots(), [(*target, "new"), *unchanged_rows])

    write_snapshots("none", [], targets=[target])
    assert_same_rows(read_snapshots(), unchanged_rows)
    assert store.read([target]).collect() == []


def test_reading_missing_snapshot_raises(spark, out_dir):
    with pytest.raises(IncompleteSnapshot, match="product=mix/run_date=2025-03-03"):
        SnapshotStore(spark, out_dir).read([SnapshotId("mix", MONDAY)])


def test_upsert_applies_latest_change_per_key(table, frame):
    assert table.read().collect() == []
    table.upsert(frame(ROWS_SCHEMA, [("a", 1), ("b", 1), ("c", 1)]), "first")
    table.upsert(
        frame(CHANGES_SCHEMA, [("a", 2, False), ("b", None, True), ("d", 2, False)]),
        "second",
    )
    table.upsert(
        frame(CHANGES_SCHEMA, [("a", None, False), ("b", 3, False), ("d", None, True)]),
        "third",
    )

    assert_same_rows(table.read(), [("a", None), ("b", 3), ("c", 1)])
    assert_same_rows(
        table.read(frame("name string", ["b", "c", "c", "d"])), [("b", 3), ("c", 1)]
    )
    assert table.has("second")
    assert not table.has("fourth")


def test_changes_are_periodically_compacted_into_full_version(
    table, frame, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 2)
    for n in range(5):
        table.upsert(frame(ROWS_SCHEMA, [("last", n), (f"only {n}", n)]), f"step-{n}")
    assert_same_rows(table.read(), [("last", 4), *((f"only {n}", n) for n in range(5))])
    assert [path[-6:] for path in table.superseded()] == ["step-0", "step-1", "step-2"]


def test_failed_write_preserves_previous_state_and_can_be_retried(
    spark, frame, out_dir
):
    table = VersionedTable(
        spark, out_dir, ROWS_SCHEMA, ["name"], initial=frame(ROWS_SCHEMA, [("a", 1)])
    )
    failing_df = spark.range(9).selectExpr(
        "'b' AS name", "if(id < 8, 2, raise_error('lost')) value"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "next")
    assert table.read().collect() == [("a", 1)]
    assert not table.has("next")

    table.upsert(frame(ROWS_SCHEMA, [("b", 2)]), "next")
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])


def test_small_changes_are_compacted_without_rewriting_large_table(
    spark, table, frame, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_PENDING_CHANGES", 2)
    table.replace(
        spark.range(50_000).selectExpr("string(id) AS name", "0 AS value"), "start"
    )
    for n in range(1, 7):
        table.upsert(
            frame(CHANGES_SCHEMA, [("0", n, False), (str(n), None, True)]), f"step-{n}"
        )
    assert table.read().filter("int(name) < 8").sort("name").collect() == [
        ("0", 6),
        ("7", 0),
    ]
    assert [path[-6:] for path in table.superseded()] == [
        f"step-{n}" for n in range(1, 5)
    ]


def test_point_lookup_scans_small_fraction_of_clustered_table(
    spark, frame, out_dir, configure
):
    table = VersionedTable(
        spark, out_dir, ROWS_SCHEMA, ["name"], cluster=key_bucket("name")
    )
    table.replace(
        spark.range(400_000).selectExpr("string(id) AS name", "0 AS value"), "start"
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    actual_df = table.look_up(frame("name string", [["7"]]))
    assert actual_df.collect() == [("7", 0)]
    scan = actual_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 40_000
