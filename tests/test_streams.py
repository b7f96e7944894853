"""Tests for stream restarts and failure recovery. Final results are checked in test_statements."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from medley.defaults import LIFETIME, RUN_AT
from medley.functions.times import DAY
from medley.plans import sql, streams
from medley.sources.files import Folder
from medley.sources.workspace import load
from medley.streaming.ledger import RING_DAYS, EventLedger
from medley.streaming.runner import BATCH_BYTES_SETTING, drain
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.made_up import MINUTE, MICROSECOND, Event, make_minimal_tables, write_table

STREAMS = [name for name in sql.names() if name.startswith("stream_")]


@pytest.fixture
def feed(spark, make_tables, out_dir):
    """Provide a helper that adds a source file and restarts the stream from its checkpoint."""
    data_dir = make_tables(**make_minimal_tables())

    def append_and_run(job, table_name, rows, **job_kwargs):
        table_dir = Path(data_dir, f"{table_name}.parquet")
        if table_dir.is_file():
            table_dir.unlink()
            table_dir.mkdir()
        write_table(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet", table_name, rows
        )
        return job(spark, data_dir, out_dir=out_dir, **job_kwargs)

    return append_and_run


@pytest.mark.parametrize("name", STREAMS)
def test_written_but_uncommitted_batch_is_applied_exactly_once(
    spark, messy_dir, out_dir, monkeypatch, name
):
    def drain_with_failure(stream, handler, checkpoint):
        def fail_after_second_batch(batch_df, batch_id):
            handler(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("power cut")

        drain(stream, fail_after_second_batch, checkpoint)

    job = getattr(streams, name)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(streams, "drain", drain_with_failure)
        job(spark, messy_dir, out_dir=out_dir, batches=4)
    resumed_df = job(spark, messy_dir, out_dir=out_dir, batches=4)
    assert_same_table(resumed_df, run_sql(messy_dir, sql.get_statement(name)))


def test_events_from_interrupted_write_are_reingested(
    spark, frame, out_dir, monkeypatch
):
    def make_batch(*event_ids):
        return frame(
            "event_id bigint, event_day date", [(n, RUN_AT.date()) for n in event_ids]
        )

    def fail_on_commit_marker(folder, name, original_touch=Folder.touch):
        if "finished" in name:
            raise RuntimeError("power cut")
        original_touch(folder, name)

    ledger = EventLedger(spark, out_dir)
    ledger.admit(make_batch(1, 1), 0)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(Folder, "touch", fail_on_commit_marker)
        ledger.admit(make_batch(1, 2), 1)
    for _ in range(2):
        new_events_df, _ = ledger.admit(make_batch(1, 2), 1)
        assert new_events_df.collect() == make_batch(2).collect()
    assert_same_rows(ledger.read(make_batch()), make_batch(1, 2).collect())


def test_negative_score_promotes_previously_truncated_candidate(feed):
    def ingest_scores(model_id, **scores):
        rows = [(model_id, "s1", song, score, RUN_AT) for song, score in scores.items()]
        lists_df = feed(streams.stream_blend_refresh, "model_scores", rows, cap=2)
        return "".join(row.candidate_id for row in lists_df.orderBy("rank").collect())

    assert ingest_scores(18, a=4.0, b=3.0, c=2.0, d=1.0) == "ab"
    assert ingest_scores(19, a=-10.0) == "bc"
    assert ingest_scores(19, b=-99.0, c=-99.0, d=-3.0) == "a"


def test_stale_snapshot_line_does_not_restore_deleted_key(feed):
    def ingest_line(line_no, day, line):
        lines = [(line_no, "mix", day, line)]
        return feed(streams.stream_publish_snapshots, "snapshot_lines", lines)

    served_df = ingest_line(5, "20250329", "('k', [('a', 1)])")
    assert_same_rows(served_df, [("k", "a", 1.0, 1, RUN_AT - 2 * DAY + LIFETIME)])
    assert ingest_line(1, "20250330", "('k', [('a', -1)])").isEmpty()
    assert ingest_line(9, "20250329", "('k', [('b', 1)])").isEmpty()


def test_late_event_merges_two_sessions(feed):
    def ingest_events(*events):
        return feed(streams.stream_listening_sessions, "feedback_log", events)

    first_event = Event(1, source=None, event_time=RUN_AT - 30 * MINUTE)
    last_event = Event(
        2, action="click", play_seconds=7, event_time=RUN_AT + 30 * MINUTE
    )
    assert ingest_events(first_event, last_event).count() == 2
    merged_df = ingest_events(Event(3, source="42", event_time=RUN_AT), last_event)
    assert_same_rows(
        merged_df, [(1, first_event.event_time, last_event.event_time, 3, 1, 7, "42")]
    )


def test_click_is_attributed_to_late_arriving_view_from_previous_day(feed):
    def ingest_events(*events):
        return feed(streams.stream_click_attribution, "feedback_log", events).collect()

    click = Event(1, action="click", event_time=RUN_AT + 10 * MINUTE)
    out_of_window_view = Event(2, event_time=RUN_AT - 20 * MINUTE - MICROSECOND)
    assert ingest_events(click, out_of_window_view) == [(1, None, None, None, None)]
    assert ingest_events(Event(3, slot=4, event_time=RUN_AT - 20 * MINUTE)) == [
        (1, 3, "41", 4, 1800.0)
    ]


def test_no_rows_are_lost_when_single_source_file_grows_between_runs(
    spark, make_tables, out_dir
):
    lines = [
        (n, "mix", "20250330", f"('k{n}', [('a', 1)])" if n % 4 else "cut")
        for n in range(8)
    ]
    data_dir = make_tables()
    for count in (0, 4, 8):
        write_table(
            Path(data_dir, "snapshot_lines.parquet"), "snapshot_lines", lines[:count]
        )
        served_df = streams.stream_publish_snapshots(
            spark, data_dir, out_dir=out_dir, batches=1
        )
        assert served_df.count() == count - count // 4
    batch_dirs = Path(out_dir, "snapshot_publisher", "quarantine").iterdir()
    quarantined_rows = [
        row for path in batch_dirs for row in load(spark, str(path)).collect()
    ]
    assert sorted(quarantined_rows) == lines[::4]


def test_larger_backlog_increases_batch_count_not_batch_size(
    spark, tmp_path, out_dir, configure, monkeypatch
):
    table_dir = tmp_path / "feedback_log.parquet"
    table_dir.mkdir()
    for n in range(12):
        write_table(table_dir / f"{n}.parquet", "feedback_log", [Event(n)])
    configure(
        {BATCH_BYTES_SETTING: str(int(2.5 * (table_dir / "0.parquet").stat().st_size))}
    )
    batch_sizes = []

    def record_batch_sizes(stream, handler, checkpoint):
        drain(
            stream, lambda batch_df, _: batch_sizes.append(batch_df.count()), checkpoint
        )

    monkeypatch.setattr(streams, "drain", record_batch_sizes)
    streams.stream_feedback_ingest(spark, str(tmp_path), out_dir=out_dir)
    assert batch_sizes == [2] * 6


def test_partition_count_is_bounded_under_extreme_device_clock_skew(feed, out_dir):
    events = [Event(n, event_time=RUN_AT + n * RING_DAYS * DAY) for n in range(-20, 20)]
    assert feed(streams.stream_listening_sessions, "feedback_log", events).count() == 40
    assert len(list(Path(out_dir).rglob("ring_day=*"))) == 1
