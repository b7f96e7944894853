"""Tests for the store connector, using fake clients. No server is required."""

from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from zlib import crc32

import pytest

from medley.config import ConfigurationError
from medley.defaults import LIFETIME, RUN_AT
from medley.plans import sql
from medley.plans.daily import (
    run_all_products,
    run_product_from_store,
)
from medley.plans.inputs import (
    fetch_model_lists,
    fetch_string_values,
    load_models_into_store,
)
from medley.plans.serving import purge_delisted, roll_back_product
from medley.shipping import pickle_module_by_value
from medley.sources.recording_store import (
    create_recording_store,
    read_recorded_commands,
)
from medley.sources.store import (
    KEY_SLOTS,
    fetch_keys,
    fetch_members,
    send_updates,
)
from medley.sources.tables import Tables
from medley.sources.workspace import load
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.made_up import make_minimal_tables

pickle_module_by_value(__name__)

UPDATES_SCHEMA = "store_key string, replaces boolean, members array<struct<candidate_id string, score double>>"


class DictionaryClient:
    """Read-only client backed by a dict whose values are bytes or lists of (member, score)."""

    def __init__(self, content):
        self.content = content
        self.answers = []

    def pipeline(self, transaction):
        return DictionaryClient(self.content)

    def type(self, key):
        store_types = {bytes: b"string", list: b"zset"}
        self.answers.append(store_types.get(type(self.content.get(key)), b"none"))

    def get(self, key):
        self.answers.append(self.content[key])

    def zrange(self, key, start, end, withscores):
        self.answers.append(self.content[key][start : end + 1])

    def execute(self):
        return self.answers

    def close(self):
        self.answers = []


class ReadWriteClient(DictionaryClient):
    """Fake client that also accepts transactions and delegates them to a recording client."""

    def __init__(self, content, recorder_factory):
        super().__init__(content)
        self.recorder = recorder_factory()

    def pipeline(self, transaction):
        return (
            self.recorder.pipeline() if transaction else super().pipeline(transaction)
        )


def test_product_runs_with_only_store_and_id_files_and_csv_config(spark, tmp_path):
    files = {
        "model_registry.csv": "model_id,model_name,model_version,source,store_type,key_template\n"
        "18,first,,1,zset,first_songid\n19,second,,1,zset,second_songid\n",
        "blend_products.csv": "product,entity_class,key_template,source,rerank_mode,run_order\n"
        "mix,song,mix_songid,23,2,0\n",
        "blend_weights.csv": "product,entry_no,model_id,weight\nmix,0,18,3\nmix,1,19,\n",
        "ids/entity_class=song/songs.txt": "s1\ns2\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    content = {
        "first_s1": [(b"a", 1.0), (b"zero", 0.0)],
        "second_s1": [(b"a", 0.5), (b"b", 1.0)],
    }
    recording_dir = str(tmp_path / "recording")

    run_product_from_store(
        spark,
        str(tmp_path),
        product="mix",
        catalog_dir=str(tmp_path / "ids"),
        run_at=datetime.now(UTC),
        connect=partial(
            ReadWriteClient, content, create_recording_store(spark, recording_dir)
        ),
    )
    assert_same_rows(
        read_recorded_commands(spark, recording_dir).drop("expires_at"),
        [
            ("mix_s1", 1, "delete", None, None),
            ("mix_s1", 2, "add", "a", 0.875),
            ("mix_s1", 3, "add", "b", 0.25),
            ("mix_s1", 4, "expire", None, None),
        ],
    )


@pytest.mark.parametrize("job", [fetch_model_lists, fetch_string_values])
def test_live_store_results_match_store_dump(spark, messy_dir, job):
    content = {
        key: (
            text.encode()
            if key_type == "string"
            else [(bytes(m), score) for m, score in members]
        )
        for key, key_type, members, text in Tables(spark, messy_dir)[
            "store_dump"
        ].collect()
    }
    fetched_df = job(spark, messy_dir, connect=partial(DictionaryClient, content))
    assert_same_table(fetched_df, run_sql(messy_dir, sql.get_statement(job.__name__)))


def test_long_list_is_fully_read_in_chunks(frame):
    content = {
        "hit": [(b"%d" % n, n / 2) for n in range(25)],
        "even": [(b"x", 1.0)] * 10,
    }
    keys_df = frame("store_key string", [["hit"], ["even"], ["hit"], ["missing"]])
    chunks = fetch_keys(
        keys_df, partial(DictionaryClient, content), read_members=10
    ).collect()
    assert max(len(chunk.members) for chunk in chunks) == 10
    for key, members in content.items():
        assert [
            m for chunk in chunks if chunk.store_key == key for m in chunk.members
        ] == members


def test_unreadable_members_are_reported(spark, make_tables, out_dir):
    members = [(b"fine", 0.0), (b"\xff", 1.0), (b"endless", float("inf"))]
    data_dir = make_tables(
        **make_minimal_tables(), store_dump=[("first_s1", "zset", members, None)]
    )
    fetched_df = fetch_model_lists(spark, data_dir, out_dir=out_dir)
    assert fetched_df.collect() == [(18, "s1", "first_s1", "fine", 0.0)]
    report_df = load(spark, f"{out_dir}/unreadable_members").select("member", "reason")
    assert_same_rows(report_df, [(b"\xff", "not_utf8"), (b"endless", "infinite_score")])


def test_commands_resent_in_different_batches_are_deduplicated(spark, frame, out_dir):
    members = [{"candidate_id": "b", "score": 2.0}, {"candidate_id": "a", "score": 1.0}]
    updates_df = frame(
        UPDATES_SCHEMA,
        [("new", True, members), ("gone", True, []), ("kept", False, [])],
    )
    connect = create_recording_store(spark, out_dir)
    assert send_updates(updates_df.coalesce(1), connect, RUN_AT) == 3
    assert send_updates(updates_df.coalesce(1), connect, RUN_AT, batch_keys=2) == 3
    assert_same_rows(
        read_recorded_commands(spark, out_dir),
        [
            ("new", 1, "delete", None, None, None),
            ("new", 2, "add", "b", 2.0, None),
            ("new", 3, "add", "a", 1.0, None),
            ("new", 4, "expire", None, None, RUN_AT),
            ("gone", 1, "delete", None, None, None),
            ("gone", 2, "expire", None, None, RUN_AT),
            ("kept", 1, "expire", None, None, RUN_AT),
        ],
    )


def test_uncommitted_transaction_is_not_recorded(spark, out_dir):
    client = create_recording_store(spark, out_dir)()
    client.pipeline(transaction=True).delete("never refilled")
    pipeline = client.pipeline(transaction=True)
    pipeline.delete("other")
    pipeline.execute()
    assert [
        row.store_key for row in read_recorded_commands(spark, out_dir).collect()
    ] == ["other"]


def test_daily_run_writes_published_lists_to_store(spark, make_tables, tmp_path):
    recording_dir = str(tmp_path / "a recording")
    connect = create_recording_store(spark, recording_dir)
    data_dir = make_tables(**make_minimal_tables())
    now = datetime.now(UTC).replace(microsecond=0)
    with pytest.raises(ConfigurationError, match="already passed"):
        run_all_products(spark, data_dir, run_at=now - LIFETIME, connect=connect)
    run_all_products(spark, data_dir, run_at=now, cap=2, connect=connect)
    assert_same_rows(
        read_recorded_commands(spark, recording_dir),
        [
            ("out_s1", 1, "delete", None, None, None),
            ("out_s1", 2, "add", "a", 0.875, None),
            ("out_s1", 3, "add", "b", 0.375, None),
            ("out_s1", 4, "expire", None, None, now + LIFETIME),
            ("out_s2", 1, "delete", None, None, None),
            ("out_s2", 2, "expire", None, None, now + LIFETIME),
        ],
    )


class RewrittenClient(DictionaryClient):
    """Fake client that overwrites a list immediately after its first chunk is read."""

    def pipeline(self, transaction):
        return RewrittenClient(self.content)

    def zrange(self, key, start, end, withscores):
        super().zrange(key, start, end, withscores)
        self.content[key] = self.content["next"]


@pytest.fixture
def held_by(frame):
    def read_members(connect, *keys):
        return fetch_members(
            frame("store_key string", [[key] for key in keys]), connect
        )

    return read_members


def test_chunked_read_is_consistent_under_concurrent_rewrite(frame):
    content = {
        name: [(f"{name}{n}".encode(), 1.0) for n in range(25)]
        for name in ("hit", "next")
    }
    keys_df = frame("store_key string", [["hit"]])
    chunks = fetch_keys(
        keys_df, partial(RewrittenClient, content), read_members=10
    ).collect()
    assert [member for chunk in chunks for member in chunk.members] == content["next"]


def test_invalid_utf8_string_is_preserved_and_reported(spark, make_tables, out_dir):
    tables = make_minimal_tables() | {
        "model_registry": [(1, "notes", "1", "1", "string", "n_songid")]
    }
    connect = partial(DictionaryClient, {"n_s1": b"a\xff", "n_s2": b"fine"})
    values_df = fetch_string_values(
        spark, make_tables(**tables), out_dir=out_dir, connect=connect
    )
    assert_same_rows(
        values_df.selectExpr("binary(text_value)"), [[b"a\xff"], [b"fine"], [None]]
    )
    assert load(spark, f"{out_dir}/undecodable_values").collect() == [("n_s1",)]


def find_keys_in_same_slot() -> list[str]:
    keys = (f"key_{n}" for n in range(200_000))
    return [key for key in keys if crc32(key.encode()) % KEY_SLOTS == 0]


def test_higher_model_id_takes_precedence_on_key_collision(spark, make_tables, out_dir):
    models = [
        (1, "a", "1", "1", "zset", "k_songid"),
        (2, "b", "1", "1", "zset", "k_x_songid"),
    ]
    scores = [(1, "x_s", "a", 1.0, RUN_AT), (2, "s", "b", 2.0, RUN_AT)]
    data_dir = make_tables(model_registry=models, model_scores=scores)
    loaded_df = load_models_into_store(spark, data_dir, out_dir=out_dir)
    assert loaded_df.collect() == [("k_x_s", 2, "s", False, 1, 2.0, "b")]
    assert load(spark, f"{out_dir}/rows_not_loaded").collect() == [(1, "key_taken", 1)]
