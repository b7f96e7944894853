"""Read from and write to a sorted-set store on the executors, using a caller-supplied client.

``connect`` is a picklable function that returns a client, such as
``functools.partial(redis.Redis, host=...)``. The protocols below declare the required methods. They
follow redis-py, but the library does not depend on it and is only tested against fakes.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from datetime import UTC, datetime, timedelta
from functools import partial
from hashlib import sha256
from itertools import count, islice
from tempfile import TemporaryFile
from typing import Protocol
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    expr,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)

from medley.operators.joins import spread_join
from medley.operators.partitioning import ListTransform, task_count, unchanged
from medley.shipping import pickle_module_by_value
from medley.sources.workspace import stage

pickle_module_by_value(__name__)

KEYS_PER_BATCH = 500
MEMBERS_PER_READ = 10_000
MEMBERS_PER_WRITE = 10_000

# Keys are sent in hash slot order (CRC-32 modulo this number), so each batch touches few slots.
# This improves locality in stores that colocate the keys of a slot.
KEY_SLOTS = 4_096

# The task fails if this many reads of a large list produce no two consecutive matching results.
_MAX_READ_ATTEMPTS = 8

# Staging keys left behind by a failed run expire after this time.
_STAGING_KEY_TTL = timedelta(days=7)

_FETCHED_SCHEMA = (
    "store_key string, store_type string, members array<struct<member: binary, score: double>>,"
    " text_value binary, expires_at bigint"
)
_FETCHED_ARROW_SCHEMA = pa.schema(
    {
        "store_key": pa.string(),
        "store_type": pa.string(),
        "members": pa.list_(pa.struct({"member": pa.binary(), "score": pa.float64()})),
        "text_value": pa.binary(),
        "expires_at": pa.int64(),
    }
)


class CommandBatch(Protocol):
    """A pipeline of commands sent in one round trip. Responses may be bytes or text."""

    def delete(self, key: str) -> object: ...
    def zadd(self, key: str, mapping: Mapping[str, float]) -> object: ...
    def copy(self, source: str, destination: str, *, replace: bool) -> object: ...
    def pexpireat(self, key: str, when: datetime) -> object: ...
    def persist(self, key: str) -> object: ...
    def pexpiretime(self, key: str) -> object: ...
    def type(self, key: str) -> object: ...
    def get(self, key: str) -> object: ...
    def zrange(self, key: str, start: int, end: int, *, withscores: bool) -> object: ...
    def execute(self) -> list: ...


class StoreClient(Protocol):
    def pipeline(self, transaction: bool) -> CommandBatch: ...
    def close(self) -> None: ...


ConnectionFactory = Callable[[], StoreClient]


def send_updates(
    updates: DataFrame,
    connect: ConnectionFactory,
    expires_at: datetime | Column,
    batch_keys: int = KEYS_PER_BATCH,
) -> int:
    """Apply (store_key, replaces, members) updates to the store and return the number of keys sent.

    Each key is first deleted if ``replaces`` is true, then its members are added and its expiry is
    set. A null expiry means it never expires. Each batch of keys is one transaction and the expiry
    is absolute, so readers never see a partial list and task retries are idempotent.
    """
    members = expr("arrays_zip(members.candidate_id, members.score) AS members")
    df = updates.select(
        "store_key", "replaces", members, lit(expires_at).alias("expires_at")
    )
    return send_rows(df, connect, _queue_update, batch_keys)


def replace_lists(
    members: DataFrame, connect: ConnectionFactory, chunk_size: int = MEMBERS_PER_WRITE
) -> None:
    """Overwrite lists of any length with the (store_key, candidate_id, score, expires_at) rows.

    All rows of a key must have the same expiry. A list with more than ``chunk_size`` members is
    written to a staging key by multiple tasks, then atomically copied into place.
    """
    list_sizes = stage(members.groupBy("store_key", "expires_at").count())
    num_partitions = task_count(
        members.sparkSession, list_sizes.agg(F.sum("count")).first()[0] or 0
    )
    large_lists = stage(list_sizes.filter(col("count") > chunk_size))
    staging_key = concat(lit(f"draft:{uuid4().hex}:"), "store_key")
    staging_expiry = lit(datetime.now(UTC) + _STAGING_KEY_TTL)
    is_small = isnull("count")
    chunks = (
        spread_join(members, large_lists.drop("expires_at"), ["store_key"], "left")
        .select(
            _key_slot(),
            expr(f"pmod(xxhash64(candidate_id), ceil(count / {chunk_size})) AS piece"),
            F.when(is_small, col("store_key"))
            .otherwise(staging_key)
            .alias("store_key"),
            is_small.alias("replaces"),
            F.when(is_small, col("expires_at"))
            .otherwise(staging_expiry)
            .alias("expires_at"),
            *("candidate_id", "score"),
        )
        .repartition(num_partitions, "slot", "piece")
        .groupBy(
            xxhash64("store_key"),
            "slot",
            "piece",
            "store_key",
            "replaces",
            "expires_at",
        )
        .agg(collect_list(struct("candidate_id", "score")).alias("members"))
        .sortWithinPartitions("slot")
        .select("store_key", "replaces", "members", "expires_at")
    )
    _send_in_order(chunks, connect, _queue_update, KEYS_PER_BATCH)
    if not large_lists.isEmpty():
        send_rows(large_lists.withColumn("draft", staging_key), connect, _queue_swap)


def send_rows(
    df: DataFrame,
    connect: ConnectionFactory,
    queue: Callable[[CommandBatch, dict], None],
    batch_keys: int = KEYS_PER_BATCH,
) -> int:
    """Convert each row to commands with ``queue`` and send them in transactions of bounded size.

    ``df`` must have a ``store_key`` column. The optional ``members`` column, an array of
    (member, score), is passed to ``queue`` as a mapping.
    """
    sorted_df = _repartition_by_slot(df).sortWithinPartitions("slot").drop("slot")
    return _send_in_order(sorted_df, connect, queue, batch_keys)


def fetch_keys(
    keys: DataFrame,
    connect: ConnectionFactory,
    batch_keys: int = KEYS_PER_BATCH,
    read_members: int = MEMBERS_PER_READ,
    with_expiry: bool = False,
) -> DataFrame:
    """Fetch the value of each ``store_key`` from a live store, using the store_dump schema.

    Missing keys are omitted, and strings keep their raw bytes even if they are not valid UTF-8. A
    large list is read in chunks, reread until two consecutive reads match, and returned as multiple
    rows.
    """
    fetch = partial(_fetch_partition, connect, batch_keys, read_members, with_expiry)
    expiry_exprs = ["timestamp_micros(expires_at) AS expires_at"] if with_expiry else []
    fetched = _distinct_keys_by_slot(keys).mapInArrow(fetch, _FETCHED_SCHEMA)
    return fetched.selectExpr(
        "store_key",
        "store_type",
        "members",
        "string(text_value) AS text_value",
        *expiry_exprs,
    )


def fetch_members(
    keys: DataFrame, connect: ConnectionFactory, per_key: ListTransform = unchanged
) -> DataFrame:
    """Fetch the sorted sets for ``keys`` as (store_key, candidate_id, score, expires_at).

    ``per_key`` is applied during the read, so only its output is materialized.
    """
    lists = fetch_keys(keys, connect, with_expiry=True)
    members = lists.select("store_key", inline("members"), "expires_at")
    candidate_expr = "string(member) AS candidate_id"
    return stage(
        per_key(members.selectExpr("store_key", candidate_expr, "score", "expires_at"))
    )


def existing_keys(keys: DataFrame, connect: ConnectionFactory) -> DataFrame:
    """Return the subset of ``keys`` that exist in the store."""

    def filter_existing(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(connect()) as client:
            for rows in _iter_row_batches(batches, KEYS_PER_BATCH):
                types = _batch_read(client, "type", [row["store_key"] for row in rows])
                found = [key for key in types if _as_bytes(types[key]) != b"none"]
                yield pa.record_batch({"store_key": pa.array(found, pa.string())})

    return _distinct_keys_by_slot(keys).mapInArrow(filter_existing, "store_key string")


def _key_slot() -> Column:
    return expr(f"crc32(binary(store_key)) % {KEY_SLOTS} AS slot")


def _repartition_by_slot(df: DataFrame) -> DataFrame:
    """Add a ``slot`` column and repartition by it.

    The partition count is fixed because size in bytes underestimates the work per key.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.select(_key_slot(), "*").repartition(num_partitions, "slot")


def _distinct_keys_by_slot(keys: DataFrame) -> DataFrame:
    """Return the distinct keys, sorted by slot within each partition."""
    return (
        _repartition_by_slot(keys.select("store_key"))
        .distinct()
        .sortWithinPartitions("slot")
        .drop("slot")
    )


def _send_in_order(
    df: DataFrame,
    connect: ConnectionFactory,
    queue: Callable[[CommandBatch, dict], None],
    batch_keys: int,
) -> int:
    sent_counts = df.mapInArrow(
        partial(_send, connect, queue, batch_keys), "keys bigint"
    )
    return sent_counts.agg(F.sum("keys")).first()[0] or 0


def _queue_update(commands: CommandBatch, update: dict) -> None:
    key = update["store_key"]
    if update["replaces"]:
        commands.delete(key)
    if update["members"]:
        commands.zadd(key, update["members"])
    _queue_expiry(commands, key, update["expires_at"])


def _queue_swap(commands: CommandBatch, swap: dict) -> None:
    """Queue moving a staging key into place. On retry that key is gone, so the copy is a no-op."""
    commands.copy(swap["draft"], swap["store_key"], replace=True)
    commands.delete(swap["draft"])
    _queue_expiry(commands, swap["store_key"], swap["expires_at"])


def _queue_expiry(
    commands: CommandBatch, key: str, expires_at: datetime | None
) -> None:
    if expires_at is None:
        commands.persist(key)
    else:
        commands.pexpireat(key, expires_at)


def _iter_row_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[list[dict]]:
    """Yield batches of up to ``size`` rows, flushing early at ``MEMBERS_PER_WRITE`` members."""
    for batch in batches:
        has_members = "members" in batch.schema.names
        lengths = (
            batch["members"].value_lengths().to_pylist()
            if has_members
            else [0] * len(batch)
        )
        start = member_count = 0
        for end, length in enumerate(lengths, 1):
            member_count += length or 0
            if (
                end - start == size
                or member_count >= MEMBERS_PER_WRITE
                or end == len(batch)
            ):
                yield _batch_to_rows(batch[start:end])
                start, member_count = end, 0


def _batch_to_rows(batch: pa.RecordBatch) -> list[dict]:
    """Convert an Arrow batch to a list of dicts.

    Members are converted column by column, which is much faster than one struct at a time.
    """
    if "members" not in batch.schema.names:
        return batch.to_pylist()
    names, scores = (
        (
            column.to_pylist()
            if column.null_count
            else column.to_numpy(zero_copy_only=False).tolist()
        )
        for column in batch["members"].flatten().flatten()
    )
    pairs = zip(names, scores, strict=True)
    rows = batch.drop_columns("members").to_pylist()
    for row, length in zip(
        rows, batch["members"].value_lengths().to_pylist(), strict=True
    ):
        row["members"] = dict(islice(pairs, length or 0))
    return rows


def _send(
    connect: ConnectionFactory,
    queue: Callable[[CommandBatch, dict], None],
    batch_keys: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with closing(connect()) as client:
        for rows in _iter_row_batches(batches, batch_keys):
            commands = client.pipeline(transaction=True)
            for row in rows:
                queue(commands, row)
            commands.execute()
            yield pa.record_batch({"keys": [len(rows)]})


def _fetch_partition(
    connect: ConnectionFactory,
    batch_keys: int,
    size: int,
    with_expiry: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    with closing(connect()) as client:
        for key_rows in _iter_row_batches(batches, batch_keys):
            types = _batch_read(client, "type", [row["store_key"] for row in key_rows])
            string_keys = [key for key in types if _as_bytes(types[key]) == b"string"]
            zset_keys = [key for key in types if _as_bytes(types[key]) == b"zset"]
            first_chunks = _batch_read(
                client, "zrange", zset_keys, 0, size - 1, withscores=True
            )
            rows = [
                {
                    "store_key": key,
                    "store_type": "string",
                    "text_value": _as_bytes(value),
                }
                for key, value in _batch_read(client, "get", string_keys).items()
                if value is not None
            ]
            rows += [
                _list_row(key, first_chunks[key])
                for key in zset_keys
                if 0 < len(first_chunks[key]) < size
            ]
            expiry_ms = (
                _batch_read(client, "pexpiretime", string_keys + zset_keys)
                if with_expiry
                else {}
            )
            yield _to_fetched_batch(rows, expiry_ms)
            for key in (key for key in zset_keys if len(first_chunks[key]) >= size):
                yield from _read_consistent_list(client, key, size, with_expiry)


def _read_consistent_list(
    client: StoreClient, key: str, size: int, with_expiry: bool
) -> Iterator[pa.RecordBatch]:
    """Reread a large list until two consecutive reads match, as it may change between round trips.

    Each read is spilled to a temporary file until verified, so only one chunk is held in memory.
    """
    previous_digest = None
    for _ in range(_MAX_READ_ATTEMPTS):
        with TemporaryFile() as spill_file:
            digest, num_chunks = sha256(), 0
            for chunk in _read_chunks(client, key, size):
                serialized = _to_fetched_batch([_list_row(key, chunk)], {}).serialize()
                digest.update(serialized)
                spill_file.write(serialized)
                num_chunks += 1
            if digest.digest() == previous_digest:
                expiry_ms = (
                    _batch_read(client, "pexpiretime", [key]) if with_expiry else {}
                )
                expiry = _to_fetched_batch([{"store_key": key}], expiry_ms)[
                    "expires_at"
                ]
                spill_file.seek(0)
                for _ in range(num_chunks):
                    chunk = pa.ipc.read_record_batch(
                        pa.ipc.read_message(spill_file), _FETCHED_ARROW_SCHEMA
                    )
                    yield pa.record_batch(
                        [*chunk.columns[:-1], expiry], schema=_FETCHED_ARROW_SCHEMA
                    )
                return
            previous_digest = digest.digest()
    raise RuntimeError(f"lists keep changing while they are read: {key}")


def _read_chunks(client: StoreClient, key: str, size: int) -> Iterator[list]:
    for start in count(0, size):
        if chunk := _batch_read(
            client, "zrange", [key], start, start + size - 1, withscores=True
        )[key]:
            yield chunk
        if len(chunk) < size:
            return


def _list_row(key: str, members: list) -> dict:
    members = [(_as_bytes(member), score) for member, score in members]
    return {"store_key": key, "store_type": "zset", "members": members}


def _to_fetched_batch(
    rows: list[dict], expiry_ms: Mapping[str, float]
) -> pa.RecordBatch:
    """Build an Arrow batch with each key's expiry from ``expiry_ms``; negative means no expiry."""
    expiry_micros = {
        key: round(1000 * millis) for key, millis in expiry_ms.items() if millis >= 0
    }
    rows = [row | {"expires_at": expiry_micros.get(row["store_key"])} for row in rows]
    return pa.RecordBatch.from_pylist(rows, _FETCHED_ARROW_SCHEMA)


def _batch_read(
    client: StoreClient, command: str, keys: list[str], *args, **kwargs
) -> dict:
    """Run a read command for each key in a single round trip and return the responses by key."""
    commands = client.pipeline(transaction=False)
    for key in keys:
        getattr(commands, command)(key, *args, **kwargs)
    return dict(zip(keys, commands.execute(), strict=True))


def _as_bytes(response: bytes | str) -> bytes:
    return (
        response.encode(errors="surrogateescape")
        if isinstance(response, str)
        else response
    )
