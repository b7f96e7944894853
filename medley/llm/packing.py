"""Pack documents, ordered by id, into fixed-capacity training sequences.

The token ids of all documents are concatenated, and dynamic programming selects the cut points.
The cost function trades off padding against a penalty for splitting a document across sequences.
"""

import math
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    length,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)

from medley.llm.documents import text_digest, utf8
from medley.llm.tokens import TextEncoder
from medley.sources.workspace import stage

# Range bounds come from ids sampled to the driver, so cap the range count and let ranges grow.
_MAX_RANGES = 2**16
_MIN_RANGES = 12
_SAMPLES_PER_RANGE = 32

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,"
    " offset bigint, token_ids binary"
)


class PackingRules(NamedTuple):
    """Sequence packing configuration. Penalties are measured in padding tokens.

    A cut between documents is free, and one between sentences costs ``sentence_penalty``. A span
    of more than ``long_sentence`` tokens with no boundary can be split for ``forced_penalty``.
    Each task packs about ``range_bytes`` of text, in chunks of about ``stretch_bytes``.
    """

    capacity: int = 2048
    separator_id: int = 1
    sentence_penalty: int = 32
    forced_penalty: int = 128
    long_sentence: int = 256
    range_bytes: int = 2**26
    stretch_bytes: int = 2**22


def pack_documents(
    documents: DataFrame, tokenizer_path: str, rules: PackingRules = PackingRules()
) -> DataFrame:
    """Tokenize and pack documents, returning one row per document piece in a sequence.

    Each document is encoded as its token ids plus a separator, ``doc_tokens`` in total. A piece
    covers ``length`` tokens from ``start`` and is placed at ``offset`` in its sequence.
    ``token_ids`` stores them as little-endian 32-bit integers. Sequence ids increase with document
    ids but are not consecutive.

    Null or empty text is encoded as just the separator, and long text can span multiple sequences.
    Invalid UTF-8 is replaced with U+FFFD. Duplicate rows are all packed, and null ids sort first.
    Empty input returns no rows.
    """
    if rules.capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    range_key = coalesce(col("doc_id").cast("double"), lit(-math.inf))
    keyed_df = documents.select(
        col("doc_id").cast("bigint"),
        text_digest().alias("digest"),
        utf8().alias("text"),
        range_key.alias("place"),
    )
    bounds = _compute_range_bounds(keyed_df, rules)
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol="place", outputCol="range"
    )
    return (
        bucketizer.transform(keyed_df)
        .select(col("range").cast("int"), "doc_id", "digest", "text")
        .repartitionById(len(bounds), col("range"))
        .sortWithinPartitions("doc_id", "digest")
        .mapInArrow(
            partial(_pack_range, TextEncoder(tokenizer_path), rules), _PIECE_SCHEMA
        )
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = PackingRules().capacity
) -> DataFrame:
    """Concatenate pieces into (sequence_id, length, doc_ids, token_ids) rows for a data loader.

    Each sequence is padded to ``capacity`` with token id 0, unless its length is a power of two.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "token_ids"))).alias(
        "parts"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    concat_expr = "aggregate(parts.token_ids, X'', (head, tail) -> concat(head, tail))"
    padded_expr = f"rpad({concat_expr}, int(4 * if(bit_count(length) = 1, length, {capacity})), X'00')"
    return sequences.selectExpr(
        "sequence_id",
        "length",
        "parts.doc_id AS doc_ids",
        f"{padded_expr} AS token_ids",
    )


def choose_cuts(
    positions: Sequence[int], penalties: Sequence[int], capacity: int
) -> list[int]:
    """Return the minimum-cost cuts among the sorted ``positions``, including the first and last.

    The total token count is fixed, so charging ``capacity`` per sequence accounts for padding. The
    optimal predecessor of each position is the lowest-cost position within ``capacity``, a sliding
    window minimum tracked with a monotonic queue. Adjacent positions must be at most ``capacity``
    apart.
    """
    predecessors = [0] * len(positions)
    window = deque([(0, 0)])
    for i in range(1, len(positions)):
        window_start = positions[i] - capacity
        while positions[window[0][1]] < window_start:
            window.popleft()
        cost, predecessors[i] = window[0]
        cost += capacity + penalties[i]
        while window[-1][0] >= cost:
            window.pop()
        window.append((cost, i))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[i] for i in reversed(cut_indices)]


def _compute_range_bounds(df: DataFrame, rules: PackingRules) -> list[float]:
    """Return upper bounds that split document ids into ranges of roughly equal byte size.

    Spark's range partitioning balances row counts and resamples on every run. This uses hash-based
    sampling weighted by document size instead, so the packing is reproducible.
    """
    uniform_hash = shiftrightunsigned(xxhash64("doc_id", "digest"), 11) / 2**53
    sizes = stage(
        df.select(
            "place", uniform_hash.alias("draw"), (length("text") + 8).alias("size")
        )
    )
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    num_ranges = max(
        total_bytes // rules.range_bytes,
        min(total_bytes // rules.stretch_bytes, _MIN_RANGES),
    )
    samples_per_byte = _SAMPLES_PER_RANGE * min(num_ranges, _MAX_RANGES) / total_bytes
    samples = (
        sizes.filter(col("draw") < col("size") * samples_per_byte)
        .select("place")
        .distinct()
    )
    samples = np.sort(samples.toArrow()["place"].to_numpy())
    return [*samples[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].tolist(), 2.0**64]


def _pack_range(
    encoder: TextEncoder, rules: PackingRules, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_sequences = 0
    for range_id, doc_ids, texts in _iter_document_chunks(batches, rules.stretch_bytes):
        token_ids, doc_bounds = encoder.encode(texts)
        token_ids = np.insert(token_ids, doc_bounds[1:], rules.separator_id).astype(
            "<u4", copy=False
        )
        doc_bounds += np.arange(len(doc_bounds))
        positions, penalties = _find_cut_candidates(
            doc_bounds, encoder.sentence_ends(token_ids), rules
        )
        cuts = np.array(
            choose_cuts(positions.tolist(), penalties.tolist(), rules.capacity)
        )
        yield _build_pieces(
            doc_ids, token_ids, doc_bounds, cuts, (range_id << 32) + num_sequences
        )
        num_sequences += len(cuts) - 1


def _iter_document_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[tuple[int, list, list]]:
    """Yield (range id, doc ids, valid UTF-8 texts) chunks, independent of batch boundaries."""
    doc_ids, texts, chunk_bytes = [], [], 0
    for batch in batches:
        range_id = batch["range"][0].as_py()
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text.as_py()
            doc_ids.append(doc_id)
            texts.append(
                text if text.isascii() else text.decode(errors="replace").encode()
            )
            chunk_bytes += len(text) + 8
            if chunk_bytes >= target_bytes:
                yield range_id, doc_ids, texts
                doc_ids, texts, chunk_bytes = [], [], 0
    if texts:
        yield range_id, doc_ids, texts


def _find_cut_candidates(
    doc_bounds: np.ndarray, sentence_ends: np.ndarray, rules: PackingRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate cut positions and their penalties from document and sentence boundaries."""
    # Keep the separator with the last sentence of its document.
    sentence_ends = sentence_ends[
        doc_bounds[np.searchsorted(doc_bounds, sentence_ends)] > sentence_ends + 1
    ]
    boundaries = np.sort(np.concatenate([doc_bounds, sentence_ends]))
    max_span = min(rules.long_sentence, rules.capacity)
    step = max(1, max_span // 16)
    long_spans = np.flatnonzero(np.diff(boundaries) > max_span)
    forced_cuts = [
        np.arange(boundaries[i] + step, boundaries[i + 1], step) for i in long_spans
    ]

    positions = np.concatenate([doc_bounds, sentence_ends, *forced_cuts])
    penalties = np.full(len(positions), rules.forced_penalty)
    penalties[: len(boundaries)] = rules.sentence_penalty
    penalties[: len(doc_bounds)] = 0
    order = np.argsort(positions, kind="stable")
    return positions[order], penalties[order]


def _build_pieces(
    doc_ids: list,
    token_ids: np.ndarray,
    doc_bounds: np.ndarray,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.RecordBatch:
    piece_bounds = np.union1d(doc_bounds, cuts)
    starts = piece_bounds[:-1]
    doc_indices = np.searchsorted(doc_bounds, starts, side="right") - 1
    sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
    buffers = [
        None,
        pa.py_buffer((4 * piece_bounds).astype(np.int32)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": pa.array(doc_ids, pa.int64()).take(doc_indices),
            "start": starts - doc_bounds[doc_indices],
            "length": np.diff(piece_bounds),
            "doc_tokens": np.diff(doc_bounds)[doc_indices],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": starts - cuts[sequence_indices],
            "token_ids": pa.Array.from_buffers(pa.binary(), len(starts), buffers),
        }
    )
