"""Score documents for quality with a factorisation machine over words, structure and metadata."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    lit,
    pmod,
    struct,
    xxhash64,
)

from medley.llm.arrays import segment_offsets, segment_ids, iter_text_chunks
from medley.llm.documents import hash_sample, utf8
from medley.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from medley.llm.words import Words, split_words

# Minimum score for a document to be classified as high quality.
THRESHOLD = 0.3
MAX_EXAMPLES = 8192

_BATCH_ROWS = 64
_EPOCHS = 3
_MIN_STEPS = 256

# Feature index layout: hashed words, then hashed metadata values, then text statistics.
_WORD_BITS = 14
_METADATA_BUCKETS = 2**10
_HASHED = 2**_WORD_BITS + _METADATA_BUCKETS
_NUM_STATISTICS = 14

# Clip standardised statistics so that a single outlier cannot dominate the score.
_MAX_Z_SCORE = 5

_PROSE_PUNCTUATION = ".,;:'\"()-"
_BYTE_CLASSES = (
    ascii_uppercase,
    digits,
    _PROSE_PUNCTUATION,
    "".join(sorted(set(punctuation) - set(_PROSE_PUNCTUATION))),
    "\n",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(byte) in chars
        ),
        255,
    )
    for byte in range(256)
)
_UNCLASSIFIED_BYTES = bytes(byte for byte in range(256) if _BYTE_TO_CLASS[byte] == 255)

_FEATURE_SCHEMA = (
    "features array<smallint>, values array<float>, statistics array<float>"
)


class QualityModel(NamedTuple):
    """A fitted document quality classifier.

    ``metadata`` holds SQL expressions; ``centres`` and ``scales`` standardise the text statistics.
    """

    machine: FactorisationMachine
    metadata: tuple[str, ...]
    centres: np.ndarray
    scales: np.ndarray

    def score(self) -> Column:
        """Return a column with the probability that each row's full ``text`` is high quality.

        Null and blank texts score 0. Rows with identical text and metadata get the same score.
        Null metadata is treated as its own category.
        """

        @arrow_udf("double")
        def predict_quality(texts: pa.Array, metadata_features: pa.Array) -> pa.Array:
            scores = np.empty(len(texts))
            for row_slice, chunk in iter_text_chunks(texts):
                inputs = _build_model_inputs(
                    _extract_features(chunk, metadata_features[row_slice]),
                    self.centres,
                    self.scales,
                )
                has_text = [bool(text) and not text.isspace() for text in chunk]
                scores[row_slice] = self.machine.chances(inputs) * has_text
            return pa.array(scores)

        return predict_quality(utf8(), _hash_metadata(self.metadata))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 8,
    max_examples: int = MAX_EXAMPLES,
) -> QualityModel:
    """Fit a classifier for ``labels.quality`` (1 = good, 0 = bad), joining on ``doc_id``.

    ``metadata`` lists SQL expressions over the documents, each used as a categorical feature. Up
    to ``max_examples`` labelled documents are sampled by hash, and their features are computed on
    the executors. Null labels and labels with no matching document are ignored. Each id yields one
    example, with conflicting labels resolved to 0. With no examples, the model predicts 0.5.
    """
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    sampled_labels = broadcast(hash_sample(valid_labels, max_examples, "doc_id"))
    example = struct(
        utf8().alias("text"), _hash_metadata(metadata).alias("tags")
    ).alias("example")
    examples = (
        documents.filter("text <> ''")
        .select("doc_id", example)
        .join(sampled_labels, "doc_id")
        .groupBy(xxhash64("doc_id").alias("draw"), "label")
        .agg(F.min("example").alias("example"))
        .select("draw", "label", "example.*")
        .mapInArrow(
            _featurize_examples, f"{_FEATURE_SCHEMA}, draw bigint, label double"
        )
        .toArrow()
        .sort_by("draw")
    )
    statistics = (
        _to_statistics_matrix(examples)
        if examples.num_rows
        else np.zeros((1, _NUM_STATISTICS))
    )
    means = statistics.mean(axis=0)
    scales = statistics.std(axis=0).clip(0.02)
    slices = (
        examples.slice(offset, _BATCH_ROWS)
        for offset in range(0, examples.num_rows, _BATCH_ROWS)
    )
    batches = (
        (_build_model_inputs(batch, means, scales), batch["label"].to_numpy())
        for batch in cycle(slices)
    )
    num_steps = max(_MIN_STEPS, _EPOCHS * examples.num_rows // _BATCH_ROWS)
    model = fit_factorisation_machine(
        islice(batches, num_steps), _HASHED + _NUM_STATISTICS, rank
    )
    return QualityModel(model, tuple(metadata), means, scales)


def _hash_metadata(metadata: Sequence[str]) -> Column:
    """Hash each row's metadata values into an array of distinct feature indices."""
    hashes = [xxhash64(lit(expr), F.expr(expr).cast("string")) for expr in metadata]
    indices = [2**_WORD_BITS + pmod(value, lit(_METADATA_BUCKETS)) for value in hashes]
    return array_distinct(array(*indices).cast("array<bigint>"))


def _featurize_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            feature_table = _extract_features(texts, batch["tags"][row_slice])
            for name in ("draw", "label"):
                feature_table = feature_table.append_column(
                    name, batch[name][row_slice]
                )
            yield from feature_table.to_batches()


def _extract_features(texts: list[bytes], metadata_features: pa.Array) -> pa.Table:
    """Return the hashed feature indices, feature values and statistics for each text.

    Word features use the square root of relative term frequency to normalise for text length.
    """
    words = split_words(texts)
    word_keys = segment_ids(words.counts) << 16 | (
        words.hashes >> (64 - _WORD_BITS)
    ).view(np.int64)
    metadata_keys = (
        segment_ids(metadata_features.value_lengths().to_numpy()) << 16
        | metadata_features.flatten().to_numpy()
    )
    keys, counts = np.unique(
        np.concatenate([word_keys, metadata_keys]), return_counts=True
    )
    row_ids = keys >> 16
    features = (keys & 0xFFFF).astype(np.int16)
    is_word = features < 2**_WORD_BITS
    term_freqs = np.where(is_word, counts / words.counts.clip(1)[row_ids], 1)
    statistics = _compute_text_statistics(
        texts, words, row_ids[is_word], term_freqs[is_word]
    )
    offsets = segment_offsets(np.bincount(row_ids, minlength=len(texts)))
    stats_offsets = np.arange(len(texts) + 1) * _NUM_STATISTICS
    return pa.table(
        {
            "features": pa.ListArray.from_arrays(offsets, features),
            "values": pa.ListArray.from_arrays(
                offsets, np.sqrt(term_freqs, dtype=np.float32)
            ),
            "statistics": pa.ListArray.from_arrays(
                stats_offsets, statistics.astype("f4").ravel()
            ),
        }
    )


def _compute_text_statistics(
    texts: list[bytes], words: Words, row_ids: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute character, length and repetition statistics that help detect low-quality text.

    ``term_freqs[i]`` is the relative frequency of a hashed word in text ``row_ids[i]``.
    """
    num_texts = len(texts)
    text_bytes = np.array([max(len(text), 1) for text in texts])
    text_ids = segment_ids(words.counts)
    word_counts = words.counts.clip(1)

    byte_classes = [
        text.translate(_BYTE_TO_CLASS, _UNCLASSIFIED_BYTES) for text in texts
    ]
    byte_counts = [
        [classes.count(class_id) for classes in byte_classes]
        for class_id in range(len(_BYTE_CLASSES))
    ]

    same_text = text_ids[1:] == text_ids[:-1]
    repeated_word_rows = text_ids[1:][
        same_text & (words.hashes[1:] == words.hashes[:-1])
    ]
    bigram_hashes = (words.hashes[1:] + 3 * words.hashes[:-1]) >> 24
    bigram_keys = np.sort(
        (text_ids[1:] << 40 | bigram_hashes.view(np.int64))[same_text]
    )
    repeated_bigram_rows = bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] >> 40

    word_bytes = np.bincount(text_ids, words.lengths, num_texts)
    return np.column_stack(
        [
            *(np.array(byte_counts) / text_bytes),
            np.log(word_counts),
            1 / np.sqrt(word_counts),
            word_bytes / text_bytes,
            np.log1p(word_bytes / word_counts),
            np.bincount(text_ids[words.lengths <= 3], minlength=num_texts)
            / word_counts,
            np.bincount(row_ids, minlength=num_texts) / word_counts,
            np.bincount(row_ids, term_freqs**2, num_texts),
            np.bincount(repeated_word_rows, minlength=num_texts) / word_counts,
            np.bincount(repeated_bigram_rows, minlength=num_texts) / word_counts,
        ]
    )


def _to_statistics_matrix(feature_table: pa.Table) -> np.ndarray:
    values = pc.list_flatten(feature_table["statistics"]).to_numpy()
    return values.reshape(-1, _NUM_STATISTICS).astype(np.float64)


def _build_model_inputs(
    feature_table: pa.Table, means: np.ndarray, scales: np.ndarray
) -> SparseRows:
    features, values = (
        feature_table[name].combine_chunks() for name in ("features", "values")
    )
    z_scores = (_to_statistics_matrix(feature_table) - means) / scales
    dense_values = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE).ravel()
    dense_rows, dense_features = np.divmod(
        np.arange(len(dense_values)), _NUM_STATISTICS
    )
    return SparseRows(
        feature_table.num_rows,
        np.concatenate([segment_ids(features.value_lengths().to_numpy()), dense_rows]),
        np.concatenate([features.flatten().to_numpy(), _HASHED + dense_features]),
        np.concatenate([values.flatten().to_numpy(), dense_values]),
    )
