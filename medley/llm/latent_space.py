"""Fit a latent semantic space using a randomised SVD of the TF-IDF matrix of a corpus' passages.

The matrix A has one row per passage of the corpus and of a bounded set of query texts, and one
column per query word, since other words cannot contribute to a passage's similarity to a query.
The query rows are scaled so that together they outweigh the corpus; otherwise the space would
capture only the common words of a large corpus.

A is never materialised. Following Halko, Martinsson and Tropp (SIAM Review, 2011), one pass over
the corpus accumulates ``A.T @ Omega`` for a sparse random Omega, which gives a basis Q. A second
pass accumulates the Gram matrix ``(A @ Q).T @ (A @ Q)``, whose eigenvectors rotate Q into singular
vectors. Only these sums are shuffled, and their size is determined by the queries.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from medley.llm.arrays import (
    segment_offsets,
    segment_ids,
    segment_positions,
    mix64,
    iter_text_chunks,
)
from medley.llm.documents import utf8
from medley.llm.words import Words, split_words

PASSAGE_WORDS = 16

_OVERSAMPLING = 16
_SIGNS_PER_PASSAGE = 3
_QUERY_WEIGHT = 4
_SLOT_BITS = 20
_ROWS_IN_CACHE = 256


class Passages(NamedTuple):
    """A batch of passages, with one entry per passage in each array.

    ``terms`` holds the distinct term ids, padded with the vocabulary size. ``owners`` is the index
    of the source text and ``starts`` is the word offset within it. ``wording`` holds the term ids
    in their original order, including duplicates.
    """

    terms: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    wording: np.ndarray


class Vocabulary:
    """Maps query words to term ids using the top bits of their hashes."""

    def __init__(self, words: Words):
        slots = np.unique(self._slots(words))
        self.size = len(slots)
        self._terms = np.full(2**_SLOT_BITS, self.size, np.int32)
        self._terms[slots] = np.arange(self.size)

    def passages(self, words: Words) -> Passages:
        """Split texts into non-overlapping passages. A text's last passage may be shorter."""
        passage_counts = -(-words.counts // PASSAGE_WORDS)
        padded_terms, _ = self._padded_terms(words)
        ordered_terms = padded_terms.reshape(-1, PASSAGE_WORDS)
        starts = segment_positions(passage_counts) * PASSAGE_WORDS
        return Passages(
            self._distinct(ordered_terms),
            segment_ids(passage_counts),
            starts,
            ordered_terms,
        )

    def overlapping_passages(self, words: Words) -> Passages:
        """Split texts into passages with 50% overlap, so any short span falls mostly within one.

        A text's last passage is shifted back to be full length, if the text is long enough.
        """
        stride = PASSAGE_WORDS // 2
        last_starts = (words.counts - PASSAGE_WORDS).clip(0)
        passage_counts = -(-last_starts // stride) + (words.counts > 0)
        text_indices = segment_ids(passage_counts)
        starts = np.minimum(
            segment_positions(passage_counts) * stride, last_starts[text_indices]
        )
        padded_terms, text_offsets = self._padded_terms(words)
        positions = (text_offsets[text_indices] + starts)[:, None] + np.arange(
            PASSAGE_WORDS
        )
        return Passages(
            self._distinct(padded_terms[positions]),
            text_indices,
            starts,
            padded_terms[positions],
        )

    def _padded_terms(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return all term ids, with each text padded to whole passages, and the text offsets."""
        text_offsets = segment_offsets(
            -(-words.counts // PASSAGE_WORDS) * PASSAGE_WORDS
        )
        shifts = np.repeat((text_offsets - words.bounds)[:-1], words.counts)
        padded_terms = np.full(text_offsets[-1], self.size, np.int32)
        padded_terms[shifts + np.arange(len(shifts))] = self._terms[self._slots(words)]
        return padded_terms, text_offsets

    def _distinct(self, terms: np.ndarray) -> np.ndarray:
        terms = np.sort(terms)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = self.size
        return terms

    @staticmethod
    def _slots(words: Words) -> np.ndarray:
        return (words.hashes >> (64 - _SLOT_BITS)).view(np.int64)


class LatentSpace(NamedTuple):
    """A fitted latent semantic space.

    ``term_vectors`` holds each term's IDF-weighted coordinates, plus a zero row for padding.
    """

    vocabulary: Vocabulary
    term_vectors: np.ndarray
    singular_values: np.ndarray

    def embed(self, passages: Passages) -> np.ndarray:
        return _sum_rows(self.term_vectors, passages.terms)


def fit_latent_space(documents: DataFrame, queries: Words, rank: int) -> LatentSpace:
    """Fit a space of at most ``rank`` dimensions on all documents. Queries must contain words."""
    vocabulary = Vocabulary(queries)
    query_passages = vocabulary.overlapping_passages(queries)
    corpus = documents.select(
        xxhash64("doc_id", "text").alias("seed"), utf8().alias("text")
    )

    query_sums = np.zeros((vocabulary.size + 1, 1 + rank + _OVERSAMPLING))
    _add_sketch(
        query_sums,
        query_passages,
        mix64(np.arange(len(queries.counts), dtype=np.uint64)),
    )
    corpus_sums = _aggregate_corpus(corpus, vocabulary, _add_sketch, query_sums.shape)
    frequencies = query_sums[:, 0] + corpus_sums[:, 0]
    idf = 1 + np.log(frequencies[-1] / frequencies[:-1, None])
    query_weight = max(1.0, _QUERY_WEIGHT * corpus_sums[-1, 0] / query_sums[-1, 0])
    basis = np.linalg.qr(
        idf * (corpus_sums + np.sqrt(query_weight) * query_sums)[:-1, 1:]
    ).Q
    term_vectors = np.pad(idf * basis, ((0, 1), (0, 0))).astype(np.float32)

    def accumulate_gram(total: np.ndarray, passages: Passages, *_) -> None:
        projected = _sum_rows(term_vectors, passages.terms)
        total += projected.T @ projected

    query_gram = np.zeros((basis.shape[1], basis.shape[1]))
    accumulate_gram(query_gram, query_passages)
    gram = query_weight * query_gram + _aggregate_corpus(
        corpus, vocabulary, accumulate_gram, query_gram.shape
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    top_indices = np.argsort(-eigenvalues)[:rank]
    eigenvalues = eigenvalues[top_indices].clip(0)
    eigenvectors = eigenvectors[:, top_indices]

    # Common words produce a few dominant components that would make all passages look similar.
    # Cap each component at an equal share of the queries' total energy (squared Frobenius norm).
    query_energy = query_weight * query_sums[:-1, 0] @ idf[:, 0] ** 2
    energy_cap = query_energy / min(len(query_passages.terms), rank)
    eigenvectors = eigenvectors * np.sqrt(energy_cap / eigenvalues.clip(energy_cap))
    return LatentSpace(
        vocabulary,
        (term_vectors @ eigenvectors).astype(np.float32),
        np.sqrt(eigenvalues),
    )


def _add_sketch(sums: np.ndarray, passages: Passages, seeds: np.ndarray) -> None:
    """Add each term's passage count and its row of ``A.T @ Omega`` to ``sums``, in place.

    IDF weighting is not applied here. The last row holds the total passage count. Each passage's
    row of Omega is derived from its text's seed and its start offset.
    """
    num_terms = sums.shape[0] - 1
    width = sums.shape[1] - 1
    in_vocabulary = passages.terms < num_terms
    term_ids = passages.terms[in_vocabulary].astype(np.int64)
    term_counts = in_vocabulary.sum(axis=1)
    sums[:, 0] += np.append(
        np.bincount(term_ids, minlength=num_terms), len(term_counts)
    )
    row_offsets = term_ids * (width + 1) + 1
    hashes = seeds[passages.owners] + passages.starts.astype(np.uint64)
    for _ in range(_SIGNS_PER_PASSAGE):
        hashes = mix64(hashes + 1)
        flat_indices = row_offsets + np.repeat(
            ((hashes >> 1) % width).view(np.int64), term_counts
        )
        np.add.at(
            sums.ravel(), flat_indices, np.repeat(1.0 - 2.0 * (hashes & 1), term_counts)
        )


def _sum_rows(vectors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(terms), vectors.shape[1]), vectors.dtype)
    for start in range(0, len(terms), _ROWS_IN_CACHE):
        row_slice = slice(start, start + _ROWS_IN_CACHE)
        for column in terms[row_slice].T:
            sums[row_slice] += vectors.take(column, axis=0)
    return sums


def _aggregate_corpus(
    corpus: DataFrame,
    vocabulary: Vocabulary,
    accumulate: Callable[[np.ndarray, Passages, np.ndarray], None],
    shape: tuple[int, int],
) -> np.ndarray:
    """Accumulate passages into one matrix per partition, then sum the matrices row by row."""
    width = shape[1]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            seeds = batch["seed"].to_numpy().view(np.uint64)
            for row_slice, texts in iter_text_chunks(batch["text"]):
                accumulate(
                    total, vocabulary.passages(split_words(texts)), seeds[row_slice]
                )
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        values = pa.ListArray.from_arrays(
            np.arange(len(nonzero_rows) + 1) * width, total[nonzero_rows].ravel()
        )
        yield pa.record_batch({"row": nonzero_rows, "cells": values})

    sums = (
        corpus.mapInArrow(aggregate_partition, "row bigint, cells array<double>")
        .groupBy("row")
        .agg(
            expr(
                f"array({', '.join(f'sum(cells[{c}])' for c in range(width))}) AS cells"
            )
        )
        .toArrow()
    )
    values = sums["cells"].combine_chunks().flatten().to_numpy()
    total = np.zeros(shape)
    total[sums["row"].to_numpy()] = values.reshape(-1, width)
    return total
