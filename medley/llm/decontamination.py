"""Detect verbatim and paraphrased benchmark items in a corpus to prevent test set contamination.

Every sliding window of every document is compared with the benchmark passages in a latent semantic
space. The few pairs with high cosine similarity are then verified word by word, as are those whose
document contains the item's answer.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

from medley.llm.arrays import mix64, iter_text_chunks
from medley.llm.documents import pack_rows, text_digest, unpack_rows, utf8
from medley.llm.latent_space import PASSAGE_WORDS, LatentSpace, fit_latent_space
from medley.llm.words import Words, split_words
from medley.operators.joins import spread_join
from medley.sources.workspace import stage

# The benchmark is sent to the executors in blocks of about this many bytes, one block at a time.
BLOCK_BYTES = 2**19

_SCORES_PER_BATCH = 2**18

# Answers are looked up by a prefix of at most this many words.
_PREFILTER_NGRAM_SIZE = 3
_PREFILTER_SLOTS = 2**18

_LEAK_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.int64(),
        "item_id": pa.int64(),
        "near_word": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "quoted_words": pa.int32(),
        "answer_found": pa.bool_(),
    }
)


class LeakRules(NamedTuple):
    """Thresholds for candidate generation and leak verification.

    A document window is a candidate for a benchmark passage if their latent cosine similarity is at
    least ``min_cosine``. A loose paraphrase may keep only an item's common words and score lower,
    but it counts only with its answer, so all windows of a text with the answer are candidates too.

    An item's *overlap* is the fraction of its words that appear in order in one region of the
    document. The item has leaked if its overlap is at least ``copy_overlap``; or at least
    ``paraphrase_overlap`` with its answer nearby; or if ``quote_words`` of its words appear
    consecutively, or in order from one passage. A missing answer defaults to the item's last
    ``closing_words`` words. Items shorter than ``min_words`` words match by chance and are ignored.
    """

    rank: int = 128
    min_cosine: float = 0.3
    copy_overlap: float = 0.7
    paraphrase_overlap: float = 0.5
    quote_words: int = 13
    closing_words: int = 3
    min_words: int = 5


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    rules: LeakRules = LeakRules(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the evidence for the best match.

    ``benchmark`` has ``item_id``, ``text`` and an optional column named by ``answer``. Case and
    punctuation are ignored. Null and empty texts, on either side, match nothing; texts are never
    truncated; duplicate rows count once; empty input gives an empty result. ``digest`` is the hash
    of the document's text, and ``near_word`` is the word offset of the best-matching window.
    """
    items = benchmark.select(
        col("item_id").cast("bigint"),
        utf8().alias("text"),
        utf8(col(answer).cast("string") if answer else lit("")).alias("answer"),
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.length("text") + F.length("answer") + 8)).first()[0] or 0
    )
    num_blocks = math.ceil(total_bytes / block_bytes)
    corpus = documents.select(
        col("doc_id").cast("bigint"),
        text_digest().alias("digest"),
        utf8().alias("text"),
    )
    leaks = documents.sparkSession.createDataFrame(_LEAK_SCHEMA.empty_table())
    for block_idx in range(num_blocks):
        block = items.filter(
            pmod(xxhash64(*items.columns), lit(num_blocks)) == block_idx
        ).toArrow()
        block = block.sort_by([(name, "ascending") for name in items.columns])
        block = block.filter(
            split_words(block["text"].to_pylist()).counts >= rules.min_words
        )
        words = split_words(block["text"].to_pylist())
        if len(words.hashes):
            index = _BenchmarkIndex(
                fit_latent_space(documents, words, rules.rank), block, words, rules
            )
            leaks = leaks.union(
                stage(corpus.mapInArrow(partial(_search_index, index), leaks.schema))
            )
    best_match = F.max(
        struct("overlap", "answer_found", "quoted_words", "cosine", "near_word")
    )
    pairs = leaks.groupBy("doc_id", "digest", "item_id")
    return pairs.agg(best_match.alias("best")).select(
        "doc_id", "digest", "item_id", "best.*"
    )


def drop_contaminated(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_leaks`` and return the remaining rows unchanged."""
    contaminated_keys = stage(
        leaks.select(struct("doc_id", "digest").alias("document"))
    )
    return unpack_rows(
        spread_join(pack_rows(documents), contaminated_keys, ["document"], "left_anti")
    )


def lcs_length(first: Sequence, second: Sequence) -> int:
    """Return the longest common subsequence (LCS) length (bit-parallel; Crochemore et al., 2001)."""
    position_masks: dict = {}
    for position, word in enumerate(first):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(first)) - 1
    for word in second:
        if matches := row & position_masks.get(word, 0):
            row = ((row + matches) | (row - matches)) & full_mask
    return len(first) - row.bit_count()


class _BenchmarkIndex:
    """Search index for one benchmark block, with its passages embedded in the latent space."""

    def __init__(
        self, space: LatentSpace, items: pa.Table, words: Words, rules: LeakRules
    ):
        self.space = space
        self.words = words
        self.rules = rules
        self.item_ids = items["item_id"].to_pylist()
        answers = split_words(items["answer"].to_pylist())
        self.answers = [
            (
                answers.of(item_idx)
                if word_count
                else words.of(item_idx)[-rules.closing_words :]
            )
            for item_idx, word_count in enumerate(answers.counts)
        ]
        self.passages = space.vocabulary.overlapping_passages(words)
        self.directions = np.ascontiguousarray(
            _normalize_vectors(space.embed(self.passages)).T
        )
        prefixes = [answer[:_PREFILTER_NGRAM_SIZE] for answer in self.answers]
        self.cue_lengths = {len(prefix) for prefix in prefixes}
        self.cues = np.concatenate(
            [_hash_ngrams(prefix, len(prefix)) for prefix in prefixes]
        )[self.passages.owners]
        self.cue_slots = np.zeros(_PREFILTER_SLOTS, bool)
        self.cue_slots[self.cues % _PREFILTER_SLOTS] = True
        # Pigeonhole bound: at least one passage covering a leaked item must match this many words.
        item_lengths = words.counts[self.passages.owners]
        passages_to_cover = np.ceil(item_lengths / PASSAGE_WORDS)
        self.needed = (
            np.ceil(rules.paraphrase_overlap * item_lengths) / passages_to_cover
        )
        # Without the answer, a leak must be a copy or a quotation spanning most of some passage.
        self.needed_unanswered = np.minimum(
            np.ceil(rules.copy_overlap * item_lengths) / passages_to_cover,
            rules.paraphrase_overlap * PASSAGE_WORDS,
        )

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, window start, benchmark passage index, cosine) for each candidate.

        A window spans two consecutive passages, so a benchmark passage always fits in one window.
        """
        passages = self.space.vocabulary.passages(words)
        window_vectors = self.space.embed(passages)
        window_vectors[:-1] += (
            window_vectors[1:] * (np.diff(passages.owners) == 0)[:, None]
        )
        window_vectors = _normalize_vectors(window_vectors)
        window_terms = np.hstack(
            [passages.wording, np.roll(passages.wording, -1, axis=0)]
        )
        prefixes_by_text = self._cues_in(words)
        batch_size = max(1, _SCORES_PER_BATCH // len(self.needed))
        for start in range(0, len(window_vectors), batch_size):
            batch = slice(start, start + batch_size)
            text_indices = passages.owners[batch]
            cosines = window_vectors[batch] @ self.directions
            has_prefix = np.zeros(cosines.shape, bool)
            for text_idx in prefixes_by_text.keys() & text_indices.tolist():
                has_prefix[text_indices == text_idx] = np.isin(
                    self.cues, list(prefixes_by_text[text_idx])
                )
            hits = np.flatnonzero(has_prefix | (cosines >= self.rules.min_cosine))
            window_idx, passage_idx = np.divmod(hits, len(self.needed))
            min_matches = np.where(
                has_prefix.take(hits),
                self.needed[passage_idx],
                self.needed_unanswered[passage_idx],
            )
            keep_idx = np.flatnonzero(
                self._most_quoted(window_terms[batch], window_idx, passage_idx)
                >= min_matches
            )
            window_idx = window_idx[keep_idx]
            passage_idx = passage_idx[keep_idx]
            columns = (
                text_indices[window_idx],
                passages.starts[batch][window_idx],
                passage_idx,
                cosines[window_idx, passage_idx],
            )
            yield from zip(*(column.tolist() for column in columns))

    def leaks(self, words: Words) -> Iterator[tuple[int, dict]]:
        """Verify the candidates and yield (text index, evidence) for each confirmed leak."""
        rules = self.rules
        # Cache alignments: the passages of a long copy imply the same few start offsets.
        align = cache(partial(self._align, words))
        for text_idx, start, passage_idx, cosine in self.candidates(words):
            item_idx = int(self.passages.owners[passage_idx])
            offset = int(self.passages.starts[passage_idx])
            item = self.words.of(item_idx)
            window = words.of(text_idx)[start : start + 2 * PASSAGE_WORDS]
            num_quoted = self._quoted(item, offset, window, self.needed[passage_idx])
            if num_quoted is None:
                continue
            num_matched, has_answer = align(text_idx, item_idx, start - offset)
            min_overlap = rules.paraphrase_overlap if has_answer else rules.copy_overlap
            if num_quoted >= rules.quote_words or num_matched >= max(
                min_overlap * len(item), rules.min_words
            ):
                evidence = {
                    "item_id": self.item_ids[item_idx],
                    "near_word": start,
                    "cosine": round(cosine, 3),
                    "overlap": num_matched / len(item),
                    "quoted_words": num_quoted,
                    "answer_found": has_answer,
                }
                yield text_idx, evidence

    def _cues_in(self, words: Words) -> dict[int, set[np.uint64]]:
        """Map each text index to the answer prefix hashes it contains, omitting texts with none."""
        prefixes_by_text: dict[int, set[np.uint64]] = {}
        for length in self.cue_lengths:
            ngram_hashes = _hash_ngrams(words.hashes, length)
            positions = np.flatnonzero(
                self.cue_slots.take(
                    ngram_hashes.view(np.int64) & (_PREFILTER_SLOTS - 1)
                )
            )
            positions = positions[np.isin(ngram_hashes[positions], self.cues)]
            text_indices = np.searchsorted(words.bounds, positions, side="right") - 1
            for text_idx, prefix_hash in zip(
                text_indices.tolist(), ngram_hashes[positions]
            ):
                prefixes_by_text.setdefault(text_idx, set()).add(prefix_hash)
        return prefixes_by_text

    def _most_quoted(
        self, window_terms: np.ndarray, window_idx: np.ndarray, passage_idx: np.ndarray
    ) -> np.ndarray:
        """Return the term-level LCS length of each (window, passage) pair.

        The more passages share the latent space, the more pairs are similar by chance. This upper
        bound on the word-level LCS prunes them in one vectorised pass, with no false negatives.
        """
        padding_id = self.space.vocabulary.size
        position_masks = np.zeros((len(window_terms), padding_id + 1), np.uint32)
        for position, terms in enumerate(window_terms.T):
            position_masks[np.arange(len(window_terms)), terms] |= np.uint32(
                1 << position
            )
        position_masks[:, padding_id] = 0
        # ``lcs_length`` vectorised over all pairs, with one bit per word of a window.
        row_offsets = window_idx * (padding_id + 1)
        unmatched = ~np.zeros(len(window_idx), np.uint32)
        for terms in self.passages.wording.T:
            matches = unmatched & position_masks.take(
                row_offsets + terms.take(passage_idx)
            )
            unmatched = (unmatched + matches) | (unmatched - matches)
        return np.bitwise_count(~unmatched)

    def _quoted(
        self, item: np.ndarray, offset: int, window: np.ndarray, min_matches: float
    ) -> int | None:
        """Count the words a window quotes from a passage; return None if below ``min_matches``."""
        passage = item[offset : offset + PASSAGE_WORDS].tolist()
        window = window.tolist()
        num_quoted = lcs_length(passage, window)
        if num_quoted < min_matches:
            return None
        if num_quoted >= self.rules.quote_words:
            return num_quoted
        # A verbatim quotation may extend into the previous or next passage.
        context = item[
            max(0, offset - PASSAGE_WORDS) : offset + 2 * PASSAGE_WORDS
        ].tolist()
        return max(
            num_quoted, SequenceMatcher(None, context, window).find_longest_match().size
        )

    def _align(
        self, words: Words, text_idx: int, item_idx: int, start: int
    ) -> tuple[int, bool]:
        """Align an item with the text around ``start`` and return (LCS length, answer found)."""
        item = self.words.of(item_idx).tolist()
        answer = self.answers[item_idx].tolist()
        margin = PASSAGE_WORDS + len(item) // 2 + len(answer)
        end = start + PASSAGE_WORDS + len(item) + margin
        context = words.of(text_idx)[max(0, start - margin) : end].tolist()
        has_answer = any(
            context[i : i + len(answer)] == answer for i in range(len(context))
        )
        return lcs_length(item, context), has_answer


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-6)


def _hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of every word n-gram."""
    ngram_hashes = word_hashes
    for offset in range(1, n):
        ngram_hashes = mix64(ngram_hashes[:-1]) + word_hashes[offset:]
    return ngram_hashes


def _search_index(
    index: _BenchmarkIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            doc_keys = batch[row_slice].select(["doc_id", "digest"]).to_pylist()
            leaks = [
                doc_keys[text_idx] | evidence
                for text_idx, evidence in index.leaks(split_words(texts))
            ]
            yield pa.RecordBatch.from_pylist(leaks, _LEAK_SCHEMA)
