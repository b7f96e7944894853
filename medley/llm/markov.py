"""Score short strings by the likelihood ratio of two byte-level variable-order Markov models.

Contexts of up to ``order`` bytes are counted across all strings and stored in a table. Orders are
combined by Witten-Bell interpolation, down to a uniform distribution, so no string has zero
probability. The most frequent contexts are sent to every task. The contribution of the remaining
contexts to a string's ratio is computed by joining against the table.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from medley.llm.arrays import (
    segment_offsets,
    segment_ids,
    segment_positions,
    iter_text_chunks,
)
from medley.operators.joins import spread_join
from medley.sources.workspace import stage

# A context, its next byte and a length marker bit must fit in one signed long.
MAX_ORDER = 6

# Start and end sentinels for each string. These bytes never occur in UTF-8.
_START, _END = b"\xfe", b"\xff"

_CHUNK_BYTES = 2**18


class _FrequentContexts:
    """Both models restricted to the most frequent contexts, which include all their suffixes."""

    def __init__(self, order: int, ngrams: np.ndarray, counts: np.ndarray):
        """Build from sorted ``ngrams`` (context + next byte) and ``counts`` (a column per model)."""
        self.order, self._grams = order, ngrams
        self._contexts, context_indices = np.unique(ngrams >> 8, return_inverse=True)
        total_counts, distinct_counts = np.zeros((2, len(self._contexts), 2))
        np.add.at(total_counts, context_indices, counts)
        np.add.at(distinct_counts, context_indices, counts > 0)
        distinct_counts = distinct_counts.clip(1)
        # The extra last row handles unseen keys: zero direct probability and a backoff weight of 1.
        self._shares = np.vstack(
            [counts / (total_counts + distinct_counts)[context_indices], [0, 0]]
        )
        self._escapes = np.vstack(
            [distinct_counts / (total_counts + distinct_counts), [1, 1]]
        )

    def log_ratios(self, strings: pa.Array) -> np.ndarray:
        """Return each string's per-byte log-likelihood ratio using only the frequent contexts."""
        ratios = np.empty(len(strings))
        for row_slice, chunk in iter_text_chunks(strings, _CHUNK_BYTES):
            probs = self._chances(_grams(chunk, self.order))
            lengths = [len(string) + 1 for string in chunk]
            byte_ratios = np.log(probs[:, 1] / probs[:, 0])
            ratios[row_slice] = (
                np.add.reduceat(byte_ratios, segment_offsets(lengths)[:-1]) / lengths
            )
        return ratios

    def rare_grams(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each string's longest n-grams with a rare context, and their relative frequency."""
        for batch in batches:
            for row_slice, chunk in iter_text_chunks(batch["string"], _CHUNK_BYTES):
                *_, ngrams = _grams(chunk, self.order)
                lengths = np.array([len(string) + 1 for string in chunk])
                keys = {"owner": segment_ids(lengths), "longest": ngrams}
                rare_ngrams = pa.table(keys).filter(self._lacks(ngrams))
                rare_ngrams = rare_ngrams.group_by(
                    list(keys), use_threads=False
                ).aggregate([([], "count_all")])
                string_indices = rare_ngrams["owner"].to_numpy()
                yield pa.record_batch(
                    {
                        "id": batch["id"][row_slice].take(string_indices),
                        "longest": rare_ngrams["longest"].to_numpy(),
                        "weight": rare_ngrams["count_all"].to_numpy()
                        / lengths[string_indices],
                    }
                )

    def rare_steps(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each longest n-gram's rare contexts, with its probabilities under frequent ones."""
        for batch in batches:
            longest_ngrams = batch["longest"].to_numpy()
            marker_bits = [1 << 8 * (length + 1) for length in range(self.order + 1)]
            suffixes = [
                longest_ngrams & (marker - 1) | marker for marker in marker_bits
            ]
            accepted_probs, rejected_probs = self._chances(suffixes).T
            base_columns = {
                "longest": longest_ngrams,
                "accepted": accepted_probs,
                "rejected": rejected_probs,
            }
            for ngrams in suffixes:
                yield pa.record_batch(base_columns | {"context": ngrams >> 8}).filter(
                    self._lacks(ngrams)
                )

    def _chances(self, ngrams_by_length: Iterable[np.ndarray]) -> np.ndarray:
        probs = 1 / 256
        for ngrams in ngrams_by_length:
            backoff_weights = self._escapes[_lookup_sorted(self._contexts, ngrams >> 8)]
            probs = (
                self._shares[_lookup_sorted(self._grams, ngrams)]
                + backoff_weights * probs
            )
        return probs

    def _lacks(self, ngrams: np.ndarray) -> np.ndarray:
        return _lookup_sorted(self._contexts, ngrams >> 8) == len(self._contexts)


class MarkovModelPair(NamedTuple):
    """A pair of Markov models, one for accepted strings and one for rejected strings.

    ``contexts`` is the full count table, or None if ``frequent`` already holds every context.
    """

    frequent: _FrequentContexts
    contexts: DataFrame | None

    def with_log_ratio(self, df: DataFrame) -> DataFrame:
        """Add ``log_ratio`` to a DataFrame with a non-null binary ``string`` column.

        The value is log P(string | rejected) - log P(string | accepted), averaged over the string's
        bytes, including the end sentinel.
        """
        frequent = self.frequent

        @arrow_udf("double")
        def compute_log_ratio(strings: pa.Array) -> pa.Array:
            return pa.array(frequent.log_ratios(strings))

        if self.contexts is None:
            return df.withColumn("log_ratio", compute_log_ratio("string"))
        df = spread_join(df, self._rare_parts(df), ["string"], "left")
        ratio = compute_log_ratio("string") + coalesce("_rare_part", lit(0.0))
        return df.withColumn("log_ratio", ratio).drop("_rare_part")

    def _rare_parts(self, df: DataFrame) -> DataFrame:
        """Compute the contribution of rare (table-only) contexts to each distinct string's ratio."""
        strings = df.select("string").distinct()
        strings = stage(strings.withColumn("id", monotonically_increasing_id()))
        ngram_weights = stage(
            strings.mapInArrow(
                self.frequent.rare_grams, "id bigint, longest bigint, weight double"
            )
        )
        interpolation_steps = ngram_weights.select("longest").distinct()
        interpolation_steps = interpolation_steps.mapInArrow(
            self.frequent.rare_steps,
            "longest bigint, accepted double, rejected double, context bigint",
        )
        # The length marker bit also makes shorter contexts sort first.
        step_struct = struct(
            "context", _context_counts("accepted"), _context_counts("rejected")
        )
        deltas = (
            spread_join(interpolation_steps, self.contexts, ["context"])
            .groupBy("longest", "accepted", "rejected")
            .agg(sort_array(collect_list(step_struct)).alias("steps"))
            .select(
                "longest",
                (
                    _log_probability_delta("rejected")
                    - _log_probability_delta("accepted")
                ).alias("change"),
            )
        )
        # Sum as decimals so that the result does not depend on row order.
        weighted_sum = expr(
            "double(sum(cast(weight * change AS decimal(18, 15)))) AS _rare_part"
        )
        contributions = (
            spread_join(ngram_weights, deltas, ["longest"])
            .groupBy("id")
            .agg(weighted_sum)
        )
        return strings.join(contributions, "id").drop("id")


def fit_markov_pair(
    examples: DataFrame, order: int, broadcast_contexts: int
) -> MarkovModelPair:
    """Fit both models by counting the n-grams in all (string, rejected) rows.

    A context has at most 256 successors, so ``broadcast_contexts`` bounds the model's memory use
    per task. It does not affect the ratios.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    contexts = stage(
        examples.mapInArrow(
            partial(_count_ngrams, order), "gram bigint, rejected boolean, count bigint"
        )
        .groupBy("gram")
        .agg(
            expr("sum(if(rejected, 0, count)) AS accepted"),
            expr("sum(if(rejected, count, 0)) AS rejected"),
        )
        .groupBy(expr("shiftright(gram, 8) AS context"))
        .agg(
            expr("sum(accepted + rejected) AS uses"),
            expr("collect_list((gram, accepted, rejected)) AS grams"),
        )
    )
    counts = contexts.orderBy(desc("uses"), "context").limit(broadcast_contexts)
    counts = counts.select(inline("grams")).toArrow().sort_by("gram")
    ngrams, *model_counts = (column.to_numpy() for column in counts.columns)
    frequent = _FrequentContexts(order, ngrams, np.column_stack(model_counts))
    return MarkovModelPair(
        frequent, contexts if contexts.count() > broadcast_contexts else None
    )


def _context_counts(model: str) -> Column:
    """Return a context's next-byte count, total count and distinct successor count in ``model``."""
    return struct(
        expr(
            f"aggregate(grams, 0L, (n, g) -> n + if(g.gram % 256 = longest % 256, g.{model}, 0))"
        ).alias("own"),
        expr(f"aggregate(grams, 0L, (n, g) -> n + g.{model})").alias("seen"),
        expr(f"greatest(size(filter(grams, g -> g.{model} > 0)), 1)").alias("kinds"),
    ).alias(model)


def _log_probability_delta(model: str) -> Column:
    """Return the change in a byte's log probability under ``model`` after applying ``steps``."""
    interpolate_expr = (
        "(chance, step) -> (step.own + step.kinds * chance) / (step.seen + step.kinds)"
    )
    return expr(f"ln(aggregate(steps.{model}, {model}, {interpolate_expr}) / {model})")


def _count_ngrams(
    order: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_rejected in (False, True):
            label_mask = batch["rejected"].to_numpy(zero_copy_only=False) == is_rejected
            for _, chunk in iter_text_chunks(
                batch["string"].filter(label_mask), _CHUNK_BYTES
            ):
                ngrams, counts = np.unique(
                    list(_grams(chunk, order)), return_counts=True
                )
                labels = np.full(len(ngrams), is_rejected)
                yield pa.record_batch(
                    {"gram": ngrams, "rejected": labels, "count": counts}
                )


def _grams(strings: Sequence[bytes], order: int) -> Iterator[np.ndarray]:
    """Yield the packed n-grams (context + next byte) for each context length, 0 to ``order``."""
    padded = b"".join(_START * order + string + _END for string in strings)
    data = np.frombuffer(padded, np.uint8).astype(np.int64)
    positions = np.flatnonzero(
        segment_positions(np.array([len(s) + order + 1 for s in strings])) >= order
    )
    packed = np.zeros(len(positions), np.int64)
    for length in range(order + 1):
        packed |= data[positions - length] << 8 * length
        yield packed | 1 << 8 * (length + 1)


def _lookup_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or ``len(keys)`` if it is missing."""
    indices = np.searchsorted(keys, values)
    return np.where(np.append(keys, -1)[indices] == values, indices, len(keys))
