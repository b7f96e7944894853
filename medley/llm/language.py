"""Identify a text's language by comparing its compressed size under per-language dictionaries."""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, struct, when

from medley.llm.arrays import iter_text_chunks
from medley.llm.documents import text_digest, unpack_rows, utf8
from medley.llm.words import normalize_texts
from medley.operators.ranking import top_k
from medley.sources.frames import small_frame
from medley.sources.workspace import stage

UNDETERMINED = "und"

# Each dictionary holds one excerpt from each of up to this many texts, which bounds its size.
SAMPLE_TEXTS = 256
EXCERPT_BYTES = 512
MAX_LANGUAGES = 512

# Minimum relative size reduction over the runner-up required to accept a prediction.
MIN_MARGIN = 0.02

_COMPRESSION_LEVEL = 5

# Compress long texts in segments so that their earlier content does not outweigh the dictionary.
_SEGMENT_BYTES = 4096

# Zstandard stores input uncompressed unless the savings are large enough. Padding with spaces
# forces compression, so that sizes differ between languages even for very short texts.
_FRAME = b" " * 32


class LanguageModel(NamedTuple):
    """Raw-content Zstandard dictionaries keyed by language, most common language first."""

    dictionaries: dict[str, bytes]


def fit_language_model(
    documents: DataFrame, sample_texts: int = SAMPLE_TEXTS
) -> LanguageModel:
    """Build a dictionary for each ``lang`` from at most ``sample_texts`` texts, sampled by hash.

    Rows with a null language or no letters are ignored, and texts are deduplicated before sampling.
    """
    labelled = documents.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.select(
        "lang", text_digest().alias("draw"), utf8().alias("text")
    )
    text_hashes = stage(labelled.select("lang", "draw").distinct())
    text_counts = dict(text_hashes.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")

    # Downsample each language to about twice the sample size first, to avoid hot keys.
    target_count = 2 * sample_texts + 64
    thresholds = [
        (lang, min(target_count, count) * (2**64 - 1) // count - 2**63)
        for lang, count in text_counts.items()
    ]
    thresholds = broadcast(
        small_frame(documents.sparkSession, thresholds, "lang string, bar bigint")
    )
    downsampled = text_hashes.join(thresholds, "lang").filter("draw <= bar")
    sampled_hashes = broadcast(top_k(downsampled, ["lang"], sample_texts, ["draw"]))
    start_expr = f"1 + int(pmod(draw, greatest(length(text) - {EXCERPT_BYTES}, 1)))"
    excerpts = labelled.join(sampled_hashes, ["lang", "draw"], "left_semi").selectExpr(
        "lang", "draw", f"substring(text, {start_expr}, {EXCERPT_BYTES})"
    )
    samples = defaultdict(list)
    for language, _, excerpt in sorted(excerpts.distinct().collect()):
        samples[language].append(bytes(excerpt))
    document_counts = (
        documents.filter(col("lang").isin(list(samples)))
        .groupBy("lang")
        .count()
        .collect()
    )
    ranked_languages = sorted(samples, key=dict(document_counts).get, reverse=True)
    return LanguageModel(
        {lang: b" ".join(normalize_texts(samples[lang])) for lang in ranked_languages}
    )


def identify_language(
    documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add the ``best_language``, ``score``, ``margin`` and accepted ``language`` columns.

    Predictions use only ``text``, in full, ignoring case and punctuation. The score, from 0 to 1,
    is the confidence in the best language over all others; each byte saved doubles its odds. The
    margin is the fraction of bytes saved over the runner-up. Below ``min_margin`` the prediction is
    rejected and ``language`` is ``und``. Ties are broken by the order of languages in the model.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Duplicate rows get the same prediction, and empty input returns no rows.
    """

    @arrow_udf("best string, score double, margin double")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = [
            _build_compressor(sample) for sample in model.dictionaries.values()
        ]
        for texts in batches:
            sizes = np.zeros((len(texts), len(compressors)))
            for row_slice, chunk in iter_text_chunks(texts):
                normalized_texts = (
                    normalized or text
                    for normalized, text in zip(normalize_texts(chunk), chunk)
                )
                sizes[row_slice] = [
                    _compute_compressed_sizes(text, compressors)
                    for text in normalized_texts
                ]
            yield _select_best_language(sizes, list(model.dictionaries))

    valid_text = when(col("text").rlike(r"\p{L}"), col("text"))
    predictions = documents.select(
        struct("*").alias("row"), predict_language(utf8(valid_text)).alias("guess")
    )
    accepted_language = when(col("guess.margin") >= min_margin, col("guess.best"))
    return unpack_rows(
        predictions,
        best_language=col("guess.best"),
        score=col("guess.score"),
        margin=col("guess.margin"),
        language=accepted_language.otherwise(UNDETERMINED),
    )


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary, write_content_size=False
    )


def _compute_compressed_sizes(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    starts = range(0, len(text), _SEGMENT_BYTES)
    segments = [
        _FRAME + text[start : start + _SEGMENT_BYTES] + _FRAME for start in starts
    ]
    return [
        sum(map(len, map(compressor.compress, segments))) for compressor in compressors
    ]


def _select_best_language(sizes: np.ndarray, languages: list[str]) -> pa.Array:
    """Return each text's best language, score and margin from its compressed size per language."""
    has_sizes = sizes.any(axis=1)
    best_indices = np.full(len(sizes), len(languages))
    scores, margins = np.zeros((2, len(sizes)))
    if has_sizes.any():
        sorted_sizes = np.sort(sizes[has_sizes])
        best_indices[has_sizes] = sizes[has_sizes].argmin(axis=1)
        scores[has_sizes] = 1 / np.exp2(sorted_sizes[:, :1] - sorted_sizes).sum(axis=1)
        margins[has_sizes] = (
            1 - sorted_sizes[:, 0] / sorted_sizes[:, 1] if len(languages) > 1 else 1
        )
    best_languages = pa.array([*languages, UNDETERMINED]).take(best_indices)
    return pa.StructArray.from_arrays(
        [best_languages, scores, margins], ["best", "score", "margin"]
    )
