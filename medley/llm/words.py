"""Split batches of texts into hashed words, ignoring case and punctuation.

A word is a run of letters and digits. Case is folded for Latin, Greek, Cyrillic and Armenian.
Chinese and Japanese are written without spaces, so each of their characters counts as a word.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

from medley.llm.arrays import segment_offsets, mix64

_SPACE = ord(" ")

# Padding around each text, so an eight-byte read from any byte of a word stays in bounds.
_PADDING = b" " * 8

# Three-byte code point ranges for punctuation and symbols: general, CJK and full-width.
_WIDE_PUNCTUATION = (
    (0x2000, 0x2BFF),
    (0x3000, 0x303F),
    (0xFEFF, 0xFF0F),
    (0xFF1A, 0xFF20),
)

# Range of UTF-8 lead bytes for kana and CJK ideographs.
_IDEOGRAPH_LEAD_BYTES = (0xE3, 0xE9)


def _normalize_character(character: str) -> bytes:
    """Lowercase a character, or replace it with spaces if not alphanumeric, keeping its byte length."""
    original = character.encode()
    lower = character.lower().encode()
    if not character.isalnum():
        return b" " * len(original)
    return lower if len(lower) == len(original) else original


_ONE_BYTE_FOLD = b"".join(
    _normalize_character(chr(code)) for code in range(0x80)
) + bytes(range(0x80, 0x100))
_TWO_BYTE_FOLD = np.array(
    [list(_normalize_character(chr(max(code, 0x80)))) for code in range(0x800)],
    np.uint8,
)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Hashed words for a batch of texts; text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]


def split_words(texts: Sequence[bytes]) -> Words:
    data, text_starts = _normalize_to_buffer(texts)
    in_word = data != _SPACE
    continues_word = in_word[1:] & in_word[:-1]
    ideographs = np.flatnonzero(
        (data >= _IDEOGRAPH_LEAD_BYTES[0]) & (data <= _IDEOGRAPH_LEAD_BYTES[1])
    )
    continues_word[ideographs - 1] = continues_word[ideographs + 2] = False
    starts = np.flatnonzero(in_word[1:] > continues_word) + 1
    ends = np.flatnonzero(in_word[:-1] > continues_word) + 1
    return Words(
        _hash_words(data, starts, ends),
        ends - starts,
        np.searchsorted(starts, text_starts),
    )


def normalize_texts(texts: Sequence[bytes]) -> list[bytes]:
    """Lowercase each text and collapse runs of punctuation and whitespace into single spaces."""
    data, starts = _normalize_to_buffer(texts)
    keep_mask = data != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    return [
        data[start:end][keep_mask[start:end]].tobytes().strip()
        for start, end in zip(starts, starts[1:])
    ]


def _normalize_to_buffer(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized texts in a single buffer, along with their start offsets."""
    joined = bytearray(_PADDING).join([b"", *texts, b""])
    data = np.frombuffer(joined.translate(_ONE_BYTE_FOLD), np.uint8)
    multibyte_starts = np.flatnonzero(data >= 0xC2)

    def extract_bits(offsets: np.ndarray, mask: int) -> np.ndarray:
        return data[offsets].astype(np.int32) & mask

    two_byte_starts = multibyte_starts[data[multibyte_starts] < 0xE0]
    code_points = extract_bits(two_byte_starts, 0x1F) << 6 | extract_bits(
        two_byte_starts + 1, 0x3F
    )
    data[two_byte_starts], data[two_byte_starts + 1] = _TWO_BYTE_FOLD[code_points].T

    three_byte_starts = multibyte_starts[data[multibyte_starts] >> 4 == 0xE]
    code_points = (
        extract_bits(three_byte_starts, 0x0F) << 12
        | extract_bits(three_byte_starts + 1, 0x3F) << 6
    )
    code_points |= extract_bits(three_byte_starts + 2, 0x3F)
    for first, last in _WIDE_PUNCTUATION:
        data[
            three_byte_starts[(first <= code_points) & (code_points <= last), None]
            + np.arange(3)
        ] = _SPACE
    return data, len(_PADDING) + segment_offsets(
        [len(text) + len(_PADDING) for text in texts]
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash words by their first and last eight bytes; hash the rare longer words individually."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_indices = np.flatnonzero(lengths > 8)
    prefix_hashes = mix64(
        mix64(hashes[long_indices]) + lengths[long_indices].astype(np.uint64)
    )
    hashes[long_indices] = prefix_hashes ^ uint64_view[ends[long_indices] - 8]
    for i in long_indices[lengths[long_indices] > 16].tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : ends[i]])
    return mix64(hashes)
