"""Batch-encode texts with a ``tokenizers`` file and detect sentence boundaries."""

import json
import os
import re
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from medley.llm.arrays import segment_offsets

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SENTENCE_END = re.compile(r"""[.!?…。！？]["'”’)\]]*$""")

# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_WORD_CACHE_SIZE = 2**20
_WORDS_PER_CALL = 128


class TextEncoder:
    """A faster encoder with the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across the space before a word, so texts are split there
    and each distinct word is encoded once. Other tokenizers encode whole texts. The file is read
    on construction and serialized with the encoder, so executors do not need access to it.
    """

    def __init__(self, path: str):
        self._source = Path(path).read_text(encoding="utf-8")
        tokenizer = Tokenizer.from_str(self._source)
        ids = range(max(tokenizer.get_vocab().values()) + 1)
        decoded_tokens = [
            tokenizer.decode([token_id], skip_special_tokens=False) for token_id in ids
        ]
        self._closes = np.array(
            [bool(_SENTENCE_END.search(text)) for text in decoded_tokens]
        )
        self._ends_line = np.array([text.endswith("\n") for text in decoded_tokens])
        self._opens = np.array([not text[:1].isalnum() for text in decoded_tokens])

        self._by_word = _preserves_word_boundaries(json.loads(self._source))
        self._token_bytes = np.array(
            [len(tokenizer.id_to_token(token_id) or "") for token_id in ids]
        )
        self._starts_word = np.ones(256, bool)
        self._starts_word[_WHITESPACE_LEAD_BYTES] = False
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(added_token.content.encode())
            self._starts_word[added_token.content.encode()[0]] = False
        if not self._by_word:
            self._opens[:] = True
        self._tokenizer = None
        self._forget_words()

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Texts must be valid UTF-8."""
        if not self._by_word:
            ids = pa.array(
                [self._ids(text.decode()) for text in texts], _TOKEN_IDS_TYPE
            )
            return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)

        data = np.frombuffer(b"".join([*texts, b" "]), np.uint8)
        text_offsets = segment_offsets([len(text) for text in texts])
        is_boundary = data == ord(" ")
        spaces = np.flatnonzero(is_boundary[:-1])
        is_boundary[spaces] = self._starts_word[data[spaces + 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        ids = self._word_ids(words.dictionary).take(words.indices)
        offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return ids.flatten().to_numpy(), offsets.astype(np.int64)

    def sentence_ends(self, ids: np.ndarray) -> np.ndarray:
        """Return offsets after newlines, and after end punctuation not followed by a letter or digit."""
        candidates = np.flatnonzero((self._closes | self._ends_line)[ids[:-1]])
        return (
            candidates[
                self._ends_line[ids[candidates]] | self._opens[ids[candidates + 1]]
            ]
            + 1
        )

    def _forget_words(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if (
            len(self._known) > _WORD_CACHE_SIZE
            or self._known.nbytes > 32 * _WORD_CACHE_SIZE
        ):
            self._forget_words()
        # Look up cached words in the batch, rather than the reverse, to build a smaller hash table.
        batch_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        if len(misses):
            cache_indices[misses] = len(self._known) + np.arange(len(misses))
            self._known = pa.concat_arrays([self._known, words.take(misses)])
            self._known_ids = pa.concat_arrays(
                [self._known_ids, self._encode_new(words.take(misses))]
            )
        return self._known_ids.take(cache_indices)

    def _encode_new(self, words: pa.Array) -> pa.Array:
        """Encode words in batches, then split the token ids back into words by byte offset."""
        word_offsets = segment_offsets(pc.binary_length(words).to_numpy())
        joined = words.buffers()[2].to_pybytes()[: word_offsets[-1]]
        data = np.frombuffer(joined + b" ", np.uint8)
        starts = word_offsets[:-1]
        continues_batch = (data[starts] == ord(" ")) & self._starts_word[
            data[starts + 1]
        ]
        continues_batch &= np.diff(word_offsets) > 1
        continues_batch[::_WORDS_PER_CALL] = False
        batch_offsets = [*starts[~continues_batch].tolist(), len(joined)]
        encoded = [
            self._ids(joined[start:end].decode())
            for start, end in zip(batch_offsets, batch_offsets[1:])
        ]
        ids = pa.array(encoded, _TOKEN_IDS_TYPE).flatten()
        token_offsets = segment_offsets(self._token_bytes[ids.to_numpy()])
        return pa.ListArray.from_arrays(
            np.searchsorted(token_offsets, word_offsets), ids
        )

    def _ids(self, text: str) -> list[int]:
        if self._tokenizer is None:
            # Disable tokenizer parallelism, since Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._tokenizer = Tokenizer.from_str(self._source)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _preserves_word_boundaries(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("end_of_word_suffix")
        and not config["model"].get("continuing_subword_prefix")
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
