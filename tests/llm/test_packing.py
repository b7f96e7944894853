import zlib
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from medley.llm.documents import read_table
from medley.llm.packing import (
    PackingRules,
    assemble_sequences,
    choose_cuts,
    pack_documents,
)
from medley.llm.queries import packed_pieces
from medley.llm.tokens import TextEncoder
from tests.llm.made_up import generate_text

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\u00a0",
    "\u3000",
    "\x85",
    "a",
    "é",
    "漢",
    "😀",
    "1",
    ".",
    "'s",
    "<",
]
TEXTS = st.lists(
    st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
    max_size=4,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_file, name):
    path = str(Path(tokenizer_file).with_name(name))
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)

    @settings(deadline=None, max_examples=300)
    @given(TEXTS)
    def check_token_ids(texts):
        ids, offsets = encoder.encode([text.encode() for text in texts])
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    check_token_ids()


@given(st.lists(st.tuples(st.integers(1, 10), st.integers(0, 15)), max_size=30))
def test_monotonic_queue_finds_minimum_cost_cuts(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalty = dict(zip(positions, [0, *(cost for _, cost in steps)]))
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = penalty[end] + min(
            min_cost[a] + 10 - (end - a) for a in min_cost if end - a <= 10
        )

    windows = list(pairwise(choose_cuts(positions, list(penalty.values()), 10)))
    assert all(0 < end - start <= 10 for start, end in windows)
    assert (
        sum(10 - (end - start) + penalty[end] for start, end in windows)
        == min_cost[positions[-1]]
    )


def test_packed_sequences_round_trip_in_document_order(corpus, tokenizer_file):
    rows = [
        (None, "no id"),
        (-5, None),
        (-4, ""),
        *[(-3, "Twice.")] * 2,
        (-2, "no stop " * 3_000),
    ]
    rows += [(n, generate_text(n, 10 * n)) for n in range(60)] + [(2**63 - 1, "Last.")]
    rules = PackingRules(capacity=200, range_bytes=20_000, stretch_bytes=10_000)
    pieces = pack_documents(corpus(rows[::-1]), tokenizer_file, rules)
    sequences = sorted(assemble_sequences(pieces, 200).collect())

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected_ids = [
        token for _, text in rows for token in [*tokenizer.encode(text or "").ids, 1]
    ]
    padded = [np.frombuffer(row.token_ids, "<u4") for row in sequences]
    unpadded = [ids[: row.length].tolist() for ids, row in zip(padded, sequences)]
    assert sum(unpadded, []) == expected_ids
    assert all(len(ids) == 200 or len(ids).bit_count() == 1 for ids in padded)
    assert len({row.sequence_id >> 32 for row in sequences}) > 1
    for ids, row in zip(unpadded, sequences):
        assert (
            ids[-1] == 1 or tokenizer.decode(ids[-1:]) == "." or row.doc_ids[-1] == -2
        )

    repacked = pack_documents(corpus(rows).repartition(5), tokenizer_file, rules)
    assert set(repacked.collect()) == set(pieces.collect())


def test_handles_empty_table_and_invalid_utf8(spark, corpus, tokenizer_file):
    assert pack_documents(corpus([]), tokenizer_file).isEmpty()
    # This text is deliberately invalid UTF-8.
    malformed = spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text")
    ids = np.frombuffer(
        pack_documents(malformed, tokenizer_file).first().token_ids, "<u4"
    )
    assert Tokenizer.from_file(tokenizer_file).decode(ids[:-1].tolist()) == "a\ufffd"


def test_packs_sample_data_losslessly_with_high_fill_rate(
    spark, sample_dir, tokenizer_file
):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    documents = read_table(spark, sample_dir, "documents").collect()
    tokens_by_doc = {
        row.doc_id: np.array([*tokenizer.encode(row.text).ids, 1], "<u4")
        for row in documents
    }
    pieces = packed_pieces(spark, sample_dir).orderBy("sequence_id", "offset").collect()
    doc_offsets = dict.fromkeys(tokens_by_doc, 0)
    sequence_lengths = []
    for _, sequence in groupby(pieces, lambda piece: piece.sequence_id):
        sequence_lengths.append(0)
        for piece in sequence:
            tokens = tokens_by_doc[piece.doc_id]
            assert (piece.start, piece.offset) == (
                doc_offsets[piece.doc_id],
                sequence_lengths[-1],
            )
            assert piece.ids_crc32 == zlib.crc32(
                tokens[piece.start : piece.start + piece.length]
            )
            assert piece.doc_tokens == len(tokens)
            doc_offsets[piece.doc_id] += piece.length
            sequence_lengths[-1] += piece.length
    assert doc_offsets == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths) <= 2048
    assert sum(sequence_lengths) >= 0.97 * 2048 * len(sequence_lengths)
