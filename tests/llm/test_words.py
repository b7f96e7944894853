import re

from hypothesis import given, settings
from hypothesis import strategies as st

from medley.llm.words import normalize_texts, split_words

TEXTS = st.lists(st.text("aAbéÉжЖ1 .,_\n\u00a0—“", max_size=60), max_size=5)


def reference_tokenize(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


@settings(deadline=None)
@given(TEXTS)
def test_words_map_one_to_one_to_hashes(texts):
    actual = split_words([text.encode() for text in texts])
    assert actual.counts.tolist() == [len(reference_tokenize(text)) for text in texts]
    tokens = [word for text in texts for word in reference_tokenize(text)]
    assert (
        len(set(zip(tokens, actual.hashes)))
        == len(set(tokens))
        == len(set(actual.hashes))
    )
    expected_texts = [" ".join(reference_tokenize(text)).encode() for text in texts]
    assert normalize_texts([text.encode() for text in texts]) == expected_texts


def test_handles_long_words_ideographs_and_invalid_utf8():
    long_words = [b"a" * 20 + middle + b"a" * 20 for middle in (b"x", b"y")]
    # The last text is deliberately invalid UTF-8.
    actual = split_words([*long_words, "ab漢字。cd".encode(), b"\xe4 \xc3"])
    assert actual.hashes[0] != actual.hashes[1]
    assert actual.counts.tolist()[:3] == [1, 1, 4]
