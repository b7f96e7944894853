"""Synthetic text for tests, generated from a vocabulary of nonsense words."""

import random
from itertools import accumulate, product

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

CONFLICTING_COLUMNS = (
    *(
        "row",
        "document",
        "digest",
        "count",
        "rank",
        "lines",
        "dropped",
        "fingerprint",
        "range",
    ),
    *(
        "place",
        "size",
        "draw",
        "label",
        "guess",
        "part",
        "norm",
        "cell",
        "_spread",
        "a.b",
    ),
)

_SYLLABLES = "ka lo mi nu pe ra si to vu ze ba de fi go hu ja ché ñu".split()
_WORDS = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(2, len(_WORDS) + 2)))


def words(seed: int, num_words: int) -> list[str]:
    return random.Random(seed).choices(
        _WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=num_words
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` words of text, split into sentences of up to 20 words."""
    rng = random.Random(seed)
    remaining = words(seed, num_words)
    sentences = []
    while remaining:
        length = rng.randint(3, 20)
        sentences.append(" ".join(remaining[:length]).capitalize() + ".")
        del remaining[:length]
    return " ".join(sentences)
