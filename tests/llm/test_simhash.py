import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from medley.llm.components import connected_components
from medley.llm.documents import read_table
from medley.llm.queries import simhash_groups
from medley.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprint,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.comparison import assert_same_rows
from tests.llm.made_up import generate_text


def reference_simhash(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_component_labels(values: list[int], max_distance: int) -> list[int]:
    """Link values by Hamming distance and label each with the lowest index in its component."""
    bits = np.array([value % 2**64 for value in values], np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while not np.array_equal(
        labels, new_labels := np.where(adjacency, labels, len(bits)).min(axis=1)
    ):
        labels = new_labels
    return labels.tolist()


@settings(deadline=None)
@given(st.text("abAÉé \t\n\x0b\x1c\u00a0", max_size=40))
def test_fingerprint_matches_reference(text):
    assert compute_fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_fingerprint_does_not_truncate_long_text():
    text = "a b c " * 20_000 + "d " * 70_000
    assert compute_fingerprint(text.encode()) % 2**64 == reference_simhash("d d d")


@pytest.mark.parametrize(("distance", "slice_size"), [(3, 512), (3, 8), (6, 32)])
def test_byte_index_links_all_fingerprints_within_distance(frame, distance, slice_size):
    rng = random.Random(distance)

    def flip_random_bits(centre):
        return centre ^ sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(0, 7))
        )

    centres = [rng.getrandbits(64) for _ in range(60)] * 10 + [
        rng.getrandbits(64)
    ] * 300
    values = sorted({flip_random_bits(centre) - 2**63 for centre in centres})
    fingerprints = frame("fingerprint bigint", [[value] for value in values])
    roots = dict(link_fingerprints(fingerprints, distance, slice_size).collect())
    actual = [roots.get(v, v) for v in values]
    expected = reference_component_labels(values, distance)
    assert (
        len(set(zip(actual, expected)))
        == len(set(actual))
        == len(set(expected))
        < len(values)
    )


def test_connected_components_merges_long_chains_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "2"})
    edges = spark.range(0, 200, 1, 2).selectExpr(
        "explode(array(id, id + 2)) AS node", "id AS root"
    )
    actual = connected_components(edges).collect()
    assert sorted(row.node for row in actual) == list(range(202))
    assert (
        len({(row.node % 2, row.root) for row in actual})
        == len({row.root for row in actual})
        == 2
    )


def test_groups_and_deduplicates_edge_case_rows(corpus):
    text = generate_text(1, 3_000)
    blank_rows = [(3, None), (2, ""), (None, " \n")]
    duplicates = [
        (None, text),
        (5, text),
        (5, text),
        (6, f"{text} more"),
        (7, text.replace(" ", "\t")),
    ]
    documents = corpus([*blank_rows, *duplicates, (5, "same id"), (None, "no id")])
    assert_same_rows(
        find_near_duplicate_groups(documents).drop("fingerprint"),
        [
            *((n, 2) for n, _ in blank_rows),
            *((n, 5) for n, _ in duplicates),
            (5, 5),
            (None, None),
        ],
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    expected = [(2, ""), (5, text), (5, "same id"), (None, "no id")]
    assert_same_rows([row[:2] for row in deduplicated.collect()], expected)


def test_empty_input_returns_no_rows(corpus):
    assert drop_near_duplicates(corpus([])).isEmpty()


def test_sample_groups_match_brute_force(spark, sample_dir):
    documents = sorted(read_table(spark, sample_dir, "documents").collect())
    fingerprints = [reference_simhash(row.text) for row in documents]
    expected = [
        (row.doc_id, f"{value:016x}", documents[label].doc_id)
        for row, value, label in zip(
            documents, fingerprints, reference_component_labels(fingerprints, 3)
        )
    ]
    assert_same_rows(simhash_groups(spark, sample_dir), expected)
