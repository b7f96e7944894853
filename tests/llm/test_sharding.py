import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from medley.llm.documents import read_table
from medley.llm.queries import shard_manifest
from medley.llm.sharding import assign_shards, largest_differencing, write_shards
from medley.operators.ranking import SLICE_ROWS_SETTING
from tests.comparison import assert_same_rows
from tests.llm.made_up import generate_text


def sorted_shard_sizes(manifest) -> list[int]:
    """Return shard sizes in bytes, ascending, and assert that each shard's slots are contiguous."""
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in manifest:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    return sorted(shard_sizes.values())


@pytest.mark.parametrize(("shards", "expected"), [(2, [14, 16]), (3, [8, 11, 11])])
def test_largest_differencing_matches_textbook_example(shards, expected):
    sizes = np.array([8, 7, 6, 5, 4])
    assert (
        sorted(np.bincount(largest_differencing(sizes, np.zeros(shards)), sizes))
        == expected
    )


@pytest.mark.parametrize("shards", [1, 2, 7, 60])
def test_sparse_differencing_matches_dense_reference(shards):
    sizes = np.random.default_rng(shards).integers(1, 10**12, 200)
    partitions = [np.append(np.zeros(shards - 1), size) for size in sizes]
    while len(partitions) > 1:
        *partitions, second, first = sorted(partitions, key=np.ptp)
        partitions.append(np.sort(first + second[::-1]))
    actual = np.bincount(largest_differencing(sizes, np.zeros(shards)), sizes)
    assert sorted(actual) == partitions[0].tolist()


def test_differencing_balances_initial_loads_better_than_greedy_assignment():
    sizes = np.random.default_rng(0).integers(1, 10**6, 400)
    loads = np.array([3e6, 0, 1e6, 0, 5e5])
    greedy_loads = loads.copy()
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.argmin()] += size
    assert np.ptp(
        loads + np.bincount(largest_differencing(sizes, loads), sizes)
    ) < np.ptp(greedy_loads)


@pytest.mark.parametrize(("copies", "balanced"), [(100, 6), (700, 5)])
def test_multiple_bundles_offset_skew_from_large_duplicate_group(
    corpus, configure, copies, balanced
):
    configure({SLICE_ROWS_SETTING: "200"})
    rows = [(n, generate_text(n, 1 + n % 150)) for n in range(1_400)]
    rows += [(-n, generate_text(0, 130)) for n in range(1, copies + 1)]
    manifest = assign_shards(corpus(rows), 6, bundle_groups=100).collect()
    assert len(manifest) == len(rows)
    assert len({row.shard for row in manifest if row.doc_id < 0}) == 1
    shard_sizes = sorted_shard_sizes(manifest)
    assert shard_sizes[balanced - 1] <= 1.002 * shard_sizes[0]
    assert balanced == 6 or shard_sizes[-1] == copies * (
        len(generate_text(0, 130).encode()) + 8
    )


def test_edge_case_rows_round_trip(corpus, out_dir):
    rows = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "twice"),
        (3, "twice"),
        (3, "long " * 200_000),
    ]
    manifest = assign_shards(corpus(rows), 24)
    assert sorted_shard_sizes(manifest.collect()) == [10, 16, 26, 1_000_008]
    assert_same_rows(
        write_shards(corpus(rows), manifest, out_dir).select("doc_id", "text"), rows
    )


def test_empty_input_returns_no_rows(corpus):
    assert assign_shards(corpus([]), 24).isEmpty()


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, larger_sample_dir):
    documents = read_table(spark, larger_sample_dir, "documents").collect()
    texts = {row.doc_id: row.text.encode() for row in documents}
    manifest = shard_manifest(spark, larger_sample_dir).collect()
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in manifest], expected)
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(
        set(texts.values())
    )
    shard_sizes = sorted_shard_sizes(manifest)
    assert len(shard_sizes) == 24
    assert shard_sizes[-1] - shard_sizes[0] <= 32
