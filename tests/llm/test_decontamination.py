import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from medley.llm.decontamination import (
    LeakRules,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from medley.llm.documents import read_table
from medley.llm.latent_space import fit_latent_space
from medley.llm.queries import benchmark_leaks
from medley.llm.words import split_words
from tests.llm.made_up import generate_text, words

BENCHMARK_SCHEMA = "item_id bigint, text string"
SHORT_LISTS = st.lists(st.integers(0, 3), max_size=80)


def embed_passage(seed: int, passage: list[str]) -> str:
    return " ".join(
        [generate_text(seed, seed % 97), *passage, generate_text(-seed - 10**6, 60)]
    )


@given(SHORT_LISTS, SHORT_LISTS)
def test_bit_parallel_lcs_matches_dynamic_programming(first, second):
    row = [0] * (len(second) + 1)
    for word in first:
        prev_row = row[:]
        for n, other in enumerate(second):
            row[n + 1] = (
                prev_row[n] + 1 if word == other else max(prev_row[n + 1], row[n])
            )
    assert lcs_length(first, second) == row[-1]


def test_randomised_svd_matches_exact_svd_on_low_rank_matrix(corpus):
    topics = [
        [f"t{topic}w{n}" for n in range(12)] + ["a", "b", "c", "d"]
        for topic in range(6)
    ]
    texts = [" ".join(topics[n % 6] + topics[n % 4]) for n in range(30)]
    queries = split_words([" ".join(topic).encode() for topic in topics])
    space = fit_latent_space(corpus(list(enumerate(texts))), queries, rank=6)

    terms = sorted({word for topic in topics for word in topic})
    topic_vectors = np.array(
        [[word in topic for word in terms] for topic in topics], float
    )
    matrix = np.vstack(
        [
            topic_vectors,
            topic_vectors[[n % period for n in range(30) for period in (6, 4)]],
        ]
    )
    matrix *= 1 + np.log(len(matrix) / matrix.sum(axis=0))
    matrix[:6] *= np.sqrt(4 * 60 / 6)
    assert space.singular_values == pytest.approx(
        np.linalg.svdvals(matrix)[:6], rel=1e-4
    )


def test_detects_copies_and_paraphrases_of_many_items_at_any_offset(corpus, frame):
    rng = random.Random(0)
    items = [words(10**5 + n, rng.randint(15, 60)) for n in range(1_500)]

    def paraphrase(item):
        changed = [f"new{n}" if n % 6 == 3 else word for n, word in enumerate(item)]
        return [*changed[:7], "inserted", *changed[7:]]

    rows = [
        (n, embed_passage(n, [word.upper() + "," for word in items[n]]))
        for n in range(150)
    ]
    rows += [(n, embed_passage(n, paraphrase(items[n]))) for n in range(150, 300)]
    rows += [(n, embed_passage(n, items[n][::-1])) for n in range(300, 350)]
    rows += [(n, generate_text(n, 300)) for n in range(350, 700)]
    benchmark = frame(
        BENCHMARK_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    leaks = find_leaks(corpus(rows), benchmark, block_bytes=200_000).collect()
    assert all(row.doc_id == row.item_id < 300 for row in leaks)
    assert [row.overlap for row in leaks if row.doc_id < 150] == [1] * 150
    assert len(leaks) >= 297


def test_detects_minimum_length_quotation_at_any_item_offset(corpus, frame):
    items = [words(10**5 + n, 48) for n in range(216)]
    rows = [(n, embed_passage(n, item[n % 36 :][:13])) for n, item in enumerate(items)]
    rows += [
        (1_000 + n, embed_passage(n, item[n % 36 :][:8]))
        for n, item in enumerate(items)
    ]
    benchmark = frame(
        BENCHMARK_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    leaks = find_leaks(corpus(rows), benchmark).select("doc_id", "item_id").collect()
    assert sorted(leaks) == [(n, n) for n in range(len(items))]


def test_flags_loose_paraphrase_only_when_answer_is_present(corpus, frame):
    question = [f"q{n}" for n in range(30)]
    paraphrase = [
        f"other{n}" if n % 3 == 2 else word for n, word in enumerate(question)
    ]
    long_item = [f"long{n}" for n in range(400)]
    rows = [
        (1, embed_passage(1, [*paraphrase, "Answer: forty-two"])),
        (2, embed_passage(2, [*paraphrase, "forty"])),
    ]
    rows += [
        (3, embed_passage(3, long_item[200:230])),
        (4, embed_passage(4, long_item[200:208])),
    ]
    rows += [(5, embed_passage(5, long_item[204:218]))]
    items = [(7, " ".join(question), "Forty two"), (8, " ".join(long_item), None)]
    benchmark = frame(f"{BENCHMARK_SCHEMA}, solution string", items)
    leaks = find_leaks(corpus(rows), benchmark, answer="solution")
    leaks = leaks.select("doc_id", "item_id", "answer_found").collect()
    assert sorted(leaks) == [(1, 7, True), (3, 8, False), (5, 8, False)]


def test_checks_candidate_at_overlap_threshold_even_with_repeated_words(corpus, frame):
    items = [
        [f"q{n}" for n in range(16)],
        [f"r{n}" if n % 2 else "again" for n in range(16)],
    ]
    rows = [(n, " ".join([*item[::2], "solved"])) for n, item in enumerate(items)]
    rows += [
        (10 + n, " ".join([*item[2::2], "solved"])) for n, item in enumerate(items)
    ]
    benchmark_rows = [(n, " ".join(item), "solved") for n, item in enumerate(items)]
    benchmark = frame(f"{BENCHMARK_SCHEMA}, solution string", benchmark_rows)
    leaks = find_leaks(corpus(rows), benchmark, "solution", LeakRules(min_cosine=0))
    assert sorted(leaks.select("doc_id", "overlap").collect()) == [(0, 0.5), (1, 0.5)]


def test_retrieves_documents_containing_second_half_of_item(corpus, frame):
    items = [[f"i{item}w{n}" for n in range(16)] for item in range(40)]
    rows = [(n, embed_passage(n, item[8:])) for n, item in enumerate(items)]
    benchmark = frame(
        BENCHMARK_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    leaks = (
        find_leaks(corpus(rows), benchmark)
        .select("doc_id", "item_id", "overlap")
        .collect()
    )
    assert sorted(leaks) == [(n, n, 0.5) for n in range(len(items))]


@pytest.mark.parametrize("share", [0.3, 0.4, 0.5])
def test_detects_paraphrase_with_rarest_words_replaced(corpus, frame, share):
    # Paraphrase synthetic items by replacing their rarest words and keeping the trailing answer.
    items = [words(10**5 + n, 30) for n in range(100)]
    word_counts = Counter(words(0, 200_000))

    def paraphrase(item):
        rarest = sorted(range(len(item) - 3), key=lambda n: word_counts[item[n]])[
            : int(share * len(item))
        ]
        return [f"new{n}" if n in rarest else word for n, word in enumerate(item)]

    rows = [(n, embed_passage(n, paraphrase(item))) for n, item in enumerate(items)]
    rows += [(n, generate_text(n, 300)) for n in range(100, 400)]
    benchmark = frame(
        BENCHMARK_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    leaks = find_leaks(corpus(rows), benchmark).select("doc_id", "item_id").collect()
    assert sorted(leaks) == [(n, n) for n in range(len(items))]


def test_detects_half_of_item_split_across_passages(corpus, frame):
    items = [[f"i{item}w{n}" for n in range(24)] for item in range(40)]
    rows = [
        (n, embed_passage(n, [*item[:6], *words(n, 12), *item[18:]]))
        for n, item in enumerate(items)
    ]
    benchmark = frame(
        BENCHMARK_SCHEMA, [(n, " ".join(item)) for n, item in enumerate(items)]
    )
    leaks = (
        find_leaks(corpus(rows), benchmark)
        .select("doc_id", "item_id", "overlap")
        .collect()
    )
    assert sorted(leaks) == [(n, n, 0.5) for n in range(len(items))]


def test_handles_edge_case_rows_long_text_and_frequently_leaked_item(corpus, frame):
    item = words(10**5, 15)
    contaminated = [(n, embed_passage(n, item)) for n in range(40)]
    contaminated += [
        (None, " ".join(item)),
        contaminated[0],
        (50, f"{generate_text(1, 50_000)} {' '.join(item)}"),
    ]
    clean = [(0, "same id"), (None, None), (51, ""), (52, "yes"), (52, "yes")]
    clean += [(n, generate_text(n, 100)) for n in range(100, 180)]
    documents = corpus(contaminated + clean)
    items = [(1, " ".join(item))] * 2 + [
        (None, " ".join(item)),
        (2, None),
        (3, ""),
        (4, "yes"),
    ]
    leaks = find_leaks(documents, frame(BENCHMARK_SCHEMA, items))
    assert leaks.count() == 2 * (len(contaminated) - 1)
    decontaminated = drop_contaminated(documents, leaks)
    assert decontaminated.columns == documents.columns
    assert sorted(str(row[:2]) for row in decontaminated.collect()) == sorted(
        map(str, clean)
    )


def test_detects_full_and_partial_copies_of_very_long_item(corpus, frame):
    item = words(10**5, 12_000)
    rows = [
        (1, embed_passage(1, item)),
        (2, embed_passage(2, item[3_000:9_000])),
        (3, generate_text(3, 2_000)),
    ]
    leaks = find_leaks(corpus(rows), frame(BENCHMARK_SCHEMA, [(1, " ".join(item))]))
    overlaps = dict(leaks.select("doc_id", "overlap").collect())
    assert overlaps == {1: 1, 2: pytest.approx(0.5, abs=0.01)}


def test_empty_tables(corpus, frame):
    assert find_leaks(
        corpus([]), frame(BENCHMARK_SCHEMA, [(1, generate_text(1, 20))])
    ).isEmpty()
    assert find_leaks(corpus([(1, "text")]), frame(BENCHMARK_SCHEMA, [])).isEmpty()


def test_matches_substring_search_on_sample_data(spark, larger_sample_dir):
    items = [
        row.text for row in read_table(spark, larger_sample_dir, "benchmark").collect()
    ]
    documents = read_table(spark, larger_sample_dir, "documents").collect()
    expected = {
        row.doc_id: any(item in row.text for item in items) for row in documents
    }
    actual = (
        benchmark_leaks(spark, larger_sample_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert dict(actual) == expected
