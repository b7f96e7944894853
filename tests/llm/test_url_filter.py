"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from statistics import fmean
from string import ascii_lowercase

import pytest

from medley.llm.markov import fit_markov_pair
from medley.llm.queries import URL_RULES, url_verdicts
from medley.llm.url_filter import Rule, filter_urls
from tests.comparison import assert_same_rows
from tests.llm.made_up import words

PAGES_SCHEMA = "page_id bigint, url string"


def iter_ngram_contexts(string: bytes, order: int):
    padded = b"\xfe" * order + string + b"\xff"
    for pos in range(order, len(padded)):
        yield [padded[pos - length : pos] for length in range(order + 1)], padded[pos]


@cache
def plain_counts(training: tuple[bytes, ...], order: int) -> dict[bytes, Counter]:
    counts_by_context = defaultdict(Counter)
    for contexts, byte in (
        step for string in training for step in iter_ngram_contexts(string, order)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    return counts_by_context


def reference_mean_log_prob(string: bytes, training: list[bytes], order: int) -> float:
    counts_by_context = plain_counts(tuple(training), order)
    total_log_prob = 0
    for contexts, byte in iter_ngram_contexts(string, order):
        prob = 1 / 256
        for counts in filter(None, map(counts_by_context.get, contexts)):
            prob = (counts[byte] + len(counts) * prob) / (counts.total() + len(counts))
        total_log_prob += math.log(prob)
    return total_log_prob / (len(string) + 1)


@pytest.mark.parametrize("broadcast", [1_000, 8, 1, 0])
def test_log_ratio_matches_reference_witten_bell_models(frame, broadcast):
    allowed = [b"abab/news", b"abba", b""]
    blocked = [b"xxab/win", "é".encode()]
    rows = [(string, False) for string in allowed] + [
        (string, True) for string in blocked
    ]
    models = fit_markov_pair(
        frame("string binary, rejected boolean", rows), 3, broadcast
    )
    inputs = [b"abab/win", b"", b"never seen", "xé".encode(), b"abababab", b"abab/win"]
    expected = [
        reference_mean_log_prob(s, blocked, 3) - reference_mean_log_prob(s, allowed, 3)
        for s in inputs
    ]
    scored = models.with_log_ratio(
        frame("id int, string binary", list(enumerate(inputs)))
    )
    assert [row.log_ratio for row in scored.orderBy("id").collect()] == pytest.approx(
        expected
    )


def test_rare_contexts_are_not_pruned_at_high_cardinality(frame):
    rng = random.Random(0)
    hosts = ("good.test", "bad.test", "other.test")
    paths = ["".join(rng.choices(ascii_lowercase, k=100)) for _ in range(1_500)]
    pages = frame(
        PAGES_SCHEMA,
        [(n, f"http://{hosts[n % 3]}/{path}") for n, path in enumerate(paths)],
    )
    training_rows = pages.filter("pmod(xxhash64(url), 5) <> 0").collect()
    allowed, blocked = (
        [r.url.encode() for r in training_rows if r.page_id % 3 == label]
        for label in (0, 1)
    )
    assert len(plain_counts((*allowed, *blocked), 4)) > 80_000

    rules = [Rule("allow", "good.test", "/"), Rule("block", "bad.test", "/")]
    actual = filter_urls(
        pages.union(frame(PAGES_SCHEMA, [(None, None)] * 2)), rules
    ).collect()
    inputs = [(row.url or "").encode() for row in actual]
    expected = [
        reference_mean_log_prob(s, blocked, 4) - reference_mean_log_prob(s, allowed, 4)
        for s in inputs
    ]
    assert len(actual) == 1_502
    assert [row.log_ratio for row in actual] == pytest.approx(expected)


def test_rule_matching_handles_edge_case_urls(corpus):
    long_path = "/" + "a" * 300_000
    cases = [
        (
            "https://Example.COM/en/a?b#c",
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "x://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        *[
            (
                "http://É.net/fr/http://b.com/",
                "É.net",
                "/fr/http://b.com/",
                "net/fr/",
                "block",
            )
        ]
        * 2,
        (f"http://com{long_path}", "com", long_path, "com/", "allow"),
        ("http://a.com?to=/x", "a.com", "", None, None),
        ("a.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = corpus([(None, case[0]) for case in cases], PAGES_SCHEMA).selectExpr(
        "*", "1 AS Host"
    )
    actual = filter_urls(pages, URL_RULES).collect()
    assert_same_rows(
        [(r.url, r.host, r.path, r.rule, r.rule and r.verdict) for r in actual], cases
    )
    assert all(
        r.verdict in ("allow", "block") and 0 <= r.block_chance <= 1 for r in actual
    )


def test_model_generalizes_to_hosts_without_rules(frame):
    def make_url(n, host):
        spam_path = f"win-{n * 7919 % 1000}-FREE-bonus{n % 13}"
        return f"http://{host}/{spam_path if n % 2 else '/'.join(words(n, 3))}"

    labeled = [
        (n, make_url(n, "bad.test" if n % 2 else "good.test")) for n in range(600)
    ]
    unlabeled = [(n, make_url(n, "other.test")) for n in range(600, 800)]
    rules = [Rule("allow", "good.test", "/"), Rule("block", "bad.test", "/")]
    predictions = (
        filter_urls(frame(PAGES_SCHEMA, labeled + unlabeled), rules)
        .filter("rule IS NULL")
        .collect()
    )
    assert len(predictions) == 200
    assert (
        fmean((row.verdict == "block") == row.page_id % 2 for row in predictions)
        >= 0.98
    )
    assert (
        fmean((row.block_chance - row.page_id % 2) ** 2 for row in predictions) < 0.05
    )


def test_empty_input_returns_no_rows(corpus):
    assert filter_urls(corpus([], PAGES_SCHEMA), URL_RULES).isEmpty()


def test_model_agrees_with_rules_on_sample(spark, larger_sample_dir):
    matched_rows = (
        url_verdicts(spark, larger_sample_dir).filter("rule IS NOT NULL").collect()
    )
    assert (
        fmean(
            (row.block_chance > 0.5) == (row.verdict == "block") for row in matched_rows
        )
        >= 0.9
    )
