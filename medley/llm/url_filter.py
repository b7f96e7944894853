"""Allow or block URLs by rule, falling back to a Markov classifier when no rule matches."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    exp,
    lit,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from medley.llm.documents import ascii_lower, unpack_rows, utf8
from medley.llm.markov import MarkovModelPair, fit_markov_pair
from medley.sources.workspace import stage

MARKOV_ORDER = 4

# Number of most frequent contexts to broadcast; the rest are looked up with a join.
BROADCAST_CONTEXTS = 50_000

# One in this many labelled URLs is held out from training to calibrate the language models.
_CALIBRATION_FOLDS = 5


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


class UrlModel(NamedTuple):
    """Language models of allowed and blocked URLs, with Platt scaling for their log ratio."""

    models: MarkovModelPair
    slope: float
    intercept: float

    def block_chance(self, log_ratio: Column) -> Column:
        return 1 / (1 + exp(-(log_ratio * self.slope + self.intercept)))


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``log_ratio`` and ``block_chance`` to pages.

    The longest rule matching a page's ``url`` applies, and block rules win ties. An unmatched URL
    is blocked if its block probability exceeds ``threshold``. If ``model`` is omitted, one is
    trained on the URLs that match a rule.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule; the model
    classifies it, treating null as empty. URLs are never truncated, duplicate rows are preserved
    and get the same verdict, and empty input returns no rows.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"a rule allows or blocks; it cannot {', '.join(sorted(invalid_verdicts))}"
        )
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    df = pages.select(
        struct("*").alias("row"), "url", host.alias("host"), path.alias("path")
    )
    df = df.withColumn("host", ascii_lower(col("host"))).withColumn(
        "rule", _match_best_rule(rules)
    )
    if model is None:
        model = fit_url_model(
            df.selectExpr("url", "rule.verdict = 'block' AS rejected")
        )

    df = model.models.with_log_ratio(df.withColumn("string", utf8("url")))
    block_prob = model.block_chance(col("log_ratio"))
    return unpack_rows(
        df,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=coalesce(
            "rule.verdict", when(block_prob > threshold, "block").otherwise("allow")
        ),
        log_ratio=col("log_ratio"),
        block_chance=block_prob,
    )


def fit_url_model(
    labelled_urls: DataFrame,
    order: int = MARKOV_ORDER,
    broadcast_contexts: int = BROADCAST_CONTEXTS,
) -> UrlModel:
    """Fit a model on the distinct (url, rejected) rows with a non-null label.

    If the calibration set lacks either class, the model predicts 0.5 for every URL.
    """
    examples = labelled_urls.select(utf8("url").alias("string"), "rejected")
    examples = stage(examples.filter("rejected IS NOT NULL").distinct())
    is_holdout = pmod(xxhash64("string"), lit(_CALIBRATION_FOLDS)) == 0
    models = fit_markov_pair(examples.filter(~is_holdout), order, broadcast_contexts)

    # Smoothing bounds the log ratio, so the collected histogram stays small for any number of URLs.
    scored = models.with_log_ratio(examples.filter(is_holdout))
    counts = scored.groupBy(F.round("log_ratio", 3), "rejected").count()
    histogram = np.array(sorted(map(tuple, counts.collect())), float).reshape(-1, 3)
    return UrlModel(models, *_fit_platt_scaling(*histogram.T))


def _match_best_rule(rules: Sequence[Rule]) -> Column:
    """Return the (name, verdict) of the best rule matching ``host`` and ``path``, or null."""
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))


def _fit_platt_scaling(
    log_ratios: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit slope and intercept by damped Newton steps. Platt's smoothed targets keep them finite."""
    n_blocked = counts @ labels
    n_allowed = counts @ (1 - labels)
    if not n_blocked or not n_allowed:
        return 0.0, 0.0
    targets = np.where(labels, (n_blocked + 1) / (n_blocked + 2), 1 / (n_allowed + 2))
    features = np.column_stack([log_ratios, np.ones(len(log_ratios))])
    coefs = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + 1e-9 * np.eye(2)
        coefs -= np.linalg.solve(hessian, features.T @ (counts * (probs - targets))) / 2
    return float(coefs[0]), float(coefs[1])
