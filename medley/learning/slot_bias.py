"""The position-based click model (Chuklin et al., Click Models for Web Search, 2015).

A view is clicked if the user examines its slot and finds the song attractive. Expectation
maximisation (EM) estimates an ``examination`` probability per slot and an attractiveness
(``appeal``) per pair. Views of the same pair and slot are interchangeable, so EM runs on counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count, count_if, expr

from medley.operators.scores import PAIR_KEY
from medley.sources.frames import small_frame
from medley.sources.workspace import stage

INITIAL_PROBABILITY = 0.5

# Examination probabilities are inlined in the query, so logs with more distinct slots are rejected.
MAX_SLOTS = 100_000

# Posterior probabilities of examination and attractiveness, given that a view was not clicked.
_EXAMINATION_POSTERIOR = "{e} * (1 - {a}) / (1 - {e} * {a})"
_ATTRACTIVENESS_POSTERIOR = "{a} * (1 - {e}) / (1 - {e} * {a})"


def fit(views: DataFrame, iterations: int) -> tuple[DataFrame, DataFrame]:
    """Fit the model with EM and return the per-slot and per-pair estimates.

    Returns (slot, views, clicks, examination) and (item_id, candidate_id, views, clicks, appeal).

    A pair's attractiveness depends only on its counts and the earlier examination probabilities.
    Pairs with the same counts therefore share an estimate, and each iteration is one scan over the
    distinct count profiles, without shuffling pairs or materialising intermediate attractiveness.
    """
    pair_slot_counts = stage(
        views.filter("slot > 0")
        .groupBy(*PAIR_KEY, "slot")
        .agg(count("*").alias("views"), count_if("clicked").alias("clicks"))
    )
    slot_totals = _aggregate_totals(pair_slot_counts, ["slot"]).take(MAX_SLOTS + 1)
    if len(slot_totals) > MAX_SLOTS:
        raise ValueError(f"the log has more than {MAX_SLOTS} different slots")
    indexed_slots = [(row.slot, i) for i, row in enumerate(slot_totals)]
    slot_lookup = broadcast(
        small_frame(views.sparkSession, indexed_slots, "slot int, slot_no int")
    )

    unclicked_sql = "sort_array(collect_list(if(views > clicks, (slot_no, views - clicks AS n), NULL)))"
    pairs = _aggregate_totals(
        pair_slot_counts.join(slot_lookup, "slot"),
        PAIR_KEY,
        f"{unclicked_sql} AS misses",
    )
    profiles = stage(
        pairs.groupBy("views", "clicks", "misses").agg(count("*").alias("pairs"))
    )

    history = [[INITIAL_PROBABILITY] * len(slot_totals)]
    for _ in range(iterations):
        examination_sql = f"{_to_sql_array(history[-1])}[slot_no]"
        posterior_sums = dict(
            profiles.select("pairs", _estimate_attractiveness(history[:-1]), "misses")
            .selectExpr("pairs", "appeal", "inline(misses)")
            .withColumn("chance", expr(examination_sql))
            .groupBy("slot_no")
            .agg(
                expr(
                    f"sum(pairs * n * {_EXAMINATION_POSTERIOR.format(e='chance', a='appeal')})"
                )
            )
            .collect()
        )
        history.append(
            [
                (row.clicks + posterior_sums.get(i, 0)) / row.views
                for i, row in enumerate(slot_totals)
            ]
        )

    rows = [
        (*row, probability)
        for row, probability in zip(slot_totals, history[-1], strict=True)
    ]
    schema = "slot int, views bigint, clicks bigint, examination double"
    attractiveness = pairs.select(
        *PAIR_KEY, "views", "clicks", _estimate_attractiveness(history[:-1])
    )
    return small_frame(views.sparkSession, rows, schema), attractiveness


def _aggregate_totals(
    counts: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    agg_exprs = ("sum(views) AS views", "sum(clicks) AS clicks", *extra_aggs)
    return counts.groupBy(*keys).agg(*map(expr, agg_exprs))


def _to_sql_array(chances: Sequence[float]) -> str:
    """Build a SQL array from one constant-folded string, to avoid parsing a literal per slot."""
    return f"try_cast(split('{','.join(map(repr, chances))}', ',') AS array<double>)"


def _estimate_attractiveness(history: Sequence[Sequence[float]]) -> Column:
    """Compute ``appeal`` by applying one EM update per set of examination probabilities."""
    history_sql = (
        f"CAST(array({', '.join(map(_to_sql_array, history))}) AS array<array<double>>)"
    )
    posterior_sql = _ATTRACTIVENESS_POSTERIOR.format(e="e[miss.slot_no]", a="a")
    update_sql = f"aggregate(misses, double(clicks), (total, miss) -> total + miss.n * {posterior_sql})"
    return expr(
        f"aggregate({history_sql}, {INITIAL_PROBABILITY}D, (a, e) -> {update_sql} / views) AS appeal"
    )
