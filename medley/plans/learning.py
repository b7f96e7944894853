"""Train models on song page clicks.

A view is labelled as clicked if it has a matching click in the same request.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import max_by, try_divide

from medley.config import Blend, ConfigurationError, BlendEntry, get_blend_by_name
from medley.defaults import MAIN_PRODUCT, RUN_AT
from medley.functions.times import DAY
from medley.learning import click_model, factors, reranker, slot_bias, song_search
from medley.learning.blend_weights import learn_weights
from medley.learning.calibration import calibrate
from medley.learning.click_model import get_song_model_ids
from medley.learning.what_if import replay_blends
from medley.operators.events import labelled_views, get_listening_history
from medley.sources.files import Folder
from medley.sources.frames import small_frame
from medley.sources.schemas import TABLE_SCHEMAS
from medley.sources.tables import Tables
from medley.sources.workspace import output_dir, save, stage

_TEST_FROM = RUN_AT - 7 * DAY


def learn_blend_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    product: str = "learned_songs",
    test_from: datetime = _TEST_FROM,
) -> DataFrame:
    """Fit song model blend weights from clicks. Weights are non-negative and sum to 1.

    Views before ``test_from`` form the training set; the rest are held out for testing. Weights for
    ``product`` are written to ``learned_weights`` in the blend_weights schema, and
    ``weights_quality`` compares their ROC AUC with an equal-weight baseline.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir(spark, out_dir)
    views = labelled_views(tables["feedback_log"], tables.products, "event_time")
    fitted = learn_weights(
        views, tables["model_scores"], get_song_model_ids(tables.models), test_from
    )

    entries = [(product, i, *entry) for i, entry in enumerate(fitted.weights.items())]
    save(
        small_frame(spark, entries, TABLE_SCHEMAS["blend_weights"]),
        f"{out_dir}/learned_weights",
    )
    aucs = [("learned", fitted.test_auc), ("equal", fitted.equal_weights_auc)]
    save(
        small_frame(spark, aucs, "weights string, test_auc double"),
        f"{out_dir}/weights_quality",
    )
    rows = [
        (m, fitted.scored_examples[m], weight) for m, weight in fitted.weights.items()
    ]
    return small_frame(
        spark, rows, "model_id bigint, scored_examples bigint, weight double"
    )


def calibrate_model_scores(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Calibrate song model scores to click probabilities so they are comparable across models.

    Scores are binned in steps of 1/64, and the fitted probability is monotonically non-decreasing
    in the score. The mapping is saved to ``calibration``.
    """
    tables = Tables(spark, data_dir)
    views = labelled_views(tables["feedback_log"], tables.products)
    calibration = calibrate(
        views, tables["model_scores"], get_song_model_ids(tables.models)
    )
    return save(calibration, f"{output_dir(spark, out_dir)}/calibration")


def learn_click_reranker(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    test_from: datetime = _TEST_FROM,
) -> DataFrame:
    """Train a click model and use it to rerank the pages shown since ``test_from``.

    Fits a logistic regression on earlier views, with features for model scores, genre affinity,
    singer and the pair's click history. The model is saved to ``reranker`` and reloaded to produce
    the returned probabilities and ranks. Test metrics are written to ``reranker_quality``.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir(spark, out_dir)
    views = labelled_views(
        tables["feedback_log"], tables.products, "user_id", "event_time"
    )
    examples = stage(reranker.with_train_test_split(views, test_from))
    base_rate = reranker.compute_training_click_rate(examples)
    examples, features = reranker.with_features(
        examples,
        tables["model_scores"],
        tables["song_attributes"],
        tables.tastes,
        get_song_model_ids(tables.models),
        base_rate,
    )
    examples = stage(examples)
    trained_model = click_model.fit(examples.filter("is_training"), features)
    with Folder(spark, f"{out_dir}/reranker").new_version() as model_path:
        trained_model.save(model_path)

    model = PipelineModel.load(model_path)
    predictions = click_model.predict(model, examples.filter("NOT is_training"))
    predictions = stage(
        predictions.select("event_id", "request_id", "clicked", "probability")
    )
    save(
        reranker.evaluate_predictions(predictions, base_rate),
        f"{out_dir}/reranker_quality",
    )
    return reranker.rank_pages(predictions)


def learn_slot_bias(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    iterations: int = 20,
) -> DataFrame:
    """Estimate each slot's position bias, independent of the song shown in it.

    Returns views, clicks and examination probability per slot. The debiased attractiveness of each
    item-candidate pair is saved to ``pair_appeal``.
    """
    tables = Tables(spark, data_dir)
    views = labelled_views(tables["feedback_log"], tables.products, "slot")
    slot_stats, attractiveness = slot_bias.fit(views, iterations)
    save(attractiveness, f"{output_dir(spark, out_dir)}/pair_appeal")
    return slot_stats


def learn_factor_similarity(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    neighbours: int = 20,
    dimensions: int = 16,
    iterations: int = 8,
    recall: float = song_search.TARGET_RECALL,
) -> DataFrame:
    """Compute song similarity by matrix factorisation, even for songs with no shared listeners.

    Embeddings are saved to ``song_vectors``. Returns (item_id, candidate_id, score, rank) for each
    song's nearest ``neighbours`` by cosine similarity, also saved to ``factor_scores``. The
    approximate nearest neighbour search expands until it reaches the target ``recall``, and its
    metrics are written to ``search_quality``.
    """
    tables = Tables(spark, data_dir)
    out_dir = output_dir(spark, out_dir)
    history = get_listening_history(tables["feedback_log"], tables.products)
    vectors = save(
        factors.fit_song_vectors(history, dimensions, iterations),
        f"{out_dir}/song_vectors",
    )
    nearest_songs, *metrics = song_search.find_nearest_songs(
        vectors, neighbours, recall
    )
    report = small_frame(spark, [metrics], "cells int, probes int, recall double")
    save(report, f"{out_dir}/search_quality")
    return save(nearest_songs, f"{out_dir}/factor_scores")


def estimate_unlaunched_blend(
    spark: SparkSession,
    data_dir: str,
    *,
    product: str = MAIN_PRODUCT,
    proposals: Sequence[Mapping[int, float]] | None = None,
) -> DataFrame:
    """Evaluate alternative weights for a song product offline to shortlist them for experiments.

    Each proposal maps model ids to weights. Default proposals each double one model's weight or add
    one model used by another song product. Returns one row per proposal and one for the current
    weights, with the predicted ``click_rate``, ``lift`` over the current weights, the product's
    logged ``views``, the share of views with a candidate (``fill_rate``), and the share of those
    with direct ``evidence``. Empty slots contribute no clicks.
    """
    tables = Tables(spark, data_dir)
    baseline = get_blend_by_name(tables.blends, product)
    if baseline.product.entity_class != "song":
        raise ConfigurationError(f"{product} is not a song product")
    if proposals is None:
        variants = _neighbouring_blends(baseline, tables.blends)
    else:
        variants = [
            _blend_with_weights(baseline, weights, tables) for weights in proposals
        ]
    blends = [baseline, *variants]

    views = labelled_views(tables["feedback_log"], tables.products, "slot", "source")
    rates = replay_blends(views, tables["model_scores"], tables.catalog, blends)
    blend_rows = [
        (
            i,
            product,
            ", ".join(f"{e.model_id}: {e.weight:g}" for e in b.entries),
            b is baseline,
        )
        for i, b in enumerate(blends)
    ]
    schema = "formula_no int, product string, weights string, is_present boolean"
    baseline_rate = max_by("click_rate", "is_present").over(
        Window.partitionBy("product")
    )
    return (
        small_frame(spark, blend_rows, schema)
        .join(rates, "formula_no")
        .withColumn("lift", try_divide("click_rate", baseline_rate) - 1)
        .drop("formula_no")
    )


def _neighbouring_blends(baseline: Blend, blends: Sequence[Blend]) -> list[Blend]:
    reweighted_blends = [
        baseline.reweighted(model_id, 2) for model_id in baseline.model_ids
    ]
    other_models = {
        entry.model_id: entry.model
        for blend in blends
        for entry in blend.contributing
        if entry.model.serves("song") and entry.model_id not in baseline.model_ids
    }
    weight = max((entry.weight for entry in baseline.contributing), default=1.0)
    extended_blends = [
        Blend(
            baseline.product,
            (*baseline.entries, BlendEntry(model_id, weight, other_models[model_id])),
        )
        for model_id in sorted(other_models)
    ]
    return reweighted_blends + extended_blends


def _blend_with_weights(
    baseline: Blend, weights: Mapping[int, float], tables: Tables
) -> Blend:
    models = {model.model_id: model for model in tables.models}
    entries = tuple(
        BlendEntry(int(m), float(w), models.get(int(m))) for m, w in weights.items()
    )
    proposal = Blend(baseline.product, entries)
    if proposal.faults:
        raise ConfigurationError(
            f"proposal {dict(weights)}: {', '.join(proposal.faults)}"
        )
    return proposal
