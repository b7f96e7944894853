import zlib
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from medley.llm.documents import hash_sample, read_table
from medley.llm.factorisation_machine import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from medley.llm.quality import fit_quality_model
from medley.llm.queries import quality_scores
from tests.llm.made_up import generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    return SparseRows(len(matrix), *np.nonzero(matrix), matrix[np.nonzero(matrix)])


def test_linear_time_scoring_matches_naive_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(*(rng.normal(0, 0.4, size) for size in (1, 7, (3, 7))))
    matrix = rng.normal(size=(5, 7)) * (rng.random((5, 7)) < 0.6)
    weights = model.factors.T @ model.factors
    interactions = sum(
        weights[i, j] * matrix[:, i] * matrix[:, j]
        for i, j in combinations(range(7), 2)
    )
    logits = model.bias + matrix @ model.weights + interactions
    assert model.chances(to_sparse_rows(matrix)) == pytest.approx(
        1 / (1 + np.exp(-logits))
    )


def test_factorisation_machine_learns_xor():
    features = to_sparse_rows(
        np.array([[1.0, 0, 1, 0], [1, 0, 0, 1], [0, 1, 1, 0], [0, 1, 0, 1]])
    )
    xor_labels = np.array([0.0, 1, 1, 0])
    model = fit_factorisation_machine([(features, xor_labels)] * 300, width=4, rank=2)
    assert model.chances(features) == pytest.approx(xor_labels, abs=0.05)


def test_detects_low_quality_text_and_scores_edge_case_rows(corpus, frame):
    # Generate the low-quality documents by corrupting clean text.
    rows = [
        (n, generate_text(n, 40 + n).replace(" ", " " if n % 4 else "$$$ "))
        for n in range(200)
    ]
    edge_cases = [
        (200, None),
        (201, ""),
        (202, " \n"),
        (None, generate_text(7, 47)),
        (203, generate_text(1, 60_000)),
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(120)] + [
        (1, 1),
        (200, 1),
        (121, None),
        (None, 0),
    ]
    documents = corpus([*rows, rows[1], *edge_cases])
    model = fit_quality_model(
        documents, frame(LABELS_SCHEMA, labels), ["nullif(size, 'mine')"], 4, 100
    )
    scores = dict(documents.select("doc_id", model.score()).collect())
    assert all((scores[n] >= 0.3) == (n % 4 > 0) for n in range(200))
    assert [scores[n] for n in (200, 201, 202, None)] == [0, 0, 0, scores[7]]
    assert scores[203] >= 0.3


def test_empty_tables(corpus, frame):
    model = fit_quality_model(corpus([]), frame(LABELS_SCHEMA, []))
    assert corpus([]).select(model.score()).isEmpty()
    assert corpus([(1, "text")]).select(model.score()).first()[0] == 0.5


def test_hash_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition, multi_partition = (
        hash_sample(spark.range(0, 9_000, 1, n), 50, "id").collect() for n in (1, 3)
    )
    assert len(single_partition) == 50
    assert single_partition == multi_partition


def test_held_out_accuracy_without_label_leakage(spark, larger_sample_dir, tmp_path):
    scored = sorted(quality_scores(spark, larger_sample_dir).collect())
    labels = read_table(spark, larger_sample_dir, "labels")
    true_labels = dict(labels.select("doc_id", "quality").collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored
    )
    held_out_rows = [
        row for row in scored if row.held_out and row.doc_id in true_labels
    ]
    assert (
        fmean(row.predicted == true_labels[row.doc_id] for row in held_out_rows) >= 0.95
    )

    flipped_label_expr = (
        "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    labels.selectExpr("doc_id", flipped_label_expr).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    documents = read_table(spark, larger_sample_dir, "documents").drop("lang", "source")
    documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(quality_scores(spark, str(tmp_path)).collect()) == scored
