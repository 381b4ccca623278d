"""Tests for kernel approximation, distributed fitting, calibration and held-out accuracy."""

import zlib
from statistics import fmean

import numpy as np
import pytest

from moodtape.llm import queries
from moodtape.llm.quality_model import (
    STATISTICS,
    FourierMap,
    KernelSettings,
    QualityModel,
    fit_isotonic_curve,
    score_documents,
)
from tests.helpers import assert_same_rows, df_from_tuples, write_parquet
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    docs_from_texts,
    prose,
    read_input_rows,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(30, 4))
    settings = KernelSettings(n_features=20_000, bandwidth=2.0)
    features = FourierMap.draw(np.zeros(4), np.ones(4), settings)(points)
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert np.abs(features @ features.T - 1 - kernel).max() < 0.04


def test_isotonic_curve_matches_max_min_formula():
    labels = (np.random.default_rng(1).random(40) < np.linspace(0.1, 0.9, 40)).astype(
        float
    )
    _, probabilities = fit_isotonic_curve(
        np.column_stack([np.ones(40), np.arange(40), labels])
    )
    expected = [
        max(
            min(labels[start:end].mean() for end in range(n + 1, 41))
            for start in range(n + 1)
        )
        for n in range(40)
    ]
    assert np.unique(probabilities.round(9)) == pytest.approx(
        np.unique(np.round(expected, 9))
    )


def test_distributed_fit_matches_local_ridge_and_learns_nonlinear_boundary(spark):
    points = np.zeros((3_000, len(STATISTICS)))
    points[:, :2] = np.random.default_rng(2).normal(size=(3_000, 2))
    labels = ((points**2).sum(axis=1) < 1.4).astype(float)
    rows = zip(range(3_000), points.tolist(), labels.tolist())
    df = df_from_tuples(
        spark, "doc_id bigint, statistics array<double>, label double", rows
    )
    settings = KernelSettings(bandwidth=1.5)
    model = QualityModel.fit(df.filter("doc_id < 2000").repartition(11), settings)

    features = model.features(points[:2_000])
    regularised_gram = features.T @ features + settings.ridge * np.eye(
        features.shape[1]
    )
    expected_weights = np.linalg.solve(regularised_gram, features.T @ labels[:2_000])
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    held_out = model.score(df.filter("doc_id >= 2000")).collect()
    assert fmean((row.score > 0.5) == row.label for row in held_out) > 0.97


def test_scoring_handles_edge_case_texts_and_labels(spark):
    texts = [prose(n) if n % 2 else prose(n).replace(" ", "$$$ ") for n in range(60)]
    labels = [(n, n % 2) for n in range(40)] + [(1, 1), (2, None), (None, 0), (999, 0)]
    docs = docs_from_texts(spark, [*texts, *EDGE_CASE_TEXTS, prose(1, 100_000)])
    scores = [
        row.score
        for row in collect_sorted(
            score_documents(docs, df_from_tuples(spark, LABELS_SCHEMA, labels))
        )
    ]
    assert [round(score) for score in scores[40:60]] == [0, 1] * 10
    assert len(scores) == docs.count() and all(0 <= score <= 1 for score in scores)
    assert scores[60] == scores[61]


@pytest.mark.parametrize(
    "labels, expected", [([], 0.5), ([(0, 1), (1, 1)], 1.0), ([(2, 0)], 0.0)]
)
def test_empty_or_single_class_labels_give_constant_scores(spark, labels, expected):
    scored = score_documents(
        docs_from_texts(spark, map(prose, range(4))),
        df_from_tuples(spark, LABELS_SCHEMA, labels),
    )
    assert [row.score for row in scored.collect()] == [expected] * 4


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    rows = queries.quality_scores(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    quality_by_id = {
        label["doc_id"]: label["quality"]
        for label in read_input_rows(sample_dir, "labels")
    }
    test_predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in quality_by_id
    }
    assert (
        fmean(
            quality_by_id[doc_id] == predicted
            for doc_id, predicted in test_predictions.items()
        )
        >= 0.96
    )

    flipped_labels = (
        {"doc_id": n, "quality": label ^ (n in test_predictions)}
        for n, label in quality_by_id.items()
    )
    write_parquet(
        tmp_path / "labels.parquet",
        flipped_labels,
        {"doc_id": "bigint", "quality": "bigint"},
    )
    schema = {"doc_id": "bigint", "text": "string"}
    write_parquet(tmp_path / "documents.parquet", read_input_rows(sample_dir), schema)
    rescored = queries.quality_scores(spark, str(tmp_path)).drop("score")
    assert_same_rows(
        rescored, [(row.doc_id, row.held_out, row.predicted) for row in rows]
    )
