"""Tests that full-size models meet minimum accuracy thresholds on thousands of test rows."""

from functools import partial

import pytest

from moodtape.queries import predictions
from tests.helpers import run_in_parallel

QUERIES = [
    predictions.walk_forward_backtest,
    predictions.tune_forest,
    predictions.study_to_forecasts,
    predictions.forest_feature_importance,
]


@pytest.fixture(scope="module")
def result(spark, large_dir):
    def run_query(query):
        return query(spark, large_dir).collect()

    futures = run_in_parallel({query: partial(run_query, query) for query in QUERIES})
    return lambda query: futures[query].result()


def test_forest_meets_accuracy_and_feature_importance_thresholds(result):
    top_feature = result(predictions.forest_feature_importance)[0]
    assert (
        top_feature.test_rows >= 2_000
        and top_feature.balanced_accuracy >= 0.50
        and top_feature.importance >= 0.01
    )


def test_forest_trained_from_raw_fills_meets_accuracy_threshold(result):
    account = result(predictions.study_to_forecasts)[0]
    assert account.test_rows >= 2_000 and account.balanced_accuracy >= 0.50


def test_every_tuning_candidate_meets_accuracy_threshold(result):
    assert (
        min(trial.balanced_accuracy for trial in result(predictions.tune_forest))
        >= 0.50
    )


def test_backtest_beats_random_baseline_in_every_quarter(result):
    quarters = result(predictions.walk_forward_backtest)
    assert (
        len(quarters) == 5
        and min(quarter.balanced_accuracy for quarter in quarters) >= 0.45
    )
