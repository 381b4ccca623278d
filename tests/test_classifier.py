"""Tests for the classifiers and their metrics, using synthetic account-days with a known signal."""

import datetime as dt
import random
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.errors import MissingOutputError, UnusableInputError
from moodtape.ml import classifier, experiments, preprocessing
from moodtape.ml.classifier import (
    BoostedTrees,
    BoostingSettings,
    Forest,
    ForestSettings,
    TrainingSet,
)
from moodtape.ml.evaluation import Confusion
from moodtape.operators import labels
from moodtape.queries import datasets
from moodtape.session import run_concurrently
from moodtape.storage.workspace import materialize, get_shared_folder
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    df_from_dicts,
    handoff_row,
    get_physical_plan,
    session_settings,
)

SMALL_FOREST = ForestSettings(trees=15, max_depth=5, grove_trees=6)
MODELS = {
    "forest": lambda training_set: Forest.fit(training_set, SMALL_FOREST),
    "boosting": lambda training_set: BoostedTrees.fit(
        training_set, BoostingSettings(trees=3)
    ),
}


@pytest.fixture(scope="module")
def split(spark):
    """Train/test split with stable PnL per account, so daily PnL predicts the next-day bucket."""
    rng = random.Random(5)
    rows = [
        handoff_row(
            account=f"account-{account_id}",
            index_date=str(dt.date(2024, 3, day)),
            closed_pnl=str(100 * (account_id % 3) + rng.gauss(0, 5)),
            size_usd=rng.choice([str(rng.random()), None]),
            freq_group="Only seen late" if day > 18 else "Frequent",
        )
        for account_id in range(30)
        for day in range(1, 22)
    ]
    bucketed_df = labels.bucketed_days(df_from_dicts(spark, rows, schemas.HANDOFF))
    return labels.time_split(labels.labelled_days(bucketed_df))


@pytest.fixture(scope="module")
def forest(split):
    return Forest.fit(TrainingSet.prepare(split.filter("is_train")), SMALL_FOREST)


@pytest.mark.parametrize("model", MODELS)
def test_model_learns_signal(split, model):
    train_df, test_df = classifier.get_train_test_sets(split)
    predictions_df = MODELS[model](TrainingSet.prepare(train_df)).predict_test_days(
        test_df
    )
    assert predictions_df.count() == test_df.count()
    assert Confusion.of(predictions_df).balanced_accuracy() > 0.9


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize("present", [["Loss", "Profit"], ["Loss"]], ids=" and ".join)
def test_bucket_absent_from_training_has_zero_probability(split, model, present):
    train_df, test_df = classifier.get_train_test_sets(split)
    fitted = MODELS[model](
        TrainingSet.prepare(train_df.filter(F.col(labels.LABEL).isin(present)))
    )
    assert fitted.buckets == present
    for row in fitted.predict_test_days(test_df).collect():
        assert row.predicted_bucket in present
        assert (row.prob_neutral, row.prob_loss + row.prob_profit) == (
            0,
            pytest.approx(1),
        )


def test_subforests_cover_all_trees_with_distinct_seeds(forest):
    assert [subforest.getNumTrees for subforest in forest.models] == [6, 6, 3]
    assert len({subforest.getSeed() for subforest in forest.models}) == 3


def test_concurrency_is_two_when_one_subforest_saturates_cores(split, monkeypatch):
    def fit_spy(estimator, df):
        active_fits.add(estimator.uid)
        active_counts.append(len(active_fits))
        model = original_fit(estimator, df)
        active_fits.remove(estimator.uid)
        return model

    original_fit = RandomForestClassifier.fit
    active_fits = set()
    active_counts = []
    training_set = TrainingSet.prepare(split.filter("is_train"))
    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    Forest.fit(
        training_set,
        ForestSettings(trees=4, max_depth=1, grove_trees=1, partition_rows=100),
    )
    assert (len(active_counts), max(active_counts)) == (4, 2)


def test_concurrent_forests_share_subforest_concurrency_limit(
    spark, split, monkeypatch
):
    def fit_spy(estimator, df):
        active_fits.add(estimator.uid)
        active_counts.append(len(active_fits))
        model = original_fit(estimator, df)
        active_fits.remove(estimator.uid)
        return model

    original_fit = RandomForestClassifier.fit
    active_fits = set()
    active_counts = []
    training_set = TrainingSet.prepare(split.filter("is_train"))
    settings = ForestSettings(trees=2, max_depth=1, grove_trees=1, partition_rows=100)
    partitioned_df = training_set.partitioned(settings.partition_rows)
    monkeypatch.setattr(TrainingSet, "partitioned", lambda *_: partitioned_df)
    monkeypatch.setattr(RandomForestClassifier, "fit", fit_spy)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 1)
    run_concurrently(spark, [partial(Forest.fit, training_set, settings)] * 2)
    assert (len(active_counts), max(active_counts)) == (4, 2)


def test_next_day_columns_do_not_leak_into_features(split, forest):
    unlabelled_df = split.drop(labels.LABEL, labels.TARGET, "next_day_trades")
    assert_same_rows(forest.forecast(unlabelled_df), forest.forecast(split))


def test_forest_is_independent_of_row_order(split, forest):
    shuffled_df = split.filter("is_train").repartition(5, "realized_pnl")
    refitted = Forest.fit(TrainingSet.prepare(shuffled_df), SMALL_FOREST)
    assert_same_rows(refitted.forecast(split), forest.forecast(split))


def test_forest_is_independent_of_parallelism_and_size_settings(
    spark, large_dir, monkeypatch
):
    def fit_and_predict():
        train_df, test_df = classifier.get_train_test_sets(days_df)
        fitted = Forest.fit(TrainingSet.prepare(train_df), SMALL_FOREST)
        return fitted.predict_test_days(test_df).collect()

    days_df = datasets.load_train_test_split(spark, large_dir)
    expected = fit_and_predict()
    monkeypatch.setattr(SparkContext, "defaultParallelism", 64)
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert_same_rows(fit_and_predict(), expected)


def test_scoring_does_not_shuffle_or_materialize(spark, split, forest):
    shared_dir = Path(get_shared_folder(spark))
    paths_before = set(shared_dir.glob("*/*"))
    scored_df = forest.predict_test_days(split)
    assert scored_df.collect() and " Exchange" not in get_physical_plan(scored_df)
    assert set(shared_dir.glob("*/*")) <= paths_before


@pytest.mark.parametrize("depth", [0, 10])
def test_scoring_is_vectorized_and_matches_mllib(spark, large_dir, depth):
    days_df = datasets.load_train_test_split(spark, large_dir)
    settings = ForestSettings(trees=5, max_depth=depth, grove_trees=3)
    fitted = Forest.fit(TrainingSet.prepare(days_df.filter("is_train")), settings)
    regime = F.expr("if(trades_count = 2, 'Never seen', market_regime)")
    days_df = days_df.withColumn("market_regime", regime).coalesce(1)
    key_cols = ["account", "trade_date"]
    votes = Counter()
    for model in fitted.models:
        mllib_df = model.transform(fitted.preprocessor.with_features(days_df))
        for account, day, raw_prediction in mllib_df.select(
            *key_cols, "rawPrediction"
        ).collect():
            votes[account, day] += raw_prediction.toArray()
    scored_df = fitted.score(days_df, key_cols)
    expected = {
        key: tuple(class_votes / sum(class_votes)) for key, class_votes in votes.items()
    }
    assert get_physical_plan(scored_df).count(
        "ArrowEvalPython"
    ) == 1 and "from_json" not in get_physical_plan(scored_df)
    assert {row[:2]: row[-3:] for row in scored_df.collect()} == expected


def test_low_cardinality_encoding_skips_json_and_matches_sparse_predictions(
    split, noisy_train, monkeypatch
):
    dense = TrainingSet.prepare(noisy_train)
    assert "from_json" not in get_physical_plan(dense.rows)
    monkeypatch.setattr(preprocessing, "_MOST_DENSE_INDICATORS", 0)
    sparse = TrainingSet.prepare(noisy_train)
    assert "from_json" in get_physical_plan(sparse.rows)
    forests = [
        Forest.fit(training_set, SMALL_FOREST) for training_set in (dense, sparse)
    ]
    assert_same_rows(*(fitted.predict_test_days(split) for fitted in forests))


def test_forest_supports_over_ten_thousand_categories(spark):
    category_exprs = [f"string(id) AS {name}" for name in labels.CATEGORICAL_INPUTS]
    label_expr = f"if(id % 2 = 0, 'Loss', 'Profit') AS {labels.LABEL}"
    key_exprs = ["string(id) AS account", "DATE '2024-03-01' AS trade_date"]
    days_df = materialize(
        spark.range(2_501).selectExpr(
            *key_exprs, "double(id % 2) AS x", label_expr, *category_exprs
        )
    )
    fitted = Forest.fit(
        TrainingSet.prepare(days_df, ["x"]), ForestSettings(trees=2, max_depth=2)
    )
    assert fitted.models[0].numFeatures == 1 + 10_004
    assert fitted.score(days_df, ["account"]).dropna().count() == 2_501


def test_feature_importance_ranks_predictive_features_first(split):
    rows = experiments.feature_importance(split, SMALL_FOREST).collect()
    importance = {row.feature: row.importance for row in rows}
    assert [row.place for row in rows] == list(range(1, 17))
    assert list(importance) == sorted(
        importance, key=lambda name: (-importance[name], name)
    )
    assert (
        rows[0].feature in ("realized_pnl", "mean_trade_pnl")
        and rows[0].importance > 0.1
    )
    assert importance["total_fees"] == importance["market_regime"] == 0


def test_forest_predictions_match_after_save_and_load(spark, split, forest, tmp_path):
    forest.save(spark, str(tmp_path))
    loaded = Forest.load(spark, str(tmp_path))
    assert (loaded.preprocessor, loaded.settings) == (forest.preprocessor, SMALL_FOREST)
    expected_df = forest.forecast(split)
    account_filter = F.col("account") == "account-4"
    assert_same_rows(loaded.forecast(split), expected_df)
    assert_same_rows(
        loaded.forecast(split.filter(account_filter)),
        expected_df.filter(account_filter),
    )


def test_loading_missing_forest_raises_with_filename(spark, tmp_path):
    with pytest.raises(MissingOutputError, match="classifier.json"):
        Forest.load(spark, str(tmp_path))


def test_empty_train_or_test_set_raises(split):
    single_day_df = split.filter("trade_date = '2024-03-01'")
    with pytest.raises(UnusableInputError, match="no rows to test on"):
        experiments.tune_forest(single_day_df)
    with pytest.raises(UnusableInputError, match="no training rows"):
        TrainingSet.prepare(split.limit(0))


def test_tuning_prefers_simpler_forest_on_tie(split):
    train_df = split.filter("is_train").withColumn(labels.LABEL, F.lit("Loss"))
    trials_df = experiments.tune_forest(train_df, settings=SMALL_FOREST)
    assert trials_df.filter("is_best").select(
        "max_depth", "min_leaf_rows"
    ).collect() == [(5, 20)]


@pytest.fixture(scope="module")
def noisy_train(split):
    """Training rows with about half of the labels randomized to produce deep trees."""
    random_label = F.get(
        F.lit(list(labels.BUCKETS)), F.expr("pmod(hash(account, trade_date), 6)")
    )
    return split.filter("is_train").withColumn(
        labels.LABEL, F.coalesce(random_label, labels.LABEL)
    )


def test_truncated_forest_matches_forest_trained_to_same_depth(split, noisy_train):
    training_set = TrainingSet.prepare(noisy_train)
    deep_forest = Forest.fit(training_set, replace(SMALL_FOREST, max_depth=10))
    for depth in (0, 5):
        shallow_forest = Forest.fit(
            training_set, replace(SMALL_FOREST, max_depth=depth)
        )
        expected_df = shallow_forest.predict_test_days(split)
        assert_same_rows(
            deep_forest.cut_to(depth).predict_test_days(split), expected_df
        )


def test_tuning_fits_one_forest_per_leaf_size(noisy_train, monkeypatch):
    def fit_spy(training_set, settings):
        fit_params.append((settings.max_depth, settings.min_leaf_rows))
        return original_fit(training_set, settings)

    original_fit, fit_params = Forest.fit, []
    monkeypatch.setattr(Forest, "fit", fit_spy)
    trials = experiments.tune_forest(
        noisy_train, settings=ForestSettings(trees=3)
    ).collect()
    assert [trial[:2] for trial in trials] == [(5, 20), (5, 2), (10, 20), (10, 2)]
    assert sorted(fit_params) == [(10, 2), (10, 20)]


def test_edge_case_rows_get_predictions(spark, awkward_dir):
    daily_df = datasets.daily_features(spark, awkward_dir)
    predictions = experiments.predict_with_history(daily_df, SMALL_FOREST).collect()
    assert (
        len(predictions)
        == datasets.load_train_test_split(spark, awkward_dir)
        .filter("NOT is_train")
        .count()
    )
    assert all(sum(row[-3:]) == pytest.approx(1) for row in predictions)


def test_metrics_for_known_confusion_matrix():
    matrix = [[12, 5, 18], [4, 23, 4], [16, 5, 9]]
    cells = {
        (actual, predicted): n
        for actual, counts in zip(labels.BUCKETS, matrix)
        for predicted, n in zip(labels.BUCKETS, counts)
    }
    confusion = Confusion(Counter(cells))
    report = {
        label: scores
        for label, *scores in confusion.report(with_balanced_accuracy=True)
    }
    expected = {
        "Loss": [0.3750, 0.3429, 0.3582, 35],
        "Neutral": [0.6970, 0.7419, 0.7188, 31],
        "Profit": [0.2903, 0.3000, 0.2951, 30],
        "macro avg": [0.4541, 0.4616, 0.4573, 96],
        "weighted avg": [0.4525, 0.4583, 0.4549, 96],
        "accuracy": [0.4583, 0.4583, 0.4583, 96],
        "balanced accuracy": [0.4616, 0.4616, 0.4616, 96],
    }
    assert report == {
        label: pytest.approx(scores, abs=1e-4) for label, scores in expected.items()
    }
    assert confusion.matrix(labels.BUCKETS) == matrix


def test_undefined_metrics_are_zero():
    confusion = Confusion(Counter({("Loss", "Loss"): 1, ("Profit", "Neutral"): 1}))
    assert confusion.per_bucket()[1:] == [
        ("Neutral", 0, 0, 0, 0),
        ("Profit", 0, 0, 0, 1),
    ]
    assert confusion.balanced_accuracy() == 0.5
    assert Confusion(Counter()).report() == []
