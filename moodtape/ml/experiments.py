"""Classifier experiments: tuning, feature importance, challenger models and backtesting."""

import datetime as dt
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.ml.classifier import (
    PREDICTION,
    BoostedTrees,
    BoostingSettings,
    Forest,
    ForestSettings,
    TrainingSet,
    get_train_test_sets,
)
from moodtape.ml.evaluation import Confusion
from moodtape.ml.partitioning import spread
from moodtape.operators import features, labels
from moodtape.operators.ranking import add_global_row_number
from moodtape.session import run_concurrently
from moodtape.storage.workspace import materialize, create_small_dataframe

# Exclude account tags from the backtest: they may leak future information.
_POINT_IN_TIME_CATEGORIES = ("market_regime",)

# While one forest's data is being prepared or scored, another can keep the executors busy.
_MAX_CONCURRENT_FORESTS = 2
# Keep tasks small: permutation importance scores each test row about fifty times.
_IMPORTANCE_TASK_ROWS = 3_500

_TUNING_SCHEMA = (
    "max_depth int, min_leaf_rows int, fit_rows bigint, validation_rows bigint, "
    "validation_split_date date, balanced_accuracy double, is_best boolean"
)
_IMPORTANCE_SCHEMA = (
    "feature string, test_rows bigint, balanced_accuracy double, shuffled_accuracy double, "
    "importance double, place int"
)
_BACKTEST_SCHEMA = (
    "quarter_start date, train_rows bigint, test_rows bigint, low_threshold double, "
    "high_threshold double, accuracy double, balanced_accuracy double"
)


def tune_forest(
    train_df: DataFrame,
    depths: Sequence[int] = (5, 10),
    leaf_sizes: Sequence[int] = (2, 20),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Grid search depth and leaf size, validating on the last 20% of the training days.

    The best result is flagged; ties prefer shallower trees, then larger leaves. One forest is
    trained per leaf size at the maximum depth and truncated to evaluate the smaller depths.
    """
    split_df = labels.time_split(train_df)
    fit_df, validation_df = get_train_test_sets(split_df)
    train_set = TrainingSet.prepare(fit_df)
    split_summary = labels.summarize_split(split_df).first()

    def run_trial(forest: Forest, max_depth: int) -> dict:
        predictions_df = forest.cut_to(max_depth).predict_test_days(validation_df)
        return {
            "max_depth": max_depth,
            "min_leaf_rows": forest.settings.min_leaf_rows,
            "fit_rows": split_summary.train_rows,
            "validation_rows": split_summary.test_rows,
            "validation_split_date": split_summary.split_date,
            "balanced_accuracy": Confusion.of(predictions_df).balanced_accuracy(),
        }

    fit_jobs = [
        partial(
            Forest.fit,
            train_set,
            replace(settings, max_depth=max(depths), min_leaf_rows=size),
        )
        for size in sorted(leaf_sizes, reverse=True)
    ]
    forests = run_concurrently(train_df.sparkSession, fit_jobs, _MAX_CONCURRENT_FORESTS)
    trials = [
        partial(run_trial, forest, depth)
        for depth in sorted(depths)
        for forest in forests
    ]
    results = run_concurrently(train_df.sparkSession, trials)
    best = max(results, key=lambda result: result["balanced_accuracy"])
    rows = ({**result, "is_best": result is best} for result in results)
    return create_small_dataframe(train_df.sparkSession, rows, _TUNING_SCHEMA)


def feature_importance(
    split_df: DataFrame,
    settings: ForestSettings = ForestSettings(),
    n_permutations: int = 3,
) -> DataFrame:
    """How much balanced accuracy the forest loses on the test days when one input is shuffled.

    The test rows are put in a random ring, and each takes that input from the row a few places on.
    Every input is shuffled in the same ways, and all variants are scored in one pass.
    """
    train_df, test_df = get_train_test_sets(split_df)
    forest = Forest.fit(TrainingSet.prepare(train_df), settings)
    input_cols = [*labels.NUMERIC_INPUTS, *labels.CATEGORICAL_INPUTS]
    random_order = [
        F.xxhash64(*features.DAY_KEY, F.lit(settings.seed)),
        *features.DAY_KEY,
    ]
    indexed_df = add_global_row_number(test_df, random_order)
    n_rows = test_df.count()
    offsets = F.explode(F.sequence(F.lit(0), F.lit(n_permutations - 1)))
    shifted_df = indexed_df.withColumn("step", offsets).select(
        F.expr(f"(place + step) % {n_rows} + 1 AS place"),
        F.struct(*input_cols).alias("donor"),
    )
    permuted_feature = F.col("feature")
    variants_df = (
        spread(
            indexed_df.join(shifted_df, "place"),
            ["place"],
            n_rows,
            _IMPORTANCE_TASK_ROWS,
        )
        .withColumn("feature", F.explode(F.lit([*input_cols, None])))
        .withColumns(
            {
                c: F.when(permuted_feature == c, F.col("donor")[c]).otherwise(F.col(c))
                for c in input_cols
            }
        )
    )
    label_cols = [labels.LABEL, PREDICTION]
    counts_df = (
        forest.score(variants_df, ["feature", labels.LABEL])
        .groupBy("feature", *label_cols)
        .count()
    )
    counts_by_feature = defaultdict(Counter)
    for feature, actual, predicted, n_pairs in counts_df.collect():
        counts_by_feature[feature][actual, predicted] = n_pairs
    accuracy = {
        feature: Confusion(counts).balanced_accuracy()
        for feature, counts in counts_by_feature.items()
    }
    baseline = accuracy.pop(None)
    ranked = sorted(
        input_cols, key=lambda feature: (accuracy[feature] - baseline, feature)
    )
    rows = (
        {
            "feature": feature,
            "test_rows": n_rows,
            "balanced_accuracy": baseline,
            "shuffled_accuracy": accuracy[feature],
            "importance": baseline - accuracy[feature],
            "place": rank,
        }
        for rank, feature in enumerate(ranked, start=1)
    )
    return create_small_dataframe(split_df.sparkSession, rows, _IMPORTANCE_SCHEMA)


def predict_with_boosting(
    split_df: DataFrame, settings: BoostingSettings = BoostingSettings()
) -> DataFrame:
    """Train boosted trees on the same rows and features as the forest and predict the test set."""
    train_df, test_df = get_train_test_sets(split_df)
    return BoostedTrees.fit(TrainingSet.prepare(train_df), settings).predict_test_days(
        test_df
    )


def predict_with_history(
    daily_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Train a forest with ``features.history_features`` added and predict the test set."""
    history_cols = features.history_features()
    numeric_cols = [*labels.NUMERIC_INPUTS, *history_cols]
    bucketed_df = labels.with_buckets(materialize(daily_df.withColumns(history_cols)))
    labelled_df = labels.prepare_model_inputs(
        labels.drop_missing_target(bucketed_df), numeric_cols
    )
    train_df, test_df = get_train_test_sets(labels.time_split(labelled_df))
    return Forest.fit(
        TrainingSet.prepare(train_df, numeric_cols), settings
    ).predict_test_days(test_df)


def walk_forward_backtest(
    daily_df: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Evaluate each quarter using thresholds, preprocessing and a forest fitted on earlier data.

    To avoid leakage, a row is used for training only once its label is known, which is on the
    account's next active day.
    """
    outcome_date = F.lead("trade_date").over(features.account_window())
    quarter_cols = {
        "quarter": F.trunc("trade_date", "quarter"),
        "outcome_quarter": F.trunc(outcome_date, "quarter"),
    }
    inputs_df = materialize(
        labels.prepare_model_inputs(
            labels.drop_missing_target(daily_df.withColumns(quarter_cols))
        )
    )
    counts = inputs_df.groupBy(*quarter_cols).count().collect()

    def get_split_sizes(start: dt.date) -> dict[str, int]:
        return {
            "train_rows": sum(
                n for _, outcome_quarter, n in counts if outcome_quarter < start
            ),
            "test_rows": sum(n for quarter, _, n in counts if quarter == start),
        }

    def backtest_quarter(start: dt.date) -> dict:
        is_label_known = F.col("outcome_quarter") < start
        low, high = labels.compute_bucket_thresholds(inputs_df.filter(is_label_known))
        bucketed_df = labels.with_buckets(inputs_df, (low, high))
        train_set = TrainingSet.prepare(
            bucketed_df.filter(is_label_known), categorical=_POINT_IN_TIME_CATEGORIES
        )
        test_df = bucketed_df.filter(F.col("quarter") == start)
        confusion = Confusion.of(
            Forest.fit(train_set, settings).predict_test_days(test_df)
        )
        return {
            "quarter_start": start,
            **get_split_sizes(start),
            "low_threshold": low,
            "high_threshold": high,
            "accuracy": confusion.accuracy(),
            "balanced_accuracy": confusion.balanced_accuracy(),
        }

    quarters = sorted({row.quarter for row in counts})
    backtests = [
        partial(backtest_quarter, q)
        for q in quarters
        if get_split_sizes(q)["train_rows"]
    ]
    results = run_concurrently(
        daily_df.sparkSession, backtests, _MAX_CONCURRENT_FORESTS
    )
    return create_small_dataframe(daily_df.sparkSession, results, _BACKTEST_SCHEMA)
