"""Queries that fit a model, at full size on the supplied tables.

SQL cannot state their results, so they are held to their invariants and to held-out accuracy.
"""

import datetime as dt
from functools import partial

import numpy as np
import pandas as pd
import pytest

from moodtape.ml.classifier import PROBABILITIES
from moodtape.operators.archetypes import GROUP_FEATURES
from moodtape.operators.features import DAY_KEY, PROFILE_FEATURES
from moodtape.operators.labels import BUCKETS, LABEL, TARGET
from moodtape.queries import clusters, dashboard, model_inputs_sql, predictions, streams
from tests import brute_force
from tests.helpers import assert_same_rows, run_in_parallel, run_sql_as_dicts

QUERIES = [
    predictions.walk_forward_backtest,
    predictions.tune_forest,
    predictions.model_run,
    predictions.study_to_forecasts,
    predictions.predict_profitability,
    predictions.predict_with_boosting,
    predictions.predict_with_history,
    predictions.latest_predictions,
    predictions.forecast_from_saved_model,
    predictions.forest_class_report,
    predictions.forest_confusion_matrix,
    predictions.forest_feature_importance,
    streams.stream_forecasts,
    dashboard.dashboard_refresh,
    dashboard.prediction_distribution,
    dashboard.recent_predictions,
    dashboard.latest_probabilities,
    dashboard.archetype_share,
    dashboard.cluster_members,
    clusters.cluster_accounts,
    clusters.kmeans_restarts,
    clusters.choose_cluster_count,
    clusters.cluster_profiles,
    clusters.assign_saved_archetypes,
    clusters.archetype_changes,
]
FORECAST_INPUTS = [*DAY_KEY, "realized_pnl", "trades_count"]


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    def run(query):
        return pd.DataFrame(row.asDict() for row in query(spark, sample_dir).collect())

    outcomes = run_in_parallel(
        {query.__name__: partial(run, query) for query in QUERIES}
    )
    return lambda name: outcomes[name].result()


@pytest.fixture(scope="module")
def exact(sample_dir):
    return lambda sql: pd.DataFrame(run_sql_as_dicts(sample_dir, sql))


@pytest.fixture(scope="module")
def split(exact):
    return exact(model_inputs_sql.SPLIT_DAYS)


@pytest.fixture(scope="module")
def vectors(exact):
    return exact(model_inputs_sql.SCALED_PROFILES).set_index("account")


def assert_columns_match(left, right, columns):
    assert_same_rows(
        *(side[list(columns)].itertuples(index=False) for side in (left, right))
    )


def assert_predicts_argmax(rows, column):
    probabilities = rows[PROBABILITIES].to_numpy()
    assert probabilities.min() >= 0 and probabilities.sum(axis=1) == pytest.approx(1)
    assert list(rows[column]) == [
        BUCKETS[index] for index in probabilities.argmax(axis=1)
    ]


def compute_recall_by_class(rows):
    return (rows[LABEL] == rows.predicted_bucket).groupby(rows[LABEL]).mean()


def rank_by_recency(rows):
    ordered = rows.sort_values(["trade_date", "account"], ascending=[False, True])
    return ordered.assign(place=range(1, len(rows) + 1))


def get_latest_day_per_account(days):
    return days.sort_values("trade_date").groupby("account").tail(1)


@pytest.mark.parametrize(
    "name", ["predict_profitability", "predict_with_boosting", "predict_with_history"]
)
def test_held_out_days_are_predicted_well(result, split, name):
    assert_columns_match(
        result(name), split[~split.is_train], [*DAY_KEY, LABEL, TARGET]
    )
    assert_predicts_argmax(result(name), "predicted_bucket")
    assert compute_recall_by_class(result(name)).mean() >= 0.45


def test_latest_predictions_score_the_last_labelled_day(result, split):
    latest = result("latest_predictions")
    assert_columns_match(
        latest,
        rank_by_recency(get_latest_day_per_account(split)),
        [*FORECAST_INPUTS, "place"],
    )
    assert_predicts_argmax(latest, "predicted_next_day_bucket")
    assert latest.place.is_monotonic_increasing


def test_forecasts_score_the_true_last_day(result, exact):
    forecasts = result("forecast_from_saved_model")
    assert_columns_match(
        forecasts,
        get_latest_day_per_account(exact(model_inputs_sql.DAILY_FEATURES)),
        FORECAST_INPUTS,
    )
    assert_predicts_argmax(forecasts, "predicted_next_day_bucket")
    assert_columns_match(result("stream_forecasts"), forecasts, forecasts.columns)


def test_scores_and_views_agree_with_the_predictions(result):
    predicted = result("predict_profitability")
    report = result("forest_class_report").set_index("label")
    assert list(report.recall_score[list(BUCKETS)]) == pytest.approx(
        list(compute_recall_by_class(predicted))
    )
    assert report.recall_score["weighted avg"] == pytest.approx(
        report.f1_score["accuracy"]
    )
    distribution = result("prediction_distribution").set_index("bucket")
    assert (
        distribution.n_rows.to_dict()
        == predicted.predicted_bucket.value_counts().to_dict()
    )
    assert distribution.share.sum() == pytest.approx(1)
    recent = result("recent_predictions")
    assert_columns_match(recent, rank_by_recency(predicted).head(200), recent.columns)


def test_latest_probabilities_cover_both_selections(result):
    melted = result("latest_predictions").melt(
        DAY_KEY, PROBABILITIES, "bucket", "probability"
    )
    first_five = melted[melted.account.isin(sorted(set(melted.account))[:5])]
    expected = pd.concat(
        [first_five.assign(selection="default"), melted.assign(selection="all")]
    )
    assert_columns_match(result("latest_probabilities"), expected, expected.columns)


def test_tuning_stays_within_the_training_days(result, split):
    trials = result("tune_forest")
    (cut,) = set(trials.validation_split_date)
    assert len(trials) == 4 and trials.balanced_accuracy.min() >= 0.45
    assert set(trials.fit_rows) == {(split.trade_date <= cut).sum()}
    assert set(trials.fit_rows + trials.validation_rows) == {split.is_train.sum()}
    assert list(trials.balanced_accuracy[trials.is_best]) == [
        trials.balanced_accuracy.max()
    ]


def test_the_backtest_trains_on_known_outcomes_only(result, exact):
    days = exact(model_inputs_sql.DAILY_FEATURES).sort_values("trade_date")
    days = days.assign(known_on=days.groupby("account").trade_date.shift(-1)).dropna(
        subset=TARGET
    )
    quarters = days.trade_date.map(
        lambda day: dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1)
    )
    backtest = result("walk_forward_backtest")
    assert list(backtest.quarter_start) == sorted(set(quarters))[1:]
    for row in backtest.itertuples():
        known = days[TARGET][days.known_on < row.quarter_start]
        assert row.train_rows == len(known)
        assert row.test_rows == (quarters == row.quarter_start).sum()
        thresholds = [row.low_threshold, row.high_threshold]
        assert thresholds == pytest.approx(list(known.quantile([0.33, 0.67])))
    assert backtest.balanced_accuracy.mean() >= 0.45


def test_every_fit_is_good_and_scored_right(result, vectors):
    candidates = result("choose_cluster_count").set_index("k")
    assert list(candidates.index[candidates.is_best]) == [
        candidates.silhouette.idxmax()
    ]
    assert sorted(candidates.index) == [2, 3, 4, 5, 6]
    for k, fit in result("kmeans_restarts").groupby("k"):
        points = vectors.loc[fit.account].to_numpy()
        assigned = fit.cluster.to_numpy()
        distances = brute_force.distances_to_centroids(points, assigned)
        assert len(fit) == len(vectors) and list(distances.argmin(axis=1)) == list(
            assigned
        )
        assert candidates.cost[k] == pytest.approx((distances.min(axis=1) ** 2).sum())
        assert candidates.cost[k] <= 1.05 * brute_force.best_kmeans_cost(points, k)
        assert candidates.cluster_sizes[k] == list(fit.cluster.value_counts())
        silhouette = brute_force.silhouettes(points, assigned).mean()
        assert candidates.silhouette[k] == pytest.approx(silhouette)


def test_cluster_reports_agree_with_the_accounts(result, exact):
    accounts = result("cluster_accounts")
    assert_columns_match(
        accounts,
        exact(model_inputs_sql.ACCOUNT_PROFILES),
        ["account", *PROFILE_FEATURES],
    )
    means = accounts.groupby(["cluster", "archetype"], as_index=False)[
        GROUP_FEATURES
    ].mean()
    assert_columns_match(result("cluster_profiles"), means, means.columns)
    shares = result("archetype_share").set_index("archetype")
    assert shares.trader_count.to_dict() == accounts.archetype.value_counts().to_dict()
    assert shares.n_clusters.sum() == len(means) and set(shares.total_traders) == {
        len(accounts)
    }
    ranked = accounts.sort_values(
        ["cluster", "avg_daily_pnl", "account"], ascending=[1, 0, 1]
    )
    members = result("cluster_members")
    assert_columns_match(
        members, ranked.assign(place=range(1, len(ranked) + 1)), members.columns
    )


def test_new_accounts_join_the_nearest_saved_cluster(result, exact, vectors):
    fitted = result("cluster_accounts")
    assigned = result("assign_saved_archetypes")
    centres = vectors.groupby(fitted.set_index("account").cluster).mean().to_numpy()
    distances = np.linalg.norm(
        assigned[vectors.columns].to_numpy()[:, None] - centres, axis=2
    )
    assert list(assigned.cluster) == list(distances.argmin(axis=1))
    assert assigned.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    names = dict(zip(fitted.cluster, fitted.archetype))
    assert list(assigned.archetype) == list(assigned.cluster.map(names))
    daily_pnl = (
        exact(model_inputs_sql.TRAINING_SET).groupby("account").realized_pnl.mean()
    )
    z_scores = (daily_pnl - fitted.avg_daily_pnl.mean()) / fitted.avg_daily_pnl.std(
        ddof=0
    )
    assert_same_rows(zip(assigned.account, assigned.z_avg_daily_pnl), z_scores.items())


def test_archetype_changes_follow_each_account(result, split):
    changes = result("archetype_changes").sort_values("quarter_start")
    quarters = {
        (account, day.year, (day.month - 1) // 3)
        for account, day in split[DAY_KEY].values
    }
    previous = changes.groupby("account").archetype.shift()
    assert len(changes) == len(quarters)
    assert list(changes.previous_archetype.fillna("")) == list(previous.fillna(""))
    assert list(changes.movement == "new") == list(previous.isna())
    assert list(changes.movement == "stayed") == list(previous == changes.archetype)


def test_the_model_run_sums_up_its_parts(result, split):
    (run,) = result("model_run").itertuples()
    predicted = result("predict_profitability")
    candidates = result("choose_cluster_count")
    assert (run.train_rows, run.test_rows) == (split.is_train.sum(), len(predicted))
    assert (run.split_date, run.confusion_labels) == (
        split.split_date[0],
        list(BUCKETS),
    )
    matrix = pd.crosstab(predicted[LABEL], predicted.predicted_bucket).to_numpy()
    assert run.confusion_matrix == matrix.tolist()
    cells = result("forest_confusion_matrix").pivot(index="actual", columns="predicted")
    assert cells.to_numpy().tolist() == run.confusion_matrix
    importance = result("forest_feature_importance")
    assert set(importance.balanced_accuracy) == {run.balanced_accuracy}
    assert set(importance.test_rows) == {run.test_rows}
    assert run.accuracy == pytest.approx(matrix.trace() / matrix.sum())
    assert run.balanced_accuracy == pytest.approx(
        compute_recall_by_class(predicted).mean()
    )
    assert [run.best_k] == list(candidates.k[candidates.is_best])
    scores = dict(zip(map(str, candidates.k), candidates.silhouette))
    assert run.silhouette_scores == pytest.approx(scores)


def test_the_dashboard_loads_every_report(result, split):
    def extent(days):
        return (
            len(days),
            days.account.nunique(),
            days.trade_date.min(),
            days.trade_date.max(),
        )

    loaded = {name: tuple(rest) for name, *rest in result("dashboard_refresh").values}
    assert loaded["daily"] == extent(split)
    assert loaded["preds"] == extent(split[~split.is_train])
    assert loaded["latest"] == extent(get_latest_day_per_account(split))
    assert loaded["archetypes"] == (
        split.account.nunique(),
        split.account.nunique(),
        None,
        None,
    )
    assert (loaded["profiles"][0], loaded["metrics"][0]) == (
        len(result("cluster_profiles")),
        1,
    )


def test_the_whole_project_ends_with_one_row_per_account(result, exact):
    accounts = result("study_to_forecasts")
    days = exact(model_inputs_sql.TRAINING_SET)
    assert_columns_match(
        accounts, get_latest_day_per_account(days), accounts.columns[:7]
    )
    assert_predicts_argmax(accounts, "predicted_next_day_bucket")
    assert set(accounts.test_rows) == {(~days.is_train).sum()}
    assert (
        accounts.active_days.sum() == len(days)
        and accounts.balanced_accuracy.min() >= 0.40
    )
