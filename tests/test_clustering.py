"""Tests for k-means, silhouette scores and archetype labels, using points with known results."""

import datetime as dt

import numpy as np
import pyarrow as pa
import pytest

from moodtape import schemas
from moodtape.errors import MissingOutputError, UnusableInputError
from moodtape.ml import kernels, kmeans
from moodtape.ml.clustering import Clustering, Sweep
from moodtape.ml.comparisons import archetype_changes
from moodtape.ml.kmeans import KMeansSettings
from moodtape.operators import labels
from moodtape.operators.archetypes import assign_archetypes
from moodtape.operators.features import PROFILE_FEATURES
from moodtape.storage.workspace import materialize
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    df_from_dicts,
    handoff_row,
    get_physical_plan,
    df_from_tuples,
)


def make_profiles_df(spark, points):
    schema = ", ".join(
        ["account string", *(f"{name} double" for name in PROFILE_FEATURES)]
    )
    return df_from_tuples(
        spark, schema, [(f"{n:05d}", *point) for n, point in enumerate(points)]
    )


def make_cluster_members_df(spark, points, clusters):
    rows = [
        (0, f"{n:05d}", int(c), list(p))
        for n, (p, c) in enumerate(zip(points, clusters))
    ]
    return df_from_tuples(
        spark, "grouping int, account string, cluster int, vector array<double>", rows
    )


def test_clustering_recovers_true_clusters_and_round_trips(
    spark, tmp_path, either_method
):
    rng = np.random.default_rng(1)
    true_labels = np.repeat([0, 1, 2, 3], [100, 30, 15, 5])
    centres = 20 * rng.normal(size=(4, 10))
    profiles_df = make_profiles_df(
        spark, centres[true_labels] + rng.normal(size=(150, 10))
    )
    clustering = Clustering.fit(profiles_df)
    predicted = [
        row.cluster
        for row in clustering.assign(profiles_df).orderBy("account").collect()
    ]
    assert clustering.best_k == 4 and not clustering.silhouettes_estimated
    assert list(clustering.silhouette_scores) == ["2", "3", "4", "5", "6"]
    assert set(predicted) == {0, 1, 2, 3} and len(set(zip(true_labels, predicted))) == 4
    clustering.save(spark, str(tmp_path))
    assert Clustering.load(spark, str(tmp_path)) == clustering


def test_kmeans_converges_with_low_cost_on_skewed_data(spark, either_method):
    points = np.random.default_rng(2).lognormal(sigma=1.5, size=(240, 10))
    points[::3] = points[0]
    scaled = (points - points.mean(axis=0)) / points.std(axis=0)
    assignments_pdf = (
        Sweep.fit(make_profiles_df(spark, points))
        .assignments()
        .orderBy("account")
        .toPandas()
    )
    for k, fit_pdf in assignments_pdf.groupby("k"):
        clusters = fit_pdf.cluster.to_numpy()
        distances = brute_force.distances_to_centroids(scaled, clusters)
        assert set(clusters) == set(range(k)) and len(set(clusters[::3])) == 1
        assert (distances.argmin(axis=1) == clusters).mean() >= 0.99
        assert fit_pdf.distance.to_numpy() == pytest.approx(
            distances[np.arange(240), clusters]
        )
        assert fit_pdf.cost.to_numpy() == pytest.approx((fit_pdf.distance**2).sum())
        assert fit_pdf.cost.iloc[0] <= 1.1 * brute_force.best_kmeans_cost(scaled, k)


def make_points_df(spark, points, n_partitions):
    members_df = make_cluster_members_df(spark, points, [0] * len(points))
    return materialize(members_df.select("account", "vector").repartition(n_partitions))


def test_each_start_runs_until_convergence_or_max_iterations(spark):
    values = np.random.default_rng(5).lognormal(size=(300, 3))
    points_df = make_points_df(spark, values, 5)
    settings = KMeansSettings(warm_up_rows=20)
    starts = kmeans.initialize_starts(points_df, range(2, 7), settings)
    kmeans.run_until_converged(points_df, starts, KMeansSettings(max_iterations=3))
    assert {start.iterations for start in starts if not start.converged} == {3}
    kmeans.run_until_converged(points_df, starts, settings)
    assert len(starts) == 100 and all(start.converged for start in starts)
    for start in starts:
        nearest = np.linalg.norm(values[:, None] - start.centres, axis=2).argmin(axis=1)
        means = [values[nearest == cluster].mean(axis=0) for cluster in range(start.k)]
        assert ((means - start.centres) ** 2).sum() <= settings.tolerance


def test_empty_cluster_is_reseeded_at_farthest_point(spark):
    points_df = make_points_df(spark, [[0.0], [1.0], [10.0], [11.0], [30.0]], 3)
    centres = np.array([[0.0], [10.0], [-500.0]])
    start = kmeans.Start(3, centres, centres)
    kmeans.run_until_converged(points_df, [start], KMeansSettings())
    assert start.converged and start.centres.tolist() == [[0.5], [10.5], [30.0]]


def test_kmeans_is_independent_of_partition_count(spark):
    values = np.random.default_rng(6).normal(size=(60, 2))
    settings = KMeansSettings(starts=2, warm_up_rows=30)
    expected, actual = (
        kmeans.fit_best_centres(make_points_df(spark, values, n), [5], settings)
        for n in (1, 7)
    )
    assert np.array(expected[5]) == pytest.approx(np.array(actual[5]))


def test_assignment_is_vectorized_and_breaks_ties_like_saved_model(spark):
    rng = np.random.default_rng(9)
    points_df = make_points_df(spark, rng.integers(4, size=(200, 10)) / 10, 3)
    centres_by_k = {k: (rng.integers(4, size=(k, 10)) / 10).tolist() for k in (2, 6)}
    assigned_df = kmeans.assign(points_df, centres_by_k)
    expected = []
    for k, centres in centres_by_k.items():
        nearest = points_df.select(
            "account", kmeans.nearest_centre(centres)["cluster"]
        ).collect()
        expected += [(account, k, cluster) for account, cluster in nearest]
    assert "zip_with" not in get_physical_plan(assigned_df)
    assert_same_rows(assigned_df.drop("vector"), expected)


def test_keeps_accounts_when_quarter_is_too_small_to_cluster(spark):
    accounts_by_month = {1: "ABCD", 4: "AB", 7: "ABCD", 10: "ABCD"}
    rows = [
        handoff_row(
            account=name,
            index_date=f"2024-{month:02}-01",
            closed_pnl=str(ord(name) ** 3),
        )
        for month, names in accounts_by_month.items()
        for name in names
    ]
    days_df = labels.build_profile_inputs(df_from_dicts(spark, rows, schemas.HANDOFF))
    changes = archetype_changes(days_df, KMeansSettings(starts=2)).collect()
    q2_changes = [
        (r.cluster, r.archetype, r.movement)
        for r in changes
        if r.quarter_start.month == 4
    ]
    assert len(changes) == 10 and q2_changes == [(None, None, "unclustered")] * 2
    q3_previous_starts = {
        row.previous_quarter_start for row in changes if row.quarter_start.month == 7
    }
    assert q3_previous_starts == {dt.date(2024, 1, 1)}
    assert (
        archetype_changes(days_df.where("account = 'A'"))
        .where("cluster IS NULL")
        .count()
        == 3
    )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    candidates_df = Sweep.fit(
        make_profiles_df(spark, np.eye(10)[[0, 0, 0, 1, 1]])
    ).candidate_table()
    assert_same_rows(
        candidates_df, [(k, 5, [3, 2], 0.0, 1.0, k == 2) for k in (2, 3, 4)]
    )


def test_identical_profiles_form_one_cluster_without_silhouette_score(spark):
    clustering = Clustering.fit(make_profiles_df(spark, np.full((4, 10), 0.1)))
    assert (clustering.best_k, clustering.silhouette_scores) == (2, {})
    assert clustering.centres == [[0.0] * 10]


def test_clustering_requires_at_least_three_accounts(spark):
    with pytest.raises(UnusableInputError, match="at least 3 accounts; found 2"):
        Clustering.fit(make_profiles_df(spark, np.eye(10)[:2]))


def test_loading_missing_clustering_raises_with_filename(spark, tmp_path):
    with pytest.raises(MissingOutputError, match="clustering.json"):
        Clustering.load(spark, str(tmp_path))


def test_pairwise_distances_are_reused_across_groupings(monkeypatch):
    def sqrt_spy(squares, out):
        distance_counts.append(squares.size)
        return original_sqrt(squares, out=out)

    original_sqrt, distance_counts = np.sqrt, []
    members = pa.table(
        {
            "grouping": [2, 2, 2, 3, 3, 3],
            "account": ["a", "b", None] * 2,
            "cluster": [0, 0, 1, 0, 1, 1],
            "vector": [[0.0], [1.0], [5.0]] * 2,
            "weight": [1.0, 1.0, 1.0, 2.0, 3.0, 4.0],
        }
    )
    monkeypatch.setattr(np, "sqrt", sqrt_spy)
    sums = kernels.sum_distances_by_cluster(members, members.slice(0, 5)).to_pydict()
    assert sum(distance_counts) == 3 * 3
    assert sums["other"] == [0, 1] * 6
    assert sums["distance"] == pytest.approx([1, 5, 1, 4, 9, 0, 0, 3, 2, 0, 10, 12])
    assert sums["weight"] == [1, 1, 1, 1, 2, 0, 0, 3, 2, 0, 2, 3]


def test_archetype_rules_apply_in_priority_order(spark):
    schema = (
        "cluster int, avg_daily_trades double, avg_leverage double, avg_daily_pnl double, "
        "avg_win_rate double, pnl_volatility double"
    )
    stats_by_archetype = {
        "Aggressive High-Volume": (0, 50, 50, 1, 0.9, 1),
        "Consistent Winners": (1, 20, 10, 1, 0.8, 4),
        "Low-Activity Traders": (2, 10, 40, -1, 0.1, 3),
        "Volatile Opportunists": (3, 30, 20, -1, 0.2, 5),
        "Balanced Swing Traders": (4, 40, 30, -1, 0.3, 2),
    }
    archetypes_df = assign_archetypes(
        df_from_tuples(spark, schema, stats_by_archetype.values())
    )
    assert [row.archetype for row in archetypes_df.collect()] == list(
        stats_by_archetype
    )
