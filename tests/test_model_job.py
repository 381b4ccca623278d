"""Tests for the model job's outputs and the dashboard built from them."""

import json
import shutil

import pytest

from moodtape import schemas
from moodtape.errors import MissingOutputError, UnusableInputError
from moodtape.ml.classifier import PROBABILITIES, Forest, ForestSettings
from moodtape.ml.clustering import Clustering
from moodtape.operators import views
from moodtape.operators.features import DAY_KEY, PROFILE_FEATURES
from moodtape.plans import model_reports, modelling
from moodtape.plans.dashboard import load_reports, run_dashboard_refresh
from moodtape.plans.end_to_end import run_end_to_end
from moodtape.plans.modelling import run_model_job
from moodtape.plans.scoring import run_forecast
from moodtape.queries import datasets, model_inputs_sql
from moodtape.sources.outputs import OutputFolder
from tests.helpers import (
    SimulatedStop,
    assert_same_rows,
    handoff_row,
    run_sql,
    inject_failure,
    write_parquet,
)

SMALL_FOREST = ForestSettings(trees=10, max_depth=4)


@pytest.fixture(scope="module")
def folder(spark, awkward_dir, tmp_path_factory):
    """Run the model job on a CSV file, then overwrite its outputs using the edge-case tables."""
    root = tmp_path_factory.mktemp("model")
    lines = [
        f"w{n},2024-03-{day:02d},{n * day},junk"
        for n in range(4)
        for day in range(1, 8)
    ]
    (root / "handoff.csv").write_text(
        "\n".join(["Account,date,Closed PnL,Closed PnL", *lines])
    )
    for handoff_path in (
        str(root / "handoff.csv"),
        datasets.path(awkward_dir, "handoff"),
    ):
        run_model_job(spark, handoff_path, str(root / "reports"), SMALL_FOREST)
    return OutputFolder(spark, str(root / "reports"))


@pytest.fixture(scope="module")
def reports(spark, folder):
    return load_reports(spark, folder.location)


def test_daily_reports_match_reference_sql(folder, reports, awkward_dir):
    all_days_df = model_reports.ALL_DAYS.read(folder)
    assert_same_rows(
        all_days_df, run_sql(awkward_dir, model_inputs_sql.PROFITABILITY_BUCKETS)[1]
    )
    assert_same_rows(
        reports["daily"], run_sql(awkward_dir, model_inputs_sql.LABELLED_FEATURES)[1]
    )


def test_metrics_match_reports(folder, reports):
    metrics = folder.read_json(model_reports.METRICS)
    predictions_df = reports["preds"]
    n_correct = predictions_df.filter("profitability_bucket = predicted_bucket").count()
    assert (
        metrics["test_rows"]
        == predictions_df.count()
        == sum(map(sum, metrics["confusion_matrix"]))
    )
    assert metrics["accuracy"] == pytest.approx(n_correct / metrics["test_rows"])
    assert (metrics["silhouette_tolerance"], metrics["silhouettes_estimated"]) == (
        0.01,
        False,
    )
    assert metrics["best_k"] == reports["profiles"].count()
    assert [row["label"] for row in metrics["class_report"]][:3] == metrics[
        "confusion_labels"
    ]
    n_days = reports["archetypes"].groupBy().sum("active_days").first()[0]
    assert (
        metrics["train_rows"] + metrics["test_rows"]
        == reports["daily"].count()
        == n_days
    )


def test_saved_models_reproduce_reports(spark, folder, reports):
    forest = Forest.load(spark, folder.path(model_reports.CLASSIFIER_MODEL))
    assert_same_rows(forest.forecast(reports["daily"]), reports["latest"].drop("place"))
    test_df = reports["daily"].join(reports["preds"], DAY_KEY, "left_semi")
    assert_same_rows(forest.predict_test_days(test_df), reports["preds"])
    clustering = Clustering.load(spark, folder.path(model_reports.CLUSTERING_MODEL))
    profiles_df = reports["archetypes"].select("account", *PROFILE_FEATURES)
    assert_same_rows(
        clustering.assign(profiles_df).drop("distance"), reports["archetypes"]
    )


@pytest.mark.parametrize(
    "accounts", [None, [], ["busy", "wallet-00", "nobody"]], ids=str
)
def test_dashboard_shows_selected_accounts(spark, folder, reports, tmp_path, accounts):
    run_dashboard_refresh(spark, folder.location, str(tmp_path), accounts)
    n_accounts = 5 if accounts is None else 2 if accounts else reports["latest"].count()

    def read_view(name):
        return spark.read.csv(
            str(tmp_path / name), header=True, multiLine=True, escape='"'
        )

    assert read_view("accounts/selection_summary").first().n_accounts == str(n_accounts)
    assert read_view("accounts/latest_probabilities").count() == n_accounts * len(
        PROBABILITIES
    )
    assert read_view("model/confusion_matrix").count() == 9
    assert (
        read_view("clusters/cluster_members").count() == reports["archetypes"].count()
    )
    selection = json.loads((tmp_path / "accounts" / "selection.json").read_text())
    assert len(selection) == (5 if accounts is None else len(accounts))


def test_select_accounts_handles_large_selection(reports, either_method):
    selected_accounts = ["busy", "busy", *(f"absent-{i}" for i in range(2_000))]
    daily_df = reports["daily"]
    assert_same_rows(
        views.select_accounts(daily_df, selected_accounts),
        daily_df.filter("account = 'busy'"),
    )


def test_error_lists_all_missing_reports(spark, reports, tmp_path):
    with OutputFolder(spark, str(tmp_path)).rewriting() as folder:
        folder.write_csv("cluster_profiles", reports["profiles"])
    with pytest.raises(MissingOutputError) as exc_info:
        run_dashboard_refresh(spark, str(tmp_path), str(tmp_path / "views"))
    missing_reports = [
        path.rpartition("/")[2] for path in str(exc_info.value).split(", ")
    ]
    assert missing_reports == [
        "labelled_days",
        "test_predictions",
        "latest_predictions",
        "account_archetypes",
        "metrics.json",
    ]


@pytest.mark.parametrize(
    ("n_accounts", "n_days", "complaint"),
    [
        (5, 1, "next-day target"),
        (5, 2, "no rows to test on"),
        (2, 9, "at least 3 accounts"),
    ],
)
def test_insufficient_data_raises_descriptive_error(
    spark, tmp_path, n_accounts, n_days, complaint
):
    rows = [
        handoff_row(account=str(account), index_date=f"2024-03-0{day + 1}")
        for account in range(n_accounts)
        for day in range(n_days)
    ]
    handoff_path = write_parquet(tmp_path / "handoff.parquet", rows, schemas.HANDOFF)
    with pytest.raises(UnusableInputError, match=complaint):
        run_model_job(spark, handoff_path, str(tmp_path / "reports"), SMALL_FOREST)


def test_load_reports_rejects_stale_reports_after_interrupted_run(
    spark, folder, awkward_dir, tmp_path, monkeypatch
):
    output_dir = str(shutil.copytree(folder.location, tmp_path / "reports"))
    handoff_path = datasets.path(awkward_dir, "handoff")
    model_path = folder.path("classifier")
    run_forecast(spark, model_path, handoff_path, output_dir)
    assert load_reports(spark, output_dir)

    inject_failure(monkeypatch, Forest, "fit")
    inject_failure(monkeypatch, Clustering, "fit")
    with pytest.raises(SimulatedStop):
        run_model_job(spark, handoff_path, output_dir, SMALL_FOREST)
    later_jobs = [
        lambda: run_forecast(spark, model_path, handoff_path, output_dir),
        lambda: modelling.run_classifier(spark, handoff_path, output_dir, SMALL_FOREST),
        lambda: modelling.run_clustering(spark, handoff_path, output_dir),
    ]
    stale_reports = [
        "labelled_days",
        "labelled_days, latest_predictions, account_archetypes, cluster_profiles, metrics.json",
        "labelled_days, test_predictions, latest_predictions, metrics.json",
    ]
    for job, names in zip(later_jobs, stale_reports):
        job()
        with pytest.raises(MissingOutputError, match=f"stopped run: {names}$"):
            load_reports(spark, output_dir)


def test_end_to_end_run_preserves_edge_case_rows(spark, awkward_dir, tmp_path):
    input_paths = datasets.table_paths(awkward_dir, "fills", "sentiment")
    accounts_df = run_end_to_end(spark, *input_paths, str(tmp_path), SMALL_FOREST)
    columns, rows = run_sql(awkward_dir, model_inputs_sql.TRAINING_SET)
    saved_reports = load_reports(spark, str(tmp_path))
    assert_same_rows(
        saved_reports["daily"].select(columns[:-1]), [row[:-1] for row in rows]
    )
    common_columns = [
        name for name in accounts_df.columns if name in saved_reports["latest"].columns
    ]
    assert_same_rows(
        accounts_df.select(common_columns),
        saved_reports["latest"].select(common_columns),
    )
    assert accounts_df.count() == len({row[0] for row in rows})
