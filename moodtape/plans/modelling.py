"""Model job that reads the hand-off table and writes two models, six reports and their metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.ml import classifier
from moodtape.ml.classifier import Forest, ForestSettings, TrainingSet
from moodtape.ml.clustering import Clustering
from moodtape.ml.evaluation import Confusion
from moodtape.ml.kmeans import KMeansSettings
from moodtape.operators import features, labels
from moodtape.operators.archetypes import describe_groups
from moodtape.operators.views import rank_by_recency
from moodtape.plans import model_reports
from moodtape.session import run_concurrently
from moodtape.sources.inputs import read_handoff
from moodtape.sources.outputs import OutputFolder, OutputWriter
from moodtape.storage.workspace import (
    frees_scratch,
    materialize,
    create_small_dataframe,
)


@frees_scratch
def run_model_job(
    spark: SparkSession,
    handoff: str,
    output: str,
    forest_settings: ForestSettings = ForestSettings(),
    kmeans_settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Train the classifier, cluster the accounts, and write both models with all reports.

    ``handoff`` is a Parquet or CSV path. Returns one row of summary metrics from ``metrics.json``.
    A rerun overwrites all outputs.
    """
    handoff_df = read_handoff(spark, handoff)
    with OutputFolder(spark, output).rewriting() as folder:
        return write_model_outputs(handoff_df, folder, forest_settings, kmeans_settings)


def write_model_outputs(
    handoff: DataFrame,
    folder: OutputWriter,
    forest_settings: ForestSettings,
    kmeans_settings: KMeansSettings,
) -> DataFrame:
    """Run the steps of ``run_model_job`` using an already open output writer."""
    spark = folder.spark
    bucketed = labels.bucketed_days(handoff)
    labelled = labels.labelled_days(bucketed)
    split = labels.time_split(labelled)
    train, _ = classifier.get_train_test_sets(split)
    daily_reports = {
        model_reports.ALL_DAYS.name: bucketed.orderBy(*features.DAY_KEY),
        model_reports.LABELLED_DAYS.name: labelled.orderBy(*features.DAY_KEY),
    }

    def train_and_evaluate() -> tuple[list[str], Confusion]:
        forest = Forest.fit(TrainingSet.prepare(train), forest_settings)
        save = partial(
            forest.save, spark, folder.target(model_reports.CLASSIFIER_MODEL)
        )
        predict = partial(_write_predictions, forest, split, folder)
        _, confusion = run_concurrently(spark, [save, predict])
        return forest.buckets, confusion

    (buckets, confusion), clustering, split_summary, _ = run_concurrently(
        spark,
        [
            train_and_evaluate,
            partial(_cluster_accounts, labelled, folder, kmeans_settings),
            labels.summarize_split(split).first,
            partial(folder.write_csvs, daily_reports),
        ],
    )
    summary = {
        **split_summary.asDict(),
        "accuracy": confusion.accuracy(),
        "balanced_accuracy": confusion.balanced_accuracy(),
        "confusion_labels": buckets,
        "confusion_matrix": confusion.matrix(buckets),
        "best_k": clustering.best_k,
        "silhouette_scores": clustering.silhouette_scores,
    }
    details = {
        "split_date": split_summary.split_date.isoformat(),
        "silhouette_tolerance": clustering.silhouette_tolerance,
        "silhouettes_estimated": clustering.silhouettes_estimated,
        "class_report": [row._asdict() for row in confusion.report()],
    }
    folder.write_json(model_reports.METRICS, summary | details)
    return create_small_dataframe(spark, [summary], model_reports.METRICS_SCHEMA)


@frees_scratch
def run_classifier(
    spark: SparkSession,
    handoff: str,
    output: str,
    settings: ForestSettings = ForestSettings(),
    save_model: bool = True,
) -> DataFrame:
    """Train only the classifier, optionally save it, and write and return its test predictions."""
    labelled = labels.labelled_days(labels.bucketed_days(read_handoff(spark, handoff)))
    train, test = classifier.get_train_test_sets(labels.time_split(labelled))
    forest = Forest.fit(TrainingSet.prepare(train), settings)
    with OutputFolder(spark, output).rewriting() as folder:
        report_name = model_reports.TEST_PREDICTIONS.name
        tasks = [lambda: folder.write_csv(report_name, forest.predict_test_days(test))]
        if save_model:
            tasks.append(
                lambda: forest.save(
                    spark, folder.target(model_reports.CLASSIFIER_MODEL)
                )
            )
        return run_concurrently(spark, tasks)[0]


@frees_scratch
def run_clustering(
    spark: SparkSession,
    handoff: str,
    output: str,
    settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Run only the clustering, write its model and both reports, and return account archetypes."""
    with OutputFolder(spark, output).rewriting() as folder:
        _cluster_accounts(
            labels.build_profile_inputs(read_handoff(spark, handoff)), folder, settings
        )
    return model_reports.ACCOUNT_ARCHETYPES.read(folder)


def _write_predictions(
    forest: Forest, split: DataFrame, folder: OutputWriter
) -> Confusion:
    """Score the test set and each account's latest day in one pass, and write both reports."""
    is_latest = F.lead("trade_date").over(features.account_window()).isNull()
    scoring_input = split.withColumn("is_latest", is_latest).filter(
        "is_latest OR NOT is_train"
    )
    passthrough_columns = [
        *classifier.FORECAST_INPUTS,
        labels.LABEL,
        labels.TARGET,
        "is_train",
        "is_latest",
    ]
    scored = materialize(forest.score(scoring_input, passthrough_columns))
    test = scored.filter("NOT is_train").select(*classifier.TEST_PREDICTION_COLUMNS)
    latest = rank_by_recency(classifier.to_forecast(scored.filter("is_latest")))
    folder.write_csvs(
        {
            model_reports.TEST_PREDICTIONS.name: test,
            model_reports.LATEST_PREDICTIONS.name: latest,
        }
    )
    return Confusion.of(test)


def _cluster_accounts(
    labelled: DataFrame, folder: OutputWriter, settings: KMeansSettings
) -> Clustering:
    profiles = materialize(features.build_account_profiles(labelled))
    clustering = Clustering.fit(profiles, settings)
    clustering.save(folder.spark, folder.target(model_reports.CLUSTERING_MODEL))
    accounts = clustering.assign(profiles).drop("distance")
    folder.write_csvs(
        {
            model_reports.ACCOUNT_ARCHETYPES.name: accounts,
            model_reports.CLUSTER_PROFILES.name: describe_groups(accounts, "cluster"),
        }
    )
    return clustering
