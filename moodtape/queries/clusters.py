"""Queries for behavioural account clusters and the rule-based segments used for comparison."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.ml import comparisons
from moodtape.ml.clustering import Clustering, Sweep
from moodtape.operators import archetypes, features
from moodtape.plans import model_reports, modelling, scoring
from moodtape.queries import datasets
from moodtape.storage.workspace import materialize, new_output_folder


def cluster_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts, save the result, and return each account's cluster and archetype."""
    output = new_output_folder(spark, "clustering")
    return modelling.run_clustering(spark, datasets.path(data_dir, "handoff"), output)


def kmeans_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cluster assignments for each candidate k, using the best of 20 initializations."""
    return Sweep.fit(_load_account_profiles(spark, data_dir)).assignments()


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silhouette score for each candidate k, with the best one flagged."""
    return Sweep.fit(_load_account_profiles(spark, data_dir)).candidate_table()


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean feature values and archetype of each fitted cluster."""
    profiles = _load_account_profiles(spark, data_dir)
    return archetypes.describe_groups(
        Clustering.fit(profiles).assign(profiles), "cluster"
    )


def assign_saved_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a clustering on the handoff table, then reload it to score accounts in fills."""
    output = new_output_folder(spark, "archetype-assignment")
    model_path = f"{output}/{model_reports.CLUSTERING_MODEL}"
    Clustering.fit(_load_account_profiles(spark, data_dir)).save(spark, model_path)
    input_paths = datasets.table_paths(data_dir, "fills", "sentiment")
    return scoring.run_archetype_assignment(spark, model_path, *input_paths, output)


def archetype_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return account transitions between archetypes when the clustering is refitted quarterly."""
    return comparisons.archetype_changes(
        datasets.load_days_for_profiling(spark, data_dir)
    )


def segment_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rule-based segments and assign archetypes using the same logic as clusters."""
    profiles = archetypes.build_segmented_profiles(
        datasets.load_days_for_profiling(spark, data_dir)
    )
    return archetypes.describe_groups(profiles, "segment")


def segment_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's exact silhouette score for its rule-based segment."""
    return comparisons.segment_silhouettes(
        datasets.load_days_for_profiling(spark, data_dir)
    )


def _load_account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        features.build_account_profiles(
            datasets.load_days_for_profiling(spark, data_dir)
        )
    )
