"""Batch scoring jobs that apply a saved model to new data without refitting."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.ml.classifier import Forest
from moodtape.ml.clustering import Clustering
from moodtape.operators import features, labels
from moodtape.operators.cleaning import clean_fills
from moodtape.operators.enrichment import build_complete_fills
from moodtape.sources.inputs import read_fills, read_handoff, read_sentiment
from moodtape.sources.outputs import OutputFolder
from moodtape.storage.workspace import frees_scratch


@frees_scratch
def run_forecast(
    spark: SparkSession, model: str, handoff: str, output: str
) -> DataFrame:
    """Forecast each account's next day from its latest one. Writes and returns ``forecasts``.

    ``model`` is the path to the ``classifier`` folder written by the model job.
    """
    forest = Forest.load(spark, model)
    account_days = features.aggregate_account_days(
        clean_fills(read_handoff(spark, handoff))
    )
    with OutputFolder(spark, output).rewriting() as folder:
        return folder.write_csv("forecasts", forest.forecast(account_days))


@frees_scratch
def run_archetype_assignment(
    spark: SparkSession, model: str, fills: str, sentiment: str, output: str
) -> DataFrame:
    """Assign archetypes to the accounts in raw fills. Writes and returns ``assigned_archetypes``.

    ``model`` is the path to the ``clustering`` folder written by the model job. Profiles do not
    depend on segments or buckets, so they are built directly from the complete fills.
    """
    clustering = Clustering.load(spark, model)
    complete_fills = build_complete_fills(
        read_fills(spark, fills), read_sentiment(spark, sentiment)
    )
    clustered = clustering.assign(
        features.build_account_profiles(labels.build_profile_inputs(complete_fills))
    )
    z_scores = (scaling.z_score() for scaling in clustering.scalings)
    assignments = clustered.select(
        "account", *z_scores, "cluster", "distance", "archetype"
    )
    with OutputFolder(spark, output).rewriting() as folder:
        return folder.write_csv("assigned_archetypes", assignments)
