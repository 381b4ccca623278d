"""End-to-end pipeline from fills and the sentiment index to a per-account summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.ml.classifier import PROBABILITIES, ForestSettings
from moodtape.ml.kmeans import KMeansSettings
from moodtape.operators.enrichment import build_complete_fills
from moodtape.operators.features import DAY_KEY, get_latest_records
from moodtape.operators.labels import LABEL
from moodtape.operators.segments import attach_segments
from moodtape.plans import model_reports
from moodtape.plans.dashboard import load_reports
from moodtape.plans.modelling import write_model_outputs
from moodtape.plans.study import ENRICHED_FILLS
from moodtape.sources.inputs import read_fills, read_handoff, read_sentiment
from moodtape.sources.outputs import OutputFolder
from moodtape.storage.workspace import frees_scratch

_SEGMENT_COLUMNS = ("leverage_bucket", "frequency_bucket", "consistency_bucket")
_BEHAVIOUR_COLUMNS = ("active_days", "avg_daily_pnl", "cluster", "archetype")


@frees_scratch
def run_end_to_end(
    spark: SparkSession,
    fills: str,
    sentiment: str,
    output: str,
    forest_settings: ForestSettings = ForestSettings(),
    kmeans_settings: KMeansSettings = KMeansSettings(),
) -> DataFrame:
    """Write the hand-off table as CSV, run the model job on it and return a per-account summary.

    Both steps share one run, so a rerun overwrites all outputs and readers never see mixed runs.
    """
    complete = build_complete_fills(
        read_fills(spark, fills), read_sentiment(spark, sentiment)
    )
    with OutputFolder(spark, output).rewriting() as folder:
        folder.write_csv(ENRICHED_FILLS, attach_segments(complete))
        handoff = read_handoff(spark, folder.path(ENRICHED_FILLS))
        write_model_outputs(handoff, folder, forest_settings, kmeans_settings)
    return account_overview(spark, output)


def account_overview(spark: SparkSession, reports_path: str) -> DataFrame:
    """Join each account's latest labelled day, segments, archetype and forecast; add test metrics."""
    report_dfs = load_reports(spark, reports_path)
    metrics = OutputFolder(spark, reports_path).read_json(model_reports.METRICS)
    forecasts = report_dfs["latest"].select(
        "account", "predicted_next_day_bucket", *PROBABILITIES
    )
    return (
        get_latest_records(
            report_dfs["daily"].select(
                *DAY_KEY, "realized_pnl", LABEL, *_SEGMENT_COLUMNS
            )
        )
        .join(
            report_dfs["archetypes"].select("account", *_BEHAVIOUR_COLUMNS), "account"
        )
        .join(forecasts, "account")
        .withColumn("test_rows", F.lit(metrics["test_rows"]).cast("bigint"))
        .withColumn("balanced_accuracy", F.lit(metrics["balanced_accuracy"]))
    )
