"""Jobs that prepare labelled account-days for model training."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import labels
from moodtape.operators.enrichment import build_complete_fills
from moodtape.operators.features import DAY_KEY
from moodtape.operators.segments import attach_segments
from moodtape.plans.model_reports import ALL_DAYS
from moodtape.plans.study import ENRICHED_FILLS
from moodtape.sources.inputs import read_fills, read_handoff, read_sentiment
from moodtape.sources.outputs import OutputFolder
from moodtape.storage import files
from moodtape.storage.workspace import frees_scratch

TRAINING_SET = "training_set"

# Completion marker: written after the enriched table, and removed as soon as an overwrite starts.
_ENRICHED_INPUTS_FILE = f"{ENRICHED_FILLS}/_inputs.json"


@frees_scratch
def run_training_set(
    spark: SparkSession, fills: str, sentiment: str, output: str
) -> DataFrame:
    """Build and return labelled account-days with a train/test split from raw fills and sentiment.

    The first stage writes the enriched fills and the second reads them back. If a run is interrupted
    between stages and the inputs are unchanged, the next run resumes from the second stage.
    """
    output_folder = OutputFolder(spark, output)
    input_signatures = [
        files.get_file_signature(spark, location) for location in (fills, sentiment)
    ]
    can_resume = (
        output_folder.is_unfinished()
        and output_folder.has(_ENRICHED_INPUTS_FILE)
        and output_folder.read_json(_ENRICHED_INPUTS_FILE) == input_signatures
    )
    with output_folder.rewriting() as folder:
        if not can_resume:
            complete_fills = build_complete_fills(
                read_fills(spark, fills), read_sentiment(spark, sentiment)
            )
            folder.write_table(ENRICHED_FILLS, attach_segments(complete_fills))
            files.publish_json(
                spark, folder.path(_ENRICHED_INPUTS_FILE), input_signatures
            )
        labelled = labels.labelled_days(
            labels.bucketed_days(folder.read_table(ENRICHED_FILLS))
        )
        return folder.write_table(
            TRAINING_SET, labels.time_split(labelled).drop("split_date")
        )


@frees_scratch
def run_bucket_export(spark: SparkSession, handoff: str, output: str) -> DataFrame:
    """Write and return all account-days with profit buckets, as CSV sorted by account and date."""
    bucketed = labels.bucketed_days(read_handoff(spark, handoff))
    with OutputFolder(spark, output).rewriting() as folder:
        return folder.write_csv(ALL_DAYS.name, bucketed.orderBy(*DAY_KEY))
