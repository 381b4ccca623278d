"""Queries that upsert corrected fills and sentiment index revisions, and report their impact."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import revisions, segments
from moodtape.operators.enrichment import build_complete_fills
from moodtape.plans import corrections
from moodtape.queries import datasets
from moodtape.session import run_concurrently
from moodtape.storage.workspace import new_output_folder


def upsert_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected fills and return the updated table."""
    input_paths = datasets.table_paths(data_dir, "fills", "fill_updates")
    return corrections.run_fill_merge(
        spark, *input_paths, new_output_folder(spark, "store")
    )


def upsert_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a newer sentiment index download and return the updated table."""
    input_paths = datasets.table_paths(data_dir, "sentiment", "sentiment_lines")
    return corrections.run_sentiment_merge(
        spark, *input_paths, new_output_folder(spark, "store")
    )


def refresh_daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections in batches to the affected days and return the updated daily PnL table."""
    input_paths = datasets.table_paths(data_dir, "fills", "fill_updates", "sentiment")
    return corrections.run_daily_pnl_refresh(
        spark, *input_paths, new_output_folder(spark, "store")
    )


def restate_sentiment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare performance per sentiment class before and after the index revision."""
    sentiment_updates = datasets.load_sentiment_export(spark, data_dir).rows()
    return revisions.restated_performance(
        *datasets.load_study_inputs(spark, data_dir), sentiment_updates
    )


def segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account segment labels that change after corrections are merged."""
    fills, sentiment = datasets.load_study_inputs(spark, data_dir)
    corrected_fills = revisions.apply_fill_updates(
        fills, datasets.fill_updates(spark, data_dir)
    )

    def build_segments(fills_df: DataFrame) -> DataFrame:
        return segments.account_segments(build_complete_fills(fills_df, sentiment))

    old_segments, new_segments = run_concurrently(
        spark,
        [partial(build_segments, fills), partial(build_segments, corrected_fills)],
    )
    return segments.segment_changes(old_segments, new_segments)
