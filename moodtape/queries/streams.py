"""Streaming jobs backfilled from stored tables. Each returns its final output table."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.queries import datasets
from moodtape.queries.predictions import train_and_save_forest
from moodtape.storage.workspace import new_output_folder
from moodtape.streaming import account_days, fills, late_index
from moodtape.streaming.runner import Feed


def stream_complete_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append complete fills with sentiment, win flag and leverage proxy as they arrive."""
    return fills.stream_complete_fills(spark, *_prepare_stream_job(spark, data_dir))


def stream_late_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer fills until their day's sentiment arrives, and return released and pending fills."""
    fills_path, sentiment_path = datasets.table_paths(data_dir, "fills", "sentiment")
    feeds = Feed.replay(spark, fills_path), Feed.replay(
        spark, sentiment_path, batches=2
    )
    return late_index.stream_late_index(
        spark, *feeds, new_output_folder(spark, "stream")
    )


def stream_sentiment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update performance metrics per sentiment class as fills arrive."""
    return fills.stream_sentiment_performance(
        spark, *_prepare_stream_job(spark, data_dir)
    )


def stream_daily_long_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily fill counts and buy-to-sell ratios, updating them as late fills arrive."""
    return fills.stream_daily_long_short(spark, *_prepare_stream_job(spark, data_dir))


def stream_account_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each account's running statistics as fills arrive."""
    return fills.stream_account_scorecard(spark, *_prepare_stream_job(spark, data_dir))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete and duplicate rows per trading day as fills arrive."""
    feed = Feed.replay(spark, datasets.path(data_dir, "fills"))
    return fills.stream_quality_monitor(spark, feed, new_output_folder(spark, "stream"))


def stream_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update account-day features and their targets as rows arrive."""
    feed = Feed.replay(spark, datasets.path(data_dir, "handoff"))
    return account_days.stream_daily_features(
        spark, feed, new_output_folder(spark, "stream")
    )


def stream_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each account's next-day forecast with a saved random forest as its rows arrive."""
    output_dir = new_output_folder(spark, "stream")
    model_path = train_and_save_forest(spark, data_dir, output_dir)
    feed = Feed.replay(spark, datasets.path(data_dir, "handoff"))
    return account_days.stream_forecasts(spark, feed, model_path, output_dir)


def _prepare_stream_job(spark: SparkSession, data_dir: str) -> tuple[Feed, str, str]:
    fills_path, sentiment_path = datasets.table_paths(data_dir, "fills", "sentiment")
    return (
        Feed.replay(spark, fills_path),
        sentiment_path,
        new_output_folder(spark, "stream"),
    )
