"""Approximate queries with stated error bounds, for data where exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.ml import comparisons
from moodtape.operators import sketches
from moodtape.queries import datasets


def approx_bucket_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the two profit bucket thresholds, within a rank error of 0.0001."""
    return sketches.approx_bucket_thresholds(datasets.daily_features(spark, data_dir))


def approx_account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment accounts using approximate medians, within a rank error of 0.0001."""
    return sketches.approx_account_segments(
        datasets.load_complete_fills(spark, data_dir)
    )


def approx_loss_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail loss quantiles per sentiment class, within a rank error of 0.0001."""
    return sketches.approx_loss_quantiles(datasets.load_complete_fills(spark, data_dir))


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct accounts and orders per month and sentiment class, with totals (~1% error)."""
    return sketches.approx_active_accounts(
        datasets.load_complete_fills(spark, data_dir)
    )


def approx_busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts with more than 1% of a sentiment class's fills."""
    return sketches.approx_busiest_accounts(
        datasets.load_complete_fills(spark, data_dir)
    )


def approx_segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette score of each rule-based segment to within 0.02."""
    return comparisons.approx_segment_silhouette(
        datasets.load_days_for_profiling(spark, data_dir)
    )
