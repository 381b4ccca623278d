"""Ingestion and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import enrichment, quality
from moodtape.plans import ingestion
from moodtape.queries import datasets
from moodtape.storage.workspace import new_output_folder


def ingest_fill_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports of fills with varying headers into one typed table."""
    output = new_output_folder(spark, "fill-ingestion")
    return ingestion.run_fill_ingestion(
        spark, datasets.path(data_dir, "fill_lines"), output
    )


def ingest_sentiment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV exports of the daily sentiment index into one typed table."""
    lines_path = datasets.path(data_dir, "sentiment_lines")
    output = new_output_folder(spark, "sentiment-ingestion")
    return ingestion.run_sentiment_ingestion(spark, lines_path, output)


def unique_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export's headers to unique column names so that duplicate headers are not lost."""
    return datasets.load_fill_export(spark, data_dir).columns()


def audit_fill_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report loaded, rejected and incomplete line counts and missing headers for each export."""
    return datasets.load_fill_export(spark, data_dir).audit()


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the schema, shape and missing values of both inputs, before and after the join."""
    return quality.profile_inputs(*datasets.load_study_inputs(spark, data_dir))


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in both inputs."""
    return quality.duplicate_counts(*datasets.load_study_inputs(spark, data_dir))


def date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date coverage of each input."""
    return quality.date_coverage(*datasets.load_study_inputs(spark, data_dir))


def join_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join fills to the sentiment index by trading day, leaving nulls where unmatched."""
    return enrichment.join_sentiment(*datasets.load_study_inputs(spark, data_dir))


def join_loss_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many fills the study drops or duplicates per trading day, and why."""
    return quality.join_loss_by_day(*datasets.load_study_inputs(spark, data_dir))


def validate_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fills that fail validation, with one flag per data quality rule."""
    output = new_output_folder(spark, "validation")
    quarantined = ingestion.run_validation(
        spark, datasets.path(data_dir, "fills"), output
    )
    return quarantined.select(
        "trade_id", "account", "timestamp_ist", *quality.FILL_QUALITY_FLAGS
    )
