"""Loaders for the input tables in a data directory and the derived tables common to many queries."""

from pyspark.sql import DataFrame, SparkSession

from moodtape import schemas
from moodtape.operators import enrichment, features, labels
from moodtape.operators.cleaning import clean_fills
from moodtape.operators.exports import ParsedExport
from moodtape.sources import inputs


def path(data_dir: str, table: str) -> str:
    """Return the Parquet path of a table in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def table_paths(data_dir: str, *tables: str) -> list[str]:
    """Return the Parquet paths of the given tables in ``data_dir``."""
    return [path(data_dir, table) for table in tables]


def fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw fills table."""
    return inputs.read_fills(spark, path(data_dir, "fills"))


def sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw daily sentiment index."""
    return inputs.read_sentiment(spark, path(data_dir, "sentiment"))


def load_study_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the fills and the daily sentiment index."""
    return fills(spark, data_dir), sentiment(spark, data_dir)


def fill_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batches of late-arriving and corrected fills."""
    return inputs.read_fill_updates(spark, path(data_dir, "fill_updates"))


def load_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw handoff table, the input to the model job."""
    return inputs.read_handoff(spark, path(data_dir, "handoff"))


def load_fill_export(spark: SparkSession, data_dir: str) -> ParsedExport:
    """Load and parse the raw CSV exports of fills."""
    return ParsedExport(
        inputs.read_lines(spark, path(data_dir, "fill_lines")), schemas.FILL_EXPORT
    )


def load_sentiment_export(spark: SparkSession, data_dir: str) -> ParsedExport:
    """Load and parse the raw CSV export of the sentiment index."""
    lines = inputs.read_lines(spark, path(data_dir, "sentiment_lines"))
    return ParsedExport(lines, schemas.SENTIMENT_EXPORT)


def load_complete_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the complete fills used in the study, joined with daily sentiment."""
    return enrichment.build_complete_fills(*load_study_inputs(spark, data_dir))


def load_account_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the handoff table into features per account and day, without targets."""
    return features.aggregate_account_days(clean_fills(load_handoff(spark, data_dir)))


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``account_days`` with their next-day targets."""
    return features.with_next_day_targets(load_account_days(spark, data_dir))


def load_days_for_profiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled account-days for queries that do not need the label value."""
    return labels.build_profile_inputs(load_handoff(spark, data_dir))


def labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the account-days that have a profit bucket label."""
    return labels.labelled_days(labels.bucketed_days(load_handoff(spark, data_dir)))


def load_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of ``labelled_days`` with each row flagged as train or test."""
    return labels.time_split(labelled_days(spark, data_dir))
