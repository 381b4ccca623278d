"""Streaming jobs over the model job's input. Each returns its table once the feed is exhausted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.ml.classifier import FORECAST_SCHEMA, Forest
from moodtape.operators import features
from moodtape.operators.cleaning import clean_fills
from moodtape.operators.ranking import latest_per_key
from moodtape.sources.tables import KeyedTable
from moodtape.storage.workspace import materialize
from moodtape.streaming.runner import Feed


def stream_daily_features(
    spark: SparkSession, feed: Feed, output: str, buckets: int = 16
) -> DataFrame:
    """Maintain the account-day features, populating targets once the next active day arrives.

    The table is hash-bucketed by account. Each micro-batch reads only the buckets containing its
    accounts, so set ``buckets`` well above the number of accounts per batch.
    """
    days_df = _stream_account_days(spark, feed)
    template_df = days_df.withColumns(
        {name: F.col(src) for name, src in features.TARGETS.items()}
    )
    location = f"{output}/daily_features"
    table = KeyedTable.of(template_df, location, features.DAY_KEY, buckets=buckets)

    def upsert_batch(batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df)
        table.upsert(
            _recompute_affected_targets(updates_df, table.read_matching(updates_df))
        )

    feed.for_each_batch(days_df, output, "update", upsert_batch)
    return table.read()


def stream_forecasts(
    spark: SparkSession, feed: Feed, model: str, output: str
) -> DataFrame:
    """Maintain a next-day forecast for each account using the saved classifier ``model``.

    Late-arriving data for an earlier day never overwrites a forecast based on a later day.
    """
    forest = Forest.load(spark, model)
    empty_df = spark.createDataFrame([], FORECAST_SCHEMA)
    table = KeyedTable.of(empty_df, f"{output}/forecasts", ["account"], ["trade_date"])

    def upsert_batch(batch_df: DataFrame) -> None:
        # A backfill updates an account's entire history, but only the latest day is scored.
        table.upsert(
            forest.forecast(materialize(features.get_latest_records(batch_df)))
        )

    feed.for_each_batch(
        _stream_account_days(spark, feed), output, "update", upsert_batch
    )
    return table.read()


def _stream_account_days(spark: SparkSession, feed: Feed) -> DataFrame:
    return features.aggregate_account_days(
        clean_fills(feed.read(spark, schemas.HANDOFF))
    )


def _recompute_affected_targets(
    updates_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return each updated day and its preceding active day with recomputed targets."""
    features_df = existing_df.drop(*features.TARGETS)
    combined_df = features_df.withColumn("is_changed", F.lit(False)).unionByName(
        updates_df.withColumn("is_changed", F.lit(True))
    )
    # Repartition by account so deduplication and the target windows share one shuffle.
    days_df = latest_per_key(
        combined_df.repartition("account"), features.DAY_KEY, ["is_changed"]
    )
    precedes_change = F.lead("is_changed").over(features.account_window())
    labeled_df = features.with_next_day_targets(
        days_df.withColumn("precedes_change", precedes_change)
    )
    return labeled_df.filter("is_changed OR precedes_change").select(
        *existing_df.columns
    )
