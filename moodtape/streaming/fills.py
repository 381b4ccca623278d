"""Streaming jobs over raw fills. Each returns its output table once the feed is fully processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.functions.values import is_complete_row, row_fingerprint
from moodtape.operators import reports
from moodtape.operators.enrichment import build_complete_fills, trading_day
from moodtape.operators.joins import join_lookup
from moodtape.sources.inputs import read_sentiment
from moodtape.sources.tables import KeyedTable
from moodtape.streaming.runner import Feed

_QUALITY_SCHEMA = (
    "date_only date, n_rows bigint, n_incomplete bigint, n_duplicates bigint"
)


def stream_complete_fills(
    spark: SparkSession, feed: Feed, sentiment: str, output: str
) -> DataFrame:
    """Append complete fills to a table, enriched with sentiment, win flag and leverage proxy."""
    complete_df = _stream_complete_fills(spark, feed, sentiment)
    table_path = f"{output}/complete_fills"
    feed.append_to(complete_df, output, table_path)
    return spark.read.schema(complete_df.schema).parquet(table_path)


def stream_sentiment_performance(
    spark: SparkSession, feed: Feed, sentiment: str, output: str
) -> DataFrame:
    """Overwrite the performance metrics per sentiment class after every micro-batch."""
    performance_df = reports.performance_by_sentiment(
        _stream_complete_fills(spark, feed, sentiment)
    )
    table = KeyedTable.of(
        performance_df, f"{output}/performance_by_sentiment", ["classification"]
    )
    feed.for_each_batch(performance_df, output, "complete", table.replace)
    return table.read()


def stream_daily_long_short(
    spark: SparkSession, feed: Feed, sentiment: str, output: str
) -> DataFrame:
    """Upsert each day's fill count and buy-to-sell ratio; late-arriving fills update past days."""
    daily_df = reports.daily_long_short(_stream_complete_fills(spark, feed, sentiment))
    table = KeyedTable.of(daily_df, f"{output}/daily_long_short", ["date_only"])
    feed.for_each_batch(daily_df, output, "update", table.upsert)
    return table.read()


def stream_account_scorecard(
    spark: SparkSession, feed: Feed, sentiment: str, output: str
) -> DataFrame:
    """Upsert running statistics per account after every micro-batch."""
    scorecard_df = reports.account_scorecard(
        _stream_complete_fills(spark, feed, sentiment)
    )
    table = KeyedTable.of(scorecard_df, f"{output}/account_scorecard", ["account"])
    feed.for_each_batch(scorecard_df, output, "update", table.upsert)
    return table.read()


def stream_quality_monitor(spark: SparkSession, feed: Feed, output: str) -> DataFrame:
    """Publish total, incomplete and duplicate row counts per trading day.

    A single aggregation tracks daily totals and the first and last batch of each distinct row.
    Unlike ``dropDuplicates``, it partially aggregates before the shuffle, so a heavily duplicated
    row does not cause skew.
    """
    fills_df = feed.read(spark, schemas.FILLS)
    fingerprint = row_fingerprint(fills_df)
    row_key = ["date_only", *fingerprint]
    # In a stream, current_timestamp identifies the batch: it is fixed per batch, even on retry.
    batch_ts = F.current_timestamp()
    extra_cols = {
        "date_only": trading_day(),
        "is_whole": is_complete_row(fills_df),
        "batch": batch_ts,
    }
    running_counts_df = (
        fills_df.withColumns(extra_cols | fingerprint)
        .groupingSets([row_key, ["date_only"]], *row_key)
        .agg(
            (F.grouping_id() > 0).alias("is_day"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
            F.count("*").alias("n_rows"),
            F.count_if(~F.col("is_whole")).alias("n_incomplete"),
        )
    )
    empty_df = spark.createDataFrame([], _QUALITY_SCHEMA)
    table = KeyedTable.of(empty_df, f"{output}/quality_by_day", ["date_only"])

    def upsert_daily_counts(updates_df: DataFrame) -> None:
        table.upsert(_get_updated_daily_counts(updates_df, table.read()))

    feed.for_each_batch(running_counts_df, output, "update", upsert_daily_counts)
    return table.read()


def _stream_complete_fills(
    spark: SparkSession, feed: Feed, sentiment: str
) -> DataFrame:
    return build_complete_fills(
        feed.read(spark, schemas.FILLS), read_sentiment(spark, sentiment)
    )


def _get_updated_daily_counts(
    updates_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Return counts for days that gained rows. All but a row's first occurrence are duplicates."""
    is_day = F.col("is_day")
    totals_df = updates_df.groupBy("date_only").agg(
        F.max(F.when(is_day, F.col("n_rows"))).alias("n_rows"),
        F.max(F.when(is_day, F.col("n_incomplete"))).alias("n_incomplete"),
        F.count_if(~is_day & F.col("is_new")).alias("n_new"),
    )
    previous_df = published_df.selectExpr(
        "date_only", "n_rows AS old_rows", "n_duplicates AS old_repeats"
    )
    daily_df = join_lookup(totals_df, previous_df, ["date_only"], "left").fillna(0)
    # Retries are idempotent: days whose totals are already published are filtered out.
    return daily_df.filter("n_rows > old_rows").selectExpr(
        "date_only",
        "n_rows",
        "n_incomplete",
        "old_repeats + n_rows - old_rows - n_new AS n_duplicates",
    )
