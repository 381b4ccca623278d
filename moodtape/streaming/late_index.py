"""Join a stream of fills to a sentiment index stream, regardless of which side arrives first.

Spark's stream-stream join would keep every fill in state indefinitely and send all fills for a day
to one task. Instead, fills are buffered in a table partitioned by period. A new index record scans
only the partition containing its date, and the skew-aware batch join splits high-volume days.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.operators import enrichment
from moodtape.operators.joins import join_lookup
from moodtape.sources.tables import DayTable, collect_distinct_days
from moodtape.storage.workspace import materialize, create_small_dataframe
from moodtape.streaming.runner import Feed


def stream_late_index(
    spark: SparkSession,
    feed: Feed,
    index_feed: Feed,
    output: str,
    period: str = "month",
) -> DataFrame:
    """Buffer incoming fills until their date has an index record, then append them to ``released``.

    Each additional index record for a date emits its fills again. Rows with a missing value or an
    unparseable date are dropped. Returns both released and held fills, with a ``status`` column.
    """

    def get_or_create_table(
        name: str, schema_df: DataFrame, date_col: str, granularity: str
    ) -> DayTable:
        table = DayTable(spark, f"{output}/{name}")
        if not table.version():
            table.create(schema_df, date_col, granularity, batch=-1)
        return table

    empty_fills_df = _get_valid_fills(
        create_small_dataframe(spark, [], schemas.to_ddl(schemas.FILLS))
    )
    empty_index_df = _get_valid_index_records(
        create_small_dataframe(spark, [], schemas.to_ddl(schemas.SENTIMENT))
    )
    empty_joined_df = enrichment.build_complete_fills(empty_fills_df, empty_index_df)
    fills_table = get_or_create_table("fills", empty_fills_df, "date_only", period)
    index_table = get_or_create_table("readings", empty_index_df, "index_date", "year")
    released_table = get_or_create_table(
        "released", empty_joined_df, "date_only", period
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        new_fills_df = materialized_df.filter("fill IS NOT NULL").select("fill.*")
        new_index_df = materialized_df.filter("reading IS NOT NULL").select("reading.*")
        # Each table records its last committed batch ID, so retries are idempotent. Write the
        # joined rows first, while the other two tables still contain only earlier batches.
        if released_table.commit()["batch"] < batch_id:
            buffered_df = fills_table.read(
                collect_distinct_days(new_index_df.select("index_date"))
            )
            new_matches_df = enrichment.build_complete_fills(
                new_fills_df, index_table.read().union(new_index_df)
            )
            late_matches_df = enrichment.build_complete_fills(buffered_df, new_index_df)
            released_table.append(new_matches_df.union(late_matches_df), batch=batch_id)
        for table, df in ((fills_table, new_fills_df), (index_table, new_index_df)):
            if table.commit()["batch"] < batch_id:
                table.append(df, batch=batch_id)

    fill_stream = _get_valid_fills(feed.read(spark, schemas.FILLS))
    index_stream = _get_valid_index_records(index_feed.read(spark, schemas.SENTIMENT))
    combined_stream = fill_stream.select(F.struct("*").alias("fill")).unionByName(
        index_stream.select(F.struct("*").alias("reading")), allowMissingColumns=True
    )
    feed.for_each_numbered_batch(combined_stream, output, "append", process_batch)

    index_dates_df = index_table.read().select(F.col("index_date").alias("date_only"))
    unmatched_df = join_lookup(
        fills_table.read(), index_dates_df, ["date_only"], "left_anti"
    )
    held_df = enrichment.with_fill_metrics(unmatched_df)
    return (
        released_table.read()
        .withColumn("status", F.lit("released"))
        .unionByName(
            held_df.withColumn("status", F.lit("held")), allowMissingColumns=True
        )
    )


def _get_valid_fills(fills_df: DataFrame) -> DataFrame:
    return enrichment.with_fill_dates(enrichment.drop_incomplete(fills_df)).dropna(
        subset="date_only"
    )


def _get_valid_index_records(sentiment_df: DataFrame) -> DataFrame:
    return enrichment.drop_incomplete(enrichment.with_index_date(sentiment_df))
