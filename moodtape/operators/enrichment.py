"""Enrich fills with the daily fear/greed index.

Every report in the sentiment study is built on *complete fills*: fills joined to the index by date,
with no missing values on either side. Rows are not deduplicated, so a date that appears twice in
the index doubles its fills; ``quality.join_loss_by_day`` shows where this fan-out occurs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.functions.measures import is_win, leverage_proxy
from moodtape.functions.parsing import parse_date, parse_day_of_time, parse_timestamp
from moodtape.functions.values import finite_or_null, floating_columns, is_complete_row
from moodtape.operators.joins import join_lookup


def trading_day() -> Column:
    """Return a stored fill's date as ``date_only``, or null if its timestamp is unparseable."""
    return parse_day_of_time(F.col("timestamp_ist")).alias("date_only")


def with_fill_dates(fills: DataFrame) -> DataFrame:
    """Return fills with their timestamp as ``trade_ts`` and its wall-clock date as ``date_only``.

    Stored fills have a string timestamp in ``timestamp_ist``; ingested fills already have it typed.
    """
    if "timestamp_ist" not in fills.columns:
        return fills.withColumn("date_only", F.col("trade_ts").cast("date"))
    trade_ts = parse_timestamp(F.col("timestamp_ist")).alias("trade_ts")
    columns = (trade_ts if name == "timestamp_ist" else name for name in fills.columns)
    return fills.select(*columns, trading_day())


def with_index_date(sentiment: DataFrame) -> DataFrame:
    """Parse ``index_date`` as a date if needed. Unparseable values become null."""
    if dict(sentiment.dtypes)["index_date"] == "date":
        return sentiment
    return sentiment.withColumn("index_date", parse_date(F.col("index_date")))


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null."""
    return df.withColumns(
        {name: finite_or_null(F.col(name)) for name in floating_columns(df)}
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null, NaN or infinite value in any column."""
    return df.filter(is_complete_row(df))


def join_sentiment(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Left join fills to the sentiment index by date, replacing non-finite values with null."""
    return nullify_non_finite(_join_on_day(fills, with_index_date(sentiment), "left"))


def build_complete_fills(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Return complete fills with ``win`` and ``leverage_proxy``. ``fills`` may be a stream."""
    # Filtering before the join gives the same result and lets the filters push down to the scans.
    valid_sentiment = drop_incomplete(with_index_date(sentiment))
    return with_fill_metrics(
        _join_on_day(drop_incomplete(fills), valid_sentiment, "inner")
    )


def with_fill_metrics(fills: DataFrame) -> DataFrame:
    """Add each fill's ``win`` flag and ``leverage_proxy``."""
    return fills.withColumns(
        {
            "win": is_win(F.col("closed_pnl")),
            "leverage_proxy": leverage_proxy(
                F.col("size_usd"), F.col("start_position")
            ),
        }
    )


def filter_losing_fills(complete_fills: DataFrame) -> DataFrame:
    """Return the fills that realized a loss."""
    return complete_fills.filter(F.col("closed_pnl") < 0)


def _join_on_day(fills: DataFrame, sentiment: DataFrame, how: str) -> DataFrame:
    lookup = sentiment.dropna(subset="index_date").withColumn(
        "date_only", F.col("index_date")
    )
    return join_lookup(with_fill_dates(fills), lookup, ["date_only"], how)
