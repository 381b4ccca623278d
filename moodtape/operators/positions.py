"""Attribute realized PnL to the market sentiment at the time each position was opened."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtape.storage.workspace import materialize

# A fill in one of these directions closes a position and opens the opposite one.
REVERSALS = ("Long > Short", "Short > Long")

_POSITION_KEY = ["account", "coin"]
_POSITION_DAY_KEY = [*_POSITION_KEY, "date_only"]
_SECONDS_PER_HOUR = 3_600


def pnl_by_entry_sentiment(fills: DataFrame) -> DataFrame:
    """Aggregate exit count, PnL and holding time by entry sentiment, exit sentiment and stance.

    Expects complete fills. An exit is a fill with non-zero PnL. Its entry is the latest opening
    fill for the same account and coin strictly before it, by time and then trade id; ties go to
    the smallest classification. An unmatched exit has a null entry class and no holding time.
    """
    n_exits = F.sum("n_fills")
    hours_held = (F.col("second") + F.col("entry.negated_second")) / _SECONDS_PER_HOUR
    return (
        _join_exits_to_entries(_build_position_events(fills))
        .groupBy(
            F.col("entry.classification").alias("entry_classification"),
            F.col("classification").alias("exit_classification"),
            "stance",
        )
        .agg(
            n_exits.alias("n_exits"),
            F.sum("pnl").alias("total_pnl"),
            (F.sum("pnl") / n_exits).alias("mean_pnl"),
            (F.sum("n_wins") / n_exits).alias("win_rate"),
            (F.sum(hours_held * F.col("n_fills")) / n_exits).alias("mean_hours_held"),
        )
    )


def _build_position_events(fills: DataFrame) -> DataFrame:
    """Build opening and exit events, aggregating duplicates. A fill that is both gets two rows."""
    position = F.col("start_position")
    is_opening = (position == 0) | F.col("direction").isin(*REVERSALS)
    opening_flags = F.array_compact(
        F.array(F.when(is_opening, True), F.when(F.col("closed_pnl") != 0, False))
    )
    stance = F.when(position > 0, "long").when(position < 0, "short").otherwise("flat")
    # Unlike timestampdiff, subtraction ignores daylight saving time in the session time zone.
    epoch_seconds = F.expr(
        "CAST(trade_ts - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS BIGINT)"
    )
    event_cols = {
        "second": epoch_seconds,
        "stance": stance,
        "is_opening": F.explode(opening_flags),
    }
    return materialize(
        fills.withColumns(event_cols)
        .groupBy(*_POSITION_DAY_KEY, "trade_id", "classification", *event_cols)
        .agg(
            F.count("*").alias("n_fills"),
            F.sum("closed_pnl").alias("pnl"),
            F.count_if("win").alias("n_wins"),
        )
    )


def _join_exits_to_entries(events: DataFrame) -> DataFrame:
    """As-of join exits to entries in two stages, partitioning events by day to limit skew.

    A window over each position's days finds the latest opening before each day. That opening is
    added as the day's first event, and an intraday window then matches each exit to its entry.
    """
    # The minimum of these structs is the latest opening, with ties going to the smallest class.
    opening_sort_key = F.struct(
        (-F.col("second")).alias("negated_second"),
        F.bitwise_not("trade_id").alias("inverted_id"),
        "classification",
    )
    keyed_events = events.withColumn(
        "opening", F.when(F.col("is_opening"), opening_sort_key)
    )
    position_window = Window.partitionBy(*_POSITION_KEY).orderBy("date_only")
    prior_days_window = position_window.rowsBetween(Window.unboundedPreceding, -1)
    prior_openings = (
        keyed_events.groupBy(*_POSITION_DAY_KEY)
        .agg(F.min("opening").alias("opening"))
        .withColumn("opening", F.min("opening").over(prior_days_window))
    )
    # An exit sorts before openings with the same time and trade id, so they cannot be its entry.
    intraday_window = Window.partitionBy(*_POSITION_DAY_KEY).orderBy(
        "second", "trade_id", "is_opening"
    )
    timeline = keyed_events.unionByName(prior_openings, allowMissingColumns=True)
    return timeline.withColumn("entry", F.min("opening").over(intraday_window)).filter(
        "NOT is_opening"
    )
