"""Behavioural features at account-day and account grain.

Fills are aggregated to account-days before any window function is applied, so each account's window
partition has at most one row per calendar day, regardless of its trading volume.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from moodtape.functions.measures import sample_stddev_sql
from moodtape.operators.ranking import latest_per_key

DAY_KEY = ["account", "trade_date"]

# Each daily categorical feature is the mode of its source column over that day's fills.
DAY_CATEGORY_SOURCES = {
    "market_regime": "classification",
    "leverage_bucket": "leverage_group",
    "frequency_bucket": "freq_group",
    "consistency_bucket": "consistency_group",
}
TARGETS = {"next_day_realized_pnl": "realized_pnl", "next_day_trades": "trades_count"}

# The ten account profile features, as SQL aggregates over the account's labelled days.
PROFILE_FEATURES = {
    "active_days": "count(*)",
    "avg_daily_trades": "avg(trades_count)",
    "avg_daily_volume": "avg(total_volume_usd)",
    "avg_daily_pnl": "avg(realized_pnl)",
    "pnl_volatility": sample_stddev_sql("realized_pnl"),
    "avg_win_rate": "avg(win_rate)",
    "avg_leverage": "avg(mean_leverage_proxy)",
    "avg_coin_diversity": "avg(unique_coins)",
    "avg_buy_ratio": "avg(buy_ratio)",
    "avg_fear_greed": "avg(fear_greed_value)",
}


def account_window() -> WindowSpec:
    """Return a window partitioned by account and ordered by trade date."""
    return Window.partitionBy("account").orderBy("trade_date")


def aggregate_account_days(cleaned_fills: DataFrame) -> DataFrame:
    """Aggregate the output of ``cleaning.clean_fills`` to one feature row per account and day.

    Supports streaming input. All features come from a single aggregation with a map-side combine.
    Each day's aggregation state holds only distinct coins and labels, so its size is bounded by
    their cardinality rather than by the number of fills.
    """
    size, pnl = F.abs("size_usd"), F.col("closed_pnl")
    # A fill without a trade id is not counted as a trade, but can still count as a buy.
    n_trades = F.count("trade_id")
    n_buys = F.count_if(F.col("side") == "BUY")
    zero = F.lit(0.0)
    return cleaned_fills.groupBy(*DAY_KEY).agg(
        n_trades.alias("trades_count"),
        F.size(F.collect_set("coin")).cast("bigint").alias("unique_coins"),
        F.coalesce(F.sum(size), zero).alias("total_volume_usd"),
        F.avg(size).alias("avg_trade_size_usd"),
        F.coalesce(F.sum(pnl), zero).alias("realized_pnl"),
        F.avg(pnl).alias("mean_trade_pnl"),
        F.coalesce(F.sum("fee"), zero).alias("total_fees"),
        F.avg("leverage_proxy").alias("mean_leverage_proxy"),
        F.max("leverage_proxy").alias("max_leverage_proxy"),
        F.avg("win_num").alias("win_rate"),
        F.avg("index_value").alias("fear_greed_value"),
        n_buys.alias("buy_count"),
        (n_trades - n_buys).alias("sell_count"),
        F.coalesce(F.try_divide(n_buys, n_trades), zero).alias("buy_ratio"),
        *(
            F.mode(source, deterministic=True).alias(name)
            for name, source in DAY_CATEGORY_SOURCES.items()
        ),
    )


def with_next_day_targets(daily_df: DataFrame) -> DataFrame:
    """Add the PnL and trade count of the account's next active day, regardless of the date gap."""
    window = account_window()
    return daily_df.withColumns(
        {name: F.lead(source).over(window) for name, source in TARGETS.items()}
    )


def daily_features(cleaned_fills: DataFrame) -> DataFrame:
    """``account_days`` with their next-day targets, which are null on an account's last day."""
    return with_next_day_targets(aggregate_account_days(cleaned_fills))


def history_features() -> dict[str, Column]:
    """Return lag and rolling-window features over account-days, with no look-ahead."""
    window = account_window()
    range_window = Window.partitionBy("account").orderBy(F.unix_date("trade_date"))
    window_7d = range_window.rangeBetween(-6, 0)
    window_30d = range_window.rangeBetween(-29, 0)
    return {
        "previous_pnl": F.lag("realized_pnl").over(window),
        "previous_trades": F.lag("trades_count").over(window),
        "days_since_previous": F.datediff(
            "trade_date", F.lag("trade_date").over(window)
        ),
        "pnl_sum_7d": F.sum("realized_pnl").over(window_7d),
        "trades_sum_7d": F.sum("trades_count").over(window_7d),
        "active_days_30d": F.count("*").over(window_30d),
        "pnl_mean_30d": F.avg("realized_pnl").over(window_30d),
        "pnl_std_30d": F.stddev_samp("realized_pnl").over(window_30d),
        "win_rate_30d": F.avg("win_rate").over(window_30d),
    }


def build_rolling_features(daily_df: DataFrame) -> DataFrame:
    """Return the key columns and ``history_features`` for each account-day."""
    feature_columns = history_features()
    return daily_df.withColumns(feature_columns).select(*DAY_KEY, *feature_columns)


def get_latest_records(daily_df: DataFrame) -> DataFrame:
    """Return the latest record for each account."""
    return latest_per_key(daily_df, ["account"], ["trade_date"])


def get_latest_account_days(daily_df: DataFrame) -> DataFrame:
    """Return each account's latest day with its last labelled date (the previous active day)."""
    window = account_window()
    adjacent_dates = {
        "last_labelled_date": F.lag("trade_date").over(window),
        "next_date": F.lead("trade_date").over(window),
    }
    latest_df = daily_df.withColumns(adjacent_dates).filter(F.col("next_date").isNull())
    return latest_df.select(
        *DAY_KEY, "trades_count", "realized_pnl", "last_labelled_date"
    )


def profile_aggregates() -> list[Column]:
    """Return ``PROFILE_FEATURES`` as aliased aggregate expressions, with nulls coalesced to 0."""
    return [
        F.expr(f"coalesce({sql}, 0)").alias(name)
        for name, sql in PROFILE_FEATURES.items()
    ]


def build_account_profiles(labelled_days: DataFrame) -> DataFrame:
    """Aggregate each account's labelled days into ``PROFILE_FEATURES``, weighting days equally."""
    return labelled_days.groupBy("account").agg(*profile_aggregates())
