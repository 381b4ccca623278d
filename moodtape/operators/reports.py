"""Reports for the sentiment study. Each takes the output of ``enrichment.build_complete_fills``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtape.functions.measures import long_short_ratio, metric_aggregates
from moodtape.operators.quantiles import Quantile, exact_quantiles
from moodtape.operators.ranking import get_top_n, preview, add_global_row_number
from moodtape.storage.workspace import materialize

# The index classes in each sentiment group.
SENTIMENT_GROUPS = {
    "fear": ("Fear", "Extreme Fear"),
    "greed": ("Greed", "Extreme Greed"),
}

# The columns of a complete fill that the grouped reports use.
REPORT_COLUMNS = (
    "account",
    "date_only",
    "classification",
    "side",
    "size_usd",
    "closed_pnl",
    "win",
    "leverage_proxy",
)


def performance_by_sentiment(complete: DataFrame) -> DataFrame:
    """Compute PnL, win rate, losses, trade size and sides per sentiment class, weighted by fill."""
    return complete.groupBy("classification").agg(
        *metric_aggregates(
            "n_trades", "total_pnl", "mean_pnl", "win_rate", "mean_loss", "worst_loss"
        ),
        *metric_aggregates("avg_size_usd", "buy_count", "sell_count"),
    )


def sides_by_sentiment(complete: DataFrame) -> DataFrame:
    """Count fills per sentiment class and raw side value, with 0 for pairs that never occur.

    Only the set of classes is collected in a single task, and its size is bounded by the index.
    """
    counts = materialize(
        complete.groupBy("classification", "side").agg(*metric_aggregates("n_trades"))
    )
    classes = counts.agg(F.collect_set("classification")).scalar()
    counts_by_class = F.map_from_entries(
        F.collect_list(F.struct("classification", "n_trades"))
    )
    return (
        counts.groupBy("side")
        .agg(counts_by_class.alias("per_class"))
        .withColumn("classes", classes)
        .withColumn("classification", F.explode("classes"))
        .selectExpr(
            "classification",
            "side",
            "coalesce(per_class[classification], 0) AS n_trades",
        )
    )


def daily_pnl(complete: DataFrame) -> DataFrame:
    """Compute realized PnL before fees per account and active day."""
    daily = complete.groupBy("account", "date_only").agg(
        *metric_aggregates("total_pnl", "n_trades")
    )
    return daily.withColumnRenamed("total_pnl", "pnl")


def account_scorecard(complete: DataFrame) -> DataFrame:
    """Compute trade count, PnL, win rate, trade size, leverage and PnL volatility per account."""
    return complete.groupBy("account").agg(
        *metric_aggregates(
            "n_trades",
            "total_pnl",
            "win_rate",
            "avg_size_usd",
            "avg_leverage",
            "pnl_std",
        )
    )


def top_win_rates(complete: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` accounts with the highest win rate, with no minimum fill count."""
    win_rates = account_scorecard(complete).select("account", "win_rate", "n_trades")
    return get_top_n(win_rates, [F.desc("win_rate"), "account"], n)


def activity_ranking(complete: DataFrame) -> DataFrame:
    """Rank all accounts by fill count, in descending order."""
    counts = account_scorecard(complete).select("account", "n_trades")
    return add_global_row_number(counts, [F.desc("n_trades"), "account"])


def daily_long_short(complete: DataFrame) -> DataFrame:
    """Compute the fill count and buy/sell ratio per day."""
    daily = complete.groupBy("date_only").agg(
        *metric_aggregates("n_trades", "buy_count", "sell_count")
    )
    ratio = long_short_ratio(F.col("buy_count"), F.col("sell_count"))
    return daily.withColumnRenamed("n_trades", "num_trades").withColumn("ratio", ratio)


def daily_behaviour_by_sentiment(complete: DataFrame) -> DataFrame:
    """Compute trading frequency, leverage, trade size and long/short bias per sentiment class.

    Frequency is normalized per day and per account-day, because some classes span many more days.
    """
    fills = materialize(complete.select(*REPORT_COLUMNS).drop("closed_pnl", "win"))
    medians = exact_quantiles(
        fills, {"median_size_usd": Quantile("size_usd")}, ["classification"]
    )
    daily = fills.groupBy("classification", "date_only").agg(
        *metric_aggregates("n_trades", "buy_count", "sell_count"),
        F.count_distinct("account").alias("n_accounts"),
        F.sum("leverage_proxy").alias("leverage_sum"),
        F.count("leverage_proxy").alias("leverage_count"),
    )
    class_stats = daily.groupBy("classification").agg(
        F.count("*").alias("n_days"),
        F.sum("n_accounts").alias("n_account_days"),
        F.avg("n_trades").alias("trades_per_day"),
        (F.sum("n_trades") / F.sum("n_accounts")).alias("trades_per_account_day"),
        F.try_divide(F.sum("leverage_sum"), F.sum("leverage_count")).alias(
            "avg_leverage"
        ),
        long_short_ratio(F.sum("buy_count"), F.sum("sell_count")).alias(
            "long_short_ratio"
        ),
    )
    *leading_cols, ratio_col = class_stats.columns
    return class_stats.join(medians, "classification").select(
        *leading_cols, "median_size_usd", ratio_col
    )


def fear_greed_by_account(complete: DataFrame) -> DataFrame:
    """Compare each account's performance and trade size between fear days and greed days."""
    in_group = {
        group: F.col("classification").isin(*classes)
        for group, classes in SENTIMENT_GROUPS.items()
    }
    metric_inputs = {
        "mean_pnl": F.col("closed_pnl"),
        "win_rate": F.col("win").cast("int"),
        "avg_size_usd": F.col("size_usd"),
    }
    counts = [
        F.count_if(in_group[group]).alias(f"{group}_trades")
        for group in SENTIMENT_GROUPS
    ]
    means = [
        F.avg(F.when(in_group[group], value)).alias(f"{group}_{name}")
        for name, value in metric_inputs.items()
        for group in SENTIMENT_GROUPS
    ]
    fear_greed_fills = complete.filter(in_group["fear"] | in_group["greed"])
    return fear_greed_fills.groupBy("account").agg(*counts, *means)


def account_drawdowns(complete: DataFrame) -> DataFrame:
    """Compute each account's maximum drawdown in end-of-day balance and its worst single loss.

    The balance starts at 0. The windows run over one row per active day, not individual fills.
    """
    daily = complete.groupBy("account", "date_only").agg(
        *metric_aggregates("total_pnl", "worst_loss")
    )
    running_window = Window.partitionBy("account").orderBy("date_only")
    peak = F.greatest(F.max("balance").over(running_window), F.lit(0.0))
    return (
        daily.withColumn("balance", F.sum("total_pnl").over(running_window))
        .withColumn("fall", peak - F.col("balance"))
        .groupBy("account")
        .agg(
            F.count("*").alias("active_days"),
            F.min("worst_loss").alias("worst_loss"),
            F.sum("total_pnl").alias("total_pnl"),
            F.max("fall").alias("max_drawdown"),
        )
    )


def preview_fills(complete: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` earliest and ``n`` latest fills, with their leverage proxy."""
    order_by = [
        "trade_ts",
        "trade_id",
        "account",
        "classification",
        "size_usd",
        "start_position",
    ]
    return preview(complete.select(*order_by, "leverage_proxy"), order_by, n)
