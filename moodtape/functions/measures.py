"""Fill metric definitions shared by batch and streaming jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_stddev_sql(col_name: str) -> str:
    """Return SQL for a sample standard deviation that is exactly 0 when all values are equal.

    Merging partial aggregates can otherwise leave a floating-point error of around 1e-17.
    """
    return f"stddev_samp({col_name}) * CAST(min({col_name}) < max({col_name}) AS INT)"


# Aggregates over complete fills. All use partial aggregation before the shuffle, so key skew adds
# no extra cost.
FILL_METRICS = {
    "n_trades": "count(*)",
    "total_pnl": "sum(closed_pnl)",
    "mean_pnl": "avg(closed_pnl)",
    "win_rate": "avg(CAST(win AS INT))",
    "mean_loss": "avg(closed_pnl) FILTER (WHERE closed_pnl < 0)",
    "worst_loss": "min(closed_pnl) FILTER (WHERE closed_pnl < 0)",
    "avg_size_usd": "avg(size_usd)",
    "avg_leverage": "avg(leverage_proxy)",
    "buy_count": "count_if(side = 'BUY')",
    "sell_count": "count_if(side = 'SELL')",
    "pnl_std": sample_stddev_sql("closed_pnl"),
}


def metric_aggregates(*metric_names: str) -> list[Column]:
    """Return the requested ``FILL_METRICS`` aggregates, each aliased to its metric name."""
    return [F.expr(FILL_METRICS[name]).alias(name) for name in metric_names]


def is_win(closed_pnl: Column) -> Column:
    """Return true if the fill made a profit. Breaking even is not a win."""
    return F.coalesce(closed_pnl > 0, F.lit(False))


def leverage_proxy(size_usd: Column, start_position: Column) -> Column:
    """Return the signed ratio of fill size to ``start_position + 1``; null for a zero divisor."""
    return F.try_divide(size_usd, start_position + 1)


def long_short_ratio(buy_count: Column, sell_count: Column) -> Column:
    """Return the buy-to-sell ratio, adding 1 to the sell count to avoid division by zero."""
    return buy_count / (sell_count + 1)
