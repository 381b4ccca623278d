"""Dashboard tables computed from the model job's reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.operators.joins import join_lookup, with_totals
from moodtape.operators.ranking import get_top_n, add_global_row_number
from moodtape.storage.workspace import create_small_dataframe

DEFAULT_SELECTION_SIZE = 5
RECENT_PREDICTIONS = 200

# Larger selections use a semi join instead of inlining an IN list in the query plan.
_MAX_INLINE_SELECTION_SIZE = 1_000


def prediction_distribution(predictions: DataFrame) -> DataFrame:
    """Return the count and share of test days per predicted bucket."""
    bucket = F.col("predicted_bucket").alias("bucket")
    counts = predictions.groupBy(bucket).agg(F.count("*").alias("n_rows"))
    share = F.col("n_rows") / F.col("test_rows")
    return with_totals(counts, test_rows=F.sum("n_rows")).withColumn("share", share)


def recent_predictions(
    predictions: DataFrame, n: int = RECENT_PREDICTIONS
) -> DataFrame:
    """Return the ``n`` most recent test predictions."""
    return get_top_n(predictions, [F.desc("trade_date"), "account"], n)


def rank_by_recency(latest_predictions: DataFrame) -> DataFrame:
    """Add a ``place`` column that ranks the accounts' latest predictions, most recent first."""
    return add_global_row_number(latest_predictions, [F.desc("trade_date"), "account"])


def archetype_share(accounts: DataFrame) -> DataFrame:
    """Return the count and share of accounts per archetype, across all of its clusters."""
    counts = accounts.groupBy("archetype").agg(
        F.count_distinct("cluster").cast("int").alias("n_clusters"),
        F.count("*").alias("trader_count"),
    )
    share = F.col("trader_count") / F.col("total_traders")
    return with_totals(counts, total_traders=F.sum("trader_count")).withColumn(
        "share", share
    )


def cluster_members(accounts: DataFrame) -> DataFrame:
    """Rank accounts by cluster, then descending PnL, with the metrics for an activity/PnL chart."""
    columns = [
        "cluster",
        "archetype",
        "active_days",
        "avg_daily_trades",
        "avg_daily_volume",
        "avg_daily_pnl",
        "avg_win_rate",
        "avg_leverage",
    ]
    order_by = ["cluster", F.desc("avg_daily_pnl"), "account"]
    return add_global_row_number(accounts.select("account", *columns), order_by).select(
        "account", "place", *columns
    )


def account_options(daily: DataFrame) -> DataFrame:
    """Return the distinct accounts available for selection, sorted."""
    return daily.select("account").distinct().orderBy("account")


def default_selection(daily: DataFrame, n: int = DEFAULT_SELECTION_SIZE) -> list[str]:
    """Return the first ``n`` account options as the default selection."""
    return [row.account for row in account_options(daily).take(n)]


def select_accounts(df: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """Filter to the selected accounts. An empty selection returns all rows."""
    if not accounts:
        return df
    if len(accounts) <= _MAX_INLINE_SELECTION_SIZE:
        return df.filter(F.col("account").isin(*accounts))
    lookup = create_small_dataframe(
        df.sparkSession, ({"account": a} for a in accounts), "account string"
    )
    return join_lookup(df, lookup, ["account"], "left_semi")


def selection_summary(daily: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """Return one row with the selection's row count, account count and date range."""
    return select_accounts(daily, accounts).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("account").alias("n_accounts"),
        F.min("trade_date").alias("first_day"),
        F.max("trade_date").alias("last_day"),
    )


def avg_pnl_series(daily: DataFrame, accounts: Sequence[str]) -> DataFrame:
    """Compute the daily mean realized PnL over the selected accounts active on each day."""
    per_day = select_accounts(daily, accounts).groupBy("trade_date")
    return per_day.agg(
        F.count("*").alias("n_accounts"),
        F.avg("realized_pnl").alias("avg_realized_pnl"),
    )


def latest_probabilities(
    latest_predictions: DataFrame, accounts: Sequence[str]
) -> DataFrame:
    """Unpivot the latest probabilities to one row per selected account and ``prob_`` column."""
    columns = [name for name in latest_predictions.columns if name.startswith("prob_")]
    return (
        select_accounts(latest_predictions, accounts)
        .unpivot(["account", "trade_date"], columns, "bucket", "probability")
        .select("account", "bucket", "trade_date", "probability")
    )
