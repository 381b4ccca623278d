"""Approximate aggregations with known error bounds, using a single scan and minimal shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.operators import segments
from moodtape.operators.enrichment import filter_losing_fills
from moodtape.operators.labels import BUCKET_QUANTILES, TARGET

# Approximate quantiles have a relative rank error of at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 10_000
# Distinct counts are exact up to the sketch size of 2 ** 14, with a 0.8% standard error above it.
DISTINCT_SKETCH_BITS = 14
LOSS_PERCENTS = (1, 5, 25, 50)


def approx_percentiles(
    df: DataFrame, column: str, percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return an ``estimate`` and the exact ``n_values`` per ``percent`` and group with values."""
    quantiles = [percent / 100 for percent in percents]
    aggregated = df.groupBy(*by).agg(
        F.count(column).alias("n_values"),
        F.percentile_approx(column, quantiles, RANK_ACCURACY).alias("estimates"),
    )
    exploded = aggregated.select(
        *by, "n_values", F.posexplode("estimates").alias("index", "estimate")
    )
    percent = F.get(F.lit(list(percents)), "index")
    return exploded.select(*by, percent.alias("percent"), "n_values", "estimate")


def approx_bucket_thresholds(daily: DataFrame) -> DataFrame:
    """Estimate the two thresholds between the profit buckets."""
    estimates = approx_percentiles(
        daily, TARGET, [round(100 * q) for q in BUCKET_QUANTILES]
    )
    return estimates.withColumnsRenamed(
        {"n_values": "n_targets", "estimate": "threshold"}
    )


def approx_loss_quantiles(
    complete: DataFrame, percents: Sequence[int] = LOSS_PERCENTS
) -> DataFrame:
    """Estimate loss quantiles per sentiment class, a more robust risk measure than maximum loss."""
    losses = filter_losing_fills(complete)
    estimates = approx_percentiles(
        losses, "closed_pnl", percents, by=["classification"]
    )
    return estimates.withColumnsRenamed({"n_values": "n_losses", "estimate": "loss"})


def approx_account_segments(complete: DataFrame) -> DataFrame:
    """Compute ``segments.account_segments`` with exact statistics but approximate medians."""
    statistics = segments.account_statistics(complete)
    medians = statistics.agg(
        *(
            F.percentile_approx(median.column, median.share, RANK_ACCURACY).alias(name)
            for name, median in segments.MEDIANS.items()
        )
    )
    return segments.label_accounts(statistics, medians.first().asDict())


def approx_active_accounts(complete: DataFrame) -> DataFrame:
    """Estimate distinct accounts and orders, cubed by month and class; null marks a subtotal.

    Theta sketches are built once per group and unioned for the subtotals. The estimates are
    unaffected by row order or duplicates.
    """
    distinct_keys = {"n_accounts": F.xxhash64("account"), "n_orders": F.col("order_id")}
    month = F.trunc("date_only", "month").alias("month_start")
    sketches = complete.groupBy(month, "classification").agg(
        F.count("*").alias("n_trades"),
        *(
            F.theta_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
            for name, column in distinct_keys.items()
        ),
    )
    return sketches.cube("month_start", "classification").agg(
        F.sum("n_trades").alias("n_trades"),
        *(
            F.theta_sketch_estimate(
                F.theta_union_agg(name, DISTINCT_SKETCH_BITS)
            ).alias(name)
            for name in distinct_keys
        ),
    )


def approx_busiest_accounts(complete: DataFrame, share: float = 0.01) -> DataFrame:
    """Find accounts with more than ``share`` of a class's fills, which can skew its averages.

    Accounts below ``share / 2`` are never returned. A frequent-items sketch with 40 / share
    counters has error below ``share / 10`` in any row order, so the threshold is set midway.
    """
    threshold = 0.75 * share
    candidates = F.expr(
        f"approx_top_k(account, {round(2 / share)}, {round(40 / share)})"
    )
    per_class = complete.groupBy("classification").agg(
        candidates.alias("candidates"), F.count("*").alias("class_trades")
    )
    exploded = per_class.select(
        "classification",
        F.inline("candidates").alias("account", "n_trades"),
        "class_trades",
    )
    return exploded.filter(F.col("n_trades") > threshold * F.col("class_trades"))
