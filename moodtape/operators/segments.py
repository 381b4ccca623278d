"""Account segmentation by median split on leverage, trade frequency and PnL consistency."""

import operator
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape.functions.measures import metric_aggregates
from moodtape.operators.joins import join_lookup
from moodtape.operators.quantiles import Quantile, exact_quantiles, collect_quantiles
from moodtape.operators.reports import account_scorecard
from moodtape.storage.workspace import materialize

# Relative tolerance for treating a statistic as equal to the median. Floating-point sums depend
# on summation order, and that rounding error must not affect a label.
TIE_TOLERANCE = 1e-12


class Segmentation(NamedTuple):
    """Split rule: ``label`` if ``holds(statistic, median)``; ties and nulls get ``other_label``."""

    name: str
    statistic: str
    holds: Callable[[Column, Column], Column]
    median: str
    label: str
    other_label: str


SEGMENTATIONS = (
    Segmentation(
        name="leverage_group",
        statistic="avg_leverage",
        holds=operator.gt,
        median="median_leverage",
        label="High Leverage",
        other_label="Low Leverage",
    ),
    Segmentation(
        name="freq_group",
        statistic="n_trades",
        holds=operator.gt,
        median="median_trades",
        label="Frequent",
        other_label="Infrequent",
    ),
    Segmentation(
        name="consistency_group",
        statistic="pnl_std",
        holds=operator.lt,
        median="median_pnl_std",
        label="Consistent",
        other_label="Inconsistent",
    ),
)
LABEL_COLUMNS = [segmentation.name for segmentation in SEGMENTATIONS]
STATISTIC_COLUMNS = [segmentation.statistic for segmentation in SEGMENTATIONS]
MEDIANS = {
    segmentation.median: Quantile(segmentation.statistic)
    for segmentation in SEGMENTATIONS
}


def account_statistics(complete: DataFrame) -> DataFrame:
    """Compute and materialize the three segmentation statistics for each account."""
    return materialize(
        account_scorecard(complete).select("account", *STATISTIC_COLUMNS)
    )


def label_accounts(
    statistics: DataFrame, medians: Mapping[str, float | None] | None = None
) -> DataFrame:
    """Add the three medians and three segment labels to materialized account statistics.

    If ``medians`` is not provided, exact medians are computed from ``statistics``.
    """
    if medians is None:
        medians = collect_quantiles(statistics, MEDIANS)
    median_columns = {name: F.lit(medians[name]).cast("double") for name in MEDIANS}
    return statistics.withColumns(median_columns).withColumns(_build_label_columns())


def account_segments(complete: DataFrame) -> DataFrame:
    """Return each account with its statistics, their medians and its three segment labels."""
    return label_accounts(account_statistics(complete))


def attach_segments(complete: DataFrame) -> DataFrame:
    """Join account segment labels onto the complete fills to build the model job's input.

    Labels are computed from each account's full history, so they have look-ahead bias. Use
    ``point_in_time_segments`` to avoid it.
    """
    labels = account_segments(complete).select("account", "n_trades", *LABEL_COLUMNS)
    return join_lookup(complete, labels, ["account"], rows_per_key="n_trades").drop(
        "n_trades"
    )


def segment_pnl_share(labelled_scorecard: DataFrame) -> DataFrame:
    """Compute each segment's mean PnL per fill and its share of the segmentation's two means.

    Both shares are null if either mean is negative, as they would not be valid proportions.
    """
    per_segment = (
        labelled_scorecard.unpivot(
            ["n_trades", "total_pnl"], LABEL_COLUMNS, "segmentation", "segment"
        )
        .groupBy("segmentation", "segment")
        .agg(
            F.count("*").alias("n_accounts"),
            F.sum("n_trades").alias("n_trades"),
            (F.sum("total_pnl") / F.sum("n_trades")).alias("mean_pnl"),
        )
    )
    window = Window.partitionBy("segmentation")
    share = F.try_divide("mean_pnl", F.sum("mean_pnl").over(window))
    return per_segment.withColumn(
        "share", F.when(F.min("mean_pnl").over(window) >= 0, share)
    )


def segment_sentiment_matrix(complete: DataFrame) -> DataFrame:
    """Build a metrics cube over sentiment class and segment labels; null marks a subtotal.

    Each account has one set of labels, so account counts are additive across labels but not across
    classes. A single scan aggregates each account per class and overall, and the subtotals are
    rolled up from those rows without a distinct count.
    """
    summaries = materialize(
        complete.groupingSets(
            [["account", "classification"], ["account"]], "account", "classification"
        ).agg(
            *metric_aggregates("total_pnl", *STATISTIC_COLUMNS),
            F.count_if("win").alias("n_wins"),
            F.sum("size_usd").alias("total_size"),
        )
    )
    overall = summaries.filter(F.col("classification").isNull())
    labelled = summaries.join(
        label_accounts(overall).select("account", *LABEL_COLUMNS), "account"
    )
    sums = [
        F.sum(name).alias(name)
        for name in ("n_trades", "total_pnl", "n_wins", "total_size")
    ]
    grouped = labelled.groupBy("classification", *LABEL_COLUMNS).agg(
        F.count("*").alias("n_accounts"), *sums
    )
    n_trades = F.sum("n_trades")
    subtotals = grouped.cube("classification", *LABEL_COLUMNS).agg(
        F.grouping("classification").alias("summed_over_classes"),
        n_trades.alias("n_trades"),
        F.sum("n_accounts").alias("n_accounts"),
        F.sum("total_pnl").alias("total_pnl"),
        (F.sum("total_pnl") / n_trades).alias("mean_pnl"),
        (F.sum("n_wins") / n_trades).alias("win_rate"),
        (F.sum("total_size") / n_trades).alias("avg_size_usd"),
    )
    return subtotals.filter("summed_over_classes = 0").drop("summed_over_classes")


def point_in_time_segments(complete: DataFrame) -> DataFrame:
    """Label each account as of the start of every trading month, using only earlier fills.

    Fills are scanned once and aggregated by account and month. Running totals over those
    aggregates give the statistics as of each month start.
    """
    monthly = materialize(
        complete.groupBy("account", F.trunc("date_only", "month").alias("month")).agg(
            F.count("*").alias("n"),
            F.sum("leverage_proxy").alias("leverage_sum"),
            F.count("leverage_proxy").alias("leverage_count"),
            F.sum("closed_pnl").alias("pnl_sum"),
            F.var_pop("closed_pnl").alias("pnl_variance"),
            F.min("closed_pnl").alias("pnl_min"),
            F.max("closed_pnl").alias("pnl_max"),
        )
    )
    months = F.lit([row.month for row in monthly.select("month").distinct().collect()])
    # Forward-fill running totals to later month starts, through the account's next active month.
    effective_months = F.filter(
        months.cast("array<date>"),
        lambda start: (start > F.col("month"))
        & (start <= F.coalesce("next_month", start)),
    )
    statistics = materialize(
        _compute_cumulative_statistics(monthly).select(
            F.explode(effective_months).alias("month_start"),
            "account",
            *STATISTIC_COLUMNS,
        )
    )
    medians = materialize(exact_quantiles(statistics, MEDIANS, by=["month_start"]))
    labelled = join_lookup(statistics, medians, ["month_start"]).withColumns(
        _build_label_columns()
    )
    return labelled.select("month_start", "account", "n_trades", *LABEL_COLUMNS)


def segment_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff the labels of two ``account_segments`` results; a missing account has null labels."""
    before = old.select("account", F.struct(*LABEL_COLUMNS).alias("old"))
    after = new.select("account", F.struct(*LABEL_COLUMNS).alias("new"))
    comparisons = (
        F.struct(
            F.lit(name).alias("segmentation"),
            F.col("old")[name].alias("old_label"),
            F.col("new")[name].alias("new_label"),
        )
        for name in LABEL_COLUMNS
    )
    return (
        before.join(after, "account", "full")
        .select("account", F.inline(F.array(*comparisons)))
        .filter(~F.col("old_label").eqNullSafe(F.col("new_label")))
    )


def _build_label_columns() -> dict[str, Column]:
    def build_label(rule: Segmentation) -> Column:
        statistic = F.col(rule.statistic)
        median = F.col(rule.median)
        is_tie = F.abs(statistic - median) < TIE_TOLERANCE * F.abs(median)
        matches_rule = rule.holds(statistic, median) & ~is_tie
        return F.when(matches_rule, rule.label).otherwise(rule.other_label)

    return {rule.name: build_label(rule) for rule in SEGMENTATIONS}


def _compute_cumulative_statistics(monthly: DataFrame) -> DataFrame:
    """Compute cumulative ``STATISTIC_COLUMNS`` for each account through each active month."""
    month_window = Window.partitionBy("account").orderBy("month")
    running_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_window = month_window.rowsBetween(Window.unboundedPreceding, -1)

    # Parallel variance algorithm (Chan, Golub and LeVeque): each month adds its squared deviations
    # plus a mean-shift term. This avoids the catastrophic cancellation of a raw sum of squares.
    n = F.col("n")
    n_prior = F.sum("n").over(prior_window)
    delta = F.col("pnl_sum") / n - F.sum("pnl_sum").over(prior_window) / n_prior
    correction = F.coalesce(delta * delta * n * n_prior / (n + n_prior), F.lit(0.0))
    increments = monthly.withColumn("squares", F.col("pnl_variance") * n + correction)

    n_trades = F.sum("n").over(running_window)
    has_variance = F.min("pnl_min").over(running_window) < F.max("pnl_max").over(
        running_window
    )
    sum_squares = F.when(has_variance, F.sum("squares").over(running_window)).otherwise(
        0.0
    )
    leverage_sum = F.sum("leverage_sum")
    leverage_count = F.sum("leverage_count")
    return increments.select(
        "account",
        "month",
        F.lead("month").over(month_window).alias("next_month"),
        F.try_divide(
            leverage_sum.over(running_window), leverage_count.over(running_window)
        ).alias("avg_leverage"),
        n_trades.alias("n_trades"),
        F.sqrt(F.try_divide(sum_squares, n_trades - 1)).alias("pnl_std"),
    )
