"""Summarize groups of accounts by their mean behaviour and label each with an archetype."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.operators.features import PROFILE_FEATURES, profile_aggregates

# Profile features used to summarize a group: all except the buy ratio and the fear/greed index.
GROUP_FEATURES = list(PROFILE_FEATURES)[:8]

# The bit that each bucket value on an account's latest day sets in its rule-based segment ID.
SEGMENT_BITS = {
    ("leverage_bucket", "High Leverage"): 4,
    ("frequency_bucket", "Frequent"): 2,
    ("consistency_bucket", "Consistent"): 1,
}


def describe_groups(profiles: DataFrame, group_column: str) -> DataFrame:
    """Return the account count, feature means and archetype of each cluster or segment."""
    means = profiles.groupBy(group_column).agg(
        F.count("*").alias("n_accounts"),
        *(F.avg(name).alias(name) for name in GROUP_FEATURES)
    )
    return assign_archetypes(means)


def assign_archetypes(groups: DataFrame) -> DataFrame:
    """Add an ``archetype`` from the first matching rule, using percentiles across all groups.

    Groups may share an archetype. The input has one row per cluster, so it is safe to aggregate
    into a single row.
    """
    aggregated = groups.agg(
        F.collect_list(F.struct(*groups.columns)).alias("groups"),
        F.percentile("avg_daily_trades", 0.25).alias("few_trades"),
        F.percentile("avg_daily_trades", 0.75).alias("many_trades"),
        F.percentile("avg_leverage", 0.75).alias("high_leverage"),
        F.percentile("avg_win_rate", 0.65).alias("high_win_rate"),
        F.percentile("pnl_volatility", 0.75).alias("high_volatility"),
    )
    archetype = F.expr("""
        CASE
            WHEN avg_daily_trades >= many_trades AND avg_leverage >= high_leverage
                THEN 'Aggressive High-Volume'
            WHEN avg_daily_pnl > 0 AND avg_win_rate >= high_win_rate THEN 'Consistent Winners'
            WHEN avg_daily_trades <= few_trades THEN 'Low-Activity Traders'
            WHEN pnl_volatility >= high_volatility THEN 'Volatile Opportunists'
            ELSE 'Balanced Swing Traders'
        END
        """)
    exploded = aggregated.select("*", F.inline(F.sort_array("groups")))
    return exploded.select(*groups.columns, archetype.alias("archetype"))


def build_segmented_profiles(labelled_days: DataFrame) -> DataFrame:
    """Build account profiles with the rule-based ``segment`` (0-7) of their latest labelled day."""
    latest_segment = F.max_by(_segment_number(), "trade_date").alias("segment")
    return labelled_days.groupBy("account").agg(latest_segment, *profile_aggregates())


def _segment_number() -> Column:
    return sum(
        F.when(F.col(name) == value, bit).otherwise(0)
        for (name, value), bit in SEGMENT_BITS.items()
    )
