"""Significance tests for differences in performance and behaviour between fear and greed.

Fills on the same day are correlated, so treating them as independent would overstate
significance. Standard errors are therefore clustered by day. Means alone are unreliable for
heavy-tailed data, so a rank statistic is also reported.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape.operators.reports import SENTIMENT_GROUPS
from moodtape.storage.workspace import materialize, create_small_dataframe

# SQL expression for each measure, evaluated per complete fill. Nulls are excluded per measure.
MEASURES = {
    "pnl": "closed_pnl",
    "win": "double(win)",
    "loss": "if(closed_pnl < 0, closed_pnl, NULL)",
    "size": "size_usd",
    "leverage": "leverage_proxy",
    "buy": "double(side = 'BUY')",
}


def fear_greed_significance(complete: DataFrame) -> DataFrame:
    """Return the group counts and means, a t-statistic and ``prob_fear_higher`` for each measure.

    ``prob_fear_higher`` is the exact probability that a random fear value exceeds a random greed
    value; ties count as 0.5. The standard error is null unless each group has at least two days.
    """
    group_cases = (
        F.when(F.col("classification").isin(*classes), group)
        for group, classes in SENTIMENT_GROUPS.items()
    )
    measure_columns = (F.expr(sql).alias(name) for name, sql in MEASURES.items())
    projected = complete.select(
        F.coalesce(*group_cases).alias("mood"), "date_only", *measure_columns
    )
    unpivoted = (
        materialize(projected.dropna(subset="mood"))
        .unpivot(["mood", "date_only"], list(MEASURES), "measure", "value")
        .dropna(subset="value")
    )
    measure_names = create_small_dataframe(
        complete.sparkSession, ({"measure": m} for m in MEASURES), "measure string"
    )
    std_error = F.sqrt(F.col("fear_variance") + F.col("greed_variance"))
    return (
        measure_names.join(_compute_clustered_mean_stats(unpivoted), "measure", "left")
        .join(_compute_mann_whitney_u(unpivoted), "measure", "left")
        .fillna(0, ["fear_count", "greed_count"])
        .select(
            "measure",
            *(
                f"{group}_{stat}"
                for stat in ("count", "mean")
                for group in SENTIMENT_GROUPS
            ),
            std_error.alias("std_error"),
            F.try_divide(F.col("fear_mean") - F.col("greed_mean"), std_error).alias(
                "t_statistic"
            ),
            F.expr(
                "try_divide(pairs_won, double(fear_count) * greed_count) AS prob_fear_higher"
            ),
        )
    )


def _compute_clustered_mean_stats(unpivoted: DataFrame) -> DataFrame:
    """Compute the count, mean and day-clustered variance of the mean per measure and group."""
    daily_stats = unpivoted.groupBy("measure", "mood", "date_only").agg(
        F.count("*").alias("n"),
        F.sum("value").alias("total"),
        F.min("value").alias("least"),
        F.max("value").alias("most"),
    )
    group_window = Window.partitionBy("measure", "mood")
    mean = F.sum("total").over(group_window) / F.sum("n").over(group_window)
    n_days, count = F.count("*"), F.sum("n")
    # Force zero variance for constant values, where rounding error could leave a small residual.
    sum_squares = F.when(
        F.min("least") < F.max("most"), F.sum(F.pow("deviation", 2))
    ).otherwise(0.0)
    variance = F.try_divide(sum_squares * n_days, n_days - 1) / count / count
    return (
        daily_stats.withColumn("deviation", F.col("total") - F.col("n") * mean)
        .groupBy("measure", "mood")
        .agg(
            count.alias("count"),
            (F.sum("total") / count).alias("mean"),
            variance.alias("variance"),
        )
        .groupBy("measure")
        .pivot("mood", list(SENTIMENT_GROUPS))
        .agg(*(F.max(stat).alias(stat) for stat in ("count", "mean", "variance")))
    )


def _compute_mann_whitney_u(unpivoted: DataFrame) -> DataFrame:
    """Compute Mann-Whitney U per measure: the number of pairs with fear > greed, ties as 0.5.

    Avoids a cross join by range-partitioning the distinct values. Pairs are counted within each
    partition, and cross-partition pairs are derived from the partition totals.
    """

    def count_greed_below(order_by: str, *partition_by: str) -> Column:
        return F.sum("greed").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - F.col("greed")

    counts = unpivoted.groupBy("measure", "value").agg(
        *(
            F.count_if(F.col("mood") == group).cast("double").alias(group)
            for group in SENTIMENT_GROUPS
        )
    )
    partitioned = materialize(
        counts.repartitionByRange("measure", "value").withColumn(
            "part", F.spark_partition_id()
        )
    )
    local_u = F.col("fear") * (
        count_greed_below("value", "measure", "part") + F.col("greed") / 2
    )
    partition_totals = (
        partitioned.withColumn("won", local_u)
        .groupBy("measure", "part")
        .agg(*(F.sum(name).alias(name) for name in ("fear", "greed", "won")))
    )
    partial_u = F.col("won") + F.col("fear") * count_greed_below("part", "measure")
    return (
        partition_totals.withColumn("won", partial_u)
        .groupBy("measure")
        .agg(F.sum("won").alias("pairs_won"))
    )
