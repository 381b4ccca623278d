"""Ranking operators: top-N rows, global row numbers and the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape.storage.workspace import checkpoint


def get_top_n(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading 1-based ``place``. Each task emits at most ``n``."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(row_number.alias("place"), "*")


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return ``n`` head and ``n`` tail rows, tagged in ``edge`` and numbered from each end."""
    head = get_top_n(df, [F.asc(name) for name in order_by], n)
    tail = get_top_n(df, [F.desc(name) for name in order_by], n)
    return head.select(F.lit("head").alias("edge"), "*").unionByName(
        tail.select(F.lit("tail").alias("edge"), "*")
    )


def add_global_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort all rows and add a 1-based row number as ``place``.

    An unpartitioned window would run in a single task. Instead, each range partition of the sort
    numbers its own rows, offset by the row counts of the preceding partitions.
    """
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range").agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (max((stats[0] for stats in partition_stats), default=0) + 1)
    next_row_number = 1
    for partition_id, n_rows, min_row_id in sorted(partition_stats):
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += n_rows
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]")
    return sorted_df.select(*df.columns, (F.col("_serial") + offset).alias("place"))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    Spark also applies the one-row-per-key limit before the shuffle, so hot keys do not cause skew.
    """
    recency_window = Window.partitionBy(*keys).orderBy(
        *(F.desc(name) for name in order_by)
    )
    return (
        df.withColumn("_age", F.row_number().over(recency_window))
        .filter("_age = 1")
        .drop("_age")
    )
