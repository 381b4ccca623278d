"""Repartitioning for CPU-bound stages, whose cost depends on computation rather than data size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

_MIN_TASKS = 2


def spread(
    df: DataFrame, keys: Sequence[str], n_rows: int, rows_per_partition: int
) -> DataFrame:
    """Repartition by a unique key, targeting ``rows_per_partition``, and sort each partition by it.

    Spark sizes partitions by bytes, which would give a single task minutes of model work. MLlib
    samples per partition, so the partitioning depends only on the data, never on the cluster. The
    same seed then produces the same model in any environment, even when a task is retried.
    """
    n_partitions = max(_MIN_TASKS, math.ceil(n_rows / rows_per_partition))
    return df.repartition(n_partitions, *keys).sortWithinPartitions(*keys)
