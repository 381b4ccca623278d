"""Size thresholds at which operators switch to their strategy for large datasets.

These settings never affect results. Override them like any Spark setting, for example
``--conf spark.moodtape.broadcastBytes=268435456``.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    """An integer session setting and its default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size of a lookup table in a broadcast join.
BROADCAST_BYTES = Setting("spark.moodtape.broadcastBytes", 64 * 1024 * 1024)

# In a shuffle join, a key with more rows than this is treated as skewed and split across tasks.
HOT_KEY_ROWS = Setting("spark.moodtape.hotKeyRows", 500_000)

# Number of salt buckets for every key in a streaming shuffle join.
STREAM_SALT_BUCKETS = Setting("spark.moodtape.streamKeyPieces", 16)

# Maximum number of distinct values that one task sorts to compute an exact quantile.
QUANTILE_SORT_ROWS = Setting("spark.moodtape.quantileSortRows", 200_000)

# Maximum accounts per task in a k-means pass, which is far more expensive than a scan.
MODEL_TASK_ROWS = Setting("spark.moodtape.modelTaskRows", 100_000)

# Accounts scored per silhouette distance block, compared against up to four times as many accounts.
DISTANCE_BLOCK_ROWS = Setting("spark.moodtape.distanceBlockRows", 32_768)
