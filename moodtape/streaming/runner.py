"""Stream Parquet files from a landing directory and run streaming queries to an output path."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from moodtape import schemas
from moodtape.storage.workspace import new_scratch_path, scratch_scope

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Starting a query temporarily changes the session config, so queries must start one at a time.
_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A landing directory for Parquet files and its ingestion settings.

    Without an ``interval``, a job processes the available files and exits, to be restarted by a
    scheduler. With one, such as ``"1 minute"``, it keeps polling for new files.
    """

    location: str
    files_per_batch: int = 1_000
    interval: str | None = None

    @classmethod
    def replay(cls, spark: SparkSession, table_path: str, batches: int = 3) -> "Feed":
        """Create a feed that replays a table in about ``batches`` micro-batches, for backfills.

        A table with enough files is read in place. Otherwise it is first split into more files.
        """
        df = spark.read.parquet(table_path)
        if len(df.inputFiles()) < batches:
            table_path = _split_into_files(df, batches)
            df = spark.read.schema(df.schema).parquet(table_path)
        return cls(
            table_path, files_per_batch=math.ceil(len(df.inputFiles()) / batches)
        )

    def read(self, spark: SparkSession, columns: dict[str, str]) -> DataFrame:
        """Read the feed as a streaming DataFrame with the given schema."""
        reader = spark.readStream.schema(schemas.to_ddl(columns))
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.location
        )

    def append_to(self, df: DataFrame, output_dir: str, table_path: str) -> None:
        """Append a stream to the Parquet directory ``table_path`` with exactly-once semantics."""
        writer = df.writeStream.format("parquet").option("path", table_path)
        self._run(df.sparkSession, writer, output_dir)

    def for_each_batch(
        self,
        df: DataFrame,
        output_dir: str,
        mode: str,
        handler: Callable[[DataFrame], None],
    ) -> None:
        """Run a streaming aggregation, passing updated rows (all in complete mode) to ``handler``."""
        self.for_each_numbered_batch(
            df, output_dir, mode, lambda batch_df, _: handler(batch_df)
        )

    def for_each_numbered_batch(
        self,
        df: DataFrame,
        output_dir: str,
        mode: str,
        handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Like ``for_each_batch``, but also pass the batch ID, which is stable across retries."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                handler(batch_df, batch_id)

        writer = df.writeStream.outputMode(mode).foreachBatch(process_batch)
        self._run(df.sparkSession, writer, output_dir)

    def _run(
        self, spark: SparkSession, writer: DataStreamWriter, output_dir: str
    ) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{output_dir}/progress").trigger(
            **trigger
        )
        with _STREAM_START_LOCK, _use_state_store_defaults(spark):
            query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _split_into_files(df: DataFrame, files_per_task: int) -> str:
    """Copy rows without a shuffle. Each task writes several files, so batches run in parallel."""
    partition_counts_df = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    max_rows = partition_counts_df.agg(F.max("count")).first()[0] or 0
    scratch_path = new_scratch_path(df.sparkSession)
    df.write.option("maxRecordsPerFile", math.ceil(max_rows / files_per_task)).parquet(
        scratch_path
    )
    return scratch_path


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them at startup."""
    defaults = {
        # State grows with the number of accounts, so keep it on disk instead of the executor heap.
        f"{_STATE_STORE}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    }
    # State partitions are fixed at the first start and never coalesced. Local mode needs one per
    # core, but a cluster may scale out later, so it keeps Spark's larger default.
    if spark.sparkContext.master.partition("[")[0] == "local":
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
