"""Helpers for running Python functions over documents in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtape.storage import files

Batches = Iterator[pa.RecordBatch]

# Processing a text takes many times its size in memory, so Spark's batches are sliced to this size.
_SLICE_BYTES = 3 * 1024 * 1024
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Number of tasks that merge partial sums before they are collected to the driver.
_AGGREGATION_TASKS = 8
# Minimum on-disk input size that justifies the overhead of a separate task.
_MIN_TASK_BYTES = 1024 * 1024


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read documents from Parquet, repartitioning if the file layout would leave most cores idle.

    Spark cannot split a row group, and processing a text costs far more than shuffling it. A table
    with enough files or row groups keeps its partitioning.
    """
    docs = spark.read.parquet(path)
    n_files = len(docs.inputFiles())
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * n_files >= n_cores:
        return docs
    n_bytes = sum(size for _, size, _ in files.get_file_signature(spark, path))
    n_partitions = min(n_cores, n_bytes // _MIN_TASK_BYTES)
    non_empty_partitions = docs.select(F.spark_partition_id()).distinct()
    if 2 * n_files >= n_partitions or 2 * non_empty_partitions.count() >= n_partitions:
        return docs
    return docs.repartition(n_partitions)


def map_texts(
    docs: DataFrame,
    func: Callable[[bytes], tuple],
    schema: str,
    keep: Sequence[str] | None = None,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``func`` to each text's UTF-8 bytes and add the result as the columns in ``schema``."""
    return flat_map_texts(
        docs, lambda texts: ([func(text)] for text in texts), schema, keep, text_col
    )


def flat_map_texts(
    docs: DataFrame,
    func: Callable[..., Iterable[Sequence[tuple]]],
    schema: str,
    keep: Sequence[str] | None = None,
    text_col: str = "text",
    arguments: Sequence[Column | str] = (),
) -> DataFrame:
    """Map each document to zero or more rows: its ``keep`` columns, then those in ``schema``.

    ``func`` receives a list of texts as UTF-8 bytes, plus one list per column in ``arguments``. It
    returns one list of rows per text.

    Executors hold several off-heap copies of each batch, so this sets the session's Arrow batch
    size limit to ``_SLICE_BYTES`` if it is not already configured.
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_SETTING, str(_SLICE_BYTES))
    added_schema = StructType.fromDDL(schema)
    row_type = pa.struct(to_arrow_schema(added_schema))
    requested_cols = docs.columns if keep is None else keep
    keep_cols = [
        name for name in requested_cols if name.lower() not in added_schema.names
    ]
    input_cols = [
        *map(named, keep_cols),
        text_or_empty(text_col).cast("binary"),
        *arguments,
    ]
    input_df = docs.select(*input_cols).toDF(*(f"_{i}" for i in range(len(input_cols))))
    output_schema = StructType(
        [*input_df.schema.fields[: len(keep_cols)], *added_schema.fields]
    )

    def process_partition(batches: Batches) -> Batches:
        for batch in _slice_batches(batches, len(keep_cols)):
            rows = list(
                func(
                    *(column.to_pylist() for column in batch.columns[len(keep_cols) :])
                )
            )
            source_indices = np.repeat(
                np.arange(len(rows)), [len(doc_rows) for doc_rows in rows]
            )
            passthrough = [
                column.take(source_indices)
                for column in batch.columns[: len(keep_cols)]
            ]
            computed = pa.array(chain.from_iterable(rows), row_type).flatten()
            yield pa.record_batch([*passthrough, *computed], output_schema.names)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()

    return map_batches(input_df, process_partition, output_schema).toDF(
        *keep_cols, *added_schema.names
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, ensuring local workers can import this package."""
    ship_package_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def sum_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum the fixed-shape arrays ``func`` returns per batch. Each task emits one partial sum."""

    def make_aggregator(
        to_array: Callable[[pa.RecordBatch], np.ndarray],
    ) -> Callable[[Batches], Batches]:
        def sum_partition(batches: Batches) -> Batches:
            total = sum((to_array(batch) for batch in batches), np.zeros(shape))
            if total.any():
                yield pa.record_batch({"total": [total.tobytes()]})

        return sum_partition

    def merge_partial_sums(buffers: Iterable[bytes]) -> np.ndarray:
        return sum(
            (np.frombuffer(buffer).reshape(shape) for buffer in buffers),
            np.zeros(shape),
        )

    partial_sums = map_batches(df, make_aggregator(func), "total binary")
    merged_sums = partial_sums.repartition(_AGGREGATION_TASKS).mapInArrow(
        make_aggregator(lambda batch: merge_partial_sums(batch["total"].to_pylist())),
        "total binary",
    )
    return merge_partial_sums(row.total for row in merged_sums.collect())


def ship_package_to_workers(spark: SparkSession) -> None:
    """Make this package importable by local-mode workers even if it is not installed.

    On a cluster, install it on the executors or pass it with ``--py-files``.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc.master.partition("[")[0] == "local" and package_dir.is_dir():
        if package_dir.name not in (
            Path(added_file).name for added_file in sc.listFiles
        ):
            sc.addFile(str(package_dir), recursive=True)


def named(name: str) -> Column:
    """Return the column with this exact name, quoted so that it may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def text_or_empty(text_col: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(named(text_col).cast("string"), F.lit(""))


def _slice_batches(batches: Batches, text_col_index: int) -> Batches:
    for batch in batches:
        sizes = pc.binary_length(batch.column(text_col_index)).to_numpy()
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // _SLICE_BYTES, return_index=True
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
