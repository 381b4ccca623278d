"""Intermediate results, persisted to the cluster's shared storage to survive executor loss."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtape.errors import MoodtapeError
from moodtape.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Without that setting it is a folder in the warehouse, unless a cluster has its warehouse on a
    local disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/_moodtape"
        if folder.startswith("file:") and sc.master.partition("[")[0] != "local":
            raise MoodtapeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_folder(spark: SparkSession, job: str) -> str:
    """Return a unique output path on shared storage that is retained after the run."""
    return f"{get_shared_folder(spark)}/moodtape-outputs/{job}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage that is cleaned up on scope or application exit."""
    folder = _scope_folder.get() or files.create_temp_folder(
        spark, get_shared_folder(spark)
    )
    return f"{folder}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this context on exit, so recurring steps do not leak storage."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap a job in a ``scratch_scope``. Its result must read only from the job's own outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args: Any, **kwargs: Any) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a DataFrame backed by temporary Parquet files.

    Use this before reading a result several times. Later reads benefit from column pruning and see
    identical values: a recomputed floating-point sum can differ in its last digit, which is enough
    to move a row across a threshold derived from that sum.
    """
    return _read_materialized(df, new_scratch_path(df.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch data."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _read_materialized(build_fn(), path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but preserve partitioning and row order within partitions."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as scores or fitted constants."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def _read_materialized(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
