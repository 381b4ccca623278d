"""File listing and JSON utilities built on the Spark session's Hadoop FileSystem API.

Using Hadoop lets the same paths work on HDFS, object stores and local disks, with the same
credentials as Spark.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def count_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and folders that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file or the recursive size of a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_signature(spark: SparkSession, pattern: str) -> list[list]:
    """Return the path, size and modification time of each glob match, for change detection."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [
        [
            status.getPath().toString(),
            fs.getContentSummary(status.getPath()).getLength(),
            status.getModificationTime(),
        ]
        for status in fs.globStatus(hadoop_path) or []
    ]


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON file, overwriting any existing file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    content = json.dumps(document, indent=2).encode()
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file atomically so readers never see a partial write. Fail if it exists."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, document)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} already exists: is another job writing here?")


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a unique subfolder of ``parent``. Only that folder is deleted on application exit."""
    folder = f"{parent}/moodtape-scratch-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a folder from ``create_temp_folder`` and delete it when the context exits."""
    temp_folder = create_temp_folder(spark, parent)
    try:
        yield temp_folder
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, temp_folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
