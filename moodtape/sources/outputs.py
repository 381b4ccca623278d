"""Lossless reading and writing of named reports in a job's output folder."""

import json
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodtape.errors import MissingOutputError, MoodtapeError
from moodtape.session import run_concurrently
from moodtape.storage import files

_STATUS_FILE = "_status.json"
_SCHEMA_FILE = "_schema.json"

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Nulls are written as empty fields and empty strings as "". Spark's reader only distinguishes
# them when nullValue is non-empty, so use a sentinel that never appears in a report.
_CSV_READ_OPTIONS = {
    "nullValue": "\x00null\x00",
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}


class OutputFolder:
    """A folder of named job outputs."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.location}/{name}"

    @contextmanager
    def rewriting(self) -> Iterator["OutputWriter"]:
        """Yield a writer, marking the folder as unfinished until the block succeeds.

        An interrupted job, or multiple jobs sharing a folder, can leave a mix of old and new
        reports. To detect this, each output is tagged with its run number when the run completes.
        The status file also records entries that existed before the first run, which are never
        overwritten.
        """
        previous_status = self._status()
        entries = files.list_child_names(self.spark, self.location)
        status = {
            "finished": False,
            "foreign": sorted(
                set(entries).intersection(previous_status.get("foreign", entries))
            ),
            "run": previous_status.get("run", 0) + 1,
            "written_in": previous_status.get("written_in", {}),
        }
        writer = OutputWriter(self.spark, self.location, status)
        yield writer
        writer.finish()

    def is_unfinished(self) -> bool:
        """Return whether a run writing to this folder is in progress or was interrupted."""
        return not self._status().get("finished", True)

    def has(self, name: str) -> bool:
        """Return whether the named JSON document exists or the named table was fully written."""
        marker = name if name.endswith(".json") else f"{name}/_SUCCESS"
        return files.exists(self.spark, self.path(marker))

    def require(self, names: Sequence[str], written_by: str) -> None:
        """Check that one completed run wrote all named outputs; raise on missing or stale ones."""
        missing = [self.path(name) for name in names if not self.has(name)]
        if missing:
            raise MissingOutputError(
                f"Run {written_by} first. Missing: {', '.join(missing)}"
            )
        if self.is_unfinished():
            raise MissingOutputError(
                f"Run {written_by} again: {self.location} is unfinished."
            )
        run_by_output = self._status().get("written_in", dict.fromkeys(names, 0))
        latest_run = max(run_by_output.get(name) or 0 for name in names)
        if stale := [name for name in names if run_by_output.get(name) != latest_run]:
            raise MissingOutputError(
                f"Run {written_by} again. In {self.location}, these are left from an earlier or "
                f"a stopped run: {', '.join(stale)}"
            )

    def read_csv(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a CSV report, failing if its header or any value does not match ``schema``."""
        reader = self.spark.read.schema(schema).options(
            **_CSV_DIALECT, **_CSV_READ_OPTIONS
        )
        return reader.csv(self.path(name))

    def read_table(self, name: str) -> DataFrame:
        """Read the named Parquet table."""
        return self.spark.read.parquet(self.path(name))

    def read_json(self, name: str) -> Any:
        """Read the named JSON document."""
        return files.read_json(self.spark, self.path(name))

    def _status(self) -> dict[str, Any]:
        try:
            return self.read_json(_STATUS_FILE) if self.has(_STATUS_FILE) else {}
        except json.JSONDecodeError:
            # The job was interrupted while writing the status file.
            return {"finished": False, "foreign": []}


class OutputWriter(OutputFolder):
    """Writer for a single run. Each write overwrites any earlier output with the same name."""

    def __init__(self, spark: SparkSession, location: str, status: dict[str, Any]):
        super().__init__(spark, location)
        self._own_status = status
        self._written: set[str] = set()
        self._lock = threading.Lock()
        self._record(stamp=None)

    def finish(self) -> None:
        """Tag this run's outputs with its run number and mark the folder as finished."""
        self._own_status["finished"] = True
        self._record(stamp=self._own_status["run"])

    def target(self, name: str) -> str:
        """Register an output and return its path, raising if it would overwrite unmanaged data.

        The output's run number is cleared until the current run finishes.
        """
        entry = name.partition("/")[0]
        if entry in self._own_status["foreign"]:
            raise MoodtapeError(
                f"{self.path(entry)} was not written by this job: move it away."
            )
        with self._lock:
            self._written.add(name)
            self._record(stamp=None)
        return self.path(name)

    def write_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report as CSV files with headers, plus a schema sidecar file.

        Returns a DataFrame backed by the written files.
        """
        df.write.mode("overwrite").options(**_CSV_DIALECT).csv(self.target(name))
        files.write_json(
            self.spark, self.path(f"{name}/{_SCHEMA_FILE}"), df.schema.jsonValue()
        )
        return self.read_csv(name, df.schema)

    def write_csvs(self, reports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent reports concurrently using ``write_csv``."""
        write_tasks = [
            partial(self.write_csv, name, df) for name, df in reports.items()
        ]
        return dict(zip(reports, run_concurrently(self.spark, write_tasks)))

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.parquet(self.target(name), partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_json(self, name: str, document: Any) -> None:
        """Write a small JSON document."""
        files.write_json(self.spark, self.target(name), document)

    def _record(self, stamp: int | None) -> None:
        self._own_status["written_in"] |= dict.fromkeys(self._written, stamp)
        files.write_json(self.spark, self.path(_STATUS_FILE), self._own_status)


def read_output_csv(spark: SparkSession, location: str) -> DataFrame | None:
    """Read a ``write_csv`` output using its saved schema, or return None if it has none."""
    report = OutputFolder(spark, location)
    if not report.has(_SCHEMA_FILE):
        return None
    return report.read_csv("", StructType.fromJson(report.read_json(_SCHEMA_FILE)))
