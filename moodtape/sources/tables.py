"""Tables that support incremental updates and stay consistent if a job fails.

Spark's overwrite mode deletes old files before the new ones are in place. These tables instead
write each change to a new Parquet folder and publish it atomically through a numbered commit file,
so readers never see a partial update. Each table supports one writer at a time. Data is never
deleted: ``unused_folders`` lists the folders that a retention job can remove.
"""

import datetime as dt
import uuid
from collections import defaultdict
from collections.abc import Collection, Sequence
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.errors import MissingOutputError
from moodtape.operators.joins import join_lookup
from moodtape.operators.ranking import latest_per_key
from moodtape.storage import files
from moodtape.storage.workspace import materialize

Day = dt.date | None

# A period's partition value is a prefix of the ISO date.
_PERIOD_LENGTHS = {
    "year": len("2024"),
    "month": len("2024-01"),
    "day": len("2024-01-01"),
}
PERIODS = tuple(_PERIOD_LENGTHS)
_UNDATED = "undated"
_MAX_CHANGE_FOLDERS = 16


class _CommittedTable:
    """A table made up of the data folders listed in its latest commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._version = files.count_matches(spark, f"{self.location}/commits/*.json")

    def version(self) -> int:
        """Return the latest commit version, or 0 if the table does not exist yet."""
        while files.exists(self.spark, self._commit_path(self._version + 1)):
            self._version += 1
        return self._version

    def commit(self, version: int | None = None) -> dict[str, Any]:
        """Read the commit metadata for ``version``, defaulting to the latest."""
        version = version or self.version()
        if not version:
            raise MissingOutputError(f"There is no table at {self.location}.")
        return files.read_json(self.spark, self._commit_path(version))

    def days_changed_since(self, version: int) -> set[Day]:
        """Return the days whose rows were replaced by commits after ``version``."""
        commits = (self.commit(v) for v in range(version + 1, self.version() + 1))
        day_strings = {value for commit in commits for value in commit["changed_days"]}
        return {
            None if day == _UNDATED else dt.date.fromisoformat(day)
            for day in day_strings
        }

    def unused_folders(self) -> list[str]:
        """List data folders unreferenced by the latest commit. Call only with no active writer."""
        referenced = {folder.split("/")[0] for folder in self.commit()["folders"]}
        names = files.list_child_names(self.spark, f"{self.location}/data")
        return [self._data_path(name) for name in names if name not in referenced]

    def _publish(self, parent_commit: dict[str, Any], **changes: Any) -> None:
        """Publish the commit after ``parent_commit``, failing if another writer already has."""
        commit = {**parent_commit, **changes, "version": parent_commit["version"] + 1}
        files.publish_json(self.spark, self._commit_path(commit["version"]), commit)

    def _read_folders(self, schema: str, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self._data_path, folders))

    def _write_parts(
        self, df: DataFrame, partition_by: str, sort_by: Sequence[str] = ()
    ) -> list[str]:
        """Write ``df`` partitioned by ``partition_by`` and return the relative partition paths."""
        folder = uuid.uuid4().hex
        # Rebalancing coalesces small partitions and splits skewed ones across tasks.
        sorted_df = df.hint("rebalance", partition_by).sortWithinPartitions(
            partition_by, *sort_by
        )
        sorted_df.write.partitionBy(partition_by).parquet(self._data_path(folder))
        names = files.list_child_names(self.spark, self._data_path(folder))
        return [
            f"{folder}/{name}" for name in names if name.startswith(f"{partition_by}=")
        ]

    def _oldest_outweighs_rest(self, folders: Sequence[str]) -> bool:
        base_size, *delta_sizes = (
            files.size_in_bytes(self.spark, self._data_path(f)) for f in folders
        )
        return base_size > sum(delta_sizes)

    def _commit_path(self, version: int) -> str:
        return f"{self.location}/commits/{version:010d}.json"

    def _data_path(self, folder: str) -> str:
        return f"{self.location}/data/{folder}"


class DayTable(_CommittedTable):
    """A table partitioned by period that supports reading and overwriting individual days.

    Only partitions containing those days are accessed. A day of None selects rows with a null date.
    """

    def create(
        self, df: DataFrame, day_column: str, period: str, **metadata: Any
    ) -> None:
        """Create the table partitioned by day, month or year, saving ``metadata`` in the commit."""
        layout = {
            "schema": df.schema.toDDL(),
            "day_column": day_column,
            "period": period,
        }
        folders = self._write(df, layout)
        self._publish(
            {"version": 0}, **layout, **metadata, folders=folders, changed_days=[]
        )

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the table, optionally filtered to ``days``."""
        commit = self.commit()
        if days is None:
            return self._read_folders(commit["schema"], commit["folders"])
        df = self._read_folders(
            commit["schema"], _find_partitions_for_days(days, commit)
        )
        return df.filter(is_in_days(days, commit["day_column"]))

    def replace_days(
        self, days: Collection[Day], df: DataFrame, **metadata: Any
    ) -> None:
        """Overwrite ``days`` with ``df``, removing any of those days that have no new rows."""
        commit = self.commit()
        affected_folders = _find_partitions_for_days(days, commit)
        unchanged_df = self._read_folders(commit["schema"], affected_folders).filter(
            ~is_in_days(days, commit["day_column"])
        )
        new_folders = self._write(unchanged_df.unionByName(df), commit)
        retained = sorted(set(commit["folders"]) - set(affected_folders))
        changed_days = sorted(map(_format_day, days))
        self._publish(
            commit,
            **metadata,
            folders=retained + new_folders,
            changed_days=changed_days,
        )

    def append(self, df: DataFrame, **metadata: Any) -> None:
        """Append rows and compact fragmented partitions. No days are recorded as changed."""
        commit, folders_by_period, to_compact = self.commit(), defaultdict(list), []
        for folder in commit["folders"]:
            folders_by_period[folder.partition("=")[2]].append(folder)
        for folders in folders_by_period.values():
            if len(folders) >= _MAX_CHANGE_FOLDERS:
                to_compact += (
                    folders[1:] if self._oldest_outweighs_rest(folders) else folders
                )
        existing_df = self._read_folders(commit["schema"], to_compact)
        new_folders = self._write(existing_df.unionByName(df), commit)
        retained = [folder for folder in commit["folders"] if folder not in to_compact]
        self._publish(
            commit, **metadata, folders=retained + new_folders, changed_days=[]
        )

    def _write(self, df: DataFrame, layout: dict[str, Any]) -> list[str]:
        day = F.col(layout["day_column"]).cast("string")
        period = F.coalesce(
            day.substr(1, _PERIOD_LENGTHS[layout["period"]]), F.lit(_UNDATED)
        )
        return self._write_parts(df.withColumn("period", period), "period")


class KeyedTable(_CommittedTable):
    """A merge-on-read table with one row per key, for frequent upserts across the key space.

    Upserts write only the changed rows and reads deduplicate to the latest row per key, so upserts
    are idempotent. Rows are hash-bucketed on the first key column and sorted within each bucket,
    so key lookups avoid a full table scan.
    """

    @classmethod
    def of(
        cls,
        df: DataFrame,
        location: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        buckets: int = 1,
    ) -> "KeyedTable":
        """Open the table at ``location``, or create an empty one with the schema of ``df``.

        The latest row per key has the highest ``order_by`` values, with ties going to the most
        recent write.
        """
        table = cls(df.sparkSession, location)
        if not table.version():
            layout = {"schema": df.schema.toDDL(), "keys": keys, "newest_by": order_by}
            table._publish(
                {"version": 0}, **layout, buckets=buckets, folders=[], changed_days=[]
            )
        return table

    def read(self, among: Column | None = None) -> DataFrame:
        """Read the latest row per key, applying any ``among`` filter before deduplication."""
        commit = self.commit()
        return self._newest_rows(commit["folders"], commit, among)

    def read_matching(self, wanted: DataFrame) -> DataFrame:
        """Read current rows matching the materialized table ``wanted`` on the first key column."""
        commit = self.commit()
        buckets = {
            f"bucket={n}"
            for (n,) in wanted.select(_hash_bucket(commit)).distinct().collect()
        }
        folders = [
            folder for folder in commit["folders"] if folder.split("/")[1] in buckets
        ]
        return self._newest_rows(folders, commit, wanted=wanted)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        commit = self.commit()
        self._publish(commit, folders=self._write(df, commit), changed_days=[])

    def upsert(
        self, df: DataFrame, changed_days: Collection[Day] = (), **metadata: Any
    ) -> None:
        """Insert or update rows from ``df``, which must have unique keys.

        ``changed_days`` and ``metadata`` are saved in the commit.
        """
        commit = self.commit()
        folders = commit["folders"] + self._write(df, commit)
        if len(_group_folders_by_write(folders)) > _MAX_CHANGE_FOLDERS:
            folders = self._compact(folders, commit)
        day_strings = sorted(map(_format_day, changed_days))
        self._publish(commit, **metadata, folders=folders, changed_days=day_strings)

    def _compact(self, folders: list[str], layout: dict[str, Any]) -> list[str]:
        """Compact the delta layers, including the base layer unless it exceeds their total size."""
        layers = _group_folders_by_write(folders)
        write_ids = [layer[0].split("/")[0] for layer in layers]
        retained = layers[0] if self._oldest_outweighs_rest(write_ids) else []
        return retained + self._write(
            self._newest_rows(folders[len(retained) :], layout), layout
        )

    def _newest_rows(
        self,
        folders: Sequence[str],
        layout: dict[str, Any],
        among: Column | None = None,
        wanted: DataFrame | None = None,
    ) -> DataFrame:
        layer_dfs = [
            self._read_folders(layout["schema"], layer).withColumn(
                "_layer", F.lit(index)
            )
            for index, layer in enumerate(_group_folders_by_write(folders) or [[]])
        ]
        df = reduce(DataFrame.unionByName, layer_dfs)
        keys = layout["keys"]
        if among is not None:
            df = df.filter(among)
        if wanted is not None and folders:
            df = join_lookup(df, wanted.select(keys[0]), keys[:1], "left_semi")
        if len(layer_dfs) > 1:
            df = latest_per_key(df, keys, [*layout["newest_by"], "_layer"])
        return df.drop("_layer")

    def _write(self, df: DataFrame, layout: dict[str, Any]) -> list[str]:
        bucketed_df = df.withColumn("bucket", _hash_bucket(layout))
        return self._write_parts(bucketed_df, "bucket", layout["keys"])


def append_new_rows(
    df: DataFrame, location: str, keys: Sequence[str], partition_by: str | None = None
) -> DataFrame:
    """Append rows with new keys to a plain Parquet table and return the full table.

    Loads are idempotent, and retrying an interrupted load adds only the missing rows.
    """
    spark = df.sparkSession
    if files.exists(spark, location):
        # Only existing keys that match on the first key column (e.g. file name) need comparing.
        existing_keys_df = spark.read.schema(df.schema).parquet(location).select(*keys)
        incoming_keys_df = materialize(df.select(keys[0]).distinct())
        candidate_keys_df = join_lookup(
            existing_keys_df, incoming_keys_df, keys[:1], "left_semi"
        )
        df = df.join(candidate_keys_df, list(keys), "left_anti").select(*df.columns)
    df.write.mode("append").parquet(location, partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(location)


def collect_distinct_days(days_df: DataFrame) -> set[Day]:
    """Collect a single date column's distinct values. The result is bounded by the date range."""
    return {day for (day,) in days_df.distinct().collect()}


def is_in_days(days: Collection[Day], day_column: str) -> Column:
    """Return a predicate that tests whether ``day_column`` is in ``days`` and is never null."""
    date_literals = ", ".join(f"DATE '{day}'" for day in days if day) or "NULL"
    matches_null = F.col(day_column).isNull() & F.lit(None in days)
    return F.coalesce(F.expr(f"{day_column} IN ({date_literals})"), matches_null)


def _group_folders_by_write(folders: Sequence[str]) -> list[list[str]]:
    """Group folders by the write that created them, oldest first."""
    return [
        list(layer)
        for _, layer in groupby(folders, lambda folder: folder.split("/")[0])
    ]


def _hash_bucket(layout: dict[str, Any]) -> Column:
    return F.pmod(F.xxhash64(layout["keys"][0]), F.lit(layout["buckets"]))


def _format_day(day: Day) -> str:
    return day.isoformat() if day else _UNDATED


def _find_partitions_for_days(
    days: Collection[Day], commit: dict[str, Any]
) -> list[str]:
    prefix_length = _PERIOD_LENGTHS[commit["period"]]
    periods = {day.isoformat()[:prefix_length] if day else _UNDATED for day in days}
    return [
        folder for folder in commit["folders"] if folder.partition("=")[2] in periods
    ]
