"""Merge-on-read fill storage whose update cost scales with the corrections, not the table size."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.operators import revisions
from moodtape.operators.enrichment import nullify_non_finite, trading_day
from moodtape.sources.tables import (
    Day,
    DayTable,
    KeyedTable,
    collect_distinct_days,
    is_in_days,
)
from moodtape.storage.workspace import materialize, scratch_scope


@dataclass(frozen=True)
class StoreLayout:
    """Physical layout of a store. It is fixed at creation and does not affect the data."""

    # Partition granularity: day, month or year. Use day if daily volume produces large files.
    period: str = "month"
    # Number of hash buckets in the index. A single trade ID lookup reads one bucket.
    id_buckets: int = 16
    # Compact corrections into the fills once they exceed this fraction of the initial fill count.
    fold_share: float = 0.1


class FillStore:
    """A logical fills table backed by three tables in one folder.

    ``fills`` is the base table, partitioned by period. ``corrections`` holds the latest delivery
    per trade ID and overrides base rows on read until compaction. ``fill_days`` maps each ID to
    its original days, so a merge can find the affected days without scanning the fills.
    """

    def __init__(self, spark: SparkSession, store: str):
        self.fills = DayTable(spark, f"{store}/fills")
        self.corrections = KeyedTable(spark, f"{store}/corrections")
        self.fill_days = KeyedTable(spark, f"{store}/fill_days")

    def exists(self) -> bool:
        """Return whether ``create`` has completed."""
        return self.fill_days.version() > 1

    def create(self, fills: DataFrame, layout: StoreLayout = StoreLayout()) -> None:
        """Write the initial fills. Retrying after a failure creates the missing tables."""
        fills_df = _to_storage_schema(
            fills.withColumn("delivery_id", F.lit(None).cast("bigint"))
        )
        KeyedTable.of(
            fills_df.withColumn("version", F.lit(0)),
            self.corrections.location,
            ["trade_id"],
            buckets=layout.id_buckets,
        )
        if not self.fills.version():
            metadata = {
                "fold_rows": layout.fold_share * fills_df.count(),
                "folded_version": 1,
            }
            self.fills.create(fills_df, "date_only", layout.period, **metadata)
        days_df = (
            self.fills.read().select("trade_id", "date_only").dropna(subset="trade_id")
        )
        KeyedTable.of(
            days_df, self.fill_days.location, days_df.columns, buckets=layout.id_buckets
        )
        self.fill_days.replace(days_df.distinct())

    def version(self) -> int:
        """Return the store version, which increases with every merge that applies changes."""
        return self.corrections.version()

    def days_changed_since(self, version: int) -> set[Day]:
        """Return the days that had fills added or removed after ``version``."""
        return self.corrections.days_changed_since(version)

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read fills with their trading day and latest delivery ID, optionally filtered by day."""
        compacted_version = self.fills.commit()["folded_version"]
        fills_df = self.fills.read(days)
        if compacted_version < self.version():
            pending_df = self.corrections.read(
                among=F.col("version") > compacted_version
            )
            fills_df = revisions.upsert_by_key(fills_df, pending_df, "trade_id")
        return (
            fills_df if days is None else fills_df.filter(is_in_days(days, "date_only"))
        )

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert deliveries that are newer than the stored record for their trade ID."""
        id_type = self.corrections.read().schema["trade_id"].dataType
        typed_df = updates_df.withColumn("trade_id", F.col("trade_id").cast(id_type))
        with scratch_scope(self.fills.spark):
            incoming_df = materialize(
                _to_storage_schema(revisions.get_latest_updates(typed_df))
            )
            applied_df = self.corrections.read_matching(incoming_df).select(
                "trade_id", F.struct("delivery_id", "date_only").alias("applied")
            )
            joined_df = incoming_df.join(applied_df, "trade_id", "left")
            is_newer = "applied IS NULL OR delivery_id > applied.delivery_id"
            newer_df = materialize(joined_df.filter(is_newer))
            if n_rows := newer_df.count():
                delta_df = newer_df.drop("applied").withColumn(
                    "version", F.lit(self.version() + 1)
                )
                n_applied = self._n_applied(self.version()) + n_rows
                self.corrections.upsert(
                    delta_df, self._days_touched(newer_df), n_applied=n_applied
                )
            self._fold_if_due()

    def _days_touched(self, updates_df: DataFrame) -> set[Day]:
        original_days_df = self.fill_days.read_matching(
            updates_df.filter("applied IS NULL")
        )
        corrected_days_df = updates_df.filter("applied IS NOT NULL").select(
            "applied.date_only"
        )
        previous_days_df = original_days_df.select("date_only").union(corrected_days_df)
        return collect_distinct_days(
            previous_days_df.union(updates_df.select("date_only"))
        )

    def _fold_if_due(self) -> None:
        state = self.fills.commit()
        version = self.version()
        if (
            self._n_applied(version) - self._n_applied(state["folded_version"])
            > state["fold_rows"]
        ):
            changed_days = self.days_changed_since(state["folded_version"])
            self.fills.replace_days(
                changed_days, self.read(changed_days), folded_version=version
            )

    def _n_applied(self, version: int) -> int:
        return self.corrections.commit(version).get("n_applied", 0)


def _to_storage_schema(fills: DataFrame) -> DataFrame:
    return nullify_non_finite(fills).select(
        *schemas.FILLS, "delivery_id", trading_day()
    )
