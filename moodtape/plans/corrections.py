"""Incremental jobs that merge fill corrections and sentiment index revisions into stored tables.

All jobs are safe to rerun after an interruption: committed work is detected and skipped.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.operators import revisions
from moodtape.operators.enrichment import build_complete_fills
from moodtape.operators.exports import ParsedExport
from moodtape.operators.reports import daily_pnl
from moodtape.sources.fill_store import FillStore, StoreLayout
from moodtape.sources.inputs import (
    read_fill_updates,
    read_fills,
    read_lines,
    read_sentiment,
)
from moodtape.sources.tables import DayTable, append_new_rows, collect_distinct_days
from moodtape.storage.workspace import frees_scratch, materialize


def run_fill_merge(
    spark: SparkSession,
    fills: str,
    updates: str,
    store: str,
    layout: StoreLayout = StoreLayout(),
) -> DataFrame:
    """Upsert late-arriving and corrected fills into ``store`` and return all stored fills.

    The first run initializes the store from ``fills``. Updates without a trade ID are quarantined
    in ``rejected_updates``.
    """
    fill_store = open_fill_store(spark, fills, store, layout)
    fill_updates = read_fill_updates(spark, updates)
    _quarantine_missing_ids(fill_updates, store)
    fill_store.merge(fill_updates)
    return fill_store.read().select(*schemas.FILLS)


@frees_scratch
def run_daily_pnl_refresh(
    spark: SparkSession,
    fills: str,
    updates: str,
    sentiment: str,
    store: str,
    batches: int = 3,
    layout: StoreLayout = StoreLayout(),
) -> DataFrame:
    """Merge updates in batches and incrementally refresh the ``daily_pnl`` table in ``store``.

    Only the days affected by each batch are recomputed. Returns the daily PnL.
    """
    sentiment_index = read_sentiment(spark, sentiment)
    fill_store = open_fill_store(spark, fills, store, layout)
    pnl_table = DayTable(spark, f"{store}/daily_pnl")
    refresh_daily_pnl(pnl_table, fill_store, sentiment_index)
    fill_updates = read_fill_updates(spark, updates)
    _quarantine_missing_ids(fill_updates, store)
    for batch in _split_into_ordered_batches(fill_updates, batches):
        fill_store.merge(batch)
        refresh_daily_pnl(pnl_table, fill_store, sentiment_index)
    return pnl_table.read()


@frees_scratch
def run_sentiment_merge(
    spark: SparkSession, sentiment: str, sentiment_files: str, store: str
) -> DataFrame:
    """Merge a newer index export into the ``sentiment`` table in ``store`` and return the table.

    The first run initializes the table from the ``sentiment`` input. Each date in the export
    overwrites all existing rows for that date.
    """
    table = DayTable(spark, f"{store}/sentiment")
    if not table.version():
        initial_records = revisions.get_stored_index_records(
            read_sentiment(spark, sentiment)
        )
        table.create(initial_records, "index_date", period="year")
    export = ParsedExport(read_lines(spark, sentiment_files), schemas.SENTIMENT_EXPORT)
    updates = materialize(revisions.get_downloaded_index_records(export.rows()))
    table.replace_days(collect_distinct_days(updates.select("index_date")), updates)
    return table.read()


def open_fill_store(
    spark: SparkSession, fills: str, store: str, layout: StoreLayout = StoreLayout()
) -> FillStore:
    """Open the fill store, initializing it from ``fills`` if it does not exist."""
    fill_store = FillStore(spark, store)
    if not fill_store.exists():
        fill_store.create(read_fills(spark, fills), layout)
    return fill_store


def refresh_daily_pnl(
    pnl_table: DayTable, fill_store: FillStore, sentiment: DataFrame
) -> None:
    """Recompute daily PnL for the days whose fills have changed since the last refresh.

    The PnL table records the fill store version it was computed from. If a job stops between the
    two table commits, the next call picks up the unprocessed changes.
    """

    def compute_pnl(stored_fills: DataFrame) -> DataFrame:
        return daily_pnl(
            build_complete_fills(stored_fills.select(*schemas.FILLS), sentiment)
        )

    version = fill_store.version()
    if not pnl_table.version():
        period = fill_store.fills.commit()["period"]
        pnl_table.create(
            compute_pnl(fill_store.read()), "date_only", period, fills_version=version
        )
    elif days := fill_store.days_changed_since(pnl_table.commit()["fills_version"]):
        pnl_table.replace_days(
            days, compute_pnl(fill_store.read(days)), fills_version=version
        )


def _quarantine_missing_ids(fill_updates: DataFrame, store: str) -> None:
    rejected = fill_updates.filter(F.col("trade_id").isNull()).distinct()
    append_new_rows(rejected, f"{store}/rejected_updates", ["delivery_id"])


def _split_into_ordered_batches(
    fill_updates: DataFrame, batches: int
) -> Iterator[DataFrame]:
    """Split updates into roughly equal batches by ``delivery_id`` range, oldest first."""
    quantiles = [i / batches for i in range(1, batches + 1)]
    upper_bounds = (
        fill_updates.agg(F.percentile_approx("delivery_id", quantiles)).first()[0] or []
    )
    remaining = fill_updates
    for upper_bound in upper_bounds[:-1]:
        yield remaining.filter(F.col("delivery_id") <= upper_bound)
        remaining = fill_updates.filter(F.col("delivery_id") > upper_bound)
    yield remaining
