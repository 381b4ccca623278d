"""Upsert logic for applying corrected fills and revised index records to stored data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtape.functions.measures import metric_aggregates
from moodtape.operators.enrichment import (
    build_complete_fills,
    with_index_date,
    drop_incomplete,
)
from moodtape.operators.exports import LINE_KEY
from moodtape.operators.joins import join_lookup
from moodtape.operators.ranking import latest_per_key
from moodtape.storage.workspace import materialize


def upsert_by_key(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Return all rows of ``updates``, plus the ``target`` rows whose key has no update."""
    unchanged = join_lookup(target, updates.select(key), [key], "left_anti")
    return unchanged.unionByName(updates.select(*target.columns))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update per trade id, dropping null ids because they cannot be applied."""
    valid_updates = updates.filter(F.col("trade_id").isNotNull())
    return latest_per_key(valid_updates, ["trade_id"], ["delivery_id"])


def apply_fill_updates(fills: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest update per trade id into ``fills``, replacing all rows with that id."""
    return upsert_by_key(fills, materialize(get_latest_updates(updates)), "trade_id")


def get_stored_index_records(sentiment: DataFrame) -> DataFrame:
    """Return the complete rows of the stored index, tagged with their ``origin``."""
    return drop_incomplete(with_index_date(sentiment)).withColumn(
        "origin", F.lit("stored")
    )


def get_downloaded_index_records(download: DataFrame) -> DataFrame:
    """Return the last complete record per day in an ingested download, by file and then line."""
    latest_records = latest_per_key(drop_incomplete(download), ["index_date"], LINE_KEY)
    return latest_records.drop(*LINE_KEY).withColumn("origin", F.lit("download"))


def apply_index_updates(sentiment: DataFrame, download: DataFrame) -> DataFrame:
    """Upsert downloaded records into the index, replacing all stored rows with the same date."""
    updates = materialize(get_downloaded_index_records(download))
    return upsert_by_key(get_stored_index_records(sentiment), updates, "index_date")


def restated_performance(
    fills: DataFrame, sentiment: DataFrame, download: DataFrame
) -> DataFrame:
    """Compare performance per sentiment class under the stored (old) and revised (new) index.

    Both versions of the index are joined together, so the fills are read only once.
    """
    old_index = get_stored_index_records(sentiment).withColumn("version", F.lit("old"))
    new_index = apply_index_updates(sentiment, download).withColumn(
        "version", F.lit("new")
    )
    versions = ["old", "new"]
    metrics = ["total_pnl", "mean_pnl", "win_rate"]
    pivoted = (
        build_complete_fills(fills, old_index.unionByName(new_index))
        .groupBy("classification")
        .pivot("version", versions)
        .agg(F.count("closed_pnl").alias("trades"), *metric_aggregates(*metrics))
    )
    columns = [
        f"{version}_{name}" for name in ["trades", *metrics] for version in versions
    ]
    return pivoted.select("classification", *columns).fillna(
        0, ["old_trades", "new_trades"]
    )
