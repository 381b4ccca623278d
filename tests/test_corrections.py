"""Tests that merges are idempotent, resumable and independent of update batching and order."""

import datetime as dt

import pyarrow.parquet as pq
import pytest

from moodtape import schemas
from moodtape.plans import corrections
from moodtape.queries import corrections_sql, datasets
from moodtape.sources.fill_store import FillStore, StoreLayout
from moodtape.sources.tables import DayTable
from moodtape.storage import files
from tests.helpers import (
    SimulatedStop,
    assert_same_rows,
    fill_row,
    sentiment_row,
    run_sql,
    inject_failure,
    write_parquet,
)

LAYOUTS = [
    pytest.param(StoreLayout("month", id_buckets=1, fold_share=1.0), id="never folded"),
    pytest.param(
        StoreLayout("day", id_buckets=4, fold_share=0.04), id="daily and folded"
    ),
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, layout
):
    fills_path = datasets.path(awkward_dir, "fills")
    store = corrections.open_fill_store(spark, fills_path, str(tmp_path), layout)
    updates_df = datasets.fill_updates(spark, awkward_dir)
    for batch_filter in ("delivery_id >= 80", "delivery_id < 30", "delivery_id < 100"):
        store.merge(updates_df.filter(batch_filter))
    version = store.version()
    store.merge(updates_df)
    assert store.version() == version
    assert (store.fills.version() > 1) == (layout.fold_share < 1)
    expected = run_sql(awkward_dir, corrections_sql.MERGED_FILLS)[1]
    assert_same_rows(store.read().select(*schemas.FILLS), expected)


def test_single_correction_writes_one_row_without_reading_fills(
    spark, awkward_dir, tmp_path
):
    store = corrections.open_fill_store(
        spark, datasets.path(awkward_dir, "fills"), str(tmp_path)
    )
    files_before, store.fills.read = set(tmp_path.rglob("*.parquet")), None
    updates_df = datasets.fill_updates(spark, awkward_dir).dropna(subset="trade_id")
    store.merge(updates_df.orderBy("delivery_id").limit(1))
    (new_file,) = set(tmp_path.rglob("*.parquet")) - files_before
    assert pq.read_metadata(new_file).num_rows == 1


@pytest.mark.parametrize("commit", [3, 4, 5])
def test_interrupted_merge_leaves_table_usable(
    spark, awkward_dir, tmp_path, monkeypatch, commit
):
    inputs = datasets.table_paths(awkward_dir, "fills", "fill_updates")
    inject_failure(monkeypatch, files, "publish_json", call=commit)
    with pytest.raises(SimulatedStop):
        corrections.run_fill_merge(spark, *inputs, str(tmp_path))
    stored_df = FillStore(spark, str(tmp_path)).read()
    assert stored_df.count() == datasets.fills(spark, awkward_dir).count()

    merged_df = corrections.run_fill_merge(spark, *inputs, str(tmp_path))
    assert_same_rows(merged_df, run_sql(awkward_dir, corrections_sql.MERGED_FILLS)[1])
    rejected_df = spark.read.parquet(str(tmp_path / "rejected_updates"))
    assert_same_rows(
        rejected_df.select("delivery_id", "trade_id"), [(1, None), (2, None)]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_refresh_resumes_between_table_commits(
    spark, awkward_dir, tmp_path, monkeypatch, layout
):
    inputs = datasets.table_paths(awkward_dir, "fills", "fill_updates", "sentiment")
    inject_failure(monkeypatch, FillStore, "merge", call=2, after=True)
    with pytest.raises(SimulatedStop):
        corrections.run_daily_pnl_refresh(spark, *inputs, str(tmp_path), layout=layout)
    refreshed_df = corrections.run_daily_pnl_refresh(spark, *inputs, str(tmp_path))
    assert_same_rows(
        refreshed_df, run_sql(awkward_dir, corrections_sql.CORRECTED_DAILY_PNL)[1]
    )
    assert FillStore(spark, str(tmp_path)).version() == 1 + 3


def test_fill_date_change_recomputes_only_affected_days(spark, tmp_path):
    days = [dt.date(2024, month, 1) for month in (1, 2, 3, 4)]
    times = [day.strftime("%d-%m-%Y 09:00") for day in days]
    moved_fill = fill_row(
        trade_id=0, timestamp_ist=times[3], closed_pnl=7.0, delivery_id=1
    )
    incomplete_fill = fill_row(
        trade_id=1, timestamp_ist=times[1], fee=None, delivery_id=2
    )
    updates = [
        row | {"received_at": dt.datetime(2024, 5, 1)}
        for row in (moved_fill, incomplete_fill)
    ]
    tables = {
        "fills": (
            [fill_row(trade_id=n, timestamp_ist=times[n]) for n in range(3)],
            schemas.FILLS,
        ),
        "updates": (updates, schemas.FILL_UPDATES),
        "index": ([sentiment_row(str(day)) for day in days], schemas.SENTIMENT),
    }
    inputs = [
        write_parquet(tmp_path / f"{name}.parquet", *spec)
        for name, spec in tables.items()
    ]
    refreshed_df = corrections.run_daily_pnl_refresh(
        spark, *inputs, str(tmp_path / "store")
    )
    assert_same_rows(refreshed_df, [("A", days[2], 0.0, 1), ("A", days[3], 7.0, 1)])
    recomputed_days = DayTable(
        spark, str(tmp_path / "store" / "daily_pnl")
    ).days_changed_since(1)
    assert recomputed_days == {days[0], days[1], days[3]}


def test_empty_updates_create_no_new_version(spark, awkward_dir, tmp_path):
    fills_path, sentiment_path = datasets.table_paths(awkward_dir, "fills", "sentiment")
    updates_path = write_parquet(tmp_path / "updates.parquet", [], schemas.FILL_UPDATES)
    corrections.run_daily_pnl_refresh(
        spark, fills_path, updates_path, sentiment_path, str(tmp_path)
    )
    assert DayTable(spark, str(tmp_path / "daily_pnl")).version() == 1


def test_sentiment_merge_is_resumable_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    inputs = datasets.table_paths(awkward_dir, "sentiment", "sentiment_lines")
    inject_failure(monkeypatch, files, "publish_json", call=2)
    with pytest.raises(SimulatedStop):
        corrections.run_sentiment_merge(spark, *inputs, str(tmp_path))
    stored_df = DayTable(spark, str(tmp_path / "sentiment")).read()
    assert {row.origin for row in stored_df.collect()} == {"stored"}
    for _ in range(2):
        merged_df = corrections.run_sentiment_merge(spark, *inputs, str(tmp_path))
        assert_same_rows(
            merged_df, run_sql(awkward_dir, corrections_sql.MERGED_SENTIMENT)[1]
        )
