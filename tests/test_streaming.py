"""Streaming results must match batch results regardless of micro-batch boundaries or restarts."""

from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from moodtape import schemas
from moodtape.ml.classifier import Forest, ForestSettings, TrainingSet
from moodtape.plans.scoring import run_forecast
from moodtape.queries import datasets, model_inputs_sql, streams_sql, study_sql
from moodtape.sources.tables import DayTable, KeyedTable
from moodtape.storage.workspace import materialize
from moodtape.streaming import account_days, fills, late_index
from moodtape.streaming.runner import Feed
from tests.helpers import (
    assert_same_rows,
    fill_row,
    handoff_row,
    sentiment_row,
    run_sql,
    run_in_parallel,
    inject_failure,
    write_parquet,
)

# Maps each job to (streaming source table, static input tables, SQL for the expected result).
JOBS = {
    fills.stream_complete_fills: ("fills", ["sentiment"], study_sql.COMPLETE_FILLS),
    fills.stream_sentiment_performance: (
        "fills",
        ["sentiment"],
        study_sql.PERFORMANCE_BY_SENTIMENT,
    ),
    fills.stream_daily_long_short: ("fills", ["sentiment"], study_sql.DAILY_LONG_SHORT),
    fills.stream_account_scorecard: (
        "fills",
        ["sentiment"],
        study_sql.ACCOUNT_SCORECARD,
    ),
    fills.stream_quality_monitor: ("fills", [], streams_sql.QUALITY_BY_DAY),
    account_days.stream_daily_features: (
        "handoff",
        [],
        model_inputs_sql.DAILY_FEATURES,
    ),
}


def run_with_injected_failure(spark, job, source_path, job_args, work_dir):
    """Stream a table as four files, simulating a crash after the second batch is written."""
    rows = pq.read_table(source_path)
    landing_dir = work_dir / "landing"
    output_dir = work_dir / "output"
    landing_dir.mkdir()
    batches = [rows[:300], rows[300:650], rows[650:650], rows[650:]]
    feed = Feed(str(landing_dir), files_per_batch=1)
    for batch_id in (0, 1):
        pq.write_table(batches[batch_id], landing_dir / f"{batch_id}.parquet")
    job(spark, feed, *job_args, str(output_dir))
    # Delete the commit log entry so Spark reprocesses the second batch, as it would after a crash.
    for commit_file in ("1", ".1.crc"):
        (output_dir / "progress" / "commits" / commit_file).unlink()
    for batch_id in (2, 3):
        pq.write_table(batches[batch_id], landing_dir / f"{batch_id}.parquet")
    return job(spark, feed, *job_args, str(output_dir)).collect()


@pytest.fixture(scope="module")
def results(spark, awkward_dir, tmp_path_factory):
    def run_job(job, work_dir):
        source_table, static_tables, _ = JOBS[job]
        job_args = datasets.table_paths(awkward_dir, *static_tables)
        return run_with_injected_failure(
            spark, job, datasets.path(awkward_dir, source_table), job_args, work_dir
        )

    return run_in_parallel(
        {job: partial(run_job, job, tmp_path_factory.mktemp("stream")) for job in JOBS}
    )


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_crash_recovery_does_not_lose_or_duplicate_rows(results, awkward_dir, job):
    assert_same_rows(results[job].result(), run_sql(awkward_dir, JOBS[job][2])[1])


def test_streamed_forecasts_equal_batch_forecasts(spark, awkward_dir, tmp_path):
    model_path = str(tmp_path / "model")
    handoff_path = datasets.path(awkward_dir, "handoff")
    training_set = TrainingSet.prepare(
        datasets.load_train_test_split(spark, awkward_dir).filter("is_train")
    )
    Forest.fit(training_set, ForestSettings(trees=10, max_depth=4)).save(
        spark, model_path
    )
    streamed = run_with_injected_failure(
        spark, account_days.stream_forecasts, handoff_path, [model_path], tmp_path
    )
    assert_same_rows(
        streamed, run_forecast(spark, model_path, handoff_path, str(tmp_path / "batch"))
    )


def test_forecast_batch_materializes_one_day_per_account(spark, tmp_path, monkeypatch):
    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    rows = [
        handoff_row(account=a, index_date=f"2024-03-0{day}")
        for a in "AB"
        for day in "12345"
    ]
    write_parquet(tmp_path / "handoff.parquet" / "0.parquet", rows, schemas.HANDOFF)
    model_path = str(tmp_path / "model")
    feed = Feed(str(tmp_path / "handoff.parquet"))
    row_counts = []
    training_set = TrainingSet.prepare(datasets.labelled_days(spark, str(tmp_path)))
    Forest.fit(training_set, ForestSettings(trees=1, max_depth=1)).save(
        spark, model_path
    )
    monkeypatch.setattr(account_days, "materialize", materialize_spy)
    forecasts_df = account_days.stream_forecasts(
        spark, feed, model_path, str(tmp_path / "output")
    )
    assert_same_rows(
        forecasts_df.selectExpr("account", "day(trade_date)"), [("A", 5), ("B", 5)]
    )
    assert row_counts == [2]


def test_replay_publishes_one_version_per_batch(spark, awkward_dir, tmp_path):
    fills_path, sentiment_path = datasets.table_paths(awkward_dir, "fills", "sentiment")
    original_conf = spark.conf.getAll
    feed = Feed.replay(spark, fills_path, batches=4)
    fills.stream_sentiment_performance(spark, feed, sentiment_path, str(tmp_path))
    assert (
        KeyedTable(spark, str(tmp_path / "performance_by_sentiment")).version() == 1 + 4
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_feed_returns_empty_table(spark, awkward_dir, tmp_path, job):
    (tmp_path / "landing").mkdir()
    _, static_tables, sql = JOBS[job]
    job_args = datasets.table_paths(awkward_dir, *static_tables)
    result_df = job(
        spark, Feed(str(tmp_path / "landing")), *job_args, str(tmp_path / "output")
    )
    assert (result_df.columns, result_df.collect()) == (
        run_sql(awkward_dir, sql)[0],
        [],
    )


def test_single_account_batch_reads_and_writes_one_bucket(spark, tmp_path):
    def ingest_batch(name, rows):
        write_parquet(tmp_path / "landing" / f"{name}.parquet", rows, schemas.HANDOFF)
        account_days.stream_daily_features(
            spark, Feed(str(tmp_path / "landing")), str(tmp_path)
        )
        return set((tmp_path / "daily_features").rglob("*.parquet"))

    initial_files = ingest_batch(
        "history", [handoff_row(account=f"a{n}") for n in range(200)]
    )
    (account_file,) = (
        path
        for path in initial_files
        if "a7" in pq.read_table(path)["account"].to_pylist()
    )
    # Corrupt the other buckets so that reading any of them would fail the batch.
    for path in initial_files - {account_file}:
        path.write_bytes(b"unreadable")
    (new_file,) = (
        ingest_batch("news", [handoff_row(account="a7", index_date="2024-03-02")])
        - initial_files
    )
    assert len(initial_files) == 16 and new_file.parent.name == account_file.parent.name
    assert pq.read_table(new_file)["next_day_trades"].to_pylist() == [1, None]


def test_fills_are_held_for_late_sentiment_across_restarts(
    spark, tmp_path, monkeypatch
):
    def run_stream(run_id, trade_days, sentiment_rows):
        rows = [
            fill_row(trade_id=run_id, timestamp_ist=f"0{day}-03-2024 09:00")
            for day in trade_days
        ]
        write_parquet(tmp_path / "fills" / f"{run_id}.parquet", rows, schemas.FILLS)
        write_parquet(
            tmp_path / "index" / f"{run_id}.parquet", sentiment_rows, schemas.SENTIMENT
        )
        feeds = Feed(str(tmp_path / "fills")), Feed(str(tmp_path / "index"))
        result_df = late_index.stream_late_index(spark, *feeds, str(tmp_path / "out"))
        return result_df.selectExpr(
            "trade_id", "day(date_only)", "classification", "status"
        )

    held = [(1, 2, None, "held")]
    invalid_sentiment = [sentiment_row("2024-03-02", None)]
    assert_same_rows(
        run_stream(1, [1, 1, 2], invalid_sentiment), [(1, 1, None, "held")] * 2 + held
    )
    inject_failure(monkeypatch, DayTable, "append", call=2, after=True)
    with pytest.raises(StreamingQueryException, match="SimulatedStop"):
        run_stream(2, [1], [sentiment_row("2024-03-01", "Fear")])
    run_stream(3, [1], [])
    released = [
        (n, 1, sentiment, "released")
        for n in (1, 1, 2, 3)
        for sentiment in ("Fear", "Greed")
    ]
    assert_same_rows(
        run_stream(4, [], [sentiment_row("2024-03-01", "Greed")]), released + held
    )
