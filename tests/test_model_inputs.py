"""Hand-computed test cases for cleaning, features, labels, train/test split and preprocessing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.errors import UnusableInputError
from moodtape.ml.preprocessing import Preprocessor
from moodtape.operators import features, labels
from moodtape.operators.cleaning import clean_fills
from moodtape.plans import study, training_set
from moodtape.queries import datasets, model_inputs_sql
from moodtape.sources.inputs import read_handoff
from tests.helpers import (
    SimulatedStop,
    assert_same_rows,
    fill_row,
    df_from_dicts,
    handoff_row,
    sentiment_row,
    run_sql,
    inject_failure,
    df_from_tuples,
    write_parquet,
)


def daily(spark, rows):
    return features.daily_features(
        clean_fills(df_from_dicts(spark, rows, schemas.HANDOFF))
    )


def march_date(day):
    return dt.date(2024, 3, day)


def test_date_column_is_selected_per_table(spark):
    rows = [("A", "2024-03-01", "05-03-2024 10:00"), ("A", None, "06-03-2024 10:00")]
    df = df_from_tuples(
        spark, "account string, index_date string, timestamp_ist string", rows
    )
    assert [row.trade_date for row in clean_fills(df).collect()] == [march_date(1)]
    fallback_rows = clean_fills(df.drop("index_date")).collect()
    assert [row.trade_date for row in fallback_rows] == [march_date(5), march_date(6)]
    assert (
        fallback_rows[0].win_num,
        fallback_rows[0].side,
        fallback_rows[0].freq_group,
    ) == (0, None, "Unknown")
    with pytest.raises(UnusableInputError, match="no date column"):
        clean_fills(df.select("account"))


def test_only_true_string_counts_as_win(spark):
    rows = [
        handoff_row(win=win) for win in ["True", "TRUE", "false", "1", "true ", None]
    ]
    cleaned_df = clean_fills(df_from_dicts(spark, rows, schemas.HANDOFF))
    assert [row.win_num for row in cleaned_df.collect()] == [1, 1, 0, 0, 0, 0]


def test_daily_features_handle_nulls_and_ties(spark):
    rows = [
        handoff_row(closed_pnl="n/a", size_usd="-30", classification="Greed"),
        handoff_row(
            closed_pnl=None, size_usd="10", trade_id=None, side="buy", coin=None
        ),
    ]
    day = daily(spark, rows).first()
    assert (day.realized_pnl, day.mean_trade_pnl) == (0.0, None)
    assert (day.total_volume_usd, day.avg_trade_size_usd, day.unique_coins) == (
        40.0,
        20.0,
        1,
    )
    assert (day.buy_count, day.sell_count, day.buy_ratio) == (2, -1, 2.0)
    assert day.market_regime == "Fear"


def test_targets_and_buckets_use_next_active_day(spark):
    days = [
        ("A", 1, 30),
        ("A", 2, -10),
        ("A", 15, 20),
        ("B", 1, 4),
        ("B", 15, 6),
        ("C", 2, -2),
    ]
    rows = [
        handoff_row(account=a, index_date=str(march_date(d)), closed_pnl=str(p))
        for a, d, p in days
    ]
    labelled_df = labels.labelled_days(labels.with_buckets(daily(spark, rows)))
    columns = [
        *features.DAY_KEY,
        labels.LABEL,
        "bucket_low_threshold",
        "bucket_high_threshold",
    ]
    assert_same_rows(
        labelled_df.select(*columns),
        [
            ("A", march_date(1), "Loss", 0.56, 10.76),
            ("A", march_date(2), "Profit", 0.56, 10.76),
            ("B", march_date(1), "Neutral", 0.56, 10.76),
        ],
    )


def test_bucketing_requires_next_day_target(spark):
    with pytest.raises(UnusableInputError, match="next-day target"):
        labels.with_buckets(
            daily(spark, [handoff_row(account="A"), handoff_row(account="B")])
        )


def test_rolling_windows_count_calendar_days(spark):
    days = [(1, "1"), (7, "2"), (8, "4"), (31, "8")]
    rows = [
        handoff_row(index_date=str(march_date(day)), closed_pnl=pnl)
        for day, pnl in days
    ]
    rolling_df = features.build_rolling_features(daily(spark, rows)).orderBy(
        "trade_date"
    )
    result_df = rolling_df.select(
        "days_since_previous", "pnl_sum_7d", "active_days_30d"
    )
    assert result_df.collect() == [(None, 1, 1), (6, 3, 2), (1, 6, 3), (23, 8, 3)]


def test_model_inputs_are_clipped_and_missing_columns_added(spark):
    fees = [5e12, -5e12, 3.0, float("inf"), float("nan"), None]
    clipped = labels.prepare_model_inputs(
        df_from_tuples(spark, "total_fees double", zip(fees))
    ).collect()
    assert [row.total_fees for row in clipped] == [1e12, -1e12, 3.0, None, None, None]
    assert (clipped[0].win_rate, clipped[0].market_regime) == (None, "Unknown")


@pytest.mark.parametrize(
    ("days", "expected"),
    [
        pytest.param([1, 2, 3, 4, 5, 6], 5, id="on a row"),
        pytest.param([1, 12], 9, id="between rows, rounded down"),
        pytest.param([1, 2, *[3] * 8], 2, id="busy last day"),
        pytest.param([4, 4], 4, id="single date"),
    ],
)
def test_split_date(spark, days, expected):
    df = df_from_tuples(spark, "trade_date date", [(march_date(day),) for day in days])
    assert labels.split_date(df) == march_date(expected)


def test_time_split_returns_no_rows_for_empty_input(spark):
    assert (
        labels.time_split(df_from_tuples(spark, "trade_date date", [])).collect() == []
    )


def test_preprocessor_is_fitted_on_training_rows_only(spark):
    schema = "x double, constant double, empty double, tag string"
    train_rows = [
        (x, 0.1, None, tag)
        for x, tag in zip([1, 2, 3, 10, None], ["b", "a", "b", "a", None])
    ]
    fitted = Preprocessor.fit(
        df_from_tuples(spark, schema, train_rows), ["x", "constant", "empty"], ["tag"]
    )
    assert_same_rows(
        fitted.statistics(),
        [
            ("x", 1, 2.5, 3.7, 10.36**0.5, None, None),
            ("constant", 0, 0.1, 0.1, 1.0, None, None),
            ("empty", 5, 0.0, 0.0, 1.0, None, None),
            ("tag", 1, None, None, None, "a", ["a", "b"]),
        ],
    )
    test_df = df_from_tuples(
        spark, schema, [(3.7, 0.1, None, "unseen"), (None, 1.1, 7, None)]
    )
    vectors = [list(row.features) for row in fitted.with_features(test_df).collect()]
    assert vectors[0] == pytest.approx([0, 0, 0, 0, 0])
    assert vectors[1] == pytest.approx([-1.2 / 10.36**0.5, 1, 7, 1, 0])


def test_high_cardinality_categories_use_sparse_encoding(spark, either_method):
    df = spark.range(20_000).select(
        "id",
        F.format_string("%05d", "id").alias("tag"),
        F.expr("string(id % 2) AS parity"),
    )
    fitted = Preprocessor.fit(df, ["id"], ["tag", "parity"])
    assert [encoding.n_categories for encoding in fitted.categories] == [20_000, 2]
    for row in fitted.with_features(df).collect():
        assert row.features.size == 20_003
        assert list(row.features.indices) == [0, 1 + row.id, 20_001 + row.id % 2]
    indicators = fitted.with_indicators(df.filter("id = 12345")).first().indicators
    assert [index for index, is_set in enumerate(indicators) if is_set] == [
        12_345,
        20_001,
    ]


def test_bucket_export_is_sorted(spark, sample_dir, tmp_path):
    training_set.run_bucket_export(
        spark, datasets.path(sample_dir, "handoff"), str(tmp_path)
    )
    parts = sorted((tmp_path / "all_days").glob("part-*"))
    keys = [
        line.split(",")[:2]
        for part in parts
        for line in part.read_text().splitlines()[1:]
    ]
    assert keys == sorted(keys)
    assert len(keys) == len(run_sql(sample_dir, model_inputs_sql.DAILY_FEATURES)[1])


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_enriched_csv_is_valid_handoff_input(spark, request, tables, tmp_path):
    data_dir = request.getfixturevalue(tables)
    study.run_enrichment(
        spark, *datasets.table_paths(data_dir, "fills", "sentiment"), str(tmp_path)
    )
    handoff_df = read_handoff(spark, str(tmp_path / study.ENRICHED_FILLS))
    split_df = labels.time_split(labels.labelled_days(labels.bucketed_days(handoff_df)))
    _, expected = run_sql(data_dir, model_inputs_sql.TRAINING_SET)
    assert_same_rows(split_df.drop("split_date"), expected)


def test_handoff_csv_preserves_null_like_and_multiline_strings(spark, tmp_path):
    account_coins = [
        ("NA", "BTC"),
        ("", "None"),
        ("A", "two\nlines"),
        ("null", 'a "b", c\r\n'),
    ]
    fills = [fill_row(account=account, coin=coin) for account, coin in account_coins]
    study.run_enrichment(
        spark,
        write_parquet(tmp_path / "fills.parquet", fills, schemas.FILLS),
        write_parquet(
            tmp_path / "index.parquet", [sentiment_row("2024-03-01")], schemas.SENTIMENT
        ),
        str(tmp_path / "out"),
    )
    handoff_df = read_handoff(spark, str(tmp_path / "out" / study.ENRICHED_FILLS))
    assert_same_rows(clean_fills(handoff_df).select("account", "coin"), account_coins)


def run_with_failure_between_stages(spark, inputs, output_dir, monkeypatch):
    inject_failure(monkeypatch, labels, "bucketed_days")
    with pytest.raises(SimulatedStop):
        training_set.run_training_set(spark, *inputs, str(output_dir))
    return set((output_dir / study.ENRICHED_FILLS).glob("part-*"))


def test_rerun_resumes_from_enriched_table(spark, awkward_dir, tmp_path, monkeypatch):
    inputs = datasets.table_paths(awkward_dir, "fills", "sentiment")
    enriched_files = run_with_failure_between_stages(
        spark, inputs, tmp_path, monkeypatch
    )
    result_df = training_set.run_training_set(spark, *inputs, str(tmp_path))
    assert enriched_files and all(path.exists() for path in enriched_files)
    assert_same_rows(result_df, run_sql(awkward_dir, model_inputs_sql.TRAINING_SET)[1])


def test_rerun_recomputes_when_fills_change(spark, awkward_dir, tmp_path, monkeypatch):
    path = tmp_path / "fills.parquet"
    output_dir = tmp_path / "output"
    inputs = [
        write_parquet(path, [fill_row()], schemas.FILLS),
        datasets.path(awkward_dir, "sentiment"),
    ]
    run_with_failure_between_stages(spark, inputs, output_dir, monkeypatch)
    write_parquet(
        path, [fill_row(), fill_row(timestamp_ist="10-03-2024 09:00")], schemas.FILLS
    )
    assert training_set.run_training_set(spark, *inputs, str(output_dir)).count() == 1
