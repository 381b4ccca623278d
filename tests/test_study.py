"""Sentiment study tests: hand-computed results for nine fills, plus end-to-end job runs."""

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from moodtape import schemas
from moodtape.operators import (
    enrichment,
    labels,
    positions,
    quality,
    reports,
    revisions,
    segments,
    significance,
)
from moodtape.operators.exports import ParsedExport
from moodtape.plans import ingestion, study
from moodtape.queries import datasets, intake_sql, study_sql
from moodtape.sources.outputs import OutputFolder, OutputWriter
from tests.helpers import (
    SimulatedStop,
    assert_same_rows,
    fill_row,
    df_from_dicts,
    make_line_rows,
    get_physical_plan,
    sentiment_row,
    run_sql,
    session_settings,
    inject_failure,
    df_from_tuples,
    write_parquet,
)

FILL_COLUMNS = (
    "account",
    "timestamp_ist",
    "side",
    "size_usd",
    "start_position",
    "closed_pnl",
)
FILLS = [
    fill_row(trade_id=trade_id, **dict(zip(FILL_COLUMNS, values)))
    for trade_id, values in enumerate(
        [
            ("A", "01-03-2024 09:00", "BUY", 100.0, 0.0, 0.0),
            ("A", "01-03-2024 23:59", "SELL", 300.0, 2.0, 30.0),
            ("A", "02-03-2024 00:00", "SELL", 200.0, -1.0, -10.0),
            ("A", "15-04-2024 12:00", "BUY", 100.0, 0.0, 20.0),
            ("B", "01-03-2024 10:00", "BUY", 50.0, -3.0, 4.0),
            ("B", "2024-04-15 10:00:00", "BUY", 50.0, 1.0, 6.0),
            ("B", "03-03-2024 10:00", "SELL", 50.0, 1.0, 9.0),
            ("C", "02-03-2024 08:00", "SELL", 40.0, 3.0, -2.0),
            ("C", "garbage", "BUY", 40.0, 0.0, 0.0),
        ]
    )
]
SENTIMENT_READINGS = [
    sentiment_row("2024-03-01", "Extreme Fear"),
    sentiment_row("2024-03-02", "Greed"),
    sentiment_row("2024-04-15", "Neutral"),
]
EXPECTED_PERFORMANCE = [
    ("Extreme Fear", 3, 34.0, 34 / 3, 2 / 3, None, None, 150.0, 2, 1),
    ("Greed", 2, -12.0, -6.0, 0.0, -6.0, -10.0, 120.0, 0, 2),
    ("Neutral", 2, 26.0, 13.0, 1.0, None, None, 75.0, 2, 0),
]
REPORT_SQL = {
    "profile_inputs": intake_sql.PROFILE_INPUTS,
    "duplicate_counts": intake_sql.DUPLICATE_COUNTS,
    "date_coverage": intake_sql.DATE_COVERAGE,
    "performance_by_sentiment": study_sql.PERFORMANCE_BY_SENTIMENT,
    "daily_pnl": study_sql.DAILY_PNL,
    "daily_long_short": study_sql.DAILY_LONG_SHORT,
    "account_scorecard": study_sql.ACCOUNT_SCORECARD,
    "account_segments": study_sql.ACCOUNT_SEGMENTS,
    "segment_pnl_share": study_sql.SEGMENT_PNL_SHARE,
}


@pytest.fixture(scope="module")
def inputs(spark):
    return df_from_dicts(spark, FILLS, schemas.FILLS), df_from_dicts(
        spark, SENTIMENT_READINGS, schemas.SENTIMENT
    )


@pytest.fixture(scope="module")
def complete(inputs):
    return enrichment.build_complete_fills(*inputs)


def test_unmatched_fills_are_kept_by_join_but_excluded_from_study(inputs, complete):
    assert enrichment.join_sentiment(*inputs).count() == 9
    assert {row.trade_id for row in complete.collect()} == {0, 1, 2, 3, 4, 5, 7}


def test_duplicate_sentiment_date_causes_join_fan_out(spark, inputs):
    sentiment_df = df_from_dicts(
        spark,
        [*SENTIMENT_READINGS, SENTIMENT_READINGS[0], sentiment_row(None)],
        schemas.SENTIMENT,
    )
    assert enrichment.build_complete_fills(inputs[0], sentiment_df).count() == 10
    join_loss = {
        day: counts
        for day, *counts in quality.join_loss_by_day(inputs[0], sentiment_df).collect()
    }
    assert join_loss[dt.date(2024, 3, 1)] == [3, 3, 2, 2, 6, 0]
    assert join_loss[None] == join_loss[dt.date(2024, 3, 3)] == [1, 1, 0, 0, 0, 1]


def test_performance_by_sentiment(complete):
    assert_same_rows(reports.performance_by_sentiment(complete), EXPECTED_PERFORMANCE)


def test_long_short_ratio_adds_one_to_sell_count(complete):
    assert [
        row.ratio for row in sorted(reports.daily_long_short(complete).collect())
    ] == [1, 0, 2]


def test_accounts_at_median_get_default_label(complete):
    assert_same_rows(
        segments.account_segments(complete).select(
            "account", "avg_leverage", *segments.LABEL_COLUMNS
        ),
        [
            ("A", 100.0, "High Leverage", "Frequent", "Inconsistent"),
            ("B", 0.0, "Low Leverage", "Infrequent", "Consistent"),
            ("C", 10.0, "Low Leverage", "Infrequent", "Inconsistent"),
        ],
    )


def test_point_in_time_segments_use_only_prior_months(complete):
    april = dt.date(2024, 4, 1)
    assert_same_rows(
        segments.point_in_time_segments(complete),
        [
            (april, "A", 3, "High Leverage", "Frequent", "Inconsistent"),
            (april, "B", 1, "Low Leverage", "Infrequent", "Inconsistent"),
            (april, "C", 1, "Low Leverage", "Infrequent", "Inconsistent"),
        ],
    )


def test_identical_histories_tie_regardless_of_month_boundaries(spark):
    january_counts = {"A": 4, "B": 2, "C": 1}
    rows = [
        fill_row(
            account=account,
            closed_pnl=pnl,
            timestamp_ist=f"01-0{1 + (n >= count)}-2024 09:00",
        )
        for account, count in january_counts.items()
        for n, pnl in enumerate([-2.5, -0.2, -10.7, -10.8])
    ]
    sentiment_df = df_from_dicts(
        spark,
        [sentiment_row(f"2024-0{month}-01") for month in (1, 2, 3)],
        schemas.SENTIMENT,
    )
    complete_df = enrichment.build_complete_fills(
        df_from_dicts(spark, [*rows, fill_row()], schemas.FILLS), sentiment_df
    )
    monthly_segments_df = segments.point_in_time_segments(complete_df)
    for month_start in ("2024-02-01", "2024-03-01"):
        actual_df = monthly_segments_df.where(f"month_start = '{month_start}'").drop(
            "month_start"
        )
        expected_df = segments.account_segments(
            complete_df.where(f"date_only < '{month_start}'")
        )
        assert_same_rows(actual_df, expected_df.select(actual_df.columns))
    assert [row.consistency_group for row in actual_df.collect()] == [
        "Inconsistent"
    ] * 3


def test_fear_greed_by_account(complete):
    assert_same_rows(
        reports.fear_greed_by_account(complete),
        [
            ("A", 2, 1, 15.0, -10.0, 0.5, 0.0, 200.0, 200.0),
            ("B", 1, 0, 4.0, None, 1.0, None, 50.0, None),
            ("C", 0, 1, None, -2.0, None, 0.0, None, 40.0),
        ],
    )


def test_daily_behaviour(complete):
    assert_same_rows(
        reports.daily_behaviour_by_sentiment(complete),
        [
            ("Extreme Fear", 1, 2, 3.0, 1.5, 175 / 3, 100.0, 1.0),
            ("Greed", 1, 2, 2.0, 1.0, 10.0, 120.0, 0.0),
            ("Neutral", 1, 2, 2.0, 1.0, 62.5, 75.0, 2.0),
        ],
    )


def test_top_win_rates(complete):
    assert reports.top_win_rates(complete, n=2).collect() == [
        (1, "B", 1.0, 2),
        (2, "A", 0.5, 4),
    ]


def test_sides_by_sentiment_includes_zero_counts(complete):
    counts = {
        row[:2]: row.n_trades for row in reports.sides_by_sentiment(complete).collect()
    }
    assert [count for _, count in sorted(counts.items())] == [2, 1, 0, 2, 2, 0]


def test_segment_shares(complete):
    def compute_shares(fills_df):
        return segments.segment_pnl_share(
            segments.label_accounts(reports.account_scorecard(fills_df))
        )

    assert_same_rows(
        compute_shares(complete)
        .where("segmentation != 'freq_group'")
        .drop("segmentation"),
        [
            ("High Leverage", 1, 4, 10.0, 15 / 19),
            ("Low Leverage", 2, 3, 8 / 3, 4 / 19),
            ("Consistent", 1, 2, 5.0, 5 / 12.6),
            ("Inconsistent", 2, 5, 7.6, 7.6 / 12.6),
        ],
    )
    shares_with_loss_df = compute_shares(complete.where("account != 'B'")).where(
        "segment = 'Frequent'"
    )
    assert shares_with_loss_df.first()[-2:] == (10.0, None)


def test_subtotals_count_distinct_accounts_across_sentiment_classes(complete):
    cells = {
        row[:4]: row[4:]
        for row in segments.segment_sentiment_matrix(complete).collect()
    }
    assert cells[None, None, None, None] == pytest.approx(
        (7, 3, 48, 48 / 7, 4 / 7, 120)
    )
    assert cells[None, "Low Leverage", None, None][:5] == pytest.approx(
        (3, 2, 8, 8 / 3, 2 / 3)
    )
    assert cells["Greed", None, None, "Inconsistent"] == (2, 2, -12, -6, 0, 120)
    assert ("Greed", None, None, "Consistent") not in cells


def test_segment_changes_after_account_removal(complete):
    before_df, after_df = map(
        segments.account_segments, (complete, complete.where("account != 'A'"))
    )
    assert_same_rows(
        segments.segment_changes(before_df, after_df),
        [
            ("A", "leverage_group", "High Leverage", None),
            ("A", "freq_group", "Frequent", None),
            ("A", "consistency_group", "Inconsistent", None),
            ("B", "freq_group", "Infrequent", "Frequent"),
            ("B", "consistency_group", "Consistent", "Inconsistent"),
            ("C", "leverage_group", "Low Leverage", "High Leverage"),
        ],
    )


def make_sentiment_export(spark, **files):
    return ParsedExport(
        df_from_dicts(spark, make_line_rows(**files), schemas.LINES),
        schemas.SENTIMENT_EXPORT,
    )


def test_revised_sentiment_reclassifies_and_adds_fills(spark, inputs):
    lines = ["date,classification,value,timestamp", "2024-03-02,Fear,1,1"]
    export = make_sentiment_export(
        spark, new=[*lines, "2024-03-02,Neutral,1,1", "2024-03-03,Fear,1,1"]
    )
    restated_df = revisions.restated_performance(*inputs, export.rows())
    assert_same_rows(
        restated_df.select(restated_df.columns[:5]),
        [
            ("Extreme Fear", 3, 3, 34.0, 34.0),
            ("Fear", 0, 1, None, 9.0),
            ("Greed", 2, 0, -12.0, None),
            ("Neutral", 2, 4, 26.0, 14.0),
        ],
    )


def test_export_audit_reports_line_and_column_counts(spark):
    header = "date,value,classification,timestamp,value"
    body = [
        "2024-03-01,1,Fear,1,",
        "2024-03-02,NA,Fear,1,2",
        "",
        ",3",
        '"cut',
        "1,2,3,4,5,6",
    ]
    export = make_sentiment_export(spark, full=[header, *body], narrow=["date,value"])
    assert_same_rows(
        export.audit(),
        [
            ("full", 6, 1, 3, 2, 2, []),
            ("narrow", 0, 0, 0, 0, 0, ["classification", "timestamp"]),
        ],
    )
    assert_same_rows(
        export.columns().where("file_name = 'full'").select("column_name", "n_filled"),
        [
            ("date", 2),
            ("value", 3),
            ("classification", 2),
            ("timestamp", 2),
            ("value_1", 1),
        ],
    )


def test_each_rule_violation_sets_its_own_flag(spark):
    cases = [
        (fill_row(trade_id=1, size_usd=100.005), []),
        (fill_row(trade_id=2, fee=float("nan")), ["has_missing"]),
        (fill_row(trade_id=3, side=None, timestamp_ist=None), ["has_missing"]),
        (fill_row(trade_id=4, timestamp_ist="30-02-2024 09:00"), ["bad_time"]),
        (fill_row(trade_id=5, side="buy"), ["bad_side"]),
        (fill_row(trade_id=6, size_usd=100.02), ["bad_size"]),
        *[
            (fill_row(trade_id=7), ["shared_id"]),
            (fill_row(trade_id=None), ["has_missing"]),
        ]
        * 2,
    ]
    flagged = quality.flag_fills(
        df_from_dicts(spark, [row for row, _ in cases], schemas.FILLS)
    ).collect()
    assert_same_rows(
        [
            (row.trade_id, [flag for flag in quality.FILL_QUALITY_FLAGS if row[flag]])
            for row in flagged
        ],
        [(row["trade_id"], flags) for row, flags in cases],
    )


def test_class_weights_balance_classes(spark):
    labels_df = df_from_tuples(
        spark, f"{labels.LABEL} string", zip(["Loss"] * 6 + ["Profit"] * 2)
    )
    assert_same_rows(
        labels.compute_class_weights(labels_df),
        [("Loss", 6, 2 / 3), ("Profit", 2, 2.0)],
    )


def complete_on(spark, rows, daily_sentiment):
    sentiment_rows = [
        sentiment_row(f"2024-03-0{day}", sentiment)
        for day, sentiment in daily_sentiment
    ]
    input_dfs = df_from_dicts(spark, rows, schemas.FILLS), df_from_dicts(
        spark, sentiment_rows, schemas.SENTIMENT
    )
    return enrichment.build_complete_fills(*input_dfs)


def test_significance_clusters_standard_errors_by_day(spark):
    pnls_by_day = {1: [1.0, 3.0], 2: [8.0], 3: [0.0], 4: [1.0, 5.0], 5: [99.0]}
    rows = [
        fill_row(timestamp_ist=f"0{day}-03-2024 09:00", closed_pnl=pnl, size_usd=0.1)
        for day, values in pnls_by_day.items()
        for pnl in values
    ]
    daily_sentiment = enumerate(
        ["Fear", "Extreme Fear", "Greed", "Extreme Greed", "Neutral"], start=1
    )
    complete_df = complete_on(spark, rows, daily_sentiment)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_rows = significance.fear_greed_significance(complete_df).collect()
    stats = {row.measure: row[1:] for row in result_rows}
    std_error = (2 * 32 / 9 + 2 * 8 / 9) ** 0.5
    assert stats["pnl"] == pytest.approx(
        (3, 3, 4, 2, std_error, 2 / std_error, 6.5 / 9)
    )
    assert stats["size"] == pytest.approx((3, 3, 0.1, 0.1, 0, None, 0.5))
    assert stats["loss"] == (0, 0, None, None, None, None, None)


def test_exits_match_latest_strictly_earlier_entry(spark):
    def make_fill(day, hour, trade_id, position, pnl, **overrides):
        timestamp = f"0{day}-03-2024 {hour}:00"
        return fill_row(
            timestamp_ist=timestamp,
            trade_id=trade_id,
            start_position=position,
            closed_pnl=pnl,
            **overrides,
        )

    rows = [
        make_fill(1, 10, 1, 0.0, 0.0),
        *[make_fill(2, 10, 2, 5.0, 10.0)] * 2,
        make_fill(2, 16, 4, 5.0, -2.0, direction="Long > Short"),
        make_fill(2, 16, 5, -5.0, 7.0),
        make_fill(2, 16, 6, -5.0, 1.0, coin="ETH"),
    ]
    complete_df = complete_on(spark, rows, [(1, "Neutral"), (1, "Fear"), (2, "Greed")])
    assert_same_rows(
        positions.pnl_by_entry_sentiment(complete_df),
        [
            ("Fear", "Greed", "long", 3, 18.0, 6.0, 2 / 3, 26.0),
            ("Greed", "Greed", "short", 1, 7.0, 7.0, 1.0, 0.0),
            (None, "Greed", "short", 1, 1.0, 1.0, 1.0, None),
        ],
    )


def test_study_scans_fills_three_times(spark, awkward_dir, tmp_path, monkeypatch):
    plans = []
    for method_name in ("csv", "parquet"):

        def write_spy(
            writer,
            *args,
            original_write=getattr(DataFrameWriter, method_name),
            **options,
        ):
            plans.append(get_physical_plan(writer._df))
            original_write(writer, *args, **options)

        monkeypatch.setattr(DataFrameWriter, method_name, write_spy)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        study.run_study(
            spark,
            *datasets.table_paths(awkward_dir, "fills", "sentiment"),
            str(tmp_path),
        )
    assert "".join(plans).count("/fills.parquet") == 3


def test_drawdowns_are_measured_from_starting_balance(complete):
    expected = [
        ("A", 3, -10.0, 40.0, 10.0),
        ("B", 2, None, 10.0, 0.0),
        ("C", 1, -2.0, -2.0, 2.0),
    ]
    assert_same_rows(reports.account_drawdowns(complete), expected)


def test_rows_with_nulls_in_different_columns_are_not_duplicates(spark):
    rows = [
        fill_row(account=None, coin="x"),
        fill_row(account="x", coin=None),
        fill_row(),
        fill_row(),
        fill_row(),
    ]
    assert quality.count_duplicates(
        df_from_dicts(spark, rows, schemas.FILLS)
    ).collect() == [(5, 2)]


@pytest.mark.parametrize(
    "report",
    [
        reports.performance_by_sentiment,
        reports.daily_behaviour_by_sentiment,
        reports.preview_fills,
        reports.activity_ranking,
        segments.attach_segments,
        segments.segment_sentiment_matrix,
        segments.point_in_time_segments,
    ],
)
def test_report_is_empty_without_complete_fills(spark, inputs, report):
    empty_sentiment_df = df_from_dicts(spark, [], schemas.SENTIMENT)
    assert (
        report(enrichment.build_complete_fills(inputs[0], empty_sentiment_df)).collect()
        == []
    )


def test_quality_checks_return_zero_counts_for_empty_inputs(inputs):
    empty_dfs = [df.limit(0) for df in inputs]
    assert_same_rows(
        quality.duplicate_counts(*empty_dfs), [("fills", 0, 0), ("sentiment", 0, 0)]
    )
    assert quality.date_coverage(*empty_dfs).first()[1:] == (None, None, 0, 0)
    profile_df = quality.profile_inputs(*empty_dfs).select(
        "n_rows", "n_missing", "n_present"
    )
    assert profile_df.collect() == [(0, 0, 0)] * (16 + 4 + 21)


def test_rerun_after_failure_overwrites_all_reports(
    spark, awkward_dir, tmp_path, monkeypatch
):
    output_dir = tmp_path / "reports"
    initial_inputs = [
        write_parquet(tmp_path / "fills.parquet", FILLS, schemas.FILLS),
        write_parquet(
            tmp_path / "index.parquet", SENTIMENT_READINGS, schemas.SENTIMENT
        ),
    ]
    assert_same_rows(
        study.run_study(spark, *initial_inputs, str(output_dir)), EXPECTED_PERFORMANCE
    )
    (output_dir / "notes.txt").write_text("not the job's")

    rerun_inputs = datasets.table_paths(awkward_dir, "fills", "sentiment")
    inject_failure(monkeypatch, OutputWriter, "write_csv", call=5)
    with pytest.raises(SimulatedStop):
        study.run_study(spark, *rerun_inputs, str(output_dir))
    study.run_study(spark, *rerun_inputs, str(output_dir))

    folder = OutputFolder(spark, str(output_dir))
    folder.require(REPORT_SQL, written_by="the study")
    assert (output_dir / "notes.txt").exists()
    spark_types = {str: "string", int: "bigint", float: "double", dt.date: "date"}
    for name, sql in REPORT_SQL.items():
        columns, rows = run_sql(awkward_dir, sql)
        sample_values = [
            next((v for v in values if v is not None), 0.0) for values in zip(*rows)
        ]
        schema = schemas.to_ddl(
            {c: spark_types[type(v)] for c, v in zip(columns, sample_values)}
        )
        assert_same_rows(folder.read_csv(name, schema), rows)


@pytest.fixture(scope="module")
def landed(sample_dir, tmp_path_factory):
    """Rebuild the source CSV files from the sample line tables and return the landing directory."""
    landing_dir = tmp_path_factory.mktemp("landed")
    for table in ("fill_lines", "sentiment_lines"):
        (landing_dir / table).mkdir()
        lines = (
            pq.read_table(datasets.path(sample_dir, table))
            .to_pandas()
            .sort_values("line_no")
        )
        for file_name, file_lines in lines.groupby("file_name"):
            (landing_dir / table / file_name).write_bytes(
                "\n".join([*file_lines.line_text, ""]).encode()
            )
    return landing_dir


def test_study_runs_from_csv_files(spark, sample_dir, landed, tmp_path):
    input_paths = str(landed / "fill_lines"), str(landed / "sentiment_lines" / "*.csv")
    performance_df = study.run_study_from_files(spark, *input_paths, str(tmp_path))
    assert_same_rows(
        performance_df, run_sql(sample_dir, study_sql.PERFORMANCE_FROM_FILES)[1]
    )
    assert OutputFolder(spark, str(tmp_path)).read_table("rejected_lines").count() > 0


def test_file_ingestion_is_idempotent(spark, sample_dir, landed, tmp_path):
    exports_dir = landed / "fill_lines"
    for input_path in (min(exports_dir.iterdir()), exports_dir, exports_dir):
        loaded_df = ingestion.run_fill_ingestion(spark, str(input_path), str(tmp_path))
    expected = [row[1:] for row in run_sql(sample_dir, intake_sql.INGEST_FILL_FILES)[1]]
    assert_same_rows(loaded_df.drop("file_name"), expected)
    n_rejected = run_sql(
        sample_dir, f"SELECT sum(n_rejected) FROM ({intake_sql.AUDIT_FILL_FILES})"
    )
    rejected_df = spark.read.parquet(str(tmp_path / "fills" / "status=rejected"))
    assert [(rejected_df.count(),)] == n_rejected[1]


def test_validation_either_passes_or_quarantines_each_row(spark, awkward_dir, tmp_path):
    fills_df = datasets.fills(spark, awkward_dir)
    fills_path = datasets.path(awkward_dir, "fills")
    quarantined_df = ingestion.run_validation(spark, fills_path, str(tmp_path))
    passed_df = spark.read.parquet(str(tmp_path / "checked_fills" / "status=passed"))
    assert passed_df.where(" OR ".join(quality.FILL_QUALITY_FLAGS)).isEmpty()
    combined_df = passed_df.unionByName(quarantined_df).select(*fills_df.columns)
    assert (
        combined_df.count() == fills_df.count()
        and combined_df.exceptAll(fills_df).isEmpty()
    )
