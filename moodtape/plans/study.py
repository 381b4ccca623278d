"""Sentiment study jobs that compare trading performance on fear days and greed days."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.functions.values import is_complete_row
from moodtape.operators import quality, reports, segments
from moodtape.operators.enrichment import build_complete_fills, trading_day
from moodtape.operators.exports import (
    LINE_KEY,
    ParsedExport,
    select_loaded_rows,
    rejected_lines,
)
from moodtape.session import run_concurrently
from moodtape.sources.inputs import read_fills, read_lines, read_sentiment
from moodtape.sources.outputs import OutputFolder
from moodtape.storage.workspace import frees_scratch, materialize

PERFORMANCE_REPORT = "performance_by_sentiment"
ENRICHED_FILLS = "enriched_fills"

_PERFORMANCE_INPUT_COLUMNS = (
    "trade_ts",
    "side",
    "size_usd",
    "start_position",
    "closed_pnl",
)


@frees_scratch
def run_study(
    spark: SparkSession, fills: str, sentiment: str, output: str
) -> DataFrame:
    """Run data quality checks on both input tables and write all study reports as CSV.

    Returns performance and behaviour metrics per sentiment class. A rerun overwrites all reports.
    """
    inputs = read_fills(spark, fills), read_sentiment(spark, sentiment)
    with OutputFolder(spark, output).rewriting() as folder:
        _, study_reports = run_concurrently(
            spark,
            [
                lambda: folder.write_csvs(_build_quality_reports(*inputs)),
                lambda: folder.write_csvs(_build_study_reports(*inputs)),
            ],
        )
    return study_reports[PERFORMANCE_REPORT]


@frees_scratch
def run_study_from_files(
    spark: SparkSession, fill_files: str, sentiment_files: str, output: str
) -> DataFrame:
    """Write performance per sentiment class directly from raw CSV exports.

    Unparseable lines are written to ``rejected_lines``. A rerun overwrites both outputs.
    """
    exports = [
        (fill_files, schemas.FILL_EXPORT, _PERFORMANCE_INPUT_COLUMNS),
        (sentiment_files, schemas.SENTIMENT_EXPORT, ("index_date", "classification")),
    ]
    fills, sentiment = run_concurrently(
        spark,
        [partial(_load_and_validate_export, spark, *export) for export in exports],
    )
    complete_fills = build_complete_fills(
        *(select_loaded_rows(df).drop(*LINE_KEY) for df in (fills, sentiment))
    )
    performance = reports.performance_by_sentiment(complete_fills)
    rejected = rejected_lines(fills).unionByName(rejected_lines(sentiment))
    with OutputFolder(spark, output).rewriting() as folder:
        write_tasks = [
            partial(folder.write_csv, PERFORMANCE_REPORT, performance),
            partial(folder.write_table, "rejected_lines", rejected),
        ]
        return run_concurrently(spark, write_tasks)[0]


@frees_scratch
def run_enrichment(
    spark: SparkSession, fills: str, sentiment: str, output: str
) -> DataFrame:
    """Write the handoff table for the model job as CSV, and return it.

    The table contains every complete fill with its daily sentiment, win flag, leverage proxy and
    its account's three segment labels.
    """
    complete_fills = build_complete_fills(
        read_fills(spark, fills), read_sentiment(spark, sentiment)
    )
    with OutputFolder(spark, output).rewriting() as folder:
        return folder.write_csv(
            ENRICHED_FILLS, segments.attach_segments(complete_fills)
        )


def _load_and_validate_export(
    spark: SparkSession,
    location: str,
    declared: Sequence[schemas.Field],
    needed: Sequence[str],
) -> DataFrame:
    """Parse an export once and materialize its rejected and complete rows, pruning unused fields."""
    outcomes = ParsedExport(read_lines(spark, location), declared).outcomes()
    rejected_or_complete = outcomes.filter(
        (F.col("status") == "rejected") | is_complete_row(select_loaded_rows(outcomes))
    )
    return materialize(
        rejected_or_complete.drop(*(f.name for f in declared if f.name not in needed))
    )


def _build_quality_reports(
    fills: DataFrame, sentiment: DataFrame
) -> dict[str, DataFrame]:
    daily_fill_counts = materialize(quality.count_by_day(fills, trading_day()))
    return {
        "profile_inputs": quality.profile_inputs(fills, sentiment, daily_fill_counts),
        "duplicate_counts": quality.duplicate_counts(fills, sentiment),
        "date_coverage": quality.date_coverage(fills, sentiment, daily_fill_counts),
    }


def _build_study_reports(
    fills: DataFrame, sentiment: DataFrame
) -> dict[str, DataFrame]:
    # The completeness check scans every column, so run it once and materialize only report columns.
    complete_fills = materialize(
        build_complete_fills(fills, sentiment).select(*reports.REPORT_COLUMNS)
    )
    scorecard = materialize(reports.account_scorecard(complete_fills))
    labelled_accounts = segments.label_accounts(scorecard)
    return {
        PERFORMANCE_REPORT: reports.performance_by_sentiment(complete_fills),
        "daily_pnl": reports.daily_pnl(complete_fills),
        "daily_long_short": reports.daily_long_short(complete_fills),
        "account_scorecard": scorecard,
        "account_segments": labelled_accounts.select(
            "account",
            *segments.STATISTIC_COLUMNS,
            *segments.MEDIANS,
            *segments.LABEL_COLUMNS
        ),
        "segment_pnl_share": segments.segment_pnl_share(labelled_accounts),
    }
