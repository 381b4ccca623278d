"""Queries for the sentiment study and its reports."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.operators import enrichment, positions, reports, segments, significance
from moodtape.plans import study
from moodtape.queries import datasets
from moodtape.storage.workspace import materialize, new_output_folder


def sentiment_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full study and return performance and behaviour metrics per sentiment class."""
    input_paths = datasets.table_paths(data_dir, "fills", "sentiment")
    return study.run_study(spark, *input_paths, new_output_folder(spark, "study"))


def study_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute performance and behaviour metrics per sentiment class from raw CSV exports."""
    input_paths = datasets.table_paths(data_dir, "fill_lines", "sentiment_lines")
    return study.run_study_from_files(
        spark, *input_paths, new_output_folder(spark, "study-from-files")
    )


def enrich_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the complete fills with sentiment, win flag, leverage and segments."""
    input_paths = datasets.table_paths(data_dir, "fills", "sentiment")
    return study.run_enrichment(
        spark, *input_paths, new_output_folder(spark, "enrichment")
    )


def daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realized PnL per account and day."""
    return reports.daily_pnl(datasets.load_complete_fills(spark, data_dir))


def account_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's activity, win rate, trade size, leverage and PnL volatility."""
    return reports.account_scorecard(datasets.load_complete_fills(spark, data_dir))


def top_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five accounts with the highest win rate."""
    return reports.top_win_rates(datasets.load_complete_fills(spark, data_dir))


def activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts by fill count."""
    return reports.activity_ranking(datasets.load_complete_fills(spark, data_dir))


def losing_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fills with negative PnL, each with that day's sentiment class."""
    losses_df = enrichment.filter_losing_fills(
        datasets.load_complete_fills(spark, data_dir)
    )
    return losses_df.select(
        "trade_id", "account", "coin", "trade_ts", "classification", "closed_pnl"
    )


def daily_long_short(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fill count and buy-to-sell ratio per day."""
    return reports.daily_long_short(datasets.load_complete_fills(spark, data_dir))


def daily_behaviour_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade frequency, leverage, size and long/short bias per sentiment class."""
    return reports.daily_behaviour_by_sentiment(
        datasets.load_complete_fills(spark, data_dir)
    )


def fear_greed_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's performance on fear days and greed days."""
    return reports.fear_greed_by_account(datasets.load_complete_fills(spark, data_dir))


def sides_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fills by sentiment class and side, without normalizing the side values."""
    return reports.sides_by_sentiment(datasets.load_complete_fills(spark, data_dir))


def fear_greed_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether performance and behaviour differ significantly between fear and greed."""
    return significance.fear_greed_significance(
        datasets.load_complete_fills(spark, data_dir)
    )


def pnl_by_entry_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate realized PnL by sentiment class at position entry and exit."""
    return positions.pnl_by_entry_sentiment(
        datasets.load_complete_fills(spark, data_dir)
    )


def account_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's maximum drawdown and largest single loss."""
    return reports.account_drawdowns(datasets.load_complete_fills(spark, data_dir))


def preview_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest and five latest complete fills."""
    return reports.preview_fills(datasets.load_complete_fills(spark, data_dir))


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment accounts by median splits on leverage, trading frequency and consistency."""
    return segments.account_segments(datasets.load_complete_fills(spark, data_dir))


def segment_pnl_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean PnL per fill for both groups in each account segmentation."""
    scorecard_df = materialize(account_scorecard(spark, data_dir))
    return segments.segment_pnl_share(segments.label_accounts(scorecard_df))


def segment_sentiment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate performance by account segment and sentiment class, including all subtotals."""
    return segments.segment_sentiment_matrix(
        datasets.load_complete_fills(spark, data_dir)
    )


def point_in_time_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment accounts as of the start of each month, using only earlier fills."""
    return segments.point_in_time_segments(
        datasets.load_complete_fills(spark, data_dir)
    )
