"""Names and schemas of the model job's outputs, shared by the jobs that write and read them."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from moodtape.ml.classifier import FORECAST_SCHEMA
from moodtape.sources.outputs import OutputFolder


class Report(NamedTuple):
    """Directory name and schema of a CSV report."""

    name: str
    schema: str

    def read(self, folder: OutputFolder) -> DataFrame:
        """Read the report from ``folder`` using its schema."""
        return folder.read_csv(self.name, self.schema)


_DAY_COLUMNS = """
    account string, trade_date date, trades_count bigint, unique_coins bigint,
    total_volume_usd double, avg_trade_size_usd double, realized_pnl double, mean_trade_pnl double,
    total_fees double, mean_leverage_proxy double, max_leverage_proxy double, win_rate double,
    fear_greed_value double, buy_count bigint, sell_count bigint, buy_ratio double,
    market_regime string, leverage_bucket string, frequency_bucket string,
    consistency_bucket string, next_day_realized_pnl double, next_day_trades bigint,
    profitability_bucket string, bucket_low_threshold double, bucket_high_threshold double
"""
_BEHAVIOUR_COLUMNS = """
    avg_daily_trades double, avg_daily_volume double, avg_daily_pnl double, pnl_volatility double,
    avg_win_rate double, avg_leverage double, avg_coin_diversity double
"""

ALL_DAYS = Report("all_days", _DAY_COLUMNS)
LABELLED_DAYS = Report("labelled_days", _DAY_COLUMNS)
TEST_PREDICTIONS = Report(
    "test_predictions",
    """account string, trade_date date, profitability_bucket string, next_day_realized_pnl double,
    predicted_bucket string, prob_loss double, prob_neutral double, prob_profit double""",
)
LATEST_PREDICTIONS = Report("latest_predictions", f"{FORECAST_SCHEMA}, place bigint")
ACCOUNT_ARCHETYPES = Report(
    "account_archetypes",
    f"""account string, active_days bigint, {_BEHAVIOUR_COLUMNS}, avg_buy_ratio double,
    avg_fear_greed double, cluster int, archetype string""",
)
CLUSTER_PROFILES = Report(
    "cluster_profiles",
    f"cluster int, n_accounts bigint, active_days double, {_BEHAVIOUR_COLUMNS}, archetype string",
)

METRICS = "metrics.json"
# Summary metrics only. The JSON file also contains the per-bucket ``class_report``.
METRICS_SCHEMA = """
    train_rows bigint, test_rows bigint, split_date date, accuracy double, balanced_accuracy double,
    confusion_labels array<string>, confusion_matrix array<array<bigint>>, best_k int,
    silhouette_scores map<string, double>
"""

CLASSIFIER_MODEL = "classifier"
CLUSTERING_MODEL = "clustering"
