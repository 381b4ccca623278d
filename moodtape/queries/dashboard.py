"""Queries for the dashboard tables.

Account view queries return two variants, identified by the ``selection`` column: ``default`` covers
the first five accounts, and ``all`` uses an empty selection, which applies no account filter.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.operators import views
from moodtape.operators.features import DAY_KEY
from moodtape.plans.dashboard import run_dashboard_refresh
from moodtape.plans.modelling import run_model_job
from moodtape.queries import clusters, datasets, predictions
from moodtape.storage.workspace import materialize, new_output_folder


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the model job, build every dashboard table from its reports, and list those reports."""
    reports_dir = new_output_folder(spark, "model-job")
    run_model_job(spark, datasets.path(data_dir, "handoff"), reports_dir)
    return run_dashboard_refresh(
        spark, reports_dir, new_output_folder(spark, "dashboard")
    )


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test set account-days per predicted bucket."""
    return views.prediction_distribution(
        predictions.write_and_read_test_predictions(spark, data_dir)
    )


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recent test set predictions."""
    return views.recent_predictions(
        predictions.write_and_read_test_predictions(spark, data_dir)
    )


def archetype_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of accounts per archetype."""
    return views.archetype_share(clusters.cluster_accounts(spark, data_dir))


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts sorted by cluster, then by descending PnL."""
    return views.cluster_members(clusters.cluster_accounts(spark, data_dir))


def account_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts available in the account view's filter."""
    return views.account_options(datasets.load_days_for_profiling(spark, data_dir))


def selection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics for the selected accounts' labelled days."""
    account_days = materialize(
        datasets.load_days_for_profiling(spark, data_dir).select(*DAY_KEY)
    )

    def build_summary(accounts: list[str]) -> DataFrame:
        accounts_col = F.lit(accounts).cast("array<string>").alias("accounts")
        return views.selection_summary(account_days, accounts).select(accounts_col, "*")

    return _union_selection_views(account_days, build_summary)


def avg_pnl_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean realized PnL across the selected accounts."""
    account_days = materialize(
        datasets.load_days_for_profiling(spark, data_dir).select(
            *DAY_KEY, "realized_pnl"
        )
    )
    return _union_selection_views(
        account_days, lambda accounts: views.avg_pnl_series(account_days, accounts)
    )


def latest_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selected accounts' latest class probabilities, one row per account and bucket."""
    split_df = datasets.load_train_test_split(spark, data_dir)
    forecasts = materialize(
        predictions.fit_forest_on_split(split_df).forecast(split_df)
    )
    return _union_selection_views(
        forecasts, lambda accounts: views.latest_probabilities(forecasts, accounts)
    )


def _union_selection_views(
    account_days: DataFrame, build_view: Callable[[list[str]], DataFrame]
) -> DataFrame:
    default_view = build_view(views.default_selection(account_days)).select(
        F.lit("default").alias("selection"), "*"
    )
    return default_view.unionByName(
        build_view([]).select(F.lit("all").alias("selection"), "*")
    )
