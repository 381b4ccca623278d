"""Job that refreshes the dashboard tables from the model job's reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape.ml.evaluation import confusion_matrix_to_df
from moodtape.operators import views
from moodtape.plans import model_reports
from moodtape.sources.outputs import OutputFolder
from moodtape.storage.workspace import frees_scratch

_CSV_REPORTS = {
    "daily": model_reports.LABELLED_DAYS,
    "preds": model_reports.TEST_PREDICTIONS,
    "latest": model_reports.LATEST_PREDICTIONS,
    "archetypes": model_reports.ACCOUNT_ARCHETYPES,
    "profiles": model_reports.CLUSTER_PROFILES,
}


@frees_scratch
def run_dashboard_refresh(
    spark: SparkSession,
    reports: str,
    output: str,
    accounts: Sequence[str] | None = None,
) -> DataFrame:
    """Write the tables for the model, cluster and account views as CSV.

    ``accounts`` filters the account view. It defaults to the first five accounts; an empty
    sequence selects all. Returns the row count, account count and date range of each loaded report.
    """
    report_dfs = load_reports(spark, reports)
    if accounts is None:
        accounts = views.default_selection(report_dfs["daily"])
    metrics = report_dfs["metrics"]
    confusion = metrics.select("confusion_labels", "confusion_matrix").first()
    tables = {
        "model/scores": metrics.select(
            "accuracy", "balanced_accuracy", "train_rows", "test_rows"
        ),
        "model/confusion_matrix": confusion_matrix_to_df(spark, *confusion),
        "model/prediction_distribution": views.prediction_distribution(
            report_dfs["preds"]
        ),
        "model/recent_predictions": views.recent_predictions(report_dfs["preds"]),
        "clusters/profiles": report_dfs["profiles"],
        "clusters/archetype_share": views.archetype_share(report_dfs["archetypes"]),
        "clusters/cluster_members": views.cluster_members(report_dfs["archetypes"]),
        "accounts/options": views.account_options(report_dfs["daily"]),
        "accounts/selection_summary": views.selection_summary(
            report_dfs["daily"], accounts
        ),
        "accounts/avg_pnl_series": views.avg_pnl_series(report_dfs["daily"], accounts),
        "accounts/latest_predictions": views.select_accounts(
            report_dfs["latest"], accounts
        ).orderBy("place"),
        "accounts/latest_probabilities": views.latest_probabilities(
            report_dfs["latest"], accounts
        ),
    }
    with OutputFolder(spark, output).rewriting() as folder:
        folder.write_csvs(tables)
        folder.write_json("accounts/selection.json", sorted(accounts))
    return reduce(
        DataFrame.unionByName, (_summarize_report(*item) for item in report_dfs.items())
    )


def load_reports(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Load the typed CSV reports and metrics. Raise one error listing any missing or stale ones."""
    folder = OutputFolder(spark, path)
    names = [report.name for report in _CSV_REPORTS.values()]
    folder.require([*names, model_reports.METRICS], written_by="the model job")
    metrics = spark.read.schema(model_reports.METRICS_SCHEMA).json(
        folder.path(model_reports.METRICS), multiLine=True, mode="FAILFAST"
    )
    return {key: report.read(folder) for key, report in _CSV_REPORTS.items()} | {
        "metrics": metrics
    }


def _summarize_report(name: str, report: DataFrame) -> DataFrame:
    n_accounts = (
        F.count_distinct("account") if "account" in report.columns else F.lit(None)
    )
    day = (
        F.col("trade_date")
        if "trade_date" in report.columns
        else F.lit(None).cast("date")
    )
    return report.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("n_rows"),
        n_accounts.cast("bigint").alias("n_accounts"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
    )
