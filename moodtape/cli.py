"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from moodtape.errors import MoodtapeError
from moodtape.plans import (
    corrections,
    dashboard,
    end_to_end,
    ingestion,
    modelling,
    scoring,
    study,
    training_set,
)
from moodtape.session import build_session
from moodtape.sources.fill_store import StoreLayout
from moodtape.sources.tables import PERIODS
from moodtape.streaming import account_days, fills, late_index
from moodtape.streaming.runner import Feed

JOBS: dict[str, Callable[..., DataFrame]] = {
    "ingest-fills": ingestion.run_fill_ingestion,
    "ingest-sentiment": ingestion.run_sentiment_ingestion,
    "ingest-handoff": ingestion.run_handoff_ingestion,
    "validate": ingestion.run_validation,
    "study": study.run_study,
    "study-from-files": study.run_study_from_files,
    "enrich": study.run_enrichment,
    "buckets": training_set.run_bucket_export,
    "training-set": training_set.run_training_set,
    "model": modelling.run_model_job,
    "end-to-end": end_to_end.run_end_to_end,
    "classify": modelling.run_classifier,
    "cluster": modelling.run_clustering,
    "forecast": scoring.run_forecast,
    "assign-archetypes": scoring.run_archetype_assignment,
    "dashboard": dashboard.run_dashboard_refresh,
    "merge-fills": corrections.run_fill_merge,
    "merge-sentiment": corrections.run_sentiment_merge,
    "refresh-daily-pnl": corrections.run_daily_pnl_refresh,
    "stream-complete-fills": fills.stream_complete_fills,
    "stream-late-index": late_index.stream_late_index,
    "stream-performance": fills.stream_sentiment_performance,
    "stream-long-short": fills.stream_daily_long_short,
    "stream-scorecard": fills.stream_account_scorecard,
    "stream-quality": fills.stream_quality_monitor,
    "stream-features": account_days.stream_daily_features,
    "stream-forecasts": account_days.stream_forecasts,
}

_LOCATION_HELP = {
    "fills": "the fills, as Parquet or CSV",
    "sentiment": "the daily index, as Parquet or CSV",
    "handoff": "the model job's input, as Parquet or CSV",
    "updates": "Parquet table of late and corrected fills",
    "fill_files": "CSV exports of fills: a file, folder or pattern",
    "sentiment_files": "CSV downloads of the index: a file, folder or pattern",
    "feed": "folder in which Parquet files land",
    "index_feed": "folder in which Parquet files of index readings land",
    "model": "folder of a saved model",
    "reports": "output folder of the model job",
    "store": "folder of the stored tables",
    "output": "folder to write to",
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with a subcommand for each job in ``JOBS``, using its docstring as help."""
    parser = argparse.ArgumentParser(
        "moodtape", description="Trading results against market mood."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        parameters = inspect.signature(job).parameters
        for path_param in (
            parameter for parameter in parameters if parameter in _LOCATION_HELP
        ):
            option = f"--{path_param.replace('_', '-')}"
            subparser.add_argument(
                option, required=True, help=_LOCATION_HELP[path_param]
            )
        if "feed" in parameters:
            subparser.add_argument(
                "--files-per-batch", type=int, default=Feed.files_per_batch
            )
            subparser.add_argument(
                "--interval", help="keep running, with a batch this often"
            )
        if "layout" in parameters or "period" in parameters:
            subparser.add_argument(
                "--period",
                choices=PERIODS,
                default="month",
                help="fills per folder of a new table",
            )
        if "layout" in parameters or "buckets" in parameters:
            subparser.add_argument(
                "--buckets", type=int, default=16, help="parts of a new index"
            )
        if "accounts" in parameters:
            subparser.add_argument(
                "--accounts", nargs="*", help="accounts to show; none means all"
            )
        subparser.add_argument(
            "--show", type=int, default=0, help="print this many result rows"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    rows_to_show = options.pop("show")
    if "feed" in options:
        trigger_args = options.pop("files_per_batch"), options.pop("interval")
        feed_names = (name for name in ("feed", "index_feed") if name in options)
        options |= {name: Feed(options[name], *trigger_args) for name in feed_names}
    if "layout" in inspect.signature(job).parameters:
        options["layout"] = StoreLayout(options.pop("period"), options.pop("buckets"))
    try:
        result_df = job(build_session(), **options)
    except MoodtapeError as error:
        print(f"moodtape: {error}", file=sys.stderr)
        return 1
    if rows_to_show:
        result_df.show(rows_to_show, truncate=False)
    return 0
