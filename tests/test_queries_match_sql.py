"""Tests that every query with a SQL equivalent matches DuckDB's result for that SQL."""

from functools import partial

import pytest

from moodtape.queries import (
    clusters,
    clusters_sql,
    corrections,
    corrections_sql,
    dashboard,
    dashboard_sql,
    intake,
    intake_sql,
    model_inputs,
    model_inputs_sql,
    predictions,
    predictions_sql,
    streams,
    streams_sql,
    study,
    study_sql,
)
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    run_sql,
    run_in_parallel,
    session_settings,
)

REFERENCE_SQL_BY_QUERY = {
    study.sentiment_study: study_sql.PERFORMANCE_BY_SENTIMENT,
    study.study_from_files: study_sql.PERFORMANCE_FROM_FILES,
    study.enrich_fills: study_sql.ENRICHED_FILLS,
    study.daily_pnl: study_sql.DAILY_PNL,
    study.account_scorecard: study_sql.ACCOUNT_SCORECARD,
    study.top_win_rates: study_sql.TOP_WIN_RATES,
    study.activity_ranking: study_sql.ACTIVITY_RANKING,
    study.losing_fills: study_sql.LOSING_FILLS,
    study.daily_long_short: study_sql.DAILY_LONG_SHORT,
    study.daily_behaviour_by_sentiment: study_sql.DAILY_BEHAVIOUR_BY_SENTIMENT,
    study.fear_greed_by_account: study_sql.FEAR_GREED_BY_ACCOUNT,
    study.sides_by_sentiment: study_sql.SIDES_BY_SENTIMENT,
    study.fear_greed_significance: study_sql.FEAR_GREED_SIGNIFICANCE,
    study.pnl_by_entry_sentiment: study_sql.PNL_BY_ENTRY_SENTIMENT,
    study.account_drawdowns: study_sql.ACCOUNT_DRAWDOWNS,
    study.preview_fills: study_sql.PREVIEW_FILLS,
    study.account_segments: study_sql.ACCOUNT_SEGMENTS,
    study.segment_pnl_share: study_sql.SEGMENT_PNL_SHARE,
    study.segment_sentiment_matrix: study_sql.SEGMENT_SENTIMENT_MATRIX,
    study.point_in_time_segments: study_sql.POINT_IN_TIME_SEGMENTS,
    intake.ingest_fill_files: intake_sql.INGEST_FILL_FILES,
    intake.ingest_sentiment_files: intake_sql.INGEST_SENTIMENT_FILES,
    intake.unique_file_headers: intake_sql.UNIQUE_FILE_HEADERS,
    intake.audit_fill_files: intake_sql.AUDIT_FILL_FILES,
    intake.profile_inputs: intake_sql.PROFILE_INPUTS,
    intake.duplicate_counts: intake_sql.DUPLICATE_COUNTS,
    intake.date_coverage: intake_sql.DATE_COVERAGE,
    intake.join_sentiment: intake_sql.JOIN_SENTIMENT,
    intake.join_loss_by_day: intake_sql.JOIN_LOSS_BY_DAY,
    intake.validate_fills: intake_sql.VALIDATE_FILLS,
    model_inputs.clean_handoff: model_inputs_sql.CLEAN_HANDOFF,
    model_inputs.clean_bare_export: model_inputs_sql.CLEAN_BARE_EXPORT,
    model_inputs.daily_features: model_inputs_sql.DAILY_FEATURES,
    model_inputs.rolling_features: model_inputs_sql.ROLLING_FEATURES,
    model_inputs.latest_account_days: model_inputs_sql.LATEST_ACCOUNT_DAYS,
    model_inputs.profitability_buckets: model_inputs_sql.PROFITABILITY_BUCKETS,
    model_inputs.labelled_features: model_inputs_sql.LABELLED_FEATURES,
    model_inputs.time_split: model_inputs_sql.TIME_SPLIT,
    model_inputs.split_summary: model_inputs_sql.SPLIT_SUMMARY,
    model_inputs.fills_to_training_set: model_inputs_sql.TRAINING_SET,
    model_inputs.feature_statistics: model_inputs_sql.FEATURE_STATISTICS,
    model_inputs.feature_matrix: model_inputs_sql.FEATURE_MATRIX,
    model_inputs.class_weights: model_inputs_sql.CLASS_WEIGHTS,
    model_inputs.account_profiles: model_inputs_sql.ACCOUNT_PROFILES,
    model_inputs.scaled_profiles: model_inputs_sql.SCALED_PROFILES,
    predictions.baseline_class_report: predictions_sql.BASELINE_CLASS_REPORT,
    predictions.baseline_confusion_matrix: predictions_sql.BASELINE_CONFUSION_MATRIX,
    clusters.segment_archetypes: clusters_sql.SEGMENT_ARCHETYPES,
    clusters.segment_silhouettes: clusters_sql.SEGMENT_SILHOUETTES,
    dashboard.account_options: dashboard_sql.ACCOUNT_OPTIONS,
    dashboard.selection_summary: dashboard_sql.SELECTION_SUMMARY,
    dashboard.avg_pnl_series: dashboard_sql.AVG_PNL_SERIES,
    corrections.upsert_fills: corrections_sql.MERGED_FILLS,
    corrections.upsert_sentiment: corrections_sql.MERGED_SENTIMENT,
    corrections.refresh_daily_pnl: corrections_sql.CORRECTED_DAILY_PNL,
    corrections.restate_sentiment_study: corrections_sql.RESTATED_PERFORMANCE,
    corrections.segment_changes: corrections_sql.SEGMENT_CHANGES,
    streams.stream_complete_fills: study_sql.COMPLETE_FILLS,
    streams.stream_late_index: streams_sql.RELEASED_AND_HELD_FILLS,
    streams.stream_sentiment_performance: study_sql.PERFORMANCE_BY_SENTIMENT,
    streams.stream_daily_long_short: study_sql.DAILY_LONG_SHORT,
    streams.stream_account_scorecard: study_sql.ACCOUNT_SCORECARD,
    streams.stream_quality_monitor: streams_sql.QUALITY_BY_DAY,
    streams.stream_daily_features: model_inputs_sql.DAILY_FEATURES,
}

# The edge-case tables also run with the large-data settings and a non-UTC session time zone.
NON_DEFAULT_SESSION_CONF = LARGE_DATA_CONF | {
    "spark.sql.session.timeZone": "America/New_York"
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def results(request, spark):
    data_dir = request.getfixturevalue(request.param)

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df.columns, result_df.collect()

    with session_settings(
        spark, NON_DEFAULT_SESSION_CONF if request.param == "awkward_dir" else {}
    ):
        return data_dir, run_in_parallel(
            {query: partial(run_query, query) for query in REFERENCE_SQL_BY_QUERY}
        )


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(results, query):
    data_dir, futures = results
    columns, rows = futures[query].result()
    expected_columns, expected_rows = run_sql(data_dir, REFERENCE_SQL_BY_QUERY[query])
    assert columns == expected_columns
    assert rows
    assert_same_rows(rows, expected_rows)
