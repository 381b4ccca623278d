"""Tests for the physical plan properties needed to run at scale."""

import re

import pytest

from moodtape.queries import dashboard, estimates, intake, model_inputs, study
from tests.helpers import session_settings


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain_query(query, mode="formatted"):
        query(spark, sample_dir).explain(mode)
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (intake.join_sentiment, 0),
        (model_inputs.clean_handoff, 0),
        (study.preview_fills, 0),
        (study.daily_pnl, 1),
        (study.account_scorecard, 1),
        (study.top_win_rates, 1),
        (study.fear_greed_by_account, 1),
        (estimates.approx_busiest_accounts, 1),
        (study.account_drawdowns, 2),
        (model_inputs.daily_features, 2),
        (model_inputs.rolling_features, 2),
        (model_inputs.account_profiles, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plans_are_jvm_only_with_expected_shuffle_count(plan_of, query, n_shuffles):
    plan = plan_of(query)
    assert len(re.findall(r"^\(\d+\) Exchange$", plan, re.MULTILINE)) == n_shuffles
    assert not re.search("Python|InArrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "query",
    [
        intake.audit_fill_files,
        intake.profile_inputs,
        model_inputs.clean_handoff,
        study.daily_pnl,
    ],
    ids=lambda query: query.__name__,
)
def test_codegen_methods_are_below_jit_size_limit(spark, plan_of, query):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(query, "codegen"))
    assert max(map(int, method_sizes)) < 8_000


def test_incomplete_fill_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*tx_hash.*)\]", plan_of(study.daily_pnl)
    ).group(1)
    assert (
        "IsNotNull(account)" in pushed_filters
        and "LessThanOrEqual(closed_pnl" in pushed_filters
    )


def test_trade_timestamps_are_parsed_once(plan_of):
    n_formats = 2
    assert plan_of(study.daily_pnl).count("RLIKE(timestamp_ist") == n_formats


def test_handoff_dates_are_parsed_once(plan_of):
    assert plan_of(model_inputs.clean_handoff).count("RLIKE(index_date") == 1


def test_unused_feature_columns_are_pruned(plan_of):
    read_schema = re.search(
        r"ReadSchema: struct<(.*)>", plan_of(dashboard.account_options)
    ).group(1)
    assert "coin" not in read_schema and "leverage_group" not in read_schema
