"""Tests that approximate queries match exact results within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodtape.operators import segments, sketches
from moodtape.queries import clusters_sql, estimates, model_inputs_sql, study_sql
from tests.helpers import assert_same_rows, run_sql, run_sql_as_dicts


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return pd.DataFrame(run_sql_as_dicts(data_dir, sql))


def assert_within_rank_tolerance(estimate, values, quantile):
    values = values.dropna()
    tolerance = len(values) / sketches.RANK_ACCURACY + 1
    assert (values < estimate).sum() <= quantile * len(values) + tolerance
    assert (values <= estimate).sum() >= quantile * len(values) - tolerance


def test_bucket_thresholds(spark, data_dir):
    targets = run_exact_query(
        data_dir, model_inputs_sql.LABELLED_FEATURES
    ).next_day_realized_pnl
    rows = estimates.approx_bucket_thresholds(spark, data_dir).collect()
    assert [row[:2] for row in rows] == [(33, len(targets)), (67, len(targets))]
    for row in rows:
        assert_within_rank_tolerance(row.threshold, targets, row.percent / 100)


def test_loss_quantiles(spark, data_dir):
    losses = (
        run_exact_query(data_dir, study_sql.LOSING_FILLS)
        .groupby("classification")
        .closed_pnl
    )
    rows = estimates.approx_loss_quantiles(spark, data_dir).collect()
    assert len(rows) == len(losses) * len(sketches.LOSS_PERCENTS)
    for row in rows:
        assert row.n_losses == len(losses.get_group(row.classification))
        assert_within_rank_tolerance(
            row.loss, losses.get_group(row.classification), row.percent / 100
        )


def test_account_segments(spark, data_dir):
    result_df = estimates.approx_account_segments(spark, data_dir)
    expected = [row[:4] for row in run_sql(data_dir, study_sql.ACCOUNT_SEGMENTS)[1]]
    assert_same_rows(result_df.select("account", *segments.STATISTIC_COLUMNS), expected)
    accounts_pdf = result_df.toPandas()
    for rule in segments.SEGMENTATIONS:
        (median,) = accounts_pdf[rule.median].unique()
        assert_within_rank_tolerance(median, accounts_pdf[rule.statistic], 0.5)
        mask = rule.holds(accounts_pdf[rule.statistic], median)
        assert list(accounts_pdf[rule.name]) == list(
            np.where(mask, rule.label, rule.other_label)
        )


def test_small_distinct_counts_are_exact(spark, data_dir):
    sql = f"""
        SELECT CAST(date_trunc('month', date_only) AS DATE) AS month_start, classification,
               count(*), count(DISTINCT account), count(DISTINCT order_id)
        FROM ({study_sql.COMPLETE_FILLS}) GROUP BY CUBE (month_start, classification)
    """
    assert_same_rows(
        estimates.approx_active_accounts(spark, data_dir), run_sql(data_dir, sql)[1]
    )


def test_busiest_accounts(spark, data_dir):
    fills_pdf = run_exact_query(data_dir, study_sql.COMPLETE_FILLS)
    assert_finds_heavy_hitters(
        estimates.approx_busiest_accounts(spark, data_dir), fills_pdf
    )


def test_segment_silhouette(spark, data_dir):
    sql = f"""
        SELECT coalesce(segment, -1), count(*), avg(silhouette)
        FROM ({clusters_sql.SEGMENT_SILHOUETTES}) GROUP BY ROLLUP (segment)
    """
    estimated_df = estimates.approx_segment_silhouette(spark, data_dir)
    assert_same_rows(estimated_df, run_sql(data_dir, sql)[1])


def assert_finds_heavy_hitters(result_df, fills_pdf):
    reported = {(row.classification, row.account): row for row in result_df.collect()}
    totals = fills_pdf.classification.value_counts().to_dict()
    for key, n_trades in fills_pdf.value_counts(["classification", "account"]).items():
        total = totals[key[0]]
        if key in reported:
            assert n_trades >= 0.005 * total and reported[key].class_trades == total
            assert abs(reported[key].n_trades - n_trades) <= 0.001 * total
        else:
            assert n_trades <= 0.01 * total


@pytest.fixture
def many_fills(spark):
    """Fills whose accounts and orders far exceed sketch capacity; one account has 1/3 of rows."""
    account_expr = "if(id % 3 = 0, -1, if(id < 5000, -2, if(id < 7000, -3, id)))"
    return spark.range(0, 300_000, numPartitions=6).select(
        F.expr(account_expr).cast("string").alias("account"),
        F.col("id").alias("order_id"),
        F.lit("Fear").alias("classification"),
        F.expr("date_add(DATE '2024-01-01', CAST(id % 60 AS INT))").alias("date_only"),
    )


def test_saturated_sketches_find_heavy_hitters(many_fills):
    assert_finds_heavy_hitters(
        sketches.approx_busiest_accounts(many_fills), many_fills.toPandas()
    )


def test_saturated_sketches_count_within_tolerance_and_ignore_duplicates(many_fills):
    counts_df = sketches.approx_active_accounts(many_fills)
    for row in counts_df.collect():
        assert row.n_orders == pytest.approx(row.n_trades, rel=0.04)
    duplicated_df = many_fills.union(many_fills.where("order_id < 99999")).repartition(
        1
    )
    recounted_df = sketches.approx_active_accounts(duplicated_df)
    assert_same_rows(recounted_df.drop("n_trades"), counts_df.drop("n_trades"))


def test_empty_input_returns_no_estimates(many_fills):
    empty_df = many_fills.where("order_id < 0")
    assert sketches.approx_active_accounts(empty_df).collect() == []
    assert sketches.approx_percentiles(empty_df, "order_id", [50]).collect() == []
