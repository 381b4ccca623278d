"""Tests for top-N selection, global row numbering and selecting the latest row per key."""

from pyspark.sql import functions as F

from moodtape.operators.ranking import (
    get_top_n,
    latest_per_key,
    preview,
    add_global_row_number,
)
from tests.helpers import assert_same_rows, session_settings, df_from_tuples


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    df = spark.range(5_000).selectExpr("id", "if(id % 3 = 0, 50, id % 97) AS score")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = add_global_row_number(df, [F.desc("score"), "id"])
    expected = sorted(df.collect(), key=lambda row: (-row.score, row.id))
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.collect() == [
        (*row, rank) for rank, row in enumerate(expected, start=1)
    ]


def test_global_row_number_handles_empty_input(spark):
    assert add_global_row_number(spark.range(0), ["id"]).collect() == []


def test_get_top_n_returns_numbered_rows(spark):
    assert get_top_n(spark.range(100), [F.desc("id")], 2).collect() == [
        (1, 99),
        (2, 98),
    ]


def test_preview_of_small_table_repeats_rows_in_head_and_tail(spark):
    expected = [("head", 1, 0), ("head", 2, 1), ("tail", 1, 1), ("tail", 2, 0)]
    assert_same_rows(preview(spark.range(2), ["id"]), expected)


def test_latest_per_key_removes_duplicates(spark):
    df = df_from_tuples(
        spark, "key string, age int", [("a", 1), ("a", 2), ("a", 2), (None, 5)]
    )
    assert_same_rows(latest_per_key(df, ["key"], ["age"]), [("a", 2), (None, 5)])
