"""Tests that the lookup join matches a plain join and spreads skewed keys across partitions."""

import pytest
from pyspark.sql import functions as F

from moodtape import settings
from moodtape.operators.joins import join_lookup, estimate_size_bytes, with_totals
from moodtape.streaming.runner import Feed
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_same_rows,
    session_settings,
    df_from_tuples,
)


@pytest.fixture
def rows(spark):
    join_key = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'busy' WHEN id % 7 > 0 THEN string(id % 40) END"
    )
    return spark.range(0, 600, numPartitions=12).select("id", join_key.alias("key"))


@pytest.fixture
def lookup(spark):
    entries = [("busy", 1), ("busy", 2), (None, 3), ("unused", 4)]
    entries += [(str(n), n) for n in range(20)]
    return df_from_tuples(spark, "key string, value int", entries)


def test_streaming_join_matches_batch_join(
    spark, rows, lookup, either_method, tmp_path
):
    feed = Feed(str(tmp_path / "landing"))
    output_path = str(tmp_path / "joined")
    rows.write.parquet(feed.location)
    stream_df = feed.read(spark, dict(rows.dtypes))
    feed.append_to(join_lookup(stream_df, lookup, ["key"]), str(tmp_path), output_path)
    assert_same_rows(
        spark.read.parquet(output_path), join_lookup(rows, lookup, ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_null_safe_join(rows, lookup, how, either_method):
    expected_df = rows.join(lookup, rows.key.eqNullSafe(lookup.key), how).drop(
        lookup.key
    )
    assert_same_rows(join_lookup(rows, lookup, ["key"], how), expected_df)


def test_skewed_key_is_spread_across_partitions(spark, rows, lookup):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, LARGE_DATA_CONF | no_coalesce_conf):
        joined_df = join_lookup(rows.drop("id"), lookup, ["key"])
        key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "busy"})
        >= 4
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark, rows, lookup, capsys):
    def explain_join(threshold):
        conf = LARGE_DATA_CONF | {settings.BROADCAST_BYTES.key: str(threshold)}
        with session_settings(spark, conf):
            join_lookup(rows, lookup, ["key"]).explain()
        return capsys.readouterr().out

    size_bytes = estimate_size_bytes(lookup)
    assert "SortMergeJoin" not in explain_join(size_bytes)
    assert "SortMergeJoin" in explain_join(size_bytes - 1)


def test_size_estimate_includes_long_strings_and_arrays(spark):
    wide_df = df_from_tuples(
        spark, "text string, items array<string>", [("x" * 5_000, ["y" * 1_000] * 5)]
    )
    assert 10_000 < estimate_size_bytes(wide_df) < 11_000
    assert estimate_size_bytes(wide_df.limit(0)) == 0


def test_totals_are_added_to_every_row(spark):
    counts_df = df_from_tuples(spark, "name string, n int", [("a", 1), ("b", 3)])
    assert_same_rows(
        with_totals(counts_df, total=F.sum("n")), [("a", 1, 4), ("b", 3, 4)]
    )
