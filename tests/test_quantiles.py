"""Tests that exact quantiles match NumPy regardless of the number of narrowing passes."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from moodtape import settings
from moodtape.operators import quantiles
from moodtape.operators.quantiles import Quantile, exact_quantiles, collect_quantiles
from moodtape.storage.workspace import materialize
from tests.helpers import session_settings, df_from_tuples

PROBABILITIES = (0.0, 0.001, 0.33, 0.5, 0.67, 1.0)
QUANTILE_SPECS = {
    f"q{index}": Quantile("x", prob) for index, prob in enumerate(PROBABILITIES)
}


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(3)
    return {
        "heavy tails": rng.standard_cauchy(40_001),
        "a third are zero": rng.normal(size=20_000) * (rng.random(20_000) > 1 / 3),
        "packed tight": 1 + rng.random(10_000) * 1e-9,
        "two values": np.repeat([1.0, 5.0], 500),
        "constant": np.full(300, 0.1),
        "a few": np.array([1.0, 2.0, 3.0, 10.0]),
        None: np.array([-7.0]),
    }


@pytest.fixture(scope="module")
def values(spark, samples):
    samples_df = pd.concat(
        pd.DataFrame({"shape": name, "x": xs}) for name, xs in samples.items()
    )
    table = pa.Table.from_pandas(samples_df, preserve_index=False)
    return materialize(spark.createDataFrame(table).repartition(7))


@pytest.mark.parametrize("sort_limit", [1_000_000, 1_000, 1])
def test_grouped_quantiles_match_numpy(spark, samples, values, sort_limit):
    with session_settings(spark, {settings.QUANTILE_SORT_ROWS.key: str(sort_limit)}):
        rows = exact_quantiles(values, QUANTILE_SPECS, ["shape"]).collect()
    actual = {shape: quantile_values for shape, *quantile_values in rows}
    assert actual.keys() == samples.keys()
    for shape, xs in samples.items():
        assert actual[shape] == pytest.approx(
            np.quantile(xs, PROBABILITIES).tolist(), rel=1e-13
        )


def test_narrowing_pass_limits_rows_to_sort(spark, values, monkeypatch):
    def spy_on_interpolate(bracketed_df, group_keys):
        counts_df = (
            bracketed_df.where("_value > _low AND _value < _high")
            .groupBy(*group_keys)
            .count()
        )
        max_counts.append(counts_df.agg({"count": "max"}).first()[0])
        return original_interpolate(bracketed_df, group_keys)

    max_counts = []
    original_interpolate = quantiles._interpolate
    monkeypatch.setattr(quantiles, "_interpolate", spy_on_interpolate)
    with session_settings(spark, {settings.QUANTILE_SORT_ROWS.key: "1000"}):
        exact_quantiles(values, QUANTILE_SPECS, ["shape"])
    assert max_counts[0] <= 40_001 / 200


def test_quantile_at_integer_position_returns_exact_value(spark, either_method):
    tenths_df = spark.range(301).selectExpr("id / 10 AS x")
    actual = collect_quantiles(
        tenths_df, {"low": Quantile("x", 0.33), "high": Quantile("x", 0.67)}
    )
    assert actual == {"low": 9.9, "high": 20.1}


def test_nulls_are_skipped(spark, either_method):
    df = df_from_tuples(
        spark, "a int, b double", [(1, None), (2, None), (None, None)] * 20
    )
    specs = {"a": Quantile("a"), "b": Quantile("b")}
    assert collect_quantiles(df, specs) == {"a": 1.5, "b": None}
    assert collect_quantiles(df.limit(0), specs) == {"a": None, "b": None}
