"""Exact, linearly interpolated quantiles for arbitrarily large columns.

Spark's ``percentile`` gathers every distinct value of a group in one task. Here, sketches first
narrow each quantile down to a bracket that is guaranteed to contain it. Values are then clipped to
the bracket's bounds, which preserves every rank inside it but leaves few distinct values to sort.
Each narrowing pass is one scan that shuffles only sketches; a trillion values need three passes.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodtape import settings
from moodtape.operators.joins import join_lookup
from moodtape.storage.workspace import materialize

# A narrowing pass divides a bracket into this many equal-frequency steps.
_SKETCH_STEPS = 1_000
# Limits the sketch's rank error to a quarter of a step.
_SKETCH_ACCURACY = 4 * _SKETCH_STEPS
# The new bracket is at most five steps wide, including margins and sketch error.
_SHRINK_FACTOR = _SKETCH_STEPS // 5


class Quantile(NamedTuple):
    """A quantile to compute for ``column``, where ``share`` is the probability from 0 to 1."""

    column: str
    share: float = 0.5


def exact_quantiles(
    df: DataFrame, wanted: Mapping[str, Quantile], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, with one column per requested quantile. Nulls are ignored.

    With the n values sorted, a quantile lies at the zero-based position ``share * (n - 1)``. Groups
    with only nulls are omitted. ``df`` is read several times, so materialize it first.
    """
    search = [*by, "_name", "_share"]
    values = _unpivot_values(df, wanted, by)
    remaining_rows = df.count()
    sort_limit = settings.QUANTILE_SORT_ROWS.get(df.sparkSession)
    bracketed = values.withColumns(
        {"_low": F.lit(float("-inf")), "_high": F.lit(float("inf"))}
    )
    while remaining_rows > sort_limit:
        bounds = materialize(_narrow_bounds(bracketed, search))
        bracketed = join_lookup(values, bounds, search, rows_per_key="_total")
        remaining_rows //= _SHRINK_FACTOR
    quantiles = _interpolate(bracketed, search)
    return quantiles.groupBy(*by).agg(
        *(
            F.max(F.when(F.col("_name") == name, F.col("_value"))).alias(name)
            for name in wanted
        )
    )


def collect_quantiles(
    df: DataFrame, wanted: Mapping[str, Quantile]
) -> dict[str, float | None]:
    """Collect exact whole-table quantiles by name, with None for a column that has no values."""
    return exact_quantiles(df, wanted).first().asDict()


def _unpivot_values(
    df: DataFrame, wanted: Mapping[str, Quantile], by: Sequence[str]
) -> DataFrame:
    # Use a decimal for the probability so that a position such as 0.33 * 100 is an exact integer.
    structs_sql = ", ".join(
        f"struct('{name}' AS _name, {share}BD AS _share, CAST(`{column}` AS DOUBLE) AS _value)"
        for name, (column, share) in wanted.items()
    )
    return df.selectExpr(*by, f"inline(array({structs_sql}))").filter(
        "_value IS NOT NULL"
    )


def _quantile_position() -> Column:
    return F.col("_share") * (F.col("_total") - 1)


def _narrow_bounds(bracketed: DataFrame, search: Sequence[str]) -> DataFrame:
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    inner_value = F.when((value > low) & (value < high), value)
    probabilities = F.expr(
        f"array({', '.join(f'{step / _SKETCH_STEPS}D' for step in range(_SKETCH_STEPS + 1))})"
    )
    summary = bracketed.groupBy(*search, "_low", "_high").agg(
        F.count("*").alias("_total"),
        F.count_if(value <= low).alias("_before"),
        F.count(inner_value).alias("_inside"),
        F.percentile_approx(inner_value, probabilities, _SKETCH_ACCURACY).alias(
            "_marks"
        ),
    )

    def rank_to_step(rank: Column) -> Column:
        return F.try_divide(
            (rank.cast("double") - F.col("_before")) * _SKETCH_STEPS, F.col("_inside")
        )

    # One step of margin on each side absorbs the sketch error. If the index falls outside
    # ``_marks``, ``get`` returns null and the previous bound is kept.
    first_step = F.least(
        F.floor(rank_to_step(F.floor(_quantile_position()))) - 1, F.lit(_SKETCH_STEPS)
    )
    last_step = F.greatest(
        F.ceil(rank_to_step(F.ceil(_quantile_position()) + 2)) + 1, F.lit(0)
    )
    return summary.select(
        *search,
        "_total",
        F.coalesce(F.get("_marks", first_step.try_cast("int")), low).alias("_low"),
        F.coalesce(F.get("_marks", last_step.try_cast("int")), high).alias("_high"),
    )


def _interpolate(bracketed: DataFrame, search: Sequence[str]) -> DataFrame:
    clipped_value = F.greatest("_low", F.least("_high", "_value")).alias("_value")
    running_window = Window.partitionBy(*search).orderBy("_value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = (
        bracketed.groupBy(*search, clipped_value)
        .count()
        .withColumns(
            {
                "_up_to": F.sum("count").over(running_window),
                "_total": F.sum("count").over(full_window),
            }
        )
    )

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_up_to") > rank, F.col("_value")))

    position = _quantile_position()
    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    fraction = F.max((position - F.floor(position)).cast("double"))
    interpolated = F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * fraction
    )
    return ranked.groupBy(*search).agg(interpolated.alias("_value"))
