"""Input data quality checks: missing, duplicate and invalid data, and rows lost in the join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.functions.values import (
    finite_or_null,
    is_complete_row,
    not_missing_predicates,
    row_fingerprint,
)
from moodtape.operators.enrichment import with_fill_dates, with_index_date, trading_day
from moodtape.operators.joins import join_lookup
from moodtape.storage.workspace import materialize

SIDES = ("BUY", "SELL")
# Exports report a fill's USD size to the cent.
SIZE_TOLERANCE_USD = 0.01
FILL_QUALITY_FLAGS = ("has_missing", "bad_time", "bad_side", "bad_size", "shared_id")


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with its type, missing count and the table shape, in one scan."""
    return _build_profile(count_by_day(df, F.lit(None)), df.dtypes)


def count_by_day(df: DataFrame, day: Column) -> DataFrame:
    """Count rows per ``day``, with each column's non-missing count in the ``present`` struct."""
    counts = (
        F.count_if(F.expr(predicate)).alias(name)
        for name, predicate in not_missing_predicates(df).items()
    )
    return df.groupBy(day.alias("day")).agg(
        F.count("*").alias("n_rows"), F.struct(*counts).alias("present")
    )


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row counting all rows and exact duplicates (excluding first occurrences)."""
    fingerprint_counts = df.groupBy(*row_fingerprint(df).values()).count()
    n_rows = F.coalesce(F.sum("count"), F.lit(0))
    return fingerprint_counts.agg(
        n_rows.alias("n_rows"), (n_rows - F.count("*")).alias("n_duplicates")
    )


def summarize_date_range(daily_counts: DataFrame) -> DataFrame:
    """Summarize ``count_by_day`` output as first and last day, day count and undated row count."""
    n_undated = F.sum(F.when(F.col("day").isNull(), F.col("n_rows")))
    return daily_counts.agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count("day").alias("n_days"),
        F.coalesce(n_undated, F.lit(0)).alias("n_undated"),
    )


def profile_inputs(
    fills: DataFrame, sentiment: DataFrame, fill_counts: DataFrame | None = None
) -> DataFrame:
    """Return the ``profile_table`` output for both stored inputs and for their join.

    The join repeats a day's fills once per index row, so its profile is derived from daily counts
    and the fills are read once. ``fill_counts`` is their ``count_by_day`` output, if already stored.
    """
    if fill_counts is None:
        fill_counts = materialize(count_by_day(fills, trading_day()))
    index = with_index_date(sentiment)
    index_counts = count_by_day(index, F.col("index_date")).toDF(
        "day", "n_readings", "in_readings"
    )
    fanout = F.coalesce("n_readings", F.lit(1))
    n_dated = F.when(F.col("day").isNotNull(), F.col("n_rows") * fanout)
    present_counts = F.struct(
        *((F.col("present")[name] * fanout).alias(name) for name in fills.columns),
        *(n_dated.alias(name) for name in ("trade_ts", "date_only")),
        *(
            (F.col("in_readings")[name] * F.col("n_rows")).alias(name)
            for name in index.columns
        ),
    )
    joined_counts = fill_counts.join(index_counts, "day", "left").select(
        present_counts.alias("present"), (F.col("n_rows") * fanout).alias("n_rows")
    )
    return _union_by_dataset(
        fills=_build_profile(fill_counts, fills.dtypes),
        sentiment=profile_table(sentiment),
        joined=_build_profile(
            joined_counts, with_fill_dates(fills).dtypes + index.dtypes
        ),
    )


def duplicate_counts(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Run ``count_duplicates`` on both inputs."""
    return _union_by_dataset(
        fills=count_duplicates(fills), sentiment=count_duplicates(sentiment)
    )


def date_coverage(
    fills: DataFrame, sentiment: DataFrame, fill_counts: DataFrame | None = None
) -> DataFrame:
    """Summarize both inputs' date ranges to show whether the index spans the trading period."""
    return _union_by_dataset(
        fills=summarize_date_range(
            count_by_day(fills, trading_day()) if fill_counts is None else fill_counts
        ),
        sentiment=summarize_date_range(
            count_by_day(with_index_date(sentiment), F.col("index_date"))
        ),
    )


def join_loss_by_day(fills: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Count the fills retained for the study and the fills dropped, per trading day.

    Both sides are aggregated by day before the join, so individual fills are never joined.
    """
    index = with_index_date(sentiment)
    fill_counts = fills.groupBy(trading_day()).agg(
        F.count("*").alias("n_fills"),
        F.count_if(is_complete_row(fills)).alias("n_whole_fills"),
    )
    index_counts = index.groupBy(F.col("index_date").alias("date_only")).agg(
        F.count("*").alias("n_index_rows"),
        F.count_if(is_complete_row(index)).alias("n_whole_index_rows"),
    )
    n_retained = F.when(
        F.col("n_whole_index_rows") > 0, F.col("n_whole_fills")
    ).otherwise(0)
    daily_counts = fill_counts.join(index_counts, "date_only", "left").fillna(0)
    return daily_counts.withColumns(
        {
            "n_complete": F.col("n_whole_fills") * F.col("n_whole_index_rows"),
            "n_dropped": F.col("n_fills") - n_retained,
        }
    )


def flag_fills(fills: DataFrame) -> DataFrame:
    """Add the five ``FILL_QUALITY_FLAGS`` to every stored fill, each true if that check fails.

    A missing value only sets ``has_missing``. ``shared_id`` is set on every row of a duplicated
    trade id.
    """
    # Keep the null id in the lookup so the join can use its row count to handle skew.
    duplicate_ids = materialize(fills.groupBy("trade_id").count().filter("count > 1"))
    with_id_counts = join_lookup(
        fills, duplicate_ids, ["trade_id"], "left", rows_per_key="count"
    )
    price, tokens, usd = (
        finite_or_null(F.col(c)) for c in ("execution_price", "size_tokens", "size_usd")
    )
    violations = {
        "has_missing": ~is_complete_row(fills),
        "bad_time": F.col("timestamp_ist").isNotNull() & trading_day().isNull(),
        "bad_side": ~F.col("side").isin(*SIDES),
        "bad_size": F.abs(usd - price * tokens) > SIZE_TOLERANCE_USD,
        "shared_id": F.col("trade_id").isNotNull() & F.col("count").isNotNull(),
    }
    flags = (
        F.coalesce(violations[flag], F.lit(False)).alias(flag)
        for flag in FILL_QUALITY_FLAGS
    )
    return with_id_counts.select(*fills.columns, *flags)


def _build_profile(daily_counts: DataFrame, dtypes: list[tuple[str, str]]) -> DataFrame:
    def sum_or_zero(counts: Column) -> Column:
        return F.coalesce(F.sum(counts), F.lit(0))

    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            sum_or_zero(F.col("present")[name]).alias("n_present"),
        )
        for name, data_type in dtypes
    )
    totals = daily_counts.agg(
        sum_or_zero(F.col("n_rows")).alias("n_rows"),
        F.array(*column_stats).alias("all"),
    )
    return totals.select("n_rows", F.inline("all")).select(
        "column_name",
        "data_type",
        "n_rows",
        F.lit(len(dtypes)).alias("n_columns"),
        (F.col("n_rows") - F.col("n_present")).alias("n_missing"),
        "n_present",
    )


def _union_by_dataset(**results: DataFrame) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(name).alias("dataset"), "*") for name, df in results.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)
