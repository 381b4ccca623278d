"""Label account-days by next-day PnL and split them into train and test sets by date."""

import datetime as dt
import math
from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.errors import UnusableInputError
from moodtape.functions.values import clip_column
from moodtape.operators.cleaning import UNKNOWN, clean_fills
from moodtape.operators.features import DAY_CATEGORY_SOURCES, daily_features
from moodtape.operators.joins import with_totals
from moodtape.operators.quantiles import Quantile, collect_quantiles
from moodtape.storage.workspace import materialize

TARGET = "next_day_realized_pnl"
LABEL = "profitability_bucket"

# The buckets from worst to best, and the quantiles of the target that separate them.
BUCKETS = ("Loss", "Neutral", "Profit")
BUCKET_QUANTILES = (0.33, 0.67)

# The classifier's input features, and the magnitude beyond which a value is clipped as an outlier.
NUMERIC_INPUTS = (
    "trades_count",
    "unique_coins",
    "total_volume_usd",
    "avg_trade_size_usd",
    "realized_pnl",
    "mean_trade_pnl",
    "total_fees",
    "mean_leverage_proxy",
    "max_leverage_proxy",
    "win_rate",
    "fear_greed_value",
    "buy_ratio",
)
CATEGORICAL_INPUTS = tuple(DAY_CATEGORY_SOURCES)
INPUT_BOUND = 1e12

TRAIN_FRACTION = Fraction(4, 5)


def bucketize_pnl(pnl: Column, low: Column | float, high: Column | float) -> Column:
    """Bucket PnL with inclusive upper bounds. Loss means the bottom third, not negative PnL."""
    loss, neutral, profit = BUCKETS
    return (
        F.when(pnl <= low, loss)
        .when(pnl <= high, neutral)
        .when(pnl.isNotNull(), profit)
    )


def compute_bucket_thresholds(
    daily: DataFrame, probabilities: tuple[float, float] = BUCKET_QUANTILES
) -> tuple[float, float]:
    """Compute the exact quantiles of next-day PnL that separate the buckets."""
    quantiles = {
        "low": Quantile(TARGET, probabilities[0]),
        "high": Quantile(TARGET, probabilities[1]),
    }
    thresholds = collect_quantiles(daily, quantiles)
    if thresholds["low"] is None:
        raise UnusableInputError(
            "No row has a next-day target: no account trades on two days."
        )
    return thresholds["low"], thresholds["high"]


def with_buckets(
    daily: DataFrame, thresholds: tuple[float, float] | None = None
) -> DataFrame:
    """Add the bucket label and both thresholds to materialized daily features.

    By default the thresholds are computed from all rows, including future ones. See
    ``ml.experiments`` for a backtest without this look-ahead.
    """
    low, high = thresholds or compute_bucket_thresholds(daily)
    return daily.withColumns(
        {
            LABEL: bucketize_pnl(F.col(TARGET), low, high),
            "bucket_low_threshold": F.lit(low),
            "bucket_high_threshold": F.lit(high),
        }
    )


def drop_missing_target(daily: DataFrame) -> DataFrame:
    """Drop rows with a null next-day target, i.e. each account's last day."""
    return daily.filter(F.col(TARGET).isNotNull())


def prepare_model_inputs(
    days: DataFrame, numeric_cols: Sequence[str] = NUMERIC_INPUTS
) -> DataFrame:
    """Clip numeric inputs and add missing columns as null (numeric) or Unknown (categorical)."""
    dtypes = dict(days.dtypes)
    numeric_exprs = {
        name: (
            clip_column(name, INPUT_BOUND).cast(dtypes[name])
            if name in dtypes
            else F.lit(None).cast("double")
        )
        for name in numeric_cols
    }
    category_defaults = {
        name: F.lit(UNKNOWN) for name in CATEGORICAL_INPUTS if name not in dtypes
    }
    return days.withColumns(numeric_exprs | category_defaults)


def labelled_days(bucketed: DataFrame) -> DataFrame:
    """Return the labelled account-days, with all model input columns added and clipped."""
    return prepare_model_inputs(drop_missing_target(bucketed))


def bucketed_days(handoff: DataFrame) -> DataFrame:
    """Build the features and bucket label of every account-day from the model job's raw input."""
    return with_buckets(materialize(daily_features(clean_fills(handoff))))


def build_profile_inputs(handoff: DataFrame) -> DataFrame:
    """Build the rows of ``labelled_days`` from the raw input, without computing buckets."""
    return prepare_model_inputs(
        drop_missing_target(daily_features(clean_fills(handoff)))
    )


def split_date(
    labelled: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> dt.date | None:
    """Return the last training date, by which ``train_fraction`` of the rows have occurred.

    If the final day has so many rows that the test set would be empty, the fraction is applied to
    the distinct dates instead. Only one count per calendar day is collected to the driver.
    """
    daily_counts = sorted(labelled.groupBy("trade_date").count().collect())
    if not daily_counts:
        return None
    dates = [day for day, _ in daily_counts]
    cumulative_counts = list(accumulate(n_rows for _, n_rows in daily_counts))
    position = train_fraction * (cumulative_counts[-1] - 1)
    lower_date = dates[bisect_right(cumulative_counts, math.floor(position))]
    upper_date = dates[bisect_right(cumulative_counts, math.ceil(position))]
    cutoff = lower_date + dt.timedelta(
        days=math.floor((upper_date - lower_date).days * (position % 1))
    )
    if cutoff < dates[-1]:
        return cutoff
    return dates[max(1, math.floor(train_fraction * len(dates))) - 1]


def time_split(
    labelled: DataFrame, train_fraction: Fraction = TRAIN_FRACTION
) -> DataFrame:
    """Add ``is_train`` and ``split_date``. No date appears in both the train and test sets."""
    cutoff = F.lit(split_date(labelled, train_fraction)).cast("date")
    return labelled.withColumns(
        {"is_train": F.col("trade_date") <= cutoff, "split_date": cutoff}
    )


def summarize_split(split_df: DataFrame) -> DataFrame:
    """Return one row with the train and test row counts and the split date of a ``time_split``."""
    return split_df.agg(
        F.count_if("is_train").alias("train_rows"),
        F.count_if(~F.col("is_train")).alias("test_rows"),
        F.max("split_date").alias("split_date"),
    )


def compute_class_weights(train_df: DataFrame) -> DataFrame:
    """Compute a row weight per bucket so that all buckets contribute equally to training."""
    counts = train_df.groupBy(LABEL).agg(F.count("*").alias("n_rows"))
    return with_totals(counts, mean_rows=F.avg("n_rows")).select(
        LABEL, "n_rows", (F.col("mean_rows") / F.col("n_rows")).alias("weight")
    )
