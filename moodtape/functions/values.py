"""Missing-value checks and row fingerprints. NaN and infinite values are treated as missing."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FLOATING_TYPES = ("double", "float")
_MAX_FLOAT = sys.float_info.max


def is_finite(value: Column) -> Column:
    """Return true for finite values, using a range check to allow Parquet predicate pushdown."""
    return value.between(-_MAX_FLOAT, _MAX_FLOAT)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def not_missing_predicates(df: DataFrame) -> dict[str, str]:
    """Map each column to a SQL predicate that checks its value is present and never yields null."""
    predicates = {name: f"`{name}` IS NOT NULL" for name in df.columns}
    for name in floating_columns(df):
        predicates[name] += f" AND `{name}` BETWEEN {-_MAX_FLOAT} AND {_MAX_FLOAT}"
    return predicates


def is_complete_row(df: DataFrame) -> Column:
    """Return true if the row has no missing values. The result is never null."""
    return F.expr(" AND ".join(not_missing_predicates(df).values()))


def clip_column(col_name: str, bound: float) -> Column:
    """Clip a numeric column to ``[-bound, bound]``, returning null for missing values."""
    clipped_sql = f"greatest({-bound}D, least({bound}D, `{col_name}`))"
    return F.expr(f"CASE WHEN abs(`{col_name}`) <= {_MAX_FLOAT} THEN {clipped_sql} END")


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can contain NaN."""
    return [name for name, data_type in df.dtypes if data_type in _FLOATING_TYPES]


def row_fingerprint(df: DataFrame) -> dict[str, Column]:
    """Return two 64-bit hashes that together identify a row's content.

    Nulls compare equal, NaN is treated as null, and 0 equals negative 0. Grouping by the hashes
    shuffles 16 bytes per row instead of the full row. The probability of any collision among a
    trillion rows is about 1e-15.
    """
    columns = {name: F.col(name) for name in df.columns}
    for name in floating_columns(df):
        columns[name] = F.nanvl(F.col(name), F.lit(None))
    # Spark's hash skips nulls, so add null flags to distinguish (null, x) from (x, null).
    hash_inputs = [
        expr for column in columns.values() for expr in (column.isNull(), column)
    ]
    return {
        f"fingerprint_{salt}": F.xxhash64(F.lit(salt), *hash_inputs) for salt in (1, 2)
    }
