"""Skew-aware joins between a large table and a lookup table of unknown size."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from moodtape import settings
from moodtape.storage.workspace import materialize

# Maximum number of hot keys to salt. Any other key holds under 1/10,000 of the rows and is joined
# unsalted, so the limit bounds the broadcast size without affecting the result.
_MAX_SALTED_KEYS = 10_000
_BYTES_PER_VALUE = 8
_BYTES_PER_ROW = 24


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_key: str | None = None,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Equi-join ``df`` to ``lookup`` without sending all rows of a hot key to one task.

    The lookup is scanned first to estimate its size, so pass one that is cheap to read. A small
    lookup is broadcast. Otherwise both sides are shuffled and the hot keys are salted.

    ``how`` is inner, left, left_semi or left_anti. The join is null-safe; filter null keys out of
    the lookup if they must not match. ``rows_per_key`` names a lookup column with precomputed row
    counts per key, which saves a scan of ``df``. ``lookup_bytes`` is a precomputed size estimate
    of the lookup, or of a table that contains it.
    """
    if lookup_bytes is None:
        lookup_bytes = estimate_size_bytes(lookup)
    if lookup_bytes <= settings.BROADCAST_BYTES.get(df.sparkSession):
        return _equi_join(df, F.broadcast(lookup), keys, how)
    if df.isStreaming:
        # Key counts are not known in advance for a stream, so salt every key.
        num_salts = F.lit(settings.STREAM_SALT_BUCKETS.get(df.sparkSession))
        salted_df = df.withColumn("_salt", _partition_salt(num_salts))
        salted_lookup = lookup.withColumn("_salt", _explode_salts(num_salts))
        return _equi_join(salted_df, salted_lookup, [*keys, "_salt"], how).drop("_salt")
    if rows_per_key:
        key_counts = lookup.groupBy(_key_hash(keys)).agg(
            F.max(rows_per_key).alias("count")
        )
    else:
        key_counts = df.groupBy(_key_hash(keys)).count()
    return _salted_join(df, lookup, keys, how, key_counts)


def with_totals(summary: DataFrame, **totals: Column) -> DataFrame:
    """Add aggregates over a whole summary table to each of its rows, as scalar subqueries."""
    return summary.withColumns(
        {name: summary.agg(total).scalar() for name, total in totals.items()}
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Scan ``df`` to estimate the memory its rows would take in a hash table."""
    sizes = (_value_bytes(df[field.name], field.dataType) for field in df.schema)
    return (
        df.agg(F.sum(sum(sizes, F.lit(_BYTES_PER_ROW).cast("bigint")))).first()[0] or 0
    )


def _value_bytes(value: Column, data_type: DataType) -> Column | int:
    if isinstance(data_type, (StringType, BinaryType)):
        data_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        data_bytes = sum(
            (_value_bytes(value[f.name], f.dataType) for f in data_type), F.lit(0)
        )
    elif isinstance(data_type, ArrayType):
        item_type = data_type.elementType
        data_bytes = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _value_bytes(x, item_type)
        )
    else:
        return _BYTES_PER_VALUE
    return F.coalesce(data_bytes, F.lit(0)) + 2 * _BYTES_PER_VALUE


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    key_counts: DataFrame,
) -> DataFrame:
    """Join with the hot keys salted, replicating their lookup rows once per salt value."""
    rows_per_task = settings.HOT_KEY_ROWS.get(df.sparkSession)
    hot_keys = materialize(
        key_counts.filter(F.col("count") > rows_per_task)
        .orderBy(F.desc("count"), "_key_hash")
        .limit(_MAX_SALTED_KEYS)
        .select("_key_hash", F.ceil(F.col("count") / rows_per_task).alias("_pieces"))
    )
    num_salts = F.coalesce("_pieces", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined = side_df.select("*", _key_hash(keys)).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        return joined.select(*side_df.columns, salt.alias("_salt"))

    salted_df = add_salt(df, _partition_salt(num_salts))
    salted_lookup = add_salt(lookup, _explode_salts(num_salts))
    return _equi_join(salted_df, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def _partition_salt(num_salts: Column) -> Column:
    # Derive the salt from the input partition id: unlike a random number it is stable across task
    # retries, and unlike a row hash it also spreads identical rows.
    return F.pmod(F.spark_partition_id(), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _equi_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    # Null-safe equality also stops Spark from adding a not-null filter on the key, which would
    # compute a derived key, such as a parsed date, a second time for every row.
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        operator.and_, (F.col(a).eqNullSafe(F.col(b)) for a, b in aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(*keys).alias("_key_hash")
