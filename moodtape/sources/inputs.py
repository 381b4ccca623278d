"""Readers for input tables and the raw lines of landed CSV files.

Columns are resolved by canonical name or by their CSV export header. If a header is duplicated,
the first occurrence is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.errors import UnusableInputError
from moodtape.functions.parsing import parse_as
from moodtape.operators.exports import select_loaded_rows, parse_rows_by_header
from moodtape.operators.joins import join_lookup
from moodtape.operators.records import merge_multiline_records
from moodtape.sources.outputs import read_output_csv
from moodtape.storage.workspace import materialize, materialize_with_cleanup

_HEADER_TO_COLUMN = {
    f.header: f.name for f in (*schemas.FILL_EXPORT, *schemas.SENTIMENT_EXPORT)
}
# All headers used by the jobs. Input files may contain additional columns.
_KNOWN_HEADERS = list(
    dict.fromkeys(
        [*_HEADER_TO_COLUMN, *_HEADER_TO_COLUMN.values(), *schemas.FULL_HANDOFF]
    )
)


def read_fills(spark: SparkSession, location: str) -> DataFrame:
    """Read fills into the storage schema from Parquet, an ingested table or CSV exports."""
    return _read_with_storage_schema(spark, location, schemas.FILLS)


def read_sentiment(spark: SparkSession, location: str) -> DataFrame:
    """Read the daily fear/greed index into the storage schema from Parquet or CSV."""
    return _read_with_storage_schema(spark, location, schemas.SENTIMENT)


def read_fill_updates(spark: SparkSession, location: str) -> DataFrame:
    """Read deliveries of late-arriving and corrected fills from Parquet."""
    return _cast_to_schema(spark.read.parquet(location), schemas.FILL_UPDATES, location)


def read_handoff(spark: SparkSession, location: str) -> DataFrame:
    """Read the available columns of the model job's input from Parquet or CSV.

    CSVs written by the enrichment job round-trip exactly. In other CSVs, quoted fields may span
    lines, and empty fields and missing-value markers are read as null.
    """
    return _read_with_canonical_names(spark, location, multiline=True)


def read_declared_handoff(spark: SparkSession, location: str) -> DataFrame:
    """Like ``read_handoff``, but cast to the declared schema with nulls for missing columns."""
    df = _rename_timestamp_column(read_handoff(spark, location))
    missing_columns = {
        name: F.lit(None) for name in schemas.FULL_HANDOFF if name not in df.columns
    }
    typed_df = _cast_to_schema(
        df.withColumns(missing_columns), schemas.FULL_HANDOFF, location
    )
    return typed_df.withColumn(
        "trade_id", parse_as(F.col("trade_id").cast("string"), "bigint")
    )


def read_csv(
    spark: SparkSession, location: str, columns: Sequence[str], multiline: bool = False
) -> DataFrame:
    """Read the requested ``columns`` that appear in at least one file, as strings.

    Duplicate headers become ``x``, ``x_1``, etc. With ``multiline``, quoted fields may span lines.
    """
    lines_df = read_lines(spark, location)
    return parse_rows_by_header(
        merge_multiline_records(lines_df) if multiline else lines_df, columns
    )


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read landed files as (file_name, line_no, line_text), where file_name is the full path.

    ``location`` is a text file, a folder, a glob pattern or a Parquet table of lines. Large files
    are split into blocks and read in parallel. Each task numbers its own lines, and the cumulative
    line count of the preceding blocks converts these to file-level line numbers.
    """
    if _is_parquet(spark, location):
        return _cast_to_schema(spark.read.parquet(location), schemas.LINES, location)
    block_key = ["file_name", "block_start"]
    lines_df = materialize(
        spark.read.text(location, lineSep="\n", recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("line_text"),
        )
    )
    blocks_df = lines_df.groupBy(*block_key).agg(
        F.count("*").alias("n"), F.min("serial").alias("first")
    )
    cumulative_lines = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offset = cumulative_lines - F.col("n") - F.col("first") + 1
    offsets_df = materialize(blocks_df.select(*block_key, "n", offset.alias("shift")))
    return join_lookup(lines_df, offsets_df, block_key, rows_per_key="n").select(
        "file_name", (F.col("serial") + F.col("shift")).alias("line_no"), "line_text"
    )


def _read_with_storage_schema(
    spark: SparkSession, location: str, schema: dict[str, str]
) -> DataFrame:
    def read() -> DataFrame:
        return _cast_to_schema(
            _rename_timestamp_column(_read_with_canonical_names(spark, location)),
            schema,
            location,
        )

    # Jobs read these tables several times, so materialize text inputs to parse them only once.
    return (
        read()
        if _is_parquet(spark, location)
        else materialize_with_cleanup(spark, read)
    )


def _rename_timestamp_column(df: DataFrame) -> DataFrame:
    if "timestamp_ist" in df.columns:
        return df
    return df.withColumnRenamed("trade_ts", "timestamp_ist")


def _read_with_canonical_names(
    spark: SparkSession, location: str, multiline: bool = False
) -> DataFrame:
    if _is_parquet(spark, location):
        df = spark.read.parquet(location)
    elif (df := read_output_csv(spark, location)) is None:
        df = read_csv(spark, location, _KNOWN_HEADERS, multiline)
    if {"line_no", "status"} <= set(df.columns):
        df = select_loaded_rows(df)
    column_names: list[str] = []
    for position, header in enumerate(df.columns):
        name = _HEADER_TO_COLUMN.get(header, header)
        # Spark resolves names case-insensitively, so an extra FEE column must not shadow fee.
        is_usable = name.islower() and name not in column_names
        column_names.append(name if is_usable else f"extra_{position}")
    return df.toDF(*column_names)


def _cast_to_schema(df: DataFrame, schema: dict[str, str], location: str) -> DataFrame:
    source_types = dict(df.dtypes)
    if missing_columns := [name for name in schema if name not in source_types]:
        raise UnusableInputError(
            f"{location} lacks the columns {', '.join(missing_columns)}."
        )

    def cast_column(name: str) -> Column | str:
        # Trade IDs are only compared and counted, so string IDs do not need casting.
        if source_types[name] == schema[name] or name == "trade_id":
            return name
        if source_types[name] == "string":
            return parse_as(F.col(name), schema[name]).alias(name)
        return F.col(name).cast(schema[name]).alias(name)

    return df.select(*map(cast_column, schema))


def _is_parquet(spark: SparkSession, location: str) -> bool:
    if location.rstrip("/").endswith(".parquet"):
        return True
    listing_df = spark.read.text(
        location, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return bool(listing_df.inputFiles())
