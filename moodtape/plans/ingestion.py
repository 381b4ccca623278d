"""Jobs that ingest raw CSV exports into typed tables and validate stored fills."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodtape import schemas
from moodtape.errors import UnusableInputError
from moodtape.operators.exports import LINE_KEY, ParsedExport, select_loaded_rows
from moodtape.operators.joins import join_lookup
from moodtape.operators.quality import FILL_QUALITY_FLAGS, flag_fills
from moodtape.operators.ranking import latest_per_key
from moodtape.sources.inputs import read_declared_handoff, read_fills, read_lines
from moodtape.sources.outputs import OutputFolder
from moodtape.sources.tables import append_new_rows
from moodtape.storage import files
from moodtape.storage.workspace import (
    frees_scratch,
    materialize,
    create_small_dataframe,
)

_FINGERPRINT_SCHEMA = "file_name string, last_line bigint, checksum bigint"
_MAX_FILES_IN_ERROR = 10


@frees_scratch
def run_fill_ingestion(spark: SparkSession, fill_files: str, output: str) -> DataFrame:
    """Load CSV exports of fills into the ``fills`` Parquet table and return it.

    Malformed lines go to ``fills/status=rejected``. Reloading a file adds only newly appended
    lines. If previously loaded lines have changed, the job fails without loading anything.
    """
    return _ingest(read_lines(spark, fill_files), schemas.FILL_EXPORT, output, "fills")


@frees_scratch
def run_sentiment_ingestion(
    spark: SparkSession, sentiment_files: str, output: str
) -> DataFrame:
    """Load CSV exports of the sentiment index into the ``sentiment`` Parquet table and return it.

    Malformed lines go to ``sentiment/status=rejected``. Reloading a file adds only newly appended
    lines. If previously loaded lines have changed, the job fails without loading anything; use
    ``run_sentiment_merge`` for revised exports.
    """
    lines = read_lines(spark, sentiment_files)
    return _ingest(lines, schemas.SENTIMENT_EXPORT, output, "sentiment")


@frees_scratch
def run_handoff_ingestion(spark: SparkSession, handoff: str, output: str) -> DataFrame:
    """Load an external hand-off CSV into the ``handoff`` Parquet table and return it.

    Supports multiline quoted fields. For duplicate headers, the first column is used. A rerun
    overwrites the table.
    """
    handoff_df = read_declared_handoff(spark, handoff)
    with OutputFolder(spark, output).rewriting() as folder:
        return folder.write_table("handoff", handoff_df)


@frees_scratch
def run_validation(spark: SparkSession, fills: str, output: str) -> DataFrame:
    """Quarantine fills that fail a data quality check and return them with their flags.

    One pass writes both ``checked_fills/status=passed`` and ``checked_fills/status=quarantined``.
    """
    status = F.when(F.greatest(*FILL_QUALITY_FLAGS), "quarantined").otherwise("passed")
    flagged = flag_fills(read_fills(spark, fills)).withColumn("status", status)
    with OutputFolder(spark, output).rewriting() as folder:
        checked = folder.write_table("checked_fills", flagged, partition_by="status")
    return checked.filter("status = 'quarantined'").drop("status")


def _ingest(
    lines: DataFrame, schema: Sequence[schemas.Field], output: str, table: str
) -> DataFrame:
    folder = OutputFolder(lines.sparkSession, output)
    _check_and_store_fingerprints(lines, folder.path(f"{table}_files"))
    parse_results = ParsedExport(lines, schema).outcomes()
    return select_loaded_rows(
        append_new_rows(parse_results, folder.path(table), LINE_KEY, "status")
    )


def _check_and_store_fingerprints(lines: DataFrame, path: str) -> None:
    """Store a fingerprint of each file, or raise if previously seen lines have changed.

    Rows are keyed by file and line number, so a modified file would silently mix two versions.
    Fingerprints are written before the rows so that the check also covers interrupted loads.
    """
    spark = lines.sparkSession
    previous = create_small_dataframe(spark, [], _FINGERPRINT_SCHEMA)
    if files.exists(spark, path):
        history = spark.read.schema(_FINGERPRINT_SCHEMA).parquet(path)
        previous = materialize(latest_per_key(history, ["file_name"], ["last_line"]))
    line_hash = F.xxhash64("line_no", "line_text")
    prefix_checksum = F.bit_xor(
        F.when(F.col("line_no") <= F.col("last_line"), line_hash)
    )
    current = materialize(
        join_lookup(lines, previous, ["file_name"], "left")
        .groupBy("file_name")
        .agg(
            prefix_checksum.eqNullSafe(F.max("checksum")).alias("is_intact"),
            F.max("line_no").alias("last_line"),
            F.bit_xor(line_hash).alias("checksum"),
        )
    )
    if (
        changed := current.filter("NOT is_intact")
        .orderBy("file_name")
        .take(_MAX_FILES_IN_ERROR)
    ):
        raise UnusableInputError(
            "Files have changed since they were loaded; load them into a new folder. Among them: "
            + ", ".join(row.file_name for row in changed)
        )
    append_new_rows(current.drop("is_intact"), path, ["file_name", "last_line"])
