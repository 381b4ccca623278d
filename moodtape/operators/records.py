"""Reassemble CSV records whose quoted fields span multiple lines.

A line break ends a record if and only if an even number of quotes precede it in the file. This
running count can be computed in chunks, so unlike with Spark's multi-line reader, no task has to
read a whole file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtape import settings
from moodtape.operators.joins import join_lookup
from moodtape.storage.workspace import materialize

_CHUNK_KEYS = ["file_name", "stretch"]


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge stored (file_name, line_no, line_text) rows into records, numbered by their first line.

    Lines after an unclosed quote are left unmerged, so the error is reported at the right line.
    """
    n_quotes = F.length("line_text") - F.length(F.replace("line_text", F.lit('"')))
    chunk_id = F.floor(F.col("line_no") / settings.HOT_KEY_ROWS.get(lines.sparkSession))
    parity_df = lines.withColumns({"flips": n_quotes % 2, "stretch": chunk_id})
    if parity_df.filter("flips = 1").isEmpty():
        return lines

    starts_df = materialize(_with_record_starts(parity_df))
    is_single_line = F.col("start").eqNullSafe(F.col("line_no")) & (F.col("flips") == 0)
    start_line = F.coalesce("start", "earlier_start")
    record_id = F.when(start_line == F.col("unclosed"), F.col("line_no")).otherwise(
        start_line
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    merged_df = (
        join_lookup(
            starts_df.filter(~is_single_line),
            _find_open_records(starts_df),
            _CHUNK_KEYS,
        )
        .groupBy("file_name", record_id.alias("record"))
        .agg(F.array_join(sorted_lines, "\n"))
    )
    return (
        starts_df.filter(is_single_line)
        .select("file_name", "line_no", "line_text")
        .union(merged_df)
    )


def _with_record_starts(parity_df: DataFrame) -> DataFrame:
    """Add the ``start`` line of each line's record, or null if it starts in an earlier chunk."""
    chunk_window = Window.partitionBy("file_name").orderBy("stretch")
    chunk_totals = parity_df.groupBy(*_CHUNK_KEYS).agg(F.sum("flips").alias("own"))
    chunk_offset = (F.sum("own").over(chunk_window) - F.col("own")).alias("carried")
    offset_df = join_lookup(
        parity_df,
        materialize(chunk_totals.select(*_CHUNK_KEYS, chunk_offset)),
        _CHUNK_KEYS,
    )

    line_window = Window.partitionBy(*_CHUNK_KEYS).orderBy("line_no")
    prior_parity_sum = (
        F.col("carried") + F.sum("flips").over(line_window) - F.col("flips")
    )
    starts_df = offset_df.withColumn(
        "start", F.when(prior_parity_sum % 2 == 0, F.col("line_no"))
    )
    return starts_df.withColumn("start", F.max("start").over(line_window))


def _find_open_records(starts_df: DataFrame) -> DataFrame:
    """For each chunk, find where the last earlier record and the file's unclosed record start."""
    chunk_totals = starts_df.groupBy(*_CHUNK_KEYS).agg(
        F.max("start").alias("last"), F.sum("flips").alias("n")
    )
    file_window = Window.partitionBy("file_name")
    prior_chunks_window = file_window.orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_unclosed_quote = F.sum("n").over(file_window) % 2 == 1
    return materialize(
        chunk_totals.select(
            *_CHUNK_KEYS,
            F.max("last").over(prior_chunks_window).alias("earlier_start"),
            F.when(has_unclosed_quote, F.max("last").over(file_window)).alias(
                "unclosed"
            ),
        )
    )
