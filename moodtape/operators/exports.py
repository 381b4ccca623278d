"""Parse the raw lines of landed CSV files into rows, using each file's own header.

The input is a table of (file_name, line_no, line_text). Each file's header is reduced to a field
count and column positions and joined to its lines, so a large file is parsed in parallel across
all the partitions that hold its lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodtape.errors import UnusableInputError
from moodtape.functions.csv_fields import (
    null_if_missing_marker,
    split_fields,
    split_header,
    strip_carriage_return,
)
from moodtape.functions.parsing import parse_as
from moodtape.functions.values import is_complete_row
from moodtape.operators.joins import join_lookup
from moodtape.schemas import Field
from moodtape.storage.workspace import materialize

LINE_KEY = ("file_name", "line_no")


class ParsedExport:
    """The lines of a set of CSV files, parsed according to ``schema``.

    Each line after the header is classified as empty, loaded or rejected. A line is rejected if it
    has malformed quoting or more fields than the header, or if its file has no parseable header.
    """

    def __init__(self, lines: DataFrame, schema: Sequence[Field]):
        self._declared = schema
        self._headers = _extract_file_headers(lines)
        self._lines = _split_lines(
            lines, self._headers, [field.header for field in schema]
        )

    def rows(self) -> DataFrame:
        """Return one typed row per loaded line.

        Absent fields, missing-value markers and unparseable values become null.
        """
        return self._typed(self._lines.filter("status = 'loaded'"), *LINE_KEY)

    def outcomes(self) -> DataFrame:
        """Return loaded and rejected lines together, for jobs that need both from a single pass.

        Use ``select_loaded_rows`` and ``rejected_lines`` to split the result by ``status``.
        """
        is_rejected = F.col("status") != "loaded"
        classified = self._lines.filter(
            ~F.col("status").isin("header", "empty")
        ).withColumns(
            {
                "fields": F.when(~is_rejected, F.col("fields")),
                "line_text": F.when(is_rejected, F.col("line_text")),
                "reason": F.when(is_rejected, F.col("status")),
                "status": F.when(is_rejected, "rejected").otherwise("loaded"),
            }
        )
        return self._typed(classified, *LINE_KEY, "line_text", "reason", "status")

    def audit(self) -> DataFrame:
        """Count each file's empty, loaded, rejected and incomplete lines, and list missing headers."""
        status = F.col("status")
        typed = self._typed(self._lines, "file_name", "status")
        is_incomplete = ~is_complete_row(typed.drop("file_name", "status"))
        counts = typed.groupBy("file_name").agg(
            F.count_if(status != "header").alias("n_lines"),
            F.count_if(status == "empty").alias("n_empty"),
            F.count_if(status == "loaded").alias("n_loaded"),
            F.count_if(~status.isin("header", "empty", "loaded")).alias("n_rejected"),
            F.count_if((status == "loaded") & is_incomplete).alias("n_incomplete"),
        )
        expected = F.lit(sorted(field.header for field in self._declared))
        missing = F.coalesce(F.array_except(expected, "headers"), expected)
        with_headers = counts.join(self._headers, "file_name", "left")
        return with_headers.select(*counts.columns, missing.alias("missing_headers"))

    def columns(self) -> DataFrame:
        """List each file's header fields with a unique name and a count of non-empty loaded values."""
        non_empty_counts = (
            self._lines.filter("status = 'loaded'")
            .select(
                "file_name", F.posexplode_outer("fields").alias("position", "field")
            )
            .filter(F.col("field") != "")
            .groupBy("file_name", "position")
            .count()
        )
        header_fields = self._headers.withColumn(
            "names", _make_headers_unique(F.col("headers"))
        ).select(
            "file_name",
            F.posexplode(F.arrays_zip("headers", "names")).alias("position", "field"),
        )
        return header_fields.join(
            non_empty_counts, ["file_name", "position"], "left"
        ).select(
            "file_name",
            (F.col("position") + 1).alias("field_no"),
            F.col("field.headers").alias("header"),
            F.col("field.names").alias("column_name"),
            F.coalesce("count", F.lit(0)).alias("n_filled"),
        )

    def _typed(self, lines: DataFrame, *passthrough: str) -> DataFrame:
        """Select the ``passthrough`` columns and the typed schema columns.

        Field extraction and parsing are separate projections so that the generated code for each
        stays small enough for the JVM to compile.
        """
        raw_values = (
            F.get("fields", F.get("positions", index)).alias(field.name)
            for index, field in enumerate(self._declared)
        )
        values = (_parse_field(field).alias(field.name) for field in self._declared)
        return _select_with_pushdown_barrier(
            lines.select(*passthrough, *raw_values), *passthrough, *values
        )


def select_loaded_rows(outcomes: DataFrame) -> DataFrame:
    """Return the typed, loaded rows from ``ParsedExport.outcomes``."""
    return outcomes.filter("status = 'loaded'").drop("line_text", "reason", "status")


def rejected_lines(outcomes: DataFrame) -> DataFrame:
    """Return the raw rejected lines from ``ParsedExport.outcomes`` with their rejection reasons."""
    return outcomes.filter("status = 'rejected'").select(
        *LINE_KEY, "line_text", "reason"
    )


def parse_rows_by_header(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the requested ``columns`` found in at least one file, as strings in header order.

    Duplicate headers get a suffix: ``a, b, a_1, a_2``. A column missing from a file is null for
    that file's rows. Malformed lines are not quarantined here: they fail the job with an error
    that gives the file name and line number.
    """
    headers = _extract_file_headers(lines).withColumn(
        "headers", _make_headers_unique(F.col("headers"))
    )
    matched_headers = headers.select(F.posexplode("headers")).filter(
        F.col("col").isin(*columns)
    )
    first_positions = matched_headers.groupBy("col").agg(F.min("pos")).collect()
    names = [name for name, _ in sorted(first_positions, key=lambda row: row[::-1])]
    if not names:
        raise UnusableInputError(
            "No CSV file starts with a header that names a known column."
        )
    error_message = F.format_string("Cannot read %s, line %d: %s.", *LINE_KEY, "status")
    is_data_row = (
        F.when(F.col("status") == "loaded", True)
        .when(F.col("status").isin("header", "empty"), False)
        .otherwise(F.raise_error(error_message))
    )
    # A single transform over the positions keeps the generated code small for any column count.
    values = F.transform(
        "positions", lambda pos: null_if_missing_marker(F.get("fields", pos))
    )
    rows = _select_with_pushdown_barrier(
        _split_lines(lines, headers, names).filter(is_data_row), values.alias("values")
    )
    return rows.select(
        *(F.col("values")[index].alias(name) for index, name in enumerate(names))
    )


def _select_with_pushdown_barrier(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and block predicate pushdown, so later filters do not repeat parsing."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def _parse_field(field: Field) -> Column:
    # Only strings need the missing-value check: the markers parse to null for every other type.
    if field.data_type == "string":
        return null_if_missing_marker(F.col(field.name))
    return parse_as(F.col(field.name), field.data_type)


def _extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return (file_name, headers) for each file whose first line can be parsed."""
    first_lines = lines.filter(F.col("line_no") == 1)
    headers = first_lines.select(
        "file_name", split_header(F.col("line_text")).alias("headers")
    )
    return materialize(headers).filter(F.col("headers").isNotNull())


def _make_headers_unique(headers: Column) -> Column:
    def suffix_if_duplicate(header: Column, position: Column) -> Column:
        n_earlier = F.size(
            F.filter(F.slice(headers, 1, position), lambda other: other == header)
        )
        return F.when(n_earlier == 0, header).otherwise(
            F.concat_ws("_", header, n_earlier)
        )

    return F.transform(headers, suffix_if_duplicate)


def _split_lines(
    lines: DataFrame, headers: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each line's ``fields``, its ``status`` and the header ``positions`` of ``columns``."""
    positions = F.transform(
        F.lit(list(columns)),
        lambda header: (F.array_position("headers", header) - 1).cast("int"),
    )
    layouts = headers.select(
        "file_name", F.size("headers").alias("width"), positions.alias("positions")
    )
    status = (
        F.when(F.col("line_no") <= 1, "header")
        .when(F.col("line_text").isin("", "\r"), "empty")
        .when(F.col("width").isNull(), "no readable header")
        .when(F.col("fields").isNull(), "broken quoting")
        .when(F.size("fields") > F.col("width"), "more fields than the header")
        .otherwise("loaded")
    )
    tokenized = lines.withColumn(
        "fields", split_fields(strip_carriage_return(F.col("line_text")))
    )
    return join_lookup(tokenized, layouts, ["file_name"], "left").withColumn(
        "status", status
    )
