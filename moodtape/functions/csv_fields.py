"""Column expressions for splitting a CSV line into fields.

``from_csv`` requires a single schema for all files and silently repairs malformed quoting. Headers
vary between exports and malformed lines must be detected, so lines are split with a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent missing values in the exports.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")

# A field is either fully quoted with inner quotes doubled, or contains no commas or quotes.
# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_LEADING_BYTE_ORDER_MARK = r"\A\x{FEFF}"


def strip_carriage_return(line: Column) -> Column:
    """Remove a trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, returning null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE_PATTERN), F.transform(fields, _unquote)
    )


def split_header(line: Column) -> Column:
    """Split a header into column names, ignoring any BOM. Return null if empty or malformed."""
    header = F.regexp_replace(strip_carriage_return(line), _LEADING_BYTE_ORDER_MARK, "")
    return F.when(header != "", split_fields(header))


def null_if_missing_marker(field: Column) -> Column:
    """Replace empty strings and other missing-value markers with null."""
    return F.when(~F.array_contains(F.lit(list(NULL_MARKERS)), field), field)


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
