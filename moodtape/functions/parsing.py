"""Strict parsers for numbers, booleans, dates and timestamps. Invalid input returns null.

Spark's built-in casts are too lenient for dirty exports (they accept ``1d`` as a number and ``2024``
as a date), so each parser validates the format first.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two wall-clock timestamp formats used in trade exports, most common first.
TRADE_TIME_FORMATS = ("dd-MM-yyyy HH:mm", "yyyy-MM-dd HH:mm:ss")
DATE_FORMAT = "yyyy-MM-dd"

_NUMBER_PATTERN = r"\A *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"

# Regexes for datetime fields, from year to second. Spark checks that the day exists in the month.
_TIME_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "[0-9][0-9]",
    "dd": "[0-9][0-9]",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def parse_number(text: Column) -> Column:
    """Parse a finite number in decimal or scientific notation, ignoring surrounding spaces."""
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    # Values like 1e999 overflow to infinity. Unlike ``when``, ``nullif`` evaluates the number once.
    return F.nullif(F.nullif(number, F.lit(math.inf)), F.lit(-math.inf))


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, ignoring surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, ignoring case."""
    return F.when(text.rlike(r"(?i)\A(?:true|false)\z"), text.try_cast("boolean"))


def parse_date(text: Column) -> Column:
    """Parse a valid date that exactly matches ``yyyy-MM-dd``."""
    return F.when(_matches_time_format(text, DATE_FORMAT), text.try_cast("date"))


def parse_timestamp(
    text: Column, formats: Sequence[str] = TRADE_TIME_FORMATS
) -> Column:
    """Parse a valid ``timestamp_ntz`` that exactly matches one of ``formats``.

    The result is independent of the session time zone. A format consists of separators and the
    zero-padded fields yyyy, MM, dd, HH, mm and ss. Day and month are never swapped to make a value
    valid.
    """

    def parse_with_format(time_format: str) -> Column:
        fields = (
            _extract_time_field(text, time_format, field).try_cast("int")
            for field in _TIME_FIELD_PATTERNS
        )
        return F.when(
            _matches_time_format(text, time_format), F.try_make_timestamp_ntz(*fields)
        )

    return F.coalesce(*map(parse_with_format, formats))


def parse_day_of_time(
    text: Column, formats: Sequence[str] = TRADE_TIME_FORMATS
) -> Column:
    """Parse the date part of a timestamp string, at about half the cost of ``parse_timestamp``."""

    def to_iso_date(time_format: str) -> Column:
        fields = (
            _extract_time_field(text, time_format, field)
            for field in ("yyyy", "MM", "dd")
        )
        return F.when(
            _matches_time_format(text, time_format), F.concat_ws("-", *fields)
        )

    return F.coalesce(*map(to_iso_date, formats)).try_cast("date")


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as the given Spark data type."""
    parsers = {
        "double": parse_number,
        "bigint": parse_integer,
        "boolean": parse_boolean,
        "date": parse_date,
        "timestamp_ntz": parse_timestamp,
    }
    return parsers[data_type](text)


def _matches_time_format(text: Column, time_format: str) -> Column:
    pattern = time_format.replace(".", r"\.")
    for field, field_pattern in _TIME_FIELD_PATTERNS.items():
        pattern = pattern.replace(field, field_pattern)
    return text.rlike(rf"\A{pattern}\z")


def _extract_time_field(text: Column, time_format: str, field: str) -> Column:
    if field not in time_format:
        return F.lit("0")
    return text.substr(time_format.index(field) + 1, len(field))
