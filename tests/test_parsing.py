"""Tests for the strict parsers and the CSV field splitter. Malformed inputs are synthetic."""

import csv
import datetime as dt
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodtape.functions import csv_fields, parsing
from tests.awkward_data import EDGE_CASE_TIMESTAMPS
from tests.helpers import session_settings, df_from_tuples


def apply_column_function(spark, function, texts):
    df = df_from_tuples(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", function(F.col("text"))).collect())


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "1": 1.0,
        " -2.5 ": -2.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1.5E+02": 150.0,
        "1e-400": 0.0,
    }
    invalid = ["", ".", "1e", "1d", "0x1p3", "1,204.50", "$18", "NaN", "-inf", "1e999"]
    invalid += ["\t1", "1\n", None]
    assert apply_column_function(
        spark, parsing.parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_integer_accepts_only_64_bit_integers(spark):
    valid = {" 12 ": 12, "-9223372036854775808": -(2**63), "+007": 7}
    invalid = ["9223372036854775808", "1.0", "1e3", "", "\N{ARABIC-INDIC DIGIT ONE}"]
    assert apply_column_function(
        spark, parsing.parse_integer, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_boolean_accepts_only_true_and_false(spark):
    valid = {"TRUE": True, "False": False}
    invalid = ["1", "yes", "t", "true "]
    assert apply_column_function(
        spark, parsing.parse_boolean, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {"2024-02-29": dt.date(2024, 2, 29)}
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "2024-02-29 ",
        "2024-02-29T00",
        "0000-01-01",
    ]
    assert apply_column_function(
        spark, parsing.parse_date, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_timestamp_ignores_session_time_zone_and_ansi_mode(spark, ansi):
    valid = {
        "10-03-2024 02:30": dt.datetime(2024, 3, 10, 2, 30),
        "25-12-2024 23:59": dt.datetime(2024, 12, 25, 23, 59),
        "2024-01-02 20:36:32": dt.datetime(2024, 1, 2, 20, 36, 32),
    }
    conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.ansi.enabled": ansi,
    }
    with session_settings(spark, conf):
        parsed = apply_column_function(
            spark, parsing.parse_timestamp, [*valid, *EDGE_CASE_TIMESTAMPS]
        )
        dates = apply_column_function(spark, parsing.parse_day_of_time, parsed)
    assert parsed == valid | dict.fromkeys(EDGE_CASE_TIMESTAMPS)
    assert dates == {
        text: timestamp and timestamp.date() for text, timestamp in parsed.items()
    }


def test_parse_timestamp_accepts_custom_formats(spark):
    def parse(column):
        return parsing.parse_timestamp(column, ["MM/dd/yyyy", "dd.MM.yyyy HH:mm"])

    assert apply_column_function(
        spark, parse, ["12/25/2024", "25.12.2024 08:00", "25-12-2024 08:00"]
    ) == {
        "12/25/2024": dt.datetime(2024, 12, 25),
        "25.12.2024 08:00": dt.datetime(2024, 12, 25, 8),
        "25-12-2024 08:00": None,
    }


@settings(max_examples=15, deadline=None)
@given(
    records=st.lists(
        st.lists(st.text('a ,"\\é😀'), min_size=1, max_size=6), min_size=20
    ),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_split_fields_round_trips_csv_writer_output(spark, records, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(records)
    lines = buffer.getvalue().splitlines()
    assert apply_column_function(spark, csv_fields.split_fields, lines) == dict(
        zip(lines, records)
    )


def test_split_fields_returns_null_for_malformed_quoting(spark):
    malformed_lines = ['"a', 'a"', 'a,"b"c', 'a, "b"', '"a""', '"""']
    assert apply_column_function(
        spark, csv_fields.split_fields, malformed_lines
    ) == dict.fromkeys(malformed_lines)


def test_split_fields_handles_very_long_lines(spark):
    many_quotes = '"' + 'a""' * 100_000 + '"'
    many_fields = '"a",' * 50_000
    fields_by_line = apply_column_function(
        spark, csv_fields.split_fields, [many_quotes, many_fields, many_quotes[:-1]]
    )
    assert fields_by_line[many_quotes] == ['a"' * 100_000]
    assert fields_by_line[many_fields] == ["a"] * 50_000 + [""]
    assert fields_by_line[many_quotes[:-1]] is None
