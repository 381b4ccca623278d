"""Tests for reading CSV files and writing reports. All files, valid or malformed, are synthetic."""

import csv
import datetime as dt
import gzip
from itertools import cycle, product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from moodtape import schemas
from moodtape.errors import MissingOutputError, MoodtapeError, UnusableInputError
from moodtape.operators.cleaning import clean_fills
from moodtape.operators.exports import ParsedExport, rejected_lines
from moodtape.plans.ingestion import (
    run_fill_ingestion,
    run_handoff_ingestion,
    run_sentiment_ingestion,
)
from moodtape.session import run_concurrently
from moodtape.sources.inputs import (
    read_csv,
    read_fills,
    read_handoff,
    read_lines,
    read_sentiment,
)
from moodtape.sources.outputs import OutputFolder
from moodtape.storage import workspace
from tests.awkward_data import EDGE_CASE_TEXTS
from tests.helpers import (
    SimulatedStop,
    assert_same_rows,
    fill_row,
    df_from_dicts,
    make_line_rows,
    sentiment_row,
    session_settings,
    df_from_tuples,
    write_parquet,
)


def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, either_method
):
    contents = {
        "large.csv": [f"line {number}" * (number % 5) for number in range(1, 2_000)],
        "windows and spaces.csv": ["a\r", "\r", "b\rc\r"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode() + b"\n")
    contents["packed.csv.gz"] = ["x", "y"]
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"x\ny"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        rows = read_lines(spark, str(tmp_path)).collect()
    actual = [(Path(path).name.replace("%20", " "), *rest) for path, *rest in rows]
    assert_same_rows(actual, [line.values() for line in make_line_rows(**contents)])


def test_duplicate_headers_get_unique_names(spark, tmp_path):
    (tmp_path / "one.csv").write_text('a,b,a,a,"x.y"\n1,2,3,4,5\n')
    (tmp_path / "two.csv").write_text("a,a\n6,NA\n")
    df = read_csv(spark, str(tmp_path), ["a", "a_1", "a_2", "a_3", "b", "x.y"])
    assert sorted(df.columns) == ["a", "a_1", "a_2", "b", "x.y"]
    expected = [("1", "2", "3", "4"), ("6", None, None, None)]
    assert_same_rows(df.select("a", "b", "a_1", "a_2"), expected)


@pytest.mark.parametrize("multiline", [False, True])
def test_malformed_line_error_reports_file_and_line_number(spark, tmp_path, multiline):
    (tmp_path / "cut.csv").write_text('a,b\n1,2\n3,"4\n5,6\n')
    with pytest.raises(PySparkException, match=r"cut\.csv, line 3: broken quoting"):
        read_csv(spark, str(tmp_path), ["a"], multiline).collect()


def test_multiline_quoted_fields_are_parsed_across_file_splits(
    spark, tmp_path, either_method
):
    texts = ["plain", "two\nlines", 'a "b",\r\n\n"', "\n" * 70, "ends\n", '"'] * 20
    for name, line_ending in (("unix.csv", "\n"), ("windows.csv", "\r\n")):
        with (tmp_path / name).open("w", newline="") as file:
            records = [
                ("n", "note\nto self", "text"),
                *((n, t, t) for n, t in enumerate(texts)),
            ]
            csv.writer(file, lineterminator=line_ending).writerows(records)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        df = read_csv(spark, str(tmp_path), ["n", "text"], multiline=True)
    assert_same_rows(df, [(str(n), text) for n, text in enumerate(texts)] * 2)


def test_reads_csv_with_thousands_of_columns(spark, tmp_path):
    extra_fields = "".join(f"extra {number}," for number in range(2_001))
    (tmp_path / "wide.csv").write_text(
        f"{extra_fields}Account,date\n{extra_fields}A,2024-03-01\n"
    )
    assert read_handoff(spark, str(tmp_path)).collect() == [("A", "2024-03-01")]


def test_external_handoff_columns_are_mapped_by_name_and_cast(spark, tmp_path):
    (tmp_path / "desk.csv").write_text(
        "fee,trade_id,coin,crossed,start_position,fee\n"
        '" 1e3",7,"two\nlines",TRUE,inf,ignored\n"NA",x,,no,-1,\n'
    )
    df = run_handoff_ingestion(spark, str(tmp_path / "desk.csv"), str(tmp_path / "out"))
    assert df.dtypes == list(schemas.FULL_HANDOFF.items())
    assert_same_rows(
        df.select("fee", "trade_id", "coin", "crossed", "start_position", "account"),
        [
            (" 1e3", 7, "two\nlines", True, None, None),
            (None, None, None, None, -1.0, None),
        ],
    )


FIRST_DOWNLOAD = ["date,value", "2024-03-01,10", "2024-03-02,20"]


def write_and_load_index(spark, folder, lines):
    (folder / "index.csv").write_text("\n".join(lines))
    df = run_sentiment_ingestion(spark, str(folder / "index.csv"), str(folder / "out"))
    return sorted((row.index_date.day, row.index_value) for row in df.collect())


def test_appended_lines_are_ingested_exactly_once(spark, tmp_path):
    second_download = [*FIRST_DOWNLOAD, "2024-03-03,30"]
    for lines in (FIRST_DOWNLOAD, FIRST_DOWNLOAD, second_download, second_download):
        assert write_and_load_index(spark, tmp_path, lines) == [
            (n, 10 * n) for n in range(1, len(lines))
        ]


@pytest.mark.parametrize(
    "replacement",
    [
        pytest.param(FIRST_DOWNLOAD[:2], id="shorter"),
        pytest.param([*FIRST_DOWNLOAD[:2], "2024-03-02,21"], id="revised"),
        pytest.param(
            ["date,value", "2024-03-03,30", *FIRST_DOWNLOAD[1:]], id="newest first"
        ),
    ],
)
def test_modified_file_is_rejected_and_table_is_unchanged(spark, tmp_path, replacement):
    initial_rows = write_and_load_index(spark, tmp_path, FIRST_DOWNLOAD)
    with pytest.raises(UnusableInputError, match=r"have changed.*index\.csv"):
        write_and_load_index(spark, tmp_path, replacement)
    assert write_and_load_index(spark, tmp_path, FIRST_DOWNLOAD) == initial_rows


def test_read_handoff_maps_export_headers_to_columns(spark, tmp_path):
    path = tmp_path / "handoff.csv"
    path.write_text(
        "date,Closed PnL,Account,Fee,FEE,Closed PnL,Timestamp,timestamp,win,value\n"
        "2024-03-01,5,A,0.5,9,99,1,2,True,30\n"
    )
    cleaned_df = clean_fills(read_handoff(spark, str(path)))
    actual_df = cleaned_df.select(
        "account", "trade_date", "closed_pnl", "fee", "win_num", "index_value"
    )
    assert actual_df.collect() == [("A", dt.date(2024, 3, 1), 5.0, 0.5, 1, 30.0)]


def test_read_fills_returns_same_rows_from_csv_and_ingested_table(spark, tmp_path):
    expected = fill_row(
        trade_id="1.2E+14", timestamp_ist="2024-03-01 09:00:00", coin="a, b"
    )
    path = tmp_path / "export.csv"
    with path.open("w", newline="") as file:
        csv.writer(file).writerows(
            [[f.header for f in schemas.FILL_EXPORT], expected.values()]
        )
    run_fill_ingestion(spark, str(path), str(tmp_path))
    for location in (path, tmp_path / "fills"):
        assert [row.asDict() for row in read_fills(spark, str(location)).collect()] == [
            expected
        ]


def test_reads_sentiment_index_from_csv(spark, tmp_path):
    (tmp_path / "index.csv").write_text(
        "date,value,classification,timestamp\nsoon,30,Fear,1\n"
    )
    assert read_sentiment(spark, str(tmp_path)).first().asDict() == sentiment_row(
        "soon"
    )


def test_error_lists_all_missing_columns(spark, tmp_path):
    columns = {
        name: dtype
        for name, dtype in schemas.FILLS.items()
        if name not in ("coin", "fee")
    }
    with pytest.raises(UnusableInputError, match="coin, fee"):
        read_fills(spark, write_parquet(tmp_path / "fills.parquet", [], columns))


def test_rejected_lines_include_rejection_reason(spark):
    lines = make_line_rows(
        good=["date,value", "2024-03-01", "", '"cut', "1,2,3"], bad=['"date', "1"]
    )
    export = ParsedExport(
        df_from_dicts(spark, lines, schemas.LINES), schemas.SENTIMENT_EXPORT
    )
    assert export.rows().collect() == [
        ("good", 2, None, None, None, dt.date(2024, 3, 1))
    ]
    assert_same_rows(
        rejected_lines(export.outcomes()),
        [
            ("good", 4, '"cut', "broken quoting"),
            ("good", 5, "1,2,3", "more fields than the header"),
            ("bad", 2, "1", "no readable header"),
        ],
    )


def test_csv_reports_round_trip_unchanged(spark, tmp_path):
    special_chars = 'a ,"\\\n\r\t#\x00é'
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(special_chars, repeat=length)
    ]
    numbers = cycle(
        [0.1 + 0.2, -0.0, 5e-324, 1.7976931348623157e308, 1e22, float("inf"), None]
    )
    timestamp = dt.datetime(2024, 3, 10, 2, 30, 59)
    rows = [
        (text, next(numbers), timestamp, timestamp.date(), True, text)
        for text in texts + EDGE_CASE_TEXTS
    ]
    rows += [("null", None, None, None, None, None), (None,) * 6]
    schema = "a string, x double, at timestamp_ntz, day date, flag boolean, z string"
    with OutputFolder(spark, str(tmp_path)).rewriting() as folder:
        written_df = folder.write_csv("report", df_from_tuples(spark, schema, rows))
    assert sorted(repr(tuple(row)) for row in written_df.collect()) == sorted(
        map(repr, rows)
    )


def test_interrupted_job_leaves_output_folder_unfinished(spark, tmp_path):
    folder = OutputFolder(spark, str(tmp_path))
    with pytest.raises(SimulatedStop), folder.rewriting() as writer:
        writer.write_csv("numbers", spark.range(3))
        raise SimulatedStop
    with pytest.raises(MissingOutputError, match="unfinished"):
        folder.require(["numbers"], written_by="the job")
    with folder.rewriting() as writer:
        writer.write_csv("numbers", spark.range(1))
    folder.require(["numbers"], written_by="the job")


def test_job_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    (tmp_path / "numbers" / "precious.txt").write_text("kept")
    for _ in range(2):
        with pytest.raises(MoodtapeError, match="numbers was not written by"):
            with OutputFolder(spark, str(tmp_path)).rewriting() as folder:
                folder.write_csv("numbers", spark.range(3))
    assert (tmp_path / "numbers" / "precious.txt").read_text() == "kept"


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = workspace.get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_removes_only_its_own_files(spark):
    def write_scratch_file():
        return Path(
            workspace.materialize(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )

    existing_path = write_scratch_file()
    with workspace.scratch_scope(spark):
        scoped_paths = [
            write_scratch_file(),
            *run_concurrently(spark, [write_scratch_file]),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert existing_path.exists() and not any(path.exists() for path in scoped_paths)


def test_csv_read_retains_only_parsed_rows_in_scratch(spark, tmp_path):
    (tmp_path / "index.csv").write_text(
        "timestamp,value,classification,date\n1,20,Fear,2024-03-01"
    )
    shared_dir = Path(workspace.get_shared_folder(spark))
    paths_before = set(shared_dir.glob("moodtape-scratch-*/*"))
    sentiment_df = read_sentiment(spark, str(tmp_path))
    assert len(set(shared_dir.glob("moodtape-scratch-*/*")) - paths_before) == 1
    assert sentiment_df.collect() == [(1, 20.0, "Fear", "2024-03-01")]


def test_job_cleans_up_scratch_files(spark, tmp_path):
    shared_dir = Path(workspace.get_shared_folder(spark))
    paths_before = set(shared_dir.glob("moodtape-scratch-*/*"))
    assert write_and_load_index(spark, tmp_path, FIRST_DOWNLOAD)
    assert set(shared_dir.glob("moodtape-scratch-*/*")) == paths_before


def test_cluster_warehouse_fallback_requires_shared_storage():
    def make_fake_session(warehouse_dir):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=str, setCheckpointDir=str
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse_dir}
        )

    assert workspace.get_shared_folder(make_fake_session("hdfs:///tables")).startswith(
        "hdfs:///tables/"
    )
    with pytest.raises(MoodtapeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_fake_session("file:/home/spark-warehouse"))
