"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from moodtape import schemas, settings
from moodtape.storage.workspace import create_small_dataframe

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    settings.BROADCAST_BYTES.key: "0",
    settings.HOT_KEY_ROWS.key: "20",
    settings.QUANTILE_SORT_ROWS.key: "25",
    settings.MODEL_TASK_ROWS.key: "40",
    settings.DISTANCE_BLOCK_ROWS.key: "16",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def fill_row(**overrides: Any) -> dict[str, Any]:
    """Build a complete, valid fill. Like all rows built by the tests, it is synthetic."""
    return {
        "trade_id": 1,
        "account": "A",
        "coin": "BTC",
        "execution_price": 10.0,
        "size_tokens": 10.0,
        "size_usd": 100.0,
        "side": "BUY",
        "timestamp_ist": "01-03-2024 09:00",
        "start_position": 0.0,
        "direction": "Buy",
        "closed_pnl": 0.0,
        "tx_hash": "0x0",
        "order_id": 1,
        "crossed": True,
        "fee": 0.1,
        "trade_epoch": 1.7e12,
    } | overrides


def sentiment_row(
    day: str | None, classification: str | None = "Fear", value: float = 30.0
) -> dict:
    """Build a sentiment index row."""
    return dict(
        sentiment_epoch=1,
        index_value=value,
        classification=classification,
        index_date=day,
    )


def handoff_row(**overrides: Any) -> dict[str, Any]:
    """Build a valid row of the handoff table."""
    return {
        "trade_id": 1,
        "account": "A",
        "coin": "BTC",
        "execution_price": "10",
        "size_tokens": "10",
        "size_usd": "100",
        "side": "BUY",
        "closed_pnl": "0",
        "fee": "0.5",
        "index_value": "30",
        "classification": "Fear",
        "index_date": "2024-03-01",
        "win": "False",
        "leverage_proxy": "2",
        "leverage_group": "Low Leverage",
        "freq_group": "Frequent",
        "consistency_group": "Consistent",
    } | overrides


def df_from_dicts(
    spark: SparkSession, rows: Iterable[Mapping], columns: dict[str, str]
) -> DataFrame:
    """Create a DataFrame from dictionaries keyed by column name."""
    return create_small_dataframe(spark, rows, schemas.to_ddl(columns))


def df_from_tuples(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    names = [column.split()[0] for column in schema.split(",")]
    return create_small_dataframe(
        spark, (dict(zip(names, row)) for row in rows), schema
    )


def write_parquet(path: Path, rows: Iterable[Mapping], columns: dict[str, str]) -> str:
    """Write rows to one Parquet file, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def make_line_rows(**files: Sequence[str]) -> list[dict[str, Any]]:
    """Build one row per line from file names mapped to lists of lines."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the Parquet tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def run_sql_as_dicts(data_dir: str, sql: str) -> list[dict[str, Any]]:
    """Like ``run_sql``, but return each row as a dictionary."""
    columns, rows = run_sql(data_dir, sql)
    return [dict(zip(columns, row)) for row in rows]


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual, expected = (
        sorted(_to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_in_parallel(
    actions: Mapping[Hashable, Callable[[], Any]],
) -> dict[Hashable, Future]:
    """Run slow, independent actions concurrently and return futures with each result or error."""
    with ThreadPoolExecutor(5) as pool:
        return {key: pool.submit(action) for key, action in actions.items()}


@contextmanager
def session_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configs, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedStop(Exception):
    """Raised to simulate a job being killed."""


def inject_failure(
    monkeypatch, target: Any, name: str, call: int = 1, after: bool = False
) -> None:
    """Patch a function to raise ``SimulatedStop`` just before or after call number ``call``."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(None)
        should_fail = len(calls) == call
        if should_fail and not after:
            raise SimulatedStop
        result = original(*args, **kwargs)
        if should_fail:
            raise SimulatedStop
        return result

    monkeypatch.setattr(target, name, wrapper)


def _to_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def _sort_key(row: tuple) -> tuple[str, str]:
    non_floats = [value for value in row if not isinstance(value, float)]
    rounded_floats = [
        f"{value + 0.0:.6g}" if isinstance(value, float) else "" for value in row
    ]
    return repr(non_floats), repr(rounded_floats)


def _values_equal(left: Any, right: Any) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
