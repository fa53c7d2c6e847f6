"""Helpers for building small test inputs and comparing results regardless of row order."""

import datetime as dt
import io
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from closecall.schemas import INPUT_TABLES
from closecall.sources.folders import Folder
from closecall.sources.inputs import input_path

NAN, INF = math.nan, math.inf
DEFAULT_LOAD_TS = dt.datetime(2024, 2, 1, 22)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_date(date_str):
    """Parse a full ISO date, or ``MM-DD`` with the year defaulting to 2024."""
    return dt.date.fromisoformat(date_str if len(date_str) > 5 else f"2024-{date_str}")


def make_datetime(date_str, hour=0, minute=0, second=0):
    return dt.datetime.combine(make_date(date_str), dt.time(hour, minute, second))


def to_epoch_seconds(timestamp):
    return int(timestamp.replace(tzinfo=dt.timezone.utc).timestamp())


def make_bar(symbol, date, close, hour=5, **overrides):
    ts = to_epoch_seconds(make_datetime(date, hour)) if date else None
    return {
        "symbol": symbol,
        "ts": ts,
        "close": close,
        "load_ts": DEFAULT_LOAD_TS,
    } | overrides


def article(symbol, published_at, headline="headline", **overrides):
    return {
        "symbol": symbol,
        "published_at": published_at,
        "headline": headline,
        "load_ts": DEFAULT_LOAD_TS,
    } | overrides


def report(
    symbol, date, actual_eps=None, consensus_eps=None, surprise=None, **overrides
):
    eps_fields = {
        "actual_eps": actual_eps,
        "consensus_eps": consensus_eps,
        "surprise_pct": surprise,
    }
    return (
        {
            "symbol": symbol,
            "report_date": make_date(date) if date else None,
            "load_ts": DEFAULT_LOAD_TS,
        }
        | eps_fields
        | overrides
    )


def make_response(payload_id, symbol, payload, fetched_at=DEFAULT_LOAD_TS):
    return {
        "payload_id": payload_id,
        "symbol": symbol,
        "fetched_at": fetched_at,
        "payload": payload,
    }


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(INPUT_TABLES[table_name].toNullable())
    )


def table(spark, table_name, rows=()):
    """Create a DataFrame from dicts using the named input table's schema. Missing columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_TABLES[table_name].toNullable()
    )


def write_data_dir(folder, **tables):
    """Write all input tables to ``folder`` as Parquet and return its path. Unspecified tables are empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_TABLES:
        pq.write_table(
            _to_arrow_table(table_name, tables.get(table_name, ())),
            input_path(folder, table_name),
        )
    return str(folder)


@contextmanager
def settings(spark, values):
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


class InjectedFailure(Exception):
    """Raised by ``stop_before_commit`` to simulate a crash."""


@contextmanager
def stop_before_commit(table_name):
    """Make a write to the named table fail after its files are written but before they are committed."""
    original_commit = Folder.commit

    def failing_commit(folder, *names):
        if folder.path.endswith(f"/{table_name}"):
            raise InjectedFailure(table_name)
        original_commit(folder, *names)

    expect_failure = pytest.raises(
        (InjectedFailure, StreamingQueryException), match=table_name
    )
    with mock.patch.object(Folder, "commit", failing_commit), expect_failure:
        yield


def list_warehouse_files(warehouse):
    return sorted(Path(warehouse.root.path.removeprefix("file:")).rglob("*"))


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def connect(data_dir):
    """Return an in-process DuckDB connection with the input tables loaded from ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        # Use tables, not views: Parquet statistics exclude NaN, which would make DuckDB's filter pushdown incorrect.
        connection.execute(
            f"CREATE TABLE {name} AS FROM read_parquet(?)", [input_path(data_dir, name)]
        )
    return connection


def run_sql(sql, data_dir):
    return connect(data_dir).sql(sql)


def _sort_key(row):
    exact_keys = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    floats = [value for value in row if isinstance(value, float)]
    rounded_keys = [
        (math.isnan(value), float(f"{value:.9g}") if abs(value) > 1e-12 else 0)
        for value in floats
    ]
    return exact_keys, [value is None for value in row], rounded_keys


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows(actual, expected, tolerance=1e-11):
    """Assert that two DataFrames or sequences of tuples contain the same rows, ignoring order."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if hasattr(rows, "collect") else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_spark_type(dtype):
    return (
        f"array<{_to_spark_type(dtype[:-2])}>"
        if dtype.endswith("[]")
        else _SPARK_TYPES.get(dtype, dtype.lower())
    )


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``sql``."""
    expected = run_sql(sql, data_dir)
    expected_dtypes = [
        (name, _to_spark_type(str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_rows(df, expected.fetchall())
