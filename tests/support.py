"""Helpers for writing test tables and reading results independently of the code under test."""

import csv
import itertools
import json
import math
import os
import zlib
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendsift.schemas import BANK, TABLE_SCHEMAS


class Stopped(Exception):
    """Simulated failure that interrupts a job mid-run."""


def get_env_folder_or_skip(env_var):
    """Return the folder named by an environment variable, or skip the calling test if it is unset."""
    if env_var not in os.environ:
        pytest.skip(f"{env_var} is not set")
    return Path(os.environ[env_var])


@contextmanager
def stop_after(owner, name, calls=1):
    """Patch a function or method to raise ``Stopped`` after it has completed ``calls`` times."""
    original = getattr(owner, name)
    counter = itertools.count(1)

    def call_then_raise(*args, **kwargs):
        result = original(*args, **kwargs)
        if next(counter) == calls:
            raise Stopped
        return result

    with mock.patch.object(owner, name, call_then_raise):
        yield


@contextmanager
def session_settings(spark, settings):
    """Temporarily set Spark SQL configs that the shared session leaves at their defaults."""
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def transaction(
    txn_id, description="corner shop", category="Shopping", amount=10.0, **others
):
    """Build a cleaned transaction row with defaults for any unspecified fields."""
    fields = {
        "txn_id": txn_id,
        "txn_date": date(2021, 3, 4),
        "description": description,
        "category": category,
        "amount": amount,
        "txn_type": "expense",
        "user_id": "u1",
        "account": "checking",
        "source_name": BANK,
    }
    return tuple((fields | others).values())


def write_rows(folder, name, rows):
    """Append ``rows`` to a table as a new Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write_inbox(folder, files):
    """Write ``feed_files`` rows to an inbox folder as CSV files and return the folder path."""
    for file in files:
        path = Path(folder) / file["source_name"] / f"upload-{file['file_id']}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["csv_text"].encode())
    return str(folder)


def read_rows(folder, name):
    """Read a Parquet table as a list of dicts."""
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def read_report(folder, name):
    """Read a CSV output as a list of dicts, concatenating part files in filename order."""
    rows = []
    for part_file in sorted((Path(folder) / name).glob("*.csv")):
        with part_file.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_documents(folder, name):
    """Read all documents from a JSON Lines output."""
    part_files = sorted((Path(folder) / name).glob("*.json"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]


def collect_rows(df):
    """Collect a DataFrame as a list of dicts."""
    return df.toArrow().to_pylist()


def run_sql(sql, data_dir, tables=TABLE_SCHEMAS):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE TABLE {name} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df, sql, data_dir, tables=TABLE_SCHEMAS):
    expected = run_sql(sql, data_dir, tables)
    assert actual_df.columns == expected.column_names, (
        actual_df.columns,
        expected.column_names,
    )
    assert_same_rows(collect_rows(actual_df), expected.to_pylist())


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts are equal, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        matches = row.keys() == expected_row.keys() and all(
            _values_match(row[k], expected_row[k]) for k in expected_row
        )
        assert matches, f"{row} instead of {expected_row}"


def _sort_key(row):
    values = [value for _, value in sorted(row.items())]
    non_float_key = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_key, [
        f"{value:.6g}" for value in values if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
