"""Test helpers for comparing results and building small inputs."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from lintel.sources.tables import create_local_dataframe


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query with every table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return pa.table(connection.sql(query))


def records(data: DataFrame | pa.Table) -> list[dict[str, Any]]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def index_by_key(data: DataFrame | pa.Table, *key: str) -> dict[Any, dict[str, Any]]:
    """Index rows by key, asserting that the key is unique."""
    rows = records(data)
    by_key = {
        tuple(row[name] for name in key) if len(key) > 1 else row[key[0]]: row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def assert_same_rows(
    actual: Iterable[Mapping[str, Any]], expected: Iterable[Mapping[str, Any]]
) -> None:
    """Assert that the rows are equal ignoring order, comparing floats with a tolerance of 1e-9."""
    actual, expected = (
        sorted(map(_normalize_row, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert dict(result_df.dtypes) == {
        field.name: field.dataType.simpleString()
        for field in from_arrow_schema(expected.schema)
    }
    assert_same_rows(records(result_df), records(expected))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Create a DataFrame from partial rows, filling omitted fields with null."""
    names = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [[row.get(name) for name in names] for row in rows], schema
    )


def write_table(directory: Path, name: str, data: DataFrame | pa.Table) -> str:
    pq.write_table(
        data.toArrow() if isinstance(data, DataFrame) else data,
        directory / f"{name}.parquet",
    )
    return str(directory)


def load_saved_reports(directory: Path, name: str) -> list[dict[str, Any]]:
    """Load the JSON reports under a directory, oldest first."""
    return [
        json.loads(path.read_text())
        for path in sorted(
            directory.rglob(f"{name}_*.json"), key=lambda path: path.name
        )
    ]


def _normalize_row(row: Mapping[str, Any]) -> dict[str, Any]:
    def to_naive_utc(value: Any) -> Any:
        return (
            value.astimezone(UTC).replace(tzinfo=None)
            if isinstance(value, datetime) and value.tzinfo
            else value
        )

    return {name: to_naive_utc(row[name]) for name in sorted(row)}


def _sort_key(row: Mapping[str, Any]) -> tuple[list[str], list[float]]:
    non_floats = [repr(value) for value in row.values() if not isinstance(value, float)]
    return non_floats, [
        float(f"{value:.9g}") for value in row.values() if isinstance(value, float)
    ]


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
