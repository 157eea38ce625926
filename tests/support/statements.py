"""Helpers for comparing a Spark query's result with its reference SQL run in DuckDB."""

import sys
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from linetally.plans import Query
from tests.support.frames import nulls_first


def get_reference_sql(query: Query) -> str | None:
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def assert_matches_reference_sql(
    spark: SparkSession, query: Query, data_dir: str
) -> None:
    actual = query(spark, data_dir).toArrow()
    expected = run_sql(get_reference_sql(query), data_dir)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_rows(actual), _rows(expected)):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def _rows(table: pa.Table) -> list[tuple]:
    columns = [
        [_strip_timezone(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=nulls_first)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value
