"""Helpers for running reference SQL queries in DuckDB and comparing results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
import pytest
from pyspark.sql import DataFrame, Row

from lodgewatch.plans.definitions import build_sql_query
from tests.tables import SCHEMAS, Record

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


class Result(NamedTuple):
    """A query's schema and rows. Spark results also include the final and intermediate physical plans."""

    dtypes: list[tuple[str, str]]
    rows: list[Row]
    plan: str = ""
    executed_plans: Sequence[str] = ()


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as `explain` would print it."""
    return rows._jdf.queryExecution().executedPlan().toString()


def runs(job: str, *dataset_names: str) -> pytest.MarkDecorator:
    """Parametrize a test so the `result` fixture provides the job's output for each named dataset."""
    return pytest.mark.parametrize(
        ("job", "data"), [(job, name) for name in dataset_names], ids=dataset_names
    )


@cache
def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE TABLE {table_name} AS FROM '{Path(data_dir) / table_name}.parquet'"
        )
    return connection


def _to_spark_type(duckdb_type: str) -> str:
    return (
        f"array<{_to_spark_type(duckdb_type[:-2])}>"
        if duckdb_type.endswith("[]")
        else SPARK_TYPES.get(duckdb_type, duckdb_type.lower())
    )


def query_duckdb(data_dir: str, sql: str) -> Result:
    """Run a SQL statement in DuckDB against the tables in `data_dir`."""
    relation = _connect_duckdb(data_dir).sql(sql)
    dtypes = [
        (name, _to_spark_type(str(duckdb_type)))
        for name, duckdb_type in zip(relation.columns, relation.types)
    ]
    row_factory = Row(*relation.columns)
    return Result(dtypes, [row_factory(*values) for values in relation.fetchall()])


def run_reference_query(data_dir: str, query_name: str) -> list[Row]:
    """Run the named reference SQL query and return its rows."""
    return query_duckdb(data_dir, build_sql_query(query_name)).rows


def read_table_records(data_dir: str, table_name: str) -> list[Record]:
    """Read a table in `data_dir` as a list of dicts."""
    return [row.asDict() for row in query_duckdb(data_dir, f"FROM {table_name}").rows]


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [
        (True, "") if isinstance(value, float) else (False, repr(value))
        for value in row
    ]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-11)
    return type(a) is type(b) and a == b


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, counting duplicates and comparing floats with a small tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
