"""Test helpers for building input tables and comparing results."""

import json
import math
from collections.abc import Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from storetally.inputs import TABLE_FIELDS


def make_arrow_table(table_or_ddl: str, records: Sequence[dict | tuple]) -> pa.Table:
    """Build an Arrow table using the schema of a named input table or a DDL field list."""
    schema = to_arrow_schema(
        StructType.fromDDL(f"struct<{TABLE_FIELDS.get(table_or_ddl, table_or_ddl)}>")
    )
    row_dicts = [
        record if isinstance(record, dict) else dict(zip(schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def write_tables(directory: Path, tables: Mapping[str, Sequence[dict | tuple]]) -> str:
    """Write records as Parquet input tables and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(make_arrow_table(name, records), directory / f"{name}.parquet")
    return str(directory)


def get_physical_plan(df: DataFrame) -> str:
    """Return Spark's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in TABLE_FIELDS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples with nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def _sort_key(row: dict) -> str:
    exact_values = [value for value in row.values() if not isinstance(value, float)]
    rounded_floats = [
        f"{value:.6e}" for value in row.values() if isinstance(value, float)
    ]
    return json.dumps([exact_values, rounded_floats], default=str)


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        # Use a tolerance because summation order affects the last digits of floating-point sums.
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _values_equal(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that both tables have the same columns in the same order and the same rows in any order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    ):
        assert _values_equal(
            actual_row, expected_row
        ), f"\n{actual_row}\ninstead of\n{expected_row}"
