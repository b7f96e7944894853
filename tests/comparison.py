"""Compare Spark and DuckDB results by schema and values, ignoring row order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from medley.sources.schemas import TABLE_SCHEMAS


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table in TABLE_SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return pa.table(connection.sql(query))


def assert_same_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding."""
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _schema_signature(actual_table.schema) == _schema_signature(expected.schema)
    assert actual_table.num_rows == expected.num_rows
    actual_table, expected = _sort_table(actual_table), _sort_table(expected)
    for name in actual_table.column_names:
        got, want = actual_table[name], expected[name]
        if not got.equals(want):
            for row, values in enumerate(
                zip(got.to_pylist(), want.to_pylist(), strict=True)
            ):
                assert _approx_equal(*values), [
                    t.slice(row, 1).to_pylist() for t in (actual_table, expected)
                ]


def assert_same_rows(actual, expected) -> None:
    """Assert that a DataFrame or row list matches a list of tuples, ignoring order and rounding."""
    if isinstance(actual, DataFrame):
        actual = [row.values() for row in actual.toArrow().to_pylist()]
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, want in zip(actual_rows, expected_rows, strict=False):
        assert _approx_equal(got, want), f"got {got}, expected {want}"
    assert len(actual_rows) == len(expected_rows)


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    floats_last = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in floats_last])


def _schema_signature(fields) -> list:
    return [(field.name, _type_name(field.type)) for field in fields]


def _type_name(data_type: pa.DataType):
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return [_type_name(data_type.value_type)]
    if pa.types.is_struct(data_type):
        return _schema_signature(data_type)
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    return str(data_type).removeprefix("large_")


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _approx_equal(got, want) -> bool:
    if isinstance(got, float) and isinstance(want, int | float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(got, dict) and isinstance(want, dict):
        return _approx_equal(list(got.items()), list(want.items()))
    if isinstance(got, list | tuple) and isinstance(want, list | tuple):
        return len(got) == len(want) and all(map(_approx_equal, got, want))
    return got == want
