"""Compare Spark results with reference SQL run in DuckDB over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewlake.statements import load_statement


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run one of the library's SQL statements in DuckDB and return the result."""
    return connect(data_dir).sql(load_statement(name)).to_arrow_table()


def assert_matches(actual_df: DataFrame, expected: pa.Table) -> None:
    """Collect ``actual_df`` and assert that it equals ``expected``."""
    assert_same_table(actual_df.toArrow(), expected)


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)} rows"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type)
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [repr(row[index]) for index in column_order])


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-11, abs_tol=1e-13)
    return one == other
