"""Helpers for comparing a Spark result with a DuckDB query over the same dataset."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def run_sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(query).to_arrow_table()


def assert_matches_sql(
    result_df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match the query result. Floats are compared with a small tolerance."""
    actual, expected = result_df.toArrow(), run_sql(data_dir, query)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    if not ordered:
        sort_keys = [
            (field.name, "ascending")
            for field in actual.schema
            if not pa.types.is_floating(field.type)
        ]
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(actual.to_pylist(), expected.to_pylist()):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]


def _approx_if_float(value: object) -> object:
    return pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
