"""Helpers for comparing Spark results with DuckDB results computed from the same files."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from afterbell.schemas import INPUT_TABLES

TOLERANCE = {"rtol": 1e-9, "atol": 1e-11}


def run_sql(
    data_dir: Path | str, sql: str, tables: Iterable[str] = INPUT_TABLES
) -> pa.Table:
    with duckdb.connect() as connection:
        for table in tables:
            path = Path(data_dir) / f"{table}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{source}'")
        return connection.sql(sql).to_arrow_table()


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by all columns, floating-point columns last, so that rounding errors cannot change the row order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared within a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, _sort_table(actual).columns, _sort_table(expected).columns
    ):
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_array_equal(
                pc.is_null(actual_col),
                pc.is_null(expected_col),
                err_msg=f"nulls of {name}",
            )
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                **TOLERANCE,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
