"""Helpers for comparing Spark results with DuckDB reference queries over the same release folder."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json

from hexgrowth.queries.sql import with_shared_ctes
from hexgrowth.sources.register import SCHEMAS


def run_duckdb_query(query: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def get_reference_rows(query: str, folder: str | Path) -> list[tuple]:
    """Run a DuckDB query, which may reference the shared CTEs, and return its sorted rows."""
    columns = run_duckdb_query(with_shared_ctes(query), folder).columns
    return sorted(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        (
            _serialize_array_columns(table).toArrow()
            if isinstance(table, DataFrame)
            else table
        )
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    actual, expected = (
        table.sort_by([(field.name, "ascending") for field in sort_fields])
        for table in (actual, expected)
    )
    for field in sort_fields:
        actual_column, expected_column = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_column.is_null().equals(expected_column.is_null()), field.name
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column.to_numpy(),
                rtol=1e-12,
                atol=_get_tolerance(field.name),
                err_msg=field.name,
            )
        elif not actual_column.equals(expected_column):
            mismatch_index = next(
                i
                for i, pair in enumerate(
                    zip(actual_column.to_pylist(), expected_column.to_pylist())
                )
                if pair[0] != pair[1]
            )
            raise AssertionError(
                f"{actual.slice(mismatch_index, 1).to_pylist()} is not {expected.slice(mismatch_index, 1).to_pylist()}"
            )


def _serialize_array_columns(df: DataFrame) -> DataFrame:
    """Serialize array columns to JSON so they can be sorted."""
    return df.withColumns(
        {name: to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")}
    )


def _get_tolerance(column: str) -> float:
    """Return the absolute tolerance: one micrometre for columns in metres, and roughly the equivalent for degrees."""
    return 1e-6 if column in ("easting", "northing", "distance_m") else 1e-11
