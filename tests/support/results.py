"""SQL and brute-force reference implementations, and helpers for comparing results against them."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wayfold import definitions


def run_sql_definition(
    name: str, data_dir: str, query: str = "FROM result"
) -> pa.Table:
    """Run the named SQL definition in DuckDB over the tables in `data_dir`, exposing it to `query` as `result`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(
            f"WITH result AS ({definitions.build_statement(name)}) {query}"
        ).to_arrow_table()


def to_sorted_tuples(table: pa.Table | DataFrame, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: pa.Table | DataFrame, expected: pa.Table | DataFrame
) -> None:
    """Assert that column names and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    assert to_sorted_tuples(actual, *exact_cols) == to_sorted_tuples(
        expected, *exact_cols
    )
    for name in float_cols:
        actual_values, expected_values = (
            [row[-1] for row in to_sorted_tuples(table, *exact_cols, name)]
            for table in (actual, expected)
        )
        assert [value is None for value in actual_values] == [
            value is None for value in expected_values
        ], name
        np.testing.assert_allclose(
            np.array(actual_values, float),
            np.array(expected_values, float),
            rtol=1e-9,
            atol=1e-8,
            err_msg=name,
        )


def great_circle_km(
    point_a: tuple[float, float], point_b: tuple[float, float]
) -> float:
    """Compute great-circle distance from the angle between unit vectors, independently of the library's formula."""
    a = to_unit_vector(point_a)
    b = to_unit_vector(point_b)
    return 2 * 6371 * math.atan2(math.dist(a, b), math.dist(a, [-value for value in b]))


def to_unit_vector(point: tuple[float, float]) -> tuple[float, float, float]:
    lat, lon = map(math.radians, point)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
