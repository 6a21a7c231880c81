"""Helpers for comparing Spark results with DuckDB reference results on the same tables."""

from __future__ import annotations

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from seismark.sources.inputs import INPUT_SCHEMAS

# These columns are rounded to the millimetre, so values near a rounding boundary may differ by 1 mm.
_MILLIMETRE_TOLERANCE_COLUMNS = {
    "distance_m",
    "min_distance_m",
    "max_distance_m",
    "x",
    "y",
}


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the input tables registered as views."""
    with duckdb.connect() as connection:
        for table_name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_normalize_type(t) for t in actual.schema.types] == [
        _normalize_type(t) for t in expected.schema.types
    ]
    actual_rows = _sorted_rows(actual)
    expected_rows = _sorted_rows(expected)
    tolerances = [
        0.0011 if name in _MILLIMETRE_TOLERANCE_COLUMNS else 1e-10
        for name in actual.column_names
    ]
    for left, right in zip(actual_rows, expected_rows):
        assert left == right or all(
            map(_is_close, left, right, tolerances)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def _normalize_type(data_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    normalized_table = pa.table(columns, table.column_names)
    sort_fields = sorted(
        normalized_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = normalized_table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(left: object, right: object, abs_tol: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=abs_tol)
    return left == right
