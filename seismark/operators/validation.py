"""Row validation against the fact schema, since Parquet does not enforce constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, count_if, expr, isnull, lit, nullif, when

from seismark.functions.geo import is_valid_position
from seismark.schemas import REQUIRED_COLUMNS


class SchemaViolationError(RuntimeError):
    """Raised when rows violate the fact schema."""


def violations() -> Column:
    """Return the comma-separated names of a row's invalid columns, or null if there are none.

    A column is invalid if it is required but null, or holds an invalid position.
    """
    conditions = {name: isnull(name) for name in REQUIRED_COLUMNS}
    conditions["position"] |= ~is_valid_position("position")
    invalid_columns = concat_ws(
        ",", *(when(is_invalid, name) for name, is_invalid in conditions.items())
    )
    return nullif(invalid_columns, lit(""))


def count_violations(df: DataFrame, batch_column: str) -> DataFrame:
    """Count null and invalid values per batch and required column, and flag the valid batches."""
    counts_df = df.groupBy(batch_column).agg(
        expr("count(*) AS row_count"),
        count_if(~is_valid_position("position")).alias("invalid"),
        *_null_count_exprs(),
    )
    stack_args = ", ".join(
        f"'{name}', {name}, {'invalid' if name == 'position' else '0L'}"
        for name in REQUIRED_COLUMNS
    )
    return counts_df.selectExpr(
        batch_column,
        "row_count",
        f"invalid + {' + '.join(REQUIRED_COLUMNS)} = 0 AS batch_ok",
        f"stack({len(REQUIRED_COLUMNS)}, {stack_args}) AS (column_name, null_count, invalid_count)",
    ).select(
        batch_column,
        "column_name",
        "row_count",
        "null_count",
        "invalid_count",
        "batch_ok",
    )


def failed_batches(df: DataFrame, batch_column: str) -> DataFrame:
    """Return the batches with schema violations, with their invalid row counts and columns."""
    invalid_columns = (
        "array_sort(array_distinct(flatten(collect_set(split(violations, ',')))))"
    )
    return (
        df.select(batch_column, violations().alias("violations"))
        .filter("violations IS NOT NULL")
        .groupBy(batch_column)
        .agg(
            expr("count(*) AS bad_rows"),
            expr(f"array_join({invalid_columns}, ',') AS columns"),
        )
    )


def validate_required_columns(df: DataFrame) -> None:
    """Raise :class:`SchemaViolationError` if a required column contains a null.

    On Parquet input, predicate pushdown skips row groups whose statistics show no nulls.
    """
    invalid_df = df.filter(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS))
    if not invalid_df.isEmpty():
        null_counts = invalid_df.agg(*_null_count_exprs()).first().asDict()
        details = ", ".join(
            f"{name} ({count})" for name, count in null_counts.items() if count
        )
        raise SchemaViolationError(f"Nulls in required columns: {details}")


def _null_count_exprs() -> list[Column]:
    return [expr(f"count_if({name} IS NULL) AS {name}") for name in REQUIRED_COLUMNS]
