"""Select the first or top N rows per key without shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number


def select_one_per_key(
    rows: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    *extra_aggs: Column,
    last: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by``, or the last if ``last`` is set.

    ``order_by`` holds SQL expressions; nulls sort lowest and strings by code point. Ties are broken
    by the remaining columns, so the result is independent of input order and partitioning. Unlike a
    window function, an aggregate reduces a hot key before the shuffle. ``extra_aggs`` are
    additional aggregates computed over each key's rows.
    """
    value_columns = [column for column in rows.columns if column not in key_columns]
    sort_fields = [
        sql if sql in value_columns else f"{sql} AS _order{i}"
        for i, sql in enumerate(order_by)
    ]
    fields = ", ".join(
        [*sort_fields, *(column for column in value_columns if column not in order_by)]
    )
    selected_row = expr(f"{'max' if last else 'min'}(struct({fields})) AS _row")
    grouped = rows.groupBy(*key_columns).agg(selected_row, *extra_aggs)
    return grouped.selectExpr(
        *(
            column if column in key_columns else f"_row.{column}"
            for column in rows.columns
        ),
        *grouped.columns[len(key_columns) + 1 :],
    )


def top_n_per_key(
    rows: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``rank`` column.

    Spark applies a literal limit within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*key_columns).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(f"rank <= {limit}")
