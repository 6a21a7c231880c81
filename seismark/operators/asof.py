"""A forward as-of join that avoids a many-to-many range join and tolerates skewed keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seismark.functions.utc import period_index

_SLICE_SECONDS = 60


def asof_join_forward(
    left: DataFrame, right: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Join each left row to the first right row with the same key at or after its timestamp.

    The match is added as ``next``, a struct of the right row's non-key columns, which also break
    ties. It is null if there is no match. Both sides are reduced to distinct timestamps per key and
    windowed by time slice, so the window over a whole key processes only one row per slice.
    """
    fields = ", ".join(
        [time_col, *(c for c in right.columns if c not in (key, time_col))]
    )
    timeline = (
        right.selectExpr(key, time_col, f"struct({fields}) AS next")
        .union(left.selectExpr(key, time_col, "NULL"))
        .groupBy(key, time_col)
        .agg(expr("min(next) AS next"))
        .withColumn("slice", period_index(time_col, _SLICE_SECONDS))
    )
    later_slices_window = f"PARTITION BY {key} ORDER BY slice DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    next_after_slice = (
        timeline.groupBy(key, "slice")
        .agg(expr("min(next) AS next"))
        .selectExpr(
            key,
            f"NULL AS {time_col}",
            f"min(next) OVER ({later_slices_window}) AS next",
            "slice",
        )
    )
    slice_window = f"PARTITION BY {key}, slice ORDER BY {time_col} DESC NULLS FIRST"
    matches = timeline.union(next_after_slice).selectExpr(
        key,
        time_col,
        f"min(next) OVER ({slice_window} ROWS UNBOUNDED PRECEDING) AS next",
    )
    return left.join(matches.filter("next IS NOT NULL"), [key, time_col], "left")
