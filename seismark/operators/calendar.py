"""Fill date gaps in sparse daily time series."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from seismark.operators.materialize import materialize_with_metrics


def materialize_with_date_range(
    daily: DataFrame,
) -> tuple[DataFrame, date | None, date | None]:
    """Materialize ``daily`` and return it with its minimum and maximum ``event_date``."""
    daily, date_range = materialize_with_metrics(
        daily, first=F.min("event_date"), last=F.max("event_date")
    )
    return daily, date_range["first"], date_range["last"]


def fill_missing_days(
    daily: DataFrame, key: str, first_day: date | None, last_day: date | None
) -> DataFrame:
    """Return one row per key and day in the date range, filling missing days with zeros.

    ``daily`` must have one row per key and ``event_date``, all within the range, and its other
    columns must be numeric. Each row is exploded up to the key's next date, which avoids a join
    with a calendar table.
    """
    measures = [column for column in daily.columns if column not in (key, "event_date")]
    window = f"OVER (PARTITION BY {key} ORDER BY event_date)"
    date_bounds = {
        "_first": lit(first_day).cast("date"),
        "_last": lit(last_day).cast("date"),
    }
    return (
        daily.withColumns(date_bounds)
        .selectExpr(
            "*",
            f"IF(lag(event_date) {window} IS NULL, _first, event_date) AS _from",
            f"coalesce(date_sub(lead(event_date) {window}, 1), _last) AS _to",
        )
        .selectExpr("*", "explode(sequence(unix_date(_from), unix_date(_to))) AS _day")
        .selectExpr(
            key,
            "date_from_unix_date(_day) AS event_date",
            *(
                f"IF(_day = unix_date(event_date), {name}, 0) AS {name}"
                for name in measures
            ),
        )
    )
