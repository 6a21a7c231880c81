"""Forecast daily event counts per country."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, lit

from seismark.functions.utc import start_of_day
from seismark.models.evaluation import store_predictions
from seismark.operators.calendar import fill_missing_days, materialize_with_date_range
from seismark.plans.statistics import country_days
from seismark.sources.warehouse import Warehouse

HALF_LIFE_DAYS = 120


def forecast_counts(events: DataFrame, first_day: date, days: int = 14) -> DataFrame:
    """Forecast ``days`` days from ``first_day`` for each country that had events before it.

    Daily counts are a steady background rate plus rare, large aftershock bursts. The bursts skew
    the mean far above a typical day, so the forecast is the exponentially weighted median of the
    earlier days, including days with no events. ``mean_count`` is the unweighted mean, used as a
    baseline, and ``actual_count`` is the count observed in ``events`` for the day.
    """
    last_day = first_day + timedelta(days - 1)
    events_in_range = events.filter(col("time") < start_of_day(last_day + timedelta(1)))
    daily, history_start, _ = materialize_with_date_range(
        country_days(events_in_range).drop("magnitude_sum")
    )
    history_sql = "IF(age > 0, earthquakes_count, NULL)"
    weight_sql = f"bigint(ceil(1000 * pow(0.5d, greatest(age, 0) / {HALF_LIFE_DAYS})))"
    horizon_sql = (
        "IF(age > 0, NULL, struct(event_date, earthquakes_count AS actual_count))"
    )
    return (
        fill_missing_days(daily, "country", history_start, last_day)
        .withColumn("age", datediff(lit(first_day), "event_date"))
        .groupBy("country")
        .agg(
            expr(f"percentile({history_sql}, 0.5d, {weight_sql}) AS predicted_count"),
            expr(f"avg({history_sql}) AS mean_count"),
            expr(f"collect_list({horizon_sql}) AS ahead"),
        )
        .filter("mean_count > 0")
        .selectExpr("country", "inline(ahead)", "predicted_count", "mean_count")
    )


def backtest(
    warehouse: Warehouse, events: DataFrame, first_day: date, days: int = 14
) -> DataFrame:
    """Forecast a past period and report the mean absolute error against the mean baseline."""
    stored = store_predictions(
        warehouse,
        "daily_count",
        forecast_counts(events, first_day, days),
        mean_absolute_error=expr("avg(abs(predicted_count - actual_count))"),
        mean_absolute_error_of_mean=expr("avg(abs(mean_count - actual_count))"),
    )
    return stored.drop("mean_count")
