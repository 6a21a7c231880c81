"""Dashboard chart datasets. All except the map are derived from the small summary tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    explode,
    expr,
    lit,
    try_divide,
    when,
)

from seismark.functions.severity import MIN_CLASSIFIED_MAGNITUDE
from seismark.functions.utc import midnight, utc_date
from seismark.plans.maps import select_event_points
from seismark.plans.summaries import refresh_summaries, filter_events_with_country
from seismark.session import run_concurrently
from seismark.sources.tables import Table
from seismark.sources.warehouse import Warehouse

GRAINS = ("day", "week", "month")

# SQL expressions for each chart's label, day, event count and plotted value.
_CHART_FIELDS = {
    "class_pie": ("magnitude_category", "NULL", "earthquake_count", "share"),
    "country_pie": ("country", "NULL", "earthquake_count", "share"),
    "continent_pie": ("continent", "NULL", "earthquake_count", "share"),
    "continent_series": ("continent", "period", "earthquakes_count", "avg_magnitude"),
    "country_bar": ("country", "NULL", "earthquakes_count", "avg_magnitude"),
}


def build_pie_chart(summary: DataFrame, label_column: str) -> DataFrame:
    """Compute event counts and shares by magnitude class, country or continent.

    Covers magnitude 3 and above when given the class counts, or all events given the daily summary.
    """
    count_column = (
        "earthquakes_count"
        if "earthquakes_count" in summary.columns
        else "earthquake_count"
    )
    counts_df = summary.groupBy(label_column).agg(
        F.sum(count_column).alias("earthquake_count")
    )
    return counts_df.withColumn("share", _share_of_total(counts_df, "earthquake_count"))


def build_pie_chart_with_all_magnitudes(
    events: DataFrame, label_column: str
) -> DataFrame:
    """Compute counts and shares by country or continent, for both classified and all magnitudes."""
    counts_df = (
        filter_events_with_country(events)
        .groupBy(label_column)
        .agg(
            count_if(col("magnitude") >= MIN_CLASSIFIED_MAGNITUDE).alias(
                "earthquake_count"
            ),
            F.count("*").alias("all_count"),
        )
    )
    return counts_df.select(
        label_column,
        "earthquake_count",
        _share_of_total(counts_df, "earthquake_count").alias("share"),
        "all_count",
        _share_of_total(counts_df, "all_count").alias("all_share"),
    )


def continent_series(
    daily_summary: DataFrame, grains: Sequence[str] = ("day",)
) -> DataFrame:
    """Compute the mean magnitude per continent and UTC day, week (starting Monday) or month."""
    if not set(grains) <= set(GRAINS):
        raise ValueError(f"Grains must be among {GRAINS}")
    day = utc_date("day_ts")
    period = when(col("grain") == "day", day).otherwise(
        call_function("trunc", day, "grain")
    )
    return (
        daily_summary.withColumn("grain", explode(lit(list(grains))))
        .groupBy("grain", "continent", midnight(period).alias("period"))
        .agg(*_weighted_mean_exprs())
    )


def build_country_bar_chart(daily_summary: DataFrame) -> DataFrame:
    """Compute the mean magnitude per country."""
    return daily_summary.groupBy("country").agg(*_weighted_mean_exprs())


def refresh_dashboard(
    warehouse: Warehouse, events: DataFrame | None = None
) -> dict[str, Table]:
    """Run a full refresh of both summary tables, then publish all charts."""
    events = warehouse.facts.read() if events is None else events
    refresh_summaries(warehouse, events, full_refresh=True)
    return publish_charts(warehouse, events)


def publish_charts(warehouse: Warehouse, events: DataFrame) -> dict[str, Table]:
    """Write one table per chart under ``charts`` and register it for SQL under the chart's name."""
    class_counts = warehouse.class_counts.read()
    daily_summary = warehouse.daily_summary.read()
    datasets = {
        "class_pie": build_pie_chart(class_counts, "magnitude_category"),
        "country_pie": build_pie_chart(class_counts, "country"),
        "continent_pie": build_pie_chart(class_counts, "continent"),
        "continent_series": continent_series(daily_summary),
        "country_bar": build_country_bar_chart(daily_summary),
        "event_map": select_event_points(events),
    }
    charts = {
        name: Table(warehouse.spark, warehouse.path(f"charts/{name}"), df.schema)
        for name, df in datasets.items()
    }
    write_tasks = (partial(charts[name].replace, df) for name, df in datasets.items())
    run_concurrently(warehouse.spark, *write_tasks)
    for name, table in charts.items():
        table.register(name)
    return charts


def union_chart_values(charts: dict[str, Table]) -> DataFrame:
    """Union the pie, time series and bar chart values into one long-format DataFrame."""
    chart_dfs = (
        charts[name]
        .read()
        .selectExpr(
            f"'{name}' AS chart",
            f"{label} AS label",
            f"timestamp({day}) AS day_ts",
            f"{count} AS earthquake_count",
            f"{value} AS value",
        )
        for name, (label, day, count, value) in _CHART_FIELDS.items()
    )
    return reduce(DataFrame.union, chart_dfs)


def _share_of_total(df: DataFrame, count_column: str) -> Column:
    return try_divide(count_column, df.agg(F.sum(count_column)).scalar())


def _weighted_mean_exprs() -> list[Column]:
    """Return aggregates for the total count and the count-weighted mean of the daily means.

    The weighted mean equals the mean over the individual events.
    """
    return [
        expr("sum(earthquakes_count) AS earthquakes_count"),
        expr(
            "sum(avg_magnitude * earthquakes_count) / sum(earthquakes_count) AS avg_magnitude"
        ),
    ]
