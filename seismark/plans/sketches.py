"""Statistics from mergeable sketches, whose size does not depend on the number of events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from seismark.functions.utc import utc_date
from seismark.plans.summaries import filter_events_with_country
from seismark.sources.tables import Table
from seismark.sources.warehouse import Warehouse

_PERCENTILES = {"magnitude": (50, 90, 99), "depth": (50, 90)}

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
_HLL_PRECISION_BITS = 14


def estimate_country_quantiles(
    events: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and upper quantiles of magnitude and depth per country.

    Each estimate is an observed value, not an interpolation.
    """
    accuracy = int(1 / rank_error)
    percentile_aggs = (
        percentile_approx(column, [p / 100 for p in percentiles], accuracy).alias(
            column
        )
        for column, percentiles in _PERCENTILES.items()
    )
    percentile_columns = (
        f"{column}[{index}] AS {column}_p{p}"
        for column, percentiles in _PERCENTILES.items()
        for index, p in enumerate(percentiles)
    )
    return (
        filter_events_with_country(events)
        .groupBy("country")
        .agg(count("*").alias("earthquakes_count"), *percentile_aggs)
        .selectExpr("country", "earthquakes_count", *percentile_columns)
    )


def store_id_sketches(warehouse: Warehouse, events: DataFrame) -> Table:
    """Store the row count and a HyperLogLog sketch of the ids per continent and UTC day."""
    daily_sketches = (
        filter_events_with_country(events)
        .groupBy("continent", utc_date("time").alias("event_date"))
        .agg(
            count("*").alias("row_count"),
            # Hash the ids first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64("earthquake_id"), _HLL_PRECISION_BITS).alias("ids"),
        )
    )
    table = Table(warehouse.spark, warehouse.path("id_sketches"), daily_sketches.schema)
    table.replace(daily_sketches)
    return table


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Return row counts and estimated distinct events per continent by day, month and all time."""
    periods = "stack(3, 'day', event_date, 'month', trunc(event_date, 'month'), 'all', date(NULL))"
    return (
        sketches.selectExpr("*", f"{periods} AS (grain, period_start)")
        .groupBy("continent", "grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("ids")).alias("approx_event_count"),
        )
    )
