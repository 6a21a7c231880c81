"""Regional statistics for events that have a country.

Each statistic pre-aggregates the events to reduce the data before any shuffle. Window functions run
only over those aggregates, whose size depends on the number of dates and regions, not of events.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, desc, expr, lit, trunc

from seismark.functions.severity import MIN_CLASSIFIED_MAGNITUDE, magnitude_bin
from seismark.functions.utc import utc_date
from seismark.operators.calendar import fill_missing_days, materialize_with_date_range
from seismark.operators.materialize import prepare_join_side
from seismark.operators.ranking import select_one_per_key, top_n_per_key
from seismark.plans.summaries import filter_events_with_country


def country_days(events: DataFrame) -> DataFrame:
    """Compute ``earthquakes_count`` and ``magnitude_sum`` per country and UTC ``event_date``."""
    return (
        filter_events_with_country(events)
        .groupBy("country", utc_date("time").alias("event_date"))
        .agg(
            *_to_columns(
                "count(*) AS earthquakes_count", "sum(magnitude) AS magnitude_sum"
            )
        )
    )


def region_rollup(events: DataFrame) -> DataFrame:
    """Roll up totals at world, continent and country level, by month and over all time."""
    avg_columns = ("magnitude", "depth", "significance")
    country_months = (
        filter_events_with_country(events)
        .groupBy("continent", "country", _month_start())
        .agg(
            *_to_columns(
                "count(*) AS n", "count(alert) AS alerts", "max(magnitude) AS top"
            ),
            *_to_columns(*(f"sum(double({name})) AS {name}" for name in avg_columns)),
        )
    )
    regions = ([], ["continent"], ["continent", "country"])
    grouping_sets = [
        region + period for region in regions for period in ([], ["month_start"])
    ]
    level_expr = """CASE WHEN grouping(continent) = 1 THEN 'world'
        WHEN grouping(country) = 1 THEN 'continent' ELSE 'country' END AS level"""
    totals = country_months.groupingSets(
        grouping_sets, "continent", "country", "month_start"
    ).agg(
        *_to_columns(
            level_expr, "sum(n) AS earthquakes_count", "sum(alerts) AS alert_count"
        ),
        *_to_columns(*(f"sum({name}) / sum(n) AS avg_{name}" for name in avg_columns)),
        *_to_columns("max(top) AS max_magnitude"),
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


def most_severe_countries(events: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top countries per continent and month by mean magnitude of M3+ events."""
    measures = ("earthquake_count", "avg_magnitude", "max_magnitude")
    country_months = (
        filter_events_with_country(events)
        .filter(col("magnitude") >= MIN_CLASSIFIED_MAGNITUDE)
        .groupBy("continent", _month_start(), "country")
        .agg(count("*"), avg("magnitude"), F.max("magnitude"))
        .toDF("continent", "month_start", "country", *measures)
    )
    # Round means to nine decimals so that floating-point summation order cannot break a tie.
    order_by = [F.round("avg_magnitude", 9).desc(), desc("earthquake_count"), "country"]
    ranked = top_n_per_key(
        country_months, ["continent", "month_start"], order_by, top_n
    )
    return ranked.select("continent", "month_start", "rank", "country", *measures)


def find_strongest_events(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's strongest events, deduplicated by id to the highest magnitude."""
    projected = filter_events_with_country(events).select(
        "country", "earthquake_id", "time", "magnitude"
    )

    # Pre-filter to avoid shuffling every id. Ids in different hash buckets are distinct, so the
    # Nth highest bucket maximum is a lower bound on the magnitude of the top N events.
    bucket = expr(f"pmod(xxhash64(earthquake_id), {4 * top_n})")
    lower_bounds = (
        projected.groupBy("country", bucket)
        .agg(F.max("magnitude").alias("top"))
        .groupBy("country")
        .agg(expr(f"get(sort_array(collect_list(top), false), {top_n - 1}) AS floor"))
    )
    candidates = (
        projected.join(
            prepare_join_side(
                lower_bounds, row_bytes=expr("octet_length(country) + 48")
            ),
            "country",
        )
        .filter("floor IS NULL OR magnitude >= floor")
        .drop("floor")
    )
    deduplicated = select_one_per_key(
        candidates, ["country", "earthquake_id"], ["-magnitude", "time"]
    )
    order_by = [desc("magnitude"), "time", "earthquake_id"]
    ranked = top_n_per_key(deduplicated, ["country"], order_by, top_n)
    return ranked.select("country", "rank", "earthquake_id", "time", "magnitude")


def compute_rolling_magnitude(events: DataFrame, window_days: int = 7) -> DataFrame:
    """Return a gap-filled daily series per country with a rolling count and mean magnitude."""
    daily, first_day, last_day = materialize_with_date_range(country_days(events))
    window = f"OVER (PARTITION BY country ORDER BY event_date ROWS {window_days - 1} PRECEDING)"
    return fill_missing_days(daily, "country", first_day, last_day).selectExpr(
        "country",
        "event_date",
        "earthquakes_count",
        f"sum(earthquakes_count) {window} AS count_{window_days}d",
        f"try_divide(sum(magnitude_sum) {window}, sum(earthquakes_count) {window}) "
        f"AS avg_magnitude_{window_days}d",
    )


def compute_magnitude_trend(events: DataFrame) -> DataFrame:
    """Compute each country's least-squares slope of magnitude per day; null for a single day."""
    country_window = "OVER (PARTITION BY country)"
    country_count = f"sum(earthquakes_count) {country_window}"
    centred = country_days(events).selectExpr(
        "*",
        f"unix_date(event_date) - sum(unix_date(event_date) * earthquakes_count) {country_window} / {country_count}"
        " AS day",
        f"magnitude_sum - earthquakes_count * sum(magnitude_sum) {country_window} / {country_count} AS excess",
    )
    slope = "try_divide(sum(day * excess), sum(day * day * earthquakes_count))"
    return centred.groupBy("country").agg(
        *_to_columns(
            "sum(earthquakes_count) AS earthquakes_count",
            "count(*) AS day_count",
            "sum(magnitude_sum) / sum(earthquakes_count) AS avg_magnitude",
            f"CASE WHEN count(*) = 1 THEN NULL WHEN abs({slope}) < 1e-12 THEN 0d ELSE {slope} END "
            "AS slope_per_day",
        )
    )


def detect_anomalous_days(
    events: DataFrame,
    baseline_days: int = 28,
    z_threshold: float = 3,
    min_count: int = 3,
) -> DataFrame:
    """Find days when a country's event count is anomalously high against its trailing baseline.

    The count must exceed the baseline mean by more than ``z_threshold`` standard deviations. Days
    without events count as zero, and only days with a full baseline window are evaluated.
    """
    daily, first_day, _ = materialize_with_date_range(
        country_days(events).drop("magnitude_sum")
    )
    baseline_window = (
        "OVER (PARTITION BY country ORDER BY unix_date(event_date) "
        f"RANGE BETWEEN {baseline_days} PRECEDING AND 1 PRECEDING)"
    )
    # Decimals keep the variance exact: large squares overflow a bigint and lose precision as doubles.
    decimal_count = "CAST(earthquakes_count AS decimal(15, 0))"
    return (
        daily.selectExpr(
            "*",
            f"coalesce(sum({decimal_count}) {baseline_window}, 0) AS total",
            f"coalesce(sum({decimal_count} * {decimal_count}) {baseline_window}, 0) AS squares",
        )
        .selectExpr(
            *daily.columns,
            f"double(total) / {baseline_days} AS baseline_mean",
            f"sqrt({baseline_days} * squares - total * total) / {baseline_days} AS baseline_stddev",
        )
        .filter(datediff("event_date", lit(first_day)) >= baseline_days)
        .filter(f"earthquakes_count >= {min_count}")
        .filter(
            f"earthquakes_count - (baseline_mean + {z_threshold} * baseline_stddev) > 1e-9"
        )
    )


def detection_bias(events: DataFrame) -> DataFrame:
    """Measure how each country's small earthquakes bias its own and its continent's mean magnitude."""
    country_stats = (
        filter_events_with_country(events)
        .groupBy("country", "continent")
        .agg(
            *_to_columns(
                "count(*) AS n",
                "sum(magnitude) AS total",
                f"count_if(magnitude < {MIN_CLASSIFIED_MAGNITUDE}) AS small",
                f"avg(IF(magnitude >= {MIN_CLASSIFIED_MAGNITUDE}, magnitude, NULL)) AS avg_from_3",
            )
        )
    )
    continent_sum, continent_count = (
        f"sum({name}) OVER (PARTITION BY continent)" for name in ("total", "n")
    )
    return country_stats.selectExpr(
        "country",
        "continent",
        "n AS earthquakes_count",
        "total / n AS avg_magnitude",
        "small / n AS small_share",
        "avg_from_3",
        f"{continent_sum} / {continent_count} AS continent_avg",
        f"try_divide({continent_sum} - total, {continent_count} - n) AS continent_avg_without",
    )


def magnitude_frequency(events: DataFrame) -> DataFrame:
    """Count each continent's events per 0.1 magnitude bin, and cumulatively at or above each bin."""
    cumulative_count = (
        "sum(earthquake_count) OVER (PARTITION BY continent ORDER BY bin_tenths DESC)"
    )
    return _build_magnitude_histogram(events, "continent").selectExpr(
        "*",
        f"{cumulative_count} AS at_least_count",
        f"{cumulative_count} / sum(earthquake_count) OVER (PARTITION BY continent) AS at_least_share",
    )


def estimate_completeness_magnitude(
    events: DataFrame, min_events: int = 30
) -> DataFrame:
    """Estimate each country's magnitude of completeness and the b-value above it.

    The magnitude of completeness is the modal bin (the maximum curvature method). The b-value is
    the Aki-Utsu maximum-likelihood estimate, or null if based on fewer than ``min_events`` events.
    """
    modal_bin = "min_by(bin_tenths, struct(-earthquake_count, bin_tenths))"
    histogram = _build_magnitude_histogram(events, "country").selectExpr(
        "*", f"{modal_bin} OVER (PARTITION BY country) AS fullest"
    )
    complete_count = "IF(bin_tenths >= fullest, earthquake_count, 0)"
    mean_excess = f"try_divide(sum({complete_count} * (bin_tenths - fullest)), sum({complete_count}))"
    return histogram.groupBy("country").agg(
        *_to_columns(
            "sum(earthquake_count) AS earthquakes_count",
            "max(fullest) / 10 AS completeness_magnitude",
            f"sum({complete_count}) AS complete_count",
            f"IF(sum({complete_count}) < {min_events}, NULL, "
            f"{10 * math.log10(math.e)!r}d / ({mean_excess} + 0.5d)) AS b_value",
        )
    )


def _build_magnitude_histogram(events: DataFrame, region_column: str) -> DataFrame:
    return (
        filter_events_with_country(events)
        .groupBy(region_column, magnitude_bin().alias("bin_tenths"))
        .agg(count("*").alias("earthquake_count"))
    )


def _month_start() -> Column:
    return trunc(utc_date("time"), "month").alias("month_start")


def _to_columns(*expressions: str) -> list[Column]:
    return [expr(expression) for expression in expressions]
