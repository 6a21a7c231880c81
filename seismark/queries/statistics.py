"""Queries for regional statistics of the event history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismark.plans import sketches, statistics
from seismark.plans.boundaries import continent_conflicts
from seismark.queries.shared_sql import QUAKES_CTE
from seismark.sources.inputs import read_input
from seismark.sources.warehouse import Warehouse

_BINNED_CTE = "binned AS (SELECT *, floor(round(magnitude * 100) / 10)::INT AS bin_tenths FROM named)"

_COUNTRY_DAYS_CTE = """calendar AS (
    SELECT country, unnest(generate_series((SELECT min(event_date) FROM named),
        (SELECT max(event_date) FROM named), INTERVAL 1 DAY))::DATE AS event_date
    FROM (SELECT DISTINCT country FROM named)
), country_days AS (
    SELECT country, event_date, count(magnitude) AS earthquakes_count, sum(magnitude) AS total
    FROM calendar LEFT JOIN named USING (country, event_date) GROUP BY ALL
)"""


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up events to country, continent and world level, by month and over all time."""
    return statistics.region_rollup(read_input(spark, data_dir, "earthquake"))


REGION_ROLLUP_SQL = f"""
WITH {QUAKES_CTE}
SELECT ['country', 'continent', NULL, 'world'][grouping(continent, country) + 1] AS level,
       continent, country, month_start, count(*) AS earthquakes_count, count(alert) AS alert_count,
       avg(magnitude) AS avg_magnitude, avg(depth) AS avg_depth,
       avg(significance) AS avg_significance, max(magnitude) AS max_magnitude
FROM (SELECT *, date_trunc('month', time)::DATE AS month_start FROM named)
GROUP BY ROLLUP (continent, country), ROLLUP (month_start) HAVING count(*) > 0"""


def most_severe_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five countries per continent and month by mean magnitude of M3+ events."""
    return statistics.most_severe_countries(read_input(spark, data_dir, "earthquake"))


MOST_SEVERE_COUNTRIES_SQL = f"""
WITH {QUAKES_CTE}, months AS (
    SELECT continent, date_trunc('month', time)::DATE AS month_start, country,
           count(*) AS earthquake_count, avg(magnitude) AS avg_magnitude,
           max(magnitude) AS max_magnitude
    FROM named WHERE magnitude >= 3 GROUP BY ALL
)
SELECT continent, month_start, row_number() OVER (PARTITION BY continent, month_start
           ORDER BY round(avg_magnitude, 9) DESC, earthquake_count DESC, country)::INT AS rank,
       country, earthquake_count, avg_magnitude, max_magnitude
FROM months QUALIFY rank <= 5"""


def strongest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten events per country by magnitude."""
    return statistics.find_strongest_events(read_input(spark, data_dir, "earthquake"))


STRONGEST_EVENTS_SQL = f"""
WITH {QUAKES_CTE}, once AS (
    SELECT * FROM named QUALIFY row_number() OVER (
        PARTITION BY country, earthquake_id ORDER BY magnitude DESC, time) = 1
)
SELECT country, row_number() OVER (
           PARTITION BY country ORDER BY magnitude DESC, time, earthquake_id)::INT AS rank,
       earthquake_id, time, magnitude
FROM once QUALIFY rank <= 10"""


def country_rolling_magnitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per country with the 7-day rolling mean magnitude."""
    return statistics.compute_rolling_magnitude(
        read_input(spark, data_dir, "earthquake")
    )


COUNTRY_ROLLING_MAGNITUDE_SQL = f"""
WITH {QUAKES_CTE}, {_COUNTRY_DAYS_CTE}
SELECT d.country, d.event_date, earthquakes_count, count(magnitude) AS count_7d,
       avg(magnitude) AS avg_magnitude_7d
FROM country_days d LEFT JOIN named e
    ON e.country = d.country AND e.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY ALL"""


def country_magnitude_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend of magnitude over time for each country."""
    return statistics.compute_magnitude_trend(read_input(spark, data_dir, "earthquake"))


COUNTRY_MAGNITUDE_TREND_SQL = f"""
WITH {QUAKES_CTE}, fits AS (
    SELECT country, count(*) AS earthquakes_count, count(DISTINCT event_date) AS day_count,
           avg(magnitude) AS avg_magnitude,
           regr_slope(magnitude, event_date - DATE '2024-01-01') AS slope
    FROM named GROUP BY ALL
)
SELECT * EXCLUDE (slope),
       CASE WHEN day_count > 1 THEN if(abs(slope) < 1e-12, 0, slope) END AS slope_per_day
FROM fits"""


def unusual_activity_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a country's event count is far above its trailing 28-day baseline."""
    return statistics.detect_anomalous_days(read_input(spark, data_dir, "earthquake"))


UNUSUAL_ACTIVITY_DAYS_SQL = f"""
WITH {QUAKES_CTE}, {_COUNTRY_DAYS_CTE}
SELECT country, event_date, earthquakes_count, avg(earthquakes_count) OVER weeks AS baseline_mean,
       stddev_pop(earthquakes_count) OVER weeks AS baseline_stddev
FROM country_days
WINDOW weeks AS (PARTITION BY country ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER weeks = 28 AND earthquakes_count >= 3
    AND earthquakes_count - baseline_mean - 3 * baseline_stddev > 1e-9"""


def detection_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how dense monitoring lowers the mean magnitude of a country and its continent."""
    return statistics.detection_bias(read_input(spark, data_dir, "earthquake"))


DETECTION_BIAS_SQL = f"""
WITH {QUAKES_CTE}, countries AS (
    SELECT country, continent, count(*) AS earthquakes_count, avg(magnitude) AS avg_magnitude,
           avg((magnitude < 3)::INT) AS small_share,
           avg(magnitude) FILTER (magnitude >= 3) AS avg_from_3
    FROM named GROUP BY ALL
)
SELECT c.*, avg(magnitude) AS continent_avg,
       avg(magnitude) FILTER (e.country != c.country) AS continent_avg_without
FROM countries c JOIN named e ON e.continent IS NOT DISTINCT FROM c.continent GROUP BY ALL"""


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each continent's magnitude-frequency distribution in bins of 0.1."""
    return statistics.magnitude_frequency(read_input(spark, data_dir, "earthquake"))


MAGNITUDE_FREQUENCY_SQL = f"""
WITH {QUAKES_CTE}, {_BINNED_CTE}
SELECT continent, bin_tenths, count(*) AS earthquake_count,
       sum(count(*)) OVER (PARTITION BY continent ORDER BY bin_tenths DESC)::BIGINT
           AS at_least_count,
       at_least_count / sum(count(*)) OVER (PARTITION BY continent) AS at_least_share
FROM binned GROUP BY continent, bin_tenths"""


def country_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's magnitude of completeness and Gutenberg-Richter b-value."""
    return statistics.estimate_completeness_magnitude(
        read_input(spark, data_dir, "earthquake")
    )


COUNTRY_COMPLETENESS_SQL = f"""
WITH {QUAKES_CTE}, {_BINNED_CTE}, modes AS (
    SELECT country, bin_tenths AS fullest FROM binned GROUP BY country, bin_tenths
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, bin_tenths) = 1
)
SELECT country, count(*) AS earthquakes_count, fullest / 10 AS completeness_magnitude,
       count(*) FILTER (bin_tenths >= fullest) AS complete_count,
       if(complete_count < 30, NULL, 10 * log10(exp(1))
           / (avg(bin_tenths) FILTER (bin_tenths >= fullest) - fullest + 0.5)) AS b_value
FROM binned JOIN modes USING (country) GROUP BY country, fullest"""


def country_continent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries stored under multiple continents, whose summary rows share an upsert key."""
    return continent_conflicts(read_input(spark, data_dir, "earthquake"))


COUNTRY_CONTINENT_CONFLICTS_SQL = """
SELECT country, continent, count(*) AS row_count,
       count(*) OVER (PARTITION BY country) AS continent_count
FROM earthquake WHERE country IS NOT NULL GROUP BY country, continent
QUALIFY continent_count > 1"""


def approx_country_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of magnitude and depth per country."""
    return sketches.estimate_country_quantiles(
        read_input(spark, data_dir, "earthquake")
    )


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct event counts per continent and period from stored daily sketches."""
    events = read_input(spark, data_dir, "earthquake")
    sketch_table = sketches.store_id_sketches(Warehouse.scratch(spark), events)
    return sketches.estimate_distinct_events(sketch_table.read())
