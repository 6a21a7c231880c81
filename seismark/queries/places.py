"""Queries that spatially join events to country outlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismark.functions.geo import is_valid_lon_lat, to_millimetres
from seismark.functions.severity import MIN_CLASSIFIED_MAGNITUDE
from seismark.operators.metrics import GreatCircle
from seismark.plans import boundaries, geocoding
from seismark.plans.geocoding import INGEST_MAX_DISTANCE_M, with_default_country
from seismark.plans.revisions import first_deliveries
from seismark.plans.summaries import class_counts
from seismark.queries import shared_sql as sql
from seismark.queries.shared_sql import (
    DELIVERIES_CTE,
    QUAKES_CTE,
    COUNTRY_CONTINENT_EXPRS,
    nearest_outline_cte,
)
from seismark.sources.geojson import parse_outlines
from seismark.sources.inputs import read_input
from seismark.sources.warehouse import Warehouse

_MATCH_COLUMNS = ("delivery_id", "zone_id", "country", "continent")


def feed_to_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and geocode raw deliveries, then count events by country and magnitude class."""
    deliveries = read_input(spark, data_dir, "feed_features")
    events = first_deliveries(deliveries, "lon", "lat", "magnitude")
    index = geocoding.ingest_index(read_input(spark, data_dir, "boundaries"))
    return class_counts(
        geocoding.tag_countries(
            events.filter(f"magnitude >= {MIN_CLASSIFIED_MAGNITUDE}"), index
        )
    )


FEED_TO_CLASS_COUNTS_SQL = f"""
WITH {DELIVERIES_CTE}, firsts AS (
    SELECT * FROM deliveries WHERE complete QUALIFY row_number() OVER (
        PARTITION BY earthquake_id, time ORDER BY received_at, delivery_id) = 1
), {nearest_outline_cte("firsts", "boundaries", 300_000)}
SELECT {COUNTRY_CONTINENT_EXPRS}, {sql.MAGNITUDE_CLASS_EXPR} AS magnitude_category, count(*) AS earthquake_count
FROM firsts LEFT JOIN nearest USING (lon, lat) WHERE magnitude >= 3 GROUP BY ALL"""


def boundary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded boundary release and return geometry statistics per outline."""
    warehouse = Warehouse.scratch(spark)
    boundaries.load_boundary_release(
        warehouse, read_input(spark, data_dir, "boundary_features")
    )
    return boundaries.describe_outlines(warehouse.boundaries.read())


BOUNDARY_LOAD_SQL = f"""
WITH {sql.RELEASE_CTE}, vertices AS (
    SELECT zone_id, country, continent, len(geometry) AS polygon_count,
           list_sum([greatest(len(polygon) - 1, 0) FOR polygon IN geometry])::BIGINT AS hole_count,
           unnest(flatten(flatten(geometry))) AS v
    FROM release
)
SELECT zone_id, country, continent, polygon_count, hole_count, count(*) AS vertex_count,
       min(v[1]) AS west, min(v[2]) AS south, max(v[1]) AS east, max(v[2]) AS north
FROM vertices GROUP BY ALL"""


def mercator_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each delivery's epicenter to Web Mercator coordinates in meters."""
    return geocoding.with_mercator(_read_delivery_points(spark, data_dir))


MERCATOR_POINTS_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT delivery_id, lon, lat, round({sql.mercator_x("lon")}, 3) AS x,
       round({sql.mercator_y("lat")}, 3) AS y
FROM deliveries WHERE isfinite(lon + lat)"""


def reverse_geocode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each delivery to the nearest outline within the ingest distance, or ``Unknown``."""
    outlines = read_input(spark, data_dir, "boundaries")
    geocoded = geocoding.reverse_geocode(
        _read_delivery_points(spark, data_dir), outlines, INGEST_MAX_DISTANCE_M
    )
    return _select_match_with_distance(geocoded)


REVERSE_GEOCODE_SQL = f"""
WITH {DELIVERIES_CTE}, {nearest_outline_cte("deliveries", "boundaries", 300_000)}
SELECT delivery_id, zone_id, {COUNTRY_CONTINENT_EXPRS}, round(distance, 3) AS distance_m
FROM deliveries LEFT JOIN nearest USING (lon, lat) WHERE isfinite(lon + lat)"""


def reverse_geocode_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery's outline under the default limit, which reaches only just offshore."""
    outlines = read_input(spark, data_dir, "boundaries")
    return geocoding.reverse_geocode(
        _read_delivery_points(spark, data_dir), outlines
    ).select(*_MATCH_COLUMNS)


REVERSE_GEOCODE_DEFAULT_SQL = f"""
WITH {DELIVERIES_CTE}, {nearest_outline_cte("deliveries", "boundaries", 10_000)}
SELECT delivery_id, zone_id, country, continent
FROM deliveries LEFT JOIN nearest USING (lon, lat) WHERE isfinite(lon + lat)"""


def reverse_geocode_ground(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode deliveries within a 300 km great-circle distance, at any latitude or longitude."""
    points = _read_delivery_points(spark, data_dir).filter(
        is_valid_lon_lat("lon", "lat")
    )
    outlines = read_input(spark, data_dir, "boundaries")
    geocoded = geocoding.reverse_geocode(
        points, outlines, INGEST_MAX_DISTANCE_M, metric=GreatCircle()
    )
    return _select_match_with_distance(geocoded)


REVERSE_GEOCODE_GROUND_SQL = f"""
WITH {DELIVERIES_CTE}, {nearest_outline_cte("deliveries", "boundaries", 300_000, on_ground=True)}
SELECT delivery_id, zone_id, {COUNTRY_CONTINENT_EXPRS}, round(distance, 3) AS distance_m
FROM deliveries LEFT JOIN nearest USING (lon, lat) WHERE abs(lon) <= 180 AND abs(lat) <= 90"""


def approx_reverse_geocode(
    spark: SparkSession, data_dir: str, error_m: float = 25_000
) -> DataFrame:
    """Geocode deliveries against high-resolution outlines, trading a bounded error for speed."""
    outlines = parse_outlines(read_input(spark, data_dir, "boundary_features"))
    points = _read_delivery_points(spark, data_dir)
    geocoded = geocoding.approximate_geocode(
        points, outlines, INGEST_MAX_DISTANCE_M, error_m
    )
    return with_default_country(geocoded).select(*_MATCH_COLUMNS)


def regeocode_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-geocode the history with high-resolution outlines and count country reassignments."""
    outlines = parse_outlines(read_input(spark, data_dir, "boundary_features"))
    index = geocoding.ingest_index(outlines, detailed=True)
    events = read_input(spark, data_dir, "earthquake")
    return geocoding.retag_history(Warehouse.scratch(spark), index, events)


REGEOCODE_HISTORY_SQL = f"""
WITH {QUAKES_CTE}, {sql.RELEASE_CTE}, {nearest_outline_cte("placed", "release", 300_000)}, moves AS (
    SELECT quakes.country AS old_country, quakes.continent AS old_continent, {COUNTRY_CONTINENT_EXPRS}
    FROM quakes LEFT JOIN nearest USING (lon, lat)
)
SELECT old_country, old_continent, country AS new_country, continent AS new_continent,
       count(*) AS earthquake_count,
       (old_country IS DISTINCT FROM country) OR (old_continent IS DISTINCT FROM continent)
           AS changed
FROM moves GROUP BY ALL"""


def unknown_events_nearest_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize events stored without a country by nearest outline, with no distance limit."""
    events = read_input(spark, data_dir, "earthquake")
    return geocoding.summarize_unknown_by_nearest_outline(
        events, read_input(spark, data_dir, "boundaries")
    )


UNKNOWN_EVENTS_NEAREST_COUNTRY_SQL = f"""
WITH {QUAKES_CTE}, untagged AS (
    SELECT lon, lat FROM placed WHERE coalesce(country, 'Unknown') = 'Unknown'
), {nearest_outline_cte("untagged", "boundaries", 1e12)}
SELECT zone_id, country, continent, count(*) AS earthquake_count,
       count(*) FILTER (distance > 300000) AS beyond_limit_count,
       round(min(distance), 3) AS min_distance_m, round(max(distance), 3) AS max_distance_m
FROM untagged JOIN nearest USING (lon, lat) GROUP BY ALL"""


def country_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events in and near each outline; an event counts toward every outline in range."""
    events = read_input(spark, data_dir, "earthquake")
    return geocoding.exposure(events, read_input(spark, data_dir, "boundaries"))


COUNTRY_EXPOSURE_SQL = f"""
WITH {QUAKES_CTE}, {nearest_outline_cte("placed", "boundaries", 300_000)}, shaken AS (
    SELECT zone_id, distance, magnitude FROM placed JOIN distances USING (lon, lat)
)
SELECT zone_id, country, continent, count(*) FILTER (distance <= 0.001) AS inside_count,
       count(*) FILTER (distance <= 10000) AS near_count, count(distance) AS in_range_count,
       max(magnitude) AS max_magnitude
FROM boundaries LEFT JOIN shaken USING (zone_id) GROUP BY ALL"""


def _read_delivery_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return geocoding.select_delivery_points(
        read_input(spark, data_dir, "feed_features")
    )


def _select_match_with_distance(geocoded: DataFrame) -> DataFrame:
    distance = to_millimetres("distance_m").alias("distance_m")
    return with_default_country(geocoded).select(*_MATCH_COLUMNS, distance)
