"""Queries for the layers of the event map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismark.models import markers
from seismark.plans import maps
from seismark.queries.shared_sql import QUAKES_CTE, mercator_y
from seismark.sources.inputs import read_input


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates, magnitude and time of each stored event."""
    return maps.select_event_points(read_input(spark, data_dir, "earthquake"))


MAP_POINTS_SQL = (
    f"WITH {QUAKES_CTE} SELECT earthquake_id, lon, lat, magnitude, time FROM placed"
)


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events into web map tiles at zoom levels 0 to 8."""
    return maps.build_tile_pyramid(read_input(spark, data_dir, "earthquake"))


MAP_TILES_SQL = f"""
WITH {QUAKES_CTE}, zoomed AS (
    SELECT magnitude, (lon + 180) / 360 AS east,
           (1 - {mercator_y("lat")} / (6378137 * pi())) / 2 AS south, unnest(range(9))::INT AS zoom
    FROM placed
)
SELECT zoom, least(floor(east * 2 ** zoom), 2 ** zoom - 1)::INT AS tile_x,
       greatest(least(floor(south * 2 ** zoom), 2 ** zoom - 1), 0)::INT AS tile_y,
       count(*) AS earthquake_count, avg(magnitude) AS avg_magnitude,
       max(magnitude) AS max_magnitude
FROM zoomed GROUP BY ALL"""


def map_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots as connected components of dense half-degree grid cells."""
    return maps.find_hotspots(read_input(spark, data_dir, "earthquake"))


MAP_HOTSPOTS_SQL = f"""
WITH RECURSIVE {QUAKES_CTE}, busy AS (
    SELECT least(floor((lon + 180) * 2), 719)::INT AS x,
           least(floor((lat + 90) * 2), 359)::INT AS y,
           x * 1000 + y AS cell, count(*) AS n, max(magnitude) AS top
    FROM placed GROUP BY 1, 2 QUALIFY n >= 2 * avg(n) OVER ()
), touching AS (
    SELECT a.cell AS a, b.cell AS b
    FROM busy a JOIN busy b ON abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 719)
), reached(origin, cell) AS (
    SELECT cell, cell FROM busy
    UNION
    SELECT origin, b FROM reached JOIN touching ON a = cell WHERE b > origin
)
SELECT origin // 1000 AS cell_x, origin % 1000 AS cell_y, count(*) AS cell_count,
       sum(n)::BIGINT AS earthquake_count, max(top) AS max_magnitude
FROM busy JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) USING (cell)
GROUP BY origin"""


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five-degree grid cells that contain at least 0.5% of all events."""
    return maps.find_busiest_cells(read_input(spark, data_dir, "earthquake"))


def map_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample for plotting that keeps every strong event and active area."""
    return maps.downsample_points(read_input(spark, data_dir, "earthquake"))


def map_marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the epicenters into 50 map markers and summarize each cluster."""
    events = read_input(spark, data_dir, "earthquake")
    return markers.summarise_by_marker(events, markers.fit_markers(events))
