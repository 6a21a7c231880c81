"""Reverse geocoding of events to countries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from seismark.functions import geo
from seismark.functions.features import flatten_features
from seismark.operators.metrics import TIE_TOLERANCE_M
from seismark.operators.outline_index import (
    MIN_CELL_DEGREES,
    LookupMode,
    OutlineIndex,
    default_cell_degrees,
)
from seismark.operators.raster import find_nearest_by_pixel
from seismark.session import run_concurrently
from seismark.sources.warehouse import Warehouse

UNKNOWN_COUNTRY = "Unknown"

# Search limits in projected metres. The default matches events on land or just offshore; the ingest
# limit also matches most events at sea. Ground distances scale with the cosine of the latitude.
DEFAULT_MAX_DISTANCE_M = 10_000
INGEST_MAX_DISTANCE_M = 300_000


def reverse_geocode(
    points: DataFrame,
    outlines: DataFrame,
    max_distance: float = DEFAULT_MAX_DISTANCE_M,
    **index_options,
) -> DataFrame:
    """Match each ``lon``/``lat`` point to the nearest outline within ``max_distance``.

    Adds ``zone_id``, ``country``, ``continent`` and ``distance_m``, all null for unmatched points.
    To geocode several batches, build one :class:`OutlineIndex` and reuse it.
    """
    return OutlineIndex(outlines, max_distance, **index_options).nearest(points)


def approximate_geocode(
    points: DataFrame, outlines: DataFrame, max_distance: float, error_m: float
) -> DataFrame:
    """Match each point to an outline at most ``error_m`` farther than the true nearest.

    This is much cheaper than the exact join for detailed outlines and large numbers of points.
    """
    # The index is only queried for distinct pixels, so a coarser, cheaper grid is sufficient.
    cell_degrees = 1.5 * default_cell_degrees(points.sparkSession)
    index = OutlineIndex(
        outlines, max_distance, LookupMode.NEAREST_NAME, cell_degrees=cell_degrees
    )
    return find_nearest_by_pixel(points, index, error_m)


def with_default_country(df: DataFrame) -> DataFrame:
    """Replace a null or empty country with ``Unknown``, leaving the continent unchanged."""
    return df.withColumn(
        "country", expr(f"IF(country != '', country, '{UNKNOWN_COUNTRY}')")
    )


def ingest_index(outlines: DataFrame, detailed: bool = False) -> OutlineIndex:
    """Build the spatial index for :func:`tag_countries` using the ingest search limit.

    Set ``detailed`` to use a finer grid when edges span tens rather than hundreds of kilometres.
    """
    cell_degrees = default_cell_degrees(outlines.sparkSession)
    if detailed:
        cell_degrees = max(cell_degrees / 2, MIN_CELL_DEGREES)
    return OutlineIndex(
        outlines,
        INGEST_MAX_DISTANCE_M,
        LookupMode.NEAREST_NAME,
        cell_degrees=cell_degrees,
    )


def tag_countries(
    events: DataFrame, index: OutlineIndex, only: str = "true"
) -> DataFrame:
    """Set ``country`` and ``continent`` in the fact table's format, and add ``is_matched``.

    Events that fail the SQL predicate ``only`` skip the geometry computation and remain unmatched.
    """
    geocoded_df = index.nearest(events, only).withColumn(
        "is_matched", col("zone_id").isNotNull()
    )
    return with_default_country(geocoded_df).drop("zone_id", "distance_m")


def select_delivery_points(deliveries: DataFrame) -> DataFrame:
    """Select ``delivery_id, lon, lat`` for deliveries with coordinates, even if incomplete."""
    flattened_df = flatten_features(deliveries, "delivery_id")
    return flattened_df.select("delivery_id", "lon", "lat").filter(
        "lon IS NOT NULL AND lat IS NOT NULL"
    )


def with_mercator(points: DataFrame) -> DataFrame:
    """Add Web Mercator coordinates ``x`` and ``y`` in metres, with millimetre precision."""
    projection_exprs = {"x": geo.mercator_x("lon"), "y": geo.mercator_y("lat")}
    return points.withColumns(
        {name: geo.to_millimetres(sql) for name, sql in projection_exprs.items()}
    )


def retag_history(
    warehouse: Warehouse, index: OutlineIndex, events: DataFrame | None = None
) -> DataFrame:
    """Re-geocode ``events`` (by default the fact table's rows) and overwrite the fact table.

    Returns the event count for each transition from an old to a new (country, continent) pair.
    """
    warehouse.facts.recover()
    events = warehouse.facts.read() if events is None else events
    renamed_df = events.withColumnsRenamed(
        {"country": "old_country", "continent": "old_continent"}
    )
    geocoded_df = tag_countries(geo.with_coordinates(renamed_df), index)
    is_unchanged = "old_country <=> new_country AND old_continent <=> new_continent"
    with warehouse.stage(geocoded_df) as (staged_df, _):
        transitions = (
            staged_df.withColumnsRenamed(
                {"country": "new_country", "continent": "new_continent"}
            )
            .groupBy("old_country", "old_continent", "new_country", "new_continent")
            .agg(count("*").alias("earthquake_count"))
            .withColumn("changed", ~expr(is_unchanged))
        )
        report, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.report("country_moves", transitions),
            lambda: warehouse.facts.rewrite(staged_df.drop("repeat_digest")),
        )
    return report.rows


def summarize_unknown_by_nearest_outline(
    events: DataFrame, outlines: DataFrame
) -> DataFrame:
    """Aggregate counts and distances of events without a country by their nearest outline.

    This shows how many events each country would gain from a larger search limit.
    """
    points = geo.filter_valid_positions(
        events.filter(f"country IS NULL OR country = '{UNKNOWN_COUNTRY}'")
    )
    # Use a coarser grid, since this index also covers the oceans and is queried for few points.
    cell_degrees = 2 * default_cell_degrees(events.sparkSession)
    return (
        reverse_geocode(
            points.select("lon", "lat"), outlines, math.inf, cell_degrees=cell_degrees
        )
        .groupBy("zone_id", "country", "continent")
        .agg(
            expr("count(zone_id) AS earthquake_count"),
            expr(
                f"count_if(distance_m > {INGEST_MAX_DISTANCE_M}) AS beyond_limit_count"
            ),
            geo.to_millimetres("min(distance_m)").alias("min_distance_m"),
            geo.to_millimetres("max(distance_m)").alias("max_distance_m"),
        )
        .filter("earthquake_count > 0")
    )


def exposure(events: DataFrame, outlines: DataFrame) -> DataFrame:
    """Count the events inside, near and within range of each outline.

    An earthquake near a border affects both sides, so an event counts for every outline in range.
    """
    index = OutlineIndex(outlines, INGEST_MAX_DISTANCE_M, LookupMode.ALL_IN_RANGE)
    counts_df = (
        index.matches(
            geo.filter_valid_positions(events).select("lon", "lat", "magnitude")
        )
        .groupBy("zone_id")
        .agg(
            expr(f"count_if(distance_m <= {TIE_TOLERANCE_M}d) AS inside_count"),
            expr(f"count_if(distance_m <= {DEFAULT_MAX_DISTANCE_M}) AS near_count"),
            expr("count(*) AS in_range_count"),
            expr("max(magnitude) AS max_magnitude"),
        )
    )
    zones_df = outlines.select("zone_id", "country", "continent")
    return zones_df.join(counts_df, "zone_id", "left").fillna(
        0, counts_df.columns[1:-1]
    )
