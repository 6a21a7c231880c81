"""Geospatial helpers for WKT points, Web Mercator and unit-sphere coordinates.

Projections return SQL strings rather than columns so they can be composed into larger expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    equal_null,
    expr,
    inline_outer,
    isnotnull,
    lit,
    regexp_replace,
    rlike,
    struct,
    when,
)

MERCATOR_RADIUS_M = 6_378_137.0
EARTH_RADIUS_M = 6_371_000.0

# The poles project to infinity, so latitudes are clamped to this value first.
MAX_LATITUDE = 89.999999

# With this character set, a cast to double succeeds only for valid decimal numbers.
_WKT_POINT = r"\APOINT\([-+.0-9eE]+ [-+.0-9eE]+\)\z"


def is_valid_lon_lat(lon: Column | str, lat: Column | str) -> Column:
    """Check that longitude is in [-180, 180] and latitude is in [-90, 90]."""
    return (F.abs(lon) <= 180) & (F.abs(lat) <= 90)


def wkt_point(lon: Column | str, lat: Column | str) -> Column:
    """Format two doubles as ``POINT(lon lat)``, without exponents or trailing zeros."""
    return concat(
        lit("POINT("), _format_decimal(lon), lit(" "), _format_decimal(lat), lit(")")
    )


def is_valid_position(position: str = "position") -> Column:
    """Check for an exact ``POINT(lon lat)`` string with valid coordinates; null for null input."""
    is_valid = _is_wkt_point(position) & is_valid_lon_lat(*_parse_coordinates(position))
    return when(isnotnull(position), equal_null(is_valid, lit(True)))


def with_coordinates(events: DataFrame) -> DataFrame:
    """Add ``lon`` and ``lat`` parsed from ``position``, or null where it is invalid.

    Rows from the stored fact table already have both columns and are not parsed again.
    """
    if _has_coordinates(events):
        return events
    is_valid = is_valid_lon_lat("lon", "lat")
    return _parsed(events).withColumns(
        {c: when(is_valid, col(c)) for c in ("lon", "lat")}
    )


def filter_valid_positions(events: DataFrame) -> DataFrame:
    """Return the events with a valid ``position``, including ``lon`` and ``lat`` columns."""
    return (events if _has_coordinates(events) else _parsed(events)).filter(
        is_valid_lon_lat("lon", "lat")
    )


def grid_cell(degrees: int) -> list[Column]:
    """Floor ``lon`` and ``lat`` to multiples of ``degrees``, as ``cell_lon`` and ``cell_lat``."""
    return [
        expr(f"int(floor({axis} / {degrees}) * {degrees}) AS cell_{axis}")
        for axis in ("lon", "lat")
    ]


def mercator_x(lon: str) -> str:
    """Return SQL for the EPSG:3857 easting in metres. Longitudes are not wrapped."""
    return f"(radians({lon}) * {MERCATOR_RADIUS_M}d)"


def mercator_y(lat: str) -> str:
    """Return SQL for the EPSG:3857 northing in metres, finite at the poles."""
    # Spark's asinh loses precision on large negative values, so use abs(lat) and restore the sign.
    abs_y = f"asinh(tan(radians(least(abs({lat}), {MAX_LATITUDE}d))))"
    return f"(signum({lat}) * {abs_y} * {MERCATOR_RADIUS_M}d)"


def mercator_latitude(y: str) -> str:
    """Return SQL for the latitude of an EPSG:3857 northing."""
    return f"degrees(atan(sinh(({y}) / {MERCATOR_RADIUS_M}d)))"


def unit_vector(lon: str, lat: str, prefix: str = "") -> list[str]:
    """Return SQL for unit-sphere ``x, y, z``, continuous across the antimeridian and poles."""
    return [
        f"cos(radians({lat})) * cos(radians({lon})) AS {prefix}x",
        f"cos(radians({lat})) * sin(radians({lon})) AS {prefix}y",
        f"sin(radians({lat})) AS {prefix}z",
    ]


def to_millimetres(metres: str) -> Column:
    """Round a SQL expression in metres to the nearest millimetre."""
    # `round` would convert every value to a decimal. Adding zero normalises -0.0 to 0.0.
    return expr(f"rint({metres} * 1000) / 1000 + 0d")


def chord(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length on the unit sphere."""
    return 2 * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)


def _has_coordinates(events: DataFrame) -> bool:
    return {"lon", "lat"} <= set(events.columns)


def _parsed(events: DataFrame) -> DataFrame:
    # Emit the coordinates from a generator so that downstream filters do not each re-parse them.
    lon, lat = _parse_coordinates("position")
    point = when(
        _is_wkt_point("position"), array(struct(lon.alias("lon"), lat.alias("lat")))
    )
    return events.select("*", inline_outer(point))


def _is_wkt_point(position: str) -> Column:
    return rlike(position, lit(_WKT_POINT))


def _parse_coordinates(position: str) -> tuple[Column, Column]:
    lon = f"substring(substring_index({position}, ' ', 1), 7)"
    lat = f"substring_index(substring_index({position}, ' ', -1), ')', 1)"
    return expr(f"try_cast({lon} AS double)"), expr(f"try_cast({lat} AS double)")


def _format_decimal(number: Column | str) -> Column:
    number = col(number) if isinstance(number, str) else number
    formatted = coalesce(
        number.try_cast("decimal(38, 30)").cast("string"), number.cast("string")
    )
    return regexp_replace(formatted, r"\.0+$|(\.\d*[1-9])0+$", "$1")
