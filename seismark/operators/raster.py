"""Approximate spatial join using a precomputed raster lookup table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seismark.functions import geo
from seismark.operators.materialize import prepare_join_side
from seismark.operators.outline_index import OutlineIndex
from seismark.session import parallelism

_OUTLINE_COLUMNS = ("zone_id", "country", "continent")


def find_nearest_by_pixel(
    points: DataFrame, index: OutlineIndex, error_m: float
) -> DataFrame:
    """Match each point to the outline nearest to the centre of its pixel.

    Pixels are squares in the Mercator plane, sized so that every point is within ``error_m / 2`` of
    its pixel's centre. The matched outline is therefore at most ``error_m`` farther than the true
    nearest, and the search limit is accurate to within ``error_m / 2``.

    Distances are computed once per occupied pixel, so the geometry cost depends on the number of
    distinct pixels rather than points. Results are packed into 8x8 bitmask tiles, leaving only a
    hash lookup and a bit test per point.
    """
    pixel_size = f"{0.999 * error_m / math.sqrt(2)!r}d"
    binned_df = points.selectExpr(
        "*",
        f"try_cast(floor({geo.mercator_x('lon')} / {pixel_size}) AS int) AS _column",
        f"try_cast(floor({geo.mercator_y('lat')} / {pixel_size}) AS int) AS _row",
    )
    pixels = binned_df.select("_column", "_row").distinct()
    centres = pixels.repartition(
        parallelism(points.sparkSession), "_column", "_row"
    ).selectExpr(
        "*",
        f"degrees((_column + 0.5d) * {pixel_size} / {geo.MERCATOR_RADIUS_M}d) AS lon",
        f"{geo.mercator_latitude(f'(_row + 0.5d) * {pixel_size}')} AS lat",
    )
    bit_index = "(_column & 7) * 8 + (_row & 7)"
    tiles = (
        index.nearest(centres)
        .filter("zone_id IS NOT NULL")
        .groupBy(
            expr("_column >> 3 AS _tile_x"),
            expr("_row >> 3 AS _tile_y"),
            *_OUTLINE_COLUMNS,
        )
        .agg(expr(f"bit_or(shiftleft(1L, {bit_index})) AS _pixels"))
    )
    raster = prepare_join_side(
        tiles, expr("80 + octet_length(concat_ws('', country, continent))")
    )
    join_condition = f"_tile_x = _column >> 3 AND _tile_y = _row >> 3 AND bit_get(_pixels, {bit_index}) = 1"
    point_columns = [
        column for column in points.columns if column not in _OUTLINE_COLUMNS
    ]
    return (
        binned_df.drop(*_OUTLINE_COLUMNS)
        .join(raster, expr(join_condition), "left")
        .select(*point_columns, *_OUTLINE_COLUMNS)
    )
