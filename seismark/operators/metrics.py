"""Planar and great-circle metrics for the distance from a point to an outline edge.

A metric supplies the SQL that :mod:`seismark.operators.outline_index` uses to build and probe its
grid. Within a list of expressions, later ones may reference aliases defined by earlier ones.
"""

from __future__ import annotations

import math
from typing import Protocol

from pyspark.sql import DataFrame

from seismark.functions import geo

# Distances within this tolerance of the minimum count as ties.
TIE_TOLERANCE_M = 0.001

# Safety margin for pruning, so that no edge is dropped because of ties or floating-point error.
MARGIN_M = 0.01


class DistanceMetric(Protocol):
    """Point-to-edge distance, with the bounds used to prune edges from a grid cell."""

    edge_bytes: int
    curved: bool

    def point(self, lon: str, lat: str) -> list[str]:
        """Return SQL for the point coordinate columns that :meth:`distance` reads."""

    def distance(self, edge: str) -> str:
        """Return SQL for the distance in metres from the point to an edge."""

    def with_reach(self, edges: DataFrame, max_distance: float) -> DataFrame:
        """Prepare edges that run from their southern endpoint ``a_lon, a_lat`` to ``b_lon, b_lat``.

        Adds the ``edge`` struct and a bounding box ``west, south, east, north`` that covers all
        points within ``max_distance`` of the edge.
        """

    def cell_bounds(self, west: str, south: str, degrees: float) -> list[str]:
        """Return SQL that bounds the distance to ``edge`` from a cell of the given corner and size.

        Defines ``at_least`` and ``at_most``, the lower and upper bounds over all points in the
        cell, and ``approach``, a struct that sorts by distance from a reference point in the cell.
        """

    def can_be_nearest(self) -> str:
        """Return a SQL predicate for whether ``edge`` may be nearest to some point in the cell.

        It is false only if the edge whose ``approach`` is ``rival`` is nearer throughout the cell.
        """


class MercatorPlane:
    """Distance in EPSG:3857 metres, with straight edges and no wrapping at the antimeridian.

    An edge is stored as its unit direction, its half length, and the coordinates of its midpoint
    parallel and perpendicular to that direction.
    """

    edge_bytes = 56
    curved = False

    def point(self, lon: str, lat: str) -> list[str]:
        return [f"{geo.mercator_x(lon)} AS _x", f"{geo.mercator_y(lat)} AS _y"]

    def distance(self, edge: str, x: str = "_x", y: str = "_y") -> str:
        along, across = _edge_offsets_sql(edge, x, y)
        return _norm_sql(f"greatest(abs({along}) - {edge}.half, 0d)", across)

    def with_reach(self, edges: DataFrame, max_distance: float) -> DataFrame:
        # The grid extends past the antimeridian as far as a match can, unless the search distance
        # spans the whole world.
        buffer_metres = f"double('{max_distance + 1}')"
        buffer_degrees = f"degrees({buffer_metres} / {geo.MERCATOR_RADIUS_M}d)"
        is_bounded = max_distance < 2 * math.pi * geo.MERCATOR_RADIUS_M
        return edges.selectExpr(
            "*",
            f"{geo.mercator_x('b_lon - a_lon')} AS dx",
            f"{geo.mercator_x('(a_lon + b_lon) / 2')} AS mid_x",
            "(a_north + b_north) / 2 AS mid_y",
            "cos(atan2(b_north - a_north, dx)) AS ux",
            "sin(atan2(b_north - a_north, dx)) AS uy",
            "named_struct('ux', ux, 'uy', uy, 'half', hypot(dx, b_north - a_north) / 2, "
            "'along', mid_x * ux + mid_y * uy, 'across', mid_y * ux - mid_x * uy) AS edge",
            (
                f"least(a_lon, b_lon) - {buffer_degrees} AS west"
                if is_bounded
                else "-180d AS west"
            ),
            (
                f"greatest(a_lon, b_lon) + {buffer_degrees} AS east"
                if is_bounded
                else "180d AS east"
            ),
            f"{geo.mercator_latitude(f'a_north - {buffer_metres}')} AS south",
            f"{geo.mercator_latitude(f'b_north + {buffer_metres}')} AS north",
        )

    def cell_bounds(self, west: str, south: str, degrees: float) -> list[str]:
        along, across = _edge_offsets_sql("edge", "(x0 + x1) / 2", "(y0 + y1) / 2")
        lower_bound, upper_bound = (
            _norm_sql(
                *(
                    f"greatest(gap_{axis} {sign} extent_{axis}, 0d)"
                    for axis in ("along", "across")
                )
            )
            for sign in "-+"
        )
        # Polar cells are very tall, so a reference point at the end nearer the equator prunes best.
        reference_y = "IF(y0 + y1 > 0, y0 + (x1 - x0) / 2, y1 - (x1 - x0) / 2)"
        reference_along, reference_across = _edge_offsets_sql(
            "edge", "(x0 + x1) / 2", reference_y
        )
        closest_along = (
            "(edge.along + least(greatest(seen_along, -edge.half), edge.half))"
        )
        distance = _norm_sql(
            "greatest(abs(seen_along) - edge.half, 0d)", reference_across
        )
        return [
            f"{geo.mercator_x(west)} AS x0",
            f"{geo.mercator_x(f'{west} + {degrees}d')} AS x1",
            f"{geo.mercator_y(south)} AS y0",
            f"{geo.mercator_y(f'{south} + {degrees}d')} AS y1",
            f"abs({along}) - edge.half AS gap_along",
            f"abs({across}) AS gap_across",
            "(abs(edge.ux) * (x1 - x0) + abs(edge.uy) * (y1 - y0)) / 2 AS extent_along",
            "(abs(edge.uy) * (x1 - x0) + abs(edge.ux) * (y1 - y0)) / 2 AS extent_across",
            f"{reference_along} AS seen_along",
            f"{lower_bound} AS at_least",
            f"{upper_bound} AS at_most",
            f"named_struct('distance', {distance}, 'x', {closest_along} * edge.ux - edge.across * edge.uy, "
            f"'y', {closest_along} * edge.uy + edge.across * edge.ux) AS approach",
        ]

    def can_be_nearest(self) -> str:
        # The region nearer to the `rival` point than to this edge is convex, so if it contains
        # all four corners, it contains the whole cell.
        return " OR ".join(
            f"{self.distance('edge', x, y)} "
            f"<= {_norm_sql(f'{x} - rival.x', f'{y} - rival.y')} + {MARGIN_M}d"
            for x in ("x0", "x1")
            for y in ("y0", "y1")
        )


class GreatCircle:
    """Great-circle distance in metres, with minor arcs as edges and wrapping at the antimeridian.

    An edge is stored as its two endpoints on the unit sphere, the normal of its plane, and the
    tangent at each endpoint, pointing along the arc.
    """

    edge_bytes = 136
    curved = True

    def point(self, lon: str, lat: str) -> list[str]:
        return geo.unit_vector(lon, lat, prefix="_")

    def distance(self, edge: str) -> str:
        endpoint_chords = (
            _norm_sql(*(f"_{axis} - {edge}.{endpoint}_{axis}" for axis in "xyz"))
            for endpoint in "ab"
        )
        return f"""{geo.EARTH_RADIUS_M}d * CASE
            WHEN {_dot_product_sql("_", f"{edge}.from_a_")} > 0 AND {_dot_product_sql("_", f"{edge}.from_b_")} > 0
            THEN asin(least(abs({_dot_product_sql("_", f"{edge}.normal_")}), 1d))
            ELSE 2 * asin(least({", ".join(endpoint_chords)}, 2d) / 2) END"""

    def with_reach(self, edges: DataFrame, max_distance: float) -> DataFrame:
        buffer_degrees = math.degrees(
            min((max_distance + 1) / geo.EARTH_RADIUS_M, math.pi)
        )
        arcs = edges.selectExpr(
            "*",
            *geo.unit_vector("a_lon", "a_lat", prefix="a_"),
            *geo.unit_vector("b_lon", "b_lat", prefix="b_"),
            *(f"b_{axis} - a_{axis} AS step_{axis}" for axis in "xyz"),
            *_cross_product_sql("a_", "step_", "pole_"),
            f"sqrt({_dot_product_sql('pole_', 'pole_')}) AS sine",
            # A zero-length edge has no plane, so the distance falls back to its endpoints.
            *(
                f"IF(sine < 1e-12, NULL, pole_{axis} / sine) AS normal_{axis}"
                for axis in "xyz"
            ),
            *_cross_product_sql("normal_", "a_", "from_a_"),
            *_cross_product_sql("b_", "normal_", "from_b_"),
            # Every point in range lies within this angle of each endpoint.
            f"degrees(2 * asin(sqrt(least({_dot_product_sql('step_', 'step_')}, 4d)) / 2)) + {buffer_degrees}d AS cap",
            "IF(abs(a_lat) + cap >= 89, NULL, "
            "degrees(asin(sin(radians(cap)) / cos(radians(a_lat))))) AS half_width",
        )
        # A buffer over a pole spans all longitudes; one across the antimeridian needs two boxes.
        lon_offsets = (
            "explode(IF(half_width IS NULL, array(0), array(-360, 0, 360))) AS turn"
        )
        fields = (
            f"{v}_{axis}"
            for v in ("a", "b", "normal", "from_a", "from_b")
            for axis in "xyz"
        )
        boxes = arcs.selectExpr("*", lon_offsets).selectExpr(
            "*",
            f"struct({', '.join(fields)}) AS edge",
            "greatest(a_lon + turn - half_width, -180d) AS west",
            "least(a_lon + turn + half_width, 180d) AS east",
            "b_lat - cap AS south",
            "a_lat + cap AS north",
        )
        return boxes.filter("west <= east")

    def cell_bounds(self, west: str, south: str, degrees: float) -> list[str]:
        radius = math.radians(degrees) / math.sqrt(2) * geo.EARTH_RADIUS_M
        return [
            *self.point(f"{west} + {degrees / 2}d", f"{south} + {degrees / 2}d"),
            f"{self.distance('edge')} AS from_centre",
            f"from_centre - {radius}d AS at_least",
            f"from_centre + {radius}d AS at_most",
            "named_struct('at_most', at_most) AS approach",
        ]

    def can_be_nearest(self) -> str:
        return f"at_least <= rival.at_most + {MARGIN_M}d"


def _edge_offsets_sql(edge: str, x: str, y: str) -> tuple[str, str]:
    """Return SQL for a planar point's parallel and perpendicular offsets from an edge midpoint."""
    return (
        f"{x} * {edge}.ux + {y} * {edge}.uy - {edge}.along",
        f"{y} * {edge}.ux - {x} * {edge}.uy - {edge}.across",
    )


def _norm_sql(*components: str) -> str:
    return f"sqrt({' + '.join(f'pow({component}, 2d)' for component in components)})"


# The vector helpers take column name prefixes, to which x, y and z are appended.


def _dot_product_sql(u: str, v: str) -> str:
    return " + ".join(f"{u}{axis} * {v}{axis}" for axis in "xyz")


def _cross_product_sql(u: str, v: str, result: str) -> list[str]:
    axes = ("xyz", "yzx", "zxy")
    return [f"{u}{j} * {v}{k} - {u}{k} * {v}{j} AS {result}{i}" for i, j, k in axes]
