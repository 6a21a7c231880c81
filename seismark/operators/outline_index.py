"""An exact spatial join of points to outlines, planned as an equi-join on grid cells.

Spark splits the outlines into edges and collects, for every cell of a longitude-latitude grid,
only the geometry that a point in that cell must be tested against:

* For *containment*, the cell's initial inside/outside state, and the edges that pass through the
  cell and can therefore flip that state.
* For *distance*, the edges that are within the search distance of the cell and are not dominated
  by another edge throughout the cell.

Each point is then joined to its own cell. Points are never replicated, nor are they shuffled as
long as the index fits the broadcast threshold, so spatial skew adds no cost. Most cells have a
precomputed result (``_settled``) that applies to all their points, and store no geometry.
"""

from __future__ import annotations

import math
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import expr

from seismark.functions import geo
from seismark.operators.materialize import prepare_join_side
from seismark.operators.metrics import (
    MARGIN_M,
    TIE_TOLERANCE_M,
    MercatorPlane,
    DistanceMetric,
)
from seismark.session import parallelism

# At this size an index of all countries takes 30 to 70 MB; at half, it is too large to broadcast.
MIN_CELL_DEGREES = 0.5

_OUTLINE_COLUMNS = ("zone_id", "country", "continent")

# Cell ID = column * _MAX_GRID_ROWS + row. A single key sorts faster than two.
_MAX_GRID_ROWS = 1 << 20

# A long-range search starts on cells of at most this size and splits them by this factor per axis.
_MAX_CELL_DEGREES = 64
_SPLIT_FACTOR = 4

# Ray casting: a point is inside if a southward ray crosses an odd number of edges. The first term
# is that test for an edge in the cell. Edges south of the cell's row are not stored: along any
# chain of them, crossings cancel except at the two endpoints, where the ring enters the row. An
# endpoint counts if it lies east of the point. The second term tests this for an edge in the cell,
# and `covered` holds the precomputed parity for the edges east of the cell.
_IS_INSIDE_SQL = """aggregate(s.crossings, s.covered, (inside, e) -> inside != (
    (((e.a_lon > lon) != (e.b_lon > lon)) AND _north > e.a_north + (lon - e.a_lon) * e.slope)
    != (e.enters_row AND e.a_lon > lon)))"""

_IS_ON_EDGE_SQL = """exists(s.crossings, e -> (e.a_lon - lon) * (e.b_lon - lon) <= 0
    AND coalesce(abs(e.a_north + (lon - e.a_lon) * e.slope - _north) < 1e-6, false))"""


class LookupMode(Enum):
    """The lookup an index must support. Simpler modes let more cells be precomputed."""

    NEAREST_NAME = auto()
    NEAREST_DISTANCE = auto()
    ALL_IN_RANGE = auto()


def default_cell_degrees(spark: SparkSession) -> float:
    """Return a cell size that keeps build time roughly constant: finer on larger clusters."""
    return min(
        max(round(math.sqrt(32 / parallelism(spark)) * 4) / 4, MIN_CELL_DEGREES), 2.0
    )


class OutlineIndex:
    """A spatial index of outlines, reusable across any number of batches or streams of points.

    Args:
        outlines: ``zone_id, country, continent, geometry``. Holes count as outside; null and empty
            geometries match nothing.
        max_distance: The search distance in the metric's metres, or ``math.inf``. With the
            great-circle metric, or a distance wider than the world, point longitudes must lie
            within [-180, 180].
        mode: The kind of lookup that the index must support.
        metric: The distance metric. Containment is always evaluated in the Mercator plane.
        cell_degrees: The grid's cell size. Smaller cells make the index larger and lookups
            cheaper; results do not depend on it.
    """

    def __init__(
        self,
        outlines: DataFrame,
        max_distance: float,
        mode: LookupMode = LookupMode.NEAREST_DISTANCE,
        metric: DistanceMetric | None = None,
        cell_degrees: float | None = None,
    ) -> None:
        self._limit = float(max_distance)
        self._degrees = float(
            cell_degrees or default_cell_degrees(outlines.sparkSession)
        )
        if not self._limit >= 0 or not self._degrees > 180 / _MAX_GRID_ROWS:
            raise ValueError(
                "max_distance must not be negative, nor cell_degrees near zero"
            )
        self._answer = mode
        self._metric = metric or MercatorPlane()
        # A point on a planar edge may lie far from the great-circle arc, so it needs its own test.
        self._inside = (
            f"{_IS_INSIDE_SQL} OR {_IS_ON_EDGE_SQL}"
            if self._metric.curved
            else _IS_INSIDE_SQL
        )
        self._to_edges = (
            f"array_min(transform(s.edges, e -> {self._metric.distance('e')}))"
        )
        self._cells = prepare_join_side(
            self._build(_extract_edges(outlines)), self._cell_bytes()
        )

    def nearest(self, points: DataFrame, condition: str = "true") -> DataFrame:
        """Left-join points with ``lon`` and ``lat`` to their nearest outline in range.

        Adds or replaces ``zone_id``, ``country``, ``continent`` and, except in ``NEAREST_NAME``
        mode, ``distance_m``, which is 0 inside an outline. Ties within a millimetre of the minimum
        distance are broken by the lowest ``zone_id``, so there is exactly one row per point. Points
        that fail the SQL ``condition`` skip the lookup and pass through unmatched.
        """
        tie_flags = f"transform(_distances, d -> d <= _least + {TIE_TOLERANCE_M}d)"
        best_match = _match_struct_sql(
            f"_outlines[int(array_position({tie_flags}, true)) - 1]", "_least"
        )
        # If an outline contains the point, only measure the others that could win the tiebreak.
        is_candidate = "_host IS NULL OR (s.zone_id < _host AND s.touches)"
        computed_match = _let_binding_sql(
            f"IF(_least <= double('{self._limit}'), {best_match}, NULL)",
            _host=f"array_min(transform(_shapes, s -> IF({self._inside}, s.zone_id, NULL)))",
            _distances=f"""transform(_shapes, s -> CASE WHEN s.zone_id = _host THEN 0d
                WHEN {is_candidate} THEN {self._to_edges} END)""",
            _least="array_min(_distances)",
        )
        match_sql = f"""CASE WHEN _settled THEN {_match_struct_sql("_outlines[0]", "0d")}
            WHEN NOT _settled THEN {computed_match} END"""
        point_columns = _passthrough_columns(points)
        distance_columns = (
            [] if self._answer is LookupMode.NEAREST_NAME else ["_metres AS distance_m"]
        )
        # The generator stops a downstream filter from being pushed down and recomputing the match.
        return (
            self._look_up(points, "left", condition)
            .selectExpr(*point_columns, f"array({match_sql}) AS _found")
            .selectExpr(*point_columns, "inline_outer(_found)")
            .selectExpr(*point_columns, "_outline.*", *distance_columns)
        )

    def matches(self, points: DataFrame) -> DataFrame:
        """Inner-join points to every outline in range, with the same columns as `nearest`."""
        if self._answer is not LookupMode.ALL_IN_RANGE:
            raise ValueError(
                "Build the index with Answer.ALL_IN_RANGE to list all matches"
            )
        distances = f"transform(_shapes, s -> IF({self._inside}, 0d, {self._to_edges}))"
        exploded_distances = (
            f"posexplode(IF(_settled, array(0d), {distances})) AS (_place, distance_m)"
        )
        point_columns = _passthrough_columns(points)
        return (
            self._look_up(points, "inner")
            .selectExpr(*point_columns, "_outlines", exploded_distances)
            .filter(f"distance_m <= double('{self._limit}')")
            .selectExpr(
                *point_columns,
                *(f"_outlines[_place].{c} AS {c}" for c in _OUTLINE_COLUMNS),
                "distance_m",
            )
        )

    def _look_up(
        self, points: DataFrame, how: str, condition: str = "true"
    ) -> DataFrame:
        cell_id = _cell(
            _grid_column_sql("lon", self._degrees), _grid_row_sql("lat", self._degrees)
        )
        keyed = points.selectExpr(
            "*", f"IF(lat IS NOT NULL AND ({condition}), {cell_id}, NULL) AS _cell"
        )
        return keyed.join(self._cells, "_cell", how).selectExpr(
            "*", f"{geo.mercator_y('lat')} AS _north", *self._metric.point("lon", "lat")
        )

    def _build(self, edges: DataFrame) -> DataFrame:
        """Build one row per cell, with its outlines' names and shapes sorted by ``zone_id``."""
        entries = self._distance_entries(edges).unionByName(
            _build_containment_entries(edges, self._degrees), allowMissingColumns=True
        )
        covered = "count_if(east_of_cell) % 2 = 1"
        contains_cell = f"{covered} AND count(crossing) = 0"
        touches = f"count(crossing) + count_if(edge IS NOT NULL AND at_least <= {MARGIN_M}d) > 0"
        always_in_range = (
            f"edge IS NOT NULL AND at_most <= double('{self._limit - MARGIN_M}')"
        )
        shape = f"""struct(zone_id, {covered} AS covered, {touches} AS touches,
            collect_list(crossing) AS crossings,
            IF({contains_cell}, array(), collect_list(edge)) AS edges)"""
        outline = f"struct({', '.join(_OUTLINE_COLUMNS)})"
        per_outline = (
            self._prune(entries, self._degrees)
            .groupBy("_cell", *_OUTLINE_COLUMNS)
            .agg(
                expr(f"{contains_cell} AS fills"),
                expr(f"count_if({always_in_range}) > 0 AS always_in_range"),
                expr(f"struct({outline} AS outline, {shape} AS shape) AS entry"),
            )
        )

        cell_entries = "collect_list(entry)"
        always_matches = "fills"
        if self._answer is not LookupMode.ALL_IN_RANGE:
            # If one outline contains the cell, another can be nearest only by tying at distance 0.
            intersecting = (
                f"filter({cell_entries}, e -> e.shape.covered OR e.shape.touches)"
            )
            cell_entries = f"IF(bool_or(fills), {intersecting}, {cell_entries})"
        if self._answer is LookupMode.NEAREST_NAME:
            always_matches += " OR always_in_range"
        cells = per_outline.groupBy("_cell").agg(
            expr(f"sort_array({cell_entries}) AS entries"),
            expr(f"bool_or({always_matches}) AS certain"),
        )
        return cells.selectExpr(
            "_cell",
            "certain AND size(entries) = 1 AS _settled",
            "entries.outline AS _outlines",
            "IF(_settled, NULL, entries.shape) AS _shapes",
        )

    def _cell_bytes(self) -> Column:
        name_bytes = (
            "octet_length(concat_ws('', _outlines.country, _outlines.continent))"
        )
        shape_bytes = (
            f"96 + 56 * size(s.crossings) + {self._metric.edge_bytes} * size(s.edges)"
        )
        total_shape_bytes = f"IF(_settled, 0, aggregate(_shapes, 0L, (total, s) -> total + {shape_bytes}))"
        return expr(f"56 + 56 * size(_outlines) + {name_bytes} + {total_shape_bytes}")

    def _distance_entries(self, edges: DataFrame) -> DataFrame:
        """Pair each edge with the cells that may be within the search distance of it.

        If the search distance spans many cells, pairs are first generated on a coarse grid, and
        only the edges that remain after pruning a cell are propagated to its child cells.
        """
        degrees = self._degrees
        search_degrees = min(
            math.degrees(self._limit / geo.MERCATOR_RADIUS_M), _MAX_CELL_DEGREES
        )
        while degrees * _SPLIT_FACTOR <= search_degrees:
            degrees *= _SPLIT_FACTOR
        pairs = _explode_to_cells(
            self._metric.with_reach(edges, self._limit),
            f"sequence({_grid_column_sql('west', degrees)}, {_grid_column_sql('east', degrees)})",
            f"sequence({_grid_row_sql('south', degrees)}, {_grid_row_sql('north', degrees)})",
        )
        while degrees > self._degrees:
            candidates = self._prune(pairs, degrees)
            degrees /= _SPLIT_FACTOR
            last_row = f"least((cell_row + 1) * {_SPLIT_FACTOR} - 1, {_grid_row_sql('90', degrees)})"
            pairs = _explode_to_cells(
                candidates,
                f"sequence(cell_column * {_SPLIT_FACTOR}, (cell_column + 1) * {_SPLIT_FACTOR} - 1)",
                f"sequence(cell_row * {_SPLIT_FACTOR}, {last_row})",
            )
        return pairs

    def _prune(self, entries: DataFrame, degrees: float) -> DataFrame:
        """Drop edges that are out of a cell's range or fully dominated by its closest edge."""
        partition_columns = (
            ["_cell", "zone_id"]
            if self._answer is LookupMode.ALL_IN_RANGE
            else ["_cell"]
        )
        closest_approach = expr("min(IF(edge IS NULL, NULL, approach))").over(
            Window.partitionBy(*partition_columns)
        )
        in_range = f"at_least <= double('{self._limit + MARGIN_M}')"
        return (
            entries.repartition(parallelism(entries.sparkSession), "_cell")
            .selectExpr(
                "*",
                f"pmod(_cell, {_MAX_GRID_ROWS}) AS cell_row",
                f"floor(_cell / {_MAX_GRID_ROWS}) AS cell_column",
            )
            .selectExpr(
                "*",
                *self._metric.cell_bounds(
                    f"cell_column * {degrees}d - 180",
                    f"cell_row * {degrees}d - 90",
                    degrees,
                ),
            )
            .withColumn("rival", closest_approach)
            .filter(
                f"edge IS NULL OR ({in_range} AND ({self._metric.can_be_nearest()}))"
            )
        )


def _let_binding_sql(body: str, **bindings: str) -> str:
    """Return SQL that evaluates each binding once, in order, for ``body`` to reference by name."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def _match_struct_sql(outline: str, metres: str) -> str:
    return f"named_struct('_outline', {outline}, '_metres', {metres})"


def _passthrough_columns(points: DataFrame) -> list[str]:
    return [
        f"`{column}`"
        for column in points.columns
        if column not in (*_OUTLINE_COLUMNS, "distance_m")
    ]


def _extract_edges(outlines: DataFrame) -> DataFrame:
    """Explode outlines into one row per edge, from southern endpoint ``a`` to ``b``.

    The edges are repartitioned to distribute them across the cluster.
    """
    next_vertices = "concat(slice(ring, 2, array_size(ring)), slice(ring, 1, 1))"
    return (
        outlines.selectExpr(*_OUTLINE_COLUMNS, "explode_outer(geometry) AS polygon")
        .selectExpr(*_OUTLINE_COLUMNS, "explode_outer(polygon) AS ring")
        .selectExpr("*", "get(array_min(ring), 0) AS ring_west")
        .selectExpr(
            *_OUTLINE_COLUMNS,
            "ring_west",
            f"inline(arrays_zip(ring, {next_vertices})) AS (p, q)",
        )
        .repartition(parallelism(outlines.sparkSession), "p")
        .selectExpr(
            *_OUTLINE_COLUMNS,
            "ring_west",
            "IF(p[1] <= q[1], p[0], q[0]) AS a_lon",
            "IF(p[1] <= q[1], q[0], p[0]) AS b_lon",
            "least(p[1], q[1]) AS a_lat",
            "greatest(p[1], q[1]) AS b_lat",
            f"{geo.mercator_y('a_lat')} AS a_north",
            f"{geo.mercator_y('b_lat')} AS b_north",
        )
    )


def _explode_to_cells(edges: DataFrame, grid_columns: str, grid_rows: str) -> DataFrame:
    return (
        edges.selectExpr(
            *_OUTLINE_COLUMNS,
            "edge",
            f"{grid_columns} AS xs",
            f"explode({grid_rows}) AS y",
        )
        .selectExpr("*", "explode_outer(xs) AS x")
        .selectExpr(*_OUTLINE_COLUMNS, "edge", f"{_cell('x', 'y')} AS _cell")
    )


def _build_containment_entries(edges: DataFrame, degrees: float) -> DataFrame:
    """Emit each edge as a ``crossing`` for every cell in its bounding box.

    In each grid row that the edge enters from the south, the cells to its west get only an
    ``east_of_cell`` flag. Cells west of the whole ring are skipped: they would get an even number
    of flags, which leaves the parity unchanged.
    """
    grid_rows = f"sequence({_grid_row_sql('a_lat', degrees)}, {_grid_row_sql('b_lat', degrees)})"
    start_column = (
        f"IF(rows_up > 0, {_grid_column_sql('ring_west', degrees)}, first_column)"
    )
    grid_columns = f"sequence({start_column}, {_grid_column_sql('greatest(a_lon, b_lon)', degrees)})"
    crossing = """struct(a_lon, b_lon, a_north,
        try_divide(b_north - a_north, b_lon - a_lon) AS slope, rows_up > 0 AS enters_row)"""
    return (
        edges.selectExpr(
            "*",
            f"{_grid_column_sql('least(a_lon, b_lon)', degrees)} AS first_column",
            f"posexplode({grid_rows}) AS (rows_up, y)",
        )
        .selectExpr("*", f"explode({grid_columns}) AS x")
        .selectExpr(
            *_OUTLINE_COLUMNS,
            f"{_cell('x', 'y')} AS _cell",
            "x < first_column AS east_of_cell",
            f"IF(x < first_column, NULL, {crossing}) AS crossing",
        )
    )


def _cell(column: str, row: str) -> str:
    return f"{column} * {_MAX_GRID_ROWS}L + {row}"


def _grid_column_sql(lon: str, degrees: float) -> str:
    return f"try_cast(floor(({lon} + 180) / {degrees}d) AS int)"


def _grid_row_sql(lat: str, degrees: float) -> str:
    clamped = f"least(greatest({lat}, -{geo.MAX_LATITUDE}d), {geo.MAX_LATITUDE}d)"
    return f"int(floor(({clamped} + 90) / {degrees}d))"
