"""Map layers: raw event points, plus aggregated and sampled layers for billions of events."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from seismark.functions import geo
from seismark.functions.severity import STRONG_MAGNITUDE, magnitude_bin
from seismark.operators.components import connected_components
from seismark.operators.materialize import materialize_with_metrics
from seismark.operators.sampling import stratified_sample


def select_event_points(events: DataFrame) -> DataFrame:
    """Select the coordinates and map marker attributes of each event with a valid position."""
    return geo.filter_valid_positions(events).select(
        "earthquake_id", "lon", "lat", "magnitude", "time"
    )


def build_tile_pyramid(events: DataFrame, max_zoom: int = 8) -> DataFrame:
    """Aggregate events per web map tile for every zoom level from 0 to ``max_zoom``.

    The tile origin is the north-west corner, and a point on an edge belongs to the tile east or
    south of it. Events are aggregated once at ``max_zoom``, then rolled up to the other levels.
    """
    tiles_per_axis = 2**max_zoom
    normalized_x = "(lon + 180) / 360"
    normalized_y = (
        f"0.5d - {geo.mercator_y('lat')} / {2 * math.pi * geo.MERCATOR_RADIUS_M!r}d"
    )
    x, y = (
        f"int(least(greatest(floor(({c}) * {tiles_per_axis}), 0), {tiles_per_axis - 1}))"
        for c in (normalized_x, normalized_y)
    )
    return (
        geo.filter_valid_positions(events)
        .groupBy(expr(f"{x} AS x"), expr(f"{y} AS y"))
        .agg(
            *map(
                expr,
                ("count(*) AS n", "sum(magnitude) AS total", "max(magnitude) AS top"),
            )
        )
        .selectExpr("*", f"explode(sequence(0, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            expr(f"shiftright(x, {max_zoom} - zoom) AS tile_x"),
            expr(f"shiftright(y, {max_zoom} - zoom) AS tile_y"),
        )
        .agg(
            expr("sum(n) AS earthquake_count"),
            expr("sum(total) / sum(n) AS avg_magnitude"),
            expr("max(top) AS max_magnitude"),
        )
    )


def find_busiest_cells(
    events: DataFrame, min_share: float = 0.005, cell_degrees: int = 5
) -> DataFrame:
    """Return the grid cells that contain at least ``min_share`` of all events.

    The grid has only a few thousand cells, so an exact count per task is smaller and faster than a
    frequency sketch would be.
    """
    cell_counts = (
        geo.filter_valid_positions(events).groupBy(*geo.grid_cell(cell_degrees)).count()
    )
    share = col("count") / cell_counts.agg(F.sum("count")).scalar()
    return cell_counts.filter(share >= min_share).withColumnRenamed(
        "count", "approx_count"
    )


def downsample_points(
    events: DataFrame, samples_per_cell: int = 20, cell_degrees: int = 5, seed: int = 0
) -> DataFrame:
    """Return all strong events plus a weighted sample of the other events in each grid cell."""
    points = select_event_points(events).select("*", *geo.grid_cell(cell_degrees))
    is_strong = col("magnitude") >= STRONG_MAGNITUDE
    cell_key = ("cell_lon", "cell_lat")
    sampled = stratified_sample(
        points.filter(~is_strong), cell_key, magnitude_bin(), samples_per_cell, seed
    )
    return points.filter(is_strong).withColumn("weight", lit(1.0)).unionByName(sampled)


def find_hotspots(
    events: DataFrame, cells_per_degree: int = 2, density_factor: int = 2
) -> DataFrame:
    """Find hotspots: connected components of dense grid cells that share an edge or a corner.

    Adjacency wraps around the antimeridian. A cell is dense if its event count is at least
    ``density_factor`` times the mean of the non-empty cells. Each hotspot is identified by its cell
    with the lowest x, then the lowest y.
    """
    width = 360 * cells_per_degree
    height = 180 * cells_per_degree
    x = f"least(floor((lon + 180) * {cells_per_degree}), {width - 1})"
    y = f"least(floor((lat + 90) * {cells_per_degree}), {height - 1})"
    cells, metrics = materialize_with_metrics(
        geo.filter_valid_positions(events)
        .groupBy(expr(f"{x} * {height} + {y} AS node"))
        .agg(count("*").alias("n"), F.max("magnitude").alias("top")),
        cells=count("*"),
        events=F.sum("n"),
    )
    dense_cells = cells.filter(
        f"n * {metrics['cells']} >= {density_factor * (metrics['events'] or 0)}"
    )

    # Checking only the northern and the three eastern neighbours finds each adjacent pair once.
    edges = (
        dense_cells.selectExpr(
            "node AS a", "stack(4, 0, 1, 1, -1, 1, 0, 1, 1) AS (east, north)"
        )
        .filter(f"a % {height} + north BETWEEN 0 AND {height - 1}")
        .selectExpr("a", f"(a + east * {height} + north) % {width * height} AS b")
        .join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(coalesce("component", "node").alias("zone"))
        .agg(
            expr(f"int(min(node) div {height}) AS cell_x"),
            expr(f"int(min(node) % {height}) AS cell_y"),
            expr("count(*) AS cell_count"),
            expr("sum(n) AS earthquake_count"),
            expr("max(top) AS max_magnitude"),
        )
        .drop("zone")
    )
