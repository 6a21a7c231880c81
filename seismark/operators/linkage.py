"""Exact spatiotemporal single-linkage clustering that scales to dense swarms.

Enumerating all links would be quadratic in a swarm. Instead, space and time are divided into cells
small enough that all points in a cell are linked. Two cells are merged if *any* link connects them.

Even cell pairs outnumber the points as a catalogue gets denser, so most are never shuffled. Points
are sorted by tile and time, and each task clusters them in blocks of bounded size. This leaves the
unresolved (``_loose``) points: those on a tile or block boundary, and those in groups too dense to
compare within a block.

Their cells are paired with a join, and per-cell summaries resolve most pairs: either two
representative points are linked, or the bounding boxes are too far apart. The remaining pairs are
rechecked on progressively smaller boxes, down to individual locations.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, xxhash64
from pyspark.sql.types import NumericType, StringType

from seismark.functions import geo
from seismark.functions.utc import SECONDS_PER_DAY, MICROS_PER_SECOND
from seismark.operators.block_linkage import TILE_CUBES, link_blocks
from seismark.operators.components import connected_components
from seismark.operators.materialize import (
    prepare_join_side,
    materialize,
    materialize_with_metrics,
)
from seismark.operators.proximity import (
    Neighbourhood,
    chord_within_distance_sql,
    with_spacetime_coordinates,
    within_distance_sql,
)

# A box with at most this many points, or halved this many times, is split into distinct locations.
SMALL_BOX = 48
_MAX_HALVINGS = 30

# Maximum number of points that a task clusters at a time.
BLOCK_ROWS = 250_000

_TEN_MILLENNIA_SECONDS = 10_000 * 366 * SECONDS_PER_DAY


def cluster_points(
    points: DataFrame,
    metres: float,
    seconds: int,
    small_box_size: int = SMALL_BOX,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``chain``, a cluster ID shared by all directly or transitively linked points.

    Two points, given by ``lon``, ``lat`` and ``time``, are linked if they are at most ``metres``
    apart by great-circle distance and at most ``seconds`` apart in time.
    """
    side = 0.999 * geo.chord(metres) / math.sqrt(3)
    clustered = materialize(
        _cluster_within_blocks(
            points, metres, seconds, side, small_box_size, block_rows
        )
    )
    unresolved = _with_cells(clustered.filter("_loose"), side, seconds)
    members = materialize(unresolved.select("chain", "cell", "period", *"xyzt"))
    links = _find_cross_cluster_links(
        members, metres, seconds * MICROS_PER_SECOND, side, small_box_size
    )

    labels = connected_components(links).withColumnRenamed("node", "chain")
    labelled = clustered.join(
        prepare_join_side(labels, row_bytes=lit(64)), "chain", "left"
    )
    return labelled.selectExpr(*points.columns, "coalesce(component, chain) AS chain")


def _cluster_within_blocks(
    points: DataFrame,
    metres: float,
    seconds: int,
    side: float,
    small_box_size: int,
    block_rows: int,
) -> DataFrame:
    """Add the block-local cluster ID ``chain`` (one of the cluster's cell IDs) and ``_loose``."""
    partitioned = _with_cells(_partition_by_tile_and_time(points, side), side, seconds)
    schema = partitioned.selectExpr(
        *points.columns, "cell AS chain", "true AS _loose"
    ).schema
    limits = {
        "side": side,
        "chord": geo.chord(metres),
        "span": seconds * MICROS_PER_SECOND,
    }
    link_partition = partial(
        link_blocks, block_rows=block_rows, tries=small_box_size, **limits
    )
    return partitioned.select(*points.columns, "cell", *"xyzt").mapInArrow(
        link_partition, schema
    )


def _partition_by_tile_and_time(points: DataFrame, side: float) -> DataFrame:
    """Range-partition and sort points. Balancing may split a hot tile or even one timestamp."""
    tile_exprs = (
        f"floor((floor({axis} / {side!r}d) + {TILE_CUBES // 2}) / {TILE_CUBES})"
        for axis in "xyz"
    )
    salt_columns = (
        f.name
        for f in points.schema
        if isinstance(f.dataType, (NumericType, StringType))
    )
    return (
        with_spacetime_coordinates(points)
        .selectExpr(*points.columns, f"xxhash64({', '.join(tile_exprs)}) AS _tile")
        .repartitionByRange("_tile", "time", xxhash64(*salt_columns))
        .sortWithinPartitions("_tile", "time", "lon", "lat")
    )


def _find_cross_cluster_links(
    members: DataFrame, metres: float, span: int, side: float, small_box_size: int
) -> DataFrame:
    """Return enough edges ``a, b`` to connect clusters that share a cell or have linked members."""
    clusters_by_cell = members.groupBy("cell").agg(collect_set("chain").alias("chains"))
    links = clusters_by_cell.selectExpr(
        "array_min(chains) AS a", "explode(chains) AS b"
    )

    members = members.selectExpr("*", "cell AS parent", "cell AS box")
    pairs = _find_neighbouring_cells(
        _summarise_boxes(members), geo.chord(metres) + side
    )
    pairs = pairs.selectExpr("u.chain AS a", "v.chain AS b", "u", "v").filter("a != b")
    for halvings in count(1):
        classified, metrics = materialize_with_metrics(
            _classify_box_pairs(pairs, metres, span), open=expr("count_if(NOT linked)")
        )
        new_links = classified.filter("linked").select("a", "b")
        links = links.union(new_links)
        if not metrics["open"]:
            return links
        unresolved_pairs = classified.filter("NOT linked").join(
            new_links.distinct(), ["a", "b"], "left_anti"
        )
        side /= 2
        is_small_sql = (
            f"size <= {small_box_size}" if halvings <= _MAX_HALVINGS else "true"
        )
        members = _subdivide_boxes(members, unresolved_pairs, side, is_small_sql)
        boxes = _summarise_boxes(members)
        pairs = unresolved_pairs.select("a", "b", "u_box", "v_box")
        for endpoint in "uv":
            children = boxes.selectExpr(
                f"parent AS {endpoint}_box", f"summary AS {endpoint}"
            )
            pairs = pairs.join(children, f"{endpoint}_box")


def _with_cells(points: DataFrame, side: float, seconds: int) -> DataFrame:
    """Add ``x, y, z, t``, the time bucket ``period`` and the grid ``cell`` ID."""
    span = seconds * MICROS_PER_SECOND
    return with_spacetime_coordinates(points).selectExpr(
        "*",
        f"(t - pmod(t, {span})) div {span} AS period",
        f"{_cell_id_sql(side, seconds)} AS cell",
    )


def _cell_id_sql(side: float, seconds: int) -> str:
    """Return SQL that encodes a point's period and cube as a cell ID, as a bigint if it fits."""
    cubes_per_axis = 2 * math.ceil(1 / side) + 2
    fits_bigint = cubes_per_axis**3 * _TEN_MILLENNIA_SECONDS / seconds < 2**63
    cell_id = "period" if fits_bigint else "CAST(period AS decimal(38, 0))"
    for axis in "xyz":
        cell_id = f"({cell_id}) * {cubes_per_axis} + floor({axis} / {side!r}d)"
    return cell_id


def _summarise_boxes(members: DataFrame) -> DataFrame:
    """Aggregate each box to its lowest cluster ID, size, bounds, and earliest and latest points."""
    low, high = (
        ", ".join(f"{agg}({axis}) AS {axis}" for axis in "xyz")
        for agg in ("min", "max")
    )
    summary = f"""struct(cell, box, period, min(chain) AS chain, count(*) AS size,
        struct({low}) AS low, struct({high}) AS high,
        min(struct(t, x, y, z)) AS earliest, max(struct(t, x, y, z)) AS latest) AS summary"""
    return members.groupBy("cell", "parent", "box", "period").agg(expr(summary))


def _find_neighbouring_cells(cells: DataFrame, search_radius: float) -> DataFrame:
    """Return pairs ``u, v`` of nearby cells, with ``v`` in the same period as ``u`` or a later one.

    The grid geometry bounds the number of pairs.
    """
    corners = cells.selectExpr("summary", "summary.low.*", "period AS t")
    neighbourhood = Neighbourhood(search_radius, before=0, after=1, spans_per_bucket=3)
    probes = neighbourhood.probes(corners).selectExpr("bucket", "summary AS u")
    targets = neighbourhood.targets(corners).selectExpr("bucket", "summary AS v")
    # Cell IDs increase with the period.
    return probes.join(targets, "bucket").filter("u.cell < v.cell")


def _classify_box_pairs(pairs: DataFrame, metres: float, span: int) -> DataFrame:
    """Drop box pairs that cannot be linked, and flag those that are definitely ``linked``."""
    gaps = (
        f"greatest(u.low.{axis} - v.high.{axis}, v.low.{axis} - u.high.{axis}, 0d)"
        for axis in "xyz"
    )
    is_candidate = f"v.earliest.t - u.latest.t <= {span} AND {chord_within_distance_sql(gaps, metres)}"
    return pairs.filter(is_candidate).selectExpr(
        "a",
        "b",
        *(
            f"{endpoint}.{field} AS {endpoint}_{field}"
            for endpoint in "uv"
            for field in ("box", "size")
        ),
        f"{within_distance_sql('u.latest', 'v.earliest', metres)} AS linked",
    )


def _subdivide_boxes(
    members: DataFrame, unresolved_pairs: DataFrame, side: float, is_small_sql: str
) -> DataFrame:
    """Return the points of unresolved boxes, each reassigned to a smaller child box."""
    boxes = unresolved_pairs.selectExpr(
        "stack(2, u_box, u_size, v_box, v_size) AS (box, size)"
    )
    cube_indexes = ", ".join(f"floor({axis} / {side!r}d)" for axis in "xyz")
    child_key = (
        f"IF({is_small_sql}, concat_ws(',', x, y, z), concat_ws(',', {cube_indexes}))"
    )
    return materialize(
        members.join(prepare_join_side(boxes.distinct(), row_bytes=lit(128)), "box")
        .withColumn("parent", col("box"))
        .withColumn("box", expr(f"concat(period, ',', {child_key})"))
        .drop("size")
    )
