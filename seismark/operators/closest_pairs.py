"""Find the minimum time gap between nearby reports for each pair of ids from different groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr, struct

from seismark.functions import geo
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

# Side length of a site's cube, as a fraction of the search radius.
_SITE_SIDE = 0.25

_SITE_KEYS = ("id", "cube_x", "cube_y", "cube_z", "slice")
_PAIR_KEYS = ("first_id", "second_id")


def filter_near_other_groups(
    events: DataFrame, group_sql: str, metres: float, span: int
) -> DataFrame:
    """Drop events with no nearby event from another group, as defined by ``group_sql``.

    ``events`` must have ``lon``, ``lat`` and ``time``, and is scanned twice. This is a prefilter:
    it keeps every event with such a neighbour within ``metres`` and ``span`` microseconds, but may
    also keep false positives. Each event is shuffled once; only its group is replicated to the
    neighbouring buckets.
    """
    # No pairs are generated here, so buckets can be wide enough for most events to probe just one.
    neighbourhood = Neighbourhood(
        geo.chord(metres), span, span, spans_per_bucket=4, reaches_per_bucket=16
    )
    points = with_spacetime_coordinates(events)
    # The checkpoint gives the join its own shuffle, in which a skewed bucket can be split.
    shared_buckets = materialize(
        neighbourhood.probes(points)
        .groupBy("bucket")
        .agg(expr(f"min({group_sql}) < max({group_sql}) AS is_shared"))
        .filter("is_shared")
        .select("bucket")
    )
    candidates = neighbourhood.targets(points).join(
        shared_buckets.hint("merge"), "bucket", "left_semi"
    )
    return candidates.select(events.columns)


def least_gaps(
    reports: DataFrame, metres: float, span: int, unit: int = 1
) -> DataFrame:
    """Return the minimum ``gap``, in whole ``unit``s of ``t``, per ``first_id`` and ``second_id``.

    ``reports`` must have ``id``, its ``group``, and ``x, y, z, t``. Two reports match if they are
    at most ``metres`` and ``span`` apart and the first one's group sorts before the second's.

    An id's reports in one small cube and time slice are aggregated into a *site*: their bounding
    box and timestamps. If two bounding boxes are entirely within range of each other, their gap
    comes from adjacent entries in the merged, sorted timestamps. Reports are compared pairwise only
    for sites that are partly within range, and only if they could lower a gap. The cost is
    therefore linear even for an id with very many reports.
    """
    radius = geo.chord(metres)
    cube_columns = (
        f"floor({axis} / {_SITE_SIDE * radius!r}d) AS cube_{axis}" for axis in "xyz"
    )
    reports = reports.selectExpr(
        "*", *cube_columns, f"floor(t / {max(span, 1)}) AS slice"
    )
    reports = reports.select(struct(*_SITE_KEYS).alias("site"), "group", *"xyzt")
    sites = materialize(
        reports.groupBy("site", "group").agg(
            *(F.min(axis).alias(axis) for axis in "xyzt"),
            *(F.max(axis).alias(f"max_{axis}") for axis in "xyz"),
            collect_set("t").alias("times"),
        )
    )
    pairs, metrics = materialize_with_metrics(
        _find_candidate_site_pairs(sites, metres, span, unit),
        unsure=count_if(~col("sure")),
    )
    gaps = pairs.filter("sure").select(*_PAIR_KEYS, "gap")

    if metrics["unsure"]:
        confirmed_gaps = gaps.groupBy(*_PAIR_KEYS).agg(F.min("gap").alias("known"))
        unconfirmed_pairs = pairs.filter("NOT sure").join(
            confirmed_gaps, list(_PAIR_KEYS), "left"
        )
        unconfirmed_pairs, metrics = materialize_with_metrics(
            unconfirmed_pairs.filter("known IS NULL OR gap < known"), size=count("*")
        )
        if metrics["size"]:
            gaps = gaps.union(
                _match_report_pairs(reports, unconfirmed_pairs, metres, span, unit)
            )
    return gaps.groupBy(*_PAIR_KEYS).agg(F.min("gap").alias("gap"))


def _find_candidate_site_pairs(
    sites: DataFrame, metres: float, span: int, unit: int
) -> DataFrame:
    """Return candidate site pairs with their time gap: exact if ``sure``, else a lower bound."""
    neighbourhood = Neighbourhood(
        (1 + _SITE_SIDE) * geo.chord(metres), 2 * span, 2 * span, 2
    )
    targets = neighbourhood.targets(sites)

    # Joining to each bucket's distinct groups first prunes the many isolated sites, and avoids a
    # self-join of an earthquake swarm that only one group records.
    bucket_groups = targets.selectExpr("bucket", "group AS other").distinct()
    probes = (
        neighbourhood.probes(sites)
        .join(bucket_groups, "bucket")
        .filter("group < other")
    )

    min_deltas = (f"greatest(a.{c} - b.max_{c}, b.{c} - a.max_{c}, 0d)" for c in "xyz")
    max_deltas = (f"greatest(a.max_{c} - b.{c}, b.max_{c} - a.{c})" for c in "xyz")
    join_condition = f"a.bucket = b.bucket AND a.other = b.group AND {chord_within_distance_sql(min_deltas, metres)}"
    # The lowest bit of each merged timestamp encodes which site it came from.
    merged_times_sql = "sort_array(transform(a.times, t -> 2 * t) || transform(b.times, t -> 2 * t + 1))"
    gap_sql = """array_min(zip_with(merged, slice(merged, 2, size(merged)),
        (p, q) -> IF(((p ^ q) & 1) = 1, shiftright(q, 1) - shiftright(p, 1), NULL)))"""
    return (
        probes.alias("a")
        .join(targets.alias("b"), expr(join_condition))
        .selectExpr(
            "a.site AS first_site",
            "b.site AS second_site",
            f"{chord_within_distance_sql(max_deltas, metres)} AS sure",
            f"{merged_times_sql} AS merged",
        )
        .selectExpr("* EXCEPT (merged)", f"explode(array({gap_sql})) AS gap")
        .filter(f"gap <= {span}")
        .withColumn("gap", expr(f"gap div {unit}"))
        .selectExpr("*", "first_site.id AS first_id", "second_site.id AS second_id")
    )


def _match_report_pairs(
    reports: DataFrame, site_pairs: DataFrame, metres: float, span: int, unit: int
) -> DataFrame:
    """Return the time gap of every matching pair of reports in the given site pairs."""
    site_keys = site_pairs.selectExpr(
        "explode(array(first_site, second_site)) AS site"
    ).distinct()
    site_keys = prepare_join_side(
        site_keys, row_bytes=expr("octet_length(site.id) + 96")
    )
    reports = materialize(reports.join(site_keys, "site", "left_semi").distinct())
    join_condition = f"b.site = second_site AND abs(a.t - b.t) <= {span} AND {within_distance_sql('a', 'b', metres)}"
    return (
        site_pairs.join(reports.alias("a"), expr("a.site = first_site"))
        .join(reports.alias("b"), expr(join_condition))
        .selectExpr(*_PAIR_KEYS, f"abs(a.t - b.t) div {unit} AS gap")
    )
