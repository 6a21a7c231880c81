"""Spatiotemporal proximity analysis: aftershocks, cross-network duplicates and event sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from seismark.functions import geo
from seismark.functions.severity import STRONG_MAGNITUDE
from seismark.functions.utc import SECONDS_PER_HOUR, MICROS_PER_SECOND
from seismark.operators.closest_pairs import least_gaps, filter_near_other_groups
from seismark.operators.followers import count_followers
from seismark.operators.linkage import cluster_points
from seismark.operators.materialize import materialize
from seismark.operators.proximity import with_spacetime_coordinates
from seismark.operators.ranking import select_one_per_key

_SHOCK = ("earthquake_id", "time", "position", "magnitude")


def count_aftershocks(
    events: DataFrame,
    min_magnitude: float = STRONG_MAGNITUDE,
    hours: int = 72,
    metres: float = 30_000,
) -> DataFrame:
    """Count the distinct weaker events following each mainshock within ``hours`` and ``metres``."""
    points = with_spacetime_coordinates(geo.filter_valid_positions(events)).select(
        *_SHOCK, *"xyzt"
    )
    strong_events = points.filter(col("magnitude") >= min_magnitude).distinct()
    # The generated ids are stable across retries because later stages read them from the checkpoint.
    mainshocks = materialize(
        strong_events.withColumn("shock", monotonically_increasing_id())
    )
    aftershock_counts = count_followers(
        mainshocks, points, metres, hours * SECONDS_PER_HOUR, min_magnitude
    )
    return mainshocks.join(aftershock_counts, "shock", "left").selectExpr(
        *_SHOCK,
        "coalesce(followers, 0) AS aftershock_count",
        "strongest AS max_aftershock_magnitude",
    )


def find_cross_network_duplicates(
    events: DataFrame, seconds: int = 10, metres: float = 30_000
) -> DataFrame:
    """Find id pairs from different networks that probably refer to the same earthquake.

    Each pair includes its minimum time gap. The first three characters of an id identify its network.
    """
    network = "left(earthquake_id, 3)"
    max_gap_micros = seconds * MICROS_PER_SECOND
    points = materialize(
        geo.filter_valid_positions(events).select("earthquake_id", "lon", "lat", "time")
    )
    candidates = with_spacetime_coordinates(
        filter_near_other_groups(points, network, metres, max_gap_micros)
    ).selectExpr("earthquake_id AS id", f"{network} AS group", *"xyzt")
    min_gaps = least_gaps(materialize(candidates), metres, max_gap_micros, unit=1000)
    return min_gaps.withColumnRenamed("gap", "gap_ms")


def find_event_sequences(
    events: DataFrame, seconds: int = SECONDS_PER_HOUR, metres: float = 10_000
) -> DataFrame:
    """Find swarms and aftershock sequences as single-linkage clusters of two or more events.

    Events are deduplicated by id, keeping the earliest. A sequence is identified by its first event.
    """
    points = geo.filter_valid_positions(events).select(*_SHOCK, "lon", "lat")
    deduplicated = select_one_per_key(
        points, ["earthquake_id"], ["time", "position", "-magnitude"]
    )
    return (
        cluster_points(deduplicated.drop("position"), metres, seconds)
        .groupBy("chain")
        .agg(
            expr("min(struct(time, earthquake_id)).earthquake_id AS first_id"),
            expr("count(*) AS event_count"),
            expr("min(time) AS start_time"),
            expr("max(time) AS end_time"),
            expr("max(magnitude) AS max_magnitude"),
        )
        .filter("event_count > 1")
        .drop("chain")
    )
