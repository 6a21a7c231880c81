"""Test the spatial join against hand-computed cases and a brute-force reference."""

from __future__ import annotations

import math
import random
from collections import Counter

import duckdb
import pytest

from seismark.operators.materialize import BROADCAST_BYTES_CONF
from seismark.operators.metrics import GreatCircle
from seismark.operators.outline_index import LookupMode, OutlineIndex
from seismark.plans.geocoding import approximate_geocode, reverse_geocode
from seismark.queries.shared_sql import nearest_outline_cte
from tests.builders import (
    make_arrow_table,
    box,
    make_df,
    make_boundaries_df,
    rows,
    zone,
)
from tests.comparison import assert_same_rows

POINTS_SCHEMA = "lon double, lat double"

# Each case is (longitude, latitude, nearest country within 300,000 m, distance in whole metres).
CASES = {
    "inside": (10, 0, "B", 0),
    "on an edge": (20, 0, "B", 0),
    "just offshore": (20.05, 0, "B", 5_566),
    "just within the limit": (22.69, 0, "B", 299_449),
    "just beyond it": (22.70, 0, None, None),
    "a tie": (0, 0, "A", 222_639),
    "two in range": (0.5, 0, "B", 166_979),
    "in a hole, near its rim": (-15, 0, "A", 111_319),
    "in the middle of a hole": (-11, 0, None, None),
    "at high latitude": (45, 61, "C", 226_085),
    "near on the ground, far in the plane": (45, 62, None, None),
    "in a second part": (175, 0, "C", 0),
    "across the antimeridian": (-179.9, 0, None, None),
    "beyond the antimeridian": (181, 0, "C", 111_319),
    "off a slanted edge": (66, 6, "D", 156_284),
    "in a bounding box only": (69, 9, None, None),
    "absurdly far": (1e300, -1e300, None, None),
    "without a latitude": (10, None, None, None),
}


def points(spark, coordinates):
    return make_df(
        spark, POINTS_SCHEMA, ({"lon": lon, "lat": lat} for lon, lat, *_ in coordinates)
    )


def test_hand_computed_cases(spark, index):
    geocoded_df = reverse_geocode(
        points(spark, CASES.values()), make_boundaries_df(spark), 300_000
    )
    assert set(rows(geocoded_df, "lon", "lat", "country", "round(distance_m)")) == set(
        CASES.values()
    )
    nearest_df = index.nearest(points(spark, CASES.values()))
    assert set(rows(nearest_df, "lon", "lat", "country")) == {
        case[:3] for case in CASES.values()
    }


def test_default_distance_limit_matches_only_onshore_and_nearshore_points(spark):
    geocoded_df = reverse_geocode(
        points(spark, CASES.values()), make_boundaries_df(spark)
    )
    matched = rows(geocoded_df.filter("zone_id IS NOT NULL"), "lon", "country")
    assert matched == [(10, "B"), (20, "B"), (20.05, "B"), (175, "C")]


def test_lookup_uses_broadcast_join_without_shuffle_or_python_udf(spark, index, capsys):
    index.nearest(points(spark, CASES.values())).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert not any(
        node in plan for node in ("hashpartitioning", "NestedLoop", "Python")
    )


def test_index_over_broadcast_threshold_uses_sort_merge_join(spark, set_conf, capsys):
    set_conf(BROADCAST_BYTES_CONF, 1000)
    geocoded_df = reverse_geocode(
        points(spark, CASES.values()), make_boundaries_df(spark), 300_000
    )
    geocoded_df.explain()
    assert "SortMergeJoin" in capsys.readouterr().out
    assert set(rows(geocoded_df, "lon", "lat", "country", "round(distance_m)")) == set(
        CASES.values()
    )


def test_empty_boundaries_leave_points_unmatched(spark):
    geocoded_df = reverse_geocode(
        points(spark, [(1, 2), (1, 2)]), make_boundaries_df(spark, [])
    )
    assert rows(geocoded_df, "lon", "zone_id") == [(1, None), (1, None)]


def generate_random_zones_and_points(
    rng: random.Random,
) -> tuple[list[dict], list[dict]]:
    """Generate overlapping, self-intersecting rings and points, many exactly on grid lines."""

    def random_point_near(lon: float, lat: float, radius: float) -> list[float]:
        digits = rng.choice([0, 0, 3])
        return [
            round(
                max(-limit, min(limit, centre + rng.uniform(-radius, radius))), digits
            )
            for centre, limit in ((lon, 180), (lat, 90))
        ]

    centres = [
        (178, 0),
        (-178, 60),
        (0, 84),
        (40, -84),
        (0, 0),
        (5, 5),
        (-90, -40),
        (100, 30),
    ]
    zones = [zone(99, "Cap", "South", [box(-180, -90, 180, -87)])]
    for zone_id, centre in enumerate(centres):
        ring = [random_point_near(*centre, 12) for _ in range(rng.randrange(3, 12))]
        zones.append(zone(zone_id, f"Z{zone_id}", "Any", [[*ring, ring[0]]]))
    coordinates = [
        random_point_near(*rng.choice(centres), rng.choice([16, 16, 180]))
        for _ in range(3000)
    ]
    return zones, [{"lon": lon, "lat": lat} for lon, lat in coordinates]


@pytest.mark.parametrize(
    ("limit", "answer", "on_ground", "cell_degrees"),
    [
        (300_000, LookupMode.NEAREST_DISTANCE, False, 2),
        (300_000, LookupMode.NEAREST_NAME, False, 0.5),
        (10_000, LookupMode.NEAREST_DISTANCE, False, 0.7),
        (2_000_000, LookupMode.NEAREST_DISTANCE, False, 3),
        (math.inf, LookupMode.NEAREST_DISTANCE, False, 4),
        (300_000, LookupMode.ALL_IN_RANGE, False, 5),
        (300_000, LookupMode.NEAREST_DISTANCE, True, 2),
        (300_000, LookupMode.NEAREST_NAME, True, 1),
        (3_000_000, LookupMode.ALL_IN_RANGE, True, 6),
    ],
)
def test_spatial_join_matches_brute_force(
    spark, limit, answer, on_ground, cell_degrees
):
    zones, point_records = generate_random_zones_and_points(
        random.Random(cell_degrees + on_ground)
    )
    metric = GreatCircle() if on_ground else None
    index = OutlineIndex(
        make_boundaries_df(spark, zones), limit, answer, metric, cell_degrees
    )
    is_range_query = answer is LookupMode.ALL_IN_RANGE
    actual = (index.matches if is_range_query else index.nearest)(
        make_df(spark, POINTS_SCHEMA, point_records)
    )
    actual = actual.drop("country", "continent")

    with duckdb.connect() as connection:
        connection.register("zones", make_arrow_table("boundaries", zones))
        connection.register("points", make_arrow_table(POINTS_SCHEMA, point_records))
        expected = connection.sql(f"""
            WITH {nearest_outline_cte("points", "zones", min(limit, 1e12), on_ground)}
            SELECT lon, lat, zone_id, distance AS distance_m
            FROM points {"JOIN distances" if is_range_query else "LEFT JOIN nearest"} USING (lon, lat)
        """).to_arrow_table()
    assert_same_rows(actual, expected.select(actual.columns))


def test_approximate_geocode_matches_unambiguous_cases(spark):
    borderline_names = ("just within the limit", "just beyond it", "a tie")
    clear_cases = [case for name, case in CASES.items() if name not in borderline_names]
    geocoded_df = approximate_geocode(
        points(spark, clear_cases * 2), make_boundaries_df(spark), 300_000, 25_000
    )
    assert Counter(rows(geocoded_df, "lon", "lat", "country")) == {
        case[:3]: 2 for case in clear_cases
    }
