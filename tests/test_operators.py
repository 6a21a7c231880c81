"""Test the generic operators against brute force, on inputs that trigger their large-scale paths."""

from __future__ import annotations

import random
import subprocess
import sys
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import explode, expr, lit

from seismark.functions import geo
from seismark.operators import components, linkage
from seismark.operators.asof import asof_join_forward
from seismark.operators.block_linkage import TILE_CUBES, link_blocks
from seismark.operators.components import connected_components
from seismark.operators.followers import count_followers
from seismark.operators.linkage import cluster_points
from seismark.operators.materialize import BROADCAST_BYTES_CONF
from seismark.operators.proximity import with_spacetime_coordinates
from seismark.operators.ranking import select_one_per_key, top_n_per_key
from seismark.operators.sampling import stratified_sample
from seismark.plans.seismicity import find_cross_network_duplicates
from tests.builders import NO_DELAY_RETRY_POLICY, at, make_event, make_df, rows


def groups(node_labels: list[tuple]) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in node_labels:
        members[label].add(node)
    return {frozenset(group) for group in members.values()}


def brute_force_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.mark.parametrize("broadcast_bytes", [0, 2**27])
def test_connected_components_handles_paths_stars_and_cycles(
    spark, set_conf, broadcast_bytes
):
    set_conf(BROADCAST_BYTES_CONF, broadcast_bytes)
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((300, leaf) for leaf in range(301, 400))]
    edges += [tuple(rng.sample(range(500, 700), 2)) for _ in range(120)]
    noise_edges = [(900, 900), (901, None), edges[0], edges[0][::-1]]
    edges_df = make_df(
        spark, "a bigint, b bigint", ({"a": a, "b": b} for a, b in edges + noise_edges)
    )
    assert groups(
        rows(connected_components(edges_df))
    ) == brute_force_connected_components(edges)


def test_connected_components_converges_quickly_on_star_and_long_path(
    spark, monkeypatch
):
    size_estimates = []
    original_moves = components._moves

    def moves_spy(edges, seed):
        size_estimates.append(
            edges._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        )
        return original_moves(edges, seed)

    monkeypatch.setattr(components, "_moves", moves_spy)
    for dst_expr, max_iterations in (("0L", 1), ("id + 1", 16)):
        size_estimates.clear()
        labels = connected_components(
            spark.range(20_000).selectExpr("id AS a", f"{dst_expr} AS b")
        )
        assert labels.select("component").distinct().count() == 1
        assert len(size_estimates) <= max_iterations
    # A plan size estimate that grew each iteration would soon take longer to compute than the join.
    assert len(set(size_estimates)) == 1


@pytest.mark.parametrize("small_box", [2, 48])
def test_clustering_dense_swarms_matches_brute_force(spark, small_box):
    # Tight blobs about one linkage threshold apart in space and time, so few pairs decide each merge.
    rng = np.random.default_rng(5)
    blob_ids = np.repeat(np.arange(24), 40)
    lon = (
        179.8 + 0.1 * (blob_ids % 6) + rng.normal(0, 0.0025, len(blob_ids)) + 180
    ) % 360 - 180
    lat = rng.normal(0, 0.004, len(blob_ids))
    seconds = (4100 * (blob_ids // 6) + rng.normal(0, 110, len(blob_ids))).round()

    phi = np.radians(lat)[:, None]
    lam = np.radians(lon)[:, None]
    haversine = np.sin((phi - phi.T) / 2) ** 2
    haversine += np.cos(phi) * np.cos(phi.T) * np.sin((lam - lam.T) / 2) ** 2
    within_distance = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= 10_000
    adjacency = within_distance & (np.abs(seconds[:, None] - seconds) <= 3600)
    expected = brute_force_connected_components(np.argwhere(adjacency).tolist())
    assert 2 < len(expected) < 20

    records = (
        {"n": n, "lon": x, "lat": y, "time": at("2024-01-01") + timedelta(seconds=s)}
        for n, (x, y, s) in enumerate(zip(lon, lat, seconds))
    )
    points = make_df(spark, "n int, lon double, lat double, time timestamp", records)
    assert (
        groups(rows(cluster_points(points, 10_000, 3600, small_box), "n", "chain"))
        == expected
    )


def test_clustering_does_not_shuffle_internal_edges_of_long_swarm(spark, monkeypatch):
    edge_counts = []

    def connected_components_spy(edges):
        edge_counts.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(linkage, "connected_components", connected_components_spy)
    swarm = spark.range(60_000).selectExpr(
        "10 + pmod(xxhash64(id, 1), 2000) / 1e4 AS lon",
        "20 + pmod(xxhash64(id, 2), 2000) / 1e4 AS lat",
        "timestamp_seconds(id * 60) AS time",
    )
    assert (
        cluster_points(swarm, 10_000, 3600).groupBy("chain").count().first()["count"]
        == 60_000
    )
    assert sum(edge_counts) < 6000


@pytest.mark.parametrize(("block_rows", "small_box"), [(7, 48), (150, 1), (10_000, 48)])
def test_clusters_span_tile_and_block_boundaries(
    spark, set_conf, block_rows, small_box
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    # Swarms around the Unix epoch: on a tile boundary, on the antimeridian and at a pole.
    boundary_lat = np.degrees(
        np.arcsin(TILE_CUBES / 2 * 0.999 * geo.chord(10_000) / np.sqrt(3))
    )
    rng = np.random.default_rng(8)
    bounding_boxes = [
        ((20, boundary_lat - 0.15), (20.3, boundary_lat + 0.15)),
        ((179.85, -0.15), (180.15, 0.15)),
        ((-180, 89.8), (180, 90)),
    ]
    lon, lat = np.vstack(
        [rng.uniform(low, high, (700, 2)) for low, high in bounding_boxes]
    ).T
    lon = (lon + 180) % 360 - 180
    seconds = 600 * rng.integers(-400, 400, len(lon))

    phi = np.radians(lat)[:, None]
    lam = np.radians(lon)[:, None]
    haversine = np.sin((phi - phi.T) / 2) ** 2
    haversine += np.cos(phi) * np.cos(phi.T) * np.sin((lam - lam.T) / 2) ** 2
    within_distance = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= 10_000
    adjacency = within_distance & (np.abs(seconds[:, None] - seconds) <= 3600)
    expected = brute_force_connected_components(np.argwhere(adjacency).tolist())
    assert 100 < len(expected) < 1000

    records = (
        {"n": n, "lon": x, "lat": y, "time": at("1970-01-01") + timedelta(seconds=s)}
        for n, (x, y, s) in enumerate(zip(lon, lat, seconds.tolist()))
    )
    points = make_df(spark, "n int, lon double, lat double, time timestamp", records)
    clusters = cluster_points(points, 10_000, 3600, small_box, block_rows)
    assert groups(rows(clusters, "n", "chain")) == expected


@pytest.mark.parametrize(
    ("gap", "sizes"), [(0.0899, [1, 1, 200]), (0.09, [1, 1, 100, 100])]
)
def test_dense_clusters_within_block_merge_only_through_last_points(spark, gap, sizes):
    # 10 km is 0.08993 degrees. The two isolated points keep the clusters off the block boundaries.
    west = [(0.005, second) for second in range(99)] + [(0.03, 99)]
    east = [(0.14, second) for second in range(99)] + [(0.03 + gap, 99)]
    records = (
        {"lon": lon, "lat": 0.0, "time": at("2024-01-01") + timedelta(seconds=second)}
        for lon, second in [(0.0, -86_400), *west, *east, (0.0, 86_400)]
    )
    points = make_df(spark, "lon double, lat double, time timestamp", records)
    cluster_sizes = cluster_points(points, 10_000, 3600).groupBy("chain").count()
    assert sorted(row["count"] for row in cluster_sizes.collect()) == sizes


def test_points_with_null_location_or_time_are_not_clustered(spark):
    points = spark.range(4).selectExpr(
        "id",
        "nullif(id, 1) / 1e3 AS lon",
        "0d AS lat",
        "timestamp_seconds(nullif(id, 2)) AS time",
    )
    cluster_by_id = dict(rows(cluster_points(points, 10_000, 3600), "id", "chain"))
    assert cluster_by_id[1] is None and cluster_by_id[2] is None
    assert cluster_by_id[0] is not None and cluster_by_id[0] == cluster_by_id[3]
    assert cluster_points(points.filter("id < 0"), 10_000, 3600).isEmpty()


def test_link_blocks_does_not_require_package_on_executors():
    script = "import pickle, sys; sys.modules['seismark'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(link_blocks), check=True
    )


def test_clustering_with_very_small_thresholds(spark):
    coordinates = spark.range(6).selectExpr(
        "id", "id * 5e-6 + id div 3 * 1e-5 AS lon", "0d AS lat"
    )
    points = coordinates.withColumn("time", lit(at("2024-01-01")))
    clusters = groups(rows(cluster_points(points, metres=1, seconds=1), "id", "chain"))
    assert clusters == {frozenset([0, 1, 2]), frozenset([3, 4, 5])}


@pytest.mark.parametrize("crowd_sizes", [(), (3, 2, 2)])
def test_count_followers_in_dense_clusters_matches_brute_force(spark, crowd_sizes):
    # Blobs separated by about the distance and time thresholds, with ties and duplicate ids.
    rng, num_events = np.random.default_rng(7), 1500
    ids = np.where(rng.random(num_events) < 0.3, 0, rng.integers(0, 4000, num_events))
    lon = 0.135 * rng.integers(0, 4, num_events) + rng.normal(
        0, 0.004, num_events
    ).round(3)
    seconds = 36 * 3600 * rng.integers(0, 4, num_events) + 600 * rng.integers(
        0, 6, num_events
    )
    magnitude = rng.choice(
        [3.0, 5.99, 6.0, 6.1, 7.0], num_events, p=[0.6, 0.3, 0.04, 0.04, 0.02]
    )

    expected = []
    for n in np.flatnonzero(magnitude >= 6):
        is_follower = (ids != ids[n]) & (magnitude < magnitude[n])
        is_follower &= (seconds > seconds[n]) & (seconds <= seconds[n] + 72 * 3600)
        is_follower &= np.radians(np.abs(lon - lon[n])) * 6_371_000 <= 30_000
        if is_follower.any():
            expected.append(
                (n, len(set(ids[is_follower])), magnitude[is_follower].max())
            )

    columns = {
        "earthquake_id": ids.astype(str),
        "lon": lon,
        "magnitude": magnitude,
        "s": seconds,
    }
    df = spark.createDataFrame(pa.table({"shock": np.arange(num_events), **columns}))
    events = with_spacetime_coordinates(
        df.selectExpr("*", "0d AS lat", "timestamp_seconds(s) AS time")
    )
    mainshocks = events.filter("magnitude >= 6")
    assert (
        rows(count_followers(mainshocks, events, 30_000, 72 * 3600, 6, crowd_sizes))
        == expected
    )


def test_asof_join_finds_next_row_across_time_slices(spark):
    rng = random.Random(8)

    def make_records(ids):
        offsets = (
            rng.choice([0, 1, 59, 60, 61, 5000, rng.randrange(9000)]) for _ in ids
        )
        return [
            {
                "n": n,
                "key": rng.choice("aaabc"),
                "at": at("2024-01-01") + timedelta(seconds=s),
            }
            for n, s in zip(ids, offsets)
        ]

    left = make_records(range(150))
    right = make_records(range(200, 225))
    dfs = (
        make_df(spark, "n int, key string, at timestamp", records)
        for records in (left, right)
    )

    def find_next_id(row):
        same_key_rows = [other for other in right if other["key"] == row["key"]]
        candidates = [
            (other["at"], other["n"])
            for other in same_key_rows
            if other["at"] >= row["at"]
        ]
        return min(candidates)[1] if candidates else None

    actual = rows(asof_join_forward(*dfs, "key", "at"), "n", "next.n AS found")
    assert actual == [(row["n"], find_next_id(row)) for row in left]


def test_stratified_sample_is_uniform_over_rows_including_duplicates(spark):
    values = [0, 0, 0, 0, 0, 1, 2, 3, 10, 11]
    df = spark.range(3000).select("id", explode(lit(values)).alias("value"))
    sample = rows(stratified_sample(df, ["id"], expr("value div 10"), size=3))

    assert set(Counter(group for group, *_ in sample).values()) == {3}
    assert {weight for *_, weight in sample} == {10 / 3}
    assert all(
        count <= values.count(value) for (_, value, _), count in Counter(sample).items()
    )
    for value, count in Counter(value for _, value, _ in sample).items():
        assert count / 3000 / values.count(value) == pytest.approx(0.3, abs=0.03)
    resampled = stratified_sample(
        df.repartition(5, "value"), ["id"], expr("value div 10"), size=3
    )
    assert rows(resampled) == sample


def test_ranking_reduces_hot_keys_before_shuffle(spark, capsys):
    df = spark.range(100).selectExpr("id % 2 AS key", "id AS value")
    select_one_per_key(df, ["key"], ["-value"]).explain()
    top_n_per_key(df, ["key"], ["value"], 3).explain()
    plans = capsys.readouterr().out
    assert "partial_min" in plans and "row_number(), 3, Partial" in plans
    assert rows(select_one_per_key(df, ["key"], ["-value"])) == [(0, 98), (1, 99)]


def test_retry_policy_stops_after_three_attempts():
    attempts = []

    def failing_step():
        attempts.append(1)
        raise OSError(f"attempt {len(attempts)}")

    with pytest.raises(OSError, match="attempt 3"):
        NO_DELAY_RETRY_POLICY.run(failing_step)


def test_min_time_gaps_for_heavily_repeated_ids_match_brute_force(spark):
    # Each id's reports are scattered around a centre close to the distance threshold from the next.
    rng = np.random.default_rng(7)
    ids = np.array([f"n{n % 3}-{n}" for n in range(12)])
    id_indices = rng.integers(0, 12, 900)
    lon = 0.16 * id_indices + rng.normal(0, 0.02, 900)
    lat = rng.normal(0, 0.02, 900)
    millis = rng.integers(-40_000, 40_000, 900)

    phi = np.radians(lat)[:, None]
    lam = np.radians(lon)[:, None]
    haversine = np.sin((phi - phi.T) / 2) ** 2
    haversine += np.cos(phi) * np.cos(phi.T) * np.sin((lam - lam.T) / 2) ** 2
    gaps = np.abs(millis[:, None] - millis)
    expected = {}
    matches = (2 * 6_371_000 * np.arcsin(np.sqrt(haversine)) <= 30_000) & (
        gaps <= 10_000
    )
    for a, b in zip(*np.nonzero(matches & (id_indices[:, None] % 3 < id_indices % 3))):
        pair = ids[id_indices[a]], ids[id_indices[b]]
        expected[pair] = min(expected.get(pair, np.inf), gaps[a, b])

    records = (
        make_event(
            ids[n], at("1970-01-01") + timedelta(milliseconds=int(t)), lon=x, lat=y
        )
        for n, t, x, y in zip(id_indices, millis, lon, lat)
    )
    actual = find_cross_network_duplicates(make_df(spark, "earthquake", records))
    assert rows(actual) == sorted((*pair, gap) for pair, gap in expected.items())


def test_duplicate_detection_handles_bucket_boundaries_and_malformed_rows(spark):
    records = [
        # The epoch, the equator, the antimeridian and the poles all lie on bucket boundaries.
        make_event("aaa1", "1969-12-31 23:59:55", lon=179.95, lat=-0.05),
        *[make_event("bbb1", "1970-01-01 00:00:05", lon=-179.95, lat=0.05)] * 2,
        make_event("ccc1", "1970-01-01 00:00:15.000001", lon=-179.95, lat=0.05),
        make_event("aaa2", lon=45, lat=89.9),
        make_event("", lon=-135, lat=89.9),
        make_event("aaa3"),
        make_event(None),
        make_event("bbb3", time=None),
        make_event("ccc3", position=None),
        make_event("ddd3", position="POINT(10)"),
    ]
    events = make_df(spark, "earthquake", records)
    assert rows(find_cross_network_duplicates(events)) == [
        ("", "aaa2", 0),
        ("aaa1", "bbb1", 10_000),
    ]
    assert find_cross_network_duplicates(events.limit(0)).isEmpty()
