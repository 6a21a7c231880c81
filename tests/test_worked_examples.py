"""Test each query on small synthetic inputs against hand-calculated results."""

from __future__ import annotations

import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from seismark.queries import catalog
from tests.builders import (
    WORLD_ZONES,
    make_arrow_table,
    at,
    make_delivery,
    make_document,
    make_event,
    feature,
    to_epoch_millis,
    rows,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
# Metres per degree of longitude in the Web Mercator projection.
METRES_PER_DEGREE = 111_319.490793


def jan(day: int) -> date:
    return date(2024, 1, day)


def on(day: int, **overrides) -> dict:
    """Build an event at noon on the given day of 2024, where day 1 is January 1."""
    return make_event(time=at("2023-12-31 12:00") + timedelta(day), **overrides)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the input tables to Parquet and runs the named query."""

    def run_query(query_name: str, **tables: list[dict]) -> list[tuple]:
        for table_name, records in tables.items():
            pq.write_table(
                make_arrow_table(table_name, records),
                tmp_path / f"{table_name}.parquet",
            )
        result_rows = rows(catalog()[query_name](spark, str(tmp_path)))
        return [
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            for row in result_rows
        ]

    return run_query


def test_warehouse_load_rows(run):
    payload = """{"features": [{"id": "skipped"}, {"id": "q7",
        "geometry": {"coordinates": [-71, 0.00050, 33.5]},
        "properties": {"mag": 6.1, "time": 1714633689120, "alert": "orange", "sig": 572}}]}"""
    assert run("warehouse_load_rows", feed_documents=[make_document(9, payload)]) == [
        (
            9,
            1,
            "q7",
            "POINT(-71 0.00050)",
            33.5,
            6.1,
            "2024-05-02T07:08:09.120000+00:00",
            "orange",
            572,
        )
    ]


def test_document_audit(run):
    documents = [
        make_document(1, [feature(), feature(), feature(mag=None, sig=None)]),
        make_document(2, [feature(), feature(sig=None)]),
        make_document(3, []),
        make_document(4, '{"features": ['),
        make_document(5, [feature()], http_status=500),
    ]
    assert run("document_audit", feed_documents=documents) == [
        (1, 1, "ok", 3, 2, 1, 0),
        (2, 1, "invalid", 2, 2, 0, 1),
        (3, 1, "ok", 0, 0, 0, 0),
        (4, 1, "malformed", None, None, None, None),
        (5, 1, "http_error", None, None, None, None),
    ]


def test_feed_gaps(run):
    documents = [
        make_document(1, [], "2024-01-01"),
        make_document(2, "<html>", "2024-01-02"),
        make_document(3, None, "2024-01-02", http_status=None),
        make_document(4, [], "2024-01-04"),
        make_document(5, [], "2024-01-05", feed_id=2),
    ]
    assert run("feed_gaps", feed_documents=documents) == [
        (1, jan(2), jan(3), 2, 2),
        (1, jan(5), jan(5), 1, 0),
        (2, jan(1), jan(4), 4, 0),
    ]


def test_refetch_changes(run):
    documents = [
        make_document(1, [feature("same"), feature("gone"), feature("changed")]),
        make_document(2, [feature("in-between")]),
        make_document(
            3,
            [
                feature("new"),
                feature("changed", mag=4.1),
                feature("same"),
                feature("same"),
            ],
        ),
        make_document(4, "unreadable"),
        make_document(5, [feature("alone")], feed_id=2),
    ]
    expected_changes = [("changed", "revised"), ("gone", "withdrawn"), ("new", "added")]
    actual = run("refetch_changes", feed_documents=documents)
    assert actual == [(1, at("2024-01-01"), *change) for change in expected_changes]


def test_feed_fact_reconcile(run):
    latest_features = [
        feature("equal"),
        feature("equal", mag=1.0),
        feature("differs", mag=5.0),
        feature("fed"),
    ]
    documents = [
        make_document(1, [feature("superseded")]),
        make_document(2, latest_features),
    ]
    stored_events = [
        make_event("equal"),
        make_event("differs"),
        make_event("stored"),
        make_event("stored"),
        on(2),
    ]
    actual = run(
        "feed_fact_reconcile", feed_documents=documents, earthquake=stored_events
    )
    assert actual == [(jan(1), 1, 1, 1, 1), (jan(2), 0, 0, 0, 1)]


def test_merge_outcomes(run):
    staged_events = [
        make_event(),
        make_event(alert="red"),
        make_event(depth=1.0),
        on(2),
        make_event("b"),
        make_event(None),
    ]
    actual = run(
        "merge_outcomes",
        earthquake=[make_event(), make_event()],
        earthquake_staging=staged_events,
    )
    expected_counts = {
        "new": 1,
        "no_key": 1,
        "replay": 2,
        "retimed": 1,
        "revision_ignored": 1,
    }
    assert actual == [
        (jan(2), *outcome_count) for outcome_count in expected_counts.items()
    ]


def test_load_delay_profile(run):
    events = [
        on(1),
        on(1),
        on(3),
        on(1, loaded_at=at("2024-01-10 23:59")),
        on(2, continent=None),
    ]
    assert run("load_delay_profile", earthquake=events) == [
        ("East", -1, 1, 0.25),
        ("East", 1, 2, 0.75),
        ("East", 9, 1, 1.0),
        (None, 0, 1, 1.0),
    ]


def test_revision_history(run):
    deliveries = [
        make_delivery(1, updated=900, mag=4.0, time=to_epoch_millis("2024-01-05")),
        make_delivery(2, updated=100, mag=4.0),
        make_delivery(3, updated=300, mag=9.9),
        make_delivery(4, updated=300, mag=5.0),
        make_delivery(5, updated=500, mag=5.0),
        make_delivery(6, updated=999, mag=None),
    ]
    assert run("revision_history", feed_features=deliveries) == [
        ("a", 5, 4, 4.0, 4.0, 2, 2, 800)
    ]


def test_region_rollup(run):
    jan_metrics = (1, 1, 2.0, 10.0, 100.0, 2.0)
    feb_metrics = (1, 0, 6.0, 30.0, 300.0, 6.0)
    total_metrics = (2, 1, 4.0, 20.0, 200.0, 6.0)
    events = [
        on(1, magnitude=2.0, alert="green"),
        on(32, country="C", magnitude=6.0, depth=30.0, significance=300),
        on(1, country=None),
    ]
    assert run("region_rollup", earthquake=events) == [
        ("continent", "East", None, JANUARY, *jan_metrics),
        ("continent", "East", None, FEBRUARY, *feb_metrics),
        ("continent", "East", None, None, *total_metrics),
        ("country", "East", "B", JANUARY, *jan_metrics),
        ("country", "East", "B", None, *jan_metrics),
        ("country", "East", "C", FEBRUARY, *feb_metrics),
        ("country", "East", "C", None, *feb_metrics),
        ("world", None, None, JANUARY, *jan_metrics),
        ("world", None, None, FEBRUARY, *feb_metrics),
        ("world", None, None, None, *total_metrics),
    ]


def test_most_severe_countries(run):
    magnitudes_by_country = {
        "A": [5],
        "B": [4, 6, 2.9],
        "C": [7],
        "D": [3],
        "E": [3],
        "F": [3.5],
    }
    events = [
        make_event(country=country, magnitude=m)
        for country, magnitudes in magnitudes_by_country.items()
        for m in magnitudes
    ]
    expected_ranking = [
        ("C", 1, 7, 7),
        ("B", 2, 5, 6),
        ("A", 1, 5, 5),
        ("F", 1, 3.5, 3.5),
        ("D", 1, 3, 3),
    ]
    actual = run("most_severe_countries", earthquake=events)
    assert actual == [
        ("East", JANUARY, rank, *row) for rank, row in enumerate(expected_ranking, 1)
    ]


def test_country_rolling_magnitude(run):
    events = [on(1, magnitude=1.0), on(1, magnitude=2.0), on(2, magnitude=6.0), on(10)]
    assert run("country_rolling_magnitude", earthquake=events) == [
        ("B", jan(1), 2, 2, 1.5),
        ("B", jan(2), 1, 3, 3.0),
        *(("B", jan(day), 0, 3, 3.0) for day in range(3, 8)),
        ("B", jan(8), 0, 1, 6.0),
        ("B", jan(9), 0, 0, None),
        ("B", jan(10), 1, 1, 4.0),
    ]


def test_country_magnitude_trend(run):
    events = [
        on(1, magnitude=1.0),
        on(1, magnitude=3.0),
        on(5, magnitude=5.0),
        on(9, country="C"),
    ]
    actual = run("country_magnitude_trend", earthquake=events)
    assert actual == [("B", 3, 2, 3.0, 0.75), ("C", 1, 1, 4.0, None)]


def test_unusual_activity_days(run):
    # Two events every other day give a mean of 1 and a standard deviation of 1, so the
    # anomaly threshold is 4.
    baseline_events = [
        on(day, country=country) for country in "BC" for day in range(1, 29, 2)
    ] * 2
    events = [
        *baseline_events,
        *[on(29)] * 5,
        *[on(29, country="C")] * 4,
        *[on(28, country="D")] * 9,
    ]
    assert run("unusual_activity_days", earthquake=events) == [
        ("B", jan(29), 5, 1.0, 1.0)
    ]


def test_detection_bias(run):
    events = [make_event(magnitude=m) for m in (1.0, 1.0, 4.0)] + [
        make_event(country="C", magnitude=6.0)
    ]
    events.append(make_event(country="Unknown", continent=None, magnitude=2.0))
    assert run("detection_bias", earthquake=events) == [
        ("B", "East", 3, 2.0, 2 / 3, 4.0, 3.0, 6.0),
        ("C", "East", 1, 6.0, 0.0, 6.0, 3.0, 2.0),
        ("Unknown", None, 1, 2.0, 1.0, None, 2.0, None),
    ]


def test_magnitude_frequency(run):
    events = [make_event(magnitude=m) for m in (-0.05, 2.9, 2.99, 3.0)]
    assert run("magnitude_frequency", earthquake=events) == [
        ("East", -1, 1, 4, 1.0),
        ("East", 29, 2, 3, 0.75),
        ("East", 30, 1, 1, 0.25),
    ]


def test_country_completeness(run):
    # Bins 20 and 29 tie for the highest count, so the lower one sets the magnitude of
    # completeness. The mean bin of the events at or above it is 24.5.
    events = [make_event(magnitude=m) for m in [1.0] * 3 + [2.0] * 15 + [2.9] * 15] + [
        make_event(country="C")
    ]
    assert run("country_completeness", earthquake=events) == [
        ("B", 33, 2.0, 30, 10 * math.log10(math.e) / 5),
        ("C", 1, 4.0, 1, None),
    ]


def test_map_tiles(run):
    actual = run(
        "map_tiles",
        earthquake=[
            make_event(lon=0, lat=0),
            make_event(lon=180, lat=90, magnitude=6.0),
        ],
    )
    expected = [(0, 0, 0, 2, 5.0, 6.0)]
    for zoom in range(1, 9):
        mid_index = 2 ** (zoom - 1)
        tiles = [
            (zoom, mid_index, mid_index, 1, 4.0, 4.0),
            (zoom, 2 * mid_index - 1, 0, 1, 6.0, 6.0),
        ]
        expected += sorted(tiles)
    assert actual == expected


def test_map_hotspots(run):
    # With 18 events in 9 cells, the density threshold is 4 events per cell. Two of the dense
    # cells are diagonally adjacent across the antimeridian.
    dense_cell_events = [
        make_event(lon=180, lat=0),
        make_event(lon=-179.9, lat=0.5, magnitude=7.0),
        make_event(lon=10, lat=0),
    ]
    sparse_cell_events = [make_event(lon=10.5 + offset, lat=0) for offset in range(6)]
    actual = run("map_hotspots", earthquake=dense_cell_events * 4 + sparse_cell_events)
    assert actual == [(0, 181, 2, 8, 7.0), (380, 180, 1, 4, 4.0)]


def test_country_exposure(run):
    # In order, the events are inside B, 5.6 km outside B, 223 km from both A and B, and
    # well inside the hole in A's polygon.
    magnitude_by_lon = {10: 3.0, 20.05: 5.0, 0: 4.0, -11: 9.0}
    events = [
        make_event(lon=lon, magnitude=magnitude)
        for lon, magnitude in magnitude_by_lon.items()
    ]
    assert run("country_exposure", earthquake=events, boundaries=WORLD_ZONES) == [
        (1, "A", "West", 0, 0, 1, 4.0),
        (2, "B", "East", 1, 2, 3, 5.0),
        (3, "C", "East", 0, 0, 0, None),
        (4, "D", "East", 0, 0, 0, None),
    ]


def test_unknown_events_nearest_country(run):
    events = [make_event(lon=lon, country="Unknown") for lon in (0, -60, 10)]
    events += [make_event(lon=23, country=None), make_event(lon=59, country="B")]
    assert run(
        "unknown_events_nearest_country", earthquake=events, boundaries=WORLD_ZONES
    ) == [
        (1, "A", "West", 2, 1, 2 * METRES_PER_DEGREE, 40 * METRES_PER_DEGREE),
        (2, "B", "East", 2, 1, 0.0, 3 * METRES_PER_DEGREE),
    ]
