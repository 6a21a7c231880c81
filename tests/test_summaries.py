"""Test the incremental daily summary, the class counts and the charts built on them."""

from __future__ import annotations

import pytest

from seismark.plans import dashboard, summaries
from tests.builders import at, list_parquet_files, make_event, make_df, rows

FIRST_LOAD = [
    make_event(country="A", time="2024-01-01 10:00", magnitude=2.0),
    make_event(country="A", time="2024-01-02 00:00", magnitude=4.0),
    make_event(country="A", time="2024-01-02 06:00", magnitude=6.0),
    make_event(country="B", time="2024-01-02 00:00", magnitude=3.0),
]
SECOND_LOAD = [
    make_event(
        country="A", time="2024-01-01 23:00", magnitude=8.0, loaded_at=at("2024-01-09")
    ),
    make_event(
        country="A", time="2024-01-02 12:00", magnitude=8.0, loaded_at=at("2024-01-09")
    ),
    make_event(
        country="A", time="2024-01-03 00:00", magnitude=5.0, loaded_at=at("2024-01-09")
    ),
]


def stored(summary) -> list[tuple]:
    return rows(
        summary.read(),
        "country",
        "day(event_date)",
        "earthquakes_count",
        "avg_magnitude",
    )


@pytest.mark.parametrize(
    ("options", "first_day", "second_day"),
    [
        ({}, (1, 2.0), (3, 6.0)),
        ({"strict": True}, (1, 2.0), (2, 7.0)),
        ({"lookback_days": 1}, (2, 5.0), (3, 6.0)),
        ({"full_refresh": True}, (2, 5.0), (3, 6.0)),
    ],
)
def test_refresh_options_control_which_events_are_reprocessed(
    spark, warehouse, options, first_day, second_day
):
    summary = warehouse.daily_summary
    warehouse.facts.append(make_df(spark, "earthquake", FIRST_LOAD))
    summaries.refresh_daily_summary(summary, warehouse.facts.read())
    first_day_file = min(list_parquet_files(summary.path))

    warehouse.facts.append(make_df(spark, "earthquake", SECOND_LOAD))
    summaries.refresh_daily_summary(summary, warehouse.facts.read(), **options)

    expected = [
        ("A", 1, *first_day),
        ("A", 2, *second_day),
        ("A", 3, 1, 5.0),
        ("B", 2, 1, 3.0),
    ]
    assert stored(summary) == expected
    assert (first_day_file in list_parquet_files(summary.path)) == (
        first_day == (1, 2.0)
    )


def test_empty_summary_is_fully_refreshed_and_class_counts_are_overwritten(
    spark, warehouse
):
    for records in ([], FIRST_LOAD, FIRST_LOAD[3:]):
        summaries.refresh_summaries(warehouse, make_df(spark, "earthquake", records))
    assert stored(warehouse.daily_summary) == [
        ("A", 1, 1, 2.0),
        ("A", 2, 2, 5.0),
        ("B", 2, 1, 3.0),
    ]
    assert rows(warehouse.class_counts.read()) == [("B", "East", "Minor", 1)]


def test_repair_rewrites_only_affected_partitions_and_is_idempotent(spark, warehouse):
    summary = warehouse.daily_summary
    summaries.refresh_daily_summary(summary, make_df(spark, "earthquake", FIRST_LOAD))
    last_day_file = max(list_parquet_files(summary.path))
    events = make_df(spark, "earthquake", FIRST_LOAD + SECOND_LOAD[:1])
    assert rows(
        summaries.detect_summary_drift(summary.read(), events), "actual_count"
    ) == [(2,)]

    for count_before in (1, 2):
        corrections = summaries.repair_daily_summary(summary, events, at("2024-01-09"))
        assert rows(corrections, "earthquakes_count", "count_before") == [
            (2, count_before)
        ]
        assert stored(summary) == [("A", 1, 2, 5.0), ("A", 2, 2, 5.0), ("B", 2, 1, 3.0)]
    assert last_day_file in list_parquet_files(summary.path)


def test_charts_use_count_weighted_means_and_are_registered_as_views(spark, warehouse):
    records = [
        *[make_event(country="A", magnitude=2.0)] * 3,
        make_event(magnitude=6.0),
        make_event(country=None),
    ]
    dashboard.refresh_dashboard(warehouse, make_df(spark, "earthquake", records))
    assert rows(spark.sql("SELECT avg_magnitude FROM continent_series")) == [(3.0,)]
    assert rows(spark.sql("SELECT * FROM country_pie")) == [("B", 1, 1.0)]
    assert rows(spark.sql("SELECT count(*), max(lon) FROM event_map")) == [(5, 10.0)]
    unfiltered_pie = dashboard.build_pie_chart(
        warehouse.daily_summary.read(), "country"
    )
    assert rows(unfiltered_pie) == [("A", 3, 0.75), ("B", 1, 0.25)]
