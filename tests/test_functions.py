"""Tests for column expressions."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import expr

from seismark.functions import geo, utc
from seismark.functions.features import flatten_features, is_complete, skip_reasons
from seismark.functions.severity import magnitude_bin, magnitude_class
from tests.builders import at, make_delivery, make_df, rows


def evaluate_expression(spark, data_type: str, values, expression) -> list:
    """Evaluate ``expression`` with ``values`` as column ``v`` and return the results in input order."""
    df = make_df(
        spark, f"n int, v {data_type}", ({"n": n, "v": v} for n, v in enumerate(values))
    )
    return [result for _, result in rows(df.select("n", expression))]


def test_dates_use_utc_regardless_of_session_time_zone(spark):
    timestamps = [
        at("2024-04-06 23:59:59.999"),
        at("2024-04-07"),
        at("1969-12-31 23:59:59.500"),
    ]
    days = [date(2024, 4, 6), date(2024, 4, 7), date(1969, 12, 31)]
    assert (
        evaluate_expression(spark, "timestamp", timestamps, utc.utc_date("v")) == days
    )
    assert evaluate_expression(spark, "date", days, utc.midnight("v")) == [
        utc.start_of_day(day) for day in days
    ]


def test_iso_format_omits_fractional_seconds_when_zero(spark):
    iso_col = utc.format_iso_offset(utc.from_epoch_millis("v"))
    assert evaluate_expression(
        spark, "bigint", [1700000000000, 1700000000123, -1, None, 2**62], iso_col
    ) == [
        "2023-11-14T22:13:20+00:00",
        "2023-11-14T22:13:20.123000+00:00",
        "1969-12-31T23:59:59.999000+00:00",
        None,
        None,
    ]


def test_magnitude_class_lower_bounds_are_inclusive(spark):
    cases = {
        None: None,
        -0.5: None,
        2.99: None,
        3.0: "Minor",
        3.99: "Minor",
        4.0: "Light",
    }
    cases |= {5.0: "Moderate", 6.0: "Strong", 7.0: "Major", 7.99: "Major", 8.0: "Great"}
    assert evaluate_expression(spark, "double", cases, magnitude_class("v")) == list(
        cases.values()
    )


def test_magnitude_bins_are_unaffected_by_floating_point_error(spark):
    cases = {2.3: 23, 2.99: 29, 4.1: 41, -0.05: -1, 0.0: 0}
    assert evaluate_expression(spark, "double", cases, magnitude_bin("v")) == list(
        cases.values()
    )


def test_valid_position_requires_strict_wkt_point_within_coordinate_bounds(spark):
    valid = ["POINT(120 0.0005)", "POINT(-180 90)", "POINT(5e-05 -0)"]
    invalid = [
        "POINT(180.1 0)",
        "POINT(0 -91)",
        "point(1 2)",
        "POINT(1  2)",
        "POINT (1 2)",
        "",
    ]
    invalid += [
        "POINT(1 2)\n",
        "POINT(1 2 3)",
        "POINT(None None)",
        "POINT(NaN 1)",
        "POINT(1d 2)",
    ]
    results = evaluate_expression(
        spark, "string", [*valid, *invalid, None], geo.is_valid_position("v")
    )
    assert results == [True] * len(valid) + [False] * len(invalid) + [None]


def test_wkt_point_uses_plain_decimal_notation(spark):
    assert evaluate_expression(
        spark, "double", [120.0, 0.0005, -120.5, 0.0], geo.wkt_point("v", "v")
    ) == [
        "POINT(120 120)",
        "POINT(0.0005 0.0005)",
        "POINT(-120.5 -120.5)",
        "POINT(0 0)",
    ]


def test_mercator_is_finite_and_symmetric(spark):
    northings = evaluate_expression(
        spark, "double", [0, 45, -45, 90, -90], expr(geo.mercator_y("v"))
    )
    equator, north, south, north_pole, south_pole = northings
    assert (equator, north, north_pole) == (0, -south, -south_pole)
    assert north == pytest.approx(5_621_521.486, abs=0.001)
    assert north_pole == pytest.approx(118_358_301, abs=500)


def test_features_are_incomplete_only_when_skip_reasons_are_reported(spark):
    cases = [
        (
            {"coordinates": (0, 0, -3), "mag": -0.5, "sig": None, "earthquake_id": ""},
            "",
        ),
        ({"earthquake_id": None}, "earthquake_id"),
        ({"coordinates": None, "time": None}, "lon,lat,depth,time"),
        ({"coordinates": (1, 2)}, "depth"),
        ({"coordinates": (1, None, 3, 4)}, "lat,extra_coordinates"),
        ({"mag": float("nan")}, "magnitude"),
        ({"mag": float("-inf")}, "magnitude"),
    ]
    deliveries_df = make_df(
        spark,
        "feed_features",
        (make_delivery(n, **case) for n, (case, _) in enumerate(cases)),
    )
    result_df = flatten_features(deliveries_df, "delivery_id").select(
        "delivery_id", skip_reasons(), is_complete()
    )
    assert rows(result_df) == [
        (n, reasons, not reasons) for n, (_, reasons) in enumerate(cases)
    ]
