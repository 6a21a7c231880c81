"""Flatten GeoJSON features into event columns and check them for completeness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, equal_null, lit, lower

from seismark.functions.utc import from_epoch_millis

# Conditions under which ingest skips a flattened feature, keyed by reason in reporting order.
_SKIP_CONDITIONS = {
    "earthquake_id": "earthquake_id IS NULL",
    "lon": "lon IS NULL",
    "lat": "lat IS NULL",
    "depth": "depth IS NULL",
    "magnitude": "magnitude IS NULL",
    "time": "time IS NULL",
    "extra_coordinates": "extra_coordinates",
}


def finite_or_null(expr: str) -> Column:
    """Return the value of a SQL expression, or null if it is NaN or infinite."""
    return F.expr(f"IF(abs({expr}) < double('inf'), {expr}, NULL)")


def flatten_features(features: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten ``id``, ``geometry`` and ``properties`` into event columns.

    No rows are dropped: missing, NaN and infinite values become null. ``extra_cols`` are passed
    through to the output and may include additional properties.
    """
    event_cols = {
        "earthquake_id": F.expr("id"),
        "lon": finite_or_null("get(geometry.coordinates, 0)"),
        "lat": finite_or_null("get(geometry.coordinates, 1)"),
        "depth": finite_or_null("get(geometry.coordinates, 2)"),
        "magnitude": finite_or_null("properties.mag"),
        "time": from_epoch_millis("properties.time"),
        "alert": F.expr("properties.alert"),
        "significance": F.expr("properties.sig"),
        "extra_coordinates": F.expr(
            "coalesce(array_size(geometry.coordinates) > 3, false)"
        ),
    }
    return features.select(
        *extra_cols, *(col.alias(name) for name, col in event_cols.items())
    )


def is_complete() -> Column:
    """Check that a flattened feature has an id, time, magnitude and exactly three coordinates."""
    return F.expr(f"NOT ({' OR '.join(_SKIP_CONDITIONS.values())})")


def skip_reasons() -> Column:
    """Return a flattened feature's comma-separated skip reasons; empty if it is complete."""
    reasons = (
        F.expr(f"IF({condition}, '{name}', NULL)")
        for name, condition in _SKIP_CONDITIONS.items()
    )
    return concat_ws(",", *reasons)


def select_complete_features(
    features: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Flatten features and keep the complete ones. Zero and negative values are valid."""
    return (
        flatten_features(features, *extra_cols)
        .filter(is_complete())
        .drop("extra_coordinates")
    )


def has_status(status: str) -> Column:
    """Check whether the lowercased ``properties.status`` equals ``status``; never null."""
    return equal_null(lower("properties.status"), lit(status))
