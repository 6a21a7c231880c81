"""Test data builders with defaults for any fields a test does not specify."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seismark.session import RetryPolicy
from seismark.sources.inputs import INPUT_SCHEMAS

NO_DELAY_RETRY_POLICY = RetryPolicy(delay_seconds=0)


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=timezone.utc)


def to_epoch_millis(timestamp: str) -> int:
    return int(at(timestamp).timestamp() * 1000)


def make_arrow_table(schema: str, records: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from records. ``schema`` is an input table name or a DDL string."""
    spark_schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(list(records), to_arrow_schema(spark_schema))


def make_df(spark: SparkSession, schema: str, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, records))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps in UTC and nulls last."""
    table = (df.selectExpr(*columns) if columns else df).toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def list_parquet_files(directory: str) -> set[str]:
    """List the Parquet files under a directory. Spark never reuses file names, so this reveals rewrites."""
    return {
        str(path.relative_to(directory))
        for path in Path(directory).glob("[!_]*/**/*.parquet")
    }


def make_event(
    earthquake_id: str | None = "a", time="2024-01-01 12:00", **values
) -> dict:
    """Build a record for the event history or staging table."""
    lon = values.pop("lon", 10)
    lat = values.pop("lat", 0)
    return {
        "earthquake_id": earthquake_id,
        "position": f"POINT({lon} {lat})",
        "depth": 10.0,
        "magnitude": 4.0,
        "time": at(time) if isinstance(time, str) else time,
        "significance": 100,
        "country": "B",
        "continent": "East",
        "loaded_at": at("2024-01-02"),
        "run_date": date(2024, 1, 2),
        **values,
    }


def feature(
    earthquake_id: str | None = "a", coordinates=(10, 0, 5), **properties
) -> dict:
    """Build a GeoJSON feature."""
    return {
        "id": earthquake_id,
        "geometry": None if coordinates is None else {"coordinates": list(coordinates)},
        "properties": {
            "mag": 4.0,
            "time": to_epoch_millis("2024-01-01 12:00"),
            "sig": 100,
            **properties,
        },
    }


def make_delivery(
    delivery_id: int, received_at="2024-01-01 13:00", *args, **properties
) -> dict:
    """Build a delivery log record."""
    received_at = at(received_at) if isinstance(received_at, str) else received_at
    return {
        "delivery_id": delivery_id,
        "received_at": received_at,
        **feature(*args, **properties),
    }


def make_document(
    document_id: int, payload: list | str | None, day="2024-01-01", **values
) -> dict:
    """Build a feed document record for one fetch attempt. Higher IDs get later fetch times."""
    return {
        "document_id": document_id,
        "feed_id": 1,
        "interval_start": at(day),
        "interval_end": at(day) + timedelta(1),
        "fetched_at": at(day) + timedelta(1, document_id),
        "http_status": 200,
        "payload": (
            json.dumps({"features": payload}) if isinstance(payload, list) else payload
        ),
        **values,
    }


def box(west: float, south: float, east: float, north: float) -> list[list[float]]:
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def zone(zone_id: int, country: str | None, continent: str | None, *polygons) -> dict:
    return {
        "zone_id": zone_id,
        "country": country,
        "continent": continent,
        "geometry": polygons,
    }


# A has a hole, C is a multipolygon with one part ending at the antimeridian, and D has a diagonal edge.
WORLD_ZONES = [
    zone(1, "A", "West", [box(-20, -10, -2, 10), box(-16, -5, -6, 5)]),
    zone(2, "B", "East", [box(2, -10, 20, 10)]),
    zone(3, "C", "East", [box(40, 50, 50, 60)], [box(170, -5, 180, 5)]),
    zone(4, "D", "East", [[[60, 0], [70, 0], [60, 10], [60, 0]]]),
]


def make_boundaries_df(
    spark: SparkSession, zones: Iterable[dict] = WORLD_ZONES
) -> DataFrame:
    return make_df(spark, "boundaries", zones)
