"""Explicit schemas as Spark DDL strings. The library never infers a schema from data."""

FACT_SCHEMA = (
    "earthquake_id string, position string, depth double, magnitude double, time timestamp, "
    "alert string, significance bigint, country string, continent string"
)
FACT_COLUMNS = tuple(field.split()[0] for field in FACT_SCHEMA.split(","))
FACT_LON_LAT_COLUMNS = ("earthquake_id", "lon", "lat", *FACT_COLUMNS[2:])
REQUIRED_COLUMNS = (
    "earthquake_id",
    "position",
    "depth",
    "magnitude",
    "time",
    "significance",
)
EVENT_KEY = ("earthquake_id", "time")
VALUE_COLUMNS = tuple(column for column in FACT_COLUMNS if column not in EVENT_KEY)

# Nesting, outermost first: polygons, rings (shell first, then holes), vertices, [lon, lat].
MULTIPOLYGON_TYPE = "array<array<array<array<double>>>>"
OUTLINE_SCHEMA = (
    f"zone_id bigint, country string, continent string, geometry {MULTIPOLYGON_TYPE}"
)
OUTLINE_FEATURE_SCHEMA = "zone_id bigint, feature string"

# One row per fetch attempt for a given feed and interval.
DOCUMENT_SCHEMA = (
    "document_id bigint, feed_id bigint, interval_start timestamp, interval_end timestamp, "
    "fetched_at timestamp, http_status int, payload string"
)

# One row per delivery of an event version.
DELIVERY_SCHEMA = (
    "delivery_id bigint, received_at timestamp, id string, "
    "geometry struct<type: string, coordinates: array<double>>, "
    "properties struct<mag: double, place: string, time: bigint, updated: bigint, felt: bigint, "
    "cdi: double, alert: string, status: string, sig: bigint, net: string, ids: string, "
    "magtype: string>"
)

DAILY_SUMMARY_SCHEMA = (
    "country string, continent string, day_ts timestamp, earthquakes_count bigint, "
    "avg_magnitude double, avg_depth double, avg_significance double"
)
CLASS_COUNTS_SCHEMA = "country string, continent string, magnitude_category string, earthquake_count bigint"
