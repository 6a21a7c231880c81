"""Queries for event revisions, aliases, duplicates and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismark.plans import revisions, seismicity
from seismark.plans.geocoding import ingest_index
from seismark.queries import shared_sql as sql
from seismark.queries.loads import create_warehouse_with_history
from seismark.queries.shared_sql import DELIVERIES_CTE, QUAKES_CTE, haversine_distance
from seismark.schemas import FACT_LON_LAT_COLUMNS
from seismark.session import run_concurrently
from seismark.sources.inputs import read_input


def revision_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply upserts and deletes to a copy of the event history and return the fact table."""
    warehouse, index = run_concurrently(
        spark,
        lambda: create_warehouse_with_history(spark, data_dir),
        lambda: ingest_index(read_input(spark, data_dir, "boundaries")),
    )
    revisions.apply_revisions(
        warehouse.facts, read_input(spark, data_dir, "feed_features"), index
    )
    return warehouse.facts.read().select(*FACT_LON_LAT_COLUMNS)


REVISION_UPSERT_SQL = f"""
WITH {QUAKES_CTE}, {DELIVERIES_CTE}, newest AS (
    SELECT * FROM deliveries WHERE complete AND significance IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY earthquake_id ORDER BY updated DESC NULLS LAST, delivery_id DESC) = 1
), {sql.nearest_outline_cte("newest", "boundaries", 300_000)}
SELECT earthquake_id, lon, lat, depth, magnitude, time, alert, significance, country, continent
FROM quakes ANTI JOIN newest USING (earthquake_id)
UNION ALL
SELECT earthquake_id, lon, lat, depth, magnitude, time, alert, significance, {sql.COUNTRY_CONTINENT_EXPRS}
FROM newest LEFT JOIN nearest USING (lon, lat) WHERE status IS DISTINCT FROM 'deleted'"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes between each event's first and latest version."""
    return revisions.revision_history(read_input(spark, data_dir, "feed_features"))


REVISION_HISTORY_SQL = f"""
WITH {DELIVERIES_CTE}, versions AS (
    SELECT *, count(*) OVER (PARTITION BY earthquake_id) AS delivery_count FROM deliveries
    WHERE earthquake_id IS NOT NULL AND updated IS NOT NULL AND isfinite(magnitude)
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY earthquake_id, updated)
)
SELECT earthquake_id, delivery_count, count(*) AS version_count,
       arg_min(magnitude, updated) AS first_magnitude,
       arg_max(magnitude, updated) AS last_magnitude,
       count(*) FILTER (magnitude != previous) AS magnitude_changes,
       count(DISTINCT time) AS time_count, max(updated) - min(updated) AS revision_span_ms
FROM (SELECT *, lag(magnitude) OVER (PARTITION BY earthquake_id ORDER BY updated) AS previous
      FROM versions)
GROUP BY ALL"""


def event_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs that different networks assigned to the same event."""
    return revisions.resolve_alias_groups(read_input(spark, data_dir, "feed_features"))


EVENT_ALIAS_GROUPS_SQL = """
WITH RECURSIVE mentions AS (
    SELECT delivery_id, trim(piece, ' ') AS name FROM (
        SELECT delivery_id, id AS piece FROM feed_features
        UNION ALL
        SELECT delivery_id, unnest(string_split(properties.ids, ',')) FROM feed_features)
    WHERE name != ''
), together AS (
    SELECT DISTINCT a.name AS a, b.name AS b FROM mentions a JOIN mentions b USING (delivery_id)
), reached(origin, name) AS (
    SELECT name, name FROM mentions
    UNION
    SELECT origin, b FROM reached JOIN together ON a = name WHERE b > origin
)
SELECT name AS earthquake_id, min(origin) AS group_id,
       count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY name"""


def cross_network_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of IDs from different networks that likely refer to the same earthquake."""
    return seismicity.find_cross_network_duplicates(
        read_input(spark, data_dir, "earthquake")
    )


CROSS_NETWORK_DUPLICATES_SQL = f"""
WITH {QUAKES_CTE}
SELECT a.earthquake_id AS first_id, b.earthquake_id AS second_id,
       min(abs(epoch_us(a.time) - epoch_us(b.time))) // 1000 AS gap_ms
FROM placed a JOIN placed b
    ON b.time BETWEEN a.time - INTERVAL 10 SECOND AND a.time + INTERVAL 10 SECOND
WHERE if(a.earthquake_id[:3] != b.earthquake_id[:3], a.earthquake_id < b.earthquake_id, false)
    AND {haversine_distance("a.", "b.")} <= 30000
GROUP BY ALL"""


def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the weaker events that follow each magnitude 6+ quake within 72 hours and 30 km."""
    return seismicity.count_aftershocks(read_input(spark, data_dir, "earthquake"))


AFTERSHOCK_COUNTS_SQL = f"""
WITH {QUAKES_CTE}, shocks AS (
    SELECT DISTINCT earthquake_id, time, position, magnitude, lon, lat
    FROM placed WHERE magnitude >= 6
), followers AS (
    SELECT m.*, f.earthquake_id AS follower, f.magnitude AS weaker
    FROM shocks m JOIN placed f ON f.time > m.time AND f.time <= m.time + INTERVAL 72 HOUR
    WHERE if(f.earthquake_id != m.earthquake_id, f.magnitude < m.magnitude, false)
        AND {haversine_distance("m.", "f.")} <= 30000
)
SELECT earthquake_id, time, position, magnitude, count(DISTINCT follower) AS aftershock_count,
       max(weaker) AS max_aftershock_magnitude
FROM shocks LEFT JOIN followers USING (earthquake_id, time, position, magnitude) GROUP BY ALL"""


def event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swarms and aftershock sequences by linking events within one hour and 10 km."""
    return seismicity.find_event_sequences(read_input(spark, data_dir, "earthquake"))


EVENT_SEQUENCES_SQL = f"""
WITH RECURSIVE {QUAKES_CTE}, once AS (
    SELECT *, row_number() OVER (ORDER BY time, earthquake_id) AS n FROM (
        SELECT * FROM placed QUALIFY row_number() OVER (
            PARTITION BY earthquake_id ORDER BY time, position, magnitude DESC) = 1)
), linked AS (
    SELECT a.n AS a, b.n AS b FROM once a JOIN once b
        ON b.time BETWEEN a.time - INTERVAL 1 HOUR AND a.time + INTERVAL 1 HOUR
    WHERE {haversine_distance("a.", "b.")} <= 10000
), reached(origin, n) AS (
    SELECT a, a FROM linked GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reached JOIN linked ON a = n WHERE b > origin
)
SELECT arg_min(earthquake_id, n) AS first_id, count(*) AS event_count, min(time) AS start_time,
       max(time) AS end_time, max(magnitude) AS max_magnitude
FROM once JOIN (SELECT n, min(origin) AS origin FROM reached GROUP BY n) USING (n)
GROUP BY origin HAVING count(*) > 1"""
