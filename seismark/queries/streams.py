"""Queries that run a table through a streaming job.

Jobs that depend on arrival order replay a sorted copy of the table, with a restart halfway
through. The others stream directly from the source table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from seismark.plans.revisions import ARRIVAL_ORDER
from seismark.queries import shared_sql as sql
from seismark.queries.shared_sql import DELIVERIES_CTE, QUAKES_CTE
from seismark.schemas import FACT_LON_LAT_COLUMNS
from seismark.sources.inputs import read_input, stream_input
from seismark.sources.warehouse import Warehouse
from seismark.streaming import aggregates, deliveries
from seismark.streaming.bursts import ActivityBursts
from seismark.streaming.documents import DocumentIngest
from seismark.streaming.runner import StreamJob, run_available_now, replay


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the documents into an empty fact table in arrival order, and return the table."""
    job = DocumentIngest(
        Warehouse.scratch(spark), read_input(spark, data_dir, "boundaries")
    )
    documents = read_input(spark, data_dir, "feed_documents")
    arrival_order = ("fetched_at", "document_id")
    facts = replay(
        job, documents.select(*arrival_order, "http_status", "payload"), arrival_order
    )
    return facts.select(*FACT_LON_LAT_COLUMNS, "document_id")


STREAM_INGEST_SQL = f"""
WITH {sql.DOCUMENTS_CTE}, {sql.FIRST_LOADED_CTE},
{sql.nearest_outline_cte("first_loaded", "boundaries", 300_000)}
SELECT earthquake_id, lon, lat, depth, magnitude, time, alert, significance, {sql.COUNTRY_CONTINENT_EXPRS},
       document_id
FROM first_loaded LEFT JOIN nearest USING (lon, lat)"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redeliveries and revisions by event ID and time, keeping the first delivery."""
    job = deliveries.DeliveryDeduplication(Warehouse.scratch(spark))
    return _replay_deliveries(
        job, data_dir, ["mag", "time", "alert", "sig"], "geometry"
    )


STREAM_DEDUPLICATE_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT earthquake_id, time, delivery_id, received_at, magnitude FROM deliveries WHERE complete
QUALIFY row_number() OVER (
    PARTITION BY earthquake_id, time ORDER BY received_at, delivery_id) = 1"""


def stream_alert_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one notification each time an event exceeds its previous highest alert level."""
    job = deliveries.AlertEscalations(Warehouse.scratch(spark))
    return _replay_deliveries(job, data_dir, ["alert"])


STREAM_ALERT_ESCALATIONS_SQL = f"""
WITH {DELIVERIES_CTE}, ranked AS (
    SELECT *, ['green', 'yellow', 'orange', 'red'] AS levels,
           list_position(levels, lower(trim(alert, ' '))) AS level,
           max(level) OVER (PARTITION BY earthquake_id ORDER BY received_at, delivery_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS highest
    FROM deliveries WHERE earthquake_id IS NOT NULL
)
SELECT earthquake_id, levels[level] AS alert, levels[highest] AS previous_alert, delivery_id,
       received_at
FROM ranked WHERE level > coalesce(highest, 0)"""


def stream_current_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain event counts per magnitude class as revisions reclassify or delete events."""
    job = deliveries.CurrentClassCounts(Warehouse.scratch(spark))
    return run_available_now(job, stream_input(spark, data_dir, "feed_features"))


STREAM_CURRENT_CLASS_COUNTS_SQL = f"""
WITH {DELIVERIES_CTE}, newest AS (
    SELECT * FROM deliveries WHERE complete QUALIFY row_number() OVER (
        PARTITION BY earthquake_id ORDER BY updated DESC NULLS LAST, delivery_id DESC) = 1
)
SELECT {sql.MAGNITUDE_CLASS_EXPR} AS magnitude_category, count(*) AS earthquake_count
FROM newest WHERE magnitude >= 3 AND status IS DISTINCT FROM 'deleted' GROUP BY ALL"""


def stream_review_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join each automatic report to its first review within 24 hours."""
    job = deliveries.ReviewMatching(Warehouse.scratch(spark))
    return _replay_deliveries(job, data_dir, ["status"])


STREAM_REVIEW_MATCHING_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT a.delivery_id, a.earthquake_id, r.delivery_id AS review_delivery_id,
       (epoch_us(r.received_at) - epoch_us(a.received_at)) // 1000000 AS delay_seconds
FROM deliveries a LEFT JOIN (FROM deliveries WHERE status = 'reviewed') r
    ON r.earthquake_id = a.earthquake_id
    AND r.received_at BETWEEN a.received_at AND a.received_at + INTERVAL 24 HOUR
WHERE a.earthquake_id IS NOT NULL AND a.status = 'automatic'
QUALIFY row_number() OVER (PARTITION BY a.delivery_id ORDER BY r.received_at, r.delivery_id) = 1"""


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's incomplete, null-significance and late-arriving features per hour."""
    job = aggregates.FeedQuality(Warehouse.scratch(spark))
    return run_available_now(job, stream_input(spark, data_dir, "feed_features"))


STREAM_FEED_QUALITY_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS delivery_count,
       count(*) FILTER (NOT complete) AS skipped_count,
       count(*) FILTER (complete AND significance IS NULL) AS null_sig_count,
       count(*) FILTER (complete AND received_at > time + INTERVAL 24 HOUR) AS late_count
FROM deliveries GROUP BY ALL"""


def stream_country_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily country summary as fact rows arrive."""
    job = aggregates.CountryDaily(Warehouse.scratch(spark))
    return run_available_now(job, stream_input(spark, data_dir, "earthquake"))


STREAM_COUNTRY_DAILY_SQL = f"""
WITH {QUAKES_CTE}
SELECT country, continent, event_date::TIMESTAMP AS day_ts, {sql.DAILY_MEASURES}
FROM named GROUP BY ALL"""


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events per continent over 24-hour windows that slide every six hours."""
    job = aggregates.SlidingActivity(Warehouse.scratch(spark))
    return run_available_now(job, stream_input(spark, data_dir, "earthquake"))


STREAM_SLIDING_ACTIVITY_SQL = f"""
WITH {QUAKES_CTE}, windows AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, time) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM named
)
SELECT continent, window_start, window_start + INTERVAL 24 HOUR AS window_end,
       count(*) AS earthquakes_count, avg(magnitude) AS avg_magnitude,
       max(magnitude) AS max_magnitude
FROM windows GROUP BY ALL"""


def stream_activity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of activity by sessionizing incoming events per grid cell."""
    job = ActivityBursts(Warehouse.scratch(spark))
    return run_available_now(job, stream_input(spark, data_dir, "earthquake"))


STREAM_ACTIVITY_BURSTS_SQL = f"""
WITH {QUAKES_CTE}, marked AS (
    SELECT floor(lon)::INT AS cell_lon, floor(lat)::INT AS cell_lat, time, magnitude,
           time - INTERVAL 1 HOUR > lag(time) OVER (PARTITION BY cell_lon, cell_lat ORDER BY time)
               AS opens
    FROM placed
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cell_lon, cell_lat ORDER BY time) AS burst
    FROM marked
)
SELECT cell_lon, cell_lat, min(time) AS start_time, max(time) AS end_time,
       count(*) AS earthquake_count, max(magnitude) AS max_magnitude
FROM numbered GROUP BY cell_lon, cell_lat, burst HAVING count(*) >= 3"""


def _replay_deliveries(
    job: StreamJob, data_dir: str, properties: list[str], *extra_columns: str
) -> DataFrame:
    """Replay the deliveries through ``job``, selecting only the properties and columns it reads."""
    properties_struct = struct(*(f"properties.{name}" for name in properties)).alias(
        "properties"
    )
    delivery_log = read_input(job.spark, data_dir, "feed_features")
    return replay(
        job,
        delivery_log.select(*ARRIVAL_ORDER, "id", properties_struct, *extra_columns),
        ARRIVAL_ORDER,
    )
