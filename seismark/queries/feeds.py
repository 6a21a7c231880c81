"""Queries that fetch, land, parse and audit feed documents."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seismark.functions.features import select_complete_features
from seismark.plans import audits, extract, ingest
from seismark.queries.shared_sql import DELIVERIES_CTE, DOCUMENTS_CTE, QUAKES_CTE
from seismark.sources.inputs import read_input
from seismark.sources.services import ArchiveService
from seismark.sources.warehouse import Warehouse


def feed_extract(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 5, 15),
) -> DataFrame:
    """Backfill the landing zone from the delivery log and count the features per day."""
    warehouse = Warehouse.scratch(spark)
    service = ArchiveService(read_input(spark, data_dir, "feed_features"))
    extract.extract_days(warehouse, service, first_day, last_day)
    return extract.count_features_per_interval(warehouse.landing.read())


FEED_EXTRACT_SQL = f"""
WITH {DELIVERIES_CTE}, intervals AS (
    SELECT day AS opens, day + INTERVAL 1 DAY AS closes
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-05-15', INTERVAL 1 DAY) days(day)
)
SELECT strftime(opens, 'earthquake_%Y%m%d') || strftime(closes, '-%Y%m%d.json') AS label,
       strftime(opens, '%Y-%m-%dT%H:%M:%SZ') AS starttime,
       strftime(closes, '%Y-%m-%dT%H:%M:%SZ') AS endtime, 'geojson' AS format,
       count(delivery_id) AS feature_count, count(DISTINCT earthquake_id) AS id_count
FROM intervals LEFT JOIN deliveries ON time BETWEEN opens AND closes
GROUP BY opens, closes"""


def raw_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest successful response per feed and day, and return a checksum manifest."""
    warehouse = Warehouse.scratch(spark)
    extract.land_attempts(warehouse, read_input(spark, data_dir, "feed_documents"))
    return extract.build_landing_manifest(warehouse.landing.read())


RAW_LANDING_SQL = """
SELECT feed_id, strftime(make_timestamp(epoch_us(interval_start)), 'earthquake_%Y%m%d')
           || strftime(make_timestamp(epoch_us(interval_end)), '-%Y%m%d.json') AS label,
       document_id, strlen(payload) AS byte_count, sha256(payload) AS sha256
FROM feed_documents WHERE http_status = 200 AND payload IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY feed_id, label ORDER BY fetched_at DESC, document_id DESC) = 1"""


def geojson_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the parseable GeoJSON documents into one typed row per feature."""
    documents = read_input(spark, data_dir, "feed_documents")
    return ingest.flatten_documents(Warehouse.scratch(spark), documents)


GEOJSON_FLATTEN_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT document_id, feature_index, earthquake_id, lon, lat, depth, magnitude, time, alert,
       significance
FROM features"""


def warehouse_load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format complete features for an external warehouse, using WKT and ISO-8601 strings."""
    return ingest.build_export_rows(read_input(spark, data_dir, "feed_documents"))


WAREHOUSE_LOAD_ROWS_SQL = f"""
WITH {DOCUMENTS_CTE}
SELECT document_id, feature_index, earthquake_id, position, depth, magnitude,
       replace(strftime(time, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS time_text,
       alert, significance
FROM features WHERE complete"""


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid deliveries as flat rows (the complement of ``rejected_events``)."""
    return select_complete_features(
        read_input(spark, data_dir, "feed_features"), "delivery_id"
    )


VALID_EVENTS_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT delivery_id, earthquake_id, lon, lat, depth, magnitude, time, alert, significance
FROM deliveries WHERE complete"""


def rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid deliveries and return them with their rejection reasons."""
    deliveries = read_input(spark, data_dir, "feed_features")
    rejected, _ = ingest.quarantine_deliveries(Warehouse.scratch(spark), deliveries)
    return rejected.rows


REJECTED_EVENTS_SQL = f"""
WITH {DELIVERIES_CTE}, rejected AS (
    SELECT * REPLACE (if(isfinite(lon), lon, NULL) AS lon, if(isfinite(lat), lat, NULL) AS lat,
        if(isfinite(depth), depth, NULL) AS depth,
        if(isfinite(magnitude), magnitude, NULL) AS magnitude)
    FROM deliveries WHERE NOT complete
)
SELECT delivery_id, earthquake_id, lon, lat, depth, magnitude, concat_ws(',',
    if(earthquake_id IS NULL, 'earthquake_id', NULL), if(lon IS NULL, 'lon', NULL),
    if(lat IS NULL, 'lat', NULL), if(depth IS NULL, 'depth', NULL),
    if(magnitude IS NULL, 'magnitude', NULL), if(time IS NULL, 'time', NULL),
    if(coordinate_count > 3, 'extra_coordinates', NULL)) AS reasons
FROM rejected"""


def document_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fetched document's expected load outcome and kept and skipped feature counts."""
    return audits.audit_documents(read_input(spark, data_dir, "feed_documents"))


DOCUMENT_AUDIT_SQL = f"""
WITH {DOCUMENTS_CTE}, counts AS (
    SELECT document_id, count(feature_index) AS feature_count,
           count(*) FILTER (complete) AS kept_count,
           count(*) FILTER (NOT complete) AS skipped_count,
           count(*) FILTER (complete AND significance IS NULL) AS null_sig_count
    FROM documents LEFT JOIN features USING (document_id) WHERE readable GROUP BY document_id
)
SELECT document_id, feed_id,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN NOT readable THEN 'malformed'
            WHEN null_sig_count > 0 THEN 'invalid' ELSE 'ok' END AS outcome,
       feature_count, kept_count, skipped_count, null_sig_count
FROM documents LEFT JOIN counts USING (document_id)"""


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges where a feed has no parseable document and needs a backfill."""
    return audits.feed_gaps(read_input(spark, data_dir, "feed_documents"))


FEED_GAPS_SQL = f"""
WITH {DOCUMENTS_CTE}, expected AS (
    SELECT feed_id, unnest(generate_series((SELECT min(interval_start::DATE) FROM documents),
        (SELECT max(interval_start::DATE) FROM documents), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT DISTINCT feed_id FROM documents)
), missing AS (
    SELECT e.feed_id, day, count(document_id) AS attempts,
           day - row_number() OVER (PARTITION BY e.feed_id ORDER BY day)::INT AS run
    FROM expected e LEFT JOIN documents d ON d.feed_id = e.feed_id AND interval_start::DATE = day
    GROUP BY e.feed_id, day HAVING count(*) FILTER (readable) = 0
)
SELECT feed_id, min(day) AS first_day, max(day) AS last_day, count(*) AS day_count,
       sum(attempts)::BIGINT AS attempt_count
FROM missing GROUP BY feed_id, run"""


def refetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events added, withdrawn or revised between a feed's first and last response per day."""
    return audits.refetch_changes(read_input(spark, data_dir, "feed_documents"))


REFETCH_CHANGES_SQL = f"""
WITH {DOCUMENTS_CTE}, ends AS (
    SELECT feed_id, interval_start,
           first(document_id ORDER BY fetched_at, document_id) AS first_id,
           last(document_id ORDER BY fetched_at, document_id) AS last_id
    FROM documents WHERE readable GROUP BY ALL
), versions AS (
    SELECT feed_id, interval_start, earthquake_id,
           list_sort(list(DISTINCT concat(time, '/', magnitude + 0))
               FILTER (document_id = first_id)) AS earlier,
           list_sort(list(DISTINCT concat(time, '/', magnitude + 0))
               FILTER (document_id = last_id)) AS later
    FROM ends JOIN features ON document_id IN (first_id, last_id)
    WHERE earthquake_id IS NOT NULL GROUP BY ALL
)
SELECT feed_id, interval_start, earthquake_id,
       CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'withdrawn'
            ELSE 'revised' END AS change
FROM versions WHERE earlier IS DISTINCT FROM later"""


def feed_fact_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored events against the latest fetched documents, by event date."""
    documents = read_input(spark, data_dir, "feed_documents")
    return audits.reconcile_event_keys(
        documents, read_input(spark, data_dir, "earthquake")
    )


FEED_FACT_RECONCILE_SQL = f"""
WITH {DOCUMENTS_CTE}, {QUAKES_CTE}, latest AS (
    SELECT document_id FROM documents WHERE readable
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, interval_start ORDER BY fetched_at DESC, document_id DESC) = 1
), fed_keys AS (
    SELECT earthquake_id, time, max(magnitude) AS fed
    FROM features JOIN latest USING (document_id) WHERE complete GROUP BY ALL
), held_keys AS (
    SELECT earthquake_id, time, max(magnitude) AS held FROM quakes GROUP BY ALL
)
SELECT time::DATE AS event_date, count(*) FILTER (fed = held) AS equal_count,
       count(*) FILTER (fed != held) AS differing_count,
       count(*) FILTER (held IS NULL) AS feed_only_count,
       count(*) FILTER (fed IS NULL) AS fact_only_count
FROM fed_keys FULL JOIN held_keys USING (earthquake_id, time) GROUP BY ALL"""
