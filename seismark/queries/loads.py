"""Queries that load and maintain the fact table."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from seismark.functions.utc import midnight, utc_date
from seismark.operators.validation import count_violations
from seismark.plans import audits, ingest, maintenance, rollback, staging
from seismark.plans.summaries import refresh_summaries
from seismark.queries import shared_sql as sql
from seismark.queries.shared_sql import FACT_SELECT_LIST, QUAKES_CTE, STAGED_CTE
from seismark.schemas import FACT_COLUMNS
from seismark.session import RetryPolicy
from seismark.sources.inputs import read_input
from seismark.sources.services import RecordedService
from seismark.sources.warehouse import Warehouse

_TIME_FILTERS = {
    "local_day": ("2024-03-10T00:00:00-08:00", "2024-03-11T00:00:00-07:00"),
    "to_midnight": ("2024-02-27T18:30:00Z", "2024-03-01T00:00:00Z"),
    "since": ("2024-04-26T00:00:00Z", None),
}


def create_warehouse_with_history(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse and load the event history into its fact table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.facts.load(read_input(spark, data_dir, "earthquake"))
    return warehouse


def daily_ingest(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Land, flatten, geocode, validate and merge the fetched documents; return the fact table."""
    warehouse = Warehouse.scratch(spark)
    attempts = read_input(spark, data_dir, "feed_documents")
    outlines = read_input(spark, data_dir, "boundaries")
    history = read_input(spark, data_dir, "earthquake")
    ingest.ingest_attempts(warehouse, attempts, outlines, first_day, last_day, history)
    return warehouse.facts.read().select(*FACT_COLUMNS)


DAILY_INGEST_SQL = f"""
WITH {QUAKES_CTE}, {sql.DOCUMENTS_CTE}, {sql.FIRST_LOADED_CTE},
{sql.nearest_outline_cte("first_loaded", "boundaries", 300_000)}
SELECT {FACT_SELECT_LIST} FROM quakes
UNION ALL
SELECT earthquake_id, position, depth, magnitude, time, alert, significance, {sql.COUNTRY_CONTINENT_EXPRS}
FROM first_loaded LEFT JOIN nearest USING (lon, lat) ANTI JOIN quakes USING (earthquake_id, time)"""


def live_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each feed's daily runs against recorded responses and return each run's outcome."""
    responses = read_input(spark, data_dir, "feed_documents")
    day = utc_date("interval_start")
    date_range = (
        bound or date.today() for bound in responses.agg(F.min(day), F.max(day)).first()
    )
    return ingest.ingest_feeds(
        create_warehouse_with_history(spark, data_dir),
        RecordedService(responses),
        responses.select("feed_id"),
        *date_range,
        outlines=read_input(spark, data_dir, "boundaries"),
        retry=RetryPolicy(delay_seconds=0),
    )


LIVE_FEED_INGEST_SQL = f"""
WITH {QUAKES_CTE}, {sql.DOCUMENTS_CTE}, answers AS (
    SELECT * FROM (
        SELECT *, interval_start::DATE AS interval_day, row_number() OVER (
            PARTITION BY feed_id, interval_start::DATE ORDER BY fetched_at, document_id) AS request
        FROM documents)
    WHERE http_status = 200 AND request <= 3
    QUALIFY request = min(request) OVER (PARTITION BY feed_id, interval_day)
), tallies AS (
    SELECT document_id, count(*) FILTER (complete) AS kept, count(*) - kept AS skipped,
           bool_or(complete AND (significance IS NULL OR abs(lon) > 180 OR abs(lat) > 90)) AS bad
    FROM features GROUP BY document_id
), inserted AS (
    SELECT * FROM features JOIN answers USING (document_id) JOIN tallies USING (document_id)
    ANTI JOIN quakes USING (earthquake_id, time) WHERE complete AND NOT bad
    QUALIFY rank() OVER (PARTITION BY earthquake_id, time ORDER BY interval_day, feed_id) = 1
), {sql.nearest_outline_cte("inserted", "boundaries", 300_000)}, additions AS (
    SELECT document_id, count(*) AS added, count(*) FILTER (zone_id IS NULL) AS unmatched
    FROM inserted LEFT JOIN nearest USING (lon, lat) GROUP BY document_id
), runs AS (
    FROM (SELECT DISTINCT feed_id FROM documents),
         (SELECT unnest(generate_series(min(interval_start)::DATE, max(interval_start)::DATE,
              INTERVAL 1 DAY))::DATE AS interval_day FROM documents)
)
SELECT feed_id, interval_day, coalesce(request, 3) AS request_count,
       CASE WHEN request IS NULL THEN 'http_error' WHEN NOT readable THEN 'malformed'
            WHEN bad THEN 'invalid' ELSE 'ok' END AS outcome,
       if(NOT bad, kept, 0) AS kept_count, if(NOT bad, skipped, 0) AS skipped_count,
       coalesce(added, 0) AS inserted_count, coalesce(unmatched, 0) AS unmatched_count
FROM runs LEFT JOIN answers USING (feed_id, interval_day)
LEFT JOIN tallies USING (document_id) LEFT JOIN additions USING (document_id)"""


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schema violations that would fail a load, per staged batch and required column."""
    return count_violations(
        read_input(spark, data_dir, "earthquake_staging"), "run_date"
    )


SCHEMA_VIOLATIONS_SQL = f"""
WITH {STAGED_CTE}, cells AS (
    SELECT run_date, valid,
           position IS NOT NULL AND NOT coalesce(abs(lon) <= 180 AND abs(lat) <= 90, false)
               AS misplaced,
           unnest(['earthquake_id', 'position', 'depth', 'magnitude', 'time', 'significance'])
               AS column_name,
           unnest([earthquake_id IS NULL, position IS NULL, depth IS NULL, magnitude IS NULL,
               time IS NULL, significance IS NULL]) AS is_null
    FROM staged
)
SELECT run_date, column_name, count(*) AS row_count, count(*) FILTER (is_null) AS null_count,
       count(*) FILTER (column_name = 'position' AND misplaced) AS invalid_count,
       bool_and(valid) AS batch_ok
FROM cells GROUP BY ALL"""


def staged_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid staged batches (insert-only) and return the fact table with ``run_date``."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    staging.merge_batches(warehouse, read_input(spark, data_dir, "earthquake_staging"))
    return warehouse.facts.read().select(*FACT_COLUMNS, "run_date")


STAGED_MERGE_SQL = f"""
WITH {QUAKES_CTE}, {STAGED_CTE}, loading AS (
    SELECT * FROM staged QUALIFY bool_and(valid) OVER (PARTITION BY run_date)
)
SELECT {FACT_SELECT_LIST}, NULL::DATE AS run_date FROM quakes
UNION ALL
SELECT {FACT_SELECT_LIST}, run_date FROM loading ANTI JOIN quakes USING (earthquake_id, time)
QUALIFY run_date = min(run_date) OVER (PARTITION BY earthquake_id, time)"""


def ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a merge after the first of two writes, resume it and return daily totals."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    batches = read_input(spark, data_dir, "earthquake_staging")
    staging.merge_batches(
        warehouse, batches, writes=2, should_stop=lambda inserted: True
    )

    restarted_warehouse = Warehouse(spark, warehouse.root)
    staging.merge_batches(restarted_warehouse, batches)
    return maintenance.compute_merge_totals(restarted_warehouse.facts.read())


INGEST_RESTART_SQL = f"""
SELECT time::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT (earthquake_id, time)) AS key_count, count(run_date) AS inserted_count,
       sum(significance)::BIGINT AS significance_sum
FROM ({STAGED_MERGE_SQL}) GROUP BY ALL"""


def merge_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid staged rows, insert one row per new key and return the inserted rows."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    staging.merge_tolerantly(
        warehouse, read_input(spark, data_dir, "earthquake_staging")
    )
    return (
        warehouse.facts.read()
        .filter("run_date IS NOT NULL")
        .select(*FACT_COLUMNS, "run_date")
    )


MERGE_DEDUPLICATED_SQL = f"""
WITH {QUAKES_CTE}, {STAGED_CTE}
SELECT {FACT_SELECT_LIST}, run_date FROM staged ANTI JOIN quakes USING (earthquake_id, time) WHERE valid
QUALIFY row_number() OVER (
    PARTITION BY earthquake_id, time ORDER BY run_date, {sql.TIE_BREAK_ORDER}) = 1"""


def merge_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and count replays, ignored revisions, retimed and new events per batch."""
    batches = read_input(spark, data_dir, "earthquake_staging")
    return staging.preview_merge(batches, read_input(spark, data_dir, "earthquake"))


MERGE_OUTCOMES_SQL = """
SELECT run_date, outcome, count(*) AS row_count FROM (
    SELECT run_date, CASE
        WHEN earthquake_id IS NULL OR time IS NULL THEN 'no_key'
        WHEN EXISTS (FROM earthquake e WHERE e.earthquake_id = s.earthquake_id AND e.time = s.time
            AND e.position = s.position AND e.depth = s.depth AND e.magnitude = s.magnitude)
            THEN 'replay'
        WHEN EXISTS (FROM earthquake e WHERE e.earthquake_id = s.earthquake_id AND e.time = s.time)
            THEN 'revision_ignored'
        WHEN EXISTS (FROM earthquake e WHERE e.earthquake_id = s.earthquake_id) THEN 'retimed'
        ELSE 'new' END AS outcome
    FROM earthquake_staging s)
GROUP BY ALL"""


def fact_table_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load the history into the fact table and return statistics per date partition."""
    return maintenance.describe_days(
        create_warehouse_with_history(spark, data_dir).facts.read()
    )


FACT_TABLE_WRITE_SQL = f"""
WITH {QUAKES_CTE}
SELECT * FROM (
    SELECT event_date, count(*) AS row_count, count(DISTINCT earthquake_id) AS id_count,
           min(time) AS first_time, max(time) AS last_time,
           sum(significance)::BIGINT AS significance_sum
    FROM quakes GROUP BY ALL
) LEFT JOIN (
    SELECT event_date, min(lon) AS west, min(lat) AS south, max(lon) AS east, max(lat) AS north
    FROM placed GROUP BY ALL
) USING (event_date)"""


def fact_day_range(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 2, 26),
    last_day: date = date(2024, 3, 3),
) -> DataFrame:
    """Load the history, register it for SQL as ``earthquake_facts`` and read a date range."""
    facts = create_warehouse_with_history(spark, data_dir).facts
    facts.register("earthquake_facts")
    return facts.read_days(first_day, last_day).select(*FACT_COLUMNS, "event_date")


FACT_DAY_RANGE_SQL = f"""
WITH {QUAKES_CTE}
SELECT {FACT_SELECT_LIST}, event_date FROM quakes WHERE time >= '2024-02-26' AND time < '2024-03-04'"""


def fact_time_filter(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, tuple[str | None, str | None]] = _TIME_FILTERS,
) -> DataFrame:
    """Load the history and read each named time range, pruning partitions outside the range."""
    facts = create_warehouse_with_history(spark, data_dir).facts
    facts.register("earthquake_facts")

    def read_time_range(name: str) -> DataFrame:
        start, end = (
            bound and datetime.fromisoformat(bound) for bound in filters[name]
        )
        df = facts.read_between(start, end)
        return df.select(lit(name).alias("filter_name"), *FACT_COLUMNS)

    return reduce(DataFrame.union, map(read_time_range, filters))


FACT_TIME_FILTER_SQL = f"""
WITH {QUAKES_CTE}, filters (filter_name, opens, closes) AS (
    VALUES ('local_day', '2024-03-10 08:00', '2024-03-11 07:00'),
           ('to_midnight', '2024-02-27 18:30', '2024-03-01'), ('since', '2024-04-26', 'infinity')
)
SELECT filter_name, {FACT_SELECT_LIST}
FROM quakes JOIN filters ON time >= opens::TIMESTAMP AND time < closes::TIMESTAMP"""


def load_rollback(spark: SparkSession, data_dir: str, hours: int = 96) -> DataFrame:
    """Roll back the last ``hours`` of loads and return daily fact counts and both summaries."""
    warehouse = create_warehouse_with_history(spark, data_dir)
    refresh_summaries(warehouse, full_refresh=True)
    if last_load_time := rollback.get_last_load_time(warehouse):
        rollback.roll_back(warehouse, last_load_time - timedelta(hours=hours))

    day = midnight("event_date").alias("day_ts")
    tables = {
        "earthquake": warehouse.facts.read().groupBy(day).count(),
        "country_earthquakes": warehouse.daily_summary.read(),
        "magnitude_summary": warehouse.class_counts.read(),
    }
    column_renames = dict.fromkeys(("count", "earthquakes_count"), "earthquake_count")
    labeled_dfs = (
        df.withColumnsRenamed(column_renames).withColumn("table_name", lit(name))
        for name, df in tables.items()
    )
    dimensions = "table_name", "country", "continent", "day_ts", "magnitude_category"
    measures = "earthquake_count", "avg_magnitude", "avg_depth", "avg_significance"
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, labeled_dfs).select(*dimensions, *measures)


LOAD_ROLLBACK_SQL = f"""
WITH {QUAKES_CTE}, restored AS (
    SELECT *, event_date::TIMESTAMP AS day_ts FROM quakes
    WHERE loaded_at <= (SELECT max(loaded_at) - INTERVAL 96 HOUR FROM quakes)
)
SELECT 'country_earthquakes' AS table_name, country, continent, day_ts,
       NULL::VARCHAR AS magnitude_category, count(*) AS earthquake_count,
       avg(magnitude) AS avg_magnitude, avg(depth) AS avg_depth,
       avg(significance) AS avg_significance
FROM restored WHERE country IS NOT NULL GROUP BY ALL
UNION ALL BY NAME
SELECT 'earthquake' AS table_name, day_ts, count(*) AS earthquake_count FROM restored GROUP BY ALL
UNION ALL BY NAME
SELECT 'magnitude_summary' AS table_name, country, continent,
       {sql.MAGNITUDE_CLASS_EXPR} AS magnitude_category, count(*) AS earthquake_count
FROM restored WHERE country IS NOT NULL AND magnitude >= 3 GROUP BY ALL"""


def fact_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history by load date, compact fragmented partitions and compare file counts."""
    facts = Warehouse.scratch(spark).facts
    maintenance.append_by_load_day(facts, read_input(spark, data_dir, "earthquake"))
    layout_before = maintenance.compact(facts).selectExpr(
        "event_date", "fragmented AS compacted", "file_count AS files_before"
    )
    comparison = maintenance.describe_file_layout(facts).join(
        layout_before, "event_date"
    )
    return comparison.selectExpr(
        "* EXCEPT (file_count, fragmented)", "file_count AS files_after"
    )


def fact_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a fact table with one row per event and report the duplicates removed for each."""
    events = read_input(spark, data_dir, "earthquake")
    return maintenance.deduplicate(Warehouse.scratch(spark).facts, events)


FACT_DEDUPLICATE_SQL = f"""
WITH {QUAKES_CTE}
SELECT {FACT_SELECT_LIST}, count(*) OVER (PARTITION BY earthquake_id) - 1 AS removed_count FROM quakes
QUALIFY row_number() OVER (
    PARTITION BY earthquake_id ORDER BY loaded_at DESC, time DESC, {sql.TIE_BREAK_ORDER}) = 1"""


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load delay distribution per continent, to help choose a lookback window."""
    return audits.profile_load_delays(read_input(spark, data_dir, "earthquake"))


LOAD_DELAY_PROFILE_SQL = f"""
WITH {QUAKES_CTE}, delays AS (
    SELECT continent, (loaded_at::DATE - event_date)::INT AS delay_days,
           cume_dist() OVER (PARTITION BY continent ORDER BY delay_days) AS share
    FROM quakes
)
SELECT continent, delay_days, count(*) AS row_count, max(share) AS cumulative_share
FROM delays GROUP BY ALL"""
