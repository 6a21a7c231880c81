"""Data quality audits of the feeds and reconciliation with the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, datediff, expr

from seismark.functions.features import is_complete
from seismark.functions.utc import utc_date
from seismark.operators.calendar import fill_missing_days, materialize_with_date_range
from seismark.operators.materialize import materialize
from seismark.schemas import EVENT_KEY
from seismark.sources.geojson import parse_documents, explode_features

_REQUEST_KEY = ("feed_id", "interval_start")


def audit_documents(documents: DataFrame) -> DataFrame:
    """Return each document's expected load outcome and its kept and skipped feature counts."""
    features = explode_features(
        parse_documents(documents), "document_id", "feed_id", "failure", keep_empty=True
    )
    conditions = {
        "feature_count": "feature_index IS NOT NULL",
        "kept_count": "kept",
        "skipped_count": "feature_index IS NOT NULL AND NOT kept",
        "null_sig_count": "kept AND significance IS NULL",
    }
    outcome = f"coalesce(failure, IF(bool_or({conditions['null_sig_count']}), 'invalid', 'ok'))"
    count_exprs = (
        f"IF(failure IS NULL, count_if({condition}), NULL) AS {name}"
        for name, condition in conditions.items()
    )
    return (
        features.withColumn("kept", is_complete())
        .groupBy("document_id", "feed_id", "failure")
        .agg(expr(f"{outcome} AS outcome"), *map(expr, count_exprs))
        .drop("failure")
    )


def feed_gaps(documents: DataFrame) -> DataFrame:
    """Find each feed's date ranges that have no parseable document and need a backfill.

    Every feed is expected to cover the full date range requested across all feeds.
    """
    daily_counts, first_day, last_day = materialize_with_date_range(
        parse_documents(documents)
        .groupBy("feed_id", utc_date("interval_start").alias("event_date"))
        .agg(
            expr("count(*) AS attempts"), expr("count_if(failure IS NULL) AS readable")
        )
    )
    # Gaps and islands: consecutive missing days share the same running total of parseable documents.
    gap_id_sql = "sum(readable) OVER (PARTITION BY feed_id ORDER BY event_date) AS run"
    return (
        fill_missing_days(daily_counts, "feed_id", first_day, last_day)
        .selectExpr("*", gap_id_sql)
        .filter("readable = 0")
        .groupBy("feed_id", "run")
        .agg(
            expr("min(event_date) AS first_day"),
            expr("max(event_date) AS last_day"),
            expr("count(*) AS day_count"),
            expr("sum(attempts) AS attempt_count"),
        )
        .drop("run")
    )


def refetch_changes(documents: DataFrame) -> DataFrame:
    """Find IDs added, withdrawn or revised between a feed's first and last response for a day.

    An ID is revised if its set of (time, magnitude) pairs differs.
    """
    refetched_df = _parse_first_and_last_documents(documents).filter(
        "first_id != last_id"
    )
    return (
        explode_features(refetched_df, *_REQUEST_KEY, "is_last")
        .filter("earthquake_id IS NOT NULL")
        .groupBy(*_REQUEST_KEY, "earthquake_id", "time", "magnitude")
        .agg(expr("bool_or(NOT is_last) AS before"), expr("bool_or(is_last) AS after"))
        .groupBy(*_REQUEST_KEY, "earthquake_id")
        .agg(expr("""CASE WHEN NOT bool_or(before) THEN 'added'
                WHEN NOT bool_or(after) THEN 'withdrawn'
                WHEN bool_or(before != after) THEN 'revised' END AS change"""))
        .filter("change IS NOT NULL")
    )


def reconcile_event_keys(documents: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile event keys in the latest fetched documents with the stored events, per UTC day."""
    latest_features = explode_features(
        _parse_first_and_last_documents(documents).filter("is_last")
    )
    feed_events = latest_features.filter(is_complete()).selectExpr(
        *EVENT_KEY, "magnitude AS fed", "NULL AS stored"
    )
    return (
        feed_events.union(events.selectExpr(*EVENT_KEY, "NULL", "magnitude"))
        .groupBy(*EVENT_KEY)
        .agg(expr("max(fed) AS fed"), expr("max(stored) AS stored"))
        .groupBy(utc_date("time").alias("event_date"))
        .agg(
            expr("count_if(fed = stored) AS equal_count"),
            expr("count_if(fed != stored) AS differing_count"),
            expr("count_if(stored IS NULL) AS feed_only_count"),
            expr("count_if(fed IS NULL) AS fact_only_count"),
        )
    )


def profile_load_delays(events: DataFrame) -> DataFrame:
    """Return the distribution of load delays in days per continent, to size a lookback window."""
    delay = datediff(utc_date("loaded_at"), utc_date("time")).alias("delay_days")
    return (
        events.groupBy("continent", delay)
        .agg(count("*").alias("row_count"))
        .selectExpr(
            "*",
            "sum(row_count) OVER (PARTITION BY continent ORDER BY delay_days) "
            "/ sum(row_count) OVER (PARTITION BY continent) AS cumulative_share",
        )
    )


def _parse_first_and_last_documents(documents: DataFrame) -> DataFrame:
    """Return the first and last parseable document per feed and interval, parsing only once."""
    parsed_df = parse_documents(documents).filter("failure IS NULL")
    materialized_df = materialize(
        parsed_df.select("document_id", *_REQUEST_KEY, "fetched_at", "features")
    )
    first_and_last_ids = (
        materialized_df.groupBy(*_REQUEST_KEY)
        .agg(
            expr("min(struct(fetched_at, document_id)).document_id AS first_id"),
            expr("max(struct(fetched_at, document_id)).document_id AS last_id"),
        )
        .selectExpr(
            "*", "explode(array_distinct(array(first_id, last_id))) AS document_id"
        )
        .drop(*_REQUEST_KEY)
    )
    return materialized_df.join(first_and_last_ids, "document_id").selectExpr(
        "*", "document_id = last_id AS is_last"
    )
