"""Daily ingestion of feed documents into the fact table."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from enum import Enum

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import coalesce, col, expr, lit, nullif

from seismark.functions.features import flatten_features, is_complete, skip_reasons
from seismark.functions.utc import (
    collect_utc_dates,
    format_iso_offset,
    start_of_day,
    utc_date,
)
from seismark.operators.materialize import prepare_join_side, materialize
from seismark.operators.merge import insert_if_absent
from seismark.operators.outline_index import OutlineIndex
from seismark.operators.validation import (
    SchemaViolationError,
    failed_batches,
    violations,
)
from seismark.plans.boundaries import ensure_boundaries
from seismark.plans.extract import extract_days, land_attempts, send_requests
from seismark.plans.geocoding import ingest_index, tag_countries
from seismark.session import RetryPolicy, run_concurrently
from seismark.sources.geojson import parse_documents, explode_features
from seismark.sources.services import EventService, build_daily_requests
from seismark.sources.tables import write_with_metrics
from seismark.sources.warehouse import Report, Warehouse

log = logging.getLogger(__name__)

_FEATURE_KEY = ("document_id", "feature_index")
_COUNT_COLUMNS = ("kept_count", "skipped_count", "inserted_count", "unmatched_count")
_REJECTED_COLUMNS = ("earthquake_id", "lon", "lat", "depth", "magnitude", "reasons")


class OnInvalid(Enum):
    """How to handle a complete feature that violates the fact schema, e.g. with a null ``sig``.

    An unparseable document is never loaded, and under ``FAIL_RUN`` it also fails the run.
    """

    SKIP_FEATURE = "skip-feature"
    SKIP_DOCUMENT = "skip-document"
    FAIL_RUN = "fail-run"


@dataclass(frozen=True)
class IngestResult:
    """Result of a load. If requested, ``by_document`` holds kept, skipped and inserted counts."""

    inserted: int
    skipped_features: Report
    failed_documents: Report
    by_document: DataFrame | None = None


def ingest_attempts(
    warehouse: Warehouse,
    attempts: DataFrame,
    outlines: DataFrame | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
    history: DataFrame | None = None,
) -> IngestResult:
    """Land recorded fetch attempts, including refetches, and load them in fetch order.

    ``first_day`` and ``last_day`` filter intervals by start date: pass the same day for a single
    interval, or ``None`` for no bound. ``outlines`` and ``history`` bootstrap a new warehouse: each
    is written only if its table does not exist yet.
    """
    if first_day:
        attempts = attempts.filter(col("interval_start") >= start_of_day(first_day))
    if last_day:
        attempts = attempts.filter(
            col("interval_start") < start_of_day(last_day + timedelta(1))
        )
    tasks = [
        lambda: ingest_index(ensure_boundaries(warehouse, outlines)),
        lambda: land_attempts(warehouse, attempts, keep_refetches=True),
    ]
    if history is not None and not warehouse.facts.partitions():
        tasks.append(lambda: warehouse.facts.load(history))
    index, *_ = run_concurrently(warehouse.spark, *tasks)
    return load_documents(
        warehouse, warehouse.landing.read_intervals(first_day, last_day), index
    )


def ingest_from_service(
    warehouse: Warehouse,
    service: EventService,
    first_day: date | None = None,
    last_day: date | None = None,
    feed_id: int = 0,
    retry: RetryPolicy = RetryPolicy(),
    on_invalid: OnInvalid = OnInvalid.FAIL_RUN,
) -> IngestResult:
    """Run the scheduled ingestion: fetch, land and load documents from an event service.

    Defaults to the last complete UTC day. Pass ``first_day`` for one day, or a range to backfill.
    """
    first_day = first_day or datetime.now(timezone.utc).date() - timedelta(1)
    last_day = last_day or first_day
    outlines = ensure_boundaries(warehouse)
    index, _ = run_concurrently(
        warehouse.spark,
        lambda: ingest_index(outlines),
        lambda: extract_days(warehouse, service, first_day, last_day, feed_id, retry),
    )
    landed_df = warehouse.landing.read_intervals(first_day, last_day)
    feed_documents = landed_df.filter(col("feed_id") == feed_id)
    return load_documents(warehouse, feed_documents, index, retry, on_invalid)


def ingest_feeds(
    warehouse: Warehouse,
    service: EventService,
    feeds: DataFrame,
    first_day: date,
    last_day: date,
    outlines: DataFrame | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Ingest multiple feeds and days in one batch, as if run in order of day and then ``feed_id``.

    A failed run is reported and does not block the others. ``outlines`` are written only if the
    boundaries table does not exist yet.

    Returns:
        One row per run, with ``feed_id``, ``interval_day``, ``request_count`` and ``outcome``
        (``ok``, ``http_error``, ``malformed`` or ``invalid``), followed by the counts of kept,
        skipped, inserted and unmatched features (inserted with no outline in range). These feature
        counts are 0 unless the outcome is ``ok``.
    """
    requests = build_daily_requests(
        feeds.select("feed_id").distinct(), first_day, last_day
    )
    index, runs = run_concurrently(
        warehouse.spark,
        lambda: retry.run(ingest_index, ensure_boundaries(warehouse, outlines, retry)),
        lambda: send_requests(warehouse, service, requests, retry),
    )
    fetched_ids = prepare_join_side(
        runs.filter("succeeded").select("document_id"), row_bytes=lit(32)
    )
    landed_df = warehouse.landing.read_intervals(first_day, last_day)
    fetched_documents = landed_df.join(fetched_ids, "document_id", "left_semi")
    order = "struct(interval_start, feed_id)"
    result = load_documents(
        warehouse, fetched_documents, index, retry, order=order, itemise=True
    )

    # A response without a body is not landed, so its counts are null.
    outcome = """CASE WHEN NOT succeeded THEN 'http_error' WHEN kept_count IS NULL THEN 'malformed'
        ELSE coalesce(failure, 'ok') END AS outcome"""
    summary = (
        runs.join(result.by_document, "document_id", "left")
        .join(
            result.failed_documents.rows.dropDuplicates(["document_id"]),
            "document_id",
            "left",
        )
        .withColumn("interval_day", utc_date("interval_start"))
        .selectExpr(
            "feed_id", "interval_day", "request_count", outcome, *_COUNT_COLUMNS
        )
        .withColumns(
            {name: expr(f"IF(outcome = 'ok', {name}, 0)") for name in _COUNT_COLUMNS}
        )
    )
    return warehouse.report("runs", summary).rows


def ingest_landed(
    warehouse: Warehouse,
    first_day: date | None = None,
    last_day: date | None = None,
    on_invalid: OnInvalid = OnInvalid.SKIP_DOCUMENT,
) -> IngestResult:
    """Load intervals that are already in the landing zone, e.g. from a backfill."""
    index = ingest_index(ensure_boundaries(warehouse))
    landed_df = warehouse.landing.read_intervals(first_day, last_day)
    return load_documents(warehouse, landed_df, index, on_invalid=on_invalid)


def load_documents(
    warehouse: Warehouse,
    documents: DataFrame,
    index: OutlineIndex,
    retry: RetryPolicy = RetryPolicy(),
    on_invalid: OnInvalid = OnInvalid.SKIP_DOCUMENT,
    order: str = "fetched_at",
    itemise: bool = False,
) -> IngestResult:
    """Flatten, geocode, validate and merge documents, as if they were loaded sequentially.

    Incomplete features are skipped, and failed documents are excluded without blocking the others.
    Both are reported. The load is idempotent, and each step is retried on failure.

    Args:
        order: SQL expression over the documents that defines the load order.
        itemise: Whether to compute per-document feature counts.

    Raises:
        SchemaViolationError: If a document fails under ``FAIL_RUN``. No rows are merged.
    """
    parsed_df = parse_documents(documents, keep_spelling=True).withColumn(
        "turn", expr(order)
    )
    document_columns = ("document_id", "turn", "failure")
    reasons = nullif(skip_reasons(), lit(""))
    if on_invalid is OnInvalid.SKIP_FEATURE:
        reasons = coalesce(reasons, violations())
    features = explode_features(
        parsed_df, *document_columns, keep_empty=True
    ).withColumn("reasons", reasons)
    geocoded_df = tag_countries(features, index, only="reasons IS NULL")

    def write_report(name: str, df: DataFrame) -> Report:
        return retry.run(lambda: warehouse.report(name, df, keep_empty=False))

    with warehouse.stage(geocoded_df, retry, days=collect_utc_dates("time")) as (
        staged_df,
        metrics,
    ):
        accepted_df = staged_df.filter("reasons IS NULL")
        skipped_df = staged_df.filter(
            "reasons IS NOT NULL AND feature_index IS NOT NULL"
        )
        skipped_report, failed_report = run_concurrently(
            warehouse.spark,
            lambda: write_report(
                "skipped_features", skipped_df.select(*_FEATURE_KEY, *_REJECTED_COLUMNS)
            ),
            lambda: write_report(
                "failed_documents", _find_failed_documents(staged_df, accepted_df)
            ),
        )
        if on_invalid is OnInvalid.FAIL_RUN and failed_report.size:
            raise SchemaViolationError(f"Documents failed: {failed_report}")
        valid_df = failed_report.remove_from(accepted_df, "document_id")
        size, days = metrics["size"], metrics["days"]
        insert_result = retry.run(
            lambda: insert_if_absent(
                warehouse.facts, valid_df, size, days, "document_id", "turn"
            )
        )
        counts_df = (
            materialize(_count_features_by_document(staged_df, insert_result.rows))
            if itemise
            else None
        )
    log.info("Inserted %d events", insert_result.count)
    return IngestResult(insert_result.count, skipped_report, failed_report, counts_df)


def flatten_documents(warehouse: Warehouse, documents: DataFrame) -> DataFrame:
    """Flatten documents into one typed row per feature, and report unparseable documents.

    The rows are written under ``flat_features``, so the payloads are parsed only once.
    """
    features = explode_features(
        parse_documents(documents), "document_id", "failure", keep_empty=True
    )
    output_dir = warehouse.new_folder("flat_features")
    flattened_df, _ = write_with_metrics(
        features.drop("position", "extra_coordinates"), output_dir
    )
    unparseable_df = flattened_df.filter("failure IS NOT NULL").select(
        "document_id", "failure"
    )
    warehouse.report("unreadable_documents", unparseable_df)
    return flattened_df.filter("feature_index IS NOT NULL").drop("failure")


def build_export_rows(documents: DataFrame) -> DataFrame:
    """Format complete features for an external warehouse, with WKT positions and ISO-8601 times."""
    features = explode_features(
        parse_documents(documents, keep_spelling=True), "document_id"
    )
    return features.filter(is_complete()).select(
        "document_id",
        "feature_index",
        "earthquake_id",
        "position",
        "depth",
        "magnitude",
        format_iso_offset("time").alias("time_text"),
        "alert",
        "significance",
    )


def quarantine_deliveries(
    warehouse: Warehouse, deliveries: DataFrame
) -> tuple[Report, int]:
    """Quarantine incomplete deliveries, and return their report and the number of complete ones."""
    observation = Observation()
    flattened_df = flatten_features(deliveries, "delivery_id").observe(
        observation, expr("count(*) AS total")
    )
    incomplete_df = flattened_df.filter(~is_complete()).withColumn(
        "reasons", skip_reasons()
    )
    report = warehouse.report(
        "quarantined_deliveries",
        incomplete_df.select("delivery_id", *_REJECTED_COLUMNS),
    )
    complete_count = observation.get["total"] - report.size
    log.info("Kept %d deliveries and rejected %d", complete_count, report.size)
    return report, complete_count


def _count_features_by_document(
    staged_df: DataFrame, inserted_df: DataFrame
) -> DataFrame:
    feature_counts = staged_df.groupBy("document_id").agg(
        expr("count_if(reasons IS NULL) AS kept_count"),
        expr(
            "count_if(reasons IS NOT NULL AND feature_index IS NOT NULL) AS skipped_count"
        ),
    )
    inserted_counts = inserted_df.groupBy("document_id").agg(
        expr("count(*) AS inserted_count"),
        expr("count_if(NOT is_matched) AS unmatched_count"),
    )
    return feature_counts.join(inserted_counts, "document_id", "left").fillna(0)


def _find_failed_documents(staged_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    unparseable_df = staged_df.filter("failure IS NOT NULL").select(
        "document_id", "failure"
    )
    invalid_df = failed_batches(accepted_df, "document_id").withColumn(
        "failure", lit("invalid")
    )
    return unparseable_df.unionByName(invalid_df, allowMissingColumns=True)
