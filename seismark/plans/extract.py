"""Extraction of raw documents into the landing zone."""

from __future__ import annotations

import logging
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    every,
    left,
    lit,
    when,
    xxhash64,
)

from seismark.functions.utc import utc_date
from seismark.operators.materialize import broadcast_if_small, materialize_with_metrics
from seismark.session import RetryPolicy, run_concurrently
from seismark.sources.geojson import HTTP_OK, parse_documents, explode_features
from seismark.sources.landing import is_successful_response
from seismark.sources.services import (
    REQUEST_KEY,
    REQUEST_PARAMETERS,
    EventService,
    build_daily_requests,
    with_request_parameters,
)
from seismark.sources.warehouse import Report, Warehouse

log = logging.getLogger(__name__)


class FeedError(RuntimeError):
    """Raised when requests to an event service fail."""


def extract_days(
    warehouse: Warehouse,
    service: EventService,
    first_day: date,
    last_day: date,
    feed_id: int = 0,
    retry: RetryPolicy = RetryPolicy(),
) -> None:
    """Fetch each UTC day in an inclusive date range from one feed and land the responses.

    Raises:
        FeedError: If a day still fails after the last retry. Successful days are still landed.
    """
    feed = warehouse.spark.range(1, numPartitions=1).select(
        lit(feed_id).alias("feed_id")
    )
    send_requests(
        warehouse,
        service,
        build_daily_requests(feed, first_day, last_day),
        retry,
        strict=True,
    )


def send_requests(
    warehouse: Warehouse,
    service: EventService,
    requests: DataFrame,
    retry: RetryPolicy = RetryPolicy(),
    strict: bool = False,
) -> DataFrame:
    """Send requests until each returns HTTP 200 or exhausts its retries, and land the responses.

    A response overwrites only the previous response for the same feed and day. Only failed requests
    are retried, and the retry delay happens between Spark jobs, so it does not block executors.

    Returns:
        One row per request, with its ``request_count``, a ``succeeded`` flag, and the
        ``document_id`` of its last response.

    Raises:
        FeedError: If ``strict`` is set and a request never succeeded.
    """
    attempt_results: list[DataFrame] = []

    def send_pending() -> None:
        pending = (
            attempt_results[-1].filter("NOT succeeded").select(requests.columns)
            if attempt_results
            else requests
        )
        outcomes, metrics = _send_request_attempt(
            warehouse, service, pending, attempt=len(attempt_results) + 1
        )
        attempt_results.append(outcomes)
        if metrics["failed"]:
            raise FeedError(
                "No answer for {failed} days from {first} on: {cause}".format(**metrics)
            )

    try:
        retry.run(send_pending)
    except FeedError as error:
        if strict:
            raise
        log.warning("%s", error)
    return reduce(
        DataFrame.union,
        (df.filter("succeeded") for df in attempt_results[:-1]),
        attempt_results[-1],
    )


def _send_request_attempt(
    warehouse: Warehouse, service: EventService, requests: DataFrame, attempt: int
) -> tuple[DataFrame, dict]:
    documents = (
        service.answer(requests, attempt)
        .withColumn("fetched_at", lit(datetime.now(timezone.utc)))
        .withColumn("document_id", xxhash64(*REQUEST_KEY, "fetched_at"))
    )
    is_ok = col("http_status").eqNullSafe(HTTP_OK)
    has_failed = ~col("succeeded")
    cause = when(~is_ok, concat_ws(" ", "http_status", left("payload", lit(200))))

    # Stage the responses so that downstream actions do not resend the requests.
    with warehouse.stage(documents, cause=F.max(cause)) as (staged_df, staging_metrics):
        grouped_responses = staged_df.groupBy(*REQUEST_KEY, "document_id")
        statuses = grouped_responses.agg(every(is_ok).alias("succeeded"))
        outcomes, metrics = materialize_with_metrics(
            requests.join(statuses, list(REQUEST_KEY), "left")
            .fillna(False, "succeeded")
            .withColumn("request_count", lit(attempt).cast("bigint")),
            failed=count_if(has_failed),
            first=F.min(when(has_failed, utc_date("interval_start"))).cast("string"),
        )
        if metrics["failed"]:
            failed_df = broadcast_if_small(
                outcomes.filter(has_failed), 48 * metrics["failed"]
            )
            staged_df = staged_df.join(failed_df, list(REQUEST_KEY), "left_anti")
        warehouse.landing.land(staged_df)
    return outcomes, metrics | staging_metrics


def land_attempts(
    warehouse: Warehouse, attempts: DataFrame, keep_refetches: bool = False
) -> Report:
    """Land externally recorded fetch attempts and report the unsuccessful ones."""
    failed_df = attempts.filter(~is_successful_response()).drop("payload")
    _, report = run_concurrently(
        warehouse.spark,
        lambda: warehouse.landing.land(attempts, keep_refetches),
        lambda: warehouse.report("failed_attempts", failed_df),
    )
    return report


def build_landing_manifest(landed_df: DataFrame) -> DataFrame:
    """Return the size and checksum of each landed payload for integrity verification."""
    return landed_df.selectExpr(
        "feed_id",
        "label",
        "document_id",
        "bigint(octet_length(payload)) AS byte_count",
        "sha2(payload, 256) AS sha256",
    )


def count_features_per_interval(landed_df: DataFrame) -> DataFrame:
    """Return the request parameters, feature count and distinct ID count per landed interval."""
    interval_columns = ("interval_start", "interval_end")
    counts_df = (
        explode_features(parse_documents(landed_df), *interval_columns, keep_empty=True)
        .groupBy(*interval_columns)
        .agg(
            count("feature_index").alias("feature_count"),
            count_distinct("earthquake_id").alias("id_count"),
        )
    )
    return with_request_parameters(counts_df).select(
        "label", *REQUEST_PARAMETERS, "feature_count", "id_count"
    )
