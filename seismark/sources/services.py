"""Event services that respond to daily requests with GeoJSON FeatureCollections.

A service maps a DataFrame of requests to a DataFrame of responses, so a long backfill runs on
the executors and no payload passes through the driver.
"""

from __future__ import annotations

import http.client
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    struct,
    to_json,
)

from seismark.functions import utc
from seismark.functions.features import finite_or_null
from seismark.operators.materialize import prepare_join_side
from seismark.operators.ranking import top_n_per_key
from seismark.sources.geojson import HTTP_OK

REQUEST_KEY = ("feed_id", "interval_start")
REQUEST_PARAMETERS = ("starttime", "endtime", "format")

_DAY_MS = utc.SECONDS_PER_DAY * 1000
_SENT_REQUEST_SCHEMA = "feed_id bigint, starttime string, endtime string, format string"


def build_daily_requests(
    feeds: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build one request per ``feed_id`` and UTC day, with its interval, label and parameters."""
    if last_day < first_day:
        raise ValueError(
            f"The range ends on {last_day}, before it starts on {first_day}"
        )
    offsets = explode(sequence(lit(0), lit((last_day - first_day).days)))
    feed_days = feeds.withColumn("day", offsets).withColumn(
        "day", date_add(lit(first_day), "day")
    )
    intervals = feed_days.select(
        col("feed_id").cast("bigint"),
        utc.midnight("day").alias("interval_start"),
        utc.midnight(date_add("day", 1)).alias("interval_end"),
    )
    return with_request_parameters(intervals)


def with_request_parameters(intervals: DataFrame) -> DataFrame:
    """Add the ``label`` and the request parameters of each interval."""
    return intervals.withColumns(
        {
            "label": utc.interval_file_name("interval_start", "interval_end"),
            "starttime": utc.format_iso_zulu("interval_start"),
            "endtime": utc.format_iso_zulu("interval_end"),
            "format": lit("geojson"),
        }
    )


class EventService(Protocol):
    """Serves requests for the events between two timestamps, inclusive."""

    def answer(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """Return ``feed_id, interval_start, interval_end, http_status, payload`` for the requests.

        A large response may be split into several collections. A failed request yields a row with
        a non-200 status, or no row. The caller handles retries; ``attempt`` starts at 1.
        """


@dataclass(frozen=True)
class HttpService:
    """A remote service that takes the request parameters in a GET query string.

    Args:
        url: The query endpoint, in which ``{feed_id}`` is replaced with the requested feed's ID.
        connections: The maximum number of concurrent requests.
        open_url: A replacement for ``urllib.request.urlopen``, e.g. to add a proxy or credentials.
    """

    url: str
    timeout_seconds: float = 120.0
    connections: int = 8
    open_url: Callable = urllib.request.urlopen

    def answer(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        # Avoid capturing self in the closures, so executors do not need this package installed.
        endpoint = self.url + ("&" if "?" in self.url else "?")
        open_url = self.open_url
        timeout = self.timeout_seconds

        def send_request(feed_id: int, **parameters: str) -> tuple[int | None, bytes]:
            url = endpoint.replace("{feed_id}", str(feed_id)) + urllib.parse.urlencode(
                parameters
            )
            try:
                with open_url(url, timeout=timeout) as response:
                    # Responses from a local mirror (a file: URL) have no status code.
                    return response.status or HTTP_OK, response.read()
            except (OSError, http.client.HTTPException) as error:
                return getattr(error, "code", None), repr(error).encode()

        def fetch_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for parameters in batch.to_dict("records"):
                    status, body = send_request(**parameters)
                    yield pd.DataFrame(
                        [{**parameters, "http_status": status, "body": body}]
                    )

        request_params = requests.select("feed_id", *REQUEST_PARAMETERS)
        return (
            request_params.repartition(self.connections, "feed_id", "starttime")
            .mapInPandas(
                fetch_batches, f"{_SENT_REQUEST_SCHEMA}, http_status int, body binary"
            )
            .selectExpr(
                "feed_id",
                "timestamp(starttime) AS interval_start",
                "timestamp(endtime) AS interval_end",
                "http_status",
                "string(body) AS payload",
            )
        )


@dataclass(frozen=True)
class RecordedService:
    """Replays recorded fetch attempts: the n-th request for a feed and day gets its n-th document.

    Once the recorded attempts are exhausted, a request gets no response, as if it had timed out.
    """

    documents: DataFrame

    def answer(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        recorded = self.documents.select(
            "feed_id",
            utc.period_start("interval_start", utc.SECONDS_PER_DAY).alias(
                "interval_start"
            ),
            "fetched_at",
            "document_id",
        )
        ranked = top_n_per_key(
            recorded, REQUEST_KEY, ["fetched_at", "document_id"], attempt
        )
        matched = requests.join(ranked.where(col("rank") == attempt), list(REQUEST_KEY))
        matched = prepare_join_side(
            matched.select(*REQUEST_KEY, "interval_end", "document_id"), lit(64)
        )
        payloads = self.documents.select("document_id", "http_status", "payload")
        return payloads.join(matched, "document_id").drop("document_id")


@dataclass(frozen=True)
class ArchiveService:
    """Serves requests from a stored delivery log, to backfill without the remote service.

    Each day is split into collections of about ``features_per_part`` features, whatever its volume.
    """

    deliveries: DataFrame
    features_per_part: int = 1000

    def answer(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        feed_days = requests.select(
            "feed_id",
            utc.period_index("interval_start", utc.SECONDS_PER_DAY).alias("day"),
        )
        features = self._features_by_day(
            *feed_days.agg(F.min("day"), F.max("day")).fillna(0).first()
        )
        num_parts = expr(f"int(ceil(count(*) / {self.features_per_part})) AS parts")
        part_counts = features.groupBy("day").agg(num_parts).join(feed_days, "day")
        requested_features = features.join(
            prepare_join_side(part_counts, row_bytes=lit(48)), "day"
        ).selectExpr(
            "feed_id",
            "day",
            "int(pmod(xxhash64(delivery_id), parts)) AS part",
            "feature",
        )
        collection_expr = """concat('{"type":"FeatureCollection","features":[',
            array_join(sort_array(collect_list(feature)), ',\\n'), ']}')"""
        return (
            requested_features.union(feed_days.selectExpr("*", "0", "string(NULL)"))
            .groupBy("feed_id", "day", "part")
            .agg(expr(collection_expr).alias("payload"))
            .selectExpr(
                "feed_id",
                f"timestamp_seconds(day * {utc.SECONDS_PER_DAY}) AS interval_start",
                f"timestamp_seconds((day + 1) * {utc.SECONDS_PER_DAY}) AS interval_end",
                f"{HTTP_OK} AS http_status",
                "payload",
            )
        )

    def _features_by_day(self, first_day: int, last_day: int) -> DataFrame:
        """Return features as JSON, keyed by epoch day. A midnight event belongs to both days."""
        coordinates = expr(
            "transform(geometry.coordinates, c -> IF(c - c = 0, c, NULL))"
        )
        properties = col("properties")
        for field in ("mag", "cdi"):
            properties = properties.withField(
                field, finite_or_null(f"properties.{field}")
            )
        feature = struct(
            lit("Feature").alias("type"),
            "id",
            col("geometry").withField("coordinates", coordinates).alias("geometry"),
            properties.alias("properties"),
        )
        epoch_days = f"properties.time / {_DAY_MS}"
        in_range = col("properties.time").between(
            first_day * _DAY_MS, (last_day + 1) * _DAY_MS
        )
        return self.deliveries.where(in_range).select(
            expr(
                f"explode(sequence(ceil({epoch_days}) - 1, floor({epoch_days}))) AS day"
            ),
            "delivery_id",
            to_json(feature, {"ignoreNullFields": "false"}).alias("feature"),
        )
