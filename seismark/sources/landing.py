"""The landing zone: raw feed responses, stored byte for byte before parsing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, when

from seismark import schemas
from seismark.functions.utc import interval_file_name
from seismark.operators.materialize import broadcast_if_small, materialize_with_metrics
from seismark.sources.geojson import HTTP_OK
from seismark.sources.tables import PartitionedTable

FEEDS_PER_BUCKET = 256
MAX_FEED_BUCKETS = 1024


def is_successful_response() -> Column:
    """Return whether a fetch attempt has status 200 and a payload. The result is never null."""
    return expr(f"http_status <=> {HTTP_OK} AND payload IS NOT NULL")


class LandingZone(PartitionedTable):
    """Raw payloads, partitioned by interval label and feed bucket and sorted by ``feed_id``.

    Payloads are packed into Parquet files, because one file per payload would create millions of
    small files. A multi-part response is stored as several rows with the same ``document_id``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        label = interval_file_name("interval_start", "interval_end")
        schema = f"{schemas.DOCUMENT_SCHEMA}, feed_bucket int, label string"
        sort_columns = ("feed_id", "document_id")
        super().__init__(
            spark, path, schema, label, sort_columns, subfolders=["feed_bucket"]
        )

    def land(self, attempts: DataFrame, keep_refetches: bool = False) -> None:
        """Store successful responses idempotently: landing the same ones again changes no files.

        Keeps the latest response per feed and label, by ``fetched_at`` and then ``document_id``,
        or every response if ``keep_refetches`` is set. New payloads are appended; a bucket
        directory is rewritten only if one of its payloads is superseded.
        """
        self.recover()
        successful = attempts.filter(is_successful_response())
        incoming = self._conform(successful).withColumn("is_stored", lit(False))
        affected_partitions = incoming.agg(
            collect_set("label"), collect_set("feed_bucket")
        )
        labels, buckets = affected_partitions.first() if self.partitions() else ([], [])
        if keep_refetches and not set(labels) & set(self.partitions()):
            self.append(incoming)
            return

        existing = self.read_partitions(labels).filter(col("feed_bucket").isin(buckets))
        documents = incoming.unionByName(existing.withColumn("is_stored", lit(True)))
        dedup_key = "document_id" if keep_refetches else "feed_id"
        latest_per_key = documents.groupBy("label", "feed_bucket", dedup_key).agg(
            expr("max(struct(fetched_at, document_id, is_stored)) AS latest"),
            expr("bool_or(is_stored) AS was_landed"),
        )
        partition_dir = self._folder()
        latest_per_key, stats = materialize_with_metrics(
            latest_per_key,
            size=expr("count(*)"),
            superseded=collect_set(
                when(expr("was_landed AND NOT latest.is_stored"), partition_dir)
            ),
        )
        latest_ids = broadcast_if_small(
            latest_per_key.select("latest.*"), 48 * stats["size"]
        )
        needs_rewrite = partition_dir.isin(stats["superseded"])

        def filter_latest(df: DataFrame) -> DataFrame:
            return df.join(latest_ids, ["document_id", "is_stored"], "left_semi")

        self.append(filter_latest(incoming.filter(~needs_rewrite)))
        if stats["superseded"]:
            self.rewrite(filter_latest(documents.filter(needs_rewrite)), values=[])

    def _conform(self, rows: DataFrame) -> DataFrame:
        bucket = expr(f"pmod(feed_id div {FEEDS_PER_BUCKET}, {MAX_FEED_BUCKETS})")
        return super()._conform(rows.withColumn("feed_bucket", bucket))

    def read_intervals(
        self, first_day: date | None, last_day: date | None
    ) -> DataFrame:
        """Read documents whose interval starts in the inclusive range; ``None`` is unbounded."""
        lower, upper = (
            f"earthquake_{day:%Y%m%d}" if day else None for day in (first_day, last_day)
        )
        return self.read_partitions(
            label
            for label in self.partitions()
            if (not lower or lower <= label)
            and (not upper or label.split("-")[0] <= upper)
        )

    def export_files(self, output_dir: str) -> None:
        """Export one file per payload to a new directory, under ``label=.../feed_id=...``.

        Intended for tools that expect plain GeoJSON. A trailing newline is added to each file.
        """
        payloads = self.read().select("payload", "label", "feed_id")
        payloads.write.partitionBy("label", "feed_id").option(
            "maxRecordsPerFile", 1
        ).text(output_dir)
