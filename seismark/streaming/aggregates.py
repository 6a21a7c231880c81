"""Streaming aggregations.

None uses a watermark, because late rows must be counted regardless of age. State still stays
small: it holds one entry per region and period, not per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, trunc, window

from seismark.functions.features import flatten_features, is_complete
from seismark.functions.utc import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    period_start,
    utc_date,
)
from seismark.plans.summaries import (
    DAILY_GROUP_COLUMNS,
    daily_summary,
    filter_events_with_country,
)
from seismark.schemas import DAILY_SUMMARY_SCHEMA
from seismark.sources.tables import PartitionedTable
from seismark.sources.warehouse import Warehouse
from seismark.streaming.runner import StateKind, StreamJob


class _UpsertedAggregate(StreamJob):
    """A stateful aggregation that upserts its updated groups into a table."""

    state = StateKind.PER_PERIOD
    table: PartitionedTable
    key: tuple[str, ...]

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, self.key)

    def result(self) -> DataFrame:
        return self.table.read().drop(self.table.partition_column)

    def _monthly_table(self, schema: str, timestamp_column: str) -> PartitionedTable:
        month = trunc(utc_date(timestamp_column), "month")
        return PartitionedTable(
            self.spark, self.path("table"), f"{schema}, month date", month
        )


class CountryDaily(_UpsertedAggregate):
    """Incrementally updates a daily summary per country as fact rows arrive.

    It covers only the streamed rows, so it writes to a separate table from the weekly job's.
    """

    name = "country_daily"
    key = DAILY_GROUP_COLUMNS

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = self._monthly_table(DAILY_SUMMARY_SCHEMA, "day_ts")

    def transform(self, stream: DataFrame) -> DataFrame:
        return daily_summary(stream)


class SlidingActivity(_UpsertedAggregate):
    """Aggregates events per continent in 24-hour windows, sliding by 6 hours from midnight UTC."""

    name = "sliding_activity"
    key = ("continent", "window_start")

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = self._monthly_table(
            "continent string, window_start timestamp, window_end timestamp, "
            "earthquakes_count bigint, avg_magnitude double, max_magnitude double",
            "window_start",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            filter_events_with_country(stream)
            .groupBy("continent", window("time", "24 hours", "6 hours"))
            .agg(
                count("*").alias("earthquakes_count"),
                avg("magnitude").alias("avg_magnitude"),
                F.max("magnitude").alias("max_magnitude"),
            )
            .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
            .drop("window")
        )


class FeedQuality(_UpsertedAggregate):
    """Counts deliveries per arrival hour that are incomplete, lack significance or are >24h late."""

    name = "feed_quality"
    key = ("hour_start",)

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.table = self._monthly_table(
            "hour_start timestamp, delivery_count bigint, skipped_count bigint, "
            "null_sig_count bigint, late_count bigint",
            "hour_start",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        is_late = f"unix_micros(received_at) - unix_micros(time) > {SECONDS_PER_DAY * MICROS_PER_SECOND}"
        return (
            flatten_features(stream, "received_at")
            .withColumn("kept", is_complete())
            .groupBy(period_start("received_at", SECONDS_PER_HOUR).alias("hour_start"))
            .agg(
                expr("count(*) AS delivery_count"),
                expr("count_if(NOT kept) AS skipped_count"),
                expr("count_if(kept AND significance IS NULL) AS null_sig_count"),
                expr(f"count_if(kept AND {is_late}) AS late_count"),
            )
        )
