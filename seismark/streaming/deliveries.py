"""Streaming jobs that track individual events in a feed with duplicate deliveries and revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lower, trim, when

from seismark.functions.features import has_status
from seismark.functions.severity import (
    ALERT_LEVELS,
    alert_name,
    alert_rank,
    magnitude_class,
)
from seismark.functions.utc import SECONDS_PER_DAY, MICROS_PER_SECOND, utc_date
from seismark.operators.asof import asof_join_forward
from seismark.operators.materialize import (
    materialize,
    materialize_with_metrics,
    prefilter_by_keys,
)
from seismark.operators.ranking import select_one_per_key
from seismark.plans.revisions import (
    VERSION_ORDER,
    select_complete_versions,
    first_deliveries,
)
from seismark.schemas import EVENT_KEY
from seismark.session import borrowed_setting, run_concurrently
from seismark.sources.tables import EVENTS_PER_FILE, PartitionedTable
from seismark.sources.warehouse import Warehouse
from seismark.streaming.runner import StateKind, StreamJob
from seismark.streaming.state import AppendOnlyStateStore, SnapshotStateStore

_AQE_ENABLED_CONF = "spark.sql.adaptive.enabled"


class DeliveryDeduplication(StreamJob):
    """Deduplicate deliveries by event ID and time, keeping the first complete delivery.

    Keys never expire. The output table serves as the state: each batch is checked only against the
    date partitions of its own events, whereas a state store would have to hold every key ever seen.
    """

    name = "first_deliveries"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._table = PartitionedTable(
            self.spark,
            self.path("table"),
            "earthquake_id string, time timestamp, delivery_id bigint, received_at timestamp, "
            "magnitude double, event_date date",
            utc_date("time"),
            cluster_by=EVENT_KEY,
            rows_per_file=EVENTS_PER_FILE,
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.append_absent(first_deliveries(batch_df, "magnitude"), EVENT_KEY)

    def result(self) -> DataFrame:
        return self._table.read().drop("event_date")


class AlertEscalations(StreamJob):
    """Emit one notification each time an event exceeds its highest previous alert level.

    The state holds the first delivery per event and alert level. Because this is an aggregation,
    the deliveries for a hot key are partially aggregated before the shuffle.
    """

    name = "alert_escalations"
    state = StateKind.PER_EVENT

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._notices = PartitionedTable(
            self.spark,
            self.path("notices"),
            "earthquake_id string, alert string, previous_alert string, delivery_id bigint, "
            "received_at timestamp, received_date date",
            utc_date("received_at"),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        alert_level = alert_rank(lower(trim("properties.alert"))).alias("level")
        first_delivery_exprs = (
            f"min(IF(level = {rank}, struct(received_at, delivery_id, level), NULL))"
            for rank in range(1, len(ALERT_LEVELS) + 1)
        )
        return (
            stream_df.select(
                col("id").alias("earthquake_id"),
                "received_at",
                "delivery_id",
                alert_level,
            )
            .dropna(subset=["earthquake_id", "level"])
            .groupBy("earthquake_id")
            .agg(
                expr(
                    f"sort_array(array_compact(array({', '.join(first_delivery_exprs)}))) AS firsts"
                )
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        escalations_df = (
            batch_df.selectExpr("*", "posexplode(firsts) AS (earlier, first)")
            .selectExpr(
                "*", "first.*", "array_max(slice(firsts.level, 1, earlier)) AS highest"
            )
            .filter("level > coalesce(highest, 0)")
            .select(
                "earthquake_id",
                alert_name(col("level")).alias("alert"),
                alert_name(col("highest")).alias("previous_alert"),
                "delivery_id",
                "received_at",
            )
        )
        # Spark disables AQE to keep state partitioning fixed, but that is already planned by now.
        # Without AQE, every state partition would write a small file to every date partition.
        with borrowed_setting(
            batch_df.sparkSession,
            _AQE_ENABLED_CONF,
            self.spark.conf.get(_AQE_ENABLED_CONF),
        ):
            self._notices.append_absent(escalations_df, ["delivery_id"])

    def result(self) -> DataFrame:
        return self._notices.read().drop("received_date")


class CurrentClassCounts(StreamJob):
    """Maintain event counts per magnitude class as revisions reclassify or withdraw events.

    A changelog records each version that became an event's current version; compaction drops the
    superseded ones. Counts are updated incrementally from each batch's deltas.
    """

    name = "current_class_counts"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._versions = AppendOnlyStateStore(
            self.spark,
            self.path("versions"),
            "earthquake_id string, updated bigint, delivery_id bigint, entered string",
            compact=self._newest,
            cluster_by="earthquake_id",
        )
        self._counts = SnapshotStateStore(
            self.spark,
            self.path("counts"),
            "magnitude_category string, earthquake_count bigint",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        new_class = when(~col("withdrawn"), magnitude_class()).alias("entered")
        return select_complete_versions(stream_df).select(
            "earthquake_id", *VERSION_ORDER, new_class
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        key_col = col("earthquake_id")
        incoming_df, metrics = materialize_with_metrics(
            self._newest(batch_df),
            size=count("*"),
            low=F.min(key_col),
            high=F.max(key_col),
        )
        changelog_df = self._versions.before(batch_id).filter(
            key_col.between(metrics["low"], metrics["high"])
        )
        existing_df = self._newest(
            prefilter_by_keys(
                changelog_df, incoming_df, ["earthquake_id"], metrics["size"]
            )
        )
        is_newer = "struct(new.updated, new.delivery_id) > struct(old.updated, old.delivery_id)"
        updates_df = materialize(
            incoming_df.alias("new")
            .join(existing_df.alias("old"), "earthquake_id", "left")
            .filter(is_newer)
            .selectExpr("new.*", "old.entered AS left")
        )
        deltas_df = updates_df.selectExpr("stack(2, entered, 1L, left, -1L)")
        counts_df = (
            self._counts.before(batch_id)
            .union(deltas_df)
            .groupBy("magnitude_category")
            .agg(F.sum("earthquake_count").alias("earthquake_count"))
            .filter("magnitude_category IS NOT NULL AND earthquake_count > 0")
        )
        run_concurrently(
            self.spark,
            lambda: self._versions.add(updates_df, batch_id),
            lambda: self._counts.save(counts_df, batch_id),
        )

    def result(self) -> DataFrame:
        return self._counts.latest()

    @staticmethod
    def _newest(versions_df: DataFrame) -> DataFrame:
        return select_one_per_key(
            versions_df, ["earthquake_id"], VERSION_ORDER, last=True
        )


class ReviewMatching(StreamJob):
    """Match each automatic report to the first subsequent review within a timeout (one day by default).

    Batches must be processed in arrival order. Only rows that can still affect a match are carried
    over to the next batch: pending reports, and reviews at the latest timestamp, which may still
    match a report with the same timestamp. A stream-stream join would instead pair every report of
    an event with every review, and would withhold unmatched reports until the watermark advances.
    """

    name = "review_matching"

    def __init__(
        self, warehouse: Warehouse, timeout_seconds: int = SECONDS_PER_DAY
    ) -> None:
        super().__init__(warehouse)
        self._patience = timeout_seconds * MICROS_PER_SECOND
        self._settled = AppendOnlyStateStore(
            self.spark,
            self.path("settled"),
            "delivery_id bigint, earthquake_id string, review_delivery_id bigint, "
            "delay_seconds bigint",
        )
        self._open = SnapshotStateStore(
            self.spark,
            self.path("open"),
            "delivery_id bigint, earthquake_id string, received_at timestamp, is_review boolean",
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.filter("id IS NOT NULL")
            .filter(has_status("automatic") | has_status("reviewed"))
            .select(
                "delivery_id",
                col("id").alias("earthquake_id"),
                "received_at",
                has_status("reviewed").alias("is_review"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deliveries_df, metrics = materialize_with_metrics(
            batch_df.union(self._open.before(batch_id)),
            now=expr("max(unix_micros(received_at))"),
        )
        age_sql = f"{metrics['now'] or 0} - unix_micros(received_at)"
        reviews_df = deliveries_df.filter("is_review")
        delay_sql = "unix_micros(next.received_at) - unix_micros(received_at)"
        within_timeout_sql = f"{delay_sql} <= {self._patience}"
        joined_df = asof_join_forward(
            deliveries_df.filter("NOT is_review"),
            reviews_df,
            "earthquake_id",
            "received_at",
        )
        reports_df = materialize(
            joined_df.selectExpr(
                *deliveries_df.columns,
                f"IF({within_timeout_sql}, next.delivery_id, NULL) AS review_delivery_id",
                f"IF({within_timeout_sql}, ({delay_sql}) div {MICROS_PER_SECOND}, NULL) AS delay_seconds",
                f"next IS NULL AND {age_sql} <= {self._patience} AS waiting",
            )
        )
        state_df = (
            reports_df.filter("waiting")
            .select(deliveries_df.columns)
            .union(reviews_df.filter(f"{age_sql} = 0"))
        )
        run_concurrently(
            self.spark,
            lambda: self._settled.add(reports_df.filter("NOT waiting"), batch_id),
            lambda: self._open.save(state_df, batch_id),
        )

    def result(self) -> DataFrame:
        pending_df = (
            self._open.latest()
            .filter("NOT is_review")
            .select("delivery_id", "earthquake_id")
        )
        return self._settled.latest().unionByName(pending_df, allowMissingColumns=True)
