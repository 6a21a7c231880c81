"""Detect localized bursts of events from an out-of-order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, collect_set, count, lit

from seismark.functions import geo
from seismark.functions.utc import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    period_index,
)
from seismark.operators.materialize import materialize_with_metrics, prefilter_by_keys
from seismark.sources.warehouse import Warehouse
from seismark.streaming.runner import StreamJob
from seismark.streaming.state import AppendOnlyStateStore

# Ranges beyond this limit are merged into the last one. This keeps the predicate short and
# may scan extra data, but does not affect the result.
_MAX_DAY_RANGES = 64

_CELL_KEY = ("cell_lon", "cell_lat")
_CELL_WINDOW_SPEC = (
    "PARTITION BY cell_lon, cell_lat ORDER BY start_time, earthquake_count DESC"
)
_MAX_PRECEDING_END_SQL = f"max(end_time) OVER ({_CELL_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


class ActivityBursts(StreamJob):
    """Sessionize fact rows into bursts per one-degree grid cell, with a default maximum gap of one hour.

    Spark's session windows would shuffle every row of a hot cell to one task. To avoid this skew,
    rows in the same cell and gap-sized time bucket, which always belong to the same burst, are
    pre-aggregated into one time span. These spans are then merged with stored spans within the gap,
    so a late-arriving row can also bridge two bursts. Each batch appends only new or updated spans
    to the state store; an updated span covers the ones it supersedes.
    """

    name = "activity_bursts"

    def __init__(
        self,
        warehouse: Warehouse,
        gap_seconds: int = SECONDS_PER_HOUR,
        min_events: int = 3,
    ) -> None:
        super().__init__(warehouse)
        self._gap_seconds = gap_seconds
        self._min_events = min_events
        self._spans = AppendOnlyStateStore(
            self.spark,
            self.path("spans"),
            "cell_lon int, cell_lat int, start_time timestamp, end_time timestamp, "
            "earthquake_count bigint, max_magnitude double",
            compact=_drop_covered_spans,
            cluster_by="end_time",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return geo.filter_valid_positions(stream).select(
            *geo.grid_cell(1),
            period_index("time", self._gap_seconds).alias("group"),
            col("time").alias("start_time"),
            col("time").alias("end_time"),
            lit(1).alias("earthquake_count"),
            col("magnitude").alias("max_magnitude"),
            lit(True).alias("is_new"),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        gap_micros = self._gap_seconds * MICROS_PER_SECOND
        day_range = array(
            *(
                period_index(time_col, SECONDS_PER_DAY)
                for time_col in ("start_time", "end_time")
            )
        )
        new_spans, metrics = materialize_with_metrics(
            _merge_spans(batch), size=count("*"), days=collect_set(day_range)
        )
        candidate_spans = self._spans.before(batch_id).filter(
            _overlaps_day_ranges_sql(metrics["days"], self._gap_seconds)
        )
        existing_spans = _drop_covered_spans(
            prefilter_by_keys(candidate_spans, new_spans, _CELL_KEY, metrics["size"])
        )

        is_burst_start_sql = f"unix_micros(start_time) - unix_micros({_MAX_PRECEDING_END_SQL}) > {gap_micros}"
        sessionized_spans = (
            new_spans.union(existing_spans.selectExpr("*", "false"))
            .selectExpr("*", f"{is_burst_start_sql} AS opens")
            .selectExpr("*", f"count_if(opens) OVER ({_CELL_WINDOW_SPEC}) AS group")
        )
        self._spans.add(_merge_spans(sessionized_spans).filter("is_new"), batch_id)

    def result(self) -> DataFrame:
        qualifying_spans = self._spans.latest().filter(
            col("earthquake_count") >= self._min_events
        )
        return _drop_covered_spans(qualifying_spans)


def _overlaps_day_ranges_sql(day_ranges: list[list[int]], gap_seconds: int) -> str:
    """Build a SQL predicate matching spans within ``gap_seconds`` of the given day ranges.

    The predicate allows data skipping based on file statistics.
    """
    merged_ranges: list[list[int]] = []
    for first_day, last_day in sorted(day_ranges):
        start = first_day * SECONDS_PER_DAY - gap_seconds
        end = (last_day + 1) * SECONDS_PER_DAY + gap_seconds
        if merged_ranges and (
            start <= merged_ranges[-1][1] or len(merged_ranges) == _MAX_DAY_RANGES
        ):
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end)
        else:
            merged_ranges.append([start, end])
    predicate_template = (
        "end_time >= timestamp_seconds({}) AND start_time <= timestamp_seconds({})"
    )
    return (
        " OR ".join(
            predicate_template.format(*time_range) for time_range in merged_ranges
        )
        or "false"
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy(*_CELL_KEY, "group")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("earthquake_count").alias("earthquake_count"),
            F.max("max_magnitude").alias("max_magnitude"),
            bool_or("is_new").alias("is_new"),
        )
        .drop("group")
    )


def _drop_covered_spans(spans: DataFrame) -> DataFrame:
    flagged_spans = spans.selectExpr(
        "*", f"{_MAX_PRECEDING_END_SQL} >= end_time AS covered"
    )
    return flagged_spans.filter("covered IS NOT TRUE").drop("covered")
