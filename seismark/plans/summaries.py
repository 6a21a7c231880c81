"""Weekly job that refreshes the daily country summary and the magnitude class counts.

Both exclude events with a null country. ``Unknown`` is treated as a regular country.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_set, count, struct

from seismark.functions.severity import MIN_CLASSIFIED_MAGNITUDE, magnitude_class
from seismark.functions.utc import SECONDS_PER_DAY, period_start, start_of_day, utc_date
from seismark.operators.materialize import materialize, materialize_with_metrics
from seismark.session import run_concurrently
from seismark.sources.tables import PartitionedTable
from seismark.sources.warehouse import Warehouse

DAILY_GROUP_COLUMNS = ("country", "continent", "day_ts")
DAILY_UPSERT_KEY = ("day_ts", "country")


def filter_events_with_country(events: DataFrame) -> DataFrame:
    """Keep events with a non-null country, the subset that summaries and charts cover."""
    return events.filter("country IS NOT NULL")


def daily_summary(events: DataFrame) -> DataFrame:
    """Compute count and mean magnitude, depth and significance per country, continent and UTC day."""
    return (
        filter_events_with_country(events)
        .groupBy(
            "country",
            "continent",
            period_start("time", SECONDS_PER_DAY).alias("day_ts"),
        )
        .agg(
            count("*").alias("earthquakes_count"),
            avg("magnitude").alias("avg_magnitude"),
            avg("depth").alias("avg_depth"),
            avg("significance").alias("avg_significance"),
        )
    )


def class_counts(events: DataFrame) -> DataFrame:
    """Count M3+ events per country, continent and magnitude class over all time."""
    return (
        filter_events_with_country(events)
        .filter(col("magnitude") >= MIN_CLASSIFIED_MAGNITUDE)
        .groupBy("country", "continent", magnitude_class().alias("magnitude_category"))
        .agg(count("*").alias("earthquake_count"))
    )


def refresh_summaries(
    warehouse: Warehouse, events: DataFrame | None = None, **options
) -> None:
    """Update the daily summary incrementally and rebuild the class counts.

    ``events`` defaults to the fact table; ``options`` are passed to :func:`refresh_daily_summary`.
    """
    events = warehouse.facts.read() if events is None else events
    run_concurrently(
        warehouse.spark,
        lambda: refresh_daily_summary(warehouse.daily_summary, events, **options),
        lambda: warehouse.class_counts.replace(class_counts(events)),
    )


def get_high_water_mark(summary: PartitionedTable) -> date | None:
    """Return the latest summarised date, or ``None`` if the table is missing, incomplete or empty."""
    latest_partition = summary.newest_partition() if summary.is_built() else None
    return date.fromisoformat(latest_partition) if latest_partition else None


def refresh_daily_summary(
    summary: PartitionedTable,
    events: DataFrame,
    lookback_days: int = 0,
    strict: bool = False,
    full_refresh: bool = False,
) -> None:
    """Aggregate events from the high-water mark onward and upsert the results by day and country.

    Without a high-water mark the table is fully rebuilt. Late-arriving events dated before the mark
    are not picked up; use ``lookback_days`` or :func:`repair_daily_summary` for those.

    Args:
        lookback_days: Start this many days before the high-water mark.
        strict: Use an exclusive lower bound, omitting events at exactly midnight on the first day.
            Recomputed groups for that day lose those events; this option exists to reproduce
            tables that were built that way.
        full_refresh: Rebuild the table regardless of the high-water mark.
    """
    summary.recover()
    high_water_mark = None if full_refresh else get_high_water_mark(summary)
    if high_water_mark is None:
        summary.replace(daily_summary(events))
        return
    first_day = high_water_mark - timedelta(lookback_days)
    event_time = col("time")
    recent_events = events.filter(
        event_time > start_of_day(first_day)
        if strict
        else event_time >= start_of_day(first_day)
    )
    if "event_date" in events.columns:
        recent_events = recent_events.filter(col("event_date") >= first_day)
    summary.upsert(daily_summary(recent_events), DAILY_UPSERT_KEY)


def repair_daily_summary(
    summary: PartitionedTable, events: DataFrame, loaded_since: datetime
) -> DataFrame:
    """Recompute only the days that received rows since ``loaded_since``, regardless of their age.

    Whole days are recomputed rather than incremented, so the repair is idempotent. Returns the
    summary groups that received such rows, each with its previous count as ``count_before``.
    """
    summary.recover()
    late_groups = daily_summary(events.filter(col("loaded_at") >= loaded_since)).select(
        *DAILY_GROUP_COLUMNS
    )
    late_groups, metrics = materialize_with_metrics(
        late_groups, days=collect_set(utc_date("day_ts"))
    )
    event_date = (
        col("event_date") if "event_date" in events.columns else utc_date("time")
    )

    previous_summary = summary.read_partitions(metrics["days"])
    previous_counts = previous_summary.selectExpr(
        *DAILY_GROUP_COLUMNS, "earthquakes_count AS count_before"
    )
    affected_groups = materialize(
        _join_on_daily_group(late_groups, previous_counts, "left").fillna(
            0, ["count_before"]
        )
    )
    summary.replace_partitions(
        daily_summary(events.filter(event_date.isin(metrics["days"])))
    )
    repaired = summary.read_partitions(metrics["days"]).drop("event_date")
    return _join_on_daily_group(repaired, affected_groups, "inner")


def detect_summary_drift(stored_summary: DataFrame, events: DataFrame) -> DataFrame:
    """Return the groups whose stored count differs from a full rebuild and so need repair."""
    counts = stored_summary.selectExpr(
        *DAILY_GROUP_COLUMNS, "earthquakes_count AS stored", "0L AS actual"
    ).union(
        daily_summary(events).selectExpr(
            *DAILY_GROUP_COLUMNS, "0L", "earthquakes_count"
        )
    )
    return (
        counts.groupBy(*DAILY_GROUP_COLUMNS)
        .agg(
            F.sum("stored").alias("stored_count"), F.sum("actual").alias("actual_count")
        )
        .filter("stored_count != actual_count")
    )


def _join_on_daily_group(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on the daily group columns, using a struct join key so that null continents match."""
    join_key = struct(*DAILY_GROUP_COLUMNS)
    right = right.withColumn("_group", join_key).drop(*DAILY_GROUP_COLUMNS)
    return left.withColumn("_group", join_key).join(right, "_group", how).drop("_group")
