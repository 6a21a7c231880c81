"""Point-in-time rollback of bad loads in the fact table and both summary tables."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_micros

from seismark.plans.summaries import class_counts, daily_summary, get_high_water_mark
from seismark.session import run_concurrently
from seismark.sources.tables import PartitionedTable
from seismark.sources.warehouse import Warehouse

_EPOCH = datetime.fromtimestamp(0, timezone.utc)


def get_last_load_time(warehouse: Warehouse) -> datetime | None:
    """Return the latest ``loaded_at`` in the fact table, or ``None`` if there is none."""
    micros = warehouse.facts.read().agg(unix_micros(F.max("loaded_at"))).first()[0]
    return None if micros is None else _EPOCH + timedelta(microseconds=micros)


def roll_back(warehouse: Warehouse, restore_point: datetime) -> list[str]:
    """Delete the rows loaded after ``restore_point`` and update both summary tables.

    Rewrites only the date partitions that lose rows, and returns their dates. The fact table is
    written last, so a rerun after a partial failure finds the same partitions, and a rerun after
    success is a no-op. Rows removed by a revision or by deduplication are not restored.
    """
    facts = warehouse.facts
    facts.recover()
    is_after_restore_point = col("loaded_at") > restore_point
    is_retained = ~is_after_restore_point | col("loaded_at").isNull()
    rows_to_delete = facts.read().filter(is_after_restore_point)
    affected_days = sorted(
        rows_to_delete.selectExpr("collect_set(string(event_date))").first()[0]
    )
    if not affected_days:
        return affected_days

    retained_rows = facts.read_partitions(affected_days).filter(is_retained)
    run_concurrently(
        warehouse.spark,
        lambda: _recompute_summary_days(
            warehouse.daily_summary, retained_rows, affected_days
        ),
        lambda: warehouse.class_counts.replace(
            class_counts(facts.read().filter(is_retained))
        ),
    )
    facts.rewrite(retained_rows, affected_days)
    return affected_days


def _recompute_summary_days(
    summary: PartitionedTable, events: DataFrame, days: list[str]
) -> None:
    """Recompute ``days`` up to the high-water mark; advancing it would make refreshes skip data."""
    summary.recover()
    if high_water_mark := get_high_water_mark(summary):
        summary.rewrite(
            daily_summary(events.filter(col("event_date") <= high_water_mark)), days
        )
