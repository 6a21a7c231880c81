"""Fact table maintenance: historical backfill, compaction and deduplication."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    sort_array,
)

from seismark.functions.utc import utc_date
from seismark.operators.materialize import materialize, materialize_with_metrics
from seismark.operators.ranking import select_one_per_key
from seismark.schemas import FACT_COLUMNS, VALUE_COLUMNS
from seismark.sources.fact_table import FactTable

ROWS_PER_IMPORT_TASK = 400_000

# A file is small if its row count is below this fraction of the table's target rows per file.
SMALL_FILE_SHARE = 0.1


def describe_days(facts: DataFrame) -> DataFrame:
    """Return the control totals, time range and bounding box of each date partition."""
    return facts.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_distinct("earthquake_id").alias("id_count"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
        F.sum("significance").alias("significance_sum"),
        F.min("lon").alias("west"),
        F.min("lat").alias("south"),
        F.max("lon").alias("east"),
        F.max("lat").alias("north"),
    )


def compute_merge_totals(facts: DataFrame) -> DataFrame:
    """Count rows, distinct keys and rows inserted from staged batches per date partition."""
    return facts.groupBy("event_date").agg(
        count("*").alias("row_count"),
        count_distinct("earthquake_id", "time").alias("key_count"),
        count("run_date").alias("inserted_count"),
        F.sum("significance").alias("significance_sum"),
    )


def append_by_load_day(facts: FactTable, history: DataFrame) -> None:
    """Backfill history in the file layout of daily merges, where no two loads share a file.

    The write is a single job: each UTC day of ``loaded_at`` gets dedicated tasks in proportion to
    its row count.
    """
    facts.recover()
    with_load_day = history.withColumn("load_day", utc_date("loaded_at"))
    day_counts = with_load_day.groupBy("load_day").count().collect()
    task_ranges, num_tasks = [], 0
    for day, row_count in sorted(day_counts):
        tasks_for_day = math.ceil(row_count / ROWS_PER_IMPORT_TASK)
        task_ranges.append(f"date'{day}', array({num_tasks}, {tasks_for_day})")
        num_tasks += tasks_for_day
    if task_ranges:
        with_task_range = with_load_day.selectExpr(
            "*", f"map({', '.join(task_ranges)})[load_day] AS slot"
        )
        partition_id = expr(
            "int(slot[0] + pmod(xxhash64(earthquake_id, time), slot[1]))"
        )
        facts.append(
            with_task_range.repartitionById(num_tasks, partition_id), shuffle=False
        )


def describe_file_layout(
    facts: FactTable, first_day: date = date.min, max_small_files: float = math.inf
) -> DataFrame:
    """Return control totals, load and file counts, and a ``fragmented`` flag per date partition.

    A partition is fragmented if its files differ in their earliest load date. Compaction mixes
    loads across files, so a compacted partition is not flagged again until another late load
    arrives. A partition is also fragmented if it has more than ``max_small_files`` small files,
    which frequent loads can cause.
    """
    small_file_count = count_if(col("n") < SMALL_FILE_SHARE * facts.rows_per_file)
    has_late_loads = expr("min(array_min(loads)) < max(array_min(loads))")
    file_stats = (
        facts.read_days(first_day, date.max)
        .selectExpr("*", "input_file_name() AS file")
        .groupBy("event_date", "file")
        .agg(
            count("*").alias("n"),
            F.sum("significance").alias("significance"),
            sort_array(collect_set(utc_date("loaded_at"))).alias("loads"),
        )
    )
    return file_stats.groupBy("event_date").agg(
        expr("sum(n) AS row_count"),
        expr("sum(significance) AS significance_sum"),
        expr("bigint(size(array_distinct(flatten(collect_set(loads))))) AS load_count"),
        expr("count(*) AS file_count"),
        (has_late_loads | (small_file_count > max_small_files)).alias("fragmented"),
    )


def compact(
    facts: FactTable, first_day: date = date.min, max_small_files: float = math.inf
) -> DataFrame:
    """Compact fragmented partitions into a few clustered files and return the previous layout.

    Partitions before ``first_day`` are not scanned.
    """
    facts.recover()
    fragmented_days = expr("collect_set(IF(fragmented, string(event_date), NULL))")
    layout, metrics = materialize_with_metrics(
        describe_file_layout(facts, first_day, max_small_files), days=fragmented_days
    )
    if metrics["days"]:
        facts.rewrite(facts.read_partitions(metrics["days"]), metrics["days"])
    return layout


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the most recently loaded row per id, with its duplicate count as ``removed_count``.

    Ties are broken by the latest event time, then by the smallest values.
    """
    order_by = ["-unix_micros(loaded_at)", "-unix_micros(time)", *VALUE_COLUMNS]
    return select_one_per_key(
        events, ["earthquake_id"], order_by, expr("count(*) - 1 AS removed_count")
    )


def deduplicate(facts: FactTable, events: DataFrame | None = None) -> DataFrame:
    """Overwrite the fact table with one row per id in ``events`` (default: the table itself)."""
    facts.recover()
    deduplicated = materialize(
        deduplicate_events(facts.read() if events is None else events)
    )
    # Drop repeat_digest, otherwise a replay would reinsert the removed duplicates.
    facts.rewrite(deduplicated.drop("repeat_digest"))
    return deduplicated.select(*FACT_COLUMNS, "removed_count")
