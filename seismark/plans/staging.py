"""Loading staged batches of geocoded rows, one batch per ``run_date``."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seismark.functions.utc import collect_utc_dates
from seismark.operators.materialize import prepare_join_side
from seismark.operators.merge import InsertResult, insert_if_absent
from seismark.operators.ranking import select_one_per_key
from seismark.operators.validation import (
    SchemaViolationError,
    failed_batches,
    violations,
)
from seismark.schemas import EVENT_KEY, VALUE_COLUMNS
from seismark.session import RetryPolicy, run_concurrently
from seismark.sources.warehouse import Report, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """The outcome of a merge. If ``finished`` is false, rerun the merge to resume it."""

    inserted: int
    rejected: Report
    finished: bool = True


def merge_batches(
    warehouse: Warehouse,
    batches: DataFrame,
    strict: bool = False,
    writes: int = 1,
    should_stop: Callable[[int], bool] | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> MergeResult:
    """Validate each batch as a whole and merge the valid ones, insert-only and in date order.

    A batch with any invalid row is rejected and reported with its offending columns. The fact
    table is the only state, so a run that stopped or failed at any point can be resumed by
    rerunning it.

    Args:
        strict: Raise :class:`SchemaViolationError`, and merge nothing, if any batch is invalid.
        writes: Commit the new keys in this many separate writes, so that a failure loses less
            work. Each write is staged separately, so no staged data persists between writes.
        should_stop: Called between writes with the number of rows inserted so far. Return true to
            defer the remaining rows to the next run, for example when a batch window is ending.
    """
    rejected = retry.run(
        warehouse.report, "failed_batches", failed_batches(batches, "run_date")
    )
    if strict and rejected.size:
        raise SchemaViolationError(f"Batches failed: {rejected}")
    valid_batches = rejected.remove_from(batches, "run_date")

    inserted_count = 0
    for remaining_writes in range(max(writes, 1), 0, -1):
        insert_result = _stage_and_insert(
            warehouse, valid_batches, retry, share=1 / remaining_writes
        )
        inserted_count += insert_result.count
        if insert_result.is_complete:
            break
        if should_stop and should_stop(inserted_count):
            log.warning("Stopped with %d writes left", remaining_writes - 1)
            return MergeResult(inserted_count, rejected, finished=False)
    return MergeResult(inserted_count, rejected)


def merge_tolerantly(
    warehouse: Warehouse, batches: DataFrame, retry: RetryPolicy = RetryPolicy()
) -> MergeResult:
    """Quarantine bad rows instead of failing their batch, and insert one row for each new key.

    The row is that of the earliest batch, and then the smallest by its values.
    """
    with_violations = batches.withColumn("violations", violations())
    valid_rows = with_violations.filter("violations IS NULL").drop("violations")
    deduplicated = select_one_per_key(
        valid_rows, EVENT_KEY, ["run_date", *VALUE_COLUMNS]
    )
    insert_result, rejected = run_concurrently(
        warehouse.spark,
        lambda: _stage_and_insert(warehouse, deduplicated, retry),
        lambda: warehouse.report(
            "quarantined_rows", with_violations.filter("violations IS NOT NULL")
        ),
    )
    return MergeResult(insert_result.count, rejected)


def _stage_and_insert(
    warehouse: Warehouse, df: DataFrame, retry: RetryPolicy, share: float = 1.0
) -> InsertResult:
    with warehouse.stage(df, retry, days=collect_utc_dates("time")) as (
        staged,
        metrics,
    ):
        size, days = metrics["size"], metrics["days"]
        return retry.run(
            lambda: insert_if_absent(
                warehouse.facts, staged, size, days, "run_date", share=share
            )
        )


def preview_merge(batches: DataFrame, events: DataFrame) -> DataFrame:
    """Dry-run an insert-only merge into ``events`` and count each batch's rows by outcome.

    The outcomes are ``replay`` (matches a stored row), ``revision_ignored`` (only its id and time
    match), ``retimed`` (only its id matches, so the event would be duplicated), ``new`` and
    ``no_key`` (null id or time).
    """
    # Each match level implies the looser ones, so the outcomes are the differences between the
    # match counts of adjacent levels. Both sides are aggregated first to avoid join fan-out.
    has_key = "earthquake_id IS NOT NULL AND time IS NOT NULL"
    batch_ids = prepare_join_side(
        batches.filter(has_key).select("earthquake_id").distinct(),
        row_bytes=expr("octet_length(earthquake_id) + 48"),
    )
    stored = _explode_match_levels(events.join(batch_ids, "earthquake_id", "left_semi"))
    matched = (
        _explode_match_levels(batches.filter(has_key))
        .groupBy("run_date", "match")
        .count()
        .join(stored.select("match").distinct(), "match", "left_semi")
        .select("run_date", "match.level", "count")
    )
    all_rows = batches.selectExpr("run_date", f"IF({has_key}, 0, -1)", "1L")
    level_counts = {
        level: f"sum(IF(level = {level}, count, 0))" for level in range(-1, 4)
    }
    outcomes = (
        f"map('no_key', {level_counts[-1]}, 'new', {level_counts[0]} - {level_counts[1]}, 'retimed', {level_counts[1]} - {level_counts[2]}, "
        f"'revision_ignored', {level_counts[2]} - {level_counts[3]}, 'replay', {level_counts[3]})"
    )
    return (
        matched.union(all_rows)
        .groupBy("run_date")
        .agg(expr(outcomes).alias("outcomes"))
        .selectExpr("run_date", "explode_outer(outcomes) AS (outcome, row_count)")
        .filter("row_count > 0")
    )


def _explode_match_levels(df: DataFrame) -> DataFrame:
    """Explode rows into one join key per match level: 1 (id), 2 (plus time), 3 (plus values)."""
    has_values = "position IS NOT NULL AND depth IS NOT NULL AND magnitude IS NOT NULL"
    exploded = df.selectExpr(
        "*", f"explode(sequence(1, IF({has_values}, 3, 2))) AS level"
    )
    return exploded.selectExpr(
        "*",
        "struct(level, earthquake_id, IF(level > 1, time, NULL) AS time, "
        "IF(level > 2, struct(position, depth, magnitude), NULL) AS measured) AS match",
    )
