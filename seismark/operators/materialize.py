"""Checkpoint intermediate results and choose join strategies from their measured size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from seismark.session import ensure_checkpoint_dir
from seismark.sources.files import removed_afterwards

BROADCAST_BYTES_CONF = "spark.seismark.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

_HASH_BYTES = 40

_temporary_checkpoints: ContextVar[list[str] | None] = ContextVar(
    "temporary_checkpoints", default=None
)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to shared storage so that they survive executor loss."""
    ensure_checkpoint_dir(rows.sparkSession)
    checkpointed = rows.checkpoint()
    if (checkpoint_paths := _temporary_checkpoints.get()) is not None:
        checkpoint_paths.append(_get_checkpoint_path(checkpointed))
    return checkpointed


@contextmanager
def temporary_checkpoints(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all checkpoints materialized in the ``with`` block on exit.

    By default Spark never deletes checkpoints, so a loop or a stream would fill shared storage.
    Yields a function that materializes a result in the enclosing context, exempt from this cleanup.
    """
    outer_context = copy_context()
    with removed_afterwards(spark) as checkpoint_paths:
        token = _temporary_checkpoints.set(checkpoint_paths)
        try:
            yield lambda result: outer_context.run(materialize, result)
        finally:
            _temporary_checkpoints.reset(token)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows and evaluate small aggregates over them in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *(value.alias(name) for name, value in metrics.items())
    )
    return materialize(observed), observation.get


def broadcast_if_small(rows: DataFrame, total_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``total_bytes`` is within the threshold, else a sort-merge join.

    In a sort-merge join, adaptive query execution splits skewed partitions.
    """
    return (
        broadcast(rows)
        if total_bytes <= _get_broadcast_threshold(rows)
        else rows.hint("merge")
    )


def prepare_join_side(rows: DataFrame, row_bytes: Column) -> DataFrame:
    """Materialize the smaller side of a join and add a join hint based on its measured size."""
    rows, metrics = materialize_with_metrics(rows, total_bytes=F.sum(row_bytes))
    return broadcast_if_small(rows, metrics["total_bytes"] or 0)


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, key_columns: Sequence[str], size: int
) -> DataFrame:
    """Semi-join the stored rows to the broadcast key hashes of a batch of ``size`` rows.

    This avoids shuffling a large table for a small batch. It is only an optimization: non-matching
    rows may remain, and nothing is filtered if the batch's key hashes are too large to broadcast.
    """
    if size * _HASH_BYTES > _get_broadcast_threshold(stored):
        return stored
    key_hash = xxhash64(*key_columns)
    batch_hashes = broadcast(batch.select(key_hash.alias("_wanted")))
    return stored.join(batch_hashes, key_hash == col("_wanted"), "left_semi")


def _get_checkpoint_path(checkpointed: DataFrame) -> str:
    return checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile().get()


def _get_broadcast_threshold(rows: DataFrame) -> int:
    spark = rows.sparkSession
    if (configured_bytes := spark.conf.get(BROADCAST_BYTES_CONF, None)) is not None:
        return int(configured_bytes)
    # Building a broadcast needs several times its size in memory, and a plan may contain several.
    max_heap_bytes = getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()
    return min(DEFAULT_BROADCAST_BYTES, max_heap_bytes // 16)
