"""Spark session setup, and helpers for running job steps concurrently or with retries."""

from __future__ import annotations

import atexit
import logging
import shutil
import tempfile
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from dataclasses import dataclass
from threading import Lock
from time import sleep
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

T = TypeVar("T")

_SETTINGS = {
    # Let Spark clean up a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the call site of every column expression costs more than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single ingest batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_CONF_OVERRIDE_LOCK = Lock()
_conf_override_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_conf_values: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    app_name: str = "seismark",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_defaults(spark)
    return spark


def _apply_defaults(spark: SparkSession) -> None:
    """Apply config defaults tuned for date-partitioned tables, unless already set on the session.

    None of them affects query results.
    """
    defaults = {
        # Optimize skewed joins even when that adds an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # A small batch can span many date partitions; avoid writing all its files in one task.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        # Run partition discovery in one wave of tasks instead of one task per date partition.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            parallelism(spark)
        ),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def borrowed_setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session config, for operations with no equivalent per-call option.

    Overrides are reference-counted: threads may set the same value concurrently, and the last one
    to exit restores the original.
    """
    override_key = spark, key
    with _CONF_OVERRIDE_LOCK:
        if override_key not in _conf_override_counts:
            _original_conf_values[override_key] = spark.conf.get(key, None)
        spark.conf.set(key, value)
        _conf_override_counts[override_key] += 1
    try:
        yield
    finally:
        with _CONF_OVERRIDE_LOCK:
            _conf_override_counts[override_key] -= 1
            if not _conf_override_counts[override_key]:
                del _conf_override_counts[override_key]
                if (original_value := _original_conf_values.pop(override_key)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original_value)


def parallelism(spark: SparkSession) -> int:
    """Return the cluster's default parallelism."""
    return spark.sparkContext.defaultParallelism


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Checkpoints are enabled there if they are not yet. Only a local session may leave the setting
    out; it gets a temporary folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="seismark-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        wrap_target = inheritable_thread_target(spark)
        futures = [pool.submit(copy_context().run, wrap_target(step)) for step in steps]
        return [future.result() for future in futures]


@dataclass(frozen=True)
class RetryPolicy:
    """Retry count and fixed delay between attempts for a failed step."""

    retries: int = 2
    delay_seconds: float = 60.0

    def run(self, step: Callable[..., T], *args: Any) -> T:
        """Run ``step`` with retries, raising the last error. ``step`` must be idempotent."""
        for _ in range(self.retries):
            try:
                return step(*args)
            except Exception as error:
                log.warning(
                    "Step failed, next attempt in %g s: %s", self.delay_seconds, error
                )
                sleep(self.delay_seconds)
        return step(*args)
