"""Table-backed state stores for streaming jobs, with idempotent per-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seismark.sources import files
from seismark.sources.tables import Table, create_empty_df

_BATCH_MARKER_PREFIX = "_batch_"


class AppendOnlyStateStore:
    """An append-only log with LSM-style compaction into a logarithmic number of runs.

    Each run corresponds to a set bit in the batch count. As in a binary increment, a batch merges
    its rows with the runs of the bits it clears and writes the run of the bit it sets. It never
    overwrites a run that it reads, so a retry sees the same input as the first attempt. After n
    batches there are at most log2(n) + 1 runs, and each row has been written at most that many times.

    Args:
        compact: Function that drops obsolete rows when runs are merged.
        cluster_by: Column by which merged runs are range-partitioned into files, for data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
        cluster_by: str | None = None,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._compact = compact
        self._cluster_by = cluster_by

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, compacting lower-level runs as needed."""
        level = _set_bit_positions(batch_id + 1)[0]
        df = df.select(self._schema.names)
        if level:
            df = self._compact(df.union(self._read(range(level))))
            if self._cluster_by:
                df = df.orderBy(self._cluster_by)
        run_table = Table(self._spark, f"{self._path}/{level}", self._schema)
        run_table.replace(df)
        files.touch(self._spark, f"{run_table.path}/{_BATCH_MARKER_PREFIX}{batch_id}")

    def before(self, batch_id: int) -> DataFrame:
        """Return the rows from earlier batches, ignoring any previous attempt at ``batch_id``."""
        return self._read(_set_bit_positions(batch_id))

    def latest(self) -> DataFrame:
        """Return the rows from all committed batches."""
        run_paths = (
            f"{self._path}/{level}" for level in files.list_dir(self._spark, self._path)
        )
        return self.before(
            max(
                (_read_committed_batch_id(self._spark, path) for path in run_paths),
                default=-1,
            )
            + 1
        )

    def _read(self, levels: Sequence[int]) -> DataFrame:
        if not levels:
            return create_empty_df(self._spark, self._schema)
        run_paths = (f"{self._path}/{level}" for level in levels)
        return self._spark.read.schema(self._schema).parquet(*run_paths)


class SnapshotStateStore:
    """A state snapshot that each batch recomputes from the previous batch's snapshot.

    Writes alternate between two directories (double buffering), so the previous snapshot stays
    intact while the next is written and storage does not grow with the number of batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._sides = [
            Table(spark, f"{path}/{parity}", schema) for parity in ("even", "odd")
        ]

    def before(self, batch_id: int) -> DataFrame:
        """Return the previous batch's snapshot, which is empty for the first batch."""
        return self._sides[(batch_id - 1) % 2].read()

    def save(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's snapshot and return it as read back from storage."""
        table = self._sides[batch_id % 2]
        table.replace(df)
        files.touch(self._spark, f"{table.path}/{_BATCH_MARKER_PREFIX}{batch_id}")
        return table.read()

    def latest(self) -> DataFrame:
        """Return the latest committed snapshot."""
        return max(
            self._sides,
            key=lambda table: _read_committed_batch_id(self._spark, table.path),
        ).read()


def _read_committed_batch_id(spark: SparkSession, path: str) -> int:
    """Return the ID of the batch committed to a directory, or -1 if there is none."""
    markers = (
        name
        for name in files.list_dir(spark, path)
        if name.startswith(_BATCH_MARKER_PREFIX)
    )
    return max(
        (int(name.removeprefix(_BATCH_MARKER_PREFIX)) for name in markers), default=-1
    )


def _set_bit_positions(number: int) -> list[int]:
    return [bit for bit in range(number.bit_length()) if number >> bit & 1]
