"""Parquet tables with explicit schemas. Concurrent writers are not supported."""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, concat_ws, expr, xxhash64
from pyspark.sql.types import StructType

from seismark.operators.materialize import materialize_with_metrics, prefilter_by_keys
from seismark.session import borrowed_setting
from seismark.sources import files

log = logging.getLogger(__name__)

# At about 60 bytes per event, this produces files of about 120 MB.
EVENTS_PER_FILE = 2_000_000

# A rewrite gets exact row counts for this many partitions while staging. More need a separate pass.
_TALLIED_PARTITIONS = 100_000

# Metadata key on the partition column that holds precomputed row counts of the large partitions.
_LARGE = "large_partitions"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def _write(spark: SparkSession, writer: DataFrameWriter, path: str, mode: str) -> None:
    # Spark's default Parquet timestamp type has no statistics, which prevents data skipping.
    with borrowed_setting(
        spark, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
    ):
        writer.parquet(path, mode=mode)


def write_with_metrics(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write rows to a new directory. Return the stored rows and metrics, including ``size``."""
    observation = Observation()
    metric_columns = (column.alias(name) for name, column in metrics.items())
    observed = rows.observe(observation, expr("count(*) AS size"), *metric_columns)
    _write(rows.sparkSession, observed.write, path, "error")
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


class Table:
    """A table that is read and overwritten in full. A missing table reads as empty."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def is_built(self) -> bool:
        """Return whether the table was fully written, based on its ``_SUCCESS`` marker."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def read(self) -> DataFrame:
        """Read the current rows. A DataFrame caches its file listing, so re-read after a write."""
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def register(self, name: str) -> None:
        """Register the current rows as a temporary view."""
        self.read().createOrReplaceTempView(name)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        self._overwrite(rows.sparkSession, self._writer(rows))

    def _overwrite(self, spark: SparkSession, writer: DataFrameWriter) -> None:
        _write(
            spark,
            writer.option("partitionOverwriteMode", "static"),
            self.path,
            "overwrite",
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return self._conform(rows).write

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )


class PartitionedTable(Table):
    """A table partitioned by its last column, which is derived from the other columns.

    While a rewrite is in progress, or after one was interrupted, reads use its staged copy.

    Args:
        partition_by: The expression that computes the last column of ``schema``.
        cluster_by: The columns to sort by within each partition.
        rows_per_file: Split larger partitions into ``cluster_by`` ranges, one per file.
            If unset, Spark splits large partitions by size, and the files' ranges overlap.
        subfolders: Other columns of ``schema`` to subpartition by.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Column,
        cluster_by: Sequence[str] = (),
        rows_per_file: int | None = None,
        subfolders: Sequence[str] = (),
    ) -> None:
        super().__init__(spark, path, schema)
        self.partition_column = self.schema.names[-1]
        self.rows_per_file = rows_per_file
        self._partition_by = partition_by
        self._cluster_by = cluster_by
        self._folders = (self.partition_column, *subfolders)
        self._rewrites = f"{path}/_rewrites"

    def partitions(self) -> list[str]:
        """Return the sorted partition values, from directory names and any pending rewrites."""
        pending = (
            name.split("/")[0] for _, names in self._pending_copies() for name in names
        )
        return sorted({*self._listed(), *pending})

    def newest_partition(self) -> str | None:
        """Return the value of the last non-empty partition."""
        for value in reversed(self.partitions()):
            was_emptied = files.exists(
                self.spark, f"{self.partition_path(value)}/_EMPTIED"
            )
            if not was_emptied or not self.read_partitions([value]).isEmpty():
                return value
        return None

    def partition_path(self, value: object) -> str:
        """Return the directory path of a partition."""
        return f"{self.path}/{self.partition_column}={value}"

    def read(self) -> DataFrame:
        return (
            self.read_partitions(self.partitions())
            if self._pending()
            else super().read()
        )

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        requested = {str(value) for value in values}
        if existing := sorted(requested & set(self._listed())):
            reader = self.spark.read.schema(self.schema).option("basePath", self.path)
            rows = reader.parquet(*map(self.partition_path, existing))
        else:
            rows = create_empty_df(self.spark, self.schema)
        for staged, replaced in self._pending_copies():
            staged = staged.filter(
                col(self.partition_column).cast("string").isin(*requested)
            )
            rows = rows.filter(~self._folder().isin(*replaced)).unionByName(staged)
        return rows

    def append(
        self, rows: DataFrame, size: int | None = None, shuffle: bool = True
    ) -> None:
        """Append rows as new files.

        Args:
            size: An upper bound on the row count, if known. It can avoid a counting pass.
            shuffle: Whether to shuffle rows by partition; if not, each task writes its own files.
        """
        _write(
            rows.sparkSession, self._writer(rows, size, shuffle), self.path, "append"
        )

    def append_absent(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Idempotently append the rows whose key is not already in their partition."""
        self.recover()
        rows, stats = materialize_with_metrics(
            rows, touched=self._values(), size=expr("count(*)")
        )
        if self.partitions():
            existing = prefilter_by_keys(
                self.read_partitions(stats["touched"]), rows, key, stats["size"]
            )
            rows = rows.join(existing, list(key), "left_anti")
        self.append(rows, stats["size"])

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Replace existing rows that match on ``key``, and insert the remaining new rows.

        The key must determine the partition. Key comparison is null-safe.
        """
        self.recover()
        if not self.partitions():
            self.append(rows)
            return
        rows, stats = materialize_with_metrics(rows, touched=self._values())
        existing = self.read_partitions(stats["touched"])
        join_condition = [existing[column].eqNullSafe(rows[column]) for column in key]
        unchanged = existing.join(rows, join_condition, "left_anti").select(
            rows.columns
        )
        self.rewrite(unchanged.union(rows), stats["touched"])

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, and leave the others untouched.

        Spark deletes a partition's old files just before committing the new ones. If the rows
        cannot be recomputed without those files, use :meth:`rewrite`.
        """
        writer = self._writer(rows).option("partitionOverwriteMode", "dynamic")
        _write(rows.sparkSession, writer, self.path, "overwrite")

    def rewrite(self, rows: DataFrame, values: Iterable[object] | None = None) -> None:
        """Safely overwrite partitions with ``rows``, which may be derived from this table.

        Every directory that receives rows is overwritten. The other partitions in ``values``, by
        default all, are truncated. To avoid data loss on a crash, the rows are staged first. The
        staged copy is kept until the overwrite succeeds, and :meth:`recover` resumes from it.
        """
        existing = set(self.partitions())
        if not existing:
            self.replace(rows)
            return
        replaced = (
            existing if values is None else existing & {str(value) for value in values}
        )
        with files.temporary_folder(
            self.spark, self._rewrites, keep_on_failure=True
        ) as staging_dir:
            populated, large_partitions = self._copy_aside(rows, staging_dir)
            for value in replaced - populated:
                files.touch(self.spark, f"{staging_dir}/emptied/{value}")
            files.touch(self.spark, f"{staging_dir}/READY")
            self._apply_rewrite(staging_dir, large_partitions)

    def recover(self) -> None:
        """Recover from interrupted writes. Call this before any read that a write depends on."""
        # Spark commits the completed files of an interrupted append along with the next append. An
        # empty append forces that now, so that those rows are visible and are not duplicated.
        if files.exists(self.spark, f"{self.path}/_temporary"):
            self.append(create_empty_df(self.spark, self.schema), size=0)
        for staging_dir in self._pending():
            self._apply_rewrite(staging_dir)
            log.warning(
                "Finished an interrupted rewrite; %s is no longer needed", staging_dir
            )

    def _listed(self) -> list[str]:
        prefix = f"{self.partition_column}="
        names = files.list_dir(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _pending(self) -> list[str]:
        """Return the staging directories of rewrites that are committed but not fully applied."""
        pending = []
        for name in files.list_dir(self.spark, self._rewrites):
            markers = files.list_dir(self.spark, f"{self._rewrites}/{name}")
            if "READY" in markers and "APPLIED" not in markers:
                pending.append(f"{self._rewrites}/{name}")
        return pending

    def _pending_copies(self) -> Iterator[tuple[DataFrame, set[str]]]:
        """Yield each pending rewrite's staged rows and the partition directories it replaces."""
        for staging_dir in self._pending():
            staged = self._copy_in(staging_dir)
            populated = staged.agg(collect_set(self._folder())).first()[0]
            yield staged, {
                *populated,
                *files.list_dir(self.spark, f"{staging_dir}/emptied"),
            }

    def _folder(self) -> Column:
        return concat_ws("/", *self._folders)

    def _copy_aside(
        self, rows: DataFrame, staging_dir: str
    ) -> tuple[set[str], dict[str, int] | None]:
        """Stage a rewrite's rows. Return their partitions and, if known, large partition sizes."""
        metrics = {"filled": self._values()}
        if self.rows_per_file:
            partition_expr = f"string({self.partition_column})"
            max_items = _TALLIED_PARTITIONS
            metrics["sizes"] = expr(
                f"approx_top_k({partition_expr}, {max_items}, {max_items})"
            )
        _, stats = write_with_metrics(
            self._conform(rows), f"{staging_dir}/rows", **metrics
        )
        populated = set(stats["filled"])
        if not self.rows_per_file or len(populated) >= _TALLIED_PARTITIONS:
            return populated, None
        return populated, {
            v: n for v, n in stats["sizes"] if v in populated and n > self.rows_per_file
        }

    def _copy_in(self, staging_dir: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{staging_dir}/rows")

    def _apply_rewrite(
        self, staging_dir: str, large_partitions: dict[str, int] | None = None
    ) -> None:
        metadata = {} if large_partitions is None else {_LARGE: large_partitions}
        self.replace_partitions(
            self._copy_in(staging_dir).withMetadata(self.partition_column, metadata)
        )
        for value in files.list_dir(self.spark, f"{staging_dir}/emptied"):
            empty_df = create_empty_df(self.spark, self.schema).drop(
                self.partition_column
            )
            empty_df.write.parquet(self.partition_path(value), mode="overwrite")
            files.touch(self.spark, f"{self.partition_path(value)}/_EMPTIED")
        files.touch(self.spark, f"{staging_dir}/APPLIED")

    def _values(self) -> Column:
        return collect_set(self._partition_by.cast("string"))

    def _conform(self, rows: DataFrame) -> DataFrame:
        return super()._conform(
            rows.withColumn(self.partition_column, self._partition_by)
        )

    def _writer(
        self, rows: DataFrame, size: int | None = None, shuffle: bool = True
    ) -> DataFrameWriter:
        large_partitions = rows.schema[-1].metadata.get(_LARGE)
        rows = self._conform(rows)
        if shuffle and self.rows_per_file:
            large_partitions = (
                self._count_large(rows, size)
                if large_partitions is None
                else large_partitions
            )
            rows = self._cut_into_files(rows, large_partitions)
        elif (
            shuffle
            and rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
        ):
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            # Stateful streams do not support it, so their rows keep the state store partitioning.
            rows = rows.hint("rebalance", *self._folders)
        sorted_rows = rows.sortWithinPartitions(*self._folders, *self._cluster_by)
        return sorted_rows.write.partitionBy(*self._folders)

    def _count_large(self, rows: DataFrame, size: int | None) -> dict[Any, int]:
        """Return the row counts of the partitions that exceed ``rows_per_file``."""
        if size is not None and size <= self.rows_per_file:
            return {}
        row_counts = rows.groupBy(self.partition_column).count()
        return dict(
            row_counts.filter(col("count") > self.rows_per_file).dropna().collect()
        )

    def _cut_into_files(
        self, rows: DataFrame, large_partitions: dict[Any, int]
    ) -> DataFrame:
        """Assign each small partition to a single task, and range-partition the large ones."""
        column = self.partition_column
        if not large_partitions:
            return rows.repartition(column)
        is_large = col(column).isin(*large_partitions).eqNullSafe(True)
        num_tasks = math.ceil(sum(large_partitions.values()) / self.rows_per_file)
        # The row hash is the last range key, so it only splits skewed keys that exceed one file.
        range_keys = column, *self._cluster_by, xxhash64(*rows.columns)
        range_partitioned = rows.filter(is_large).repartitionByRange(
            num_tasks, *range_keys
        )
        return range_partitioned.union(rows.filter(~is_large).repartition(column))
