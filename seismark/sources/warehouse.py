"""The storage layout of all job outputs under a single root directory."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from seismark import schemas
from seismark.functions.utc import utc_date
from seismark.operators.materialize import broadcast_if_small
from seismark.session import RetryPolicy, ensure_checkpoint_dir
from seismark.sources import files
from seismark.sources.fact_table import FactTable
from seismark.sources.landing import LandingZone
from seismark.sources.tables import (
    PartitionedTable,
    Table,
    create_empty_df,
    write_with_metrics,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Report:
    """Rows that a job quarantined or flagged for review."""

    rows: DataFrame
    size: int
    path: str

    def remove_from(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose ``key``, a numeric or date column, is not in this report."""
        reported_keys = broadcast_if_small(self.rows.select(key), 32 * self.size)
        return rows.join(reported_keys, key, "left_anti")

    def __str__(self) -> str:
        return f"{self.size} in {self.path}, such as {self.rows.first()}"


class Warehouse:
    """The tables stored under ``root``, which may be any path that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared checkpoint directory."""
        return cls(
            spark,
            f"{ensure_checkpoint_dir(spark)}/seismark/{files.generate_unique_name()}",
        )

    def path(self, name: str) -> str:
        """Return the path of a table or directory in this warehouse."""
        return f"{self.root}/{name}"

    def new_folder(self, name: str) -> str:
        """Return a unique path under ``name`` for this run's output."""
        return self.path(f"{name}/{files.generate_unique_name()}")

    @cached_property
    def landing(self) -> LandingZone:
        """Raw feed responses."""
        return LandingZone(self.spark, self.path("landing"))

    @cached_property
    def boundaries(self) -> Table:
        """The country outlines used for geocoding during ingestion."""
        return Table(self.spark, self.path("boundaries"), schemas.OUTLINE_SCHEMA)

    @cached_property
    def facts(self) -> FactTable:
        """The fact table of all earthquake events."""
        return FactTable(self.spark, self.path("earthquake"))

    @cached_property
    def daily_summary(self) -> PartitionedTable:
        """Counts and averages per country and day."""
        schema = f"{schemas.DAILY_SUMMARY_SCHEMA}, event_date date"
        path = self.path("country_earthquakes")
        return PartitionedTable(
            self.spark, path, schema, utc_date("day_ts"), ["country"]
        )

    @cached_property
    def class_counts(self) -> Table:
        """All-time counts per country and magnitude class."""
        return Table(
            self.spark, self.path("magnitude_summary"), schemas.CLASS_COUNTS_SCHEMA
        )

    def register_tables(self) -> None:
        """Register the fact table and both summary tables as temporary views."""
        self.facts.register("earthquake")
        self.daily_summary.register("country_earthquakes")
        self.class_counts.register("magnitude_summary")

    @contextmanager
    def stage(
        self,
        rows: DataFrame,
        retry: RetryPolicy = RetryPolicy(retries=0),
        **metrics: Column,
    ) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
        """Write rows to an isolated staging table, which is deleted when the context exits."""
        with files.temporary_folder(self.spark, self.path("staging")) as staging_dir:
            yield retry.run(
                lambda: write_with_metrics(
                    rows, f"{staging_dir}/{files.generate_unique_name()}", **metrics
                )
            )

    def report(self, name: str, rows: DataFrame, keep_empty: bool = True) -> Report:
        """Write rows to a new per-run directory under ``reports/<name>``, and log the row count.

        If ``keep_empty`` is false, the directory of an empty report is deleted.
        """
        path = self.new_folder(f"reports/{name}")
        with files.removed_afterwards(self.spark) as cleanup_paths:
            cleanup_paths.append(path)
            report_df, stats = write_with_metrics(rows, path)
            if not stats["size"] and not keep_empty:
                return Report(create_empty_df(rows.sparkSession, rows.schema), 0, path)
            cleanup_paths.clear()
        if stats["size"]:
            log.info("%s: %d rows in %s", name, stats["size"], path)
        return Report(report_df, stats["size"], path)

    def last_report(self, name: str) -> DataFrame:
        """Read the latest report with the given name."""
        report_dir = self.path(f"reports/{name}")
        return self.spark.read.parquet(
            f"{report_dir}/{files.list_dir(self.spark, report_dir)[-1]}"
        )
