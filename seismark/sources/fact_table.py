"""The fact table of geocoded events, partitioned by UTC date."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seismark import schemas
from seismark.functions.geo import with_coordinates
from seismark.functions.utc import SECONDS_PER_DAY, MICROS_PER_SECOND, utc_date
from seismark.operators.validation import validate_required_columns
from seismark.session import run_concurrently
from seismark.sources.tables import EVENTS_PER_FILE, PartitionedTable

CLUSTER_BY = ("earthquake_id", "continent", "country")

# Lineage columns (load time, source staging batch or document) and their defaults when missing.
# Rows with the same key in one batch share a `repeat_digest` computed over all of them.
_LINEAGE_DEFAULTS = {
    "loaded_at": "current_timestamp()",
    "run_date": "NULL",
    "document_id": "NULL",
    "repeat_digest": "NULL",
}

_STORAGE_SCHEMA = (
    f"{schemas.FACT_SCHEMA}, lon double, lat double, "
    "loaded_at timestamp, run_date date, document_id bigint, repeat_digest bigint, event_date date"
)


class FactTable(PartitionedTable):
    """Stores the nine fact columns, parsed coordinates and lineage, clustered within partitions.

    Writers only need to supply the fact columns.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, _STORAGE_SCHEMA, utc_date("time"), CLUSTER_BY, EVENTS_PER_FILE
        )

    def load(self, events: DataFrame) -> None:
        """Bulk-load events, overwriting the table.

        Raises:
            SchemaViolation: If a required column contains a null. The table is left unchanged.
        """
        spark = events.sparkSession
        # Preparing the writer counts rows per partition, which can run alongside validation.
        _, writer = run_concurrently(
            spark,
            lambda: validate_required_columns(events),
            lambda: self._writer(events),
        )
        self._overwrite(spark, writer)

    def read_days(self, first_day: date, last_day: date) -> DataFrame:
        """Read the events in an inclusive range of UTC dates."""
        partitions = (
            day for day in self.partitions() if str(first_day) <= day <= str(last_day)
        )
        date_filter = f"event_date BETWEEN date'{first_day}' AND date'{last_day}'"
        return self.read_partitions(partitions).filter(date_filter)

    def read_between(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Read the events in the time range ``[start, end)``; ``None`` leaves that side unbounded.

        Only partitions that overlap the range are listed and read.

        Raises:
            ValueError: If ``start`` or ``end`` is timezone-naive.
        """
        if any(bound and bound.utcoffset() is None for bound in (start, end)):
            raise ValueError("An instant needs a time zone")
        min_time = start.astimezone(timezone.utc) if start else datetime.min
        max_time = (
            end.astimezone(timezone.utc) - timedelta.resolution if end else datetime.max
        )
        df = self.read_days(min_time.date(), max_time.date())
        df = df.filter(col("time") >= start) if start else df
        return df.filter(col("time") < end) if end else df

    def register(self, name: str) -> None:
        """Register the table for SQL queries, along with a time-range table function.

        ``<name>_between(start, end)`` is the SQL equivalent of :meth:`read_between`.
        """
        super().register(name)
        utc_date_sql = f"date_from_unix_date(int(floor(({{}}) / {SECONDS_PER_DAY * MICROS_PER_SECOND}BD)))".format
        self.spark.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {name}_between(
                start_time TIMESTAMP DEFAULT NULL, end_time TIMESTAMP DEFAULT NULL)
            RETURNS TABLE RETURN SELECT * FROM {name}
            WHERE (start_time IS NULL
                   OR time >= start_time AND event_date >= {utc_date_sql("unix_micros(start_time)")})
              AND (end_time IS NULL
                   OR time < end_time AND event_date <= {utc_date_sql("unix_micros(end_time) - 1")})"""
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        default_exprs = (
            f"{expr} AS {name}"
            for name, expr in _LINEAGE_DEFAULTS.items()
            if name not in df.columns
        )
        return super()._conform(with_coordinates(df).selectExpr("*", *default_exprs))
