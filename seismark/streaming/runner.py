"""Run streaming jobs and replay stored tables through them."""

from __future__ import annotations

import math
import time
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack
from enum import Enum, auto
from itertools import batched
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from seismark.operators.materialize import temporary_checkpoints
from seismark.session import borrowed_setting
from seismark.sources import files
from seismark.sources.inputs import BATCH_BYTES
from seismark.sources.tables import EVENTS_PER_FILE
from seismark.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_STATE_STORE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_START_LOCK = Lock()


class StateKind(Enum):
    """The granularity of the state a job keeps in Spark's state store."""

    NONE = auto()
    PER_PERIOD = auto()
    PER_EVENT = auto()


class StreamJob(ABC):
    """Base class for streaming jobs that write their output to a warehouse.

    After a failure, Spark replays the last micro-batch, so :meth:`write_batch` must be idempotent,
    even after a partial write.
    """

    name: str
    state = StateKind.NONE

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.spark = warehouse.spark

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that Spark runs incrementally, which may be stateful."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of new or updated rows from :meth:`transform`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def path(self, name: str) -> str:
        """Return the path of a table or directory owned by this job."""
        return self.warehouse.path(f"streams/{self.name}/{name}")

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint if one exists.

        Args:
            every: Processing-time trigger interval, such as ``"1 minute"``. By default, the job
                processes all available data and stops.
            state_partitions: Number of state store partitions. Defaults to
                ``spark.sql.shuffle.partitions`` and cannot be changed after the first start.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_checkpoints(self.spark):
                self.write_batch(batch_df, batch_id)

        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", self.path("checkpoint"))
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        # A streaming query copies the session config on start, so overrides are only needed until then.
        with _START_LOCK, ExitStack() as overrides:
            if state_partitions and self.state is not StateKind.NONE:
                overrides.enter_context(
                    borrowed_setting(
                        self.spark, _SHUFFLE_PARTITIONS_CONF, state_partitions
                    )
                )
            if (
                self.state is StateKind.PER_EVENT
                and self.spark.conf.get(_STATE_STORE_PROVIDER_CONF, None) is None
            ):
                overrides.enter_context(
                    borrowed_setting(
                        self.spark, _STATE_STORE_PROVIDER_CONF, _ROCKSDB_PROVIDER
                    )
                )
            return writer.start()


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, at about ``batch_bytes`` per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def run_available_now(job: StreamJob, stream_df: DataFrame) -> DataFrame:
    """Process all currently available data and return the job's result."""
    job.start(stream_df).awaitTermination()
    return job.result()


def replay(
    job: StreamJob,
    source_df: DataFrame,
    order_by: Sequence[str],
    waves: int = 2,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Replay a stored table through a new job, sorted by ``order_by``, and return the job's result.

    The table is copied once into sorted, range-partitioned files, which are split across up to
    ``waves`` runs. The job stops after each run and resumes from its checkpoint, as it would under
    a scheduler.
    """
    spark = job.spark
    partitioned_df = source_df.repartitionByRange(
        max(waves, len(source_df.inputFiles())), *order_by
    )
    with files.temporary_folder(spark, job.path("replay")) as temp_dir:
        writer = partitioned_df.sortWithinPartitions(*order_by).write
        writer.option("maxRecordsPerFile", EVENTS_PER_FILE).parquet(
            f"{temp_dir}/waiting"
        )
        file_names = [
            n
            for n in files.list_dir(spark, f"{temp_dir}/waiting")
            if n.endswith(".parquet")
        ]
        file_names.sort(key=lambda name: int(name.split("-")[1]))

        input_dir = f"{temp_dir}/inbox"
        now = int(time.time())
        files.make_dirs(spark, input_dir)
        files_per_run = math.ceil(len(file_names) / waves) or 1
        for run_files in batched(
            enumerate(file_names, now - len(file_names)), files_per_run
        ):
            for mtime_seconds, name in run_files:
                files.rename(spark, f"{temp_dir}/waiting/{name}", f"{input_dir}/{name}")
                files.set_modification_time(
                    spark, f"{input_dir}/{name}", 1000 * mtime_seconds
                )
            job.start(
                read_parquet_stream(spark, input_dir, source_df.schema, batch_bytes)
            ).awaitTermination()
    return job.result()
