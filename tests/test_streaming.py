"""Test that streaming jobs are independent of batch size and recover from a failed batch."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from seismark.plans.summaries import refresh_summaries
from seismark.queries import streams
from seismark.schemas import FACT_LON_LAT_COLUMNS
from seismark.sources.inputs import INPUT_SCHEMAS, read_input
from seismark.streaming import aggregates, deliveries
from seismark.streaming.bursts import ActivityBursts
from seismark.streaming.documents import DocumentIngest
from seismark.streaming.runner import run_available_now, read_parquet_stream, replay
from seismark.streaming.state import AppendOnlyStateStore
from tests.builders import list_parquet_files, make_delivery, make_event, make_df, rows
from tests.comparison import assert_same_rows, run_sql

ARRIVAL_ORDER_COLUMNS = {
    "earthquake": ["magnitude", "position"],
    "feed_features": ["received_at", "delivery_id"],
    "feed_documents": ["fetched_at", "document_id"],
}
JOBS = [
    (aggregates.CountryDaily, "earthquake", streams.STREAM_COUNTRY_DAILY_SQL),
    (aggregates.SlidingActivity, "earthquake", streams.STREAM_SLIDING_ACTIVITY_SQL),
    (ActivityBursts, "earthquake", streams.STREAM_ACTIVITY_BURSTS_SQL),
    (aggregates.FeedQuality, "feed_features", streams.STREAM_FEED_QUALITY_SQL),
    (deliveries.DeliveryDeduplication, "feed_features", streams.STREAM_DEDUPLICATE_SQL),
    (
        deliveries.AlertEscalations,
        "feed_features",
        streams.STREAM_ALERT_ESCALATIONS_SQL,
    ),
    (
        deliveries.CurrentClassCounts,
        "feed_features",
        streams.STREAM_CURRENT_CLASS_COUNTS_SQL,
    ),
    (deliveries.ReviewMatching, "feed_features", streams.STREAM_REVIEW_MATCHING_SQL),
    (DocumentIngest, "feed_documents", streams.STREAM_INGEST_SQL),
]


@pytest.mark.parametrize(
    ("job_type", "table", "statement"), JOBS, ids=[j.name for j, *_ in JOBS]
)
def test_batch_replay_after_post_write_failure_is_idempotent(
    spark, warehouse, awkward_dir, job_type, table, statement
):
    is_ingest = job_type is DocumentIngest
    boundaries = read_input(spark, awkward_dir, "boundaries")
    job = job_type(warehouse, boundaries) if is_ingest else job_type(warehouse)
    written_batch_ids = []
    original_write_batch = job.write_batch

    def write_and_fail_once(batch, batch_id):
        original_write_batch(batch, batch_id)
        written_batch_ids.append(batch_id)
        if written_batch_ids == [0, 1]:
            raise OSError("made up for the test")

    job.write_batch = write_and_fail_once

    # Splitting by row count also separates rows with the same arrival timestamp.
    source = read_input(spark, awkward_dir, table)
    sorted_table = source.orderBy(ARRIVAL_ORDER_COLUMNS[table]).toArrow()
    chunk_size = sorted_table.num_rows // 3 + 1
    for chunk_index in range(3):
        chunk_df = spark.createDataFrame(
            sorted_table.slice(chunk_index * chunk_size, chunk_size)
        )
        chunk_df.write.mode("append").parquet(job.path("inbox"))
        stream = read_parquet_stream(spark, job.path("inbox"), source.schema)
        if chunk_index == 1:
            with pytest.raises(StreamingQueryException, match="made up for the test"):
                job.start(stream, state_partitions=2).awaitTermination()
        else:
            job.start(stream, state_partitions=2).awaitTermination()

    assert written_batch_ids == [0, 1, 1, 2]
    result = (
        job.result().select(*FACT_LON_LAT_COLUMNS, "document_id")
        if is_ingest
        else job.result()
    )
    assert_same_rows(result, run_sql(awkward_dir, statement))


def test_late_event_merges_two_bursts_in_running_job(spark, warehouse):
    job = ActivityBursts(warehouse, min_events=2)

    def append_events(*times: str) -> None:
        events = make_df(
            spark,
            "earthquake",
            (make_event(time=f"2024-01-01 {time}") for time in times),
        )
        events.coalesce(1).write.mode("append").parquet(job.path("inbox"))

    append_events("00:30", "01:30", "03:30", "03:30")
    stream = read_parquet_stream(spark, job.path("inbox"), INPUT_SCHEMAS["earthquake"])
    query = job.start(stream, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert rows(job.result(), "earthquake_count") == [(2,), (2,)]
        append_events("02:30")
        query.processAllAvailable()
        assert rows(job.result(), "earthquake_count") == [(5,)]
    finally:
        query.stop()


def test_streaming_summary_does_not_modify_batch_summary(spark, warehouse):
    refresh_summaries(warehouse, make_df(spark, "earthquake", [make_event()] * 100))
    late_events = make_df(spark, "earthquake", [make_event()])
    streaming_summary = replay(
        aggregates.CountryDaily(warehouse), late_events, ["loaded_at"]
    )
    assert rows(streaming_summary, "earthquakes_count") == [(1,)]
    assert rows(warehouse.daily_summary.read(), "earthquakes_count") == [(100,)]


def test_backlog_is_processed_in_ordered_bounded_batches_and_checkpoints_are_deleted(
    spark, warehouse, awkward_dir, monkeypatch
):
    job = deliveries.ReviewMatching(warehouse)
    batch_ids = []
    checkpointed_dfs = []
    original_write_batch = job.write_batch
    original_checkpoint = type(spark.range(0)).checkpoint

    def write_batch_spy(batch, batch_id):
        batch_ids.append(batch_id)
        original_write_batch(batch, batch_id)

    def checkpoint_spy(df):
        # Keep a reference so that Spark's ContextCleaner does not delete the checkpoint itself.
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    job.write_batch = write_batch_spy
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    source = read_input(spark, awkward_dir, "feed_features")
    monkeypatch.setattr(
        "seismark.streaming.runner.EVENTS_PER_FILE", source.count() // 5 + 1
    )
    result = replay(
        job, source, ARRIVAL_ORDER_COLUMNS["feed_features"], waves=1, batch_bytes=1
    )

    assert batch_ids == list(range(5))
    assert_same_rows(result, run_sql(awkward_dir, streams.STREAM_REVIEW_MATCHING_SQL))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    rdd_ids = [df._jdf.queryExecution().logical().rdd().id() for df in checkpointed_dfs]
    assert rdd_ids and not any(
        (checkpoint_dir / f"rdd-{rdd_id}").exists() for rdd_id in rdd_ids
    )
    assert not any(Path(job.path("replay")).iterdir())


def test_append_only_state_store_keeps_file_count_low_across_batches(spark, tmp_path):
    store = AppendOnlyStateStore(spark, str(tmp_path), "id bigint", cluster_by="id")
    file_counts = []
    for batch_id in [*range(16), 15, *range(16, 20)]:
        file_counts.append(len(store.before(batch_id).inputFiles()))
        store.add(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert rows(store.latest()) == [(n,) for n in range(20)]
    assert max(file_counts) == 4 and len(list(tmp_path.iterdir())) == 5


def test_notices_are_partitioned_by_day_and_skip_invalid_or_non_escalating_deliveries(
    spark, warehouse
):
    days = ["2024-01-01", "2024-01-02"]
    records = [
        make_delivery(n, days[n % 2], f"e{n}", alert="green") for n in range(100)
    ]
    records += [
        make_delivery(100, days[1], None, alert="red"),
        make_delivery(101, days[1], "e0", alert=None),
        make_delivery(102, days[1], "e0", alert=""),
        *[make_delivery(103, days[1], "e0", alert=" RED ")] * 2,
        make_delivery(104, days[1], "e0", alert="yellow"),
    ]
    job = deliveries.AlertEscalations(warehouse)
    result = replay(
        job,
        make_df(spark, "feed_features", records),
        ARRIVAL_ORDER_COLUMNS["feed_features"],
        waves=1,
    )

    expected = [*((n, "green", None) for n in range(100)), (103, "red", "green")]
    assert rows(result, "delivery_id", "alert", "previous_alert") == expected
    assert len(list_parquet_files(job.path("notices"))) == len(days)


def test_large_notice_partition_is_written_by_multiple_tasks(
    spark, warehouse, set_conf
):
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    records = (
        make_delivery(n, "2024-01-01", f"e{n}", alert="red") for n in range(10_000)
    )
    job = deliveries.AlertEscalations(warehouse)
    make_df(spark, "feed_features", records).write.parquet(job.path("inbox"))
    result = run_available_now(
        job,
        read_parquet_stream(spark, job.path("inbox"), INPUT_SCHEMAS["feed_features"]),
    )
    assert result.count() == 10_000 and len(list_parquet_files(job.path("notices"))) > 2
