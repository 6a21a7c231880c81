"""Tests for fact table writes, merges and maintenance, including recovery from partial writes."""

from __future__ import annotations

from datetime import date, datetime
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seismark.operators.validation import SchemaViolationError
from seismark.plans import maintenance, rollback, staging, summaries
from seismark.plans.revisions import apply_revisions
from seismark.schemas import FACT_COLUMNS
from seismark.sources.fact_table import FactTable
from seismark.sources.warehouse import Warehouse
from tests.builders import (
    NO_DELAY_RETRY_POLICY,
    at,
    list_parquet_files,
    make_delivery,
    make_event,
    make_df,
    to_epoch_millis,
    rows,
)

JAN_2 = "2024-01-02 12:00"


def make_history_df(spark, *records):
    return make_df(spark, "earthquake", records)


def make_staging_df(spark, *records):
    return make_df(spark, "earthquake_staging", records)


def list_partition_files(warehouse, day: str) -> set[str]:
    return {
        name
        for name in list_parquet_files(warehouse.facts.path)
        if f"event_date={day}" in name
    }


def test_load_overwrites_table_and_clusters_partitions(spark, warehouse):
    events = [
        make_event("b"),
        make_event("a", continent="West"),
        make_event("a"),
        make_event("c", JAN_2),
    ]
    warehouse.facts.load(make_history_df(spark, make_event("gone", "2023-05-05")))
    warehouse.facts.load(make_history_df(spark, *events))

    assert warehouse.facts.partitions() == ["2024-01-01", "2024-01-02"]
    [file_name] = list_partition_files(warehouse, "2024-01-01")
    file_data = pq.ParquetFile(Path(warehouse.facts.path, file_name)).read().to_pydict()
    assert file_data["earthquake_id"] == ["a", "a", "b"]
    assert file_data["continent"] == ["East", "West", "East"]


def test_load_with_null_required_column_leaves_table_unchanged(spark, warehouse):
    warehouse.facts.load(make_history_df(spark, make_event("kept")))
    with pytest.raises(SchemaViolationError, match=r"depth \(1\)"):
        warehouse.facts.load(
            make_history_df(spark, make_event(), make_event(depth=None))
        )
    assert rows(warehouse.facts.read(), "earthquake_id") == [("kept",)]


def test_date_range_read_prunes_partitions(spark, warehouse, capsys):
    warehouse.facts.load(
        make_history_df(
            spark, *(make_event(time=f"2024-01-0{day}") for day in (1, 2, 3, 4))
        )
    )
    range_df = warehouse.facts.read_days(date(2024, 1, 2), date(2024, 1, 3))
    assert len(range_df.inputFiles()) == range_df.count() == 2

    warehouse.register_tables()
    single_day_df = spark.sql(
        "SELECT magnitude FROM earthquake WHERE event_date = '2024-01-02'"
    )
    single_day_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "ReadSchema: struct<magnitude:double>" in plan


def test_merge_is_insert_only_and_skips_existing_keys(spark, warehouse):
    warehouse.facts.load(make_history_df(spark, make_event("a")))
    original_files = list_partition_files(warehouse, "2024-01-01")
    staging_df = make_staging_df(
        spark,
        make_event("a", magnitude=4.5),
        make_event("a", JAN_2),
        make_event("b", JAN_2, magnitude=5.0),
        make_event("b", JAN_2, magnitude=5.5),
        make_event("b", JAN_2, magnitude=6.0, run_date=date(2024, 1, 9)),
    )
    assert staging.merge_batches(warehouse, staging_df).inserted == 3
    assert staging.merge_batches(warehouse, staging_df).inserted == 0

    fact_rows = rows(warehouse.facts.read(), "earthquake_id", "magnitude")
    assert fact_rows == [("a", 4.0), ("a", 4.0), ("b", 5.0), ("b", 5.5)]
    assert list_partition_files(warehouse, "2024-01-01") == original_files


_STAGED_ROWS_STRATEGY = st.lists(
    st.tuples(
        st.integers(1, 3), st.sampled_from("ab"), st.integers(1, 2), st.integers(0, 9)
    ),
    max_size=12,
)


@settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(_STAGED_ROWS_STRATEGY)
def test_single_pass_merge_matches_sequential_batch_merges(
    spark, tmp_path_factory, staged_rows
):
    expected = []
    for run_day in (1, 2, 3):
        batch = [row for row in staged_rows if row[0] == run_day]
        existing_keys = {row[1:3] for row in expected}
        if all(significance for *_, significance in batch):
            expected += [row for row in batch if row[1:3] not in existing_keys]

    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("merge")))
    records = (
        make_event(
            event_id,
            f"2024-01-0{day}",
            significance=significance or None,
            run_date=date(2024, 2, run_day),
        )
        for run_day, event_id, day, significance in staged_rows
    )
    staging.merge_batches(warehouse, make_staging_df(spark, *records))
    columns = ("day(run_date)", "earthquake_id", "day(event_date)", "significance")
    assert rows(warehouse.facts.read(), *columns) == sorted(expected)


def test_failed_batch_report_lists_invalid_columns(spark, warehouse):
    staging_df = make_staging_df(
        spark,
        make_event(),
        make_event(depth=None),
        make_event(position="POINT(0 91)", depth=None),
    )
    with pytest.raises(SchemaViolationError, match="depth,position"):
        staging.merge_batches(warehouse, staging_df, strict=True)
    report_df = warehouse.last_report("failed_batches")
    assert rows(report_df) == [(date(2024, 1, 2), 2, "depth,position")]
    assert warehouse.facts.partitions() == []


def test_tolerant_merge_creates_missing_table(spark, warehouse):
    staging_df = make_staging_df(
        spark,
        make_event(magnitude=5.5),
        make_event(magnitude=5.0),
        make_event("bad", depth=None),
    )
    result = staging.merge_tolerantly(warehouse, staging_df)
    assert staging.merge_tolerantly(warehouse, staging_df).inserted == 0
    assert rows(warehouse.facts.read(), "earthquake_id", "magnitude") == [("a", 5.0)]
    assert rows(result.rejected.rows, "earthquake_id", "violations") == [
        ("bad", "depth")
    ]


def test_interrupted_single_partition_merge_resumes_from_table_state(spark, warehouse):
    warehouse.facts.load(
        make_history_df(spark, *(make_event(f"old{n}") for n in range(9)))
    )
    staging_df = make_staging_df(
        spark,
        *[make_event("a"), make_event("b")] * 2,
        *(make_event(f"old{n}") for n in range(9)),
    )

    def should_stop(inserted):
        # Even if the process were killed here, it would leave no staging files behind.
        assert not any(Path(warehouse.path("staging")).iterdir())
        return True

    stopped = staging.merge_batches(
        warehouse, staging_df, writes=2, should_stop=should_stop
    )
    assert (stopped.finished, stopped.inserted, warehouse.facts.read().count()) == (
        False,
        2,
        11,
    )

    resumed = staging.merge_batches(
        Warehouse(spark, warehouse.root), staging_df, writes=2
    )
    assert (resumed.finished, resumed.inserted) == (True, 2)
    assert rows(warehouse.facts.read(), "earthquake_id") == rows(
        staging_df, "earthquake_id"
    )


@pytest.mark.parametrize(
    ("stored", "changed"),
    [([4.0], [5.0, 5.5]), ([4.0], [4.0, 4.0]), ([4.0, 5.0], [4.0, 5.0, 5.5])],
)
def test_changed_batch_inserts_no_rows_for_existing_key(
    spark, warehouse, stored, changed
):
    staging.merge_batches(
        warehouse, make_staging_df(spark, *(make_event(magnitude=m) for m in stored))
    )
    changed_df = make_staging_df(
        spark,
        *(make_event(magnitude=m) for m in changed),
        make_event("new", magnitude=9.0),
    )
    assert staging.merge_batches(warehouse, changed_df).inserted == 1
    assert rows(warehouse.facts.read(), "magnitude") == [(m,) for m in [*stored, 9.0]]


def test_retry_after_post_commit_failure_does_not_duplicate_rows(
    spark, warehouse, monkeypatch
):
    original_append = FactTable.append

    def append_and_fail(*args):
        original_append(*args)
        raise OSError("made up for the test")

    monkeypatch.setattr(FactTable, "append", append_and_fail)
    staging.merge_batches(
        warehouse,
        make_staging_df(spark, make_event(), make_event()),
        retry=NO_DELAY_RETRY_POLICY,
    )
    assert warehouse.facts.read().count() == 2


def test_merge_recovers_from_partial_commit_without_losing_or_duplicating_rows(
    spark, warehouse
):
    staging_df = make_staging_df(
        spark,
        *[make_event("a")] * 2,
        make_event("a", magnitude=5.0),
        make_event("b"),
        make_event("c"),
    )
    reference_warehouse = Warehouse(spark, f"{warehouse.root}-undisturbed")
    staging.merge_batches(reference_warehouse, staging_df)
    reference_df = reference_warehouse.facts.read()

    # Simulate a crash mid-commit: one file committed, one left in _temporary, the rest never written.
    warehouse.facts.append(
        reference_df.filter("earthquake_id = 'a' AND magnitude = 4").limit(1)
    )
    uncommitted_path = (
        f"{warehouse.facts.path}/_temporary/0/task_202401010000_0001_m_000001"
    )
    FactTable(spark, uncommitted_path).append(
        reference_df.filter("earthquake_id = 'b'")
    )

    assert staging.merge_batches(warehouse, staging_df).inserted == 3
    assert rows(warehouse.facts.read(), *FACT_COLUMNS) == rows(
        staging_df, *FACT_COLUMNS
    )


def test_revisions_update_and_delete_events(spark, warehouse, index):
    events = [
        make_event("moved"),
        make_event("moved"),
        make_event("gone", JAN_2),
        make_event("stays", JAN_2),
    ]
    warehouse.facts.load(
        make_history_df(spark, *events, make_event("far", "2024-01-09"))
    )
    original_files = list_partition_files(warehouse, "2024-01-09")
    deliveries = [
        make_delivery(
            1,
            "2024-02-01",
            "moved",
            (-10, 8, 1),
            updated=9,
            time=to_epoch_millis("2024-01-03"),
        ),
        make_delivery(2, "2024-02-02", "moved", updated=8),
        make_delivery(3, "2024-02-01", "gone", status="DELETED"),
    ]
    for _ in range(2):
        apply_revisions(
            warehouse.facts, make_df(spark, "feed_features", deliveries), index
        )
        columns = ("earthquake_id", "day(event_date)", "position", "country")
        assert rows(warehouse.facts.read(), *columns) == [
            ("far", 9, "POINT(10 0)", "B"),
            ("moved", 3, "POINT(-10 8)", "A"),
            ("stays", 2, "POINT(10 0)", "B"),
        ]
    assert list_partition_files(warehouse, "2024-01-09") == original_files


@pytest.fixture
def fragmented(spark, warehouse):
    events = [
        make_event(event_id, loaded_at=at(f"2024-01-0{day}"))
        for event_id, day in zip("cbaa", "2344")
    ]
    maintenance.append_by_load_day(
        warehouse.facts, make_history_df(spark, *events, make_event("whole", JAN_2))
    )
    return warehouse


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(fragmented):
    original_rows = rows(fragmented.facts.read())
    original_files = list_partition_files(fragmented, "2024-01-02")
    layout_df = maintenance.compact(fragmented.facts)
    assert rows(layout_df, "load_count", "file_count", "fragmented") == [
        (1, 1, False),
        (3, 3, True),
    ]
    assert rows(fragmented.facts.read()) == original_rows
    assert list_partition_files(fragmented, "2024-01-02") == original_files

    compacted_files = list_partition_files(fragmented, "2024-01-01")
    maintenance.compact(fragmented.facts)
    assert (
        len(compacted_files) == 1
        and list_partition_files(fragmented, "2024-01-01") == compacted_files
    )
    assert not any(Path(fragmented.facts.path, "_rewrites").iterdir())


def test_interrupted_compaction_loses_no_rows(spark, fragmented, monkeypatch):
    original_rows = rows(fragmented.facts.read())

    def truncate_partition_and_fail(table, df):
        empty_df = df.drop("event_date").limit(0)
        empty_df.write.mode("overwrite").parquet(table.partition_path("2024-01-01"))
        raise OSError("made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(FactTable, "replace_partitions", truncate_partition_and_fail)
        maintenance.compact(fragmented.facts)

    # Reads use the staged copy until a writer completes the pending rewrite.
    assert rows(fragmented.facts.read()) == original_rows
    summaries.refresh_summaries(fragmented)
    assert rows(fragmented.daily_summary.read(), "earthquakes_count") == [(1,), (4,)]
    assert rows(fragmented.class_counts.read(), "earthquake_count") == [(5,)]

    maintenance.compact(Warehouse(spark, fragmented.root).facts)
    assert rows(fragmented.facts.read()) == original_rows


def test_deduplicates_table_in_place(spark, warehouse):
    revised_event = make_event("a", JAN_2, loaded_at=at("2024-01-05"))
    warehouse.facts.load(
        make_history_df(spark, make_event("a"), make_event("a"), revised_event)
    )
    assert rows(maintenance.deduplicate(warehouse.facts), "removed_count") == [(2,)]
    assert rows(warehouse.facts.read(), "time", "loaded_at") == [
        (at(JAN_2), at("2024-01-05"))
    ]


def test_replay_does_not_reinsert_removed_duplicates(spark, warehouse):
    staging_df = make_staging_df(spark, make_event("a"), make_event("a"))
    staging.merge_batches(warehouse, staging_df)
    maintenance.deduplicate(warehouse.facts)
    assert staging.merge_batches(warehouse, staging_df).inserted == 0


def test_compacts_small_files_from_single_load_day_above_threshold(spark, warehouse):
    for event_id in "abc":
        warehouse.facts.append(make_history_df(spark, make_event(event_id)))
    maintenance.compact(warehouse.facts, max_small_files=3)
    assert len(list_partition_files(warehouse, "2024-01-01")) == 3
    maintenance.compact(warehouse.facts, max_small_files=2)
    assert len(list_partition_files(warehouse, "2024-01-01")) == 1


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_file_id_ranges_in_large_partition_overlap_only_at_boundaries(
    spark, warehouse, set_conf, adaptive
):
    set_conf("spark.sql.adaptive.enabled", adaptive)
    skewed_events = (
        make_event("5hot" if n % 3 == 0 else str(n * 37 % 4000), depth=n)
        for n in range(4000)
    )
    warehouse.facts.rows_per_file = 500
    warehouse.facts.load(
        make_history_df(
            spark, *skewed_events, *(make_event(str(n), JAN_2) for n in range(500))
        )
    )

    paths = (
        Path(warehouse.facts.path, name)
        for name in list_partition_files(warehouse, "2024-01-01")
    )
    ids_per_file = sorted(
        pq.ParquetFile(path).read()["earthquake_id"].to_pylist() for path in paths
    )
    assert (
        len(ids_per_file) == 8
        and max(map(len, ids_per_file)) < 800
        and sum(map(len, ids_per_file)) == 4000
    )
    id_ranges = sorted((ids[0], ids[-1]) for ids in ids_per_file)
    assert all(previous[1] <= current[0] for previous, current in pairwise(id_ranges))
    assert len(list_partition_files(warehouse, "2024-01-02")) == 1


def test_time_range_read_prunes_partitions_in_dataframe_api_and_sql(
    spark, warehouse, plan_of
):
    times = [
        f"2024-01-0{day} {hour}:00" for day in (1, 2, 3, 4) for hour in ("00", "20")
    ]
    warehouse.facts.load(
        make_history_df(spark, *(make_event(time=time) for time in times))
    )
    start = datetime.fromisoformat("2024-01-03T05:00:00+09:00")
    range_df = warehouse.facts.read_between(start, at("2024-01-04"))
    assert rows(range_df, "time") == [(at(time),) for time in times[3:6]]
    assert len(range_df.inputFiles()) == 2
    assert len(warehouse.facts.read_between(end=at("2024-01-02")).inputFiles()) == 1
    assert warehouse.facts.read_between(start).count() == 5
    with pytest.raises(ValueError, match="time zone"):
        warehouse.facts.read_between(datetime(2024, 1, 1))

    warehouse.register_tables()
    build_query = (
        "SELECT * FROM earthquake_between({}, TIMESTAMP '2024-01-04 00:00:00Z')".format
    )
    assert rows(spark.sql(build_query(f"TIMESTAMP '{start}'"))) == rows(range_df)
    assert spark.sql(build_query("NULL")).count() == 6
    plan = plan_of(spark.sql(build_query(f"TIMESTAMP '{start}'")))
    [partition_filters] = {
        line for line in plan.splitlines() if line.startswith("PartitionFilters")
    }
    assert ">= 2024-01-02" in partition_filters and "<= 2024-01-03" in partition_filters
    assert "GreaterThanOrEqual(time," in plan


def test_cross_session_write_records_timestamp_statistics_and_preserves_conf(
    spark, tmp_path
):
    # As in streaming, the DataFrame belongs to a different session than the warehouse.
    sessions = spark.newSession(), spark.newSession()
    original_confs = [session.conf.getAll for session in sessions]
    warehouse = Warehouse(sessions[0], str(tmp_path))
    warehouse.facts.load(make_history_df(sessions[1], make_event()))
    assert [session.conf.getAll for session in sessions] == original_confs

    [file_name] = list_parquet_files(warehouse.facts.path)
    row_group = pq.ParquetFile(
        Path(warehouse.facts.path, file_name)
    ).metadata.row_group(0)
    assert row_group.column(FACT_COLUMNS.index("time")).statistics.min == at(
        "2024-01-01 12:00"
    )


def test_interrupted_rollback_can_be_retried(spark, warehouse, monkeypatch):
    good_events = [make_event("a"), make_event("b", JAN_2, loaded_at=at("2024-01-05"))]
    bad_load_fields = {"loaded_at": at("2024-01-09"), "magnitude": 6.0}
    bad_events = [
        make_event("c", JAN_2, **bad_load_fields),
        make_event("d", "2024-01-04", **bad_load_fields),
        make_event("e", "2024-01-08", **bad_load_fields),
    ]
    warehouse.facts.load(make_history_df(spark, *good_events, *bad_events))
    summaries.refresh_summaries(warehouse)
    original_files = list_partition_files(warehouse, "2024-01-01")
    assert rollback.get_last_load_time(warehouse) == at("2024-01-09")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FactTable, "rewrite", lambda *_: 1 / 0)
        rollback.roll_back(warehouse, at("2024-01-05"))
    assert len(rollback.roll_back(warehouse, at("2024-01-05"))) == 3
    assert rollback.roll_back(warehouse, at("2024-01-05")) == []

    assert rows(warehouse.facts.read(), "earthquake_id") == [("a",), ("b",)]
    assert list_partition_files(warehouse, "2024-01-01") == original_files
    daily_columns = ("day(event_date)", "earthquakes_count", "avg_magnitude")
    assert rows(warehouse.daily_summary.read(), *daily_columns) == [
        (1, 1, 4.0),
        (2, 1, 4.0),
    ]
    assert rows(warehouse.class_counts.read()) == [("B", "East", "Light", 2)]

    # Emptied partitions do not count towards the high-water mark, so a corrected load is summarised.
    warehouse.facts.append(make_history_df(spark, make_event("d", "2024-01-04")))
    summaries.refresh_summaries(warehouse)
    assert rows(warehouse.daily_summary.read(), *daily_columns)[2:] == [(4, 1, 4.0)]


def test_revisions_read_target_partition_only_once(
    spark, warehouse, index, monkeypatch
):
    warehouse.facts.load(
        make_history_df(
            spark, make_event("a"), make_event("b"), make_event("far", JAN_2)
        )
    )
    fact_files = list_parquet_files(warehouse.facts.path)
    opened_files = []
    original_parquet = type(spark.read).parquet

    def parquet_spy(reader, *paths):
        df = original_parquet(reader, *paths)
        opened_files.extend(df.inputFiles())
        return df

    monkeypatch.setattr(type(spark.read), "parquet", parquet_spy)
    deliveries_df = make_df(spark, "feed_features", [make_delivery(1)])
    assert apply_revisions(warehouse.facts, deliveries_df, index) == ["2024-01-01"]
    assert [
        sum(path.endswith(name) for path in opened_files) for name in fact_files
    ] == [1, 1]


def test_revisions_deduplicate_across_partitions_and_preserve_invalid_rows(
    spark, warehouse, index
):
    invalid_events = [
        make_event(None),
        make_event("timeless", None),
        *[make_event("twice", position="?")] * 2,
    ]
    warehouse.facts.append(
        make_history_df(spark, make_event("a"), make_event("a", JAN_2), *invalid_events)
    )
    invalid_deliveries = [
        make_delivery(2, earthquake_id=None),
        make_delivery(3, earthquake_id="twice", sig=None),
    ]
    assert (
        apply_revisions(
            warehouse.facts, make_df(spark, "feed_features", invalid_deliveries), index
        )
        == []
    )

    deliveries_df = make_df(
        spark, "feed_features", [*[make_delivery(1, mag=5.0)] * 2, *invalid_deliveries]
    )
    assert apply_revisions(warehouse.facts, deliveries_df, index) == [
        "2024-01-01",
        "2024-01-02",
    ]
    fact_rows = rows(warehouse.facts.read(), "earthquake_id", "magnitude")
    assert fact_rows == [
        ("a", 5.0),
        ("timeless", 4.0),
        ("twice", 4.0),
        ("twice", 4.0),
        (None, 4.0),
    ]


@pytest.mark.parametrize("tallied", [True, False])
def test_rewrite_counts_partition_rows_while_copying(
    spark, warehouse, monkeypatch, tallied
):
    facts = warehouse.facts
    facts.load(
        make_history_df(
            spark,
            *(make_event(str(n)) for n in range(300)),
            *[make_event("a", JAN_2)] * 100,
        )
    )
    original_rows, facts.rows_per_file = rows(facts.read()), 100
    if tallied:
        monkeypatch.setattr(
            "pyspark.sql.GroupedData.count", lambda _: pytest.fail("counted again")
        )
    else:
        monkeypatch.setattr("seismark.sources.tables._TALLIED_PARTITIONS", 1)

    facts.rewrite(facts.read())
    assert rows(facts.read()) == original_rows
    assert [
        len(list_partition_files(warehouse, day)) for day in facts.partitions()
    ] == [3, 1]
    facts.rewrite(facts.read().limit(0))
    assert facts.read().isEmpty()
