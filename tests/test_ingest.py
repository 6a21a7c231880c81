"""Tests for ingestion from an event service or a directory of files into the fact table."""

from __future__ import annotations

import hashlib
import io
import json
import urllib.error
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest

from seismark.plans import boundaries, extract, ingest
from seismark.plans.ingest import OnInvalid
from seismark.session import RetryPolicy
from seismark.sources import geojson, tables
from seismark.sources.services import (
    ArchiveService,
    HttpService,
    RecordedService,
    build_daily_requests,
)
from tests.builders import (
    NO_DELAY_RETRY_POLICY,
    at,
    box,
    list_parquet_files,
    make_delivery,
    make_document,
    make_event,
    feature,
    make_df,
    to_epoch_millis,
    make_boundaries_df,
    rows,
)

JAN_1, JAN_2, JAN_3 = (date(2024, 1, day) for day in (1, 2, 3))


def documents(spark, *records):
    return make_df(spark, "feed_documents", records)


class FlakyServiceStub:
    """Service stub that returns one event per day after a configured number of 503s for that day."""

    def __init__(self, failures: dict[str, int] | None = None) -> None:
        self.failures = failures or {}
        self.asked: list[str] = []

    def answer(self, requests, attempt):
        responses = []
        for feed_id, day in rows(requests, "feed_id", "left(starttime, 10)"):
            status = 503 if self.asked.count(day) < self.failures.get(day, 0) else 200
            self.asked.append(day)
            features = [feature(day, time=to_epoch_millis(day))]
            responses.append(
                make_document(0, features, day, feed_id=feed_id, http_status=status)
            )
        return documents(requests.sparkSession, *responses)


def test_loads_feature_as_fact_row(spark, warehouse, index):
    payload = """{"features": [{"id": "q1", "geometry": {"coordinates": [12, 0.00050, 7.5]},
        "properties": {"mag": 5.4, "time": 1704110400123, "sig": 1, "extra": [{}]}}]}"""
    result = ingest.load_documents(
        warehouse, documents(spark, make_document(1, payload)), index
    )

    assert result.inserted == 1
    assert result.skipped_features.size == result.failed_documents.size == 0
    assert rows(warehouse.facts.read())[0][:9] == (
        *("q1", "POINT(12 0.00050)", 7.5, 5.4, at("2024-01-01 12:00:00.123")),
        *(None, 1, "B", "East"),
    )
    assert warehouse.facts.partitions() == ["2024-01-01"]
    assert not any(Path(warehouse.path("staging")).iterdir())


def test_skipped_feature_is_reported_without_geocoding(
    spark, warehouse, index, monkeypatch
):
    staged_rows, original_stage = [], warehouse.stage

    def stage_spy(df, *args, **metrics):
        staged_rows.extend(rows(df, "earthquake_id", "is_matched"))
        return original_stage(df, *args, **metrics)

    monkeypatch.setattr(warehouse, "stage", stage_spy)
    location = {"geometry": {"coordinates": [12, 0.5, 7.5]}}
    features = [feature("kept") | location, feature("skipped", mag=None) | location]
    result = ingest.load_documents(
        warehouse, documents(spark, make_document(1, features)), index
    )

    assert staged_rows == [("kept", True), ("skipped", False)]
    assert rows(result.skipped_features.rows, "earthquake_id", "lon") == [
        ("skipped", 12.0)
    ]


def test_null_significance_follows_invalid_feature_policy(spark, warehouse, index):
    batch_df = documents(
        spark,
        make_document(1, [feature("good"), feature("bad", sig=None)]),
        make_document(2, [feature("other"), feature("incomplete", mag=None, sig=None)]),
    )
    with pytest.raises(RuntimeError, match="significance"):
        ingest.load_documents(warehouse, batch_df, index, on_invalid=OnInvalid.FAIL_RUN)
    assert warehouse.facts.partitions() == []
    assert not any(Path(warehouse.path("staging")).iterdir())

    result = ingest.load_documents(warehouse, batch_df, index)
    assert rows(warehouse.facts.read(), "earthquake_id") == [("other",)]
    assert rows(result.failed_documents.rows) == [(1, "invalid", 1, "significance")]

    result = ingest.load_documents(
        warehouse, batch_df, index, on_invalid=OnInvalid.SKIP_FEATURE
    )
    assert rows(warehouse.facts.read(), "earthquake_id") == [("good",), ("other",)]
    assert rows(result.skipped_features.rows, "earthquake_id", "reasons") == [
        ("bad", "significance"),
        ("incomplete", "magnitude"),
    ]


def test_incremental_ingest_by_interval_is_idempotent(spark, warehouse):
    midnight_feature = feature("on-the-boundary", time=to_epoch_millis("2024-01-02"))
    attempts_df = documents(
        spark,
        make_document(1, [feature("first"), midnight_feature]),
        make_document(
            2,
            [
                midnight_feature,
                feature("second", time=to_epoch_millis("2024-01-02 05:00")),
            ],
            "2024-01-02",
        ),
    )
    assert (
        ingest.ingest_attempts(
            warehouse, attempts_df, make_boundaries_df(spark), JAN_1, JAN_1
        ).inserted
        == 2
    )
    assert warehouse.landing.partitions() == ["earthquake_20240101-20240102.json"]
    assert ingest.ingest_attempts(warehouse, attempts_df, first_day=JAN_2).inserted == 1

    original_files = list_parquet_files(warehouse.facts.path)
    assert ingest.ingest_attempts(warehouse, attempts_df).inserted == 0
    assert list_parquet_files(warehouse.facts.path) == original_files
    assert rows(warehouse.landing.read(), "document_id") == [(1,), (2,)]


def test_flattens_directory_of_multiline_json_files(spark, warehouse, tmp_path):
    (tmp_path / "in").mkdir()
    payload = json.dumps({"features": [feature("x"), feature("y", None)]}, indent=2)
    (tmp_path / "in" / "whole.json").write_text(payload)
    # Deliberately truncated to produce malformed JSON.
    (tmp_path / "in" / "cut.json").write_text(payload[:-2])

    flattened_df = ingest.flatten_documents(
        warehouse, geojson.read_documents(spark, str(tmp_path / "in"))
    )
    assert rows(flattened_df, "feature_index", "earthquake_id", "lon") == [
        (0, "x", 10),
        (1, "y", None),
    ]
    assert rows(warehouse.last_report("unreadable_documents"), "failure") == [
        ("malformed",)
    ]


def test_valid_and_rejected_deliveries_reconcile_with_input(spark, warehouse):
    deliveries_df = make_df(
        spark,
        "feed_features",
        [make_delivery(1), make_delivery(2), make_delivery(3, mag=None)],
    )
    rejected, valid_count = ingest.quarantine_deliveries(warehouse, deliveries_df)
    assert (valid_count, rows(rejected.rows, "delivery_id")) == (2, [(3,)])


def test_refetch_replaces_only_matching_payload(spark, warehouse):
    payload = ' {\r\n"é 𝔘": \x00\n\n'
    initial_attempts = [
        make_document(1, "old"),
        make_document(2, "other", feed_id=2),
        make_document(3, "", "2024-01-02"),
    ]
    extract.land_attempts(warehouse, documents(spark, *initial_attempts))
    jan_2_files = {
        name
        for name in list_parquet_files(warehouse.landing.path)
        if "20240102-" in name
    }

    refetch_attempts = [
        make_document(0, "stale"),
        make_document(5, payload),
        make_document(6, "", http_status=500),
    ]
    for _ in range(2):
        failed_attempts = extract.land_attempts(
            warehouse, documents(spark, *refetch_attempts)
        )

    landed_df = warehouse.landing.read()
    assert rows(landed_df, "document_id", "payload") == [
        (2, "other"),
        (3, ""),
        (5, payload),
    ]
    assert rows(
        extract.build_landing_manifest(landed_df).filter("document_id = 5"), "sha256"
    ) == [(hashlib.sha256(payload.encode()).hexdigest(),)]
    assert jan_2_files and jan_2_files < list_parquet_files(warehouse.landing.path)
    assert rows(failed_attempts.rows, "document_id", "http_status") == [(6, 500)]


def test_landing_new_feed_does_not_rewrite_existing_files(spark, warehouse, tmp_path):
    warehouse.landing.land(documents(spark, make_document(1, "one")))
    original_files = list_parquet_files(warehouse.landing.path)
    warehouse.landing.land(documents(spark, make_document(2, "two", feed_id=2)))
    assert original_files < list_parquet_files(warehouse.landing.path)
    assert rows(warehouse.landing.read(), "payload") == [("one",), ("two",)]

    warehouse.landing.export_files(str(tmp_path / "plain"))
    [exported_file] = tmp_path.glob(
        "plain/label=earthquake_20240101-20240102.json/feed_id=2/part-*"
    )
    assert exported_file.read_text() == "two\n"


def test_http_extract_builds_request_url_and_lands_raw_response(spark, warehouse):
    # Fake server that echoes the URL, but returns 503 for one day and times out for another.
    def open_url(url, timeout):
        if "starttime=2025-01-02" in url:
            raise urllib.error.HTTPError(url, 503, "busy", None, None)
        if "starttime=2025-01-03" in url:
            raise TimeoutError
        response = io.BytesIO(url.encode())
        response.status = 200
        return response

    service = HttpService(
        "https://feed.invalid/query", connections=2, open_url=open_url
    )
    with pytest.raises(
        extract.FeedError, match="2 days from 2025-01-02 on: TimeoutError"
    ):
        extract.extract_days(
            warehouse,
            service,
            date(2025, 1, 1),
            date(2025, 1, 3),
            retry=RetryPolicy(retries=0),
        )
    assert rows(warehouse.landing.read(), "label", "payload") == [
        (
            "earthquake_20250101-20250102.json",
            "https://feed.invalid/query?starttime=2025-01-01T00%3A00%3A00Z"
            "&endtime=2025-01-02T00%3A00%3A00Z&format=geojson",
        )
    ]


def test_retries_only_failed_requests_twice_with_one_minute_delay(
    warehouse, monkeypatch
):
    delays = []
    monkeypatch.setattr("seismark.session.sleep", delays.append)
    service = FlakyServiceStub({"2024-01-02": 2, "2024-01-03": 3})
    with pytest.raises(extract.FeedError, match="2024-01-03"):
        extract.extract_days(warehouse, service, JAN_1, JAN_3)

    assert [service.asked.count(str(day)) for day in (JAN_1, JAN_2, JAN_3)] == [1, 3, 3]
    assert delays == [60, 60]
    assert len(warehouse.landing.partitions()) == 2


def test_high_volume_day_lands_in_parts_that_rerun_replaces(spark, warehouse):
    deliveries = [
        make_delivery(n, "2024-01-05", f"e{n % 20}", mag=float("nan"))
        for n in range(30)
    ]
    deliveries.append(
        make_delivery(30, "2024-01-05", "midnight", time=to_epoch_millis("2024-01-02"))
    )
    deliveries_df = make_df(spark, "feed_features", deliveries)

    extract.extract_days(
        warehouse, ArchiveService(deliveries_df, features_per_part=8), JAN_1, JAN_3
    )
    assert warehouse.landing.read_intervals(JAN_1, JAN_1).count() == 4
    extract.extract_days(warehouse, ArchiveService(deliveries_df), JAN_1, JAN_1)

    counts_df = extract.count_features_per_interval(warehouse.landing.read())
    assert rows(counts_df, "feature_count", "id_count") == [(0, 0), (1, 1), (31, 21)]


def test_scheduled_run_defaults_to_yesterday(spark, warehouse):
    boundaries.ensure_boundaries(warehouse, make_boundaries_df(spark))
    start_date = datetime.now(timezone.utc).date()
    result = ingest.ingest_from_service(
        warehouse, FlakyServiceStub(), retry=NO_DELAY_RETRY_POLICY
    )
    allowed_partitions = {
        str(day - timedelta(1))
        for day in (start_date, datetime.now(timezone.utc).date())
    }
    assert result.inserted == 1
    assert set(warehouse.facts.partitions()) <= allowed_partitions


def test_boundaries_are_loaded_once_and_quality_issues_reported(
    spark, warehouse, tmp_path
):
    def make_boundary_feature(
        name, continent, geometry_type="Polygon", coordinates=(box(0, 0, 1, 1),)
    ):
        geometry = {"type": geometry_type, "coordinates": coordinates}
        return {
            "properties": {"NAME": name, "CONTINENT": continent},
            "geometry": geometry,
        }

    features = [
        make_boundary_feature("Both", "East"),
        make_boundary_feature("Both", None),
        make_boundary_feature("One", "East"),
    ]
    features += [
        make_boundary_feature("Dot", "East", "Point", [1, 2]),
        make_boundary_feature("Void", "East", coordinates=[[]]),
    ]
    (tmp_path / "world.geojson").write_text(
        json.dumps({"features": features}, indent=1)
    )
    release_df = geojson.read_outline_features(spark, str(tmp_path / "world.geojson"))

    with pytest.raises(FileNotFoundError):
        boundaries.ensure_boundaries(warehouse)
    assert boundaries.load_boundary_release(warehouse, release_df)
    assert not boundaries.load_boundary_release(warehouse, release_df.limit(1))

    stored_df = boundaries.ensure_boundaries(warehouse, make_boundaries_df(spark))
    assert rows(stored_df, "zone_id", "country") == [
        (0, "Both"),
        (1, "Both"),
        (2, "One"),
    ]
    assert rows(warehouse.last_report("unusable_outlines")) == [
        (3, "Dot", "not_a_polygon"),
        (4, "Void", "no_vertices"),
    ]
    conflicts_df = warehouse.last_report("continent_conflicts")
    assert rows(conflicts_df, "country", "continent") == [
        ("Both", "East"),
        ("Both", None),
    ]


def test_landing_is_idempotent_and_refetch_rewrites_only_its_bucket(
    spark, warehouse, monkeypatch
):
    initial_df = documents(
        spark, make_document(1, "one"), make_document(2, "far", feed_id=1000)
    )
    warehouse.landing.land(initial_df)

    def list_landing_files(bucket="*"):
        return set(
            Path(warehouse.landing.path).glob(f"label=*/feed_bucket={bucket}/*.parquet")
        )

    original_files = list_landing_files()
    other_bucket_files = list_landing_files(3)
    for keep_refetches in (False, True):
        warehouse.landing.land(initial_df, keep_refetches)
        assert list_landing_files() == original_files
    warehouse.landing.land(documents(spark, make_document(3, "newer")))
    assert list_landing_files() & original_files == other_bucket_files != set()
    assert rows(warehouse.landing.read(), "payload") == [("far",), ("newer",)]

    monkeypatch.setattr(tables.PartitionedTable, "replace_partitions", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        warehouse.landing.land(documents(spark, make_document(4, "newest")))
    assert rows(warehouse.landing.read(), "payload") == [("far",), ("newest",)]


def test_archive_service_pushes_down_time_range_filter(spark, sample_dir, plan_of):
    service = ArchiveService(spark.read.parquet(f"{sample_dir}/feed_features.parquet"))
    plan = plan_of(
        service.answer(
            build_daily_requests(spark.sql("SELECT 0 AS feed_id"), JAN_1, JAN_2)
        )
    )
    assert (
        f"GreaterThanOrEqual(properties.time,{to_epoch_millis('2024-01-01')})" in plan
    )
    assert f"LessThanOrEqual(properties.time,{to_epoch_millis('2024-01-03')})" in plan


def test_scheduled_runs_replay_recorded_responses(spark, warehouse):
    shared_feature = feature("shared")
    existing_feature = feature("stored", time=to_epoch_millis("2024-01-02"))
    recorded_df = documents(
        spark,
        make_document(1, [shared_feature, feature("two")], feed_id=2),
        make_document(2, "busy", http_status=503),
        make_document(
            3,
            [
                shared_feature,
                shared_feature,
                feature("at-sea", (-100, 40, 1)),
                feature(mag=None),
            ],
        ),
        make_document(4, [feature("never-asked-for")]),
        make_document(
            5,
            [
                existing_feature,
                feature("next-day", time=to_epoch_millis("2024-01-02 05:00")),
            ],
            "2024-01-02",
        ),
        make_document(
            6, [feature("no-sig", sig=None), feature("fine")], "2024-01-02", feed_id=2
        ),
        *(make_document(n, None, "2024-01-03", http_status=None) for n in (7, 8, 9)),
        make_document(10, [feature("too-late")], "2024-01-03"),
        make_document(11, None, "2024-01-03", feed_id=2),
    )
    # An existing event at midnight must not cause that day's run to be treated as complete.
    warehouse.facts.load(
        make_df(spark, "earthquake", [make_event("stored", "2024-01-02")])
    )

    def run_ingest():
        service = RecordedService(recorded_df)
        boundaries_df = make_boundaries_df(spark)
        return ingest.ingest_feeds(
            warehouse,
            service,
            recorded_df,
            JAN_1,
            JAN_3,
            boundaries_df,
            NO_DELAY_RETRY_POLICY,
        )

    assert rows(run_ingest()) == [
        (1, JAN_1, 2, "ok", 3, 1, 3, 1),
        (1, JAN_2, 1, "ok", 2, 0, 1, 0),
        (1, JAN_3, 3, "http_error", 0, 0, 0, 0),
        (2, JAN_1, 1, "ok", 2, 0, 1, 0),
        (2, JAN_2, 1, "invalid", 0, 0, 0, 0),
        (2, JAN_3, 1, "malformed", 0, 0, 0, 0),
    ]
    assert rows(run_ingest(), "sum(kept_count)", "sum(inserted_count)") == [(7, 0)]
    assert warehouse.facts.read().count() == 6


def test_ingest_retries_every_failed_write(spark, warehouse, monkeypatch):
    original_write = tables._write
    failed_tables = set()

    def fail_once_per_table(session, writer, path, mode):
        table_name = Path(path).relative_to(warehouse.root).parts[0]
        if table_name not in failed_tables:
            failed_tables.add(table_name)
            raise OSError("made up for the test")
        original_write(session, writer, path, mode)

    warehouse.landing.land(documents(spark, make_document(1, [feature()])))
    monkeypatch.setattr(tables, "_write", fail_once_per_table)
    boundaries.ensure_boundaries(warehouse, make_boundaries_df(spark))
    assert ingest.ingest_landed(warehouse).inserted == 1
    assert failed_tables == {"boundaries", "staging", "reports", "earthquake"}
