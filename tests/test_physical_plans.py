"""Test physical plans for predicate pushdown, column pruning and handling of skewed keys."""

from __future__ import annotations

import time

import pytest
from pyspark.sql.functions import lit, timestamp_seconds

from seismark.operators.asof import asof_join_forward
from seismark.operators.closest_pairs import least_gaps, filter_near_other_groups
from seismark.operators.materialize import (
    BROADCAST_BYTES_CONF,
    prepare_join_side,
    prefilter_by_keys,
)
from seismark.plans import revisions, seismicity
from seismark.queries import places, statistics, summaries
from seismark.session import ensure_checkpoint_dir


@pytest.fixture
def skewed(spark, set_conf):
    """Return a DataFrame with a third of its rows on one key; lower Spark's thresholds to match."""
    set_conf(BROADCAST_BYTES_CONF, 1000)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    return spark.range(30_000).selectExpr(
        "id AS n", "IF(id % 3 = 0, 'hot', string(id)) AS key"
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(summaries.share_by_class(spark, sample_dir))
    assert "IsNotNull(country), GreaterThanOrEqual(magnitude,3.0)" in plan
    assert "struct<magnitude:double,country:string,continent:string>" in plan

    plan = plan_of(places.mercator_points(spark, sample_dir))
    assert (
        "struct<delivery_id:bigint,geometry:struct<coordinates:array<double>>>" in plan
    )


def test_pie_chart_totals_reuse_exchange(spark, sample_dir, plan_of):
    assert "ReusedExchange" in plan_of(summaries.share_by_country(spark, sample_dir))


def test_top_events_are_filtered_before_any_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(statistics.strongest_events(spark, sample_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_join_side_over_broadcast_threshold_allows_skew_join(skewed, plan_of):
    counts = prepare_join_side(skewed.groupBy("key").count(), row_bytes=lit(32))
    assert "SortMergeJoin(skew=true)" in plan_of(skewed.join(counts, "key"))


def test_prefilter_applies_only_to_batch_within_broadcast_threshold(skewed):
    batch = skewed.filter("n IN (1, 2)")
    assert prefilter_by_keys(skewed, batch, ["key"], size=2).count() == 2
    assert prefilter_by_keys(skewed, skewed, ["key"], size=30_000) is skewed


def test_asof_join_uses_skew_join_for_hot_key(skewed, plan_of):
    timestamped_df = skewed.withColumn("at", timestamp_seconds(lit(0)))
    assert "skew=true" in plan_of(
        asof_join_forward(timestamped_df, timestamped_df, "key", "at")
    )


def test_large_alias_group_uses_skew_join(skewed, plan_of):
    deliveries = skewed.selectExpr(
        "string(n) AS id", "struct(key AS ids) AS properties"
    )
    groups = revisions.resolve_alias_groups(deliveries)
    assert "skew=true" in plan_of(groups)
    assert groups.filter("group_size = 10001").count() == 10_001


def test_dense_cluster_avoids_quadratic_self_join(spark):
    # A full self-join would produce 40 billion pairs.
    dense_events = spark.range(200_000).selectExpr(
        "concat('net', id) AS earthquake_id",
        "concat('POINT(', 10 + id % 500 / 5e3, ' ', 20 + id div 500 / 5e3, ')') AS position",
        "timestamp_seconds(id % 7) AS time",
        "3d AS magnitude",
    )
    assert seismicity.find_cross_network_duplicates(dense_events).isEmpty()
    assert [
        row.event_count
        for row in seismicity.find_event_sequences(dense_events).collect()
    ] == [200_000]


def test_non_local_master_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(spark)


def test_two_hot_ids_avoid_cross_join_of_reports(spark):
    # A cross join would produce 10 billion pairs. The minimum gap between the two networks is 4 ms.
    reports = spark.range(200_000).selectExpr(
        "IF(id % 2 = 0, 'aaa1', 'bbb1') AS earthquake_id",
        "concat('POINT(', 10 + id % 499 / 1e3, ' ', 20 + id % 401 / 1e3, ')') AS position",
        "timestamp_millis(id div 2 % 3000 * 10 + id % 2 * 4) AS time",
    )
    start_time = time.perf_counter()
    assert seismicity.find_cross_network_duplicates(reports).collect() == [
        ("aaa1", "bbb1", 4)
    ]
    assert time.perf_counter() - start_time < 90


def test_only_reports_near_another_network_are_paired(spark, monkeypatch):
    candidate_ids = []

    def least_gaps_spy(reports, *args, **kwargs):
        candidate_ids.extend(row.id for row in reports.collect())
        return least_gaps(reports, *args, **kwargs)

    monkeypatch.setattr(seismicity, "least_gaps", least_gaps_spy)
    # Two reports every hour. Only the very first comes from a second network.
    reports = spark.range(1000).selectExpr(
        "concat(IF(id = 0, 'bbb', 'aaa'), id) AS earthquake_id",
        "'POINT(10 20)' AS position",
        "timestamp_seconds(id div 2 * 3600 + id % 2) AS time",
    )
    assert seismicity.find_cross_network_duplicates(reports).collect() == [
        ("aaa1", "bbb0", 1000)
    ]
    assert sorted(candidate_ids) == ["aaa1", "bbb0"]


def test_filter_near_other_groups_uses_skew_join_for_hot_bucket(skewed, plan_of):
    events = skewed.selectExpr(
        "n",
        "10d AS lon",
        "20d AS lat",
        "timestamp_seconds(IF(key = 'hot', 0, n * 3600)) AS time",
    )
    filtered_df = filter_near_other_groups(events, "n % 2", 30_000, 10_000_000)
    plan = plan_of(filtered_df)
    assert "skew=true" in plan and "Broadcast" not in plan
    assert filtered_df.count() == 10_000
