"""Event revisions: version history, id aliases and applying updates to the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, current_timestamp, expr

from seismark.functions.features import (
    select_complete_features,
    finite_or_null,
    has_status,
)
from seismark.functions.geo import wkt_point
from seismark.functions.utc import SECONDS_PER_HOUR, collect_utc_dates
from seismark.operators.components import connected_components
from seismark.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
)
from seismark.operators.outline_index import OutlineIndex
from seismark.operators.ranking import select_one_per_key
from seismark.plans.geocoding import tag_countries
from seismark.schemas import EVENT_KEY, FACT_COLUMNS
from seismark.sources.fact_table import FactTable

ARRIVAL_ORDER = ("received_at", "delivery_id")
VERSION_ORDER = ("updated", "delivery_id")


def first_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return the given flattened columns from the first complete delivery of each id and time.

    This is the version that the insert-only merge keeps.
    """
    complete = select_complete_features(deliveries, *ARRIVAL_ORDER)
    projected = complete.select(*EVENT_KEY, *ARRIVAL_ORDER, *columns)
    return select_one_per_key(projected, EVENT_KEY, ARRIVAL_ORDER)


def select_complete_versions(deliveries: DataFrame) -> DataFrame:
    """Select complete deliveries with their version ordering columns and a ``withdrawn`` flag."""
    is_withdrawn = has_status("deleted").alias("withdrawn")
    return select_complete_features(
        deliveries, "properties.updated", "delivery_id", is_withdrawn
    )


def apply_revisions(
    facts: FactTable, deliveries: DataFrame, index: OutlineIndex
) -> list[str]:
    """Upsert the latest version of each delivered event, or delete the event if it was withdrawn.

    Rewrites only the date partitions that lose or gain such an event, and returns their dates.
    """
    facts.recover()
    valid_versions = select_complete_versions(deliveries).filter(
        "significance IS NOT NULL"
    )
    latest_versions, metrics = materialize_with_metrics(
        select_one_per_key(valid_versions, ["earthquake_id"], VERSION_ORDER, last=True),
        days=collect_utc_dates(expr("IF(withdrawn, NULL, time)")),
        id_bytes=expr("sum(octet_length(earthquake_id) + 48)"),
    )
    revised_ids = broadcast_if_small(
        latest_versions.select("earthquake_id"), metrics["id_bytes"] or 0
    )
    # Target partitions are always rewritten, so scan only the others for superseded rows.
    other_days = set(facts.partitions()) - set(metrics["days"])
    superseded = facts.read_partitions(other_days).join(
        revised_ids, "earthquake_id", "left_semi"
    )
    superseded_days = superseded.selectExpr("collect_set(string(event_date))").first()[
        0
    ]
    affected_days = sorted({*metrics["days"], *superseded_days})
    if not affected_days:
        return affected_days

    active = tag_countries(latest_versions.filter("NOT withdrawn"), index).withColumns(
        {"position": wkt_point("lon", "lat"), "loaded_at": current_timestamp()}
    )
    unchanged = facts.read_partitions(affected_days).join(
        revised_ids, "earthquake_id", "left_anti"
    )
    revised = active.select(*FACT_COLUMNS, "lon", "lat", "loaded_at")
    facts.rewrite(
        unchanged.unionByName(revised, allowMissingColumns=True), affected_days
    )
    return affected_days


def revision_history(deliveries: DataFrame) -> DataFrame:
    """Summarise how often and how much each event changed from its first to its latest version.

    Deliveries with the same id and ``updated`` count as one version, using the last one delivered.
    """
    valid_deliveries = deliveries.select(
        col("id").alias("earthquake_id"),
        "properties.updated",
        "delivery_id",
        finite_or_null("properties.mag").alias("magnitude"),
        "properties.time",
    ).dropna(subset=["earthquake_id", "updated", "magnitude"])
    delivery_count = count("*").alias("deliveries")
    versions = materialize(
        select_one_per_key(
            valid_deliveries,
            ["earthquake_id", "updated"],
            ["delivery_id"],
            delivery_count,
            last=True,
        )
    )
    spans = versions.selectExpr(
        "earthquake_id",
        f"floor(updated / {SECONDS_PER_HOUR * 1000}) AS hour",
        "deliveries",
        "1L AS versions",
        "0L AS changes",
        "struct(updated, magnitude) AS first",
        "struct(updated, magnitude) AS last",
    )
    # Pre-aggregate by hour so that no single task has to sort all versions of a skewed id.
    event_spans = _merge_version_spans(
        _merge_version_spans(spans, "earthquake_id", "hour"), "earthquake_id"
    )
    time_counts = versions.groupBy("earthquake_id").agg(
        count_distinct("time").alias("time_count")
    )
    return event_spans.join(time_counts, "earthquake_id").selectExpr(
        "earthquake_id",
        "deliveries AS delivery_count",
        "versions AS version_count",
        "first.magnitude AS first_magnitude",
        "last.magnitude AS last_magnitude",
        "changes AS magnitude_changes",
        "time_count",
        "last.updated - first.updated AS revision_span_ms",
    )


def resolve_alias_groups(deliveries: DataFrame) -> DataFrame:
    """Group the alias ids of each event by transitively linking ids listed in the same delivery.

    Returns each id with the smallest id in its group and the group size.
    """
    raw_ids = "concat(array(id), split(coalesce(properties.ids, ''), ','))"
    alias_ids = f"filter(transform({raw_ids}, name -> trim(name)), name -> name != '')"
    edges = materialize(
        deliveries.selectExpr(f"{alias_ids} AS names")
        .selectExpr("array_min(names) AS a", "names")
        .selectExpr("a", "explode(array_distinct(names)) AS b")
        .distinct()
    )
    members = materialize(
        edges.selectExpr("b AS node")
        .distinct()
        .join(connected_components(edges), "node", "left")
        .selectExpr("node AS earthquake_id", "coalesce(component, node) AS component")
    )
    groups = members.groupBy(col("component").alias("label")).agg(
        F.min("earthquake_id").alias("group_id"), count("*").alias("group_size")
    )
    # The null-safe join key forces a separate shuffle, in which a skewed group can be split.
    return members.join(groups, expr("component <=> label")).drop("component", "label")


def _merge_version_spans(spans: DataFrame, *key_columns: str) -> DataFrame:
    """Merge consecutive version spans per key, counting magnitude changes at span boundaries."""
    previous_magnitude = f"lag(last.magnitude) OVER (PARTITION BY {', '.join(key_columns)} ORDER BY first.updated)"
    return (
        spans.selectExpr("*", f"{previous_magnitude} != first.magnitude AS changed")
        .groupBy(*key_columns)
        .agg(
            expr("sum(deliveries) AS deliveries"),
            expr("sum(versions) AS versions"),
            expr("sum(changes) + count_if(changed) AS changes"),
            expr("min(first) AS first"),
            expr("max(last) AS last"),
        )
    )
