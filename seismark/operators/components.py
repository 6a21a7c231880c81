"""Connected components of a graph of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from seismark.operators.materialize import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    temporary_checkpoints,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbour with a representative node of its ``component``.

    ``edges`` must have the columns ``a`` and ``b``, either both strings or both integers.

    The graph is contracted until no edges remain, as in Boruvka's algorithm with hashes as edge
    weights. In each iteration a node follows its minimum-weight edge to a neighbour, and is mapped
    to the smaller endpoint of that neighbour's minimum-weight edge. This removes a constant
    fraction of the nodes even from a long path, and collapses a star in one iteration. Only
    aggregations and joins are used, so high-degree nodes are not a bottleneck.
    """
    with temporary_checkpoints(edges.sparkSession) as retain:
        return retain(_contract_graph(edges))


def _contract_graph(raw_edges: DataFrame) -> DataFrame:
    edges, edge_count = _deduplicate_edges(raw_edges)
    contractions = []
    while edge_count:
        node_mapping, total_bytes = _moves(edges, seed=len(contractions))
        contractions.append((node_mapping, total_bytes))
        edges, edge_count = _deduplicate_edges(
            _relabel_edges(edges, node_mapping, total_bytes)
        )

    labels = edges.selectExpr("a AS node", "b AS component").limit(0)
    label_bytes = 0
    for node_mapping, total_bytes in reversed(contractions):
        target_labels = broadcast_if_small(
            labels.withColumnRenamed("node", "target"), label_bytes
        )
        joined = node_mapping.join(target_labels, "target", "left")
        labels = joined.selectExpr("node", "coalesce(component, target) AS component")
        label_bytes = total_bytes
    return labels


def _deduplicate_edges(raw_edges: DataFrame) -> tuple[DataFrame, int]:
    edges = (
        raw_edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    edges, metrics = materialize_with_metrics(edges, size=expr("count(*)"))
    return _reset_size_estimate(edges), metrics["size"]


def _reset_size_estimate(rows: DataFrame) -> DataFrame:
    """Discard the optimizer's size estimate for a checkpointed DataFrame.

    Spark estimates a join's size as the product of its inputs, and a checkpoint inherits that
    estimate. Its number of digits would triple in every iteration, until planning alone took hours.
    """
    spark, jdf = rows.sparkSession, rows._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _moves(edges: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return one contraction's ``node`` to ``target`` mapping and its estimated size in bytes."""
    min_edges, metrics = materialize_with_metrics(
        edges.selectExpr(
            "explode(array(a, b)) AS node", f"(xxhash64({seed}, a, b), a, b) AS edge"
        )
        .groupBy("node")
        .agg(F.min("edge").alias("edge"))
        .selectExpr("node", "IF(edge.a = node, edge.b, edge.a) AS neighbour"),
        size=expr(
            "sum(64 + octet_length(string(node)) + octet_length(string(neighbour)))"
        ),
    )
    neighbour_targets = min_edges.selectExpr(
        "node AS via", "least(node, neighbour) AS target"
    )
    node_mapping = min_edges.join(
        broadcast_if_small(neighbour_targets, metrics["size"]), expr("neighbour = via")
    )
    return materialize(node_mapping.select("node", "target")), metrics["size"]


def _relabel_edges(
    edges: DataFrame, node_mapping: DataFrame, total_bytes: int
) -> DataFrame:
    for endpoint in "ab":
        targets = broadcast_if_small(
            node_mapping.withColumnRenamed("node", endpoint), total_bytes
        )
        edges = (
            edges.join(targets, endpoint)
            .drop(endpoint)
            .withColumnRenamed("target", endpoint)
        )
    return edges
