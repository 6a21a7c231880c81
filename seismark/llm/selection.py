"""Helpers for filtering documents by ID and assigning connected component IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from seismark.operators.components import connected_components
from seismark.operators.materialize import prepare_join_side

# Estimated size of a row of a few integers in a join's hash table.
ID_ROW_BYTES = 64


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids``, unchanged."""
    return _join_ids(docs, ids, "left_semi")


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is non-null and not in ``ids``, unchanged."""
    return _join_ids(docs.filter(col("doc_id").isNotNull()), ids, "left_anti")


def prepare_id_join(df: DataFrame) -> DataFrame:
    """Prepare a DataFrame of a few integer columns for a join, broadcasting it if small enough."""
    return prepare_join_side(df, lit(ID_ROW_BYTES))


def with_component_ids(
    members: DataFrame, edges: DataFrame, output_col: str
) -> DataFrame:
    """Replace each member's ``node`` with ``output_col``, the smallest node in its component."""
    components = connected_components(edges)
    min_nodes = prepare_id_join(
        components.groupBy("component").agg(F.min("node").alias(output_col))
    )
    component_ids = prepare_id_join(
        components.join(min_nodes, "component").select("node", output_col)
    )
    labeled = members.join(component_ids, "node", "left")
    return labeled.withColumn(output_col, coalesce(output_col, "node")).drop("node")


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    join_keys = prepare_id_join(ids.select(col("doc_id").alias("listed")))
    return docs.join(join_keys, docs["doc_id"] == join_keys["listed"], how)
