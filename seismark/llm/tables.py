"""Text tables, each stored in the data directory as a ``<table>.parquet`` file or directory.

- ``documents``: ``doc_id``, ``text``, ``lang`` (if known) and ``source``.
- ``pages``: ``page_id``, ``url`` and raw ``html``.
- ``benchmark``: ``item_id`` and ``text`` of the test items that training data must not contain.
- ``labels``: ``doc_id`` and a ``quality`` label (0 or 1) for a subset of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with all its columns, so that filters can pass extra columns through."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
