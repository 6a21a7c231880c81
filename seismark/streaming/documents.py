"""Streaming ingestion of feed documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seismark.plans.boundaries import ensure_boundaries
from seismark.plans.geocoding import ingest_index
from seismark.plans.ingest import load_documents
from seismark.sources.warehouse import Warehouse
from seismark.streaming.runner import StreamJob


class DocumentIngest(StreamJob):
    """Load feed documents into the fact table as they arrive.

    Each micro-batch runs the same steps as the daily job, so failed documents are reported and
    quarantined, and a replayed batch inserts nothing. The boundary index is built once and reused
    for all batches.
    """

    name = "document_ingest"

    def __init__(self, warehouse: Warehouse, outlines: DataFrame | None = None) -> None:
        super().__init__(warehouse)
        self._index = ingest_index(ensure_boundaries(warehouse, outlines))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load_documents(self.warehouse, batch_df, self._index)

    def result(self) -> DataFrame:
        return self.warehouse.facts.read()
