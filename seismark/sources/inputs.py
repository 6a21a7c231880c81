"""Input table readers. Each table is a ``<table>.parquet`` file or directory under ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismark import schemas

# Approximate input size per micro-batch, which limits the work repeated after a failure.
BATCH_BYTES = 16 << 30

INPUT_SCHEMAS = {
    # Event history: the fact columns plus the time each row was merged.
    "earthquake": f"{schemas.FACT_SCHEMA}, loaded_at timestamp",
    # Geocoded rows staged for validation, one batch per daily run.
    "earthquake_staging": f"{schemas.FACT_SCHEMA}, run_date date",
    # Raw responses from the event feeds.
    "feed_documents": schemas.DOCUMENT_SCHEMA,
    # The change log of parsed event versions.
    "feed_features": schemas.DELIVERY_SCHEMA,
    # The country outlines used for geocoding during ingestion.
    "boundaries": schemas.OUTLINE_SCHEMA,
    # A raw release of country outlines, one GeoJSON Feature per row.
    "boundary_features": schemas.OUTLINE_FEATURE_SCHEMA,
}


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def stream_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream one input table in place, with no ordering guarantee."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxBytesPerTrigger", BATCH_BYTES
    )
    # Using a glob pattern allows the path to be either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table}}}.parquet")
