"""Report model error metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from seismark.sources.tables import write_with_metrics
from seismark.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def store_predictions(
    warehouse: Warehouse, model_name: str, predictions: DataFrame, **errors: Column
) -> DataFrame:
    """Write predictions and report metrics from the same pass as ``<model_name>_error``."""
    stored, metrics = write_with_metrics(
        predictions, warehouse.new_folder(f"predictions/{model_name}"), **errors
    )
    error_metrics = {name: metrics[name] for name in errors}
    log.info("Held-out error of the %s model: %s", model_name, error_metrics)
    columns = (
        lit(value).cast("double").alias(name) for name, value in error_metrics.items()
    )
    warehouse.report(
        f"{model_name}_error",
        warehouse.spark.range(1, numPartitions=1).select(*columns),
    )
    return stored
