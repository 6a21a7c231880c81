"""Cluster epicentres into a small set of map markers using k-means on the unit sphere."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, expr, floor

from seismark.functions import geo
from seismark.models.linear import argmax_sql, weighted_sum_sql
from seismark.operators.materialize import materialize_with_metrics

log = logging.getLogger(__name__)

# Maximum fraction of the epicentres' variance that the markers should leave unexplained.
MAX_UNEXPLAINED_VARIANCE = 0.035
NUM_RESTARTS = 3
MAX_ITERATIONS = 300

# The grid starts at one degree. It is refined until aggregating by cell loses at most this fraction
# of the variance and cells far outnumber markers, or until every location has its own cell.
_MAX_GRID_VARIANCE_LOSS = 0.002
_CELLS_PER_MARKER = 20
_GRID_REFINEMENT_FACTOR = 8

# A fit has converged when no centroid moves by more than this fraction of the epicentres' standard
# deviation.
_CONVERGENCE_TOLERANCE = 0.01


def fit_markers(events: DataFrame, num_markers: int = 50, seed: int = 0) -> np.ndarray:
    """Return ``num_markers`` unit vectors, one per row, or fewer if there are fewer locations.

    The events are first aggregated to one weighted point per grid cell, so the cost of an iteration
    is independent of the event count. A fit that exceeds ``MAX_UNEXPLAINED_VARIANCE`` is restarted
    with other seeds, and a warning is logged if the best fit still exceeds it.
    """
    cells, metrics = _aggregate_weighted_cells(events, num_markers)
    if metrics["cells"] <= num_markers:
        return _to_unit_vectors(
            cells.select(*"xyz").sort(*"xyz").collect() or [(1.0, 0.0, 0.0)]
        )
    if num_markers == 1:
        return _to_unit_vectors([metrics["mean"]])

    points = cells.withColumn("features", array_to_vector(array(*"xyz")))
    tolerance = _CONVERGENCE_TOLERANCE * math.sqrt(max(metrics["variance"], 0))
    fits = []
    for run_seed in range(seed, seed + NUM_RESTARTS):
        k_means = KMeans(
            k=num_markers,
            weightCol="weight",
            seed=run_seed,
            maxIter=MAX_ITERATIONS,
            tol=tolerance,
        )
        model = k_means.setInitSteps(3).fit(points)
        centroids = model.clusterCenters()
        unexplained_variance = (
            metrics["lost"] + model.summary.trainingCost / metrics["events"]
        )
        fits.append(
            (num_markers - len(centroids), unexplained_variance, run_seed, centroids)
        )
        if (
            len(centroids) == num_markers
            and unexplained_variance <= MAX_UNEXPLAINED_VARIANCE * metrics["variance"]
        ):
            break
    else:
        unexplained_fraction = min(fits)[1] / max(metrics["variance"], 1e-15)
        log.warning(
            "The markers leave %.1f%% of the variance", 100 * unexplained_fraction
        )
    return _to_unit_vectors(min(fits)[-1])


def summarise_by_marker(events: DataFrame, markers: np.ndarray) -> DataFrame:
    """Aggregate events by nearest marker, returning each used marker's coordinates and totals."""
    # On the unit sphere the nearest marker is the one with the greatest dot product.
    dot_products = ", ".join(weighted_sum_sql("xyz", marker) for marker in markers)
    x, y, z = markers.T
    coordinates = {
        "lon": np.degrees(np.arctan2(y, x)),
        "lat": np.degrees(np.arctan2(z, np.hypot(x, y))),
    }
    totals, metrics = materialize_with_metrics(
        _project_to_unit_sphere(events)
        # Without null checks, the generated code stays small enough for the JVM to compile it.
        .fillna(0.0, list("xyz"))
        .selectExpr("magnitude", f"array({dot_products}) AS closeness")
        .groupBy(expr(f"{argmax_sql('closeness')} AS nearest"))
        .agg(
            expr("count(*) AS earthquake_count"),
            expr("max(magnitude) AS max_magnitude"),
        ),
        used=expr("sort_array(collect_list(nearest))"),
    )
    marker_ids = np.searchsorted(metrics["used"], np.arange(len(markers)))
    return totals.selectExpr(
        f"array({', '.join(map(str, marker_ids))})[nearest] AS marker_id",
        *(
            f"array({', '.join(f'{value!r}d' for value in values.tolist())})[nearest] AS {name}"
            for name, values in coordinates.items()
        ),
        "earthquake_count",
        "max_magnitude",
    )


def _to_unit_vectors(centroids: Sequence) -> np.ndarray:
    return np.array(centroids) / np.linalg.norm(centroids, axis=1, keepdims=True)


def _aggregate_weighted_cells(
    events: DataFrame, num_markers: int
) -> tuple[DataFrame, dict]:
    # The variance of unit vectors is 1 minus the squared norm of their mean.
    means = [f"sum(weight * {axis}) / sum(weight)" for axis in "xyz"]
    cell_degrees = 1.0
    while True:
        cells, metrics = materialize_with_metrics(
            _project_to_unit_sphere(events)
            .groupBy(*(floor(col(axis) / cell_degrees) for axis in ("lon", "lat")))
            .agg(
                *(avg(axis).alias(axis) for axis in "xyz"),
                count("*").alias("weight"),
                expr(
                    "greatest(max(lon) - min(lon), max(lat) - min(lat)) > 1e-9 AS is_mixed"
                ),
            )
            .select(*"xyz", "weight", "is_mixed"),
            cells=count("*"),
            events=F.sum("weight"),
            mixed=count_if("is_mixed"),
            mean=array(*map(expr, means)),
            variance=expr(" - ".join(["1", *(f"pow({mean}, 2)" for mean in means)])),
            lost=expr("sum(weight * (1 - x * x - y * y - z * z)) / sum(weight)"),
        )
        has_enough_cells = metrics["cells"] >= _CELLS_PER_MARKER * num_markers
        if not metrics["mixed"] or (
            has_enough_cells
            and metrics["lost"] <= _MAX_GRID_VARIANCE_LOSS * metrics["variance"]
        ):
            return cells, metrics
        cell_degrees /= _GRID_REFINEMENT_FACTOR


def _project_to_unit_sphere(events: DataFrame) -> DataFrame:
    return geo.filter_valid_positions(events).selectExpr(
        "lon", "lat", "magnitude", *geo.unit_vector("lon", "lat")
    )
