"""One-time load of country outlines into the boundaries table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from seismark.operators.materialize import materialize
from seismark.session import RetryPolicy, run_concurrently
from seismark.sources.geojson import parse_outlines
from seismark.sources.warehouse import Warehouse


def ensure_boundaries(
    warehouse: Warehouse,
    outlines: DataFrame | None = None,
    retry: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Read the boundaries table, initializing it from ``outlines`` if it does not exist.

    Existing outlines are never overwritten, so all historical events are geocoded consistently.
    """
    if not warehouse.boundaries.is_built():
        if outlines is None:
            raise FileNotFoundError(
                f"Load boundaries into {warehouse.boundaries.path} first"
            )
        retry.run(warehouse.boundaries.replace, outlines)
    return warehouse.boundaries.read()


def load_boundary_release(warehouse: Warehouse, features: DataFrame) -> bool:
    """Load a downloaded boundary release unless the table exists, and return whether it was loaded.

    Invalid features are skipped and reported. Countries assigned to multiple continents are also
    reported, since the daily summary is keyed on the country alone.
    """
    if warehouse.boundaries.is_built():
        return False
    parsed_df = materialize(parse_outlines(features))
    valid_df = parsed_df.filter("failure IS NULL")
    invalid_df = parsed_df.filter("failure IS NOT NULL").select(
        "zone_id", "country", "failure"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.boundaries.replace(valid_df),
        lambda: warehouse.report("unusable_outlines", invalid_df),
        lambda: warehouse.report("continent_conflicts", continent_conflicts(valid_df)),
    )
    return True


def continent_conflicts(df: DataFrame) -> DataFrame:
    """Return country-continent pairs for countries with multiple continents, counting null as one."""
    return (
        df.filter("country IS NOT NULL")
        .groupBy("country", "continent")
        .agg(expr("count(*) AS row_count"))
        .selectExpr("*", "count(*) OVER (PARTITION BY country) AS continent_count")
        .filter("continent_count > 1")
    )


def describe_outlines(outlines: DataFrame) -> DataFrame:
    """Return the polygon, hole and vertex counts and the bounding box of each outline."""
    return outlines.selectExpr(
        "*", "flatten(flatten(geometry)) AS vertices"
    ).selectExpr(
        "zone_id",
        "country",
        "continent",
        "bigint(size(geometry)) AS polygon_count",
        "aggregate(geometry, 0L, (holes, p) -> holes + greatest(size(p) - 1, 0)) AS hole_count",
        "bigint(size(vertices)) AS vertex_count",
        "array_min(transform(vertices, v -> v[0])) AS west",
        "array_min(transform(vertices, v -> v[1])) AS south",
        "array_max(transform(vertices, v -> v[0])) AS east",
        "array_max(transform(vertices, v -> v[1])) AS north",
    )
