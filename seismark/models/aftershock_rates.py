"""A self-exciting (Hawkes) model that separates background activity from triggered events.

Events are binned into one-degree grid cells and hourly buckets. The expected count in a cell and
hour is the cell's constant background rate plus a contribution from each earlier nearby event,
which depends on that event's magnitude band and time lag. This triggering kernel is nonparametric
and is estimated by expectation maximisation (EM), as in the stochastic declustering of Marsan and
Lengliné (2008).

No pairwise event join is needed. Spark counts events per cell and hour and sums each cell's history
with window functions. Lag bins grow by a factor of four until they span the catalogue, and the last
is unbounded. Within an hour, the first event of each magnitude band excites those that follow it.

Each region and half-year epoch is fitted in one task, so task input is bounded by area and
duration. Fitting runs twice: the second pass uses the kernel pooled from the first as a prior,
which regularises fits with few events.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, every, expr, lit

from seismark.functions import geo
from seismark.functions.utc import SECONDS_PER_HOUR, MICROS_PER_SECOND
from seismark.operators.materialize import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

REGION_DEGREES = 10
EPOCH_HOURS = 183 * 24
MAGNITUDE_BANDS = tuple(pairwise((float("-inf"), 4.0, 5.0, 6.0, 7.0, float("inf"))))
FORECAST_HOURS = {"aftershocks_next_day": 24, "aftershocks_next_week": 168}

# A fit has converged when an EM iteration reassigns at most this fraction of the events.
TOLERANCE = 1e-4
MAX_ITERATIONS = 5000

# An event excites the cells overlapping a square centred on it, weighted by overlap area. The
# square's half-width in degrees is the rupture length, with the location error as a lower bound.
_TRIGGER_RADIUS_SQL = (
    "greatest(0.25d, pow(10, 0.5d * least(magnitude, 9.5d) - 1.85d) / 111)"
)

_BAND_INDICES = range(len(MAGNITUDE_BANDS))
_UNBOUNDED_HOURS = 2**40
_REGION_KEYS = ("region_lon", "region_lat")
_CELL_HOUR_KEYS = ("x", "y", "hour")
_FIT_SCHEMA = (
    "region_lon int, region_lat int, earthquake_count bigint, offspring array<double>, "
    "exposure array<double>, converged boolean"
)


@dataclass(frozen=True)
class _HourRange:
    """Inclusive range from the first to the last hour containing an event."""

    first: int
    last: int

    @cached_property
    def lags(self) -> list[tuple[int, int]]:
        edges = [1]
        while 4 * edges[-1] <= (self.last - self.first) // 2:
            edges.append(4 * edges[-1])
        return list(pairwise([*edges, _UNBOUNDED_HOURS]))

    @property
    def kernel_size(self) -> int:
        """Number of kernel entries: one same-hour entry per band, then one per band and lag bin."""
        return len(_BAND_INDICES) * (1 + len(self.lags))


def estimate_aftershock_rates(events: DataFrame) -> DataFrame:
    """Estimate background and triggered event counts and forecast aftershocks for each region.

    Regions are keyed by their south-west corner. Forecasts start after the last hour containing an
    event and count only direct aftershocks of the events observed so far. ``converged`` is false
    if any of the region's fits reached ``MAX_ITERATIONS`` without converging.
    """
    event_time_sql = (
        f"unix_micros(time) / {SECONDS_PER_HOUR * MICROS_PER_SECOND}d AS at"
    )
    quakes = geo.filter_valid_positions(events).selectExpr(
        "lon", "lat", "magnitude", event_time_sql, "floor(at) AS hour"
    )
    activity, metrics = materialize_with_metrics(
        _aggregate_activity(quakes), first=F.min("hour"), last=F.max("hour")
    )
    span = _HourRange(metrics["first"] or 0, metrics["last"] or 0)
    design = materialize(_build_design_matrix(quakes, activity, span))

    def elementwise_sum_sql(name: str) -> str:
        return f"array({', '.join(f'sum({name}[{k}])' for k in range(span.kernel_size))}) AS {name}"

    zero_prior = np.zeros(span.kernel_size)
    totals = _fit_epochs(design, span, zero_prior, zero_prior).selectExpr(
        *map(elementwise_sum_sql, ("offspring", "exposure"))
    )
    offspring, exposure = np.nan_to_num(np.array(totals.first(), float))
    # Use the pooled kernel as each region's prior, weighted as at most one aftershock per entry.
    pooled_prior = np.minimum(offspring, 1), exposure / np.maximum(offspring, 1)

    regions, metrics = materialize_with_metrics(
        _fit_epochs(design, span, *pooled_prior)
        .groupBy(*_REGION_KEYS)
        .agg(
            F.sum("earthquake_count").alias("earthquake_count"),
            *(expr(elementwise_sum_sql(name)) for name in ("offspring", "exposure")),
            every("converged").alias("converged"),
        )
        .where("earthquake_count > 0"),
        unsettled=count_if(~col("converged")),
    )
    if metrics["unsettled"]:
        log.warning(
            "%d regions had not converged after %d rounds",
            metrics["unsettled"],
            MAX_ITERATIONS,
        )

    forecast_exposures = (
        expr(_exposure_sql(span, span.last + 1, span.last + 1 + horizon)).alias(name)
        for name, horizon in FORECAST_HOURS.items()
    )
    rate_sql = "(offspring[k] + prior_offspring[k]) / greatest(exposure[k] + prior_exposure[k], 1e-9)"
    forecast_exprs = (
        f"{_array_sum_sql(f'transform({name}, (hours, k) -> hours * {rate_sql})')} AS {name}"
        for name in FORECAST_HOURS
    )
    return (
        regions.join(
            activity.groupBy(*_REGION_KEYS).agg(*forecast_exposures), list(_REGION_KEYS)
        )
        .withColumns(
            {
                "prior_offspring": lit(pooled_prior[0]),
                "prior_exposure": lit(pooled_prior[1]),
            }
        )
        .withColumn(
            "triggered_count",
            expr(f"least({_array_sum_sql('offspring')}, earthquake_count)"),
        )
        .selectExpr(
            *_REGION_KEYS,
            "earthquake_count",
            "earthquake_count - triggered_count AS background_count",
            "triggered_count",
            "triggered_count / earthquake_count AS triggered_share",
            f"background_count * 24 / {span.last - span.first + 1} AS background_per_day",
            *forecast_exprs,
            "converged",
        )
    )


def _array_sum_sql(array: str) -> str:
    return f"aggregate({array}, 0d, (sum, n) -> sum + n)"


def _aggregate_activity(quakes: DataFrame) -> DataFrame:
    """Compute the area-weighted event count and earliest event per cell, hour and band."""
    exploded = quakes.selectExpr("*", f"{_TRIGGER_RADIUS_SQL} AS reach")
    overlaps = []
    for axis in ("lon", "lat"):
        low, high = f"{axis} - reach", f"{axis} + reach"
        exploded = exploded.selectExpr(
            "*", f"explode(sequence(floor({low}), floor({high}))) AS at_{axis}"
        )
        overlap = f"least({high}, at_{axis} + 1) - greatest({low}, at_{axis})"
        overlaps.append(f"({overlap}) / (2 * reach)")
    agg_exprs = []
    for band, (low, high) in enumerate(MAGNITUDE_BANDS):
        in_band = f"magnitude >= double('{low}') AND magnitude < double('{high}')"
        agg_exprs.append(f"sum(IF({in_band}, share, 0d)) AS band{band}")
        agg_exprs.append(f"min(IF({in_band}, struct(at, share), NULL)) AS first{band}")
    region_exprs = (
        f"int({c} - pmod({c}, {REGION_DEGREES})) AS {name}"
        for c, name in zip("xy", _REGION_KEYS)
    )
    return (
        exploded.selectExpr("*", f"{' * '.join(overlaps)} AS share")
        .groupBy(
            expr("pmod(at_lon + 180, 360) - 180 AS x"), expr("at_lat AS y"), "hour"
        )
        .agg(*map(expr, agg_exprs))
        .selectExpr("*", *region_exprs)
    )


def _build_design_matrix(
    quakes: DataFrame, activity: DataFrame, span: _HourRange
) -> DataFrame:
    """Build each region and epoch's design matrix, with one feature in ``past`` per kernel entry.

    Each row counts the ``events`` in a cell and hour that share a feature vector. One extra row per
    region and epoch has zero events and holds the total exposure, including hours with no events.
    """

    def cumulative_sum_sql(band: int, lag: int) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {lag} PRECEDING"
        total = f"sum(band{band}) OVER (PARTITION BY x, y ORDER BY hour {frame})"
        return "0d" if lag == _UNBOUNDED_HOURS else f"coalesce({total}, 0d)"

    lag_exprs = (
        f"{cumulative_sum_sql(b, low)} - {cumulative_sum_sql(b, high)}"
        for b, (low, high) in product(_BAND_INDICES, span.lags)
    )
    same_hour_exprs = (
        f"IF(first{band}.at < at, first{band}.share, 0d)" for band in _BAND_INDICES
    )
    epoch_sql = f"(hour - {span.first}) div {EPOCH_HOURS}"
    counts = (
        quakes.selectExpr(
            "pmod(floor(lon) + 180, 360) - 180 AS x", "floor(lat) AS y", "hour", "at"
        )
        .join(activity, list(_CELL_HOUR_KEYS))
        .groupBy(
            *_CELL_HOUR_KEYS, expr(f"array({', '.join(same_hour_exprs)}) AS own_hour")
        )
        .agg(count("*").alias("events"))
    )
    observed = (
        activity.selectExpr(
            *_REGION_KEYS, *_CELL_HOUR_KEYS, f"array({', '.join(lag_exprs)}) AS lagged"
        )
        .join(counts, list(_CELL_HOUR_KEYS))
        .withColumn("past", concat("own_hour", "lagged"))
        .selectExpr(
            *_REGION_KEYS,
            f"{epoch_sql} AS epoch",
            "x * 1000 + y AS cell",
            "events",
            "past",
        )
    )

    epoch_start = f"{span.first} + epoch * {EPOCH_HOURS}"
    exposure = _exposure_sql(
        span, epoch_start, f"least({epoch_start} + {EPOCH_HOURS}, {span.last + 1})"
    )
    remaining_epochs = f"explode(sequence({epoch_sql}, {(span.last - span.first) // EPOCH_HOURS})) AS epoch"
    by_epoch = activity.selectExpr("*", remaining_epochs).groupBy(
        *_REGION_KEYS, "epoch"
    )
    return observed.union(
        by_epoch.agg(lit(0).alias("cell"), lit(0).alias("events"), expr(exposure))
    )


def _exposure_sql(span: _HourRange, start: int | str, end: int | str) -> str:
    """Return SQL for each kernel entry's exposure, in event-hours, over ``[start, end)``."""
    same_hour_exprs = (
        f"sum(IF(hour >= {start} AND first{band} IS NOT NULL, "
        f"first{band}.share * (hour + 1 - first{band}.at), 0d))"
        for band in _BAND_INDICES
    )
    lag_exprs = (
        f"sum(band{band} * greatest(least(hour + {high}, {end}) "
        f"- greatest(hour + {low}, {start}), 0))"
        for band, (low, high) in product(_BAND_INDICES, span.lags)
    )
    return f"array({', '.join([*same_hour_exprs, *lag_exprs])})"


def _fit_epochs(
    design: DataFrame,
    span: _HourRange,
    prior_offspring: np.ndarray,
    prior_exposure: np.ndarray,
) -> DataFrame:
    span_hours = span.last - span.first + 1

    def fit_epoch(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        *region, epoch = key
        hours = min(EPOCH_HOURS, span_hours - epoch * EPOCH_HOURS)
        features = np.stack(pdf["past"]).clip(min=0)
        counts = pdf["events"].to_numpy()
        has_events = counts > 0
        exposure = features[~has_events].sum(axis=0)
        features = features[has_events]
        counts = counts[has_events]
        cells = pd.factorize(pdf["cell"].to_numpy()[has_events])[0]

        total_exposure = np.maximum(exposure + prior_exposure, 1e-9)
        background = np.bincount(cells, counts) / (2 * hours)
        offspring = np.where(exposure > 0, counts.sum() / (2 * len(exposure)), 0)
        for _ in range(MAX_ITERATIONS):
            kernel = (offspring + prior_offspring) / total_exposure
            # EM step: attribute events to background and kernel entries, then re-estimate rates.
            observed_ratio = counts / (background[cells] + features @ kernel)
            background *= np.bincount(cells, observed_ratio) / hours
            prev_offspring = offspring
            offspring = kernel * (observed_ratio @ features)
            if (
                converged := np.abs(offspring - prev_offspring).sum()
                <= TOLERANCE * counts.sum()
            ):
                break
        return pd.DataFrame([(*region, counts.sum(), offspring, exposure, converged)])

    return design.groupBy(*_REGION_KEYS, "epoch").applyInPandas(fit_epoch, _FIT_SCHEMA)
