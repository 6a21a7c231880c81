"""Spatiotemporal proximity joins, planned as equi-joins on buckets.

Locations are points on the unit sphere, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from seismark.functions import geo


def with_spacetime_coordinates(events: DataFrame) -> DataFrame:
    """Add the unit vector ``x, y, z`` of ``lon, lat``, and ``time`` in microseconds as ``t``."""
    return events.selectExpr(
        "*", *geo.unit_vector("lon", "lat"), "unix_micros(time) AS t"
    )


def within_distance_sql(left: str, right: str, metres: float) -> str:
    """Return SQL that tests if two rows or structs with ``x, y, z`` are within ``metres``."""
    return chord_within_distance_sql(
        (f"{left}.{axis} - {right}.{axis}" for axis in "xyz"), metres
    )


def chord_within_distance_sql(deltas: Iterable[str], metres: float) -> str:
    """Return SQL that tests if a unit-sphere chord, given per axis, spans at most ``metres``."""
    squared_length = " + ".join(f"({delta}) * ({delta})" for delta in deltas)
    return f"{squared_length} <= {geo.chord(metres) ** 2!r}d"


@dataclass(frozen=True)
class Neighbourhood:
    """The search window around a probe row's ``x, y, z`` and ``t``.

    Joining :meth:`probes` to :meth:`targets` on ``bucket`` yields each pair within the window once,
    along with false positives that the caller must filter out with an exact condition.

    Args:
        reach: The maximum difference along each axis of the unit sphere.
        before: How much earlier than the probe a target may be, in the unit of ``t``.
        after: How much later than the probe a target may be, in the unit of ``t``.
        spans_per_bucket: The bucket duration, as a multiple of ``before + after``.
        reaches_per_bucket: The bucket width, as a multiple of ``reach``. Wider buckets mean fewer
            probes but more false positives.
    """

    MAX_PROBES: ClassVar[int] = 2**4

    reach: float
    before: int
    after: int
    spans_per_bucket: int = 1
    reaches_per_bucket: int = 6

    def targets(self, rows: DataFrame) -> DataFrame:
        """Add the ``bucket`` join key of the single bucket that contains each row."""
        indexes = [*(self._slab(axis) for axis in "xyz"), self._period("t")]
        return rows.selectExpr("*", f"xxhash64({', '.join(indexes)}) AS bucket")

    def probes(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every ``bucket`` in its window: at most two per dimension."""
        index_ranges = [
            *(
                [self._slab(f"{axis} {sign} {self._margin!r}d") for sign in "-+"]
                for axis in "xyz"
            ),
            [self._period(f"t - {self.before}"), self._period(f"t + {self.after}")],
        ]
        bounds, indexes, stride = [], [], "1"
        for axis, (low, high) in zip("xyzt", index_ranges):
            bounds += [
                f"{low} AS _first_{axis}",
                f"{high} - {low} + 1 AS _count_{axis}",
            ]
            indexes.append(f"_first_{axis} + (_probe div ({stride})) % _count_{axis}")
            stride += f" * _count_{axis}"
        return (
            rows.selectExpr("*", *bounds)
            .selectExpr("*", f"explode(sequence(0, {stride} - 1)) AS _probe")
            .selectExpr(*rows.columns, f"xxhash64({', '.join(indexes)}) AS bucket")
        )

    @property
    def _margin(self) -> float:
        return self.reach + 1e-12

    def _slab(self, coordinate: str) -> str:
        return f"floor(({coordinate}) / {self.reaches_per_bucket * self._margin!r}d)"

    def _period(self, timestamp: str) -> str:
        return f"floor(({timestamp}) / {self.spans_per_bucket * max(self.before + self.after, 1)})"
