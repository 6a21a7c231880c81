"""Count the weaker events that follow each shock, avoiding pairwise comparisons in dense cells.

Where events are sparse, each shock is compared with every row in its buckets. A dense cell is
tested by its bounding box instead: all of its rows follow the shock, none do, or the cell straddles
the boundary of the shock's search range. Only boundary cells are subdivided and tested recursively.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from seismark.functions import geo
from seismark.functions.utc import MICROS_PER_SECOND
from seismark.operators.materialize import (
    broadcast_if_small,
    prepare_join_side,
    materialize,
    materialize_with_metrics,
)
from seismark.operators.proximity import Neighbourhood, chord_within_distance_sql
from seismark.session import parallelism

# Minimum row count of a dense cell at each level. The first threshold is high because subdividing
# at all costs several extra jobs. After the last level, remaining rows are compared pairwise.
DENSE_CELL_THRESHOLDS = (2000, 32, 32, 32, 32)

_ROWS_PER_TASK = 1_000_000
_MEASURE_COLUMNS = ("magnitude", "x", "y", "z", "t")


def count_followers(
    shocks: DataFrame,
    events: DataFrame,
    metres: float,
    seconds: int,
    min_shock_magnitude: float,
    dense_thresholds: Iterable[int] = DENSE_CELL_THRESHOLDS,
) -> DataFrame:
    """Return ``shock, followers, strongest`` for each shock that has followers.

    A follower has a different id and a lower magnitude, occurs more than 0 and at most ``seconds``
    later, and is at most ``metres`` away. Each id is counted once.

    Args:
        shocks: Rows with the same columns as ``events``, plus a unique ``shock`` number.
        events: Rows with ``earthquake_id``, ``magnitude`` and ``x, y, z, t``, including the shocks.
        min_shock_magnitude: Lower bound on shock magnitudes, so weaker events can share a cell.
    """
    predicate = _FollowerPredicate(
        metres, seconds * MICROS_PER_SECOND, min_shock_magnitude
    )
    neighbourhood = Neighbourhood(geo.chord(metres), before=0, after=predicate.span)
    probes = _prepare_shock_join(
        neighbourhood.probes(shocks).withColumnRenamed("bucket", "cell")
    )
    targets = neighbourhood.targets(events.select("earthquake_id", *_MEASURE_COLUMNS))
    probed_targets = targets.withColumnRenamed("bucket", "cell").join(
        probes, "cell", "left_semi"
    )
    deduplicated, metrics = materialize_with_metrics(
        probed_targets.distinct(), size=expr("count(*)")
    )

    # Hash partitioning spreads the rows of hot cells evenly across tasks.
    num_partitions = max(
        parallelism(events.sparkSession), metrics["size"] // _ROWS_PER_TASK
    )
    candidates = _with_shared_ids(deduplicated).repartition(
        num_partitions, "earthquake_id", *_MEASURE_COLUMNS
    )

    partial_counts = []
    for level, threshold in enumerate(dense_thresholds, start=1):
        candidates = materialize(
            candidates.withColumn("part", predicate.part_of_cell(level))
        )
        dense_cells, metrics = materialize_with_metrics(
            _summarise_dense_subcells(candidates, threshold), size=expr("count(*)")
        )
        if not metrics["size"]:
            break
        dense_keys = broadcast_if_small(
            dense_cells.select("cell", "part"), 40 * metrics["size"]
        )
        partial_counts.append(
            _match_pairwise(
                candidates.join(dense_keys, ["cell", "part"], "left_anti"),
                probes,
                predicate,
            )
        )

        overlapping = dense_cells.join(probes.alias("m"), "cell").filter(
            predicate.some_may_follow()
        )
        contained = overlapping.filter(predicate.all_follow())
        partial_counts.append(
            contained.selectExpr("shock", "shared_id", "size", "high.magnitude")
        )
        probes = _prepare_shock_join(
            _descend_to_subcells(overlapping.filter(~predicate.all_follow()))
        )
        candidates = _descend_to_subcells(candidates).join(probes, "cell", "left_semi")
    partial_counts.append(_match_pairwise(candidates, probes, predicate))

    # Most ids have one row, so their partial counts can simply be summed. Only ids with several
    # rows are grouped separately, so that each is counted once.
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy("shock", "shared_id")
        .agg(expr("sum(size) AS size"), expr("max(magnitude) AS top"))
        .groupBy("shock")
        .agg(
            expr("sum(nvl2(shared_id, 1, size)) AS followers"),
            expr("max(top) AS strongest"),
        )
    )


@dataclass(frozen=True)
class _FollowerPredicate:
    """Conditions for row ``f``, or rows bounded by ``low`` and ``high``, to follow shock ``m``."""

    metres: float
    span: int
    weakest_shock: float

    def row_follows(self) -> Column:
        return self._test("f", "f", (f"f.{c} - m.{c}" for c in "xyz"))

    def some_may_follow(self) -> Column:
        min_deltas = (f"greatest(low.{c} - m.{c}, m.{c} - high.{c}, 0d)" for c in "xyz")
        return self._test("high", "low", min_deltas)

    def all_follow(self) -> Column:
        max_deltas = (f"greatest(high.{c} - m.{c}, m.{c} - low.{c})" for c in "xyz")
        return self._test("low", "high", max_deltas)

    def part_of_cell(self, level: int) -> Column:
        """Return the subcell key. Each level is 4x finer in space and magnitude, 16x in time."""
        bins = [
            *(
                f"floor({axis} / {geo.chord(self.metres) / 4**level!r}d)"
                for axis in "xyz"
            ),
            f"floor(t / {max(self.span // 16**level, 1)})",
            f"greatest(floor((magnitude - {self.weakest_shock}d) * {4 ** (level - 1)}), -1)",
        ]
        return expr(f"xxhash64(cell, shared_id, {', '.join(bins)})")

    def _test(
        self, lower_alias: str, upper_alias: str, deltas: Iterable[str]
    ) -> Column:
        """Apply the lower limit to ``lower_alias`` and the upper limits to ``upper_alias``."""
        return expr(
            f"{lower_alias}.t > m.t AND {upper_alias}.t - m.t <= {self.span} "
            f"AND {upper_alias}.magnitude < m.magnitude AND {chord_within_distance_sql(deltas, self.metres)} "
            "AND NOT (shared_id <=> m.earthquake_id)"
        )


def _match_pairwise(
    candidates: DataFrame, probes: DataFrame, predicate: _FollowerPredicate
) -> DataFrame:
    pairs = (
        candidates.alias("f")
        .join(probes.alias("m"), "cell")
        .filter(predicate.row_follows())
    )
    return pairs.selectExpr("shock", "shared_id", "1L AS size", "f.magnitude")


def _descend_to_subcells(df: DataFrame) -> DataFrame:
    return df.drop("cell").withColumnRenamed("part", "cell")


def _prepare_shock_join(probes: DataFrame) -> DataFrame:
    """Prepare the shock side of the join, with one row per shock and cell left to probe."""
    probes = probes.select("cell", "shock", "earthquake_id", *_MEASURE_COLUMNS)
    return prepare_join_side(probes, expr("octet_length(earthquake_id) + 96"))


def _with_shared_ids(df: DataFrame) -> DataFrame:
    """Add ``shared_id``: the row's id if it occurs in multiple rows, otherwise null."""
    duplicate_ids = (
        df.groupBy(col("earthquake_id").alias("shared_id")).count().filter("count > 1")
    )
    # The null-safe join key gives the join its own shuffle, in which a skewed id can be split.
    return df.join(
        duplicate_ids.drop("count"), expr("earthquake_id <=> shared_id"), "left"
    )


def _summarise_dense_subcells(candidates: DataFrame, threshold: int) -> DataFrame:
    """Return the row count and bounds of each subcell with at least ``threshold`` rows."""
    bounds = (
        expr(
            f"struct({', '.join(f'{agg_func}({name}) AS {name}' for name in _MEASURE_COLUMNS)}) AS {bound}"
        )
        for agg_func, bound in (("min", "low"), ("max", "high"))
    )
    subcells = candidates.groupBy("cell", "part", "shared_id").agg(
        expr("count(*) AS size"), *bounds
    )
    return subcells.filter(f"size >= {threshold}")
