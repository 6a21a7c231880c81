"""In-memory single-linkage clustering of one block of points within a task.

A block is a contiguous range of points sorted by tile and time. Its clusters (``chain``) are valid
but may be incomplete, so unresolved points are flagged as ``_loose``: any link that could still
merge two clusters connects two unresolved points.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tile width in cubes. A tile is centred on each axis so that neither pole lies on a tile boundary.
TILE_CUBES = 512

# A link spans at most this many cubes along an axis.
_NEIGHBOUR_RADIUS_CELLS = 2


def link_blocks(
    batches: Iterable[pa.RecordBatch],
    block_rows: int,
    side: float,
    chord: float,
    span: int,
    tries: int,
) -> Iterator[pa.RecordBatch]:
    """Cluster each block, replacing ``cell, x, y, z, t`` with ``chain`` and ``_loose``.

    ``chain`` identifies a cluster by one of its cells.
    """
    for block in _rebatch(batches, block_rows):
        roots = np.arange(len(block))
        unresolved = np.zeros(len(block), bool)
        # A point without a location or timestamp has a null cell, and therefore a null cluster.
        if len(valid_indices := np.flatnonzero(block["cell"].is_valid())):
            *xyz, t = (block[axis].take(valid_indices).to_numpy() for axis in "xyzt")
            valid_roots, unresolved[valid_indices] = _cluster_block(
                np.array(xyz), t, side, chord, span, tries
            )
            roots[valid_indices] = valid_indices[valid_roots]
        cluster_ids = block["cell"].take(roots)
        clustered = block.drop_columns(["cell", *"xyzt"]).append_column(
            "chain", cluster_ids
        )
        yield from clustered.append_column("_loose", pa.array(unresolved)).to_batches()


def _rebatch(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``size`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else ()), batch]
        )
        while len(buffer) >= size:
            yield buffer.slice(0, size)
            buffer = buffer.slice(size)
    if buffer:
        yield buffer


def _cluster_block(
    xyz: np.ndarray, t: np.ndarray, side: float, chord: float, span: int, tries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each point, the index of its cluster's root point and whether it is unresolved.

    For each pair of neighbouring cells, points of the smaller cell are compared with the larger one
    at a time until both cells are in the same cluster. If the pair is still undecided after
    ``tries`` points, both cells are flagged as unresolved.
    """
    tile, cube = np.divmod(
        np.floor(xyz / side).astype(np.int64) + TILE_CUBES // 2, TILE_CUBES
    )
    is_tile_start = np.r_[True, np.diff(tile).any(axis=0)]
    # Renumber periods to fit in the cell key, two apart unless they are adjacent in the same tile.
    key = np.where(is_tile_start, 2, np.diff(t // span, prepend=0).clip(max=2)).cumsum()
    for axis in cube:
        key = key * TILE_CUBES + axis
    keys, cell, sizes = np.unique(key, return_inverse=True, return_counts=True)
    members = np.argsort(cell, kind="stable")
    offsets = sizes.cumsum() - sizes

    labels, pending_pairs = np.arange(len(keys)), []
    for u, v in _iter_neighbour_pairs(keys):
        u, v = np.where(sizes[u] <= sizes[v], (u, v), (v, u))
        for attempt in range(tries + 1):
            is_pending = (labels[u] != labels[v]) & (sizes[u] > attempt)
            u, v = u[is_pending], v[is_pending]
            if attempt == tries or not len(u):
                break
            pair_indices, member_indices = _expand_ranges(offsets[v], sizes[v])
            p, q = members[offsets[u] + attempt][pair_indices], members[member_indices]
            is_near = sum((axis[p] - axis[q]) ** 2 for axis in xyz) <= chord**2
            linked = pair_indices[is_near & (np.abs(t[p] - t[q]) <= span)]
            labels = _union_components(labels, u[linked], v[linked])
        pending_pairs.append((u, v))

    u, v = np.hstack(pending_pairs)
    is_pending = labels[u] != labels[v]
    unresolved = np.isin(cell, (u[is_pending], v[is_pending]))
    unresolved |= (
        (cube < _NEIGHBOUR_RADIUS_CELLS)
        | (cube >= TILE_CUBES - _NEIGHBOUR_RADIUS_CELLS)
    ).any(axis=0)
    # A tile may start in an earlier block and continue in a later one.
    for is_boundary in (is_tile_start, np.roll(is_tile_start, -1)):
        unresolved |= np.abs(t - t[is_boundary][is_tile_start.cumsum() - 1]) <= span
    return members[offsets[labels[cell]]], unresolved


def _iter_neighbour_pairs(keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of neighbouring cells, one direction at a time and nearest first."""
    offsets = range(-_NEIGHBOUR_RADIUS_CELLS, _NEIGHBOUR_RADIUS_CELLS + 1)
    forward_offsets = (
        offset for offset in product((0, 1), offsets, offsets) if offset >= (0, 0, 0)
    )
    for period, x, y in sorted(
        forward_offsets, key=lambda offset: np.dot(offset, offset)
    ):
        centre_keys = keys + ((period * TILE_CUBES + x) * TILE_CUBES + y) * TILE_CUBES
        starts = keys.searchsorted(
            np.maximum(centre_keys - _NEIGHBOUR_RADIUS_CELLS, keys + 1)
        )
        yield _expand_ranges(
            starts,
            keys.searchsorted(centre_keys + _NEIGHBOUR_RADIUS_CELLS, "right") - starts,
        )


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts + lengths - lengths.cumsum())[range_indices],
    )


def _union_components(labels: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Union cells ``u`` with ``v``, labelling each cell with its cluster's smallest cell index."""
    while (is_disjoint := labels[u] != labels[v]).any():
        u = labels[u[is_disjoint]]
        v = labels[v[is_disjoint]]
        np.minimum.at(labels, np.maximum(u, v), np.minimum(u, v))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
