"""Compute areas of overlapping shapes by decomposing them into horizontal slabs in which no edges end or cross.

Edges keep their west-to-east order within a slab, so the region between adjacent edges is a trapezoid entirely inside
or outside each shape. Rounding errors only affect slivers, and shared or duplicate edges need no special handling.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidemark.kernels.edges import (
    Edges,
    expand_ranges,
    read_edges,
    run_starts,
    sort_key,
)


def common_area(*layers: pa.Array) -> pa.Array:
    """Return the intersection area of all layers per row. A layer with several shapes is treated as their union."""
    layer_edges = [read_edges(layer) for layer in layers]
    layer_ids = np.repeat(
        np.arange(len(layer_edges)), [len(layer.row) for layer in layer_edges]
    )
    edges = Edges._make(map(np.concatenate, zip(*layer_edges)))
    bounds, slab_ids, edge_ids, x = _split_into_slabs(edges)

    is_covered = np.ones(len(slab_ids), bool)
    for layer_id in range(len(layer_edges)):
        in_layer = layer_ids[edge_ids] == layer_id
        deltas = np.zeros(len(slab_ids), int)
        deltas[in_layer] = _polygon_depth_deltas(
            slab_ids[in_layer], edges.take(edge_ids[in_layer])
        )
        is_covered &= _segmented_cumsum(deltas, run_starts(slab_ids)) > 0
    left_idx = np.flatnonzero(is_covered[:-1] & (slab_ids[1:] == slab_ids[:-1]))
    bottom = bounds[slab_ids[left_idx]]
    top = bounds[slab_ids[left_idx] + 1]
    areas = (x[left_idx + 1] - x[left_idx]) * (top - bottom).imag
    return pa.array(
        np.bincount(bottom.real.astype(int), areas, len(layers[0])), pa.float64()
    )


def dissolve(shapes: pa.Array) -> pa.Array:
    """Return the boundary of the union of each row's shapes as a single ring's edges, omitting horizontal edges."""
    edges = read_edges(shapes)
    bounds, slab_ids, edge_ids, _ = _split_into_slabs(edges)
    deltas = _polygon_depth_deltas(slab_ids, edges.take(edge_ids))
    depth = _segmented_cumsum(deltas, run_starts(slab_ids))
    boundary = np.flatnonzero((depth > 0) != (depth - deltas > 0))
    boundary = boundary[np.argsort(edge_ids[boundary], kind="stable")]

    is_start = run_starts(
        edge_ids[boundary], slab_ids[boundary] - np.arange(len(boundary))
    )
    union_edges = edges.take(edge_ids[boundary[is_start]])
    bottom = bounds[slab_ids[boundary[is_start]]].imag
    top = bounds[slab_ids[boundary[np.roll(is_start, -1)]] + 1].imag
    zeros = np.zeros(len(bottom), np.int32)
    columns = {
        "part": zeros,
        "ring": zeros,
        "x1": _x_at(union_edges, bottom),
        "y1": bottom,
        "x2": _x_at(union_edges, top),
        "y2": top,
    }
    offsets = union_edges.row.searchsorted(np.arange(len(shapes) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(columns.values()), list(columns))
    )


def _split_into_slabs(edges: Edges) -> tuple[np.ndarray, ...]:
    """Return the slab bounds, plus the slab, edge and midpoint longitude of each edge-slab crossing, west to east."""
    low, high = edges.spans()
    bounds = np.sort(np.r_[low, high, _crossings(edges, low, high)], kind="stable")
    bounds = bounds[run_starts(bounds)]
    edge_ids, slab_ids = expand_ranges(
        bounds.searchsorted(low), bounds.searchsorted(high)
    )
    x = _x_at(edges.take(edge_ids), (bounds[slab_ids] + bounds[slab_ids + 1]).imag / 2)
    order = np.lexsort((x, slab_ids))
    return bounds, slab_ids[order], edge_ids[order], x[order]


def _crossings(edges: Edges, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    order = np.flatnonzero(low != high)
    order = order[np.argsort(low[order], kind="stable")]
    i, j = (
        order[k]
        for k in expand_ranges(
            np.arange(len(order)) + 1, low[order].searchsorted(high[order])
        )
    )
    a, b = edges.take(i), edges.take(j)
    bottom = low.imag[j]
    top = np.minimum(high.imag[i], high.imag[j])
    dx_bottom = _x_at(a, bottom) - _x_at(b, bottom)
    dx_top = _x_at(a, top) - _x_at(b, top)
    crosses = dx_bottom * dx_top < 0
    return sort_key(
        a.row[crosses],
        bottom[crosses]
        + (top - bottom)[crosses] * dx_bottom[crosses] / (dx_bottom - dx_top)[crosses],
    )


def _polygon_depth_deltas(slab_ids: np.ndarray, edges: Edges) -> np.ndarray:
    """For sorted edge-slab crossings, return 1 where an eastward sweep enters a polygon, -1 where it exits, else 0."""
    by_ring = np.argsort(edges.ring, kind="stable")
    enters_ring = np.empty(len(slab_ids), bool)
    enters_ring[by_ring] = (
        _segmented_cumsum(
            np.ones(len(slab_ids), int),
            run_starts(edges.ring[by_ring], slab_ids[by_ring]),
        )
        % 2
        == 1
    )

    by_part = np.argsort(edges.part, kind="stable")
    ring_deltas = np.where(enters_ring != edges.is_hole, 1, -1)[by_part]
    part_depth = _segmented_cumsum(
        ring_deltas, run_starts(edges.part[by_part], slab_ids[by_part])
    )
    deltas = np.empty(len(slab_ids), int)
    deltas[by_part] = (part_depth == 1).astype(int) - (part_depth - ring_deltas == 1)
    return deltas


def _segmented_cumsum(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return a cumulative sum that resets wherever ``is_start`` is true."""
    total = np.cumsum(values)
    return total - (total - values)[is_start][np.cumsum(is_start) - 1]


def _x_at(edges: Edges, y: np.ndarray) -> np.ndarray:
    return edges.x1 + (edges.x2 - edges.x1) * (y - edges.y1) / (edges.y2 - edges.y1)
