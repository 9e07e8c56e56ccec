"""Vectorized polygon repair and simplification for Arrow batches, using flat coordinate arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemark.kernels.edges import (
    Edges,
    any_in_row,
    find_edge_intersections,
    expand_ranges,
    find_latitude_overlaps,
    run_starts,
    side_of,
)
from tidemark.kernels.rings import ring_orientations, rebuild_all


class Positions(NamedTuple):
    """The flattened positions of a batch, with their list lengths: parts per row, rings per part, positions per ring."""

    n_parts: np.ndarray
    n_rings: np.ndarray
    n_positions: np.ndarray
    values: pa.Array
    x: np.ndarray
    y: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Positions:
        sizes = []
        for _ in range(3):
            sizes.append(column.value_lengths().fill_null(0).to_numpy())
            column = column.flatten()
        n_dims = column.value_lengths().fill_null(0).to_numpy()
        coords = np.append(column.flatten().to_numpy(zero_copy_only=False), np.nan)
        x, y = (
            coords[np.where(n_dims > axis, _start_offsets(n_dims) + axis, -1)]
            for axis in (0, 1)
        )
        return cls(*sizes, column, x, y)

    def nested(
        self, values: pa.Array, ring_sizes: np.ndarray, is_null: pa.Array
    ) -> pa.Array:
        """Nest flat ``values`` into rings of ``ring_sizes``, then into the parts and rows of this batch."""
        for sizes, mask in (
            (ring_sizes, None),
            (self.n_rings, None),
            (self.n_parts, is_null),
        ):
            values = pa.ListArray.from_arrays(
                np.append(0, sizes.cumsum()).astype(np.int32), values, mask=mask
            )
        return values


def repair(column: pa.Array) -> pa.Array:
    """Make polygons valid. Coordinates must be finite.

    Shapes that are already valid only have repeated vertices removed and their rings closed and oriented.
    """
    shapes = Positions.of(column)
    part_of_ring, index_in_part = expand_ranges(
        np.zeros_like(shapes.n_rings), shapes.n_rings
    )
    row_of_ring = _parent_indices(shapes.n_parts)[part_of_ring]
    is_hole = index_in_part > 0
    ring, index_in_ring = expand_ranges(
        np.zeros_like(shapes.n_positions), shapes.n_positions
    )
    next_idx = (
        np.arange(len(ring))
        - index_in_ring
        + (index_in_ring + 1) % shapes.n_positions[ring]
    )
    x, y = shapes.x, shapes.y
    vertices = np.flatnonzero((x != x[next_idx]) | (y != y[next_idx]))
    edges = Edges(
        row_of_ring[ring],
        part_of_ring[ring],
        ring,
        is_hole[ring],
        x,
        y,
        x[next_idx],
        y[next_idx],
    )
    edges = edges.take(vertices)

    orientation = ring_orientations(edges._replace(row=edges.ring), len(is_hole))
    # In a valid shape, each edge intersects only itself and its two neighbours.
    n_edges = np.bincount(edges.row, minlength=len(column))
    n_intersections = np.bincount(
        find_edge_intersections(edges, edges)[0].row, minlength=len(column)
    )
    is_invalid_ring = (orientation == 0) | _has_invalid_nesting(
        edges, part_of_ring, is_hole
    )
    is_invalid = (n_intersections != 3 * n_edges) | any_in_row(
        row_of_ring[is_invalid_ring], len(column)
    )
    is_invalid |= any_in_row(
        _parent_indices(shapes.n_parts)[shapes.n_rings == 0], len(column)
    )

    n_vertices = np.bincount(edges.ring, minlength=len(is_hole))
    closed_sizes = n_vertices + (n_vertices > 0)
    ring, index_in_ring = expand_ranges(np.zeros_like(closed_sizes), closed_sizes)
    step = np.where((orientation > 0) == is_hole, -1, 1)
    vertex_order = vertices[
        _start_offsets(n_vertices)[ring] + step[ring] * index_in_ring % n_vertices[ring]
    ]
    normalized = shapes.nested(
        shapes.values.take(vertex_order), closed_sizes, column.is_null()
    ).cast(column.type)
    if not is_invalid.any():
        return normalized
    result_idx = np.where(
        is_invalid, len(column) + is_invalid.cumsum() - 1, np.arange(len(column))
    )
    return pa.concat_arrays([normalized, rebuild_all(column.filter(is_invalid))]).take(
        result_idx
    )


def simplify_rings(
    column: pa.Array,
    x_scale: float,
    y_scale: float,
    tolerance: float,
    min_positions: int = 4,
) -> pa.Array:
    """Return the indices to keep in each ring, dropping positions until no more can be removed within ``tolerance``.

    ``x_scale`` and ``y_scale`` are the lengths of one degree of longitude and latitude. A pass never drops two adjacent
    positions, so the chords spanning dropped positions grow by doubling and the cost stays near O(n log n).
    """
    shapes = Positions.of(column)
    ring, index_in_ring = expand_ranges(
        np.zeros_like(shapes.n_positions), shapes.n_positions
    )
    origin = np.arange(len(ring)) - index_in_ring
    points = (shapes.x - shapes.x[origin]) * x_scale + 1j * (
        shapes.y - shapes.y[origin]
    ) * y_scale
    is_inner = (index_in_ring > 0) & (index_in_ring < shapes.n_positions[ring] - 1)
    retained = np.arange(len(ring))
    n_retained = shapes.n_positions.copy()
    is_pending = is_inner.copy()
    while len(
        pending := np.flatnonzero(
            is_pending[retained] & (n_retained[ring[retained]] > min_positions)
        )
    ):
        candidates = pending[
            _ranks_within_group(pending - np.arange(len(pending))) % 2 == 0
        ]
        is_pending[retained[candidates]] = False
        removable = candidates[
            _chord_within_tolerance(
                points, retained[candidates - 1], retained[candidates + 1], tolerance
            )
        ]
        dropped = removable[
            _ranks_within_group(ring[retained[removable]])
            < n_retained[ring[retained[removable]]] - min_positions
        ]
        neighbours = retained[np.append(dropped - 1, dropped + 1)]
        is_pending[neighbours] = is_inner[neighbours]
        np.subtract.at(n_retained, ring[retained[dropped]], 1)
        retained = np.delete(retained, dropped)
    return shapes.nested(
        pa.array(index_in_ring[retained], pa.int32()), n_retained, column.is_null()
    )


def _chord_within_tolerance(
    points: np.ndarray, first: np.ndarray, last: np.ndarray, tolerance: float
) -> np.ndarray:
    chord_idx, point_idx = expand_ranges(first + 1, last)
    offset = points[point_idx] - points[first][chord_idx]
    chord = (points[last] - points[first])[chord_idx]
    t = np.divide(offset, chord, out=np.zeros_like(offset), where=chord != 0).real.clip(
        0, 1
    )
    return ~any_in_row(
        chord_idx[~(np.abs(offset - t * chord) <= tolerance)], len(first)
    )


def _has_invalid_nesting(
    edges: Edges, part_of_ring: np.ndarray, is_hole: np.ndarray
) -> np.ndarray:
    """Flag holes that are not directly inside their own exterior ring, and rings in another part's interior.

    Assumes that the rings do not intersect.
    """
    n_rings = len(is_hole)
    probes = edges.take(np.flatnonzero(run_starts(edges.ring))).corners()
    probe_idx, edge_idx = find_latitude_overlaps(probes, edges)
    probes = probes.take(probe_idx)
    candidates = edges.take(edge_idx)
    is_west = (
        side_of(candidates, probes.x1, probes.y1) * (candidates.y2 - candidates.y1) < 0
    )
    crosses = (
        is_west
        & ((candidates.y1 <= probes.y1) != (candidates.y2 <= probes.y1))
        & (probes.ring != candidates.ring)
    )
    pairs, n_crossings = np.unique(
        (probes.ring * n_rings + candidates.ring)[crosses], return_counts=True
    )
    inner, outer = np.divmod(pairs[n_crossings % 2 == 1], n_rings)

    def compute_depth(mask: np.ndarray) -> np.ndarray:
        return np.bincount(inner[mask], np.where(is_hole[outer[mask]], -1, 1), n_rings)

    is_same_part = part_of_ring[inner] == part_of_ring[outer]
    return (compute_depth(is_same_part) != is_hole) | (
        compute_depth(~is_same_part) != 0
    )


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes


def _parent_indices(sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(sizes)), sizes)


def _ranks_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each entry within its run of equal keys."""
    return np.arange(len(sorted_keys)) - sorted_keys.searchsorted(sorted_keys)
