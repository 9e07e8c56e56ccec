"""Flat-array representation of the edges in an Arrow batch, with exact geometric predicates."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class Edges(NamedTuple):
    """Edges with their source ``row`` in the batch. ``part`` and ``ring`` ids are unique across the batch."""

    row: np.ndarray
    part: np.ndarray
    ring: np.ndarray
    is_hole: np.ndarray
    x1: np.ndarray
    y1: np.ndarray
    x2: np.ndarray
    y2: np.ndarray

    def take(self, index: np.ndarray) -> Edges:
        return self._make(column[index] for column in self)

    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum latitude of each edge, as :func:`sort_key` values."""
        return sort_key(self.row, np.minimum(self.y1, self.y2)), sort_key(
            self.row, np.maximum(self.y1, self.y2)
        )

    def with_length(self) -> Edges:
        return self.take((self.x1 != self.x2) | (self.y1 != self.y2))

    def corners(self) -> Edges:
        """Collapse each edge to its start vertex."""
        return self._replace(x2=self.x1, y2=self.y1)


def read_edges(column: pa.Array) -> Edges:
    """Flatten a column in which each row holds the edges of one shape or of a list of shapes."""
    row = np.arange(len(column))
    while not pa.types.is_struct(column.type):
        shape = np.repeat(
            np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy()
        )
        row, column = row[shape], column.flatten()
    part, ring, *coords = (
        field.to_numpy(zero_copy_only=False) for field in column.flatten()
    )
    edges = Edges(
        row,
        np.cumsum(run_starts(shape, part)),
        np.cumsum(run_starts(shape, part, ring)),
        ring > 0,
        *coords,
    )
    is_finite = np.isfinite(sum(coords))
    return edges if is_finite.all() else edges.take(is_finite)


def sort_key(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Encode ``(row, value)`` sort keys as complex numbers, which NumPy orders lexicographically."""
    return row + 1j * value


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first entry and every entry where any column differs from its previous value."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every ``(i, j)`` with ``start[i] <= j < stop[i]``."""
    lengths = stop - start
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return range_idx, np.arange(len(range_idx)) + (stop - np.cumsum(lengths))[range_idx]


def find_latitude_overlaps(a: Edges, b: Edges) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs of same-row edges whose latitude ranges overlap. Sorting avoids an all-pairs comparison."""
    (a_low, a_high), (b_low, b_high) = a.spans(), b.spans()
    a_order = np.argsort(a_low, kind="stable")
    b_order = np.argsort(b_low, kind="stable")
    a_sorted = a_low[a_order]
    b_sorted = b_low[b_order]
    lower_a, upper_b = expand_ranges(
        b_sorted.searchsorted(a_low), b_sorted.searchsorted(a_high, "right")
    )
    lower_b, upper_a = expand_ranges(
        a_sorted.searchsorted(b_low, "right"), a_sorted.searchsorted(b_high, "right")
    )
    return np.r_[lower_a, a_order[upper_a]], np.r_[b_order[upper_b], lower_b]


def side_of(edges: Edges, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the exact orientation of each point relative to its edge: 1 if left, -1 if right, 0 if collinear.

    The few determinants within rounding error of zero (Shewchuk 1997) are recomputed in rational arithmetic.
    """
    det_left = (edges.x2 - edges.x1) * (y - edges.y1)
    det_right = (edges.y2 - edges.y1) * (x - edges.x1)
    side = np.sign(det_left - det_right)
    is_uncertain = np.abs(det_left - det_right) < 4e-16 * (
        np.abs(det_left) + np.abs(det_right)
    )
    for i in np.flatnonzero(is_uncertain & ((x != edges.x2) | (y != edges.y2))):
        x1, y1, x2, y2, px, py = (Fraction(column[i]) for column in (*edges[-4:], x, y))
        exact_det = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
        side[i] = (exact_det > 0) - (exact_det < 0)
    return side


def find_edge_intersections(a: Edges, b: Edges) -> tuple[Edges, Edges, np.ndarray]:
    """Return intersecting pairs of same-row edges, and whether each is a proper crossing (not at an endpoint)."""
    i, j = find_latitude_overlaps(a, b)
    boxes_overlap = (np.minimum(a.x1, a.x2)[i] <= np.maximum(b.x1, b.x2)[j]) & (
        np.minimum(b.x1, b.x2)[j] <= np.maximum(a.x1, a.x2)[i]
    )
    a = a.take(i[boxes_overlap])
    b = b.take(j[boxes_overlap])
    max_side_product = np.maximum(
        side_of(a, b.x1, b.y1) * side_of(a, b.x2, b.y2),
        side_of(b, a.x1, a.y1) * side_of(b, a.x2, a.y2),
    )
    intersects = max_side_product <= 0
    return a.take(intersects), b.take(intersects), max_side_product[intersects] < 0


def locate_points(points: Edges, shape: Edges) -> np.ndarray:
    """Test each start vertex in ``points`` against its row's shape: 1 inside, 0 on the boundary, -1 outside."""
    point_idx, edge_idx = find_latitude_overlaps(points.corners(), shape)
    x = points.x1[point_idx]
    y = points.y1[point_idx]
    candidates = shape.take(edge_idx)
    side = side_of(candidates, x, y)
    crossings = np.flatnonzero(
        ((candidates.y1 <= y) != (candidates.y2 <= y))
        & (side * (candidates.y2 - candidates.y1) < 0)
    )

    stride = len(shape.row) + 1
    _, first, n_crossings = np.unique(
        point_idx[crossings] * stride + candidates.ring[crossings],
        return_index=True,
        return_counts=True,
    )
    enclosing = crossings[first[n_crossings % 2 == 1]]
    _, first, n_rings = np.unique(
        point_idx[enclosing] * stride + candidates.part[enclosing],
        return_index=True,
        return_counts=True,
    )
    sole_enclosing = enclosing[first[n_rings == 1]]

    location = np.full(len(points.row), -1)
    location[point_idx[sole_enclosing[~candidates.is_hole[sole_enclosing]]]] = 1
    location[
        point_idx[(side == 0) & ((candidates.x1 - x) * (candidates.x2 - x) <= 0)]
    ] = 0
    return location


def any_in_row(rows: np.ndarray, n_rows: int) -> np.ndarray:
    return np.bincount(rows, minlength=n_rows) > 0
