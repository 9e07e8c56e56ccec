"""Containment, intersection and distance for shape pairs that bounding-box checks could not resolve.

Each function takes two columns of edges and, where needed, the bounding box within which those edges are complete.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tidemark.kernels.arrangement import is_inside, pieces, to_integer_segments
from tidemark.kernels.edges import (
    Edges,
    any_in_row,
    find_edge_intersections,
    expand_ranges,
    locate_points,
    read_edges,
)

_MAX_PAIRS_PER_CHUNK = 1 << 18


def within(inner_column: pa.Array, outer_column: pa.Array) -> pa.Array:
    """Return whether no point of the inner shape lies outside the outer shape and their interiors intersect."""
    n_rows = len(inner_column)
    inner = read_edges(inner_column)
    outer = read_edges(outer_column)
    location = locate_points(inner, outer)
    is_candidate = ~any_in_row(inner.row[location < 0], n_rows)
    is_within = is_candidate & any_in_row(inner.row[location > 0], n_rows)

    inner = inner.take(is_candidate[inner.row])
    outer = outer.take(is_candidate[outer.row])
    for row in np.union1d(
        find_edge_intersections(inner.with_length(), outer)[0].row,
        outer.row[locate_points(outer, inner) > 0],
    ):
        is_within[row] = _within_with_boundary_contact(
            inner_column[row].as_py(), outer_column[row].as_py(), is_within[row]
        )
    return pa.array(is_within)


def meets(a_column: pa.Array, b_column: pa.Array, box: pa.Array) -> pa.Array:
    """Return whether two shapes intersect, i.e. share at least one point."""
    return pa.array(_shapes_intersect(read_edges(a_column), read_edges(b_column), box))


def distance(
    a_column: pa.Array,
    b_column: pa.Array,
    box: pa.Array,
    x_scale: float,
    y_scale: float,
) -> pa.Array:
    """Return the minimum distance between two shapes: 0 if they intersect, infinity if either has no edges."""
    a, b = read_edges(a_column), read_edges(b_column)
    min_dist = np.where(_shapes_intersect(a, b, box), 0.0, np.inf)
    start, stop = (
        a.row.searchsorted(np.arange(len(box)), side) for side in ("left", "right")
    )
    b = b.take(((min_dist > 0) & (stop > start))[b.row])

    def point_edge_dist(points: Edges, edges: Edges) -> np.ndarray:
        px = (points.x1 - edges.x1) * x_scale
        py = (points.y1 - edges.y1) * y_scale
        dx = (edges.x2 - edges.x1) * x_scale
        dy = (edges.y2 - edges.y1) * y_scale
        t = np.clip((px * dx + py * dy) / np.maximum(dx * dx + dy * dy, 1e-300), 0, 1)
        return np.maximum(np.hypot(px - t * dx, py - t * dy), 1e-12)

    # Use one vertex of the first shape to prune edges that are too far from all of its vertices (triangle inequality).
    vertex_dist = point_edge_dist(a.take(start[b.row]), b)
    np.minimum.at(min_dist, b.row, vertex_dist)
    radius = np.zeros(len(box))
    np.maximum.at(radius, a.row, point_edge_dist(a, a.take(start[a.row]).corners()))
    b = b.take((vertex_dist <= (min_dist + radius)[b.row]) & (stop - start > 1)[b.row])

    chunk_ids = np.cumsum((stop - start)[b.row]) // _MAX_PAIRS_PER_CHUNK
    for chunk in np.split(
        np.arange(len(b.row)), np.flatnonzero(np.diff(chunk_ids)) + 1
    ):
        j, i = expand_ranges(start[b.row[chunk]], stop[b.row[chunk]])
        near_a, near_b = a.take(i), b.take(chunk[j])
        np.minimum.at(
            min_dist,
            near_a.row,
            np.minimum(
                point_edge_dist(near_a, near_b), point_edge_dist(near_b, near_a)
            ),
        )
    return pa.array(min_dist)


def _shapes_intersect(a: Edges, b: Edges, box: pa.Array) -> np.ndarray:
    west, south, east, north = (
        bound.to_numpy(zero_copy_only=False) for bound in box.flatten()
    )
    intersects = np.zeros(len(box), bool)
    for points, shape in ((a, b), (b, a)):
        row, x, y = points.row, points.x1, points.y1
        points = points.take(
            ~intersects[row]
            & (west[row] <= x)
            & (x <= east[row])
            & (south[row] <= y)
            & (y <= north[row])
        )
        shape = shape.take(any_in_row(points.row, len(box))[shape.row])
        intersects[points.row[locate_points(points, shape) >= 0]] = True
    a = a.take((~intersects & (west <= east))[a.row]).with_length()
    intersects[
        find_edge_intersections(a, b.take(any_in_row(a.row, len(box))[b.row]))[0].row
    ] = True
    return intersects


def _within_with_boundary_contact(
    inner: list[dict], outer: list[dict], has_vertex_inside: bool
) -> bool:
    """Test containment when the boundaries touch, by checking both sides of every noded segment of either shape."""
    segments, _ = to_integer_segments(
        ((shape, e["part"], e["ring"]), e["x1"], e["y1"], e["x2"], e["y2"])
        for shape, edges in enumerate((inner, outer))
        for e in edges
    )
    interiors_intersect = has_vertex_inside
    for _, _, source_rings, *sides in pieces(segments):
        in_inner, in_outer = (
            [is_inside(rings, shape) for rings in sides] for shape in (0, 1)
        )
        if all(shape == 0 for shape, _, _ in source_rings) and not any(in_outer):
            return False
        if any(inside and not covered for inside, covered in zip(in_inner, in_outer)):
            return False
        interiors_intersect |= any(in_inner)
    return interiors_intersect
