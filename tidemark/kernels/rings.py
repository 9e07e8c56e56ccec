"""Validate polygon rings and repair the individual shapes whose rings are invalid."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tidemark.kernels.arrangement import (
    is_inside,
    pieces,
    find_enclosing_rings,
    to_integer_segments,
    orient2d,
)
from tidemark.kernels.edges import (
    Edges,
    any_in_row,
    find_edge_intersections,
    read_edges,
)

# Stop repairing a shape that still gains vertices after this many rebuilds.
MAX_REBUILDS = 20


def inspect(column: pa.Array) -> pa.Array:
    """Given one ring's edges per row, return whether it crosses itself, whether it is simple, and its orientation."""
    n_rows = len(column)
    edges = read_edges(column).with_length()
    intersecting, _, is_crossing = find_edge_intersections(edges, edges)
    orientation = ring_orientations(edges, n_rows)
    # In a simple ring, each edge intersects only itself and its two neighbours.
    is_simple = np.bincount(intersecting.row, minlength=n_rows) == 3 * np.bincount(
        edges.row, minlength=n_rows
    )
    fields = [
        any_in_row(intersecting.row[is_crossing], n_rows),
        is_simple & (orientation != 0),
        orientation,
    ]
    return pa.StructArray.from_arrays(
        fields, ["crosses_itself", "is_simple", "direction"]
    )


def ring_orientations(edges: Edges, n_rows: int) -> np.ndarray:
    """Return the exact sign of the area of each row's ring, where 1 means counter-clockwise."""
    n_edges = np.bincount(edges.row, minlength=n_rows)
    starts = np.cumsum(n_edges) - n_edges
    x = edges.x1[starts[edges.row]]
    y = edges.y1[starts[edges.row]]
    det_left = (edges.x1 - x) * (edges.y2 - y)
    det_right = (edges.x2 - x) * (edges.y1 - y)
    area = np.bincount(edges.row, det_left - det_right, n_rows)
    error_bound = (
        np.bincount(edges.row, np.abs(det_left) + np.abs(det_right), n_rows)
        * (n_edges + 4)
        * 2.3e-16
    )
    for row in np.flatnonzero(np.abs(area) < error_bound):
        coords = (
            map(Fraction, values[starts[row] : starts[row] + n_edges[row]])
            for values in edges[-4:]
        )
        area[row] = sum(x1 * y2 - x2 * y1 for x1, y1, x2, y2 in zip(*coords))
    return (area > 0).astype(np.int32) - (area < 0)


def rebuild_valid_polygons(polygons: list) -> list:
    """Return valid polygons covering the same region: simple rings, counter-clockwise shells and clockwise holes."""
    segments, scale = to_integer_segments(
        ((0, part, ring_idx), *a[:2], *b[:2])
        for part, rings in enumerate(polygons)
        for ring_idx, ring in enumerate(rings)
        for a, b in pairwise(ring + ring[:1])
    )
    labelled = (
        (p, q, is_inside(left, 0), is_inside(right, 0))
        for p, q, _, left, right in pieces(segments)
    )
    return polygonize(
        [(p, q) if left else (q, p) for p, q, left, right in labelled if left != right],
        scale,
    )


def polygonize(boundary: list[tuple], scale: int) -> list:
    """Build polygons from (start, end) segments with the interior on their left, dividing coordinates by ``scale``."""
    adjacency = defaultdict(list)
    for start, end in boundary:
        adjacency[start].append(end)
    rings = sorted(
        (sum(orient2d(ring[0], a, b) for a, b in pairwise(ring)), ring)
        for ring in _trace_rings(adjacency)
    )
    parts = [[ring] for area, ring in rings if area > 0]
    for hole in (ring for area, ring in rings if area < 0):
        enclosing = (
            part
            for part in parts
            if find_enclosing_rings(
                *hole[:2], ((a, b, 0) for a, b in pairwise(part[0]))
            )
        )
        next(enclosing).append(hole)

    def normalize_ring(ring: list) -> list:
        coords = [[float(x / scale), float(y / scale)] for x, y in ring[:-1]]
        start = coords.index(min(coords))
        return coords[start:] + coords[: start + 1]

    return sorted(
        [normalize_ring(shell), *sorted(map(normalize_ring, holes))]
        for shell, *holes in parts
    )


def rebuild_all(column: pa.Array) -> pa.Array:
    """Apply :func:`rebuild_valid_polygons` to each row until no new vertices appear.

    Rounding a new vertex can make edges touch, so a shape that gains one is rebuilt again. A shape that does not
    converge is left with no polygons, like a zero-area shape, and is therefore rejected.
    """

    def get_vertices(polygons: list) -> set:
        return {
            tuple(position[:2])
            for rings in polygons
            for ring in rings
            for position in ring
        }

    def rebuild_until_stable(polygons: list) -> list:
        for _ in range(MAX_REBUILDS):
            previous = polygons
            polygons = rebuild_valid_polygons(polygons)
            if get_vertices(polygons) <= get_vertices(previous):
                return polygons
        return []

    return pa.array(
        [
            polygons and rebuild_until_stable(polygons)
            for polygons in column.to_pylist()
        ],
        column.type,
    )


def _trace_rings(adjacency: dict) -> list[list]:
    """Trace closed rings along directed edges with the interior on their left, always taking the leftmost turn."""

    def pseudo_angle(previous: tuple, current: tuple, candidate: tuple) -> Fraction:
        cross = orient2d(previous, current, candidate)
        dot = (current[0] - previous[0]) * (candidate[0] - current[0]) + (
            current[1] - previous[1]
        ) * (candidate[1] - current[1])
        return (1 - Fraction(dot) / (abs(dot) + abs(cross))) * (1 if cross > 0 else -1)

    rings = []
    unvisited = {(start, end) for start, ends in adjacency.items() for end in ends}
    for edge in sorted(unvisited):
        path = [edge[0]]
        while edge in unvisited:
            unvisited.remove(edge)
            previous, current = edge
            if current in path:
                rings.append(path[path.index(current) :] + [current])
                del path[path.index(current) :]
            path.append(current)
            targets = adjacency[current]
            edge = current, (
                targets[0]
                if len(targets) == 1
                else max(targets, key=lambda v: pseudo_angle(previous, current, v))
            )
    return rings
