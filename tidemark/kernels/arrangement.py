"""Split small sets of edges at their intersections, using rational arithmetic for cases sensitive to rounding."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from fractions import Fraction
from itertools import pairwise

# A segment is (start, end, ring), a point is (x, y), and a ring id is (shape, part, number). Ring 0 is the exterior.


def to_integer_segments(edges: Iterable[tuple]) -> tuple[list[tuple], int]:
    """Scale ``(ring, x1, y1, x2, y2)`` edges to segments with integer coordinates. Also returns the scale factor."""
    ratios = [
        (ring, [value.as_integer_ratio() for value in coords])
        for ring, *coords in edges
    ]
    scale = max((denom for _, coords in ratios for _, denom in coords), default=1)
    scaled = (
        (ring, *(numer * (scale // denom) for numer, denom in coords))
        for ring, coords in ratios
    )
    return [
        ((x1, y1), (x2, y2), ring)
        for ring, x1, y1, x2, y2 in scaled
        if (x1, y1) != (x2, y2)
    ], scale


def orient2d(a: tuple, b: tuple, c: tuple):
    """Return the orientation determinant, which is positive if ``c`` is left of the line from ``a`` to ``b``."""
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def find_enclosing_rings(p: tuple, q: tuple, segments: Iterable[tuple]) -> set:
    """Return the rings enclosing a point just west of the ``p``-``q`` midpoint (north, for a horizontal segment)."""
    twice_y, rings = p[1] + q[1], set()
    for a, b, ring in segments:
        if (2 * a[1] <= twice_y) != (2 * b[1] <= twice_y) and (
            orient2d(a, b, p) + orient2d(a, b, q)
        ) * (b[1] - a[1]) < 0:
            rings ^= {ring}
    return rings


def is_inside(rings: set, shape: int) -> bool:
    """Return whether a point enclosed by ``rings`` is in the shape: within a part's exterior but none of its holes."""
    excluded_parts = {
        part for ring_shape, part, ring_no in rings if ring_shape == shape and ring_no
    }
    return any(
        ring_shape == shape and part not in excluded_parts
        for ring_shape, part, _ in rings
    )


def pieces(segments: list[tuple]) -> Iterator[tuple]:
    """Split segments at their intersections.

    Yields each distinct subsegment as (start, end, rings along it, rings to its left, rings to its right).
    """
    segments = sorted((*sorted((a, b)), ring) for a, b, ring in segments)
    split_points = [{a, b} for a, b, _ in segments]
    for i, (a, b, _) in enumerate(segments):
        for j in range(i + 1, len(segments)):
            c, d, _ = segments[j]
            if c > b:
                break
            intersections = _intersection_points(a, b, c, d)
            split_points[i].update(intersections)
            split_points[j].update(intersections)

    rings_by_subsegment = defaultdict(list)
    for (_, _, ring), points in zip(segments, split_points):
        for subsegment in pairwise(sorted(points)):
            rings_by_subsegment[subsegment].append(ring)
    for (p, q), rings in rings_by_subsegment.items():
        near_rings = find_enclosing_rings(p, q, segments)
        far_rings = near_rings ^ {ring for ring in rings if rings.count(ring) % 2}
        yield (
            (p, q, rings, near_rings, far_rings)
            if q[1] >= p[1]
            else (p, q, rings, far_rings, near_rings)
        )


def _intersection_points(a: tuple, b: tuple, c: tuple, d: tuple) -> list[tuple]:
    orient_c = orient2d(a, b, c)
    orient_d = orient2d(a, b, d)
    if orient_c * orient_d > 0:
        return []
    orient_a = orient2d(c, d, a)
    orient_b = orient2d(c, d, b)
    if orient_c * orient_d < 0 and orient_a * orient_b < 0:
        t = Fraction(orient_a, orient_a - orient_b)
        return [(a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))]
    endpoints = ((a, orient_a), (b, orient_b), (c, orient_c), (d, orient_d))
    return [
        point
        for point, orientation in endpoints
        if orientation == 0 and max(a, c) <= point <= min(b, d)
    ]
