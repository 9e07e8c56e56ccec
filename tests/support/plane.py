"""Brute-force reference geometry using rational arithmetic. Shares no code or optimisations with the library."""

import math
from fractions import Fraction
from functools import cached_property
from itertools import combinations, pairwise

EAST, NORTH = 84_000, 111_000


def polygon(*rings) -> dict:
    return {
        "type": "Polygon",
        "coordinates": [[[list(map(float, p)) for p in ring] for ring in rings]],
    }


def multipolygon(*polygons: dict) -> dict:
    return {
        "type": "MultiPolygon",
        "coordinates": [rings for geom in polygons for rings in geom["coordinates"]],
    }


def rectangle(x, y, width, height=None) -> list:
    east, north = x + width, y + (height or width)
    return [(x, y), (east, y), (east, north), (x, north), (x, y)]


def cross_product(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def boxes_intersect(a, b, margin=0.0) -> bool:
    return (
        a[0] - margin <= b[2]
        and b[0] <= a[2] + margin
        and a[1] - margin <= b[3]
        and b[1] <= a[3] + margin
    )


def bounds(points) -> tuple:
    xs = [float(p[0]) for p in points]
    ys = [float(p[1]) for p in points]
    return min(xs), min(ys), max(xs), max(ys)


def signed_area(ring) -> Fraction:
    vertices = [tuple(map(Fraction, p)) for p in ring]
    return (
        sum(
            (cross_product(vertices[0], a, b) for a, b in pairwise(vertices)),
            Fraction(0),
        )
        / 2
    )


class Edge:
    def __init__(self, ring: tuple, a, b):
        self.ring, self.box = ring, bounds([a, b])
        self.a = tuple(map(Fraction, a))
        self.b = tuple(map(Fraction, b))

    def y_at(self, x: Fraction) -> Fraction:
        return self.a[1] + (self.b[1] - self.a[1]) * (x - self.a[0]) / (
            self.b[0] - self.a[0]
        )

    def straddles(self, other: "Edge"):
        return cross_product(other.a, other.b, self.a) * cross_product(
            other.a, other.b, self.b
        )

    def touches(self, other: "Edge") -> bool:
        return (
            boxes_intersect(self.box, other.box)
            and self.straddles(other) <= 0
            and other.straddles(self) <= 0
        )

    def crosses(self, other: "Edge") -> bool:
        return (
            boxes_intersect(self.box, other.box)
            and self.straddles(other) < 0
            and other.straddles(self) < 0
        )


class Shape:
    def __init__(self, geom: dict | None):
        self.polygons = geom["coordinates"] if geom else []
        self.points = [p for rings in self.polygons for ring in rings for p in ring]
        self.box = bounds(self.points) if self.points else None

    def __bool__(self) -> bool:
        return bool(self.points)

    @cached_property
    def sides(self) -> list[tuple]:
        return [
            ((part_index, ring_index), a, b)
            for part_index, rings in enumerate(self.polygons)
            for ring_index, ring in enumerate(rings)
            for a, b in pairwise(ring + ring[:1])
        ]

    @cached_property
    def edges(self) -> list[Edge]:
        return [Edge(*side) for side in self.sides]

    def place_of(self, point) -> str:
        """Classify a point as ``inside``, ``border`` or ``outside`` by casting a ray south."""
        point_edge = Edge((), point, point)
        enclosing_rings = set()
        for edge in (e for e in self.edges if e.box[0] <= point[0] <= e.box[2]):
            if edge.touches(point_edge):
                return "border"
            if point[0] < edge.box[2] and edge.y_at(point_edge.a[0]) < point_edge.a[1]:
                enclosing_rings ^= {edge.ring}
        return "inside" if _encloses(enclosing_rings) else "outside"

    def meets(self, other: "Shape") -> bool:
        if not (self and other and boxes_intersect(self.box, other.box)):
            return False
        self_edges, other_edges = (
            [e for e in a.edges if boxes_intersect(e.box, b.box)]
            for a, b in ((self, other), (other, self))
        )
        return any(a.touches(b) for a in self_edges for b in other_edges) or any(
            b.place_of(ring[0]) == "inside"
            for a, b in ((self, other), (other, self))
            for rings in a.polygons
            for ring in rings
            if ring
        )

    def is_within(self, other: "Shape") -> bool:
        if not (
            self
            and other
            and bounds(self.points + [other.box[:2], other.box[2:]]) == other.box
        ):
            return False
        return other.place_of(
            self.points[0]
        ) != "outside" and 0 < self.area == intersection_area([self], [other])

    @cached_property
    def area(self) -> Fraction:
        return intersection_area([self]) if self else Fraction(0)

    def metres_to(self, other: "Shape") -> float:
        if self.meets(other):
            return 0.0
        return min(
            metres_to_segment(p, a, b)
            for s, t in ((self, other), (other, self))
            for p in s.points
            for _, a, b in t.sides
        )


def point(lon: float, lat: float) -> Shape:
    return Shape(polygon([(lon, lat)]))


def metres_to_segment(p, a, b) -> float:
    px = (p[0] - a[0]) * EAST
    py = (p[1] - a[1]) * NORTH
    bx = (b[0] - a[0]) * EAST
    by = (b[1] - a[1]) * NORTH
    if 0 < px * bx + py * by < bx * bx + by * by:
        return abs(px * by - py * bx) / math.hypot(bx, by)
    return min(math.hypot(px, py), math.hypot(px - bx, py - by))


def intersection_area(*layers: list[Shape]) -> Fraction:
    """Return the area in square degrees covered by at least one shape in every layer, summed over vertical slabs."""
    bbox = bounds([p for shape in layers[0] for p in shape.points])
    edges = [
        ((layer_index, shape_index), edge)
        for layer_index, shapes in enumerate(layers)
        for shape_index, shape in enumerate(shapes)
        for edge in shape.edges
        if max(edge.box[0], bbox[0]) < min(edge.box[2], bbox[2])
        and edge.box[1] <= bbox[3]
    ]
    candidate_edges = [edge for _, edge in edges if boxes_intersect(edge.box, bbox)]
    slab_boundaries = {Fraction(bbox[0]), Fraction(bbox[2])} | {
        p[0] for _, edge in edges for p in (edge.a, edge.b)
    }
    for e, f in combinations(candidate_edges, 2):
        if e.crosses(f):
            cross_a = cross_product(f.a, f.b, e.a)
            cross_b = cross_product(f.a, f.b, e.b)
            slab_boundaries.add(
                e.a[0] + (e.b[0] - e.a[0]) * cross_a / (cross_a - cross_b)
            )

    total = Fraction(0)
    for west, east in pairwise(
        sorted(x for x in slab_boundaries if bbox[0] <= x <= bbox[2])
    ):
        x, enclosing_rings = (west + east) / 2, {}
        approx_x = float(x)
        active_edges = (
            (shape_id, e)
            for shape_id, e in edges
            if e.box[0] <= approx_x <= e.box[2] and e.box[0] <= x < e.box[2]
        )
        crossings = sorted(
            (e.y_at(x), shape_id, e.ring) for shape_id, e in active_edges
        )
        for (south, shape_id, ring), (north, _, _) in pairwise(crossings):
            enclosing_rings[shape_id] = enclosing_rings.get(shape_id, set()) ^ {ring}
            if len(
                {
                    layer_index
                    for (layer_index, _), rings in enclosing_rings.items()
                    if _encloses(rings)
                }
            ) == len(layers):
                total += (east - west) * (north - south)
    return total


def to_square_metres(area: Fraction) -> float:
    return float(area * EAST * NORTH)


def _encloses(rings: set) -> bool:
    return any(
        all(ring_index == 0 for other_part, ring_index in rings if other_part == part)
        for part, _ in rings
    )
