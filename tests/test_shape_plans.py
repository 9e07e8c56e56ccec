"""Test the geometry audit, repair, measurement and simplification plans against brute-force results."""

import math
from collections import Counter
from itertools import combinations, pairwise

from tests.support.compare import assert_rows_equal, rows_of
from tests.support.plane import (
    Shape,
    bounds,
    intersection_area,
    metres_to_segment,
    point,
    polygon,
    signed_area,
    to_square_metres,
)
from tests.support.storm import PLACEHOLDER_BIN, group_by_key, in_region
from tidemark.plans import geocoding, layers


def get_keyed_layer_rows(storm) -> list[tuple]:
    return [
        *(("building_footprints", f.footprint_id, f) for f in storm.footprints),
        *(("community_districts", d.district_id, d) for d in storm.districts),
        *(("flood_extents", e.extent_id, e) for e in storm.extents),
    ]


def state_plane(lon: float, lat: float) -> tuple[float, float]:
    """Project to State Plane feet with the textbook Lambert conformal conic formulas (m, t, n and F)."""
    e = math.sqrt(1 - (1 - 1 / 298.257222101) ** 2)

    def m(degrees: float) -> float:
        return math.cos(math.radians(degrees)) / math.sqrt(
            1 - (e * math.sin(math.radians(degrees))) ** 2
        )

    def t(degrees: float) -> float:
        e_sin_lat = e * math.sin(math.radians(degrees))
        return math.tan(math.radians(45 - degrees / 2)) / (
            (1 - e_sin_lat) / (1 + e_sin_lat)
        ) ** (e / 2)

    lat_1, lat_2 = 41 + 2 / 60, 40 + 40 / 60
    n = math.log(m(lat_1) / m(lat_2)) / math.log(t(lat_1) / t(lat_2))
    radius, origin_radius = (
        6378137 * m(lat_1) / n * (t(degrees) / t(lat_1)) ** n
        for degrees in (lat, 40 + 10 / 60)
    )
    angle = n * math.radians(lon + 74)
    return (300000 + radius * math.sin(angle)) * 3937 / 1200, (
        origin_radius - radius * math.cos(angle)
    ) * 3937 / 1200


def test_audit_counts_geometry_issues(spark, storm):
    def find_ring_issues(ring: list, is_hole: bool) -> list[str]:
        checks = {
            "open_ring": len(ring) < 4 or ring[0] != ring[-1],
            "repeated_position": any(a == b for a, b in pairwise(ring)),
            "self_crossing": any(
                a.crosses(b) for a, b in combinations(Shape(polygon(ring)).edges, 2)
            ),
            "wrong_direction": (
                signed_area(ring) > 0 if is_hole else signed_area(ring) < 0
            ),
        }
        return [name for name, has_issue in checks.items() if has_issue]

    expected = []
    for layer, key, row in get_keyed_layer_rows(storm):
        if not row.shape:
            expected.append((layer, key, "empty" if row.geom else "missing", 0))
        counts = Counter(
            name
            for rings in row.shape.polygons
            for i, ring in enumerate(rings)
            for name in find_ring_issues(ring, i > 0)
        )
        expected += [(layer, key, name, n) for name, n in counts.items()]
    assert_rows_equal(layers.audit_layer_shapes(spark, storm.folder), expected)


def test_repair_preserves_area(spark, storm):
    expected = []
    for f in (f for f in storm.drawn if f.shape.area):
        n_crossings = sum(a.crosses(b) for a, b in combinations(f.shape.edges, 2))
        n_holes = sum(len(rings) - 1 for rings in f.shape.polygons)
        expected.append(
            (
                f.footprint_id,
                len(f.shape.polygons) + n_crossings,
                n_holes,
                to_square_metres(f.shape.area),
            )
        )
    assert_rows_equal(
        layers.repair_footprint_shapes(spark, storm.folder), expected, tolerance=1e-6
    )


def test_overlapping_footprints(spark, storm):
    pairs = [
        (a, b)
        for a in storm.drawn
        for b in storm.near(a.shape.box)
        if a.footprint_id < b.footprint_id
    ]
    overlaps = [
        (
            a.footprint_id,
            b.footprint_id,
            to_square_metres(intersection_area([a.shape], [b.shape])),
            a.bin is not None and a.bin == b.bin,
        )
        for a, b in pairs
    ]
    assert_rows_equal(
        layers.overlapping_footprints(spark, storm.folder),
        [row for row in overlaps if row[2] >= 1],
        tolerance=1e-6,
    )


def test_state_plane_projection(spark, storm):
    expected = []
    for f in storm.drawn:
        rings = [
            (i > 0, [state_plane(*p) for p in ring])
            for rings in f.shape.polygons
            for i, ring in enumerate(rings)
        ]
        perimeter = sum(
            math.dist(a, b) for _, ring in rings for a, b in pairwise(ring + ring[:1])
        )
        area = sum(
            abs(signed_area(ring)) * (-1 if is_hole else 1) for is_hole, ring in rings
        )
        expected.append(
            (
                f.footprint_id,
                *bounds([p for _, ring in rings for p in ring]),
                perimeter,
                float(area),
            )
        )
    assert_rows_equal(
        layers.project_to_state_plane(spark, storm.folder), expected, tolerance=1e-4
    )


def test_simplified_rings_are_within_tolerance_and_minimal(spark, storm):
    rings = {
        (layer, key, part, ring_index): ring
        for layer, key, row in get_keyed_layer_rows(storm)[len(storm.footprints) :]
        for part, rings in enumerate(row.shape.polygons, 1)
        for ring_index, ring in enumerate(rings, 1)
        if ring
    }

    def is_within_tolerance(ring: list, first: int, last: int) -> bool:
        return all(
            metres_to_segment(p, ring[first - 1], ring[last - 1]) <= 5
            for p in ring[first : last - 1]
        )

    result = rows_of(layers.simplify_map_shapes(spark, storm.folder))
    assert sorted(row[:4] for row in result) == sorted(rings)
    for *key, n_positions, indices in result:
        ring = rings[tuple(key)]
        assert indices == sorted(set(indices)) and (
            indices[0],
            indices[-1],
            n_positions,
        ) == (1, len(ring), len(ring))
        assert len(indices) >= min(4, len(ring))
        assert all(is_within_tolerance(ring, *segment) for segment in pairwise(indices))
        assert len(indices) <= 4 or not any(
            is_within_tolerance(ring, *segment) for segment in zip(indices, indices[2:])
        )


def test_bins_assigned_by_location(result_of, storm):
    known_bins = {f.bin for f in storm.footprints} - {None, PLACEHOLDER_BIN}
    expected = []
    for r in (r for r in storm.reports if r.bin not in known_bins and in_region(r)):
        location = point(r.longitude, r.latitude)
        candidates = [
            (f.footprint_id, f.bin, location.metres_to(f.shape))
            for f in storm.near(location.box, 0.0004)
            if f.bin in known_bins
        ]
        nearest = [
            row
            for row in candidates
            if row[2] <= min(30, min(other[2] for other in candidates) + 1e-6)
        ]
        expected.append((r.report_id, *min(nearest, default=(None, None, None))))
    assert_rows_equal(
        result_of(geocoding.assign_bin_by_location), expected, tolerance=1e-7
    )


def test_coordinates_checked_against_footprint(spark, storm):
    shapes_by_bin = group_by_key((f.bin, f.shape) for f in storm.drawn)
    expected = []
    for r in storm.valid:
        metres = min(
            (
                point(r.longitude, r.latitude).metres_to(shape)
                for shape in shapes_by_bin[r.bin]
            ),
            default=None,
        )
        finding = (
            "unchecked"
            if metres is None
            else "on_building" if metres == 0 else "near" if metres <= 30 else "far"
        )
        expected.append((r.report_id, metres, finding))
    assert_rows_equal(
        geocoding.check_coordinates_against_footprint(spark, storm.folder),
        expected,
        tolerance=1e-7,
    )
