"""Test the geometry kernels against brute-force references on small grids where edges often touch, overlap and cross."""

from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import plane
from tests.support.plane import Shape, multipolygon, polygon, rectangle, signed_area
from tidemark.kernels import polygons, relations, rings, slabs

COORDINATES = pa.list_(pa.list_(pa.list_(pa.list_(pa.float64()))))
EDGES = pa.list_(
    pa.struct(
        {"part": pa.int32(), "ring": pa.int32()}
        | dict.fromkeys(["x1", "y1", "x2", "y2"], pa.float64())
    )
)
UNBOUNDED_BOX = pa.StructArray.from_arrays(
    [pa.array([bound]) for bound in (-999.0, -999.0, 999.0, 999.0)], list("wsen")
)

property_test_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)
corners = st.tuples(st.integers(0, 6), st.integers(0, 6))
rectangles = st.builds(
    rectangle,
    st.integers(0, 3),
    st.integers(0, 3),
    st.integers(1, 5),
    st.integers(1, 5),
)
any_rings = st.lists(corners, min_size=3, max_size=6) | rectangles
single_rings = any_rings.map(polygon)
arbitrary_multipolygons = st.lists(
    st.lists(any_rings, min_size=1, max_size=2), min_size=1, max_size=2
).map(lambda parts: multipolygon(*(polygon(*part) for part in parts)))
# 0.1 is not exactly representable in binary, so scaling by it leaves collinear points off the line by a rounding error.
scale_factors = st.sampled_from([1.0, 0.1])


def scale_shape(geom: dict, scale: float) -> Shape:
    return Shape(
        multipolygon(
            *(
                polygon(*([(x * scale, y * scale) for x, y in r] for r in p))
                for p in geom["coordinates"]
            )
        )
    )


def edge_list(shape: Shape) -> list[tuple]:
    return [(*ring, *a, *b) for ring, a, b in shape.sides]


def column(*shapes: Shape) -> pa.Array:
    return pa.array(map(edge_list, shapes), EDGES)


@property_test_settings
@given(
    st.lists(corners, min_size=3, max_size=3).filter(signed_area).map(polygon),
    arbitrary_multipolygons,
    scale_factors,
)
def test_within(inner, outer, scale):
    inner = scale_shape(inner, scale)
    outer = scale_shape(outer, scale)
    assert relations.within(column(inner), column(outer)).to_pylist() == [
        inner.is_within(outer)
    ]


@property_test_settings
@given(single_rings, single_rings, st.integers(0, 6), scale_factors)
def test_intersects_and_distance(a, b, shift, scale):
    a, b = scale_shape(a, scale), scale_shape(
        polygon([(x + shift, y) for x, y in b["coordinates"][0][0]]), scale
    )
    assert relations.meets(column(a), column(b), UNBOUNDED_BOX).to_pylist() == [
        a.meets(b)
    ]
    (distance_m,) = relations.distance(
        column(a), column(b), UNBOUNDED_BOX, plane.EAST, plane.NORTH
    ).to_pylist()
    assert distance_m == pytest.approx(a.metres_to(b), abs=1e-6) and (
        distance_m == 0
    ) == a.meets(b)


@property_test_settings
@given(
    st.lists(
        st.tuples(
            arbitrary_multipolygons, st.lists(arbitrary_multipolygons, max_size=2)
        ),
        min_size=1,
        max_size=2,
    ),
    scale_factors,
)
def test_intersection_area_with_and_without_dissolve(rows, scale):
    rows = [
        (scale_shape(subject, scale), [scale_shape(clip, scale) for clip in clips])
        for subject, clips in rows
    ]
    subjects = column(*(subject for subject, _ in rows))
    clips = pa.array(
        [list(map(edge_list, clips)) for _, clips in rows], pa.list_(EDGES)
    )
    expected = pytest.approx(
        [float(plane.intersection_area([subject], clips)) for subject, clips in rows],
        abs=1e-9,
    )
    assert slabs.common_area(subjects, clips).to_pylist() == expected
    assert slabs.common_area(subjects, slabs.dissolve(clips)).to_pylist() == expected


@pytest.mark.parametrize("repair", [rings.rebuild_all, polygons.repair])
@property_test_settings
@given(arbitrary_multipolygons, scale_factors)
def test_repair_returns_valid_shapes_preserves_coverage_and_is_idempotent(
    repair, geom, scale
):
    before = scale_shape(geom, scale)
    rebuilt = repair(pa.array([before.polygons], COORDINATES))
    after = Shape({"coordinates": rebuilt[0].as_py()})
    for ring_index, ring in (
        entry for part in after.polygons for entry in enumerate(part)
    ):
        assert ring[0] == ring[-1] and all(a != b for a, b in pairwise(ring))
        assert (signed_area(ring) > 0) == (ring_index == 0)
        assert (
            sum(
                a.touches(b)
                for a, b in combinations(Shape(polygon(ring[:-1])).edges, 2)
            )
            == len(ring) - 1
        )
    ring_areas = [signed_area(ring) for part in after.polygons for ring in part]
    assert float(sum(ring_areas)) == pytest.approx(float(before.area))
    assert float(plane.intersection_area([before], [after])) == pytest.approx(
        float(before.area)
    )
    assert repair(rebuilt) == rebuilt


# Nested or disjoint squares whose boundaries never touch, used as exterior rings and holes in any order.
SQUARES = [
    rectangle(x + inset, inset, 20 - 2 * inset)
    for x in (0, 30)
    for inset in (0, 2, 4, 6)
]
nested_polygons = st.lists(
    st.lists(st.sampled_from(SQUARES), max_size=3).map(lambda part: polygon(*part)),
    max_size=3,
)


@property_test_settings
@given(st.lists(nested_polygons, min_size=1, max_size=3))
def test_batch_repair_of_nested_rings_matches_full_rebuild(shapes):
    def get_ring_areas(geoms: pa.Array) -> list:
        return [
            sorted(sorted(map(signed_area, part)) for part in parts)
            for parts in geoms.to_pylist()
        ]

    batch = pa.array(
        [multipolygon(*parts)["coordinates"] for parts in shapes], COORDINATES
    )
    assert get_ring_areas(polygons.repair(batch)) == get_ring_areas(
        rings.rebuild_all(batch)
    )


def test_valid_shapes_are_never_rebuilt(monkeypatch):
    monkeypatch.setattr(polygons, "rebuild_all", None)
    nested_geom = multipolygon(
        polygon(*SQUARES[:2]), polygon(*SQUARES[2:4]), polygon(SQUARES[4][::-1])
    )
    repaired = polygons.repair(
        pa.array([nested_geom["coordinates"], None, []], COORDINATES)
    ).to_pylist()
    assert [list(map(signed_area, part)) for part in repaired[0]] == [
        [400, -256],
        [144, -64],
        [400],
    ]
    assert repaired[1:] == [None, []]


def test_repair_returns_empty_geometry_when_rebuild_does_not_converge(monkeypatch):
    monkeypatch.setattr(rings, "MAX_REBUILDS", 1)
    bow_tie = polygon([(0, 0), (2, 2), (2, 0), (0, 2)])
    assert polygons.repair(
        pa.array([bow_tie["coordinates"]], COORDINATES)
    ).to_pylist() == [[]]


@pytest.mark.parametrize(
    ("geom", "rings_per_part"),
    [
        (polygon([(0, 0), (2, 2), (2, 0), (0, 2)]), [1, 1]),
        (multipolygon(polygon(rectangle(0, 0, 2)), polygon(rectangle(2, 0, 2))), [1]),
        (
            multipolygon(polygon(rectangle(0, 0, 2)), polygon(rectangle(2, 2, 2))),
            [1, 1],
        ),
        (polygon(rectangle(0, 0, 4), [(0, 2), (2, 1), (2, 3)]), [2]),
        (polygon(rectangle(0, 0, 4), [(0, 2), (2, 1), (4, 2), (2, 3)]), [1, 1]),
        (
            multipolygon(
                polygon(rectangle(0, 0, 9), rectangle(1, 1, 7)),
                polygon(rectangle(2, 2, 5), rectangle(3, 3, 1)),
            ),
            [2, 2],
        ),
        (polygon([(0, 0), (1, 1), (2, 2)]), []),
    ],
)
def test_parts_and_holes_of_rebuilt_shapes(geom, rings_per_part):
    assert (
        list(map(len, rings.rebuild_valid_polygons(geom["coordinates"])))
        == rings_per_part
    )


@property_test_settings
@given(st.lists(single_rings, min_size=1, max_size=3), scale_factors)
def test_ring_inspection(geoms, scale):
    shapes = [scale_shape(geom, scale) for geom in geoms]
    for shape, result in zip(shapes, rings.inspect(column(*shapes)).to_pylist()):
        area = signed_area(shape.points)
        assert result["crosses_itself"] == any(
            a.crosses(b) for a, b in combinations(shape.edges, 2)
        )
        assert result["direction"] == (area > 0) - (area < 0)
        assert not result["is_simple"] or shape.area == abs(area)
