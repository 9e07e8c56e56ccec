"""Test the spatial operators on edge-case geometries, mixed geometry sizes and skewed data."""

import math
import random

import pytest

from tests.support import plane
from tests.support.compare import assert_rows_equal, create_df, get_executed_plan
from tests.support.plane import Shape, multipolygon, polygon, rectangle
from tests.support.town import COMPLEX_DISTRICT, random_ring, to_lon_lat
from tidemark import runtime
from tidemark.functions.geometry import GEOM_TYPE
from tidemark.functions.projection import LONG_ISLAND_FEET, LambertConformalConic
from tidemark.operators import grid, joins, nearest, overlay, shapes, spatial

POLYGON_WITH_HOLE = polygon(rectangle(0, 0, 30), rectangle(10, 10, 10))
CONTAINMENT_CASES = {
    "interior": (polygon(rectangle(300, 100, 10)), COMPLEX_DISTRICT, True),
    "shares two outer edges": (polygon(rectangle(0, 0, 10)), COMPLEX_DISTRICT, True),
    "crosses the border": (polygon(rectangle(505, 100, 10)), COMPLEX_DISTRICT, False),
    "touches from outside": (polygon(rectangle(512, 100, 10)), COMPLEX_DISTRICT, False),
    "corner on the diagonal": (
        polygon(rectangle(438, 438, 10)),
        COMPLEX_DISTRICT,
        True,
    ),
    "past the diagonal": (polygon(rectangle(490, 490, 10)), COMPLEX_DISTRICT, False),
    "spans the slit": (polygon(rectangle(275, 400, 20)), COMPLEX_DISTRICT, False),
    "in the hole": (polygon(rectangle(70, 70, 10)), COMPLEX_DISTRICT, False),
    "outlines the hole": (polygon(rectangle(64, 64, 128)), COMPLEX_DISTRICT, False),
    "surrounds the hole": (polygon(rectangle(50, 50, 160)), COMPLEX_DISTRICT, False),
    "has the hole as its yard": (
        polygon(rectangle(50, 50, 160), rectangle(64, 64, 128)),
        COMPLEX_DISTRICT,
        True,
    ),
    "on the island": (polygon(rectangle(100, 100, 10)), COMPLEX_DISTRICT, True),
    "equals the island": (polygon(rectangle(96, 96, 64)[::-1]), COMPLEX_DISTRICT, True),
    "equals the district": (COMPLEX_DISTRICT, COMPLEX_DISTRICT, True),
    "fills an empty hole": (polygon(rectangle(10, 10, 10)), POLYGON_WITH_HOLE, False),
    "one part in the hole": (
        multipolygon(polygon(rectangle(1, 1, 2)), polygon(rectangle(12, 12, 2))),
        POLYGON_WITH_HOLE,
        False,
    ),
    "spike into the hole": (
        polygon([(1, 1), (9, 1), (9, 9), (21, 21), (9, 9), (1, 9)]),
        POLYGON_WITH_HOLE,
        False,
    ),
    "point inside": (polygon([(5, 5)]), POLYGON_WITH_HOLE, True),
    "point on an edge": (polygon([(0, 5)]), POLYGON_WITH_HOLE, False),
    "empty": (multipolygon(), POLYGON_WITH_HOLE, False),
    "in an empty shape": (POLYGON_WITH_HOLE, multipolygon(), False),
    "null": (None, POLYGON_WITH_HOLE, None),
}


def layer(spark, key: str, geoms: list):
    return create_df(spark, enumerate(geoms), f"{key} int, geom {GEOM_TYPE}")


def generate_mixed_size_shapes(seed: int, count: int) -> list[dict]:
    """Generate ``count`` building-sized polygons plus a few outliers, from tiny to continent-sized."""
    rng = random.Random(seed)
    radii = [rng.choice([8, 15, 40]) for _ in range(count)] + [
        0.01,
        300,
        5_000,
        3_000_000,
    ]
    return [
        to_lon_lat(
            polygon(random_ring(rng, radius, 40 if radius > 8 else 5)),
            *rng.sample(range(400), 2),
        )
        for radius in radii
    ]


def test_containment_cases(spark):
    cases = create_df(
        spark,
        [(name, *case[:2]) for name, case in CONTAINMENT_CASES.items()],
        f"name string, a {GEOM_TYPE}, b {GEOM_TYPE}",
    )
    assert_rows_equal(
        spatial.with_within(cases, "a", "b").drop("a", "b"),
        [(name, case[2]) for name, case in CONTAINMENT_CASES.items()],
    )


@pytest.mark.parametrize(
    ("limit", "strategy"), [(1 << 30, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_joins_return_each_pair_once_for_mixed_sizes(
    spark, monkeypatch, limit, strategy
):
    monkeypatch.setattr(grid, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(runtime, "_KERNEL_BYTES", 20_000)
    left = generate_mixed_size_shapes(1, 50)
    right = generate_mixed_size_shapes(2, 45)
    pairs = [
        (i, j, a, b)
        for i, a in enumerate(map(Shape, left))
        for j, b in enumerate(map(Shape, right))
    ]
    intersecting = spatial.intersects_join(
        layer(spark, "a", left), layer(spark, "b", right)
    )
    assert strategy in get_executed_plan(
        intersecting
    ) and "NestedLoop" not in get_executed_plan(intersecting)
    assert_rows_equal(intersecting, [(i, j) for i, j, a, b in pairs if a.meets(b)])
    within = spatial.within_join(layer(spark, "a", left), layer(spark, "b", right))
    assert_rows_equal(within, [(i, j) for i, j, a, b in pairs if a.is_within(b)])


def test_skewed_cells_on_either_side_are_salted(spark, monkeypatch):
    monkeypatch.setattr(grid, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(grid, "FEW_SHAPES", 0)
    monkeypatch.setattr(joins, "PAIRS_PER_TILE", 16)
    left = [0] * 40 + [100] * 30 + [200, 300]
    right = [0] * 20 + [100] + [200] * 30
    a, b = (
        layer(
            spark, key, [polygon(rectangle(x + 0.1, 0.1, 0.6)) for x in x_offsets]
        ).repartition(8)
        for key, x_offsets in (("a", left), ("b", right))
    )
    pairs = spatial.intersects_join(a, b)
    assert "_salt" in get_executed_plan(pairs)
    assert_rows_equal(
        pairs,
        [
            (i, j)
            for i, x in enumerate(left)
            for j, other in enumerate(right)
            if x == other
        ],
    )


def test_joins_with_an_empty_side(spark):
    valid = layer(spark, "a", [POLYGON_WITH_HOLE])
    invalid = layer(
        spark, "b", [None, multipolygon(), polygon([(float("nan"), 1), (2, 3)])]
    )
    assert (
        spatial.within_join(valid, invalid).isEmpty()
        and spatial.intersects_join(invalid, valid).isEmpty()
    )


def test_large_cover_group_is_dissolved_in_batches(spark, monkeypatch):
    monkeypatch.setattr(overlay, "MAX_GATHERED", 3)
    rng = random.Random(3)
    subject = to_lon_lat(polygon(rectangle(0, 0, 60), rectangle(20, 20, 9)))
    covers = [
        to_lon_lat(
            polygon(random_ring(rng, 14, 5)), rng.randrange(60), rng.randrange(60)
        )
        for _ in range(14)
    ] * 2
    result = overlay.covered_area(
        layer(spark, "a", [subject]),
        layer(spark, "b", covers).selectExpr("0 AS b", "geom"),
        "a",
        "b",
    )
    expected = plane.intersection_area([Shape(subject)], list(map(Shape, covers[:14])))
    assert_rows_equal(
        result.select("covered_m2"),
        [(plane.to_square_metres(expected),)],
        tolerance=1e-5,
    )


def test_nearest_shape_distance_with_skewed_key(spark):
    rng = random.Random(4)
    locations = [
        (
            rng.choice([200, 40_000]) * rng.random(),
            rng.choice([200, 40_000]) * rng.random(),
        )
        for _ in range(160)
    ]
    geoms = [
        (
            "crowded" if i else "lone",
            to_lon_lat(
                polygon(random_ring(rng, rng.choice([9, 90]), 5)), *locations[i]
            ),
        )
        for i in range(100)
    ]
    points = [
        (key, *Shape(to_lon_lat(polygon([coords]))).points[0])
        for key in ("crowded", "lone", "none")
        for coords in locations[90:]
    ]
    points_df = create_df(
        spark, points, "key string, longitude double, latitude double"
    )
    result = nearest.with_distance_by_key(
        points_df, create_df(spark, geoms, f"key string, geom {GEOM_TYPE}"), "key"
    )
    expected = [
        (
            key,
            *coords,
            min(
                (
                    plane.point(*coords).metres_to(Shape(geom))
                    for geom_key, geom in geoms
                    if geom_key == key
                ),
                default=None,
            ),
        )
        for key, *coords in points
    ]
    assert_rows_equal(result, expected, tolerance=1e-6)


def test_outlines_preserve_holes_and_split_at_sheet_edges(spark):
    cells = [(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)] + [
        (3, 3),
        (-1, 0),
    ]
    centroids = layer(spark, "id", [polygon([(x + 0.5, y + 0.5)]) for x, y in cells])
    boxes = grid.with_box(centroids).selectExpr("1 AS area", "box")
    outlines = shapes.outline_boxes(boxes, "area", 1)
    result = outlines.selectExpr(
        "sheet_x", "n_cells", "transform(geom.coordinates, rings -> size(rings))"
    )
    assert_rows_equal(result, [(-1, 1, [1]), (0, 9, [2, 1])])


def test_repair_is_idempotent(spark, storm):
    repaired = shapes.repair_shapes(
        layer(spark, "id", [f.geom for f in storm.footprints])
    )
    assert_rows_equal(shapes.repair_shapes(repaired).collect(), repaired.collect())


def test_null_and_nan_coordinates_do_not_raise(spark):
    invalid_geoms = [
        {"type": "Polygon", "coordinates": [[[[0.0, 0.0], [1.0, y], [0.0, 1.0]]]]}
        for y in (None, math.nan)
    ]
    df = layer(spark, "id", invalid_geoms)
    assert spatial.intersects_join(
        df, layer(spark, "other", [POLYGON_WITH_HOLE])
    ).isEmpty()
    assert shapes.repair_shapes(df).where("size(geom.coordinates) > 0").isEmpty()
    assert_rows_equal(
        shapes.audit_shapes(df, ["id"]), [(0, "open_ring", 1), (1, "open_ring", 1)]
    )


def test_projection_matches_published_values(spark):
    """Check the worked example in Snyder's manual (Clarke 1866 ellipsoid) and the origin of the Long Island zone."""
    example = LambertConformalConic(
        (33, 45), 23, -96, semi_major_axis=6378206.4, inverse_flattening=294.9786982
    )
    projected = spark.sql(
        f"SELECT {example.position('-75', '35')}, {LONG_ISLAND_FEET.position('-74', '40 + 1 / 6')}"
    ).first()
    assert projected[0] == pytest.approx([1_894_410.9, 1_564_649.5], abs=0.1)
    assert projected[1] == pytest.approx([984_250, 0], abs=1e-6)


def test_cover_with_outlier_vertex_is_tiled_only_over_regions(spark):
    region = polygon(rectangle(-74, 40.7, 0.02))
    cover = polygon([(-74.01, 40.7), (0, 0), (-74.01, 40.72)])
    regions = layer(spark, "region", [region])
    covers = layer(spark, "survey", [cover])
    expected = (
        float(plane.intersection_area([Shape(region)], [Shape(cover)]))
        * 84_000
        * 111_000
    )
    assert_rows_equal(
        overlay.covered_area_by_tiles(regions, covers, "region", "survey"),
        [(0, 0, expected)],
        tolerance=0.01,
    )
