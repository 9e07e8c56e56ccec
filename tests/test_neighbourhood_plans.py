"""Test damage clusters, building blocks, relief centres and score propagation against brute-force references."""

import math

import numpy as np

from tests.support.compare import assert_rows_equal, rows_of
from tests.support.plane import EAST, NORTH, bounds
from tests.support.storm import reference_components, group_by_key, is_damaged
from tidemark.plans import estimates, maps


def bbox_centre(footprint) -> tuple[float, float]:
    west, south, east, north = footprint.shape.box
    return (west + east) / 2, (south + north) / 2


def reference_neighbours(storm, footprints: list) -> dict:
    """Map each footprint ID to the IDs in `footprints` whose bounding-box centres are within 30 m, including its own."""
    points = {f.footprint_id: bbox_centre(f) for f in footprints}

    def is_close(a: tuple, b: tuple) -> bool:
        return math.hypot((a[0] - b[0]) * EAST, (a[1] - b[1]) * NORTH) <= 30

    return {
        key: [
            f.footprint_id
            for f in storm.near(p + p, 0.0004)
            if f.footprint_id in points and is_close(p, bbox_centre(f))
        ]
        for key, p in points.items()
    }


def get_damaged_footprints(storm) -> list:
    return [f for f in storm.drawn if any(map(is_damaged, storm.valid_by_bin[f.bin]))]


def reference_clusters(storm) -> list[tuple]:
    neighbours = reference_neighbours(storm, get_damaged_footprints(storm))
    cores = {key for key, ids in neighbours.items() if len(ids) >= 4}
    component_ids = reference_components(
        cores, [(a, b) for a in cores for b in neighbours[a] if b in cores]
    )
    cluster_ids = {
        key: min((component_ids[i] for i in ids if i in cores), default=None)
        for key, ids in neighbours.items()
    }
    return [
        (
            key,
            len(neighbours[key]),
            "core" if key in cores else "noise" if cluster is None else "border",
            cluster,
        )
        for key, cluster in cluster_ids.items()
    ]


def test_damage_clusters(spark, storm):
    assert_rows_equal(
        maps.damage_clusters(spark, storm.folder), reference_clusters(storm)
    )


def test_outlines_tightly_enclose_each_cluster(spark, storm):
    shapes = {f.footprint_id: f.shape for f in storm.drawn}
    members = group_by_key(
        (cluster, shapes[key])
        for key, _, _, cluster in reference_clusters(storm)
        if cluster is not None
    )
    outlines = group_by_key(
        (row.cluster_id, row)
        for row in maps.outline_damage_areas(spark, storm.folder).collect()
    )
    assert outlines.keys() == members.keys()
    for cluster, outline_rows in outlines.items():
        buildings_bbox = bounds([p for shape in members[cluster] for p in shape.points])
        outline_bbox = bounds(
            [
                p
                for r in outline_rows
                for p in ((r.min_lon, r.min_lat), (r.max_lon, r.max_lat))
            ]
        )
        margins = np.subtract(outline_bbox, buildings_bbox) * (
            -EAST,
            -NORTH,
            EAST,
            NORTH,
        )
        assert 10 <= margins.min() and margins.max() <= 25
        assert all(
            r.n_buildings == len(members[cluster]) and r.area_m2 > 0
            for r in outline_rows
        )


def test_attached_blocks(spark, storm):
    edges = [
        (a.footprint_id, b.footprint_id)
        for a in storm.drawn
        for b in storm.near(a.shape.box)
        if a.shape.meets(b.shape)
    ]
    block_ids = reference_components([f.footprint_id for f in storm.drawn], edges)
    flood_flags = group_by_key(
        (
            block_ids[f.footprint_id],
            any(r.basement_flooded for r in storm.valid_by_bin[f.bin]),
        )
        for f in storm.drawn
    )
    expected = [
        (key, block, len(flood_flags[block]), sum(flood_flags[block]))
        for key, block in block_ids.items()
    ]
    assert_rows_equal(maps.attached_building_blocks(spark, storm.folder), expected)


def test_outage_scores_satisfy_propagation_equations(spark, storm):
    neighbours = reference_neighbours(storm, storm.drawn)
    outage_flags = {
        f.footprint_id: [
            r.no_electricity
            for r in storm.valid_by_bin[f.bin]
            if r.no_electricity is not None
        ]
        for f in storm.drawn
    }
    labels = {
        key: sum(flags) / len(flags) for key, flags in outage_flags.items() if flags
    }
    prior = sum(labels.values()) / len(labels)
    result = rows_of(estimates.estimate_unreported_outages(spark, storm.folder))
    scores = {row[0]: row[3] for row in result}
    expected = [
        (
            key,
            len(ids) - 1,
            key in labels,
            labels.get(
                key, (prior + sum(scores[i] for i in ids if i != key)) / len(ids)
            ),
        )
        for key, ids in neighbours.items()
    ]
    assert_rows_equal(result, expected)


def test_relief_centres_converge_with_low_kmeans_cost(spark, storm):
    result = rows_of(maps.place_relief_centres(spark, storm.folder))
    assert_rows_equal(
        [row[:3] for row in result],
        [(f.footprint_id, *bbox_centre(f)) for f in get_damaged_footprints(storm)],
        tolerance=0,
    )
    centre_rows = sorted({row[3:] for row in result})
    assert [row[0] for row in centre_rows] == list(range(1, 13))

    centres = np.array([row[1:] for row in centre_rows]) * (EAST, NORTH)
    points = np.array([row[1:3] for row in result]) * (EAST, NORTH)
    assignments = np.array([row[3] - 1 for row in result])
    squared_distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    costs = squared_distances[np.arange(len(points)), assignments]
    assert np.allclose(costs, squared_distances.min(axis=1))
    centroid_cost = sum(
        points[assignments == i].var(axis=0).sum() * (assignments == i).sum()
        for i in range(12)
    )
    assert centroid_cost >= 0.99 * costs.sum()
    assert costs.mean() <= 0.12 * points.var(axis=0).sum()
