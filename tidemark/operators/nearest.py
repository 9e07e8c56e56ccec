"""Compute the distance from each point to the nearest shape with the same key, with no limit on the search radius."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tidemark.functions import geometry as geo
from tidemark.operators.grid import with_box
from tidemark.operators.joins import lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.operators.spatial import with_distance
from tidemark.runtime import materialize

# Only keys with at most this many shapes are searched by brute force.
MAX_SHAPES_PER_KEY = 16

_BITS_PER_LEVEL = 6
_POINT = ["longitude", "latitude"]


def with_distance_by_key(points: DataFrame, layer: DataFrame, key: str) -> DataFrame:
    """Add ``distance_m`` to rows with a ``longitude`` and ``latitude``. It is null if no shape has the row's key."""
    shapes = layer.where(f"{key} IS NOT NULL AND {geo.has_shape()}").select(key, "geom")
    hot_keys = materialize(
        aggregate(shapes, [key], n="count(*)")
        .where(f"n > {MAX_SHAPES_PER_KEY}")
        .drop("n")
    )
    if hot_keys.isEmpty():
        return _brute_force_distance(points, shapes, key)

    regular_distances = _brute_force_distance(
        points.join(hot_keys, key, "left_anti"),
        shapes.join(hot_keys, key, "left_anti"),
        key,
    )
    points = points.join(hot_keys, key, "left_semi").select(points.columns)
    hot_distances = _pyramid_search(
        points.select(key, *_POINT).distinct(),
        shapes.join(hot_keys, key, "left_semi").distinct(),
        key,
    )
    return regular_distances.unionByName(
        lookup_join(points, hot_distances, [key, *_POINT], "left")
    ).select(*points.columns, "distance_m")


def _brute_force_distance(points: DataFrame, shapes: DataFrame, key: str) -> DataFrame:
    edges_by_key = aggregate(
        shapes, [key], _edges=f"collect_list({geo.extract_edges()})"
    )
    distances = _with_point_distance(
        lookup_join(points, edges_by_key, [key], "left"), "_edges"
    )
    return distances.selectExpr(
        *points.columns, "IF(_edges IS NULL, NULL, distance_m) AS distance_m"
    )


def _pyramid_search(points: DataFrame, shapes: DataFrame, key: str) -> DataFrame:
    """Search a grid pyramid from coarse to fine, keeping only the cells that could contain each point's nearest shape.

    A cell is pruned when its bounding box is farther from the point than a vertex of some shape in another cell.
    """
    shapes = materialize(
        with_box(shapes).selectExpr("*", f"{geo.z_order_key('box')} AS place")
    )
    min_z, max_z = shapes.selectExpr(
        "coalesce(min(place), 0)", "coalesce(max(place), 0)"
    ).first()
    root_shift = (
        math.ceil((min_z ^ max_z).bit_length() / _BITS_PER_LEVEL) * _BITS_PER_LEVEL
    )
    cell_box = geo.make_box(
        "min(box.min_lon)", "min(box.min_lat)", "max(box.max_lon)", "max(box.max_lat)"
    )
    lower_bound = geo.squared_box_distance("box", geo.point_box(*_POINT))
    upper_bound = geo.squared_metres("corner[0] - longitude", "corner[1] - latitude")

    candidates = points.selectExpr("*", f"{min_z >> root_shift}L AS parent")
    for shift in range(root_shift - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        cells = aggregate(
            shapes,
            [key, f"shiftright(place, {shift}) AS cell"],
            box=cell_box,
            corner=f"min({geo.positions()}[0])",
        ).selectExpr("*", f"shiftright(cell, {_BITS_PER_LEVEL}) AS parent")
        child_cells = lookup_join(candidates, cells, [key, "parent"]).selectExpr(
            key,
            *_POINT,
            "cell AS parent",
            f"{lower_bound} <= min({upper_bound}) OVER (PARTITION BY {key}, longitude, latitude) AS in_reach",
        )
        candidates = materialize(child_cells.where("in_reach").drop("in_reach"))
    pairs = lookup_join(
        candidates, shapes.withColumnRenamed("place", "parent"), [key, "parent"]
    )
    return aggregate(
        _with_point_distance(pairs, geo.extract_edges()),
        [key, *_POINT],
        distance_m="min(distance_m)",
    )


def _with_point_distance(points: DataFrame, edges: str) -> DataFrame:
    point_edge = f"CAST(array(struct(0, 0, longitude, latitude, longitude, latitude)) AS {geo.EDGES_TYPE})"
    return with_distance(points, point_edge, edges, geo.point_box(*_POINT))
