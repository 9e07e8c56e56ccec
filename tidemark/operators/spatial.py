"""Exact spatial joins between tables of any size with a ``geom`` column.

A grid index finds candidate pairs with intersecting bounding boxes. Most are resolved in the JVM, because no edge of
the right geometry is near the left one. Only pairs near a boundary go to an Arrow UDF, with just the relevant edges.

The joins return the remaining columns of both sides, whose names must differ. Rows without a geometry never match.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions import geometry as geo
from tidemark.kernels.relations import distance, meets, within
from tidemark.operators.grid import bbox_join, with_box
from tidemark.operators.rollup import aggregate
from tidemark.runtime import evaluate_once, with_arrow_udf_column

# Distances within this tolerance are treated as equal.
TIE_TOLERANCE_METRES = 1e-6

_WORKING_COLUMNS = (
    "left_box",
    "right_box",
    "left_geom",
    "right_edges",
    "_window",
    "_beside",
    "_covered",
)


def select_shapes(layer: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns or expressions, plus ``geom`` and ``box`` if present."""
    return layer.selectExpr(
        *columns, *(name for name in ("geom", "box") if name in layer.columns)
    )


def distinct_shapes(layer: DataFrame, /, *keys: str, **measures: str) -> DataFrame:
    """Deduplicate by geometry and ``keys`` to avoid join fan-out, aggregating ``measures`` over the duplicates.

    Geometries are identified by ``shape_key`` and ``box``, which is as reliable as their coordinates and far cheaper.
    """
    return aggregate(
        with_box(layer),
        [f"{geo.shape_key()} AS shape_key", "box", *keys],
        geom="first(geom)",
        **measures,
    )


def with_point(
    df: DataFrame, lon: str = "longitude", lat: str = "latitude"
) -> DataFrame:
    """Add a point ``geom`` and ``box`` from finite coordinates. A point on a geometry's boundary is not within it."""
    geom = f"named_struct('type', 'Point', 'coordinates', array(array(array(array({lon}, {lat})))))"
    return df.selectExpr("*", f"{geom} AS geom", f"{geo.point_box(lon, lat)} AS box")


def within_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join pairs where no point of the left geometry is outside the right one and their interiors intersect."""
    pairs = with_box_coverage(
        bbox_join(with_box(left), with_box(right), contained=True), "left_box"
    )
    return (
        _refine_within(pairs.where("_covered IS NOT FALSE"), "_holds")
        .where("_holds")
        .drop("_holds")
    )


def evaluate_within(pairs: DataFrame, name: str = "is_within") -> DataFrame:
    """Flag whether the left geometry is within the right one for each candidate pair from ``bbox_join``."""
    return _refine_within(with_box_coverage(pairs, "left_box"), name)


def with_within(
    df: DataFrame, inner: str, outer: str, name: str = "is_within"
) -> DataFrame:
    """Evaluate the :func:`within_join` predicate on two geometry columns. The result is null if either is null."""
    with_bbox = evaluate_once(df, "left_box", geo.bounding_box(inner))
    evaluated = evaluate_within(
        with_bbox.selectExpr(
            "*", f"{inner} AS left_geom", f"{geo.extract_edges(outer)} AS right_edges"
        ),
        name,
    )
    return evaluated.withColumn(
        name, expr(f"IF({inner} IS NULL OR {outer} IS NULL, NULL, {name})")
    )


def intersects_join(
    left: DataFrame, right: DataFrame, condition: str = "true"
) -> DataFrame:
    """Join geometries that share at least one point. ``condition`` is applied before the exact geometry test."""
    pairs = bbox_join(with_box(left), with_box(right)).where(condition)
    overlaps = pairs.selectExpr(
        "*", f"{geo.box_intersection('left_box', 'right_box')} AS _window"
    )
    candidates = with_box_coverage(overlaps, "_window").where("_covered IS NOT FALSE")
    left_edges = geo.ray_candidate_edges(geo.extract_edges("left_geom"), "_window")
    return (
        _refine_predicate(candidates, "_holds", meets, left_edges, "_beside", "_window")
        .where("_holds")
        .drop("_holds")
    )


def distance_join(left: DataFrame, right: DataFrame, radius_m: float) -> DataFrame:
    """Join geometries at most ``radius_m`` metres apart, adding their ``distance_m``."""
    left_shapes = with_box(left).selectExpr(
        "* EXCEPT (geom, box)",
        "box AS _own_box",
        f"{geo.extract_edges()} AS _own_edges",
    )
    padded = left_shapes.selectExpr("*", f"{geo.pad_box('_own_box', radius_m)} AS box")
    pairs = bbox_join(padded, with_box(right)).where(
        f"sqrt({geo.squared_box_distance('_own_box', 'right_box')}) <= {radius_m}"
    )
    candidate_box = (
        f"IF({geo.boxes_intersect('_own_box', 'right_box')}, _own_box, NULL)"
    )
    distances = with_distance(pairs, "_own_edges", "right_edges", candidate_box).drop(
        "_own_box", "_own_edges"
    )
    return distances.where(f"distance_m <= {radius_m}").drop(*_WORKING_COLUMNS)


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    left_keys: list[str],
    right_key: str,
) -> DataFrame:
    """Inner-join each left row to its nearest right geometry within ``radius_m`` metres. The lowest key breaks ties."""
    deduplicated = distinct_shapes(
        right,
        **{
            name: f"min_by({name}, {right_key})"
            for name in right.drop("geom", "box").columns
        },
    )
    window_spec = f"OVER (PARTITION BY {', '.join(left_keys)})"
    return (
        distance_join(left, deduplicated.drop("shape_key"), radius_m)
        .selectExpr(
            "*",
            f"distance_m <= min(distance_m) {window_spec} + {TIE_TOLERANCE_METRES}D AS _is_tied",
        )
        .selectExpr(
            "*", f"min(IF(_is_tied, {right_key}, NULL)) {window_spec} AS _winner"
        )
        .where(f"{right_key} = _winner")
        .drop("_is_tied", "_winner")
    )


def with_distance(df: DataFrame, a_edges: str, b_edges: str, box: str) -> DataFrame:
    """Add ``distance_m`` between two geometries, which is 0 if and only if they intersect.

    ``box`` bounds the first geometry. It may be null for pairs known to be disjoint, which skips the intersection test.
    """
    scales = geo.METRES_PER_LON, geo.METRES_PER_LAT

    def distance_in_metres(a: pa.Array, b: pa.Array, bbox: pa.Array) -> pa.Array:
        return distance(a, b, bbox, *scales)

    return with_arrow_udf_column(
        df, "distance_m", distance_in_metres, "double", a_edges, b_edges, box
    )


def with_box_coverage(pairs: DataFrame, box: str) -> DataFrame:
    """Prune ``right_edges`` to ``_beside`` and flag whether ``box`` is ``_covered`` (null near a boundary)."""
    pruned = evaluate_once(
        pairs, "_beside", geo.ray_candidate_edges("right_edges", box)
    )
    return evaluate_once(
        pruned.drop("right_edges"), "_covered", geo.box_is_covered("_beside", box)
    )


def _refine_within(pairs: DataFrame, name: str) -> DataFrame:
    return _refine_predicate(
        pairs, name, within, geo.extract_edges("left_geom"), "_beside"
    )


def _refine_predicate(
    pairs: DataFrame, name: str, predicate: Callable, *args: str
) -> DataFrame:
    """Use ``_covered`` where non-null, else the exact predicate. Resolved pairs pass only nulls to the UDF."""
    evaluated = with_arrow_udf_column(
        pairs,
        name,
        predicate,
        "boolean",
        *(f"IF(_covered IS NULL, {arg}, NULL)" for arg in args),
    )
    return evaluated.withColumn(name, expr(f"coalesce(_covered, {name})")).drop(
        *_WORKING_COLUMNS
    )
