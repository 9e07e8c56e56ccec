"""Validate, repair, simplify and outline the geometries of a layer."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.functions import geometry as geo
from tidemark.kernels.polygons import repair, simplify_rings
from tidemark.kernels.rings import inspect, polygonize
from tidemark.operators.columns import with_columns
from tidemark.operators.rollup import aggregate
from tidemark.runtime import with_arrow_udf_column

# Tile width and height in grid cells. Outlines are built per tile (sheet) to bound the size of each row.
SHEET_CELLS = 64


def audit_shapes(layer: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per feature and geometry ``problem``, with the number of affected rings as ``n_rings``."""
    checks = {
        "open_ring": "size(ring) < 4 OR ring[0] <> ring[size(ring) - 1]",
        "repeated_position": "array_contains(transform(ring, (p, i) -> p = get(ring, i + 1)), true)",
        "self_crossing": "found.crosses_itself",
        "wrong_direction": "found.direction = IF(ring_no = 0, -1, 1)",
    }
    rings = layer.selectExpr(
        *keys,
        f"CASE WHEN geom IS NULL THEN 'missing' WHEN NOT {geo.has_shape()} THEN 'empty' END AS absence",
        "explode_outer(geom.coordinates) AS rings",
    ).selectExpr(*keys, "absence", "posexplode_outer(rings) AS (ring_no, ring)")
    check_exprs = ", ".join(
        f"IF(ring IS NOT NULL AND ({check}), '{name}', NULL)"
        for name, check in checks.items()
    )
    problems = _with_ring_checks(rings, "found", "ring").selectExpr(
        *keys, "absence", f"explode(array(absence, {check_exprs})) AS problem"
    )
    n_rings = "CAST(count_if(problem IS DISTINCT FROM absence) AS INT)"
    return aggregate(
        problems.where("problem IS NOT NULL"), [*keys, "problem"], n_rings=n_rings
    )


def repair_shapes(layer: DataFrame) -> DataFrame:
    """Rewrite ``geom`` as valid polygons covering the same area. Geometries with no area become empty.

    Most geometries are already valid and are cleaned and reoriented in batches. Only the rest are rebuilt individually.
    """
    finite_coords = f"IF({geo.bounding_box()} IS NULL, array(), geom.coordinates)"
    repaired = with_arrow_udf_column(
        layer, "_polygons", repair, geo.COORDINATES_TYPE, finite_coords
    )
    geom_type = (
        "IF(size(_polygons) = 1 AND geom.type = 'Polygon', 'Polygon', 'MultiPolygon')"
    )
    result = with_columns(
        repaired, geom=f"named_struct('type', {geom_type}, 'coordinates', _polygons)"
    )
    return result.drop("_polygons", "box")


def simplify_shapes(layer: DataFrame, tolerance_m: float) -> DataFrame:
    """Add ``thinned``, the geometry simplified within ``tolerance_m`` metres, and ``kept``, its vertex indices."""
    lon_scale = geo.METRES_PER_LON
    lat_scale = geo.METRES_PER_LAT

    def get_retained_indices(column: pa.Array) -> pa.Array:
        return simplify_rings(column, lon_scale, lat_scale, tolerance_m)

    coordinates = """zip_with(geom.coordinates, kept, (rings, of_rings) ->
        zip_with(rings, of_rings, (ring, indices) -> transform(indices, i -> ring[i])))"""
    simplified_geom = f"IF(geom IS NULL, NULL, named_struct('type', geom.type, 'coordinates', {coordinates}))"
    indexed = with_arrow_udf_column(
        layer,
        "kept",
        get_retained_indices,
        "array<array<array<int>>>",
        "geom.coordinates",
    )
    return indexed.selectExpr("*", f"{simplified_geom} AS thinned")


def outline_boxes(boxes: DataFrame, key: str, cells_per_degree: int) -> DataFrame:
    """Dissolve the grid cells touched by each key's ``box`` values into ``geom`` and ``n_cells`` per key and tile.

    A boundary edge belongs to exactly one cell, so an aggregation finds the boundary and the UDF only polygonizes it.
    """

    def polygonize_boundaries(column: pa.Array) -> pa.Array:
        boundaries = (
            [(tuple(edge[:2]), tuple(edge[2:])) for edge in edges]
            for edges in column.to_pylist()
        )
        polygons = [polygonize(boundary, cells_per_degree) for boundary in boundaries]
        return pa.array(polygons, pa.list_(pa.list_(pa.list_(pa.list_(pa.float64())))))

    x_expr, y_expr = (
        geo.explode_grid_cells("box", axis, f"{1 / cells_per_degree!r}D")
        for axis in ("lon", "lat")
    )
    cells = boxes.selectExpr(key, "box", f"{x_expr} AS x").selectExpr(
        key, "x", f"{y_expr} AS y"
    )
    ccw_edges = """array(array(x, y, x + 1, y), array(x + 1, y, x + 1, y + 1),
        array(x + 1, y + 1, x, y + 1), array(x, y + 1, x, y))"""
    tile_keys = [key, "sheet_x", "sheet_y"]
    edges = cells.distinct().selectExpr(
        key,
        f"floor(x / {SHEET_CELLS}) AS sheet_x",
        f"floor(y / {SHEET_CELLS}) AS sheet_y",
        f"explode({ccw_edges}) AS side",
    )
    midpoint = ["side[0] + side[2] AS middle_x", "side[1] + side[3] AS middle_y"]
    boundary = aggregate(
        edges.repartition(*tile_keys),
        [*tile_keys, *midpoint],
        side="first(side)",
        n="count(*)",
    ).where("n = 1")
    tiles = aggregate(
        boundary,
        tile_keys,
        sides="collect_list(side)",
        n_cells="sum(side[0] * (side[3] - side[1]))",
    )
    outlined = with_arrow_udf_column(
        tiles, "polygons", polygonize_boundaries, geo.COORDINATES_TYPE, "sides"
    )
    return outlined.selectExpr(
        *tile_keys,
        "n_cells",
        "named_struct('type', 'MultiPolygon', 'coordinates', polygons) AS geom",
    )


def _with_ring_checks(df: DataFrame, name: str, ring_col: str) -> DataFrame:
    edges = geo.extract_edges(f"named_struct('coordinates', array(array({ring_col})))")
    return with_arrow_udf_column(
        df,
        name,
        inspect,
        "crosses_itself boolean, is_simple boolean, direction int",
        edges,
    )
