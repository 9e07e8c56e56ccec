"""Compute exact areas of shapes, their intersections and their unions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tidemark.functions import geometry as geo
from tidemark.kernels.slabs import common_area, dissolve
from tidemark.operators.grid import bbox_join, with_box
from tidemark.operators.joins import balanced_join
from tidemark.operators.rollup import aggregate
from tidemark.operators.spatial import distinct_shapes, with_box_coverage, select_shapes
from tidemark.runtime import (
    evaluate_once,
    materialize,
    get_shuffle_partitions,
    spread,
    compute_num_partitions,
    with_arrow_udf_column,
)

# Approximate maximum number of covering shapes collected into one row.
MAX_GATHERED = 32


def with_area(df: DataFrame, name: str, *layers: str) -> DataFrame:
    """Add the intersection area of ``layers`` in square metres. Each is a shape's edges, or an array of shapes to union."""
    areas = with_arrow_udf_column(df, name, common_area, "double", *layers)
    return areas.withColumn(name, expr(f"{name} * {geo.M2_PER_SQUARE_DEGREE}"))


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    condition: str = "true",
    with_own_area: bool = False,
) -> DataFrame:
    """Join shapes that may overlap, adding ``overlap_m2`` and optionally the left shape's area as ``left_m2``."""
    areas = with_area(
        clip_join(left, right, condition), "overlap_m2", "left_edges", "piece"
    )
    if with_own_area:
        areas = with_area(areas, "left_m2", "left_edges")
    return areas.drop("left_edges", "piece")


def overlapping_pairs(layer: DataFrame, key: str, min_m2: float) -> DataFrame:
    """Self-join rows overlapping by at least ``min_m2``. Returns ``overlap_m2`` and structs ``a`` (lower key) and ``b``.

    Identical shapes are deduplicated before the spatial join and area calculation.
    """
    shapes = materialize(distinct_shapes(layer, n_copies="count(*)"))
    first = shapes.selectExpr("shape_key AS first", "n_copies", "geom", "box")
    second = shapes.selectExpr("shape_key AS second", "geom", "box")
    overlaps = overlap_join(
        first, second, "first < second OR first = second AND n_copies > 1"
    )
    records = materialize(
        layer.select(expr(geo.shape_key()), struct(*layer.drop("geom", "box").columns))
    )
    with_first = materialize(
        overlaps.where(f"overlap_m2 >= {min_m2}").join(
            records.toDF("first", "x"), "first"
        )
    )
    pairs = balanced_join(with_first, records.toDF("second", "y"), ["second"]).where(
        f"first < second OR x.{key} < y.{key}"
    )
    return pairs.selectExpr(
        "overlap_m2",
        f"IF(x.{key} < y.{key}, x, y) AS a",
        f"IF(x.{key} < y.{key}, y, x) AS b",
    )


def clip_join(left: DataFrame, right: DataFrame, condition: str = "true") -> DataFrame:
    """Join rows whose boxes overlap with positive area, adding ``left_edges`` and the right shape's nearby ``piece``."""
    pairs = bbox_join(with_box(left), with_box(right)).where(
        f"""({condition}) AND left_box.min_lon < right_box.max_lon AND right_box.min_lon < left_box.max_lon
        AND left_box.min_lat < right_box.max_lat AND right_box.min_lat < left_box.max_lat"""
    )
    candidates = with_box_coverage(pairs, "left_box").where("_covered IS NOT FALSE")
    with_edges = candidates.selectExpr(
        "*", f"{geo.extract_edges('left_geom')} AS left_edges", "_beside AS piece"
    )
    return with_edges.drop(
        "left_box", "right_box", "left_geom", "_window", "_beside", "_covered"
    )


def collect_pieces(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Return one row per key with ``pieces``, a short array of shapes with the same union as the key's input pieces.

    Keys with many overlapping shapes are first dissolved in batches using a tree reduction,
    so that no single task has to hold them all.
    """
    pieces = materialize(pieces.select(*keys, "piece"))
    key_counts = aggregate(pieces, keys, n="count(*)")
    max_count, total = key_counts.selectExpr(
        "coalesce(max(n), 0)", "coalesce(sum(n), 0)"
    ).first()
    if max_count > MAX_GATHERED:
        pieces = pieces.distinct().join(materialize(key_counts), keys)
        while max_count > MAX_GATHERED:
            batch_expr = f"pmod(xxhash64(piece), ceil(n / {MAX_GATHERED})) AS batch"
            batches = aggregate(
                pieces.where(f"n > {MAX_GATHERED}"),
                [*keys, "n", batch_expr],
                pieces="collect_list(piece)",
            )
            dissolved = with_arrow_udf_column(
                batches, "piece", dissolve, geo.EDGES_TYPE, "pieces"
            ).selectExpr(*keys, "piece", f"ceil(n / {MAX_GATHERED})")
            pieces = materialize(pieces.where(f"n <= {MAX_GATHERED}").union(dissolved))
            max_count = math.ceil(max_count / MAX_GATHERED)
    # The rows are small but expensive to process, so AQE must not coalesce their partitions.
    repartitioned = pieces.repartition(
        compute_num_partitions(pieces.sparkSession, total), *keys
    )
    return aggregate(repartitioned, keys, pieces="collect_list(piece)")


def covered_area(
    subjects: DataFrame, covers: DataFrame, subject_key: str, cover_group: str
) -> DataFrame:
    """Compute ``covered_m2`` (by the group's union) and total ``subject_m2`` per small subject and cover group."""
    subjects = subjects.select(subject_key, "geom")
    pieces = clip_join(subjects, select_shapes(covers, cover_group))
    collected = collect_pieces(pieces, [subject_key, cover_group]).join(
        subjects, subject_key
    )
    areas = with_area(
        with_area(collected, "covered_m2", geo.extract_edges(), "pieces"),
        "subject_m2",
        geo.extract_edges(),
    )
    return areas.drop("geom", "pieces")


def covered_area_by_tiles(
    regions: DataFrame,
    covers: DataFrame,
    region_key: str,
    cover_group: str,
    tile_degrees: float = 2**-8,
) -> DataFrame:
    """Sum ``covered_m2`` tile by tile, for regions too large to collect their covering shapes into one row.

    Tiles are generated only within the regions' overall bounding box, even if a covering shape has an outlier vertex.
    """
    tile_size = f"{tile_degrees!r}D"
    west, south, east, north = (
        f"({index}) * {tile_size}"
        for index in ("tile_x", "tile_y", "tile_x + 1", "tile_y + 1")
    )
    tile_box = geo.make_box(west, south, east, north)
    corners = f"array({west}, {south}), array({east}, {south}), array({east}, {north}), array({west}, {north})"
    tile_geom = f"named_struct('type', 'Polygon', 'coordinates', array(array(array({corners}))))"

    regions = with_box(select_shapes(regions, region_key))
    extent = regions.selectExpr(
        "min(box.min_lon)", "min(box.min_lat)", "max(box.max_lon)", "max(box.max_lat)"
    ).first()
    bounds = geo.make_box(*(f"{coord or 0.0!r}D" for coord in extent))
    candidates = with_box(spread(select_shapes(covers, cover_group))).where(
        geo.boxes_intersect("box", bounds)
    )
    shapes = evaluate_once(candidates, "edges", geo.extract_edges()).selectExpr(
        cover_group, "edges", f"{geo.box_intersection('box', bounds)} AS box"
    )
    bands = shapes.selectExpr(
        "*", f"{geo.explode_grid_cells('box', 'lat', tile_size)} AS tile_y"
    )
    bands = evaluate_once(
        bands,
        "edges",
        f"filter(edges, e -> {geo.edge_overlaps_latitudes(south, north)})",
    )
    bands = bands.repartition(
        get_shuffle_partitions(covers.sparkSession), "tile_y", "box"
    )
    tiled = bands.selectExpr(
        "*", f"{geo.explode_grid_cells('box', 'lon', tile_size)} AS tile_x"
    )
    pieces = evaluate_once(
        tiled, "piece", geo.ray_candidate_edges("edges", tile_box)
    ).where("size(piece) > 0")
    tiles = collect_pieces(pieces, [cover_group, "tile_x", "tile_y"]).selectExpr(
        cover_group, "pieces", f"{tile_geom} AS geom", f"{tile_box} AS box"
    )
    parts = clip_join(tiles, regions)
    areas = with_area(parts, "part_m2", "left_edges", "piece", "pieces")
    return aggregate(areas, [region_key, cover_group], covered_m2="sum(part_m2)")
