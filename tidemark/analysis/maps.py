"""Spatial distribution of damage, independent of district boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tidemark.functions.geometry import M2_PER_SQUARE_DEGREE, pad_box
from tidemark.operators.clustering import (
    fit_kmeans_centres,
    density_clusters,
    with_nearest_centre,
)
from tidemark.operators.diffusion import propagate_scores
from tidemark.operators.grid import with_box
from tidemark.operators.joins import lookup_join
from tidemark.operators.neighbourhoods import EXPLODE_NEIGHBOUR_OFFSETS
from tidemark.operators.rollup import aggregate, count_flags, sum_measures
from tidemark.operators.shapes import outline_boxes
from tidemark.presets.reports import DAMAGE_COUNTS, HAS_DAMAGE
from tidemark.runtime import materialize

# Maximum distance between neighbouring building centres, and minimum neighbours of a core point (including itself).
NEIGHBOUR_METRES = 30
CORE_NEIGHBOURS = 4
# Critical z-score for a two-sided test at the 5% significance level.
SIGNIFICANT_Z = 1.96


def count_by_tile(
    valid: DataFrame, zooms: Sequence[int] = (8, 10, 12, 14, 16)
) -> DataFrame:
    """Count reports, damage flags and distinct buildings per web map tile, rolling up from the highest zoom level."""
    max_zoom = max(zooms)
    x = f"floor({2**max_zoom} * (longitude + 180) / 360) AS x"
    y = f"floor({2**max_zoom} * (1 - asinh(tan(radians(latitude))) / pi()) / 2) AS y"
    bin_counts = count_flags(valid, [x, y, "bin"], DAMAGE_COUNTS, "total_reports")
    return aggregate(
        bin_counts.selectExpr(
            "*", f"explode(array({', '.join(map(str, zooms))})) AS zoom"
        ),
        [
            "zoom",
            *(
                f"int(shiftright({axis}, {max_zoom} - zoom)) AS tile_{axis}"
                for axis in "xy"
            ),
        ],
        **sum_measures("total_reports", *DAMAGE_COUNTS),
        n_bins="count(DISTINCT bin)",
    )


def compute_hot_spots(valid: DataFrame, cells_per_degree: int = 1024) -> DataFrame:
    """Compute the Getis-Ord statistic of damaged buildings over the 3x3 neighbourhood of each cell with a report."""
    cell_keys = [
        f"int(floor(longitude * {cells_per_degree})) AS x",
        f"int(floor(latitude * {cells_per_degree})) AS y",
    ]
    cells = materialize(
        aggregate(valid, cell_keys, n=f"count(DISTINCT IF({HAS_DAMAGE}, bin, NULL))")
    )
    total_cells, mean, stddev = cells.selectExpr(
        "count(*)", "coalesce(avg(n), 0)", "coalesce(stddev_pop(n), 0)"
    ).first()

    neighbourhoods = aggregate(
        cells.selectExpr("*", EXPLODE_NEIGHBOUR_OFFSETS),
        ["x + step_x AS cell_x", "y + step_y AS cell_y"],
        n_damaged="max(IF(step_x = 0 AND step_y = 0, n, NULL))",
        w="count(*)",
        block_sum="sum(n)",
    )
    std_error = (
        f"{stddev!r}D * sqrt(try_divide(w * ({total_cells}L - w), {total_cells - 1}L))"
    )
    scored = neighbourhoods.where("n_damaged IS NOT NULL").selectExpr(
        "cell_x",
        "cell_y",
        "n_damaged",
        "int(w) AS n_cells",
        f"try_divide(block_sum - {mean!r}D * w, {std_error}) AS z_score",
    )
    return scored.selectExpr("*", f"(z_score > {SIGNIFICANT_Z}) IS TRUE AS is_hot")


def get_building_points(footprints: DataFrame) -> DataFrame:
    """Return the bounding ``box`` and its centre (``lon``, ``lat``) for each footprint that has a geometry."""
    return with_box(footprints).selectExpr(
        "footprint_id",
        "bin",
        "box",
        "(box.min_lon + box.max_lon) / 2 AS lon",
        "(box.min_lat + box.max_lat) / 2 AS lat",
    )


def get_damaged_points(valid: DataFrame, footprints: DataFrame) -> DataFrame:
    """Filter :func:`get_building_points` to buildings with any reported damage."""
    damaged_bins = valid.where(HAS_DAMAGE).select("bin").distinct()
    return materialize(
        lookup_join(get_building_points(footprints), damaged_bins, ["bin"]).drop("bin")
    )


def cluster_damaged_buildings(valid: DataFrame, footprints: DataFrame) -> DataFrame:
    """Assign damaged buildings to density-based clusters."""
    return density_clusters(
        get_damaged_points(valid, footprints),
        "footprint_id",
        NEIGHBOUR_METRES,
        CORE_NEIGHBOURS,
    )


def build_damage_outlines(
    valid: DataFrame,
    footprints: DataFrame,
    buffer_m: float = 10,
    cells_per_degree: int = 8192,
):
    """Outline each cluster of damaged buildings, buffered by ``buffer_m`` and snapped to a grid (about 12 m by default).

    A cluster spanning several map sheets yields one feature per sheet. ``n_buildings`` counts the whole cluster.
    """
    members = materialize(
        cluster_damaged_buildings(valid, footprints)
        .where("cluster_id IS NOT NULL")
        .select("cluster_id", "box")
    )
    padded = members.selectExpr("cluster_id", f"{pad_box('box', buffer_m)} AS box")
    outlines = materialize(outline_boxes(padded, "cluster_id", cells_per_degree))
    return lookup_join(
        outlines,
        aggregate(members, ["cluster_id"], n_buildings="count(*)"),
        ["cluster_id"],
    ).selectExpr(
        "cluster_id",
        "sheet_x",
        "sheet_y",
        "n_buildings",
        f"n_cells * {M2_PER_SQUARE_DEGREE / cells_per_degree**2!r}D AS area_m2",
        "geom",
    )


def locate_relief_centres(
    valid: DataFrame, footprints: DataFrame, k: int = 12, seed: int = 0
) -> DataFrame:
    """Place ``k`` relief centres by running k-means on damaged buildings, and assign each building to the nearest."""
    points = get_damaged_points(valid, footprints)
    return with_nearest_centre(points, fit_kmeans_centres(points, k, seed)).selectExpr(
        "footprint_id",
        "lon AS point_lon",
        "lat AS point_lat",
        "centre_no",
        "centre_lon",
        "centre_lat",
    )


def estimate_outage_rates(valid: DataFrame, footprints: DataFrame) -> DataFrame:
    """Compute each building's share of reports indicating a power outage, imputing missing rates from neighbours."""
    outage_rates = aggregate(valid, ["bin"], outage_score="avg(int(no_electricity))")
    points = lookup_join(
        get_building_points(footprints), outage_rates, ["bin"], "left"
    ).selectExpr(
        "footprint_id",
        "lon",
        "lat",
        "outage_score IS NOT NULL AS is_reported",
        "outage_score",
    )
    estimated = propagate_scores(
        points, "footprint_id", "outage_score", NEIGHBOUR_METRES
    )
    return estimated.select(
        "footprint_id", "n_neighbours", "is_reported", "outage_score"
    )
