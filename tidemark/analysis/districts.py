"""Aggregate damage reports by community district.

A report is assigned to each district that fully contains a footprint with the report's bin. All counts are additive,
so reports are pre-aggregated to one row per bin before joining. This also avoids skew from hot bins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.geometry import has_shape, shape_key
from tidemark.operators.columns import narrow_counts
from tidemark.operators.overlay import overlap_join
from tidemark.operators.rollup import (
    aggregate,
    count_flags,
    sum_by_geometry,
    sum_measures,
    top_per_group,
)
from tidemark.operators.spatial import select_shapes, with_point, within_join
from tidemark.presets.reports import (
    COUNTS,
    FLAG_COUNTS,
    HAS_DAMAGE,
    HAS_REAL_BIN,
    IS_VALID,
)
from tidemark.runtime import evaluate_once, materialize

# Sentinel value for rows that have no district.
NO_DISTRICT = -1


def join_footprints_to_districts(
    footprints: DataFrame, districts: DataFrame, *district_columns: str
) -> DataFrame:
    """Join each footprint to the districts that contain it.

    Returns ``footprint_id``, ``bin`` and ``district_columns`` (``district_id`` by default).
    """
    district_shapes = select_shapes(districts, *(district_columns or ["district_id"]))
    return within_join(
        select_shapes(footprints, "footprint_id", "CAST(bin AS STRING) AS bin"),
        district_shapes,
    )


def map_bins_to_districts(footprints: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the distinct (``bin``, ``district_id``) pairs where the district contains one of the bin's footprints."""
    footprint_districts = join_footprints_to_districts(
        footprints.where("bin IS NOT NULL"), districts
    )
    return footprint_districts.select("bin", "district_id").distinct()


def map_bins_to_district_geometries(
    footprints: DataFrame, districts: DataFrame
) -> DataFrame:
    """Return the report weight (``times``) for each ``bin`` and district geometry, keyed by ``shape_key``."""
    footprint_districts = join_footprints_to_districts(
        footprints, districts, f"{shape_key()} AS shape_key"
    )
    return aggregate(footprint_districts, ["bin", "shape_key"], times="count(*)")


def count_by_district_geometry(valid: DataFrame, bin_weights: DataFrame) -> DataFrame:
    """Compute the five ``COUNTS`` measures per district ``shape_key``, weighted by ``times``."""
    per_bin = count_flags(valid, ["bin"], FLAG_COUNTS, "total_reports")
    weighted_sums = {name: f"sum(times * {name})" for name in COUNTS}
    return aggregate(bin_weights.join(per_bin, "bin"), ["shape_key"], **weighted_sums)


def attach_district_geometry(counts: DataFrame, districts: DataFrame) -> DataFrame:
    """Convert counts by ``shape_key`` to publishable features: lowest ``district_id``, 32-bit counts and ``geom``."""
    features = sum_by_geometry(counts, districts, "district_id", COUNTS)
    return narrow_counts(features, *COUNTS).select("district_id", *COUNTS, "geom")


def count_damage_by_district(
    valid: DataFrame, footprints: DataFrame, districts: DataFrame
) -> DataFrame:
    """Count reports, in total and by damage type, for each distinct district geometry that has reports.

    A report is counted once per (footprint, containing district row) pair for its bin. Footprints that cross a
    district boundary are excluded, and a district that is listed twice is double-counted.
    """
    return attach_district_geometry(
        count_by_district_geometry(
            valid, map_bins_to_district_geometries(footprints, districts)
        ),
        districts,
    )


def reconcile_report_counts(
    reports: DataFrame, footprints: DataFrame, districts: DataFrame
) -> DataFrame:
    """Reconcile all received reports against :func:`count_damage_by_district`.

    Returns the number of reports per channel and outcome, and how many times they were counted.
    """
    validated = evaluate_once(reports, "is_valid", IS_VALID)
    report_counts = aggregate(
        validated,
        ["channel", "is_valid", "IF(is_valid, bin, NULL) AS bin"],
        n="count(*)",
    )
    shape_flags = aggregate(footprints, ["bin"], has_shape=f"max({has_shape()})")
    pair_counts = aggregate(
        join_footprints_to_districts(footprints, districts), ["bin"], n_pairs="count(*)"
    )
    outcome = """CASE WHEN NOT is_valid THEN 'rejected' WHEN is_valid IS NULL THEN 'unknown'
        WHEN has_shape IS NULL THEN 'no_footprint' WHEN NOT has_shape THEN 'no_shape'
        WHEN n_pairs IS NULL THEN 'no_district' WHEN n_pairs = 1 THEN 'counted_once' ELSE 'counted_repeatedly' END"""
    return aggregate(
        report_counts.join(shape_flags, "bin", "left").join(pair_counts, "bin", "left"),
        ["channel", f"{outcome} AS outcome"],
        n_reports="sum(n)",
        times_counted="sum(n * coalesce(n_pairs, 0))",
    )


def count_by_point_and_footprint(
    valid: DataFrame, footprints: DataFrame, districts: DataFrame
) -> DataFrame:
    """Count the reports matched to each district row by coordinates, by building footprint, and by both."""
    points = materialize(valid.select("bin", "longitude", "latitude"))
    point_districts = within_join(
        with_point(points), select_shapes(districts, "district_id")
    )
    by_point = aggregate(point_districts, ["bin", "district_id"], by_point="count(*)")
    by_footprint = map_bins_to_districts(footprints, districts).join(
        aggregate(points, ["bin"], by_footprint="count(*)"), "bin"
    )
    comparison = by_point.join(by_footprint, ["bin", "district_id"], "full").selectExpr(
        "*", "IF(by_footprint IS NULL, NULL, by_point) AS by_both"
    )
    return _fill_missing_districts(
        comparison, districts, "by_point", "by_footprint", "by_both"
    )


def compute_damage_rates(
    valid: DataFrame, footprints: DataFrame, districts: DataFrame
) -> DataFrame:
    """Compute each district row's damage rate and building counts: total, reported, damaged, and uninsured damaged."""
    per_bin = aggregate(
        valid,
        ["bin"],
        reported="true",
        damaged=f"max({HAS_DAMAGE})",
        insured="max(insurance)",
    )
    footprint_counts = aggregate(
        join_footprints_to_districts(footprints, districts),
        ["district_id", "bin"],
        n="count(*)",
    )
    buildings = footprint_counts.join(per_bin, "bin", "left").selectExpr(
        "district_id",
        "n AS n_buildings",
        "IF(reported, n, 0) AS n_reported",
        "IF(damaged, n, 0) AS n_damaged",
        "IF(damaged AND NOT insured, n, 0) AS n_uninsured",
    )
    totals = _fill_missing_districts(buildings, districts, *buildings.columns[1:])
    return totals.selectExpr("*", "try_divide(n_damaged, n_buildings) AS damage_rate")


def compute_borough_subtotals(
    valid: DataFrame, footprints: DataFrame, districts: DataFrame
) -> DataFrame:
    """Count reports and buildings per district, per borough and overall, deduplicated within each group."""
    footprint_districts = join_footprints_to_districts(
        footprints,
        districts,
        "coalesce(borough, 'UNKNOWN') AS name",
        "coalesce(district_code, 0) AS code",
    )
    group_keys = ["grain", "borough", "district_code"]
    grains = f"stack(3, 'district', name, code, 'borough', name, {NO_DISTRICT}, 'all', 'ALL', {NO_DISTRICT})"
    bin_groups = footprint_districts.selectExpr(
        "bin", f"{grains} AS ({', '.join(group_keys)})"
    ).distinct()
    per_bin = aggregate(valid, ["bin"], n="count(*)", damaged=f"max({HAS_DAMAGE})")
    return aggregate(
        bin_groups.join(per_bin, "bin"),
        group_keys,
        n_reports="sum(n)",
        n_bins="count(*)",
        n_damaged_bins="count_if(damaged)",
    )


def get_top_buildings(
    valid: DataFrame, footprints: DataFrame, districts: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` buildings in each district by number of damage reports."""
    per_bin = aggregate(
        valid.where(f"{HAS_DAMAGE} AND {HAS_REAL_BIN}"),
        ["bin"],
        n_damage_reports="count(*)",
        last_received_at="max(received_at)",
    )
    candidates = map_bins_to_districts(footprints, districts).join(per_bin, "bin")
    ranked = top_per_group(candidates, ["district_id"], "n_damage_reports DESC, bin", k)
    return ranked.select(
        "district_id", "place", "bin", "n_damage_reports", "last_received_at"
    )


def border_assignments(
    footprints: DataFrame, districts: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Assign each footprint that no district fully contains to the district with the largest overlap."""
    contained = join_footprints_to_districts(footprints, districts).select(
        "footprint_id"
    )
    footprint_shapes = select_shapes(footprints, "footprint_id").where(has_shape())
    unmatched = materialize(
        footprint_shapes.join(contained, "footprint_id", "left_anti")
    )
    overlaps = overlap_join(
        unmatched, select_shapes(districts, "district_id"), with_own_area=True
    )
    shares = overlaps.selectExpr(
        "*", "try_divide(least(overlap_m2, left_m2), left_m2) AS share"
    )
    ranked = shares.where(f"share >= {min_share}").selectExpr(
        "*",
        "IF(share >= max(share) OVER (PARTITION BY footprint_id) - 1e-6D, district_id, NULL) AS leader",
    )
    best_matches = aggregate(
        ranked,
        ["footprint_id"],
        n="count(*)",
        district_id="min(leader)",
        area_share="min_by(share, leader)",
    )
    return unmatched.join(best_matches, "footprint_id", "left").selectExpr(
        "footprint_id",
        "CAST(coalesce(n, 0) AS INT) AS n_districts",
        "district_id",
        "area_share",
    )


def compute_redistricting_impact(
    valid: DataFrame,
    footprints: DataFrame,
    old_districts: DataFrame,
    new_districts: DataFrame,
) -> DataFrame:
    """Count footprints and reports for each pair of old and new ``district_code``.

    The two district releases are unioned so that only one spatial join is needed.
    """
    releases = old_districts.selectExpr(
        "district_code AS old_code", "int(NULL) AS new_code", "geom"
    ).union(
        new_districts.selectExpr("int(NULL)", "try_cast(district_code AS INT)", "geom")
    )
    footprints_with_shape = footprints.where(has_shape()).select("footprint_id", "bin")
    footprint_districts = join_footprints_to_districts(
        footprints, releases, "old_code", "new_code"
    )
    transitions = aggregate(
        footprint_districts.unionByName(
            footprints_with_shape, allowMissingColumns=True
        ),
        ["footprint_id", "bin"],
        old_code=f"coalesce(min(old_code), {NO_DISTRICT})",
        new_code=f"coalesce(min(new_code), {NO_DISTRICT})",
    )
    per_bin = aggregate(transitions, ["bin", "old_code", "new_code"], n="count(*)")
    return aggregate(
        per_bin.join(aggregate(valid, ["bin"], on_bin="count(*)"), "bin", "left"),
        ["old_code", "new_code"],
        n_footprints="sum(n)",
        n_reports="sum(n * coalesce(on_bin, 0))",
    )


def _fill_missing_districts(
    counts: DataFrame, districts: DataFrame, *columns: str
) -> DataFrame:
    padded = counts.unionByName(
        districts.select("district_id"), allowMissingColumns=True
    )
    return aggregate(padded, ["district_id"], **sum_measures(*columns))
