"""Spatial analysis of flood extents against building footprints, districts and damage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.geometry import has_shape
from tidemark.operators.joins import lookup_join
from tidemark.operators.overlay import covered_area, covered_area_by_tiles
from tidemark.operators.rollup import aggregate, sum_measures
from tidemark.operators.spatial import (
    distinct_shapes,
    intersects_join,
    nearest_join,
    select_shapes,
    within_join,
)
from tidemark.runtime import collect_bounded, materialize

# Each survey is a flight over the whole area, so few are expected. Collecting survey IDs fails above this limit.
MAX_SURVEYS = 100_000


def deduplicate_extents(extents: DataFrame) -> DataFrame:
    """Deduplicate extents by survey and geometry, keeping ``n_copies``, the min ID, max depth and earliest time."""
    agg_exprs = {
        "extent_id": "min(extent_id)",
        "depth_ft": "max(depth_ft)",
        "observed_at": "min(observed_at)",
    }
    return materialize(
        distinct_shapes(extents, "survey_id", n_copies="count(*)", **agg_exprs).drop(
            "shape_key"
        )
    )


def find_submerged_footprints(footprints: DataFrame, extents: DataFrame) -> DataFrame:
    """Return the (footprint, extent) pairs where the footprint lies entirely within that extent."""
    pairs = within_join(
        select_shapes(footprints, "footprint_id", "bin"),
        select_shapes(extents, "extent_id", "survey_id"),
    )
    return pairs.select("footprint_id", "extent_id", "survey_id", "bin")


def join_footprints_to_extents(footprints: DataFrame, extents: DataFrame) -> DataFrame:
    """Join each footprint with a non-null BIN to every extent it intersects."""
    return intersects_join(
        select_shapes(footprints.where("bin IS NOT NULL"), "footprint_id", "bin"),
        extents,
    )


def find_flooded_bins(footprints: DataFrame, extents: DataFrame) -> DataFrame:
    """Return one row per survey and flooded building.

    Extents are deduplicated before the spatial join, but duplicates still count towards ``n_extents``.
    """
    stack_expr = """stack(2, false, footprint_id, 1L, double(NULL), CAST(NULL AS TIMESTAMP_NTZ),
        true, extent_id, n_copies, depth_ft, observed_at) AS (is_extent, id, n, depth_ft, observed_at)"""
    intersections = join_footprints_to_extents(footprints, deduplicate_extents(extents))
    return aggregate(
        intersections.selectExpr("survey_id", "bin", stack_expr).distinct(),
        ["survey_id", "bin"],
        n_footprints="count_if(NOT is_extent)",
        n_extents="sum(IF(is_extent, n, 0))",
        max_depth_ft="max(depth_ft)",
        first_observed_at="min(observed_at)",
    )


def compute_footprint_coverage(
    footprints: DataFrame, extents: DataFrame, min_m2: float = 1
) -> DataFrame:
    """Compute the flooded area and share of each footprint per survey. Overlapping extents are not double-counted."""
    coverage = covered_area(
        footprints, deduplicate_extents(extents), "footprint_id", "survey_id"
    )
    return coverage.where(f"covered_m2 >= {min_m2}").selectExpr(
        "survey_id",
        "footprint_id",
        "covered_m2 AS wet_m2",
        "least(covered_m2 / subject_m2, 1) AS wet_share",
    )


def compute_district_coverage(districts: DataFrame, extents: DataFrame) -> DataFrame:
    """Compute the exact flooded area per survey for every district that has a geometry."""
    districts_with_geom = districts.where(has_shape())
    district_surveys = districts_with_geom.selectExpr(
        "district_id", f"explode({_survey_ids_literal(extents)}) AS survey_id"
    )
    coverage = covered_area_by_tiles(
        districts_with_geom, deduplicate_extents(extents), "district_id", "survey_id"
    )
    return district_surveys.join(coverage, district_surveys.columns, "left").selectExpr(
        *district_surveys.columns, "coalesce(covered_m2, 0) AS flooded_m2"
    )


def compare_mapped_and_reported(
    valid: DataFrame, district_bins: DataFrame, flooded_bins: DataFrame
) -> DataFrame:
    """Count buildings per district by mapped flood status and reported basement status."""
    mapped_bins = aggregate(flooded_bins, ["bin"], was_mapped="true")
    reported_bins = aggregate(valid, ["bin"], is_flooded="max(basement_flooded)")
    status_expr = "CASE WHEN is_flooded THEN 'flooded' WHEN NOT is_flooded THEN 'dry' ELSE 'silent' END"
    return aggregate(
        district_bins.join(mapped_bins, "bin", "left").join(
            reported_bins, "bin", "left"
        ),
        [
            "district_id",
            "was_mapped IS NOT NULL AS mapped",
            f"{status_expr} AS reported",
        ],
        n_bins="count(*)",
    )


def build_outreach_list(
    valid: DataFrame,
    inspections: DataFrame,
    flooded_bins: DataFrame,
    address_points: DataFrame,
):
    """List flooded buildings that have neither a valid report nor an inspection, with an address to visit."""
    flooded = aggregate(
        flooded_bins,
        ["bin"],
        n_surveys="count(*)",
        max_depth_ft="max(max_depth_ft)",
        first_observed_at="min(first_observed_at)",
    )
    contacted_bins = valid.select("bin").union(inspections.select("bin")).distinct()
    addresses = aggregate(address_points, ["bin"], address_id="min(address_id)")
    return flooded.join(contacted_bins, "bin", "left_anti").join(
        addresses, "bin", "left"
    )


def compute_flood_transitions(extents: DataFrame, flooded_bins: DataFrame) -> DataFrame:
    """Count buildings per survey that are newly flooded, still flooded, flooded again or no longer flooded."""
    surveys = extents.sparkSession.sql(
        f"SELECT posexplode({_survey_ids_literal(extents)}) AS (survey_no, survey_id)"
    )
    # Each window partition has at most one row per survey.
    bin_window = "OVER (PARTITION BY bin ORDER BY survey_no)"
    survey_gaps = flooded_bins.join(surveys.hint("broadcast"), "survey_id").selectExpr(
        "survey_no",
        f"survey_no - lag(survey_no) {bin_window} AS since_wet",
        f"lead(survey_no) {bin_window} - survey_no AS until_wet",
    )
    state_expr = "CASE WHEN since_wet IS NULL THEN 'first_wet' WHEN since_wet = 1 THEN 'still_wet' ELSE 'wet_again' END"
    events = survey_gaps.selectExpr(
        f"stack(2, survey_no, {state_expr}, survey_no + 1, IF(until_wet = 1, NULL, 'dried')) AS (survey_no, state)"
    )
    states = ("still_wet", "first_wet", "wet_again", "dried")
    counts = aggregate(
        events,
        ["survey_no"],
        **{name: f"count_if(state = '{name}')" for name in states},
    )
    totals = aggregate(
        surveys.join(counts, "survey_no", "left"),
        ["survey_id"],
        **sum_measures(*states),
    )
    return totals.selectExpr(
        "survey_id", "still_wet + first_wet + wet_again AS wet_bins", *states
    )


def compute_claim_distances(
    valid: DataFrame, footprints: DataFrame, extents: DataFrame, radius_m: float = 200
) -> DataFrame:
    """Find the nearest flood extent within ``radius_m`` of each footprint whose basement was reported flooded."""
    claimed_bins = valid.where("basement_flooded").select("bin").distinct()
    footprints_with_geom = select_shapes(footprints, "footprint_id", "bin").where(
        has_shape()
    )
    claims = materialize(
        lookup_join(footprints_with_geom, claimed_bins, ["bin"]).drop("bin")
    )
    nearest = nearest_join(
        claims,
        select_shapes(extents, "extent_id"),
        radius_m,
        ["footprint_id"],
        "extent_id",
    )
    return claims.join(nearest, "footprint_id", "left").select(
        "footprint_id", "extent_id", "distance_m"
    )


def _survey_ids_literal(extents: DataFrame) -> str:
    """Return a SQL array literal of all survey IDs in ascending order."""
    rows = collect_bounded(
        extents.select("survey_id").distinct(), MAX_SURVEYS, "flood surveys"
    )
    return f"CAST(array({', '.join(f'{survey_id}L' for (survey_id,) in sorted(rows))}) AS array<bigint>)"
