"""Compare mapped flood extents with buildings, districts and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.analysis import districts, floods, networks
from tidemark.plans.inputs import Inputs
from tidemark.sources.store import Store


def footprints_within_flood_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each footprint to every flood extent that fully contains it."""
    data = Inputs(spark, data_dir)
    return floods.find_submerged_footprints(data.footprints(), data.extents())


def flood_affected_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the list of affected buildings of each survey, in a table partitioned by survey."""
    table = Store.scratch(spark, "floods")["flood_affected_bins"]
    table.replace(
        _get_affected_bins(Inputs(spark, data_dir)), partition_by=["survey_id"]
    )
    return table.read()


def flood_cover_of_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flood coverage of each building footprint per survey."""
    data = Inputs(spark, data_dir)
    return floods.compute_footprint_coverage(data.footprints(), data.extents())


def flooded_area_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the flooded area per district and survey."""
    data = Inputs(spark, data_dir)
    return floods.compute_district_coverage(data.districts(), data.extents())


def flood_versus_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mapped flooding with reported basement flooding per district."""
    data = Inputs(spark, data_dir)
    district_bins = districts.map_bins_to_districts(data.footprints(), data.districts())
    return floods.compare_mapped_and_reported(
        data.valid(), district_bins, _get_affected_bins(data)
    )


def unreported_flooded_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the outreach list of flood-affected buildings with no valid report or inspection."""
    data = Inputs(spark, data_dir)
    return floods.build_outreach_list(
        data.valid(),
        data.inspections(),
        _get_affected_bins(data),
        data.address_points(),
    )


def flood_recession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track flood advance and recession between consecutive surveys."""
    data = Inputs(spark, data_dir)
    return floods.compute_flood_transitions(data.extents(), _get_affected_bins(data))


def flood_claim_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest flood extent to each building reported as flooded."""
    data = Inputs(spark, data_dir)
    return floods.compute_claim_distances(
        data.valid(), data.footprints(), data.extents()
    )


def flood_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each survey's connected flood extents into zones, with the buildings in each."""
    data = Inputs(spark, data_dir)
    return networks.merge_flood_zones(data.extents(), data.footprints())


def _get_affected_bins(data: Inputs) -> DataFrame:
    return floods.find_flooded_bins(data.footprints(), data.extents())
