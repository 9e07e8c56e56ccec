"""Match reports to addresses and buildings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.analysis import geocoding, networks
from tidemark.jobs.corrections import recover_from_quarantine
from tidemark.jobs.ingest import quarantine
from tidemark.plans.inputs import Inputs
from tidemark.presets.reports import valid_reports
from tidemark.runtime import spread
from tidemark.sources.store import Store


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each report's address to a standard house number and street."""
    return geocoding.standard_addresses(spread(Inputs(spark, data_dir).reports()))


def geocode_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each report exactly against the address register and flag coordinate mismatches."""
    data = Inputs(spark, data_dir)
    return geocoding.geocode_exact(spread(data.reports()), data.address_points())


def geocode_misspelt_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match reports with no exact match to the closest entry in the address register."""
    data = Inputs(spark, data_dir)
    return geocoding.geocode_fuzzy(spread(data.reports()), data.address_points())


def assign_bin_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the containing or nearest building for each report without a usable BIN."""
    data = Inputs(spark, data_dir)
    return geocoding.find_bins_by_location(data.reports(), data.footprints())


def check_coordinates_against_footprint(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Compute the distance from each valid report's coordinates to the building it references."""
    data = Inputs(spark, data_dir)
    return geocoding.check_report_coordinates(
        valid_reports(spread(data.reports())), data.footprints()
    )


def recover_quarantined_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid reports, then move those that can be matched to a building to the valid table."""
    data = Inputs(spark, data_dir)
    store = Store.scratch(spark, "recover")
    quarantine(store, data.reports())
    return recover_from_quarantine(store, data.footprints(), data.address_points())


def link_building_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group BINs that are linked by shared addresses in valid reports."""
    return networks.resolve_building_identities(
        valid_reports(spread(Inputs(spark, data_dir).reports()))
    )
