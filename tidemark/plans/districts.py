"""Damage metrics and exports by community district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.analysis import districts
from tidemark.jobs import incremental, publish
from tidemark.plans.inputs import Inputs
from tidemark.plans.layers import GEOM_SUMMARY
from tidemark.runtime import materialize, scratch_folder
from tidemark.sources.geojson import code_value_expr
from tidemark.sources.store import Store


def district_damage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid reports and each damage type per district, and publish the counts as GeoJSON."""
    data = Inputs(spark, data_dir)
    path = f"{scratch_folder(spark, 'exports')}/{publish.DISTRICT_COUNTS_FILE}"
    return publish.write_district_counts(
        data.valid(), data.footprints(), data.districts(), path
    ).drop("geom")


def export_damage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every valid report with its building as one gzipped GeoJSON collection, and read the features back."""
    data = Inputs(spark, data_dir)
    path = f"{scratch_folder(spark, 'exports')}/{publish.GZIPPED_REPORTS_FILE}"
    exported = publish.write_reports(
        data.valid_as_stored(), data.footprints(), path, compress=True
    )
    return exported.selectExpr("* EXCEPT (geom)", *GEOM_SUMMARY)


def export_reports_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish report features as gzipped newline-delimited files partitioned by district, and return the manifest."""
    data = Inputs(spark, data_dir)
    output_dir = f"{scratch_folder(spark, 'exports')}/reports_by_district"
    return publish.write_reports_by_district(
        data.valid_as_stored(),
        data.footprints(),
        data.districts(),
        output_dir,
        compress=True,
    )


def refresh_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the district counts after each weekly refresh."""
    data = Inputs(spark, data_dir)
    store = Store.scratch(spark, "refresh")
    path = f"{store.path}/exports/{publish.DISTRICT_COUNTS_FILE}"
    return incremental.refresh_district_counts(
        store, data.reports(), data.footprints(), data.districts(), path
    )


def footprints_within_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each footprint to every district that fully contains it."""
    data = Inputs(spark, data_dir)
    return districts.join_footprints_to_districts(
        data.footprints(), data.districts()
    ).select("footprint_id", "district_id", "bin")


def assign_border_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each footprint not contained in any district to the district with the largest overlap."""
    data = Inputs(spark, data_dir)
    return districts.border_assignments(data.footprints(), data.districts())


def reconcile_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile received reports with the district counts, explaining those omitted or counted more than once."""
    data = Inputs(spark, data_dir)
    return districts.reconcile_report_counts(
        data.reports(), data.footprints(), data.districts()
    )


def count_reports_by_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per district both by report coordinates and by building footprint."""
    data = Inputs(spark, data_dir)
    return districts.count_by_point_and_footprint(
        data.valid(), data.footprints(), data.districts()
    )


def district_damage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rates of damaged and uninsured buildings per district."""
    data = Inputs(spark, data_dir)
    return districts.compute_damage_rates(
        data.valid(), data.footprints(), data.districts()
    )


def borough_damage_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute district, borough and grand totals for the situation report."""
    data = Inputs(spark, data_dir)
    return districts.compute_borough_subtotals(
        data.valid(), data.footprints(), data.districts()
    )


def top_buildings_per_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten buildings per district by inspection priority."""
    data = Inputs(spark, data_dir)
    return districts.get_top_buildings(
        data.valid(), data.footprints(), data.districts()
    )


def district_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buildings and reports that the downloaded boundary revision would reassign."""
    data = Inputs(spark, data_dir)
    revised = data.features("district_documents").selectExpr(
        f"{code_value_expr('district_code')} AS district_code", "geom"
    )
    return districts.compute_redistricting_impact(
        data.valid(), data.footprints(), data.districts(), materialize(revised)
    )
