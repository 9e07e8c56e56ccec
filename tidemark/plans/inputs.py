"""Shared inputs for the plans, read from a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.presets.inspections import get_accepted_inspections
from tidemark.presets.reports import FIELDS, to_stored_schema, valid_reports
from tidemark.runtime import scratch_folder, spread
from tidemark.sources.dataset import read_table
from tidemark.sources.geojson import explode_features, parse_pages
from tidemark.sources.landing import write_landing_files


class Inputs:
    """Input tables for one storm. Each DataFrame accessor returns a new lazy scan."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def reports(self) -> DataFrame:
        return self.table("damage_reports")

    def valid(self) -> DataFrame:
        return valid_reports(self.reports())

    def valid_as_stored(self) -> DataFrame:
        """Return valid reports in the stored schema plus ``report_id``, repartitioned for expensive per-row work."""
        stored = to_stored_schema(
            valid_reports(spread(self.reports())).select(
                "report_id", *FIELDS, "received_at"
            )
        )
        return stored.select("report_id", *stored.drop("report_id").columns)

    def footprints(self) -> DataFrame:
        return self.table("building_footprints")

    def districts(self) -> DataFrame:
        return self.table("community_districts")

    def extents(self) -> DataFrame:
        return self.table("flood_extents")

    def address_points(self) -> DataFrame:
        return self.table("address_points")

    def messages(self) -> DataFrame:
        return self.table("inspections")

    def inspections(self) -> DataFrame:
        return get_accepted_inspections(spread(self.messages()))

    def deliveries(self) -> DataFrame:
        """Return the archived CSV files as ``file_id``, ``received_at`` and ``text``."""
        return self.table("report_files").selectExpr(
            "file_id", "received_at", "csv_text AS text"
        )

    def features(self, table_name: str) -> DataFrame:
        """Return the features of the parseable GeoJSON pages in a table of archived downloads."""
        return explode_features(
            parse_pages(
                spread(self.table(table_name)).toDF("file_id", "received_at", "text")
            )
        )

    def land_deliveries(self) -> str:
        """Write the archived CSV files to a new landing directory and return its path."""
        return write_landing_files(
            self.deliveries(), scratch_folder(self.spark, "deliveries"), "csv"
        )

    def land_pages(self, table_name: str) -> str:
        """Write a table of archived GeoJSON downloads to a new landing directory and return its path."""
        return write_landing_files(
            self.table(table_name), scratch_folder(self.spark, table_name), "geojson"
        )
