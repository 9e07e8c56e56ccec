"""Publish reports and district counts as GeoJSON."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.analysis import districts as by_district
from tidemark.functions.geometry import bounding_box
from tidemark.jobs.ingest import VALID_TABLE
from tidemark.jobs.layers import DISTRICTS, FOOTPRINTS
from tidemark.operators.columns import with_columns
from tidemark.operators.joins import enrich_left
from tidemark.operators.rollup import aggregate
from tidemark.runtime import run_concurrently, evaluate_once, materialize
from tidemark.sources import geojson
from tidemark.sources.filesystem import FileSystem
from tidemark.sources.store import Store

REPORTS_FILE = "damage_reports.geojson"
GZIPPED_REPORTS_FILE = f"{REPORTS_FILE}.gz"
DISTRICT_COUNTS_FILE = "district_damage_counts.geojson"
MANIFEST = "_manifest"

# Internal metadata columns of a stored layer, which are not published.
_LAYER_METADATA_COLUMNS = ("box", "document_id", "feature_no")


def write_district_counts(
    reports: DataFrame, footprints: DataFrame, districts: DataFrame, path: str
) -> DataFrame:
    """Write each district that has reports as a feature with its five counts, and return those features."""
    features = materialize(
        by_district.count_damage_by_district(reports, footprints, districts)
    )
    geojson.write_collection(features, path)
    return features


def build_report_features(reports: DataFrame, footprints: DataFrame) -> DataFrame:
    """Left join reports to footprints on ``bin``, adding the footprint attributes and GeoJSON geometry."""
    serialized = with_columns(
        footprints.drop(*_LAYER_METADATA_COLUMNS), geom=geojson.geometry_json_expr()
    )
    return enrich_left(reports, serialized, "bin")


def write_reports(
    reports: DataFrame,
    footprints: DataFrame,
    path: str,
    as_lines: bool = False,
    compress: bool = False,
) -> DataFrame:
    """Write the output of :func:`build_report_features`. Returns a lazy scan of the written features."""
    features = build_report_features(reports, footprints)
    geojson.write_features(features, path, as_lines, compress)
    return geojson.read_exported_features(
        reports.sparkSession, path, features.drop("geom").schema
    )


def publish_outputs(
    store: Store, output_dir: str, as_lines: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Write both GeoJSON outputs from the stored tables. Returns the report features and the district features.

    With ``as_lines``, or on an object store, the reports are written as a directory of newline-delimited files.
    """
    reports, footprints, districts = (
        store[name].read() for name in (VALID_TABLE, FOOTPRINTS, DISTRICTS)
    )
    report_features, district_features = run_concurrently(
        store.spark,
        lambda: write_reports(
            reports, footprints, f"{output_dir}/{REPORTS_FILE}", as_lines
        ),
        lambda: write_district_counts(
            reports, footprints, districts, f"{output_dir}/{DISTRICT_COUNTS_FILE}"
        ),
    )
    return report_features, district_features


def write_reports_by_district(
    reports: DataFrame,
    footprints: DataFrame,
    districts: DataFrame,
    root: str,
    compress: bool = False,
) -> DataFrame:
    """Write the output of :func:`build_report_features` as newline-delimited GeoJSON, partitioned by district.

    Each feature goes to the lowest-id district that contains its footprint. A run writes to a staging directory,
    reads it back to build the manifest, and only then replaces everything under ``root``, so no stale features or
    partitions remain. Returns the manifest.

    With ``compress`` the feature files are gzipped. The manifest is never compressed.
    """
    footprint_districts = aggregate(
        by_district.join_footprints_to_districts(footprints, districts),
        ["footprint_id"],
        district_id="min(district_id)",
    )
    features = build_report_features(
        reports, footprints.join(footprint_districts, "footprint_id", "left")
    )
    with_partition_key = with_columns(
        features, district_id=f"coalesce(district_id, {by_district.NO_DISTRICT})"
    )
    with FileSystem(reports.sparkSession, root).new_edition(root) as staging_dir:
        geojson.write_feature_lines(
            with_partition_key, staging_dir, "district_id", compress=compress
        )
        manifest = materialize(
            _manifest(
                geojson.read_exported_features(
                    reports.sparkSession, staging_dir, "report_id bigint"
                )
            )
        )
        manifest.write.json(f"{staging_dir}/{MANIFEST}", ignoreNullFields=False)
    return manifest


def _manifest(exported: DataFrame) -> DataFrame:
    # An empty export has no partition directories to infer the column from.
    district_expr = "district_id" if "district_id" in exported.columns else "NULL"
    bounds = {
        f"{agg}_{axis}": f"{agg}(box.{agg}_{axis})"
        for agg in ("min", "max")
        for axis in ("lon", "lat")
    }
    return aggregate(
        evaluate_once(exported, "box", bounding_box()),
        [f"bigint({district_expr}) AS district_id"],
        n_features="count(*)",
        n_reports="count(DISTINCT report_id)",
        **bounds,
    )
