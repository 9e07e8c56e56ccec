"""Plans that run each load and publish step in isolation, to inspect its intermediate output on a storm's data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.analysis import districts
from tidemark.jobs import ingest, layers, publish
from tidemark.operators import columns, joins, rollup, spatial, validation
from tidemark.operators.grid import bbox_join, with_box
from tidemark.operators.sequences import first_n_rows
from tidemark.plans.inputs import Inputs
from tidemark.plans.layers import GEOM_SUMMARY
from tidemark.plans.loading import union_report_tables
from tidemark.presets import reports as preset
from tidemark.presets.slips import REPAIRS
from tidemark.runtime import scratch_folder, spread
from tidemark.sources import geojson
from tidemark.sources.csv import get_records_from_valid_files
from tidemark.sources.store import Store

ADDRESS_POINT_RULES = validation.RuleSet(
    column_rules={
        name: preset.RULES.rules[name]
        for name in ("latitude", "longitude", "bin", "zip_code")
    },
    row_rules={"addressed": "house_number IS NOT NULL OR street IS NOT NULL"},
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, uncleaned records from every CSV file that parses without errors."""
    return get_records_from_valid_files(
        preset.REPORT_CSV.read(spark, Inputs(spark, data_dir).land_deliveries())
    )


def geojson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the features from the downloaded footprint files, with their properties as typed columns."""
    pages = geojson.read_pages(
        spark, Inputs(spark, data_dir).land_pages("footprint_documents")
    )
    features = geojson.explode_features(pages)
    return _with_geom_summary(
        geojson.with_property_columns(
            features, geojson.infer_property_types(features), "bin"
        )
    )


def layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the district layer from its downloaded pages and return the stored rows."""
    store = Store.scratch(spark, "layer")
    layers.load_layer(
        store,
        layers.DISTRICTS,
        Inputs(spark, data_dir).land_pages("district_documents"),
    )
    return _with_geom_summary(store[layers.DISTRICTS].read().drop("box"))


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the valid reports by column position, so that ``zip_code`` maps to ``zip``, and return the table."""
    table = Store.scratch(spark, "append")[ingest.VALID_TABLE]
    table.reset(preset.STORED_SCHEMA)
    table.append(
        Inputs(spark, data_dir).valid().select(*preset.FIELDS, "received_at"),
        by_position=True,
    )
    return table.read()


def table_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and then reset both report tables. Return their columns and their row counts before and after the reset."""
    store = Store.scratch(spark, "reset")
    ingest.ReportLoader(store).load_rows(
        Inputs(spark, data_dir).reports().select(*preset.FIELDS, "received_at")
    )
    counts_before = store.describe().selectExpr(
        "table_name", "row_count AS rows_before"
    )
    ingest.reset_report_tables(store)
    return counts_before.join(store.describe(), "table_name")


def geojson_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the footprints as a single FeatureCollection and read them back."""
    footprints = spread(Inputs(spark, data_dir).footprints())
    path = f"{scratch_folder(spark, 'exports')}/footprints.geojson"
    geojson.write_features(footprints, path)
    return _with_geom_summary(
        geojson.read_exported_features(spark, path, footprints.drop("geom").schema)
    )


def sanitize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parseable CSV records with sanitized column names, e.g. ``ZIP_Code`` becomes ``zip_code``."""
    records = preset.REPORT_CSV.records(spread(Inputs(spark, data_dir).deliveries()))
    return columns.sanitize_columns(
        records.where("fault IS NULL").drop("record", "fault")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uppercase and trim each report's address and city."""
    return preset.clean_reports(Inputs(spark, data_dir).reports()).select(
        "report_id", "address", "city"
    )


def rule_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each report's latitude and longitude are within the region's bounds."""
    return _select_report_outcomes(spark, data_dir, "latitude", "longitude")


def rule_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each report's address is non-blank."""
    return _select_report_outcomes(spark, data_dir, "address")


def rule_min_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each report's BIN is seven or more digits."""
    return _select_report_outcomes(spark, data_dir, "bin")


def rule_exact_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each report's ZIP code is exactly five digits."""
    return _select_report_outcomes(spark, data_dir, "zip_code")


def rule_conditional_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each report with a Manhattan ZIP code is within the Manhattan bounding box."""
    return _select_report_outcomes(spark, data_dir, "location")


def validate_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's validation result: true, false or null."""
    return _judged(spark, data_dir).select("report_id", "is_valid")


def stamp_load_time(
    spark: SparkSession, data_dir: str, moment: datetime | None = None
) -> DataFrame:
    """Add the same load timestamp to all reports: ``moment``, which defaults to the latest ``received_at``."""
    reports = Inputs(spark, data_dir).reports()
    moment = moment or reports.selectExpr("max(received_at)").first()[0]
    return validation.stamp_load_time(reports.select("report_id", "batch_id"), moment)


def route_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned reports that are routed to the valid table."""
    return validation.route_valid(_judged(spark, data_dir))


def route_invalid(
    spark: SparkSession, data_dir: str, on_unknown: validation.OnUnknown = "drop"
) -> DataFrame:
    """Return the cleaned reports that fail a rule. With ``"quarantine"``, also include those with a null result."""
    return validation.route_invalid(_judged(spark, data_dir), on_unknown)


def attach_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid reports to footprint geometries on ``bin``, returning one row per match."""
    inputs = Inputs(spark, data_dir)
    return _with_geom_summary(
        joins.attach_geometry(inputs.valid(), inputs.footprints(), "bin")
    )


def enrich_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join valid reports to footprints on ``bin``, adding all footprint columns (null if unmatched)."""
    inputs = Inputs(spark, data_dir)
    return _with_geom_summary(
        joins.enrich_left(inputs.valid(), inputs.footprints(), "bin")
    )


def spatial_join_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each valid report to its footprints and to the districts that contain each footprint."""
    inputs = Inputs(spark, data_dir)
    district_lookup = districts.join_footprints_to_districts(
        inputs.footprints(), inputs.districts()
    )
    return joins.lookup_join(inputs.valid(), district_lookup, ["bin"]).select(
        "report_id", "bin", "footprint_id", "district_id"
    )


def spatial_join_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join address points to the footprints that contain them: a point-in-polygon join of two large tables."""
    inputs = Inputs(spark, data_dir)
    points = spatial.with_point(inputs.address_points().where(preset.IN_REGION))
    return spatial.within_join(
        spatial.select_shapes(points, "address_id"),
        spatial.select_shapes(inputs.footprints(), "footprint_id"),
    )


def st_within(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the footprint is within the district, for each pair whose bounding boxes intersect."""
    inputs = Inputs(spark, data_dir)
    footprints = inputs.footprints().select("footprint_id", "geom")
    district_geoms = inputs.districts().select("district_id", "geom")
    return spatial.evaluate_within(
        bbox_join(with_box(footprints), with_box(district_geoms))
    )


def count_by_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid reports per distinct district geometry."""
    inputs = Inputs(spark, data_dir)
    district_lookup = districts.map_bins_to_district_geometries(
        inputs.footprints(), inputs.districts()
    )
    counts = districts.count_by_district_geometry(inputs.valid(), district_lookup)
    return _with_geom_summary(
        rollup.sum_by_geometry(
            counts, inputs.districts(), "district_id", ["total_reports"]
        )
    )


def count_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid reports per building, in total and for each flag."""
    return rollup.count_flags(
        Inputs(spark, data_dir).valid(), ["bin"], preset.FLAG_COUNTS, "total_reports"
    )


def narrow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five counts per ZIP code and cast them to 32-bit integers for publishing."""
    counts = rollup.count_flags(
        Inputs(spark, data_dir).valid(),
        ["zip_code"],
        preset.FLAG_COUNTS,
        "total_reports",
    )
    return columns.narrow_counts(counts, *preset.COUNTS)


def layer_limit(
    spark: SparkSession, data_dir: str, max_records: int = layers.DEFAULT_MAX_RECORDS
) -> DataFrame:
    """Return the footprints selected by a capped load: the first ``max_records`` by ``footprint_id``."""
    return _with_geom_summary(
        first_n_rows(
            Inputs(spark, data_dir).footprints(), ["footprint_id"], max_records
        )
    )


def custom_rules(
    spark: SparkSession, data_dir: str, rules: validation.RuleSet = ADDRESS_POINT_RULES
) -> DataFrame:
    """Validate address points against ``rules`` and report the first unmet rule for each."""
    validated = validation.ValidationPipeline(rules).judge(
        Inputs(spark, data_dir).address_points()
    )
    return validated.select(
        "address_id", "is_valid", rules.first_unmet().alias("first_unmet")
    )


def pre_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the pre-validation hooks to the reports: data entry repairs, then standard cleaning."""
    return validation.apply_transforms(
        Inputs(spark, data_dir).reports(), (*REPAIRS, *preset.REPORT_INTAKE.before)
    )


def post_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a post-validation hook that flags reports whose sender needs a follow-up call."""

    def flag_for_call_back(validated: DataFrame) -> DataFrame:
        return columns.with_columns(
            validated, call_back=f"is_valid IS NOT TRUE AND {preset.HAS_DAMAGE} IS TRUE"
        )

    pipeline = preset.REPORT_INTAKE.with_hooks(after=[flag_for_call_back])
    return pipeline.judge(Inputs(spark, data_dir).reports()).select(
        "report_id", "is_valid", "call_back"
    )


def ingest_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files and return both report tables. The defaults keep records with a null validation result."""
    store = Store.scratch(spark, "ingest")
    ingest.reset_report_tables(store)
    ingest.ReportLoader(store).load_files(Inputs(spark, data_dir).land_deliveries())
    return union_report_tables(store)


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report export written as gzipped feature lines, which any number of tasks can write, and read back."""
    inputs = Inputs(spark, data_dir)
    output_dir = scratch_folder(spark, "report-lines")
    features = publish.build_report_features(
        inputs.valid_as_stored(), inputs.footprints()
    )
    geojson.write_features(features, output_dir, as_lines=True, compress=True)
    return _with_geom_summary(
        geojson.read_exported_features(spark, output_dir, features.drop("geom").schema)
    )


def _judged(spark: SparkSession, data_dir: str) -> DataFrame:
    return preset.REPORT_INTAKE.judge(Inputs(spark, data_dir).reports())


def _select_report_outcomes(
    spark: SparkSession, data_dir: str, *names: str
) -> DataFrame:
    rule_exprs = (f"{preset.RULES.rules[name]} AS {name}_ok" for name in names)
    return Inputs(spark, data_dir).reports().selectExpr("report_id", *rule_exprs)


def _with_geom_summary(df: DataFrame) -> DataFrame:
    return df.selectExpr("* EXCEPT (geom)", *GEOM_SUMMARY)
