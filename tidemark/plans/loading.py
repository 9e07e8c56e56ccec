"""Plans that set up a store and load reports and inspections into it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.text import sanitize_name_expr
from tidemark.functions.times import timestamp_literal
from tidemark.jobs import ingest, layers
from tidemark.jobs.deployment import deploy
from tidemark.operators.rollup import aggregate
from tidemark.plans.inputs import Inputs
from tidemark.presets.reports import (
    COUNTS,
    FIELDS,
    IS_VALID,
    REPORT_CSV,
    from_stored_schema,
)
from tidemark.presets.slips import LENIENT_INTAKE
from tidemark.runtime import run_concurrently, scratch_folder, spread
from tidemark.sources.landing import write_landing_files
from tidemark.sources.store import Store


def set_up_report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a store populated from a past storm and describe its tables. Reports are cleared; layers are preserved."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "set-up")
    run_concurrently(
        spark,
        lambda: store[ingest.VALID_TABLE].replace(inputs.reports()),
        lambda: store[layers.FOOTPRINTS].replace(inputs.footprints()),
        lambda: store[layers.DISTRICTS].replace(inputs.districts()),
    )
    ingest.reset_report_tables(store)
    return store.describe()


def ingest_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all CSV files and return both report tables. Records with a null validation result are dropped."""
    store = Store.scratch(spark, "ingest")
    ingest.ReportLoader(store, on_unknown="drop").load_files(
        Inputs(spark, data_dir).land_deliveries()
    )
    return union_report_tables(store)


def resume_interrupted_ingest(
    spark: SparkSession,
    data_dir: str,
    first_run_cutoff: datetime = datetime(2024, 9, 23),
) -> DataFrame:
    """Simulate a crash between the valid and invalid table appends, resume, and count the stored rows per file."""
    report_files = Inputs(spark, data_dir).deliveries()
    store = Store.scratch(spark, "resume")
    landing_dir = scratch_folder(spark, "deliveries")
    before_cutoff = f"received_at < {timestamp_literal(first_run_cutoff)}"

    def create_loader() -> ingest.ResumableReportLoader:
        return ingest.ResumableReportLoader(Store(spark, store.path), on_unknown="drop")

    create_loader().run(
        write_landing_files(report_files.where(before_cutoff), landing_dir, "csv")
    )
    interrupted_loader = create_loader()
    interrupted_loader.stage(
        write_landing_files(
            report_files.where(f"NOT {before_cutoff}"), landing_dir, "csv"
        )
    )
    if load_id := interrupted_loader.unfinished_load():
        interrupted_loader.append_valid(store[ingest.STAGED_REPORTS].read(), load_id)
    create_loader().run(landing_dir)
    return create_loader().file_summary()


def run_full_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy from the raw files and return the published district counts and the number of exported report features."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "deployment")
    landing_dirs = run_concurrently(
        spark,
        lambda: inputs.land_pages("footprint_documents"),
        lambda: inputs.land_pages("district_documents"),
        inputs.land_deliveries,
    )
    reports, counts = deploy(
        store, *landing_dirs, f"{store.path}/exports", on_unknown="drop"
    )
    return counts.selectExpr(
        "district_id", *COUNTS, f"{reports.count()}L AS exported_features"
    )


def quarantine_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the reports without dropping any, and return the quarantined ones with their reasons."""
    store = Store.scratch(spark, "quarantine")
    ingest.quarantine(store, spread(Inputs(spark, data_dir).reports()))
    quarantined = store[ingest.QUARANTINE_TABLE].read()
    return quarantined.select(
        "report_id",
        "batch_id",
        "time_updated",
        "verdict",
        "failed_rules",
        "unknown_rules",
    )


def ingest_with_hooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reports with data entry errors repaired. Return the stored rows, flagging those made valid by a repair."""
    store = Store.scratch(spark, "hooks")
    ingest.ReportLoader(store, LENIENT_INTAKE, run_hooks_once=True).load_rows(
        spread(Inputs(spark, data_dir).reports())
    )
    return from_stored_schema(union_report_tables(store)).selectExpr(
        "report_id",
        "bin",
        "zip_code",
        "latitude",
        "longitude",
        f"target = '{ingest.VALID_TABLE}' OR {IS_VALID} AS is_valid",
        "rescued",
    )


def ingest_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inspection messages and return the deduplicated inspections, with a reason for each rejected one."""
    store = Store.scratch(spark, "inspections")
    ingest.load_inspections(store, Inputs(spark, data_dir).messages())
    rejected = store[ingest.REJECTED_INSPECTIONS].read().drop("findings")
    return (
        store[ingest.INSPECTIONS].read().unionByName(rejected, allowMissingColumns=True)
    )


def salvage_csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the parseable records from all CSV files and count each file's records by error type."""
    return ingest.salvage_files(
        Store.scratch(spark, "salvage"), Inputs(spark, data_dir).land_deliveries()
    )


def sanitize_csv_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each CSV file's sanitized column names, flagging schema mismatches and name collisions."""
    fields = REPORT_CSV.header_fields(
        Inputs(spark, data_dir).deliveries().drop("received_at")
    )
    names = aggregate(
        fields,
        ["file_id", f"{sanitize_name_expr('name')} AS column_name"],
        places="collect_list(field_no)",
    )
    return names.selectExpr("*", "explode(places) AS field_no").selectExpr(
        "file_id",
        "field_no",
        "column_name",
        f"column_name <=> get(array{FIELDS}, field_no - 1) AS as_declared",
        "size(places) > 1 AS collides",
    )


def union_report_tables(store: Store) -> DataFrame:
    """Union the valid and invalid report tables, adding each row's table name as ``target``."""
    valid, invalid = (
        store[name].read().selectExpr(f"'{name}' AS target", "*")
        for name in (ingest.VALID_TABLE, ingest.INVALID_TABLE)
    )
    return valid.unionByName(invalid)
