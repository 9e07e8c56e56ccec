"""End-to-end deployment pipeline, from raw files to the two published outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.jobs.ingest import ReportLoader, reset_report_tables
from tidemark.jobs.layers import load_base_layers
from tidemark.jobs.publish import publish_outputs
from tidemark.operators.validation import OnUnknown
from tidemark.presets.reports import REPORT_CSV
from tidemark.sources.csv import CsvFormat
from tidemark.sources.landing import Paths
from tidemark.sources.store import Store


def deploy(
    store: Store,
    footprint_paths: Paths,
    district_paths: Paths,
    report_paths: Paths,
    output_folder: str,
    on_unknown: OnUnknown = "quarantine",
    csv: CsvFormat = REPORT_CSV,
    as_lines: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Reset the report tables, load the layers, ingest and publish. Stages share data only through the store.

    Returns the published report features and district features.
    """
    reset_report_tables(store)
    load_base_layers(store, footprint_paths, district_paths)
    ReportLoader(store, csv=csv, on_unknown=on_unknown).load_files(report_paths)
    return publish_outputs(store, output_folder, as_lines)
