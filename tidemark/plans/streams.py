"""Streaming plans that replay a past storm in three batches, restarting before each, and return the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.jobs.ingest import ReportLoader, reset_report_tables
from tidemark.plans.inputs import Inputs
from tidemark.plans.loading import union_report_tables
from tidemark.presets.reports import STORED_SCHEMA
from tidemark.sources.buckets import drop_bucket_column
from tidemark.sources.store import Store
from tidemark.streaming import alerts, counts, ingest
from tidemark.streaming.replay import Replay, run_replays


def stream_ingest_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files as they arrive. Every record of a well-formed file is stored; null results count as invalid."""
    store = Store.scratch(spark, "stream-ingest")
    reset_report_tables(store, f"{STORED_SCHEMA}, file_id bigint")
    files = Replay.of_files(Inputs(spark, data_dir).deliveries(), "csv")
    run_replays(
        [files],
        ingest.file_ingest(ReportLoader(store, keep_file_id=True), files.stream),
    )
    return union_report_tables(store).selectExpr("file_id", "* EXCEPT (file_id)")


def stream_district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the damage counts per district."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "stream-districts")
    reports = _arriving_reports(inputs)
    run_replays(
        [reports],
        counts.build_district_counts_writer(
            store, reports.stream, inputs.footprints(), inputs.districts()
        ),
    )
    return store[counts.LIVE_DISTRICT_COUNTS].read()


def stream_damage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate damage per ZIP code over sliding event-time windows, storing late reports separately."""
    store = Store.scratch(spark, "stream-windows")
    reports = _arriving_reports(Inputs(spark, data_dir))
    run_replays(
        [reports],
        counts.damage_windows(store, reports.stream),
        counts.late_reports(store, reports.stream),
    )
    return store[counts.DAMAGE_WINDOWS].read()


def stream_report_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of reports for the same building."""
    store = Store.scratch(spark, "stream-bursts")
    reports = _arriving_reports(Inputs(spark, data_dir))
    run_replays([reports], counts.report_bursts(store, reports.stream))
    return drop_bucket_column(store[counts.REPORT_BURSTS].read())


def stream_distinct_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily placard totals from the deduplicated inspection stream."""
    store = Store.scratch(spark, "stream-inspections")
    messages = _build_message_replay(Inputs(spark, data_dir))
    run_replays([messages], ingest.inspection_ingest(store, messages.stream))
    return store[ingest.PLACARD_TOTALS].read()


def stream_damage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a building's damage appears or clears."""
    store = Store.scratch(spark, "stream-damage")
    reports = _arriving_reports(Inputs(spark, data_dir))
    run_replays([reports], alerts.damage_alerts(store, reports.stream))
    return store[alerts.DAMAGE_ALERTS].read()


def stream_inspection_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each roof damage report to the inspections that followed within three days."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "stream-follow-up")
    reports = _arriving_reports(inputs)
    messages = _build_message_replay(inputs)
    run_replays(
        [reports, messages],
        alerts.build_inspection_follow_ups_writer(
            store, reports.stream, messages.stream
        ),
    )
    return drop_bucket_column(store[alerts.FOLLOW_UPS].read())


def stream_flood_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per building, for the first flood extent that reaches it."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "stream-floods")
    extents = Replay.of_table(inputs.extents(), "observed_at", "extent_id")
    run_replays(
        [extents], alerts.flood_alerts(store, extents.stream, inputs.footprints())
    )
    return store[alerts.FLOOD_ALERTS].read()


def stream_batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag batches in which most reports do not pass validation."""
    store = Store.scratch(spark, "stream-batches")
    reports = _arriving_reports(Inputs(spark, data_dir))
    run_replays([reports], alerts.build_batch_alerts_writer(store, reports.stream))
    return store[alerts.FLAGGED_BATCHES].read()


def _arriving_reports(inputs: Inputs) -> Replay:
    return Replay.of_table(inputs.reports(), "received_at", "report_id")


def _build_message_replay(inputs: Inputs) -> Replay:
    return Replay.of_table(inputs.messages(), "received_at", "inspection_id")
