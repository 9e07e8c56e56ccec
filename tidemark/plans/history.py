"""Track building status over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.analysis import districts, floods, history
from tidemark.jobs import incremental
from tidemark.operators.joins import lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.plans.inputs import Inputs
from tidemark.presets.reports import FLAGS, valid_reports
from tidemark.runtime import materialize
from tidemark.sources.buckets import drop_bucket_column
from tidemark.sources.store import Store


def upsert_building_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert whole batches into the register week by week. The last week is replayed; the upsert is idempotent."""
    data = Inputs(spark, data_dir)
    store = Store.scratch(spark, "register")
    batches = aggregate(
        data.reports(), ["batch_id"], batch_received_at="min(received_at)"
    )
    valid_df = materialize(
        lookup_join(
            data.valid().select("batch_id", "bin", "received_at", *FLAGS),
            batches,
            ["batch_id"],
        )
    )
    weekly_loads = [
        week.reports
        for week in incremental.iter_weekly_batches(valid_df, "batch_received_at")
    ]
    for load in weekly_loads + weekly_loads[-1:]:
        incremental.update_register(store, load)
    return store[incremental.REGISTER_TABLE].read_or_empty(
        history.build_register_entries(valid_df).schema
    )


def merge_current_building_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge reports in weekly batches and return each building's latest known state."""
    reports = Inputs(spark, data_dir).reports()
    store = Store.scratch(spark, "state")
    for week in incremental.iter_weekly_batches(reports):
        incremental.merge_building_state(
            store, valid_reports(week.reports), f"week-{week.monday}"
        )
    state_df = store[incremental.BUILDING_STATE].read_or_empty(
        history.get_latest_facts(reports).schema
    )
    return history.flatten_latest_facts(drop_bucket_column(state_df))


def building_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each building's reported status history as periods with start and end times."""
    return history.build_status_periods(Inputs(spark, data_dir).valid())


def power_restoration_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute building power outage durations by ZIP code."""
    return history.compute_restoration_times(Inputs(spark, data_dir).valid())


def district_status_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day snapshots of known building status per district."""
    data = Inputs(spark, data_dir)
    return history.compute_daily_status(
        data.reports(),
        districts.map_bins_to_districts(data.footprints(), data.districts()),
    )


def unify_damage_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reports, inspections and flood surveys to a single table with one row per building and source."""
    data = Inputs(spark, data_dir)
    table = Store.scratch(spark, "sources")["damage_sources"]
    flooded_bins = floods.find_flooded_bins(data.footprints(), data.extents())
    table.replace(history.union_sources(data.valid(), data.inspections(), flooded_bins))
    return table.read()


def report_accuracy_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each channel's reports agree with the next inspection."""
    data = Inputs(spark, data_dir)
    return history.compute_accuracy_by_channel(data.valid(), data.inspections())


def approx_reported_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct counts of reported buildings per ZIP code from stored daily sketches."""
    store = Store.scratch(spark, "sketches")
    incremental.sketch_reported_buildings(store, Inputs(spark, data_dir).valid())
    return incremental.estimate_reported_buildings(store)
