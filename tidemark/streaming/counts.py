"""Streaming aggregations over incoming reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import window
from pyspark.sql.streaming import DataStreamWriter

from tidemark.analysis.districts import (
    count_by_district_geometry,
    map_bins_to_district_geometries,
)
from tidemark.functions.geometry import shape_key
from tidemark.functions.times import time_bucket
from tidemark.operators.columns import narrow_counts
from tidemark.operators.rollup import aggregate, sum_measures
from tidemark.presets.reports import (
    COUNTS,
    DAMAGE_COUNTS,
    FLAGS,
    HAS_DAMAGE,
    valid_reports,
)
from tidemark.runtime import materialize
from tidemark.sources.buckets import Buckets
from tidemark.sources.store import Store
from tidemark.streaming.sink import build_store_writer

LIVE_DISTRICT_COUNTS = "live_district_counts"
DISTRICT_LOOKUP = "live_district_placement"
DAMAGE_WINDOWS = "damage_windows"
LATE_REPORTS = "late_reports"
REPORT_RUNS = "report_runs"
REPORT_BURSTS = "report_bursts"

IS_LATE = "(received_at > reported_at + INTERVAL 48 HOURS)"


def build_district_counts_writer(
    store: Store, reports: DataFrame, footprints: DataFrame, districts: DataFrame
) -> DataStreamWriter:
    """Maintain running damage counts per district.

    The spatial join runs once and is stored as a lookup table bucketed by bin. Each micro-batch is aggregated by bin
    and reads only the buckets it needs.
    """
    buckets = Buckets.of("bin", store[DISTRICT_LOOKUP])
    district_lookup = map_bins_to_district_geometries(footprints, districts)
    buckets.replace(store[DISTRICT_LOOKUP], district_lookup)
    district_ids = materialize(
        aggregate(
            districts, [f"{shape_key()} AS shape_key"], district_id="min(district_id)"
        )
    )

    def update_counts(batch_df: DataFrame, change_id: str) -> None:
        table = store[LIVE_DISTRICT_COUNTS]
        batch_lookup = buckets.touched_by(batch_df).read(
            store[DISTRICT_LOOKUP], district_lookup.schema
        )
        increments = district_ids.join(
            count_by_district_geometry(batch_df, batch_lookup), "shape_key"
        ).drop("shape_key")
        totals = aggregate(
            table.read_or_empty(increments.schema).unionByName(increments),
            ["district_id"],
            **sum_measures(*COUNTS),
        )
        table.replace(narrow_counts(totals, *COUNTS), change_id)

    return build_store_writer(
        valid_reports(reports).select("bin", *FLAGS),
        store,
        LIVE_DISTRICT_COUNTS,
        update_counts,
        lazily=True,
    )


def damage_windows(
    store: Store,
    reports: DataFrame,
    window_duration: str = "6 hours",
    slide_duration: str = "3 hours",
) -> DataStreamWriter:
    """Maintain damage counts per ZIP code in sliding event-time windows. Late reports are counted separately."""
    windowed = _get_valid_timestamped_reports(reports).withColumn(
        "window", window("reported_at", window_duration, slide_duration)
    )
    counts = aggregate(
        windowed,
        ["window.start AS window_start", "zip_code"],
        total_reports=f"count_if(NOT {IS_LATE})",
        **{
            name: f"count_if({flag} AND NOT {IS_LATE})"
            for name, flag in DAMAGE_COUNTS.items()
        },
        n_late=f"count_if({IS_LATE})",
    )

    def upsert_counts(updates: DataFrame, change_id: str) -> None:
        store[DAMAGE_WINDOWS].upsert(updates, ["window_start", "zip_code"], change_id)

    return build_store_writer(counts, store, DAMAGE_WINDOWS, upsert_counts, "update")


def late_reports(store: Store, reports: DataFrame) -> DataStreamWriter:
    """Store the reports that :func:`damage_windows` counts as late."""
    return build_store_writer(
        _get_valid_timestamped_reports(reports).where(IS_LATE),
        store,
        LATE_REPORTS,
        store[LATE_REPORTS].append,
        lazily=True,
    )


def report_bursts(
    store: Store, reports: DataFrame, gap_hours: int = 2, min_reports: int = 3
) -> DataStreamWriter:
    """Sessionize each building's reports and store sessions with at least ``min_reports`` reports as bursts.

    A gap longer than ``gap_hours`` starts a new session. A session window would send all reports for a skewed
    building key to one task. Instead, reports are pre-aggregated into time buckets one gap long, which cannot contain
    a session boundary, leaving only a few rows per building per day to sort.
    """
    aggregations = {
        "first_at": "min(first_at)",
        "last_at": "max(last_at)",
        **sum_measures("n_reports", "n_damage_reports"),
    }
    window_spec = "PARTITION BY bin ORDER BY first_at, last_at"
    previous_end = f"max(last_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def merge_sessions(batch_df: DataFrame, change_id: str) -> None:
        partial_sessions = aggregate(
            batch_df,
            ["bin", f"{time_bucket('first_at', gap_hours * 3600)} AS slot"],
            **aggregations,
        ).drop("slot")
        sessions_table = store[REPORT_RUNS]
        affected_buckets = Buckets.of("bin", sessions_table).touched_by(batch_df)
        intervals = affected_buckets.read(
            sessions_table, partial_sessions.schema
        ).unionByName(partial_sessions)
        with_boundaries = intervals.selectExpr(
            "*", f"first_at > {previous_end} + INTERVAL {gap_hours} HOURS AS is_break"
        )
        sessionized = with_boundaries.selectExpr(
            "*", f"count_if(is_break) OVER ({window_spec}) AS run"
        )
        affected_buckets.replace(
            sessions_table,
            aggregate(sessionized, ["bin", "run"], **aggregations).drop("run"),
            change_id,
        )
        bursts = affected_buckets.read(sessions_table, partial_sessions.schema).where(
            f"n_reports >= {min_reports}"
        )
        affected_buckets.replace(store[REPORT_BURSTS], bursts, change_id)

    report_intervals = _get_valid_timestamped_reports(reports).selectExpr(
        "bin",
        "reported_at AS first_at",
        "reported_at AS last_at",
        "1 AS n_reports",
        f"int({HAS_DAMAGE}) AS n_damage_reports",
    )
    return build_store_writer(report_intervals, store, REPORT_BURSTS, merge_sessions)


def _get_valid_timestamped_reports(reports: DataFrame) -> DataFrame:
    return valid_reports(reports.where("reported_at IS NOT NULL"))
