"""Streaming alerts for buildings and deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidemark.analysis.floods import join_footprints_to_extents
from tidemark.analysis.history import FOLLOW_UP_HOURS
from tidemark.functions.times import seconds_between, time_bucket
from tidemark.operators.grid import with_box
from tidemark.operators.joins import lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.operators.sequences import Sequences, max_before
from tidemark.operators.spatial import distinct_shapes, select_shapes
from tidemark.presets.inspections import get_accepted_messages
from tidemark.presets.reports import (
    DAMAGE_FLAGS,
    EVENT_TIME,
    HAS_REAL_BIN,
    RULES,
    valid_reports,
)
from tidemark.runtime import run_concurrently, materialize
from tidemark.sources.buckets import Buckets
from tidemark.sources.store import Store
from tidemark.streaming.sink import build_store_writer

DAMAGE_ALERTS = "damage_alerts"
DAMAGE_ALERT_STATE = "damage_alert_memory"
FLOOD_ALERTS = "flood_alerts"
FLAGGED_BATCHES = "flagged_batches"
ROOF_REPORTS = "follow_up_reports"
VISITS = "follow_up_visits"
FOLLOW_UPS = "follow_ups"


def damage_alerts(store: Store, reports: DataFrame) -> DataStreamWriter:
    """Append an alert whenever a building's damage appears or clears. Reports must arrive in order of receipt.

    A report is ignored if an earlier arrival has a later event time. The state per flag is therefore just the
    running maximum of (event time, arrival order), which can be computed across tasks for a skewed building key.
    """
    ordering_fields = f"{EVENT_TIME} AS event_at, received_at, report_id"
    readings = valid_reports(reports).selectExpr(
        "bin",
        "received_at",
        "report_id",
        *(
            f"IF({flag} IS NULL, NULL, struct({ordering_fields}, {flag} AS value)) AS {flag}"
            for flag in DAMAGE_FLAGS
        ),
    )
    stack_args = ", ".join(f"'{flag}', {flag}, known_{flag}" for flag in DAMAGE_FLAGS)

    def write_alerts(batch_df: DataFrame, change_id: str) -> None:
        affected_buckets = Buckets.of("bin", store[DAMAGE_ALERT_STATE]).touched_by(
            batch_df
        )
        state = affected_buckets.read(
            store[DAMAGE_ALERT_STATE], batch_df.select("bin", *DAMAGE_FLAGS).schema
        )
        # State rows have a null received_at, so they sort before every row in this micro-batch.
        history = state.unionByName(batch_df, allowMissingColumns=True)
        ordered = Sequences.of(history, ["bin"], ["received_at", "report_id"])
        with_previous = ordered.scan(
            **{f"known_{flag}": max_before(flag) for flag in DAMAGE_FLAGS}
        ).rows.selectExpr(
            "report_id",
            "bin",
            f"stack({len(DAMAGE_FLAGS)}, {stack_args}) AS (flag, reading, known)",
        )
        changes = with_previous.where(
            "report_id IS NOT NULL AND (reading.event_at < known.event_at) IS NOT TRUE"
            " AND reading.value <> coalesce(known.value, false)"
        )
        alerts = changes.selectExpr(
            "report_id",
            "flag",
            "bin",
            "IF(reading.value, 'onset', 'cleared') AS alert",
            "reading.event_at",
        )
        # Commit the alerts before updating the state, so a replay compares against the same state.
        store[DAMAGE_ALERTS].append(alerts, change_id)
        new_state = aggregate(
            history, ["bin"], **{flag: f"max({flag})" for flag in DAMAGE_FLAGS}
        )
        affected_buckets.replace(store[DAMAGE_ALERT_STATE], new_state, change_id)

    return build_store_writer(readings, store, DAMAGE_ALERTS, write_alerts)


def flood_alerts(
    store: Store, extents: DataFrame, footprints: DataFrame
) -> DataStreamWriter:
    """Append one alert per building, for its first matching flood extent. Extents must arrive in observation order."""
    buildings = materialize(with_box(select_shapes(footprints, "footprint_id", "bin")))

    def write_alerts(batch_df: DataFrame, change_id: str) -> None:
        shapes = distinct_shapes(
            batch_df, first="min(struct(observed_at, extent_id, survey_id, depth_ft))"
        )
        flooded = aggregate(
            join_footprints_to_extents(buildings, materialize(shapes)),
            ["bin"],
            first="min(first)",
        ).select(
            "bin",
            "first.extent_id",
            "first.survey_id",
            "first.observed_at",
            "first.depth_ft",
        )
        table = store[FLOOD_ALERTS]
        table.append(
            flooded.join(table.read_or_empty(flooded.schema), "bin", "left_anti"),
            change_id,
        )

    return build_store_writer(extents, store, FLOOD_ALERTS, write_alerts, lazily=True)


def build_batch_alerts_writer(
    store: Store, reports: DataFrame, min_reports: int = 20
) -> DataStreamWriter:
    """Maintain a table of deliveries whose reports so far are mostly invalid, with the rule each fails most often."""
    validation_counts = aggregate(
        reports.withColumns(RULES.outcomes()),
        ["batch_id"],
        n_reports="count(*)",
        n_not_valid=f"count_if(({' AND '.join(RULES.outcomes())}) IS NOT TRUE)",
        unmet=f"array({', '.join(f'count_if({outcome} IS NOT TRUE)' for outcome in RULES.outcomes())})",
    )

    def update_flagged_batches(updates: DataFrame, change_id: str) -> None:
        flagged = updates.where(
            f"n_reports >= {min_reports} AND 2 * n_not_valid > n_reports"
        ).selectExpr(
            "batch_id",
            "n_reports",
            "n_not_valid",
            f"element_at(array{tuple(RULES.rules)}, int(array_position(unmet, array_max(unmet)))) AS worst_rule",
            "array_max(unmet) AS n_worst_rule",
        )
        store[FLAGGED_BATCHES].exchange(updates.select("batch_id"), flagged, change_id)

    return build_store_writer(
        validation_counts, store, FLAGGED_BATCHES, update_flagged_batches, "update"
    )


def build_inspection_follow_ups_writer(
    store: Store, reports: DataFrame, messages: DataFrame
) -> DataStreamWriter:
    """Maintain a left join of roof damage reports to the inspections within their follow-up window.

    A stream-stream outer join would delay unmatched reports until the watermark passes, and would drop matches that
    arrive after it. Instead, both sides are stored by building and time bucket, and each micro-batch recomputes the
    join for the affected keys.
    """
    join_keys = ["bin", "slot"]
    window_seconds = FOLLOW_UP_HOURS * 3600
    roof_reports = valid_reports(
        reports.where(f"roof_damaged AND reported_at IS NOT NULL AND {HAS_REAL_BIN}")
    ).selectExpr(
        "bin",
        f"{time_bucket('reported_at', window_seconds)} AS slot",
        "report_id",
        "reported_at",
    )
    slot_expr = time_bucket("inspected_at", window_seconds)
    inspections = get_accepted_messages(messages).selectExpr(
        "bin",
        f"explode(array({slot_expr} - 1, {slot_expr})) AS slot",
        "inspection_id",
        "inspected_at",
        "placard",
    )

    def update_follow_ups(batch_df: DataFrame, change_id: str) -> None:
        new_reports = batch_df.where("report_id IS NOT NULL").select(
            roof_reports.columns
        )
        new_inspections = batch_df.where("report_id IS NULL").select(
            inspections.columns
        )
        buckets = Buckets.of("bin", store[ROOF_REPORTS], store[VISITS]).touched_by(
            batch_df
        )
        run_concurrently(
            store.spark,
            lambda: buckets.append(store[ROOF_REPORTS], new_reports, change_id),
            lambda: buckets.append(store[VISITS], new_inspections, change_id),
        )
        affected_keys = batch_df.select(join_keys).distinct()
        affected_reports = buckets.read(store[ROOF_REPORTS], roof_reports.schema).join(
            affected_keys, join_keys, "left_semi"
        )
        candidates = (
            buckets.read(store[VISITS], inspections.schema)
            .join(affected_keys, join_keys, "left_semi")
            .distinct()
        )
        is_in_window = f"inspected_at BETWEEN reported_at AND reported_at + INTERVAL {FOLLOW_UP_HOURS} HOURS"
        joined = lookup_join(
            affected_reports, candidates, join_keys, "left", is_in_window
        )
        wait_expr = f"bigint(floor({seconds_between('reported_at', 'inspected_at')}))"
        updates = materialize(
            joined.selectExpr(
                "report_id",
                "inspection_id",
                "bin",
                "placard",
                f"{wait_expr} AS wait_seconds",
            )
        )
        unchanged = buckets.read(store[FOLLOW_UPS], updates.schema).join(
            updates, "report_id", "left_anti"
        )
        buckets.replace(store[FOLLOW_UPS], unchanged.unionByName(updates), change_id)

    return build_store_writer(
        roof_reports.unionByName(inspections, allowMissingColumns=True),
        store,
        FOLLOW_UPS,
        update_follow_ups,
    )
