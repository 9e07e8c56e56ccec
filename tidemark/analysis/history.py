"""Track each building's condition over time."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.functions.times import seconds_between
from tidemark.operators.rollup import aggregate, sum_measures
from tidemark.operators.sequences import (
    Sequences,
    following,
    forward_asof_join,
    previous,
    sum_after,
    sum_before,
    with_median_weight,
)
from tidemark.presets.reports import (
    DAMAGE_FLAGS,
    EVENT_TIME,
    FLAGS,
    HAS_REAL_BIN,
    valid_reports,
)
from tidemark.runtime import collect_bounded, materialize

# An inspection within this many hours after a report is assumed to describe the same condition.
FOLLOW_UP_HOURS = 72

_MAX_DAYS = 40_000
_DAILY_COUNTS = {
    "without_power": "no_electricity",
    "flooded_basements": "basement_flooded",
    "damaged_roofs": "roof_damaged",
}


def build_register_entries(valid: DataFrame) -> DataFrame:
    """Aggregate reports to one row per building and batch, combining each flag with a logical OR that ignores nulls."""
    flag_aggs = {flag: f"max({flag})" for flag in FLAGS}
    return aggregate(
        valid,
        ["bin", "batch_id"],
        n_reports="count(*)",
        time_updated="max(received_at)",
        **flag_aggs,
    )


def get_latest_facts(valid: DataFrame, *keys: str) -> DataFrame:
    """Return ``last_report``, ``n_reports`` and each flag's latest non-null value, grouped by BIN and ``keys``.

    Each flag is stored in a struct with its event time and report ID, so facts can be merged with ``max``.
    """
    order_fields = f"{EVENT_TIME} AS event_at, report_id"
    flag_aggs = {
        flag: f"max(IF({flag} IS NULL, NULL, struct({order_fields}, {flag} AS value)))"
        for flag in FLAGS
    }
    return aggregate(
        valid,
        ["bin", *keys],
        **flag_aggs,
        last_report=f"max(struct({order_fields}))",
        n_reports="count(*)",
    )


def merge_facts(facts: DataFrame) -> DataFrame:
    """Merge :func:`get_latest_facts` rows into one row per BIN. The result is independent of arrival order."""
    latest_aggs = {name: f"max({name})" for name in (*FLAGS, "last_report")}
    return aggregate(facts, ["bin"], **latest_aggs, n_reports="sum(n_reports)")


def flatten_latest_facts(facts: DataFrame) -> DataFrame:
    """Flatten the structs from :func:`get_latest_facts` into top-level columns."""
    return facts.selectExpr(
        "bin",
        *(f"{flag}.value AS {flag}" for flag in FLAGS),
        "last_report.report_id AS last_report_id",
        "last_report.event_at AS last_event_at",
        "n_reports",
    )


def build_status_periods(valid: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each building's damage status. Null flags are forward-filled."""
    events = materialize(
        valid.selectExpr("bin", f"{EVENT_TIME} AS event_at", "report_id", *DAMAGE_FLAGS)
    )
    has_changed = " OR ".join(
        f"coalesce({flag}, had_{flag}) IS DISTINCT FROM had_{flag}"
        for flag in DAMAGE_FLAGS
    )
    periods = (
        Sequences.of(events, ["bin"], ["event_at", "report_id"])
        .scan(
            n_earlier=sum_before(),
            n_later=sum_after(),
            **{f"had_{flag}": previous(flag) for flag in DAMAGE_FLAGS},
        )
        .where(f"n_earlier = 0 OR {has_changed}")
        .scan(
            periods_before=sum_before(),
            valid_to=following("event_at"),
            n_after_period=following("n_later + 1"),
        )
    )
    return periods.rows.selectExpr(
        "bin",
        "periods_before + 1 AS period_no",
        *(f"coalesce({flag}, had_{flag}) AS {flag}" for flag in DAMAGE_FLAGS),
        "event_at AS valid_from",
        "valid_to",
        "n_later + 1 - coalesce(n_after_period, 0) AS n_reports",
    )


def find_outages(valid: DataFrame) -> DataFrame:
    """Return each power outage with its reporting ``zip_code`` and duration in ``hours`` (null if ongoing)."""
    readings = valid.where(
        f"reported_at IS NOT NULL AND no_electricity IS NOT NULL AND {HAS_REAL_BIN}"
    )
    readings = materialize(
        readings.select("bin", "reported_at", "report_id", "zip_code", "no_electricity")
    )
    outage_starts = (
        Sequences.of(readings, ["bin"], ["reported_at", "report_id"])
        .scan(
            was_out=previous("no_electricity"),
            restored_at=following("IF(no_electricity, NULL, reported_at)"),
        )
        .where("no_electricity AND was_out IS NOT TRUE")
    )
    return outage_starts.rows.selectExpr(
        "zip_code",
        f"double({seconds_between('reported_at', 'restored_at')}) / 3600 AS hours",
    )


def compute_restoration_times(valid: DataFrame) -> DataFrame:
    """Count total and open outages per ZIP code, with the exact median and maximum duration of resolved outages."""
    durations = materialize(
        aggregate(
            find_outages(valid),
            ["zip_code", "hours IS NULL AS is_open", "hours"],
            n="count(*)",
        )
    )
    return aggregate(
        with_median_weight(durations, ["zip_code", "is_open"], "hours", "n"),
        ["zip_code"],
        n_outages="sum(n)",
        n_open="sum(IF(is_open, n, 0))",
        median_hours="sum(hours * median_weight)",
        max_hours="max(hours)",
    )


def compute_daily_status(reports: DataFrame, district_bins: DataFrame) -> DataFrame:
    """Compute an end-of-day snapshot of building status counts per district for each day reports were received.

    Only per-building daily deltas are joined and summed. The running totals are then forward-filled per district
    rather than per building.
    """
    load_days = reports.selectExpr("CAST(received_at AS DATE)").distinct()
    date_literals = ", ".join(
        f"DATE '{day}'"
        for (day,) in collect_bounded(load_days, _MAX_DAYS, "days with reports")
    )

    # Each window partition has at most one row per day, regardless of how many reports a BIN has.
    bin_window = "PARTITION BY bin ORDER BY day"

    def flag_as_of(flag: str, frame_end: str) -> str:
        return f"int((max({flag}) OVER ({bin_window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})).value IS TRUE)"

    deltas = get_latest_facts(
        valid_reports(reports), "CAST(received_at AS DATE) AS day"
    ).selectExpr(
        "bin",
        "day",
        f"int(row_number() OVER ({bin_window}) = 1) AS known_bins",
        *(
            f"{flag_as_of(flag, 'CURRENT ROW')} - {flag_as_of(flag, '1 PRECEDING')} AS {name}"
            for name, flag in _DAILY_COUNTS.items()
        ),
    )
    count_cols = ["known_bins", *_DAILY_COUNTS]
    district_window = "OVER (PARTITION BY district_id ORDER BY day)"
    running_totals = aggregate(
        deltas.join(district_bins, "bin"),
        ["district_id", "day"],
        **sum_measures(*count_cols),
    ).selectExpr(
        "district_id",
        "day",
        f"lead(day) {district_window} AS next_day",
        *(f"sum({name}) {district_window} AS {name}" for name in count_cols),
    )
    fill_dates = f"filter(CAST(array({date_literals}) AS array<date>), d -> d >= day AND (next_day IS NULL OR d < next_day))"
    return running_totals.selectExpr(
        "district_id", f"explode({fill_dates}) AS as_of_date", *count_cols
    )


def union_sources(
    valid: DataFrame, inspections: DataFrame, flooded_bins: DataFrame
) -> DataFrame:
    """Union report batches, accepted inspections and flood surveys into one row per building and source.

    Each building's rows are numbered chronologically.
    """
    report_entries = build_register_entries(valid).selectExpr(
        "bin",
        "'report' AS source_kind",
        "batch_id AS source_id",
        "time_updated AS source_time",
        *DAMAGE_FLAGS,
    )
    inspection_entries = inspections.selectExpr(
        "bin", "'inspection'", "inspection_id", "inspected_at", *DAMAGE_FLAGS
    )
    survey_entries = flooded_bins.selectExpr(
        "bin", "'flood'", "survey_id", "first_observed_at", "NULL", "true", "NULL"
    )
    sources = materialize(
        report_entries.union(inspection_entries).union(survey_entries)
    )
    numbered = Sequences.of(
        sources, ["bin"], ["source_time", "source_kind", "source_id"]
    ).scan(n_earlier=sum_before())
    return numbered.rows.selectExpr(*sources.columns, "n_earlier + 1 AS entry_no")


def compute_accuracy_by_channel(valid: DataFrame, inspections: DataFrame) -> DataFrame:
    """Compute a confusion matrix of reports against inspections per channel and flag.

    Each report is compared with the building's next inspection, if it occurred within ``FOLLOW_UP_HOURS``.
    """
    report_events = valid.where("reported_at IS NOT NULL").selectExpr(
        "bin", "reported_at AS moment", "report_id AS id", "channel", *DAMAGE_FLAGS
    )
    inspection_events = inspections.selectExpr(
        "bin", "inspected_at AS moment", "inspection_id AS id", *DAMAGE_FLAGS
    )
    matched = forward_asof_join(
        report_events, inspection_events, ["bin"], "moment", "id"
    ).where(f"match.moment <= moment + INTERVAL {FOLLOW_UP_HOURS} HOURS")
    stack_args = ", ".join(f"'{flag}', {flag}, match.{flag}" for flag in DAMAGE_FLAGS)
    stacked = matched.selectExpr(
        "channel", f"stack({len(DAMAGE_FLAGS)}, {stack_args}) AS (flag, claimed, found)"
    )
    return aggregate(
        stacked.where("claimed IS NOT NULL AND found IS NOT NULL"),
        ["channel", "flag"],
        both_true="count_if(claimed AND found)",
        report_only="count_if(claimed AND NOT found)",
        inspection_only="count_if(found AND NOT claimed)",
        both_false="count_if(NOT claimed AND NOT found)",
    )
