"""Update tables incrementally, one load at a time, without reprocessing earlier reports."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidemark.analysis.districts import (
    count_by_district_geometry,
    attach_district_geometry,
    map_bins_to_district_geometries,
)
from tidemark.analysis.history import (
    get_latest_facts,
    merge_facts,
    build_register_entries,
)
from tidemark.functions.geometry import shape_key
from tidemark.functions.times import timestamp_literal, week_start
from tidemark.operators.columns import narrow_counts
from tidemark.operators.rollup import aggregate, sum_measures
from tidemark.presets.reports import COUNTS, valid_reports
from tidemark.runtime import collect_bounded, materialize
from tidemark.sources.buckets import Buckets
from tidemark.sources.geojson import write_collection
from tidemark.sources.store import Store

REGISTER_TABLE = "building_register"
BUILDING_STATE = "building_state"
DISTRICT_COUNT_VERSIONS = "district_count_versions"
BUILDING_SKETCHES = "reported_building_sketches"

# A sketch has 2**14 registers: at most 16 kB, for a standard error of 0.8%.
SKETCH_BITS = 14
_MAX_WEEKS = 10_000


class WeeklyBatch(NamedTuple):
    """The reports for one Monday-to-Sunday week and their latest timestamp."""

    monday: date
    until: datetime
    reports: DataFrame


def iter_weekly_batches(
    reports: DataFrame, timestamp_col: str = "received_at"
) -> Iterator[WeeklyBatch]:
    """Yield a batch for each week that has reports, in chronological order."""
    weeks_df = aggregate(
        reports,
        [f"{week_start(timestamp_col)} AS monday"],
        until=f"max({timestamp_col})",
    )
    for monday, max_timestamp in sorted(collect_bounded(weeks_df, _MAX_WEEKS, "weeks")):
        yield WeeklyBatch(
            monday,
            max_timestamp,
            reports.where(
                f"{timestamp_col} BETWEEN TIMESTAMP_NTZ '{monday}' AND {timestamp_literal(max_timestamp)}"
            ),
        )


def update_register(store: Store, valid_df: DataFrame) -> None:
    """Upsert complete batches into the building register. Reprocessing a batch replaces its rows."""
    store[REGISTER_TABLE].upsert(
        materialize(build_register_entries(valid_df)), ["bin", "batch_id"]
    )


def merge_building_state(store: Store, valid_df: DataFrame, load_id: str) -> None:
    """Merge one load into each building's latest facts. A previously merged ``load_id`` is skipped."""
    table = store[BUILDING_STATE]
    facts_df = materialize(get_latest_facts(valid_df))
    affected_buckets = Buckets.of("bin", table).touched_by(facts_df)
    affected_buckets.replace(
        table,
        merge_facts(
            affected_buckets.read(table, facts_df.schema).unionByName(facts_df)
        ),
        load_id,
    )


def refresh_district_counts(
    store: Store,
    reports: DataFrame,
    footprints: DataFrame,
    districts: DataFrame,
    path: str,
):
    """Add the reports received since the last refresh to the district counts, and publish the counts to ``path``.

    Counts are versioned by week. Each write uses its latest report timestamp as the change id, so the counts and
    their high-water mark are committed atomically. Returns all versions.
    """
    table = store[DISTRICT_COUNT_VERSIONS]
    schema = f"week_start date, shape_key bigint, {', '.join(f'{name} int' for name in COUNTS)}"
    bin_districts_df = materialize(
        map_bins_to_district_geometries(footprints, districts)
    )
    high_water_mark = max(
        map(datetime.fromisoformat, table.change_ids()), default=datetime.min
    )

    def read_latest_version() -> DataFrame:
        monday = high_water_mark.date() - timedelta(high_water_mark.weekday())
        return (
            table.read_or_empty(schema)
            .where(f"week_start = DATE '{monday}'")
            .drop("week_start")
        )

    for week in iter_weekly_batches(
        reports.where(f"received_at > {timestamp_literal(high_water_mark)}")
    ):
        new_counts_df = count_by_district_geometry(
            valid_reports(week.reports), bin_districts_df
        )
        totals_df = aggregate(
            read_latest_version().unionByName(new_counts_df),
            ["shape_key"],
            **sum_measures(*COUNTS),
        )
        version_df = narrow_counts(totals_df, *COUNTS).selectExpr(
            f"DATE '{week.monday}' AS week_start", "*"
        )
        if week.monday <= high_water_mark.date():
            table.upsert(
                materialize(version_df), ["week_start"], week.until.isoformat()
            )
        else:
            table.append(version_df, week.until.isoformat())
        high_water_mark = week.until

    features_df = materialize(
        attach_district_geometry(read_latest_version(), districts)
    )
    write_collection(features_df, path)
    district_ids_df = features_df.selectExpr(
        "district_id", f"{shape_key()} AS shape_key"
    )
    return (
        table.read_or_empty(schema)
        .join(district_ids_df, "shape_key")
        .select("week_start", "district_id", *COUNTS)
    )


def sketch_reported_buildings(
    store: Store, valid_df: DataFrame, load_id: str | None = None
) -> None:
    """Store a HyperLogLog sketch of one load's BINs per ZIP code and day. Loads may cover overlapping dates."""
    sketches_df = aggregate(
        valid_df,
        ["zip_code", "CAST(received_at AS DATE) AS load_date"],
        n_reports="count(*)",
        bins=f"hll_sketch_agg(bin, {SKETCH_BITS})",
    )
    store[BUILDING_SKETCHES].append(sketches_df, load_id)


def estimate_reported_buildings(store: Store) -> DataFrame:
    """Estimate daily and cumulative distinct BIN counts per ZIP code, using only the stored sketches."""
    # An unmerged sketch's estimate depends on input order. Union each sketch with itself to make it order-independent.
    daily_df = aggregate(
        store[BUILDING_SKETCHES].read(),
        ["zip_code", "load_date"],
        n_reports="sum(n_reports)",
        bins="hll_union_agg(hll_union(bins, bins))",
    )
    return daily_df.selectExpr(
        "zip_code",
        "load_date",
        "n_reports",
        "hll_sketch_estimate(bins) AS bins_that_day",
        "hll_sketch_estimate(hll_union_agg(bins) OVER (PARTITION BY zip_code ORDER BY load_date)) AS bins_so_far",
    )
