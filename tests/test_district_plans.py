"""Test the district plans against brute-force results over all reports, footprints and districts."""

from collections import Counter
from datetime import timedelta

from tests.support.compare import assert_rows_equal
from tests.support.plane import bounds, boxes_intersect, intersection_area
from tests.support.storm import (
    DAMAGE_FLAGS,
    PLACEHOLDER_BIN,
    reference_district_counts,
    event_order,
    group_by_key,
    in_region,
    is_damaged,
    is_within,
    verdict,
)
from tidemark.plans import districts, history, steps, streams


def test_footprints_within_districts(spark, storm):
    expected = [(f.footprint_id, d.district_id, f.bin) for f, d in storm.placed]
    assert_rows_equal(
        districts.footprints_within_districts(spark, storm.folder), expected
    )


def test_st_within_evaluates_all_bbox_candidate_pairs(spark, storm):
    pairs = [
        (f, d) for d in storm.districts if d.shape for f in storm.near(d.shape.box)
    ]
    assert_rows_equal(
        steps.st_within(spark, storm.folder),
        [(f.footprint_id, d.district_id, is_within(f, d)) for f, d in pairs],
    )


def test_spatial_join_matches_reports_to_districts(spark, storm):
    expected = [
        (r.report_id, r.bin, f.footprint_id, d.district_id)
        for f, d in storm.placed
        for r in storm.valid_by_bin[f.bin]
    ]
    assert_rows_equal(steps.spatial_join_within(spark, storm.folder), expected)


def test_spatial_join_matches_address_points_to_footprints(spark, storm):
    points = [
        (a.address_id, (a.longitude, a.latitude))
        for a in storm.table("address_points")
        if in_region(a)
    ]
    expected = [
        (address_id, f.footprint_id)
        for address_id, p in points
        for f in storm.near(p + p)
        if f.shape.place_of(p) == "inside"
    ]
    assert_rows_equal(steps.spatial_join_grid(spark, storm.folder), expected)


def test_damage_counts_in_batch_and_streaming(spark, result_of, storm):
    expected = reference_district_counts(storm.valid, storm.footprints, storm.districts)
    assert_rows_equal(result_of(districts.district_damage_counts), expected)
    assert_rows_equal(result_of(streams.stream_district_counts), expected)
    totals_df = steps.count_by_geometry(spark, storm.folder).select(
        "district_id", "total_reports"
    )
    assert_rows_equal(totals_df, [row[:2] for row in expected])


def test_weekly_refresh_matches_full_recompute(result_of, storm):
    expected = []
    for week_start in {
        r.received_at.date() - timedelta(r.received_at.weekday()) for r in storm.reports
    }:
        reports_to_date = [
            r for r in storm.valid if r.received_at.date() < week_start + timedelta(7)
        ]
        expected += [
            (week_start, *row)
            for row in reference_district_counts(
                reports_to_date, storm.footprints, storm.districts
            )
        ]
    assert_rows_equal(result_of(districts.refresh_district_counts), expected)


def test_reconciliation_accounts_for_every_report(spark, storm):
    match_counts = Counter(f.bin for f, _ in storm.placed)
    known_bins = {f.bin for f in storm.footprints}
    bins_with_geometry = {f.bin for f in storm.drawn}

    def classify_report(r) -> tuple[str, int]:
        if not verdict(r):
            return "unknown" if verdict(r) is None else "rejected", 0
        if r.bin not in bins_with_geometry:
            return "no_shape" if r.bin in known_bins else "no_footprint", 0
        return {0: "no_district", 1: "counted_once"}.get(
            match_counts[r.bin], "counted_repeatedly"
        ), match_counts[r.bin]

    groups = group_by_key(
        ((r.channel, classify_report(r)[0]), classify_report(r)[1])
        for r in storm.reports
    )
    expected = [(*key, len(counts), sum(counts)) for key, counts in groups.items()]
    assert_rows_equal(
        districts.reconcile_district_counts(spark, storm.folder), expected
    )


def test_counts_by_point_and_by_footprint(spark, storm):
    expected = []
    for d in storm.districts:
        candidates = [
            r
            for r in storm.valid
            if d.shape and boxes_intersect(d.shape.box, (r.longitude, r.latitude) * 2)
        ]
        by_point = {
            r.report_id
            for r in candidates
            if d.shape.place_of((r.longitude, r.latitude)) == "inside"
        }
        by_footprint = {
            r.report_id
            for r in storm.valid
            if (d.district_id, r.bin) in storm.district_bins
        }
        expected.append(
            (
                d.district_id,
                len(by_point),
                len(by_footprint),
                len(by_point & by_footprint),
            )
        )
    assert_rows_equal(districts.count_reports_by_point(spark, storm.folder), expected)


def test_damage_rates(spark, storm):
    buildings_by_district = group_by_key(
        (d.district_id, storm.valid_by_bin[f.bin]) for f, d in storm.placed
    )
    expected = []
    for d in storm.districts:
        buildings = buildings_by_district[d.district_id]
        damaged = [reports for reports in buildings if any(map(is_damaged, reports))]
        uninsured = [
            reports
            for reports in damaged
            if {r.insurance for r in reports} - {None} == {False}
        ]
        rate = len(damaged) / len(buildings) if buildings else None
        expected.append(
            (
                d.district_id,
                len(buildings),
                sum(map(bool, buildings)),
                len(damaged),
                len(uninsured),
                rate,
            )
        )
    assert_rows_equal(districts.district_damage_rates(spark, storm.folder), expected)


def test_subtotals_do_not_double_count_reports(spark, storm):
    def get_rollup_keys(d) -> list[tuple]:
        borough = "UNKNOWN" if d.borough is None else d.borough
        return [
            ("district", borough, d.district_code or 0),
            ("borough", borough, -1),
            ("all", "ALL", -1),
        ]

    reports_by_key = group_by_key(
        (key, r)
        for f, d in storm.placed
        for key in get_rollup_keys(d)
        for r in storm.valid_by_bin[f.bin]
    )
    expected = [
        (
            *key,
            len({r.report_id for r in rows}),
            len({r.bin for r in rows}),
            len({r.bin for r in rows if is_damaged(r)}),
        )
        for key, rows in reports_by_key.items()
    ]
    assert_rows_equal(districts.borough_damage_subtotals(spark, storm.folder), expected)


def test_top_buildings_per_district(spark, storm):
    report_times = group_by_key(
        (r.bin, r.received_at)
        for r in storm.valid
        if is_damaged(r) and r.bin != PLACEHOLDER_BIN
    )
    candidates = group_by_key(
        (district, (-len(report_times[bin]), bin))
        for district, bin in storm.district_bins
        if report_times[bin]
    )
    expected = [
        (district, rank, bin, len(report_times[bin]), max(report_times[bin]))
        for district, bins in candidates.items()
        for rank, (_, bin) in enumerate(sorted(bins)[:10], 1)
    ]
    assert_rows_equal(
        districts.top_buildings_per_district(spark, storm.folder), expected
    )


def test_border_footprints_are_assigned_by_largest_overlap(spark, storm):
    contained_ids = {f.footprint_id for f, _ in storm.placed}
    expected = []
    for f in (f for f in storm.drawn if f.footprint_id not in contained_ids):
        candidates = [
            d for d in storm.districts if f.shape.area and f.shape.meets(d.shape)
        ]
        overlaps = [
            (
                d.district_id,
                float(intersection_area([f.shape], [d.shape]) / f.shape.area),
            )
            for d in candidates
        ]
        overlaps = [
            (district, fraction) for district, fraction in overlaps if fraction >= 0.001
        ]
        largest_overlaps = [
            overlap
            for overlap in overlaps
            if overlap[1] >= max(fraction for _, fraction in overlaps) - 1e-6
        ]
        expected.append(
            (
                f.footprint_id,
                len(overlaps),
                *min(largest_overlaps, default=(None, None)),
            )
        )
    assert_rows_equal(
        districts.assign_border_footprints(spark, storm.folder),
        expected,
        tolerance=1e-8,
    )


def test_district_release_impact(spark, storm):
    def get_district_transition(f) -> tuple[int, int]:
        old_codes = [
            d.district_code
            for d in storm.districts
            if d.district_code is not None and is_within(f, d)
        ]
        new_codes = [
            int(d.code)
            for d in storm.district_features
            if d.code is not None and is_within(f, d)
        ]
        return min(old_codes, default=-1), min(new_codes, default=-1)

    transitions = group_by_key(
        (get_district_transition(f), len(storm.valid_by_bin[f.bin]))
        for f in storm.drawn
    )
    expected = [
        (*codes, len(report_counts), sum(report_counts))
        for codes, report_counts in transitions.items()
    ]
    assert_rows_equal(districts.district_release_impact(spark, storm.folder), expected)


def test_district_export_manifest(spark, storm):
    districts_by_footprint = group_by_key(
        (f.footprint_id, d.district_id) for f, d in storm.placed
    )
    buildings = group_by_key(
        (
            f.bin,
            (min(districts_by_footprint[f.footprint_id], default=-1), f.shape.points),
        )
        for f in storm.footprints
    )
    partitions = group_by_key(
        (district_id, (r.report_id, points))
        for r in storm.valid
        for district_id, points in buildings[r.bin] or [(-1, [])]
    )
    expected = []
    for district_id, features in partitions.items():
        points = [p for _, points in features for p in points]
        expected.append(
            (
                district_id,
                len(features),
                len(dict(features)),
                *(bounds(points) if points else [None] * 4),
            )
        )
    assert_rows_equal(
        districts.export_reports_by_district(spark, storm.folder), expected, tolerance=0
    )


def test_district_status_by_day(spark, storm):
    expected = []
    reports_by_bin = group_by_key(
        (r.bin, r) for r in sorted(storm.valid, key=event_order, reverse=True)
    )
    for day in {r.received_at.date() for r in storm.reports}:
        states = []
        for district, bin in storm.district_bins:
            if reports_to_date := [
                r for r in reports_by_bin[bin] if r.received_at.date() <= day
            ]:
                latest_flags = [
                    next(
                        (
                            getattr(r, flag)
                            for r in reports_to_date
                            if getattr(r, flag) is not None
                        ),
                        False,
                    )
                    for flag in DAMAGE_FLAGS
                ]
                states.append((district, (1, *latest_flags)))
        expected += [
            (district, day, *map(sum, zip(*rows)))
            for district, rows in group_by_key(states).items()
        ]
    assert_rows_equal(history.district_status_by_day(spark, storm.folder), expected)
