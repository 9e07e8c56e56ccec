"""Test the flood plans against brute-force reference implementations that use rational arithmetic."""

from collections import Counter
from itertools import combinations

from tests.support.compare import assert_rows_equal
from tests.support.plane import boxes_intersect, intersection_area, to_square_metres
from tests.support.storm import reference_components, group_by_key, is_within
from tidemark.plans import floods, sql, streams


def reference_flood_zones(storm) -> dict:
    extents = [e for e in storm.extents if e.shape]
    edges = [
        (a.extent_id, b.extent_id)
        for a, b in combinations(extents, 2)
        if a.survey_id == b.survey_id and a.shape.meets(b.shape)
    ]
    component_ids = reference_components([e.extent_id for e in extents], edges)
    return group_by_key((component_ids[e.extent_id], e) for e in extents)


def greatest(values):
    return max((value for value in values if value is not None), default=None)


def test_footprints_within_extents(spark, storm):
    expected = [
        (f.footprint_id, e.extent_id, e.survey_id, f.bin)
        for f, e in storm.wetted
        if is_within(f, e)
    ]
    assert_rows_equal(
        floods.footprints_within_flood_extents(spark, storm.folder), expected
    )


def test_affected_bins(spark, storm):
    assert_rows_equal(
        floods.flood_affected_bins(spark, storm.folder), storm.flooded_bins
    )


def test_footprint_flood_coverage(spark, storm):
    expected = []
    for (survey_id, _), pairs in group_by_key(
        ((e.survey_id, f.footprint_id), (f, e)) for f, e in storm.wetted
    ).items():
        footprint = pairs[0][0]
        area = intersection_area([footprint.shape], [e.shape for _, e in pairs])
        if to_square_metres(area) >= 1:
            expected.append(
                (
                    survey_id,
                    footprint.footprint_id,
                    to_square_metres(area),
                    float(area / footprint.shape.area),
                )
            )
    assert_rows_equal(
        floods.flood_cover_of_footprints(spark, storm.folder), expected, tolerance=1e-6
    )


def test_flooded_area_by_district(spark, storm):
    areas = {
        (d.district_id, e.survey_id): 0.0
        for d in storm.districts
        if d.shape
        for e in storm.extents
    }
    for zone in reference_flood_zones(storm).values():
        for d in (
            d for d in storm.districts if any(e.shape.meets(d.shape) for e in zone)
        ):
            areas[d.district_id, zone[0].survey_id] += to_square_metres(
                intersection_area([e.shape for e in zone], [d.shape])
            )
    expected = [(*key, area) for key, area in areas.items()]
    assert_rows_equal(
        floods.flooded_area_by_district(spark, storm.folder), expected, tolerance=1e-4
    )


def test_mapped_versus_reported_flooding(spark, storm):
    def get_reported_status(bin: str) -> str:
        return {True: "flooded", False: "dry", None: "silent"}[
            greatest(r.basement_flooded for r in storm.valid_by_bin[bin])
        ]

    mapped_bins = {row[1] for row in storm.flooded_bins}
    counts = Counter(
        (district, bin in mapped_bins, get_reported_status(bin))
        for district, bin in storm.district_bins
    )
    assert_rows_equal(
        floods.flood_versus_reports(spark, storm.folder),
        [(*key, n) for key, n in counts.items()],
    )


def test_unreported_flooded_buildings(spark, storm):
    reported_bins = {row.bin for row in storm.valid + storm.inspections}
    addresses = group_by_key(
        (a.bin, a.address_id) for a in storm.table("address_points")
    )
    expected = [
        (
            bin,
            len(rows),
            greatest(row[4] for row in rows),
            min(row[5] for row in rows),
            min(addresses[bin], default=None),
        )
        for bin, rows in group_by_key(
            (row[1], row) for row in storm.flooded_bins if row[1] not in reported_bins
        ).items()
    ]
    assert_rows_equal(
        floods.unreported_flooded_buildings(spark, storm.folder), expected
    )


def test_flood_recession(spark, storm):
    expected, previous, seen = [], set(), set()
    for survey_id in sorted({e.survey_id for e in storm.extents}):
        current = {row[1] for row in storm.flooded_bins if row[0] == survey_id}
        expected.append(
            (
                survey_id,
                *map(
                    len,
                    (
                        current,
                        current & previous,
                        current - seen,
                        (current & seen) - previous,
                        previous - current,
                    ),
                ),
            )
        )
        previous, seen = current, seen | current
    assert_rows_equal(floods.flood_recession(spark, storm.folder), expected)


def test_claim_distances(spark, storm):
    expected = []
    for f in (
        f
        for f in storm.drawn
        if any(r.basement_flooded for r in storm.valid_by_bin[f.bin])
    ):
        candidates = [
            e
            for e in storm.extents
            if e.shape and boxes_intersect(f.shape.box, e.shape.box, 0.0025)
        ]
        in_range = [
            entry
            for entry in ((e.extent_id, f.shape.metres_to(e.shape)) for e in candidates)
            if entry[1] <= 200
        ]
        nearest = [
            entry
            for entry in in_range
            if entry[1] <= min(metres for _, metres in in_range) + 1e-6
        ]
        expected.append((f.footprint_id, *min(nearest, default=(None, None))))
    assert_rows_equal(
        floods.flood_claim_distances(spark, storm.folder), expected, tolerance=1e-7
    )


def test_flood_zones(spark, storm):
    footprints_by_extent = group_by_key(
        (e.extent_id, f.footprint_id) for f, e in storm.wetted
    )
    expected = [
        (
            zone_id,
            zone[0].survey_id,
            len(zone),
            greatest(e.depth_ft for e in zone),
            len({f for e in zone for f in footprints_by_extent[e.extent_id]}),
        )
        for zone_id, zone in reference_flood_zones(storm).items()
    ]
    assert_rows_equal(floods.flood_zones(spark, storm.folder), expected)


def test_flood_alerts_are_deduplicated_by_building(result_of, storm):
    alerts = {}
    for f, e in sorted(
        storm.wetted, key=lambda pair: (pair[1].observed_at, pair[1].extent_id)
    ):
        alerts.setdefault(
            f.bin, (f.bin, e.extent_id, e.survey_id, e.observed_at, e.depth_ft)
        )
    alerts.pop(None, None)
    assert_rows_equal(result_of(streams.stream_flood_alerts), alerts.values())
