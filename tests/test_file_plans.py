"""Test the CSV and GeoJSON ingestion plans against Python's standard library parsers."""

from datetime import datetime

from tests.support.compare import assert_rows_equal
from tests.support.storm import (
    FIELDS,
    parse_csv_rows,
    reference_district_counts,
    group_by_key,
    verdict,
)
from tidemark.plans import layers, loading, steps, streams

TABLE_BY_NON_NULL_RESULT = {True: "storm_damage", False: "storm_damage_invalid"}
TABLE_BY_RESULT = TABLE_BY_NON_NULL_RESULT | {None: "storm_damage_invalid"}


def get_layer_features(storm) -> list[tuple]:
    features_by_layer = {
        "building_footprints": storm.footprint_features,
        "community_districts": storm.district_features,
    }
    return [
        (layer, feature)
        for layer, features in features_by_layer.items()
        for feature in features
    ]


def summary(feature) -> tuple:
    return (
        (feature.geom["type"], len(feature.shape.points))
        if feature.geom
        else (None, None)
    )


def test_ingest_report_files_drops_records_with_null_validation_result(spark, storm):
    assert_rows_equal(
        loading.ingest_report_files(spark, storm.folder),
        [row[1:] for row in storm.stored_records(TABLE_BY_NON_NULL_RESULT)],
    )


def test_ingest_reports_quarantines_records_with_null_validation_result(spark, storm):
    assert_rows_equal(
        steps.ingest_reports(spark, storm.folder),
        [row[1:] for row in storm.stored_records(TABLE_BY_RESULT)],
    )


def test_streaming_ingest(result_of, storm):
    assert_rows_equal(
        result_of(streams.stream_ingest_report_files),
        storm.stored_records(TABLE_BY_RESULT),
    )


def test_resumed_ingest_matches_uninterrupted_run(spark, storm):
    expected = []
    for file in storm.deliveries:
        validation_results = [
            verdict(record) for record in file.records if file.is_sound
        ]
        expected.append(
            (
                file.file_id,
                "loaded" if file.is_sound else "refused",
                *map(validation_results.count, (True, False, None)),
            )
        )
    assert_rows_equal(loading.resume_interrupted_ingest(spark, storm.folder), expected)


def test_csv_scan_preserves_record_values(spark, storm):
    expected = [
        (f.file_id, f.received_at, *vars(r).values())
        for f in storm.deliveries
        if f.is_sound
        for r in f.records
    ]
    assert_rows_equal(steps.csv_scan(spark, storm.folder), expected, tolerance=0)


def test_parsed_records_have_sanitized_column_names(spark, storm):
    parsed_records = [
        (f, record_no, r)
        for f in storm.deliveries
        for record_no, r in enumerate(f.records, 1)
        if not isinstance(r, str)
    ]
    result_df = steps.sanitize_columns(spark, storm.folder)
    assert result_df.columns[3:] == list(FIELDS)
    assert_rows_equal(
        result_df,
        [
            (f.file_id, f.received_at, record_no, *vars(r).values())
            for f, record_no, r in parsed_records
        ],
    )


def test_salvage_counts_parsed_and_malformed_records(spark, storm):
    expected = []
    for file in storm.deliveries:
        bad_record_nos = [
            record_no
            for record_no, record in enumerate(file.records, 1)
            if isinstance(record, str)
        ]
        error_counts = map(file.records.count, ("wrong_width", "bad_value"))
        expected.append(
            (
                file.file_id,
                len(file.records) - len(bad_record_nos),
                *error_counts,
                min(bad_record_nos, default=None),
            )
        )
    assert_rows_equal(loading.salvage_csv_records(spark, storm.folder), expected)


def test_sanitize_csv_headers(spark, storm):
    expected = []
    for file in storm.deliveries:
        column_names = [
            name.lower().replace(" ", "_")
            for header in parse_csv_rows(file.csv_text)[:1]
            for name in header
        ]
        expected += [
            (
                file.file_id,
                i + 1,
                name,
                (name,) == FIELDS[i : i + 1],
                column_names.count(name) > 1,
            )
            for i, name in enumerate(column_names)
        ]
    assert_rows_equal(loading.sanitize_csv_headers(spark, storm.folder), expected)


def test_load_base_layers(spark, storm):
    expected = [
        (layer, f.page, f.id, f.code, *summary(f), *(f.shape.box or [None] * 4))
        for layer, f in get_layer_features(storm)
    ]
    assert_rows_equal(
        layers.load_base_layers(spark, storm.folder), expected, tolerance=0
    )


def test_properties_are_flattened_into_columns(spark, storm):
    footprints_df = steps.geojson_scan(spark, storm.folder).select(
        "document_id", "feature_no", "bin", "status", "geom_type", "n_positions"
    )
    assert_rows_equal(
        footprints_df,
        [
            (f.page, f.place + 1, f.code, f.properties.get("status"), *summary(f))
            for f in storm.footprint_features
        ],
    )
    districts_df = steps.layer_load(spark, storm.folder).select(
        "district_id", "district_code", "geom_type", "n_positions"
    )
    assert_rows_equal(
        districts_df, [(f.id, f.code, *summary(f)) for f in storm.district_features]
    )


def test_infer_layer_schema(spark, storm):
    values_by_property = group_by_key(
        ((layer, name), value)
        for layer, f in get_layer_features(storm)
        for name, value in f.properties.items()
    )
    expected = []
    for key, values in values_by_property.items():
        type_names = " ".join(
            sorted({type(value).__name__ for value in values if value is not None})
        )
        inferred_type = {
            "bool": "boolean",
            "int": "bigint",
            "float": "double",
            "float int": "double",
        }.get(type_names, "string")
        expected.append((*key, len(values), values.count(None), inferred_type))
    assert_rows_equal(layers.infer_layer_schema(spark, storm.folder), expected)


def test_full_deployment(spark, storm):
    valid_records = [
        r
        for file in storm.deliveries
        if file.is_sound
        for r in file.records
        if verdict(r)
    ]
    footprints_by_bin = group_by_key((f.bin, f) for f in storm.footprint_features)
    exported_count = sum(len(footprints_by_bin[r.bin]) or 1 for r in valid_records)
    expected = [
        (*row, exported_count)
        for row in reference_district_counts(
            valid_records, storm.footprint_features, storm.district_features
        )
    ]
    assert_rows_equal(loading.run_full_deployment(spark, storm.folder), expected)


def test_footprint_release_merge_applies_upserts_and_deletes(spark, storm):
    def parse_property(feature, name: str, converter):
        try:
            return converter(str(feature.properties.get(name)))
        except ValueError:
            return None

    def get_edited_at(feature) -> datetime | None:
        return parse_property(feature, "edited_at", datetime.fromisoformat)

    def get_min_lon(feature) -> float | None:
        return feature.shape.box and feature.shape.box[0]

    expected = {
        f.footprint_id: (
            "kept",
            f.bin,
            f.built_year,
            f.roof_height_ft,
            f.edited_at,
            get_min_lon(f),
        )
        for f in storm.footprints
    }
    sorted_features = sorted(
        storm.footprint_features,
        key=lambda f: (get_edited_at(f) or datetime.min, f.page, f.place),
    )
    for key, f in {f.id: f for f in sorted_features if f.id is not None}.items():
        if key not in expected or (get_edited_at(f) or datetime.min) > (
            expected[key][4] or datetime.min
        ):
            numeric_values = parse_property(f, "built_year", int), parse_property(
                f, "roof_height_ft", float
            )
            expected[key] = (
                "updated" if key in expected else "inserted",
                f.code,
                *numeric_values,
                get_edited_at(f),
                get_min_lon(f),
            )
            if f.properties.get("status") == "demolished":
                del expected[key]
    assert_rows_equal(
        layers.merge_footprint_release(spark, storm.folder),
        [(key, *row) for key, row in expected.items()],
    )
