"""Test the CSV reader and the GeoJSON readers and writers. All malformed inputs are synthetic."""

import gzip
import json
import math
import random
from datetime import datetime

import pytest

from tests.support.compare import (
    assert_rows_equal,
    create_df,
    get_executed_plan,
    rows_of,
)
from tests.support.plane import multipolygon, polygon, rectangle
from tests.support.town import COMPLEX_DISTRICT, to_lon_lat
from tidemark.functions.geometry import GEOM_TYPE
from tidemark.runtime import materialize_as_table, session_settings
from tidemark.sources import filesystem, geojson, landing, large_geojson
from tidemark.sources.csv import (
    CsvFormat,
    find_malformed_files,
    get_records_from_valid_files,
)
from tidemark.sources.landing import write_landing_files, list_files, read_files

PROPERTIES = "id int, note string, height double, seen timestamp_ntz"
FEATURES = [
    (
        1,
        'a "quoted",\r\nline   ß 🏠',
        0.1 + 0.2,
        datetime(2024, 9, 29, 2, 30, 0, 123456),
        to_lon_lat(COMPLEX_DISTRICT),
    ),
    (2, "", 1e300, None, polygon(rectangle(-0.0, 1e-9, 3))),
    (3, None, None, None, multipolygon()),
    (4, ',"geometry":', None, None, None),
    (5, None, None, None, {"type": "Polygon", "coordinates": []}),
]


def make_split_conf(split_bytes: int) -> dict[str, str]:
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def parsed(spark, text: str, **options) -> list[tuple]:
    records_df = CsvFormat("name string, flag boolean, size double", **options).records(
        create_df(spark, [(text,)], "text string")
    )
    return [
        (error,) if error else tuple(fields)
        for _, _, *fields, error in rows_of(records_df)
    ]


@pytest.mark.parametrize(
    ("body", "expected"),
    [
        (
            '" a ""b"",\r\n\nc",YES,-.5e1\r\n\r\n"",,""\n',
            [(' a "b",\r\n\nc', True, -5.0), (None, None, None)],
        ),
        ("007,n,1\r", [("007", False, 1.0)]),
        ("a,t\na,t,1,\n \n", [("wrong_width",)] * 3),
        (
            '5" pipe,t,1\n"a"b,t,1\nc,t,1',
            [("wrong_width",), ("wrong_width",), ("c", True, 1.0)],
        ),
        ('a,t,"1\nb,t,2\n', [("wrong_width",)]),
        ("a, t,1\na,t,1f\na,t,inf\na,2,1", [("bad_value",)] * 4),
    ],
)
def test_parses_csv_records(spark, body, expected):
    assert parsed(spark, f'\n"head\ner"\n{body}') == expected


def test_parses_csv_with_custom_separator_and_no_header(spark):
    assert parsed(spark, 'a,b|0|2\n"c|d"|1|3', separator="|", header=False) == [
        ("a,b", False, 2.0),
        ("c|d", True, 3.0),
    ]


def test_nan_is_rejected_unless_allow_nan_is_set(spark):
    assert parsed(spark, "h\na,t,nan") == [("bad_value",)]
    actual = parsed(spark, "h\na,t,nan\nb,t,NaN\nc,t,-nan", allow_nan=True)
    assert_rows_equal(
        actual, [("a", True, math.nan), ("b", True, math.nan), ("bad_value",)]
    )


@pytest.mark.parametrize("whole_bytes", [1 << 20, 0], ids=["small", "large"])
def test_handles_compression_long_records_and_bad_line_endings_at_any_file_size(
    spark, tmp_path, monkeypatch, whole_bytes
):
    note = "line\n" * 3000
    csv_bytes = f'name\n"{note}"\nlast\n'.encode()
    files = {
        "plain.csv": csv_bytes,
        "packed.csv.gz": gzip.compress(b"\xef\xbb\xbf" + csv_bytes),
        "cut off.csv.gz": gzip.compress(csv_bytes)[:-15],
        "not packed.csv.gz": csv_bytes,
        "bare_cr.csv": b"name\rfirst\rsecond\r",
        "unclosed.csv": csv_bytes + b'"open\n' + b"rest\n" * 3000,
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    monkeypatch.setattr(landing, "MAX_WHOLE_FILE_BYTES", whole_bytes)
    monkeypatch.setattr(landing, "FILES_PER_SCAN", 3)
    records_df = CsvFormat("name string").read(spark, str(tmp_path))
    assert_rows_equal(
        get_records_from_valid_files(records_df).select("name"),
        [(note,), ("last",)] * 2,
    )
    assert_rows_equal(
        find_malformed_files(records_df).selectExpr(
            "substring_index(path, '/', -1)", "first_bad_record", "fault"
        ),
        [
            ("cut off.csv.gz", 0, "bad_compression"),
            ("not packed.csv.gz", 0, "bad_compression"),
            ("bare_cr.csv", 0, "bad_line_ends"),
            ("unclosed.csv", 3, "wrong_width"),
        ],
    )
    assert_rows_equal(
        records_df.where("fault = 'wrong_width'").select("record"), [('"open',)]
    )


def test_large_csv_field_is_not_truncated(spark):
    note = 'say "x",\n' * 100_000
    assert parsed(spark, 'h\n"' + note.replace('"', '""') + '",t,1') == [
        (note, True, 1.0)
    ]


def test_non_utf8_record_is_flagged_as_malformed(spark, tmp_path):
    (tmp_path / "latin.csv").write_bytes("name\nplain\nweiß\n".encode("latin-1"))
    records_df = CsvFormat("name string").read(spark, str(tmp_path))
    assert_rows_equal(
        records_df.select("record_no", "fault"), [(1, None), (2, "bad_value")]
    )


def test_csv_split_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    fragments = ["a,t,1\n", '"b\n\n""c",f,2\r\n', '"",,\n'] * 4 + [
        '"',
        ",",
        "\n",
        "\r\n",
        'x"',
        '",',
        "ß",
    ]
    for i in range(4):
        text = "\ufeff" + "".join(rng.choices(fragments, k=300 if i else 3))
        (tmp_path / f"made up [{i}].csv").write_bytes(
            text.encode() + b"\xff,t,1" * (i == 1)
        )
    csv_format = CsvFormat("name string, flag boolean, size double")
    load_time = datetime(2025, 1, 1)
    expected = rows_of(csv_format.read(spark, str(tmp_path), load_time))
    monkeypatch.setattr(landing, "MAX_WHOLE_FILE_BYTES", 500)
    with session_settings(spark, make_split_conf(700)):
        assert_rows_equal(csv_format.read(spark, str(tmp_path), load_time), expected)


@pytest.mark.parametrize(
    "broadcast_bytes", ["10m", "-1"], ids=["broadcast", "shuffled"]
)
def test_file_filter_join_runs_after_splits_are_coalesced(
    spark, tmp_path, broadcast_bytes
):
    for file_id in range(40):
        (tmp_path / f"{file_id}_20240916T080000000000.csv").write_text(
            f"text {file_id}"
        )
    selected_df = materialize_as_table(
        list_files(spark, str(tmp_path)).where("file_id % 3 = 0")
    )
    with session_settings(
        spark,
        make_split_conf(10) | {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes},
    ):
        files_df = read_files(spark, str(tmp_path), only=selected_df).select(
            "file_id", "text"
        )
        post_coalesce_plan, _, pre_coalesce_plan = get_executed_plan(
            files_df
        ).partition("Coalesce")
        assert "Join" in post_coalesce_plan
        assert "binaryFile" in pre_coalesce_plan and "Join" not in pre_coalesce_plan
        assert_rows_equal(
            files_df, [(file_id, f"text {file_id}") for file_id in range(0, 40, 3)]
        )


def test_landing_files_preserve_id_timestamp_and_text(spark, tmp_path):
    rows = [
        (-3, datetime(2024, 9, 29, 2, 30, 0, 1), "ß\r\n"),
        (4, datetime(2024, 1, 1), ""),
    ]
    landing_dir = write_landing_files(
        create_df(spark, rows, "id bigint, at timestamp_ntz, text string"),
        str(tmp_path / "a b+c%20"),
        "csv",
    )
    (tmp_path / "a b+c%20" / "other name.csv").write_text("\ufeffx", "utf-8")
    files_df = read_files(spark, landing_dir, load_time=datetime(2025, 1, 1))
    assert_rows_equal(
        files_df.select("received_at", "text"),
        [rows[0][1:], (datetime(2025, 1, 1), "x")],
    )
    assert_rows_equal(
        list_files(spark, landing_dir).where("file_id <> 4"),
        rows_of(files_df.select("file_id", "path")),
    )


@pytest.fixture
def features(spark):
    return create_df(spark, FEATURES, f"{PROPERTIES}, geom {GEOM_TYPE}").repartition(
        7, "id"
    )


def test_collection_is_valid_geojson_and_round_trips(spark, tmp_path, features):
    path = tmp_path / "out.geojson"
    geojson.write_collection(features, str(path))
    written = {
        feature["properties"]["id"]: feature
        for feature in json.loads(path.read_text("utf-8"))["features"]
    }
    assert (
        written[1]["geometry"] == FEATURES[0][4]
        and written[1]["properties"]["note"] == FEATURES[0][1]
    )
    assert written[2]["geometry"] == {
        "type": "Polygon",
        "coordinates": FEATURES[1][4]["coordinates"][0],
    }
    assert written[4]["geometry"] is None and written[4]["properties"]["height"] is None
    assert_rows_equal(
        geojson.read_exported_features(spark, str(path), PROPERTIES),
        FEATURES,
        tolerance=0,
    )
    pages_df = geojson.parse_pages(read_files(spark, str(path)))
    assert_rows_equal(
        geojson.explode_features(pages_df).select("geom").collect(),
        features.select("geom").collect(),
    )


def test_empty_export_overwrites_existing_collection(tmp_path, features):
    path = tmp_path / "out.geojson"
    geojson.write_collection(features, str(path))
    geojson.write_collection(features.where("id < 0"), str(path))
    assert json.loads(path.read_text()) == {"type": "FeatureCollection", "features": []}
    assert list(tmp_path.iterdir()) == [path]


def test_failed_export_preserves_existing_collection(tmp_path, features):
    path = tmp_path / "out.geojson"
    geojson.write_collection(features, str(path))
    original_bytes = path.read_bytes()
    with pytest.raises(Exception, match="made-up failure"):
        geojson.write_collection(
            features.selectExpr("string(raise_error('made-up failure')) AS x", "geom"),
            str(path),
        )
    assert path.read_bytes() == original_bytes


def test_non_finite_numbers_are_written_as_null(spark, tmp_path):
    df = create_df(
        spark, [(math.nan, None), (-math.inf, None)], f"height double, geom {GEOM_TYPE}"
    )
    geojson.write_collection(df, str(tmp_path / "out.geojson"))
    assert (tmp_path / "out.geojson").read_text().count('"height":null') == 2


def test_feature_lines_round_trip_with_inferred_types(spark, tmp_path, features):
    geojson.write_feature_lines(features, str(tmp_path / "lines"))
    raw_df = geojson.read_feature_lines(spark, str(tmp_path / "lines"))
    property_types = geojson.infer_property_types(raw_df)
    assert property_types == {
        "height": "double",
        "id": "bigint",
        "note": "string",
        "seen": "string",
    }
    typed_df = geojson.with_property_columns(
        raw_df, property_types | {"seen": "timestamp_ntz"}
    )
    assert_rows_equal(typed_df.select(features.columns), FEATURES, tolerance=0)


def test_collection_split_read_matches_whole_file_read(
    spark, storm, tmp_path, monkeypatch
):
    edge_case_feature = {
        "type": "Feature",
        "id": 1,
        "properties": {'}"]': "\\", "features": [{"a": '{[\\"'}, {}], "b": {}},
    }
    other_members = {
        "crs": {"properties": {"name": "}"}},
        "bbox": [0, 1],
        "links": [{"features": [{}]}, {}],
    }
    documents = [page.geojson_text for page in storm.table("footprint_documents")] + [
        json.dumps(other_members | {"features": [edge_case_feature] * 3}),
        json.dumps({"features": [edge_case_feature, {}]} | other_members, indent=2)
        + "\n",
        json.dumps({"features": [edge_case_feature] * 2})[:-1],
        json.dumps({"features": [edge_case_feature] * 2}).replace('"id": 1', '"id": x'),
    ]
    for i, text in enumerate(documents):
        (tmp_path / f"{i}.geojson").write_text(text, "utf-8")

    def read_rows() -> list[tuple]:
        pages_df = geojson.read_pages(spark, str(tmp_path))
        features_df = geojson.explode_features(pages_df).selectExpr(
            "* EXCEPT (properties)", "to_json(properties)"
        )
        return rows_of(features_df) + rows_of(
            pages_df.where("features IS NULL").select("path")
        )

    expected = read_rows()
    monkeypatch.setattr(landing, "MAX_WHOLE_FILE_BYTES", 0)
    monkeypatch.setattr(large_geojson, "BLOCK_BYTES", 700)
    with session_settings(spark, make_split_conf(5000)):
        assert_rows_equal(read_rows(), expected)


FEATURE = '{"type": "Feature", "id": 7, "properties": {"name": "é \\"{[,\\\\"}, "geometry": null}'
FOUR_FEATURES = ", ".join([FEATURE] * 4)
DOCUMENTS = [
    f'\ufeff{{"features": [{FOUR_FEATURES}]}}\n',
    f'{{"features": [{FOUR_FEATURES}, null, {FOUR_FEATURES}, 1, "text", [], {{}}]}}',
    f'{{"other": {{"features": [{FOUR_FEATURES}]}}, "list": [{FOUR_FEATURES}], "features": [{FOUR_FEATURES}], "after": [{FOUR_FEATURES}], "n": "["}}',
    f'{{"features": [{FOUR_FEATURES}, {{"properties": {{"braces": "{"}" * 100_001}{"{" * 300}"}}}}, {FOUR_FEATURES}]}}',
    f'{{"features": [{{"properties": {{"a": 1, "a": 2}}}}, {FOUR_FEATURES}]}}',
    f'{{"features": [{FEATURE}], "f\\u0065atures": [{FOUR_FEATURES}]}}',
    '{"features": [ ], "empty": {}}',
    '{"features": {}}',
    f"[{FOUR_FEATURES}]",
    f'{{"features": [{FOUR_FEATURES},]}}',
    f'{{"features": [, {FOUR_FEATURES}]}}',
    f'{{"features": [{FOUR_FEATURES} {FOUR_FEATURES}]}}',
    f'{{"features": [{FOUR_FEATURES}}}}}',
    f'{{"features": [{FOUR_FEATURES}], "other": {{"a": {{}}, }}}}',
    f'{{"features": [{FOUR_FEATURES}], "other": [x]}}',
    f'{{"features": [{FOUR_FEATURES}]',
    f'{{"features": [{FOUR_FEATURES}, {{"cut": "off',
    f'{{"features": [{FOUR_FEATURES}]}}{{',
    f'{{"features": [{FOUR_FEATURES}]}}}}',
    f'{{"features": [{FOUR_FEATURES}]}} {{}}',
]


@pytest.mark.parametrize("whole_bytes", [1 << 20, 0], ids=["small", "large"])
def test_collection_reader_matches_stdlib_json_at_any_file_size(
    spark, tmp_path, monkeypatch, whole_bytes
):
    expected = {}
    for i, text in enumerate(DOCUMENTS):
        try:
            features = json.loads(text.removeprefix("\ufeff"))["features"]
        except (ValueError, TypeError):
            features = None
        expected[f"{i}.json"] = (
            dict(enumerate(features)) if isinstance(features, list) else None
        )
        (tmp_path / f"{i}.json").write_text(text, "utf-8")
    (tmp_path / "0.json.gz").write_bytes(gzip.compress(DOCUMENTS[0].encode()))
    expected["0.json.gz"] = expected["0.json"]

    monkeypatch.setattr(landing, "MAX_WHOLE_FILE_BYTES", whole_bytes)
    monkeypatch.setattr(large_geojson, "BLOCK_BYTES", 50)
    with session_settings(spark, make_split_conf(20_000)):
        pages_df = geojson.read_pages(spark, str(tmp_path))
    actual = {}
    for name, offset, text in rows_of(
        pages_df.selectExpr(
            "substring_index(path, '/', -1)", "features_before", "to_json(features)"
        )
    ):
        actual[name] = text and actual.get(name, {}) | dict(
            enumerate(json.loads(text), offset)
        )
    assert actual == expected


def test_read_feature_lines_rejects_single_line_collection(spark, tmp_path):
    (tmp_path / "in").write_text(
        '{"features": [{"type": "Feature"}], "type": "FeatureCollection"}'
    )
    with pytest.raises(Exception, match="more than one feature"):
        geojson.read_feature_lines(spark, str(tmp_path)).count()


def test_points_and_lines_preserve_coordinate_nesting(spark, tmp_path):
    line = [[1.0, 2.0], [3.0, 4.0]]
    geometries = [
        ("Point", line[0]),
        ("MultiPoint", line),
        ("LineString", line),
        ("MultiLineString", [line]),
        ("Point", []),
    ]
    input_features = [
        {"type": "Feature", "geometry": {"type": geom_type, "coordinates": coords}}
        for geom_type, coords in geometries
    ]
    (tmp_path / "in").write_text(
        '{"features": [\n  ' + ",\n".join(map(json.dumps, input_features)) + "\n]}"
    )
    df = geojson.read_feature_lines(
        spark, str(tmp_path / "in"), geojson.COORDINATE_DEPTHS
    ).select("feature_no", "geom")
    geojson.write_collection(df, str(tmp_path / "out"))
    written = json.loads((tmp_path / "out").read_text())["features"]
    assert [feature["geometry"] for feature in written] == [
        feature["geometry"] for feature in input_features
    ]
    assert_rows_equal(
        geojson.read_exported_features(
            spark, str(tmp_path / "out"), "feature_no bigint"
        ),
        rows_of(df),
    )


@pytest.mark.parametrize(
    ("mounted", "can_relink"), [(True, False), (False, True), (False, False)]
)
def test_part_files_are_concatenated_on_all_filesystem_types(
    spark, tmp_path, monkeypatch, mounted, can_relink
):
    monkeypatch.setattr(filesystem, "_BUFFER_BYTES", 1)
    for name, text in {"part-0": "", "part-1": "1", "part-2": "ß"}.items():
        (tmp_path / name).write_text(text, "utf-8")
    fs = filesystem.FileSystem(spark, str(tmp_path))
    fs._mounted, fs._can_relink = mounted, lambda folder: can_relink
    assert fs.read_text(fs.join_pieces(str(tmp_path), "[", ",", "]")) == "[1,ß]"


@pytest.mark.parametrize("kind", ["mounted", "relinking", "object store"])
def test_large_export_is_not_streamed_through_single_process(
    spark, tmp_path, monkeypatch, features, kind
):
    class FakeFileSystem(filesystem.FileSystem):
        def __init__(self, *args):
            super().__init__(*args)
            self._mounted = kind == "mounted"
            self._can_relink = lambda folder: kind == "relinking"
            self._stream = None

    monkeypatch.setattr(geojson, "FileSystem", FakeFileSystem)
    monkeypatch.setattr(filesystem, "_BUFFER_BYTES", 100)
    monkeypatch.setattr(filesystem, "MAX_STREAMED_BYTES", 100)
    path = tmp_path / "out.geojson"
    for df in (features.union(features), features):
        geojson.write_features(df, str(path))
    assert path.is_dir() == (kind == "object store")
    assert_rows_equal(
        geojson.read_exported_features(spark, str(path), PROPERTIES),
        FEATURES,
        tolerance=0,
    )
    if kind == "object store":
        with pytest.raises(OSError, match="feature lines"):
            geojson.write_collection(features, str(tmp_path / "whole.geojson"))


def test_export_does_not_overwrite_directory_with_unrelated_files(tmp_path, features):
    (tmp_path / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        geojson.write_features(features, str(tmp_path), as_lines=True)
    assert (tmp_path / "notes.txt").exists()
