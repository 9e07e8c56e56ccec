"""Test that gzipped exports contain the same features as uncompressed exports at a fraction of the size."""

import gzip
import json
from pathlib import Path

import pytest

from tests.support.compare import assert_rows_equal, rows_of
from tidemark.functions.geometry import GEOM_TYPE
from tidemark.jobs import publish
from tidemark.plans import districts, steps
from tidemark.plans.inputs import Inputs
from tidemark.sources import filesystem, geojson, gzip_parts


@pytest.fixture
def data(spark, storm) -> Inputs:
    return Inputs(spark, storm.folder)


@pytest.fixture
def exports(tmp_path, monkeypatch) -> Path:
    """Redirect plan exports to a temporary directory and return its path."""
    export_dir = tmp_path / "exports"
    for module in (districts, steps):
        monkeypatch.setattr(
            module, "scratch_folder", lambda spark, label: str(export_dir)
        )
    return export_dir


@pytest.fixture
def features(spark):
    """Return synthetic features with notes of widely varying length, in seven partitions."""
    note_expr = (
        r"concat(sha2(string(id), 256), repeat('ß🏠 \"\r\n', int(id * id))) AS note"
    )
    return spark.range(70, numPartitions=7).selectExpr(
        "id", note_expr, f"CAST(NULL AS {GEOM_TYPE}) AS geom"
    )


def read_part_lines(
    directory: Path, pattern: str, decode=bytes
) -> list[tuple[Path, bytes]]:
    contents = (
        (part.parent.relative_to(directory), decode(part.read_bytes()))
        for part in directory.rglob(pattern)
    )
    return sorted(
        (subdir, line) for subdir, content in contents for line in content.splitlines()
    )


def total_part_bytes(directory: Path) -> int:
    return sum(part.stat().st_size for part in directory.rglob("part-*"))


def test_district_export_is_gzipped_without_data_loss(spark, data, exports, tmp_path):
    plain_dir = tmp_path / "plain"
    gzip_dir = exports / "reports_by_district"
    input_dfs = data.valid_as_stored(), data.footprints(), data.districts()
    manifest_df = publish.write_reports_by_district(*input_dfs, str(plain_dir))
    assert_rows_equal(
        districts.export_reports_by_district(spark, data.data_dir),
        rows_of(manifest_df),
        tolerance=0,
    )
    assert 0 < total_part_bytes(gzip_dir) < total_part_bytes(plain_dir) / 3
    assert read_part_lines(gzip_dir, "*.txt.gz", gzip.decompress) == read_part_lines(
        plain_dir, "*.txt"
    )
    assert_rows_equal(
        [json.loads(line).values() for _, line in read_part_lines(gzip_dir, "*.json")],
        rows_of(manifest_df),
    )


def test_gzipped_feature_lines_are_split_into_multiple_files(
    spark, features, tmp_path, monkeypatch
):
    monkeypatch.setattr(geojson, "FEATURES_PER_GZIP_FILE", 30)
    output_dir = tmp_path / "lines"
    geojson.write_feature_lines(features.coalesce(1), str(output_dir), compress=True)
    assert sorted(
        gzip.decompress(part.read_bytes()).count(b"\n")
        for part in output_dir.glob("part-*")
    ) == [10, 30, 30]
    assert_rows_equal(
        geojson.read_exported_features(
            spark, str(output_dir), "id bigint, note string"
        ),
        rows_of(features),
    )


def test_report_export_writes_single_gzipped_collection_without_data_loss(
    spark, data, exports, tmp_path
):
    plain_path = tmp_path / "plain.geojson"
    gzip_path = exports / "damage_reports.geojson.gz"
    expected = rows_of(
        publish.write_reports(
            data.valid_as_stored(), data.footprints(), str(plain_path)
        )
    )
    assert districts.export_damage_reports(spark, data.data_dir).count() == len(
        expected
    )
    assert list(exports.iterdir()) == [gzip_path]
    assert gzip_path.stat().st_size < plain_path.stat().st_size / 3
    actual_json = json.loads(gzip.decompress(gzip_path.read_bytes()))
    expected_json = json.loads(plain_path.read_bytes())
    assert actual_json["type"] == "FeatureCollection"
    assert sorted(map(json.dumps, actual_json["features"])) == sorted(
        map(json.dumps, expected_json["features"])
    )


@pytest.mark.parametrize("kind", ["mounted", "relinking", "streaming"])
def test_gzipped_collection_is_valid_with_empty_partitions(
    spark, features, tmp_path, monkeypatch, kind
):
    class FakeFileSystem(filesystem.FileSystem):
        def join_pieces(self, *args):
            delegate = filesystem.FileSystem(spark, str(tmp_path))
            delegate._mounted, delegate._can_relink = (
                kind == "mounted",
                lambda folder: kind == "relinking",
            )
            return delegate.join_pieces(*args)

    monkeypatch.setattr(geojson, "FileSystem", FakeFileSystem)
    monkeypatch.setattr(filesystem, "_BUFFER_BYTES", 100)
    path = tmp_path / "out.geojson.gz"
    for df in (
        features,
        features.where("id IN (15, 16, 45)"),
        features.where("id < 0"),
    ):
        geojson.write_collection(df, str(path), compress=True)
        expected, written = (
            rows_of(df),
            json.loads(gzip.decompress(path.read_bytes()))["features"],
        )
        assert_rows_equal(
            [
                (*feature["properties"].values(), feature["geometry"])
                for feature in written
            ],
            expected,
        )
        assert_rows_equal(
            geojson.read_exported_features(spark, str(path), "id bigint, note string"),
            expected,
        )
        assert geojson.read_feature_lines(spark, str(path)).count() == len(expected)
        assert list(tmp_path.iterdir()) == [path]


def test_gzipped_collection_is_read_in_parallel_across_split_boundaries(
    spark, features, tmp_path, monkeypatch
):
    path = str(tmp_path / "out.geojson.gz")
    df = features.where("id IN (5, 6, 15, 25)")
    geojson.write_collection(df, path, compress=True)
    monkeypatch.setattr(gzip_parts, "_BYTES_PER_TASK", len(gzip_parts.PART_MARKER) - 1)
    monkeypatch.setattr(gzip_parts, "_BYTES_PER_BATCH", 7)
    rows = (
        geojson.read_exported_features(spark, path, "id bigint, note string")
        .selectExpr("spark_partition_id()", "*")
        .collect()
    )
    assert_rows_equal([row[1:] for row in rows], rows_of(df))
    assert len({row[0] for row in rows}) == 3


def test_reads_externally_gzipped_collection(spark, features, tmp_path):
    plain_path = tmp_path / "out.geojson"
    gzip_path = tmp_path / "out.geojson.gz"
    geojson.write_collection(features, str(plain_path))
    gzip_path.write_bytes(gzip.compress(plain_path.read_bytes()))
    assert_rows_equal(
        geojson.read_exported_features(spark, str(gzip_path), "id bigint, note string"),
        rows_of(features),
    )


def test_truncated_gzipped_collection_raises(spark, features, tmp_path):
    path = tmp_path / "out.geojson.gz"
    geojson.write_collection(features.coalesce(1), str(path), compress=True)
    # Simulate a truncated file.
    path.write_bytes(path.read_bytes()[:-500])
    with pytest.raises(Exception, match="is cut off"):
        geojson.read_exported_features(spark, str(path), "id bigint").count()


def test_gzipped_collection_requires_gz_extension(features, tmp_path):
    with pytest.raises(ValueError, match="must end with .gz"):
        geojson.write_collection(features, str(tmp_path / "out.geojson"), compress=True)


def test_report_lines_are_gzipped_without_data_loss(spark, data, exports, tmp_path):
    plain_dir = tmp_path / "plain"
    written_df = publish.write_reports(
        data.valid_as_stored(), data.footprints(), str(plain_dir), as_lines=True
    )
    assert steps.export_reports(spark, data.data_dir).count() == written_df.count()
    assert 0 < total_part_bytes(exports) < total_part_bytes(plain_dir) / 3
    assert read_part_lines(exports, "*.txt.gz", gzip.decompress) == read_part_lines(
        plain_dir, "*.txt"
    )
