"""Test job idempotency, crash recovery and handling of malformed input."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support.compare import assert_rows_equal, get_executed_plan, rows_of
from tests.support.plane import boxes_intersect
from tests.support.storm import PLACEHOLDER_BIN, outcomes
from tidemark import cli
from tidemark.jobs import corrections, incremental, ingest, layers, publish
from tidemark.operators.validation import ValidationPipeline, RuleSet
from tidemark.plans import districts, geocoding, sql
from tidemark.plans.inputs import Inputs
from tidemark.plans.loading import union_report_tables
from tidemark.presets.reports import FIELDS, IS_VALID, from_stored_schema
from tidemark.sources.csv import CsvFormat

# Synthetic input files: a well-formed CSV whose records validate as valid, invalid and unknown, and a truncated copy.
VALID_CSV = """header
1 Elm St,x,11201,y,,,,1000001,40.7,-74
2 Elm St,x,1,,,,,1000001,40.7,-74
3 Elm St,x,11201,,,,,,40.7,-74
"""
TRUNCATED_CSV = VALID_CSV[:-12]


@pytest.fixture
def data(spark, storm) -> Inputs:
    return Inputs(spark, storm.folder)


@pytest.fixture
def inbox(tmp_path) -> Path:
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "sound.csv").write_text(VALID_CSV)
    (folder / "cut.csv").write_text(TRUNCATED_CSV)
    return folder


def test_load_summary_reports_batch_and_total_counts(store, inbox):
    assert ingest.ReportLoader(store).load_files(str(inbox)) == ingest.LoadSummary(
        1, 1, 1, 1, 1, 2
    )
    second_summary = ingest.ReportLoader(store, on_unknown="drop").load_files(
        [str(inbox / "sound.csv")]
    )
    assert second_summary == ingest.LoadSummary(1, 1, 1, 0, 2, 3)
    assert_rows_equal(
        store[ingest.REJECTED_FILES].read().drop("file_id"),
        [(f"file:{inbox}/cut.csv", 3, "wrong_width")],
    )
    assert union_report_tables(store).select("time_updated").distinct().count() == 2


def test_loader_supports_custom_format_rules_and_tables(store, tmp_path):
    (tmp_path / "gauges.csv").write_text("gauge,depth\na,12\nb,999\nc,\n")
    loader = ingest.ReportLoader(
        store,
        csv=CsvFormat("gauge string, depth_in double"),
        intake=ValidationPipeline(
            RuleSet({"depth": "depth_in BETWEEN 0 AND 240"}),
            before=[lambda df: df.dropna()],
        ),
        valid_table="readings",
        invalid_table="bad_readings",
    )
    loader.load_files(str(tmp_path / "gauges.csv"), datetime(2024, 9, 16))
    assert_rows_equal(
        store["readings"].read().select("gauge", "depth_in", "time_updated"),
        [("a", 12.0, datetime(2024, 9, 16))],
    )
    assert_rows_equal(store["bad_readings"].read().select("gauge"), [("b",)])


def test_missing_path_fails_before_any_write(store, inbox):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest.ReportLoader(store).load_files([str(inbox), str(inbox / "missing.csv")])
    assert store.table_names() == []


@pytest.mark.parametrize(
    "table",
    [
        ingest.STAGED_FILES,
        ingest.VALID_TABLE,
        ingest.INVALID_TABLE,
        ingest.PROCESSED_FILES,
    ],
)
def test_files_are_loaded_exactly_once_after_crash(store, inbox, crash, table):
    crash(table)
    with pytest.raises(InterruptedError):
        ingest.ResumableReportLoader(store).run(str(inbox))
    (inbox / "later.csv").write_text(VALID_CSV)
    for _ in range(2):
        ingest.ResumableReportLoader(store).run(str(inbox))
    summary = ingest.ResumableReportLoader(store).file_summary().drop("file_id")
    assert_rows_equal(
        summary, [("loaded", 1, 2, 1), ("loaded", 1, 2, 1), ("refused", 0, 0, 0)]
    )


@pytest.mark.parametrize("once", [False, True])
def test_ingest_command_accounts_for_every_file_and_fails_on_rejection(
    store, tmp_path, once
):
    inbox = tmp_path / "resent"
    inbox.mkdir()
    for hour, text in enumerate(["", TRUNCATED_CSV, VALID_CSV]):
        (inbox / f"42_20240916T0{hour}0000000000.csv").write_text(text)
    command = [
        "--store",
        store.path,
        "ingest",
        "--reports",
        str(inbox),
        *["--once"] * once,
    ]
    with pytest.raises(SystemExit, match="1 files were refused"):
        cli.main(command)
    assert_rows_equal(
        union_report_tables(store).select("time_updated"),
        [(datetime(2024, 9, 16, 2),)] * 3,
    )
    assert_rows_equal(
        store[ingest.REJECTED_FILES].read().select("path"),
        [(f"file:{inbox}/42_20240916T010000000000.csv",)],
    )
    if once:
        cli.main(command)
        (inbox / "42_20240916T030000000000.csv").write_text(VALID_CSV)
        with pytest.raises(SystemExit, match="1 files were refused"):
            cli.main(command)
        assert_rows_equal(
            store[ingest.REJECTED_FILES].read().select("fault"),
            [("wrong_width",), (ingest.DUPLICATE_ID,)],
        )
        summary = ingest.ResumableReportLoader(store).file_summary().drop("file_id")
        assert_rows_equal(
            summary,
            [("loaded", 0, 0, 0), ("loaded", 1, 2, 1), *[("refused", 0, 0, 0)] * 2],
        )


def test_headerless_tsv_keeps_first_record(store, tmp_path):
    (tmp_path / "bare.tsv").write_text(
        VALID_CSV.removeprefix("header\n").replace(",", "\t")
    )
    options = [
        "--reports",
        str(tmp_path / "bare.tsv"),
        "--no-header",
        "--separator",
        "tab",
    ]
    cli.main(["--store", store.path, "ingest", *options])
    assert_rows_equal(
        store[ingest.VALID_TABLE].read().select("address"), [("1 ELM ST",)]
    )


def test_missing_received_at_defaults_to_load_time(store, data, storm):
    load_time = datetime(2025, 1, 1)
    reports = data.reports()
    ingest.ReportLoader(store).load_rows(reports.select(*FIELDS), load_time=load_time)
    reports_with_nulls = reports.selectExpr(
        *FIELDS, "IF(report_id % 2 = 0, received_at, NULL) AS received_at"
    )
    ingest.ReportLoader(store).load_rows(reports_with_nulls, load_time=load_time)
    expected_times = [
        time
        for r in storm.reports
        for time in (load_time, load_time if r.report_id % 2 else r.received_at)
    ]
    assert_rows_equal(
        union_report_tables(store).select("time_updated"), zip(expected_times)
    )


def test_watch_reprocesses_files_after_reset(store, inbox):
    for _ in range(2):
        cli.main(["--store", store.path, "set-up"])
        with pytest.raises(SystemExit, match="1 files were refused"):
            cli.main(["--store", store.path, "watch", "--folder", str(inbox)])
        assert store.row_counts(ingest.VALID_TABLE, ingest.INVALID_TABLE) == {
            ingest.VALID_TABLE: 1,
            ingest.INVALID_TABLE: 2,
        }


def test_resumable_loader_reprocesses_files_after_reset(store, inbox):
    for _ in range(2):
        ingest.reset_report_tables(store)
        ingest.ResumableReportLoader(store).run(str(inbox))
        assert store.row_counts(ingest.VALID_TABLE, ingest.INVALID_TABLE) == {
            ingest.VALID_TABLE: 1,
            ingest.INVALID_TABLE: 2,
        }


def test_salvage_stores_parsed_and_malformed_records(store, inbox):
    ingest.salvage_files(store, str(inbox))
    assert store[ingest.SALVAGED_RECORDS].read().count() == 5
    rejects = (
        store[ingest.UNREADABLE_RECORDS].read().select("record_no", "fault", "record")
    )
    assert_rows_equal(rejects, [(3, "wrong_width", TRUNCATED_CSV.splitlines()[-1])])


def test_redelivered_inspections_are_deduplicated(store, data, storm):
    for _ in range(2):
        ingest.load_inspections(store, data.messages())
    assert sum(store.row_counts().values()) == len(
        {row.inspection_id for row in storm.table("inspections")}
    )


def test_layer_load_is_idempotent_and_supports_bbox_search(store, data, storm, caplog):
    pages = data.land_pages("footprint_documents")
    features = storm.footprint_features
    assert layers.load_layer(store, layers.FOOTPRINTS, pages, max_records=5) == 5
    assert (
        f"{len(features) - 5} features of building_footprints are beyond the limit"
        in caplog.text
    )
    assert layers.load_layer(store, layers.FOOTPRINTS, pages) == 5
    assert layers.load_layer(store, layers.FOOTPRINTS, pages, refresh=True) == len(
        features
    )
    assert (
        not store["building_footprints_unreadable"]
        .read()
        .where("contains(text, 'error')")
        .isEmpty()
    )

    bbox = next(f.shape.box for f in features if f.shape)
    result = layers.search_window(store[layers.FOOTPRINTS].read(), *bbox)
    assert "PushedFilters: [IsNotNull(box." in get_executed_plan(result)
    assert_rows_equal(
        result.select("footprint_id"),
        [(f.id,) for f in features if f.shape and boxes_intersect(f.shape.box, bbox)],
    )


@pytest.mark.slow
def test_release_merge_is_atomic_and_idempotent(store, data, crash):
    table = store[layers.FOOTPRINTS]
    release = data.land_pages("footprint_documents")
    table.replace(data.footprints())
    crash(layers.FOOTPRINTS)
    with pytest.raises(InterruptedError):
        layers.merge_footprint_release(store, release)
    assert_rows_equal(table.read(), rows_of(data.footprints()))
    layers.merge_footprint_release(store, release)
    merged = rows_of(table.read())
    layers.merge_footprint_release(store, release)
    assert_rows_equal(table.read(), merged)


def test_release_merge_preserves_inferred_schema(store, data):
    release = data.land_pages("footprint_documents")
    layers.load_layer(store, layers.FOOTPRINTS, release, max_records=5)
    before = store[layers.FOOTPRINTS].read()
    inserted = layers.merge_footprint_release(store, release).where(
        "outcome = 'inserted'"
    )
    assert store[layers.FOOTPRINTS].read().dtypes == before.dtypes
    assert (
        store[layers.FOOTPRINTS].read().join(inserted, "footprint_id").count()
        == inserted.count()
        > 0
    )


def test_quarantined_reports_are_recovered_exactly_once(
    spark, result_of, store, data, storm, crash
):
    address_bins = {
        row[0]: row[3] for row in storm.query(sql.statement("geocode_reports"))[1]
    }
    location_bins = {
        row[0]: row[2] for row in rows_of(result_of(geocoding.assign_bin_by_location))
    }
    expected = []
    for r in (
        r
        for r in storm.reports
        if [name for name, ok in outcomes(r).items() if not ok] == ["bin"]
    ):
        candidates = [
            (address_bins[r.report_id] or "", "address"),
            (location_bins.get(r.report_id) or "", "location"),
        ]
        matches = [
            (bin, method)
            for bin, method in candidates
            if bin.isdigit() and len(bin) >= 7 and bin != PLACEHOLDER_BIN
        ]
        expected += [(r.report_id, r.bin, *match) for match in matches[:1]]

    def recover():
        return corrections.recover_from_quarantine(
            store, data.footprints(), data.address_points()
        )

    ingest.quarantine(store, data.reports())
    crash(ingest.QUARANTINE_TABLE)
    with pytest.raises(InterruptedError):
        recover()
    assert_rows_equal(recover(), expected)
    assert recover().isEmpty()
    valid = store[ingest.VALID_TABLE].read()
    quarantined = store[ingest.QUARANTINE_TABLE].read()
    assert_rows_equal(
        valid.select("report_id").union(quarantined.select("report_id")),
        [(r.report_id,) for r in storm.reports],
    )
    assert from_stored_schema(valid).where(IS_VALID).count() == len(storm.valid) + len(
        expected
    )
    assert_rows_equal(
        geocoding.recover_quarantined_reports(spark, storm.folder), expected
    )


def test_building_state_merge_is_idempotent(store, data, storm):
    for _ in range(2):
        incremental.merge_building_state(store, data.valid(), "the same load")
    assert store[incremental.BUILDING_STATE].read().selectExpr(
        "sum(n_reports)"
    ).first()[0] == len(storm.valid)


@pytest.mark.slow
def test_interrupted_refresh_does_not_double_count(
    result_of, store, data, storm, crash, tmp_path
):
    def refresh(reports):
        return incremental.refresh_district_counts(
            store, reports, data.footprints(), data.districts(), str(tmp_path / "out")
        )

    refresh(data.reports().where("received_at < TIMESTAMP_NTZ '2024-09-25'"))
    crash(incremental.DISTRICT_COUNT_VERSIONS, nth=2)
    with pytest.raises(InterruptedError):
        refresh(data.reports())
    refresh(data.reports())
    assert_rows_equal(
        refresh(data.reports()), rows_of(result_of(districts.refresh_district_counts))
    )
    published = [
        feature["properties"].values()
        for feature in json.loads((tmp_path / "out").read_text())["features"]
    ]
    assert_rows_equal(result_of(districts.district_damage_counts), published)


def test_export_by_district_removes_stale_partitions(data, storm, tmp_path):
    def export(reports) -> list:
        return publish.write_reports_by_district(
            reports, data.footprints(), data.districts(), str(root)
        ).collect()

    def read_json_lines(pattern: str) -> list[dict]:
        return [
            json.loads(line)
            for part in root.glob(pattern)
            for line in part.read_bytes().splitlines()
        ]

    root = tmp_path / "by_district"
    report_id = storm.valid[0].report_id
    first_manifest = export(data.valid_as_stored())
    second_manifest = export(data.valid_as_stored().where(f"report_id = {report_id}"))
    assert 0 < len(second_manifest) < len(first_manifest)
    assert {folder.name for folder in root.glob("**/*=*")} == {
        f"district_id={row.district_id}" for row in second_manifest
    }
    exported_ids = [
        feature["properties"]["report_id"] for feature in read_json_lines("**/*.txt")
    ]
    assert exported_ids == [report_id] * sum(row.n_features for row in second_manifest)
    assert_rows_equal(
        [entry.values() for entry in read_json_lines(f"{publish.MANIFEST}/*.json")],
        second_manifest,
    )


def test_cli_end_to_end(store, data, inbox, tmp_path, capsys):
    def run_cli(*args) -> None:
        cli.main(["--store", store.path, *map(str, args)])

    run_cli("set-up")
    run_cli(
        "load-layers",
        "--footprints",
        data.land_pages("footprint_documents"),
        "--districts",
        data.land_pages("district_documents"),
    )
    with pytest.raises(SystemExit, match="1 files were refused"):
        run_cli("ingest", "--reports", inbox)
    with pytest.raises(SystemExit, match="1 files were refused"):
        run_cli("watch", "--folder", inbox)
    run_cli("publish", "--output", tmp_path / "out")
    run_cli("publish", "--output", tmp_path / "lines", "--feature-lines")
    run_cli(
        "plan", "--name", "quality.approx_reporting_delay", "--tables", data.data_dir
    )
    run_cli("status")
    assert "storm_damage\t2\n" in capsys.readouterr().out
    for name in (publish.REPORTS_FILE, publish.DISTRICT_COUNTS_FILE):
        assert (
            json.loads((tmp_path / "out" / name).read_text())["type"]
            == "FeatureCollection"
        )
    parts = (tmp_path / "lines" / publish.REPORTS_FILE).glob("part-*")
    features = json.loads((tmp_path / "out" / publish.REPORTS_FILE).read_text())[
        "features"
    ]
    assert_rows_equal(
        [
            (json.loads(line),)
            for part in parts
            for line in part.read_bytes().splitlines()
        ],
        zip(features),
    )
