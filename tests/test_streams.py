"""Test the streaming jobs with late data, out-of-order data and mid-run failures."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import assert_rows_equal, rows_of
from tidemark.jobs import incremental
from tidemark.jobs.ingest import INSPECTIONS
from tidemark.plans import streams
from tidemark.plans.inputs import Inputs
from tidemark.presets.reports import HAS_REAL_BIN
from tidemark.sources import landing
from tidemark.streaming import alerts, counts, ingest, replay
from tidemark.streaming.sink import catch_up


def test_redelivered_inspections_are_deduplicated_after_crash_recovery(
    spark, storm, store, crash, tmp_path
):
    messages = Inputs(spark, storm.folder).messages()
    source_path = str(tmp_path / "feed")
    messages.write.parquet(source_path)
    writer = ingest.inspection_ingest(
        store, spark.readStream.schema(messages.schema).parquet(source_path)
    )
    crash(ingest.PLACARD_TOTALS)
    with pytest.raises(StreamingQueryException):
        catch_up(writer)
    messages.write.parquet(source_path, mode="append")
    catch_up(writer)
    assert [
        change_id.rpartition("#")[2] for change_id in store[INSPECTIONS].change_ids()
    ] == ["1"]
    assert_rows_equal(
        store[INSPECTIONS].read().select("inspection_id"),
        [(i.inspection_id,) for i in storm.inspections],
    )
    assert_rows_equal(
        store[ingest.PLACARD_TOTALS].read().selectExpr("sum(n_inspections)"),
        [(len(storm.inspections),)],
    )


def test_late_reports_are_routed_to_separate_table(spark, storm, store):
    reports = replay.Replay.of_table(Inputs(spark, storm.folder).reports(), "report_id")
    replay.run_replays([reports], counts.late_reports(store, reports.stream))
    late_reports = [
        r
        for r in storm.valid
        if r.reported_at and r.received_at - r.reported_at > timedelta(hours=48)
    ]
    assert_rows_equal(
        store[counts.LATE_REPORTS].read().select("report_id"),
        [(r.report_id,) for r in late_reports],
    )


@pytest.mark.slow
@pytest.mark.parametrize(
    "plan",
    [
        streams.stream_damage_windows,
        streams.stream_report_bursts,
        streams.stream_inspection_follow_up,
        streams.stream_batch_alerts,
    ],
)
def test_result_is_independent_of_arrival_order(
    spark, storm, result_of, monkeypatch, plan
):
    expected = rows_of(result_of(plan))
    monkeypatch.setattr(
        streams,
        "_arriving_reports",
        lambda inputs: replay.Replay.of_table(
            inputs.reports(), "insurance", "latitude"
        ),
    )
    assert_rows_equal(plan(spark, storm.folder), expected)


@pytest.mark.slow
def test_ingest_result_is_independent_of_file_size(
    spark, storm, result_of, monkeypatch
):
    expected = rows_of(result_of(streams.stream_ingest_report_files))
    monkeypatch.setattr(landing, "MAX_WHOLE_FILE_BYTES", 3_500)
    assert_rows_equal(streams.stream_ingest_report_files(spark, storm.folder), expected)


@pytest.mark.parametrize(
    ("plan", "table"),
    [
        (streams.stream_ingest_report_files, "storm_damage_invalid"),
        (streams.stream_district_counts, "live_district_counts"),
        (streams.stream_damage_windows, "damage_windows"),
        (streams.stream_report_bursts, "report_bursts"),
        (streams.stream_distinct_inspections, "daily_placard_totals"),
        (streams.stream_damage_alerts, "damage_alert_memory"),
        (streams.stream_inspection_follow_up, "follow_ups"),
        (streams.stream_flood_alerts, "flood_alerts"),
        (streams.stream_batch_alerts, "flagged_batches"),
    ],
)
@pytest.mark.slow
def test_stream_recovers_from_mid_batch_failure(
    spark, result_of, storm, crash, monkeypatch, plan, table
):
    expected, failures = rows_of(result_of(plan)), []

    def run_with_restart(*writers) -> None:
        try:
            catch_up(*writers)
        except StreamingQueryException as exc:
            failures.append(exc)
            catch_up(*writers)

    monkeypatch.setattr(replay, "catch_up", run_with_restart)
    crash(table, nth=2)
    assert_rows_equal(plan(spark, storm.folder), expected)
    assert len(failures) == 1


@pytest.mark.parametrize(
    "table",
    [
        incremental.BUILDING_STATE,
        alerts.DAMAGE_ALERT_STATE,
        counts.REPORT_RUNS,
        alerts.FOLLOW_UPS,
    ],
)
def test_single_building_batch_rewrites_only_one_bucket(
    spark, storm, store, tmp_path, table
):
    inputs = Inputs(spark, storm.folder)
    reports_path = str(tmp_path / "feed")
    empty_messages_path = str(tmp_path / "messages")
    inputs.messages().limit(0).write.parquet(empty_messages_path)

    def run_batch_and_list_files(batch) -> set[str]:
        batch.write.parquet(reports_path, mode="append")
        reports = spark.readStream.schema(batch.schema).parquet(reports_path)
        messages = spark.readStream.schema(inputs.messages().schema).parquet(
            empty_messages_path
        )
        {
            incremental.BUILDING_STATE: lambda: incremental.merge_building_state(
                store, batch, f"{batch.count()} rows"
            ),
            alerts.DAMAGE_ALERT_STATE: lambda: catch_up(
                alerts.damage_alerts(store, reports)
            ),
            counts.REPORT_RUNS: lambda: catch_up(counts.report_bursts(store, reports)),
            alerts.FOLLOW_UPS: lambda: catch_up(
                alerts.build_inspection_follow_ups_writer(store, reports, messages)
            ),
        }[table]()
        return set(store[table].read().inputFiles())

    before = run_batch_and_list_files(inputs.valid())
    after = run_batch_and_list_files(
        inputs.valid()
        .where(f"roof_damaged AND reported_at IS NOT NULL AND {HAS_REAL_BIN}")
        .limit(1)
    )
    assert len(before) == len(after) > 4 and len(before - after) == 1
