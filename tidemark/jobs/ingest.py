"""Ingest incoming data: parse, clean, validate and timestamp it, then append it to the valid and invalid tables."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.operators.columns import sanitize_columns
from tidemark.operators.rollup import aggregate
from tidemark.operators.validation import (
    ValidationPipeline,
    OnUnknown,
    route_invalid,
    route_valid,
    stamp_load_time,
)
from tidemark.presets.inspections import INSPECTION_INTAKE
from tidemark.presets.reports import (
    REPORT_CSV,
    REPORT_INTAKE,
    STORED_SCHEMA,
    to_stored_schema,
)
from tidemark.runtime import run_concurrently, materialize, materialize_as_table
from tidemark.sources.csv import (
    BAD_VALUE,
    CsvFormat,
    find_malformed_files,
    get_records_from_valid_files,
)
from tidemark.sources.landing import Paths, list_files
from tidemark.sources.store import Store

log = logging.getLogger(__name__)

VALID_TABLE = "storm_damage"
INVALID_TABLE = "storm_damage_invalid"
QUARANTINE_TABLE = "storm_damage_quarantine"
REJECTED_FILES = "refused_files"
PROCESSED_FILES = "finished_files"
STAGED_FILES = "staged_files"
STAGED_REPORTS = "staged_reports"
SALVAGED_RECORDS = "salvaged_records"
UNREADABLE_RECORDS = "unreadable_records"
INSPECTIONS = "inspections"
REJECTED_INSPECTIONS = "inspections_rejected"

# Error code for a well-formed file whose id was already loaded from another file.
DUPLICATE_ID = "repeated_id"

_FILE_LOG_SCHEMA = """file_id bigint, path string, status string, has_records boolean, unknown_rows bigint,
    first_bad_record bigint, fault string"""


def reset_report_tables(store: Store, schema: str = STORED_SCHEMA) -> None:
    """Replace both report tables with empty ones and clear the file logs. Map layers are not affected."""
    for name in (STAGED_FILES, PROCESSED_FILES):
        if store[name].exists():
            store[name].reset(_FILE_LOG_SCHEMA)
    store[VALID_TABLE].reset(schema)
    store[INVALID_TABLE].reset(schema)


@dataclass(frozen=True)
class LoadSummary:
    """Row and file counts for one load, and the total row counts of both tables afterwards."""

    valid_rows: int
    invalid_rows: int
    unknown_rows: int
    refused_files: int
    total_valid: int
    total_invalid: int


@dataclass(frozen=True)
class ReportLoader:
    """Loads reports into a store. The defaults are for storm reports; override them for other report types.

    Rows with a null ``is_valid`` go to the invalid table, unless ``on_unknown`` is ``"drop"``. ``keep_file_id``
    stores the source file id with each row. If hooks are expensive, may fail or are non-deterministic, set
    ``run_hooks_once`` to checkpoint the validation results before either table is written.
    """

    store: Store
    intake: ValidationPipeline = REPORT_INTAKE
    csv: CsvFormat = REPORT_CSV
    on_unknown: OnUnknown = "quarantine"
    keep_file_id: bool = False
    run_hooks_once: bool = False
    valid_table: str = VALID_TABLE
    invalid_table: str = INVALID_TABLE

    def load_files(
        self, paths: Paths, load_time: datetime | None = None
    ) -> LoadSummary:
        """Load CSV files, even if they were loaded before. A malformed file is rejected entirely and recorded."""
        validated, rejected = self.judge_records(
            self.csv.read(self.store.spark, paths, load_time)
        )
        self.append(validated, rejected)
        counts = validated.selectExpr(
            "count_if(is_valid)", "count_if(NOT is_valid)", "count_if(is_valid IS NULL)"
        )
        get_row_counts = partial(
            self.store.row_counts, self.valid_table, self.invalid_table
        )
        added, n_rejected, totals = run_concurrently(
            self.store.spark, counts.first, rejected.count, get_row_counts
        )
        summary = LoadSummary(
            *added, n_rejected, totals[self.valid_table], totals[self.invalid_table]
        )
        log.log(
            logging.WARNING if n_rejected else logging.INFO,
            "%s; refusals are listed in %s",
            summary,
            REJECTED_FILES,
        )
        return summary

    def load_rows(
        self,
        reports: DataFrame,
        change_id: str | None = None,
        load_time: datetime | None = None,
    ) -> None:
        """Load a DataFrame of reports from any source. A missing ``received_at`` defaults to ``load_time``."""
        validated = self._judged(reports).withColumnRenamed(
            "time_updated", "received_at"
        )
        source_time = "received_at" if "received_at" in validated.columns else "NULL"
        stamped = stamp_load_time(validated, load_time).withColumn(
            "received_at", expr(f"nvl({source_time}, time_updated)")
        )
        self.append(stamped.drop("time_updated"), change_id=change_id)

    def judge_records(self, records: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the validated records of well-formed CSV files and the rejected files, without storing either."""
        return self._judged(
            get_records_from_valid_files(records)
        ), find_malformed_files(records)

    def append(
        self,
        validated: DataFrame,
        rejected: DataFrame | None = None,
        change_id: str | None = None,
    ) -> None:
        """Route validated rows to the valid and invalid tables. A ``change_id`` makes each append idempotent."""
        writes = [
            lambda: self.append_valid(validated, change_id),
            lambda: self.append_invalid(validated, change_id),
        ]
        if rejected is not None:
            writes.append(
                lambda: self.store[REJECTED_FILES].append(rejected, change_id)
            )
        run_concurrently(self.store.spark, *writes)

    def append_valid(self, validated: DataFrame, change_id: str | None = None) -> None:
        self.store[self.valid_table].append(
            self._stored(route_valid(validated)), change_id
        )

    def append_invalid(
        self, validated: DataFrame, change_id: str | None = None
    ) -> None:
        self.store[self.invalid_table].append(
            self._stored(route_invalid(validated, self.on_unknown)), change_id
        )

    def _judged(self, df: DataFrame) -> DataFrame:
        validated = self.intake.judge(df)
        return materialize(validated) if self.run_hooks_once else validated

    def _stored(self, df: DataFrame) -> DataFrame:
        return to_stored_schema(df if self.keep_file_id else df.drop("file_id"))


@dataclass(frozen=True)
class ResumableReportLoader(ReportLoader):
    """Loads each file exactly once, even if it is resubmitted or a run is interrupted.

    A run first stages its validated records under a new load id. Both appends use that id, as does the final write to
    the processed-file log. A later run completes any staged load using only the store before it reads new files.

    Every file is logged as either loaded or rejected. Only the first well-formed file with a given id contributes
    records, so a corrected redelivery of a rejected file is loaded, while a redelivery of a loaded file is rejected.
    """

    keep_file_id: bool = True

    def run(self, paths: Paths) -> None:
        self.finish_staged()
        self.stage(paths)
        self.finish_staged()

    def stage(self, paths: Paths) -> None:
        """Validate and stage the input files that have not been processed yet."""
        if self.unfinished_load():
            raise RuntimeError("The staged load has to be finished first.")
        spark = self.store.spark
        processed = self.store[PROCESSED_FILES].read_or_empty(_FILE_LOG_SCHEMA)
        pending = materialize_as_table(
            list_files(spark, paths).join(processed, "path", "left_anti")
        )
        if pending.isEmpty() and self.store[PROCESSED_FILES].change_ids():
            return

        records = self.csv.read(spark, paths, only=pending)
        parsed_files = aggregate(
            records, ["file_id", "path"], is_sound="every(fault IS NULL)"
        )
        already_loaded = processed.where(
            "status = 'loaded' AND has_records IS NOT FALSE"
        )
        to_load = materialize_as_table(
            aggregate(
                parsed_files.where("is_sound").join(
                    already_loaded, "file_id", "left_anti"
                ),
                ["file_id"],
                path="min(path)",
            )
        )
        validated, _ = self.judge_records(
            records.join(to_load, ["file_id", "path"], "left_semi")
        )
        self.store[STAGED_REPORTS].replace(validated)

        duplicates = parsed_files.where("is_sound").join(to_load, "path", "left_anti")
        rejected = find_malformed_files(records).union(
            duplicates.selectExpr("file_id", "path", "NULL", f"'{DUPLICATE_ID}'")
        )
        unknown_counts = aggregate(
            self.store[STAGED_REPORTS].read(),
            ["file_id"],
            n_unknown="count_if(is_valid IS NULL)",
        )
        loaded = to_load.join(unknown_counts, "file_id", "left").selectExpr(
            "path", "coalesce(n_unknown, 0) AS n_unknown"
        )
        outcomes = pending.join(rejected.drop("file_id"), "path", "left").join(
            loaded, "path", "left"
        )
        file_log = outcomes.selectExpr(
            "file_id",
            "path",
            "IF(fault IS NULL, 'loaded', 'refused') AS status",
            "n_unknown IS NOT NULL AS has_records",
            "coalesce(n_unknown, 0) AS unknown_rows",
            "first_bad_record",
            "fault",
        )
        self.store[STAGED_FILES].replace(file_log, f"load-{uuid.uuid4().hex}")

    def unfinished_load(self) -> str | None:
        """Return the id of the load that is staged but not yet committed, if any."""
        staged_ids = self.store[STAGED_FILES].change_ids()
        return (
            staged_ids[-1]
            if staged_ids
            and staged_ids[-1] not in self.store[PROCESSED_FILES].change_ids()
            else None
        )

    def finish_staged(self) -> None:
        if load_id := self.unfinished_load():
            files = self.store[STAGED_FILES].read()
            rejected = files.where("status = 'refused'").select(
                "file_id", "path", "first_bad_record", "fault"
            )
            self.append(self.store[STAGED_REPORTS].read(), rejected, load_id)
            self.store[PROCESSED_FILES].append(files, load_id)
            if n_rejected := rejected.count():
                log.warning(
                    "%d files were refused; they are listed in %s",
                    n_rejected,
                    REJECTED_FILES,
                )

    def file_summary(self) -> DataFrame:
        """Return each processed file's ``status`` and row counts by validation result.

        The valid and invalid counts are computed from the target tables.
        """
        valid = aggregate(
            self.store[self.valid_table].read(), ["file_id"], n_valid="count(*)"
        )
        invalid = aggregate(
            self.store[self.invalid_table].read(), ["file_id"], n_invalid="count(*)"
        )
        files = (
            self.store[PROCESSED_FILES]
            .read()
            .join(valid, "file_id", "left")
            .join(invalid, "file_id", "left")
        )
        return files.selectExpr(
            "file_id",
            "status",
            "IF(has_records, coalesce(n_valid, 0), 0) AS valid_rows",
            "IF(has_records, coalesce(n_invalid, 0), 0) AS invalid_rows",
            "unknown_rows",
        )


def quarantine(
    store: Store, reports: DataFrame, pipeline: ValidationPipeline = REPORT_INTAKE
) -> None:
    """Append valid reports to the valid table and all others, with their failure reasons, to the quarantine table."""
    validated = pipeline.judge(reports)
    reasons = {
        "verdict": expr("IF(is_valid IS NULL, 'unknown', 'failed')"),
        "failed_rules": pipeline.rules.names_where(False),
        "unknown_rules": pipeline.rules.names_where(None),
    }
    run_concurrently(
        store.spark,
        lambda: store[VALID_TABLE].append(to_stored_schema(route_valid(validated))),
        lambda: store[QUARANTINE_TABLE].append(
            to_stored_schema(route_invalid(validated.withColumns(reasons)))
        ),
    )


def salvage_files(store: Store, paths: Paths, csv: CsvFormat = REPORT_CSV) -> DataFrame:
    """Store all readable records, even from malformed files, and store the rest separately with their error code.

    Returns a summary for each file's sender: record counts by outcome, and the number of the first bad record.
    """
    records = csv.read(store.spark, paths)
    readable = sanitize_columns(
        records.where("fault IS NULL").drop("path", "record", "fault")
    )
    unreadable = records.where("fault IS NOT NULL").select(
        "file_id", "path", "record_no", "fault", "record"
    )
    run_concurrently(
        store.spark,
        lambda: store[SALVAGED_RECORDS].append(readable),
        lambda: store[UNREADABLE_RECORDS].append(unreadable),
    )
    with_empty_files = records.unionByName(
        list_files(store.spark, paths), allowMissingColumns=True
    )
    return aggregate(
        with_empty_files,
        ["file_id"],
        n_readable="count(record_no) - count(fault)",
        n_wrong_width=f"count_if(fault <> '{BAD_VALUE}')",
        n_bad_value=f"count_if(fault = '{BAD_VALUE}')",
        first_bad_record="min(IF(fault IS NULL, NULL, record_no))",
    )


def load_inspections(store: Store, messages: DataFrame) -> None:
    """Append inspection messages to the accepted or rejected table, deduplicating within and across loads."""
    validated = materialize(INSPECTION_INTAKE.judge(messages.distinct()))

    def append_new(name: str, df: DataFrame) -> None:
        if store[name].exists():
            df = df.join(store[name].read(), "inspection_id", "left_anti")
        store[name].append(df)

    run_concurrently(
        store.spark,
        lambda: append_new(
            INSPECTIONS, route_valid(validated).drop("findings", "reason")
        ),
        lambda: append_new(REJECTED_INSPECTIONS, route_invalid(validated)),
    )
