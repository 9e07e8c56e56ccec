"""Streaming ingestion of deliveries and inspections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidemark.jobs.ingest import INSPECTIONS, ReportLoader
from tidemark.operators.rollup import aggregate, sum_measures
from tidemark.presets.inspections import get_accepted_messages
from tidemark.runtime import run_concurrently
from tidemark.sources.store import Store
from tidemark.streaming.sink import build_store_writer

PLACARD_TOTALS = "daily_placard_totals"


def file_ingest(loader: ReportLoader, files: DataFrame) -> DataStreamWriter:
    """Load each file from ``sources.landing.stream_files`` once, recording malformed files without failing the query.

    The checkpoint is tied to the tables' most recent reset, so all files are reloaded after a reset.
    """

    def load_batch(records: DataFrame, change_id: str) -> None:
        loader.append(
            *loader.judge_records(loader.csv.with_large_files(records)), change_id
        )

    n_resets = loader.store[loader.valid_table].n_resets()
    name = f"file_ingest_after_reset_{n_resets}" if n_resets else "file_ingest"
    return build_store_writer(loader.csv.records(files), loader.store, name, load_batch)


def inspection_ingest(store: Store, messages: DataFrame) -> DataStreamWriter:
    """Store accepted inspections, deduplicating with no time limit, and maintain totals per day and placard."""
    group_keys = ["inspection_date", "placard"]

    def load_batch(inspections: DataFrame, change_id: str) -> None:
        increments = inspections.selectExpr(
            "CAST(inspected_at AS DATE) AS inspection_date",
            "placard",
            "1L AS n_inspections",
            "bigint(basement_flooded) AS n_flooded",
            "water_depth_in AS max_water_depth_in",
        )
        combined = (
            store[PLACARD_TOTALS]
            .read_or_empty(increments.schema)
            .unionByName(increments)
        )
        totals = aggregate(
            combined,
            group_keys,
            **sum_measures("n_inspections", "n_flooded"),
            max_water_depth_in="max(max_water_depth_in)",
        )
        run_concurrently(
            store.spark,
            lambda: store[INSPECTIONS].append(inspections, change_id),
            lambda: store[PLACARD_TOTALS].replace(totals, change_id),
        )

    return build_store_writer(
        get_accepted_messages(messages).dropDuplicates(["inspection_id"]),
        store,
        "inspection_ingest",
        load_batch,
    )
