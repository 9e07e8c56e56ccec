"""Corrections to stored data: remove duplicate batches and recover quarantined reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.analysis.geocoding import find_replacement_bins
from tidemark.analysis.quality import find_duplicate_batches
from tidemark.jobs.ingest import QUARANTINE_TABLE, VALID_TABLE
from tidemark.operators.columns import with_columns
from tidemark.presets.reports import IS_VALID, to_stored_schema, from_stored_schema
from tidemark.runtime import materialize
from tidemark.sources.store import Store


def remove_duplicate_batches(store: Store, reports: DataFrame) -> DataFrame:
    """Deduplicate batches in the valid table, keeping the lowest id. Returns the outcome for every batch."""
    batches_df = materialize(find_duplicate_batches(reports))
    store[VALID_TABLE].exchange(
        batches_df.where("batch_id <> kept_batch_id").select("batch_id")
    )
    return batches_df


def recover_from_quarantine(
    store: Store, footprints: DataFrame, address_points: DataFrame
) -> DataFrame:
    """Move reports quarantined only for their BIN to the valid table if their address or location resolves to one.

    Reports are appended idempotently to the valid table before being deleted from quarantine, so a rerun completes
    a run interrupted between the two writes. Returns ``report_id``, ``old_bin``, ``new_bin`` and ``method``.
    """
    invalid_bin_df = (
        store[QUARANTINE_TABLE]
        .read()
        .where("concat(failed_rules, unknown_rules) = 'bin'")
    )
    candidates_df = from_stored_schema(
        invalid_bin_df.drop("verdict", "failed_rules", "unknown_rules")
    )
    matched_df = candidates_df.join(
        find_replacement_bins(candidates_df, footprints, address_points), "report_id"
    )
    recovered_df = materialize(
        with_columns(matched_df, old_bin="bin", bin="new_bin").where(IS_VALID)
    )

    if not recovered_df.isEmpty():
        inserts_df = recovered_df.join(
            store[VALID_TABLE].read(), "report_id", "left_anti"
        )
        store[VALID_TABLE].append(
            to_stored_schema(inserts_df.select(candidates_df.columns))
        )
        store[QUARANTINE_TABLE].exchange(recovered_df.select("report_id"))
    return recovered_df.select("report_id", "old_bin", "new_bin", "method")
