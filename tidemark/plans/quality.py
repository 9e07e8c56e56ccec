"""Data quality plans for incoming reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.analysis import quality
from tidemark.jobs.corrections import remove_duplicate_batches
from tidemark.jobs.ingest import VALID_TABLE
from tidemark.operators.rollup import aggregate
from tidemark.plans.inputs import Inputs
from tidemark.presets.reports import to_stored_schema
from tidemark.sources.store import Store


def validate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned report with the results of all six rules and its overall validation result."""
    return quality.evaluate_rules(Inputs(spark, data_dir).reports())


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of rows added by each load and the running totals of the report tables."""
    return quality.compute_load_totals(Inputs(spark, data_dir).reports())


def rule_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports rejected by each rule, by channel and day."""
    return quality.count_rule_failures(Inputs(spark, data_dir).reports())


def profile_report_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and placeholder values in each raw column, by channel."""
    return quality.profile_columns(Inputs(spark, data_dir).reports())


def find_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid reports that duplicate an earlier report."""
    return quality.duplicate_reports(Inputs(spark, data_dir).valid())


def withdraw_resent_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid reports, remove duplicate batches, and count the remaining rows per batch."""
    inputs = Inputs(spark, data_dir)
    store = Store.scratch(spark, "withdraw")
    store[VALID_TABLE].append(to_stored_schema(inputs.valid()))
    batches = remove_duplicate_batches(store, inputs.reports())
    remaining = aggregate(store[VALID_TABLE].read(), ["batch_id"], n="count(*)")
    return batches.join(remaining, "batch_id", "left").selectExpr(
        *batches.columns, "coalesce(n, 0) AS n_stored"
    )


def approx_similar_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate batches."""
    return quality.find_similar_batches(Inputs(spark, data_dir).reports())


def approx_placeholder_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely placeholders: values that appear in an unusually large share of reports."""
    return quality.find_placeholder_values(Inputs(spark, data_dir).reports())


def approx_reporting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the reporting delay for each channel."""
    return quality.compute_reporting_delays(Inputs(spark, data_dir).reports())


def sample_quarantine_for_review(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible sample of rejected reports, stratified by channel and rejection reason."""
    return quality.sample_rejected_reports(Inputs(spark, data_dir).reports(), seed=seed)
