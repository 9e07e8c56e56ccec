"""Data quality metrics for incoming reports: validation results, rule failures, nulls, duplicates and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tidemark.functions.times import seconds_between
from tidemark.functions.values import row_hash
from tidemark.operators.joins import lookup_join
from tidemark.operators.rollup import aggregate, top_per_group
from tidemark.operators.sequences import Sequences, sum_before
from tidemark.operators.similarity import jaccard_self_join
from tidemark.presets.reports import FIELDS, IN_REGION, IS_VALID, RULES, clean_reports
from tidemark.runtime import evaluate_once, materialize

# Rows that match on all of these columns are duplicates.
CONTENT_COLUMNS = ("reported_at", *FIELDS)

_RULE_RESULT_COLUMNS = [f"{name}_ok" for name in RULES.rules]


def evaluate_rules(reports: DataFrame) -> DataFrame:
    """Return the cleaned reports with each validation rule's result and an overall ``is_valid`` flag."""
    evaluated = clean_reports(reports.withColumns(RULES.outcomes()))
    return evaluated.selectExpr(
        "report_id",
        "address",
        "city",
        *_RULE_RESULT_COLUMNS,
        f"{' AND '.join(_RULE_RESULT_COLUMNS)} AS is_valid",
    )


def compute_load_totals(reports: DataFrame) -> DataFrame:
    """Count rows per batch by validation result, with running totals of valid and invalid rows in load order."""
    batches = aggregate(
        reports.selectExpr("batch_id", "received_at", f"{IS_VALID} AS is_valid"),
        ["batch_id"],
        time_updated="min(received_at)",
        valid_rows="count_if(is_valid)",
        invalid_rows="count_if(NOT is_valid)",
        unknown_rows="count_if(is_valid IS NULL)",
    )
    ordered_batches = Sequences.of(batches, [], ["time_updated", "batch_id"])
    totals = ordered_batches.scan(
        valid_before=sum_before("valid_rows"), invalid_before=sum_before("invalid_rows")
    )
    return totals.rows.selectExpr(
        *batches.columns,
        "valid_before + valid_rows AS total_valid",
        "invalid_before + invalid_rows AS total_invalid",
    )


def count_rule_failures(reports: DataFrame) -> DataFrame:
    """Count how often each rule is false, null or a report's only unmet rule, per channel and load date."""
    evaluated = reports.withColumns(RULES.outcomes())
    outcome_counts = aggregate(
        evaluated,
        ["channel", "CAST(received_at AS DATE) AS load_date", *_RULE_RESULT_COLUMNS],
        n="count(*)",
    )
    n_unmet = " + ".join(
        f"int({outcome} IS NOT TRUE)" for outcome in _RULE_RESULT_COLUMNS
    )
    stack_args = ", ".join(f"'{name}', {name}_ok" for name in RULES.rules)
    return aggregate(
        outcome_counts.selectExpr(
            "*",
            f"{n_unmet} AS n_unmet",
            f"stack({len(_RULE_RESULT_COLUMNS)}, {stack_args}) AS (rule_name, ok)",
        ),
        ["channel", "load_date", "rule_name"],
        n_reports="sum(n)",
        n_failed="sum(IF(NOT ok, n, 0))",
        n_unknown="sum(IF(ok IS NULL, n, 0))",
        n_sole_cause="sum(IF(ok IS NOT TRUE AND n_unmet = 1, n, 0))",
    )


def profile_columns(reports: DataFrame) -> DataFrame:
    """Profile each raw column per channel: row, null and distinct counts, and the most common value's frequency."""
    stack_args = ", ".join(
        (
            f"'{name}', {name}, double(NULL)"
            if isinstance(reports.schema[name].dataType, StringType)
            else f"'{name}', string(NULL), double({name})"
        )
        for name in FIELDS
    )
    stacked = reports.selectExpr(
        "channel", f"stack({len(FIELDS)}, {stack_args}) AS (column_name, text, number)"
    )
    return aggregate(
        aggregate(stacked, stacked.columns, n="count(*)").selectExpr(
            "*", "text IS NULL AND number IS NULL AS is_null"
        ),
        ["channel", "column_name"],
        n_rows="sum(n)",
        n_null="sum(IF(is_null, n, 0))",
        n_distinct="count_if(NOT is_null)",
        top_count="max(IF(is_null, 0, n))",
    )


def duplicate_reports(valid: DataFrame) -> DataFrame:
    """Map each duplicate report to its earliest occurrence. A 128-bit hash is shuffled instead of the full content."""
    hashed = valid.selectExpr(
        "report_id",
        "batch_id",
        "received_at",
        f"{row_hash(CONTENT_COLUMNS, 1)} AS high",
        f"{row_hash(CONTENT_COLUMNS, 2)} AS low",
    )
    hashed = materialize(hashed)
    hash_groups = aggregate(
        hashed,
        ["high", "low"],
        original="min(struct(received_at, report_id, batch_id))",
        n_copies="count(*)",
    )
    return (
        lookup_join(hashed, hash_groups.where("n_copies > 1"), ["high", "low"])
        .where("report_id <> original.report_id")
        .selectExpr(
            "report_id",
            "original.report_id AS original_id",
            "batch_id = original.batch_id AS same_batch",
            "n_copies",
        )
    )


def find_duplicate_batches(reports: DataFrame) -> DataFrame:
    """Return each batch with ``n_reports`` and ``kept_batch_id``, the lowest batch ID with the same multiset of rows.

    Batches are compared by sums of row hashes, which are order-independent and partially aggregated before the
    shuffle, regardless of batch size.
    """
    checksums = {
        f"sum_{seed}": f"sum(CAST({row_hash(CONTENT_COLUMNS, seed)} AS DECIMAL(38)))"
        for seed in (1, 2)
    }
    batches = aggregate(reports, ["batch_id"], n_reports="count(*)", **checksums)
    fingerprint_cols = ["n_reports", *checksums]
    canonical_batches = aggregate(
        batches, fingerprint_cols, kept_batch_id="min(batch_id)"
    )
    return lookup_join(batches, canonical_batches, fingerprint_cols).select(
        "batch_id", "kept_batch_id", "n_reports"
    )


def find_similar_batches(reports: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return batch pairs whose row sets have a Jaccard similarity of at least ``threshold``, with the exact score."""
    return jaccard_self_join(
        reports.selectExpr("batch_id", row_hash(CONTENT_COLUMNS)), threshold
    ).toDF("batch_a", "batch_b", "similarity")


def find_placeholder_values(reports: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Find BINs, ZIP codes, addresses and points that occur in at least ``min_share`` of reports, with exact counts.

    A fixed-size frequent-items sketch selects the candidates, so only those values are shuffled and counted.
    """

    def to_microdegrees(degrees: str) -> str:
        return (
            f"CAST(signum({degrees}) * floor(abs({degrees}) * 1e6D + 0.5D) AS BIGINT)"
        )

    fields = reports.selectExpr(
        "bin",
        "zip_code",
        "address",
        f"IF({IN_REGION}, concat({to_microdegrees('latitude')}, ',', {to_microdegrees('longitude')}), NULL) AS point",
    )
    hashes = fields.selectExpr(
        *(f"xxhash64({name}) AS {name}" for name in fields.columns)
    )
    frequent_hashes = hashes.stat.freqItems(fields.columns, min_share).first()
    stack_args = ", ".join(
        f"'{name}', IF(xxhash64({name}) IN ({', '.join(f'{value}L' for value in values or [0])}), {name}, NULL)"
        for name, values in zip(fields.columns, frequent_hashes)
    )
    stacked = fields.selectExpr(
        f"stack({len(fields.columns)}, {stack_args}) AS (field_name, field_value)"
    )
    value_counts = aggregate(
        stacked.where("field_value IS NOT NULL"), stacked.columns, n_reports="count(*)"
    )
    return value_counts.where(f"n_reports >= {min_share * reports.count()!r}D")


def compute_reporting_delays(
    reports: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 delay in seconds from observation to receipt, per channel."""
    delay_expr = f"CAST({seconds_between('reported_at', 'received_at')} AS DOUBLE)"
    channel_stats = aggregate(
        reports.where("reported_at IS NOT NULL"),
        ["channel"],
        n_reports="count(*)",
        delays=f"approx_percentile({delay_expr}, array(0.5, 0.9, 0.99), {round(1 / rank_error)})",
    )
    return channel_stats.selectExpr(
        "channel",
        "n_reports",
        "delays[0] AS p50_seconds",
        "delays[1] AS p90_seconds",
        "delays[2] AS p99_seconds",
    )


def sample_rejected_reports(
    reports: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of rejected reports, stratified by channel and first unmet rule, with sampling weights.

    Reports are ranked by a seeded hash of their ID, so the sample is independent of partitioning and row order.
    """
    rejected = evaluate_once(reports, "first_rule", RULES.first_unmet()).where(
        "first_rule IS NOT NULL"
    )
    stratum_cols = ["channel", "first_rule"]
    hashed = rejected.selectExpr(
        *stratum_cols, "report_id", f"xxhash64({seed}L, report_id) AS lot"
    )
    sampled = top_per_group(
        hashed, stratum_cols, "lot, report_id", per_stratum, "draw_no"
    )
    return sampled.join(
        aggregate(rejected, stratum_cols, stratum_size="count(*)"), stratum_cols
    ).selectExpr(
        *stratum_cols,
        "draw_no",
        "report_id",
        "stratum_size",
        f"stratum_size / least(stratum_size, {per_stratum}) AS weight",
    )
