"""Predefined reports. Each runs one operator, as configured in production, on a full table in a corpus directory.

The directory contains ``<table>.parquet`` for each table in ``SCHEMAS``. Spans and token ids are summarised as counts
and digests that can be compared across runs.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import (
    backoff,
    exact_dedup,
    mixing,
    packing,
    personal_data,
    quality,
    secret_scan,
    simhash,
    url_filter,
)
from tidemark.llm.byte_network import ByteNetwork
from tidemark.llm.personal_kinds import PII_TYPES
from tidemark.llm.url_filter import Rule
from tidemark.runtime import spread

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}

MIN_QUALITY = 0.7
# Holdout set: a quarter of the documents, whose labels are excluded from training.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 4 = 2"
SHINGLE_WORDS, MAX_DIFFERING_BITS = 4, 4
MIX_CONFIG = mixing.MixConfig(mixing.cyclic_weights(3, 1, 2), share=1.5, max_epochs=2)
TOKENIZER = "word_bpe_49k.json"
END_ID = 2
MAX_TOKENS = 4096
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train a classifier for ``labels.quality``, excluding the holdout set."""
    labels_df = (
        read_table(spark, data_dir, "labels")
        .where(f"NOT ({HELD_OUT})")
        .selectExpr("doc_id", "quality AS label")
    )
    return quality.fit_quality_model(
        read_table(spark, data_dir, "documents"), labels_df
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by known pattern, a digest of those spans, and all detected spans."""
    secret_types = tuple(pattern.kind for pattern in secret_scan.SECRET_PATTERNS)
    return _summarize_spans(
        secret_scan.find_secrets(_read_documents(spark, data_dir)),
        secret_types,
        f"span.kind IN {secret_types}",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its connected component of near-duplicates."""
    components_df = simhash.find_near_duplicates(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_DIFFERING_BITS
    )
    return components_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the ``MIX_CONFIG`` mix, across all epochs."""
    return mixing.plan_mix(_read_documents(spark, data_dir), MIX_CONFIG)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in its document, the checksum of its token ids, and its assigned sequence."""
    chunks_df = packing.split_into_chunks(
        _read_documents(spark, data_dir),
        tokenizer_file(tokenizer_dir),
        END_ID,
        MAX_TOKENS,
    )
    checksums_df = chunks_df.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return packing.bucket_chunks(checksums_df)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, its quality score, and whether the score reaches ``MIN_QUALITY``."""
    score = quality.quality_score(quality_model(spark, data_dir))
    scored_df = _read_documents(spark, data_dir).select("doc_id", score.alias("score"))
    return scored_df.selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY}D) AS predicted",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: whether to allow or block its URL. Where none of ``URL_RULES`` fits, boosted trees decide."""
    pages_df = read_table(spark, data_dir, "pages")
    model = url_filter.UrlModel.fit(url_filter.label_urls(pages_df, URL_RULES))
    return url_filter.classify_urls(pages_df, URL_RULES, model)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stupid-backoff score, using trigram counts from all other documents."""
    return backoff.score_documents(read_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``certain`` PII span counts by type, a digest of those spans, and all detected spans."""
    type_names = [pii_type.name for pii_type in PII_TYPES if pii_type.check_decides]
    return _summarize_spans(
        personal_data.find_pii(_read_documents(spark, data_dir)),
        type_names,
        "span.certain",
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace and keeping the longest text in each group."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, data_dir, "documents"), preference=exact_dedup.LONGEST_FIRST
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def _summarize_spans(
    spans_df: DataFrame, kinds: Iterable[str], base_predicate: str
) -> DataFrame:
    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return spans_df.selectExpr(
        "*", f"filter(spans, span -> {base_predicate}) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
