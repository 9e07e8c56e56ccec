"""Build training sequences from raw documents: filter by quality, remove exact and near duplicates, mix and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the corpus
directory. Every stage but the last preserves the input schema, including any extra columns. Null text is treated as
empty, texts of any length are read in full, null ids sort last in ties, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact_dedup, mixing, packing, quality, queries, simhash
from tidemark.operators.columns import with_columns
from tidemark.runtime import materialize_as_table, spread


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter rows with a quality classifier trained on the labelled documents in ``sf_dir``. Does not deduplicate."""
    return quality.drop_low_quality(
        spread(docs), queries.quality_model(spark, sf_dir), queries.MIN_QUALITY
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, breaking ties by smallest id."""
    return exact_dedup.drop_exact_copies(docs, preference=exact_dedup.LONGEST_FIRST)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of SimHash near duplicates."""
    return simhash.drop_near_copies(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its word budget. A row appears once per epoch it is sampled in, with the same id.

    Rows with no words are dropped. One output row per source may be truncated, so ``n_chars`` is recomputed.
    """
    mixed = mixing.mix_sources(docs, queries.MIX_CONFIG)
    return (
        with_columns(mixed, n_chars="bigint(length(text))")
        if "n_chars" in docs.columns
        else mixed
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each document into sequences of token ``ids``, with a checksum for downstream verification."""
    packed = packing.pack_documents(
        docs, queries.tokenizer_file(), queries.END_ID, queries.MAX_TOKENS
    )
    metadata_exprs = [
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
    ]
    return packed.selectExpr(
        *metadata_exprs, "sequence_id", "offset", "place_in_bucket", "ids"
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build sequences from the ``documents`` table in ``sf_dir``, materializing each stage to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
