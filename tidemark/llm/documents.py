"""Shared helpers for the document operators: tokenization, row keys and bounded sampling."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tidemark.functions.values import row_hash
from tidemark.operators.rollup import aggregate

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"

TEXT = "coalesce(text, '')"
# Hash of every column except text. The struct is cast to a string first because Spark cannot hash maps.
OTHER_COLUMNS_HASH = "xxhash64(string(struct(* EXCEPT (text))))"


def to_valid_utf8(text: str | Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD, so that Python can decode the column."""
    return make_valid_utf8(coalesce(text, lit("")))


def to_bytes(text: str | Column) -> Column:
    return coalesce(text, lit("")).cast("binary")


def apply_row_udf(func: Callable, return_type: str, *columns: Column) -> Column:
    """Apply ``func`` to each row's values. Data is transferred in Arrow batches and converted one row at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [func(*(value.as_py() for value in row)) for row in zip(*arrays)],
            arrow_type,
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it in every filter that reads its result.
    return arrow_udf(process_batch, return_type).asNondeterministic()(*columns)


def split_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Tokenize non-null texts, returning the vocabulary, each word's vocabulary index, and each text's word count."""
    tokens = pc.ascii_split_whitespace(texts)
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.dictionary_encode()
    offsets = tokens.offsets.to_numpy()
    n_words = np.diff(offsets - np.flatnonzero(~is_word).searchsorted(offsets))
    vocabulary = (
        encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    )
    return vocabulary, encoded.indices.to_numpy()[is_word], n_words


def places_within(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the lengths of consecutive runs."""
    return np.arange(lengths.sum()) - np.repeat(lengths.cumsum() - lengths, lengths)


def row_key(*content_exprs: str) -> str:
    """Return a SQL expression for a compact row key that sorts by ``doc_id`` with nulls last.

    A hash of ``content_exprs`` distinguishes different rows with duplicate or null ids.
    """
    return (
        f"struct(doc_id IS NULL AS no_id, doc_id, {row_hash(content_exprs)} AS content)"
    )


def prepare_keyed_rows(
    docs: DataFrame, key_expr: str, decisions_df: DataFrame
) -> DataFrame:
    """Deduplicate documents by their :func:`row_key`, ready to join to ``decisions_df`` on the ``key`` column.

    Each document is nested in a ``row`` struct to avoid column name collisions. When different rows share a key, the
    one with the lowest ``OTHER_COLUMNS_HASH`` is kept, regardless of input order.
    """
    # Match the nullability of the two join keys; otherwise the join would shuffle the documents a second time.
    join_key = expr(key_expr).cast(decisions_df.schema["key"].dataType)
    keyed_df = docs.select(
        join_key.alias("key"),
        struct("*").alias("row"),
        expr(OTHER_COLUMNS_HASH).alias("others"),
    )
    return aggregate(keyed_df, ["key"], row="min_by(row, others)")


def filter_by_keys(docs: DataFrame, key_expr: str, keys_df: DataFrame) -> DataFrame:
    """Return all columns of the documents whose :func:`row_key` appears in the ``key`` column of ``keys_df``."""
    return (
        prepare_keyed_rows(docs, key_expr, keys_df)
        .join(keys_df.select("key"), "key")
        .select("row.*")
    )


def sample_by_hash(df: DataFrame, key_expr: str, limit: int, seed: int) -> DataFrame:
    """Return a deterministic sample: the ``limit`` rows with the lowest ``draw``, a seeded hash of ``key_expr``."""
    hashed_df = df.selectExpr(
        "*",
        f"shiftrightunsigned(xxhash64({seed}, {key_expr}), 11) / pow(2, 53) AS draw",
    )
    # Pre-filter so that each task does not send its own full top-k. Enough rows remain with very high probability.
    threshold = (2 * limit + 100) / max(1, df.count())
    return (
        hashed_df.where(col("draw") < threshold)
        .orderBy("draw", *df.columns)
        .limit(limit)
    )
