"""Pack documents into training sequences by power-of-two decomposition (Pouransari et al., NeurIPS 2024).

A document is split into maximum-length chunks, followed by one chunk per set bit of the remaining token count.
Each chunk is one sequence, and sequences are bucketed by length. No sequence spans documents or needs padding,
so any slice of a bucket can be stacked into a batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.functions.text import identifier
from tidemark.functions.values import row_hash
from tidemark.llm.documents import to_valid_utf8
from tidemark.llm.tokens import Encoder
from tidemark.operators.rollup import aggregate
from tidemark.operators.sequences import Sequences, sum_before
from tidemark.runtime import materialize_as_table, session_settings

_TEXT_BYTES_PER_BATCH = 4 << 20
_PLACEMENT_COLUMNS = ("sequence_id", "offset", "place_in_bucket")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = 4096
) -> DataFrame:
    """Chunk documents with :func:`split_into_chunks`, then bucket the chunks with :func:`bucket_chunks`."""
    return bucket_chunks(split_into_chunks(docs, tokenizer_file, end_id, max_tokens))


def split_into_chunks(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_tokens: int = 4096
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split the token ids into chunks with power-of-two lengths.

    Each chunk has a ``doc_id``, its ``start`` and ``length`` in tokens, the document's token count ``doc_tokens``, and
    its ``ids`` as little-endian unsigned 32-bit integers. Executors do not need access to ``tokenizer_file``.

    A null or empty text yields one chunk containing only ``end_id``. Duplicate rows, such as a second epoch, are
    chunked separately, and null ids are preserved. Empty input returns an empty DataFrame.
    """
    if max_tokens < 1 or max_tokens.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two.")
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")

    def tokenise_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_json)
            for sub_batch in _split_batch(batch):
                ids, n_ids = encoder.encode(sub_batch["text"])
                yield _build_chunks(
                    sub_batch["doc_id"],
                    np.insert(ids, n_ids.cumsum(), end_id),
                    n_ids + 1,
                    max_tokens,
                )

    texts_df = docs.select("doc_id", to_valid_utf8("text").alias("text"))
    return texts_df.mapInArrow(
        tokenise_and_chunk,
        f"doc_id {texts_df.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary",
    )


def bucket_chunks(chunks_df: DataFrame, seed: int = 0) -> DataFrame:
    """Assign each chunk to its own sequence, bucketed by ``length``. Other columns are preserved.

    ``sequence_id`` is a zero-based index across all buckets, shortest length first, and ``place_in_bucket`` is the
    index within a bucket. Each bucket is in a deterministic random order, which also spreads out duplicate chunks, such
    as those from multiple epochs. ``offset``, the chunk's position in its sequence, is always 0. Existing columns with
    any of these three names are replaced.

    Only narrow key rows are numbered, in parallel across ranges, and then joined back to the chunks. The chunks are
    therefore shuffled at most once, and any skew in buckets, ids or duplicate chunks is tolerated.
    """
    chunks_df = chunks_df.drop(*_PLACEMENT_COLUMNS)
    content_hash = row_hash(
        identifier(name)
        for name, dtype in chunks_df.dtypes
        if not re.search("map<|variant", dtype)
    )
    keyed_df = chunks_df.selectExpr(
        "length",
        f"{content_hash} AS content",
        "monotonically_increasing_id() AS serial",
        "struct(*) AS piece",
    )
    with session_settings(
        chunks_df.sparkSession, {"spark.sql.parquet.compression.codec": "zstd"}
    ):
        staged_df = materialize_as_table(keyed_df)
    keys_df = staged_df.drop("piece")
    return staged_df.join(_placed(keys_df, seed).hint("merge"), keys_df.columns).select(
        "piece.*", *_PLACEMENT_COLUMNS
    )


def _placed(keys_df: DataFrame, seed: int) -> DataFrame:
    """Assign sequence ids. Chunks with equal ``content`` are interchangeable, so ``serial`` does not affect results."""
    occurrences_df = (
        Sequences.of(keys_df, ["content"], ["serial"]).scan(n_earlier=sum_before()).rows
    )
    hashed_df = occurrences_df.selectExpr(
        *keys_df.columns, f"xxhash64({seed}, content, n_earlier) AS draw"
    )
    numbered = Sequences.sliced(
        hashed_df, ["length"], ["draw", "content", "serial"]
    ).scan(place_in_bucket=sum_before())
    bucket_sizes_df = aggregate(keys_df, ["length"], n="count(*)")
    bucket_offsets_df = bucket_sizes_df.selectExpr(
        "length", f"{sum_before('n').over([], ['length'])} AS first_id"
    )
    # The bucket offsets are small enough to broadcast: one row per power of two.
    joined_df = numbered.rows.join(bucket_offsets_df.hint("broadcast"), "length")
    return joined_df.selectExpr(
        "*", "first_id + place_in_bucket AS sequence_id", "0L AS offset"
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sub_batch_ids = (
        pc.binary_length(batch["text"]).to_numpy().cumsum() // _TEXT_BYTES_PER_BATCH
    )
    _, starts, sizes = np.unique(sub_batch_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, sizes)


def _build_chunks(
    doc_ids: pa.Array, ids: np.ndarray, n_ids: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    """Split documents of ``n_ids`` tokens each into chunks, longest first. Chunks are zero-copy slices of ``ids``."""
    chunk_sizes = max_tokens >> np.arange(max_tokens.bit_length())
    n_chunks = n_ids[:, None] // chunk_sizes
    n_chunks[:, 1:] %= 2
    lengths = np.repeat(np.tile(chunk_sizes, len(n_ids)), n_chunks.ravel())
    doc_indices = np.repeat(np.arange(len(n_ids)), n_chunks.sum(axis=1))
    offsets = np.concatenate([[0], lengths.cumsum()])
    buffers = [
        None,
        pa.py_buffer(4 * offsets),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": offsets[:-1] - (n_ids.cumsum() - n_ids)[doc_indices],
            "length": lengths,
            "doc_tokens": n_ids[doc_indices],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
                pa.binary()
            ),
        }
    )
