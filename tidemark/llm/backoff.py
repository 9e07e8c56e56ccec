"""Stupid Backoff n-gram scoring (Brants et al., EMNLP 2007), implemented as a distributed join with count tables.

1. Documents are partitioned into *blocks* of a few megabytes, and each block's n-grams are exploded and counted.
2. The partial counts are shuffled by n-gram hash. Each *shard* sums them into its partition of the count table for
   that order, then joins the table to the n-grams received from the blocks.
3. The totals are shuffled back to their blocks, where each word backs off as needed and the log scores are summed.

Pre-aggregating per block limits skew: the most frequent word costs a shard no more than any word found in every block.
Rows duplicated often enough to skew their block are collapsed into one weighted row. N-grams are never pruned,
broadcast or collected. Each is a 64-bit hash; those sent from one block to one shard are packed as arrays in a single
row, and the counts are returned in the same order without the hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from xxhash import xxh64_intdigest

from tidemark.functions.values import row_hash
from tidemark.llm.documents import TEXT, places_within, split_words
from tidemark.operators.rollup import aggregate
from tidemark.runtime import (
    materialize_as_table,
    session_settings,
    get_shuffle_partitions,
)

# Target text size per block. A shard holds the n-grams of about as much text, so this bounds task memory.
BLOCK_BYTES = 8 << 20
# Number of passes over the shards. Each pass frees its shuffle files, so more passes use less disk but take longer.
N_PASSES = 3

_ROW_BYTES = 32
# Collapse a row's duplicates if they would fill more than this fraction of a block.
_SKEW_THRESHOLD = 1 / 8
_REPEATS_AT_ONCE = 100_000
# 2 ** 64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHARD_KEY_SCHEMA = "block int, n int, shard int"
_PASS_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def score_documents(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
) -> DataFrame:
    """Score each document using n-gram counts from all of ``corpus``, or by default all *other* rows of ``docs``.

    Text is split on ASCII whitespace, with A-Z lowercased. A word's score is its n-gram count divided by the count of
    its context, which is up to ``order - 1`` preceding words of the same document. If the n-gram is unseen, the score
    is ``penalty`` times the score with one less context word. An unknown word scores ``penalty / (1 + total words)``.

    Returns one row per input row, with ``doc_id``, ``n_words``, ``n_unknown``, ``n_backed_off`` (including unknown
    words), ``log10_score`` (summed over words) and ``perplexity``. Texts are never truncated. Null and blank texts
    score 0 and have null perplexity. Duplicate rows count as separate documents, and null ids are preserved. Empty
    input produces empty output.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError(
            "The order must be at least 1, and the penalty above 0 and at most 1."
        )
    spark = docs.sparkSession
    df = _with_role_flags(docs, scored=True, counted=corpus is None)
    if corpus is not None:
        df = df.unionByName(_with_role_flags(corpus, scored=False, counted=True))
    df, n_bytes = _collapse_hot_duplicates(df)
    min_partitions = 1 + n_bytes // BLOCK_BYTES
    n_blocks = min_partitions + -min_partitions % get_shuffle_partitions(spark)
    n_shards = max(min_partitions, N_PASSES * spark.sparkContext.defaultParallelism)
    blocks = _group_round_robin(
        df.selectExpr("* EXCEPT (draw)", f"int(pmod(draw, {n_blocks})) AS block"),
        "block",
    )

    with session_settings(spark, _PASS_SPARK_CONF):
        count_dfs = [
            materialize_as_table(_lookup_ngram_counts(blocks, order, n_shards, i))
            for i in range(N_PASSES)
        ]

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(block, counts, order, penalty)

    id_type = docs.select("doc_id").dtypes[0][1]
    schema = f"doc_id {id_type}, n_words long, n_unknown long, n_backed_off long, log10_score double, n_repeats long"
    scores_df = blocks.cogroup(
        _group_round_robin(reduce(DataFrame.union, count_dfs), "block")
    ).applyInArrow(score, schema)
    return _explode_repeats(scores_df).selectExpr(
        "*", "pow(10, try_divide(-log10_score, n_words)) AS perplexity"
    )


def _with_role_flags(docs: DataFrame, scored: bool, counted: bool) -> DataFrame:
    return docs.selectExpr(
        "doc_id", f"{TEXT} AS text", f"{scored} AS scored", f"{counted} AS counted"
    )


def _collapse_hot_duplicates(df: DataFrame) -> tuple[DataFrame, int]:
    """Collapse heavily duplicated rows, adding a row hash (``draw``) and a weight (``n_repeats``) to every row.

    Returns the resulting DataFrame and its estimated size in bytes.
    """
    hashed_df = df.selectExpr("*", f"{row_hash(df.columns)} AS draw")
    sizes_df = aggregate(
        hashed_df,
        ["draw"],
        n_repeats="count(*)",
        size=f"bigint(max(octet_length(text))) + {_ROW_BYTES}",
    )
    is_hot = f"(n_repeats - 1) * size > {int(_SKEW_THRESHOLD * BLOCK_BYTES)}"
    n_hot_keys, n_bytes = sizes_df.selectExpr(
        f"count_if({is_hot})", f"sum(size * IF({is_hot}, 1, n_repeats))"
    ).first()
    unit_weight_df = hashed_df.selectExpr("*", "1L AS n_repeats")
    if not n_hot_keys:
        return unit_weight_df, n_bytes or 0
    hot_keys_df = materialize_as_table(sizes_df.where(is_hot).drop("size"))
    collapsed_df = materialize_as_table(hashed_df.join(hot_keys_df, "draw").distinct())
    return (
        unit_weight_df.join(hot_keys_df, "draw", "left_anti").unionByName(collapsed_df),
        n_bytes,
    )


def _explode_repeats(scores_df: DataFrame) -> DataFrame:
    """Replicate each row ``n_repeats`` times. Large counts are batched and spread across tasks before exploding."""
    batches_df = scores_df.selectExpr(
        "* EXCEPT (n_repeats)",
        f"explode(sequence(n_repeats, 1, -{_REPEATS_AT_ONCE})) AS due",
    )
    shuffled_df = batches_df.repartition(
        get_shuffle_partitions(scores_df.sparkSession), *batches_df.columns
    )
    return shuffled_df.selectExpr(
        "* EXCEPT (due)", f"explode(sequence(1, least(due, {_REPEATS_AT_ONCE}))) AS n"
    ).drop("n")


def _group_round_robin(df: DataFrame, number: str, *other_keys: str) -> GroupedData:
    """Partition round-robin by the integer column ``number``, then group by it and ``other_keys``.

    Hash partitioning would be skewed with such a small number of large groups.
    """
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), number).groupBy(
        number, *other_keys
    )


def _lookup_ngram_counts(
    blocks: GroupedData, order: int, n_shards: int, pass_number: int
) -> DataFrame:
    """Return the corpus counts of each block's n-grams in ascending hash order, per ``n`` and shard in this pass."""

    def count_ngrams(block: pa.Table) -> pa.Table:
        return pa.concat_tables(_tallies(block, order, n_shards, pass_number))

    partial_counts_df = blocks.applyInArrow(
        count_ngrams, f"{_SHARD_KEY_SCHEMA}, ngrams array<long>, counts array<long>"
    )
    shards = _group_round_robin(partial_counts_df, "shard", "n")
    return shards.applyInArrow(
        _join_with_count_table, f"{_SHARD_KEY_SCHEMA}, counts array<long>"
    )


@dataclass(frozen=True)
class _ExplodedWords:
    """The exploded words of a block: each word's hash, source row and zero-based position within that row."""

    hashes: np.ndarray
    row: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> _ExplodedWords:
        vocabulary, word_ids, n_words = split_words(
            pc.ascii_lower(block["text"]).combine_chunks()
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        row = np.repeat(np.arange(len(block), dtype=np.int32), n_words)
        return cls(hashes[word_ids], row, places_within(n_words).astype(np.int32))

    def ngrams(self, order: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each ``n`` from 0 to ``order``, a mask of the words that end an n-gram, and those n-grams' hashes.

        The empty n-gram ends at every word, so its count is the total word count.
        """
        hashes = np.zeros_like(self.hashes)
        for n in range(order + 1):
            if n:
                context = np.roll(hashes, 1) * _HASH_MULTIPLIER
                hashes = (context ^ context >> 29) + self.hashes
            ends_ngram = self.place >= n - 1
            yield n, ends_ngram, hashes[ends_ngram]


def _assign_shards(ngrams: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition n-gram hashes into shards, so that sorting by hash also sorts by shard."""
    return ((ngrams >> 32) * n_shards >> 32).view(np.int64)


def _tallies(
    block: pa.Table, order: int, n_shards: int, pass_number: int
) -> Iterator[pa.Table]:
    """Yield the block's distinct n-grams of each length for this pass, with their counts over ``counted`` rows."""
    words = _ExplodedWords.of(block)
    weights = block["counted"].to_numpy() * block["n_repeats"].to_numpy()
    is_weighted = (weights != 1)[words.row]
    first_shard, end_shard = (
        n_shards * i // N_PASSES for i in (pass_number, pass_number + 1)
    )
    for n, ends_ngram, hashes in words.ngrams(order):
        shard = _assign_shards(hashes, n_shards)
        in_pass = (first_shard <= shard) & (shard < end_shard)
        ngrams, counts = np.unique(hashes[in_pass], return_counts=True)
        weighted_idx = np.flatnonzero(in_pass & is_weighted[ends_ngram])
        np.add.at(
            counts,
            ngrams.searchsorted(hashes[weighted_idx]),
            weights[words.row[ends_ngram][weighted_idx]] - 1,
        )
        shards, starts = np.unique(_assign_shards(ngrams, n_shards), return_index=True)
        offsets = np.append(starts, len(ngrams)).astype(np.int32)
        yield pa.table(
            {
                "block": np.full(len(shards), block["block"][0].as_py(), np.int32),
                "n": np.full(len(shards), n, np.int32),
                "shard": shards.astype(np.int32),
                "ngrams": pa.ListArray.from_arrays(offsets, ngrams.view(np.int64)),
                "counts": pa.ListArray.from_arrays(offsets, counts),
            }
        )


def _join_with_count_table(tallies: pa.Table) -> pa.Table:
    """Sum one shard's partial counts by n-gram and join the totals back to each input n-gram."""
    ngrams, counts = (
        pc.list_flatten(tallies[name]).to_numpy() for name in ("ngrams", "counts")
    )
    by_hash = ngrams.argsort(kind="stable")
    starts, run_lengths = _find_runs(ngrams[by_hash])
    count_table = np.add.reduceat(counts[by_hash], starts, dtype=np.int64)
    joined = np.empty(len(ngrams), np.int64)
    joined[by_hash] = np.repeat(count_table, run_lengths)
    offsets = np.append(
        0, pc.list_value_length(tallies["ngrams"]).to_numpy().cumsum()
    ).astype(np.int32)
    return tallies.select(["block", "n", "shard"]).append_column(
        "counts", pa.ListArray.from_arrays(offsets, joined)
    )


def _score_block(
    block: pa.Table, corpus_counts: pa.Table, order: int, penalty: float
) -> pa.Table:
    words = _ExplodedWords.of(block)
    is_counted = block["counted"].to_numpy()
    corpus_counts = corpus_counts.sort_by("shard")
    for n, ends_ngram, hashes in words.ngrams(order):
        totals = pc.list_flatten(
            corpus_counts.filter(pc.equal(corpus_counts["n"], n))["counts"]
        ).to_numpy()
        counts = np.zeros(len(ends_ngram), np.int64)
        counts[ends_ngram] = _leave_one_out_counts(
            hashes, words.row[ends_ngram], is_counted, totals
        )
        is_seen = counts > 0
        if n == 0:
            scores = 1 / (1 + counts)
            has_backed_off = ~is_seen
            context_counts = counts
            continue
        if n == 1:
            is_unknown = ~is_seen
        scores[ends_ngram] *= penalty
        np.divide(counts, context_counts, out=scores, where=is_seen)
        has_backed_off |= ends_ngram & ~is_seen
        context_counts = np.roll(counts, 1)

    doc_scores = {
        "doc_id": block["doc_id"],
        "n_words": np.bincount(words.row, minlength=len(block)),
        "n_unknown": np.bincount(words.row[is_unknown], minlength=len(block)),
        "n_backed_off": np.bincount(words.row[has_backed_off], minlength=len(block)),
        "log10_score": np.bincount(words.row, np.log10(scores), len(block)).astype(
            np.float64
        ),
        "n_repeats": block["n_repeats"],
    }
    return pa.table(doc_scores).filter(block["scored"])


def _leave_one_out_counts(
    ngrams: np.ndarray, row: np.ndarray, is_counted: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return each occurrence's count from ``totals`` (in ascending hash order), minus its own row's contribution."""
    by_hash = ngrams.argsort(kind="stable")
    ngrams, row = ngrams[by_hash], row[by_hash]
    starts, doc_counts = _find_runs(ngrams, row)
    counts = np.empty(len(ngrams), np.int64)
    counts[by_hash] = np.repeat(totals, _find_runs(ngrams)[1]) - np.repeat(
        doc_counts * is_counted[row[starts]], doc_counts
    )
    return counts


def _find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))
