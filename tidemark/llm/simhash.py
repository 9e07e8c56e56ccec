"""Near-duplicate detection using SimHash (Charikar, STOC 2002) and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``d`` only if some value is within ``ceil(d / 2)`` of both. Each distinct
fingerprint therefore emits all variants within that radius, and a shuffle groups equal variants (Afrati et al.,
ICDE 2012). The search is exact.

Variants are bucketed by their leading bits. All variants of a fingerprint that share a prefix go to the same bucket,
so they are shuffled as a single prefix row (the ``stem`` column) and expanded afterwards. To handle skew, oversized
buckets are split on longer prefixes until they fit, however densely the fingerprints cluster.
"""

from __future__ import annotations

from functools import partial, reduce
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from tidemark.kernels.graphs import roots
from tidemark.llm.documents import (
    to_bytes,
    filter_by_keys,
    apply_row_udf,
    places_within,
    row_key,
)
from tidemark.operators.components import with_component_totals
from tidemark.operators.joins import lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.runtime import materialize, materialize_as_table

# Maximum number of variants that a task expands at a time.
VARIANTS_PER_BUCKET = 2_000_000

_BITS = 64
_BITS_PER_SPLIT = 8
_HASH_SEED = 42
_SHINGLES_PER_BATCH = 50_000
_KEY = row_key("text")


def simhash(text: str | Column, shingle_words: int = 4) -> Column:
    """Compute a signed 64-bit fingerprint from the bits set in over half of the word shingles' XXH64 hashes.

    A-Z are lowercased. A text shorter than ``shingle_words`` words is a single shingle. Null and blank texts hash to 0.
    """
    return apply_row_udf(
        partial(_compute_fingerprint, shingle_words=shingle_words),
        "bigint",
        to_bytes(text),
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`simhash` ``fingerprint`` and ``component_id``.

    The component id is the smallest id in the row's connected component, with nulls ordered last. Fingerprints are
    linked if their Hamming distance is at most ``max_distance``. Null and blank texts have fingerprint zero, which is
    linked like any other. Duplicate rows are preserved and texts are never truncated. Empty input returns an empty
    DataFrame.
    """
    components_df = _assign_components(docs, shingle_words, max_distance)
    return components_df.selectExpr(
        "key.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each :func:`find_near_duplicates` component.

    All columns are preserved. Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    representatives_df = _assign_components(docs, shingle_words, max_distance).where(
        "key = first"
    )
    return filter_by_keys(docs, _KEY, representatives_df.select("key").distinct())


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values.

    The edges yield the same connected components as linking every pair within ``max_distance``.
    """
    radius = (max_distance + 1) // 2
    n_buckets = (
        2
        * fingerprints.count()
        * _hamming_ball_size(_BITS, radius)
        // VARIANTS_PER_BUCKET
    )
    prefixes_df = fingerprints.selectExpr("fingerprint", "fingerprint AS stem")
    depth = 0
    target_depth = max(1, n_buckets.bit_length())
    within_limit_dfs = []
    while True:
        prefixes_df = _extend_prefixes(prefixes_df, depth, target_depth, radius)
        depth = target_depth
        oversized_df = _find_oversized_buckets(prefixes_df, depth, radius)
        if depth == _BITS or oversized_df.isEmpty():
            break
        within_limit_dfs.append(prefixes_df.join(oversized_df, "bucket", "left_anti"))
        prefixes_df = materialize(prefixes_df.join(oversized_df, "bucket", "left_semi"))
        target_depth = min(_BITS, depth + _BITS_PER_SPLIT)

    def find_bucket_edges(bucket: pa.Table) -> pa.Table:
        return roots(_colliding_pairs(bucket, radius, max_distance))

    buckets = reduce(DataFrame.unionByName, within_limit_dfs, prefixes_df).groupBy(
        "depth", "bucket"
    )
    return (
        buckets.applyInArrow(find_bucket_edges, "node bigint, root bigint")
        .where("node <> root")
        .distinct()
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, with the minimum key of its component as ``first``."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "A shingle needs a word at least, and the distance cannot be negative."
        )
    keyed_df = docs.selectExpr(f"{_KEY} AS key", "text")
    hashed_df = materialize_as_table(
        keyed_df.select("key", simhash("text", shingle_words).alias("fingerprint"))
    )
    distinct_df = materialize(aggregate(hashed_df, ["fingerprint"], lowest="min(key)"))
    edges_df = link_fingerprints(distinct_df, max_distance)
    components_df = with_component_totals(
        distinct_df, "fingerprint", edges_df, first="min(lowest)"
    )
    return lookup_join(
        hashed_df, components_df.select("fingerprint", "first"), ["fingerprint"]
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _hamming_ball_size(n_bits: int, radius: int) -> int:
    return sum(comb(n_bits, n_flips) for n_flips in range(radius + 1))


def _flip_masks(bits: range, radius: int) -> np.ndarray:
    """Return all masks that set at most ``radius`` of the given ``bits``, in ascending order of set-bit count."""
    subsets = (
        subset
        for n_flips in range(radius + 1)
        for subset in combinations(bits, n_flips)
    )
    return np.array(
        [sum(1 << bit for bit in subset) for subset in subsets], np.uint64
    ).view(np.int64)


def _extend_prefixes(
    df: DataFrame, depth: int, new_depth: int, radius: int
) -> DataFrame:
    """Explode each prefix of ``depth`` bits into all of its extensions to ``new_depth`` bits within ``radius``."""
    for prefix_length in range(depth, new_depth, _BITS_PER_SPLIT):
        bits = range(
            _BITS - min(new_depth, prefix_length + _BITS_PER_SPLIT),
            _BITS - prefix_length,
        )
        masks = ", ".join(f"{mask}L" for mask in _flip_masks(bits, radius))
        valid_masks_sql = f"slice(array({masks}), 1, {_n_variants(len(bits), radius)})"
        exploded_df = df.selectExpr(
            "fingerprint", "stem", f"explode({valid_masks_sql}) AS mask"
        )
        df = exploded_df.selectExpr("fingerprint", "stem ^ mask AS stem")
    return df.selectExpr(
        "*",
        f"{new_depth} AS depth",
        f"shiftrightunsigned(stem, {_BITS - new_depth}) AS bucket",
    )


def _n_variants(n_bits: int, radius: int) -> str:
    """Build SQL that counts a prefix's variants over the next ``n_bits`` bits, given the bits already flipped."""
    sizes = ", ".join(
        str(_hamming_ball_size(n_bits, radius - n_flipped))
        for n_flipped in range(radius + 1)
    )
    return f"array({sizes})[bit_count(stem ^ fingerprint)]"


def _find_oversized_buckets(
    prefixes_df: DataFrame, depth: int, radius: int
) -> DataFrame:
    bucket_sizes_df = aggregate(
        prefixes_df, ["bucket"], n_variants=f"sum({_n_variants(_BITS - depth, radius)})"
    )
    return materialize_as_table(
        bucket_sizes_df.where(f"n_variants > {VARIANTS_PER_BUCKET}").select("bucket")
    )


def _colliding_pairs(bucket: pa.Table, radius: int, max_distance: int) -> pa.Table:
    """Expand a bucket's variants and return the distinct fingerprint pairs that collide within ``max_distance``.

    Fingerprints that share a variant are paired only with the fingerprint closest to that variant. This preserves
    connectivity: the distance via the variant to the closest fingerprint is never greater than to any other.
    """
    # Sort so that a retried task produces the same pairs regardless of input row order.
    bucket = bucket.sort_by("fingerprint")
    fingerprints = bucket["fingerprint"].to_numpy()
    prefixes = bucket["stem"].to_numpy()
    suffix_bits = _BITS - bucket["depth"][0].as_py()
    sizes = np.array(
        [
            _hamming_ball_size(suffix_bits, radius - n_flipped)
            for n_flipped in range(radius + 1)
        ]
    )
    n_variants = sizes[_hamming_distance(prefixes, fingerprints)]
    variants = (
        np.repeat(prefixes, n_variants)
        ^ _flip_masks(range(suffix_bits), radius)[places_within(n_variants)]
    )

    sorted_variants = np.sort(variants)
    shared_variants = pa.array(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    collision_indices = np.flatnonzero(
        pc.is_in(variants, shared_variants).to_numpy(zero_copy_only=False)
    )
    variants = variants[collision_indices]
    row_indices = n_variants.cumsum().searchsorted(collision_indices, "right")

    order = np.lexsort(
        (row_indices, _hamming_distance(variants, fingerprints[row_indices]), variants)
    )
    variants = variants[order]
    row_indices = row_indices[order]
    closest_indices = row_indices[variants.searchsorted(variants)]
    pairs = np.unique(
        (closest_indices * len(prefixes) + row_indices)[closest_indices != row_indices]
    )
    a = fingerprints[pairs // len(prefixes)]
    b = fingerprints[pairs % len(prefixes)]
    is_near = _hamming_distance(a, b) <= max_distance
    return pa.table({"a": a[is_near], "b": b[is_near]})


def _hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))
