"""Test SimHash fingerprints and connected components against brute-force reference implementations."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    id_sort_key,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, create_df, rows_of
from tidemark.kernels.graphs import roots
from tidemark.llm import simhash
from tidemark.llm.simhash import (
    drop_near_copies,
    find_near_duplicates,
    link_fingerprints,
)

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            doc_id,
            f"{generate_text(doc_id % 3, 500)} {generate_text(doc_id, doc_id % 11)}",
            "a",
        )
        for doc_id in range(90)
    ),
    *((doc_id, generate_text(doc_id, 50), "b") for doc_id in range(90, 130)),
    (
        130,
        generate_text(90, 50)
        .title()
        .replace("Ü", "ü")
        .replace("É", "é")
        .replace("Ñ", "ñ"),
        "b",
    ),
]


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def fingerprint(text, shingle_words=4):
    words = split_lowercase_words(text)
    starts = range(max(1, len(words) - shingle_words + 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[start : start + shingle_words]).encode(), 42)
        for start in starts
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_brute_force(fingerprints, max_distance):
    return reference_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


@pytest.fixture(scope="module")
def firsts():
    """Return (row, fingerprint, representative) tuples. A component's representative is its first row by ID."""
    hashed_rows = [
        (row, fingerprint(row[1]))
        for row in sorted(ROWS, key=lambda row: id_sort_key(row[0]))
    ]
    components = cluster_brute_force({fp for _, fp in hashed_rows}, 4)
    return [
        (
            row,
            fp,
            next(
                other for other, other_fp in hashed_rows if other_fp in components[fp]
            ),
        )
        for row, fp in hashed_rows
    ]


def test_components_match_brute_force(spark, firsts):
    assert len({representative for *_, representative in firsts}) + 10 < len(
        {fp for _, fp, _ in firsts}
    )
    assert_rows_equal(
        find_near_duplicates(documents(spark, ROWS)),
        [(row[0], fp, representative[0]) for row, fp, representative in firsts],
    )


def test_deduplication_keeps_one_full_row_per_component(spark, firsts):
    assert_rows_equal(
        drop_near_copies(documents(spark, ROWS)),
        with_conflicting_columns({representative for *_, representative in firsts}),
    )


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(0, 50), (3, 2_000_000), (4, 150_000)]
)
def test_preserves_connectivity_at_max_distance_and_in_skewed_buckets(
    spark, monkeypatch, max_distance, bucket_size
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    random_values = [rng.getrandbits(64) for _ in range(150)]
    dense_cluster = [flip_random_bits(centre, rng.randint(1, 5)) for _ in range(250)]
    boundary_values = [
        flip_random_bits(value, max_distance + i % 2)
        for i, value in enumerate(random_values)
    ]
    fingerprints = {
        to_signed_int64(value)
        for value in [
            0,
            15 << 60,
            15,
            2**64 - 1,
            *dense_cluster,
            *random_values,
            *boundary_values,
        ]
    }

    original_places_within = simhash.places_within

    def places_within_with_size_check(n_variants):
        if n_variants.sum() > bucket_size:
            raise MemoryError("A bucket is too large.")
        return original_places_within(n_variants)

    monkeypatch.setattr(simhash, "VARIANTS_PER_BUCKET", bucket_size)
    monkeypatch.setattr(simhash, "places_within", places_within_with_size_check)
    edges = rows_of(
        link_fingerprints(
            create_df(spark, zip(fingerprints), "fingerprint bigint"), max_distance
        )
    )
    assert reference_components(fingerprints, edges) == cluster_brute_force(
        fingerprints, max_distance
    )


def test_bucket_components_are_independent_of_input_order():
    def find_roots(fingerprints):
        bucket = pa.table(
            {
                "fingerprint": fingerprints,
                "stem": fingerprints,
                "depth": [40] * len(fingerprints),
            }
        )
        return roots(simhash._colliding_pairs(bucket, 2, 4))

    fingerprints = random.Random(0).sample(range(1 << 20), 200)
    assert len(find_roots(fingerprints)) > 100 and find_roots(
        fingerprints
    ) == find_roots(fingerprints[::-1])


def test_empty_input_returns_no_rows(spark):
    assert not rows_of(find_near_duplicates(documents(spark, [])))
