"""Test exact deduplication against an in-memory reference that groups by full text."""

from bisect import bisect_left
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    id_sort_key,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_rows_equal, rows_of
from tidemark.llm import exact_dedup
from tidemark.llm.exact_dedup import (
    LONGEST_FIRST,
    WITHOUT_WHITE_SPACE,
    drop_exact_copies,
    find_exact_duplicates,
)
from tidemark.llm.splitters import Splitters

SHARED_PREFIX = generate_text(0, 50)
ROWS = [
    *EDGE_CASE_ROWS,
    # 40% of these rows are duplicates of one text, and the rest have it as a prefix.
    *((i, SHARED_PREFIX + " " * (i % 7), "a") for i in range(200)),
    *((i, f"{SHARED_PREFIX}\n{i % 120}", "b") for i in range(200, 500)),
]


def compute_reference_dedup(rows, preference):
    groups = defaultdict(list)
    for row in rows:
        groups["".join(split_words(row[1]))].append(row)
    for content, members in groups.items():
        members.sort(key=lambda row: (preference(row), id_sort_key(row[0])))
        for rank, row in enumerate(members):
            yield row, (
                row[0],
                members[0][0],
                len(members),
                rank == 0,
                sha256(content.encode()).hexdigest(),
            )


def test_keeps_longest_duplicate(spark):
    actual = find_exact_duplicates(documents(spark, ROWS), preference=LONGEST_FIRST)
    assert_rows_equal(
        actual,
        [
            result
            for _, result in compute_reference_dedup(
                ROWS, lambda row: -len(row[1] or "")
            )
        ],
    )


def test_dedup_keeps_full_row_with_smallest_id(spark):
    expected = [
        row for row, result in compute_reference_dedup(ROWS, lambda row: 0) if result[3]
    ]
    assert_rows_equal(
        drop_exact_copies(documents(spark, ROWS)), with_conflicting_columns(expected)
    )


def test_hash_collisions_do_not_merge_different_texts(spark, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_address", lambda suffix: f"concat('colliding', {suffix})"
    )
    assert_rows_equal(
        find_exact_duplicates(documents(spark, ROWS)),
        [result for _, result in compute_reference_dedup(ROWS, lambda row: 0)],
    )


def test_large_duplicate_group_is_sorted_across_slices(spark):
    keyed_df = exact_dedup._with_sort_keys(
        documents(spark, ROWS), WITHOUT_WHITE_SPACE, "0"
    )
    sizes = rows_of(
        exact_dedup._find_duplicate_runs(
            keyed_df, Splitters.of(keyed_df.select("address"), 8)
        )
        .groupBy("slice")
        .count()
    )
    assert max(size for _, size in sizes) < len(ROWS) / 7


@pytest.mark.parametrize("keys", [[], [4], [1, 4, 5], [0, 2, 4, 6], list(range(1, 9))])
def test_slice_index_matches_bisect_left(spark, keys):
    sliced = spark.range(-1, 10).selectExpr(
        "id", Splitters(keys, "bigint").slice_of("id")
    )
    assert_rows_equal(sliced, [(key, bisect_left(keys, key)) for key in range(-1, 10)])


def test_empty_input_returns_no_rows(spark):
    assert not rows_of(find_exact_duplicates(documents(spark, [])))


def test_heavily_duplicated_row_is_spread_across_partitions_and_kept_once(spark):
    docs = documents(spark, [(None, "the same", "a")] * 1200).repartition(24)
    results = rows_of(
        find_exact_duplicates(docs).selectExpr(
            "group_size", "kept", "spark_partition_id()"
        )
    )
    assert Counter(row[:2] for row in results) == {(1200, True): 1, (1200, False): 1199}
    assert max(Counter(partition_id for *_, partition_id in results).values()) <= 400
