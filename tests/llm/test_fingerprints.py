"""Test piecewise fingerprints against a byte-by-byte rolling hash, and their similarity after text edits."""

import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_rows_equal, create_df, rows_of
from tidemark.llm import fingerprints
from tidemark.llm.fingerprints import (
    edit_distance,
    fingerprint_documents,
    fingerprint_of,
    likeness,
    likeness_of,
)


def compute_reference_signature(data, block_size):
    multiplier = int(fingerprints._MULTIPLIER)
    alphabet = fingerprints._BASE64_ALPHABET
    window = 0
    last_trigger = None
    chunks = [bytearray()]
    for byte in data:
        chunks[-1].append(byte)
        window = window >> 8 | byte << 56
        mixed = ~window * multiplier % 2**64
        rolling_hash = (mixed ^ mixed >> 32) * multiplier % 2**64
        if rolling_hash < 2**64 // block_size and rolling_hash != last_trigger:
            last_trigger = rolling_hash
            chunks.append(bytearray())
    return "".join(
        alphabet[digest & 63] + alphabet[digest >> 26]
        for digest in map(zlib.crc32, filter(None, chunks))
    )


def fingerprint_similarity(left, right):
    return likeness_of(fingerprint_of(left.encode()), fingerprint_of(right.encode()))


def test_signatures_match_reference_rolling_hash(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "_BYTES_AT_ONCE", 1000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "ab" * 5000, "a"),
        (2, generate_text(2, 12) * 500, "a"),
    ]
    expected = []
    for doc_id, text, _ in rows:
        data = (text or "").encode()
        block_size, *signatures = fingerprint_of(data).split(":")
        expected_signatures = [
            compute_reference_signature(data, int(block_size) << shift)
            for shift in range(max(2, len(signatures)))
        ]
        expected.append((doc_id, ":".join([block_size, *expected_signatures])))
    assert_rows_equal(fingerprint_documents(documents(spark, rows)), expected)
    assert (9001, "3::") in expected and max(
        len(fingerprint) for _, fingerprint in expected
    ) < 530


@given(st.text("abc", max_size=80), st.text("abc", max_size=80))
def test_edit_distance_matches_reference_levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert edit_distance(left, right) == row[-1]


@pytest.mark.parametrize("n_words", [60, 700, 30_000])
def test_similarity_tracks_fraction_of_unchanged_text(n_words):
    text = generate_text(1, n_words)
    other = generate_text(2, n_words)
    middle = len(text) // 2
    assert fingerprint_similarity(text, text) == 1
    assert 0.8 < fingerprint_similarity(text, text + " end") < 1
    assert (
        0.8
        < fingerprint_similarity(text, f"{text[:middle]} inserted {text[middle:]}")
        < 1
    )
    assert 0.25 < fingerprint_similarity(text, text[:middle] + other[middle:]) < 0.75
    assert 0.25 < fingerprint_similarity(text, text[: middle + 1]) < 0.75
    assert fingerprint_similarity(text, other) < 0.15


def test_repetitive_text_is_comparable_with_varied_text_of_same_length():
    repetitive_text = " ".join(
        word for word in generate_text(1, 40).split() for _ in range(30)
    )
    assert fingerprint_of(repetitive_text.encode()).count(":") > 2
    assert (
        fingerprint_similarity(
            repetitive_text, repetitive_text[:-2000] + generate_text(2, 500)[:2000]
        )
        > 0.1
    )


def test_similarity_of_empty_incompatible_and_null_fingerprints(spark):
    cases = [
        ("3::", "3::", 1.0),
        ("3::", "3:AA:AA", 0.0),
        ("3:AA:AA", "12:AA:AA", 0.0),
        ("3::", None, None),
    ]
    cases.append(("3:AABBCC:DDCC", "6:DDEE:FF", 0.5))
    pairs = create_df(spark, cases, "a string, b string")
    assert_rows_equal(pairs.select("a", "b", likeness("a", "b")), cases)


def test_empty_input_returns_no_rows(spark):
    assert not rows_of(fingerprint_documents(documents(spark, [])))
