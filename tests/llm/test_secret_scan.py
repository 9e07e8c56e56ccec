"""Tests for the secret scanner. All credentials in this module are synthetic."""

import math
import random
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_rows_equal, rows_of
from tidemark.llm.secret_scan import ALLOW_LIST, find_secrets, window_entropies


def made_up(alphabet, length, seed=0):
    return "".join(random.Random(seed).choices(alphabet, k=length))


HEX = "0123456789abcdef"
UPPER = string.ascii_uppercase + string.digits
MIXED = string.ascii_letters + string.digits
# Each case is an input text and its expected spans as (kind, matched text) pairs.
CASES = [
    (
        f'😀 token = "{made_up(HEX, 40)}"',
        [("assign", f'token = "{made_up(HEX, 40)}'), ("hex", made_up(HEX, 40))],
    ),
    (
        "API_Key':aaaaaaaaaaaa and passwd=aaaaaaaaaaa",
        [("assign", "API_Key':aaaaaaaaaaaa")],
    ),
    ("token=secret= aaaaaaaaaaaaaaa, and toKen=xxxxxxxxxxxxxxxx", []),
    (f"AKIA{'X' * 14} AKIA{'X' * 13}", [("access", f"AKIA{'X' * 14}")]),
    (f"x{'0' * 16}x {'0' * 15}", [("hex", "0" * 16)]),
    (f"Bearer {made_up(MIXED, 40)}.", [("entropy_mixed", made_up(MIXED, 40))]),
    (
        f"{'z' * 300}{made_up(MIXED, 30)}",
        [("entropy_mixed", f"{'z' * 300}{made_up(MIXED, 30)}")],
    ),
    (f"code {made_up(UPPER, 22)}", [("entropy_upper", made_up(UPPER, 22))]),
    ("key 1A2B3C4D5E1A2B3C4D5E1A2B3C", [("entropy_hex", "1A2B3C4D5E1A2B3C4D5E1A2B3C")]),
    (
        "3f2b8c1e-9d4a-4e7f-b6a0-5c8d7e9f1a2b QuickBrownFoxJumpsOverLazyDog src/main/java/org/quick_2/BrownFox",
        [],
    ),
    (
        f"sha512-{made_up(MIXED, 60)} {made_up(MIXED, 30)}EXAMPLE {string.ascii_letters}",
        [],
    ),
    (
        f"{generate_text(1, 50_000)} {'z' * 300_000} secret:{'x' * 12}",
        [("assign", f"secret:{'x' * 12}")],
    ),
]


def detect_secret_spans(spark, texts, **options):
    spans_by_id = dict(
        rows_of(
            find_secrets(
                documents(spark, [(*row, "a") for row in enumerate(texts)]), **options
            )
        )
    )
    return [
        [
            (span["kind"], text[span["start"] : span["end"]])
            for span in spans_by_id[doc_id]
        ]
        for doc_id, text in enumerate(texts)
    ]


def test_detects_known_patterns_and_high_entropy_strings_but_not_benign_text(spark):
    texts, expected = zip(*CASES)
    assert detect_secret_spans(spark, texts) == list(expected)


def test_detects_random_keys_with_high_recall(spark):
    keys = [
        made_up(alphabet, 32, seed)
        for alphabet in (HEX.upper(), UPPER, MIXED + "+/")
        for seed in range(200)
    ]
    assert sum(map(bool, detect_secret_spans(spark, keys))) >= 0.98 * len(keys)


def test_allow_list_suppresses_entropy_matches_but_not_pattern_matches(spark):
    key = made_up(MIXED, 40)
    assert detect_secret_spans(
        spark, [key, f"token: {key}"], allow_list=[*ALLOW_LIST, key]
    ) == [[], [("assign", f"token: {key}")]]


@given(st.text("abcdef0", max_size=60), st.integers(1, 20))
def test_incremental_entropy_matches_per_window_calculation(text, window_size):
    window_counts = (
        Counter(text[start : start + window_size])
        for start in range(len(text) - window_size + 1)
    )
    expected = [
        sum(-n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    ]
    assert list(window_entropies(text.encode(), window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_case_rows_and_empty_input_produce_no_spans(spark, rows):
    assert_rows_equal(
        find_secrets(documents(spark, rows)), [(row[0], []) for row in rows]
    )
