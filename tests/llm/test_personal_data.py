"""Test PII detection against reference regexes and injected examples. All names and numbers are fictitious."""

import random
import re

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, uses_python_udf
from tests.support.compare import assert_rows_equal, rows_of
from tidemark.llm.personal_data import find_pii, find_candidate_spans
from tidemark.llm.weak_labels import estimate_reliabilities, fit_logistic, posteriors


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


HIGH_CONFIDENCE_PATTERNS = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    ("ip", r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    ("card", r"[0-9]([ -]?[0-9])+", is_card),
    (
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
]
FRAGMENTS = [
    *("a", ".", "@", "-", " ", "+", "(", "😀", "\n", "b.c", "x@y.z"),
    *("1.2", ".255", ".256", ".0001", "4242 4242", "4242424242424242", "+1 (555) 01"),
]
# Each case is an input text and the (kind, text) of every expected span.
PII_CASES = [
    ("Dear Maria Vogelsang, welcome.", [("name", "Maria Vogelsang")]),
    ("We met Dr. Okon Belaru there.", [("name", "Okon Belaru")]),
    ("His SSN is 219-09-9999.", [("ssn", "219-09-9999")]),
    ("Please call (212) 555-0142.", [("local_phone", "(212) 555-0142")]),
    ("Tel: +1 (212) 555-0142", [("phone", "+1 (212) 555-0142")]),
    ("She lives at 12 Quince Hill Road.", [("address", "12 Quince Hill Road")]),
    ("Amex card 3782 822463 10005", [("card", "3782 822463 10005")]),
    (
        "version 1.2.3.4 from noreply@example.com",
        [("email", "noreply@example.com"), ("ip", "1.2.3.4")],
    ),
    (
        "4242424242424242 but not 4242424242424241 or 9242424242424242",
        [("card", "4242424242424242")],
    ),
    ("Invoice 1234567890123456 of build 300.1.2.999, serial 000-12-3456", []),
    ("The General Public License of New York, Quiet Meadow and Mark Mark Mark", []),
]


def detect_pii_spans(spark, texts):
    return dict(
        rows_of(find_pii(documents(spark, [(*row, "a") for row in enumerate(texts)])))
    )


def test_high_confidence_spans_equal_validated_leftmost_matches(spark):
    rng = random.Random(0)
    texts = [
        "a@b.c_d@e.f",
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(1500)),
    ]
    spans_by_doc = detect_pii_spans(spark, texts)
    for doc_id, text in enumerate(texts):
        matches = [
            (kind, match, is_valid)
            for kind, pattern, is_valid in HIGH_CONFIDENCE_PATTERNS
            for match in re.finditer(pattern, text)
        ]
        expected = [
            (kind, *match.span())
            for kind, match, is_valid in matches
            if is_valid(match[0])
        ]
        assert [
            (span["kind"], span["start"], span["end"])
            for span in spans_by_doc[doc_id]
            if span["certain"]
        ] == expected


def test_weak_supervision_detects_injected_pii_without_false_positives(spark):
    texts = [
        f"{generate_text(doc_id, 30)}\n{text}"
        for doc_id, (text, _) in enumerate(PII_CASES * 10)
    ]
    spans_by_doc = detect_pii_spans(spark, texts)
    for doc_id, (_, expected) in enumerate(PII_CASES * 10):
        assert [
            (span["kind"], texts[doc_id][span["start"] : span["end"]])
            for span in spans_by_doc[doc_id]
        ] == expected


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "1" * 300_000,
        "a" * 300_000 + " @",
        "x@y" + ".z" * 100_000,
        "+1" + " " * 300_000,
        "é a@b.co" * 20_000,
    ]
    spans_by_doc = detect_pii_spans(spark, texts)
    assert [len(spans_by_doc[doc_id]) for doc_id in range(5)] == [0, 0, 1, 0, 20_000]
    assert [span["start"] for span in spans_by_doc[4]] == list(
        range(2, len(texts[4]), 8)
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []])
def test_edge_cases_and_empty_input_have_no_spans(spark, rows):
    actual = find_pii(documents(spark, rows))
    assert not uses_python_udf(actual) and not uses_python_udf(
        find_candidate_spans(documents(spark, rows))
    )
    assert_rows_equal(actual, [(row[0], []) for row in rows])


def test_recovers_reliabilities_and_labels_from_votes_alone():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.7, 0.6, 0.55])
    y_true = rng.choice([-1, 1], (20_000, 1))
    votes = (
        y_true
        * np.where(rng.random((20_000, 5)) < accuracies, 1, -1)
        * (rng.random((20_000, 5)) < 0.8)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated = estimate_reliabilities(patterns, counts)
    assert estimated == pytest.approx(accuracies, abs=0.02)
    weights = fit_logistic(patterns, posteriors(patterns, estimated), counts)
    assert (
        np.mean(np.sign(votes @ weights) == y_true[:, 0])
        > np.mean(np.sign(votes.sum(axis=1)) == y_true[:, 0]) + 0.05
    )
