"""Test stupid-backoff scores against a reference implementation that counts full n-grams."""

import math
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    split_lowercase_words,
    generate_text,
)
from tests.support.compare import assert_rows_equal
from tidemark.llm import backoff
from tidemark.llm.backoff import score_documents

ROWS = [
    *EDGE_CASE_ROWS,
    *(
        (
            i,
            f"{generate_text(i % 7, 9)} OF THE {generate_text(i, i)} of the of the",
            "a",
        )
        for i in range(80)
    ),
]


def count_ngrams(text, order):
    words = split_lowercase_words(text)
    ends = range(1, len(words) + 1)
    return Counter(
        tuple(words[end - n : end]) for end in ends for n in range(min(order, end) + 1)
    )


def compute_reference_scores(rows, corpus, order, leave_one_out):
    corpus_counts = Counter()
    for _, text, _ in corpus:
        corpus_counts.update(count_ngrams(text, order))
    for doc_id, text, _ in rows:
        words = split_lowercase_words(text)
        doc_counts = count_ngrams(text if leave_one_out else "", order)
        log_score, n_unknown, n_backed_off = 0.0, 0, 0
        for end in range(1, len(words) + 1):
            ngram = tuple(words[max(0, end - order) : end])
            factor = 1.0
            while ngram and corpus_counts[ngram] == doc_counts[ngram]:
                ngram, factor = ngram[1:], 0.4 * factor
            context_count = corpus_counts[ngram[:-1]] - doc_counts[ngram[:-1]]
            log_score += math.log10(
                factor
                * (
                    (corpus_counts[ngram] - doc_counts[ngram]) / context_count
                    if ngram
                    else 1 / (1 + context_count)
                )
            )
            n_unknown = n_unknown + (not ngram)
            n_backed_off = n_backed_off + (factor < 1)
        yield doc_id, len(words), n_unknown, n_backed_off, log_score, (
            10 ** (-log_score / len(words)) if words else None
        )


def test_leave_one_out_scores_match_reference(spark):
    assert_rows_equal(
        score_documents(documents(spark, ROWS)),
        compute_reference_scores(ROWS, ROWS, 3, True),
        tolerance=1e-6,
    )


def test_separate_corpus_and_custom_order_with_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 10_000)
    scores = score_documents(
        documents(spark, ROWS[:40]), documents(spark, ROWS[30:]), order=5
    )
    assert_rows_equal(
        scores, compute_reference_scores(ROWS[:40], ROWS[30:], 5, False), tolerance=1e-6
    )


@pytest.mark.parametrize("by_themselves", [True, False])
def test_heavily_duplicated_rows_are_counted_without_oversized_blocks(
    spark, monkeypatch, by_themselves
):
    original_tallies = backoff._tallies

    def size_limited_tallies(block, *args):
        if block.nbytes > 20_000:
            raise MemoryError(f"A block has {block.nbytes} bytes.")
        return original_tallies(block, *args)

    monkeypatch.setattr(backoff, "_tallies", size_limited_tallies)
    monkeypatch.setattr(backoff, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(backoff, "_REPEATS_AT_ONCE", 100)
    rows = (
        ROWS[len(EDGE_CASE_ROWS) :]
        + [(7, f"of the {generate_text(500, 30)}", "a")] * 750
        + [(None, None, None)] * 2000
    )
    corpus = rows if by_themselves else rows[40:500]
    scores = score_documents(
        documents(spark, rows), None if by_themselves else documents(spark, corpus)
    )
    assert_rows_equal(
        scores, compute_reference_scores(rows, corpus, 3, by_themselves), tolerance=1e-6
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "all alone all alone", "a"), (2, None, "a")]]
)
def test_handles_empty_leave_one_out_corpus(spark, rows):
    assert_rows_equal(
        score_documents(documents(spark, rows)),
        compute_reference_scores(rows, rows, 3, True),
    )
