"""Test source mixing against reference targets computed by iterative budget redistribution with exact fractions."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from tests.llm.corpus import (
    LARGE_SCALE_CONF,
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    uses_python_udf,
    split_words,
)
from tests.support.compare import assert_rows_equal, rows_of
from tidemark.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    plan_mix,
    cyclic_weights,
)
from tidemark.operators import joins
from tidemark.runtime import session_settings

SOURCES = ["hot"] * 8 + ["a", "a", "B", "é", "￿", "😀", None]
REGULAR_ROWS = [(i, generate_text(i, i % 40), SOURCES[i % 15]) for i in range(450)]
RECIPE = MixConfig(cyclic_weights(3, 1, 2), share=1.5, max_epochs=2)


def count_words_by_source(rows):
    word_counts = Counter()
    for _, text, source, *_ in rows:
        word_counts[source] += len(split_words(text))
    return word_counts


def compute_reference_targets(rows):
    word_counts = count_words_by_source(rows)
    weights = dict(
        zip(
            sorted(word_counts, key=lambda source: (source is None, source or "")),
            cycle([3, 1, 2]),
        )
    )
    capped_targets = {}
    while True:
        words_per_weight = (
            Fraction(3, 2) * word_counts.total() - sum(capped_targets.values())
        ) / sum(weights.values())
        over_cap = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 2 * word_counts[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * word_counts[source]
            del weights[source]


def test_plan_meets_source_budgets_with_balanced_epochs(spark):
    plan_df = plan_mix(documents(spark, REGULAR_ROWS), RECIPE)
    assert not uses_python_udf(plan_df)
    plan = sorted(rows_of(plan_df))
    targets = compute_reference_targets(REGULAR_ROWS)
    word_counts = count_words_by_source(REGULAR_ROWS)
    totals = Counter()
    for (_, text, source), (_, n_words, source_words, target, n_sampled) in zip(
        REGULAR_ROWS, plan, strict=True
    ):
        assert (n_words, source_words, target) == (
            len(split_words(text)),
            word_counts[source],
            pytest.approx(targets[source]),
        )
        epochs = targets[source] // source_words
        assert epochs * n_words <= n_sampled <= min(2, epochs + 1) * n_words
        totals[source] += n_sampled
    assert all(abs(totals[source] - targets[source]) <= 0.5 for source in targets)
    assert sum(
        n_sampled % n_words > 0 for _, n_words, _, _, n_sampled in plan if n_words
    ) <= len(targets)

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows_equal(
            plan_mix(documents(spark, REGULAR_ROWS[::-1]).repartition(5), RECIPE), plan
        )


def test_output_word_counts_match_budgets(spark):
    rows = REGULAR_ROWS + EDGE_CASE_ROWS + [(9100, " ", "only blank")]
    mixed = rows_of(mix_sources(documents(spark, rows), RECIPE))
    targets = compute_reference_targets(rows)
    sampled_counts = count_words_by_source(mixed)
    assert all(
        abs(sampled_counts[source] - targets[source]) <= 0.5 for source in targets
    )
    for doc_id, text, source, *extra_values in mixed:
        assert extra_values == CONFLICTING_COLUMNS
        assert any(
            row[::2] == (doc_id, source) and (row[1] or "").startswith(text)
            for row in rows
        )


def test_heavily_duplicated_row_respects_budget_and_spans_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 0)
    rows = REGULAR_ROWS + [(None, generate_text(1, 7), "hot")] * 900
    with session_settings(spark, LARGE_SCALE_CONF):
        docs = documents(spark, rows).repartition(6)
        mixed = rows_of(
            mix_sources(docs, RECIPE).selectExpr(
                "doc_id", "text", "source", "spark_partition_id()"
            )
        )
    sampled_counts = count_words_by_source(mixed)
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in compute_reference_targets(rows).items()
    )
    assert (
        len({partition_id for doc_id, *_, partition_id in mixed if doc_id is None}) > 1
    )


def test_excludes_sources_without_positive_weight_and_caps_epochs(spark):
    config = MixConfig(
        named_weights({"a": 1, "hot": 0.5, "B": -1}), share=10, max_epochs=3
    )
    word_counts = count_words_by_source(REGULAR_ROWS)
    mixed = rows_of(mix_sources(documents(spark, REGULAR_ROWS), config))
    assert count_words_by_source(mixed) == {
        "a": 3 * word_counts["a"],
        "hot": 3 * word_counts["hot"],
    }


def test_empty_input_returns_no_rows(spark):
    assert not rows_of(plan_mix(documents(spark, []), RECIPE))
