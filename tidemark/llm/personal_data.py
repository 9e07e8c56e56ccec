"""Detect personally identifiable information (PII) with weak supervision, using only DataFrame operations.

High-recall patterns extract candidate spans, and regex, gazetteer and context labeling functions vote on each one.
Spark counts the vote patterns across all documents. From these counts, expectation-maximisation estimates each labeling
function's accuracy, and the posteriors train the logistic classifier that scores each span. No hand-labelled spans
are needed.

Each document's candidates are stored in an array column, so no text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tidemark.functions.text import literal, full_match
from tidemark.llm.documents import to_valid_utf8
from tidemark.llm.personal_kinds import (
    NEGATIVE_CUES,
    PII_TYPES,
    PiiType,
    any_word_pattern,
)
from tidemark.llm.weak_labels import estimate_reliabilities, fit_logistic, posteriors
from tidemark.operators.rollup import aggregate
from tidemark.runtime import collect_bounded, materialize

# Known minimum accuracy of each labeling function. Weak functions that inspect the same digits are correlated, so
# agreement alone would rank them above a checksum.
LABELING_FUNCTIONS = {
    "usual_form": 0.5,
    "check": 0.99,
    "listed": 0.5,
    "impersonal": 0.5,
    "cue": 0.5,
    "counter_cue": 0.5,
}

# Context window on each side of a candidate, truncated at the nearest candidate of the same type.
_CONTEXT_CHARS = 32
# Classifier features in addition to the votes and the PII type.
_SPAN_FEATURES = (
    "hit.before RLIKE '(?:^|[.!?\\n]) *$'",
    "hit.before RLIKE '[:=] *$'",
    "hit.after RLIKE '^[A-Za-z0-9_/]'",
    "length(hit.value) > 24",
)


@dataclass(frozen=True)
class SpanClassifier:
    """Estimated labeling function accuracies, and logistic weights for each vote, span feature and PII type."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls, candidates_df: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES
    ) -> SpanClassifier:
        """Fit the classifier on the votes for all candidates from :func:`find_candidate_spans`."""
        features_df = candidates_df.selectExpr(
            "explode(candidates.features) AS features"
        )
        max_patterns = (
            3 ** len(LABELING_FUNCTIONS) * 2 ** len(_SPAN_FEATURES) * len(pii_types)
        )
        rows = sorted(
            collect_bounded(
                aggregate(features_df, ["features"], n="count(*)"),
                max_patterns,
                "patterns of votes",
            )
        )
        n_features = len(LABELING_FUNCTIONS) + len(_SPAN_FEATURES) + len(pii_types)
        features = np.array([row.features for row in rows], float).reshape(
            -1, n_features
        )
        votes = features[:, : len(LABELING_FUNCTIONS)]
        counts = np.array([row.n for row in rows], float)
        accuracies = estimate_reliabilities(
            votes, counts, np.array(list(LABELING_FUNCTIONS.values()))
        )
        weights = fit_logistic(features, posteriors(votes, accuracies), counts)
        return cls(
            dict(zip(LABELING_FUNCTIONS, accuracies.tolist())), tuple(weights.tolist())
        )

    def probability(self, features: str) -> str:
        """Build a SQL expression for the probability that a candidate with this feature array is PII."""
        log_odds = " + ".join(
            f"double({weight}) * {features}[{i}]"
            for i, weight in enumerate(self.weights)
        )
        return f"1 / (1 + exp(-({log_odds})))"


def find_pii(
    docs: DataFrame,
    pii_types: Sequence[PiiType] = PII_TYPES,
    min_probability: float = 0.7,
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, in ``pii_types`` order and then by start offset.

    A span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and the classifier's ``probability``. It is
    ``certain`` if it passes the check of a type with ``check_decides`` set. These spans are always reported; all others
    must reach ``min_probability``. Spans of different types may overlap.

    Texts are scanned in full regardless of length. Null and empty texts have no spans. Duplicate rows each contribute
    votes and are each returned, and null ids are preserved. Empty input returns an empty DataFrame.
    """
    candidates_df = materialize(find_candidate_spans(docs, pii_types))
    probability = SpanClassifier.fit(candidates_df, pii_types).probability("c.features")
    scored_spans = f"transform(candidates, c -> struct(c.kind, c.start, c.end, {probability} AS probability, c.certain))"
    is_reported = f"s.certain OR s.probability >= {min_probability}"
    return candidates_df.selectExpr(
        "doc_id", f"filter({scored_spans}, s -> {is_reported}) AS spans"
    )


def find_candidate_spans(
    docs: DataFrame, pii_types: Sequence[PiiType] = PII_TYPES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``candidates``, whose ``features`` start with ``LABELING_FUNCTIONS`` votes."""
    hints = list(dict.fromkeys(pii_type.hint for pii_type in pii_types))
    texts_df = docs.select("doc_id", to_valid_utf8("text").alias("text")).selectExpr(
        "*",
        *(f"text RLIKE {literal(hint)} AS hint_{i}" for i, hint in enumerate(hints)),
    )

    def build_candidates_expr(pii_type: PiiType) -> str:
        matches = _regex_matches_expr(
            pii_type.pattern, f"hint_{hints.index(pii_type.hint)}"
        )
        features = [
            *_vote_exprs(pii_type),
            *(f"int({feature})" for feature in _SPAN_FEATURES),
            *(str(int(pii_type is other)) for other in pii_types),
        ]
        is_certain = (
            f"coalesce({pii_type.check}, false)" if pii_type.check_decides else "false"
        )
        return f"""transform(filter({matches}, hit -> hit.end - hit.start >= {pii_type.min_length}), hit -> struct(
            {literal(pii_type.name)} AS kind, hit.start, hit.end, {is_certain} AS certain,
            array({", ".join(features)}) AS features
        ))"""

    return texts_df.selectExpr(
        "doc_id",
        f"concat({', '.join(map(build_candidates_expr, pii_types))}) AS candidates",
    )


def _vote_exprs(pii_type: PiiType) -> list[str]:
    def build_cue_expr(cues: str) -> str:
        """Build a SQL predicate for a cue word preceding the candidate, with at most two words in between."""
        pattern = rf"(?iu){any_word_pattern(cues)}(?:[ :]++\p{{L}}++){{0,2}}[ .:#=]*+$"
        return f"hit.before RLIKE {literal(pattern)}" if cues else "false"

    votes = {
        "usual_form": f"int({full_match('hit.value', pii_type.usual)})",
        "check": f"coalesce(2 * int({pii_type.check}) - 1, 0)",
        "listed": f"int(hit.value RLIKE {literal(pii_type.listed)})",
        "impersonal": f"-int(hit.value RLIKE {literal(pii_type.impersonal)})",
        "cue": f"int({build_cue_expr(pii_type.cues)})",
        "counter_cue": f"-int({build_cue_expr(NEGATIVE_CUES)})",
    }
    return [votes[name] for name in LABELING_FUNCTIONS]


def _regex_matches_expr(pattern: str, prefilter: str) -> str:
    """Build a SQL expression for the regex matches in ``text``, with their offsets and context.

    Spark does not return the match offsets, so they are computed from the lengths of the matches and the gaps.
    """
    end_offsets = _prefix_sums_expr(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))", "size(found)"
    )
    match_structs = f"""transform(found, (value, i) -> struct(
        value AS value, ends[i] - length(value) AS start, ends[i] AS end,
        right(gaps[i], {_CONTEXT_CHARS}) AS before, left(gaps[i + 1], {_CONTEXT_CHARS}) AS after
    ))"""
    spans = _let(
        "gaps",
        f"split(text, {literal(pattern)})",
        _let("ends", end_offsets, match_structs),
    )
    matches = (
        f"IF({prefilter}, regexp_extract_all(text, {literal(pattern)}, 0), array())"
    )
    return _let("found", matches, f"IF(size(found) = 0, array(), {spans})")


def _prefix_sums_expr(array_expr: str, size_expr: str) -> str:
    """Build SQL for an array's prefix sums using a doubling scan. Appending them one by one would be quadratic."""
    strides = (
        f"transform(sequence(0, int(log2({size_expr}))), power -> shiftleft(1, power))"
    )
    scan_step = (
        "transform(sums, (total, i) -> total + IF(i < reach, 0, sums[i - reach]))"
    )
    return f"aggregate({strides}, CAST({array_expr} AS array<int>), (sums, reach) -> {scan_step})"


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so that it is evaluated once.

    Spark may otherwise re-evaluate a column referenced in a lambda for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
