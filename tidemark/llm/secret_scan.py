"""Detect credentials in text using known secret patterns and an entropy scan.

An entropy candidate is a long run of characters from one character class. Shannon entropy is computed incrementally
over a sliding window by updating the counts of the incoming and outgoing characters. A candidate is reported if any
window reaches the entropy threshold for its class, unless the candidate matches the allow-list.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tidemark.llm.documents import apply_row_udf, to_valid_utf8


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule that flags matches of ``pattern`` whose capture ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags runs of these ASCII ``characters`` if any sliding ``window`` reaches ``min_bits``."""

    kind: str
    characters: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=12,
        group=2,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

# Nearly every window of random characters from a class reaches that class's entropy threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_mixed", "A-Za-z0-9+/_=-", window=24, min_bits=3.85),
    CharacterClass("entropy_upper", "A-Z0-9", window=20, min_bits=3.4),
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=24, min_bits=3.0),
)

# Entropy candidates that fully match one of these patterns are not reported.
ALLOW_LIST = (
    r"[0-9]+",  # numbers
    r"[A-Z_/-]+",  # uppercase words
    r"(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+|[_/=+-][0-9]*+)++",  # words, identifiers and paths
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",  # UUIDs
    r"sha(?:1|256|384|512)-.*",  # integrity checksums
    r"(?i).*(?:example|placeholder|changeme|abcdefgh|01234567).*",  # placeholders and sequential characters
)

Span = tuple[str, int, int]


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``: ``kind``, ``start`` and exclusive ``end`` in code points.

    Spans are sorted by start offset, then by the order of ``patterns`` and ``classes``. Pattern matches are always
    reported. The entropy scan skips candidates that are fully covered by pattern matches or by reported or
    allow-listed candidates of an earlier class.

    Each row is scanned independently and in full, in linear time, including duplicates and rows with null ids. Null
    and empty texts have no spans. Empty input returns an empty DataFrame.
    """
    scanner = _Scanner(patterns, classes, allow_list)
    spans = apply_row_udf(
        scanner,
        "array<struct<kind: string, start: int, end: int>>",
        to_valid_utf8("text"),
    )
    return docs.select("doc_id", spans.alias("spans"))


def window_entropies(candidate: bytes, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of ``window`` characters."""
    # Entropy is log2(window) - sum(n * log2(n)) / window over the character counts n.
    # deltas[n] is the change in that sum when a count increases from n to n + 1.
    deltas = [(n + 1) * math.log2(n + 1) - n * math.log2(n or 1) for n in range(window)]
    counts = [0] * 256
    total = 0.0
    max_entropy = math.log2(window)
    for index, incoming in enumerate(candidate):
        if index >= window:
            outgoing = candidate[index - window]
            counts[outgoing] -= 1
            total -= deltas[counts[outgoing]]
        total += deltas[counts[incoming]]
        counts[incoming] += 1
        if index >= window - 1:
            yield max_entropy - total / window


class _Scanner:
    def __init__(
        self,
        patterns: Sequence[SecretPattern],
        classes: Sequence[CharacterClass],
        allow_list: Sequence[str],
    ):
        self.forms = [(rule, re.compile(rule.pattern)) for rule in patterns]
        self.classes = [
            (rule, _compile_run_pattern(rule.characters, rule.window))
            for rule in classes
        ]
        self.allow_list = [re.compile(pattern) for pattern in allow_list]

    def __call__(self, text: str) -> list[Span]:
        spans = [
            (rule.kind, *match.span())
            for rule, pattern in self.forms
            for match in pattern.finditer(text)
            if len(match[rule.group]) >= rule.min_length
        ]
        uncovered_mask = bytearray(b"\1") * len(text)
        for _, start, end in spans:
            uncovered_mask[start:end] = bytes(end - start)

        for rule, run_pattern in self.classes:
            for run in run_pattern.finditer(text):
                start, end = run.span()
                if uncovered_mask.find(1, start, end) < 0:
                    continue
                if not any(pattern.fullmatch(run[0]) for pattern in self.allow_list):
                    if all(
                        entropy < rule.min_bits
                        for entropy in window_entropies(run[0].encode(), rule.window)
                    ):
                        continue
                    spans.append((rule.kind, start, end))
                uncovered_mask[start:end] = bytes(end - start)
        return sorted(spans, key=lambda span: span[1])


def _compile_run_pattern(characters: str, min_length: int) -> re.Pattern:
    return re.compile(f"(?<![{characters}])[{characters}]{{{min_length},}}")
