"""Predicates for validation rules. A rule evaluates to true, false or, for missing data, null."""

from __future__ import annotations

from tidemark.functions.text import literal, full_match

Range = tuple[float, float]


def in_range(column: str, bounds: Range) -> str:
    """Check that the value is within the inclusive bounds. NaN is outside every range."""
    low, high = bounds
    return f"({column} >= {float(low)!r}D AND {column} <= {float(high)!r}D)"


def non_empty(column: str) -> str:
    """Check that the string is non-empty after trimming Unicode space separators."""
    return rf"({column} RLIKE r'\P{{Zs}}')"


def min_digits(column: str, count: int) -> str:
    """Check that the value, cast to a string, consists of ``count`` or more ASCII digits."""
    return full_match(f"CAST({column} AS STRING)", f"[0-9]{{{count},}}")


def exact_digits(column: str, count: int) -> str:
    """Check that the value, cast to a string, consists of exactly ``count`` ASCII digits."""
    return full_match(f"CAST({column} AS STRING)", f"[0-9]{{{count}}}")


def ranges_for_prefix(column: str, prefix: str, ranges: dict[str, Range]) -> str:
    """Check ``ranges`` for rows whose ``column`` starts with ``prefix``. Never null: only known violations fail."""
    out_of_range = " OR ".join(
        f"NOT {in_range(name, bounds)}" for name, bounds in ranges.items()
    )
    return (
        f"((startswith({column}, {literal(prefix)}) AND ({out_of_range})) IS NOT TRUE)"
    )
