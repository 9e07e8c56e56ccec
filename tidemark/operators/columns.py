"""Normalize column names, text values and numeric types."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import DataFrame

from tidemark.functions.text import identifier, literal, normalized

_INT32_RANGE = f"{-(2**31)} AND {2**31 - 1}"


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Like ``withColumns`` for SQL expressions: replace existing columns in position and append new ones."""
    columns = {name: identifier(name) for name in df.columns}
    columns.update(
        (name, f"{expr} AS {identifier(name)}") for name, expr in expressions.items()
    )
    return df.selectExpr(*columns.values())


def unique_column_name(name: str, existing_names: Iterable[str]) -> str:
    """Return the first of ``name``, ``name_1``, ``name_2``, ... not in ``existing_names`` (case-insensitive)."""
    lowercase_names = {existing.lower() for existing in existing_names}
    candidates = chain([name], (f"{name}_{suffix}" for suffix in count(1)))
    return next(
        candidate
        for candidate in candidates
        if candidate.lower() not in lowercase_names
    )


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace spaces with underscores. Raise ``ValueError`` if the new names collide."""
    names = [name.lower().replace(" ", "_") for name in df.columns]
    duplicates = sorted({name for name in names if names.count(name) > 1})
    if duplicates:
        raise ValueError(f"Several columns would be named {', '.join(duplicates)}.")
    return df.toDF(*names)


def normalize_text(df: DataFrame, *columns: str) -> DataFrame:
    """Uppercase the columns' values and trim surrounding spaces. Inner spaces, tabs and nulls are preserved."""
    return with_columns(df, **{name: normalized(identifier(name)) for name in columns})


def narrow_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Cast the columns to 32-bit integers for GIS compatibility. Overflow raises an error regardless of ANSI mode."""

    def build_checked_cast(name: str) -> str:
        error_message = literal(f"{name} does not fit 32 bits")
        column = identifier(name)
        return f"CAST(IF({column} NOT BETWEEN {_INT32_RANGE}, raise_error({error_message}), {column}) AS INT)"

    return with_columns(df, **{name: build_checked_cast(name) for name in columns})
