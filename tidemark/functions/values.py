"""Strict parsing and casting of strings and JSON values. Invalid input becomes null."""

from __future__ import annotations

from collections.abc import Iterable

from tidemark.functions.text import full_match

# Boolean strings used by upstream sources, matched case-insensitively.
TRUE_STRINGS = ("true", "t", "yes", "y", "1")
FALSE_STRINGS = ("false", "f", "no", "n", "0")

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]++"

# JSON value kinds and patterns for the types Spark infers for them. Integers beyond 64 bits are decimals.
JSON_KINDS = {
    "null": "VOID",
    "boolean": "BOOLEAN",
    "string": "STRING",
    "integer": r"BIGINT|DECIMAL\((?:19|[23][0-9]),0\)",
    "number": "BIGINT|DECIMAL.*|DOUBLE",
}


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN, which Spark sorts above infinity."""
    return f"(abs({number}) < double('infinity'))"


def row_hash(columns: Iterable[str], seed: int = 0) -> str:
    """Return a null-safe 64-bit hash of the columns.

    Nulls hash equally, as do NaNs. Null flags are included because ``xxhash64`` skips nulls, losing their position.
    """
    return f"xxhash64({seed}, {', '.join(f'{column} IS NULL, {column}' for column in columns)})"


def parse_text(text: str, data_type: str, allow_nan: bool = False) -> str:
    """Parse a string as a SQL type.

    Unlike a cast, this rejects surrounding whitespace, ``inf`` and ``1f``, and accepts ``nan`` only with ``allow_nan``.
    """
    if data_type == "string":
        return text
    if data_type == "boolean":
        return f"CASE WHEN lower({text}) IN {TRUE_STRINGS} THEN true WHEN lower({text}) IN {FALSE_STRINGS} THEN false END"
    cast_expr = f"try_cast({text} AS {data_type})"
    if data_type in ("float", "double"):
        return f"CASE WHEN {full_match(text, DECIMAL_PATTERN + '|(?i:nan)' * allow_nan)} THEN {cast_expr} END"
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        return f"CASE WHEN {full_match(text, INTEGER_PATTERN)} THEN {cast_expr} END"
    return cast_expr


def parse_json_object(text: str, fields_ddl: str) -> str:
    """Parse a JSON object into a struct of ``fields_ddl``. Null unless the entire string is one well-formed object.

    ``from_json`` stops after the first value. Wrapping the input in an array with a trailing sentinel forces it to
    read to the end.
    """
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    with_sentinel = f"""concat('[', {text}, ',{{"_end":true}}]')"""
    parsed_array = f"from_json({with_sentinel}, 'array<struct<{fields_ddl}, _end: boolean>>', {strict_options})"
    return f"transform(array({parsed_array}), items -> IF(size(items) = 2 AND get(items, 1)._end, get(items, 0), NULL))[0]"


def json_type(variant: str) -> str:
    """Return the top-level Spark type name of a JSON variant, without field or element types."""
    return f"substring_index(schema_of_variant({variant}), '<', 1)"


def is_json_kind(type_name: str, *kinds: str) -> str:
    """Check whether a :func:`json_type` result matches any of the given ``JSON_KINDS``."""
    return full_match(type_name, "|".join(JSON_KINDS[kind] for kind in kinds))


def cast_json_value(variant: str, data_type: str, *kinds: str) -> str:
    """Cast a JSON variant to ``data_type`` if it matches one of ``kinds``, otherwise return null."""
    return f"IF({is_json_kind(json_type(variant), *kinds)}, try_cast({variant} AS {data_type}), NULL)"
