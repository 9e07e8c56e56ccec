"""String normalization, pattern matching and SQL quoting."""

from __future__ import annotations

import unicodedata

# The Unicode space separators (category Zs); U+3000 is the last one. Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c) == "Zs"
)

# Greek letters with an iota subscript: their uppercase form is two characters, but their titlecase form is one.
_IOTA_SUBSCRIPT_LETTERS = "".join(
    c
    for c in map(chr, range(0x1F80, 0x2000))
    if len(c.upper()) > 1 and len(c.title()) == 1
)


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire string matches. Unlike ``$``, this does not allow a trailing newline."""
    anchored_pattern = literal(rf"\A(?:{pattern})\z")
    return f"({text} RLIKE {anchored_pattern})"


def normalized(text: str) -> str:
    """Apply :func:`upper_case` and trim leading and trailing Unicode space separators."""
    return f"IF({_is_ascii(text)}, upper(trim({text})), btrim({upper_case(text)}, '{SPACE_SEPARATORS}'))"


def upper_case(text: str) -> str:
    """Convert to uppercase, preserving length: ß becomes ẞ, and ligatures are not expanded.

    The built-in ``upper`` expands such characters. The per-character fallback runs only on the rare affected strings.
    """
    sharp_s_replaced = f"replace({text}, 'ß', 'ẞ')"
    iota_capitals = "".join(char.title() for char in _IOTA_SUBSCRIPT_LETTERS)
    upper_char = f"IF(length(upper(c)) = 1, upper(c), translate(c, '{_IOTA_SUBSCRIPT_LETTERS}', '{iota_capitals}'))"
    return f"""CASE
        WHEN {_is_ascii(text)} THEN upper({text})
        WHEN length(upper({sharp_s_replaced})) = length({text}) THEN upper({sharp_s_replaced})
        ELSE array_join(transform(split({sharp_s_replaced}, ''), c -> {upper_char}), '') END"""


def sanitize_name_expr(name: str) -> str:
    """Lowercase a column name stored as a value and replace its spaces with underscores."""
    return f"replace(lower({name}), ' ', '_')"


def _is_ascii(text: str) -> str:
    return f"octet_length({text}) = length({text})"
