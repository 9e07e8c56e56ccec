"""Normalize free-text addresses into a join key that matches across spelling variants."""

from __future__ import annotations

from tidemark.functions.text import upper_case

# Street suffix abbreviations and their full forms.
STREET_SUFFIXES = {
    "ST": "STREET",
    "AVE": "AVENUE",
    "RD": "ROAD",
    "PL": "PLACE",
    "LN": "LANE",
    "BLVD": "BOULEVARD",
}


def tokenize_address(address: str) -> str:
    """Split an address into uppercase tokens, dropping periods and any unit or notes after the first comma."""
    street_address = f"replace(substring_index({address}, ',', 1), '.', '')"
    return rf"array_remove(split({upper_case(street_address)}, r'\p{{IsWhite_Space}}+'), '')"


def address_key(tokens: str) -> str:
    """Join tokens with single spaces, expanding a trailing suffix abbreviation. Null if there are no tokens."""
    last_token = f"try_element_at({tokens}, -1)"
    suffix_cases = " ".join(
        f"WHEN '{abbr}' THEN '{full}'" for abbr, full in STREET_SUFFIXES.items()
    )
    return f"""CASE WHEN size({tokens}) > 0 THEN
        concat_ws(' ', slice({tokens}, 1, size({tokens}) - 1), CASE {last_token} {suffix_cases} ELSE {last_token} END) END"""


def house_number(key: str) -> str:
    """Return the first token of the address key if it starts with a digit, otherwise null."""
    return (
        f"CASE WHEN {_starts_with_digit(key)} THEN substring_index({key}, ' ', 1) END"
    )


def street(key: str) -> str:
    """Return the address key without its house number, or null if nothing remains."""
    return f"""CASE WHEN NOT {_starts_with_digit(key)} THEN {key}
        WHEN instr({key}, ' ') > 0 THEN substring({key}, instr({key}, ' ') + 1) END"""


def _starts_with_digit(key: str) -> str:
    return f"(substring({key}, 1, 1) BETWEEN '0' AND '9')"
