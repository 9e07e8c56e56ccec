"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, DFRWS 2006).

A rolling hash over an eight-byte window splits the text into chunks. A chunk ends wherever the hash falls below a
threshold, on average once per *block size* bytes. Boundaries depend only on local context, so an edit changes only
the chunks it touches. A signature encodes each chunk as two characters.

The fingerprint ``block size:signature:signature`` holds signatures for a block size derived from the text length and
for twice that size, so texts of somewhat different lengths are comparable. If a repetitive text yields too few chunks,
its fingerprint starts at a smaller block size and has one signature per doubling.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Hashable, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.documents import to_bytes, apply_row_udf

MIN_BLOCK_SIZE = 3
# The block size targets up to 64 chunks, and is adjusted if repetitive text puts the count outside the min/max range.
USUAL_PIECES, MIN_PIECES, MAX_PIECES = 64, 16, 128

_WINDOW_BYTES = 8
_BYTES_AT_ONCE = 1 << 20
# 2 ** 64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BASE64_ALPHABET = (
    string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/"
)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and :func:`fingerprint` for every row, including duplicate rows and rows with a null id.

    Empty input returns an empty DataFrame.
    """
    return docs.select("doc_id", fingerprint("text").alias("fingerprint"))


def fingerprint(text: str | Column) -> Column:
    """Fingerprint the full text in at most a few hundred characters. Null and empty texts return ``3::``."""
    return apply_row_udf(fingerprint_of, "string", to_bytes(text))


def likeness(first: str | Column, second: str | Column) -> Column:
    """Return the normalised edit similarity (0 to 1) of two fingerprints at their smallest common block size.

    The result is 1 for equal fingerprints, 0 if they have no common block size, and null if either is null.
    """
    return apply_row_udf(
        likeness_of,
        "double",
        *(F.col(col) if isinstance(col, str) else col for col in (first, second)),
    )


def fingerprint_of(text: bytes) -> str:
    initial_block_size = MIN_BLOCK_SIZE
    while initial_block_size * USUAL_PIECES < len(text):
        initial_block_size *= 2
    block_size, (ends, hashes) = initial_block_size, _find_trigger_points(
        text, initial_block_size
    )
    while len(ends) < MIN_PIECES and block_size > MIN_BLOCK_SIZE:
        block_size //= 2
        ends, hashes = _find_trigger_points(text, block_size)
    while len(ends) >= MAX_PIECES:
        block_size *= 2
        ends, hashes = _filter_trigger_points(ends, hashes, block_size)
    parts = [str(block_size), _build_signature(text, ends)]
    while len(parts) < 3 or block_size <= initial_block_size:
        block_size *= 2
        ends, hashes = _filter_trigger_points(ends, hashes, block_size)
        parts.append(_build_signature(text, ends))
    return ":".join(parts)


def likeness_of(first: str | None, second: str | None) -> float | None:
    if first is None or second is None:
        return None
    if first == second:
        return 1.0
    first_sigs = _parse_signatures(first)
    second_sigs = _parse_signatures(second)
    if not (common_sizes := first_sigs.keys() & second_sigs.keys()):
        return 0.0
    a = _split_signature(first_sigs[min(common_sizes)])
    b = _split_signature(second_sigs[min(common_sizes)])
    return 1 - edit_distance(a, b) / max(len(a), len(b)) if set(a) & set(b) else 0.0


def edit_distance(first: Sequence[Hashable], second: Sequence[Hashable]) -> int:
    """Compute the Levenshtein distance using the bit-parallel algorithm (Myers, JACM 1999)."""
    match_masks: dict[Hashable, int] = {}
    for i, item in enumerate(first):
        match_masks[item] = match_masks.get(item, 0) | 1 << i
    mask = (1 << len(first)) - 1
    vert_pos, vert_neg = mask, 0
    for item in second:
        match_or_neg = match_masks.get(item, 0) | vert_neg
        diag_zero = ((match_or_neg & vert_pos) + vert_pos) ^ vert_pos | match_or_neg
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & mask
        vert_neg = horiz_pos & diag_zero & mask
    return len(second) + vert_pos.bit_count() - vert_neg.bit_count()


def _find_trigger_points(text: bytes, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk end offsets for this block size and the rolling hash at each offset."""
    padded = bytes(_WINDOW_BYTES) + text
    # Sliding 64-bit windows over the text, as overlapping views with a one-byte stride.
    windows = np.ndarray(len(text), "<u8", padded, offset=1, strides=(1,))
    triggers = []
    for start in range(0, len(text) or 1, _BYTES_AT_ONCE):
        hashes = ~windows[start : start + _BYTES_AT_ONCE] * _MULTIPLIER
        hashes = (hashes ^ hashes >> 32) * _MULTIPLIER
        triggers.append(
            _filter_trigger_points(
                np.arange(start + 1, start + 1 + len(hashes)), hashes, block_size
            )
        )
    return (
        triggers[0]
        if len(triggers) == 1
        else _filter_trigger_points(*map(np.concatenate, zip(*triggers)), block_size)
    )


def _filter_trigger_points(
    ends: np.ndarray, hashes: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the trigger points for this block size, dropping consecutive duplicate hashes from repetitive text."""
    trigger_indices = np.flatnonzero(hashes < 2**64 // block_size)
    ends = ends[trigger_indices]
    hashes = hashes[trigger_indices]
    is_new = np.ones(len(trigger_indices), bool)
    is_new[1:] = hashes[1:] != hashes[:-1]
    return ends[is_new], hashes[is_new]


def _build_signature(text: bytes, ends: np.ndarray) -> str:
    digests = [
        zlib.crc32(text[start:end])
        for start, end in pairwise([0, *ends.tolist(), len(text)])
        if start < end
    ]
    return "".join(
        [
            _BASE64_ALPHABET[digest & 63] + _BASE64_ALPHABET[digest >> 26]
            for digest in digests
        ]
    )


def _parse_signatures(fingerprint: str) -> dict[int, str]:
    block_size, *signatures = fingerprint.split(":")
    return {
        int(block_size) << shift: signature
        for shift, signature in enumerate(signatures)
    }


def _split_signature(signature: str) -> list[int]:
    return memoryview(signature.encode()).cast("H").tolist() if signature else []
