"""Track JSON nesting depth across byte blocks to find where a large document can be split."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.kernels.edges import run_starts

BLOCK_TYPE = "path string, split bigint, row bigint, file_bytes bigint, block binary"
SUMMARY_TYPE = "n_bytes int, n_quotes int, deepens array<bigint>"
SLICES_TYPE = "array<struct<start: int, length: int, ends: string>>"


def gather_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive rows of each split into blocks of about ``block_bytes`` bytes."""
    for batch in batches:
        chunks = batch["block"]
        path_ids = batch["path"].dictionary_encode().indices.to_numpy()
        block_ids = pc.binary_length(chunks).to_numpy().cumsum() // block_bytes
        starts = np.flatnonzero(
            run_starts(path_ids, batch["split"].to_numpy(), block_ids)
        )
        grouped = pa.ListArray.from_arrays(
            np.append(starts, len(batch)).astype(np.int32), chunks
        )
        yield batch.drop_columns("block").take(starts).append_column(
            "block", pc.binary_join(grouped, b"")
        )


def summarise(blocks: pa.Array) -> pa.Array:
    """Return each block's size, quote count and net change in nesting depth.

    ``deepens`` holds the change for both cases: the block starts outside a string, or inside one.
    """
    summaries = []
    for block in blocks:
        _, chars, depth_deltas, is_quoted = _scan_structural_chars(block)
        net_deltas = [depth_deltas[~is_quoted].sum(), depth_deltas[is_quoted].sum()]
        summaries.append(
            (block.as_buffer().size, np.count_nonzero(chars == ord('"')), net_deltas)
        )
    fields = {
        "n_bytes": pa.int32(),
        "n_quotes": pa.int32(),
        "deepens": pa.list_(pa.int64()),
    }
    return pa.array(summaries, pa.struct(fields))


def find_cuts(blocks: pa.Array, starts_quoted: pa.Array, depths: pa.Array) -> pa.Array:
    """Split each block at the brackets of the root's child arrays and objects, and at the last comma at that depth.

    A slice excludes its delimiter, which is stored in ``ends``. That is empty if the slice continues in the next block.
    """
    slices = []
    for block, starts_in_string, start_depth in zip(
        blocks, starts_quoted.to_pylist(), depths.to_pylist()
    ):
        offsets, chars, depth_deltas, is_quoted = _scan_structural_chars(block)
        outside_string = is_quoted == starts_in_string
        inner_depth = (
            start_depth + np.cumsum(depth_deltas * outside_string) + (depth_deltas < 0)
        )
        at_split_depth = outside_string & (inner_depth == 2)
        split_idx = np.union1d(
            np.flatnonzero(at_split_depth & (depth_deltas != 0)),
            np.flatnonzero(at_split_depth & (chars == ord(",")))[-1:],
        )
        starts = np.append(0, offsets[split_idx] + 1)
        stops = np.append(offsets[split_idx], block.as_buffer().size)
        slices.append(
            list(zip(starts, stops - starts, [*map(chr, chars[split_idx]), ""]))
        )
    return pa.array(
        slices,
        pa.list_(
            pa.struct({"start": pa.int32(), "length": pa.int32(), "ends": pa.string()})
        ),
    )


def _scan_structural_chars(block: pa.Scalar) -> tuple[np.ndarray, ...]:
    """Return the offset, byte, depth change and running quote parity of each unescaped quote, comma and bracket."""
    data = np.frombuffer(
        block.as_py().replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    offsets = np.flatnonzero(np.isin(data, list(b'",[]{}')))
    chars = data[offsets]
    depth_deltas = np.isin(chars, list(b"[{")).astype(int) - np.isin(chars, list(b"]}"))
    return offsets, chars, depth_deltas, np.cumsum(chars == ord('"')) % 2 == 1
