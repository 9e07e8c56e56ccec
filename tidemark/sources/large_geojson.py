"""Split a FeatureCollection that is too large for one task into small pages for the shared page parser.

Each block of the file is summarized by its quotes and brackets. An ordered scan of those summaries gives each block's
initial nesting depth, which locates the split points between features. Every byte belongs to a page or to the *frame*,
the part of the document outside its nested arrays and objects. The file is well-formed if and only if all of these are.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tidemark.functions.text import full_match
from tidemark.kernels.nesting import (
    BLOCK_TYPE,
    SLICES_TYPE,
    SUMMARY_TYPE,
    find_cuts,
    gather_blocks,
    summarise,
)
from tidemark.operators.columns import with_columns
from tidemark.operators.joins import lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.operators.sequences import Sequences, previous, sum_after, sum_before
from tidemark.runtime import materialize, materialize_as_table, with_arrow_udf_column
from tidemark.sources.landing import file_id, read_lines

BLOCK_BYTES = 512 << 10

_BLOCK_KEY_COLUMNS = ["path", "split", "row"]
_ORDERED_TEXT_EXPR = (
    "array_join(sort_array(collect_list(struct(split, row, start, text))).text, '')"
)


def split_collections(
    files: DataFrame, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return one row per page, with ``file_id``, ``path``, ``features`` and the offset ``features_before``.

    ``files`` lists the input files by ``path``. ``parse`` adds a ``features`` column parsed from a page's ``text``.
    A file that is not a well-formed collection produces a single row with null ``features``.
    """
    blocks = _read_blocks(files)
    segments = blocks.join(_split_into_segments(blocks), _BLOCK_KEY_COLUMNS).selectExpr(
        "* EXCEPT (block)", "string(substring(block, start + 1, length)) AS text"
    )

    # Replace each array's contents with its container id, so parsing the frame identifies the features array.
    frame_expr = "concat(IF(opener IS NULL, text, ''), replace(ends, ','), IF(ends = '[', string(container + 1), ''))"
    frame_segments = with_columns(
        segments.where("opener IS NULL OR ends IN (']', '}')"), text=frame_expr
    )
    frames = parse(aggregate(frame_segments, ["path"], text=_ORDERED_TEXT_EXPR))

    members = aggregate(
        segments.where("opener IS NOT NULL"),
        ["path", "container", "page", "opener"],
        text=_ORDERED_TEXT_EXPR,
    )
    page_expr = """concat('{"features":[', IF(opener = '{', concat('{', text, '}'), text), ']}')"""
    is_blank = full_match("text", r"[ \t\r\n]*+")
    raw_pages = members.selectExpr(
        "path", "container", "page", f"{is_blank} AS is_blank", f"{page_expr} AS text"
    )
    pages = materialize(parse(raw_pages).drop("text", "features_before"))

    page_sizes = pages.selectExpr(
        "path", "container", "page", "is_blank", "array_size(features) AS size"
    )
    running_counts = Sequences(page_sizes, ["path", "container"], ["page"]).scan(
        features_before=sum_before("size"), n_before=sum_before(), n_after=sum_after()
    )
    page_offsets = materialize_as_table(running_counts.rows)
    # Pages of the same array or object were split at commas, so a blank page next to another means invalid JSON.
    malformed_pages = page_offsets.where(
        "size IS NULL OR is_blank AND n_before + n_after > 0"
    )
    valid_frames = frames.where("features IS NOT NULL").join(
        malformed_pages, "path", "left_anti"
    )
    feature_arrays = valid_frames.selectExpr(
        "path", "CAST(get(features, 0) AS BIGINT) AS container"
    )
    feature_pages = materialize_as_table(
        page_offsets.join(feature_arrays, ["path", "container"]).select(
            "path", "page", "features_before"
        )
    )

    valid_pages = lookup_join(pages, feature_pages, ["path", "page"]).select(
        "path", "features", "features_before"
    )
    rejected_files = files.join(feature_pages, "path", "left_anti").selectExpr(
        "path", "NULL", "0L"
    )
    return valid_pages.union(rejected_files).selectExpr(
        f"{file_id('path')} AS file_id", "*"
    )


def _read_blocks(files: DataFrame) -> DataFrame:
    """Read files as byte blocks, each with a ``summary``. Blocks end on an opening brace, so never mid-escape."""
    chunks = read_lines(files, "{").selectExpr(
        "path",
        "place.file_block_start AS split",
        "place.row",
        "file_bytes",
        "binary(concat(line, '{')) AS block",
    )
    blocks = chunks.mapInArrow(
        partial(gather_blocks, block_bytes=BLOCK_BYTES), BLOCK_TYPE
    )
    return materialize_as_table(
        with_arrow_udf_column(blocks, "summary", summarise, SUMMARY_TYPE, "block")
    )


def _split_into_segments(blocks: DataFrame) -> DataFrame:
    """Return the ``start``, ``length``, ``page`` and enclosing ``container`` of each segment of a block.

    ``opener`` is the opening bracket of the enclosing array or object, or null for segments in the frame.
    """
    # The reader does not report whether a file ended with a brace or whether it skipped a byte-order mark.
    has_extra_brace = (
        "bytes_after = 0 AND file_bytes - bytes_before - n_bytes NOT IN (0, 3)"
    )
    start_states = (
        Sequences(
            blocks.select(*_BLOCK_KEY_COLUMNS, "file_bytes", "summary.*"),
            ["path"],
            ["split", "row"],
        )
        .scan(
            quotes=sum_before("n_quotes"),
            bytes_before=sum_before("n_bytes"),
            bytes_after=sum_after("n_bytes"),
        )
        .scan(depth=sum_before("deepens[int(quotes % 2)]"))
        .rows.selectExpr(
            *_BLOCK_KEY_COLUMNS,
            "quotes % 2 = 1 AS is_quoted",
            "depth",
            f"n_bytes - int({has_extra_brace}) AS n_bytes",
        )
    )
    with_start_state = blocks.select(*_BLOCK_KEY_COLUMNS, "block").join(
        materialize_as_table(start_states), _BLOCK_KEY_COLUMNS
    )
    boundaries = with_arrow_udf_column(
        with_start_state, "cuts", find_cuts, SLICES_TYPE, "block", "is_quoted", "depth"
    )
    segments = (
        Sequences(
            boundaries.selectExpr(*_BLOCK_KEY_COLUMNS, "n_bytes", "inline(cuts)"),
            ["path"],
            ["split", "row", "start"],
        )
        .scan(
            page=sum_before("int(ends <> '')"),
            container=sum_before("int(ends IN ('[', '{'))"),
            opener=previous("IF(ends IN ('', ','), NULL, ends)"),
        )
        .with_columns(
            opener="IF(opener IN ('[', '{'), opener, NULL)",
            length="least(length, n_bytes - start)",
        )
    )
    return materialize_as_table(segments.rows.drop("n_bytes"))
