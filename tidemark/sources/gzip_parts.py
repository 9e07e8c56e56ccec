"""Splittable multi-member gzip files that can be written and read in parallel.

Concatenated gzip files form a valid gzip file, which standard tools decompress to the concatenated content. Each part
is preceded by an empty gzip member, the *marker*, so that a task can locate the parts that start in its byte range.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

SUFFIX = ".gz"
# An empty gzip member: a header with a comment, an empty deflate block, and a zero CRC-32 and length.
PART_MARKER = (
    b"\x1f\x8b\x08\x10\0\0\0\0\0\xff" + b"tidemark part\0" + b"\x03\0" + bytes(8)
)

_BYTES_PER_TASK = 16 << 20
_BYTES_PER_BATCH = 128 << 10


def between_parts(text: str) -> bytes:
    """Encode a header, separator or footer as a gzip member surrounded by part markers."""
    return PART_MARKER + gzip.compress(text.encode(), mtime=0) + PART_MARKER


def read_lines(spark: SparkSession, uri: str, n_bytes: int) -> DataFrame:
    """Read the lines of every part into a ``value`` column. The end of a part also terminates a line."""
    n_tasks = max(spark.sparkContext.defaultParallelism, n_bytes // _BYTES_PER_TASK)

    def read_part_lines(file: pa.NativeFile) -> Iterator[list[bytes]]:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        remainder = b""
        while not decompressor.eof:
            if not (compressed := file.read(_BYTES_PER_BATCH)):
                raise EOFError(f"{uri} is cut off.")
            *lines, remainder = (remainder + decompressor.decompress(compressed)).split(
                b"\n"
            )
            yield [*lines, remainder] if remainder and decompressor.eof else lines

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = arrow_fs.FileSystem.from_uri(uri)
        with filesystem.open_input_file(path) as file:
            # Exclude the final marker, since no part follows it.
            search_length = file.size() - len(PART_MARKER)
            for split_id in (i for batch in batches for i in batch["id"].to_pylist()):
                start, end = (
                    search_length * i // n_tasks for i in (split_id, split_id + 1)
                )
                file.seek(start)
                for marker in re.finditer(
                    re.escape(PART_MARKER),
                    file.read(end - start + len(PART_MARKER) - 1),
                ):
                    file.seek(start + marker.end())
                    for lines in filter(None, read_part_lines(file)):
                        yield pa.record_batch({"value": pa.array(lines, pa.string())})

    return spark.range(n_tasks, numPartitions=n_tasks).mapInArrow(
        read_splits, "value string"
    )
