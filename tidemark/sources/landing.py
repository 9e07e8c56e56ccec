"""Read and write raw deliveries and downloads in a landing folder.

A file named ``<id>_<time>.<extension>``, such as ``42_20240916T080000000000.csv``, gets its id and received timestamp
from its name. For any other file, the id is a hash of the path and the timestamp defaults to the load time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyarrow import fs as arrow_fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tidemark.functions.times import timestamp_literal
from tidemark.runtime import (
    collect_bounded,
    estimate_size_bytes,
    evaluate_once,
    for_each_row,
    materialize_as_table,
)
from tidemark.sources.filesystem import FileSystem

Paths = str | Sequence[str]

# Larger files are read in splits instead of being loaded whole by a single task.
MAX_WHOLE_FILE_BYTES = 32 << 20
# Files that Spark decompresses also use the split reader, regardless of size.
IS_COMPRESSED = r"(path RLIKE r'\.(?:bz2|deflate|gz)\z')"
# The split reader needs explicit paths, which are collected to the driver in groups of about this size.
FILES_PER_SCAN = 10_000

_BYTES_PER_TASK = 64 << 20
_FILE_NAME = r"/(-?[0-9]+)_([0-9]{8}T[0-9]{12})(?:\.[a-z0-9]+)+\z"
_TIME_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"
_DECOMPRESSION_ERROR = r"(?s)error while reading file (\S+)\.\s.*?Exception[^\n]*\s+at \S*\.hadoop\.io\.compress\."
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_files(
    spark: SparkSession,
    paths: Paths,
    load_time: datetime | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Return one row per non-empty file, with ``file_id``, ``path``, ``received_at`` and ``text``.

    Paths may be files, folders or globs; a missing path raises an error. Files that are compressed or too large
    for one task are not opened: their ``text`` is null and they must be read with :func:`read_lines`.

    ``only`` restricts the result to the files in its ``path`` column. Files older than all of those are not opened.
    """
    files = _scan(spark, paths)
    if only is not None:
        min_mtime = (
            files.join(only, "path", "left_semi")
            .selectExpr("unix_micros(min(modificationTime))")
            .first()[0]
        )
        files = files.where(
            "false"
            if min_mtime is None
            else f"modificationTime >= timestamp_micros({min_mtime})"
        )
    # Without a coalesce, Spark starts a task for every few dozen files, however small they are.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(files) // _BYTES_PER_TASK,
    )
    decoded = _decode_files(files, _load_time_literal(load_time)).coalesce(n_partitions)
    if only is None:
        return decoded
    # Stop Catalyst from pushing the join below the coalesce, where each task would reinitialize it for every split.
    return (
        evaluate_once(decoded, "path", "path")
        .join(only, "path", "left_semi")
        .select(decoded.columns)
    )


def stream_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as they arrive in a folder or its subfolders, with the same columns as :func:`read_files`."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    mtime_utc_expr = "convert_timezone(current_timezone(), 'UTC', CAST(modificationTime AS TIMESTAMP_NTZ))"
    return _decode_files(reader.load(folder), mtime_utc_expr)


def iter_file_groups(files: DataFrame) -> Iterator[DataFrame]:
    """Split ``files`` into non-empty groups that are small enough for :func:`read_lines`."""
    n_groups = -(-files.count() // FILES_PER_SCAN)
    groups = (
        materialize_as_table(files.where(f"pmod(xxhash64(path), {n_groups}) = {n}"))
        for n in range(n_groups)
    )
    return (group for group in groups if not group.isEmpty())


def read_lines(files: DataFrame, line_sep: str = "\n") -> DataFrame:
    """Read a group of files in splits, returning ``path``, ``line``, its sort key ``place``, and ``file_bytes``.

    A byte-order mark is skipped. ``file_bytes`` is -1 for a compressed file.
    """
    paths = collect_bounded(
        files.select("path"),
        2 * FILES_PER_SCAN + 100,
        "files to read in splits at once",
    )
    lines = files.sparkSession.read.text(
        [escape_glob(path) for (path,) in paths], lineSep=line_sep
    ).selectExpr(
        f"{_uri_to_path_expr('_metadata.file_path')} AS path",
        "struct(_metadata.file_block_start, monotonically_increasing_id() AS row) AS place",
        "value AS line",
        "_metadata.file_size",
    )
    return lines.selectExpr(
        "path", "place", "line", f"IF({IS_COMPRESSED}, -1, file_size) AS file_bytes"
    )


def list_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Return the ``file_id`` and ``path`` of every file without opening it.

    A scan skips empty files, so this converts the scan's input file listing to a DataFrame inside the JVM instead.
    """
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        _scan(spark, paths)._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = DataFrame(
        spark._jsparkSession.createDataset(listing, string_encoder).toDF(), spark
    )
    return uris.selectExpr(f"{_uri_to_path_expr('value')} AS path").selectExpr(
        f"{file_id('path')} AS file_id", "path"
    )


def read_skipping_corrupt_files(
    files: DataFrame, read_fn: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame | None, DataFrame]:
    """Apply ``read_fn`` to a group of files, skipping any that fail to decompress.

    ``read_fn`` must read the lines eagerly. Spark fails on a file it cannot decompress, so the read is retried without
    that file. Returns the result (``None`` if no readable files remain) and the rows of the corrupt files.
    """
    corrupt_paths = []
    while not (
        remaining_files := files.where(~col("path").isin(corrupt_paths))
    ).isEmpty():
        try:
            return read_fn(remaining_files), files.where(
                col("path").isin(corrupt_paths)
            )
        except (Py4JJavaError, PySparkException) as error:
            match = re.search(
                _DECOMPRESSION_ERROR, f"{error} {getattr(error, '_stackTrace', '')}"
            )
            if (
                not match
                or (path := unquote(re.sub("^file:/+", "file:/", match[1])))
                in corrupt_paths
            ):
                raise
            corrupt_paths.append(path)
    return None, files


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def file_id(path: str) -> str:
    return f"coalesce(try_cast(regexp_extract({path}, r'{_FILE_NAME}', 1) AS BIGINT), xxhash64({path}))"


def write_landing_files(archive: DataFrame, folder: str, extension: str) -> str:
    """Restore archived deliveries, given as (id, received timestamp, text) rows, to files in ``folder``.

    Executors write each file under a temporary name and rename it once complete, so tasks are safe to retry and a
    stream watching the folder never sees a partial file.
    """
    fs = FileSystem(archive.sparkSession, folder)
    fs.make_folder(folder)
    fs.require_shared(folder)
    folder_uri = fs.arrow_uri(folder)

    def write_file(name: str, text: str) -> None:
        target_fs, base_path = arrow_fs.FileSystem.from_uri(folder_uri)
        temp_path = f"{base_path}/_{uuid.uuid4().hex}"
        with target_fs.open_output_stream(temp_path) as stream:
            stream.write(text.encode())
        target_fs.move(temp_path, f"{base_path}/{name}")

    timestamp_expr = (
        f"""to_csv(struct(received_at), map('timestampNTZFormat', "{_TIME_FORMAT}"))"""
    )
    output_files = archive.toDF("id", "received_at", "text").selectExpr(
        f"concat(id, '_', {timestamp_expr}, '.{extension}') AS name", "text"
    )
    for_each_row(output_files, write_file)
    return folder


def _scan(spark: SparkSession, paths: Paths) -> DataFrame:
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(paths if isinstance(paths, str) else list(paths))


def _load_time_literal(load_time: datetime | None) -> str:
    return timestamp_literal(load_time or datetime.now(UTC).replace(tzinfo=None))


def _uri_to_path_expr(uri: str) -> str:
    return rf"url_decode(replace(regexp_replace({uri}, r'\Afile:/+', 'file:/'), '+', '%2B'))"


def _decode_files(files: DataFrame, default_time_expr: str) -> DataFrame:
    timestamp_expr = f"nullif(regexp_extract(path, r'{_FILE_NAME}', 2), '')"
    metadata_exprs = (
        f"{file_id('path')} AS file_id",
        "path",
        f"""coalesce(to_timestamp_ntz({timestamp_expr}, "{_TIME_FORMAT}"), {default_time_expr}) AS received_at""",
    )
    strip_bom_expr = (
        "IF(startswith(content, X'EFBBBF'), substring(content, 4), content)"
    )
    small_files = files.where(f"length <= {MAX_WHOLE_FILE_BYTES}").selectExpr(
        *metadata_exprs, f"IF({IS_COMPRESSED}, NULL, string({strip_bom_expr})) AS text"
    )
    if not files.isStreaming and estimate_size_bytes(files) <= MAX_WHOLE_FILE_BYTES:
        return small_files
    return small_files.union(
        files.where(f"length > {MAX_WHOLE_FILE_BYTES}").selectExpr(
            *metadata_exprs, "NULL"
        )
    )
