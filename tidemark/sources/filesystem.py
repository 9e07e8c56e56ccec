"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import gzip
import os
import shutil
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import accumulate

from pyspark.sql import SparkSession

from tidemark.runtime import for_each_row
from tidemark.sources import gzip_parts

# Maximum size to concatenate through the driver when the file system cannot concatenate in place.
MAX_STREAMED_BYTES = 64 << 20

_BUFFER_BYTES = 4 << 20
_VERSION_MARKER = "_EDITION"
# A gzip file with an empty payload is smaller than this.
_EMPTY_GZIP_BYTES = 64


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop
        self._path = self._hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._mounted = self._fs.getUri().getScheme() == "file"
        if self._mounted and "getRawFileSystem" in dir(self._fs):
            # Other programs also read these files, so avoid writing .crc sidecar files.
            self._fs = self._fs.getRawFileSystem()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._fs.makeQualified(self._path(path)).toString()

    def arrow_uri(self, path: str) -> str:
        """Return the path in a form that PyArrow can open on an executor."""
        return self.qualified(path).removeprefix("file:").replace("s3a://", "s3://", 1)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def starts_with(self, path: str, prefix: bytes) -> bool:
        """Return whether ``path`` is a file whose content starts with ``prefix``."""
        if not self._fs.isFile(self._path(path)):
            return False
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readNBytes(len(prefix))) == prefix

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def require_shared(self, folder: str) -> None:
        """Raise if ``folder`` is a local directory that is not mounted on the cluster's executors."""
        sc = self._spark.sparkContext
        if not self._mounted or sc.master.partition("[")[0] == "local":
            return
        path = self.qualified(folder).removeprefix("file:")
        n_tasks = sc.defaultParallelism

        def check_mounted(_: int) -> None:
            if not os.path.isdir(path):
                raise FileNotFoundError(f"{path} is not mounted on every executor.")

        for_each_row(self._spark.range(n_tasks, numPartitions=n_tasks), check_mounted)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )
        return sorted(
            name for name in names if "=" in name or not name.startswith(("_", "."))
        )

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file, raising if it already exists."""
        staging_path = make_hidden_sibling_path(path)
        with closing(self._fs.create(self._path(staging_path), False)) as stream:
            stream.write(content)
        self.move(staging_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}.")

    def publish(self, staging_path: str, target: str) -> None:
        """Atomically replace ``target`` with a staged file, so readers see either the old or the new version."""
        if self._fs.isDirectory(self._path(target)):
            raise IsADirectoryError(target)
        if self._mounted and self._fs.rename(
            self._path(staging_path), self._path(target)
        ):
            return
        rename = self._hadoop.fs.Options.Rename
        options = self._spark.sparkContext._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        file_context = self._hadoop.fs.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(self._path(staging_path), self._path(target), options)

    def can_join(self, path: str) -> bool:
        """Return whether :meth:`join_pieces` can concatenate files at ``path`` without a size limit."""
        return self._mounted or self._can_relink(path)

    def join_pieces(
        self, folder: str, start: str, separator: str, end: str, gzipped: bool = False
    ) -> str:
        """Concatenate the non-empty part files in ``folder`` into a new file there and return its path.

        Parts are delimited by ``separator`` and enclosed by ``start`` and ``end``. On a mounted file system, executors
        copy each part to its offset; on HDFS, concat is a metadata-only operation. Only small outputs are streamed
        through the driver; large ones raise an error if the file system supports neither method.
        If ``gzipped`` is set, the parts stay compressed and become members of a single gzip file.
        """
        self.require_shared(folder)
        statuses = (
            self._fs.getFileStatus(self._path(folder, name))
            for name in self.names_in(folder)
        )
        pieces = [status for status in statuses if self._holds_text(status, gzipped)]
        header, delimiter, footer = map(
            gzip_parts.between_parts if gzipped else str.encode, (start, separator, end)
        )
        suffixes = [delimiter] * (len(pieces) - 1) + [footer]
        output_path = f"{folder}/whole"
        n_bytes = sum(part.getLen() for part in pieces)
        if not pieces:
            self.write_bytes(output_path, header + footer)
        elif n_bytes <= (
            _BUFFER_BYTES if self.can_join(folder) else MAX_STREAMED_BYTES
        ):
            self._stream(output_path, header, pieces, suffixes)
        elif self._mounted:
            self._copy_in_parallel(output_path, header, pieces, suffixes)
        elif self._can_relink(folder):
            self._relink(output_path, header, pieces, suffixes)
        else:
            raise OSError(
                f"{n_bytes} bytes cannot be joined into one file at {folder}. Write feature lines instead."
            )
        return output_path

    def _holds_text(self, part, gzipped: bool) -> bool:
        if not gzipped or part.getLen() >= _EMPTY_GZIP_BYTES:
            return part.getLen() > 0
        with closing(self._fs.open(part.getPath())) as stream:
            return bool(gzip.decompress(stream.readAllBytes()))

    def _copy_in_parallel(
        self, output_path: str, start: bytes, pieces: list, suffixes: list[bytes]
    ) -> None:
        self.write_bytes(output_path, start)
        target = self.qualified(output_path).removeprefix("file:")
        sources = [part.getPath().toUri().getPath() for part in pieces]
        sizes = (part.getLen() + len(suffix) for part, suffix in zip(pieces, suffixes))
        offsets = accumulate(sizes, initial=len(start))
        copy_tasks = list(zip(sources, suffixes, offsets))

        def copy_part(index: int) -> None:
            source, suffix, offset = copy_tasks[index]
            with open(source, "rb") as reader, open(target, "r+b") as writer:
                writer.seek(offset)
                shutil.copyfileobj(reader, writer, _BUFFER_BYTES)
                writer.write(suffix)

        for_each_row(
            self._spark.range(len(pieces), numPartitions=len(pieces)), copy_part
        )

    def _can_relink(self, folder: str) -> bool:
        return self._fs.hasPathCapability(
            self._path(folder), "fs.capability.paths.concat"
        )

    def _relink(
        self, output_path: str, start: bytes, pieces: list, suffixes: list[bytes]
    ) -> None:
        sources = self._spark.sparkContext._gateway.new_array(
            self._path, 2 * len(pieces) + 1
        )
        for index, content in enumerate([start, *suffixes]):
            self.write_bytes(f"{output_path}-{index}", content)
            sources[2 * index] = self._path(f"{output_path}-{index}")
        for index, part in enumerate(pieces):
            sources[2 * index + 1] = part.getPath()
        self.write_text(output_path, "")
        self._fs.concat(self._path(output_path), sources)

    def _stream(
        self, output_path: str, start: bytes, pieces: list, suffixes: list[bytes]
    ) -> None:
        with closing(self._fs.create(self._path(output_path), False)) as writer:
            writer.write(start)
            for part, suffix in zip(pieces, suffixes):
                with closing(self._fs.open(part.getPath())) as reader:
                    self._hadoop.io.IOUtils.copyBytes(
                        reader, writer, _BUFFER_BYTES, False
                    )
                writer.write(suffix)

    @contextmanager
    def new_edition(self, folder: str) -> Iterator[str]:
        """Yield a hidden staging directory that replaces ``folder`` on success, leaving no stale files in it.

        The previous export is kept as a hidden sibling. Raises instead of overwriting a directory with other contents.
        """
        if self.names_in(folder) and not self.exists(f"{folder}/{_VERSION_MARKER}"):
            raise FileExistsError(
                f"{folder} holds something other than an earlier export."
            )
        with self.workshop(beside=folder) as staging_dir:
            yield staging_dir
            self.write_text(f"{staging_dir}/{_VERSION_MARKER}", "")
            if self.exists(folder):
                self.move(folder, f"{make_hidden_sibling_path(folder)}.earlier")
            self.move(staging_dir, folder)

    @contextmanager
    def workshop(self, beside: str) -> Iterator[str]:
        """Yield the path of a hidden staging directory next to ``beside``, and delete it on exit."""
        staging_dir = make_hidden_sibling_path(beside)
        try:
            yield staging_dir
        finally:
            self._fs.delete(self._path(staging_dir), True)


def make_hidden_sibling_path(path: str) -> str:
    """Return a unique path in the same directory, prefixed with an underscore so that Spark's readers ignore it."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}_{name}.{uuid.uuid4().hex}"
