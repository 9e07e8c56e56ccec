"""A deployment's table store: named Parquet tables with atomic, idempotent writes.

Each write puts its rows in a new folder, then commits a small numbered version file listing the table's folders.
A job that fails before the commit leaves the table unchanged, and readers never see a partial write. A write whose
optional ``change_id`` is already committed is skipped, which makes restarts and replays safe. Ids never expire: for a
stream's increasing ``<writer>#<number>`` ids, the latest is kept as a high-water mark covering all earlier ones.

Files are never deleted here; :meth:`Table.unused_folders` lists what a retention policy may remove. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field, replace
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.functions.text import identifier, literal
from tidemark.runtime import create_empty_df, scratch_folder
from tidemark.sources.filesystem import FileSystem

# Values of a table's first partition column, each as ``column=value``. None selects the whole table.
Partitions = Collection[str] | None


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: StructType = field(default_factory=StructType)
    partition_by: list[str] = field(default_factory=list)
    folders: list[str] = field(default_factory=list)
    change_ids: list[str] = field(default_factory=list)
    n_resets: int = 0

    def last_of_writer(self, change_id: str | None) -> str | None:
        writer, sep, _ = (change_id or "").rpartition("#")
        return next(
            (
                seen_id
                for seen_id in self.change_ids
                if sep and seen_id.startswith(writer + sep)
            ),
            None,
        )

    def has_seen(self, change_id: str | None) -> bool:
        if last_id := self.last_of_writer(change_id):
            return int(change_id.rpartition("#")[2]) <= int(last_id.rpartition("#")[2])
        return change_id in self.change_ids


class Table:
    """A versioned Parquet table in a :class:`Store`."""

    def __init__(self, spark: SparkSession, path: str, fs: FileSystem):
        self.spark = spark
        self.path = path
        self._data = f"{path}/data"
        self._files = fs

    def exists(self) -> bool:
        return self._current().number > 0

    def change_ids(self) -> list[str]:
        """Return the change ids recorded in the current version, oldest first."""
        return self._current().change_ids

    def n_resets(self) -> int:
        return self._current().n_resets

    def partition_columns(self) -> list[str]:
        return self._current().partition_by

    def read(self, partitions: Partitions = None) -> DataFrame:
        version = self._current()
        if not version.number:
            raise FileNotFoundError(f"There is no table at {self.path}.")
        folders = [
            name for name in version.folders if _is_in_partitions(name, partitions)
        ]
        return self._scan(folders, version.schema).drop("_folder")

    def read_or_empty(
        self, schema: StructType | str, partitions: Partitions = None
    ) -> DataFrame:
        return (
            self.read(partitions)
            if self.exists()
            else create_empty_df(self.spark, schema)
        )

    def reset(self, schema: str) -> None:
        """Reset to an empty table with the given schema and clear the recorded change ids."""
        version = self._current()
        self._commit(
            _Version(
                version.number,
                StructType.fromDDL(schema),
                n_resets=version.n_resets + 1,
            ),
            None,
        )

    def replace(
        self,
        df: DataFrame,
        change_id: str | None = None,
        partition_by: Sequence[str] = (),
        only: Partitions = None,
    ) -> None:
        """Overwrite the table, or the partitions in ``only``, with ``df``, which may be derived from the old data."""
        version = self._current()
        retained_folders = [
            name for name in version.folders if not _is_in_partitions(name, only)
        ]
        if retained_folders and version.partition_by != list(partition_by):
            raise ValueError(
                f"The table at {self.path} is partitioned by {version.partition_by}."
            )
        if not version.has_seen(change_id):
            schema = version.schema if retained_folders else StructType()
            self._add(
                replace(
                    version,
                    schema=schema,
                    partition_by=list(partition_by),
                    folders=retained_folders,
                ),
                df,
                change_id,
            )

    def append(
        self, df: DataFrame, change_id: str | None = None, by_position: bool = False
    ) -> None:
        """Append rows, creating the table if needed.

        Columns are resolved by name, and new ones extend the schema. With ``by_position`` they take the existing
        columns' names and types instead, and the column counts must match.
        """
        version = self._current()
        if by_position and version.number:
            df = df.toDF(*version.schema.names).to(version.schema)
        if not version.has_seen(change_id):
            self._add(version, df, change_id)

    def upsert(
        self, df: DataFrame, keys: list[str], change_id: str | None = None
    ) -> None:
        """Insert rows, replacing existing rows with matching non-null keys. ``df`` is evaluated more than once."""
        self.exchange(df.select(keys), df, change_id)

    def exchange(
        self,
        deletes: DataFrame,
        inserts: DataFrame | None = None,
        change_id: str | None = None,
    ) -> None:
        """Delete the rows that match ``deletes`` on all of its columns and add ``inserts``, in a single commit.

        Only folders that contain a matching row are rewritten.
        """
        version = self._current()
        if version.has_seen(change_id):
            return
        if affected := self._folders_holding(version, deletes):
            retained = (
                self._scan(affected, version.schema)
                .drop("_folder")
                .join(deletes, deletes.columns, "left_anti")
            )
            inserts = (
                retained
                if inserts is None
                else retained.unionByName(inserts, allowMissingColumns=True)
            )
        if inserts is not None:
            self._add(
                replace(
                    version,
                    folders=[name for name in version.folders if name not in affected],
                ),
                inserts,
                change_id,
            )

    def compact(self) -> None:
        """Compact the small files left by many appends into well-sized files."""
        partition_by = self._current().partition_by
        self.replace(
            self.read().hint("rebalance", *partition_by), partition_by=partition_by
        )

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by earlier versions and uncommitted writes."""
        in_use = set(self._current().folders)
        parents = {name.partition("/")[0] for name in in_use} - in_use
        subfolders = [
            f"{name}/{child}"
            for name in parents
            for child in self._files.names_in(f"{self._data}/{name}")
        ]
        unused = {*self._files.names_in(self._data), *subfolders} - parents - in_use
        return [f"{self._data}/{name}" for name in sorted(unused)]

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        """Read the given folders. Spark exposes the folder name as an extra partition column, ``_folder``."""
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(
            StructType([*schema]).add("_folder", "string")
        ).option("basePath", self._data)
        df = reader.parquet(*(f"{self._data}/{name}" for name in folders))
        return df.selectExpr(*map(identifier, schema.names), "_folder")

    def _folders_holding(self, version: _Version, keys: DataFrame) -> list[str]:
        if not version.folders:
            return []
        matches = self._scan(version.folders, version.schema).join(
            keys, keys.columns, "left_semi"
        )
        matched_folders = {
            f"_folder={name}"
            for (name,) in matches.select("_folder").distinct().collect()
        }
        return [
            name
            for name in version.folders
            if name.partition("/")[0] in matched_folders
        ]

    def _add(self, version: _Version, df: DataFrame, change_id: str | None) -> None:
        schema = _merge_schemas(version.schema, df.schema)
        folder = f"_folder={uuid.uuid4().hex}"
        df.write.parquet(
            f"{self._data}/{folder}", partitionBy=version.partition_by or None
        )
        new_folders = [folder]
        if version.partition_by:
            new_folders = [
                f"{folder}/{name}"
                for name in self._files.names_in(f"{self._data}/{folder}")
            ]
        self._commit(
            replace(version, schema=schema, folders=version.folders + new_folders),
            change_id,
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:012d}.json"

    def _current(self) -> _Version:
        """Load the latest version. Version numbers are contiguous, so a binary search avoids a long file listing."""

        def is_missing(number: int) -> bool:
            return not self._files.exists(self._version_file(number))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not latest:
            return _Version()
        metadata = json.loads(self._files.read_text(self._version_file(latest)))
        return _Version(
            **metadata | {"schema": StructType.fromJson(metadata["schema"])}
        )

    def _commit(self, version: _Version, change_id: str | None) -> None:
        superseded = version.last_of_writer(change_id)
        metadata = vars(version) | {
            "number": version.number + 1,
            "schema": version.schema.toNullable().jsonValue(),
            "change_ids": [
                seen_id
                for seen_id in (*version.change_ids, change_id)
                if seen_id not in (superseded, None)
            ],
        }
        self._files.write_text(
            self._version_file(metadata["number"]), json.dumps(metadata)
        )


class Store:
    """A folder of tables, created if missing. ``store["name"]`` returns a table whether or not it exists yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.files = FileSystem(spark, self.path)
        self.files.make_folder(self.path)

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create a store in the cluster's shared scratch folder."""
        return cls(spark, scratch_folder(spark, label))

    def __getitem__(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/tables/{name}", self.files)

    def table_names(self) -> list[str]:
        return [
            name
            for name in self.files.names_in(f"{self.path}/tables")
            if self[name].exists()
        ]

    def describe(self, *names: str) -> DataFrame:
        """Return the column names and row count of each named table, defaulting to all tables."""
        summary = create_empty_df(
            self.spark, "table_name string, column_names string, row_count bigint"
        )
        for name in names or self.table_names():
            df = self[name].read()
            summary = summary.union(
                df.selectExpr(literal(name), literal(",".join(df.columns)), "count(*)")
            )
        return summary

    def row_counts(self, *names: str) -> dict[str, int]:
        return {
            row.table_name: row.row_count for row in self.describe(*names).collect()
        }


def _is_in_partitions(folder: str, partitions: Partitions) -> bool:
    return partitions is None or folder.partition("/")[2] in partitions


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema. Raises ``TypeError`` if a column's type has changed."""
    types = {column.name: column.dataType for column in existing}
    for column in incoming.toNullable():
        if types.get(column.name, column.dataType) != column.dataType:
            raise TypeError(
                f"Column {column.name} is stored as {types[column.name]}, not as {column.dataType}."
            )
    return StructType(
        [*existing, *(column for column in incoming if column.name not in types)]
    )
