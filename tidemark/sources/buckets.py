"""Hash-bucketed state tables, so that each batch reads and rewrites only the buckets containing its keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.runtime import get_shuffle_partitions
from tidemark.sources.store import Table

NUM_BUCKETS_CONF_KEY = "spark.tidemark.stateBuckets"

# The bucket count is encoded in the partition column name, so it is fixed for the lifetime of a table.
_BUCKET_COLUMN_PREFIX = "bucket_of_"


@dataclass(frozen=True)
class Buckets:
    """Bucketing spec for identically bucketed tables. ``chosen`` holds the selected bucket IDs, or None for all."""

    key: str
    n_buckets: int
    chosen: tuple[int, ...] | None = None

    @classmethod
    def of(cls, key: str, *tables: Table) -> Buckets:
        """Infer the bucketing spec from existing tables.

        New tables use ``NUM_BUCKETS_CONF_KEY``, which defaults to two buckets per core, capped at the number of
        shuffle partitions.
        """
        spark = tables[0].spark
        default_count = min(
            get_shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
        )
        counts = (
            name.removeprefix(_BUCKET_COLUMN_PREFIX)
            for table in tables
            for name in table.partition_columns()
        )
        return cls(
            key,
            int(next(counts, spark.conf.get(NUM_BUCKETS_CONF_KEY, str(default_count)))),
        )

    def touched_by(self, df: DataFrame) -> Buckets:
        return replace(
            self,
            chosen=tuple(
                bucket for (bucket,) in df.selectExpr(self._number).distinct().collect()
            ),
        )

    def read(self, table: Table, schema: StructType) -> DataFrame:
        """Read the selected buckets, or return an empty DataFrame with ``schema`` if the table does not exist."""
        return table.read_or_empty(schema, self._partitions).drop(self._column)

    def append(self, table: Table, df: DataFrame, change_id: str | None = None) -> None:
        table.replace(self._placed(df), change_id, [self._column], only=())

    def replace(
        self, table: Table, df: DataFrame, change_id: str | None = None
    ) -> None:
        """Overwrite the selected buckets with ``df``, whose rows must all belong to them. Others are untouched."""
        table.replace(self._placed(df), change_id, [self._column], self._partitions)

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", self._number).hint("rebalance", self._column)

    @property
    def _column(self) -> str:
        return f"{_BUCKET_COLUMN_PREFIX}{self.n_buckets}"

    @property
    def _number(self) -> str:
        return f"pmod(xxhash64({self.key}), {self.n_buckets}) AS {self._column}"

    @property
    def _partitions(self) -> set[str] | None:
        return (
            None
            if self.chosen is None
            else {f"{self._column}={bucket}" for bucket in self.chosen}
        )


def drop_bucket_column(df: DataFrame) -> DataFrame:
    """The rows of a bucketed table without the column that it is partitioned by."""
    return df.drop(
        *(name for name in df.columns if name.startswith(_BUCKET_COLUMN_PREFIX))
    )
