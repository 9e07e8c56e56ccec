"""Skew-aware running aggregates that avoid sorting a hot key in a single task.

A window partitioned by key sends all of a key's rows to one task. If any key is too large for that, the rows
are first range-partitioned into balanced slices. The window then runs within each slice, and the aggregate of
the preceding slices is joined in as a single carry-over row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tidemark.functions.text import identifier
from tidemark.operators.columns import with_columns
from tidemark.operators.rollup import aggregate
from tidemark.runtime import materialize, compute_num_partitions

# A key is treated as skewed when its row count exceeds both this threshold and the average rows per partition.
FEW_ROWS = 20_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over preceding rows, or following rows if ``ahead``. Excludes the current row."""

    kind: Literal["nearest", "sum", "max"]
    value: str
    ahead: bool = False

    def over(self, partition_by: Sequence[str], order: Sequence[str]) -> str:
        agg = (
            f"last({self.value}, true)"
            if self.kind == "nearest"
            else f"{self.kind}({self.value})"
        )
        partitioning = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
        ordering = ", ".join(
            f"{column} DESC" if self.ahead else column for column in order
        )
        window = f"{agg} OVER ({partitioning} ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return f"coalesce({window}, 0)" if self.kind == "sum" else window

    def of_slice(self, order: Sequence[str]) -> str:
        if self.kind != "nearest":
            return f"{self.kind}({self.value})"
        agg_func = "min_by" if self.ahead else "max_by"
        return f"{agg_func}({self.value}, struct({', '.join(order)})) FILTER (WHERE ({self.value}) IS NOT NULL)"

    def merged(self, local_col: str, carry_col: str) -> str:
        if self.kind == "sum":
            return f"{local_col} + coalesce({carry_col}, 0)"
        return f"{'coalesce' if self.kind == 'nearest' else 'greatest'}({local_col}, {carry_col})"


def previous(value: str) -> RunningAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return RunningAggregate("nearest", value)


def following(value: str) -> RunningAggregate:
    """Build an aggregate for the first non-null value after the current row."""
    return RunningAggregate("nearest", value, ahead=True)


def sum_before(value: str = "1") -> RunningAggregate:
    return RunningAggregate("sum", value)


def sum_after(value: str = "1") -> RunningAggregate:
    return RunningAggregate("sum", value, ahead=True)


def max_before(value: str) -> RunningAggregate:
    return RunningAggregate("max", value)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by non-null ``keys`` and sorted by the ``order`` columns, which must not produce ties."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Sequences:
        """Check for key skew and range-partition the rows if needed. Without keys, always range-partition."""
        if not keys:
            return cls.sliced(df, keys, order)
        key_stats = aggregate(df, keys, n="count(*)").selectExpr(
            "coalesce(max(n), 0)", "coalesce(sum(n), 0)"
        )
        max_key_rows, total_rows = key_stats.first()
        n_partitions = compute_num_partitions(df.sparkSession, total_rows)
        if max_key_rows <= max(FEW_ROWS, total_rows / n_partitions):
            return cls(df, keys, order)
        return cls.sliced(df, keys, order, n_partitions)

    @classmethod
    def sliced(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        n_slices: int | None = None,
    ) -> Sequences:
        """Range-partition the rows into ``n_slices``, or let Spark choose the number based on data size.

        Range boundaries are sampled, so the result is checkpointed to keep the slices stable downstream.
        """
        partitioned = df.repartitionByRange(*filter(None, [n_slices]), *keys, *order)
        return cls(
            materialize(partitioned.selectExpr("*", "spark_partition_id() AS _slice")),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_slice")

    def where(self, condition: str) -> Sequences:
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **expressions: str) -> Sequences:
        return replace(self, _rows=with_columns(self._rows, **expressions))

    def materialized(self, drop_cols: Sequence[str] = ()) -> Sequences:
        """Checkpoint the rows. A sliced scan reads its input twice, so truncating lineage helps long scan chains."""
        return replace(self, _rows=materialize(self._rows.drop(*drop_cols)))

    def scan(self, **aggs: RunningAggregate) -> Sequences:
        """Add a new column for each running aggregate."""
        if "_slice" not in self._rows.columns:
            return self.with_columns(
                **{name: agg.over(self.keys, self.order) for name, agg in aggs.items()}
            )

        slice_keys = [*self.keys, "_slice"]
        local_df = with_columns(
            self._rows,
            **{name: agg.over(slice_keys, self.order) for name, agg in aggs.items()},
        )
        summaries = aggregate(
            self._rows,
            slice_keys,
            **{name: agg.of_slice(self.order) for name, agg in aggs.items()},
        )
        carry_df = summaries.selectExpr(
            *slice_keys,
            f"{sum_before().over(self.keys, ['_slice'])} + {sum_after().over(self.keys, ['_slice'])} AS _other_slices",
            *(
                f"{replace(agg, value=name).over(self.keys, ['_slice'])} AS _{name}"
                for name, agg in aggs.items()
            ),
        )
        # Safe to broadcast: only a slice's first and last keys can span slices, giving at most two rows per slice.
        joined = local_df.join(
            broadcast(carry_df.where("_other_slices > 0")), slice_keys, "left"
        )
        merge_exprs = (
            f"{agg.merged(name, f'_{name}')} AS {name}" for name, agg in aggs.items()
        )
        return replace(
            self,
            _rows=joined.selectExpr(*map(identifier, self._rows.columns), *merge_exprs),
        )


def first_n_rows(df: DataFrame, order: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows according to the ``order`` expressions.

    Spark collects the rows of a ``limit`` in one task, so large limits filter on a distributed row number instead.
    """
    if limit <= FEW_ROWS:
        return df.orderBy(*map(expr, order)).limit(limit)
    if df.count() <= limit:
        return df
    ranked = Sequences.of(
        df.selectExpr("*", f"struct({', '.join(order)}) AS _order"), [], ["_order"]
    )
    return (
        ranked.scan(n_lower=sum_before())
        .where(f"n_lower < {limit}")
        .rows.drop("_order", "n_lower")
    )


def forward_asof_join(
    left: DataFrame, right: DataFrame, keys: list[str], time: str, id_col: str
) -> DataFrame:
    """Add ``match`` to each left row: the first right row with the same keys at or after its time, or null.

    Both sides must have the ``keys``, the ``time`` column and a unique ``id_col``. The lowest ID breaks ties.
    """
    shared_cols = [*keys, time, id_col]
    unioned = left.selectExpr("*", "false AS _is_right").unionByName(
        right.selectExpr(*shared_cols, "true AS _is_right", "struct(*) AS _right"),
        allowMissingColumns=True,
    )
    scanned = Sequences.of(
        materialize(unioned), keys, [time, "_is_right", id_col]
    ).scan(match=following("_right"))
    return scanned.rows.where("NOT _is_right").drop("_is_right", "_right")


def with_median_weight(
    counts: DataFrame, keys: list[str], value: str, count_col: str
) -> DataFrame:
    """Add ``median_weight`` (0, 1/2 or 1), each value's weight in the exact median. Expects one row per key and value.

    The built-in median holds all of a group's values in memory; this needs only ranks.
    """
    ranked = (
        Sequences.of(counts, keys, [value])
        .scan(n_below=sum_before(count_col), n_above=sum_after(count_col))
        .rows
    )
    weight = f"(signum({count_col} - abs(n_below - n_above)) + 1) / 2"
    return ranked.selectExpr(*counts.columns, f"{weight} AS median_weight")
