"""Grouped aggregation and ranking helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.geometry import shape_key


def aggregate(df: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` using SQL expressions. A key may be a column or an aliased expression."""
    return df.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in measures.items())
    )


def count_flags(
    df: DataFrame,
    keys: Sequence[str],
    flags: Mapping[str, str],
    total_col: str = "n_rows",
) -> DataFrame:
    """Count each group's rows as ``total_col`` and, for each entry in ``flags``, the rows where it is true."""
    return aggregate(
        df,
        keys,
        **{total_col: "count(*)"},
        **{name: f"count_if({flag})" for name, flag in flags.items()},
    )


def sum_measures(*columns: str) -> dict[str, str]:
    """Build a sum expression for each column, keeping its name and defaulting to 0 instead of null."""
    return {name: f"coalesce(sum({name}), 0)" for name in columns}


def sum_by_geometry(
    counts: DataFrame, layer: DataFrame, label_col: str, columns: Sequence[str]
) -> DataFrame:
    """Sum counts per distinct ``geom`` in the layer, labelled with the minimum ``label_col`` of its features.

    The counts reference geometries by ``shape_key``, so each is shuffled once regardless of the number of count rows.
    """
    shapes = aggregate(
        layer,
        [f"{shape_key()} AS shape_key"],
        **{label_col: f"min({label_col})"},
        geom="first(geom)",
    )
    return shapes.join(
        aggregate(counts, ["shape_key"], **sum_measures(*columns)), "shape_key"
    ).drop("shape_key")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: str, k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. Spark applies the limit in each task before the shuffle."""
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS {rank_col}",
    )
    return ranked.where(f"{rank_col} <= {k}")
