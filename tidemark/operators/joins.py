"""Skew-aware equi-joins for tables dominated by a hot key, such as a placeholder building number."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.functions.text import identifier
from tidemark.operators.columns import unique_column_name
from tidemark.operators.rollup import aggregate
from tidemark.runtime import (
    estimate_size_bytes,
    materialize_as_table,
    get_shuffle_partitions,
)

# A table below this size fits in a single task, regardless of key skew.
SMALL_TABLE_BYTES = 32 << 20
# A key that produces more pairs than this is split into tiles of roughly this size.
PAIRS_PER_TILE = 1_000_000

# Maximum number of keys that Spark's frequent-items sketch can track, which is enough for 250,000 partitions.
_MAX_SKETCH_SIZE = 1_000_000


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    how: str = "inner",
    condition: str | None = None,
    keys_as_in: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join on shared key columns and an optional ``condition``, handling hot keys in ``facts``.

    Spark broadcasts a lookup below its broadcast threshold. Above that, hot keys are salted: adaptive query
    execution (AQE) cannot be relied on to split them, as it does not when the lookup comes from an aggregation.
    Detecting them takes one scan of ``facts``, or of ``keys_as_in``, a cheaper table with the same keys.
    """
    if how not in ("inner", "left"):
        raise ValueError("Lookup rows may be copied, so the join cannot preserve them.")
    broadcast_threshold = (
        facts.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    key_source = facts if keys_as_in is None else keys_as_in
    if (
        estimate_size_bytes(key_source) > SMALL_TABLE_BYTES
        and estimate_size_bytes(lookup) > broadcast_threshold
    ):
        facts, lookup, keys = _salt_hot_keys(
            facts, lookup, keys, _find_hot_keys(key_source, keys)
        )
    if condition is None:
        return facts.join(lookup, keys, how).drop("_salt")
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        [*(f"{key} = {alias}" for key, alias in aliases.items()), f"({condition})"]
    )
    return facts.join(
        lookup.withColumnsRenamed(aliases), expr(join_condition), how
    ).drop("_salt", *aliases.values())


def balanced_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner shuffle join that handles many-to-many skew, even for keys that make up a small fraction of the rows.

    Output pairs are first counted per key. The rows of a skewed key are then salted into buckets on each side by
    row hash, and each combination of a left and a right bucket (a tile) is joined in its own task.
    """
    tagged_keys = left.selectExpr(*keys, "1 AS _in_left").union(
        right.selectExpr(*keys, "0")
    )
    key_counts = aggregate(
        tagged_keys,
        keys,
        n_left="double(sum(_in_left))",
        n_right="double(sum(1 - _in_left))",
    )
    # Tiles are square unless one side has too few rows.
    left_rows_per_tile = (
        f"greatest({math.isqrt(PAIRS_PER_TILE)}, {PAIRS_PER_TILE} / n_right)"
    )
    skewed_keys = materialize_as_table(
        key_counts.where(f"n_left * n_right > {PAIRS_PER_TILE}").selectExpr(
            *keys,
            f"ceil(n_left / {left_rows_per_tile}) AS _left_bands",
            f"ceil(n_left * n_right / _left_bands / {PAIRS_PER_TILE}) AS _right_bands",
        )
    )
    if not (
        n_tiles := skewed_keys.selectExpr("sum(_left_bands * _right_bands)").first()[0]
    ):
        return left.join(right.hint("merge"), keys)

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        hash_cols = [
            identifier(name)
            for name, dtype in df.dtypes
            if not re.search("array|map|variant", dtype)
        ]
        salted = df.join(skewed_keys, keys, "left").selectExpr(
            *map(identifier, df.columns),
            f"pmod(xxhash64({', '.join(hash_cols)}), nvl(_{side}_bands, 1)) AS _{side}_salt",
            f"explode(sequence(0L, nvl(_{other_side}_bands, 1) - 1)) AS _{other_side}_salt",
        )
        # Tiles are small in bytes but expensive to join, so AQE must not coalesce the partitions.
        return salted.repartition(
            n_partitions + min(n_tiles, 3 * n_partitions), *salted_keys
        )

    n_partitions = get_shuffle_partitions(left.sparkSession)
    salted_keys = [*keys, "_left_salt", "_right_salt"]
    joined = add_salts(left, "left", "right").join(
        add_salts(right, "right", "left").hint("merge"), salted_keys
    )
    return joined.drop("_left_salt", "_right_salt")


def attach_geometry(facts: DataFrame, layer: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key`` to add ``geom``, giving one row per matching feature. Keys are compared as strings."""
    shapes = layer.selectExpr(_key_as_string(key), "geom")
    return lookup_join(
        facts.selectExpr("*", _key_as_string(key)), shapes, ["_key"]
    ).drop("_key")


def enrich_left(facts: DataFrame, layer: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` to add all columns of each matching feature. Keys are compared as strings.

    Layer columns with conflicting names, which always include the key, get a numeric suffix.
    """
    output_cols = list(facts.columns)
    for name in layer.columns:
        output_cols.append(unique_column_name(name, output_cols))
    features = layer.selectExpr("*", _key_as_string(key)).toDF(
        *output_cols[len(facts.columns) :], "_key"
    )
    return lookup_join(
        facts.selectExpr("*", _key_as_string(key)), features, ["_key"], "left"
    ).drop("_key")


def _key_as_string(key: str) -> str:
    return f"CAST({identifier(key)} AS STRING) AS _key"


def _key_hash(keys: list[str]) -> str:
    return f"xxhash64({', '.join(map(identifier, keys))})"


def _find_hot_keys(df: DataFrame, keys: list[str]) -> dict[int, int]:
    """Map the hash of each key that would fill a shuffle partition on its own to the number of salts it needs.

    Uses a single scan with a fixed-size frequent-items sketch and no shuffle.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    # There are always fewer hot keys than partitions.
    sketch_size = min(4 * n_partitions + 1_000, _MAX_SKETCH_SIZE)
    sketch = f"approx_top_k({_key_hash(keys)}, {min(n_partitions, sketch_size)}, {sketch_size})"
    total, top_keys = df.selectExpr("count(*)", sketch).first()
    return {
        key: math.ceil(4 * n_partitions * n_rows / total)
        for key, n_rows in top_keys
        if n_rows * n_partitions > total
    }


def _salt_hot_keys(
    facts: DataFrame, lookup: DataFrame, keys: list[str], hot: dict[int, int]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys in ``facts``, replicate their ``lookup`` rows per salt, and return both with the new join keys.

    The salt is derived from the input partition ID, so it is deterministic across task retries.
    """
    if not hot:
        return facts, lookup, keys
    hashes = ", ".join(f"{key}L" for key in hot)
    entries = ", ".join(f"{key}L, {n}" for key, n in hot.items())
    n_salts = (
        f"IF({_key_hash(keys)} IN ({hashes}), map({entries})[{_key_hash(keys)}], 1)"
    )
    return (
        facts.selectExpr("*", f"spark_partition_id() % {n_salts} AS _salt"),
        lookup.selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) AS _salt"),
        [*keys, "_salt"],
    )
