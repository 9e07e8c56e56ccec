"""Mix sources to target weights with exact word counts, using only DataFrame operations.

Each document gets a pseudorandom hash key. Documents are range-partitioned and sorted by source and key, so a large
source spans many tasks, and a distributed prefix sum counts the words before each document. A source's word budget
is split into full epochs plus a remainder, which is taken from the start of that order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tidemark.functions.text import literal
from tidemark.llm.documents import (
    NON_SPACE,
    OTHER_COLUMNS_HASH,
    SPACE,
    TEXT,
    row_key,
    prepare_keyed_rows,
)
from tidemark.operators.joins import lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.operators.sequences import Sequences, sum_after, sum_before
from tidemark.runtime import materialize_as_table


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. A budget of ``share`` times the total word count is allocated to sources by ``weight``.

    ``weight`` is a SQL expression over ``source`` and ``position``, the source's zero-based index in code point order
    with nulls last. Each source is capped at ``max_epochs`` times its word count, and any excess is redistributed to
    the other sources by weight.
    """

    weight: str
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_epochs < 1:
            raise ValueError(
                "The share cannot be negative, and a source needs one epoch at least."
            )


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> str:
    """Build a :class:`MixConfig` weight expression by source name. Unlisted and null sources get ``default``."""
    cases = " ".join(
        f"WHEN {literal(name)} THEN {weight}" for name, weight in weights.items()
    )
    return f"CASE source {cases} ELSE {default} END" if weights else str(default)


def cyclic_weights(*weights: float) -> str:
    """Build a :class:`MixConfig` weight expression that assigns ``weights`` to sources round-robin."""
    return f"array({', '.join(map(str, weights))})[position % {len(weights)}]"


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's ``doc_id``, ``size`` in words, ``source_size``, source ``target`` and words ``taken``.

    The words taken from a source, across all epochs, sum to its rounded target. The result depends on the data and the
    seed, but not on row order or partitioning. Null is treated as a separate source. Null and blank texts have size 0
    and contribute nothing, nor do sources with a null or non-positive weight. Duplicate rows are counted separately,
    and null ids are treated like any other id. Empty input returns an empty DataFrame.
    """
    return _build_mix_plan(docs, config, _key()).select(
        "key.document.doc_id", "size", "source_size", "target", "taken"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Apply the plan from :func:`plan_mix`, returning the selected rows with all their columns, once per epoch.

    If a budget runs out within a document, that copy's ``text`` is truncated after the last selected word. Rows that
    differ only in additional columns keep their own values.
    """
    key_expr = _key(OTHER_COLUMNS_HASH)
    plan_df = materialize_as_table(
        _build_mix_plan(docs, config, key_expr)
        .where("taken > 0")
        .select("key", "size", "taken")
    )
    joined_df = lookup_join(
        plan_df.hint("merge"), prepare_keyed_rows(docs, key_expr, plan_df), ["key"]
    )
    exploded_df = joined_df.selectExpr(
        "row", "size", "explode(sequence(taken, 1, -size)) AS due"
    )
    prefix_pattern = f"concat({literal(f'^(?:{SPACE}*+{NON_SPACE}++){{')}, due, '}}+')"
    text = expr(
        f"IF(due < size, regexp_extract(row.text, {prefix_pattern}, 0), row.text)"
    )
    return exploded_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _key(tiebreaker: str = "0L") -> str:
    """Build the row key expression. ``document`` determines the random order, and ``others`` only breaks ties."""
    return f"struct({row_key('text', 'source')} AS document, {tiebreaker} AS others)"


def _build_mix_plan(docs: DataFrame, config: MixConfig, key_expr: str) -> DataFrame:
    # Wrap the source in a struct for null-safe equality and nulls-last ordering.
    word_counts_df = materialize_as_table(
        docs.selectExpr(
            f"{key_expr} AS key",
            "struct(source IS NULL AS is_null, source) AS origin",
            f"CAST(regexp_count({TEXT}, {literal(NON_SPACE + '++')}) AS BIGINT) AS size",
            "monotonically_increasing_id() AS serial",
        )
    )
    targets_df = _compute_source_targets(
        aggregate(word_counts_df, ["origin"], source_size="sum(size)"), config
    )
    hashed_df = word_counts_df.selectExpr(
        "*", f"xxhash64({config.seed}, key.document) AS draw"
    )
    # The serial number only breaks ties between duplicate rows, so they can also span range partitions.
    cumulative_df = (
        Sequences.sliced(hashed_df, ["origin"], ["draw", "key", "serial"])
        .scan(words_before=sum_before("size"))
        .rows
    )
    taken_expr = (
        "whole_epochs * size + least(size, greatest(0, remainder - words_before))"
    )
    return lookup_join(cumulative_df, targets_df, ["origin"]).selectExpr(
        "*", f"{taken_expr} AS taken"
    )


def _compute_source_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target and split it into full epochs and a remainder. Scales to any number of sources."""
    numbered_df = (
        Sequences.sliced(sources_df, [], ["origin"]).scan(position=sum_before()).rows
    )
    weighted_df = numbered_df.selectExpr("*", "origin.source").selectExpr(
        "origin",
        "source_size",
        f"greatest(0, CAST({config.weight} AS DOUBLE)) AS weight",
        f"{config.max_epochs} * source_size AS cap",
        "try_divide(cap, weight) AS full_at",
    )
    # Water-filling: sources reach their caps in this order as the level (words per unit of weight) rises. Each source
    # gives a candidate level, assuming all earlier sources are capped and the rest are uncapped. Every candidate is
    # either the true level or an underestimate, so take the maximum.
    by_saturation = Sequences.sliced(weighted_df, [], ["full_at", "origin"])
    cumulative_df = by_saturation.scan(
        words_in_full=sum_before("IF(weight > 0, cap, 0)"),
        weight_after=sum_after("weight"),
    ).rows
    budget = config.share * (
        by_saturation.rows.selectExpr("sum(source_size)").first()[0] or 0
    )
    level_df = cumulative_df.where("weight > 0").selectExpr(
        f"max((double({budget}) - words_in_full) / (weight + weight_after))"
    )
    level = level_df.first()[0] or 0.0

    targets_df = by_saturation.rows.selectExpr(
        "origin", "source_size", f"least(cap, double({level}) * weight) AS target"
    )
    target_words = "CAST(round(target) AS BIGINT)"
    epoch_size = "greatest(1, source_size)"
    return materialize_as_table(
        targets_df.selectExpr(
            "*",
            f"{target_words} DIV {epoch_size} AS whole_epochs",
            f"{target_words} % {epoch_size} AS remainder",
        )
    )
