"""String and set similarity joins that avoid a full cross join."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidemark.operators.joins import balanced_join, lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.operators.sequences import Sequences, sum_after
from tidemark.runtime import materialize

# All pairs within a block are compared only if no right-side block exceeds this size.
MAX_BLOCK_TEXTS = 256
# Longer strings have too many deletion variants to enumerate. They are rare, and are blocked by length instead.
MAX_DELETION_VARIANT_LENGTH = 40


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    block: list[str],
    text_cols: tuple[str, str],
    max_edits: int,
):
    """Join rows in the same ``block`` whose ``text_cols`` (left, right) are within Levenshtein distance ``max_edits``.

    Rows must be distinct on each side. The distance is added as ``edits``. Large blocks also join on deletion
    variants. This loses no matches, as matching strings become equal after at most ``max_edits`` deletions from each.
    """
    right = materialize(right)
    if aggregate(right, block, n="count(*)").where(f"n > {MAX_BLOCK_TEXTS}").isEmpty():
        pairs = lookup_join(left, right, block)
    else:
        left_keyed, right_keyed = (
            _with_blocking_keys(df, text, max_edits)
            for df, text in zip((left, right), text_cols)
        )
        pairs = (
            left_keyed.join(right_keyed.hint("merge"), [*block, "_form"])
            .drop("_form")
            .distinct()
        )
    return pairs.selectExpr(
        "*", f"levenshtein({text_cols[0]}, {text_cols[1]}, {max_edits}) AS edits"
    ).where("edits >= 0")


def _with_blocking_keys(df: DataFrame, text: str, max_edits: int) -> DataFrame:
    variants = f"array({text})"
    for _ in range(max_edits):
        deletions = "transform(sequence(0, length(form)), i -> concat(left(form, i), substring(form, i + 2)))"
        variants = (
            f"array_distinct(flatten(transform({variants}, form -> {deletions})))"
        )
    length = f"CAST(length({text}) AS BIGINT)"
    variant_keys = f"IF({length} <= {MAX_DELETION_VARIANT_LENGTH}, transform({variants}, form -> xxhash64(form)), array())"
    length_keys = f"IF({length} > {MAX_DELETION_VARIANT_LENGTH - max_edits}, sequence({length} - {max_edits}, {length}), array())"
    return df.selectExpr(
        "*", f"explode(concat({variant_keys}, {length_keys})) AS _form"
    )


def jaccard_self_join(members: DataFrame, threshold: float) -> DataFrame:
    """Given (set, element) rows, return pairs ``set_a`` < ``set_b`` with Jaccard ``similarity`` >= ``threshold``.

    The result is exact. Candidates come from prefix filtering (Chaudhuri, Ganti and Kaushik 2006): with elements
    sorted rarest first, matching sets must share a prefix element, so frequent elements past the prefix are skipped.
    Identical sets are deduplicated before the search.
    """
    members = materialize(members.toDF("id", "element").distinct())
    digest = [f"sum(CAST(xxhash64(element, {seed}) AS DECIMAL(38)))" for seed in (1, 2)]
    sets = aggregate(
        members, ["id"], size="count(*)", content=f"struct({', '.join(digest)})"
    )
    sets = materialize(
        lookup_join(
            sets, aggregate(sets, ["content"], original="min(id)"), ["content"]
        ).drop("content")
    )
    distinct_sets = sets.where("id = original").select("id", "size")

    # Elements unique to one set sort first and cannot match, so only shared elements need ranking.
    element_counts = aggregate(members, ["element"], n_sets="count(*)").where(
        "n_sets > 1"
    )
    shared = materialize(
        lookup_join(
            lookup_join(members, element_counts, ["element"]), distinct_sets, ["id"]
        )
    )
    ranked = Sequences.of(shared, ["id"], ["n_sets", "element"]).scan(
        n_commoner=sum_after()
    )
    prefixes = materialize(
        ranked.where(f"n_commoner + 1 >= {threshold} * size").rows.select(
            "element", "id", "size"
        )
    )
    candidates = (
        balanced_join(
            prefixes.toDF("element", "a", "size_a"),
            prefixes.toDF("element", "b", "size_b"),
            ["element"],
        )
        .where(
            f"a < b AND least(size_a, size_b) >= {threshold} * greatest(size_a, size_b)"
        )
        .drop("element")
        .distinct()
    )
    members_a, members_b = (
        shared.selectExpr(f"id AS {side}", "element") for side in "ab"
    )
    intersections = lookup_join(members_a, candidates, ["a"]).join(
        members_b, ["b", "element"]
    )
    scored = aggregate(
        intersections,
        ["a", "b"],
        similarity="count(*) / (first(size_a + size_b) - count(*))",
    )

    matches = scored.where(f"similarity >= {threshold}").union(
        distinct_sets.selectExpr("id", "id", "1D")
    )
    id_map = sets.select("original", "id")
    pairs = balanced_join(
        materialize(matches.join(id_map.toDF("a", "copy_a"), "a")),
        id_map.toDF("b", "copy_b"),
        ["b"],
    )
    return pairs.where("a <> b OR copy_a < copy_b").selectExpr(
        "least(copy_a, copy_b) AS set_a",
        "greatest(copy_a, copy_b) AS set_b",
        "similarity",
    )
