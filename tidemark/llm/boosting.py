"""Gradient-boosted trees for binary classification, trained with DataFrame aggregations and scored in SQL.

Features are quantized into logarithmic bins, and examples with identical bins are pre-aggregated. A single aggregation
computes the gradient histograms for an entire tree level. Only the histograms are collected to the driver, which picks
the splits with the highest second-order gain (Chen and Guestrin, KDD 2016).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row

from tidemark.operators.rollup import aggregate
from tidemark.runtime import materialize

# Each feature has 16 bins between 0 and 1, plus 16 for every further doubling of 1 + feature, up to 1,024 in total.
_BINS_PER_DOUBLING, _LAST_BIN = 16, 1023
# Gradients are summed as fixed-point integers at this scale, so the trees do not depend on row order.
_FIXED_POINT_SCALE = 1 << 16
_L2, _MIN_GAIN = 1.0, 1e-3
_CELLS_PER_TASK = 200_000


@dataclass
class Tree:
    """A binary decision tree in which node 1 is the root and node ``k`` has children ``2k`` and ``2k + 1``."""

    # Maps each internal node to its feature index and the last bin routed to the left child.
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    values: dict[int, float] = field(default_factory=dict)

    def leaf(self, node: int = 1, valued: bool = False) -> str:
        """Return SQL that maps a row's ``bins`` array to its leaf id, or to the leaf value if ``valued`` is true."""
        if node not in self.splits:
            return f"double({self.values[node]})" if valued else str(node)
        feature, last_bin = self.splits[node]
        return f"IF(bins[{feature}] <= {last_bin}, {self.leaf(2 * node, valued)}, {self.leaf(2 * node + 1, valued)})"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble over ``features``, given as numeric SQL expressions. Null and negative values count as 0."""

    features: Sequence[str]
    base: float
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label: str,
        n_trees: int = 12,
        depth: int = 3,
        learning_rate: float = 0.5,
    ) -> BoostedTrees:
        """Train on all rows with a non-null boolean ``label``. If there are none, the model always predicts 0.5."""
        labelled_df = train_df.selectExpr(
            f"{_bin_features(features)} AS bins", f"{label} AS label"
        ).where("label IS NOT NULL")
        cells_df = materialize(
            aggregate(labelled_df, ["bins"], n="count(*)", n_yes="count_if(label)")
        )
        n_cells, n, n_pos = (
            value or 0
            for value in cells_df.selectExpr("count(*)", "sum(n)", "sum(n_yes)").first()
        )
        cells_df = cells_df.coalesce(1 + n_cells // _CELLS_PER_TASK)
        model = cls(features, math.log((n_pos + 1) / (n - n_pos + 1)), [])
        for _ in range(n_trees if 0 < n_pos < n else 0):
            gradients_df = cells_df.selectExpr(
                "*", f"{model._probability()} AS p"
            ).selectExpr(
                "bins",
                f"CAST({_FIXED_POINT_SCALE} * (n_yes - n * p) AS BIGINT) AS gradient",
                f"CAST({_FIXED_POINT_SCALE} * n * p * (1 - p) AS BIGINT) AS curvature",
            )
            tree = _grow_tree(gradients_df, depth, learning_rate)
            if not tree.splits:
                break
            model.trees.append(tree)
        return model

    def probability(self) -> str:
        """Return a SQL expression for the predicted probability of the positive class."""
        return f"transform(array({_bin_features(self.features)}), bins -> {self._probability()})[0]"

    def _probability(self) -> str:
        log_odds = " + ".join(
            [f"double({self.base})", *(tree.leaf(valued=True) for tree in self.trees)]
        )
        return f"1 / (1 + exp(-({log_odds})))"


def _bin_features(features: Sequence[str]) -> str:
    bin_exprs = (
        f"CAST({_BINS_PER_DOUBLING} * log2(1 + greatest(0, {feature})) AS INT)"
        for feature in features
    )
    return f"array({', '.join(f'least({_LAST_BIN}, {expr})' for expr in bin_exprs)})"


def _grow_tree(gradients_df: DataFrame, depth: int, learning_rate: float) -> Tree:
    tree = Tree()
    for level in range(depth):
        level_df = gradients_df.selectExpr("*", f"{tree.leaf()} AS node").where(
            f"node >= {1 << level}"
        )
        bins_df = level_df.selectExpr("*", "posexplode(bins) AS (feature, bin)")
        sums_df = aggregate(
            bins_df,
            ["node", "feature", "bin"],
            gradient="sum(gradient)",
            curvature="sum(curvature)",
        )
        histograms: dict[int, dict[int, list[Row]]] = defaultdict(
            lambda: defaultdict(list)
        )
        for row in sorted(sums_df.collect()):
            histograms[row.node][row.feature].append(row)

        n_splits = len(tree.splits)
        for node, by_feature in histograms.items():
            candidates = (
                candidate
                for histogram in by_feature.values()
                for candidate in _candidate_splits(histogram)
            )
            gain, split, steps = max(
                candidates, key=lambda candidate: candidate[0], default=(0, None, None)
            )
            if gain > _MIN_GAIN:
                tree.splits[node] = split
                tree.values.update(
                    {
                        2 * node + side: learning_rate * step
                        for side, step in enumerate(steps)
                    }
                )
        if len(tree.splits) == n_splits:
            break
    return tree


def _candidate_splits(
    histogram: list[Row],
) -> Iterable[tuple[float, tuple[int, int], list[float]]]:
    """Yield the gain, (feature, bin) and per-child Newton steps of each split between adjacent non-empty bins."""
    gradient = sum(row.gradient for row in histogram)
    hessian = sum(row.curvature for row in histogram)
    left_gradient = left_hessian = 0
    for row, next_row in zip(histogram, histogram[1:]):
        left_gradient = left_gradient + row.gradient
        left_hessian = left_hessian + row.curvature
        sides = [
            (left_gradient, left_hessian),
            (gradient - left_gradient, hessian - left_hessian),
        ]
        gain = sum(
            side[0] * _newton_step(*side) for side in sides
        ) - gradient * _newton_step(gradient, hessian)
        yield gain / _FIXED_POINT_SCALE, (row.feature, (row.bin + next_row.bin) // 2), [
            _newton_step(*side) for side in sides
        ]


def _newton_step(gradient: int, hessian: int) -> float:
    return gradient / (hessian + _L2 * _FIXED_POINT_SCALE)
