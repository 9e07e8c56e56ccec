"""Lightweight models, trained in Spark on all rows outside the holdout set."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from tidemark.functions.text import literal
from tidemark.operators.joins import lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.runtime import collect_bounded, evaluate_once, materialize

MAX_SOURCES = 10_000


@dataclass(frozen=True)
class Predictions:
    """Predictions for every row, with evaluation metrics on the holdout set."""

    rows: DataFrame
    quality: dict[str, float | None]


def with_probability(
    df: DataFrame, label_col: str, features: Sequence[str], output_col: str
) -> DataFrame:
    """Fit a logistic regression on the labelled rows that are not ``held_out``, and score every row.

    ``features`` are SQL expressions that must not be null. The fitted model is also applied as a SQL expression.
    """
    training = df.where(f"NOT held_out AND {label_col} IS NOT NULL").selectExpr(
        f"CAST({label_col} AS DOUBLE) AS label",
        f"CAST(array({', '.join(features)}) AS array<double>) AS inputs",
    )
    training = training.select(
        "label", array_to_vector("inputs").alias("features")
    ).persist()
    try:
        n_rows, n_positive = training.selectExpr(
            "count(*)", "count_if(label = 1)"
        ).first()
        logit = f"{math.log((n_positive + 1) / (n_rows - n_positive + 1))!r}D"
        if 0 < n_positive < n_rows:
            regression = GeneralizedLinearRegression(
                family="binomial", regParam=10 / n_rows, tol=0.01, maxIter=10
            )
            model = regression.fit(training)
            terms = (
                f"({float(weight)!r}D) * ({feature})"
                for weight, feature in zip(model.coefficients, features)
            )
            logit = " + ".join([f"{model.intercept!r}D", *terms])
    finally:
        training.unpersist()
    return df.selectExpr("*", f"1 / (1 + exp(-({logit}))) AS {output_col}")


def held_out_auc(
    scored: DataFrame, label_col: str, probability_col: str
) -> dict[str, float | None]:
    """Return the count and ROC AUC of the labelled holdout rows. AUC is ``None`` unless both classes are present."""
    holdout = scored.where(f"held_out AND {label_col} IS NOT NULL").selectExpr(
        f"CAST({label_col} AS DOUBLE) AS label", probability_col
    )
    n_rows, n_positive = holdout.selectExpr("count(*)", "count_if(label = 1)").first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=probability_col)
    return {
        "n_held_out": n_rows,
        "auc": evaluator.evaluate(holdout) if 0 < n_positive < n_rows else None,
    }


def with_local_majority(
    df: DataFrame, label_col: str, output_col: str, cells_per_degree: Sequence[int]
) -> DataFrame:
    """Predict a label from ``longitude`` and ``latitude`` by majority vote of the training rows in the same grid cell.

    Grids are ordered from fine to coarse. Uses the finest cell whose top label has at least three votes and a majority,
    falling back to the finest cell with any votes, and then to the most frequent label overall.
    """

    def cell_expr(resolution: int) -> str:
        return f"xxhash64({resolution}, floor(longitude * {resolution}), floor(latitude * {resolution}))"

    resolutions = [*cells_per_degree, 0]
    cells = f"array({', '.join(map(cell_expr, resolutions))})"
    votes = df.where(f"NOT held_out AND {label_col} IS NOT NULL").selectExpr(
        f"explode({cells}) AS cell", label_col
    )
    top_labels = aggregate(
        aggregate(votes, ["cell", label_col], votes="count(*)"),
        ["cell"],
        leader=f"min_by({label_col}, struct(-votes, {label_col}))",
        is_doubtful="max(votes) < 3 OR 2 * max(votes) <= sum(votes)",
    )

    # The grids are nested, so all rows in the same finest cell share their coarser cells and their prediction.
    with_cell = df.selectExpr("*", f"{cell_expr(resolutions[0])} AS _finest")
    finest_cells = aggregate(
        with_cell, ["_finest"], longitude="min(longitude)", latitude="min(latitude)"
    )
    candidates = lookup_join(
        finest_cells.selectExpr("_finest", f"posexplode({cells}) AS (level, cell)"),
        top_labels,
        ["cell"],
    )
    predictions = aggregate(
        candidates,
        ["_finest"],
        **{output_col: "min_by(leader, struct(is_doubtful, level))"},
    )
    return lookup_join(with_cell, predictions, ["_finest"], "left").drop("_finest")


def fit_dawid_skene(
    votes: DataFrame,
    item_col: str,
    source_col: str,
    vote_col: str,
    n_iter: int,
    initial_accuracy: float,
) -> DataFrame:
    """Infer item labels from boolean votes while estimating each source's accuracy (Dawid and Skene 1979).

    Returns ``n_votes``, ``n_true`` and the probability ``p`` per item. Votes are pre-aggregated once into counts per
    item and source. Each iteration is then a single aggregation that collects one value per source.
    """
    vote_counts = aggregate(
        votes,
        [item_col, f"{source_col} AS source"],
        yes=f"count_if({vote_col})",
        no=f"count_if(NOT {vote_col})",
    )
    items = aggregate(
        vote_counts,
        [item_col],
        n_votes="sum(yes + no)",
        n_true="sum(yes)",
        tallies="sort_array(collect_list(struct(source, yes, no)))",
    )
    items = materialize(items)

    def with_posterior(accuracies: dict[str, float]) -> DataFrame:
        log_odds = ", ".join(
            f"{literal(name)}, {math.log(a / (1 - a))!r}D"
            for name, a in accuracies.items()
        )
        weight = (
            f"map({log_odds})[t.source]"
            if accuracies
            else f"{math.log(initial_accuracy / (1 - initial_accuracy))!r}D"
        )
        return evaluate_once(
            items,
            "p",
            f"1 / (1 + exp(-aggregate(tallies, 0D, (s, t) -> s + (t.yes - t.no) * {weight})))",
        )

    source_accuracies = {}
    for _ in range(n_iter - 1):
        scored_votes = with_posterior(source_accuracies).select("p", inline("tallies"))
        estimates = aggregate(
            scored_votes,
            ["source"],
            accuracy="(1 + sum(yes * p + no * (1 - p))) / (2 + sum(yes + no))",
        )
        source_accuracies = dict(
            collect_bounded(estimates, MAX_SOURCES, "sources of votes")
        )
    return with_posterior(source_accuracies).drop("tallies")
