"""Score document quality with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from tidemark.llm.byte_network import ByteNetwork
from tidemark.llm.documents import to_bytes, sample_by_hash
from tidemark.runtime import materialize


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 8192,
    max_bytes: int = 32 << 20,
    n_steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier on ``labels_df`` (``doc_id`` and a 0/1 ``label``), using only the text bytes as input.

    The model is fitted on the driver, on a deterministic sample of at most ``max_examples`` full texts totalling at
    most ``max_bytes``. Rows with a null id or label, and labels without a matching document, are ignored.
    With no examples the model accepts every text, and with examples of only one class it always predicts that class.
    """
    valid_labels_df = labels_df.where("label IS NOT NULL").selectExpr(
        "doc_id", "CAST(label AS BOOLEAN) AS label"
    )
    matched_labels_df = valid_labels_df.join(
        docs.select("doc_id"), "doc_id", "left_semi"
    ).distinct()
    sampled_labels_df = broadcast(
        sample_by_hash(materialize(matched_labels_df), "doc_id", max_examples, seed)
    )
    texts_df = docs.select("doc_id", to_bytes("text").alias("text")).where(
        f"octet_length(text) <= {max_bytes}"
    )
    labelled_df = texts_df.join(sampled_labels_df, "doc_id").selectExpr(
        "xxhash64(*) AS example", "text", "label"
    )
    examples_df = materialize(labelled_df.distinct())

    sizes = (
        examples_df.selectExpr("example", "octet_length(text) AS size")
        .orderBy("example")
        .take(max_examples)
    )
    within_budget = sizes[
        : np.cumsum([row.size for row in sizes]).searchsorted(max_bytes, "right")
    ]
    sample = (
        examples_df.where(
            f"example <= {within_budget[-1].example}L" if within_budget else "false"
        )
        .toArrow()
        .sort_by("example")
    )
    return ByteNetwork.fit(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), n_steps, seed
    )


def quality_score(model: ByteNetwork, text: str | Column = "text") -> Column:
    """Return the probability of label 1 for a full text of any length. Null and empty texts score as a blank chunk."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    return arrow_udf(score, "double").asNondeterministic()(to_bytes(text))


def drop_low_quality(
    docs: DataFrame, model: ByteNetwork, min_score: float = 0.7
) -> DataFrame:
    """Keep rows whose :func:`quality_score` is at least ``min_score``. Each row is scored only on its own text."""
    return docs.where(quality_score(model) >= min_score)
