"""Test the quality classifier's scores and gradients, training data sampling, and held-out accuracy."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows_equal, create_df, rows_of
from tidemark.llm.byte_network import (
    CHUNK_BYTES,
    CHUNK_STRIDE,
    COPIED,
    COPY_BYTES,
    COPY_REACH,
    FILTER_BYTES,
    PADDING,
    ByteNetwork,
)
from tidemark.llm.quality import drop_low_quality, fit_quality_model, quality_score

LABELS = "doc_id bigint, label int"


def generate_low_quality_text(seed):
    # Deliberately corrupt the text to produce a negative example.
    words = generate_text(seed, 80).split()
    repetitive_text = " ".join(word for word in words[:5] for _ in range(30))
    return [" | ".join(words), "!! ".join(words).upper(), repetitive_text][seed % 3]


ROWS = [
    (i, generate_low_quality_text(i) if i % 4 == 0 else generate_text(i, 20 + i), "a")
    for i in range(400)
]


def labels(spark, doc_ids):
    return create_df(
        spark, [(doc_id, int(doc_id % 4 > 0)) for doc_id in doc_ids], LABELS
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = create_df(
        spark, [(None, 0), (9001, None), (9007, 1), (9007, 1), (123456, 0)], LABELS
    )
    return fit_quality_model(
        documents(spark, ROWS + EDGE_CASE_ROWS),
        labels(spark, range(250)).union(edge_case_labels),
    )


def encode_chunk(chunk):
    symbols = [*chunk, *[PADDING] * (CHUNK_BYTES - len(chunk))]
    for end in range(COPY_BYTES, len(chunk) + 1):
        if (
            chunk[end - COPY_BYTES : end]
            in chunk[max(0, end - COPY_BYTES - COPY_REACH) : end - 1]
        ):
            symbols[end - 1] = COPIED
    return symbols


def compute_reference_score(model, text):
    data = (text or "").encode()
    last_start = max(0, len(data) - CHUNK_BYTES)
    logits = []
    for start in [*range(0, last_start, CHUNK_STRIDE), last_start]:
        windows = np.lib.stride_tricks.sliding_window_view(
            encode_chunk(data[start : start + CHUNK_BYTES]), FILTER_BYTES
        )
        pooled = model.filters[np.arange(FILTER_BYTES), windows].sum(axis=1).max(axis=0)
        logits.append(
            np.maximum(0, pooled @ model.hidden + model.hidden_bias) @ model.output
        )
    return float(1 / (1 + np.exp(-np.mean(logits) - model.output_bias[0])))


def test_drops_held_out_low_quality_rows_and_preserves_clean_rows(spark, model):
    held_out = ROWS[250:]
    filtered = drop_low_quality(documents(spark, held_out), model)
    assert_rows_equal(
        filtered, with_conflicting_columns([row for row in held_out if row[0] % 4])
    )


def test_scores_match_reference_convolution(spark, model):
    # Include partially corrupted texts to cover intermediate scores.
    rows = EDGE_CASE_ROWS + [
        (i, generate_text(i, i) + generate_low_quality_text(i), "a")
        for i in range(0, 200, 7)
    ]
    scores = documents(spark, rows).select("doc_id", quality_score(model))
    assert_rows_equal(
        scores,
        [(doc_id, compute_reference_score(model, text)) for doc_id, text, _ in rows],
        tolerance=1e-4,
    )


def test_end_of_long_text_affects_score(model):
    clean_text = generate_text(1, 5000)
    clean_score, corrupted_score = model.probabilities(
        pa.array([clean_text, clean_text + generate_low_quality_text(0) * 400])
    )
    assert clean_score > 0.7 > corrupted_score


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(0)
    network = replace(
        model, filters=rng.normal(0, 0.1, model.filters.shape), output=model.output / 10
    )
    symbols = rng.integers(0, 256, (CHUNK_BYTES, 6))
    y_true = np.arange(6) % 2 == 0

    def compute_loss(**overrides):
        texts = pa.array([chunk.tobytes() for chunk in symbols.T.astype(np.uint8)])
        scores = replace(network, **overrides).probabilities(texts)
        return -np.log(np.where(y_true, scores, 1 - scores)).mean()

    for (name, weights), gradient in zip(
        vars(network).items(), network._gradients(symbols, y_true), strict=True
    ):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_delta = (
            compute_loss(**{name: weights + step})
            - compute_loss(**{name: weights - step})
        ) / 2
        assert loss_delta == pytest.approx(np.sum(gradient * step), rel=1e-3)


def test_training_sample_is_bounded_and_deterministic(spark, monkeypatch):
    monkeypatch.setattr(ByteNetwork, "fit", lambda texts, *_: texts.to_pylist())
    docs = documents(spark, ROWS)
    labels_df = labels(spark, range(400))
    sample = fit_quality_model(docs, labels_df, max_examples=30)
    assert len(sample) == 30 and set(sample) <= {text.encode() for _, text, _ in ROWS}
    capped_sample = fit_quality_model(
        docs.repartition(5), labels_df.repartition(2), max_examples=30, max_bytes=9000
    )
    assert (
        0 < sum(map(len, capped_sample)) <= 9000
        and capped_sample == sample[: len(capped_sample)]
    )


@pytest.mark.parametrize(("labelled", "n_kept"), [([], 8), ([1, 2], 8), ([0, 4], 0)])
def test_prediction_is_constant_when_a_class_is_missing(spark, labelled, n_kept):
    docs = documents(spark, ROWS[:8])
    assert (
        drop_low_quality(docs, fit_quality_model(docs, labels(spark, labelled))).count()
        == n_kept
    )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert not rows_of(
        drop_low_quality(docs, fit_quality_model(docs, labels(spark, range(8))))
    )
