"""Test that sequence packing preserves the tokenizer's token ids exactly."""

import json
import os
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import LARGE_SCALE_CONF, EDGE_CASE_ROWS, documents, generate_text
from tests.support.compare import assert_rows_equal, rows_of
from tidemark.llm.packing import pack_documents
from tidemark.llm.tokens import Encoder
from tidemark.operators import sequences
from tidemark.runtime import session_settings

ROWS = [*EDGE_CASE_ROWS, *((i, generate_text(i, 3 * i), "a") for i in range(60))]
FRAGMENTS = [
    *" \t\n\x0b\x0c\r\x1c\x85 .,'!<|>1İßΣǅªµ́😀",
    "'s",
    "'RE",
    "The",
    "über",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(Path(vocabulary).read_text("utf-8"))


def test_splits_token_ids_into_power_of_two_chunks(spark, vocabulary, tokenizer):
    expected = []
    for doc_id, text, _ in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        start = 0
        while start < len(ids):
            length = min(256, 1 << (len(ids) - start).bit_length() - 1)
            expected.append(
                (
                    doc_id,
                    start,
                    length,
                    len(ids),
                    np.array(ids[start : start + length], "<u4").tobytes(),
                )
            )
            start += length

    packed = rows_of(
        pack_documents(documents(spark, ROWS), vocabulary, end_id=2, max_tokens=256)
    )
    assert_rows_equal([row[:5] for row in packed], expected)
    buckets = sorted(Counter(row[2] for row in expected).items())
    positions = [
        (length, position) for length, size in buckets for position in range(size)
    ]
    assert_rows_equal(
        [(row[2], *row[5:]) for row in packed],
        [
            (length, sequence_id, 0, position)
            for sequence_id, (length, position) in enumerate(positions)
        ],
    )


def test_sequences_are_independent_of_partitioning(spark, vocabulary):
    packed = rows_of(pack_documents(documents(spark, ROWS), vocabulary, 2))
    with session_settings(
        spark, LARGE_SCALE_CONF | {"spark.sql.shuffle.partitions": "3"}
    ):
        assert_rows_equal(
            pack_documents(documents(spark, ROWS[::-1]).repartition(2), vocabulary, 2),
            packed,
        )


def test_epochs_of_same_document_are_rarely_adjacent(spark, vocabulary):
    packed = pack_documents(
        documents(spark, ROWS[len(EDGE_CASE_ROWS) :] * 2), vocabulary, 2, max_tokens=16
    )
    ordered_chunks = [
        row[1:]
        for row in sorted(rows_of(packed.select("sequence_id", "doc_id", "start")))
    ]
    assert sum(a == b for a, b in pairwise(ordered_chunks)) < len(ordered_chunks) / 20


def test_heavily_duplicated_row_gets_contiguous_ids_without_partition_skew(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(sequences, "FEW_ROWS", 100)
    docs = documents(spark, ROWS[-20:] + [(None, None, None)] * 2000)
    with session_settings(spark, LARGE_SCALE_CONF):
        packed = rows_of(
            pack_documents(docs, vocabulary, 2).selectExpr(
                "sequence_id", "spark_partition_id()"
            )
        )
    assert len(packed) > 2000 and sorted(
        sequence_id for sequence_id, _ in packed
    ) == list(range(len(packed)))
    assert (
        max(Counter(partition_id for _, partition_id in packed).values())
        < len(packed) / 4
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, tokenizer, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, n_ids = encoder.encode(pa.array(texts))
    assert encoder.goes_by_word
    assert [part.tolist() for part in np.split(ids, n_ids.cumsum()[:-1])] == expected


def test_whitespace_preserving_tokenizer_encodes_full_texts(vocabulary):
    config = json.loads(Path(vocabulary).read_text("utf-8"))
    config["pre_tokenizer"] = config["pre_tokenizer"]["pretokenizers"][-1]
    encoder = Encoder(json.dumps(config))
    text = "Two words"
    assert not encoder.goes_by_word
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == Tokenizer.from_str(json.dumps(config)).encode(text).ids
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert not rows_of(pack_documents(documents(spark, []), vocabulary, 2))


def test_max_tokens_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), os.devnull, 2, max_tokens=1000)
