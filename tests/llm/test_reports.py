"""Test the built-in reports on the sample datasets."""

import re
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.test_simhash import fingerprint
from tests.support.compare import assert_rows_equal, rows_of
from tidemark.llm import queries, statements


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    }


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.exact_copy_groups, statements.EXACT_COPY_GROUPS),
        (queries.language_model_scores, statements.LANGUAGE_MODEL_SCORES),
    ],
    ids=["exact_copy_groups", "language_model_scores"],
)
def test_report_matches_reference_sql(spark, folder, report, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        expected = conn.sql(statement)
        actual = report(spark, folder)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall(), tolerance=1e-6)


def test_quality_predictions_are_accurate_on_held_out_documents(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sf_dir}/labels.parquet").to_pylist()
    }
    scores = rows_of(queries.quality_scores(spark, sf_dir))
    for doc_id, held_out, score, predicted in scores:
        assert (
            held_out == (crc32(str(doc_id).encode()) % 4 == 2)
            and 0 <= score <= 1
            and predicted == (score >= 0.7)
        )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in scores
                    if row[1] and true_labels.get(row[0]) == label
                ]
            )
            >= 0.95
        )


@pytest.mark.parametrize(
    "report", [queries.secret_report, queries.personal_data_report]
)
def test_span_reports_have_consistent_counts_and_ignore_plain_prose(
    spark, folder, texts, report
):
    rows = report(spark, folder).toArrow().to_pylist()
    assert len(rows) == len(texts) and any(row["spans"] for row in rows)
    for row in rows:
        reported_count = sum(
            value for name, value in row.items() if name.startswith("n_")
        )
        spans = re.findall("[^,]+", row["spans"])
        assert reported_count <= len(spans)
        assert (row["base_sha256"] == sha256(row["spans"].encode()).hexdigest()) == (
            reported_count == len(spans)
        )
        assert not spans or re.search("[0-9]", texts[row["doc_id"]])


def test_fingerprints_are_reported_as_unsigned_hex(spark, folder, texts):
    actual = queries.near_copy_groups(spark, folder).select("doc_id", "fingerprint")
    assert_rows_equal(
        actual,
        [
            (doc_id, f"{fingerprint(text) % 2**64:016x}")
            for doc_id, text in texts.items()
        ],
    )


def test_checksums_match_token_ids(spark, folder, texts, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in texts.items()
    }
    chunks = rows_of(queries.packed_sequences(spark, folder))
    assert sum(chunk[2] for chunk in chunks) == sum(map(len, ids.values()))
    for doc_id, start, length, checksum, doc_tokens, *_ in chunks:
        assert (checksum, doc_tokens) == (
            crc32(np.array(ids[doc_id][start : start + length], "<u4")),
            len(ids[doc_id]),
        )
