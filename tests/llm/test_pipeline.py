"""End-to-end tests of the corpus pipeline stages on synthetic documents."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.llm.test_quality import generate_low_quality_text
from tests.support.compare import create_df, rows_of
from tidemark.llm.queries import SCHEMAS
from tidemark.runtime import materialize_as_table

CLEAN_DOCS = {i: generate_text(i, 3000 if i < 5 else 60) for i in range(120)}
# Deliberately corrupted or duplicated documents that the pipeline should remove.
LOW_QUALITY_DOCS = {i: generate_low_quality_text(i) for i in range(200, 260)}
EXACT_DUPLICATES = {300 + i: CLEAN_DOCS[i % 10] for i in range(30)}
NEAR_DUPLICATES = {400 + i: CLEAN_DOCS[i] + " end" for i in range(5)}


def make_document_row(doc_id, text, source):
    return doc_id, text, "xx", source, None if text is None else len(text)


ROWS = [
    make_document_row(doc_id, text, "abc"[doc_id % 3])
    for doc_id, text in (
        CLEAN_DOCS | LOW_QUALITY_DOCS | EXACT_DUPLICATES | NEAR_DUPLICATES
    ).items()
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, vocabulary):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS), None)
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    for name, rows in {"documents": ROWS, "labels": labels}.items():
        create_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return str(corpus_dir)


def test_each_stage_transforms_previous_stage_output(
    spark, folder, vocabulary, monkeypatch
):
    stage_outputs = []

    def materialize_and_record(df):
        stage_outputs.append(materialize_as_table(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_as_table", materialize_and_record)
    assert corpus_pipeline.run(spark, folder) is stage_outputs[-1]
    assert all(
        df.dtypes == create_df(spark, [], SCHEMAS["documents"]).dtypes
        for df in stage_outputs[:-1]
    )
    filtered, exact_deduped, near_deduped, mixed, packed = map(rows_of, stage_outputs)
    assert sorted(row[0] for row in filtered) == sorted(
        CLEAN_DOCS | EXACT_DUPLICATES | NEAR_DUPLICATES
    )
    assert sorted(row[0] for row in exact_deduped) == sorted(
        CLEAN_DOCS | NEAR_DUPLICATES
    )
    assert sorted(near_deduped) == ROWS[: len(CLEAN_DOCS)]

    n_words = sum(len(split_words(text)) for text in CLEAN_DOCS.values())
    assert sum(len(split_words(row[1])) for row in mixed) == pytest.approx(
        1.5 * n_words, abs=1.5
    )
    assert all(
        CLEAN_DOCS[doc_id].startswith(text) and n_chars == len(text)
        for doc_id, text, _, _, n_chars in mixed
    )

    tokenizer = Tokenizer.from_file(vocabulary)
    remaining_tokens = Counter()
    for doc_id, text, *_ in mixed:
        remaining_tokens[doc_id] += (
            len(tokenizer.encode(text, add_special_tokens=False)) + 1
        )
    for doc_id, _, length, *_ in packed:
        remaining_tokens[doc_id] -= length
    assert not any(remaining_tokens.values())


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, folder, name, rows
):
    docs = documents(
        spark, [make_document_row(*row) for row in rows], SCHEMAS["documents"]
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    assert result.dtypes == docs.dtypes or name == "packing"
    ids = {row[0] for row in rows_of(result)}
    assert ids <= {row[0] for row in rows} and (9007 in ids) == bool(rows)
