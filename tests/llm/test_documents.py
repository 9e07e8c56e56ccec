"""Test that operators returning full rows distinguish rows that share an id and text but differ in another column."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support.compare import assert_rows_equal, create_df, rows_of
from tidemark.llm import exact_dedup, mixing, simhash

SCHEMA = (
    "doc_id bigint, text string, source string, lang string, others map<string, int>"
)
DUPLICATE_ID_ROWS = [
    (doc_id, text, "web", lang, {"n": i})
    for doc_id, text in [
        (7, "one two three four five"),
        (None, "six seven eight nine ten"),
    ]
    for i, lang in enumerate(["de", "en", None, "en"])
]


def in_order(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_df(spark, rows, SCHEMA).coalesce(1)


@pytest.mark.parametrize(
    "drop", [exact_dedup.drop_exact_copies, simhash.drop_near_copies]
)
def test_dedup_is_independent_of_input_order(spark, drop):
    deduplicated = rows_of(drop(in_order(spark, DUPLICATE_ID_ROWS)))
    assert len(deduplicated) == 2
    assert_rows_equal(drop(in_order(spark, DUPLICATE_ID_ROWS[::-1])), deduplicated)


def test_mixing_preserves_rows_with_duplicate_ids(spark):
    docs = in_order(spark, [*DUPLICATE_ID_ROWS, DUPLICATE_ID_ROWS[0]])
    assert_rows_equal(
        mixing.mix_sources(docs, mixing.MixConfig("1", share=2, max_epochs=2)),
        2 * rows_of(docs),
    )
