"""Sort-based exact deduplication using only DataFrame operations.

The normalised texts are range-partitioned on sampled splitters. Spark's external sort makes equal texts adjacent, and
each text is compared in full with the previous one. Equality is never decided by a hash.

A splitter is a short key: the text's prefix, then its digest, then a hash of its id and input partition. This avoids
skew, because texts with a common prefix, duplicate texts and even duplicate rows can span multiple ranges. When a run
of duplicates crosses a range boundary, only the first row of each part is compared across ranges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tidemark.llm.documents import TEXT, WHITE_SPACE, filter_by_keys, row_key
from tidemark.llm.splitters import Splitters, sample_for_splitters
from tidemark.runtime import materialize, get_shuffle_partitions

WITHOUT_WHITE_SPACE = reduce(
    lambda expr, char: f"replace({expr}, chr({ord(char)}))", WHITE_SPACE, TEXT
)
LONGEST_FIRST = f"-length({TEXT})"

_PREFIX_BYTES = 24
_KEY = row_key("text")


def find_exact_duplicates(
    docs: DataFrame, normalised: str = WITHOUT_WHITE_SPACE, preference: str = "0"
) -> DataFrame:
    """Group documents with identical normalised text.

    ``normalised`` and ``preference`` are SQL expressions over ``docs``. Each group keeps the row with the lowest
    ``preference``, breaking ties by smallest id. Returns one row per input row, with ``doc_id``, ``keep_id`` (the id
    of the kept row), ``group_size``, ``kept`` and the ``text_sha256`` of the normalised text.

    Null and empty texts form one group, and null ids sort last. Duplicate rows are counted separately, and at most one
    of them is kept. Texts are compared in full regardless of length. Empty input returns an empty DataFrame.
    """
    flagged_df = _judged(docs, normalised, preference)
    return flagged_df.select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_copies(
    docs: DataFrame, normalised: str = WITHOUT_WHITE_SPACE, preference: str = "0"
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows kept by :func:`find_exact_duplicates` with all their columns.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    return filter_by_keys(
        docs, _KEY, _judged(docs, normalised, preference).where("kept")
    )


def _judged(docs: DataFrame, normalised: str, preference: str) -> DataFrame:
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    sample_df = _with_sort_keys(
        sample_for_splitters(docs, n_partitions), normalised, preference
    )
    splitters = Splitters.of(sample_df.select("address"), n_partitions)
    runs_df = materialize(
        _find_duplicate_runs(_with_sort_keys(docs, normalised, preference), splitters)
    )

    # Only a partition's first and last runs can cross a boundary, so this has at most two narrow rows per partition.
    merged_runs_df = runs_df.where("cut_content IS NOT NULL").selectExpr(
        "slice",
        "run",
        "min(best) OVER (PARTITION BY cut_content) AS best_of_all",
        "sum(size) OVER (PARTITION BY cut_content) AS size_of_all",
    )
    return runs_df.join(broadcast(merged_runs_df), ["slice", "run"], "left").selectExpr(
        "rank.key AS key",
        "coalesce(best_of_all, best).key.doc_id AS keep_id",
        "coalesce(size_of_all, size) AS group_size",
        "starts_run AND rank = coalesce(best_of_all, best) AS kept",
        "text_sha256",
    )


def _with_sort_keys(docs: DataFrame, normalised: str, preference: str) -> DataFrame:
    """Compute each row's ``content``, its ``rank`` among duplicates, and its short range-partition key ``address``."""
    content_df = docs.selectExpr(
        f"CAST(coalesce({normalised}, '') AS BINARY) AS content",
        f"struct({preference} AS preference, {_KEY} AS key, spark_partition_id() AS part) AS rank",
    )
    hashed_df = content_df.selectExpr("*", "sha2(content, 256) AS text_sha256")
    return hashed_df.selectExpr("*", f"{_address('hex(xxhash64(rank))')} AS address")


def _address(suffix: str) -> str:
    prefix = (
        f"rpad(hex(substring(content, 1, {_PREFIX_BYTES})), {2 * _PREFIX_BYTES}, '0')"
    )
    return f"concat({prefix}, text_sha256, {suffix})"


def _find_duplicate_runs(df: DataFrame, splitters: Splitters) -> DataFrame:
    """Sort each partition and find runs of duplicates. Retain content only for runs that cross a range boundary."""
    partitioned_df = df.selectExpr(
        "content", "rank", "text_sha256", f"{splitters.slice_of('address')} AS slice"
    )
    sort_window = "PARTITION BY slice ORDER BY content, rank"
    flagged_df = partitioned_df.repartitionById(splitters.n_slices, "slice").selectExpr(
        "*", f"content IS DISTINCT FROM lag(content) OVER ({sort_window}) AS starts_run"
    )
    min_key, max_key = _address("''"), _address("'~'")
    spans_partitions = f"{splitters.slice_of(min_key)} < {splitters.slice_of(max_key)}"
    numbered_df = flagged_df.selectExpr(
        "slice",
        "rank",
        "text_sha256",
        "starts_run",
        f"count_if(starts_run) OVER ({sort_window} ROWS UNBOUNDED PRECEDING) AS run",
        f"IF(starts_run AND {spans_partitions}, content, NULL) AS cut_content",
    )
    run_window = "OVER (PARTITION BY slice, run)"
    return numbered_df.selectExpr(
        "*", f"min(rank) {run_window} AS best", f"count(*) {run_window} AS size"
    )
