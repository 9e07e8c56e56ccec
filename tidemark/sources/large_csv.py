"""Split large CSV files into numbered records across many tasks, without a full shuffle.

Quoted fields can contain line breaks, so a task cannot find the first record boundary in its split on its own. The
first pass summarizes each split for both possible start states, inside or outside quotes. An ordered scan of those
summaries resolves each split's start state, and the second pass numbers the records. Only the lines of multiline
records are shuffled, to reassemble them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from tidemark.functions.text import full_match
from tidemark.kernels.quotes import QUOTE_STATE_TYPE, follow_quotes
from tidemark.operators.columns import with_columns
from tidemark.operators.joins import lookup_join
from tidemark.operators.rollup import aggregate
from tidemark.operators.sequences import Sequences, previous, sum_before
from tidemark.runtime import materialize, materialize_as_table
from tidemark.sources.landing import read_lines


def split_records(files: DataFrame, open_quote_pattern: str) -> DataFrame:
    """Return each ``record`` with its zero-based index ``_at`` in the file and the columns of ``files``.

    ``open_quote_pattern`` matches a line that starts a record and ends inside a quoted field. A record with an
    unterminated quote runs to the end of the file and cannot be parsed, so only its first line is returned.
    """
    lines = _with_parser_state(read_lines(files), open_quote_pattern)
    with_start_state = lines.join(
        materialize_as_table(_compute_split_start_states(lines).join(files, "path")),
        ["path", "split"],
    )
    numbered = materialize(
        with_start_state.selectExpr(
            *files.columns,
            "place",
            "line",
            "records_before + progress.started[starts_quoted] - 1 AS _at",
            "opens OR progress.continues[starts_quoted] AS is_partial",
            "progress.ends_quoted[starts_quoted] AS ends_quoted",
        ).where(r"is_partial OR line NOT IN ('', '\r')")
    )
    fragments = numbered.where("is_partial")
    record_bounds = aggregate(
        fragments,
        ["path", "_at"],
        never_closes="every(ends_quoted)",
        start="min(place)",
    )
    retained_lines = lookup_join(fragments, record_bounds, ["path", "_at"]).where(
        "NOT never_closes OR place = start"
    )
    concat_lines_expr = (
        r"array_join(sort_array(collect_list(struct(place, line))).line, '\n')"
    )
    reassembled = aggregate(
        retained_lines, [*files.columns, "_at"], line=concat_lines_expr
    )
    records = (
        numbered.where("NOT is_partial").select(reassembled.columns).union(reassembled)
    )
    return records.selectExpr(
        *files.columns,
        "_at",
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS record",
    )


def _with_parser_state(lines: DataFrame, open_quote_pattern: str) -> DataFrame:
    flagged = with_columns(
        lines,
        split="place.file_block_start",
        opens=f"""contains(line, '"') AND {full_match("line", open_quote_pattern)}""",
        stays_open=f"""NOT contains(line, '"') OR {full_match("concat(char(34), line)", open_quote_pattern)}""",
    )
    quote_state_udf = arrow_udf(follow_quotes, QUOTE_STATE_TYPE).asNondeterministic()
    input_exprs = (
        "xxhash64(path, split)",
        "opens",
        "stays_open",
        r"line IN ('', '\r')",
    )
    return flagged.withColumn("progress", quote_state_udf(*map(expr, input_exprs)))


def _compute_split_start_states(lines: DataFrame) -> DataFrame:
    """Compute each split's initial quote state ``starts_quoted`` (0 or 1) and record offset ``records_before``.

    Like a line, a split either preserves the incoming quote state, toggles it, or resets it to a fixed value.
    Its start state therefore depends on the last split that reset the state and the number of toggles since.
    """
    splits = aggregate(
        lines,
        ["path", "split"],
        opens="max_by(progress.ends_quoted[0], place.row)",
        stays_open="max_by(progress.ends_quoted[1], place.row)",
        started="array(max(progress.started[0]), max(progress.started[1]))",
    )
    start_states = (
        Sequences(splits, ["path"], ["split"])
        .scan(swaps=sum_before("int(opens AND NOT stays_open)"))
        .scan(settled=previous("IF(opens = stays_open, int(opens) - swaps, NULL)"))
        .with_columns(starts_quoted="int((coalesce(settled, 0) + swaps) % 2)")
        .scan(records_before=sum_before("started[starts_quoted]"))
    )
    return start_states.rows.select("path", "split", "starts_quoted", "records_before")
