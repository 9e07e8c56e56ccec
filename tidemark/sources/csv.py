"""Parse incoming CSV files against a declared schema and report which records are malformed and why.

Spark's built-in CSV reader tolerates invalid quoting, misses extra fields when columns are pruned, and cannot number
records. Files are therefore parsed with regular expressions, which also run inside the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tidemark.functions.text import identifier, literal, full_match
from tidemark.functions.values import parse_text
from tidemark.operators.rollup import aggregate
from tidemark.runtime import evaluate_once, materialize
from tidemark.sources import landing
from tidemark.sources.landing import Paths
from tidemark.sources.large_csv import split_records

WRONG_WIDTH = "wrong_width"
BAD_VALUE = "bad_value"
# File-level errors, reported as record 0.
BAD_LINE_ENDS = "bad_line_ends"
BAD_COMPRESSION = "bad_compression"

_QUOTED_TEXT = r'"(?:[^"]++|"")*+'


@dataclass(frozen=True)
class CsvFormat:
    """RFC 4180 CSV with LF or CRLF line endings. Fields map to the columns of ``schema`` by position.

    If ``allow_nan`` is set, floating-point fields accept ``nan`` (case-insensitive).
    """

    schema: str
    separator: str = ","
    header: bool = True
    allow_nan: bool = False

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(
                "The separator must be one character, and neither a quote nor a line end."
            )

    def read(
        self,
        spark: SparkSession,
        paths: Paths,
        load_time: datetime | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Parse landed files of any size, compressed or not, into :meth:`records` and checkpoint the result."""
        files = landing.read_files(spark, paths, load_time, only)
        return self.with_large_files(materialize(self.records(files)))

    def records(self, files: DataFrame) -> DataFrame:
        """Parse each file's ``text`` into one row per data record.

        The output has the file's other columns, then the 1-based ``record_no``, the raw ``record``, the typed fields
        and ``fault``. Both ``record`` and ``fault`` are null for valid records. Empty lines are skipped and empty
        fields become null. For a record with an unterminated quote, only the first line is reported.
        A file whose text was not loaded yields one placeholder row with a null ``record_no``, which
        :meth:`with_large_files` replaces.
        """
        file_cols = files.drop("text").columns
        flagged = evaluate_once(files, "_is_utf8", "is_valid_utf8(text)").selectExpr(
            "*", "text IS NULL AS _is_large"
        )
        exploded = flagged.selectExpr(
            "* EXCEPT (text)",
            f"posexplode_outer({self._split('text')}) AS (_at, record)",
        )
        return self._converted(
            exploded.where(f"_is_large OR {self._is_reported}"), file_cols
        )

    def with_large_files(self, records: DataFrame) -> DataFrame:
        """Replace the placeholder rows in checkpointed :meth:`records` with the parsed records of those files."""
        file_cols = records.columns[: records.columns.index("record_no")]

        def parse_large_files(files: DataFrame) -> DataFrame:
            raw_df = split_records(files, self._ends_quoted).where(self._is_reported)
            return materialize(
                self._converted(
                    raw_df.selectExpr("*", "is_valid_utf8(record) AS _is_utf8"),
                    file_cols,
                )
            )

        for group in landing.iter_file_groups(
            records.where("record_no IS NULL").select(file_cols)
        ):
            large_file_records, corrupt_files = landing.read_skipping_corrupt_files(
                group, parse_large_files
            )
            file_errors = corrupt_files.selectExpr(
                "*", "0L AS record_no", f"'{BAD_COMPRESSION}' AS fault"
            )
            records = records.where("record_no IS NOT NULL").unionByName(
                file_errors, allowMissingColumns=True
            )
            records = (
                records
                if large_file_records is None
                else records.union(large_file_records)
            )
        return records

    def header_fields(self, files: DataFrame) -> DataFrame:
        """Return one row per field of each file's first record: the other file columns, ``field_no`` and ``name``."""
        file_cols = files.drop("text").columns
        header_pattern = literal(rf"\A\x{{FEFF}}?(?:\r?\n)*+{self._record_pattern}")
        headers = evaluate_once(
            files, "_header", f"regexp_extract(text, {header_pattern}, 1)"
        ).where("_header <> ''")
        fields = headers.selectExpr(
            *file_cols, f"posexplode({self._fields('_header')}) AS (_at, name)"
        )
        return fields.selectExpr(*file_cols, "_at + 1 AS field_no", "name")

    def _converted(self, raw_df: DataFrame, file_cols: list[str]) -> DataFrame:
        records = evaluate_once(raw_df, "_fields", self._fields("record"))
        cast_exprs = []
        cast_failure_conditions = ["false"]
        for index, field in enumerate(StructType.fromDDL(self.schema)):
            name = identifier(field.name)
            text = f"nullif(get(_fields, {index}), '')"
            cast_exprs.append(
                f"{parse_text(text, field.dataType.simpleString(), self.allow_nan)} AS {name}"
            )
            cast_failure_conditions.append(f"({name} IS NULL AND {text} IS NOT NULL)")
        # Splitting the text converts invalid UTF-8 bytes to replacement characters (U+FFFD).
        fault_expr = rf"""CASE WHEN record_no = 0 THEN '{BAD_LINE_ENDS}'
            WHEN size(_fields) <> {len(cast_exprs)} OR NOT {self._well_quoted("record")} THEN '{WRONG_WIDTH}'
            WHEN NOT _is_utf8 AND contains(make_valid_utf8(record), '\uFFFD') THEN '{BAD_VALUE}'
            WHEN {" OR ".join(cast_failure_conditions)} THEN '{BAD_VALUE}' END"""
        record_no = f"_at + {1 - self.header}L AS record_no"
        typed_df = records.selectExpr(
            *file_cols, record_no, "record", *cast_exprs, "_fields", "_is_utf8"
        )
        validated_df = evaluate_once(typed_df, "fault", fault_expr).drop(
            "_fields", "_is_utf8"
        )
        excerpt = rf"IF({full_match('record', self._ends_quoted)}, regexp_extract(record, '[^\r\n]*+', 0), record)"
        return validated_df.withColumn(
            "record", expr(f"IF(fault IS NULL, NULL, make_valid_utf8({excerpt}))")
        )

    @property
    def _is_reported(self) -> str:
        """SQL predicate matching data records, and headers that contain data because of bare CR line endings."""
        unquoted = f"regexp_replace(record, {literal(_QUOTED_TEXT + chr(34))}, '_')"
        return rf"(_at >= {self.header:d} OR {unquoted} RLIKE '\r[^\r]')"

    @property
    def _ends_quoted(self) -> str:
        return f"(?:{self._field_pattern}{re.escape(self.separator)})*+{_QUOTED_TEXT}"

    @property
    def _field_pattern(self) -> str:
        """Regex for one field. Only a leading quote starts quoting, so a stray quote cannot consume later records."""
        return rf'(?:{_QUOTED_TEXT}"?+)?+(?:[^{re.escape(self.separator)}\r\n]++|\r(?!\n|\z))*+'

    @property
    def _record_pattern(self) -> str:
        fields_pattern = f"{self._field_pattern}(?:{re.escape(self.separator)}{self._field_pattern})*+"
        return rf"(?:\A\x{{FEFF}})?+({fields_pattern})\r?(?:\n|\z)"

    def _split(self, text: str) -> str:
        return f"array_remove(regexp_extract_all({text}, {literal(self._record_pattern)}, 1), '')"

    def _fields(self, record: str) -> str:
        separator = re.escape(self.separator)
        pattern = literal(rf'((?:{_QUOTED_TEXT}")?+[^{separator}]*+){separator}')
        raw_fields = f"regexp_extract_all(concat({record}, {literal(self.separator)}), {pattern}, 1)"
        unquoted = """IF(f LIKE '"%"', replace(substring(f, 2, length(f) - 2), '""', '"'), f)"""
        return f"""IF(contains({record}, '"'), transform({raw_fields}, f -> {unquoted}),
            split({record}, {literal(separator)}))"""

    def _well_quoted(self, record: str) -> str:
        separator = re.escape(self.separator)
        pattern = rf'(?:{_QUOTED_TEXT}"|[^"{separator}]*+)'
        return f"""(NOT contains({record}, '"') OR {full_match(record, f"{pattern}(?:{separator}{pattern})*+")})"""


def find_malformed_files(records: DataFrame) -> DataFrame:
    """Return ``file_id``, ``path``, ``first_bad_record`` and its ``fault`` for each file with a malformed record."""
    malformed_records = records.where("fault IS NOT NULL")
    return aggregate(
        malformed_records,
        ["file_id", "path"],
        first_bad_record="min(record_no)",
        fault="min_by(fault, record_no)",
    )


def get_records_from_valid_files(records: DataFrame) -> DataFrame:
    """Return the typed records from files that contain no malformed records."""
    malformed_files = records.where("fault IS NOT NULL").select("path").distinct()
    return (
        records.drop("record_no", "record", "fault")
        .join(malformed_files, "path", "left_anti")
        .drop("path")
    )
