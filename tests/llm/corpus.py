"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.compare import create_df

SCHEMA = "doc_id bigint, text string, source string"

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """key row size rank slice run content kept keep_id fingerprint first taken target origin draw due block
    spans score label example length start ids piece candidates found hit rule host path fold
    _input_0 _slice _salt a.b""".split()

# Make Spark shuffle and join small tables the way it would large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu ür é ñ".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return [
        re.sub("[A-Z]", lambda match: match[0].lower(), word)
        for word in split_words(text)
    ]


def id_sort_key(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


EDGE_CASE_ROWS = [
    (9001, None, "a"),
    (9002, "", None),
    (9003, " \t\n\x0b\x0c\r", "b"),
    (9004, "one", None),
    (9005, "  Two\tWORDS ", "a"),
    (9006, "no break and\x1cother\x85spaces İ ß Σ 😀 é \x00", "é"),
    (9007, generate_text(9007, 60_000), "b"),
    (9008, generate_text(9008, 40), "a"),
    (9008, generate_text(9008, 40), "a"),
    (9008, generate_text(9009, 40), "b"),
    (None, generate_text(9008, 40), "a"),
    (None, generate_text(9010, 30), None),
    (None, None, None),
    (-5, generate_text(9011, 30), ""),
]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding ``CONFLICTING_COLUMNS`` to expose column name collisions."""
    return create_df(spark, rows, schema).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    )


def with_conflicting_columns(rows: list[tuple]) -> list[tuple]:
    """Extend each row with the extra column values that :func:`documents` adds."""
    return [(*row, *CONFLICTING_COLUMNS) for row in rows]


def uses_python_udf(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
