"""What every job needs from the cluster: a session, shared scratch space and guards on what is moved where."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, expr, when
from pyspark.sql.types import StructType

from tidemark.functions.text import identifier

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Spark drops a checkpoint once nothing refers to it, which matters to a stream that runs for weeks.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs that repeat a plan, such as streams, would otherwise compile it again and again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Spark does not cut files into smaller splits than this.
MIN_SPLIT_BYTES = 4 << 20

_ROWS_PER_TASK = 1_000_000
# A kernel needs many times its input in working memory, so it gets about this much at a time.
_KERNEL_BYTES = 1 << 20
_NONDETERMINISTIC_TRUE = "spark_partition_id() >= 0"


def build_session(
    app_name: str = "tidemark", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Start a session. Sizing is left to the cluster's own settings, or to ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Run with other session settings, and then with the earlier ones again."""
    earlier = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in earlier.items():
            spark.conf.set(name, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that outlives any executor: ``spark.checkpoint.dir``, or in local mode one for this process."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="tidemark-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if urlsplit(folder).path.rstrip("/") not in (context.getCheckpointDir() or ""):
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A path in the shared folder that nothing has used yet."""
    return f"{get_checkpoint_dir(spark)}/tidemark/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared folder and cut its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_table(df: DataFrame) -> DataFrame:
    """:func:`materialize` for loops. A checkpoint inherits its plan's size estimate, which each pass would multiply."""
    path = scratch_folder(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns = (
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {identifier(column.name)}"
        for column in fields
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def estimate_size_bytes(df: DataFrame) -> int:
    """The optimiser's estimate of the size of ``df``. It is close for a scan, and far too high after a join."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(scan: DataFrame) -> DataFrame:
    """Give every core a share of a small scan that is costly per row. A larger one has splits enough as it is."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(cores)
        if estimate_size_bytes(scan) < cores * MIN_SPLIT_BYTES
        else scan
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compute_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """How many partitions to cut costly rows into: one per core at least, and more only as there are rows for them."""
    return max(spark.sparkContext.defaultParallelism, n_rows // _ROWS_PER_TASK)


def evaluate_once(df: DataFrame, name: str, value: str | Column) -> DataFrame:
    """Add a costly column that later filters or several expressions read.

    Catalyst copies a projected expression into every filter that it pushes past the projection, unless it takes the
    expression for nondeterministic. A condition on the partition number, which always holds, has that effect.
    """
    return df.withColumn(name, when(expr(_NONDETERMINISTIC_TRUE), as_column(value)))


def with_arrow_udf_column(
    df: DataFrame, name: str, kernel: Callable, result_type: str, *arguments: str
) -> DataFrame:
    """Add a column that ``kernel`` computes, once, from Arrow batches of the SQL ``arguments``.

    The arguments become columns first, as Spark cannot plan a Python function over a higher-order function.
    """
    inputs = [f"_input_{number}" for number in range(len(arguments))]
    prepared = df.selectExpr(
        "*",
        *(
            f"IF({_NONDETERMINISTIC_TRUE}, {value}, NULL) AS {alias}"
            for value, alias in zip(arguments, inputs)
        ),
    )

    def on_batch(*columns: pa.Array) -> pa.Array:
        n_rows = len(columns[0])
        step = 1 + n_rows * _KERNEL_BYTES // (
            1 + sum(column.nbytes for column in columns)
        )
        slices = (
            [column.slice(start, step) for column in columns]
            for start in range(0, n_rows or 1, step)
        )
        return pa.concat_arrays([kernel(*part) for part in slices])

    on_batch.__name__ = kernel.__name__
    return evaluate_once(
        prepared, name, arrow_udf(on_batch, result_type)(*inputs)
    ).drop(*inputs)


def for_each_row(df: DataFrame, action: Callable[..., None]) -> None:
    """Have the executors call ``action`` with the values of each row. A task may be repeated, and so may a call."""

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                action(*(value.as_py() for value in values))
        yield from ()

    df.mapInArrow(on_batches, "done boolean").collect()


def as_column(expression: str | Column) -> Column:
    return expr(expression) if isinstance(expression, str) else expression


def collect_bounded(df: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect a result that is expected to be small, and fail instead of filling memory if it is not."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Found more than {limit} {what}.")
    return rows


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent Spark actions side by side, so that the tail of one does not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [step.result() for step in running]
