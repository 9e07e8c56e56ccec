"""Structured Streaming sink that writes micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tidemark.runtime import materialize
from tidemark.sources.store import Store


def build_store_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
    lazily: bool = False,
) -> DataStreamWriter:
    """Build a writer that calls ``write_batch(batch_df, change_id)`` for each micro-batch.

    A retried micro-batch gets the same ``change_id``.

    Each micro-batch is materialized first because Spark's state store only advances when the batch is fully computed,
    even if ``write_batch`` has nothing left to write. Stateless streams whose rows are read only once can set
    ``lazily`` to skip materialization.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID has the same lifetime as the checkpoint, so batch IDs are unique within a query ID.
        query_id = (
            store.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or name
        )
        write_batch(
            batch_df if lazily else materialize(batch_df), f"{query_id}#{batch_id}"
        )

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{store.path}/streams/{name}"
    )
    return writer.foreachBatch(process_batch)


def catch_up(*writers: DataStreamWriter) -> None:
    """Start the streaming queries from their checkpoints, process all available data, and stop."""
    queries = [writer.trigger(availableNow=True).start() for writer in writers]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
