"""Structured Streaming jobs that incrementally update the tables in a store.

Each job takes a streaming DataFrame and returns its writer, so the caller chooses the source and trigger. Checkpoints
are saved in the store, and every write carries its micro-batch's change id, so replays are idempotent.

Reports can arrive weeks late and must still be counted, so no job drops rows behind a watermark. Per-building state
is kept in tables rather than Spark's state store, so that a skewed building key can be spread across many tasks.
"""
