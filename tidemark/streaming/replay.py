"""Replay a stored table as a stream, to backfill a streaming job or to test it against a past storm."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidemark.runtime import (
    estimate_size_bytes,
    scratch_folder,
    session_settings,
    get_shuffle_partitions,
)
from tidemark.sources.filesystem import FileSystem
from tidemark.sources.landing import write_landing_files, stream_files
from tidemark.streaming.sink import catch_up

NUM_WAVES = 3

_FILE_BYTES = 8 << 20


class Replay:
    """Stages files in groups (waves), one directory each. ``stream`` reads a wave only after it is released."""

    def __init__(
        self,
        spark: SparkSession,
        n_splits: int,
        hold: Callable[[str], object],
        watch: Callable[[str], DataFrame],
    ):
        temp_dir = scratch_folder(spark, "replay")
        self._held = f"{temp_dir}/held"
        self._released = f"{temp_dir}/released"
        self._files = FileSystem(spark, temp_dir)
        self._files.make_folder(self._released)
        hold(self._held)
        self.n_splits = n_splits
        self.stream = watch(self._released)

    @classmethod
    def of_table(cls, df: DataFrame, *order: str) -> Replay:
        """Create a replay of a table, range-partitioned by ``order`` into waves of roughly equal size."""
        spark = df.sparkSession
        files_per_wave = 1 + estimate_size_bytes(df) // (NUM_WAVES * _FILE_BYTES)
        partitioned_df = df.repartitionByRange(NUM_WAVES * files_per_wave, *order)
        with_wave_df = partitioned_df.selectExpr(
            "*", f"spark_partition_id() DIV {files_per_wave} AS wave"
        )

        def stage_waves(staging_dir: str) -> None:
            with_wave_df.write.parquet(staging_dir, partitionBy="wave")
            # Ensure an empty table still triggers a micro-batch, which creates the job's tables.
            df.limit(0).write.parquet(f"{staging_dir}/wave=0", mode="ignore")

        reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
        return cls(spark, NUM_WAVES * files_per_wave, stage_waves, reader.parquet)

    @classmethod
    def of_files(cls, archive_df: DataFrame, extension: str) -> Replay:
        """Create a replay of archived deliveries as landing files, split into waves by ID range."""
        spark = archive_df.sparkSession
        id_col = archive_df.columns[0]
        bounds = archive_df.approxQuantile(
            id_col, [wave / NUM_WAVES for wave in range(1, NUM_WAVES)], 0.01
        )
        wave_expr = " + ".join(
            ["0", *(f"int({id_col} > {bound!r}D)" for bound in bounds)]
        )

        def stage_waves(staging_dir: str) -> None:
            for wave in range(NUM_WAVES):
                write_landing_files(
                    archive_df.where(f"{wave_expr} = {wave}"),
                    f"{staging_dir}/wave={wave}",
                    extension,
                )

        return cls(
            spark,
            get_shuffle_partitions(spark),
            stage_waves,
            partial(stream_files, spark),
        )

    def release(self, wave: int) -> None:
        if self._files.exists(staged_path := f"{self._held}/wave={wave}"):
            self._files.move(staged_path, f"{self._released}/{wave}")


def run_replays(replays: Sequence[Replay], *writers: DataStreamWriter) -> None:
    """Release the waves in order, restarting the streaming queries from their checkpoints for each wave."""
    spark = replays[0].stream.sparkSession
    # AQE cannot coalesce partitions in a stateful stream, so cap shuffle partitions at the number of files.
    num_partitions = min(
        get_shuffle_partitions(spark), max(replay.n_splits for replay in replays)
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        for wave in range(NUM_WAVES):
            for replay in replays:
                replay.release(wave)
            catch_up(*writers)
