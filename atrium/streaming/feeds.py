"""File stream sources and the base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from atrium.session import get_parallelism, prepare
from atrium.sources import files
from atrium.sources.readers import is_csv, load, read_table
from atrium.sources.writers import write_table

REPLAY_BATCHES = 3

_MIN_ROWS_PER_FILE = 5_000


def read_feed(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files that land in a directory, either Parquet or CSV with a header row."""
    reader = prepare(spark).readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return load(reader, input_dir, schema, is_csv(spark, input_dir))


def _count_files(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    staging_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream a stored table in roughly ``num_batches`` micro-batches, for a backfill.

    A table with enough files is streamed in place. Otherwise it is first repartitioned into
    ``staging_dir``. This happens only once, so that a restarted job sees the same files.
    """
    df = read_table(spark, path, schema)
    if _count_files(df) < num_batches:
        marker_path = f"{staging_dir}/_DEALT"
        if not files.exists(spark, marker_path):
            files_per_batch = min(
                get_parallelism(spark),
                1 + df.count() // (num_batches * _MIN_ROWS_PER_FILE),
            )
            df.repartition(num_batches * files_per_batch).write.parquet(
                staging_dir, mode="overwrite"
            )
            files.touch(spark, marker_path)
        path = staging_dir
        df = read_table(spark, staging_dir, schema)
    return read_feed(spark, path, schema, max(1, _count_files(df) // num_batches))


class StreamingJob(ABC):
    """Base class for jobs that apply each micro-batch to tables under ``path``, which also holds the checkpoint.

    After a restart, Spark replays the last uncommitted batch with the same batch ID. Every job
    writes batch ``n`` to its own location, based on the state after batch ``n - 1``, so replays are
    idempotent and no row is lost or double-counted. No job uses a watermark, so late rows are
    never dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan; a no-op by default."""
        return stream

    def hold(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` for the current batch. The next batch overwrites it, so files do not accumulate."""
        return write_table(df, f"{self.path}/work/{name}")

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of :meth:`transform`'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last completed batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, it stops after processing all available files."""
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self.apply)
        )
        return (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        ).start()

    def run(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
