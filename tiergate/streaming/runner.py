"""Stream incoming Parquet files and commit one revision of the destination per micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tiergate.sources.files import Location
from tiergate.sources.publication import (
    MAX_FOLDERS_PER_PART,
    Transaction,
    open_publication,
)
from tiergate.sources.scratch import temporary_scratch

BYTES_PER_CORE = 128 * 1024 * 1024

# PySpark initializes its callback server on first use, and that setup is not thread-safe.
_start_lock = Lock()


@dataclass(frozen=True)
class Sink:
    """Output location, checkpoint location and trigger interval for a streaming job.

    With an ``interval`` such as ``"1 minute"``, the job runs until it is stopped. Without one, it
    processes all available input and exits; the next run resumes from the checkpoint.
    """

    destination: str
    progress: str
    interval: str | None = None


def read_stream(
    spark: SparkSession,
    source: str,
    schema: StructType,
    increment_bytes: int | None = None,
) -> DataFrame:
    """Stream a Parquet directory or file. Micro-batches default to about one task per core."""
    if Location(spark, source).is_file():
        parent_dir, separator, filename = source.rpartition("/")
        source = f"{parent_dir}{separator}{{{filename}}}"
    max_bytes = (
        increment_bytes or BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    # The default maxFileAge would skip files more than a week older than the newest one.
    reader = spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")
    return reader.schema(schema).parquet(source)


def follow(
    stream_df: DataFrame,
    sink: Sink,
    update_fn: Callable[[Transaction, DataFrame], object],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that applies ``update_fn``, which must be idempotent, to each micro-batch.

    Each micro-batch builds on the latest version, so another job may publish while the stream is
    stopped. Doing so while it runs is unsafe: not every file system detects concurrent commits.
    """
    spark = stream_df.sparkSession

    def publish_batch(batch_df: DataFrame, _batch_id: int) -> None:
        transaction = open_publication(spark, sink.destination).revise()
        with temporary_scratch(spark):
            update_fn(transaction, batch_df)
        transaction.compact(MAX_FOLDERS_PER_PART)
        transaction.commit()

    trigger = (
        {"processingTime": sink.interval} if sink.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode(output_mode).trigger(**trigger)
    with _start_lock:
        return writer.foreachBatch(publish_batch).start(
            checkpointLocation=sink.progress
        )
