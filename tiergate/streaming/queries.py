"""Entry points that run the streaming monitors on a directory of input tables.

Each processes all available feed files and returns its output table. When rerun with the same
``destination``, it resumes from the checkpoint and processes only new files.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tiergate.sources.publication import open_publication
from tiergate.sources.scratch import scratch_folder
from tiergate.sources.tables import read_table, table_path
from tiergate.streaming import bursts, completion, corrections, health, lifecycle
from tiergate.streaming.runner import Sink


def _run_job_and_read(
    spark: SparkSession,
    data_dir: str,
    destination: str | None,
    job: Callable[..., StreamingQuery],
    table: str,
) -> DataFrame:
    destination = destination or scratch_folder(spark, "stream")
    sink = Sink(destination, f"{destination}/progress")
    job(spark, table_path(data_dir, "sales_feed"), sink=sink).awaitTermination()
    return open_publication(spark, destination).read(table)


def stream_health_dashboard(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Return the current health metrics for each source."""
    return _run_job_and_read(
        spark, data_dir, destination, health.track_source_health, health.SOURCE_HEALTH
    )


def stream_health_windows(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Return health metrics for 24-hour event-time windows that slide every six hours."""
    job = health.track_health_windows
    return _run_job_and_read(spark, data_dir, destination, job, health.HEALTH_WINDOWS)


def stream_status_alerts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Return the days on which a source's health status changed."""
    return _run_job_and_read(
        spark, data_dir, destination, health.track_status_alerts, health.STATUS_ALERTS
    )


def stream_quarantine_lifecycle(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Return each rejected sale and whether a later clean version resolved it."""
    return _run_job_and_read(
        spark, data_dir, destination, lifecycle.track_lifecycles, lifecycle.LIFECYCLES
    )


def stream_correction_match(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Return rejected messages with any matching corrections made within 72 hours."""
    corrections_path = table_path(data_dir, "sales_corrections")
    job = partial(
        corrections.track_correction_matches, corrections_source=corrections_path
    )
    return _run_job_and_read(spark, data_dir, destination, job, corrections.MATCHES)


def stream_reject_bursts(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Return runs of five or more rejections from one source with gaps of at most one minute."""
    return _run_job_and_read(
        spark, data_dir, destination, bursts.track_reject_bursts, bursts.BURSTS
    )


def stream_batch_completion(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Return the completion status and time of each declared batch."""
    batches = read_table(spark, data_dir, "load_batches")
    job = partial(completion.track_batch_completion, batches=batches)
    return _run_job_and_read(spark, data_dir, destination, job, completion.COMPLETION)
