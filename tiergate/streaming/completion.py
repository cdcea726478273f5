"""Track when all messages of a declared batch have arrived."""

from datetime import timedelta
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiergate.functions.clock import interval_literal
from tiergate.operators.lookup import lookup
from tiergate.operators.ordered import with_running_sums
from tiergate.sources.buckets import (
    bucket_of,
    get_affected_buckets,
    get_or_create_id_layout,
)
from tiergate.sources.ledger import insert_new_records, upsert
from tiergate.sources.publication import AppendResult, Transaction, open_publication
from tiergate.sources.schemas import FEED_SCHEMA
from tiergate.sources.scratch import temporary_scratch
from tiergate.streaming.runner import Sink, follow, read_stream

COMPLETION = "batch_completion"
_ARRIVALS = "arrivals"
_ARRIVAL_COLUMNS = ("message_id", "batch_id", "received_at")

# Target number of messages per block of consecutive batch ids.
_MESSAGES_PER_BLOCK = 20_000


def track_batch_completion(
    spark: SparkSession,
    source: str,
    batches: DataFrame,
    sink: Sink,
    deadline: timedelta = timedelta(minutes=15),
) -> StreamingQuery:
    """Track whether each batch with a positive declared row count is complete and on time.

    Batches declared since the last start are backfilled first from messages already received.
    Statuses and arrivals are both partitioned into blocks of consecutive batch ids, sized from the
    declared row counts, so a micro-batch reads and rewrites only the affected partitions.
    """
    declared = batches.filter(F.col("declared_rows") > 0)
    init_txn = open_publication(spark, sink.destination).revise()
    batch_count, median_rows = declared.agg(
        F.count("*"), F.percentile_approx("declared_rows", 0.5)
    ).first()
    get_or_create_id_layout(
        init_txn,
        batch_count or 1,
        shortest=ceil(_MESSAGES_PER_BLOCK / (median_rows or 1)),
    )
    bucket = bucket_of(init_txn, F.col("batch_id"))

    def refresh_status(txn: Transaction, changes: AppendResult) -> None:
        if changes.parts:
            ids = changes.rows.select("batch_id").distinct()
            in_id_range = F.col("batch_id").between(
                *ids.agg(F.min(ids[0]), F.max(ids[0])).first()
            )
            affected_batches = declared.filter(in_id_range).join(
                ids, "batch_id", "left_semi"
            )
            arrivals = txn.read(_ARRIVALS, changes.parts).filter(in_id_range)
            statuses = _compute_batch_status(
                _with_progress(affected_batches, arrivals), deadline
            )
            upsert(txn, COMPLETION, statuses, changes, "batch_id", bucket)

    def process_micro_batch(txn: Transaction, micro_batch: DataFrame) -> None:
        refresh_status(
            txn, insert_new_records(txn, _ARRIVALS, micro_batch, "message_id", bucket)
        )

    if _ARRIVALS in init_txn:
        new_batches = declared.join(init_txn.read(COMPLETION), "batch_id", "left_anti")
        with temporary_scratch(spark):
            refresh_status(
                init_txn,
                AppendResult(new_batches, get_affected_buckets(new_batches, bucket)),
            )
    else:
        empty_progress = declared.withColumns(
            dict.fromkeys(("rows", "completed_at"), F.lit(None))
        )
        init_txn.replace(
            COMPLETION, _compute_batch_status(empty_progress, deadline), bucket
        )
    init_txn.commit()
    return follow(
        read_stream(spark, source, FEED_SCHEMA).select(*_ARRIVAL_COLUMNS),
        sink,
        process_micro_batch,
    )


def _with_progress(declared: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add each batch's received count as ``rows``, and ``completed_at`` once it meets the declared count."""
    matched = lookup(
        arrivals, declared.select("batch_id", "declared_rows"), ["batch_id"], "inner"
    )
    counts_by_time = matched.groupBy("batch_id", "declared_rows", "received_at").count()
    running_counts = with_running_sums(
        counts_by_time,
        ["batch_id"],
        ["received_at"],
        {"rows": F.col("count")},
        store=True,
    )
    is_complete = F.col("running_rows") >= F.col("declared_rows")
    progress = running_counts.groupBy("batch_id").agg(
        F.sum("count").alias("rows"),
        F.min(F.when(is_complete, F.col("received_at"))).alias("completed_at"),
    )
    return declared.join(progress, "batch_id", "left")


def _compute_batch_status(batches: DataFrame, deadline: timedelta) -> DataFrame:
    completed_at = F.col("completed_at").cast("timestamp_ntz")
    delivery_status = (
        F.when(completed_at.isNull(), "incomplete")
        .when(completed_at - F.col("sent_at") <= interval_literal(deadline), "on_time")
        .otherwise("late")
    )
    return batches.select(
        "batch_id",
        "declared_rows",
        F.coalesce("rows", F.lit(0)).cast("long").alias("received_rows"),
        completed_at.alias("completed_at"),
        delivery_status.alias("delivery"),
    )
