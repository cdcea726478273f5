"""Detect bursts of rejected messages per source."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiergate.functions.clock import date_of, interval_literal, month_label, time_bucket
from tiergate.functions.numbers import total
from tiergate.operators.audit import quarantined_rows
from tiergate.sales import absolute_value, audit_sales
from tiergate.sources.buckets import bucket_of, get_affected_buckets
from tiergate.sources.ledger import insert_new_records
from tiergate.sources.publication import Transaction
from tiergate.sources.schemas import FEED_SCHEMA
from tiergate.streaming.runner import Sink, follow, read_stream

BURSTS = "bursts"
_SHORT_RUNS = "short_runs"
_REJECTED_MESSAGES = "rejected_messages"


def track_reject_bursts(
    spark: SparkSession,
    source: str,
    sink: Sink,
    gap: timedelta = timedelta(seconds=60),
    least_messages: int = 5,
) -> StreamingQuery:
    """Sessionize each source's rejections into runs of messages at most ``gap`` apart.

    Runs of at least ``least_messages`` are stored as bursts. Shorter runs are stored separately
    because a late message may extend them. Messages are pre-aggregated into time slots no longer
    than the gap, so the work per source is bounded by the time span rather than message volume.
    """

    def process_micro_batch(txn: Transaction, micro_batch: DataFrame) -> None:
        bucket = bucket_of(txn, F.col("message_id"))
        new_messages = insert_new_records(
            txn, _REJECTED_MESSAGES, micro_batch, "message_id", bucket
        ).rows
        partial_runs = _aggregate_by_time_slot(new_messages, gap)
        if BURSTS in txn:
            partial_runs = partial_runs.unionByName(
                _reopen_runs(txn, new_messages, gap)
            )
        runs = _merge_runs(partial_runs, gap)
        target_table = F.when(
            F.col("rejected_messages") >= least_messages, BURSTS
        ).otherwise(_SHORT_RUNS)
        table_columns = dict.fromkeys((BURSTS, _SHORT_RUNS), runs.columns)
        txn.route(runs, target_table, table_columns, month_label(date_of("burst_end")))

    rejected = quarantined_rows(
        audit_sales(read_stream(spark, source, FEED_SCHEMA))
    ).select(
        "message_id", "source_system", "received_at", absolute_value().alias("value")
    )
    return follow(rejected, sink, process_micro_batch)


def _aggregate_by_time_slot(messages: DataFrame, gap: timedelta) -> DataFrame:
    return (
        messages.groupBy(
            "source_system", time_bucket(F.col("received_at"), gap).alias("slot")
        )
        .agg(
            F.min("received_at").alias("burst_start"),
            F.max("received_at").alias("burst_end"),
            F.count("*").alias("rejected_messages"),
            total("value").alias("blocked_value"),
        )
        .drop("slot")
    )


def _reopen_runs(
    txn: Transaction, new_messages: DataFrame, gap: timedelta
) -> DataFrame:
    """Clear month partitions with a run the new messages could extend, and return all their runs."""
    tables = (BURSTS, _SHORT_RUNS)
    month = month_label(date_of("burst_end"))
    bounds = F.min("received_at") - interval_literal(gap), F.max(
        "received_at"
    ) + interval_literal(gap)
    start_date, end_date = new_messages.agg(
        *(bound.cast("date") for bound in bounds)
    ).first()
    overlaps = (date_of("burst_end") >= start_date) & (
        date_of("burst_start") <= end_date
    )
    months = get_affected_buckets(txn.read_together(*tables).filter(overlaps), month)
    runs = txn.read_together(*tables, parts=months).drop("table_name")
    for table in tables:
        txn.clear(table, months)
    return runs


def _merge_runs(partial_runs: DataFrame, gap: timedelta) -> DataFrame:
    window = Window.partitionBy("source_system").orderBy("burst_start")
    previous_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_runs.withColumn(
        "is_apart", F.col("burst_start") - previous_end > interval_literal(gap)
    )
    return (
        flagged.withColumn("run", F.count_if("is_apart").over(window))
        .groupBy("source_system", "run")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("rejected_messages").alias("rejected_messages"),
            total("blocked_value").alias("blocked_value"),
        )
        .drop("run")
    )
