"""Streaming health metrics per source and per sliding window, and status change alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiergate.functions.clock import date_of, interval_literal
from tiergate.functions.health import OPTIMAL, health_status, reliability_index
from tiergate.functions.numbers import percent, total
from tiergate.operators.audit import REASON, is_clean
from tiergate.sales import audit_sales, blocked_value
from tiergate.session import run_concurrently, clone_session
from tiergate.sources.buckets import bucket_of
from tiergate.sources.ledger import merge_counts, insert_new_records
from tiergate.sources.publication import Transaction
from tiergate.sources.schemas import FEED_SCHEMA
from tiergate.streaming.runner import Sink, follow, read_stream

SOURCE_HEALTH = "source_health"
HEALTH_WINDOWS = "health_windows"
EXCLUDED_MESSAGES = "set_aside"
DAILY_HEALTH = "daily_health"
STATUS_ALERTS = "status_alerts"
_COUNTED_MESSAGES = "counted_messages"


def track_source_health(
    spark: SparkSession, source: str, sink: Sink, state_partitions: int = 4
) -> StreamingQuery:
    """Maintain one row of health metrics per source. Duplicate deliveries are counted too.

    The running totals are one row of operator state per source, which Spark checkpoints. Spark writes
    a state file per shuffle partition on every micro-batch, so the query uses only a few partitions.
    """
    session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(state_partitions)}
    )
    totals = (
        audit_sales(read_stream(session, source, FEED_SCHEMA))
        .groupBy("source_system")
        .agg(
            F.count_if(is_clean()).alias("total_clean"),
            F.count(REASON).alias("total_quarantine"),
            total(blocked_value()).alias("blocked_value"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    clean_count = F.col("total_clean")
    total_count = F.col("total_clean") + F.col("total_quarantine")
    metrics = totals.select(
        "source_system",
        "total_clean",
        "total_quarantine",
        reliability_index(clean_count, total_count).alias("reliability_index"),
        health_status(clean_count, total_count).alias("status"),
        "blocked_value",
        "last_received_at",
    )

    def process_micro_batch(txn: Transaction, source_metrics: DataFrame) -> None:
        txn.replace(SOURCE_HEALTH, source_metrics)

    return follow(metrics, sink, process_micro_batch, output_mode="complete")


def track_health_windows(
    spark: SparkSession,
    source: str,
    sink: Sink,
    length: str = "24 hours",
    slide: str = "6 hours",
    longest_delay: timedelta = timedelta(hours=168),
) -> StreamingQuery:
    """Maintain health metrics over sliding event-time windows on ``transaction_date``.

    Messages whose event time is null, after their receipt, or more than ``longest_delay`` before it
    go to the ``set_aside`` table. Unlike a watermark, this check is independent of stream progress.
    """
    delay = F.col("received_at") - F.col("transaction_date")
    is_timely = delay.between(
        interval_literal(timedelta(0)), interval_literal(longest_delay)
    ).eqNullSafe(True)

    def process_micro_batch(txn: Transaction, micro_batch: DataFrame) -> None:
        bucket = bucket_of(txn, F.col("message_id"))
        timely = audit_sales(micro_batch.filter(is_timely)).select(
            "message_id", "transaction_date", is_clean().alias("is_clean")
        )
        inserted, _ = run_concurrently(
            spark,
            lambda args: insert_new_records(txn, *args, "message_id", bucket),
            [
                (_COUNTED_MESSAGES, timely),
                (EXCLUDED_MESSAGES, micro_batch.filter(~is_timely)),
            ],
        )
        window_start = F.window("transaction_date", length, slide).start.alias(
            "window_start"
        )
        counts = _aggregate_health_counts(
            inserted.rows.select(window_start, "is_clean").groupBy("window_start")
        )
        windows = merge_counts(txn, HEALTH_WINDOWS, counts, ["window_start"])
        health_pct = percent(F.col("clean_rows"), F.col("total_rows"))
        txn.replace(HEALTH_WINDOWS, windows.withColumn("health_pct", health_pct))

    return follow(read_stream(spark, source, FEED_SCHEMA), sink, process_micro_batch)


def track_status_alerts(spark: SparkSession, source: str, sink: Sink) -> StreamingQuery:
    """Maintain a table of the days on which a source's health status changed.

    Late messages can revise past alerts. A source is assumed to be optimal before its first day.
    """
    group_keys = ["source_system", "alert_date"]

    def process_micro_batch(txn: Transaction, micro_batch: DataFrame) -> None:
        bucket = bucket_of(txn, F.col("message_id"))
        new_messages = insert_new_records(
            txn, _COUNTED_MESSAGES, micro_batch, "message_id", bucket
        ).rows
        counts = merge_counts(
            txn,
            DAILY_HEALTH,
            _aggregate_health_counts(new_messages.groupBy(*group_keys)),
            group_keys,
        )
        daily_counts = txn.replace(DAILY_HEALTH, counts).rows
        txn.replace(STATUS_ALERTS, _detect_status_changes(daily_counts))

    messages = audit_sales(read_stream(spark, source, FEED_SCHEMA)).select(
        "message_id",
        "source_system",
        date_of("received_at").alias("alert_date"),
        is_clean().alias("is_clean"),
    )
    return follow(messages, sink, process_micro_batch)


def _aggregate_health_counts(messages: GroupedData) -> DataFrame:
    clean_count = F.count_if("is_clean")
    return messages.agg(
        F.count("*").alias("total_rows"), clean_count.alias("clean_rows")
    )


def _detect_status_changes(daily_counts: DataFrame) -> DataFrame:
    """Return the days on which a source's status differs from its previous status.

    Window partitions stay small because there is only one row per source and day.
    """
    status = health_status(F.col("clean_rows"), F.col("total_rows"))
    previous_status = F.lag(status).over(
        Window.partitionBy("source_system").orderBy("alert_date")
    )
    return daily_counts.select(
        "source_system",
        "alert_date",
        previous_status.alias("previous_status"),
        status.alias("status"),
        "total_rows",
        "clean_rows",
    ).filter(F.col("status") != F.coalesce("previous_status", F.lit(OPTIMAL)))
