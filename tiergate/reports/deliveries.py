"""Batch reconciliation, freshness and data quality reports for source systems."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiergate.feed import deduplicate_messages
from tiergate.functions.clock import (
    date_of,
    interval_literal,
    minute_of_day,
    seconds_between,
)
from tiergate.functions.health import health_status
from tiergate.functions.numbers import percent, total
from tiergate.operators.audit import REASON, is_clean
from tiergate.sales import MISSING_VALUES, sale_value

# Freshness SLA: the maximum delay before a sale should be available.
AVAILABILITY_TARGET = timedelta(hours=24)


def batch_control_totals(feed: DataFrame, batches: DataFrame) -> DataFrame:
    """Reconcile declared and received row counts and amounts for every batch in either input.

    Redelivered messages are deduplicated, and a comparison is skipped if its declared value is null.
    """
    received_totals = (
        deduplicate_messages(feed, "batch_id", "quantity", "unit_price")
        .groupBy("batch_id")
        .agg(F.count("*").alias("rows"), total(sale_value()).alias("amount"))
    )
    declared_totals = batches.withColumn("is_declared", F.lit(True))
    status = (
        F.when(F.isnull("is_declared"), "undeclared")
        .when(F.isnull("rows"), "not_received")
        .when(F.col("rows") < F.col("declared_rows"), "short")
        .when(F.col("rows") > F.col("declared_rows"), "excess")
        .when(F.col("amount") != F.col("declared_amount"), "amount_differs")
        .otherwise("ok")
    )
    return declared_totals.join(received_totals, "batch_id", "full").select(
        "batch_id",
        "declared_rows",
        F.coalesce("rows", F.lit(0)).alias("received_rows"),
        "declared_amount",
        F.coalesce("amount", F.lit(0)).alias("received_amount"),
        status.alias("verdict"),
    )


def source_freshness(
    feed: DataFrame, sla: timedelta = AVAILABILITY_TARGET
) -> DataFrame:
    """Report on-time, late, future-dated and undated counts and the longest gap per source and day.

    Gaps between messages are measured in whole seconds, so messages are pre-aggregated per second.
    This bounds each window partition to the seconds in a day or the days of a source, at any volume.
    """
    latency = F.col("received_at") - F.col("transaction_date")
    timeliness_conditions = {
        "on_time_count": latency.between(
            interval_literal(timedelta(0)), interval_literal(sla)
        ),
        "late_count": latency > interval_literal(sla),
        "future_count": latency < interval_literal(timedelta(0)),
        "undated_count": F.isnull("transaction_date"),
    }
    count_cols = ["message_count", *timeliness_conditions]
    second_of_day = minute_of_day("received_at") * 60 + F.second("received_at")
    per_second_stats = (
        deduplicate_messages(feed, "source_system", "received_at", "transaction_date")
        .groupBy(
            "source_system",
            date_of("received_at").alias("received_date"),
            second_of_day,
        )
        .agg(
            F.count("*").alias("message_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in timeliness_conditions.items()
            ),
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )

    day_window = Window.partitionBy("source_system", "received_date").orderBy(
        "first_at"
    )
    intraday_gap = F.coalesce(
        seconds_between(F.lag("last_at").over(day_window), F.col("first_at")),
        F.when(F.col("message_count") > 1, 0),
    )
    daily_stats = (
        per_second_stats.withColumn("silence", intraday_gap)
        .groupBy("source_system", "received_date")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            F.max("silence").alias("silence"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )

    source_window = Window.partitionBy("source_system").orderBy("received_date")
    cross_day_gap = seconds_between(
        F.lag("last_at").over(source_window), F.col("first_at")
    )
    max_gap = F.greatest("silence", cross_day_gap).alias("max_silence_seconds")
    return daily_stats.select("source_system", "received_date", *count_cols, max_gap)


def source_scorecard(
    audited_feed: DataFrame, batches: DataFrame, sla: timedelta = AVAILABILITY_TARGET
) -> DataFrame:
    """Score each source on five data quality dimensions, for follow-up with its owner.

    Completeness and timeliness are percentages of its messages. Validity is the percentage of
    complete messages that are clean, and uniqueness the percentage of deliveries that are not
    redeliveries. ``reconciled_pct`` is the percentage of declared batches that match their control
    totals. A percentage is null if its denominator is zero.
    """
    latency = F.col("received_at") - F.col("transaction_date")
    quality_checks = {
        "complete": ~F.col(REASON).eqNullSafe(MISSING_VALUES),
        "clean": is_clean(),
        "timely": latency.between(
            interval_literal(timedelta(0)), interval_literal(sla)
        ),
    }
    message_stats = (
        audited_feed.withColumns(quality_checks)
        .groupBy("source_system", "message_id", *quality_checks)
        .count()
        .groupBy("source_system")
        .agg(
            F.sum("count").alias("deliveries"),
            F.count("*").alias("message_count"),
            *(F.count_if(name).alias(name) for name in quality_checks),
        )
    )
    batch_stats = (
        batches.join(batch_control_totals(audited_feed, batches), "batch_id")
        .groupBy("source_system")
        .agg(
            F.count("*").alias("declared_batches"),
            F.count_if(F.col("verdict") == "ok").alias("reconciled"),
        )
    )
    ratios = {
        "completeness_pct": ("complete", "message_count"),
        "validity_pct": ("clean", "complete"),
        "uniqueness_pct": ("message_count", "deliveries"),
        "timeliness_pct": ("timely", "message_count"),
        "reconciled_pct": ("reconciled", "declared_batches"),
    }
    source_stats = message_stats.join(batch_stats, "source_system", "full").fillna(0)
    return source_stats.select(
        "source_system",
        "message_count",
        "declared_batches",
        *(
            percent(F.col(numerator), F.col(denominator)).alias(name)
            for name, (numerator, denominator) in ratios.items()
        ),
        health_status(F.col("clean"), F.col("message_count")).alias("status"),
    )
