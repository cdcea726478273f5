"""Prioritize rejected sales and customers for review."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.feed import get_latest_messages, sale_join_keys
from tiergate.functions.clock import interval_literal, timestamp_literal
from tiergate.functions.numbers import integer_divide, total
from tiergate.functions.text import signature
from tiergate.operators.audit import REASON, is_rejected, outcome, quarantined_rows
from tiergate.operators.ordered import with_running_sums
from tiergate.operators.sampling import stratified_sample
from tiergate.sales import absolute_value
from tiergate.sources.schemas import SALE_FIELDS

# Backlog age bands, mapped to their inclusive lower bounds in whole days.
AGE_BANDS = {"0-1": 0, "2-6": 2, "7-13": 7, "14+": 14}


def build_review_worklist(audited: DataFrame, coverage_pct: int = 80) -> DataFrame:
    """Return the fewest sales that cover ``coverage_pct`` percent of each reason's blocked value.

    Sales are ranked by descending value, then id. Those with a null or zero value are excluded.
    """
    value = F.col("blocked_value")
    blocked = quarantined_rows(audited).select(
        REASON, "transaction_id", absolute_value().alias("blocked_value")
    )
    ranked = with_running_sums(
        blocked.filter(value > 0),
        [REASON],
        [value.desc(), "transaction_id"],
        {"rows": F.lit(1), "value": value},
        store=True,
    )
    # Cast to a lower precision so that Spark can multiply without reducing the decimal scale.
    running_value, total_value = (
        F.col(n).cast("decimal(33,2)") for n in ("running_value", "total_value")
    )
    return ranked.filter(
        (running_value - value) * 100 < total_value * coverage_pct
    ).select(
        REASON,
        F.col("running_rows").alias("review_rank"),
        "transaction_id",
        value,
        "running_value",
    )


def summarize_quarantine_backlog(
    audited_feed: DataFrame, corrections: DataFrame, as_of: datetime
) -> DataFrame:
    """Aggregate open sales by source, rejection reason and age band.

    A sale is open if its latest message was rejected and has not been corrected since. Messages and
    corrections after ``as_of`` are ignored.
    """
    report_time = timestamp_literal(as_of)
    latest = get_latest_messages(
        audited_feed.filter(F.col("received_at") <= report_time),
        ["source_system", REASON, "quantity", "unit_price"],
    )
    latest_corrections = (
        corrections.filter(F.col("corrected_at") <= report_time)
        .groupBy(F.col("transaction_id").alias("sale"), F.lit(True).alias("has_id"))
        .agg(F.max("corrected_at").alias("corrected_at"))
    )
    join_keys = sale_join_keys()
    open_sales = (
        quarantined_rows(latest)
        .withColumns(join_keys)
        .join(latest_corrections, list(join_keys), "left")
        .filter(
            F.isnull("corrected_at") | (F.col("corrected_at") < F.col("received_at"))
        )
    )

    age_days = integer_divide(
        report_time - F.col("received_at"), interval_literal(timedelta(days=1))
    )
    age_band = F.coalesce(
        *(
            F.when(age_days >= min_days, name)
            for name, min_days in reversed(AGE_BANDS.items())
        )
    )
    return open_sales.groupBy("source_system", REASON, age_band.alias("age_band")).agg(
        F.count("*").alias("open_sales"), total(absolute_value()).alias("blocked_value")
    )


def find_customer_reject_streaks(audited: DataFrame, min_streak: int = 3) -> DataFrame:
    """Find customers with at least ``min_streak`` consecutive rejected sales.

    Each customer's longest streak is reported, with ties going to the earliest. Customers are keyed
    by email signature, so most typos map to the same customer. Streaks are grouped by the running
    count of clean sales, which is constant within a streak (gaps and islands).
    """
    has_key = F.col("customer_email").rlike(r"[\p{L}\p{N}]")
    sales = audited.filter(has_key & F.isnotnull("transaction_date")).select(
        signature("customer_email").alias("customer_key"),
        "transaction_date",
        is_rejected().alias("rejected"),
    )
    rejected = F.col("rejected")
    running_counts = with_running_sums(
        sales,
        ["customer_key"],
        ["transaction_date", "rejected"],
        {"clean": (~rejected).cast("int")},
        store=True,
    )
    streaks = (
        running_counts.filter(rejected)
        .groupBy("customer_key", "total_clean", "running_clean")
        .agg(F.count("*").alias("streak"), F.min("transaction_date").alias("start"))
    )
    customers = streaks.groupBy("customer_key").agg(
        (F.max("total_clean") + F.sum("streak")).alias("total_rows"),
        F.sum("streak").alias("quarantined_rows"),
        F.max("streak").alias("longest_streak"),
        F.min_by("start", F.struct(-F.col("streak"), "running_clean")).alias(
            "streak_start"
        ),
    )
    return customers.filter(F.col("longest_streak") >= min_streak)


def sample_for_review(audited: DataFrame, sample_size: int, seed: int) -> DataFrame:
    """Randomly sample ``sample_size`` sales per audit outcome so rare outcomes are reviewed too."""
    labelled = audited.select(outcome().alias("outcome"), *SALE_FIELDS)
    sampled = stratified_sample(labelled, "outcome", sample_size, seed)
    return sampled.select("outcome", "stratum_rows", *SALE_FIELDS)
