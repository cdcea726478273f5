"""The fifteen standard reports, each computed in a single pass over the audited rows.

Every ranking includes tie-breakers for deterministic results. Names are grouped ignoring case and
trailing spaces, and each group is labeled with the variant that sorts first. Pass
``compared=F.col`` to group by exact value.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.functions.clock import date_of, count_hour_boundaries
from tiergate.functions.numbers import cast_money_checked, percent, integer_divide
from tiergate.functions.text import folded, extract_email_domain
from tiergate.operators.audit import (
    PROCESSED_AT,
    REASON,
    clean_rows,
    is_clean,
    quarantined_rows,
)
from tiergate.sales import (
    INVALID_PRICE,
    INVALID_QUANTITY,
    MALFORMED_EMAIL,
    MISSING_VALUES,
    absolute_value,
    blocked_value,
    sale_value,
)

# Labels shown in the reports.
VALIDATED_REVENUE = "Gold Data (Validated Revenue)"
BLOCKED_REVENUE = "Quarantine Data (Blocked Revenue)"
NO_PRODUCT = "NULL_PRODUCT"

Comparison = Callable[[str], Column]


def tier_counts(audited: DataFrame) -> DataFrame:
    """Count clean, quarantined and total rows. Returns one row, even for empty input."""
    counts = audited.agg(
        F.count(REASON).alias("total_quarantine"), F.count("*").alias("rows")
    )
    return counts.select(
        (F.col("rows") - F.col("total_quarantine")).alias("total_clean"),
        "total_quarantine",
        F.col("rows").alias("total_processed"),
    )


def row_reconciliation(staging: DataFrame, audited: DataFrame) -> DataFrame:
    """Compare staging and tier row counts. Staging is counted independently to expose row loss."""
    return tier_counts(audited).select(
        staging.agg(F.count("*")).scalar().alias("raw_ingested"),
        F.col("total_clean").alias("gold_clean"),
        F.col("total_quarantine").alias("deadletter_quarantine"),
    )


def health_score(audited: DataFrame) -> DataFrame:
    """Compute the percentage of clean rows, which is null for empty input."""
    score = percent(F.col("total_clean"), F.col("total_processed"))
    return tier_counts(audited).withColumn("health_score_percentage", score)


def rejection_breakdown(audited: DataFrame) -> DataFrame:
    """Return the count and percentage of quarantined rows per reason, most frequent first."""
    counts = (
        quarantined_rows(audited)
        .groupBy(REASON)
        .agg(F.count("*").alias("anomaly_count"))
    )
    # There is only one count per rule, so it is safe to collect them into one row with the total.
    counts_with_total = counts.agg(
        F.collect_list(F.struct(REASON, "anomaly_count")).alias("counts"),
        F.sum("anomaly_count").alias("quarantined"),
    )
    error_pct = percent(F.col("anomaly_count"), F.col("quarantined"))
    return (
        counts_with_total.select(F.inline("counts"), "quarantined")
        .select(REASON, "anomaly_count", error_pct.alias("percentage_of_errors"))
        .orderBy(F.desc("anomaly_count"), REASON)
    )


def revenue_by_tier(audited: DataFrame) -> DataFrame:
    """Return exactly two rows: validated revenue and the absolute value blocked in quarantine."""
    totals = audited.agg(
        cast_money_checked(F.sum(F.when(is_clean(), sale_value()))).alias(
            VALIDATED_REVENUE
        ),
        cast_money_checked(F.sum(blocked_value())).alias(BLOCKED_REVENUE),
    )
    return totals.unpivot([], None, "data_tier", "total_financial_value")


def top_products(
    audited: DataFrame, limit: int = 5, compared: Comparison = folded
) -> DataFrame:
    """Return the products with the highest validated revenue."""
    # Pre-aggregate by raw name so the pass over the sales uses a hash aggregate.
    by_raw_name = clean_rows(audited).groupBy("product_name")
    return (
        by_raw_name.agg(
            F.sum("quantity").alias("units"), F.sum(sale_value()).alias("revenue")
        )
        .groupBy(compared("product_name").alias("product"))
        .agg(
            F.min("product_name").alias("product_name"),
            F.sum("units").alias("total_units_sold"),
            F.sum("revenue").alias("revenue"),
        )
        .orderBy(F.desc("revenue"), "product_name")
        .limit(limit)
        .select(
            "product_name",
            "total_units_sold",
            cast_money_checked(F.col("revenue")).alias("gross_revenue"),
        )
    )


def malformed_email_sample(
    audited: DataFrame, limit: int = 10, reason: str = MALFORMED_EMAIL
) -> DataFrame:
    """Return the most recently processed sales rejected for a malformed email."""
    return (
        audited.filter(F.col(REASON) == reason)
        .select("transaction_id", "customer_email", PROCESSED_AT)
        .orderBy(F.desc(PROCESSED_AT), "transaction_id", "customer_email")
        .limit(limit)
    )


def boundary_violations(
    audited: DataFrame,
    limit: int = 10,
    reasons: Sequence[str] = (INVALID_QUANTITY, INVALID_PRICE),
) -> DataFrame:
    """Return the lowest-priced sales rejected for an invalid quantity or price."""
    return (
        audited.filter(F.col(REASON).isin(*reasons))
        .select("transaction_id", "product_name", "quantity", "unit_price", REASON)
        .orderBy("unit_price", "quantity", "transaction_id", "product_name")
        .limit(limit)
    )


def processing_latency(audited: DataFrame) -> DataFrame:
    """Compute the truncated mean, minimum and maximum processing latency of clean sales.

    Latency is the number of hour boundaries crossed between the sale and its processing.
    """
    latency_hours = count_hour_boundaries("transaction_date", PROCESSED_AT)
    return (
        clean_rows(audited)
        .select(latency_hours.alias("hours"))
        .agg(
            integer_divide(
                F.sum(F.col("hours").cast("decimal(18,0)")), F.count("hours")
            ).alias("avg_latency_hours"),
            F.min("hours").alias("min_latency_hours"),
            F.max("hours").alias("max_latency_hours"),
        )
    )


def recoverable_revenue(audited: DataFrame, reason: str = MALFORMED_EMAIL) -> DataFrame:
    """Sum the revenue blocked only by a malformed email. Returns no rows if no sales match."""
    return (
        audited.filter(F.col(REASON) == reason)
        .groupBy(F.lit(reason).alias(REASON))
        .agg(
            F.count("*").alias("blocked_transactions"),
            cast_money_checked(F.sum(absolute_value())).alias("recoverable_revenue"),
        )
    )


def product_error_hotspots(
    audited: DataFrame, limit: int = 5, compared: Comparison = folded
) -> DataFrame:
    """Return the (product, reason) pairs with the most rejections.

    Null names are labeled after grouping, so they never merge with a real product name.
    """
    raw_name_counts = quarantined_rows(audited).groupBy("product_name", REASON).count()
    return (
        raw_name_counts.groupBy(compared("product_name"), REASON)
        .agg(
            F.coalesce(F.min("product_name"), F.lit(NO_PRODUCT)).alias("product"),
            F.sum("count").alias("total_errors"),
        )
        .select("product", "total_errors", REASON)
        .orderBy(F.desc("total_errors"), "product", REASON)
        .limit(limit)
    )


def daily_throughput(audited: DataFrame) -> DataFrame:
    """Count clean rows per processing date, newest first."""
    return (
        clean_rows(audited)
        .groupBy(date_of(PROCESSED_AT).alias("processing_date"))
        .agg(F.count("*").alias("total_records_processed"))
        .orderBy(F.desc("processing_date"))
    )


def top_email_domains(
    audited: DataFrame, limit: int = 5, compared: Comparison = folded
) -> DataFrame:
    """Return the email domains with the most clean sales.

    ``customer_count`` counts sales, not distinct customers.
    """
    by_domain = clean_rows(audited).groupBy(
        extract_email_domain("customer_email").alias("domain")
    )
    return (
        by_domain.agg(F.count("*").alias("sales"), F.sum(sale_value()).alias("revenue"))
        .groupBy(compared("domain"))
        .agg(
            F.min("domain").alias("email_domain"),
            F.sum("sales").alias("customer_count"),
            F.sum("revenue").alias("revenue"),
        )
        .orderBy(F.desc("customer_count"), "email_domain")
        .limit(limit)
        .select(
            "email_domain",
            "customer_count",
            cast_money_checked(F.col("revenue")).alias("total_revenue_by_domain"),
        )
    )


def corruption_by_weekday(audited: DataFrame) -> DataFrame:
    """Count rejections by weekday of sale (Sunday = 1). Null dates form a separate group."""
    return (
        quarantined_rows(audited)
        .groupBy(F.dayofweek(date_of("transaction_date")).alias("day_of_week"))
        .agg(F.count("*").alias("corrupted_records_count"))
        .orderBy(F.desc("corrupted_records_count"), "day_of_week")
    )


def top_blocked_transactions(audited: DataFrame, limit: int = 10) -> DataFrame:
    """Return the quarantined sales with the highest absolute value, nulls last."""
    return (
        quarantined_rows(audited)
        .select(
            "transaction_id",
            "product_name",
            absolute_value().alias("blocked_value"),
            REASON,
        )
        .orderBy(F.desc("blocked_value"), "transaction_id", "product_name", REASON)
        .limit(limit)
    )


def missing_value_records(
    audited: DataFrame, reason: str = MISSING_VALUES
) -> DataFrame:
    """Return all sales rejected for a missing value, newest first."""
    return (
        audited.filter(F.col(REASON) == reason)
        .select(
            "transaction_id",
            "transaction_date",
            "quantity",
            "unit_price",
            "customer_email",
        )
        .orderBy(F.desc("transaction_date"))
    )


def standard_reports(staging: DataFrame, audited: DataFrame) -> dict[str, DataFrame]:
    """Build all fifteen reports for an audit, keyed by report name."""
    report_builders = (
        health_score,
        rejection_breakdown,
        revenue_by_tier,
        top_products,
        malformed_email_sample,
        boundary_violations,
        processing_latency,
        recoverable_revenue,
        product_error_hotspots,
        daily_throughput,
        top_email_domains,
        corruption_by_weekday,
        top_blocked_transactions,
        missing_value_records,
    )
    reconciliation = {"row_reconciliation": row_reconciliation(staging, audited)}
    return reconciliation | {
        builder.__name__: builder(audited) for builder in report_builders
    }
