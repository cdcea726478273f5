"""Entry points that run the reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tiergate.functions.text import add_ascii_fast_path
from tiergate.operators.audit import PROCESSED_AT, with_processed_at
from tiergate.operators.rules import above, complete, matches
from tiergate.reports import deliveries, rule_effects, slices, standard, trends
from tiergate.sales import (
    INVALID_PRICE,
    INVALID_QUANTITY,
    MALFORMED_EMAIL,
    MISSING_VALUES,
    REPORTING_TIME,
    audit_sales,
    audited_feed,
    audited_staging,
    filter_by_rejection_reason,
)
from tiergate.sources.publication import publish
from tiergate.sources.schemas import SALE_FIELDS
from tiergate.sources.scratch import scratch_folder
from tiergate.sources.tables import read_table

# Proposed rule change: reject blank product names and zero prices, and allow plus-addressed emails.
PROPOSED_EMAIL_PATTERN = r"[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?"
PROPOSED_RULES = (
    complete(MISSING_VALUES, SALE_FIELDS, not_blank=["product_name"]),
    above(INVALID_QUANTITY, "quantity", 0),
    above(INVALID_PRICE, "unit_price", 0),
    matches(
        MALFORMED_EMAIL, "customer_email", add_ascii_fast_path(PROPOSED_EMAIL_PATTERN)
    ),
)


def _processed_on_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    return audited_feed(spark, data_dir).withColumnRenamed("received_at", PROCESSED_AT)


def audit_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the audit, returning every staged sale with its rejection reason. Nothing is written."""
    return audited_staging(spark, data_dir)


def row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the staging row count against the sum of the clean and quarantine counts."""
    staging = read_table(spark, data_dir, "raw_sales")
    return standard.row_reconciliation(staging, audit_sales(staging))


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of staged rows that are clean."""
    return standard.health_score(audited_staging(spark, data_dir))


def rejection_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rules reject the most staged sales."""
    return standard.rejection_breakdown(audited_staging(spark, data_dir))


def revenue_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validated and blocked revenue."""
    return standard.revenue_by_tier(audited_staging(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by validated revenue."""
    return standard.top_products(audited_staging(spark, data_dir))


def malformed_email_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest feed deliveries with a malformed email."""
    return standard.malformed_email_sample(_processed_on_receipt(spark, data_dir))


def boundary_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten lowest-priced sales with an invalid quantity or price."""
    staging = read_table(spark, data_dir, "raw_sales")
    return standard.boundary_violations(
        filter_by_rejection_reason(staging, INVALID_QUANTITY, INVALID_PRICE)
    )


def processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the latency in hours from clean sales to the reporting time."""
    return standard.processing_latency(
        with_processed_at(audited_staging(spark, data_dir), REPORTING_TIME)
    )


def recoverable_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue blocked only by a malformed email."""
    return standard.recoverable_revenue(audited_staging(spark, data_dir))


def product_error_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (product, reason) pairs by rejection count."""
    return standard.product_error_hotspots(audited_staging(spark, data_dir))


def daily_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean feed deliveries by date received."""
    return standard.daily_throughput(_processed_on_receipt(spark, data_dir))


def top_email_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five email domains by number of clean sales."""
    return standard.top_email_domains(audited_staging(spark, data_dir))


def corruption_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected sales per weekday."""
    return standard.corruption_by_weekday(audited_staging(spark, data_dir))


def top_blocked_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-value rejected sales."""
    return standard.top_blocked_transactions(audited_staging(spark, data_dir))


def missing_value_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales with a missing value."""
    staging = read_table(spark, data_dir, "raw_sales")
    return standard.missing_value_records(
        filter_by_rejection_reason(staging, MISSING_VALUES)
    )


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every staged sale with a violation flag for each rule."""
    return rule_effects.rule_flags(read_table(spark, data_dir, "raw_sales"))


def rule_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rule's rejections and violations, including those masked by earlier rules."""
    return rule_effects.rule_funnel(read_table(spark, data_dir, "raw_sales"))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how outcomes would change under the proposed rules."""
    return rule_effects.rule_change_impact(
        read_table(spark, data_dir, "raw_sales"), PROPOSED_RULES
    )


def daily_health_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report health by sale date and over a rolling seven-day window."""
    return trends.daily_health_trend(audited_staging(spark, data_dir))


def health_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods of consecutive critical days with their causes."""
    return trends.health_incidents(audited_staging(spark, data_dir))


def batch_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile declared batch control totals against the received data."""
    return deliveries.batch_control_totals(
        read_table(spark, data_dir, "sales_feed"),
        read_table(spark, data_dir, "load_batches"),
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's daily timeliness and longest gap between messages."""
    return deliveries.source_freshness(read_table(spark, data_dir, "sales_feed"))


def source_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each source on completeness, validity, uniqueness, timeliness and reconciliation."""
    batches = read_table(spark, data_dir, "load_batches")
    return deliveries.source_scorecard(audited_feed(spark, data_dir), batches)


def quality_cube(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the feed's outcomes by source and category, replacing the previous cube."""
    catalog = read_table(spark, data_dir, "product_catalog")
    cube = slices.quality_cube(audited_feed(spark, data_dir), catalog)
    destination = destination or scratch_folder(spark, "cube")
    return publish(spark, destination, {"quality_cube": cube}).read("quality_cube")


def error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the slices of the feed where rejections are concentrated."""
    return slices.error_slices(audited_feed(spark, data_dir))
