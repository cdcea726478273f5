"""Entry points that run the profiling queries on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tiergate.operators.audit import clean_rows, quarantined_rows
from tiergate.profiling import columns, drift, estimates, prices, transactions
from tiergate.sales import audited_feed, audited_staging, clean_staging
from tiergate.sources.landing import schema_drift
from tiergate.sources.publication import publish
from tiergate.sources.scratch import scratch_folder
from tiergate.sources.tables import read_checked, read_table, table_path


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, skew and range of every staging column."""
    return columns.column_profile(read_table(spark, data_dir, "raw_sales"))


def email_shape_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of staged email addresses."""
    return columns.email_shape_profile(read_table(spark, data_dir, "raw_sales"))


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed values that exceed the staging length limits, for follow-up with their source."""
    feed = read_checked(spark, table_path(data_dir, "sales_feed"), "sales_feed")
    return columns.find_length_violations(feed)


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landing files differ from the staging schema, and how."""
    return schema_drift(read_table(spark, data_dir, "landing_lines"))


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids staged more than once, as exact duplicates or conflicting versions."""
    return transactions.duplicate_transactions(read_table(spark, data_dir, "raw_sales"))


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean sales that appear to have been charged twice within two minutes."""
    return transactions.find_suspected_double_charges(clean_staging(spark, data_dir))


def transaction_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of transaction ids missing from staging."""
    return transactions.id_gaps(read_table(spark, data_dir, "raw_sales"))


def out_of_sequence_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose date is inconsistent with their position in the id sequence."""
    return transactions.find_out_of_sequence_sales(
        read_table(spark, data_dir, "raw_sales")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean sales whose price is an outlier for their product."""
    return prices.price_outliers(clean_staging(spark, data_dir))


def clipped_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sigma-clipped price range for each product."""
    return prices.clipped_price_bounds(clean_staging(spark, data_dir))


def monthly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the prices and quantities of clean sales."""
    return drift.monthly_drift(clean_staging(spark, data_dir))


def approx_domain_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct customers per email domain."""
    return estimates.domain_customers(clean_staging(spark, data_dir))


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's median and tail latency from sale to receipt."""
    return estimates.latency_percentiles(clean_rows(audited_feed(spark, data_dir)))


def approx_frequent_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent email addresses among quarantined rows."""
    return estimates.frequent_offenders(
        quarantined_rows(audited_staging(spark, data_dir))
    )


def approx_affected_customers(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish daily sketches and use them to estimate customers with rejections per rolling 30 days."""
    daily_sketches = estimates.daily_customer_sketches(
        quarantined_rows(audited_staging(spark, data_dir))
    )
    destination = destination or scratch_folder(spark, "sketches")
    stored_sketches = publish(
        spark, destination, {"daily_sketches": daily_sketches}
    ).read("daily_sketches")
    return estimates.affected_customers(stored_sketches)


def sampled_health_estimate(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Estimate the outcome of a full audit from a 10% sample of staging."""
    return estimates.sampled_outcomes(
        read_table(spark, data_dir, "raw_sales"), 0.1, seed
    )
