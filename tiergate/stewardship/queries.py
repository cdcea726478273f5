"""Entry points that build stewardship worklists and proposals from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tiergate.operators.audit import quarantined_rows
from tiergate.sales import REPORTING_TIME, audited_feed, audited_staging, clean_staging
from tiergate.sources.tables import read_table
from tiergate.stewardship import (
    customers,
    inputs,
    list_prices,
    product_names,
    proposals,
    response_times,
    revisions,
    worklists,
)

DEFAULT_REPORT_TIME = datetime(2026, 1, 29)

_MASTER_DATA_TABLES = ("product_catalog", "list_prices", "customer_accounts")


def _load_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_prices.build_price_history(
        read_table(spark, data_dir, "product_catalog"),
        read_table(spark, data_dir, "list_prices"),
    )


def review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fewest sales that cover 80% of each rejection reason's blocked value."""
    return worklists.build_review_worklist(audited_staging(spark, data_dir))


def quarantine_backlog(
    spark: SparkSession, data_dir: str, report_time: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Summarize the feed's rejected sales that have not been resent or corrected."""
    corrections = read_table(spark, data_dir, "sales_corrections")
    return worklists.summarize_quarantine_backlog(
        audited_feed(spark, data_dir), corrections, report_time
    )


def rejection_response_times(
    spark: SparkSession, data_dir: str, report_time: datetime = DEFAULT_REPORT_TIME
) -> DataFrame:
    """Count the feed's rejected sales resent or corrected within horizons of an hour to a week."""
    corrections = read_table(spark, data_dir, "sales_corrections")
    return response_times.compute_response_rates(
        audited_feed(spark, data_dir), corrections, report_time
    )


def customer_reject_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with three or more consecutive rejected sales."""
    return worklists.find_customer_reject_streaks(audited_staging(spark, data_dir))


def stratified_review_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Randomly sample 100 sales per audit outcome."""
    return worklists.sample_for_review(audited_staging(spark, data_dir), 100, seed)


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that merging the feed would make."""
    return revisions.diff_revisions(
        read_table(spark, data_dir, "raw_sales"),
        read_table(spark, data_dir, "sales_feed"),
    )


def list_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean sales whose price deviates substantially from the list price."""
    history = _load_price_history(spark, data_dir)
    return list_prices.check_list_prices(clean_staging(spark, data_dir), history)


def price_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the list price for sales with a missing or negative price."""
    history = _load_price_history(spark, data_dir)
    return list_prices.propose_price_repairs(
        read_table(spark, data_dir, "raw_sales"), history
    )


def product_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog match for each unknown product name."""
    return product_names.suggest_product_names(
        read_table(spark, data_dir, "raw_sales"),
        read_table(spark, data_dir, "product_catalog"),
    )


def product_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster spelling variants of product names without using a catalog."""
    return product_names.cluster_product_spellings(
        read_table(spark, data_dir, "raw_sales")
    )


def email_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the matching registered address for each malformed email."""
    accounts = read_table(spark, data_dir, "customer_accounts")
    return customers.propose_email_repairs(audited_staging(spark, data_dir), accounts)


def proposed_corrections(
    spark: SparkSession,
    data_dir: str,
    quarantine: DataFrame | None = None,
    corrected_at: datetime = REPORTING_TIME,
) -> DataFrame:
    """Propose corrections for ``quarantine``, by default the rejected staged sales in ``data_dir``."""
    if quarantine is None:
        quarantine = quarantined_rows(audited_staging(spark, data_dir))
    catalog, prices, accounts = (
        read_table(spark, data_dir, name) for name in _MASTER_DATA_TABLES
    )
    history = list_prices.build_trusted_price_history(
        catalog, prices, clean_staging(spark, data_dir)
    )
    return proposals.propose_corrections(quarantine, accounts, history, corrected_at)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that belong to the same customer."""
    return customers.cluster_accounts(read_table(spark, data_dir, "customer_accounts"))


def account_merge_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each merged account to its final surviving account."""
    return customers.merge_resolution(read_table(spark, data_dir, "customer_accounts"))


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each correction would help, have no effect or do harm."""
    tables = ("sales_corrections", "raw_sales", "sales_feed")
    return inputs.audit_corrections(
        *(read_table(spark, data_dir, name) for name in tables)
    )


def master_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data quality issues in the catalog, price list and accounts used to validate sales."""
    tables = (read_table(spark, data_dir, name) for name in _MASTER_DATA_TABLES)
    return inputs.audit_master_data(*tables, clean_staging(spark, data_dir))
