"""Validation rules and value expressions for sales."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.functions.text import add_ascii_fast_path
from tiergate.operators.audit import REASON, Audit, classify, clean_rows, is_rejected
from tiergate.operators.rules import Number, Rule, above, at_least, complete, matches
from tiergate.sources.schemas import SALE_FIELDS
from tiergate.sources.tables import read_table

# Rejection reasons in priority order, and the pattern for a valid email address.
MISSING_VALUES = "Missing/Null Values"
INVALID_QUANTITY = "Invalid Quantity"
INVALID_PRICE = "Invalid Price"
MALFORMED_EMAIL = "Malformed Email"
EMAIL_PATTERN = r"[\p{L}\p{N}_.-]+@[\p{L}\p{N}_.-]+\.[\p{L}\p{N}_]+\n?"

# The built-in queries use fixed timestamps at the end of the sales year for reproducibility.
YEAR_END = datetime(2026, 1, 1)
REPORTING_TIME = datetime(2026, 1, 1, 0, 30)


def sales_rules(
    quantity_above: Number = 0,
    lowest_price: Number = 0,
    email_pattern: str = add_ascii_fast_path(EMAIL_PATTERN),
) -> tuple[Rule, ...]:
    """Build the four sales validation rules, highest priority first."""
    return (
        complete(MISSING_VALUES, SALE_FIELDS, not_empty=["product_name"]),
        above(INVALID_QUANTITY, "quantity", quantity_above),
        at_least(INVALID_PRICE, "unit_price", lowest_price),
        matches(MALFORMED_EMAIL, "customer_email", email_pattern),
    )


SALES_RULES = sales_rules()
SALES_AUDIT = Audit(SALES_RULES)
REASONS = tuple(rule.reason for rule in SALES_RULES)


def filter_by_rejection_reason(sales: DataFrame, *reasons: str) -> DataFrame:
    """Audit sales and keep those rejected for one of ``reasons``, skipping lower-priority rules."""
    rule_indices = [REASONS.index(reason) for reason in reasons]
    # The raw rule predicates are pushed down to the Parquet scan; a filter on the reason is not.
    prefilter = reduce(
        or_, (SALES_RULES[index].condition(sales.schema) for index in rule_indices)
    )
    audited = classify(sales.filter(prefilter), SALES_RULES[: max(rule_indices) + 1])
    return audited.filter(F.col(REASON).isin(*reasons))


def audit_sales(sales: DataFrame) -> DataFrame:
    """Add the rejection reason column to any DataFrame with the six sale fields."""
    return classify(sales, SALES_RULES)


def sale_value() -> Column:
    return F.col("quantity") * F.col("unit_price")


def absolute_value() -> Column:
    """Return the absolute sale value, so invalid rows never cancel out when summed."""
    return F.abs(sale_value())


def blocked_value() -> Column:
    """Return the absolute value of an audited sale if it was rejected, otherwise null."""
    return F.when(is_rejected(), absolute_value())


def audited_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_sales(read_table(spark, data_dir, "raw_sales"))


def clean_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(audited_staging(spark, data_dir))


def audited_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit_sales(read_table(spark, data_dir, "sales_feed"))
