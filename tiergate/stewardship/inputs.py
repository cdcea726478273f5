"""Data quality checks on the inputs to repairs: steward corrections and master data."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.functions.text import folded, regex_full_match
from tiergate.operators.audit import first_violation
from tiergate.operators.lookup import lookup
from tiergate.sales import EMAIL_PATTERN, SALES_RULES
from tiergate.sources.schemas import SALE_NON_KEY_FIELDS, STAGING_SCHEMA
from tiergate.stewardship.list_prices import flag_suspect_prices
from tiergate.stewardship.revisions import get_current_versions

# A DataFrame enriched with the columns its checks need, and the failure condition of each finding.
Checks = tuple[DataFrame, dict[str, Column]]


def audit_corrections(
    corrections: DataFrame, staging: DataFrame, feed: DataFrame
) -> DataFrame:
    """Classify the effect of applying each correction in isolation to its sale's current version.

    ``effect`` is the first of ``unknown_sale``, ``no_change``, ``repairs``, ``breaks``,
    ``still_rejected`` and ``edits_clean_sale`` that applies.
    """
    corrected_ids = corrections.select("transaction_id").distinct()
    matched_staging = lookup(staging, corrected_ids, ["transaction_id"], "left_semi")
    matched_feed = lookup(feed, corrected_ids, ["transaction_id"], "left_semi")
    reason = first_violation(STAGING_SCHEMA, SALES_RULES)
    current_versions = get_current_versions(matched_staging, matched_feed).select(
        "transaction_id",
        F.struct(*SALE_NON_KEY_FIELDS).alias("old"),
        reason.alias("old_reason"),
    )
    corrected = (
        lookup(corrections, current_versions, ["transaction_id"])
        .withColumns(
            {name: F.coalesce(name, f"old.{name}") for name in SALE_NON_KEY_FIELDS}
        )
        .withColumn("new_reason", F.when(F.isnotnull("old"), reason))
    )
    was_clean = F.isnull("old_reason")
    is_clean = F.isnull("new_reason")
    effect = (
        F.when(F.isnull("old"), "unknown_sale")
        .when(F.struct(*SALE_NON_KEY_FIELDS) == F.col("old"), "no_change")
        .when(~was_clean & is_clean, "repairs")
        .when(was_clean & ~is_clean, "breaks")
        .when(~is_clean, "still_rejected")
        .otherwise("edits_clean_sale")
    )
    return corrected.select(
        "correction_id",
        "transaction_id",
        effect.alias("effect"),
        "old_reason",
        "new_reason",
    )


def audit_master_data(
    catalog: DataFrame, prices: DataFrame, accounts: DataFrame, clean_sales: DataFrame
) -> DataFrame:
    """Return one row per master data issue, with ``table_name``, ``record_id`` and ``finding``.

    A price jump is an outlier against the product's baseline, which may come from ``clean_sales``.
    """
    flagged_prices = flag_suspect_prices(catalog, prices, clean_sales)
    findings = (
        _run_checks(
            "product_catalog", "product_id", *_build_catalog_checks(catalog, prices)
        ),
        _run_checks(
            "list_prices", "price_id", *_build_price_checks(catalog, flagged_prices)
        ),
        _run_checks(
            "customer_accounts", "account_id", *_build_account_checks(accounts)
        ),
    )
    return reduce(DataFrame.unionByName, findings)


def _run_checks(
    table_name: str, id_column: str, df: DataFrame, checks: dict[str, Column]
) -> DataFrame:
    findings = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(id_column).alias("record_id"),
        F.explode(findings).alias("finding"),
    )


def _build_catalog_checks(catalog: DataFrame, prices: DataFrame) -> Checks:
    normalized = catalog.withColumn("name", folded("product_name"))
    first_ids = normalized.groupBy("name").agg(F.min("product_id").alias("first_id"))
    price_counts = prices.groupBy("product_id").agg(
        F.count("list_price").alias("prices")
    )
    enriched = lookup(normalized, first_ids, ["name"]).join(
        price_counts, "product_id", "left"
    )
    return enriched, {
        "repeated_name": F.col("product_id") != F.col("first_id"),
        "no_category": F.isnull("category"),
        "never_priced": F.coalesce("prices", F.lit(0)) == 0,
    }


def _build_price_checks(catalog: DataFrame, prices: DataFrame) -> Checks:
    price = F.col("list_price")
    key_columns = ["product_id", "valid_from"]
    first_ids = prices.groupBy(key_columns).agg(F.min("price_id").alias("first_id"))
    enriched = lookup(
        prices, catalog.select("product_id", "product_name"), ["product_id"]
    )
    return lookup(enriched, first_ids, key_columns), {
        "unknown_product": F.isnull("product_name"),
        "no_positive_price": price.isNull() | (price <= 0),
        "same_start_as_previous": F.col("price_id") != F.col("first_id"),
        "price_jump": F.col("is_suspect"),
    }


def _build_account_checks(accounts: DataFrame) -> Checks:
    email = F.nullif(folded("customer_email"), F.lit(""))
    merge_targets = accounts.select(
        F.col("account_id").alias("merged_into"), F.lit(True).alias("exists")
    )
    return lookup(accounts, merge_targets, ["merged_into"]), {
        "no_address": email.isNull(),
        "malformed_address": email.isNotNull()
        & ~regex_full_match("customer_email", EMAIL_PATTERN),
        "merged_into_unknown": F.isnotnull("merged_into") & F.isnull("exists"),
    }
