"""Preview the changes that merging the feed would make to staged sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.feed import get_latest_messages
from tiergate.functions.text import concat_matching_names
from tiergate.operators.audit import is_clean
from tiergate.operators.lookup import lookup
from tiergate.sales import audit_sales
from tiergate.sources.schemas import SALE_NON_KEY_FIELDS, SALE_FIELDS
from tiergate.sources.sizing import ensure_size_known

# When staged rows share an id, deduplication keeps the greatest row by these columns.
_STAGING_SORT_COLUMNS = (
    "transaction_date",
    "product_name",
    "quantity",
    "unit_price",
    "customer_email",
)


def diff_revisions(staging: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each sale's latest feed message with staging and report the changed fields.

    Both sides are deduplicated by id first to prevent join fan-out.
    """
    has_id = F.isnotnull("transaction_id")
    new = get_latest_messages(feed.filter(has_id), SALE_NON_KEY_FIELDS)
    feed_ids = ensure_size_known(feed.select("transaction_id").distinct())
    old = _deduplicate_staging(
        lookup(staging, feed_ids, ["transaction_id"], "left_semi")
    )
    joined = _audit_version(new, "new", "is_clean").join(
        _audit_version(old, "old", "was_clean"), "transaction_id", "left"
    )

    is_staged = F.isnotnull("old")
    change_flags = {
        n: is_staged & ~F.equal_null(f"old.{n}", f"new.{n}")
        for n in SALE_NON_KEY_FIELDS
    }
    change_kind = (
        F.when(~is_staged, "added")
        .when(F.col("changed_fields") == "", "unchanged")
        .otherwise("changed")
    )
    return joined.withColumn(
        "changed_fields", concat_matching_names(change_flags)
    ).select(
        "transaction_id",
        change_kind.alias("change_kind"),
        "changed_fields",
        "was_clean",
        "is_clean",
    )


def get_current_versions(staging: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the latest feed message for each id, falling back to the staged version."""
    has_id = F.isnotnull("transaction_id")
    latest = get_latest_messages(feed.filter(has_id), SALE_NON_KEY_FIELDS).select(
        *SALE_FIELDS
    )
    staged_only = _deduplicate_staging(staging.filter(has_id)).join(
        latest, "transaction_id", "left_anti"
    )
    return latest.unionByName(staged_only)


def _deduplicate_staging(staging: DataFrame) -> DataFrame:
    max_row = F.max(F.struct(*_STAGING_SORT_COLUMNS)).alias("greatest")
    return (
        staging.groupBy("transaction_id")
        .agg(max_row)
        .select("transaction_id", "greatest.*")
    )


def _audit_version(sales: DataFrame, values_col: str, is_clean_col: str) -> DataFrame:
    return audit_sales(sales).select(
        "transaction_id",
        F.struct(*SALE_NON_KEY_FIELDS).alias(values_col),
        is_clean().alias(is_clean_col),
    )
