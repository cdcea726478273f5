"""Generate unambiguous repairs as correction records that a replay can apply."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.functions.clock import timestamp_literal
from tiergate.functions.text import regex_full_match, concat_matching_names, signature
from tiergate.operators.audit import is_clean
from tiergate.operators.lookup import lookup
from tiergate.sales import EMAIL_PATTERN, audit_sales
from tiergate.sources.schemas import (
    CORRECTIONS_SCHEMA,
    SALE_NON_KEY_FIELDS,
    SALE_FIELDS,
)
from tiergate.sources.sizing import ensure_size_known
from tiergate.stewardship.customers import get_email_candidates
from tiergate.stewardship.list_prices import with_list_price


def propose_corrections(
    quarantine: DataFrame,
    accounts: DataFrame,
    price_history: DataFrame,
    corrected_at: datetime,
) -> DataFrame:
    """Return one correction per rejected sale that passes the audit once repaired from master data.

    A missing or negative price is replaced with the list price in effect at the time of sale, if
    positive. A malformed email is replaced with the registered address that has the same signature,
    if there is exactly one. ``steward_note`` lists what was filled in, and the transaction id is
    reused as the correction id. Pass the result of ``build_trusted_price_history`` so that sales
    from a period with a mistyped list price are left for manual review.
    """
    price = F.col("unit_price")
    email = F.col("customer_email")
    malformed_signature = F.when(
        ~regex_full_match(email, EMAIL_PATTERN), signature(email)
    )
    priced = with_list_price(
        ensure_size_known(_get_unambiguous_sales(quarantine)), price_history
    )
    candidates = get_email_candidates(accounts).filter(F.col("candidates") == 1)
    matched = lookup(
        priced.withColumn("signature", malformed_signature), candidates, ["signature"]
    )

    needs_price = (price.isNull() | (price < 0)) & (F.col("list_price") > 0)
    with_fixes = matched.withColumn(
        "list_price", F.when(needs_price, F.col("list_price"))
    )
    fixes = {"unit_price": "list_price", "customer_email": "address"}
    repaired = with_fixes.withColumns(
        {name: F.coalesce(fix, name) for name, fix in fixes.items()}
    )
    return (
        audit_sales(repaired)
        .filter(is_clean() & (F.isnotnull("list_price") | F.isnotnull("address")))
        .select(
            F.col("transaction_id").alias("correction_id"),
            timestamp_literal(corrected_at).alias("corrected_at"),
            "transaction_id",
            *(F.col(fix).alias(name) for name, fix in fixes.items()),
            concat_matching_names(
                {fix: F.isnotnull(fix) for fix in fixes.values()}
            ).alias("steward_note"),
        )
        .to(CORRECTIONS_SCHEMA)
    )


def _get_unambiguous_sales(quarantine: DataFrame) -> DataFrame:
    """Deduplicate rejected sales and drop ids with conflicting rows.

    A correction applies to every rejected row with its id, so those rows must be identical.
    """
    versions = (
        quarantine.filter(F.isnotnull("transaction_id")).select(*SALE_FIELDS).distinct()
    )
    per_id = versions.groupBy("transaction_id").agg(
        F.count("*").alias("versions"),
        F.first(F.struct(*SALE_NON_KEY_FIELDS)).alias("sale"),
    )
    return per_id.filter(F.col("versions") == 1).select("transaction_id", "sale.*")
