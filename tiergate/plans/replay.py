"""Apply data stewards' corrections to quarantined sales and release those that now pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.operators.audit import REASON, Audit, is_clean, quarantined_rows
from tiergate.operators.lookup import sparse_lookup
from tiergate.operators.numbering import numbered_copies
from tiergate.sales import SALES_AUDIT
from tiergate.sources.publication import open_publication
from tiergate.sources.schemas import SALE_NON_KEY_FIELDS, SALE_FIELDS
from tiergate.sources.scratch import materialize, materialize_with_metrics
from tiergate.sources.tiers import (
    CLEAN,
    QUARANTINE,
    ROW_IDS,
    Tiers,
    ensure_same_audit,
    get_layout,
    get_partition_label,
)


def latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return one row per corrected sale, with each field's latest non-null value in ``fix``."""
    sort_key = F.struct("corrected_at", "correction_id")
    latest_values = (
        F.max_by(c, F.when(F.isnotnull(c), sort_key)).alias(c)
        for c in SALE_NON_KEY_FIELDS
    )
    return corrections.groupBy("transaction_id").agg(
        F.struct(*latest_values).alias("fix")
    )


def apply_corrections(quarantine: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply the latest corrections and add ``old_reason``, ``has_fix`` and ``changed`` columns."""
    corrected_columns = {
        name: F.coalesce(f"fix.{name}", name) for name in SALE_NON_KEY_FIELDS
    }
    new_values = F.struct(
        *(value.alias(name) for name, value in corrected_columns.items())
    )
    tracking_columns = {
        "old_reason": F.col(REASON),
        "has_fix": F.isnotnull("fix"),
        "changed": new_values != F.struct(*SALE_NON_KEY_FIELDS),
    }
    joined = sparse_lookup(
        quarantine, latest_corrections(corrections), ["transaction_id"]
    )
    return joined.withColumns(corrected_columns | tracking_columns).drop("fix")


def replay_quarantine(
    corrections: DataFrame, destination: str, audit: Audit = SALES_AUDIT
) -> DataFrame:
    """Apply corrections to published tiers of any layout and return each quarantined row's outcome.

    ``audit`` must match the audit that produced the tiers. It revalidates only rows that were
    changed by a correction and rejected for a reason it checks; all other rows keep their reason.
    Released rows are appended to the clean table without rewriting it. If no row changes, such as
    on a repeated replay, nothing is committed.
    """
    snapshot = open_publication(corrections.sparkSession, destination)
    tiers = Tiers.of(snapshot)
    revision = snapshot.revise()
    ensure_same_audit(revision, audit)
    replayed, (changed_count,) = materialize_with_metrics(
        apply_corrections(tiers.quarantine, corrections), F.count_if("changed")
    )
    if changed_count:
        needs_audit = F.col("changed") & F.col("old_reason").isin(audit.reasons())
        audited = materialize(audit.judge(replayed.filter(needs_audit), tiers.clean))
        replayed = replayed.filter(~needs_audit).unionByName(
            audited.select(*replayed.columns)
        )
        partition = get_partition_label(revision, get_layout(snapshot))
        still_rejected = quarantined_rows(replayed).select(*tiers.quarantine.columns)
        revision.clear(QUARANTINE)
        revision.append(QUARANTINE, still_rejected, partition)
        revision.append(
            CLEAN, _as_clean_rows(audited.filter(is_clean()), tiers.clean), partition
        )
        revision.commit()

    outcome = F.when(is_clean(), "released").when(F.col("has_fix"), "still_rejected")
    result_columns = F.col(REASON).alias("new_reason"), outcome.otherwise(
        "untouched"
    ).alias("outcome")
    return replayed.select(*SALE_FIELDS, "old_reason", *result_columns)


def _as_clean_rows(released: DataFrame, clean: DataFrame) -> DataFrame:
    """Conform released rows to the clean table's schema, continuing its row ID sequence if any."""
    row_id_col = ROW_IDS[CLEAN]
    df = released.select(*(name for name in clean.columns if name != row_id_col))
    if row_id_col not in clean.columns:
        return df
    (max_row_id,) = clean.agg(F.max(row_id_col)).first()
    return numbered_copies(
        df, F.lit(CLEAN), {CLEAN: row_id_col}, first=(max_row_id or 0) + 1
    )[CLEAN]
