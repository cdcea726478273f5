"""Tiers partitioned by sale month, so late-arriving sales affect only their own partitions."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.feed import get_latest_messages
from tiergate.functions.clock import date_of, timestamp_literal, month_label
from tiergate.operators.audit import is_clean, is_rejected, with_processed_at
from tiergate.operators.lookup import prefilter_by_keys
from tiergate.sales import SALES_AUDIT, audit_sales
from tiergate.sources.publication import Snapshot, open_publication
from tiergate.sources.schemas import SALE_NON_KEY_FIELDS, SALE_FIELDS
from tiergate.sources.sizing import ensure_size_known
from tiergate.sources.tiers import (
    PartitionLayout,
    RunMetadata,
    Tiers,
    append_to_tiers,
    begin_run,
    ensure_same_audit,
    replace_tiers,
)


def _tier_rows(
    sales_df: DataFrame, run_time: datetime | None, is_late: bool
) -> DataFrame:
    audited_df = with_processed_at(audit_sales(sales_df.select(*SALE_FIELDS)), run_time)
    return audited_df.withColumn("is_late", F.lit(is_late))


def publish_by_month(
    staging_df: DataFrame,
    destination: str,
    run_time: datetime | None = None,
    notes: RunMetadata | None = None,
) -> Snapshot:
    """Audit the staging data and overwrite both tiers, partitioned by sale month."""
    revision = begin_run(
        open_publication(staging_df.sparkSession, destination), SALES_AUDIT, notes
    )
    replace_tiers(
        revision, _tier_rows(staging_df, run_time, False), PartitionLayout.BY_MONTH
    )
    return revision.commit()


def backfill_late_sales(
    feed_df: DataFrame,
    destination: str,
    closed_at: datetime,
    run_time: datetime | None = None,
) -> Snapshot:
    """Append sales from the feed that are dated before ``closed_at`` and not yet in the tiers.

    Rows are written as new files in their month partitions; existing files are never rewritten.
    Each sale is inserted once, in its latest version, so the backfill is idempotent.
    """
    snapshot = open_publication(feed_df.sparkSession, destination)
    existing_ids_df = Tiers.of(snapshot).audited().select("transaction_id")
    latest_df = get_latest_messages(
        feed_df.filter(F.isnotnull("transaction_id")), SALE_NON_KEY_FIELDS
    )
    candidates_df = ensure_size_known(
        latest_df.filter(F.col("transaction_date") < timestamp_literal(closed_at))
    )
    filtered_ids_df = prefilter_by_keys(
        existing_ids_df, candidates_df, ["transaction_id"]
    )
    late_df = candidates_df.join(
        filtered_ids_df.distinct(), "transaction_id", "left_anti"
    )

    revision = snapshot.revise()
    ensure_same_audit(revision, SALES_AUDIT)
    append_to_tiers(
        revision, _tier_rows(late_df, run_time, True), PartitionLayout.BY_MONTH
    )
    return snapshot if revision.tables == snapshot.tables else revision.commit()


def monthly_row_counts(snapshot: Snapshot) -> DataFrame:
    """Count the clean, quarantined and late-arriving rows published for each month."""
    by_month = (
        Tiers.of(snapshot)
        .audited()
        .groupBy(F.trunc(date_of("transaction_date"), "month"))
    )
    counts_df = by_month.agg(
        F.count_if(is_clean()), F.count_if(is_rejected()), F.count_if("is_late")
    )
    return counts_df.toDF(
        "sale_month", "clean_rows", "quarantine_rows", "added_rows"
    ).withColumn("sale_month", month_label(F.col("sale_month")))
