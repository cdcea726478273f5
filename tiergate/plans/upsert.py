"""Incrementally upsert the feed into the tiers, without a full refresh.

The tiers are bucketed by ID. New sales are appended, and only buckets containing an updated sale
are rewritten. Instead of a row number, each row references its source message, which is null for
rows loaded from staging. Tiers in any other layout are converted on their first merge.

Messages must be validated by the audit that produced the tiers; a merge with any other audit fails.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.feed import (
    ARRIVAL_ORDER,
    split_into_time_batches,
    get_latest_messages_with_keys,
    sale_join_keys,
)
from tiergate.operators.audit import PROCESSED_AT, REASON, Audit, with_processed_at
from tiergate.operators.lookup import prefilter_by_keys, sparse_lookup
from tiergate.sales import SALES_AUDIT
from tiergate.sources.buckets import get_affected_buckets, get_or_create_id_layout
from tiergate.sources.placement import repartition_for_write
from tiergate.sources.publication import Snapshot, Transaction, open_publication
from tiergate.sources.schemas import FEED_SCHEMA, SALE_NON_KEY_FIELDS, SALE_FIELDS
from tiergate.sources.scratch import materialize_with_metrics, temporary_scratch
from tiergate.sources.sizing import ensure_size_known
from tiergate.sources.tiers import (
    TIERS,
    PartitionLayout,
    RunMetadata,
    Tiers,
    append_to_tiers,
    begin_run,
    ensure_same_audit,
    get_layout,
    get_partition_label,
    replace_tiers,
)

_COLUMNS = (*SALE_FIELDS, REASON, PROCESSED_AT, *ARRIVAL_ORDER)


def publish_for_upsert(
    staging: DataFrame,
    destination: str,
    run_time: datetime | None = None,
    audit: Audit = SALES_AUDIT,
    notes: RunMetadata | None = None,
) -> Snapshot:
    """Audit staging and overwrite both tiers, bucketed by ID for upserts."""
    revision = begin_run(
        open_publication(staging.sparkSession, destination), audit, notes
    )
    get_or_create_id_layout(revision, staging.count())
    replace_tiers(
        revision,
        _to_merge_schema(with_processed_at(audit.judge(staging), run_time)),
        PartitionLayout.BY_SALE,
    )
    return revision.commit()


def merge_backlog(
    feed: DataFrame,
    destination: str,
    num_batches: int,
    run_time: datetime | None = None,
    audit: Audit = SALES_AUDIT,
) -> int:
    """Merge a feed backlog in batches of equal duration to limit the work lost on failure."""
    return sum(
        merge_load(batch, destination, run_time, audit)
        for batch in split_into_time_batches(feed, num_batches)
    )


def merge_load(
    load: DataFrame,
    destination: str,
    run_time: datetime | None = None,
    audit: Audit = SALES_AUDIT,
) -> int:
    """Upsert messages into the published tiers and return the number of sales inserted or updated.

    A sale's latest message replaces all its rows in both tiers, unless a message at least as recent
    is already stored. Loads are therefore idempotent and can be applied in any order.
    """
    revision = open_publication(load.sparkSession, destination).revise()
    with temporary_scratch(load.sparkSession):
        merged_count = merge_into(revision, load, run_time, audit)
    if merged_count:
        revision.compact()
        revision.commit()
    return merged_count


def merge_into(
    revision: Transaction,
    load: DataFrame,
    run_time: datetime | None = None,
    audit: Audit = SALES_AUDIT,
) -> int:
    """Run the ``merge_load`` upsert in an open transaction, leaving the commit to the caller."""
    ensure_same_audit(revision, audit)
    is_bucketed = get_layout(revision) == PartitionLayout.BY_SALE
    if not is_bucketed:
        get_or_create_id_layout(revision, _read_buckets(revision, None).count())
    bucket = get_partition_label(revision, PartitionLayout.BY_SALE)
    existing = _read_buckets(
        revision, get_affected_buckets(load, bucket) if is_bucketed else None
    )
    changes, (merged_count, stale_buckets) = materialize_with_metrics(
        _get_latest_changes(load, existing),
        F.count("*"),
        F.collect_set(F.when(F.col("revises"), bucket)),
    )
    if not merged_count:
        return 0

    updated_ids = ensure_size_known(changes.filter("revises").select("transaction_id"))
    # A message replaces all rows for its sale, so it need not be checked against existing rows.
    upserts = _to_merge_schema(
        with_processed_at(audit.judge(changes.drop("revises")), run_time)
    )
    if is_bucketed:
        _rewrite_buckets(revision, list(stale_buckets), updated_ids, upserts)
    else:
        unchanged = sparse_lookup(
            existing, updated_ids, ["transaction_id"], "left_anti"
        )
        replace_tiers(revision, unchanged.unionByName(upserts), PartitionLayout.BY_SALE)
    return merged_count


def current_sales(spark: SparkSession, destination: str) -> DataFrame:
    """Return the rows of both tiers, each with its rejection reason and source message."""
    return _read_buckets(open_publication(spark, destination), None)


def _read_buckets(snapshot: Snapshot, buckets: list[str] | None) -> DataFrame:
    return _to_merge_schema(Tiers.of(snapshot, buckets).audited())


def _to_merge_schema(df: DataFrame) -> DataFrame:
    missing_columns = (name for name in ARRIVAL_ORDER if name not in df.columns)
    null_columns = {
        name: F.lit(None).cast(FEED_SCHEMA[name].dataType) for name in missing_columns
    }
    return df.withColumns(null_columns).select(*_COLUMNS)


def _get_latest_changes(load: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each sale's latest message if newer than any stored one; ``revises`` flags updates."""
    key_exprs = sale_join_keys()
    join_keys = list(key_exprs)
    arrival = F.struct(*ARRIVAL_ORDER)
    candidates = prefilter_by_keys(
        existing.withColumns(key_exprs), load.withColumns(key_exprs), join_keys
    )
    # Both arrival fields are null for rows from staging, so they sort before any message.
    stored_versions = candidates.groupBy(*join_keys).agg(
        F.max(arrival).alias("stored_arrival")
    )
    messages = get_latest_messages_with_keys(load, SALE_NON_KEY_FIELDS)
    return (
        messages.join(stored_versions, join_keys, "left")
        .filter(F.isnull("stored_arrival") | (arrival > F.col("stored_arrival")))
        .select(*messages.columns, F.isnotnull("stored_arrival").alias("revises"))
        .drop(*join_keys)
    )


def _rewrite_buckets(
    revision: Transaction,
    buckets: list[str],
    updated_ids: DataFrame,
    upserts: DataFrame,
) -> None:
    """Rewrite buckets with the upserts, copying nearly all unchanged rows without a shuffle."""
    bucket = get_partition_label(revision, PartitionLayout.BY_SALE)
    unchanged = sparse_lookup(
        _read_buckets(revision, buckets), updated_ids, ["transaction_id"], "left_anti"
    )
    for tier in TIERS:
        revision.clear(tier, buckets)
    merged = unchanged.unionByName(repartition_for_write(upserts, bucket))
    append_to_tiers(revision, merged, PartitionLayout.BY_SALE, gather=False)
