"""SCD Type 2 history of sales: every delivered version with its validity interval.

A message identical to its predecessor creates no version, but may do so if a late-arriving message
falls between them, so all messages are stored alongside the versions. Both tables are bucketed by
id, and each load recomputes versions only for the sales it contains.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.feed import ARRIVAL_ORDER
from tiergate.functions.clock import timestamp_literal
from tiergate.operators.ordered import with_previous, with_running_sums
from tiergate.sales import audit_sales
from tiergate.sources.buckets import bucket_of, get_or_create_id_layout
from tiergate.sources.ledger import insert_new_records, read_key_history, upsert
from tiergate.sources.publication import Snapshot, open_publication
from tiergate.sources.schemas import SALE_NON_KEY_FIELDS, SALE_FIELDS
from tiergate.sources.scratch import temporary_scratch
from tiergate.sources.tiers import get_tier_label

VERSIONS = "sale_versions"
_MESSAGES = "messages"
_SALE_KEY = ["transaction_id"]


def load_versions(batch: DataFrame, destination: str) -> Snapshot:
    """Merge messages into the stored history. Loads are idempotent and may arrive out of order.

    Messages with a null transaction id are dropped.
    """
    snapshot = open_publication(batch.sparkSession, destination)
    revision = snapshot.revise()
    if VERSIONS not in snapshot:
        get_or_create_id_layout(revision, batch.count())
    bucket = bucket_of(revision, F.col("transaction_id"))
    messages = batch.dropna(subset=_SALE_KEY).select(*ARRIVAL_ORDER, *SALE_FIELDS)
    with temporary_scratch(batch.sparkSession):
        new_records = insert_new_records(
            revision, _MESSAGES, messages, "message_id", bucket
        )
        if not new_records.parts and VERSIONS in snapshot:
            return snapshot
        versions = _build_versions(
            read_key_history(revision, _MESSAGES, new_records, "transaction_id")
        )
        upsert(revision, VERSIONS, versions, new_records, "transaction_id", bucket)
    revision.compact()
    return revision.commit()


def versions_as_of(history: Snapshot, as_of: datetime) -> DataFrame:
    """Return the version of each sale that was valid at ``as_of``."""
    is_expired = F.coalesce(F.col("valid_to") <= timestamp_literal(as_of), F.lit(False))
    return history.read(VERSIONS).filter(
        (F.col("valid_from") <= timestamp_literal(as_of)) & ~is_expired
    )


def _build_versions(messages: DataFrame) -> DataFrame:
    """Build version rows. ``messages`` must hold the full message history of each sale in it."""
    tracked_fields = F.struct(*SALE_NON_KEY_FIELDS)
    lagged_messages = with_previous(
        messages, _SALE_KEY, ARRIVAL_ORDER, tracked_fields, "earlier"
    )
    changes = lagged_messages.filter(~tracked_fields.eqNullSafe(F.col("earlier"))).drop(
        "earlier"
    )
    numbered_changes = with_running_sums(
        changes, _SALE_KEY, ARRIVAL_ORDER, {"starts": F.lit(1)}, store=True
    )
    with_reverse_order = numbered_changes.withColumn(
        "countdown", -F.col("running_starts")
    )
    versions = with_previous(
        with_reverse_order,
        _SALE_KEY,
        ["countdown"],
        F.col("received_at"),
        "valid_to",
        True,
    )
    return audit_sales(versions).select(
        *SALE_FIELDS,
        F.col("running_starts").alias("version_no"),
        "message_id",
        F.col("received_at").alias("valid_from"),
        "valid_to",
        get_tier_label().alias("tier"),
    )
