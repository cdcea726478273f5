"""Run the quality gate continuously on incoming messages."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiergate.operators.audit import PROCESSED_AT, Audit, classify
from tiergate.operators.rules import Rule
from tiergate.plans.upsert import merge_into
from tiergate.sales import SALES_AUDIT, SALES_RULES
from tiergate.sources.ledger import get_new_records
from tiergate.sources.publication import Transaction
from tiergate.sources.schemas import FEED_SCHEMA, SALE_FIELDS
from tiergate.sources.tiers import (
    TIERS,
    PartitionLayout,
    append_to_tiers,
    ensure_same_audit,
    get_partition_label,
)
from tiergate.streaming.runner import Sink, follow, read_stream


def route_messages(
    spark: SparkSession, source: str, sink: Sink, rules: Sequence[Rule] = SALES_RULES
) -> StreamingQuery:
    """Append each message exactly once to the clean or the quarantine table.

    Messages are deduplicated against the tier tables themselves, which batch reports can also read.
    """

    def process_micro_batch(txn: Transaction, micro_batch: DataFrame) -> None:
        ensure_same_audit(txn, Audit(rules))
        bucket = get_partition_label(txn, PartitionLayout.BY_MESSAGE)
        new_messages = get_new_records(txn, TIERS, micro_batch, "message_id", bucket)
        append_to_tiers(txn, classify(new_messages, rules), PartitionLayout.BY_MESSAGE)

    messages = read_stream(spark, source, FEED_SCHEMA).select(
        "message_id", *SALE_FIELDS, F.col("received_at").alias(PROCESSED_AT)
    )
    return follow(messages, sink, process_micro_batch)


def merge_messages(
    spark: SparkSession, source: str, sink: Sink, audit: Audit = SALES_AUDIT
) -> StreamingQuery:
    """Upsert incoming messages into the published tiers, replacing each sale's previous version."""
    return follow(
        read_stream(spark, source, FEED_SCHEMA), sink, partial(merge_into, audit=audit)
    )
