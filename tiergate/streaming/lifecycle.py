"""Track each rejected sale across retries from its source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiergate.feed import ARRIVAL_ORDER
from tiergate.operators.audit import REASON, is_clean, is_rejected, quarantined_rows
from tiergate.operators.lookup import lookup
from tiergate.sales import audit_sales
from tiergate.sources.buckets import bucket_of
from tiergate.sources.ledger import insert_new_records, read_key_history, upsert
from tiergate.sources.publication import Transaction
from tiergate.sources.schemas import FEED_SCHEMA
from tiergate.streaming.runner import Sink, follow, read_stream

LIFECYCLES = "lifecycles"
_VERSIONS = "sale_versions"


def track_lifecycles(spark: SparkSession, source: str, sink: Sink) -> StreamingQuery:
    """Maintain one lifecycle row per sale that was ever rejected.

    Each row records the first rejection's time and reason, the rejection count and the resolution
    time. A late message can change which rejection came first, so the sales in a micro-batch are
    recomputed from all their stored versions.
    """

    def process_micro_batch(txn: Transaction, micro_batch: DataFrame) -> None:
        bucket = bucket_of(txn, F.col("transaction_id"))
        inserted = insert_new_records(txn, _VERSIONS, micro_batch, "message_id", bucket)
        versions = read_key_history(txn, _VERSIONS, inserted, "transaction_id")
        upsert(
            txn, LIFECYCLES, lifecycles(versions), inserted, "transaction_id", bucket
        )

    messages = audit_sales(
        read_stream(spark, source, FEED_SCHEMA).filter(F.isnotnull("transaction_id"))
    )
    return follow(
        messages.select("transaction_id", *ARRIVAL_ORDER, REASON),
        sink,
        process_micro_batch,
    )


def lifecycles(versions: DataFrame) -> DataFrame:
    """Compute the lifecycle of each sale with a rejected version. Expects deduplicated messages."""
    arrival = F.struct(*ARRIVAL_ORDER)
    first_rejections = (
        quarantined_rows(versions)
        .groupBy("transaction_id")
        .agg(F.min(F.struct(arrival.alias("arrival"), REASON)).alias("first"))
    )
    resolves_rejection = is_clean() & (arrival > F.col("first.arrival"))
    return (
        lookup(versions, first_rejections, ["transaction_id"], "inner")
        .groupBy("transaction_id")
        .agg(
            F.min("first.arrival.received_at").alias("first_rejected_at"),
            F.min(f"first.{REASON}").alias("first_reason"),
            F.count(REASON).alias("rejected_messages"),
            F.min(F.when(resolves_rejection, F.col("received_at"))).alias(
                "resolved_at"
            ),
            F.max_by(is_rejected(), arrival).alias("is_open"),
        )
    )
