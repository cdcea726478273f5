"""Join the streams of rejected messages and steward corrections."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tiergate.feed import effective_sale_id
from tiergate.functions.clock import interval_literal, seconds_between, time_bucket
from tiergate.operators.audit import quarantined_rows
from tiergate.operators.lookup import lookup
from tiergate.sales import audit_sales
from tiergate.session import run_concurrently
from tiergate.sources.buckets import bucket_of
from tiergate.sources.ledger import insert_new_records
from tiergate.sources.publication import Transaction
from tiergate.sources.schemas import CORRECTIONS_SCHEMA, FEED_SCHEMA
from tiergate.streaming.runner import Sink, follow, read_stream

MATCHES = "correction_matches"
_REJECTED_MESSAGES = "rejected_messages"
_CORRECTIONS = "corrections"

_MESSAGE_COLUMNS = ("message_id", "transaction_id", "received_at")
_CORRECTION_COLUMNS = ("correction_id", "transaction_id", "corrected_at")
_MATCH_COLUMNS = (
    "message_id",
    "correction_id",
    "transaction_id",
    "received_at",
    "wait_seconds",
)


def track_correction_matches(
    spark: SparkSession,
    source: str,
    corrections_source: str,
    sink: Sink,
    patience: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Maintain one row per rejected message and correction that follows it within ``patience``.

    An unmatched message has one row with null correction fields, which is removed once a match
    arrives. Either side may arrive first. Matched pairs are stored in separate append-only partitions.
    """

    def process_micro_batch(txn: Transaction, micro_batch: DataFrame) -> None:
        bucket = bucket_of(txn, effective_sale_id())
        snapshot = txn.snapshot()
        insert_args = (
            (
                _REJECTED_MESSAGES,
                _select_event_type(micro_batch, _MESSAGE_COLUMNS),
                "message_id",
                bucket,
            ),
            (
                _CORRECTIONS,
                _select_event_type(micro_batch, _CORRECTION_COLUMNS),
                "correction_id",
                bucket_of(txn, F.col("transaction_id")),
            ),
        )
        new_messages, new_corrections = run_concurrently(
            spark, lambda args: insert_new_records(txn, *args), insert_args
        )

        pairs = _join_corrections(
            new_messages.rows, txn.read(_CORRECTIONS, new_messages.parts), patience
        )
        pending = new_messages.rows
        if MATCHES in snapshot:
            pairs = pairs.union(
                _join_corrections(
                    snapshot.read(_REJECTED_MESSAGES, new_corrections.parts),
                    new_corrections.rows,
                    patience,
                )
            )
            pending = pending.unionByName(
                snapshot.read(MATCHES, new_corrections.parts).select(*_MESSAGE_COLUMNS)
            )
            txn.clear(MATCHES, new_corrections.parts)

        matched = txn.append(MATCHES, pairs, F.concat(F.lit("answered-"), bucket)).rows
        matched_ids = matched.select("message_id").distinct()
        unmatched = pending.join(matched_ids, "message_id", "left_anti")
        null_columns = dict.fromkeys(
            ("correction_id", "wait_seconds"), F.lit(None).cast("long")
        )
        txn.append(
            MATCHES, unmatched.withColumns(null_columns).select(*_MATCH_COLUMNS), bucket
        )

    rejected = quarantined_rows(
        audit_sales(read_stream(spark, source, FEED_SCHEMA))
    ).select(*_MESSAGE_COLUMNS)
    corrections = read_stream(spark, corrections_source, CORRECTIONS_SCHEMA).select(
        *_CORRECTION_COLUMNS
    )
    return follow(
        rejected.unionByName(corrections, allowMissingColumns=True),
        sink,
        process_micro_batch,
    )


def _select_event_type(events: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return events.filter(F.isnotnull(columns[0])).select(*columns)


def _join_corrections(
    messages: DataFrame, corrections: DataFrame, patience: timedelta
) -> DataFrame:
    """Join messages to the corrections that follow them within ``patience``.

    The join key includes a time slot as well as the sale id to limit fan-out on hot keys.
    """
    received_at = F.col("received_at")
    corrected_at = F.col("corrected_at")
    correction_slot = time_bucket(corrected_at, patience)
    candidates = lookup(
        messages.withColumn("slot", time_bucket(received_at, patience)),
        corrections.withColumn(
            "slot", F.explode(F.array(correction_slot - 1, correction_slot))
        ),
        ["transaction_id", "slot"],
        "inner",
    )
    return (
        candidates.filter(
            (corrected_at - received_at).between(
                interval_literal(timedelta(0)), interval_literal(patience)
            )
        )
        .withColumn("wait_seconds", seconds_between(received_at, corrected_at))
        .select(*_MATCH_COLUMNS)
    )
