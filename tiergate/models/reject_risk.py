"""Rejection probability of a message given only its source and hour, as a baseline for alerts."""

import logging
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.feed import deduplicate_messages
from tiergate.functions.clock import timestamp_literal
from tiergate.models.classifier import Scorecard, evaluate_classifier
from tiergate.operators.audit import is_rejected
from tiergate.sources.publication import Snapshot, open_publication

log = logging.getLogger(__name__)

SCORED_MESSAGES = "scored_messages"
RISK = "reject_risk"


def delivery_features() -> dict[str, Column]:
    return {"source": F.col("source_system"), "hour": F.hour("received_at")}


def train_reject_risk_model(
    audited_df: DataFrame, held_out_from: datetime, destination: str
) -> Snapshot:
    """Train on messages received before the cutoff, and score the held-out messages.

    The model, the scores and the holdout metrics are committed in one transaction.
    """
    messages_df = deduplicate_messages(
        audited_df, "source_system", "received_at", is_rejected().alias("rejected")
    )
    is_held_out = F.col("received_at") >= timestamp_literal(held_out_from)
    model = Scorecard.train(
        messages_df.filter(~is_held_out), delivery_features(), F.col("rejected")
    )
    txn = open_publication(audited_df.sparkSession, destination).revise()
    model.save(txn)

    risk = model.chance(delivery_features()).alias(RISK)
    scored_df = messages_df.filter(is_held_out).select("message_id", "rejected", risk)
    written_df = txn.replace(SCORED_MESSAGES, scored_df).rows
    metrics = evaluate_classifier(written_df, RISK, F.col("rejected"))
    log.info("reject risk model on later messages: %s", metrics)
    txn.notes["quality"] = asdict(metrics)
    return txn.commit()
