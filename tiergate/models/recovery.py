"""Prediction of which rejected sales are recoverable, trained on past data steward reviews."""

import logging
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.functions.clock import timestamp_literal
from tiergate.functions.text import folded, signature
from tiergate.models.classifier import Scorecard, evaluate_classifier
from tiergate.operators.audit import first_violation
from tiergate.sales import SALES_RULES, absolute_value
from tiergate.session import run_concurrently
from tiergate.sources.publication import Snapshot, open_publication
from tiergate.sources.schemas import SALE_FIELDS, STAGING_SCHEMA

log = logging.getLogger(__name__)

SCORED_REVIEWS = "scored_reviews"
SCORED_QUARANTINE = "scored_quarantine"
RECOVERY_PROBABILITY = "recovery_chance"


def recovery_features() -> dict[str, Column]:
    """Return features for a sale's rule violations, null fields, value and customer traceability.

    Only email addresses shared by many sales, such as a POS terminal's, get significant weight.
    """
    return {
        "reason": first_violation(STAGING_SCHEMA, SALES_RULES),
        **{rule.reason: rule.broken(STAGING_SCHEMA) for rule in SALES_RULES},
        **{f"no {name}": F.isnull(name) for name in SALE_FIELDS},
        "size": F.floor(F.log(3.0, absolute_value() + 1)),
        "address": folded("customer_email"),
        "address is a stub": F.length(signature("customer_email")) < 6,
    }


def train_recovery_model(
    reviews_df: DataFrame,
    quarantine_df: DataFrame,
    held_out_from: datetime,
    destination: str,
) -> Snapshot:
    """Train on labelled reviews before the cutoff; score held-out reviews and quarantined sales.

    The model, both scored tables and the holdout metrics are committed in one transaction.
    """
    spark = reviews_df.sparkSession
    is_held_out = F.col("reviewed_at") >= timestamp_literal(held_out_from)
    was_recovered = F.when(F.col("recovered").isin(0, 1), F.col("recovered") == 1)
    train_df = reviews_df.filter(~is_held_out & was_recovered.isNotNull())
    features = recovery_features()
    model = Scorecard.train(train_df, features, was_recovered)
    probability = model.chance(features)
    txn = open_publication(spark, destination).revise()

    def evaluate_held_out_reviews() -> None:
        scored_df = reviews_df.filter(is_held_out).withColumn(
            RECOVERY_PROBABILITY, probability
        )
        write_result = txn.replace(
            SCORED_REVIEWS,
            scored_df.select("review_id", "recovered", RECOVERY_PROBABILITY),
        )
        metrics = evaluate_classifier(
            write_result.rows, RECOVERY_PROBABILITY, was_recovered
        )
        log.info("recovery model on later reviews: %s", metrics)
        txn.notes["quality"] = asdict(metrics)

    def score_quarantine() -> None:
        txn.replace(
            SCORED_QUARANTINE,
            quarantine_df.withColumn(RECOVERY_PROBABILITY, probability),
        )

    tasks = (evaluate_held_out_reviews, score_quarantine, lambda: model.save(txn))
    run_concurrently(spark, lambda task: task(), tasks)
    return txn.commit()
