"""Batch-level quality gate: hold batches with critical health before any rows are published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.feed import deduplicate_messages
from tiergate.functions.health import CRITICAL, health_status
from tiergate.operators.audit import PROCESSED_AT, is_clean
from tiergate.operators.lookup import lookup
from tiergate.sales import audit_sales
from tiergate.sources.publication import Snapshot, open_publication
from tiergate.sources.tiers import CLEAN, QUARANTINE, get_tier_columns, get_tier_label

VERDICTS = "batch_verdicts"
HELD = "held"


def gate_batches(feed_df: DataFrame, destination: str) -> Snapshot:
    """Route critical batches, including their clean rows, to ``held`` and the rest to the tiers.

    Each run overwrites all four tables, so a held batch is released once it is fixed in the feed.
    """
    revision = open_publication(feed_df.sparkSession, destination).revise()
    revision.notes.clear()
    health_df = (
        deduplicate_messages(
            audit_sales(feed_df), "batch_id", is_clean().alias("is_clean")
        )
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("total_rows"), F.count_if("is_clean").alias("clean_rows")
        )
        .withColumn("status", health_status(F.col("clean_rows"), F.col("total_rows")))
    )
    verdicts_df = revision.replace(VERDICTS, health_df).rows

    critical_df = verdicts_df.filter(F.col("status") == CRITICAL).select(
        "batch_id", "status"
    )
    messages_df = audit_sales(lookup(feed_df, critical_df, ["batch_id"]).distinct())
    messages_df = messages_df.withColumn(PROCESSED_AT, F.col("received_at"))
    columns = [name for name in messages_df.columns if name != "status"]
    table_columns = get_tier_columns(columns) | {HELD: columns}
    for table in table_columns:
        revision.drop(table)
    revision.route(
        messages_df,
        F.when(F.isnotnull("status"), HELD).otherwise(get_tier_label()),
        table_columns,
    )
    return revision.commit()


def reconcile_batches(snapshot: Snapshot) -> DataFrame:
    """Return each batch's verdict with its row counts in the clean, quarantine and held tables."""
    outputs = {
        CLEAN: "published_clean",
        QUARANTINE: "published_quarantine",
        HELD: "held_rows",
    }
    count_exprs = (
        F.count_if(F.col("table_name") == t).alias(name) for t, name in outputs.items()
    )
    counts_df = snapshot.read_together(*outputs).groupBy("batch_id").agg(*count_exprs)
    reconciled_df = snapshot.read(VERDICTS).join(counts_df, "batch_id", "left")
    return reconciled_df.fillna(0, list(outputs.values()))
