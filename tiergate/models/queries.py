"""Entry points that run the models on a directory of input tables, using time-based holdouts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.models import (
    anomalies,
    imputation,
    recovery,
    reject_risk,
    rule_mining,
    volume,
)
from tiergate.operators.audit import quarantined_rows
from tiergate.sales import audited_feed, audited_staging, clean_staging
from tiergate.sources.schemas import SALE_FIELDS
from tiergate.sources.scratch import scratch_folder
from tiergate.sources.tables import read_table


def recovery_triage_model(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    held_out_from: datetime = datetime(2025, 10, 1),
) -> DataFrame:
    """Train the recovery model, score quarantined sales and return the scored held-out reviews."""
    snapshot = recovery.train_recovery_model(
        read_table(spark, data_dir, "steward_reviews"),
        quarantined_rows(audited_staging(spark, data_dir)),
        held_out_from,
        destination or scratch_folder(spark, "recovery"),
    )
    return snapshot.read(recovery.SCORED_REVIEWS)


def reject_risk_model(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    held_out_from: datetime = datetime(2026, 1, 22),
) -> DataFrame:
    """Train the reject risk model on source and hour, and return the scored held-out messages."""
    snapshot = reject_risk.train_reject_risk_model(
        audited_feed(spark, data_dir),
        held_out_from,
        destination or scratch_folder(spark, "risk"),
    )
    return snapshot.read(reject_risk.SCORED_MESSAGES)


def missing_product_imputation(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    held_out_from: datetime = datetime(2025, 12, 1),
) -> DataFrame:
    """Impute missing product names, and predict those of held-out clean sales for evaluation."""
    destination = destination or scratch_folder(spark, "proposals")
    snapshot = imputation.propose_products(
        audited_staging(spark, data_dir), held_out_from, destination
    )
    row_role = F.when(F.col("table_name") == imputation.PROPOSALS, "impute").otherwise(
        "test"
    )
    predictions_df = snapshot.read_together(imputation.PROPOSALS, imputation.HELD_OUT)
    return predictions_df.select(
        row_role.alias("row_role"), *SALE_FIELDS, "predicted_product"
    )


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Forecast November and December volume from the rest of the year, and flag anomalous days."""
    sales_df = read_table(spark, data_dir, "raw_sales")
    return volume.volume_forecast(
        sales_df, date(year, 1, 1), date(year, 11, 1), date(year, 12, 31)
    )


def clean_row_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and its contributing factors for each clean sale."""
    return anomalies.compute_anomaly_scores(clean_staging(spark, data_dir))


def rule_suggestion(
    spark: SparkSession, data_dir: str, held_out_from: datetime = datetime(2025, 11, 1)
) -> DataFrame:
    """Return quality rules mined from clean sales, with the expected rejections for each."""
    rules_df = read_table(spark, data_dir, "quality_rules")
    return rule_mining.suggest_rules(
        clean_staging(spark, data_dir), rules_df, held_out_from
    )
