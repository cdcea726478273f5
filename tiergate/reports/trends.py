"""Data health trends. Sales are aggregated to one row per calendar date before any sorting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tiergate.functions.clock import date_of
from tiergate.functions.health import CRITICAL, health_status
from tiergate.functions.numbers import percent, total
from tiergate.operators.audit import REASON, is_clean
from tiergate.operators.calendar import aggregate_trailing_days
from tiergate.sales import REASONS, blocked_value


def _group_by_sale_date(audited: DataFrame) -> GroupedData:
    dated_sales = audited.filter(F.isnotnull("transaction_date"))
    return dated_sales.groupBy(date_of("transaction_date").alias("sale_date"))


def daily_health_trend(audited: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each sale date's health score and status, plus a row-weighted rolling score."""
    daily = _group_by_sale_date(audited).agg(
        F.count("*").alias("total_rows"), F.count_if(is_clean()).alias("clean_rows")
    )
    rolling_score = percent(F.sum("clean_rows"), F.sum("total_rows")).alias(
        "week_health_pct"
    )
    rolling = aggregate_trailing_days(
        daily, "sale_date", window_days, ["total_rows", "clean_rows"], rolling_score
    )
    clean_count = F.col("clean_rows")
    total_count = F.col("total_rows")
    return rolling.select(
        "sale_date",
        "total_rows",
        "clean_rows",
        percent(clean_count, total_count).alias("health_pct"),
        "week_health_pct",
        health_status(clean_count, total_count).alias("status"),
    )


def health_incidents(audited: DataFrame, reasons: Sequence[str] = REASONS) -> DataFrame:
    """Group consecutive critical days into incidents with their top reason and blocked value."""
    reason_cols = {f"reason_{index}": reason for index, reason in enumerate(reasons)}
    daily = _group_by_sale_date(audited).agg(
        F.count("*").alias("rows"),
        F.count(REASON).alias("rejected"),
        F.sum(blocked_value()).alias("blocked"),
        *(
            F.count_if(F.col(REASON) == reason).alias(name)
            for name, reason in reason_cols.items()
        ),
    )
    critical_days = daily.filter(
        health_status(F.col("rows") - F.col("rejected"), F.col("rows")) == CRITICAL
    )

    # Gaps and islands: date minus row number is constant across consecutive dates.
    # The unpartitioned window is safe because there is only one row per date.
    incident_id = F.unix_date("sale_date") - F.row_number().over(
        Window.orderBy("sale_date")
    )
    reason_counts = F.array(*(F.sum(name) for name in reason_cols))
    top_reason_position = F.array_position(
        reason_counts, F.array_max(reason_counts)
    ).cast("int")
    return (
        critical_days.withColumn("incident", incident_id)
        .groupBy("incident")
        .agg(
            F.min("sale_date").alias("first_date"),
            F.max("sale_date").alias("last_date"),
            F.sum("rows").alias("total_rows"),
            F.sum("rejected").alias("quarantined_rows"),
            F.element_at(F.lit(list(reasons)), top_reason_position).alias(
                "main_reason"
            ),
            total("blocked").alias("blocked_value"),
        )
        .drop("incident")
    )
