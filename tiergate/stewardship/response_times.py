"""Measure how quickly rejected sales are resent by their source or corrected by a steward."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.feed import ARRIVAL_ORDER
from tiergate.functions.clock import timestamp_literal
from tiergate.functions.numbers import percent
from tiergate.operators.audit import REASON, clean_rows, quarantined_rows
from tiergate.operators.lookup import lookup
from tiergate.sources.sizing import ensure_size_known


def compute_response_rates(
    audited_feed: DataFrame,
    corrections: DataFrame,
    as_of: datetime,
    horizon_hours: Sequence[int] = (1, 6, 24, 72, 168),
) -> DataFrame:
    """Compute the percentage of rejected sales with a response within each horizon, by reason.

    Response time runs from a sale's first rejected message to its next clean message or correction.
    A sale counts toward a horizon only if that horizon has fully elapsed by ``as_of``, so recent
    rejections don't bias the rates downward. Sales without an id are excluded.
    """
    report_time = timestamp_literal(as_of)
    messages = audited_feed.filter(
        F.isnotnull("transaction_id") & (F.col("received_at") <= report_time)
    )
    wait_times = _compute_wait_times(
        ensure_size_known(messages.select("transaction_id", *ARRIVAL_ORDER, REASON)),
        corrections.filter(F.col("corrected_at") <= report_time),
    )
    horizon = F.make_dt_interval(F.lit(0), "within_hours")
    is_resent = F.col("until_resent") <= horizon
    is_corrected = F.col("until_corrected") <= horizon
    return (
        wait_times.withColumn("within_hours", F.explode(F.lit(list(horizon_hours))))
        .filter(report_time - F.col("rejected_at") >= horizon)
        .groupBy(REASON, "within_hours")
        .agg(
            F.count("*").alias("rejected_sales"),
            F.count_if(is_resent).alias("resent_sales"),
            F.count_if(is_corrected).alias("corrected_sales"),
            percent(F.count_if(is_resent | is_corrected), F.count("*")).alias(
                "answered_pct"
            ),
        )
    )


def _compute_wait_times(messages: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row per rejected sale with the time until it was resent and until it was corrected.

    Events are joined only to the sale's first rejection, which avoids a many-to-many join.
    """
    arrival = F.struct(*ARRIVAL_ORDER).alias("arrival")
    first_rejection = F.min(F.struct(arrival, REASON)).alias("first")
    rejections = ensure_size_known(
        quarantined_rows(messages).groupBy("transaction_id").agg(first_rejection)
    )
    events = (
        clean_rows(messages)
        .select("transaction_id", arrival)
        .unionByName(
            corrections.select("transaction_id", "corrected_at"),
            allowMissingColumns=True,
        )
    )
    responses = lookup(events, rejections, ["transaction_id"], "inner")

    rejected_at = F.col("first.arrival.received_at")
    corrected_at = F.col("corrected_at")
    resent_at = F.when(
        F.col("arrival") > F.col("first.arrival"), F.col("arrival.received_at")
    )
    fixed_at = F.when(corrected_at >= rejected_at, corrected_at)
    return (
        responses.unionByName(rejections, allowMissingColumns=True)
        .groupBy("transaction_id", f"first.{REASON}", rejected_at.alias("rejected_at"))
        .agg(
            F.min(resent_at - rejected_at).alias("until_resent"),
            F.min(fixed_at - rejected_at).alias("until_corrected"),
        )
    )
