"""Data drift detection: distribution shifts in values that pass all validation rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.functions.clock import date_of, month_label
from tiergate.operators.quantiles import quantile_cuts
from tiergate.sources.scratch import materialize


def monthly_drift(
    clean_sales: DataFrame,
    fields: Sequence[str] = ("quantity", "unit_price"),
    num_bins: int = 10,
) -> DataFrame:
    """Compute each field's population stability index (PSI) against the previous calendar month.

    Bin edges are exact quantiles across all months. Each bin count is smoothed by adding 0.5, so
    empty bins have a nonzero share. A PSI above 0.25 is commonly considered significant drift.
    """
    month = F.trunc(date_of("transaction_date"), "month").alias("month")
    field_values = clean_sales.select(month, *fields).unpivot(
        "month", list(fields), "field_name", "value"
    )
    monthly_counts = materialize(
        field_values.groupBy("field_name", "value", "month").count()
    )

    overall_counts = monthly_counts.groupBy("field_name", "value").agg(
        F.sum("count").alias("count")
    )
    repeated_edges = F.array_repeat("value", F.col("cuts").cast("int"))
    bin_edges = (
        quantile_cuts(overall_counts, ["field_name"], "value", num_bins)
        .groupBy("field_name")
        .agg(F.flatten(F.collect_list(repeated_edges)).alias("cuts"))
    )

    # The broadcast holds one small row per field, and each window partition one row per month.
    bin_index = sum(
        (F.col("cuts")[i] < F.col("value")).cast("int") for i in range(num_bins - 1)
    )
    bin_counts = (
        F.sum(F.when(F.col("band") == i, F.col("count")).otherwise(0))
        for i in range(num_bins)
    )
    monthly_histograms = (
        monthly_counts.join(F.broadcast(bin_edges), "field_name")
        .withColumn("band", bin_index)
        .groupBy("field_name", "month")
        .agg(F.sum("count").alias("row_count"), F.array(*bin_counts).alias("rows"))
        .withColumn(
            "shares",
            F.transform(
                "rows", lambda n: (n + 0.5) / (F.col("row_count") + num_bins / 2)
            ),
        )
    )
    field_window = Window.partitionBy("field_name").orderBy("month")
    previous_histogram = F.lag(F.struct("month", "shares")).over(field_window)
    return (
        monthly_histograms.withColumn("earlier", previous_histogram)
        .filter(F.add_months("earlier.month", 1) == F.col("month"))
        .select(
            "field_name",
            month_label(F.col("month")).alias("sale_month"),
            "row_count",
            _stability_index(F.col("shares"), F.col("earlier.shares")).alias(
                "stability_index"
            ),
        )
    )


def _stability_index(shares: Column, previous_shares: Column) -> Column:
    terms = F.zip_with(shares, previous_shares, lambda p, q: (p - q) * F.log(p / q))
    return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
