"""Rolling aggregates over daily summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_trailing_days(
    daily_df: DataFrame,
    date_col: str,
    days: int,
    keep_cols: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Aggregate each date with the preceding ``days - 1`` dates. Expects one row per date.

    Each row is exploded to every date whose trailing range includes it. This avoids a global
    ordered window, and missing dates still count toward the range. ``keep_cols`` retain the values
    from the current date.
    """
    exploded_df = daily_df.withColumn(
        "_ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    )
    current_values = [
        F.max(F.when(F.col("_ahead") == 0, F.col(c))).alias(c) for c in keep_cols
    ]
    return (
        exploded_df.groupBy(F.date_add(date_col, "_ahead").alias(date_col))
        .agg(*current_values, *aggregates, F.min("_ahead").alias("_ahead"))
        .filter(F.col("_ahead") == 0)
        .drop("_ahead")
    )
