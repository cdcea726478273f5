"""Exact quantiles from value counts, without collecting any group into memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.functions.numbers import integer_divide
from tiergate.operators.ordered import with_running_sums


def quantile_cuts(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, num_bins: int
) -> DataFrame:
    """Return each group's values at ranks ``ceil(k * n / num_bins)``, for k from 1 to num_bins - 1.

    The ``count`` column of ``counts_df`` holds each value's frequency. The result contains the
    keys, the value, ``cuts`` (the number of cut points at that value) and ``total_rows`` (n).
    """
    ranked_df = with_running_sums(
        counts_df, keys, [value_col], {"rows": F.col("count")}
    )
    rows_through = F.col("running_rows")
    rows_before = F.col("running_rows") - F.col("count")
    cuts_through, cuts_before = (
        F.least(
            integer_divide(rank * num_bins, F.col("total_rows")), F.lit(num_bins - 1)
        )
        for rank in (rows_through, rows_before)
    )
    cuts_df = ranked_df.withColumn("cuts", cuts_through - cuts_before)
    return cuts_df.filter(F.col("cuts") > 0).select(
        *keys, value_col, "cuts", "total_rows"
    )


def medians(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per group with its lower median as ``output_col``, plus ``total_rows``."""
    return (
        quantile_cuts(counts_df, keys, value_col, 2)
        .withColumnRenamed(value_col, output_col)
        .drop("cuts")
    )
