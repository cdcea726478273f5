"""As-of (point-in-time) joins, which look up the value in effect at a given time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiergate.operators.ordered import with_previous
from tiergate.sources.sizing import is_broadcastable

# Up to this many versions per key, a broadcast range join is cheaper than shuffling the rows.
MAX_RANGE_JOIN_VERSIONS = 64


def with_value_as_of(
    df: DataFrame,
    history_df: DataFrame,
    key_col: str,
    time_col: str,
    valid_from_col: str,
    value_col: str,
) -> DataFrame:
    """Add ``value_col`` from the key's latest version where ``valid_from_col <= time_col``.

    ``history_df`` must have one non-null value per key and time. Rows are never duplicated or
    dropped; the value is null when no version applies. A small history with few versions per key is
    broadcast as validity intervals. Otherwise it is unioned with the rows and forward-filled in
    time order, which scales to any size.
    """
    versions_df = history_df.select(key_col, valid_from_col, value_col).dropna()
    if is_broadcastable(versions_df) and _has_few_versions_per_key(
        versions_df, key_col
    ):
        return _as_of_by_range_join(
            df, versions_df, key_col, time_col, valid_from_col, value_col
        )
    return _as_of_by_forward_fill(
        df, versions_df, key_col, time_col, valid_from_col, value_col
    )


def _has_few_versions_per_key(versions_df: DataFrame, key_col: str) -> bool:
    return (
        versions_df.groupBy(key_col)
        .count()
        .filter(F.col("count") > MAX_RANGE_JOIN_VERSIONS)
        .isEmpty()
    )


def _as_of_by_range_join(
    df: DataFrame,
    versions_df: DataFrame,
    key_col: str,
    time_col: str,
    valid_from_col: str,
    value_col: str,
) -> DataFrame:
    valid_to = F.lead(valid_from_col).over(
        Window.partitionBy(key_col).orderBy(valid_from_col)
    )
    intervals_df = versions_df.select(
        F.col(key_col).alias("_key"),
        F.col(valid_from_col).alias("_since"),
        valid_to.alias("_until"),
        value_col,
    )
    join_condition = (
        (F.col(key_col) == F.col("_key"))
        & (F.col(time_col) >= F.col("_since"))
        & (F.isnull("_until") | (F.col(time_col) < F.col("_until")))
    )
    return df.join(F.broadcast(intervals_df), join_condition, "left").select(
        *df.columns, value_col
    )


def _as_of_by_forward_fill(
    df: DataFrame,
    versions_df: DataFrame,
    key_col: str,
    time_col: str,
    valid_from_col: str,
    value_col: str,
) -> DataFrame:
    changes_df = versions_df.select(
        key_col,
        F.col(valid_from_col).alias(time_col),
        F.col(value_col).alias("_change"),
        F.lit(False).alias("_is_row"),
    )
    events_df = df.withColumn("_is_row", F.lit(True)).unionByName(
        changes_df, allowMissingColumns=True
    )
    filled_df = with_previous(
        events_df, [key_col], [time_col, "_is_row"], F.col("_change"), value_col
    )
    return filled_df.filter("_is_row").select(*df.columns, value_col)
