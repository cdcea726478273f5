"""DataFrame size estimation for choosing a join, sort or write strategy."""

from pyspark.sql import DataFrame

from tiergate.sources.scratch import materialize


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether a table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(df) <= threshold


def ensure_size_known(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless it is already broadcastable.

    Spark estimates a filter or an aggregate to be as large as its input. Once materialized, the
    result has a known size, is cheap to reread, and often turns out small enough to broadcast.
    """
    return df if is_broadcastable(df) else materialize(df)
