"""Distribute partitioned writes across tasks to limit file counts without unnecessary shuffles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.sources.sizing import is_broadcastable

# A task writes one file per table partition it holds. Up to this many is cheaper than a shuffle.
MAX_PARTITIONS_PER_TASK = 32

_WRITERS_PER_PARTITION = 8


def needs_repartition(df: DataFrame, partition_col: Column) -> bool:
    """Check whether the average task would write to too many table partitions.

    Reads only the columns that ``partition_col`` references. Sales are staged roughly in id and
    time order, so a task usually covers only a few buckets or months.
    """
    if is_broadcastable(df):
        return False
    assignments = df.select(
        F.spark_partition_id().alias("task"), partition_col.alias("part")
    )
    num_files, num_tasks = (
        assignments.distinct()
        .agg(F.count("*"), F.approx_count_distinct("task"))
        .first()
    )
    return num_files > num_tasks * MAX_PARTITIONS_PER_TASK


def repartition_for_write(df: DataFrame, partition_col: Column) -> DataFrame:
    """Shuffle each table partition to a few tasks, so not every task writes to every partition.

    Each partition starts with up to eight tasks, and rebalancing splits large ones further.
    """
    keys = {"_part": partition_col}
    if not is_broadcastable(df):
        keys["_writer"] = F.spark_partition_id() % _WRITERS_PER_PARTITION
    return df.withColumns(keys).hint("rebalance", *keys).drop(*keys)
