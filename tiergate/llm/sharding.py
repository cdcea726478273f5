"""Build shards stratified by source, using proportional interleaving.

Rows are ranked within each source in a seeded random order, and row ``r`` of ``n`` gets the
fractional rank ``(r + phase) / n``. Sorting all rows by this rank spaces each source evenly, so any
contiguous range has the corpus's source distribution, and shards are consecutive ranges. The phase
is random per source, which keeps very small sources from clustering in the middle.

Both rankings use values distributed uniformly from 0 to 1 and are computed in parallel: rows are
numbered within narrow slices of that range, then offset by the row count of earlier slices. No task
sorts an entire source or shard, and each ends up with one contiguous range of the final order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.functions.names import unique_column_name
from tiergate.functions.numbers import integer_divide
from tiergate.llm.execution import materialize_to_storage
from tiergate.llm.expressions import seeded_uniform, with_struct_fields
from tiergate.settings import shuffle_partitions

_SLICES_PER_TASK = 8


def interleave(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    source_col: str = "source",
    keys: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add each row's ``shard`` (zero-based) and its ``slot`` in that shard (zero-based, no gaps).

    Shard row counts differ by at most one; with fewer rows than shards, some shards are empty. The
    order within a source is determined by ``seed`` and ``keys``, so it is independent of the input
    partitioning. Rows with duplicate keys get distinct positions and are treated as
    interchangeable. A null source counts as a separate source; null, empty and long texts get no
    special handling. Existing ``shard`` and ``slot`` columns are replaced. Empty input returns an
    empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_partitions = shuffle_partitions(docs.sparkSession)
    bucketed = docs.select(
        F.struct("*").alias("row"),
        F.xxhash64(source_col).alias("stratum"),
        seeded_uniform(seed, *keys).alias("draw"),
        F.xxhash64(*keys).alias("tie_break"),
    ).withColumn("slice", F.floor(F.col("draw") * _SLICES_PER_TASK * num_partitions))

    source_offsets = materialize_to_storage(
        _with_slice_offsets(bucketed.groupBy("stratum", "slice").count(), "stratum")
    )
    rank = _global_row_index(["stratum", "slice"], ["draw", "tie_break"]).alias("rank")
    ranked = bucketed.join(source_offsets, ["stratum", "slice"]).select(
        "row", "stratum", "total", rank
    )

    # The size of each slice of the final order can be derived from the counts alone.
    ranks = F.sequence("before", F.col("before") + F.col("count") - 1)
    all_ranks = source_offsets.repartition(num_partitions, "slice").withColumn(
        "rank", F.explode(ranks)
    )
    global_offsets = materialize_to_storage(
        _with_slice_offsets(
            _spread_evenly(all_ranks, seed, num_partitions).groupBy("slice").count()
        )
    )
    partitioned = _spread_evenly(ranked, seed, num_partitions).repartitionById(
        num_partitions, "slice"
    )
    position = _global_row_index(["slice"], ["fraction", "stratum"]).alias("position")
    # The broadcast table has only one row per partition.
    ordered = partitioned.join(F.broadcast(global_offsets), "slice").select(
        "row", "total", position
    )

    shard = integer_divide(F.col("position") * num_shards, F.col("total"))
    shard_start = integer_divide(shard * F.col("total") + num_shards - 1, num_shards)
    slot = F.col("position") - shard_start
    assignment_col = unique_column_name("_place", docs)
    sharded = ordered.select(
        "row.*",
        F.struct(shard.cast("int").alias("shard"), slot.alias("slot")).alias(
            assignment_col
        ),
    )
    return with_struct_fields(sharded, F.col(assignment_col)).drop(assignment_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``interleave`` to a new directory per shard, without another shuffle.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _with_slice_offsets(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add each slice's row offset (``before``) and its group's ``total``, based on ``count``."""
    window = Window.partitionBy(*group_cols)
    offset = F.sum("count").over(window.orderBy("slice")) - F.col("count")
    return counts.withColumns({"before": offset, "total": F.sum("count").over(window)})


def _global_row_index(partition_by: Sequence[str], order_by: Sequence[str]) -> Column:
    return (
        F.col("before")
        + F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        - 1
    )


def _spread_evenly(ranked: DataFrame, seed: int, num_slices: int) -> DataFrame:
    fractional_rank = (F.col("rank") + seeded_uniform(seed, "stratum")) / F.col("total")
    slice_id = F.least(
        F.floor(fractional_rank * num_slices), F.lit(num_slices - 1)
    ).cast("int")
    bucketed = ranked.withColumns({"fraction": fractional_rank, "slice": slice_id})
    return bucketed.drop("rank", "total")
