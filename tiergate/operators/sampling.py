"""Exact-size sampling that is deterministic for a given seed and input, regardless of row order.

Conceptually, each row gets an exponentially distributed sort key and the rows with the smallest
keys are selected. The order statistics of n interchangeable rows can be generated from n alone, so
sampling runs on counts in two stages: first across hash buckets, to set each bucket's quota, then
across the distinct rows of the few selected buckets. The full table is never shuffled or sorted,
and each copy of a duplicate row has its own chance of being selected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.functions.draws import KeyedRandom
from tiergate.operators.lookup import lookup
from tiergate.sources.scratch import materialize

_BUCKETS = 16_384


def stratified_sample(
    df: DataFrame, stratum_col: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows (or all, if fewer) per non-null stratum and add ``stratum_rows``."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(F.lit(seed), *df.columns, *map(F.isnull, df.columns))
    hashed_df = df.withColumn("_row", row_hash).withColumn(
        "_bucket", F.pmod("_row", F.lit(_BUCKETS))
    )
    bucket_keys = [stratum_col, "_bucket"]

    buckets_df = hashed_df.groupBy(*bucket_keys).agg(F.count("*").alias("_runners"))
    stratum_rows = F.sum("_runners").over(Window.partitionBy(stratum_col))
    buckets_df = buckets_df.withColumn("stratum_rows", stratum_rows)
    draws_df = _select_sampled_rows(
        buckets_df, [stratum_col], "_bucket", F.lit(size), size, seed
    )
    quotas_df = materialize(
        draws_df.groupBy(*bucket_keys, "stratum_rows").agg(F.count("*").alias("_quota"))
    )

    candidates_df = lookup(hashed_df, quotas_df, bucket_keys, "inner")
    counts_df = candidates_df.groupBy(*candidates_df.columns).agg(
        F.count("*").alias("_runners")
    )
    sampled_df = _select_sampled_rows(
        counts_df, bucket_keys, "_row", F.col("_quota"), size, seed
    )
    return sampled_df.select(*df.columns, "stratum_rows")


def _select_sampled_rows(
    groups_df: DataFrame,
    partition_cols: Sequence[str],
    group_col: str,
    quota: Column,
    max_quota: int,
    seed: int,
) -> DataFrame:
    """Sample up to ``quota`` members per window partition from groups of size ``_runners``.

    Each group's row is returned once per sampled member.
    """

    def draw_spacing(member_rank: Column) -> Column:
        uniform = KeyedRandom(
            seed, F.xxhash64(*partition_cols, group_col, member_rank)
        ).fraction("finish")
        return -F.log(uniform) / (F.col("_runners") - member_rank + 1)

    one = F.lit(1).cast("long")
    min_key_window = Window.partitionBy(*partition_cols).orderBy(
        draw_spacing(one), group_col
    )
    ranked_df = groups_df.withColumn("_rank", F.row_number().over(min_key_window))
    candidates_df = ranked_df.filter(F.col("_rank") <= max_quota)

    member_ranks = F.explode(F.sequence(one, F.least("_runners", quota)))
    group_window = Window.partitionBy(*partition_cols, group_col).orderBy("_finisher")
    keyed_df = candidates_df.withColumn("_finisher", member_ranks).withColumn(
        "_time", F.sum(draw_spacing(F.col("_finisher"))).over(group_window)
    )
    sort_key_window = Window.partitionBy(*partition_cols).orderBy("_time", group_col)
    return keyed_df.withColumn("_rank", F.row_number().over(sort_key_window)).filter(
        F.col("_rank") <= quota
    )
