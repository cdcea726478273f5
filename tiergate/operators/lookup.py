"""Skew-tolerant joins between a large DataFrame and a lookup table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.functions.names import unique_column_name
from tiergate.operators.skew import hot_key_filter
from tiergate.settings import BLOOM_FILTER_WORDS, shuffle_partitions
from tiergate.sources.scratch import materialize
from tiergate.sources.sizing import is_broadcastable, ensure_size_known

_MIN_SALTS = 64
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise both sides are shuffled, rows
    with hot keys are salted across many tasks, and the matching lookup rows are replicated for
    each salt. ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.

    Hot key detection evaluates ``df`` an extra time. When chaining lookups, pass the original
    input as ``probe``.
    """
    keys = list(keys)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    is_hot = hot_key_filter(df if probe is None else probe, keys)
    if is_hot is None:
        return df.join(lookup_df, keys, how)

    # Salting by input partition spreads even identical rows and, unlike a random salt, does not
    # depend on row order when a task is retried.
    num_salts = max(_MIN_SALTS, shuffle_partitions(df.sparkSession))
    salt_col = unique_column_name("_salt", df, lookup_df)
    salted_df = df.withColumn(
        salt_col, F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    cast_df = lookup_df.withColumns(
        {k: F.col(k).try_cast(df.schema[k].dataType) for k in keys}
    )
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    replicated_df = cast_df.withColumn(salt_col, F.explode(all_salts))
    return salted_df.join(replicated_df, [*keys, salt_col], how).drop(salt_col)


def sparse_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` lookup where most rows are expected to have no match.

    If the lookup table is too large to broadcast, a Bloom filter of its keys is broadcast instead.
    Rows that it rules out skip the shuffle. The rest are joined exactly and then rebalanced by
    source partition, to preserve any clustering by ID or time.
    """
    lookup_df = ensure_size_known(lookup_df)
    if is_broadcastable(lookup_df) or is_broadcastable(df):
        return lookup(df, lookup_df, keys, how)
    candidates_df, unmatched_df = _split_by_bloom_filter(df, lookup_df, keys)
    origin_col = unique_column_name("_origin", df, lookup_df)
    tagged_df = candidates_df.withColumn(origin_col, F.spark_partition_id())
    joined_df = (
        lookup(tagged_df, lookup_df, keys, how, candidates_df)
        .hint("rebalance", origin_col)
        .drop(origin_col)
    )
    return unmatched_df.unionByName(joined_df, allowMissingColumns=True).select(
        *joined_df.columns
    )


def _split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the lookup table and rows that definitely do not."""
    num_words = min(
        lookup_df.count() // _KEYS_PER_WORD + 1, BLOOM_FILTER_WORDS.of(df.sparkSession)
    )
    word_col = unique_column_name("_word", df)
    bits_col = unique_column_name("_bits", df)
    key_hash = F.xxhash64(*keys)
    word_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
    mask = F.lit(0)
    for n in range(_BITS_PER_KEY):
        bit_index = F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )

    keys_df = lookup_df.select(
        *(F.col(k).try_cast(df.schema[k].dataType).alias(k) for k in keys)
    )
    non_null_df = reduce(DataFrame.where, map(F.isnotnull, keys), keys_df)
    bloom_df = non_null_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed_df = df.join(
        F.broadcast(materialize(bloom_df)), word_index == F.col(word_col), "left"
    )
    may_match = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(may_match).drop(word_col, bits_col), probed_df.filter(
        ~may_match
    ).drop(word_col, bits_col)


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``df`` to the keys of ``lookup_df`` if they can be broadcast, else return it as is.

    This is an optimization for rows that will be aggregated by key and joined to the lookup table.
    """
    keys_df = lookup_df.select(*keys)
    return (
        df.join(F.broadcast(keys_df), list(keys), "left_semi")
        if is_broadcastable(keys_df)
        else df
    )
