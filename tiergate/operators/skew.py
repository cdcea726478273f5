"""Data skew detection: find hot keys with too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.settings import HOT_KEY_ROWS, shuffle_partitions

# The sample is sized so that the smallest hot key shows up about this many times.
_SAMPLES_PER_HOT_KEY = 200


def hot_key_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    A key is hot if it would fill half an average shuffle partition by itself, so there are at most
    twice as many hot keys as partitions. Detection uses a sample, which affects only how the work
    is distributed and never the results.
    """
    spark = df.sparkSession
    min_rows = HOT_KEY_ROWS.of(spark)
    max_keys = 2 * shuffle_partitions(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / min_rows)
    key_hash = F.xxhash64(F.lit(0), *keys)

    counts_df = (
        df.select(key_hash.alias("key")).sample(fraction, seed=0).rollup("key").count()
    )
    frequent_df = counts_df.filter(F.col("count") >= min_rows * fraction)
    key_counts = dict(
        frequent_df.orderBy(F.desc("count")).limit(max_keys + 1).collect()
    )
    sample_size = key_counts.pop(None, 0)
    hot_keys = [
        key for key, count in key_counts.items() if count * max_keys >= sample_size
    ]
    return key_hash.isin(hot_keys) if hot_keys else None
