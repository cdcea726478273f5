"""Tuning settings, read from the Spark session so ``--conf`` can override them per job."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession, adaptive_default: int | None = None) -> int:
        """Return the configured value, falling back to ``adaptive_default``, then ``default``."""
        return int(spark.conf.get(self.key, str(adaptive_default or self.default)))


# Minimum row count at which a skewed key is worth splitting across tasks.
HOT_KEY_ROWS = Setting("spark.tiergate.hotKeyRows", 100_000)

# Maximum size of a pre-shuffle Bloom filter, in 64-bit words. Each word covers about 8 keys.
BLOOM_FILTER_WORDS = Setting("spark.tiergate.filterWords", 1_000_000)

# Number of edges a task holds in memory while computing connected components.
LINKS_PER_TASK = Setting("spark.tiergate.linksPerTask", 250_000)

# Block size and bucket count for tables updated by id. Each block is a range of consecutive ids.
IDS_PER_BLOCK = Setting("spark.tiergate.idsPerBlock", 4_000_000)
ID_BUCKETS = Setting("spark.tiergate.idBuckets", 1024)

# Stored rules compile into a single query plan, so rule tables above this size are rejected.
MAX_RULES = Setting("spark.tiergate.maxRules", 10_000)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
