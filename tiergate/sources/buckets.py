"""Bucket tables by id so an update reads and rewrites only the affected buckets.

Ids are assigned sequentially, so each load covers a narrow range. Buckets therefore hold whole
blocks of consecutive ids; hashing would make every load touch every bucket. Blocks are assigned
round-robin to a fixed number of buckets, which bounds the directory count for any id range.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.functions.numbers import integer_divide
from tiergate.settings import ID_BUCKETS, IDS_PER_BLOCK
from tiergate.sources.publication import Transaction

NULL_ID_BUCKET = "none"

# Smaller blocks would produce small files dominated by file-open overhead.
_MIN_BLOCK_SIZE = 250_000


def get_or_create_id_layout(
    txn: Transaction, row_count: int | None = None, shortest: int = _MIN_BLOCK_SIZE
) -> dict[str, int]:
    """Return the destination's block size and bucket count, which are fixed on the first call.

    Given ``row_count``, choose the smallest block size at which the table fills at most half of
    the buckets. New ids then share no bucket with old ones until the table doubles in size.
    Lower the minimum block size, ``shortest``, if each id maps to many stored rows.
    """
    num_buckets = ID_BUCKETS.of(txn.spark)
    block_size = max(shortest, ceil(2 * row_count / num_buckets)) if row_count else None
    layout = {
        "ids_per_block": IDS_PER_BLOCK.of(txn.spark, block_size),
        "buckets": num_buckets,
    }
    return txn.notes.setdefault("id_layout", layout)


def bucket_of(txn: Transaction, id_col: Column) -> Column:
    """Return the bucket label for an id."""
    layout = get_or_create_id_layout(txn)
    bucket = F.pmod(
        integer_divide(id_col, layout["ids_per_block"]), F.lit(layout["buckets"])
    )
    return F.coalesce(bucket.cast("string"), F.lit(NULL_ID_BUCKET))


def get_affected_buckets(df: DataFrame, bucket: Column) -> list[str]:
    """Collect the distinct bucket labels in ``df``. The result is bounded by the bucket count."""
    return [label for (label,) in df.select(bucket).distinct().collect()]
