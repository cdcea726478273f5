"""Generate any number of valid sales, each derived deterministically from its ID and the seed."""

from collections.abc import Sequence
from datetime import datetime
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.functions.clock import timestamp_literal
from tiergate.functions.draws import KeyedRandom

# Values to sample from when generating sales. Ranges are inclusive.
PRODUCTS = ("Product 1", "Product 2", "Product 3", "Product 4", "Product 5")
DOMAINS = ("mail1.example", "mail2.example", "mail3.example", "mail4.example")
QUANTITY_RANGE = (1, 10)
PRICE_RANGE = (20, 1500)
AGE_RANGE_DAYS = (0, 365)

_ROWS_PER_TASK = 5_000_000


def generate_sales(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    as_of: datetime,
    products: Sequence[str] = PRODUCTS,
    domains: Sequence[str] = DOMAINS,
) -> DataFrame:
    """Generate valid sales with IDs 1 to ``num_rows``, backdated from ``as_of`` by whole days."""
    num_partitions = max(
        spark.sparkContext.defaultParallelism, ceil(num_rows / _ROWS_PER_TASK)
    )
    transaction_id = F.col("id")
    rng = KeyedRandom(seed, transaction_id)
    email = F.concat(
        F.lit("client_"),
        transaction_id.cast("string"),
        F.lit("@"),
        rng.choice("domain", domains),
    )
    age = F.make_dt_interval(rng.integer("age", *AGE_RANGE_DAYS).cast("int"))
    return spark.range(1, num_rows + 1, numPartitions=num_partitions).select(
        transaction_id.alias("transaction_id"),
        rng.choice("product", products).alias("product_name"),
        rng.integer("quantity", *QUANTITY_RANGE).cast("int").alias("quantity"),
        rng.amount("price", *PRICE_RANGE).alias("unit_price"),
        email.alias("customer_email"),
        (timestamp_literal(as_of) - age).alias("transaction_date"),
    )
