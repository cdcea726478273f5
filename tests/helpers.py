"""Helpers for building small test DataFrames and collecting results."""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tests.odd_tables import make_arrow_table
from tiergate.sources.schemas import TABLE_SCHEMAS

RUN_TIME = datetime(2024, 1, 7, 11, 1)
VALID_SALE = {
    "transaction_id": 1,
    "product_name": "Hub",
    "quantity": 2,
    "unit_price": Decimal("10.00"),
    "customer_email": "a@b.co",
    "transaction_date": datetime(2024, 1, 7, 10, 59),
}
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.tiergate.hotKeyRows": "3",
    "spark.tiergate.linksPerTask": "100",
    "spark.tiergate.idsPerBlock": "150",
    "spark.tiergate.idBuckets": "3",
}


def sale(**overrides) -> tuple:
    """Build a sale row from valid defaults and the given field overrides."""
    return tuple((VALID_SALE | overrides).values())


def make_message(
    message_id: int, received_at: datetime, source: str = "web", **overrides
) -> tuple:
    return (message_id, 1, source, received_at, *sale(**overrides))


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(name, list(rows)), TABLE_SCHEMAS[name]
    )


def sales(spark: SparkSession, *rows: tuple) -> DataFrame:
    return table(spark, "raw_sales", rows)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    selected_df = df.select(*columns) if columns else df
    return [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df, *columns))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
