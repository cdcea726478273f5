"""Joins against tables too large to broadcast shuffle only the rows that may have a match."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    RUN_TIME,
    collect_row_counts,
    collect_rows,
    sale,
    sales,
    settings,
    table,
)
from tiergate.operators.audit import REASON, classify
from tiergate.operators.lookup import sparse_lookup
from tiergate.plans.referential import UNKNOWN_CUSTOMER, require_known
from tiergate.plans.replay import apply_corrections
from tiergate.sources.scratch import materialize


def make_sales_with_partition_id(spark, emails):
    rows = (
        sale(transaction_id=n, customer_email=email) for n, email in enumerate(emails)
    )
    materialized = materialize(classify(sales(spark, *rows), []).repartition(4))
    return materialized.withColumn("task", F.spark_partition_id())


def with_partition_changed_flag(df):
    return df.withColumn("moved", F.col("task") != F.spark_partition_id())


@pytest.mark.parametrize(
    ("how", "words"), [("left", 1000), ("left_anti", 1000), ("left", 1)]
)
def test_sparse_lookup_matches_regular_join(spark, as_if_large, how, words):
    row_id = F.col("id")
    join_key = F.when(row_id % 3 == 0, 20).when(row_id % 7 > 0, row_id)
    df = spark.range(0, 1000, 1, 2).select(join_key.alias("key"), row_id % 2)
    lookup_key = F.when(row_id > 0, row_id % 40 * 10).cast("int")
    lookup_df = spark.range(0, 60, 1, 1).select(lookup_key.alias("key"), "id")
    with settings(spark, {"spark.tiergate.filterWords": str(words)}):
        result = sparse_lookup(df, lookup_df, ["key"], how)
    assert collect_row_counts(result) == collect_row_counts(
        df.join(lookup_df, "key", how)
    )


def test_sales_of_known_customers_avoid_shuffle(spark, as_if_large):
    sales_df = make_sales_with_partition_id(
        spark, [None, *(f"{n}@B.co " for n in range(1, 400))]
    )
    accounts = table(
        spark, "customer_accounts", [(n, f"{n}@b.co", None, None) for n in range(380)]
    )
    audited = require_known(sales_df, accounts, "customer_email", UNKNOWN_CUSTOMER)
    actual = sorted(
        collect_rows(
            with_partition_changed_flag(audited), "transaction_id", REASON, "moved"
        )
    )
    assert [row[:2] for row in actual] == [
        (n, None if 0 < n < 380 else UNKNOWN_CUSTOMER) for n in range(400)
    ]
    assert sum(partition_changed for *_, partition_changed in actual) < 40


def test_sales_without_corrections_avoid_shuffle(spark, as_if_large):
    corrections = [(n, RUN_TIME, n, None, 5, None, None, None, None) for n in range(20)]
    sales_df = make_sales_with_partition_id(spark, ["a@b.co"] * 400)
    corrected = apply_corrections(
        sales_df, table(spark, "sales_corrections", corrections)
    )
    actual = sorted(
        collect_rows(
            with_partition_changed_flag(corrected),
            "transaction_id",
            "quantity",
            "moved",
        )
    )
    assert [row[:2] for row in actual] == [(n, 5 if n < 20 else 2) for n in range(400)]
    assert sum(partition_changed for *_, partition_changed in actual) < 40
