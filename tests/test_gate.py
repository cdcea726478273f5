"""Tests for the quality gate and related jobs: staging, exports, report pack and dashboard."""

import csv
import os
from collections import Counter

import pytest

from tests.brute_force import load_audited_rows
from tests.helpers import collect_rows, sale, sales
from tiergate.errors import LoadRejectedError
from tiergate.operators.rules import at_most
from tiergate.plans import queries
from tiergate.plans.staging import refresh_staging
from tiergate.sources.schemas import SALE_FIELDS
from tiergate.sources.tables import read_staging, read_table
from tiergate.sources.tiers import read_tiers

INVALID_SALE = sale(quantity=0)


def count_tier_rows(spark, destination):
    tiers = read_tiers(spark, destination)
    return tiers.clean.count(), tiers.quarantine.count()


def assert_numbered_from_one(df, tier_column):
    row_ids = collect_rows(df, tier_column, "tier_row_id")
    counts = Counter(tier for tier, _ in row_ids)
    assert sorted(row_ids) == [
        (t, n) for t in sorted(counts) for n in range(1, counts[t] + 1)
    ]


def test_staging_matches_columns_by_name_and_rejects_batches_atomically(
    spark, destination
):
    with pytest.raises(LoadRejectedError, match="customer_email"):
        refresh_staging(sales(spark, sale(customer_email=" " * 151)), destination)
    assert read_staging(spark, destination).isEmpty()

    max_length_sale = sale(product_name="🎁" * 100, customer_email=None)
    reordered_df = sales(spark, max_length_sale).select(
        *(name.upper() for name in reversed(SALE_FIELDS))
    )
    assert refresh_staging(reordered_df, destination).loaded_rows == 1
    with pytest.raises(LoadRejectedError, match="product_name is longer than 100"):
        refresh_staging(sales(spark, sale(), sale(product_name="x" * 101)), destination)
    assert collect_rows(read_staging(spark, destination)) == [max_length_sale]
