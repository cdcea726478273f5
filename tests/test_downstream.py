"""Tests for the stewardship cycle, the sales mart and the sale version history."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.helpers import RUN_TIME, make_message, collect_rows, sale, sales, table
from tiergate.definitions import load_sql_definition
from tiergate.errors import IntegrityError
from tiergate.plans import cycle, mart, queries
from tiergate.plans.versions import VERSIONS, load_versions, versions_as_of
from tiergate.sources.publication import latest_version
from tiergate.sources.tables import read_table
from tiergate.sources.tiers import Tiers


def hour(offset):
    return RUN_TIME + timedelta(hours=offset)


def test_interrupted_cycle_can_be_rerun(spark, odd_dir, destination, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cycle, "replay_quarantine", interrupt)
        queries.stewardship_cycle(spark, odd_dir, destination)
    result = queries.stewardship_cycle(spark, odd_dir, destination)
    assert_matches_sql(
        result, load_sql_definition("tiergate.plans", "stewardship_cycle"), odd_dir
    )


def test_mart_resolves_merged_accounts_and_rejects_orphan_keys(
    spark, destination, monkeypatch
):
    catalog_df = table(
        spark, "product_catalog", [(8, "HUB ", "parts"), (9, "hub", None)]
    )
    merges = [(1, "A@b.co", 3), (2, "a@b.co", None), (3, None, 4), (4, "", None)]
    merges += [(5, "loop@b.co", 5), (6, "lost@b.co", 99)]
    accounts_df = table(
        spark,
        "customer_accounts",
        [(n, email, None, target_id) for n, email, target_id in merges],
    )
    unmatched_sales = (
        sale(customer_email=f"{name}@b.co", product_name=name)
        for name in ("loop", "lost", "new")
    )
    tiers = Tiers(sales(spark, sale(), sale(), *unmatched_sales), sales(spark))

    published = mart.load_sales_mart(tiers, catalog_df, accounts_df, destination)
    matched, unmatched = (
        (1, date(2024, 1, 7), *keys, 2, Decimal(20)) for keys in ((8, 4), (None, None))
    )
    assert (
        sorted(collect_rows(published.read(mart.FACTS)), key=str)
        == [matched] * 2 + [unmatched] * 3
    )
    assert sorted(collect_rows(published.read(mart.ACCOUNTS), "account_id")) == [
        (2,),
        (4,),
    ]
    assert mart.find_integrity_errors(published, sales(spark, sale())) == [
        "5 sales worth 100.00 should be 1 worth 20.00"
    ]

    unresolved_df = accounts_df.select(
        "account_id", F.col("account_id").alias("surviving_id")
    )
    monkeypatch.setattr(mart, "merge_resolution", lambda _: unresolved_df)
    with pytest.raises(IntegrityError, match="3 values of account_id"):
        mart.load_sales_mart(tiers, catalog_df, accounts_df, destination)
    assert latest_version(spark, destination) == 1


def test_late_arriving_message_updates_version_history(spark, destination):
    def load_messages(*messages):
        history = load_versions(table(spark, "sales_feed", messages), destination)
        columns = ("version_no", "message_id", "valid_from", "valid_to", "tier")
        return history, sorted(collect_rows(history.read(VERSIONS), *columns))

    _, stored = load_messages(
        make_message(1, hour(1)),
        make_message(3, hour(3)),
        make_message(9, hour(1), transaction_id=None),
    )
    assert stored == [(1, 1, hour(1), None, "clean")]
    for _ in range(2):
        history, stored = load_messages(make_message(2, hour(2), quantity=None))
    assert history.version == 2
    assert stored == [
        (1, 1, hour(1), hour(2), "clean"),
        (2, 2, hour(2), hour(3), "quarantine"),
        (3, 3, hour(3), None, "clean"),
    ]
    snapshots = [
        collect_rows(versions_as_of(history, hour(n)), "version_no") for n in (0, 2, 9)
    ]
    assert snapshots == [[], [(2,)], [(3,)]]


def test_version_history_is_independent_of_batching(
    spark, odd_dir, destination, as_if_large
):
    feed_df = read_table(spark, odd_dir, "sales_feed")
    for remainders in ((2,), (0, 2), (1,)):
        history = load_versions(
            feed_df.filter(F.pmod("message_id", F.lit(3)).isin(*remainders)),
            destination,
        )
    reference_sql = load_sql_definition("tiergate.plans", "sale_version_history")
    assert_matches_sql(history.read(VERSIONS), reference_sql, odd_dir)
