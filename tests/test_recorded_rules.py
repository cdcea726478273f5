"""Updates must use the audit that produced the tiers, and a new run starts with fresh metadata."""

from decimal import Decimal

import pytest

from tests.helpers import RUN_TIME, make_message, collect_rows, sale, sales, table
from tiergate.errors import RulesMismatchError
from tiergate.operators.audit import REASON, Audit, with_processed_at
from tiergate.operators.rules import at_most
from tiergate.plans.backfill import publish_by_month
from tiergate.plans.dedupe import DEDUPLICATING_AUDIT, DUPLICATE
from tiergate.plans.referential import (
    UNKNOWN_CUSTOMER,
    UNKNOWN_PRODUCT,
    audit_against_master_data,
)
from tiergate.plans.replay import replay_quarantine
from tiergate.plans.upsert import merge_load, publish_for_upsert
from tiergate.sales import INVALID_QUANTITY, SALES_AUDIT, sales_rules
from tiergate.sources.publication import latest_version
from tiergate.sources.schemas import SALE_NON_KEY_FIELDS
from tiergate.sources.tiers import publish_tiers, read_tiers

MAX_QUANTITY_RULE = at_most("Too Many", "quantity", 10)


def corrections(spark, **updates_by_sale):
    """Build a corrections DataFrame from keyword arguments such as ``sale_7={"quantity": 1}``."""
    rows = (
        (
            correction_id,
            RUN_TIME,
            int(name.removeprefix("sale_")),
            *map(updates.get, SALE_NON_KEY_FIELDS),
            None,
        )
        for correction_id, (name, updates) in enumerate(updates_by_sale.items())
    )
    return table(spark, "sales_corrections", rows)


def publish(spark, destination, audit, *rows):
    publish_tiers(
        with_processed_at(audit.judge(sales(spark, *rows))), destination, audit
    )


def reasons(spark, destination):
    return sorted(
        collect_rows(
            read_tiers(spark, destination).audited(), "transaction_id", REASON
        ),
        key=str,
    )


@pytest.fixture
def referential(spark):
    catalog = table(spark, "product_catalog", [(1, "hub", None)])
    accounts = table(spark, "customer_accounts", [(1, "a@b.co", None, None)])
    return audit_against_master_data(catalog, accounts)


def test_replay_keeps_orphaned_rows_in_quarantine(
    spark, destination, referential, either_size
):
    publish(
        *(spark, destination, referential),
        sale(transaction_id=1, customer_email="stranger@b.co"),
        sale(transaction_id=2, product_name="Hbu"),
        sale(transaction_id=3, product_name="Hbu"),
        sale(transaction_id=4, customer_email="broken"),
    )
    corrections_df = corrections(
        spark, sale_3={"product_name": "Hub"}, sale_4={"customer_email": "x@b.co"}
    )
    replay_quarantine(corrections_df, destination, referential)
    expected = [
        (1, UNKNOWN_CUSTOMER),
        (2, UNKNOWN_PRODUCT),
        (3, None),
        (4, UNKNOWN_CUSTOMER),
    ]
    assert reasons(spark, destination) == expected


def test_replay_keeps_one_clean_row_per_transaction(spark, destination, either_size):
    rejected = (sale(transaction_id=sale_id, quantity=0) for sale_id in (2, 3, 3))
    publish(
        spark,
        destination,
        DEDUPLICATING_AUDIT,
        sale(),
        sale(),
        sale(transaction_id=2),
        *rejected,
    )
    corrections_df = corrections(spark, sale_2={"quantity": 1}, sale_3={"quantity": 1})
    replay_quarantine(corrections_df, destination, DEDUPLICATING_AUDIT)
    assert reasons(spark, destination) == [
        (n, reason) for n in (1, 2, 3) for reason in (DUPLICATE, None)
    ]

    feed = table(
        spark, "sales_feed", [make_message(1, RUN_TIME, transaction_id=3, quantity=0)]
    )
    merge_load(feed, destination, audit=DEDUPLICATING_AUDIT)
    replay_quarantine(corrections_df, destination, DEDUPLICATING_AUDIT)
    assert reasons(spark, destination)[4:] == [(3, None)]


def test_replay_preserves_rejection_reason_not_checked_by_audit(spark, destination):
    quarantined = with_processed_at(
        Audit([MAX_QUANTITY_RULE]).judge(sales(spark, sale(quantity=99)))
    )
    publish_tiers(quarantined, destination, SALES_AUDIT)
    outcomes = replay_quarantine(
        corrections(spark, sale_1={"unit_price": Decimal(1)}), destination
    )
    assert collect_rows(outcomes, "unit_price", "outcome") == [
        (Decimal(1), "still_rejected")
    ]
    assert reasons(spark, destination) == [(1, "Too Many")]


def test_merge_quarantines_orphaned_rows(spark, destination, referential):
    publish(spark, destination, referential, sale())
    messages = [
        make_message(1, RUN_TIME, product_name="Hbu"),
        make_message(2, RUN_TIME, transaction_id=2),
    ]
    merge_load(table(spark, "sales_feed", messages), destination, audit=referential)
    assert reasons(spark, destination) == [(1, UNKNOWN_PRODUCT), (2, None)]


@pytest.mark.parametrize(
    "kind", ["referential", "deduplicated", "same reasons, other bound"]
)
def test_updates_raise_on_rules_mismatch(spark, destination, referential, kind):
    audits = {"referential": referential, "deduplicated": DEDUPLICATING_AUDIT}
    audit = audits.get(kind, Audit(sales_rules(quantity_above=1)))
    publish(spark, destination, audit, sale(quantity=0))
    with pytest.raises(RulesMismatchError):
        replay_quarantine(corrections(spark, sale_1={"quantity": 1}), destination)
    with pytest.raises(RulesMismatchError):
        merge_load(table(spark, "sales_feed", [make_message(1, RUN_TIME)]), destination)
    assert latest_version(spark, destination) == 1
    assert reasons(spark, destination) == [(1, INVALID_QUANTITY)]
