"""Boundary-value tests on small synthetic inputs, with hand-computed expected rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from math import log

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    RUN_TIME,
    collect_row_counts,
    make_message,
    collect_rows,
    sale,
    sales,
    table,
)
from tiergate.operators.audit import REASON
from tiergate.operators.rules import at_least, complete
from tiergate.plans.batch_gate import reconcile_batches, gate_batches
from tiergate.plans.referential import (
    ForeignKey,
    LinkedTable,
    audit_against_master_data,
    audit_linked_tables,
)
from tiergate.profiling.drift import monthly_drift
from tiergate.profiling.transactions import find_out_of_sequence_sales
from tiergate.reports.deliveries import source_scorecard
from tiergate.reports.slices import error_slices
from tiergate.sales import INVALID_PRICE, INVALID_QUANTITY, audit_sales
from tiergate.sources.tables import read_table
from tiergate.stewardship.inputs import audit_corrections
from tiergate.stewardship.response_times import compute_response_rates

HOUR = timedelta(hours=1)
SECOND = timedelta(seconds=1)


def fix(correction_id, transaction_id, quantity=None, price=None, at=RUN_TIME):
    return (correction_id, at, transaction_id, None, quantity, price, None, None, None)


def feed(spark, *messages):
    return table(spark, "sales_feed", messages)


def with_batch_id(batch_id, message):
    return (message[0], batch_id, *message[2:])


def test_correction_effects(spark):
    staging = sales(
        spark, sale(), *(sale(transaction_id=n, quantity=0) for n in (2, 3))
    )
    resent_messages = feed(spark, make_message(1, RUN_TIME, transaction_id=3))
    corrections = [
        fix(1, 99, 1),
        fix(2, 1, 2),
        fix(3, 2, 1),
        fix(4, 1, 0),
        fix(5, 2, 1, Decimal(-1)),
    ]
    corrections += [fix(6, 3, 1), fix(7, 2)]
    assert sorted(
        collect_rows(
            audit_corrections(
                table(spark, "sales_corrections", corrections), staging, resent_messages
            )
        )
    ) == [
        (1, 99, "unknown_sale", None, None),
        (2, 1, "no_change", None, None),
        (3, 2, "repairs", INVALID_QUANTITY, None),
        (4, 1, "breaks", None, INVALID_QUANTITY),
        (5, 2, "still_rejected", INVALID_QUANTITY, INVALID_PRICE),
        (6, 3, "edits_clean_sale", None, None),
        (7, 2, "no_change", INVALID_QUANTITY, INVALID_QUANTITY),
    ]


def test_source_scorecard(spark):
    messages = feed(
        spark,
        *[make_message(1, RUN_TIME, transaction_date=RUN_TIME - 24 * HOUR)] * 2,
        make_message(2, RUN_TIME, transaction_date=RUN_TIME - 24 * HOUR - SECOND),
        make_message(3, RUN_TIME, transaction_date=RUN_TIME + SECOND, quantity=0),
        make_message(4, RUN_TIME, transaction_date=RUN_TIME, product_name=None),
    )
    declared_batches = [
        (n, source, RUN_TIME, 4, Decimal(60))
        for n, source in enumerate(("web", "web", "mute"), 1)
    ]
    scorecard = source_scorecard(
        audit_sales(messages), table(spark, "load_batches", declared_batches)
    )
    assert sorted(collect_rows(scorecard)) == [
        ("mute", 0, 1, None, None, None, None, 0, "CRITICAL"),
        ("web", 4, 2, 75, Decimal("66.67"), 80, 50, 50, "CRITICAL"),
    ]


def test_compute_response_rates(spark):
    rejected = (
        make_message(n, RUN_TIME, transaction_id=n, quantity=0) for n in (1, 2, 3, 4)
    )
    messages = feed(
        spark,
        *rejected,
        make_message(5, RUN_TIME + HOUR, transaction_id=1),
        make_message(6, RUN_TIME + HOUR + SECOND, transaction_id=2),
        make_message(0, RUN_TIME, transaction_id=4),
        make_message(7, RUN_TIME + SECOND, transaction_id=5, quantity=0),
    )
    corrections_df = table(
        spark, "sales_corrections", [fix(1, 3), fix(2, 4, at=RUN_TIME - SECOND)]
    )
    assert sorted(
        collect_rows(
            compute_response_rates(
                audit_sales(messages), corrections_df, RUN_TIME + 6 * HOUR
            )
        )
    ) == [
        (INVALID_QUANTITY, 1, 5, 1, 1, 40),
        (INVALID_QUANTITY, 6, 4, 2, 1, 75),
    ]


def test_unknown_products_and_customers(spark):
    catalog = table(spark, "product_catalog", [(1, "HUB ", None), (2, "hub", None)])
    accounts = table(
        spark, "customer_accounts", [(1, "A@B.CO ", None, None), (2, None, None, None)]
    )
    cases = [
        ({"product_name": "hUb  "}, None),
        ({"product_name": " hub"}, "Unknown Product"),
        ({"product_name": "hub\t"}, "Unknown Product"),
        ({"customer_email": "a@b.co\n"}, "Unknown Customer"),
        ({"product_name": "x", "customer_email": "x@b.co"}, "Unknown Product"),
        ({"product_name": "x", "quantity": 0}, INVALID_QUANTITY),
    ]
    staging = sales(
        spark, *(sale(transaction_id=n, **case[0]) for n, case in enumerate(cases))
    )
    audited = audit_against_master_data(catalog, accounts).judge(staging)
    assert sorted(collect_rows(audited, "transaction_id", REASON)) == [
        (n, case[1]) for n, case in enumerate(cases)
    ]


def test_quarantine_cascades_from_parent_to_child_tables(spark, destination):
    def make_linked_table(name, parent, *rows):
        foreign_keys = [ForeignKey("parent", parent, "id")] if parent else []
        df = spark.createDataFrame(list(rows), "id long, parent long, amount double")
        return LinkedTable(
            name,
            df,
            [complete("Missing"), at_least("Negative", "amount", 0)],
            foreign_keys,
        )

    tables = [
        make_linked_table("customers", None, (1, 0, 0.0), (2, 0, -0.01)),
        make_linked_table(
            "orders", "customers", (3, 1, 1.0), (4, 2, 1.0), (5, 99, 1.0), (6, 99, -1.0)
        ),
        make_linked_table(
            "lines",
            "orders",
            (7, 3, 1.0),
            (8, 4, 1.0),
            (9, None, 1.0),
            (10, 3, float("nan")),
        ),
    ]
    published_tiers = audit_linked_tables(tables, destination).values()
    assert sorted(
        row
        for tiers in published_tiers
        for row in collect_rows(tiers.audited(), "id", REASON)
    ) == [
        *((1, None), (2, "Negative")),
        *((3, None), (4, "Parent Quarantined"), (5, "Orphaned"), (6, "Negative")),
        *((7, None), (8, "Parent Quarantined"), (9, "Missing"), (10, "Missing")),
    ]


def test_batch_status_at_health_thresholds(spark, destination):
    messages = [
        with_batch_id(
            clean_count,
            make_message(
                100 * clean_count + n, RUN_TIME, quantity=int(n < clean_count)
            ),
        )
        for clean_count in (69, 70, 89, 90)
        for n in (0, *range(100))
    ]
    assert sorted(
        collect_rows(
            reconcile_batches(gate_batches(feed(spark, *messages), destination))
        )
    ) == [
        (69, 100, 69, "CRITICAL", 0, 0, 100),
        (70, 100, 70, "DEGRADED", 70, 30, 0),
        (89, 100, 89, "DEGRADED", 89, 11, 0),
        (90, 100, 90, "OPTIMAL", 90, 10, 0),
    ]


def test_error_slices_at_minimum_size_and_lift(spark):
    # 40 of 200 messages are rejected, so a lift of 1.5 means a 30% rejection rate.
    counts_by_source = {
        "at both": (20, 6),
        "too small": (19, 19),
        "too weak": (21, 6),
        "rest": (140, 9),
    }
    outcomes = [
        (source, n < rejected_count)
        for source, (total_count, rejected_count) in counts_by_source.items()
        for n in range(total_count)
    ]
    messages = (
        make_message(n, RUN_TIME, source, quantity=1 - is_rejected)
        for n, (source, is_rejected) in enumerate(outcomes)
    )
    assert collect_row_counts(
        error_slices(audit_sales(feed(spark, *messages)))
    ).keys() == {
        ("at both", *other_dimensions, 20, 6, 1.5)
        for other_dimensions in (
            (None, None, None),
            (11, None, None),
            (None, 1, None),
            (None, None, "hub"),
        )
    }


def test_drift_compares_only_consecutive_months(spark):
    quantity_by_month = {1: 1, 2: 9, 4: 9}
    rows = (
        sale(quantity=quantity, transaction_date=datetime(2025, month, 1))
        for month, quantity in quantity_by_month.items()
    )
    # All five rows move to another bin, so two bin proportions swap between 5.5 / 10 and 0.5 / 10.
    assert sorted(collect_rows(monthly_drift(sales(spark, *list(rows) * 5)))) == [
        ("quantity", "2025-02", 5, pytest.approx(log(11))),
        ("unit_price", "2025-02", 5, 0.0),
    ]


def test_sequence_check_handles_sparse_ids(spark, either_size):
    baseline_time = datetime(2025, 6, 1)
    day_offsets = {0: -3, 5: -2, 200: 2, 258: 3}
    rows = (
        sale(
            transaction_id=n**4,
            transaction_date=baseline_time + timedelta(day_offsets.get(n, 0)),
        )
        for n in range(259)
    )
    assert sorted(collect_rows(find_out_of_sequence_sales(sales(spark, *rows)))) == [
        (0, "booked_late", date(2025, 5, 29), baseline_time.date()),
        (258**4, "dated_ahead", date(2025, 6, 4), baseline_time.date()),
    ]


def test_sequence_check_depends_only_on_id_order(spark, larger_dir):
    def scale_ids(df):
        return df.withColumn("transaction_id", F.col("transaction_id") * 10)

    staging = read_table(spark, larger_dir, "raw_sales")
    assert (
        collect_row_counts(find_out_of_sequence_sales(scale_ids(staging)))
        == collect_row_counts(scale_ids(find_out_of_sequence_sales(staging)))
        != {}
    )
