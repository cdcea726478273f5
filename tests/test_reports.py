"""Edge cases for the reports, with hand-computed expected results."""

from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import RUN_TIME, collect_rows, sale, sales, settings
from tiergate.functions.numbers import display_percent, percent
from tiergate.operators.audit import REASON, with_processed_at
from tiergate.profiling.transactions import find_out_of_sequence_sales
from tiergate.reports import standard
from tiergate.sales import MISSING_VALUES, audit_sales


def make_audited_df(spark, clean_count, total_count):
    return spark.range(total_count).select(
        F.when(F.col("id") >= clean_count, MISSING_VALUES).alias(REASON)
    )


def test_percentages_are_rounded_from_exact_ratio(spark):
    numerator, denominator = F.col("id"), F.lit(4000)
    percentages = spark.range(4001).select(
        numerator,
        percent(numerator, denominator),
        display_percent(numerator, denominator),
    )
    for count, two_places, one_place in collect_rows(percentages):
        exact = Decimal(count) / 40
        assert two_places == exact.quantize(Decimal("0.01"), ROUND_HALF_UP)
        assert one_place == exact.quantize(Decimal("0.1"), ROUND_HALF_EVEN)


def test_health_score_rounds_half_up(spark):
    score = standard.health_score(make_audited_df(spark, 201, 20_000))
    assert collect_rows(score) == [(201, 19_799, 20_000, Decimal("1.01"))]


@pytest.mark.parametrize(
    ("minutes_before", "expected"),
    [
        ([2], (1, 1, 1)),
        ([-58], (0, 0, 0)),
        ([180, 240], (3, 3, 4)),
        ([-180, -240], (-3, -4, -3)),
    ],
)
def test_latency_counts_hour_boundaries_and_truncates(spark, minutes_before, expected):
    rows = (
        sale(transaction_date=RUN_TIME - timedelta(minutes=m)) for m in minutes_before
    )
    audited = with_processed_at(audit_sales(sales(spark, *rows)), RUN_TIME)
    assert collect_rows(standard.processing_latency(audited)) == [expected]


def test_weekday_report_starts_on_sunday_and_includes_null_dates(spark):
    sunday_sale = sale(quantity=0, transaction_date=datetime(2024, 1, 7))
    audited = audit_sales(
        sales(spark, sunday_sale, sunday_sale, sale(transaction_date=None))
    )
    assert collect_rows(standard.corruption_by_weekday(audited)) == [(1, 2), (None, 1)]


def test_product_grouping_ignores_case_and_trailing_spaces(spark):
    rows = (sale(product_name=name) for name in ("Hub", "HUB", "hub ", " hub"))
    ranked = standard.top_products(audit_sales(sales(spark, *rows)))
    assert collect_rows(ranked) == [("HUB", 6, Decimal(60)), (" hub", 2, Decimal(20))]


def test_null_product_name_is_grouped_separately_from_its_placeholder(spark):
    rows = (
        sale(product_name=name, quantity=None) for name in (None, None, "NULL_PRODUCT")
    )
    hotspots = standard.product_error_hotspots(audit_sales(sales(spark, *rows)))
    assert collect_rows(hotspots.drop(REASON)) == [
        ("NULL_PRODUCT", 2),
        ("NULL_PRODUCT", 1),
    ]


def test_reconciliation_detects_missing_row(spark):
    staging = sales(spark, sale(), sale())
    audited = audit_sales(sales(spark, sale()))
    assert collect_rows(standard.row_reconciliation(staging, audited)) == [(2, 1, 0)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_revenue_raises_on_decimal_overflow(spark, ansi):
    audited = audit_sales(sales(spark, sale(unit_price=Decimal("9" * 16))))
    with (
        settings(spark, {"spark.sql.ansi.enabled": ansi}),
        pytest.raises(SparkRuntimeException, match="does not fit"),
    ):
        standard.revenue_by_tier(audited).collect()


@pytest.mark.parametrize(
    "report",
    [
        standard.top_products,
        standard.product_error_hotspots,
        standard.top_email_domains,
    ],
)
def test_grouping_key_normalization_can_be_disabled(spark, report):
    rows = [
        sale(product_name=name, customer_email=email, quantity=quantity)
        for name, email in (("Hub", "a@b.co"), ("HUB ", "a@B.CO"))
        for quantity in (0, 1)
    ]
    audited = audit_sales(sales(spark, *rows))
    assert (report(audited).count(), report(audited, compared=F.col).count()) == (1, 2)


def test_sequence_check_compares_dates_of_nearby_ids_and_ignores_duplicates(spark):
    def make_dated_sale(sale_id, offset_days):
        return sale(
            transaction_id=sale_id,
            transaction_date=RUN_TIME + timedelta(days=offset_days),
        )

    rows = [
        *(make_dated_sale(sale_id, 0) for sale_id in range(20)),
        make_dated_sale(20, 2),
        make_dated_sale(21, 3),
        make_dated_sale(999, 50),
    ]
    result = find_out_of_sequence_sales(
        sales(spark, *rows, *[make_dated_sale(22, -40)] * 100, (None,) * 6)
    )
    assert sorted(collect_rows(result, "transaction_id", "finding", "usual_date")) == [
        (21, "dated_ahead", RUN_TIME.date()),
        (22, "booked_late", RUN_TIME.date()),
        (999, "dated_ahead", RUN_TIME.date()),
    ]
