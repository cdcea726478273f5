from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import reason_of
from tests.helpers import collect_row_counts, collect_rows, sale, sales
from tiergate.operators.audit import REASON, classify, clean_rows, quarantined_rows
from tiergate.operators.rules import at_most, complete, satisfies
from tiergate.sales import (
    INVALID_PRICE,
    INVALID_QUANTITY,
    MALFORMED_EMAIL,
    MISSING_VALUES,
    audit_sales,
    sales_rules,
)
from tiergate.sources.schemas import SALE_FIELDS

# These email addresses are synthetic, and the invalid ones are intentionally malformed.
VALID_EMAILS = ["A@B.CO", "josé@b.co", "a²@b.co", "..@...c", "a@b.co\n", "台@灯.ж"]
INVALID_EMAILS = [
    "",
    "a@b",
    "a@@b.co",
    "a+t@b.co",
    "a@b.co ",
    "a@b.c\r\n",
    "e\u0301@b.co",
    "a@b.c-",
]
CASES = [
    (sale(), None),
    *((sale(**{field: None}), MISSING_VALUES) for field in SALE_FIELDS),
    (sale(product_name=""), MISSING_VALUES),
    (sale(product_name=" "), None),
    (sale(quantity=0), INVALID_QUANTITY),
    (sale(unit_price=Decimal(0)), None),
    (sale(unit_price=Decimal("-0.01")), INVALID_PRICE),
    *((sale(customer_email=email), None) for email in VALID_EMAILS),
    *((sale(customer_email=email), MALFORMED_EMAIL) for email in INVALID_EMAILS),
    (sale(product_name=None, quantity=-1), MISSING_VALUES),
    (sale(quantity=-1, unit_price=Decimal(-1)), INVALID_QUANTITY),
    (sale(unit_price=Decimal(-1), customer_email="a@b"), INVALID_PRICE),
]


def test_rejection_reason_comes_from_first_failing_rule(spark):
    audited = audit_sales(sales(spark, *(row for row, _ in CASES)))
    assert collect_rows(audited) == [(*row, reason) for row, reason in CASES]


def test_tiers_reconcile_with_input_and_clean_rows_pass_reaudit(spark):
    staging = sales(spark, *(row for row, _ in CASES), sale())
    audited = audit_sales(staging)
    assert collect_row_counts(clean_rows(audited)) + collect_row_counts(
        quarantined_rows(audited), *SALE_FIELDS
    ) == collect_row_counts(staging)
    assert quarantined_rows(audit_sales(clean_rows(audited))).isEmpty()


EMAIL_PARTS = st.text("aZ9é²台_.-+@ \n\u0301", max_size=3)
EMAILS = (
    st.builds("{}@{}.{}".format, EMAIL_PARTS, EMAIL_PARTS, EMAIL_PARTS) | EMAIL_PARTS
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(EMAILS, min_size=100, max_size=150))
def test_email_rule_matches_reference_implementation(spark, emails):
    rows = [sale(customer_email=email) for email in emails]
    assert collect_rows(audit_sales(sales(spark, *rows)), REASON) == [
        (reason_of(row),) for row in rows
    ]


def test_very_long_emails_are_validated_without_truncation(spark):
    emails = [
        "a." * 100_000 + "a@" + "b." * 100_000 + suffix for suffix in ("co", "co!")
    ]
    audited = audit_sales(
        sales(spark, *(sale(customer_email=email) for email in emails))
    )
    assert collect_rows(audited, REASON) == [(None,), (MALFORMED_EMAIL,)]


def test_bounds_and_email_pattern_are_configurable(spark):
    rules = sales_rules(
        quantity_above=2, lowest_price=Decimal("10.01"), email_pattern="x"
    )
    rows = sale(), sale(quantity=3), sale(quantity=3, unit_price=Decimal(11))
    reasons = collect_rows(classify(sales(spark, *rows), rules), REASON)
    assert reasons == [(INVALID_QUANTITY,), (INVALID_PRICE,), (MALFORMED_EMAIL,)]


def test_rules_support_arbitrary_schemas(spark):
    readings = spark.sql(
        "SELECT * FROM VALUES (1.0D, 2), (double('NaN'), 2), (3.0D, 2), (9.0D, NULL), (1.0D, NULL)"
        " AS t(`low.level`, high)"
    )
    rules = [
        complete("gap", ["low.level"]),
        satisfies("crossed", "`low.level` <= high"),
        at_most("large", "low.level", 5),
    ]
    reasons = [reason for (reason,) in collect_rows(classify(readings, rules), REASON)]
    assert reasons == [None, "gap", "crossed", "large", None]
    assert quarantined_rows(classify(readings, [complete("gap")])).count() == 3
    assert quarantined_rows(classify(readings, [])).isEmpty()
