from collections import Counter
from datetime import timedelta
from math import sqrt

from tests.brute_force import load_audited_rows, reason_of
from tests.helpers import collect_row_counts, collect_rows
from tiergate.plans.queries import seed_staging
from tiergate.sales import REASONS, YEAR_END, clean_staging
from tiergate.synthetic.faults import inject_and_audit_faults
from tiergate.synthetic.generator import DOMAINS, PRODUCTS, generate_sales
from tiergate.synthetic.queries import inject_faults

EXPECTED_REASON_BY_DEFECT = {
    None: None,
    "negative_qty": "Invalid Quantity",
    "negative_price": "Invalid Price",
    "bad_email": "Malformed Email",
    "null_product": "Missing/Null Values",
}


def assert_proportions_close(counts, values, proportion):
    """Assert that each value's count is within five standard deviations of its expected count."""
    total = counts.total()
    for value in values:
        assert abs(counts[value] - total * proportion) <= 5 * sqrt(
            total * proportion * (1 - proportion)
        ), value


def test_seeded_sales_have_expected_ranges_and_distributions(spark, larger_dir):
    rows = collect_rows(seed_staging(spark, larger_dir))
    assert sorted(row[0] for row in rows) == list(
        range(1, len(load_audited_rows(larger_dir)) + 1)
    )
    assert_proportions_close(Counter(map(reason_of, rows)), REASONS, 0.15 / 4)

    for sale_id, product_name, quantity, price, email, _ in rows:
        has_invalid_email = email == f"client_{sale_id}_NO_DOMAIN.com"
        assert (
            sum([product_name is None, quantity < 0, price < 0, has_invalid_email]) <= 1
        )
        assert 1 <= abs(quantity) <= 10
        assert 20 <= price <= 1500 or -500 <= price <= -1
        assert has_invalid_email or email.startswith(f"client_{sale_id}@")
    assert {YEAR_END - row[5] for row in rows} == {
        timedelta(days) for days in range(366)
    }

    valid_rows = [row for row in rows if reason_of(row) is None]
    product_domain_counts = Counter(
        (row[1], row[4].partition("@")[2]) for row in valid_rows
    )
    assert_proportions_close(
        product_domain_counts, [(p, d) for p in PRODUCTS for d in DOMAINS], 1 / 20
    )
    assert_proportions_close(
        Counter(row[2] for row in valid_rows), range(1, 11), 1 / 10
    )


def test_generated_sale_depends_only_on_id_and_seed(spark):
    baseline = collect_row_counts(generate_sales(spark, 50, 1, YEAR_END))
    assert baseline < collect_row_counts(generate_sales(spark, 333, 1, YEAR_END))
    assert not baseline & collect_row_counts(generate_sales(spark, 50, 2, YEAR_END))


def test_audit_detects_every_injected_fault(spark, larger_dir):
    rows = collect_rows(inject_faults(spark, larger_dir))
    clean_counts = Counter(
        row["sale"] for row in load_audited_rows(larger_dir) if not row["reason"]
    )
    assert Counter(row[:6] for row in rows) == clean_counts
    for row in rows:
        changed_field_count = sum(
            old != new for old, new in zip(row[1:5], row[7:11], strict=True)
        )
        assert (changed_field_count, row[11]) == (
            row[6] is not None,
            EXPECTED_REASON_BY_DEFECT[row[6]],
        )

    id_fault_pairs = {(row[0], row[6]) for row in rows}
    assert len(id_fault_pairs) == len({row[0] for row in rows})
    assert_proportions_close(
        Counter(fault for _, fault in id_fault_pairs),
        filter(None, EXPECTED_REASON_BY_DEFECT),
        0.15 / 4,
    )


def test_fault_injection_is_independent_of_row_order(spark, odd_dir):
    clean_df = clean_staging(spark, odd_dir)
    assert collect_row_counts(
        inject_and_audit_faults(clean_df, 5)
    ) == collect_row_counts(inject_and_audit_faults(clean_df.repartition(5), 5))
