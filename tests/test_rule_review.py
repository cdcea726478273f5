"""Tests for the rule set review, which reports each configured rule's effect within its set."""

import pytest

from tests.comparison import run_sql
from tests.helpers import collect_rows, sale, sales
from tiergate.definitions import load_sql_definition
from tiergate.operators.rules import at_most
from tiergate.plans import queries
from tiergate.reports.rule_effects import rule_set_review


def test_review_classifies_rules_by_effect(spark):
    limits = {7: 50, 3: 10, 4: 20, 9: 1000}
    rules = {
        rule_id: at_most("Too Many", "quantity", limit)
        for rule_id, limit in limits.items()
    }
    sales_df = sales(
        spark, *(sale(quantity=quantity) for quantity in (None, 1, 15, 30, 60, 60))
    )
    review = rule_set_review(sales_df, {"caps": rules, "empty": {}}).drop(
        "rule_set", "rule_name"
    )
    assert collect_rows(review) == [
        (7, 6, 2, 2, 0, "redundant"),
        (3, 4, 2, 4, 1, "needed"),
        (4, 2, 0, 3, 0, "shadowed"),
        (9, 2, 0, 0, 0, "never_fires"),
    ]
    assert rule_set_review(sales_df, {}).isEmpty()


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_review_rejection_counts_match_audit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    audit_sql = load_sql_definition("tiergate.plans", "configured_rules_audit")
    counts = run_sql(
        f"SELECT rule_id, count(*) AS n FROM ({audit_sql}) GROUP BY rule_id", data_dir
    )
    review = queries.rule_set_review(spark, data_dir).filter("rejected_rows > 0")
    expected = {row["rule_id"]: row["n"] for row in counts.to_pylist()}
    assert dict(collect_rows(review, "rule_id", "rejected_rows")) == expected
