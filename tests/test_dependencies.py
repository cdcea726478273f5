"""Field dependency statistics are exact and computed without shuffling every field pair."""

import random
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import permutations
from math import floor, log2

import pytest

from tests.helpers import collect_rows, sales, settings, table
from tiergate.models.rule_mining import NUMERIC_FIELDS, suggest_rules
from tiergate.sources.schemas import SALE_FIELDS


def make_skewed_sales(count):
    """Generate sales whose IDs, names and emails mix one hot value with repeated and unique ones."""
    rng = random.Random(1)

    def sample_skewed(cardinality):
        return rng.choice([0, rng.randrange(cardinality), rng.randrange(cardinality)])

    return [
        (
            sample_skewed(count),
            f"{rng.choice('Hh')}ub {sample_skewed(40)}",
            2 ** rng.randrange(7),
            Decimal(rng.choice(["0", "0.40", "1.50", "6.00", "13.00"])),
            f"{sample_skewed(count // 3)}@b.co",
            datetime(2025, 10, rng.randint(1, 5), rng.randrange(24)),
        )
        for _ in range(count)
    ]


def run_rule_suggestion(spark, rows):
    empty_rules_df = table(spark, "quality_rules", [])
    holdout_start = datetime(2025, 10, 4)
    return suggest_rules(
        sales(spark, *rows).coalesce(2), empty_rules_df, holdout_start, 0.005, 1.0
    )


def compute_violation_stats(encoded_rows, determinant, field):
    groups = defaultdict(Counter)
    for row in encoded_rows:
        groups[row.get(determinant)][row[field]] += 1
    conforming_counts = (
        max(
            freq[v] + (freq[v + 1] + freq[v + 2] if field in NUMERIC_FIELDS else 0)
            for v in freq
        )
        for freq in groups.values()
    )
    violations = len(encoded_rows) - sum(conforming_counts)
    return violations, violations / (len(encoded_rows) - len(groups))


def count_shuffled_rows(plan):
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(n)) for n in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


def test_all_field_pairs_match_brute_force(spark, either_size):
    rows = make_skewed_sales(600)
    encoded_values = (
        (
            txn_id,
            name.lower(),
            *(floor(log2(float(n) + 0.01)) for n in amounts),
            email,
            ts.date(),
        )
        for txn_id, name, *amounts, email, ts in rows
    )
    encoded_rows = [dict(zip(SALE_FIELDS, row, strict=True)) for row in encoded_values]
    metric_columns = ("expected_rejections", "rejected_share", "explained_share")
    proposals_df = run_rule_suggestion(spark, rows).filter("depends_on IS NOT NULL")
    actual = sorted(
        collect_rows(proposals_df, "depends_on", "field_name", *metric_columns)
    )
    assert [row[:2] for row in actual] == sorted(permutations(SALE_FIELDS, 2))
    for determinant, field, *metrics in actual:
        violations, rate = compute_violation_stats(encoded_rows, determinant, field)
        explained_share = max(
            0, 1 - rate / compute_violation_stats(encoded_rows, None, field)[1]
        )
        assert metrics == pytest.approx(
            [violations, violations / len(rows), explained_share]
        )


def test_rows_are_not_shuffled_once_per_field_pair(spark):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        proposals_df = run_rule_suggestion(spark, make_skewed_sales(3000))
        proposals_df.collect()
    assert (
        count_shuffled_rows(proposals_df._jdf.queryExecution().executedPlan())
        < 8 * 3000
    )
