"""Sketches and samples stay within their stated error of the exact answer."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from math import sqrt

import pytest

from tests.brute_force import load_audited_rows
from tests.helpers import collect_rows
from tiergate.profiling import queries
from tiergate.stewardship.queries import stratified_review_sample


@pytest.fixture(params=["larger_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimate_close(estimate, values):
    exact = len(set(values))
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_customers_per_domain(spark, data_dir):
    domain_emails = defaultdict(list)
    for row in load_audited_rows(data_dir):
        if not row["reason"]:
            email = row["customer_email"].lower().removesuffix("\n")
            domain_emails[email.partition("@")[2]].append(email)
    result = collect_rows(queries.approx_domain_customers(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (d, len(e)) for d, e in domain_emails.items()
    )
    for domain, _, estimate in result:
        assert_estimate_close(estimate, domain_emails[domain])


def test_latency_percentiles(spark, data_dir):
    latencies = defaultdict(list)
    for row in load_audited_rows(data_dir, "sales_feed"):
        if not row["reason"]:
            latency = row["received_at"] - row["transaction_date"]
            latencies[row["source_system"]].append(int(latency.total_seconds()))
    result = collect_rows(queries.approx_latency_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (s, len(v)) for s, v in latencies.items()
    )
    for source, count, *estimates in result:
        ordered = sorted(latencies[source])
        tolerance = 0.001 * count + 1
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = bisect_left(ordered, estimate) + 1
            max_rank = bisect_right(ordered, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_frequent_offenders(spark, data_dir):
    counts = Counter(
        row["customer_email"] for row in load_audited_rows(data_dir) if row["reason"]
    )
    del counts[None]
    total = counts.total()
    estimates = dict(collect_rows(queries.approx_frequent_offenders(spark, data_dir)))
    assert {
        email for email, count in counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for email, estimate in estimates.items():
        assert counts[email] >= 0.004 * total
        assert abs(estimate - counts[email]) <= 0.001 * total


def test_affected_customers_in_rolling_30_day_window(spark, data_dir):
    daily_emails = defaultdict(list)
    for row in load_audited_rows(data_dir):
        if (
            row["reason"]
            and row["transaction_date"]
            and row["customer_email"] is not None
        ):
            daily_emails[row["transaction_date"].date()].append(
                row["customer_email"].lower()
            )
    result = collect_rows(queries.approx_affected_customers(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        (d, len(e)) for d, e in daily_emails.items()
    )
    for day, _, estimate in result:
        window_emails = (
            daily_emails.get(day - timedelta(offset), []) for offset in range(30)
        )
        assert_estimate_close(estimate, set().union(*window_emails))


def test_sampled_health(spark, data_dir):
    outcomes = Counter(row["reason"] or "Clean" for row in load_audited_rows(data_dir))
    result = collect_rows(queries.sampled_health_estimate(spark, data_dir))
    assert result == collect_rows(queries.sampled_health_estimate(spark, data_dir))
    total = outcomes.total()
    sample_size = sum(row[1] for row in result)
    assert len(result) == 5 and abs(sample_size - total / 10) <= 1.5 * sqrt(total) + 1
    for outcome, count, share, std_error in result:
        if not sample_size:
            assert (share, std_error) == (None, None)
            continue
        true_share = outcomes[outcome] / total
        assert share == count / sample_size
        assert std_error == pytest.approx(sqrt(share * (1 - share) / sample_size))
        assert abs(share - true_share) <= 5 * sqrt(
            true_share * (1 - true_share) / sample_size
        )


def test_review_sample(spark, data_dir):
    strata = defaultdict(list)
    samples = defaultdict(list)
    for row in load_audited_rows(data_dir):
        strata[row["reason"] or "Clean"].append(row["sale"])
    for outcome, size, *sale in collect_rows(stratified_review_sample(spark, data_dir)):
        assert size == len(strata[outcome])
        samples[outcome].append(tuple(sale))

    def empirical_cdf(sales, threshold):
        return sum((sale[0] or 0) < threshold for sale in sales) / len(sales)

    for outcome, stratum in strata.items():
        sample = samples[outcome]
        assert len(sample) == min(100, len(stratum)) and Counter(sample) <= Counter(
            stratum
        )
        for threshold in (sale[0] or 0 for sale in sample):
            assert (
                abs(
                    empirical_cdf(sample, threshold) - empirical_cdf(stratum, threshold)
                )
                < 0.2
            )
