"""Tests for physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tiergate.cli import discover_queries
from tiergate.operators.lookup import lookup
from tiergate.reports import queries
from tiergate.sources.landing import check_headers
from tiergate.sources.tables import read_table

REPORTS = [
    n for n, query in discover_queries().items() if query.__module__ == queries.__name__
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_python_udfs_and_cross_joins(spark, sample_dir, plan_of, name):
    plan = plan_of(getattr(queries, name)(spark, sample_dir))
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_audit_does_not_shuffle(spark, sample_dir, plan_of):
    assert "Exchange" not in plan_of(queries.rule_flags(spark, sample_dir))


def test_top_n_avoids_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(queries.top_blocked_transactions(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_reports_on_higher_priority_rules_skip_email_regex(spark, sample_dir, plan_of):
    assert "RLIKE" not in plan_of(queries.boundary_violations(spark, sample_dir))
    assert "RLIKE" not in plan_of(queries.missing_value_records(spark, sample_dir))


def test_single_reason_reports_use_predicate_pushdown(
    spark, sample_dir, plan_of, as_if_large
):
    assert "LessThanOrEqual(quantity,0)" in plan_of(
        queries.boundary_violations(spark, sample_dir)
    )
    incomplete_df = queries.missing_value_records(spark, sample_dir)
    assert "IsNull(transaction_id)" in plan_of(incomplete_df)
    assert all("raw_sales" in file for file in incomplete_df.inputFiles())


def test_header_check_pushes_down_first_line_filter(spark, sample_dir, plan_of):
    plan = plan_of(check_headers(read_table(spark, sample_dir, "landing_lines")))
    scans = re.findall(r"PushedFilters: (.*)\nReadSchema: (.*)", plan)
    (filters,) = (filters for filters, columns in scans if "line_text" in columns)
    assert "EqualTo(line_no,1)" in filters


def test_large_lookup_table_is_not_broadcast(spark, as_if_large, plan_of):
    assert "Broadcast" not in plan_of(lookup(spark.range(100), spark.range(10), ["id"]))
