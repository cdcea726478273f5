"""Models are accurate on held-out data and free of label leakage."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import load_audited_rows, normalize_text
from tests.helpers import (
    RUN_TIME,
    collect_row_counts,
    make_message,
    collect_rows,
    sale,
    sales,
    table,
)
from tests.odd_tables import VALID_EMAILS, VALID_NAMES
from tiergate.models import (
    anomalies,
    imputation,
    queries,
    recovery,
    reject_risk,
    volume,
)
from tiergate.models.classifier import Scorecard
from tiergate.models.rule_mining import suggest_rules
from tiergate.operators.audit import classify, quarantined_rows
from tiergate.plans.configured import audit_with_rule_config, read_rule_config, rule_of
from tiergate.sales import audit_sales, clean_staging
from tiergate.sources.publication import open_publication
from tiergate.sources.schemas import SALE_FIELDS, STAGING_SCHEMA
from tiergate.sources.tables import read_table


def area_under_roc(labels, scores):
    labels, scores = np.array(labels, dtype=bool), np.array(scores)
    negatives = np.sort(scores[~labels])
    rank_sums = sum(
        np.searchsorted(negatives, scores[labels], side) for side in ("left", "right")
    )
    return rank_sums.mean() / 2 / len(negatives)


def test_recovery_model_on_held_out_reviews(spark, larger_dir, destination):
    result = collect_rows(queries.recovery_triage_model(spark, larger_dir, destination))
    _, labels, scores = zip(*(row for row in result if row[1] is not None), strict=True)
    assert area_under_roc(labels, scores) >= 0.8
    assert abs(np.mean(scores) - np.mean(labels)) <= 0.1

    published = open_publication(spark, destination)
    reported_auc = published.notes["quality"]["area_under_roc"]
    assert reported_auc == pytest.approx(area_under_roc(labels, scores), abs=0.001)
    reloaded_score = Scorecard.load(published).chance(recovery.recovery_features())
    score_pairs = collect_rows(
        published.read(recovery.SCORED_QUARANTINE).select(
            recovery.RECOVERY_PROBABILITY, reloaded_score
        )
    )
    assert len(score_pairs) == sum(
        bool(row["reason"]) for row in load_audited_rows(larger_dir)
    )
    assert all(0 < stored == recomputed < 1 for stored, recomputed in score_pairs)


def test_held_out_labels_do_not_affect_recovery_probabilities(
    spark, odd_dir, destination
):
    def score_reviews(reviews_df):
        published = recovery.train_recovery_model(
            reviews_df, sales(spark), cutoff, destination
        )
        return dict(
            collect_rows(
                published.read(recovery.SCORED_REVIEWS),
                "review_id",
                recovery.RECOVERY_PROBABILITY,
            )
        )

    cutoff = datetime(2025, 10, 1)
    reviews_df = read_table(spark, odd_dir, "steward_reviews")
    altered_label = F.expr(
        "if(reviewed_at < TIMESTAMP_NTZ '2025-10-01 00:00:00', recovered, 1)"
    )
    assert score_reviews(reviews_df) == pytest.approx(
        score_reviews(reviews_df.withColumn("recovered", altered_label))
    )


def test_reject_risk_on_held_out_messages(spark, largest_dir):
    ids, labels, scores = zip(
        *collect_rows(queries.reject_risk_model(spark, largest_dir)), strict=True
    )
    assert len(ids) == len(set(ids)) >= 10_000
    assert area_under_roc(labels, scores) >= 0.62
    assert abs(np.mean(scores) - np.mean(labels)) <= 0.08


@pytest.mark.parametrize(
    ("quantities", "risk"), [([], 0.5), ([1, 1], 0.25), ([1, 1, 1, 0] * 9, 0.25)]
)
def test_reject_risk_for_unseen_source_ignores_sale_fields(
    spark, destination, quantities, risk
):
    cutoff = RUN_TIME + timedelta(days=1)
    rows = [
        make_message(n, RUN_TIME, quantity=quantity)
        for n, quantity in enumerate(quantities)
    ]
    rows += [
        make_message(-1, cutoff, "new"),
        make_message(-2, cutoff, "new", quantity=0),
    ]
    feed_df = audit_sales(table(spark, "sales_feed", rows))
    published = reject_risk.train_reject_risk_model(feed_df, cutoff, destination)
    expected = pytest.approx(risk, abs=0.01)
    scored = sorted(collect_rows(published.read(reject_risk.SCORED_MESSAGES)))
    assert scored == [(-2, True, expected), (-1, False, expected)]


def test_scorecard_learns_rare_category_with_enough_support(spark):
    row_id = F.col("id")
    source = F.when(row_id < 1500, "rare").when(row_id == 1500, "once")
    features = {
        "source": source.otherwise((row_id % 7).cast("string")),
        "hour": row_id % 23,
    }
    df = spark.range(1_000_000)
    model = Scorecard.train(df, features, (row_id < 1500) | (row_id % 10 == 0))
    probabilities = dict(
        collect_rows(df.groupBy(features["source"]).agg(F.avg(model.chance(features))))
    )
    assert probabilities["rare"] > 0.9 and probabilities["once"] < 0.3
    assert probabilities["3"] == pytest.approx(0.1, abs=0.01)


def test_product_imputation_on_held_out_sales(spark, larger_dir, destination):
    result = collect_rows(
        queries.missing_product_imputation(spark, larger_dir, destination)
    )
    rows = load_audited_rows(larger_dir)
    cutoff = datetime(2025, 12, 1)
    clean_rows = [row for row in rows if not row["reason"]]
    train_products = {
        normalize_text(row["product_name"])
        for row in clean_rows
        if row["transaction_date"] < cutoff
    }
    matches = [normalize_text(row[2]) == row[-1] for row in result if row[0] == "test"]
    assert {row[-1] for row in result} <= train_products
    assert len(matches) == sum(row["transaction_date"] >= cutoff for row in clean_rows)
    assert len(result) - len(matches) == sum(not row["product_name"] for row in rows)
    assert np.mean(matches) >= 0.5
    assert open_publication(spark, destination).notes["quality"]["accuracy"] == np.mean(
        matches
    )


def test_imputation_handles_null_features_and_does_not_leak_labels(spark, destination):
    cutoff = RUN_TIME + timedelta(days=1)
    rows = sale(), sale(product_name="Secret", transaction_date=cutoff), (None,) * 6
    published = imputation.propose_products(
        audit_sales(sales(spark, *rows)), cutoff, destination
    )
    predictions_df = published.read_together(imputation.PROPOSALS, imputation.HELD_OUT)
    assert collect_rows(predictions_df, "predicted_product") == [("hub",), ("hub",)]


def test_forecast_outperforms_mean_baseline(spark, larger_dir):
    result = collect_rows(queries.daily_volume_forecast(spark, larger_dir))
    _, actual, predicted, alerts = map(np.array, zip(*result, strict=True))
    timestamps = (row["transaction_date"] for row in load_audited_rows(larger_dir))
    baseline = (
        sum(ts.year == 2025 and ts.month <= 10 for ts in filter(None, timestamps)) / 304
    )
    assert len(result) == 61
    assert np.median(abs(actual - predicted)) <= 0.6 * np.median(abs(actual - baseline))
    assert (alerts == ((actual < predicted / 2) | (actual > 1.5 * predicted))).all()


def test_forecast_flags_missing_and_doubled_days_and_ignores_training_outliers(spark):
    start = datetime(2025, 1, 6)
    outliers = {9: 0, 16: 400, 29: 0, 31: 200}
    volumes = {n: outliers.get(n, 20 if n % 7 == 6 else 100) for n in range(35)}
    rows = [
        sale(transaction_date=start + timedelta(n)) for n in Counter(volumes).elements()
    ]
    forecast_df = volume.volume_forecast(
        sales(spark, *rows), start.date(), date(2025, 2, 3), date(2025, 2, 9)
    )
    _, _, predicted, alerts = zip(*sorted(collect_rows(forecast_df)), strict=True)
    assert predicted == pytest.approx([100] * 6 + [20])
    assert alerts == (False, True, False, True, False, False, False)


def test_injected_anomalies_score_highest_with_correct_main_factor(spark, either_size):
    normal_sales = [
        sale(
            quantity=1 + n % 3,
            unit_price=Decimal(9 + n % 3),
            customer_email=f"{n % 20}@b.co",
        )
        for n in range(300)
    ]
    anomalous_sales = [
        sale(transaction_id=-1, unit_price=Decimal(1000)),
        sale(transaction_id=-2, unit_price=Decimal(0)),
        sale(transaction_id=-3, quantity=5000),
        sale(transaction_id=-4, transaction_date=datetime(1900, 1, 1)),
        sale(transaction_id=-5, product_name="Hbu"),
    ]
    scored_df = anomalies.compute_anomaly_scores(
        sales(spark, *normal_sales, *anomalous_sales)
    )
    ranked = sorted(
        collect_rows(scored_df, "anomaly_score", "transaction_id", "main_factor")
    )
    factors = {txn_id: factor for _, txn_id, factor in ranked[300:]}
    assert factors == {
        -1: "price",
        -2: "price",
        -3: "quantity",
        -4: "time",
        -5: "product",
    }


def test_every_clean_edge_case_sale_gets_anomaly_score(spark, odd_dir):
    scored_df = queries.clean_row_anomaly_scores(spark, odd_dir)
    scored_df = scored_df.filter("anomaly_score BETWEEN 0 AND 999")
    assert collect_row_counts(scored_df, *SALE_FIELDS) == collect_row_counts(
        clean_staging(spark, odd_dir)
    )


@pytest.mark.parametrize("tables", ["larger_dir", "odd_dir"])
def test_suggested_rules_match_reported_rejection_counts(
    spark, request, destination, tables
):
    data_dir = request.getfixturevalue(tables)
    proposals = queries.rule_suggestion(spark, data_dir).collect()
    assert ("unit_price", "product_name") in {
        (p.field_name, p.depends_on) for p in proposals
    }

    checks = [p for p in proposals if p.depends_on is None and p.limit_date is None]
    rules = [
        (
            n,
            str(n),
            1,
            p.field_name,
            p.check_kind,
            p.limit_value,
            p.regex_text,
            p.reason,
        )
        for n, p in enumerate(checks)
    ]
    rule_config = read_rule_config(table(spark, "quality_rules", rules), STAGING_SCHEMA)
    clean_df = clean_staging(spark, data_dir)
    rejections_df = audit_with_rule_config(clean_df, rule_config, destination)
    is_held_out = "transaction_date >= TIMESTAMP_NTZ '2025-11-01 00:00:00'"
    rejected = collect_row_counts(rejections_df, "rule_id")
    held_out_rejected = collect_row_counts(rejections_df.filter(is_held_out), "rule_id")
    held_out_count = clean_df.filter(is_held_out).count()
    assert len(checks) == 10 and not rule_config.skipped
    assert [rejected[(n,)] for n in range(10)] == [
        p.expected_rejections for p in checks
    ]
    assert [held_out_rejected[(n,)] / held_out_count for n in range(10)] == [
        p.held_out_share for p in checks
    ]
    # A pattern may reject 0.5% of training rows at each of its three positions; a bound, 0.5% total.
    assert max((rejected - held_out_rejected).values()) <= 0.015 * (
        clean_df.count() - held_out_count
    )


def test_suggests_date_bounds_and_injected_dependency(spark):
    rng = random.Random(0)
    start = datetime(2025, 1, 10)
    customers = [rng.randrange(50) for _ in range(2000)]
    rows = [
        sale(
            transaction_id=n,
            product_name=f"product {rng.randrange(20)}",
            quantity=16 ** (customer % 4),
            customer_email=f"{customer}@b.co",
            transaction_date=(
                start + timedelta(rng.randrange(340)) if n > 2 else datetime(1900, 1, 1)
            ),
        )
        for n, customer in enumerate(customers)
    ]
    proposals_df = suggest_rules(
        sales(spark, *rows), table(spark, "quality_rules", []), datetime(2025, 11, 1)
    )
    columns = (
        "field_name",
        "check_kind",
        "limit_date",
        "depends_on",
        "expected_rejections",
    )
    assert collect_row_counts(
        proposals_df.filter("limit_date IS NOT NULL OR explained_share > 0.5"), *columns
    ).keys() == {
        ("transaction_date", "not_before", date(2025, 1, 1), None, 3),
        ("transaction_date", "not_after", date(2025, 12, 31), None, 0),
        ("quantity", "range_depends_on", None, "customer_email", 0),
    }


def test_suggested_rules_generalize_to_held_out_sales(spark, larger_dir):
    checks = (
        queries.rule_suggestion(spark, larger_dir)
        .filter("depends_on IS NULL")
        .collect()
    )
    assert all(proposal.held_out_share < 0.05 for proposal in checks)


def test_rules_suggested_from_noisy_data_accept_valid_sales(spark, odd_dir):
    proposals_df = queries.rule_suggestion(spark, odd_dir)
    checks = proposals_df.filter("depends_on IS NULL AND limit_date IS NULL").collect()
    valid_sales = (
        sale(product_name=n, customer_email=e)
        for n in VALID_NAMES
        for e in VALID_EMAILS
    )
    assert quarantined_rows(
        classify(sales(spark, *valid_sales), [*map(rule_of, checks)])
    ).isEmpty()


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("recovery_triage_model", 0),
        ("missing_product_imputation", 0),
        ("daily_volume_forecast", 61),
        ("clean_row_anomaly_scores", 0),
        ("rule_suggestion", 0),
    ],
)
def test_models_handle_empty_tables(spark, empty_dir, name, rows):
    assert len(collect_rows(getattr(queries, name)(spark, empty_dir))) == rows
