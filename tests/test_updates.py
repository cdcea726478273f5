"""Jobs that update published tables are idempotent and rewrite only the affected data."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.helpers import (
    RUN_TIME,
    collect_row_counts,
    make_message,
    collect_rows,
    sale,
    sales,
    settings,
    table,
)
from tests.odd_tables import CSV_HEADER, CSV_RECORD
from tiergate.definitions import load_sql_definition
from tiergate.errors import GateError
from tiergate.operators.audit import REASON
from tiergate.plans import backfill, configured, history, landing, queries, upsert
from tiergate.plans.replay import replay_quarantine
from tiergate.sales import INVALID_QUANTITY, YEAR_END, audit_sales
from tiergate.sources.buckets import (
    bucket_of,
    get_affected_buckets,
    get_or_create_id_layout,
)
from tiergate.sources.landing import read_dropped_files
from tiergate.sources.publication import open_publication
from tiergate.sources.schemas import SALE_FIELDS, STAGING_SCHEMA
from tiergate.sources.tables import read_staging, read_table
from tiergate.sources.tiers import Tiers, read_tiers


def get_changed_partitions(before, after, table_name):
    old_partitions = before.tables[table_name].parts
    new_partitions = after.tables[table_name].parts
    return {
        key for key in new_partitions if new_partitions[key] != old_partitions.get(key)
    }


@pytest.mark.parametrize("rows", [10**7, 10**13])
def test_recent_and_old_ids_use_separate_buckets_at_any_scale(spark, destination, rows):
    transaction = open_publication(spark, destination).revise()
    get_or_create_id_layout(transaction, rows)
    bucket = bucket_of(transaction, F.col("id"))
    step = rows // 10_000
    old_buckets = get_affected_buckets(spark.range(0, rows * 8 // 10, step), bucket)
    recent_buckets = get_affected_buckets(
        spark.range(rows * 9 // 10, rows, step), bucket
    )
    assert set(old_buckets).isdisjoint(recent_buckets)


def test_insert_only_merge_does_not_rewrite_files(spark, destination):
    before = upsert.publish_for_upsert(
        sales(spark, sale(), sale(transaction_id=None)), destination
    )
    inserts = [
        make_message(1, RUN_TIME, transaction_id=None),
        make_message(2, RUN_TIME, transaction_id=2),
    ]
    assert upsert.merge_load(table(spark, "sales_feed", inserts), destination) == 2
    after = read_tiers(spark, destination).audited()
    assert set(Tiers.of(before).audited().inputFiles()) < set(after.inputFiles())
    assert collect_row_counts(after, "transaction_id") == {(1,): 1, (2,): 1, (None,): 2}


def test_backfill_updates_only_affected_months_and_is_idempotent(spark, destination):
    march = datetime(2025, 3, 1)
    may = datetime(2025, 5, 1)
    staging = sales(spark, sale(transaction_date=march), sale(transaction_date=may))
    feed = table(
        spark,
        "sales_feed",
        [
            make_message(1, YEAR_END, transaction_date=may),
            make_message(2, YEAR_END, transaction_id=2, transaction_date=march),
            make_message(3, YEAR_END, transaction_id=3, transaction_date=may),
            make_message(4, YEAR_END, transaction_id=3, transaction_date=YEAR_END),
        ],
    )
    before = backfill.publish_by_month(staging, destination)
    after = backfill.backfill_late_sales(feed, destination, YEAR_END)
    assert get_changed_partitions(before, after, "clean") == {"2025-03"}
    monthly_counts = sorted(collect_rows(backfill.monthly_row_counts(after)))
    assert monthly_counts == [("2025-03", 2, 0, 1), ("2025-05", 1, 0, 0)]
    assert (
        backfill.backfill_late_sales(feed, destination, YEAR_END).version
        == after.version
    )


def test_backfill_rejects_tiers_not_partitioned_by_month(spark, destination):
    upsert.publish_for_upsert(sales(spark, sale()), destination)
    with pytest.raises(GateError, match="kept by sale"):
        backfill.backfill_late_sales(
            table(spark, "sales_feed", []), destination, YEAR_END
        )


def test_replay_writes_released_sale_to_corrected_month_partition(spark, destination):
    may = datetime(2025, 5, 1)
    staging = sales(spark, sale(), sale(transaction_id=2, transaction_date=None))
    before = backfill.publish_by_month(staging, destination)
    correction = (1, RUN_TIME, 2, None, None, None, None, may, None)
    replay_quarantine(table(spark, "sales_corrections", [correction]), destination)
    after = open_publication(spark, destination)
    assert get_changed_partitions(before, after, "clean") == {"2025-05"}
    assert collect_rows(Tiers.of(after, ["2025-05"]).audited(), "transaction_id") == [
        (2,)
    ]
    assert Tiers.of(after).quarantine.isEmpty()


def test_merges_and_replays_can_be_interleaved_on_same_tiers(spark, destination):
    def merge_and_collect(message_id, quantity):
        feed = table(
            spark, "sales_feed", [make_message(message_id, RUN_TIME, quantity=quantity)]
        )
        upsert.merge_load(feed, destination)
        return collect_rows(
            upsert.current_sales(spark, destination), "quantity", REASON
        )

    upsert.publish_for_upsert(sales(spark, sale()), destination)
    assert merge_and_collect(1, quantity=0) == [(0, INVALID_QUANTITY)]
    correction = (1, RUN_TIME, 1, None, 5, None, None, None, None)
    replay_quarantine(table(spark, "sales_corrections", [correction]), destination)
    assert merge_and_collect(1, quantity=0) == [(5, None)]
    assert merge_and_collect(2, quantity=7) == [(7, None)]


def test_run_log_is_incremental_and_append_only(spark, odd_dir, destination):
    feed = read_table(spark, odd_dir, "sales_feed")
    first_snapshot = history.log_daily_runs(
        feed, destination, through=date(2026, 1, 15)
    )
    history.log_daily_runs(feed, destination)
    late_feed = table(
        spark, "sales_feed", [make_message(-1, datetime(2026, 1, 15), quantity=0)]
    )
    last_snapshot = history.log_daily_runs(feed.union(late_feed), destination)

    run_log = last_snapshot.read(history.RUN_LOG)
    assert_matches_sql(
        run_log, load_sql_definition("tiergate.plans", "run_history_log"), odd_dir
    )
    assert collect_row_counts(
        first_snapshot.read(history.RUN_LOG)
    ) < collect_row_counts(run_log)
    rejected = audit_sales(feed.distinct()).dropna(subset=REASON)
    assert collect_row_counts(
        last_snapshot.read(history.REJECTED_ROWS), *rejected.columns
    ) == collect_row_counts(rejected)


def test_duplicates_are_quarantined(spark, odd_dir, destination):
    deduplicated = queries.dedupe_clean_sales(spark, odd_dir, destination)
    stored = read_tiers(spark, destination).audited()
    assert collect_row_counts(stored, *SALE_FIELDS) == collect_row_counts(
        read_table(spark, odd_dir, "raw_sales")
    )
    assert (
        collect_row_counts(stored, REASON)[("Duplicate",)]
        == deduplicated.agg(F.sum("dropped_rows")).first()[0]
        > 0
    )


def test_each_rule_set_publishes_both_tiers_and_invalid_rules_are_reported(
    spark, odd_dir, destination
):
    staging = read_table(spark, odd_dir, "raw_sales")
    rule_config = configured.read_rule_config(
        read_table(spark, odd_dir, "quality_rules"), STAGING_SCHEMA
    )
    assert list(rule_config.sets["a/b ü"]) == [98, 99, 100, 97]
    assert (rule_config.sets["unusable"], len(rule_config.skipped)) == ({}, 9)
    assert rule_config.skipped[93] == "no valid pattern"

    configured.audit_with_rule_config(staging, rule_config, destination)
    snapshot = open_publication(spark, destination)
    for rule_set in rule_config.sets:
        tiers = Tiers.of(snapshot, prefix=configured.table_prefix(rule_set))
        assert collect_row_counts(tiers.audited(), *SALE_FIELDS) == collect_row_counts(
            staging
        )


def test_landing_files_are_ingested_exactly_once(spark, tmp_path, destination):
    def write_and_ingest(file_name, *lines):
        (landing_dir / file_name).write_text("\r\n".join(lines), encoding="utf-8-sig")
        pending = landing.pending_lines(spark, str(landing_dir), destination)
        assert collect_row_counts(pending, "file_name") == {(file_name,): len(lines)}
        landing.ingest_files(pending, destination)

    landing_dir = tmp_path / "drop"
    record = ",".join(CSV_RECORD)
    landing_dir.mkdir()
    write_and_ingest("a.csv", CSV_HEADER, record, "cut,off", record)
    write_and_ingest("b+ 1%.csv", CSV_HEADER, record)
    snapshot = landing.ingest_files(
        read_dropped_files(spark, str(landing_dir)), destination
    )
    assert read_staging(spark, destination).count() == 3
    rejected = collect_rows(snapshot.read(landing.REJECTED_LINES))
    assert rejected == [("a.csv", 3, "cut,off", "bad_record")]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, either_size):
    (tmp_path / "long.csv").write_text("\n".join(map(str, range(1, 2001))))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = collect_rows(read_dropped_files(spark, str(tmp_path)))
    assert sorted(lines) == [
        ("long.csv", line_number, str(line_number)) for line_number in range(1, 2001)
    ]
