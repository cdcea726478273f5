"""Entry points for running the publishing jobs on a directory of input tables.

Each job writes to ``destination`` (a new scratch directory by default) and reads back the result.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.feed import split_into_time_batches
from tiergate.functions.numbers import total
from tiergate.operators.audit import (
    PROCESSED_AT,
    REASON,
    Audit,
    outcome,
    with_processed_at,
)
from tiergate.operators.rules import above, at_least, complete
from tiergate.plans import (
    backfill,
    batch_gate,
    history,
    landing,
    mart,
    staging,
    versions,
)
from tiergate.plans.configured import audit_with_rule_config, read_rule_config
from tiergate.plans.cycle import run_cycle
from tiergate.plans.dedupe import DEDUPLICATING_AUDIT
from tiergate.plans.referential import (
    ForeignKey,
    LinkedTable,
    audit_linked_tables,
    read_referential_audit,
)
from tiergate.plans.replay import replay_quarantine
from tiergate.plans.upsert import current_sales, merge_backlog, publish_for_upsert
from tiergate.reports import rule_effects
from tiergate.reports.changes import tier_changes
from tiergate.sales import (
    INVALID_QUANTITY,
    MISSING_VALUES,
    REPORTING_TIME,
    YEAR_END,
    absolute_value,
)
from tiergate.sources.publication import open_publication
from tiergate.sources.schemas import SALE_FIELDS, within_text_limits
from tiergate.sources.scratch import scratch_folder
from tiergate.sources.tables import (
    read_staging_with_metadata,
    read_staging,
    read_table,
    table_path,
)
from tiergate.sources.tiers import Tiers, publish_tiers, read_tiers

NEGATIVE_AMOUNT = "Negative Amount"

_TIER_ROW = ("tier_row_id", *SALE_FIELDS, REASON, PROCESSED_AT)


def _audit_and_publish(
    spark: SparkSession, data_dir: str, destination: str | None, audit: Audit
) -> Tiers:
    sales, metadata = read_staging_with_metadata(
        spark, table_path(data_dir, "raw_sales")
    )
    audited = with_processed_at(audit.judge(sales), REPORTING_TIME)
    return publish_tiers(
        audited, destination or scratch_folder(spark, "tiers"), audit, metadata
    )


def seed_staging(
    spark: SparkSession, data_dir: str, destination: str | None = None, seed: int = 0
) -> DataFrame:
    """Seed a staging table with dirty synthetic sales, matching the row count of ``raw_sales``."""
    destination = destination or scratch_folder(spark, "staging")
    num_rows = read_table(spark, data_dir, "raw_sales").count()
    staging.seed_staging(spark, destination, num_rows, seed, YEAR_END)
    return read_staging(spark, destination)


def configured_rules_audit(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Audit staging with every configured rule set and return the rows each one rejects."""
    sales = read_table(spark, data_dir, "raw_sales")
    config = read_rule_config(
        read_table(spark, data_dir, "quality_rules"), sales.schema
    )
    return audit_with_rule_config(
        sales, config, destination or scratch_folder(spark, "rule-sets")
    )


def rule_set_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run every configured rule set to find rules that reject no rows. Nothing is written."""
    sales = read_table(spark, data_dir, "raw_sales")
    config = read_rule_config(
        read_table(spark, data_dir, "quality_rules"), sales.schema
    )
    return rule_effects.rule_set_review(sales, config.sets)


def referential_audit(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish an audit that also rejects unknown products and customers; return all its rows."""
    tiers = _audit_and_publish(
        spark, data_dir, destination, read_referential_audit(spark, data_dir)
    )
    return tiers.audited().select(*SALE_FIELDS, REASON)


def related_tables_audit(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Audit customers, orders and line items together, and count rows by table and outcome."""
    completeness_rule = complete(MISSING_VALUES)
    tables = (
        LinkedTable(
            "customer",
            read_table(spark, data_dir, "customer"),
            [completeness_rule, at_least(NEGATIVE_AMOUNT, "c_acctbal", 0)],
        ),
        LinkedTable(
            "orders",
            read_table(spark, data_dir, "orders"),
            [completeness_rule, at_least(NEGATIVE_AMOUNT, "o_totalprice", 0)],
            [ForeignKey("o_custkey", "customer", "c_custkey")],
        ),
        LinkedTable(
            "lineitem",
            read_table(spark, data_dir, "lineitem"),
            [
                completeness_rule,
                above(INVALID_QUANTITY, "l_quantity", 0),
                at_least(NEGATIVE_AMOUNT, "l_extendedprice", 0),
            ],
            [ForeignKey("l_orderkey", "orders", "o_orderkey")],
        ),
    )
    tiers_by_table = audit_linked_tables(
        tables, destination or scratch_folder(spark, "linked")
    )
    outcome_dfs = (
        tiers.audited().select(
            F.lit(name).alias("table_name"), outcome().alias("outcome")
        )
        for name, tiers in tiers_by_table.items()
    )
    combined = reduce(DataFrame.unionByName, outcome_dfs)
    return combined.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count")
    )


def batch_health_gate(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the feed by batch, holding back those in critical health, and reconcile each one."""
    feed = read_table(spark, data_dir, "sales_feed")
    destination = destination or scratch_folder(spark, "batches")
    return batch_gate.reconcile_batches(batch_gate.gate_batches(feed, destination))


def landing_csv_ingest(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Ingest landing files into staging and return each line's values or parse error."""
    lines = read_table(spark, data_dir, "landing_lines")
    destination = destination or scratch_folder(spark, "staging")
    return landing.ingested_lines(landing.ingest_files(lines, destination))


def landing_gate_run(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Ingest landing files into the tiers and reconcile the line counts of each file."""
    lines = read_table(spark, data_dir, "landing_lines")
    destination = destination or scratch_folder(spark, "tiers")
    return landing.reconcile_files(
        landing.gate_files(lines, destination, REPORTING_TIME)
    )


def feed_upsert(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Publish the tiers, upsert the entire feed into them, and return the resulting rows."""
    destination = destination or scratch_folder(spark, "tiers")
    sales, metadata = read_staging_with_metadata(
        spark, table_path(data_dir, "raw_sales")
    )
    publish_for_upsert(sales, destination, REPORTING_TIME, notes=metadata)
    merge_backlog(read_table(spark, data_dir, "sales_feed"), destination, num_batches)
    return current_sales(spark, destination).select(*SALE_FIELDS, REASON, "message_id")


def late_rows_backfill(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the year partitioned by month, backfill late sales, and count rows per month."""
    destination = destination or scratch_folder(spark, "months")
    sales, metadata = read_staging_with_metadata(
        spark, table_path(data_dir, "raw_sales")
    )
    backfill.publish_by_month(sales, destination, REPORTING_TIME, metadata)
    feed = read_table(spark, data_dir, "sales_feed")
    return backfill.monthly_row_counts(
        backfill.backfill_late_sales(feed, destination, YEAR_END)
    )


def run_history_log(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Log one audit run for each day of the feed and return the log."""
    feed = read_table(spark, data_dir, "sales_feed")
    destination = destination or scratch_folder(spark, "history")
    return history.log_daily_runs(feed, destination).read(history.RUN_LOG)


def dedupe_clean_sales(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the tiers with clean rows deduplicated by transaction, and return the clean rows."""
    tiers = _audit_and_publish(spark, data_dir, destination, DEDUPLICATING_AUDIT)
    return tiers.clean.select(*SALE_FIELDS, "dropped_rows", "dropped_value")


def stewardship_cycle(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish, merge and replay with master data checks; return totals by phase and outcome."""
    sales, metadata = read_staging_with_metadata(
        spark, table_path(data_dir, "raw_sales")
    )
    phases = run_cycle(
        sales,
        read_table(spark, data_dir, "sales_feed"),
        read_table(spark, data_dir, "sales_corrections"),
        destination or scratch_folder(spark, "tiers"),
        read_referential_audit(spark, data_dir),
        REPORTING_TIME,
        metadata,
    )
    columns = outcome().alias("outcome"), absolute_value().alias("value")
    phase_dfs = (
        t.audited().select(F.lit(name).alias("phase"), *columns)
        for name, t in phases.items()
    )
    grouped = reduce(DataFrame.union, phase_dfs).groupBy("phase", "outcome")
    return grouped.agg(
        F.count("*").alias("row_count"), total("value").alias("total_value")
    )


def sale_version_history(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Load the entire feed into the sales history; return each version with its validity period."""
    feed = read_table(spark, data_dir, "sales_feed")
    destination = destination or scratch_folder(spark, "versions")
    for batch in [*split_into_time_batches(feed, num_batches)] or [feed]:
        versions.load_versions(batch, destination)
    return open_publication(spark, destination).read(versions.VERSIONS)
