"""Ingest CSV files from the landing directory into staging or directly into the tiers.

File names are committed atomically with their rows, so each file is loaded exactly once, even if
it is redelivered or a run is interrupted.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.functions.numbers import total
from tiergate.operators.audit import PROCESSED_AT, REASON, with_processed_at
from tiergate.operators.lookup import lookup
from tiergate.sales import SALES_AUDIT, audit_sales, sale_value
from tiergate.sources.landing import check_headers, parse_records, read_dropped_files
from tiergate.sources.publication import Snapshot, Transaction, open_publication
from tiergate.sources.schemas import SALE_FIELDS
from tiergate.sources.tables import STAGING_TABLE
from tiergate.sources.tiers import (
    CLEAN,
    QUARANTINE,
    ensure_same_audit,
    get_tier_columns,
    get_tier_label,
)

LOADED_FILES = "loaded_files"
REJECTED_LINES = "rejected_lines"

_RECORD_COLUMNS = ["file_name", "line_no", *SALE_FIELDS]
_REJECTS = {REJECTED_LINES: ["file_name", "line_no", "line_text", "problem"]}


def pending_lines(spark: SparkSession, landing_dir: str, destination: str) -> DataFrame:
    """Read the lines of landing files not yet loaded into the destination."""
    snapshot = open_publication(spark, destination)
    loaded_files = snapshot.read(LOADED_FILES) if LOADED_FILES in snapshot else None
    return read_dropped_files(spark, landing_dir, loaded_files)


def ingest_files(lines: DataFrame, destination: str) -> Snapshot:
    """Append parsed records from new files to staging and malformed lines to the rejects table."""
    revision = open_publication(lines.sparkSession, destination).revise()
    target_table = F.when(F.isnotnull("problem"), REJECTED_LINES).otherwise(
        STAGING_TABLE
    )
    tables = {STAGING_TABLE: _RECORD_COLUMNS} | _REJECTS
    revision.route(_parse_new_files(revision, lines), target_table, tables)
    return revision.commit()


def gate_files(
    lines: DataFrame, destination: str, run_time: datetime | None = None
) -> Snapshot:
    """Parse and audit new files in one pass, routing each line to a tier or the rejects table."""
    revision = open_publication(lines.sparkSession, destination).revise()
    ensure_same_audit(revision, SALES_AUDIT)
    audited = with_processed_at(
        audit_sales(_parse_new_files(revision, lines)), run_time
    )
    target_table = F.when(F.isnotnull("problem"), REJECTED_LINES).otherwise(
        get_tier_label()
    )
    tables = get_tier_columns([*_RECORD_COLUMNS, REASON, PROCESSED_AT]) | _REJECTS
    revision.route(audited, target_table, tables)
    return revision.commit()


def _parse_new_files(revision: Transaction, lines: DataFrame) -> DataFrame:
    files = check_headers(lines)
    if LOADED_FILES in revision:
        files = files.join(revision.read(LOADED_FILES), "file_name", "left_anti")
    new_files = revision.append(LOADED_FILES, files).rows
    data_lines = lines.filter(F.col("line_no") > 1)
    return parse_records(lookup(data_lines, new_files, ["file_name"], "inner"))


def ingested_lines(snapshot: Snapshot) -> DataFrame:
    """Return every data line stored by ``ingest_files``, with its sale fields or parse error."""
    lines = snapshot.read_together(STAGING_TABLE, REJECTED_LINES)
    return lines.select(*_RECORD_COLUMNS, "problem")


def reconcile_files(snapshot: Snapshot) -> DataFrame:
    """Return row counts by outcome and clean revenue for each file loaded by ``gate_files``."""
    table = F.col("table_name")
    combined = snapshot.read_together(LOADED_FILES, REJECTED_LINES, CLEAN, QUARANTINE)
    return combined.groupBy("file_name").agg(
        F.count_if(table == REJECTED_LINES).alias("unreadable_lines"),
        F.count_if(table == CLEAN).alias("clean_rows"),
        F.count_if(table == QUARANTINE).alias("quarantine_rows"),
        total(F.when(table == CLEAN, sale_value())).alias("validated_revenue"),
    )
