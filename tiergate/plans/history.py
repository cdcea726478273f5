"""An append-only log of daily audit runs and the rows they rejected."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiergate.feed import deduplicate_messages
from tiergate.functions.clock import date_of
from tiergate.functions.numbers import percent
from tiergate.operators.audit import REASON, is_clean, quarantined_rows
from tiergate.operators.lookup import lookup
from tiergate.sales import REASONS, audit_sales
from tiergate.session import run_concurrently
from tiergate.sources.publication import Snapshot, open_publication

RUN_LOG = "run_log"
REJECTED_ROWS = "rejected_rows"

_REASON_COLUMNS = (
    "missing_rows",
    "bad_quantity_rows",
    "bad_price_rows",
    "bad_email_rows",
)


def log_daily_runs(
    feed: DataFrame, destination: str, through: date | None = None
) -> Snapshot:
    """Audit each arrival date not yet logged, and append its log entry and rejected rows.

    Entries are immutable, so a scheduled job should pass the last complete day as ``through``. All
    pending days are processed in one batch and committed atomically.
    """
    spark = feed.sparkSession
    revision = open_publication(spark, destination).revise()
    run_log = revision.read(RUN_LOG) if RUN_LOG in revision else None

    pending = feed.withColumn("run_date", date_of("received_at"))
    if through is not None:
        pending = pending.filter(F.col("run_date") <= through)
    if run_log is not None:
        pending = lookup(pending, run_log.select("run_date"), ["run_date"], "left_anti")
    audited = audit_sales(pending)

    writes = (
        (RUN_LOG, _build_log_entries(audited, run_log), None),
        (
            REJECTED_ROWS,
            quarantined_rows(audited).distinct(),
            F.col("run_date").cast("string"),
        ),
    )
    run_concurrently(spark, lambda args: revision.append(*args), writes)
    return revision.commit()


def _build_log_entries(audited: DataFrame, run_log: DataFrame | None) -> DataFrame:
    reason_columns = zip(REASONS, _REASON_COLUMNS, strict=True)
    new_runs = (
        deduplicate_messages(audited, "run_date", REASON)
        .groupBy("run_date")
        .agg(
            F.count("*").alias("extracted_rows"),
            F.count_if(is_clean()).alias("clean_rows"),
            *(
                F.count_if(F.col(REASON) == reason).alias(name)
                for reason, name in reason_columns
            ),
        )
    )
    all_runs = new_runs.withColumn("is_new", F.lit(True))
    if run_log is not None:
        all_runs = all_runs.unionByName(
            run_log.select(*new_runs.columns, F.lit(False).alias("is_new"))
        )

    # An unpartitioned window is safe here: there is only one row per calendar date.
    window = Window.orderBy("run_date")
    clean = F.col("clean_rows")
    extracted = F.col("extracted_rows")
    health_scores = {
        "health_pct": percent(clean, extracted),
        "health_to_date_pct": percent(
            F.sum(clean).over(window), F.sum(extracted).over(window)
        ),
    }
    return all_runs.withColumns(health_scores).filter("is_new").drop("is_new")
