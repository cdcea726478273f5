"""Deduplicate clean sales by ID. Duplicates pass all four rules and would inflate revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.functions.numbers import MONEY_TOTAL_TYPE
from tiergate.operators.audit import REASON, Audit, TableCheck, is_clean
from tiergate.operators.lookup import lookup, prefilter_by_keys
from tiergate.operators.ordered import with_running_sums
from tiergate.sales import SALES_RULES, sale_value
from tiergate.sources.sizing import is_broadcastable, ensure_size_known

DUPLICATE = "Duplicate"

_ID = ["transaction_id"]


def reject_duplicates(
    audited: DataFrame, stored_clean: DataFrame | None = None
) -> DataFrame:
    """Reject all but the latest clean row per transaction, breaking ties by the smallest values.

    The retained row gets ``dropped_rows`` and ``dropped_value``, which summarize its duplicates in
    ``audited``. Rows that are already rejected are neither ranked nor counted. If the transaction
    exists in ``stored_clean``, the stored row takes precedence.

    Duplicate IDs are detected from the ID column alone. If they are small enough to broadcast, only
    their clean rows are shuffled; otherwise all clean rows are. Rejected rows are never shuffled.
    """
    if stored_clean is not None:
        audited = _reject_existing_ids(audited, stored_clean)
    id_counts = audited.filter(F.isnotnull(*_ID)).groupBy(_ID).count()
    duplicate_ids = ensure_size_known(
        id_counts.filter(F.col("count") > 1).select(
            *_ID, F.lit(True).alias("_repeated")
        )
    )
    if is_broadcastable(duplicate_ids):
        flagged = audited.join(F.broadcast(duplicate_ids), _ID, "left")
    else:
        flagged = audited.withColumn("_repeated", F.lit(True))

    needs_dedupe = is_clean() & F.isnotnull("_repeated")
    default_metrics = {
        "dropped_rows": F.when(is_clean(), 0).cast("long"),
        "dropped_value": F.when(is_clean(), 0).cast(MONEY_TOTAL_TYPE),
    }
    passthrough = (
        flagged.filter(~needs_dedupe)
        .select(*audited.columns)
        .withColumns(default_metrics)
    )
    return passthrough.unionByName(
        _keep_latest(flagged.filter(needs_dedupe)).select(*passthrough.columns)
    )


DEDUPLICATING_AUDIT = Audit(
    SALES_RULES,
    [TableCheck(DUPLICATE, reject_duplicates, "one clean row per transaction_id")],
)


def _reject_existing_ids(audited: DataFrame, stored_clean: DataFrame) -> DataFrame:
    existing_ids = prefilter_by_keys(stored_clean, audited, _ID).select(
        *_ID, F.lit(DUPLICATE).alias("_taken")
    )
    joined = lookup(audited, ensure_size_known(existing_ids.distinct()), _ID)
    return joined.withColumn(REASON, F.coalesce(REASON, "_taken")).select(
        *audited.columns
    )


def _keep_latest(clean: DataFrame) -> DataFrame:
    order_by = [
        F.desc("transaction_date"),
        "product_name",
        "quantity",
        "unit_price",
        "customer_email",
    ]
    measures = {"rows": F.lit(1), "value": sale_value()}
    is_latest = F.col("running_rows") == 1
    dropped_value = F.col("total_value").cast("decimal(37,2)") - sale_value()
    result_columns = {
        REASON: F.when(~is_latest, DUPLICATE),
        "dropped_rows": F.when(is_latest, F.col("total_rows") - 1),
        "dropped_value": F.when(is_latest, dropped_value.cast(MONEY_TOTAL_TYPE)),
    }
    return with_running_sums(clean, _ID, order_by, measures, store=True).withColumns(
        result_columns
    )
