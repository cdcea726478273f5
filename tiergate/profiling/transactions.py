"""Detection of duplicate, out-of-sequence and missing transactions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.functions.clock import date_of, interval_literal, time_bucket
from tiergate.functions.numbers import integer_divide
from tiergate.functions.text import folded, concat_matching_names
from tiergate.operators.audit import is_clean
from tiergate.operators.lookup import lookup
from tiergate.operators.ordered import with_previous, with_running_sums
from tiergate.sales import audit_sales
from tiergate.sources.schemas import SALE_NON_KEY_FIELDS, SALE_FIELDS
from tiergate.sources.sizing import ensure_size_known


def duplicate_transactions(sales: DataFrame) -> DataFrame:
    """Return duplicated transaction ids with their version counts and conflicting fields.

    Duplicates are found using only the id column; only their rows are compared and audited.
    """
    id_counts = (
        sales.filter(F.isnotnull("transaction_id")).groupBy("transaction_id").count()
    )
    duplicate_ids = ensure_size_known(
        id_counts.filter(F.col("count") > 1).select("transaction_id")
    )
    duplicate_rows = lookup(sales, duplicate_ids, ["transaction_id"], "left_semi")
    versions = audit_sales(duplicate_rows.groupBy(*SALE_FIELDS).count())

    def has_conflict(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    return versions.groupBy("transaction_id").agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("version_count"),
        concat_matching_names(
            {name: has_conflict(name) for name in SALE_NON_KEY_FIELDS}
        ).alias("conflicting_fields"),
        F.sum(F.when(is_clean(), F.col("count")).otherwise(0)).alias("clean_rows"),
    )


def find_suspected_double_charges(
    clean_sales: DataFrame, max_gap: timedelta = timedelta(minutes=2)
) -> DataFrame:
    """Find clean sales that repeat a purchase under a different id within ``max_gap``.

    Strings are compared and returned in normalized form. No deduplication is needed: exact
    duplicates sort together, and all but the first are dropped for following a row with the same id.

    Purchases are also partitioned by time bucket to avoid skew from hot keys. Sales near the end of
    a bucket are replicated into the next one for comparison only.
    """
    bucket_duration = max(timedelta(hours=1), max_gap)
    sale_bucket = time_bucket(F.col("transaction_date"), bucket_duration)
    last_bucket = time_bucket(
        F.col("transaction_date") + interval_literal(max_gap), bucket_duration
    )
    bucketed_sales = (
        clean_sales.select(*SALE_FIELDS)
        .withColumns(
            {name: folded(name) for name in ("product_name", "customer_email")}
        )
        .withColumn("slot", F.explode(F.sequence(sale_bucket, last_bucket)))
    )
    partition_cols = [
        "slot",
        "customer_email",
        "product_name",
        "quantity",
        "unit_price",
    ]
    order_cols = ["transaction_date", "transaction_id"]
    return (
        with_previous(
            bucketed_sales,
            partition_cols,
            order_cols,
            F.struct(*order_cols),
            "previous",
        )
        .filter(F.isnotnull("previous") & (F.col("slot") == sale_bucket))
        .select(
            *SALE_FIELDS,
            F.col("previous.transaction_id").alias("previous_id"),
            F.col("previous.transaction_date").alias("previous_date"),
        )
        .filter(F.col("previous_id") != F.col("transaction_id"))
        .filter(
            F.col("transaction_date") - F.col("previous_date")
            <= interval_literal(max_gap)
        )
    )


def find_out_of_sequence_sales(
    sales: DataFrame, block_size: int = 128, grace_days: int = 2
) -> DataFrame:
    """Flag sales dated far from those with nearby ids as ``booked_late`` or ``dated_ahead``.

    Ids are assigned in booking order, so a block of ids spans a short period. A date is an outlier
    if it falls outside its block's interquartile range (IQR) by more than 3 * IQR + ``grace_days``.
    Blocks are assigned by rank among distinct ids with a date, so gaps have no effect and every
    such id is checked. Each block has ``block_size`` ids, and the last also takes the remainder.
    """
    sale_date = date_of("transaction_date")
    date_ranges = (
        sales.dropna(subset=["transaction_id", "transaction_date"])
        .groupBy("transaction_id")
        .agg(F.min(sale_date).alias("first"), F.max(sale_date).alias("last"))
    )
    ranked_ids = with_running_sums(
        date_ranges, [], ["transaction_id"], {"ids": F.lit(1)}, store=True
    )
    last_block_index = integer_divide(F.col("total_ids"), block_size) - 1
    block_index = F.least(
        integer_divide(F.col("running_ids") - 1, block_size), last_block_index
    )
    block_sales = F.collect_list(F.struct("first", "last", "transaction_id"))
    blocks = ranked_ids.groupBy(block_index).agg(
        F.sort_array(block_sales).alias("sales")
    )
    quartiles = {
        name: F.col("sales")[integer_divide(F.size("sales") * quartile, 4).cast("int")][
            "first"
        ]
        for quartile, name in enumerate(("early", "usual_date", "late"), 1)
    }
    tolerance_days = 3 * F.datediff("late", "early") + grace_days
    outlier_dates = {
        "booked_late": F.when(
            F.datediff("early", "first") > tolerance_days, F.col("first")
        ),
        "dated_ahead": F.when(
            F.datediff("last", "late") > tolerance_days, F.col("last")
        ),
    }
    return (
        blocks.withColumns(quartiles)
        .select(*quartiles, F.inline("sales"))
        .withColumns(outlier_dates)
        .unpivot(
            ["transaction_id", "usual_date"],
            list(outlier_dates),
            "finding",
            "sale_date",
        )
        .dropna(subset="sale_date")
        .select("transaction_id", "finding", "sale_date", "usual_date")
    )


def id_gaps(df: DataFrame, id_col: str = "transaction_id") -> DataFrame:
    """Return the ranges of missing ids between the minimum and maximum id.

    Ids are packed into 64-bit bitmaps before the shuffle. A bitmap is unpacked only if it is not
    full or does not directly follow the previous id.
    """
    id_value = F.col(id_col).cast("long")
    bitmaps = (
        df.filter(id_value.isNotNull())
        .groupBy(id_value.bitwiseAND(-64).alias("base"))
        .agg(
            F.bit_or(_bit(id_value.bitwiseAND(63).cast("int"))).alias("bits"),
            F.max(id_value).alias("highest"),
        )
    )
    lagged_bitmaps = with_previous(
        bitmaps, [], ["base"], F.col("highest"), "earlier", store=True
    )
    bitmaps_with_gaps = lagged_bitmaps.filter(
        (F.col("bits") != -1) | (F.col("earlier") + 1 != F.col("base"))
    )

    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda bit: F.bit_get("bits", bit) == 1
    )
    single_bit = F.array((F.col("highest") - F.col("base")).cast("int"))
    offsets = F.when(F.bit_count("bits") == 1, single_bit).otherwise(set_bits)
    unpacked_ids = bitmaps_with_gaps.withColumn("offsets", offsets).select(
        "*", F.posexplode("offsets")
    )
    current_id = F.col("base") + F.col("col")
    previous_id = F.coalesce(
        F.col("base") + F.get("offsets", F.col("pos") - 1), "earlier"
    )
    return unpacked_ids.filter(previous_id + 1 < current_id).select(
        (previous_id + 1).alias("gap_start"),
        (current_id - 1).alias("gap_end"),
        (current_id - (previous_id + 1)).alias("missing_ids"),
    )


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
