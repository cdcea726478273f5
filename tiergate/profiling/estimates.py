"""Approximate metrics from sketches and samples, where exact results would need a large shuffle."""

from collections.abc import Sequence
from math import ceil
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.functions.clock import date_of, seconds_between
from tiergate.functions.draws import KeyedRandom
from tiergate.functions.text import extract_email_domain
from tiergate.operators.audit import CLEAN_OUTCOME, classify, outcome
from tiergate.operators.calendar import aggregate_trailing_days
from tiergate.operators.rules import Rule
from tiergate.sales import SALES_RULES

# HyperLogLog (HLL) sketches have 2^15 registers: at most 32 KB, with a standard error near 0.6%.
SKETCH_BITS = 15
RANK_ACCURACY = 10_000


def _sketch(column: Column | str) -> Column:
    """Build an HLL sketch, hashing values first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(F.xxhash64(column), SKETCH_BITS)


def domain_customers(clean_sales: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct customer count per email domain."""
    email_without_newline = F.substring_index("customer_email", "\n", 1)
    customers = clean_sales.select(F.lower(email_without_newline).alias("customer"))
    return customers.groupBy(
        extract_email_domain("customer").alias("email_domain")
    ).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_estimate(_sketch("customer")).alias("customer_estimate"),
    )


def latency_percentiles(
    clean_feed: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Estimate sale-to-receipt latency percentiles per source, in seconds, within 0.01% in rank."""
    latency = seconds_between(F.col("transaction_date"), F.col("received_at"))
    estimates = F.percentile_approx(
        latency, [p / 100 for p in percentiles], RANK_ACCURACY
    )
    source_stats = clean_feed.groupBy("source_system").agg(
        F.count("*").alias("row_count"), estimates.alias("found")
    )
    percentile_cols = (
        F.col("found")[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    )
    return source_stats.select("source_system", "row_count", *percentile_cols)


def frequent_offenders(quarantine: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find emails that account for at least ``min_share`` of rejected rows, using a top-k sketch.

    Every such email is returned. False positives have at least 80% of ``min_share``.
    """
    top_k = ceil(2 / min_share)
    max_items_tracked = ceil(100 / min_share)
    top_emails = quarantine.filter(F.isnotnull("customer_email")).agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k(customer_email, {top_k}, {max_items_tracked})").alias(
            "top"
        ),
    )
    return (
        top_emails.select("rows", F.inline("top"))
        .filter(F.col("count") >= F.col("rows") * (0.9 * min_share))
        .select(
            F.col("item").alias("customer_email"), F.col("count").alias("row_estimate")
        )
    )


def daily_customer_sketches(quarantine: DataFrame) -> DataFrame:
    """Return the rejected row count and a bounded-size HLL sketch of customers per sale date."""
    return (
        quarantine.dropna(subset=["transaction_date", "customer_email"])
        .groupBy(date_of("transaction_date").alias("sale_date"))
        .agg(
            F.count("*").alias("rejected_rows"),
            _sketch(F.lower("customer_email")).alias("sketch"),
        )
    )


def affected_customers(daily_sketches: DataFrame, days: int = 30) -> DataFrame:
    """Merge daily sketches to estimate distinct customers with rejections over a trailing window."""
    customer_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        f"customers_{days}_days"
    )
    return aggregate_trailing_days(
        daily_sketches, "sale_date", days, ["rejected_rows"], customer_count
    )


def sampled_outcomes(
    sales: DataFrame, fraction: float, seed: int, rules: Sequence[Rule] = SALES_RULES
) -> DataFrame:
    """Audit a random sample and estimate each outcome's share with its standard error.

    ``sales`` must be read from Parquet files. Sampling is keyed on relative file path and row index,
    so duplicates are sampled independently and the result is the same for any cluster or root path.
    """
    row_key = F.xxhash64(_path_within_table(sales), "_metadata.row_index")
    sampled_sales = sales.filter(
        KeyedRandom(seed, row_key).fraction("sample") < fraction
    )
    outcomes = dict.fromkeys([*(rule.reason for rule in rules), CLEAN_OUTCOME])
    audited_sample = classify(sampled_sales, rules).select(outcome().alias("outcome"))
    count_exprs = (
        F.struct(
            F.lit(name).alias("outcome"),
            F.count_if(F.col("outcome") == name).alias("rows"),
        )
        for name in outcomes
    )
    outcome_counts = audited_sample.agg(
        F.array(*count_exprs).alias("tallies"), F.count("*").alias("sampled")
    )
    share = F.try_divide("rows", "sampled")
    return outcome_counts.select(F.inline("tallies"), "sampled").select(
        "outcome",
        F.col("rows").alias("sample_rows"),
        share.alias("share_estimate"),
        F.sqrt(F.try_divide(share * (1 - share), F.col("sampled"))).alias(
            "standard_error"
        ),
    )


def _path_within_table(df: DataFrame) -> Column:
    """Return each row's file path relative to the common root, as names repeat across partitions."""
    files = df.inputFiles()
    common_depth = commonprefix(files).count("/")
    relative_depth = (
        max((file.count("/") - common_depth for file in files), default=0) + 1
    )
    return F.substring_index("_metadata.file_path", "/", -relative_depth)
