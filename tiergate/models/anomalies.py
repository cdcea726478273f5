"""Anomaly scoring for clean sales, to catch data quality issues that no rule covers.

The score is a sum of surprisal terms, each roughly a negative log-likelihood: price and quantity
given the product, amount given the customer, and the product and time themselves. Group means and
variances are leave-one-out, so an outlier cannot skew its own baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.functions.clock import date_of
from tiergate.functions.text import folded
from tiergate.operators.lookup import lookup
from tiergate.sources.publication import open_publication
from tiergate.sources.schemas import SALE_FIELDS
from tiergate.sources.scratch import scratch_folder

# Smooth each group's variance with this many pseudo-observations at this log-scale variance, so
# that small or zero-variance groups do not inflate every deviation.
_PRIOR_ROWS = 3
_PRIOR_VARIANCE = {"price": 0.1, "quantity": 0.5, "amount": 1.5}


def _grouping_keys() -> dict[str, Column]:
    """Return the hashed key for each dimension; the one with unbounded cardinality comes first."""
    return {
        "customer": F.xxhash64(folded("customer_email")),
        "product": F.xxhash64(folded("product_name")),
        "month": F.xxhash64(F.trunc(date_of("transaction_date"), "month")),
        "hour": F.xxhash64(F.hour("transaction_date")),
    }


def _with_log_features(sales_df: DataFrame) -> DataFrame:
    """Add log price, quantity and amount. The price is offset by a cent to avoid log(0)."""
    log_price = F.log(F.col("unit_price").cast("double") + 0.01)
    features_df = sales_df.withColumns(
        {"log_price": log_price, "log_quantity": F.log("quantity")}
    )
    return features_df.withColumn(
        "log_amount", F.col("log_price") + F.col("log_quantity")
    )


def compute_group_profiles(clean_df: DataFrame) -> DataFrame:
    """Compute row counts, sums and sums of squares per dimension and group in a single pass."""
    group_keys = _grouping_keys()
    log_cols = [f"log_{name}" for name in _PRIOR_VARIANCE]
    unpivoted_df = (
        _with_log_features(clean_df)
        .withColumns(group_keys)
        .unpivot(log_cols, list(group_keys), "kind", "key")
    )
    agg_exprs = []
    for name in _PRIOR_VARIANCE:
        value = F.col(f"log_{name}")
        agg_exprs += [
            F.sum(value).alias(f"{name}_sum"),
            F.sum(value * value).alias(f"{name}_squares"),
        ]
    return unpivoted_df.groupBy("kind", "key").agg(
        F.count("*").alias("rows"), *agg_exprs
    )


def compute_anomaly_scores(clean_df: DataFrame) -> DataFrame:
    """Return each clean sale with its ``anomaly_score``, five surprisal terms and main factor."""
    spark = clean_df.sparkSession
    scratch_txn = open_publication(spark, scratch_folder(spark, "profiles")).revise()
    profiles_df = scratch_txn.replace(
        "profiles", compute_group_profiles(clean_df), F.col("kind")
    ).rows
    row_count = F.col("rows")
    mean_log_size = F.sum(row_count * F.log(row_count)) / F.sum(row_count)
    baseline_log_sizes = dict(profiles_df.groupBy("kind").agg(mean_log_size).collect())

    sales_df = clean_df.select(*SALE_FIELDS)
    for dimension, key in _grouping_keys().items():
        stats_df = scratch_txn.read("profiles", [dimension]).drop("kind")
        lookup_df = stats_df.select(
            "key", F.struct(*stats_df.columns[1:]).alias(dimension)
        )
        sales_df = lookup(sales_df.withColumn("key", key), lookup_df, ["key"])

    def rarity_score(dimension: str) -> Column:
        """Return how far the group's log size falls below the row-weighted mean, floored at 0."""
        return F.greatest(
            baseline_log_sizes.get(dimension, 0.0) - F.log(f"{dimension}.rows"),
            F.lit(0.0),
        )

    surprisals = {
        "product": rarity_score("product") / 2,
        "price": _group_surprisal("product", "price"),
        "quantity": _group_surprisal("product", "quantity"),
        "customer": _group_surprisal("customer", "amount") / 2,
        "time": rarity_score("month") + rarity_score("hour") / 2,
    }
    surprisal_cols = {
        f"{name}_surprise": _round_four_decimals(value)
        for name, value in surprisals.items()
    }
    factor_structs = (
        F.struct(F.col(f"{name}_surprise").alias("size"), F.lit(name).alias("name"))
        for name in surprisals
    )
    scored_df = _with_log_features(sales_df).withColumns(surprisal_cols)
    return scored_df.select(
        *SALE_FIELDS,
        _round_four_decimals(sum(map(F.col, surprisal_cols))).alias("anomaly_score"),
        F.greatest(*factor_structs)["name"].alias("main_factor"),
        *surprisal_cols,
    )


def _round_four_decimals(score: Column) -> Column:
    """Round to four places, several times faster than ``F.round``, which converts to a decimal."""
    return F.rint(score * 10_000) / 10_000


def _group_surprisal(dimension: str, measure: str) -> Column:
    """Return the surprisal under a leave-one-out Student's t fit (df=3) to the sale's group."""
    value = F.col(f"log_{measure}")
    peer_count = F.col(f"{dimension}.rows") - 1
    peer_sum = F.col(f"{dimension}.{measure}_sum") - value
    mean = peer_sum / peer_count
    sum_sq_deviations = (
        F.col(f"{dimension}.{measure}_squares") - value * value - peer_sum * mean
    )
    variance = (F.abs(sum_sq_deviations) + _PRIOR_ROWS * _PRIOR_VARIANCE[measure]) / (
        peer_count + _PRIOR_ROWS
    )
    return F.when(
        peer_count > 0, 2 * F.log1p(F.pow(value - mean, 2) / (3 * variance))
    ).otherwise(0.0)
