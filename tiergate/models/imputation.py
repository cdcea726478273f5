"""Imputation of missing product names.

Features (the ``cue`` column) include a sale's exact price, price range and customer. For each
feature value, the model stores the product with the most recency-weighted votes and its vote share
as a confidence. A sale is assigned the product of its highest-confidence feature. The model is a
table built with two aggregations and applied with joins, so it scales to any number of products.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tiergate.functions.clock import date_of, timestamp_literal
from tiergate.functions.text import folded
from tiergate.operators.audit import is_clean
from tiergate.operators.lookup import lookup
from tiergate.sources.publication import Snapshot, open_publication
from tiergate.sources.schemas import SALE_FIELDS
from tiergate.sources.sizing import ensure_size_known

log = logging.getLogger(__name__)

PRODUCT_VOTES = "product_votes"
PROPOSALS = "product_proposals"
HELD_OUT = "held_out_guesses"

# Prices change, so a sale's vote weight decays exponentially with age, from 64 down to 1.
_INITIAL_VOTE_WEIGHT = 64
_HALF_LIFE_DAYS = 45

# Added to each feature value's vote total, so that rare or stale values get low confidence.
_SMOOTHING_WEIGHT = 32

# A constant feature shared by all sales, which provides a fallback when no other feature matches.
_BASELINE_FEATURE = "any_sale"


def _hashed_features() -> dict[str, Column]:
    """Return a hash expression for each feature, keyed by feature name."""
    price = F.abs("unit_price")
    customer = folded("customer_email")
    month = F.trunc(date_of("transaction_date"), "month")
    return {
        "price_in_month": F.xxhash64(price, month),
        "price": F.xxhash64(price),
        "price_range": F.xxhash64(F.floor(F.log1p(price) * 25)),
        "customer_price_range": F.xxhash64(customer, F.floor(F.log1p(price) * 4)),
        "quantity": F.xxhash64("quantity"),
    }


def product_votes(train_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return the top-voted ``product`` and its ``confidence`` for each ``cue`` and ``value``."""
    age_days = F.datediff(F.lit(as_of.date()), date_of("transaction_date"))
    weight = F.greatest(
        F.lit(1), F.floor(_INITIAL_VOTE_WEIGHT * F.pow(0.5, age_days / _HALF_LIFE_DAYS))
    )
    feature_cols = (
        expr.alias(name)
        for name, expr in (_hashed_features() | {_BASELINE_FEATURE: F.lit(0)}).items()
    )
    return (
        train_df.select(
            folded("product_name").alias("product"), weight.alias("vote"), *feature_cols
        )
        .unpivot(["product", "vote"], None, "cue", "value")
        .groupBy("cue", "value", "product")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("cue", "value")
        .agg(
            F.max_by("product", F.struct("votes", "product")).alias("product"),
            (F.max("votes") / (F.sum("votes") + _SMOOTHING_WEIGHT)).alias("confidence"),
        )
    )


def with_predicted_product(sales_df: DataFrame, model: Snapshot) -> DataFrame:
    """Add ``predicted_product`` without using the sale's own ``product_name``."""
    features = _hashed_features()
    joined_df = features_df = sales_df.withColumns(
        {f"_{name}": expr for name, expr in features.items()}
    )
    for name in features:
        votes_df = model.read(PRODUCT_VOTES, [name]).select(
            F.col("value").alias(f"_{name}"),
            F.struct("confidence", "product").alias(f"_by_{name}"),
        )
        joined_df = lookup(joined_df, votes_df, [f"_{name}"], probe=features_df)
    baseline_df = model.read(PRODUCT_VOTES, [_BASELINE_FEATURE]).select(
        F.struct("confidence", "product")
    )
    best_candidate = F.greatest(
        baseline_df.scalar(), *(f"_by_{name}" for name in features)
    )
    return joined_df.select(
        *sales_df.columns, best_candidate["product"].alias("predicted_product")
    )


def propose_products(
    audited_df: DataFrame, held_out_from: datetime, destination: str
) -> Snapshot:
    """Train on clean sales before the cutoff and publish a proposal for each missing product name.

    Held-out clean sales are also predicted, to measure accuracy. The tier tables are not modified.
    """
    txn = open_publication(audited_df.sparkSession, destination).revise()
    is_held_out = F.col("transaction_date") >= timestamp_literal(held_out_from)
    votes_df = product_votes(
        audited_df.filter(~is_held_out & is_clean()), held_out_from
    )
    txn.replace(PRODUCT_VOTES, votes_df, F.col("cue"))

    is_name_missing = F.isnull("product_name") | (F.col("product_name") == "")
    inference_df = ensure_size_known(
        audited_df.filter(is_name_missing | (is_held_out & is_clean())).select(
            *SALE_FIELDS
        )
    )
    observation = Observation()
    predictions_df = with_predicted_product(inference_df, txn).observe(
        observation,
        F.count_if(~is_name_missing).alias("test_rows"),
        F.avg(
            F.when(
                ~is_name_missing, folded("product_name") == F.col("predicted_product")
            ).cast("int")
        ).alias("accuracy"),
    )
    columns_by_table = dict.fromkeys((PROPOSALS, HELD_OUT), predictions_df.columns)
    for table in columns_by_table:
        txn.drop(table)
    txn.route(
        predictions_df,
        F.when(is_name_missing, PROPOSALS).otherwise(HELD_OUT),
        columns_by_table,
    )
    txn.notes["quality"] = observation.get
    log.info("product guesses on later sales: %s", observation.get)
    return txn.commit()
