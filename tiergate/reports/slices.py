"""Multidimensional breakdowns of the sales feed's audit outcomes."""

from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.feed import deduplicate_messages
from tiergate.functions.clock import date_of
from tiergate.functions.numbers import total
from tiergate.functions.text import folded
from tiergate.operators.audit import is_rejected, outcome
from tiergate.operators.lookup import lookup
from tiergate.sales import absolute_value
from tiergate.sources.scratch import materialize_with_metrics

UNKNOWN_CATEGORY = "unknown"
SLICE_ATTRIBUTES = ("source_system", "received_hour", "received_weekday", "product")


def quality_cube(audited_feed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a cube of message counts and value by source, product category and outcome.

    A null dimension marks a subtotal. Duplicate product names in the catalog resolve to the
    category of the lowest product id.
    """
    categories = catalog.groupBy(folded("product_name").alias("product")).agg(
        F.min_by("category", "product_id").alias("category")
    )
    normalized_feed = audited_feed.withColumn("product", folded("product_name"))
    messages = deduplicate_messages(
        lookup(normalized_feed, categories, ["product"]),
        "source_system",
        F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category"),
        outcome().alias("outcome"),
        "quantity",
        "unit_price",
    )
    # Pre-aggregate so the cube does not expand every message into eight grouping sets.
    dimensions = ("source_system", "category", "outcome")
    return (
        messages.groupBy(*dimensions)
        .agg(F.count("*").alias("messages"), F.sum(absolute_value()).alias("value"))
        .cube(*dimensions)
        .agg(
            F.sum("messages").alias("message_count"),
            total("value").alias("total_value"),
        )
    )


def error_slices(
    audited_feed: DataFrame,
    min_messages: int = 20,
    min_support: Fraction = Fraction(1, 1000),
    min_lift: Fraction = Fraction(3, 2),
) -> DataFrame:
    """Find slices with high rejection rates by source, hour, weekday, product or any pair of these.

    A slice's ``lift`` is its rejection rate divided by the overall rate. Attributes that are not
    part of a slice are null.
    """
    messages = deduplicate_messages(
        audited_feed,
        "source_system",
        F.hour("received_at").alias("received_hour"),
        F.dayofweek(date_of("received_at")).alias("received_weekday"),
        F.nullif(folded("product_name"), F.lit("")).alias("product"),
        is_rejected().alias("is_rejected"),
    )
    base_counts, (total_messages, total_rejected) = materialize_with_metrics(
        messages.groupBy(*SLICE_ATTRIBUTES).agg(
            F.count("*").alias("messages"), F.count_if("is_rejected").alias("rejected")
        ),
        F.sum("messages"),
        F.sum("rejected"),
    )

    grouping_sets = [
        list(cols) for size in (1, 2) for cols in combinations(SLICE_ATTRIBUTES, size)
    ]
    has_values = reduce(
        and_, ((F.grouping(a) == 1) | F.isnotnull(a) for a in SLICE_ATTRIBUTES)
    )
    slices = base_counts.groupingSets(grouping_sets, *SLICE_ATTRIBUTES).agg(
        F.sum("messages").alias("message_count"),
        F.sum("rejected").alias("rejected_count"),
        has_values.alias("has_values"),
    )

    slice_size = F.col("message_count")
    observed = F.col("rejected_count").cast("decimal(19,0)") * F.lit(
        total_messages or 0
    )
    expected = slice_size.cast("decimal(19,0)") * F.lit(total_rejected or 0)
    return slices.filter(
        F.col("has_values")
        & (F.col("rejected_count") > 0)
        & (slice_size >= min_messages)
        & (
            slice_size * min_support.denominator
            >= (total_messages or 0) * min_support.numerator
        )
        & (observed * min_lift.denominator >= expected * min_lift.numerator)
    ).select(
        *SLICE_ATTRIBUTES,
        "message_count",
        "rejected_count",
        F.try_divide(observed.cast("double"), expected.cast("double")).alias("lift"),
    )
