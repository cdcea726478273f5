"""Validation and repair of sale prices using the list price in effect at the time of sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.functions.text import folded
from tiergate.operators.as_of import with_value_as_of
from tiergate.operators.audit import REASON
from tiergate.operators.lookup import lookup
from tiergate.operators.quantiles import medians
from tiergate.sales import audit_sales
from tiergate.sources.schemas import SALE_FIELDS
from tiergate.sources.scratch import materialize
from tiergate.sources.sizing import ensure_size_known

# Minimum number of list prices for a product's median to be robust to a single outlier.
_MIN_PRICE_ENTRIES = 3


def build_price_history(catalog: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the last-entered ``list_price`` per normalized ``product`` name and ``valid_from``."""
    product_names = catalog.select(
        "product_id", folded("product_name").alias("product")
    )
    enriched = lookup(
        prices.filter(F.isnotnull("list_price")), product_names, ["product_id"], "inner"
    )
    latest_price = F.max_by("list_price", "price_id").alias("list_price")
    return materialize(enriched.groupBy("product", "valid_from").agg(latest_price))


def flag_suspect_prices(
    catalog: DataFrame, prices: DataFrame, clean_sales: DataFrame, factor: int = 5
) -> DataFrame:
    """Add ``is_suspect`` for prices that differ from the product's baseline by over ``factor``.

    The baseline is the median of the product's positive list prices. With fewer than three, it
    falls back to the product's median positive unit price in ``clean_sales``, if available.
    """
    list_counts = (
        prices.filter(F.col("list_price") > 0)
        .groupBy("product_id", "list_price")
        .count()
    )
    list_medians = ensure_size_known(
        medians(list_counts, ["product_id"], "list_price", "usual_listed")
    )
    product = folded("product_name").alias("product")
    sale_counts = ensure_size_known(
        clean_sales.filter(F.col("unit_price") > 0)
        .groupBy(product, "unit_price")
        .count()
    )
    medians_by_name = ensure_size_known(
        medians(sale_counts, ["product"], "unit_price", "usual_paid")
    )
    sale_medians = lookup(
        catalog.select("product_id", product), medians_by_name, ["product"], "inner"
    )

    fallback = F.when(F.col("total_rows") < _MIN_PRICE_ENTRIES, F.col("usual_paid"))
    joined_medians = list_medians.join(
        sale_medians.select("product_id", "usual_paid"), "product_id", "left"
    )
    baselines = joined_medians.select(
        "product_id", F.coalesce(fallback, "usual_listed").alias("usual")
    )
    price = F.col("list_price")
    baseline = F.col("usual")
    is_outlier = (price > 0) & (
        (price > baseline * factor) | (baseline > price * factor)
    )
    enriched = lookup(prices, ensure_size_known(baselines), ["product_id"])
    return enriched.select(
        *prices.columns, F.coalesce(is_outlier, F.lit(False)).alias("is_suspect")
    )


def build_trusted_price_history(
    catalog: DataFrame, prices: DataFrame, clean_sales: DataFrame
) -> DataFrame:
    """Build the price history with suspect prices set to 0, marking their periods as unusable."""
    trusted_price = F.when(F.col("is_suspect"), 0).otherwise(F.col("list_price"))
    flagged_prices = flag_suspect_prices(catalog, prices, clean_sales)
    return build_price_history(
        catalog, flagged_prices.withColumn("list_price", trusted_price)
    )


def with_list_price(sales: DataFrame, price_history: DataFrame) -> DataFrame:
    """Return the sale fields and the ``list_price`` as of the time of sale, or null if none."""
    normalized = sales.select(*SALE_FIELDS, folded("product_name").alias("product"))
    priced = with_value_as_of(
        normalized,
        price_history,
        "product",
        "transaction_date",
        "valid_from",
        "list_price",
    )
    return priced.drop("product")


def check_list_prices(
    clean_sales: DataFrame,
    price_history: DataFrame,
    min_percent: int = 70,
    max_percent: int = 130,
) -> DataFrame:
    """Return clean sales that have no list price or fall outside the allowed percentage of it."""
    scaled_price = F.col("unit_price") * 100
    list_price = F.col("list_price")
    finding = (
        F.when(list_price.isNull(), "no_list_price")
        .when(scaled_price < list_price * min_percent, "too_low")
        .when(scaled_price > list_price * max_percent, "too_high")
    )
    return (
        with_list_price(clean_sales, price_history)
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )


def propose_price_repairs(sales: DataFrame, price_history: DataFrame) -> DataFrame:
    """Propose list prices for null or negative prices; ``new_reason`` is the re-audit result."""
    unit_price = F.col("unit_price")
    priced = with_list_price(
        sales.filter(unit_price.isNull() | (unit_price < 0)), price_history
    )
    repaired = priced.withColumns(
        {"paid": unit_price, "unit_price": F.coalesce("list_price", unit_price)}
    )
    audited = audit_sales(repaired).withColumn("unit_price", F.col("paid"))
    return audited.select(*SALE_FIELDS, "list_price", F.col(REASON).alias("new_reason"))
