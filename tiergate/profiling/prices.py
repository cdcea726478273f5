"""Price outlier detection using only sales data, pre-aggregated to counts per product and price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.functions.numbers import MONEY_TYPE, from_cents, to_cents
from tiergate.functions.text import folded
from tiergate.operators.clipping import sigma_clip
from tiergate.operators.lookup import lookup
from tiergate.operators.quantiles import medians
from tiergate.sources.schemas import SALE_FIELDS
from tiergate.sources.scratch import materialize
from tiergate.sources.sizing import ensure_size_known


def _price_counts(clean_sales: DataFrame) -> DataFrame:
    return materialize(
        clean_sales.groupBy(
            folded("product_name").alias("product"), "unit_price"
        ).count()
    )


def typical_prices(clean_sales: DataFrame, min_rows: int) -> DataFrame:
    """Return the exact median price and median absolute deviation (MAD) per ``product``.

    Products with fewer than ``min_rows`` sales are excluded.
    """
    price_counts = _price_counts(clean_sales)
    median_prices = medians(price_counts, ["product"], "unit_price", "median_price")
    median_prices = ensure_size_known(
        median_prices.filter(F.col("total_rows") >= min_rows).drop("total_rows")
    )
    abs_deviation = F.abs(F.col("unit_price") - F.col("median_price")).cast(MONEY_TYPE)
    deviations = lookup(price_counts, median_prices, ["product"], "inner").withColumn(
        "deviation", abs_deviation
    )
    price_stats = medians(
        deviations, ["product", "median_price"], "deviation", "median_deviation"
    )
    return price_stats.drop("total_rows")


def price_outliers(
    clean_sales: DataFrame, mad_threshold: int = 6, min_rows: int = 20
) -> DataFrame:
    """Return clean sales priced more than ``mad_threshold`` MADs from their product's median.

    Products with a MAD of 0 are skipped because they provide no scale for comparison.
    """
    price_stats = ensure_size_known(
        typical_prices(clean_sales, min_rows).filter(F.col("median_deviation") > 0)
    )
    keyed_sales = clean_sales.withColumn("product", folded("product_name"))
    sales_with_stats = lookup(keyed_sales, price_stats, ["product"], "inner")
    abs_deviation = F.abs(F.col("unit_price") - F.col("median_price"))
    outliers = sales_with_stats.filter(
        abs_deviation > F.col("median_deviation") * mad_threshold
    )
    return outliers.select(*SALE_FIELDS, "median_price", "median_deviation")


def clipped_price_bounds(
    clean_sales: DataFrame, sigma_threshold: int = 3, min_rows: int = 20
) -> DataFrame:
    """Return each product's price range after removing outliers by iterative sigma clipping."""
    price_cents = to_cents(F.col("unit_price")).alias("value")
    price_counts = _price_counts(clean_sales).select("product", price_cents, "count")
    bounds = sigma_clip(price_counts, "product", sigma_threshold)
    return bounds.filter(
        F.col("kept_rows") + F.col("discarded_rows") >= min_rows
    ).select(
        "product",
        F.col("passes").cast("int").alias("rounds"),
        "kept_rows",
        "discarded_rows",
        from_cents(F.col("low")).alias("low_price"),
        from_cents(F.col("high")).alias("high_price"),
    )
