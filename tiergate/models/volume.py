"""Daily sales volume forecasting, to detect missing or duplicate loads."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.functions.clock import date_of


def volume_forecast(
    sales_df: DataFrame,
    start_date: date,
    forecast_from: date,
    end_date: date,
    tolerance: float = 0.5,
) -> DataFrame:
    """Return actual and expected row counts for each date from ``forecast_from`` to ``end_date``.

    The forecast is a linear trend times a weekday factor, fitted on the dates from ``start_date``
    up to the forecast period. Sales are aggregated first, so the windows see only one row per date.
    """
    is_training = F.col("sale_date") < forecast_from
    daily_df = _daily_counts(sales_df, start_date, end_date)
    forecast_df = _with_forecast(
        _with_weekday_baseline(daily_df, is_training, tolerance)
    )
    actual = F.col("actual_rows")
    expected = F.col("expected_rows")
    is_alert = (actual < expected * (1 - tolerance)) | (
        actual > expected * (1 + tolerance)
    )
    return forecast_df.filter(~is_training).select(
        "sale_date", actual, expected, is_alert.alias("is_alert")
    )


def _daily_counts(sales_df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Count sales for every date in the range, including dates with no sales."""
    dates = F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
    date_spine_df = sales_df.sparkSession.range(1).select(
        dates.alias("sale_date"), F.lit(0).alias("rows")
    )
    return (
        sales_df.select(
            date_of("transaction_date").alias("sale_date"), F.lit(1).alias("rows")
        )
        .filter(F.col("sale_date").between(start_date, end_date))
        .unionByName(date_spine_df)
        .groupBy("sale_date")
        .agg(F.sum("rows").alias("actual_rows"))
        .withColumn("weekday", F.dayofweek("sale_date"))
        .withColumn("day", F.datediff("sale_date", F.lit(start_date)))
    )


def _with_weekday_baseline(
    daily_df: DataFrame, is_training: Column, tolerance: float
) -> DataFrame:
    """Add ``level``, the weekday's median training count, and ``usual``, the inlier counts.

    Excluding outliers keeps past outages and duplicate loads from skewing the fit.
    """
    train_count = F.when(is_training, F.col("actual_rows"))
    level = F.col("level")
    poisson_margin = 3 * F.sqrt(level + 1)
    is_inlier = F.abs(train_count - level) <= level * tolerance + poisson_margin
    median = F.percentile(train_count, 0.5).over(Window.partitionBy("weekday"))
    return daily_df.withColumn("level", median).withColumn(
        "usual", F.when(is_inlier, train_count)
    )


def _with_forecast(daily_df: DataFrame) -> DataFrame:
    """Fit a linear trend to all inlier days, then scale it to each weekday's inlier total."""
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy("weekday")
    deseasonalized = F.try_divide("usual", "level")
    intercept = F.regr_intercept(deseasonalized, "day").over(global_window)
    slope = F.regr_slope(deseasonalized, "day").over(global_window)
    trend = F.greatest(
        F.coalesce(intercept + slope * F.col("day"), F.lit(1.0)), F.lit(0.0)
    )

    inlier_trend = F.when(F.isnotnull("usual"), F.col("trend"))
    weekday_factor = F.try_divide(
        F.sum("usual").over(weekday_window), F.sum(inlier_trend).over(weekday_window)
    )
    expected = F.round(F.coalesce(F.col("trend") * weekday_factor, F.lit(0.0)), 6)
    return daily_df.withColumn("trend", trend).withColumn("expected_rows", expected)
