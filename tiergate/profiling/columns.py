"""Column-level data profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tiergate.functions.numbers import MONEY_TOTAL_TYPE, sum_counts
from tiergate.functions.text import regex_full_match, shape
from tiergate.sales import EMAIL_PATTERN
from tiergate.sources.schemas import TEXT_LIMITS


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each column of a flat table: null, empty and distinct counts, skew and range.

    String columns report their min and max length. All metrics are exact and come from one scan,
    which counts the values of every column in a single partial aggregate.
    """
    column_names = df.columns
    value_counts = df.groupingSets(
        [[name] for name in column_names], *column_names
    ).agg(
        F.count("*").alias("_rows"), F.grouping(column_names[0]).alias("_first_is_open")
    )
    total_rows = sum_counts(F.when(F.col("_first_is_open") == 0, F.col("_rows")))
    profiles = F.array(*(_profile_field(field, total_rows) for field in df.schema))
    return value_counts.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def _profile_field(field: StructField, total_rows: Column) -> Column:
    """Aggregate a field's metrics from the value counts, where it is null outside its grouping set."""
    value = F.col(field.name)
    is_string = isinstance(field.dataType, StringType)
    non_null_count = F.when(value.isNotNull(), F.col("_rows"))
    empty_count = (
        sum_counts(F.when(value == "", F.col("_rows"))) if is_string else F.lit(0)
    )

    numeric_range = time_range = (F.lit(None), F.lit(None))
    if is_string:
        numeric_range = F.min(F.length(value)), F.max(F.length(value))
    elif isinstance(field.dataType, NumericType):
        numeric_range = F.min(value), F.max(value)
    elif isinstance(field.dataType, (TimestampNTZType, DateType)):
        time_range = F.min(value), F.max(value)
    return F.struct(
        F.lit(field.name).alias("field_name"),
        total_rows.alias("row_count"),
        (total_rows - sum_counts(non_null_count)).alias("null_count"),
        empty_count.cast("long").alias("empty_count"),
        F.count(value).alias("distinct_count"),
        F.coalesce(F.max(non_null_count), F.lit(0)).alias("top_count"),
        numeric_range[0].try_cast(MONEY_TOTAL_TYPE).alias("min_number"),
        numeric_range[1].try_cast(MONEY_TOTAL_TYPE).alias("max_number"),
        time_range[0].cast("timestamp_ntz").alias("min_time"),
        time_range[1].cast("timestamp_ntz").alias("max_time"),
    )


def email_shape_profile(sales: DataFrame, pattern: str = EMAIL_PATTERN) -> DataFrame:
    """Group emails by shape to show common typos and which formats the rule accepts.

    Emails are aggregated first, so the shape is computed only once per distinct address.
    """
    email_counts = (
        sales.filter(F.isnotnull("customer_email")).groupBy("customer_email").count()
    )
    shape_counts = email_counts.groupBy(shape("customer_email").alias("shape")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("address_count"),
        F.min("customer_email").alias("example_email"),
    )
    is_well_formed = regex_full_match("shape", pattern).alias("well_formed")
    return shape_counts.select(
        "shape", is_well_formed, "row_count", "address_count", "example_email"
    )


def find_length_violations(feed: DataFrame) -> DataFrame:
    """Return the message id, length and limit of each string too long for staging to accept."""
    length_checks = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.length(name).alias("value_length"),
            F.lit(limit).alias("length_limit"),
        )
        for name, limit in TEXT_LIMITS.items()
    )
    field_lengths = feed.select(
        "message_id", "source_system", F.inline(F.array(*length_checks))
    )
    return field_lengths.filter(
        F.col("value_length") > F.col("length_limit")
    ).distinct()
