"""Schema definitions and schema validation for the input tables."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tiergate.errors import SchemaMismatchError

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
AMOUNT = DecimalType(18, 2)
TIME = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The six sale fields, and the staging length limits (in code points) of the two string fields.
SALE_TYPES = {
    "transaction_id": ID,
    "product_name": TEXT,
    "quantity": INTEGER,
    "unit_price": AMOUNT,
    "customer_email": TEXT,
    "transaction_date": TIME,
}
TEXT_LIMITS = {"product_name": 100, "customer_email": 150}

SALE_FIELDS = tuple(SALE_TYPES)
SALE_NON_KEY_FIELDS = SALE_FIELDS[1:]

STAGING_SCHEMA = schema_of(**SALE_TYPES)
FEED_SCHEMA = schema_of(
    message_id=ID, batch_id=ID, source_system=TEXT, received_at=TIME, **SALE_TYPES
)
CORRECTIONS_SCHEMA = schema_of(
    correction_id=ID, corrected_at=TIME, **SALE_TYPES, steward_note=TEXT
)

TABLE_SCHEMAS = {
    "raw_sales": STAGING_SCHEMA,
    "sales_feed": FEED_SCHEMA,
    "sales_corrections": CORRECTIONS_SCHEMA,
    "load_batches": schema_of(
        batch_id=ID,
        source_system=TEXT,
        sent_at=TIME,
        declared_rows=INTEGER,
        declared_amount=AMOUNT,
    ),
    "landing_lines": schema_of(file_name=TEXT, line_no=ID, line_text=TEXT),
    "steward_reviews": schema_of(
        review_id=ID, reviewed_at=TIME, **SALE_TYPES, recovered=INTEGER
    ),
    "customer_accounts": schema_of(
        account_id=ID, customer_email=TEXT, loyalty_card=TEXT, merged_into=ID
    ),
    "product_catalog": schema_of(product_id=ID, product_name=TEXT, category=TEXT),
    "list_prices": schema_of(
        price_id=ID, product_id=ID, valid_from=TIME, list_price=AMOUNT
    ),
    "quality_rules": schema_of(
        rule_id=ID,
        rule_set=TEXT,
        priority=INTEGER,
        field_name=TEXT,
        check_kind=TEXT,
        limit_value=AMOUNT,
        regex_text=TEXT,
        reason=TEXT,
    ),
}


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns case-insensitively. Raise on a missing column or type mismatch.

    The only cast allowed is the lossless widening of 32-bit IDs to 64-bit.
    """
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    errors = []
    for field in schema:
        actual_type = actual_types.get(field.name.lower())
        if actual_type is None:
            errors.append(f"{field.name} is missing")
        elif actual_type != field.dataType and (actual_type, field.dataType) != (
            INTEGER,
            ID,
        ):
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return df.to(schema)


def over_long(name: str) -> Column:
    """Return whether a string column exceeds its staging length limit; null for null input."""
    return F.length(name) > TEXT_LIMITS[name]


def within_text_limits() -> Column:
    """Return whether both string columns of a sale are within their length limits. Nulls pass."""
    return ~F.coalesce(reduce(or_, map(over_long, TEXT_LIMITS)), F.lit(False))
