"""Inject faults into a known fraction of sales, with one fault type per quality gate rule."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiergate.functions.draws import KeyedRandom
from tiergate.operators.audit import REASON
from tiergate.sales import audit_sales
from tiergate.sources.schemas import SALE_FIELDS


@dataclass(frozen=True)
class Fault:
    """A single-column fault. ``value`` builds the invalid value from the sale's keyed RNG."""

    name: str
    column: str
    value: Callable[[KeyedRandom], Column]


# The fraction of sales to corrupt, and the four equally likely fault types.
FAULT_RATE = 0.15
SALES_FAULTS = (
    Fault("negative_qty", "quantity", lambda rng: rng.integer("bad quantity", -10, -1)),
    Fault(
        "negative_price", "unit_price", lambda rng: rng.amount("bad price", -500, -1)
    ),
    Fault(
        "bad_email",
        "customer_email",
        lambda rng: F.format_string("client_%d_NO_DOMAIN.com", rng.key),
    ),
    Fault("null_product", "product_name", lambda rng: F.lit(None)),
)


def apply_faults(
    df: DataFrame,
    seed: int,
    rate: float = FAULT_RATE,
    faults: Sequence[Fault] = SALES_FAULTS,
    key_column: str = "transaction_id",
) -> DataFrame:
    """Assign each key one fault with probability ``rate``.

    The fault is applied to every row with that key, and its name is recorded in ``fault``.
    """
    rng = KeyedRandom(seed, F.col(key_column))
    selected_fault = rng.choice("fault", [fault.name for fault in faults])
    updates: dict[str, Column] = {}
    for fault in faults:
        bad_value = fault.value(rng).cast(df.schema[fault.column].dataType)
        fallback = updates.get(fault.column, F.col(fault.column))
        updates[fault.column] = F.when(
            F.col("fault") == fault.name, bad_value
        ).otherwise(fallback)
    labeled_df = df.withColumn(
        "fault", F.when(rng.fraction("is damaged") < rate, selected_fault)
    )
    return labeled_df.withColumns(updates)


def inject_and_audit_faults(
    valid_df: DataFrame, seed: int, rate: float = FAULT_RATE
) -> DataFrame:
    """Inject faults into valid sales and audit them again.

    Return the original values, fault name, new values and rejection reason for each sale.
    """
    fault_columns = {fault.column for fault in SALES_FAULTS}
    with_original_df = valid_df.withColumn("original", F.struct(*SALE_FIELDS))
    return audit_sales(apply_faults(with_original_df, seed, rate)).select(
        "original.*",
        "fault",
        *(
            F.col(name).alias(f"new_{name}")
            for name in SALE_FIELDS
            if name in fault_columns
        ),
        REASON,
    )
