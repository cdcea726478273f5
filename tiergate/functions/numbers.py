"""Exact ratios and sums. Percentages use integer arithmetic so that ties round correctly."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, truncated toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def from_cents(cents: Column) -> Column:
    return (cents * F.expr("0.01")).cast(MONEY_TYPE)


def to_cents(amount: Column) -> Column:
    return (amount * 100).cast("long")


def percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` rounded half-up to two decimals; null if ``whole`` is 0."""
    hundredths = F.when(whole > 0, integer_divide(part * 20_000 + whole, whole * 2))
    return (hundredths * F.expr("0.01")).cast("decimal(5,2)")


def display_percent(part: Column, whole: Column) -> Column:
    """Return ``100 * part / whole`` rounded half-even to one decimal; null if ``whole`` is 0."""
    tenths = integer_divide(part * 1000, whole)
    rounds_up = (part * 1000 % whole) * 2 + tenths % 2 > whole
    return (F.when(whole > 0, tenths + rounds_up.cast("int")) * F.expr("0.1")).cast(
        "decimal(4,1)"
    )


def total(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount).cast(MONEY_TOTAL_TYPE), F.lit(0))


def sum_counts(count: Column | str) -> Column:
    """Sum the partial counts in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(count), F.lit(0))


def cast_money_checked(amount: Column) -> Column:
    """Cast a sum to ``MONEY_TYPE``, failing on overflow regardless of ANSI mode."""
    overflow = F.raise_error(
        F.concat(F.lit(f"sum does not fit {MONEY_TYPE}: "), amount.cast("string"))
    )
    return F.when(amount.isNotNull(), F.coalesce(amount.try_cast(MONEY_TYPE), overflow))
