"""Data quality rules. Each rule pairs a rejection reason with a row-level violation condition."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from tiergate.functions.text import regex_full_match

Number = int | float | Decimal


@dataclass(frozen=True)
class Rule:
    """A row-level rule. ``condition`` builds the violation predicate from the audited schema.

    ``demand`` describes the requirement and distinguishes rules that share a rejection reason.
    """

    reason: str
    condition: Callable[[StructType], Column]
    demand: str = "a custom condition"

    def broken(self, schema: StructType) -> Column:
        """Return a non-null violation flag. A null condition does not reject the row."""
        return F.coalesce(self.condition(schema), F.lit(False))


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def complete(
    reason: str,
    columns: Sequence[str] | None = None,
    not_empty: Sequence[str] = (),
    not_blank: Sequence[str] = (),
) -> Rule:
    """Require ``columns`` (default: all columns) to contain no null or NaN values.

    Columns in ``not_empty`` must not be ``''``. Those in ``not_blank`` also must not be all spaces.
    """

    def condition(schema: StructType) -> Column:
        names = schema.names if columns is None else columns
        float_cols = [
            n for n in names if isinstance(schema[n].dataType, (FloatType, DoubleType))
        ]
        violations = [F.isnull(_column(name)) for name in names]
        violations += [F.isnan(_column(name)) for name in float_cols]
        violations += [_column(name) == "" for name in not_empty]
        violations += [F.rtrim(_column(name)) == "" for name in not_blank]
        return reduce(or_, violations)

    checks = {"null": columns or ["any column"], "empty": not_empty, "blank": not_blank}
    descriptions = (
        f"not {check}: {', '.join(names)}" for check, names in checks.items() if names
    )
    return Rule(reason, condition, "; ".join(descriptions))


def above(reason: str, column: str, bound: Number) -> Rule:
    return Rule(reason, lambda _: _column(column) <= bound, f"{column} above {bound}")


def at_least(reason: str, column: str, bound: Number) -> Rule:
    return Rule(reason, lambda _: _column(column) < bound, f"{column} at least {bound}")


def at_most(reason: str, column: str, bound: Number) -> Rule:
    return Rule(reason, lambda _: _column(column) > bound, f"{column} at most {bound}")


def min_length(reason: str, column: str, bound: Number) -> Rule:
    """Require at least ``bound`` code points, including whitespace."""
    description = f"{column} of at least {bound} characters"
    return Rule(reason, lambda _: F.length(_column(column)) < bound, description)


def max_length(reason: str, column: str, bound: Number) -> Rule:
    """Allow at most ``bound`` code points, including whitespace."""
    description = f"{column} of at most {bound} characters"
    return Rule(reason, lambda _: F.length(_column(column)) > bound, description)


def matches(reason: str, column: str, pattern: str, null_passes: bool = False) -> Rule:
    """Require the entire string to match a Java regular expression."""
    return Rule(
        reason,
        lambda _: ~F.coalesce(
            regex_full_match(_column(column), pattern), F.lit(null_passes)
        ),
        f"{column} {'is null or ' * null_passes}matches {pattern}",
    )


def satisfies(reason: str, expression: str) -> Rule:
    """Require a Spark SQL predicate to hold. As in a check constraint, a null result passes."""
    return Rule(reason, lambda _: ~F.expr(expression), expression)
