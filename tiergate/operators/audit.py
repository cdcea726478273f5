"""Apply ordered data quality rules. Rules run as a projection, with no shuffle or Python UDF."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiergate.functions.clock import timestamp_literal
from tiergate.operators.rules import Rule

REASON = "rejection_reason"
PROCESSED_AT = "processed_at"
CLEAN_OUTCOME = "Clean"


@dataclass(frozen=True)
class TableCheck:
    """A data quality check that depends on other rows or tables.

    ``reject`` takes the audited rows and the target clean table, if it already exists.
    It sets ``reason`` on the clean rows that fail the check.
    """

    reason: str
    reject: Callable[[DataFrame, DataFrame | None], DataFrame]
    demand: str


@dataclass(frozen=True)
class Audit:
    """The validations that determine a row's tier: rules, then table checks, applied in order."""

    rules: Sequence[Rule]
    checks: Sequence[TableCheck] = ()

    def judge(
        self, df: DataFrame, existing_clean_df: DataFrame | None = None
    ) -> DataFrame:
        audited_df = classify(df, self.rules)
        for check in self.checks:
            audited_df = check.reject(audited_df, existing_clean_df)
        return audited_df

    def reasons(self) -> list[str]:
        return [step.reason for step in (*self.rules, *self.checks)]

    def demands(self) -> list[str]:
        return [step.demand for step in (*self.rules, *self.checks)]


def first_violation(
    schema: StructType, rules: Sequence[Rule], labels: Sequence[object] | None = None
) -> Column:
    """Return the reason (or custom label) of the first rule a row violates, or null if all pass.

    Evaluation short-circuits on the first violation, so put expensive rules last.
    """
    labels = [rule.reason for rule in rules] if labels is None else labels
    case_expr = None
    for rule, label in zip(rules, labels, strict=True):
        failed = rule.condition(schema)
        case_expr = (
            F.when(failed, label)
            if case_expr is None
            else case_expr.when(failed, label)
        )
    return F.lit(None).cast("string") if case_expr is None else case_expr


def classify(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the rejection reason (null for clean rows), preserving all rows and values."""
    return df.withColumn(REASON, first_violation(df.schema, rules))


def with_rule_flags(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Add a non-null violation flag per rule, evaluating each rule independently."""
    return df.withColumns(
        {name: rule.broken(df.schema) for name, rule in rules.items()}
    )


def with_processed_at(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add the run timestamp (default: now) as a literal, so it is stable across retries."""
    return df.withColumn(PROCESSED_AT, timestamp_literal(run_time or datetime.now()))


def is_clean() -> Column:
    return F.isnull(REASON)


def is_rejected() -> Column:
    return F.isnotnull(REASON)


def outcome(reason: Column | str = REASON) -> Column:
    """Return the rejection reason, or ``Clean`` if there is none."""
    return F.coalesce(reason, F.lit(CLEAN_OUTCOME))


def clean_rows(audited_df: DataFrame) -> DataFrame:
    return audited_df.filter(is_clean()).drop(REASON)


def quarantined_rows(audited_df: DataFrame) -> DataFrame:
    return audited_df.filter(is_rejected())
