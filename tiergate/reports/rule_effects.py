"""Effectiveness of each validation rule and impact analysis for rule changes."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tiergate.functions.numbers import total, sum_counts
from tiergate.operators.audit import first_violation, with_rule_flags, outcome
from tiergate.operators.rules import Rule
from tiergate.sales import SALES_RULES, absolute_value
from tiergate.sources.schemas import ID, TEXT, schema_of

SALES_FLAGS = ("breaks_completeness", "breaks_quantity", "breaks_price", "breaks_email")

# Maps each rule set name to its rules in priority order. Rule ids must be unique across sets.
RuleSets = Mapping[str, Mapping[int, Rule]]

_COUNT_COLUMNS = ("reached_rows", "rejected_rows", "violating_rows", "sole_rows")
_FUNNEL_STEP_SCHEMA = schema_of(
    rule_set=TEXT, rule_id=ID, rule_name=TEXT, **dict.fromkeys(_COUNT_COLUMNS, ID)
)


def rule_flags(sales: DataFrame, rules: Sequence[Rule] = SALES_RULES) -> DataFrame:
    """Add a flag for each of the four rules, showing all of a sale's violations at once."""
    return with_rule_flags(sales, dict(zip(SALES_FLAGS, rules, strict=True)))


def rule_funnel(df: DataFrame, rules: Sequence[Rule] = SALES_RULES) -> DataFrame:
    """Count the rows that reach each rule, are rejected by it, violate it, and violate only it.

    Each row has a single rejection reason, so earlier rules mask some violations of later ones.
    ``sole_rows`` counts the rows that would pass if the rule were removed.
    """
    steps = _compute_funnels(df, {"": dict(enumerate(rules, 1))})
    return steps.select(
        F.col("rule_id").cast("int").alias("priority"), "rule_name", *_COUNT_COLUMNS
    )


def rule_set_review(df: DataFrame, rule_sets: RuleSets) -> DataFrame:
    """Compute the funnel of every rule set in one scan and assign each rule a ``verdict``.

    A rule is ``never_fires`` if no row violates it, ``shadowed`` if earlier rules reject all its
    violating rows, ``redundant`` if they all violate another rule too, and otherwise ``needed``.
    """
    verdict = (
        F.when(F.col("violating_rows") == 0, "never_fires")
        .when(F.col("rejected_rows") == 0, "shadowed")
        .when(F.col("sole_rows") == 0, "redundant")
        .otherwise("needed")
    )
    return _compute_funnels(df, rule_sets).withColumn("verdict", verdict)


def _compute_funnels(df: DataFrame, rule_sets: RuleSets) -> DataFrame:
    """Count rows per combination of violated rules, then aggregate the counts into funnel steps."""
    flags = {
        f"breaks_{rule_id}": rule
        for rules in rule_sets.values()
        for rule_id, rule in rules.items()
    }
    combination_counts = with_rule_flags(df, flags).groupBy(*flags).count()
    steps = [
        step
        for name, rules in rule_sets.items()
        for step in _build_funnel_steps(name, rules)
    ]
    steps_array = F.array(*steps).cast(ArrayType(_FUNNEL_STEP_SCHEMA))
    return combination_counts.agg(steps_array.alias("steps")).select(F.inline("steps"))


def _build_funnel_steps(rule_set: str, rules: Mapping[int, Rule]) -> Iterator[Column]:
    violation_count = sum(F.col(f"breaks_{rule_id}").cast("int") for rule_id in rules)
    is_reached = F.lit(True)
    for rule_id, rule in rules.items():
        is_violated = F.col(f"breaks_{rule_id}")
        conditions = (
            is_reached,
            is_reached & is_violated,
            is_violated,
            is_violated & (violation_count == 1),
        )
        count_exprs = (
            sum_counts(F.when(condition, F.col("count"))) for condition in conditions
        )
        yield F.struct(
            F.lit(rule_set), F.lit(rule_id), F.lit(rule.reason), *count_exprs
        )
        is_reached = is_reached & ~is_violated


def rule_change_impact(
    sales: DataFrame,
    proposed_rules: Sequence[Rule],
    current_rules: Sequence[Rule] = SALES_RULES,
) -> DataFrame:
    """Return the row count and total value for each (current, proposed) outcome pair."""
    return sales.groupBy(
        outcome(first_violation(sales.schema, current_rules)).alias("current_outcome"),
        outcome(first_violation(sales.schema, proposed_rules)).alias(
            "proposed_outcome"
        ),
    ).agg(F.count("*").alias("row_count"), total(absolute_value()).alias("total_value"))
