"""Data quality rule suggestions, mined from constraints that nearly all clean sales satisfy.

Bounds, lengths and patterns are learned from sales before a cutoff and evaluated on all clean
sales, so a data steward can see how many rows a rule would reject and whether that rate holds on
held-out data. Suggestions use the rule table's format and can be appended to it unchanged. Date
bounds and functional dependencies do not fit that format, and use ``limit_date`` and
``depends_on`` instead. A field's type determines its candidate checks.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import date, datetime
from decimal import ROUND_CEILING, ROUND_FLOOR, Context, Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.functions.clock import date_of, timestamp_literal
from tiergate.functions.numbers import MONEY_TYPE
from tiergate.functions.text import folded
from tiergate.operators.agreement import CONSTANT, count_pairwise_agreements
from tiergate.operators.rules import Rule, satisfies
from tiergate.plans.configured import rule_of
from tiergate.session import run_concurrently
from tiergate.sources.schemas import (
    AMOUNT,
    INTEGER,
    SALE_FIELDS,
    SALE_TYPES,
    TEXT,
    TIME,
)
from tiergate.sources.scratch import materialize_with_metrics

# IDs are excluded: they are integers too, but have no meaningful range.
NUMERIC_FIELDS = tuple(
    name for name, field_type in SALE_TYPES.items() if field_type in (INTEGER, AMOUNT)
)
TEXT_FIELDS = tuple(
    name for name, field_type in SALE_TYPES.items() if field_type == TEXT
)
TIME_FIELDS = tuple(
    name for name, field_type in SALE_TYPES.items() if field_type == TIME
)

# Fields whose cardinality grows with the number of sales, highest cardinality first.
_HIGH_CARDINALITY_FIELDS = ("transaction_id", "customer_email", "product_name")

_LETTER_OR_NUMBER = r"\p{L}\p{N}"
_RANK_ACCURACY = 10_000


@dataclass(frozen=True)
class RuleSuggestion:
    """A suggested row for the rule table."""

    field_name: str
    check_kind: str
    limit_value: Decimal | None
    regex_text: str | None
    reason: str
    limit_date: date | None = None

    def rule(self) -> Rule:
        if self.limit_date is None:
            return rule_of(self)
        operator = {"not_before": ">=", "not_after": "<="}[self.check_kind]
        return satisfies(
            self.reason, f"date({self.field_name}) {operator} DATE '{self.limit_date}'"
        )


def suggest_rules(
    clean_df: DataFrame,
    rules_df: DataFrame,
    held_out_from: datetime,
    outlier_fraction: float = 0.005,
    max_violation_rate: float = 0.25,
) -> DataFrame:
    """Return one row per suggested rule, with the number of clean sales it would reject.

    Values and characters are outliers if they occur in under ``outlier_fraction`` of the training
    rows. A dependency is suggested if at most ``max_violation_rate`` of the sales that could
    violate it do. Its ``explained_share`` is the fraction of the field's variation it explains, and
    is near 0 for an almost constant field. ``existing_rule_ids`` lists existing rules with the same
    field and check kind.
    """
    is_held_out = F.col("transaction_date") >= timestamp_literal(held_out_from)
    train_df = clean_df.filter(~is_held_out)
    generators = (
        _suggest_bounds(train_df, outlier_fraction),
        _suggest_patterns(train_df, outlier_fraction),
        _suggest_date_bounds(clean_df, outlier_fraction),
    )
    batches = run_concurrently(clean_df.sparkSession, list, generators)
    suggestions_df = _find_functional_dependencies(clean_df, max_violation_rate)
    if suggestions := [suggestion for batch in batches for suggestion in batch]:
        evaluated_df = _evaluate_suggestions(clean_df, suggestions, is_held_out)
        suggestions_df = evaluated_df.unionByName(
            suggestions_df, allowMissingColumns=True
        )

    existing_df = rules_df.groupBy("field_name", "check_kind").agg(
        F.concat_ws(
            ",", F.sort_array(F.collect_list("rule_id")).cast("array<string>")
        ).alias("ids")
    )
    return suggestions_df.join(
        existing_df, ["field_name", "check_kind"], "left"
    ).select(
        *suggestions_df.columns, F.coalesce("ids", F.lit("")).alias("existing_rule_ids")
    )


def _suggest_bounds(
    train_df: DataFrame, outlier_fraction: float
) -> Iterator[RuleSuggestion]:
    """Yield value and length bounds at tail quantiles, widened to two significant digits."""
    measures = {name: F.col(name) for name in NUMERIC_FIELDS}
    measures |= {name: F.length(name) for name in TEXT_FIELDS}
    quantile_exprs = (
        F.percentile_approx(v, [outlier_fraction, 1 - outlier_fraction], _RANK_ACCURACY)
        for v in measures.values()
    )
    for name, quantiles in zip(
        measures, train_df.agg(*quantile_exprs).first(), strict=True
    ):
        if quantiles is None:
            continue
        low = Context(prec=2, rounding=ROUND_FLOOR).create_decimal(quantiles[0])
        high = Context(prec=2, rounding=ROUND_CEILING).create_decimal(quantiles[1])
        if name in NUMERIC_FIELDS:
            yield RuleSuggestion(name, "at_least", low, None, f"Unusually Low {name}")
            yield RuleSuggestion(name, "at_most", high, None, f"Unusually High {name}")
        else:
            yield RuleSuggestion(
                name, "min_length", low, None, f"Unusually Short {name}"
            )
            yield RuleSuggestion(
                name, "max_length", high, None, f"Unusually Long {name}"
            )


def _suggest_date_bounds(
    clean_df: DataFrame, outlier_fraction: float
) -> Iterator[RuleSuggestion]:
    """Yield bounds at the tail quantiles of each date field, widened to whole months.

    These are learned from all clean sales, because the training set ends at an arbitrary cutoff.
    """
    for name in TIME_FIELDS:
        quantiles = F.percentile_approx(
            date_of(name), [outlier_fraction, 1 - outlier_fraction], _RANK_ACCURACY
        )
        min_date, max_date = clean_df.agg(
            F.trunc(quantiles[0], "month"), F.last_day(quantiles[1])
        ).first()
        if min_date is not None:
            yield RuleSuggestion(
                name, "not_before", None, None, f"Unusually Early {name}", min_date
            )
            yield RuleSuggestion(
                name, "not_after", None, None, f"Unusually Late {name}", max_date
            )


def _suggest_patterns(
    train_df: DataFrame, outlier_fraction: float
) -> Iterator[RuleSuggestion]:
    """Yield a regex per text field that allows the symbols common at its start, middle and end.

    At each position, the rarest non-alphanumeric symbols are excluded as long as their cumulative
    frequency stays within ``outlier_fraction``.
    """
    text_col = F.col("text")
    position_col = F.col("place")
    interior = F.substring(text_col, 2, F.length(text_col) - 2)
    segments = F.array(
        F.left(text_col, F.lit(1)), interior, F.right(text_col, F.lit(1))
    )
    symbols = F.regexp_replace("piece", f"[{_LETTER_OR_NUMBER}]+", "")
    distinct_symbols = F.array_union(
        F.regexp_extract_all("marks", F.lit("(?s)."), 0), F.lit([""])
    )
    # The empty string counts every row. At most one row per code point and position is collected.
    counts = (
        train_df.unpivot([], list(TEXT_FIELDS), "field", "text")
        .select("field", F.posexplode(segments).alias("place", "piece"))
        .groupBy("field", position_col, symbols.alias("marks"))
        .count()
        .select(
            "field", position_col, "count", F.explode(distinct_symbols).alias("mark")
        )
        .groupBy("field", position_col, "mark")
        .sum("count")
        .collect()
    )
    symbol_counts: dict[tuple[str, int], dict[str, int]] = defaultdict(dict)
    for field, position, symbol, count in counts:
        symbol_counts[field, position][symbol] = count
    for name in sorted({field for field, _ in symbol_counts}):
        start, middle, end = (
            _build_allowed_char_class(symbol_counts[name, position], outlier_fraction)
            for position in range(3)
        )
        pattern = f"{start}(?:{middle}*{end})?"
        yield RuleSuggestion(
            name, "matches", None, pattern, f"Unusual Characters In {name}"
        )


def _build_allowed_char_class(
    symbol_counts: dict[str, int], outlier_fraction: float
) -> str:
    rarest_first = sorted(
        symbol_counts, key=lambda symbol: (symbol_counts[symbol], symbol)
    )
    cumulative_counts = accumulate(symbol_counts[symbol] for symbol in rarest_first)
    max_rejections = outlier_fraction * symbol_counts[""]
    allowed = (
        symbol
        for symbol, count in zip(rarest_first, cumulative_counts, strict=True)
        if count > max_rejections
    )
    escaped = (
        re.escape(s) if s.isprintable() else f"\\x{{{ord(s):x}}}"
        for s in sorted(allowed)
    )
    return f"[{_LETTER_OR_NUMBER}{''.join(escaped)}]"


def _evaluate_suggestions(
    clean_df: DataFrame, suggestions: list[RuleSuggestion], is_held_out: Column
) -> DataFrame:
    """Apply all suggestions in one pass, exactly as the configured audit would."""
    violation_flags = {
        f"breaks_{i}": s.rule().broken(clean_df.schema)
        for i, s in enumerate(suggestions)
    }
    flag_counts_df = (
        clean_df.withColumns(violation_flags)
        .groupBy(*violation_flags, is_held_out.alias("is_later"))
        .count()
    )

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    result_structs = []
    for flag, suggestion in zip(violation_flags, suggestions, strict=True):
        violated = F.col(flag)
        held_out = F.col("is_later")
        held_out_rate = F.try_divide(
            count_where(violated & held_out), count_where(held_out)
        )
        result_structs.append(
            _build_suggestion_struct(
                suggestion, count_where(violated), F.sum("count"), held_out_rate
            )
        )
    return flag_counts_df.agg(F.array(*result_structs).alias("trials")).select(
        F.inline("trials")
    )


def _find_functional_dependencies(
    clean_df: DataFrame, max_violation_rate: float
) -> DataFrame:
    """Find approximate functional dependencies among all ordered pairs of fields.

    A sale is a violation if its value is not the mode (for numbers, not in the most frequent 8x
    range) among sales with the same determinant value. A constant determinant gives the baseline
    violation rate with no dependency.
    """
    encoded_df, (row_count,) = materialize_with_metrics(
        clean_df.select(*(_encode_field(name).alias(name) for name in SALE_FIELDS)),
        F.count("*"),
    )
    agreements_df = count_pairwise_agreements(
        encoded_df, _HIGH_CARDINALITY_FIELDS, NUMERIC_FIELDS
    )
    determinant = F.col("determinant")
    field = F.col("field")
    by_field = F.col("by_field")
    # All sales agree on the constant, so its count is the number of sales that could be violations.
    eligible_count = by_field[CONSTANT]
    violations_df = (
        agreements_df.groupBy(determinant)
        .agg(
            F.map_from_entries(F.collect_list(F.struct(field, "agreeing"))).alias(
                "by_field"
            )
        )
        .withColumn("field", F.explode(F.lit(list(SALE_FIELDS))))
        .withColumn(
            "exceptions", eligible_count - F.coalesce(by_field[field], F.lit(0))
        )
    )
    violation_rate = F.col("exceptions") / eligible_count
    baseline_rate = F.max(F.when(determinant == CONSTANT, violation_rate)).over(
        Window.partitionBy(field)
    )
    explained_share = F.greatest(
        1 - F.try_divide(violation_rate, baseline_rate), F.lit(0.0)
    )
    dependencies_df = violations_df.withColumn(
        "explained_share", explained_share
    ).filter(
        ~determinant.isin(field, CONSTANT) & (violation_rate <= max_violation_rate)
    )

    metric_cols = F.col("exceptions"), F.lit(row_count), F.lit(None).cast("double")
    template = _build_suggestion_struct(
        RuleSuggestion("", "", None, None, ""), *metric_cols
    ).alias("row")
    is_numeric = field.isin(*NUMERIC_FIELDS)
    rule_cols = {
        "field_name": field,
        "check_kind": F.when(is_numeric, "range_depends_on").otherwise("depends_on"),
        "reason": F.format_string("Unusual %s For This %s", field, determinant),
        "depends_on": determinant,
    }
    suggestions_df = dependencies_df.select("*", template).select(
        determinant, field, "row.*", "explained_share"
    )
    return suggestions_df.withColumns(rule_cols).drop("determinant", "field")


def _encode_field(field: str) -> Column:
    """Encode a field as a long: a number's log2 bin, a time's day or a normalized text's hash."""
    if field in NUMERIC_FIELDS:
        return F.floor(F.log2(F.col(field).cast("double") + 0.01))
    if field in TIME_FIELDS:
        return F.unix_date(date_of(field)).cast("long")
    return (
        F.xxhash64(folded(field)) if field in TEXT_FIELDS else F.col(field).cast("long")
    )


def _build_suggestion_struct(
    suggestion: RuleSuggestion,
    rejected_count: Column,
    row_count: Column,
    held_out_rate: Column,
) -> Column:
    rule_fields = asdict(suggestion) | {"depends_on": None}
    column_types = {"limit_value": MONEY_TYPE, "limit_date": "date"}
    return F.struct(
        *(
            F.lit(None if value is None else str(value))
            .cast(column_types.get(name, "string"))
            .alias(name)
            for name, value in rule_fields.items()
        ),
        rejected_count.alias("expected_rejections"),
        F.try_divide(rejected_count, row_count).alias("rejected_share"),
        held_out_rate.alias("held_out_share"),
    )
