"""Audit with rule sets stored in a table, so rules can change without a code change."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from tiergate.errors import GateError
from tiergate.operators import rules
from tiergate.operators.audit import REASON, first_violation
from tiergate.operators.rules import Rule
from tiergate.settings import MAX_RULES
from tiergate.sources.publication import open_publication
from tiergate.sources.tiers import CLEAN, QUARANTINE, get_tier_label

log = logging.getLogger(__name__)

# Check kinds that take a limit, and the column type each check kind supports.
_LIMIT_CHECKS = {
    "above": rules.above,
    "at_least": rules.at_least,
    "at_most": rules.at_most,
    "min_length": rules.min_length,
    "max_length": rules.max_length,
}
_COLUMN_TYPES = {
    "not_null": DataType,
    "above": NumericType,
    "at_least": NumericType,
    "at_most": NumericType,
    "min_length": StringType,
    "max_length": StringType,
    "matches": StringType,
}


@dataclass(frozen=True)
class RuleConfig:
    """Valid rules per rule set, keyed by ID in priority order, and errors for skipped rules."""

    sets: Mapping[str, Mapping[int, Rule]]
    skipped: Mapping[int, str]


def read_rule_config(rule_table: DataFrame, schema: StructType) -> RuleConfig:
    """Parse a rule table, logging and skipping rules that are invalid for ``schema``."""
    # Validate regexes on the JVM, where they will run; Python's regex syntax differs.
    regex_compiles = F.try_reflect(
        F.lit("java.util.regex.Pattern"), F.lit("compile"), F.col("regex_text")
    ).isNotNull()
    max_rules = MAX_RULES.of(rule_table.sparkSession)
    entries = (
        rule_table.withColumn("regex_compiles", regex_compiles)
        .orderBy("rule_set", "priority", "rule_id")
        .take(max_rules + 1)
    )
    if len(entries) > max_rules:
        raise GateError(
            f"the rule table holds over {max_rules} rules; raise {MAX_RULES.key}"
        )

    rule_sets: dict[str, dict[int, Rule]] = {entry.rule_set: {} for entry in entries}
    skipped = {}
    for entry in entries:
        if error := _find_rule_error(entry, schema):
            skipped[entry.rule_id] = error
            log.warning(
                "skipping rule %d of '%s': %s", entry.rule_id, entry.rule_set, error
            )
        else:
            rule_sets[entry.rule_set][entry.rule_id] = rule_of(entry)
    return RuleConfig(rule_sets, skipped)


def rule_of(entry: Row) -> Rule:
    """Build a rule from a valid rule table row. Nulls fail only the ``not_null`` check."""
    if entry.check_kind == "not_null":
        name = entry.field_name
        return Rule(entry.reason, lambda _: F.isnull(name), f"not null: {name}")
    if entry.check_kind == "matches":
        return rules.matches(
            entry.reason, entry.field_name, entry.regex_text, null_passes=True
        )
    return _LIMIT_CHECKS[entry.check_kind](
        entry.reason, entry.field_name, entry.limit_value
    )


def _find_rule_error(entry: Row, schema: StructType) -> str | None:
    if entry.field_name not in schema.names:
        return f"unknown field '{entry.field_name}'"
    if entry.check_kind not in _COLUMN_TYPES:
        return f"unknown check '{entry.check_kind}'"
    if not isinstance(
        schema[entry.field_name].dataType, _COLUMN_TYPES[entry.check_kind]
    ):
        return f"'{entry.check_kind}' does not apply to the type of {entry.field_name}"
    if entry.check_kind in _LIMIT_CHECKS and entry.limit_value is None:
        return "no limit"
    if entry.check_kind == "matches" and not entry.regex_compiles:
        return "no valid pattern"
    return None


def table_prefix(rule_set: str) -> str:
    """Return the name prefix for a rule set's two tables, as in ``strict.clean``."""
    return f"{quote(rule_set, safe='')}."


def audit_with_rule_config(
    staging: DataFrame, config: RuleConfig, destination: str
) -> DataFrame:
    """Publish a clean and a quarantine table for each rule set in a single scan of staging.

    Returns the quarantined rows from all rule sets, each with the rule that rejected it.
    """
    snapshot = open_publication(staging.sparkSession, destination)
    revision = snapshot.revise()
    for table in snapshot.notes.get("rule_set_tables", []):
        revision.drop(table)

    columns = staging.columns
    tables = {}
    for prefix in map(table_prefix, config.sets):
        tables |= {
            prefix + CLEAN: columns,
            prefix + QUARANTINE: [*columns, "rule_id", REASON],
        }
    if tables:
        target_table = F.concat("table_prefix", get_tier_label())
        revision.route(_evaluate_rule_sets(staging, config), target_table, tables)
    revision.notes.update(rule_set_tables=list(tables), skipped_rules=config.skipped)
    committed = revision.commit()

    def with_rule_set(rule_set: str, rejected: DataFrame) -> DataFrame:
        return rejected.select(
            F.lit(rule_set).alias("rule_set"), *columns, "rule_id", REASON
        )

    null_columns = {
        "rule_id": F.lit(None).cast("long"),
        REASON: F.lit(None).cast("string"),
    }
    rejected_dfs = [
        with_rule_set(s, committed.read(table_prefix(s) + QUARANTINE))
        for s in config.sets
    ]
    empty_df = with_rule_set("", staging.limit(0).withColumns(null_columns))
    return reduce(DataFrame.unionByName, rejected_dfs, empty_df)


def _evaluate_rule_sets(staging: DataFrame, config: RuleConfig) -> DataFrame:
    """Return each row once per rule set, with the ID and reason of the first rule it violates."""
    result_structs = []
    for rule_set, rules_by_id in config.sets.items():
        failed_rule_id = first_violation(
            staging.schema, list(rules_by_id.values()), list(rules_by_id)
        )
        prefix = F.lit(table_prefix(rule_set)).alias("table_prefix")
        result_structs.append(
            F.struct(prefix, failed_rule_id.cast("long").alias("rule_id"))
        )
    map_literals = [
        literal
        for rules_by_id in config.sets.values()
        for rule_id, rule in rules_by_id.items()
        for literal in (F.lit(rule_id), F.lit(rule.reason))
    ]
    reason = F.try_element_at(
        F.create_map(*map_literals).cast("map<long,string>"), F.col("rule_id")
    )
    return staging.select("*", F.inline(F.array(*result_structs))).withColumn(
        REASON, reason
    )
