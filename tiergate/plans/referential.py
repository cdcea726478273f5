"""Referential integrity checks that reject rows whose keys are missing from the master data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.functions.text import folded
from tiergate.operators.audit import REASON, Audit, TableCheck, classify, is_clean
from tiergate.operators.lookup import lookup, sparse_lookup
from tiergate.operators.rules import Rule
from tiergate.sales import SALES_RULES
from tiergate.sources.publication import Transaction, open_publication
from tiergate.sources.sizing import is_broadcastable
from tiergate.sources.tables import read_table
from tiergate.sources.tiers import Tiers, replace_tiers

UNKNOWN_PRODUCT = "Unknown Product"
UNKNOWN_CUSTOMER = "Unknown Customer"
ORPHANED = "Orphaned"
PARENT_QUARANTINED = "Parent Quarantined"


def require_known(
    audited: DataFrame, master: DataFrame, column: str, reason: str
) -> DataFrame:
    """Reject clean rows whose normalized ``column`` value has no match in the master data.

    Master data too large to broadcast is joined to the distinct keys only, so that only rows with
    an unmatched key are shuffled. ``audited`` must be deterministic, as it may be read repeatedly.
    """
    master_keys = master.select(
        folded(column).alias("_key"), F.lit(True).alias("_known")
    ).distinct()
    keyed = audited.withColumn("_key", F.when(is_clean(), folded(column)))
    if is_broadcastable(master_keys):
        joined = lookup(keyed, master_keys, ["_key"])
        is_unmatched = F.isnull("_known")
    else:
        unmatched_keys = (
            keyed.select("_key").distinct().join(master_keys, "_key", "left_anti")
        )
        joined = sparse_lookup(
            keyed, unmatched_keys.withColumn("_unknown", F.lit(True)), ["_key"]
        )
        is_unmatched = F.isnull("_key") | F.isnotnull("_unknown")
    reason_expr = F.coalesce(REASON, F.when(is_unmatched, reason))
    return joined.withColumn(REASON, reason_expr).select(*audited.columns)


def audit_against_master_data(catalog: DataFrame, accounts: DataFrame) -> Audit:
    """Build an audit that checks the sales rules, then unknown products, then unknown customers."""

    def build_check(master: DataFrame, column: str, reason: str) -> TableCheck:
        return TableCheck(
            reason,
            lambda audited, _: require_known(audited, master, column, reason),
            f"{column} is in the master data",
        )

    product_check = build_check(catalog, "product_name", UNKNOWN_PRODUCT)
    return Audit(
        SALES_RULES,
        (product_check, build_check(accounts, "customer_email", UNKNOWN_CUSTOMER)),
    )


def read_referential_audit(spark: SparkSession, data_dir: str) -> Audit:
    """Build the master data audit from the catalog and accounts tables in ``data_dir``."""
    tables = ("product_catalog", "customer_accounts")
    return audit_against_master_data(
        *(read_table(spark, data_dir, name) for name in tables)
    )


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that ``column`` matches the ``parent_key`` of a clean row in ``parent``."""

    column: str
    parent: str
    parent_key: str


@dataclass(frozen=True)
class LinkedTable:
    name: str
    rows: DataFrame
    rules: Sequence[Rule]
    foreign_keys: Sequence[ForeignKey] = ()


def audit_linked_tables(
    tables: Sequence[LinkedTable], destination: str
) -> dict[str, Tiers]:
    """Audit related tables of any schema so that no clean row has a missing or rejected parent.

    List parents before their children. Each table is written to ``<name>.clean`` and
    ``<name>.quarantine``, all in a single commit. A child reads only the keys of its stored
    parents, so every table is audited once.
    """
    revision = open_publication(tables[0].rows.sparkSession, destination).revise()
    tiers_by_table: dict[str, Tiers] = {}
    for table in tables:
        if (
            missing_parents := {key.parent for key in table.foreign_keys}
            - tiers_by_table.keys()
        ):
            raise ValueError(
                f"{table.name} must come after {', '.join(sorted(missing_parents))}"
            )
        tiers_by_table[table.name] = _audit_child(revision, table, tiers_by_table)
    revision.commit()
    return tiers_by_table


def _audit_child(
    revision: Transaction, table: LinkedTable, parents: dict[str, Tiers]
) -> Tiers:
    audited = classify(table.rows, table.rules)
    columns = audited.columns
    flags = [
        f"_parent_is_clean_{position}" for position in range(len(table.foreign_keys))
    ]
    for key, flag in zip(table.foreign_keys, flags, strict=True):
        parent_by_key = (
            parents[key.parent]
            .audited()
            .groupBy(F.col(key.parent_key).alias(key.column))
        )
        audited = lookup(
            audited, parent_by_key.agg(F.bool_or(is_clean()).alias(flag)), [key.column]
        )

    reason_expr = F.coalesce(
        REASON,
        *(F.when(F.isnull(flag), ORPHANED) for flag in flags),
        *(F.when(~F.col(flag), PARENT_QUARANTINED) for flag in flags),
    )
    prefix = f"{table.name}."
    replace_tiers(
        revision,
        audited.withColumn(REASON, reason_expr).select(*columns),
        prefix=prefix,
    )
    return Tiers.of(revision, prefix=prefix)
