"""Reading and writing the clean and quarantine tables of a destination."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from enum import StrEnum
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiergate.errors import GateError, RulesMismatchError
from tiergate.feed import effective_sale_id
from tiergate.functions.clock import date_of, month_label
from tiergate.operators.audit import REASON, Audit, is_clean
from tiergate.sales import SALES_AUDIT
from tiergate.sources.buckets import bucket_of
from tiergate.sources.placement import needs_repartition
from tiergate.sources.publication import Snapshot, Transaction, open_publication

CLEAN = "clean"
QUARANTINE = "quarantine"
TIERS = (CLEAN, QUARANTINE)
ROW_IDS = {CLEAN: "clean_id", QUARANTINE: "quarantine_id"}
UNDATED = "undated"

RunMetadata = Mapping[str, Any]


class PartitionLayout(StrEnum):
    """How the tiers are partitioned, which determines what can be updated cheaply."""

    WHOLE = "whole"
    BY_MONTH = "by month"
    BY_SALE = "by sale"
    BY_MESSAGE = "by message"


@dataclass(frozen=True)
class Tiers:
    """The two output tables of an audit. Only the quarantine table has a rejection reason."""

    clean: DataFrame
    quarantine: DataFrame

    @classmethod
    def of(
        cls, snapshot: Snapshot, partitions: list[str] | None = None, prefix: str = ""
    ) -> Tiers:
        return cls(*(snapshot.read(prefix + tier, partitions) for tier in TIERS))

    def by_name(self) -> dict[str, DataFrame]:
        return {CLEAN: self.clean, QUARANTINE: self.quarantine}

    def audited(self) -> DataFrame:
        """Union both tables, adding ``tier`` and renaming any row ID column to ``tier_row_id``."""
        clean, quarantine = (
            df.withColumnRenamed(ROW_IDS[tier], "tier_row_id").withColumn(
                "tier", F.lit(tier)
            )
            for tier, df in self.by_name().items()
        )
        return clean.unionByName(quarantine, allowMissingColumns=True)


def read_tiers(
    spark: SparkSession, destination: str, version: int | None = None
) -> Tiers:
    """Read both tiers from the same snapshot. Raise ``NotPublishedError`` if they don't exist."""
    return Tiers.of(open_publication(spark, destination, version))


def begin_run(
    snapshot: Snapshot, audit: Audit, metadata: RunMetadata | None = None
) -> Transaction:
    """Start a transaction for replacing both tiers, discarding the previous run's metadata."""
    txn = snapshot.revise()
    txn.notes.clear()
    txn.notes.update(
        metadata or {}, **_audit_metadata(audit), audit_version=txn.version
    )
    return txn


def matches_recorded_audit(snapshot: Snapshot, audit: Audit) -> bool:
    """Return whether ``audit`` matches the recorded one, which defaults to the four sales rules."""
    recorded = _audit_metadata(SALES_AUDIT) | snapshot.notes
    return all(recorded[key] == value for key, value in _audit_metadata(audit).items())


def ensure_same_audit(txn: Transaction, audit: Audit) -> None:
    """Record the audit for new tiers; raise if existing tiers were validated with other rules."""
    if CLEAN not in txn:
        txn.notes.update(_audit_metadata(audit))
    elif not matches_recorded_audit(txn, audit):
        reasons = ", ".join(txn.notes.get("rules", SALES_AUDIT.reasons()))
        raise RulesMismatchError(
            f"the tiers at {txn.destination} were made with other rules ({reasons}); "
            "run this job with the audit that made them"
        )


def _audit_metadata(audit: Audit) -> dict[str, list[str]]:
    return {"rules": audit.reasons(), "demands": audit.demands()}


def get_tier_label(prefix: str = "") -> Column:
    return F.when(is_clean(), prefix + CLEAN).otherwise(prefix + QUARANTINE)


def select_tier_columns(tier: str, audited: DataFrame) -> DataFrame:
    return audited.drop(REASON) if tier == CLEAN else audited


def get_tier_columns(columns: list[str], prefix: str = "") -> dict[str, list[str]]:
    """Return the columns of each tier, given the columns of the audited DataFrame."""
    return {
        prefix + CLEAN: [name for name in columns if name != REASON],
        prefix + QUARANTINE: columns,
    }


def get_layout(snapshot: Snapshot) -> PartitionLayout:
    return PartitionLayout(snapshot.notes.get("tier_layout", PartitionLayout.WHOLE))


def get_partition_label(txn: Transaction, layout: PartitionLayout) -> Column | None:
    """Return the partition label expression for a layout, or None for unpartitioned tiers."""
    match layout:
        case PartitionLayout.BY_MONTH:
            return F.coalesce(month_label(date_of("transaction_date")), F.lit(UNDATED))
        case PartitionLayout.BY_SALE:
            return bucket_of(txn, effective_sale_id())
        case PartitionLayout.BY_MESSAGE:
            return bucket_of(txn, F.col("message_id"))
    return None


def append_to_tiers(
    txn: Transaction,
    audited: DataFrame,
    layout: PartitionLayout = PartitionLayout.WHOLE,
    prefix: str = "",
    gather: bool = True,
) -> None:
    """Append each audited row to its tier and partition. Raise on a partition layout mismatch."""
    if CLEAN in txn and get_layout(txn) != layout:
        raise GateError(
            f"the tiers at {txn.destination} are kept {get_layout(txn)}, "
            f"but this job needs them {layout}"
        )
    txn.notes["tier_layout"] = layout
    tier_columns = get_tier_columns(audited.columns, prefix)
    txn.route(
        audited,
        get_tier_label(prefix),
        tier_columns,
        get_partition_label(txn, layout),
        gather,
    )


def replace_tiers(
    txn: Transaction,
    audited: DataFrame,
    layout: PartitionLayout = PartitionLayout.WHOLE,
    prefix: str = "",
) -> None:
    """Replace both tiers, even if one gets no rows. Skip the shuffle for suitably ordered input."""
    for tier in TIERS:
        txn.drop(prefix + tier)
    partition = get_partition_label(txn, layout)
    should_repartition = partition is not None and needs_repartition(audited, partition)
    append_to_tiers(txn, audited, layout, prefix, should_repartition)


def publish_tiers(
    audited: DataFrame,
    destination: str,
    audit: Audit,
    metadata: RunMetadata | None = None,
) -> Tiers:
    """Atomically replace the tiers with rows already checked by ``audit``, and read them back."""
    txn = begin_run(
        open_publication(audited.sparkSession, destination), audit, metadata
    )
    replace_tiers(txn, audited)
    return Tiers.of(txn.commit())
