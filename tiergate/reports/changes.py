"""Row-level diff between two snapshots of the tiers, used as the audit trail for an update."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.operators.audit import REASON
from tiergate.sources.publication import Snapshot
from tiergate.sources.schemas import SALE_FIELDS
from tiergate.sources.tiers import Tiers


def tier_changes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each distinct sale added to or removed from a tier, with the net change in ``copies``.

    Row numbers and processing times are ignored. Directories shared by both snapshots are not read,
    so the cost scales with the size of the update rather than the size of the tiers.
    """
    key_cols = ("tier", *SALE_FIELDS, REASON)
    removed, added = (
        Tiers.of(snapshot.apart_from(other))
        .audited()
        .select(*key_cols, F.lit(sign).alias("sign"))
        for snapshot, other, sign in ((before, after, -1), (after, before, 1))
    )
    net_changes = (
        removed.unionByName(added).groupBy(*key_cols).agg(F.sum("sign").alias("copies"))
    )
    return net_changes.filter(F.col("copies") != 0)
