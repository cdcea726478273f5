"""Run the full cycle on one destination: publish staging, merge the feed, replay corrections."""

from datetime import datetime

from pyspark.sql import DataFrame

from tiergate.operators.audit import Audit
from tiergate.plans.replay import replay_quarantine
from tiergate.plans.upsert import merge_load, publish_for_upsert
from tiergate.sources.scratch import temporary_scratch
from tiergate.sources.tiers import RunMetadata, Tiers, read_tiers


def run_cycle(
    staging: DataFrame,
    feed: DataFrame,
    corrections: DataFrame,
    destination: str,
    audit: Audit,
    run_time: datetime | None = None,
    notes: RunMetadata | None = None,
) -> dict[str, Tiers]:
    """Run every phase with the same audit and return a snapshot of the tiers after each one.

    Each phase is a single commit and the first is a full refresh, so an interrupted cycle is safe
    to rerun.
    """
    spark = staging.sparkSession
    phases = {
        "published": Tiers.of(
            publish_for_upsert(staging, destination, run_time, audit, notes)
        )
    }
    merge_load(feed, destination, run_time, audit)
    phases["merged"] = read_tiers(spark, destination)
    with temporary_scratch(spark):
        replay_quarantine(corrections, destination, audit)
    return phases | {"replayed": read_tiers(spark, destination)}
