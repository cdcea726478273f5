"""Resolve pointer chains to their terminal nodes by pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.operators.lookup import lookup
from tiergate.sources.scratch import materialize_with_metrics


def resolve_chains(pointers_df: DataFrame) -> DataFrame:
    """Find the terminal node for each row of a two-column table of unique nodes and their targets.

    Targets must be non-null. Returns ``node``, ``end`` (the first target with no outgoing pointer)
    and ``hops``. The last two are null for a node that is in a cycle or leads into one.

    Each iteration jumps to the target's target, doubling the distance covered, so a chain of length
    n takes about log2(n) iterations. Every unresolved acyclic chain resolves at least one node per
    iteration, so once an iteration makes no progress, only cycles remain.
    """
    initial_state = {"hops": F.lit(1).cast("long"), "done": F.lit(False)}
    state_df = pointers_df.toDF("node", "target").withColumns(initial_state)
    prev_unresolved_count = None
    while True:
        state_df, (unresolved_count,) = materialize_with_metrics(
            _jump_pointers(state_df), F.count_if(~F.col("done"))
        )
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
    is_resolved = F.col("done")
    return state_df.select(
        "node",
        F.when(is_resolved, F.col("target")).alias("end"),
        F.when(is_resolved, F.col("hops")).alias("hops"),
    )


def _jump_pointers(state_df: DataFrame) -> DataFrame:
    next_hop_df = state_df.toDF("target", "next_target", "next_hops", "next_done")
    advanced_df = lookup(
        state_df.filter(~F.col("done")), next_hop_df, ["target"]
    ).select(
        "node",
        F.coalesce("next_target", "target").alias("target"),
        (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
        F.coalesce("next_done", F.lit(True)).alias("done"),
    )
    return advanced_df.unionByName(state_df.filter("done"))
