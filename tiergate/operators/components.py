"""Connected components by iterative graph contraction.

In each iteration every node picks the neighbour with the lowest random rank as its leader, and
edges are rewritten to connect the leaders. This removes a constant fraction of the nodes, so even a
long chain needs only O(log n) iterations (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). Before each iteration, every task merges its local components, much like
a partial aggregate. The edge count never grows, and a node's edges need not fit in a single task.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiergate.operators.lookup import lookup
from tiergate.session import register_pickle_by_value
from tiergate.settings import LINKS_PER_TASK
from tiergate.sources.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with a representative of its ``component``.

    Nodes that have only self-loops are excluded.
    """
    edges_per_task = LINKS_PER_TASK.of(edges_df.sparkSession)
    edges_df = edges_df.toDF("a", "b")
    leader_history: list[DataFrame] = []
    while True:
        edges_df, (num_edges,) = materialize_with_metrics(
            _normalize_edges(edges_df), F.count("*")
        )
        num_tasks = max(1, ceil(num_edges / edges_per_task))
        star_edges_df = materialize(
            _merge_within_tasks(edges_df, num_tasks, seed=len(leader_history))
        )
        if num_tasks == 1:
            break
        leaders_df = materialize(
            _choose_leaders(star_edges_df, seed=len(leader_history))
        )
        leader_history.append(leaders_df)
        edges_df = _contract_edges(star_edges_df, leaders_df)

    labels_df = star_edges_df.toDF("node", "component")
    for leaders_df in reversed(leader_history):
        joined_df = lookup(
            leaders_df, labels_df.withColumnRenamed("node", "leader"), ["leader"]
        )
        component = F.coalesce("component", "leader").alias("component")
        labels_df = materialize(joined_df.select("node", component))
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges_df.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _merge_within_tasks(edges_df: DataFrame, num_tasks: int, seed: int) -> DataFrame:
    """Rewrite each partition's local components as star graphs, preserving connectivity."""
    ranks = {f"rank_{name}": F.xxhash64(F.lit(seed), name) for name in edges_df.columns}
    partitioned_df = edges_df.repartitionByRange(num_tasks, "a", "b").withColumns(ranks)
    return partitioned_df.mapInArrow(_build_star_edges, edges_df.schema)


def _build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair every node in the partition with the lowest-ranked node of its local component."""
    all_batches = list(batches)
    if not all_batches:
        return
    edges = pa.Table.from_batches(all_batches)
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    ranks = pa.chunked_array(edges["rank_a"].chunks + edges["rank_b"].chunks)
    nodes = pc.unique(endpoints.take(pc.sort_indices(ranks)))
    a, b = (pc.index_in(edges[name], nodes).to_numpy() for name in "ab")

    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    yield pa.record_batch([nodes, nodes.take(parent)], names=["a", "b"])


def _choose_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    rank_a, rank_b = (F.xxhash64(F.lit(seed), name) for name in "ab")
    candidates_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("candidate"),
        F.least(rank_a, rank_b).alias("rank"),
    )
    return candidates_df.groupBy("node").agg(
        F.min_by("candidate", "rank").alias("leader")
    )


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    b_mapped_df = lookup(edges_df, leaders_df.toDF("b", "leader_b"), ["b"], "inner")
    # A node appears as ``a`` at most once per task, so this side has no hot keys.
    mapped_df = b_mapped_df.join(leaders_df.toDF("a", "leader_a"), "a")
    return mapped_df.select("leader_a", "leader_b").toDF("a", "b")
