"""Turn candidate buckets into verified links without enumerating every pair in a bucket.

Each document is first compared with its *anchor*, the leader with the highest typicality among its
buckets. Documents with the same anchor form a *cluster*, and those that link to the anchor are the
cluster's *core*. The core is already connected, so even a huge group of near-duplicates costs one
comparison per document. If many documents fail to link, they retry with a second anchor, so that a
neighbouring group gets its own cluster.

The remaining work is organised as comparisons (``meeting``) between groups (``party``). Non-core
members of a cluster are compared with each other and with the core, and the cluster is compared
with all documents of smaller clusters that share a bucket with it. Both sides of a comparison are
partitioned into tiles of bounded size. Within a tile, pairs are filtered by the Hamming distance of
their sketches and then verified exactly.

A skewed comparison would still need too many tiles. But sketches are linear: XOR with the anchor's
sketch leaves only a document's *edits*, and a document too far from the anchor can only link to one
with which it shares edits. Skewed comparisons are therefore re-bucketed by rare edits.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tiergate.llm.execution import materialize_to_storage
from tiergate.llm.parity_sketch import JaccardThreshold, verify_candidates
from tiergate.llm.words import RaggedArray
from tiergate.operators.lookup import lookup
from tiergate.settings import Setting, shuffle_partitions

# Target number of documents per side of a tile; fewer are used if the documents are long.
TILE_DOCUMENTS = Setting("spark.tiergate.tileDocuments", 1_000)
_SHINGLES_PER_DOCUMENT = 1_000

# A bucket that fills more than this fraction of a tile's side is hot and worth splitting.
_HOT_BUCKET_FRACTION = 0.25

# Clusters in a bucket are compared pairwise, so limit how many a hot bucket can split into.
_MAX_NEW_CLUSTERS = 32

# A document's role in a comparison: same cluster, larger cluster or smaller cluster.
# Each document is compared with the documents of the negated role.
_KIN, _HOST, _GUEST = 0, 1, -1

_LINK_SCHEMA = pa.schema(
    {"doc_a": pa.int64(), "doc_b": pa.int64(), "similarity": pa.float64()}
)


def link_buckets(
    members: DataFrame,
    shingle_sets: DataFrame,
    threshold: JaccardThreshold,
    all_links: bool,
) -> DataFrame:
    """Return links between documents that share a bucket: all, or enough to preserve connectivity.

    ``members`` has one row per ``doc_id`` in a bucket, with the bucket's ``block``, its ``leader``
    and the leader's ``typicality``. ``shingle_sets`` has the ``shingles`` of these documents.
    """
    assignments = _assign_anchor_clusters(members, shingle_sets, threshold)
    comparisons = _build_group_comparisons(members, assignments)
    if all_links:
        return materialize_to_storage(
            _link_in_tiles(comparisons, shingle_sets, threshold, all_links)
        )

    comparisons = comparisons.where("NOT (party.passive AND other.passive)")
    anchor_links = _get_anchor_links(assignments)
    is_active = (~F.col("party.passive")).alias("is_active")
    comparison_docs = comparisons.select(
        "meeting", "anchor", "doc_id", "hub", "role", is_active
    ).distinct()
    skewed = _find_skewed_comparisons(comparison_docs)
    if not skewed.isEmpty():
        skewed_docs = materialize_to_storage(
            lookup(comparison_docs, skewed, ["meeting"], "left_semi")
        )
        anchor_diffs = materialize_to_storage(
            _compare_with_anchors(skewed_docs, shingle_sets, threshold)
        )
        split_ids, edit_comparisons = _split_comparisons_by_edits(
            anchor_diffs, skewed, threshold
        )
        unsplit = lookup(comparisons, split_ids, ["meeting"], "left_anti")
        comparisons = unsplit.select(edit_comparisons.columns).union(edit_comparisons)
        anchor_links = anchor_links.union(_get_anchor_links(anchor_diffs))
    return materialize_to_storage(
        _link_in_tiles(comparisons, shingle_sets, threshold, all_links)
        .union(anchor_links)
        .distinct()
    )


def _assign_anchor_clusters(
    members: DataFrame, shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Assign each document an ``anchor`` and compare the two. The choice only affects performance."""

    def evaluate_anchors(anchors: DataFrame) -> DataFrame:
        unlinked = materialize_to_storage(anchors).withColumn("hub", F.col("doc_id"))
        return materialize_to_storage(
            _compare_with_anchors(unlinked, shingle_sets, threshold).drop(
                "added", "removed"
            )
        )

    assignments = evaluate_anchors(
        members.groupBy("doc_id").agg(F.max_by("leader", "typicality").alias("anchor"))
    )
    unmatched = assignments.where(~F.col("is_core")).select(
        "doc_id", F.col("anchor").alias("former")
    )
    unmatched_counts = unmatched.groupBy("former").agg(F.count("*").alias("strays"))
    hot_anchors = materialize_to_storage(
        unmatched_counts.where(
            _is_hot_bucket(F.col("strays"), shingle_sets.sparkSession)
        )
    )
    if hot_anchors.isEmpty():
        return assignments

    candidate_anchors = members.join(
        lookup(unmatched, hot_anchors, ["former"], "inner"), "doc_id"
    )
    by_document = candidate_anchors.where("leader != former").groupBy(
        "doc_id", "former", "strays"
    )
    retried = evaluate_anchors(
        by_document.agg(F.mode("leader", deterministic=True).alias("anchor"))
    )
    linked = retried.where("is_core")
    cluster_sizes = linked.groupBy("former", "strays", "anchor").count()
    large_clusters = materialize_to_storage(
        cluster_sizes.where(F.col("count") * _MAX_NEW_CLUSTERS >= F.col("strays"))
    )
    reassigned = lookup(
        linked, large_clusters, ["former", "anchor"], "left_semi"
    ).select(assignments.columns)
    return materialize_to_storage(
        assignments.join(reassigned, "doc_id", "anti").unionByName(reassigned)
    )


def _is_hot_bucket(doc_count: Column, spark: SparkSession) -> Column:
    return doc_count > TILE_DOCUMENTS.of(spark) * _HOT_BUCKET_FRACTION


def _compare_with_anchors(
    docs: DataFrame, shingle_sets: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Add each document's diff against its ``anchor``, and set ``hub`` to the anchor if they link."""
    pairs = lookup(
        docs, shingle_sets.toDF("anchor", "theirs"), ["anchor"], "inner"
    ).join(shingle_sets, "doc_id")
    anchor_diffs = pairs.select(
        *docs.columns,
        F.size("shingles").cast("long").alias("n_shingles"),
        F.size("theirs").cast("long").alias("anchor_shingles"),
        F.array_except("shingles", "theirs").alias("added"),
        F.array_except("theirs", "shingles").alias("removed"),
    )
    overlap = F.col("n_shingles") - F.size("added")
    total_size = F.col("n_shingles") + F.col("anchor_shingles")
    is_core = threshold.is_met(overlap, total_size)
    match_columns = {
        "is_core": is_core,
        "hub": F.when(is_core, F.col("anchor")).otherwise(F.col("hub")),
        "similarity": overlap / (total_size - overlap),
    }
    return anchor_diffs.withColumns(match_columns)


def _get_anchor_links(compared_docs: DataFrame) -> DataFrame:
    """Return the links between core documents and their anchors."""
    linked = compared_docs.where(
        F.col("is_core") & (F.col("doc_id") != F.col("anchor"))
    )
    return linked.select(
        F.least("doc_id", "anchor"), F.greatest("doc_id", "anchor"), "similarity"
    )


def _comparison_group(key: Column, passive: Column) -> Column:
    """Build a group identifier. Documents in a ``passive`` group need no comparing with each other."""
    return F.struct(key.alias("key"), passive.alias("passive"))


def _build_group_comparisons(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Assign documents to comparisons, each with an id (``meeting``) and an ``anchor``.

    A row has the document's ``role``, its group (``party``) and the opposite group (``other``).
    """
    cluster_sizes = materialize_to_storage(assignments.groupBy("anchor").count())
    cluster = F.struct("count", "anchor").alias("family")
    documents = lookup(assignments, cluster_sizes, ["anchor"], "inner").select(
        "doc_id", "n_shingles", "hub", cluster, "is_core"
    )
    bucket_docs = materialize_to_storage(
        members.select("block", "doc_id").join(documents, "doc_id")
    )
    bucket_clusters = bucket_docs.select(
        "block", F.struct("family", "is_core").alias("met")
    ).distinct()

    own_cluster = F.col("family")
    other_cluster = F.col("met.family")
    is_same_cluster = own_cluster == other_cluster
    anchor = F.greatest(own_cluster, other_cluster)["anchor"]
    comparison_id = F.xxhash64(anchor, is_same_cluster)
    comparison_columns = {
        "meeting": comparison_id,
        "anchor": anchor,
        "role": F.when(is_same_cluster, _KIN)
        .when(own_cluster > other_cluster, _HOST)
        .otherwise(_GUEST),
        "party": _comparison_group(
            comparison_id,
            F.when(is_same_cluster, F.col("is_core")).otherwise(
                own_cluster > other_cluster
            ),
        ),
        "other": _comparison_group(
            comparison_id,
            F.when(is_same_cluster, F.col("met.is_core")).otherwise(
                other_cluster > own_cluster
            ),
        ),
    }
    comparisons = lookup(bucket_docs, bucket_clusters, ["block"], "inner").withColumns(
        comparison_columns
    )
    return materialize_to_storage(
        comparisons.select(
            "doc_id", "n_shingles", "hub", *comparison_columns
        ).distinct()
    )


def _side_counts() -> tuple[Column, Column]:
    """Return aggregates counting the active documents and the documents they are compared with."""
    is_active = F.col("is_active")
    return F.count_if(is_active), F.count_if(~is_active | (F.col("role") == _KIN))


def _tile_row_count(spark: SparkSession) -> Column:
    """Return an aggregate for the number of tile rows needed to compare the two sides."""
    active_count, candidate_count = _side_counts()
    docs_per_side = TILE_DOCUMENTS.of(spark)
    return candidate_count * F.ceil(
        active_count / docs_per_side
    ) + active_count * F.ceil(candidate_count / docs_per_side)


def _find_skewed_comparisons(comparison_docs: DataFrame) -> DataFrame:
    """Return the comparisons with two large sides, and their unsplit tile row count (``whole``)."""
    spark = comparison_docs.sparkSession
    stats = comparison_docs.groupBy("meeting").agg(
        _is_hot_bucket(F.least(*_side_counts()), spark).alias("is_crowded"),
        _tile_row_count(spark).alias("whole"),
    )
    return materialize_to_storage(stats.where("is_crowded").drop("is_crowded"))


def _split_comparisons_by_edits(
    anchor_diffs: DataFrame, skewed: DataFrame, threshold: JaccardThreshold
) -> tuple[DataFrame, DataFrame]:
    """Split comparisons by edit where that saves tile rows; return their ids and replacements.

    Edits that occur in the same documents, such as the shingles of one changed word, share a bucket.
    """
    edits = materialize_to_storage(_select_candidate_edits(anchor_diffs, threshold))
    key_columns = ["meeting", "role", "edit"]
    is_active = F.col("is_active")
    edit_stats = edits.groupBy(key_columns).agg(
        F.bit_xor(F.xxhash64("doc_id", is_active)).alias("bucket"),
        _tile_row_count(anchor_diffs.sparkSession).alias("rows"),
        ((F.count("*") > 1) & ~F.bool_and("is_core")).alias("matters"),
    )
    buckets = materialize_to_storage(
        edit_stats.where("matters AND rows > 0").dropDuplicates(["bucket"])
    )
    split_costs = buckets.groupBy("meeting").agg(F.sum("rows").alias("rows"))
    cheaper_if_split = skewed.join(split_costs, "meeting", "left").where(
        "rows IS NULL OR rows < whole"
    )
    split_ids = materialize_to_storage(cheaper_if_split.select("meeting"))

    selected_buckets = materialize_to_storage(
        lookup(buckets, split_ids, ["meeting"], "left_semi")
    )
    own_group, opposite_group = (
        _comparison_group(F.col("bucket"), passive)
        for passive in (~is_active, is_active)
    )
    needs_self_join = is_active & (F.col("role") == _KIN)
    edit_comparisons = lookup(edits, selected_buckets, key_columns, "inner").select(
        *("doc_id", "n_shingles", "hub"),
        own_group.alias("party"),
        F.explode(
            F.array_compact(F.array(opposite_group, F.when(needs_self_join, own_group)))
        ).alias("other"),
    )
    return split_ids, materialize_to_storage(edit_comparisons)


def _select_candidate_edits(
    anchor_diffs: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Prefix-filter edits to those needed to find pairs with at least one non-core document.

    For a threshold ``s / t``, a removed shingle has weight ``t`` and an added one ``s``. Core
    documents weigh at most the ``slack``, which is ``t - s`` per anchor shingle. Two documents link
    if and only if ``(s + t) * common edits >= sum of weights - slack``. If a link requires ``n``
    common edits, a document can drop its ``n - 1`` most frequent ones. The lower-weight document of
    a pair requires more and so keeps fewer; those are marked ``is_active``. The output ``role`` is
    that of the lower-weight document.
    """
    s, t = threshold
    weight = s * F.size("added").cast("long") + t * F.size("removed").cast("long")
    slack = (t - s) * F.col("anchor_shingles")
    role = F.col("role")
    passthrough_columns = ("doc_id", "n_shingles", "hub", "meeting", "is_core")
    edits = anchor_diffs.select(
        *passthrough_columns,
        role,
        (weight + F.greatest(weight - slack, F.lit(1))).alias("as_lighter"),
        (weight - slack).alias("as_heavier"),
        F.concat("added", "removed").alias("edit"),
    ).withColumn("edit", F.explode("edit"))
    edit_stats = edits.groupBy("meeting", "edit").agg(
        F.count("*").alias("count"),
        (F.min(role) == -F.max(role)).alias("on_both_sides"),
    )
    common_edits = materialize_to_storage(
        edit_stats.where("count > 1 AND on_both_sides")
    )
    by_frequency = Window.partitionBy("meeting", "doc_id").orderBy(
        F.desc("count"), "edit"
    )
    ranked = lookup(edits, common_edits, ["meeting", "edit"], "inner").withColumn(
        "rank", F.row_number().over(by_frequency).cast("long")
    )
    in_active_prefix = F.col("rank") * (s + t) >= F.col("as_lighter")
    # A common edit adds at least ``s`` to the other document's weight, so the net gain is at most ``t``.
    in_passive_prefix = ~F.col("is_core") & (F.col("rank") * t >= F.col("as_heavier"))
    # Active documents within a cluster are compared with each other, so they need no passive row.
    active_flags = F.array(
        F.when(in_active_prefix, True),
        F.when(in_passive_prefix & ~(in_active_prefix & (role == _KIN)), False),
    )
    candidate_edits = ranked.withColumn(
        "is_active", F.explode(F.array_compact(active_flags))
    )
    lower_weight_role = F.when(F.col("is_active"), role).otherwise(-role)
    return candidate_edits.select(
        *passthrough_columns, "edit", "is_active", lower_weight_role.alias("role")
    )


def _link_in_tiles(
    comparisons: DataFrame,
    shingle_sets: DataFrame,
    threshold: JaccardThreshold,
    all_links: bool,
) -> DataFrame:
    """Split both sides of each comparison into bounded parts and find links per tile (pair of parts)."""
    spark = comparisons.sparkSession
    load = F.greatest(F.count("*"), F.sum("n_shingles") / _SHINGLES_PER_DOCUMENT)
    part_count = F.least(F.ceil(load / TILE_DOCUMENTS.of(spark)), F.count("*"))
    sides = comparisons.groupBy("party", "other").agg(
        part_count.alias("parts"), F.count("*").alias("size")
    )
    comparable_sides = sides.where(
        (F.col("party") != F.col("other")) | (F.col("size") > 1)
    ).drop("size")
    side_pairs = comparable_sides.join(
        comparable_sides.toDF("other", "party", "other_parts"), ["party", "other"]
    )

    side_docs = lookup(
        comparisons, materialize_to_storage(side_pairs), ["party", "other"], "inner"
    ).join(shingle_sets, "doc_id")
    other_parts = F.sequence(F.lit(0), F.col("other_parts") - 1)
    replicated = side_docs.withColumn("other_part", F.explode(other_parts))
    own_part = F.struct("party", F.pmod(F.xxhash64("doc_id"), "parts").alias("part"))
    other_part = F.struct(
        F.col("other").alias("party"), F.col("other_part").alias("part")
    )
    tiles = replicated.select(
        F.struct(F.least(own_part, other_part), F.greatest(own_part, other_part)).alias(
            "tile"
        ),
        (own_part <= other_part).alias("is_left"),
        *("doc_id", "hub", "shingles"),
    )
    return (
        tiles.repartition(shuffle_partitions(spark), "tile")
        .groupBy("tile")
        .applyInArrow(
            lambda tile: _link_tile(tile, threshold, all_links),
            from_arrow_schema(_LINK_SCHEMA),
        )
    )


def _link_tile(
    tile: pa.Table, threshold: JaccardThreshold, all_links: bool
) -> pa.Table:
    """Return the links between the two sides of a tile, or within the side if there is only one."""
    tile = tile.drop_columns("tile").sort_by("doc_id")
    ids, is_left, hubs = (
        tile[name].to_numpy() for name in ("doc_id", "is_left", "hub")
    )
    smaller_side, larger_side = sorted(
        [np.flatnonzero(is_left), np.flatnonzero(~is_left)], key=len
    )
    if len(smaller_side):
        candidates = ((i, larger_side) for i in smaller_side)
    else:
        candidates = ((i, larger_side[i + 1 :]) for i in larger_side)
    shingle_sets = RaggedArray.of_arrow(tile["shingles"].combine_chunks())
    matches = verify_candidates(
        shingle_sets, candidates, threshold, None if all_links else hubs
    )
    links = [
        {"doc_a": ids[min(i, j)], "doc_b": ids[max(i, j)], "similarity": similarity}
        for i, j, similarity in matches
    ]
    return pa.Table.from_pylist(links, _LINK_SCHEMA)
