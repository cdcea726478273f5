"""Exact Jaccard self-join of word shingle sets using parity sketches.

The sketches of two linked sets are within a known Hamming distance (see ``parity_sketch``). When
split into more blocks than that distance, they must match in at least one block, by the pigeonhole
principle. These blocks are the join keys, within bands of set size:

1. Count blocks across the corpus. A document with more unique blocks than the allowed distance
   cannot have a match, which prunes most documents.
2. Deduplicate identical sets. Sketches have more blocks than needed, so each drops its most
   frequent ones to keep common phrases and boilerplate from generating candidates. Linked sketches
   still share a block, because all sketches drop blocks in the same order.
3. Filter documents that share a block by Hamming distance, then verify them exactly, with skew
   handling for huge buckets (see ``bucket_links``).

Nothing is capped or sampled. Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.functions.names import unique_column_name
from tiergate.llm.bucket_links import link_buckets
from tiergate.llm.execution import (
    select_id_and_text,
    map_chunks,
    materialize_to_storage,
)
from tiergate.llm.expressions import seeded_uniform
from tiergate.llm.parity_sketch import BAND_MASK, JaccardThreshold, compute_block_keys
from tiergate.llm.words import WordSplitter, RaggedArray, unspaced
from tiergate.operators.components import connected_components
from tiergate.operators.lookup import lookup


@dataclass(frozen=True)
class JaccardJoinResult:
    """Join result. Documents with identical sets form an equivalence class, keyed by its minimum id.

    ``documents`` has every ``doc_id`` with its ``n_shingles`` and ``class_id``. ``links`` has
    ``doc_a``, ``doc_b`` (the larger id) and the exact ``similarity`` of linked classes.
    """

    documents: DataFrame
    links: DataFrame

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the connected component's minimum id."""
        labels = connected_components(self.links.select("doc_a", "doc_b"))
        min_ids = materialize_to_storage(
            labels.groupBy("component").agg(F.min("node").alias("least"))
        )
        class_components = lookup(labels, min_ids, ["component"]).select(
            "node", "least"
        )
        labeled_docs = lookup(
            self.documents,
            materialize_to_storage(class_components.toDF("class_id", "least")),
            ["class_id"],
        )
        component_id = F.coalesce("least", "class_id").alias("component_id")
        return labeled_docs.select("doc_id", "n_shingles", component_id)


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    all_links: bool = False,
) -> JaccardJoinResult:
    """Link documents whose shingle sets have at least the given Jaccard ``similarity``.

    Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than
    ``shingle_words`` words is one shingle; a null or blank text has none and links to nothing.
    Texts are never truncated, and the threshold is inclusive.

    Links that are redundant for connectivity may be omitted. Set ``all_links`` to include them,
    though their number grows quadratically with the size of a near-duplicate group.

    Rows that share a ``doc_id`` are treated as one document, using the maximum text. Rows with a
    null id are ignored, since a link cannot reference them. Empty input gives empty results.
    """
    sketcher = _Sketcher(shingle_words, JaccardThreshold.at(similarity))
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    unique_block_counts, shared_blocks = _count_blocks(texts, sketcher)
    sketches = _sketch_unresolved_documents(texts, unique_block_counts, sketcher)

    candidates = sketches.filter(~F.col("settled"))
    classes = materialize_to_storage(
        candidates.groupBy("fingerprint").agg(F.min("doc_id").alias("class_id"))
    )
    with_classes = lookup(
        sketches.select("doc_id", "n_shingles", "fingerprint"), classes, ["fingerprint"]
    )
    class_id = F.coalesce("class_id", "doc_id").alias("class_id")
    documents = materialize_to_storage(
        with_classes.select("doc_id", "n_shingles", class_id)
    )

    representatives = candidates.join(
        classes.select(F.col("class_id").alias("doc_id")), "doc_id", "semi"
    )
    members = _get_bucket_members(representatives, shared_blocks)
    shingle_sets = candidates.select("doc_id", "shingles")
    return JaccardJoinResult(
        documents, link_buckets(members, shingle_sets, sketcher.threshold, all_links)
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each group of linked documents, unchanged.

    Rows that share an id are deduplicated to one with the maximum text. Rows with a null id or
    blank text belong to no group and are kept.
    """
    components = jaccard_join(docs, shingle_words, similarity).components()
    duplicate_ids = materialize_to_storage(
        components.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    retained_docs = docs.filter(F.col("doc_id").isNotNull()).join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "anti"
    )
    rank_column = unique_column_name("_turn", docs)
    by_id = Window.partitionBy("doc_id").orderBy(F.desc("text"))
    deduplicated = (
        retained_docs.withColumn(rank_column, F.row_number().over(by_id))
        .filter(F.col(rank_column) == 1)
        .drop(rank_column)
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


class _Sketcher:
    """Computes shingle sets and block keys for the two passes over the corpus."""

    def __init__(self, shingle_words: int, threshold: JaccardThreshold):
        if shingle_words < 1:
            raise ValueError("a shingle must have at least one word")
        self.threshold = threshold
        self._shingle_words = shingle_words
        self._alphabet = WordSplitter(unspaced)

    def all_blocks(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return each document's block keys for all of its size bands."""
        blocks = [
            self._blocks(shingle_set, self.threshold.bands(len(shingle_set))).values
            for shingle_set in self._sketches(chunk)
        ]
        block_lists = RaggedArray.of_arrays(blocks, np.int64).to_arrow()
        return pa.record_batch({"doc_id": chunk["doc_id"], "blocks": block_lists})

    def unsettled(self, chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Return each set's size and fingerprint, plus its shingles and blocks if it may have a match."""
        sizes = []
        fingerprints = []
        shingles = []
        blocks = []
        spare_counts = []
        for shingle_set, band_counts in zip(
            self._sketches(chunk), chunk["own"].to_pylist(), strict=True
        ):
            size, unique_counts = len(shingle_set), dict(band_counts or ())
            max_distances = {
                band: self.threshold.reach(size, band)
                for band in self.threshold.bands(size)
            }
            bands = [
                band
                for band in max_distances
                if unique_counts.get(band, 0) <= max_distances[band]
            ]
            keys = self._blocks(shingle_set, bands)
            required_counts = np.array(
                [max_distances[band] + 1 for band in bands], np.int64
            )
            sizes.append(size)
            fingerprints.append(blake2b(shingle_set.tobytes(), digest_size=16).digest())
            shingles.append(shingle_set if bands else shingle_set[:0])
            blocks.append(keys.values)
            spare_counts.append(
                np.repeat(keys.lengths() - required_counts, keys.lengths())
            )
        return pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": sizes,
                "fingerprint": fingerprints,
                "settled": [not len(keys) for keys in blocks],
                "shingles": RaggedArray.of_arrays(shingles, np.uint64).to_arrow(),
                "block": RaggedArray.of_arrays(blocks, np.int64).to_arrow(),
                "spare": RaggedArray.of_arrays(spare_counts, np.int64).to_arrow(),
            }
        )

    def _sketches(self, chunk: pa.RecordBatch) -> list[np.ndarray]:
        shingles = self._alphabet.words(chunk["text"]).hashes.ngrams(
            self._shingle_words
        )
        sorted_shingles = map(np.sort, shingles.split())
        return [
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
            for hashes in sorted_shingles
        ]

    def _blocks(self, shingle_set: np.ndarray, bands: range | list[int]) -> RaggedArray:
        keys = [
            compute_block_keys(shingle_set, band, self.threshold.block_count(band))
            for band in bands
        ]
        return RaggedArray.of_arrays(keys, np.int64)


def _count_blocks(texts: DataFrame, sketcher: _Sketcher) -> tuple[DataFrame, DataFrame]:
    """Count unique blocks per document and band (``own``) and each shared block's uses (``holders``)."""
    block_lists = map_chunks(
        texts, sketcher.all_blocks, "doc_id long, blocks array<long>"
    )
    blocks = block_lists.select("doc_id", F.explode("blocks").alias("block"))
    block_counts = blocks.groupBy("block").agg(
        F.count("*").alias("count"), F.min("doc_id").alias("one")
    )

    # Materialize both results in one table so that the large shuffle above runs only once.
    is_unique = F.col("count") == 1
    band_or_block = (
        F.when(is_unique, _block_band()).otherwise(F.col("block")).alias("subject")
    )
    owner_id = F.when(is_unique, F.col("one")).alias("doc_id")
    combined_counts = materialize_to_storage(
        block_counts.groupBy(owner_id, band_or_block).agg(F.sum("count").alias("count"))
    )

    counts_by_band = F.map_from_entries(
        F.collect_list(F.struct("subject", "count"))
    ).alias("own")
    unique_counts = (
        combined_counts.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(counts_by_band)
    )
    shared_counts = combined_counts.filter(F.col("doc_id").isNull()).select(
        "subject", "count"
    )
    return unique_counts, shared_counts.toDF("block", "holders")


def _block_band() -> Column:
    return F.col("block").bitwiseAND(BAND_MASK)


def _sketch_unresolved_documents(
    texts: DataFrame, unique_block_counts: DataFrame, sketcher: _Sketcher
) -> DataFrame:
    deduplicated = texts.groupBy("doc_id").agg(
        F.max("text").alias("text"), F.count("*").alias("rows")
    )
    # The counts for a duplicate id combine several texts, so they must not be used for pruning.
    valid_counts = F.when(F.col("rows") == 1, F.col("own")).alias("own")
    with_counts = deduplicated.join(unique_block_counts, "doc_id", "left").select(
        "doc_id", "text", valid_counts
    )
    schema = (
        "doc_id long, n_shingles long, fingerprint binary, settled boolean, "
        "shingles array<long>, block array<long>, spare array<long>"
    )
    return materialize_to_storage(map_chunks(with_counts, sketcher.unsettled, schema))


def _get_bucket_members(sketches: DataFrame, shared_blocks: DataFrame) -> DataFrame:
    """Drop each sketch's most frequent blocks and return the members of blocks that are still shared.

    Each bucket's ``leader`` is its member with the highest ``typicality``.
    """
    blocks = sketches.select("doc_id", F.inline(F.arrays_zip("block", "spare")))
    by_sketch = Window.partitionBy("doc_id", _block_band())
    ranked = lookup(blocks, shared_blocks, ["block"], "inner").withColumns(
        {
            "rank": F.row_number().over(by_sketch.orderBy(F.desc("holders"), "block")),
            "typicality": F.sum("holders").over(by_sketch)
            + seeded_uniform(0, "doc_id"),
        }
    )
    prefix_blocks = materialize_to_storage(
        ranked.filter("rank > spare").select("block", "doc_id", "typicality")
    )
    buckets = prefix_blocks.groupBy("block").agg(
        F.max_by("doc_id", "typicality").alias("leader"),
        F.max("typicality").alias("typicality"),
        F.count("*").alias("members"),
    )
    leaders = materialize_to_storage(buckets.filter("members > 1").drop("members"))
    return materialize_to_storage(
        lookup(prefix_blocks.drop("typicality"), leaders, ["block"], "inner")
    )
