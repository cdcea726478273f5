"""Detect exact and edited copies of benchmark items in training text using seed-and-extend.

Seeds are the rare word n-grams of each item. They are joined to the n-grams of the documents, and
the passage around a document's seeds is aligned with the item word by word (Smith and Waterman,
"Identification of common molecular subsequences", 1981). Case and punctuation are ignored.

An n-gram is rare if it has a low probability given the corpus frequencies of its words. The
n-gram's own count is not used, since that would hide exactly the items that have leaked most often.
"""

from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.llm.bloom import build_bloom_filter, might_contain_expr, might_contain
from tiergate.llm.execution import (
    select_id_and_text,
    map_chunks,
    materialize_to_storage,
)
from tiergate.llm.words import WordSplitter, RaggedArray, letters_and_digits
from tiergate.operators.lookup import lookup
from tiergate.sources.sizing import is_broadcastable

# Alignment points for a matching word, and penalties for a substitution and an insertion or deletion.
MATCH, MISMATCH, GAP = 2, 1, 1

# Segment size and margin, in multiples of the item's length. Seed hits in one document segment share
# a passage, padded by the margin on both sides. This bounds passage length even in long documents.
_STRETCH, _MARGIN = 12, 3

_PAIR_COLUMNS = ["document", "doc_id", "item", "item_id"]


@dataclass(frozen=True)
class ContaminationThresholds:
    """Thresholds for selecting seeds and classifying an alignment as a copy.

    An n-gram of ``seed_words`` words is a seed if its probability at a given position is at most
    ``seed_chance``, or if it is in the rarer half of its item's n-grams. An alignment is a copy if
    it scores at least as much as an exact match of ``sure_words`` consecutive words, or of the
    whole item, or of the larger of ``item_share`` of the item and ``least_words`` words.
    """

    seed_words: int = 3
    seed_chance: float = 1e-9
    sure_words: int = 13
    item_share: float = 0.4
    least_words: int = 8

    def is_copy(self, points: Column, item_words: Column) -> Column:
        required_words = F.greatest(
            item_words * self.item_share, F.lit(self.least_words)
        )
        return points >= MATCH * F.least(
            required_words, F.lit(self.sure_words), item_words
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    Each row has ``doc_id``, ``item_id``, the ``points`` of their best local alignment, ``score``
    (those points as a fraction of an exact copy's), and the span in the document: ``start`` and
    ``end`` in code points, end exclusive. Ties go to the earliest alignment.

    Texts are never truncated. A null or empty text has no matches, and an item that is null or
    shorter than a seed is never matched. Null ids are reported as null. Duplicate rows in either
    table are reported once. If either table is empty, so is the result.
    """
    return _find_benchmark_matches(docs, benchmark, thresholds).drop("document")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: ContaminationThresholds = ContaminationThresholds(),
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not flag, unchanged.

    Ids may be null or duplicated. If the matches are too large to broadcast, a Bloom filter limits
    the shuffle to the rows that might be contaminated.
    """
    contaminated = materialize_to_storage(
        _find_benchmark_matches(docs, benchmark, thresholds)
        .select("document")
        .distinct()
    )
    join_key = _row_key(docs["doc_id"], docs["text"])
    if is_broadcastable(contaminated):
        return docs.join(
            F.broadcast(contaminated), join_key == contaminated["document"], "anti"
        )
    is_candidate = might_contain_expr(
        F.xxhash64(join_key), contaminated.select(F.xxhash64("document"))
    )
    false_positives = docs.filter(is_candidate).join(
        contaminated, join_key == contaminated["document"], "anti"
    )
    return docs.filter(~is_candidate).union(false_positives)


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the points of the best local alignment and its start and end word in the passage.

    The scoring matrix is filled row by row. Each cell is encoded as ``points * radix + start``, so
    taking a maximum also propagates the start position and no traceback is needed.
    """
    radix = len(passage) + 1
    zero_score_row = np.arange(radix)
    gap_penalties = GAP * radix * zero_score_row
    row = zero_score_row.copy()
    best = zero_score_row.copy()
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH * radix, -MISMATCH * radix
        )
        row[1:] = np.maximum(diagonal, row[1:] - GAP * radix)
        row = (
            np.maximum.accumulate(np.maximum(row, zero_score_row) + gap_penalties)
            - gap_penalties
        )
        np.maximum(best, row, out=best)
    end = int((best // radix).argmax())
    return *divmod(int(best[end]), radix), end


def _row_key(row_id: Column, text: Column) -> Column:
    """Build a key from the id and text hash to distinguish rows with null or duplicate ids."""
    return F.concat_ws(":", row_id.cast("string"), F.xxhash64(text).cast("string"))


def _find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    texts = select_id_and_text(docs).filter(F.col("text").isNotNull())
    item_text = F.col("text").cast("string")
    keyed_items = benchmark.select(
        _row_key(F.col("item_id"), item_text).alias("item"), "item_id", item_text
    )
    items = materialize_to_storage(keyed_items.distinct())
    segment_sizes = items.select(
        "item", (_STRETCH * F.length("text").cast("long")).alias("stretch")
    )
    seeds = materialize_to_storage(
        _select_seed_ngrams(items, texts, thresholds).join(segment_sizes, "item")
    )
    candidates = materialize_to_storage(
        _find_candidate_documents(texts, seeds, thresholds.seed_words)
    )
    passages = _extract_candidate_passages(candidates, seeds, items)
    alignments = map_chunks(
        passages,
        partial(_align_passages, WordSplitter(letters_and_digits)),
        f"{passages[_PAIR_COLUMNS].schema.toDDL()}, item_words long, points long, start long, end long",
    )
    matches = alignments.filter(
        thresholds.is_copy(F.col("points"), F.col("item_words"))
    )
    score = (F.col("points") / (MATCH * F.col("item_words"))).alias("score")
    sort_key = F.struct("points", -F.col("end"), "start")
    best_match = F.max_by(F.struct("points", score, "start", "end"), sort_key).alias(
        "best"
    )
    return (
        matches.groupBy(_PAIR_COLUMNS)
        .agg(best_match)
        .select("document", "doc_id", "item_id", "best.*")
    )


def _extract_candidate_passages(
    candidates: DataFrame, seeds: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the ``text`` around each group of nearby seed hits, its ``offset`` and the ``item_text``."""
    occurrences = candidates.select("document", F.inline(F.arrays_zip("ngram", "at")))
    seed_hits = lookup(occurrences, seeds, ["ngram"], "inner")
    by_segment = seed_hits.groupBy(
        "document", "item", F.floor(F.col("at") / F.col("stretch")).alias("n")
    )
    spans = materialize_to_storage(
        by_segment.agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    spans_with_items = lookup(
        spans, items.withColumnRenamed("text", "item_text"), ["item"], "inner"
    )
    margin = _MARGIN * F.length("item_text")
    offset = F.greatest(F.col("first") - margin, F.lit(0)).cast("int")
    passage = F.substring(
        "text", offset + 1, (F.col("last") + margin - offset).cast("int")
    )
    return spans_with_items.join(candidates, "document").select(
        *_PAIR_COLUMNS, "item_text", offset.alias("offset"), passage.alias("text")
    )


def _select_seed_ngrams(
    items: DataFrame, texts: DataFrame, thresholds: ContaminationThresholds
) -> DataFrame:
    """Select each item's rare n-grams as seeds, returning distinct (``ngram``, ``item``) rows."""
    ngram_size = thresholds.seed_words
    splitter = WordSplitter(letters_and_digits)

    def tokenize(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = splitter.words(chunk["text"]).hashes
        hash_columns = {
            "word": words.to_arrow(),
            "ngram": words.ngrams(ngram_size).to_arrow(),
        }
        return pa.record_batch({"item": chunk["item"], **hash_columns})

    tokenized = map_chunks(
        items, tokenize, "item string, word array<long>, ngram array<long>"
    )
    exploded = tokenized.filter(F.size("word") >= ngram_size).select(
        "item", F.posexplode(F.arrays_zip("word", "ngram")).alias("position", "here")
    )
    words = materialize_to_storage(exploded.select("item", "position", "here.*"))

    word_counts = materialize_to_storage(_count_words(texts, words.select("word")))
    total_words = (
        word_counts.filter(F.isnull("word")).agg(F.sum("count")).first()[0] or 0
    )
    word_log_prob = F.log((F.coalesce("count", F.lit(0)) + 1) / (total_words + 1))
    by_item = Window.partitionBy("item")
    ngram_log_prob = F.sum(word_log_prob).over(
        by_item.orderBy("position").rowsBetween(0, ngram_size - 1)
    )
    scored = (
        lookup(words, word_counts, ["word"])
        .withColumn("chance", ngram_log_prob)
        .dropna(subset="ngram")
    )
    ranked = scored.withColumn("rank", F.percent_rank().over(by_item.orderBy("chance")))
    is_rare = (F.col("chance") <= log(thresholds.seed_chance)) | (F.col("rank") <= 0.5)
    return ranked.filter(is_rare).select("ngram", "item").distinct()


def _count_words(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the corpus ``count`` of each vocabulary ``word``; a null word holds the corpus total."""
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(vocabulary)
    )
    splitter = WordSplitter(letters_and_digits)

    def count_chunk_words(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = splitter.words(chunk["text"]).hashes.values
        matched_words, counts = np.unique(
            words[might_contain(bloom_filter.value, words)], return_counts=True
        )
        word_column = pa.concat_arrays(
            [pa.array(matched_words.view(np.int64)), pa.nulls(1, pa.int64())]
        )
        return pa.record_batch(
            {"word": word_column, "count": np.append(counts, len(words))}
        )

    partial_counts = map_chunks(
        texts.select("text"), count_chunk_words, "word long, count long"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _find_candidate_documents(
    texts: DataFrame, seeds: DataFrame, seed_words: int
) -> DataFrame:
    """Return documents that may contain a seed, with each hit's ``ngram`` and position (``at``)."""
    bloom_filter = texts.sparkSession.sparkContext.broadcast(
        build_bloom_filter(seeds.select("ngram"))
    )
    splitter = WordSplitter(letters_and_digits)

    def filter_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
        words = splitter.words(chunk["text"])
        ngrams = words.hashes.ngrams(seed_words)
        hits = np.flatnonzero(might_contain(bloom_filter.value, ngrams.values))
        hit_ngrams = RaggedArray(ngrams.values[hits], hits.searchsorted(ngrams.offsets))
        first_word_indices = (
            hits + (words.hashes.offsets - ngrams.offsets)[hit_ngrams.owners()]
        )
        hit_positions = RaggedArray(
            words.starts[first_word_indices], hit_ngrams.offsets
        )
        with_ngrams = chunk.append_column("ngram", hit_ngrams.to_arrow())
        return with_ngrams.append_column("at", hit_positions.to_arrow()).filter(
            hit_ngrams.lengths() > 0
        )

    candidates = map_chunks(
        texts,
        filter_chunk,
        "doc_id long, text string, ngram array<long>, at array<long>",
    )
    keyed_candidates = candidates.withColumn(
        "document", _row_key(F.col("doc_id"), F.col("text"))
    )
    return keyed_candidates.dropDuplicates(["document"])


def _align_passages(alphabet: WordSplitter, chunk: pa.RecordBatch) -> pa.RecordBatch:
    items = alphabet.words(chunk["item_text"]).hashes
    passages = alphabet.words(chunk["text"])
    alignments = map(smith_waterman, items.split(), passages.hashes.split())
    points, start, end = np.array(list(alignments), np.int64).T
    word_offsets = passages.hashes.offsets[:-1]
    char_offsets = chunk["offset"].to_numpy()
    word_ends = passages.starts + passages.spellings.lengths()
    return pa.record_batch(
        {
            **{name: chunk[name] for name in _PAIR_COLUMNS},
            "item_words": items.lengths(),
            "points": points,
            "start": char_offsets + passages.starts[word_offsets + start],
            "end": char_offsets + word_ends[word_offsets + end - 1],
        }
    )
