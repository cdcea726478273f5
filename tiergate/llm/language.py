"""Word-based language identification with character n-gram backoff.

A word in the vocabulary of any language is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean over its known character n-grams, using the largest n
that has a match. A text's score is the mean over its words (Jauhiainen, Lindén and Jauhiainen,
"HeLI, a word-based backoff method for language identification", 2016).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.llm.execution import (
    map_chunks,
    share,
    materialize_to_storage,
    make_text_udf,
)
from tiergate.llm.expressions import seeded_uniform, with_struct_fields
from tiergate.llm.words import WordSplitter, RaggedArray, WordBatch, letters

UNDETERMINED = "und"

# Features are keyed by n-gram size; this size is reserved for whole words.
_WORD_LEVEL = 0
_WORD_BOUNDARY = 0

# Smoothing: a feature unseen in a language is treated as this many times rarer than one seen once.
_UNSEEN_PENALTY = 10

_ENTRY_DTYPE = np.dtype([("language", np.int32), ("gain", np.float32)])


class _FeatureFrequencies(NamedTuple):
    """Lookup table from sorted feature hashes to their per-language entries.

    An entry's ``gain`` is its log frequency relative to that of an unseen feature.
    """

    features: np.ndarray
    entries: RaggedArray

    def find(self, features: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
        """Return the indices of the ``features`` found in the table, and their entries."""
        positions = self.features.searchsorted(features).clip(
            max=len(self.features) - 1
        )
        known_indices = np.flatnonzero(self.features[positions] == features)
        return known_indices, self.entries.take(positions[known_indices])


@dataclass(frozen=True)
class LanguageModel:
    """Per-language frequencies of every word and character n-gram in the training sample."""

    languages: tuple[str, ...]
    frequencies: dict[int, _FeatureFrequencies]

    def confidences(self, words: WordBatch) -> np.ndarray:
        """Return a text-by-language matrix of confidence scores in which each row sums to 1."""
        shape = len(words.hashes.offsets) - 1, len(self.languages)
        totals = np.zeros(shape)
        text_indices = words.hashes.owners()
        for word_indices, weights, entries in self._evidence(words):
            entry_counts = entries.lengths()
            flat_indices = (
                np.repeat(text_indices[word_indices] * shape[1], entry_counts)
                + entries.values["language"]
            )
            gains = np.repeat(weights, entry_counts) * entries.values["gain"]
            totals += np.bincount(flat_indices, gains, totals.size).reshape(shape)
        means = totals / np.maximum(words.hashes.lengths(), 1)[:, None]
        exp_scores = np.exp(means - means.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)

    def _evidence(
        self, words: WordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, RaggedArray]]:
        """Yield the word indices, weights and entries of known features at each backoff level."""
        known_indices, entries = self.frequencies[_WORD_LEVEL].find(words.hashes.values)
        yield known_indices, np.ones(len(known_indices)), entries
        unscored = np.delete(np.arange(len(words.starts)), known_indices)
        for size in range(max(self.frequencies), 0, -1):
            ngrams = _extract_character_ngrams(words.spellings.take(unscored), size)
            known_indices, entries = self.frequencies[size].find(ngrams.values)
            parent_indices = ngrams.owners()[known_indices]
            match_counts = np.bincount(parent_indices, minlength=len(unscored))
            yield unscored[parent_indices], 1 / match_counts[parent_indices], entries
            unscored = unscored[match_counts == 0]


def train_language_model(
    labelled_df: DataFrame,
    sample_bytes: int = 8_000_000,
    max_ngram_size: int = 4,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of a bounded, seeded sample.

    The ``sample_bytes`` budget is split equally between languages. Whole, distinct texts are
    sampled until a language's budget is reached, so each language gets at least one. The budget
    also bounds the model size; no features are pruned. Rows with no label or no letters are
    ignored. If no rows remain, the model is empty.
    """
    valid_df = labelled_df.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    ).filter(F.col("lang").isNotNull() & _has_letter(F.col("text")))
    sample_df = _sample_by_language(valid_df, sample_bytes, seed)
    partial_counts_df = map_chunks(
        sample_df.repartition(labelled_df.sparkSession.sparkContext.defaultParallelism),
        partial(_count_features, WordSplitter(letters), max_ngram_size),
        "lang string, size int, features array<long>, counts array<long>",
    )
    exploded_df = partial_counts_df.select(
        "lang", "size", F.inline(F.arrays_zip("features", "counts"))
    )
    counts = (
        exploded_df.groupBy("lang", "size", "features")
        .agg(F.sum("counts").alias("count"))
        .toArrow()
    )

    languages = tuple(sorted(counts["lang"].unique().to_pylist()))
    sizes = counts["size"].unique().to_pylist()
    counts_by_size = {size: counts.filter(pc.field("size") == size) for size in sizes}
    return LanguageModel(
        languages,
        {
            n: _build_frequency_table(rows, languages)
            for n, rows in counts_by_size.items()
        },
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1), predicted only from each row's full ``text``.

    Null texts and texts with no letters get ``und`` and 0, as do all texts if the model is empty.
    Ties go to the language that sorts first. Rows are scored independently, so duplicates are
    preserved and empty input gives empty output. Existing columns with these names are overwritten.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, least_score: float = 0.5
) -> DataFrame:
    """Return the rows whose language score is at least ``least_score``, without adding columns.

    Texts with no letters are always dropped. If the model is empty, all other rows are kept.
    """
    with_letters_df = docs.filter(_has_letter(F.col("text")))
    if not model.languages:
        return with_letters_df
    return with_letters_df.filter(
        _predict_language(docs, model)["score"] >= least_score
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_by_language(df: DataFrame, sample_bytes: int, seed: int) -> DataFrame:
    """Take a stratified sample: each language's lowest-``draw`` texts, up to its byte budget."""
    with_draw_df = df.withColumns(
        {"draw": seeded_uniform(seed, "text"), "bytes": F.octet_length("text")}
    )
    sizes_df = materialize_to_storage(
        with_draw_df.select("lang", "draw", "bytes").distinct()
    )
    totals_df = materialize_to_storage(
        sizes_df.groupBy("lang").agg(
            F.sum("bytes").alias("all"), F.min("draw").alias("min")
        )
    )
    bytes_per_language = sample_bytes / max(totals_df.count(), 1)

    # Downsample to about twice the budget first, so a large language never lands in one window
    # partition in full.
    candidates_df = sizes_df.join(totals_df, "lang").filter(
        F.col("draw") <= F.greatest(2 * bytes_per_language / F.col("all"), "min")
    )
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - F.col("bytes")
    within_budget_df = candidates_df.withColumn("before", preceding_bytes).filter(
        F.col("before") < bytes_per_language
    )
    cutoffs_df = materialize_to_storage(
        within_budget_df.groupBy("lang").agg(F.max("draw").alias("limit"))
    )
    sample_df = with_draw_df.join(cutoffs_df, "lang").filter(
        F.col("draw") <= F.col("limit")
    )
    return sample_df.select("lang", "text").distinct()


def _extract_character_ngrams(spellings: RaggedArray, size: int) -> RaggedArray:
    """Return each word's character n-grams, padding with boundary markers when ``size`` > 1."""
    padded = (
        spellings.prepended(_WORD_BOUNDARY).appended(_WORD_BOUNDARY)
        if size > 1
        else spellings
    )
    return padded.ngrams(size)


def _count_features(
    alphabet: WordSplitter, longest: int, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    rows = []
    for language in chunk["lang"].unique():
        words = alphabet.words(chunk["text"].filter(pc.equal(chunk["lang"], language)))
        for size in range(longest + 1):
            features = (
                words.hashes
                if size == _WORD_LEVEL
                else _extract_character_ngrams(words.spellings, size)
            )
            rows.append(
                (language, size, *np.unique(features.values, return_counts=True))
            )
    languages, sizes, features, counts = zip(*rows, strict=True)
    return pa.record_batch(
        {
            "lang": pa.array(languages, chunk["lang"].type),
            "size": pa.array(sizes, pa.int32()),
            "features": RaggedArray.of_arrays(features, np.uint64).to_arrow(),
            "counts": RaggedArray.of_arrays(counts, np.int64).to_arrow(),
        }
    )


def _build_frequency_table(
    counts_table: pa.Table, languages: tuple[str, ...]
) -> _FeatureFrequencies:
    language_ids = pc.index_in(counts_table["lang"], pa.array(languages)).to_numpy()
    hashes = counts_table["features"].to_numpy().view(np.uint64)
    counts = counts_table["count"].to_numpy()
    totals = np.bincount(language_ids, counts)
    entries = np.empty(len(counts), _ENTRY_DTYPE)
    entries["language"] = language_ids
    entries["gain"] = np.log(
        counts / totals[language_ids] * totals.max() * _UNSEEN_PENALTY
    )
    features, entry_counts = np.unique(hashes, return_counts=True)
    return _FeatureFrequencies(
        features,
        RaggedArray.of_lengths(
            entries[np.lexsort([language_ids, hashes])], entry_counts
        ),
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
    spark = docs.sparkSession
    broadcast_model = share(spark, model)
    splitter = WordSplitter(letters)

    def predict(texts: pa.Array) -> pa.Array:
        confidences = broadcast_model.value.confidences(splitter.words(texts))
        top_language = pa.array(broadcast_model.value.languages).take(
            confidences.argmax(axis=1)
        )
        language = pc.if_else(texts.is_valid(), top_language, UNDETERMINED)
        score = pc.if_else(texts.is_valid(), confidences.max(axis=1), 0.0)
        return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])

    scorable_text = F.when(_has_letter(F.col("text")), F.col("text"))
    return make_text_udf(spark, predict, "lang_pred string, score double")(
        scorable_text
    )
