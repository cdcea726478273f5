"""Quality filters based on text statistics and divergence from per-language distributions.

Each text has two histograms: character counts by class, and counts of its language's most common
words. Each is compared by Jensen-Shannon distance with the reference histogram over all documents
in that language. This flags symbol spam, all-caps text, tables and keyword lists.

Only built-in Spark functions are used. Only word counts are shuffled, never the texts.
"""

from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiergate.functions.names import unique_column_name
from tiergate.llm.execution import materialize_to_storage
from tiergate.llm.expressions import let, with_struct_fields
from tiergate.operators.lookup import lookup

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# In Java regular expressions this matches ASCII whitespace only.
_WHITESPACE = r"\s"
_SYMBOLS = r"#*$%&|<>"

# Character classes in histogram order: plain (non-upper-case) letters, whitespace, each of
# _MARKED_CLASSES (excluding characters in an earlier class), and everything else.
_PLAIN_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_MARKED_CLASSES = (_SYMBOLS, r"\p{Lu}\p{Lt}", r"\p{N}", r"\p{P}")
_SPACE_CLASS, _SYMBOL_CLASS = 1, 2


@dataclass(frozen=True)
class DivergenceLimit:
    """Threshold on the distance between a histogram of ``n`` observations and its reference.

    The check is skipped below ``least`` observations. Otherwise the maximum squared distance is
    ``distance**2 + noise / n``, which allows for sampling noise in short, good-quality texts.
    """

    least: int
    distance: float
    noise: float

    def is_exceeded(self, distance: Column, n: Column) -> Column:
        max_distance = F.sqrt(self.distance**2 + F.try_divide(F.lit(self.noise), n))
        return F.coalesce((n >= self.least) & (distance > max_distance), F.lit(False))


CHARACTER_LIMIT = DivergenceLimit(least=100, distance=0.2, noise=10)
WORD_LIMIT = DivergenceLimit(least=50, distance=0.25, noise=12)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the distance (0 to 1) between two count arrays, or null if either sums to zero."""

    def kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(p)

    terms = F.zip_with(
        _normalise_counts(left),
        _normalise_counts(right),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return F.sqrt(F.abs(_array_sum(terms)) / 2)


def build_language_references(docs: DataFrame, common_words: int = 24) -> DataFrame:
    """Build reference histograms for each non-null ``lang`` from all of its texts.

    ``class_shares`` is the squared mean of the square roots of each text's character class
    proportions. Unlike a plain sum, this is robust to low-quality outliers. ``word_counts`` has
    an entry for each of the language's ``common_words`` (not normalised; ties go to the word that
    sorts first) and a final entry for all other words.
    """
    texts_df = docs.select(_language(), _text().alias("text")).filter(
        F.col("lang").isNotNull()
    )
    shares = _normalise_counts(_count_character_classes(F.col("text")))
    class_shares_df = texts_df.select(
        "lang", F.posexplode(shares).alias("class", "share")
    )
    mean_shares_df = class_shares_df.groupBy("lang", "class").agg(
        (F.avg(F.sqrt("share")) ** 2).alias("share")
    )
    sorted_shares = F.sort_array(F.collect_list(F.struct("class", "share")))
    class_histograms_df = mean_shares_df.groupBy("lang").agg(
        sorted_shares["share"].alias("class_shares")
    )

    words_df = texts_df.select(
        "lang", F.explode(_split_on_whitespace(F.col("text"))).alias("word")
    )
    counts_df = materialize_to_storage(
        words_df.filter(F.col("word") != "").groupBy("lang", "word").count()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    top_words_df = (
        counts_df.withColumn("rank", rank)
        .filter(F.col("rank") <= common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")
        )
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    other_count = F.col("total") - _array_sum(F.col("top.count")).cast("long")
    word_histograms_df = top_words_df.join(totals_df, "lang").select(
        "lang",
        F.col("top.word").alias("common_words"),
        F.array_append("top.count", other_count).alias("word_counts"),
    )
    return materialize_to_storage(class_histograms_df.join(word_histograms_df, "lang"))


def assess_quality(
    docs: DataFrame,
    references_df: DataFrame,
    character_limit: DivergenceLimit = CHARACTER_LIMIT,
    word_limit: DivergenceLimit = WORD_LIMIT,
) -> DataFrame:
    """Add statistics for each full ``text``, distances from its ``lang`` reference, and flags.

    Words are split on ASCII whitespace. The statistics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated 8-gram). ``base_failed`` is true for texts with
    fewer than 20 words or more than 30% repeated words. ``kept`` is true unless the text fails
    those base rules or its ``class_distance`` or ``word_distance`` exceeds the limit.

    A null text is treated as empty. If ``lang`` is null or has no reference, the distances are null
    and only the base rules apply. Rows are assessed independently, so duplicates are preserved and
    empty input gives empty output. Existing columns with the output names are overwritten.
    """
    join_key = unique_column_name("_language", docs)
    reference_col = unique_column_name("_reference", docs)
    histograms = F.struct("class_shares", "common_words", "word_counts").alias(
        reference_col
    )
    lookup_df = references_df.select(F.col("lang").alias(join_key), histograms)
    joined_df = lookup(docs.withColumn(join_key, _language()), lookup_df, [join_key])

    def add_quality_flags(metrics: Column) -> Column:
        n_words = metrics["n_words"]
        is_repetitive = 100 * metrics["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
        base_failed = (n_words < MIN_WORDS) | is_repetitive
        is_character_outlier = character_limit.is_exceeded(
            metrics["class_distance"], F.length(_text())
        )
        is_word_outlier = word_limit.is_exceeded(metrics["word_distance"], n_words)
        passes_checks = ~(base_failed | is_character_outlier | is_word_outlier)
        return metrics.withField("base_failed", base_failed).withField(
            "kept", passes_checks
        )

    assessment = let(
        _compute_text_metrics(_text(), F.col(reference_col)), add_quality_flags
    )
    return with_struct_fields(joined_df, assessment).drop(join_key, reference_col)


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _language() -> Column:
    return F.col("lang").cast("string")


def _split_on_whitespace(text: Column) -> Column:
    """Split on each whitespace character; the result may contain empty strings."""
    return F.split(text, _WHITESPACE)


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda acc, x: acc + x)


def _normalise_counts(counts: Column) -> Column:
    def divide_by_total(values: Column) -> Column:
        return let(
            _array_sum(values),
            lambda total: F.transform(values, lambda n: F.try_divide(n, total)),
        )

    return let(counts, divide_by_total)


def _compute_text_metrics(text: Column, reference: Column) -> Column:
    def build_metrics(words: Column, class_counts: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(text) - class_counts[_SPACE_CLASS],
            "n_symbols": class_counts[_SYMBOL_CLASS],
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_repeated_words(words),
        }
        # Copy the common words out of the row once to avoid decoding them on every comparison.
        common_words = F.transform(reference["common_words"], lambda word: word)
        word_counts = let(common_words, partial(_count_common_words, words))
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items()),
            jensen_shannon_distance(class_counts, reference["class_shares"]).alias(
                "class_distance"
            ),
            jensen_shannon_distance(word_counts, reference["word_counts"]).alias(
                "word_distance"
            ),
        )

    words_expr = F.array_remove(_split_on_whitespace(text), "")
    return let(
        words_expr,
        lambda words: let(
            _count_character_classes(text), partial(build_metrics, words)
        ),
    )


def _count_character_classes(text: Column) -> Column:
    """Count characters per class by removing each class in turn and measuring the length change.

    Spaces and a-z are removed first as a fast path: listed explicitly, they are matched with a
    lookup table, and little text remains for the other patterns.
    """

    def count_classes(remaining: Column, classes: tuple[str, ...]) -> Column:
        if not classes:
            return F.array(F.length(remaining))

        def prepend_removed_count(stripped: Column) -> Column:
            return F.array_prepend(
                count_classes(stripped, classes[1:]),
                F.length(remaining) - F.length(stripped),
            )

        return let(
            F.regexp_replace(remaining, f"[{classes[0]}]+", ""), prepend_removed_count
        )

    def merge_fast_path_counts(n_spaces: Column, counts: Column) -> Column:
        letter_and_space_counts = F.array(
            counts[0] - n_spaces + counts[1], n_spaces + counts[2]
        )
        return F.concat(letter_and_space_counts, F.slice(counts, 4, F.size(counts)))

    raw_counts = count_classes(
        text, (f" {ascii_lowercase}", _PLAIN_LETTERS, _WHITESPACE, *_MARKED_CLASSES)
    )
    n_spaces_expr = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))
    return let(
        n_spaces_expr,
        lambda n_spaces: let(raw_counts, partial(merge_fast_path_counts, n_spaces)),
    )


def _count_common_words(words: Column, common: Column) -> Column:
    def build_histogram(ranks: Column) -> Column:
        common_counts = F.transform(
            common, lambda _, i: F.size(ranks) - F.size(F.array_remove(ranks, i + 1))
        )
        return F.array_append(common_counts, F.size(words) - F.size(ranks))

    ranks = F.transform(words, lambda word: F.array_position(common, word).cast("int"))
    return let(F.array_remove(ranks, 0), build_histogram)


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda array: F.size(array) - F.size(F.array_distinct(array)))


def _count_duplicate_lines(text: Column) -> Column:
    return _count_duplicates(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE}]"))
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams of length ``REPEAT_WINDOW``.

    Sorting makes duplicate n-grams adjacent. The sort is skipped if all n-gram hashes are distinct.
    """

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            prev_text, next_text = (
                F.get(sorted_ngrams, i + offset)["window"] for offset in (-1, 1)
            )
            return (ngram["window"] == prev_text) | (ngram["window"] == next_text)

        def count_distinct_positions(starts: Column) -> Column:
            gaps = F.transform(starts, lambda start, i: start - F.get(starts, i - 1))
            return _array_sum(
                F.transform(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW)))
            )

        return let(
            F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"]),
            count_distinct_positions,
        )

    def build_ngram(start: Column) -> Column:
        ngram_text = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(ngram_text.alias("window"), start.alias("start"))

    ngrams = F.transform(
        F.sequence(F.lit(1), F.size(words) - (REPEAT_WINDOW - 1)), build_ngram
    )
    may_have_duplicates = (F.size(words) > REPEAT_WINDOW) & (
        _count_duplicates(_hash_windows(words)) > 0
    )
    return F.when(
        may_have_duplicates, let(F.sort_array(ngrams), count_covered_words)
    ).otherwise(0)


def _hash_windows(words: Column, size: int = REPEAT_WINDOW) -> Column:
    """Hash the window of up to ``size`` words at each position by recursively combining halves."""
    if size == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        return F.transform(
            half_hashes,
            lambda left, i: F.xxhash64(left, F.get(half_hashes, i + size // 2)),
        )

    return let(_hash_windows(words, size // 2), combine_halves)
