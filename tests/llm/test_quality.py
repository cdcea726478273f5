"""Test quality statistics and distances against brute-force results. Junk text is synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    uses_python_udf,
    read_parquet_rows,
    untouched,
    with_conflicting_columns,
)
from tiergate.llm.quality import (
    assess_quality,
    jensen_shannon_distance,
    build_language_references,
)
from tiergate.llm.queries import document_quality
from tiergate.sources.tables import read_table

BASE_STAT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_base_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + n for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def distance(left, right):
    p, q = (np.array(counts) / sum(counts) for counts in (left, right))
    kl_divergences = (
        np.sum(a[a > 0] * np.log2(2 * a[a > 0] / (p + q)[a > 0])) for a in (p, q)
    )
    return np.sqrt(sum(kl_divergences) / 2)


def run_quality_assessment(docs):
    return assess_quality(docs, build_language_references(docs))


def test_base_statistics_for_edge_case_long_and_repetitive_texts(spark, either_size):
    rng, ngram = random.Random(0), "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("a " * count for count in (7, 8, 9, 19, 20)),
        *(f"{ngram} i {ngram} i {generate_text(count, 1)}" for count in (41, 42)),
        "one\n\n \n \none\none\r\n#*$%&|<>@\none",
        *(
            "".join(rng.choices(["a ", "b\t", "a\n"], k=rng.randrange(200)))
            for _ in range(40)
        ),
        f"{generate_text(100_000, 2)} {generate_text(20_000, 2)}",
    ]
    result = run_quality_assessment(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    )
    assert Counter(collect_rows(result, "text", *BASE_STAT_COLUMNS)) == Counter(
        (t, *reference_base_statistics(t)) for t in texts
    )
    assert result.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()
    assert untouched(result, "n_words", "kept")


def test_jensen_shannon_distance_matches_formula(spark):
    pairs = [
        ([1, 0], [0, 5]),
        ([2, 4], [1, 2]),
        ([5, 0, 1, 0], [1, 3, 9, 0]),
        ([0, 0], [1, 1]),
    ]
    counts_df = spark.createDataFrame(pairs, "p array<long>, q array<long>")
    actual = collect_rows(
        counts_df.select(jensen_shannon_distance(F.col("p"), F.col("q")))
    )
    assert actual == [(1.0,), (0.0,), (pytest.approx(distance(*pairs[2])),), (None,)]


def test_sample_document_quality_matches_brute_force_and_labels(spark, larger_dir):
    rows = read_parquet_rows(larger_dir)
    result = document_quality(spark, larger_dir)
    actual_by_id = {row["doc_id"]: row for row in result.toArrow().to_pylist()}
    assert not uses_python_udf(result)
    for language in {row["lang"] for row in rows}:
        language_rows = [row for row in rows if row["lang"] == language]
        word_counts = Counter(
            word for row in language_rows for word in split_words(row["text"])
        )
        top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[
            :24
        ]

        def build_histogram(counts):
            top_counts = [counts[word] for word in top_words]
            return [*top_counts, counts.total() - sum(top_counts)]

        for row in language_rows:
            expected = distance(
                build_histogram(Counter(split_words(row["text"]))),
                build_histogram(word_counts),
            )
            assert actual_by_id[row["doc_id"]]["word_distance"] == pytest.approx(
                expected
            )
            assert tuple(
                actual_by_id[row["doc_id"]][name] for name in BASE_STAT_COLUMNS
            ) == reference_base_statistics(row["text"])

    labels = [
        row
        for row in read_parquet_rows(larger_dir, "labels")
        if not actual_by_id[row["doc_id"]]["base_failed"]
    ]
    kept_by_label = {
        q: [
            actual_by_id[row["doc_id"]]["kept"] for row in labels if row["quality"] == q
        ]
        for q in (0, 1)
    }
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.15


def test_distance_checks_reject_junk_but_skip_short_or_unknown_language_text(
    spark, larger_dir
):
    clean_text = next(
        row["text"] for row in read_parquet_rows(larger_dir) if row["doc_id"] == 9
    )
    noisy_text = " ".join(f"{word}###" for word in clean_text.split())
    cases = [
        (clean_text, "en", True),
        (clean_text, "fr", False),
        (clean_text.upper(), "en", False),
        (noisy_text, "en", False),
        (generate_text(400, 0), "en", False),
        (generate_text(49, 0), "en", True),
        (" ".join(map(str, range(10, 43))), "en", True),
        (" ".join(map(str, range(10, 44))), "en", False),
        (noisy_text, None, True),
        (noisy_text, "never seen", True),
    ]
    docs = documents(
        spark, [(n, text, language) for n, (text, language, _) in enumerate(cases)]
    )
    result = assess_quality(
        docs, build_language_references(read_table(spark, larger_dir, "documents"))
    )
    assert sorted(collect_rows(result, "doc_id", "kept")) == [
        (n, c[2]) for n, c in enumerate(cases)
    ]
    assert (
        collect_rows(result.filter("doc_id >= 8"), "class_distance", "word_distance")
        == [(None, None)] * 2
    )


def test_language_references_classify_characters_and_break_ties_by_word(spark):
    docs = make_numbered_documents(spark, ["b a é日 c c #É1.🎁"])
    ((_, class_frequencies, words, counts),) = collect_rows(
        build_language_references(docs, common_words=3)
    )
    assert class_frequencies == pytest.approx(np.array([6, 5, 1, 1, 1, 1, 1]) / 16)
    assert (words, counts) == (["c", "#É1.🎁", "a"], [2, 1, 1, 2])


def test_empty_input_returns_no_rows(spark):
    assert run_quality_assessment(make_numbered_documents(spark, [])).isEmpty()
