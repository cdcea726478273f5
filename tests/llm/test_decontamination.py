"""Test that decontamination finds exact and fuzzy benchmark matches and keeps clean documents."""

import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import collect_row_counts, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_numbered_documents,
    generate_text,
    read_parquet_rows,
    untouched,
    with_conflicting_columns,
)
from tiergate.llm.bloom import might_contain_expr
from tiergate.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from tiergate.llm.queries import benchmark_leaks

BENCHMARK_ITEM = generate_text(40, 100)


def benchmark(spark, *items):
    return spark.createDataFrame(list(items), "item_id long, text string")


def surround_with_filler(passage, seed=0):
    return f"É🎁 {generate_text(150, seed)} {passage} {generate_text(150, seed + 1)}"


def best_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal_score = scores[i, j] + (2 if item[i] == passage[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    return scores.max()


@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 4), max_size=25)
)
def test_smith_waterman_matches_full_matrix_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == best_alignment_score(item, passage)
        == best_alignment_score(item, passage[start:end])
    )


def test_detects_exact_reformatted_edited_and_partial_copies(spark, either_size):
    words = BENCHMARK_ITEM.split()
    copies = [
        BENCHMARK_ITEM,
        ",\n".join(words).upper(),
        " ".join(
            "other" if n % 4 == 3 and n < 39 else word for n, word in enumerate(words)
        ),
        " ".join([*words[:12], *words[15:28], "three", "more", "words", *words[28:]]),
        " ".join(words[10:23]),
    ]
    non_matches = [" ".join(words[10:22]), " ".join(sorted(words)), ""]
    texts = [
        surround_with_filler(passage, seed)
        for seed, passage in enumerate(copies + non_matches)
    ]
    matches = sorted(
        find_contamination(
            make_numbered_documents(spark, texts), benchmark(spark, (7, BENCHMARK_ITEM))
        ).collect()
    )
    assert [texts[row.doc_id][row.start : row.end] for row in matches] == copies
    assert [row.points for row in matches] == [80, 80, 53, 68, 26]
    assert [row.score for row in matches] == [row.points / 80 for row in matches]


def test_edited_copies_match_brute_force_alignment(spark):
    items = [generate_text(length, 100 + length) for length in (15, 25, 40)]
    texts = [
        f"{generate_text(20, n)} {apply_random_edits(items[n % 3], n // 6, n)} {generate_text(9, -n)}"
        for n in range(60)
    ]
    expected = {
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(map(str.split, items))
        if (score := best_alignment_score(item, text.split()))
        >= 2 * min(max(0.4 * len(item), 8), 13)
    }
    matches_df = find_contamination(
        make_numbered_documents(spark, texts), benchmark(spark, *enumerate(items))
    )
    assert (
        set(collect_rows(matches_df, "doc_id", "item_id", "points")) == expected
        and len(expected) > 50
    )


def test_finds_full_match_at_any_offset(spark):
    texts = [
        f"{generate_text(offset, 0)} {BENCHMARK_ITEM} {generate_text(200, 1)}"
        for offset in range(0, 1200, 9)
    ]
    matches_df = find_contamination(
        make_numbered_documents(spark, texts), benchmark(spark, (1, BENCHMARK_ITEM))
    )
    expected = [
        (doc_id, 1.0, text.index(BENCHMARK_ITEM)) for doc_id, text in enumerate(texts)
    ]
    assert sorted(collect_rows(matches_df, "doc_id", "score", "start")) == expected


def test_reports_earliest_best_match_among_distant_copies(spark):
    partial_copy = " ".join(BENCHMARK_ITEM.split()[:20])
    text = f" {generate_text(20_000, 0)} ".join(
        [partial_copy, BENCHMARK_ITEM, partial_copy, BENCHMARK_ITEM]
    )
    matches_df = find_contamination(
        make_numbered_documents(spark, [text]), benchmark(spark, (1, BENCHMARK_ITEM))
    )
    assert collect_rows(matches_df, "points", "start") == [
        (80, text.index(BENCHMARK_ITEM))
    ]


def test_detects_high_frequency_benchmark_item(spark, either_size):
    docs = make_numbered_documents(
        spark, [BENCHMARK_ITEM] * 200 + [generate_text(30, 1)]
    )
    assert collect_rows(
        drop_contaminated(docs, benchmark(spark, (1, BENCHMARK_ITEM))), "doc_id"
    ) == [(200,)]


def test_sample_documents_match_substring_search(spark, larger_dir):
    def load_normalized_texts(table_name, id_col):
        return {
            row[id_col]: re.sub(r"\W+", " ", f" {row['text']} ".lower())
            for row in read_parquet_rows(larger_dir, table_name)
        }

    texts = load_normalized_texts("documents", "doc_id")
    items = load_normalized_texts("benchmark", "item_id")
    expected = [
        (n, i) for n, text in texts.items() for i, item in items.items() if item in text
    ]
    assert (
        collect_row_counts(benchmark_leaks(spark, larger_dir), "doc_id", "item_id")
        == Counter(expected)
        != {}
    )


def test_handles_edge_case_long_tied_and_duplicate_rows(spark, either_size):
    long_prefix = f"{generate_text(200_000, 0)} "
    contaminated_rows = [
        *[(1, f"{BENCHMARK_ITEM} and {BENCHMARK_ITEM}")] * 2,
        (None, long_prefix + BENCHMARK_ITEM),
        (2, "Just three words!"),
    ]
    clean_rows = [*((None, text) for text in EDGE_CASE_TEXTS), (1, "shares only an id")]
    docs = with_conflicting_columns(documents(spark, contaminated_rows + clean_rows))
    items = [
        *[(None, BENCHMARK_ITEM)] * 2,
        (1, None),
        (2, ""),
        (3, "two words"),
        (4, "just three words"),
    ]
    benchmark_df = with_conflicting_columns(benchmark(spark, *items))
    match_counts = collect_row_counts(
        find_contamination(docs, benchmark_df), "doc_id", "item_id", "start"
    )
    assert match_counts == Counter(
        [(1, None, 0), (None, None, len(long_prefix)), (2, 4, 0)]
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert collect_row_counts(clean_df, "doc_id", "text") == Counter(
        clean_rows
    ) and untouched(clean_df)


def test_handles_empty_corpus_or_benchmark(spark):
    assert find_contamination(
        make_numbered_documents(spark, []), benchmark(spark, (1, BENCHMARK_ITEM))
    ).isEmpty()
    assert (
        drop_contaminated(
            make_numbered_documents(spark, [BENCHMARK_ITEM]), benchmark(spark)
        ).count()
        == 1
    )


def test_largest_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    num_keys, key = 600_000, F.xxhash64("id")
    filtered_df = spark.range(3 * num_keys).filter(
        might_contain_expr(key, spark.range(num_keys).select(key))
    )
    true_positives, total = filtered_df.select(
        F.count_if(F.col("id") < num_keys), F.count("*")
    ).first()
    assert true_positives == num_keys and total - true_positives < num_keys / 1000
