"""Test that packing emits every token exactly once and is as efficient as naive best-fit."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.helpers import collect_row_counts, collect_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tiergate.llm.packing import best_fit_decreasing, pack_sequences, explode_pieces
from tiergate.llm.queries import packed_documents


def cut(doc_id, ids, window):
    for start in range(0, len(ids), window):
        yield doc_id, start, len(ids), np.array(
            ids[start : start + window], "<u4"
        ).tobytes()


def sequence_lengths(pieces_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(pieces_df, "sequence_id", "offset", "length")
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@given(
    st.integers(1, 70).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    capacity, lengths = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    windows = best_fit_decreasing(lengths, capacity)
    assert sorted(item for window in windows for item in window) == list(
        range(len(lengths))
    )
    assert sorted(
        sum(lengths[item] for item in window) for window in windows
    ) == sorted(bin_loads)


def test_packs_sample_documents_losslessly_with_minimal_padding(
    spark, larger_dir, ids_of
):
    pieces_df = packed_documents(spark, larger_dir)
    expected = [
        p
        for row in read_parquet_rows(larger_dir)
        for p in cut(row["doc_id"], ids_of(row["text"]), 2048)
    ]
    assert collect_row_counts(
        pieces_df, "doc_id", "start", "doc_tokens", "length", "ids_crc32"
    ) == Counter(
        (*piece, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for *piece, token_bytes in expected
    )
    lengths = sequence_lengths(pieces_df)
    assert max(lengths) == 2048 and np.mean(lengths) > 0.99 * 2048


def test_packs_edge_case_long_and_duplicate_rows_across_pools(
    spark, vocabulary, ids_of
):
    boundary_rows = [(20, "a " * 15), (21, "a " * 16), (22, "a " * 31)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *boundary_rows,
        (None, generate_text(20_000, 0)),
        *[(30, "again")] * 300,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sequences_df = pack_sequences(
        docs, vocabulary, 1, window=16, pad_id=9, pool_bytes=4000
    )
    pieces_df = explode_pieces(sequences_df)
    expected = Counter(
        piece for doc_id, text in rows for piece in cut(doc_id, ids_of(text), 16)
    )
    assert (
        collect_row_counts(pieces_df, "doc_id", "start", "doc_tokens", "token_ids")
        == expected
    )
    assert max(sequence_lengths(pieces_df)) == 16
    for n_tokens, token_bytes in collect_rows(sequences_df, "n_tokens", "token_ids"):
        assert np.frombuffer(token_bytes, "<u4")[n_tokens:].tolist() == [9] * (
            16 - n_tokens
        )


def test_packing_is_independent_of_partitioning_with_ties(spark, vocabulary):
    docs = make_numbered_documents(spark, ["a " * (n % 5) for n in range(200)])
    expected = collect_row_counts(
        explode_pieces(pack_sequences(docs, vocabulary, 1, window=8, pool_bytes=5000))
    )
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repacked_df = pack_sequences(
            docs.repartition(7), vocabulary, 1, window=8, pool_bytes=5000
        )
        assert collect_row_counts(explode_pieces(repacked_df)) == expected


def test_handles_empty_corpus(spark, vocabulary):
    assert explode_pieces(
        pack_sequences(make_numbered_documents(spark, []), vocabulary, 1)
    ).isEmpty()
