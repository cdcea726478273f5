"""Test that the token store round-trips tokenizer output and uses the configured Parquet layout."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.helpers import collect_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    get_physical_plan,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tiergate.llm.queries import stored_tokens
from tiergate.llm.token_store import TokenStoreLayout, write_token_store

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def list_token_files(path: str) -> list[Path]:
    return sorted(Path(path, "tokens").glob("*.parquet"))


def test_sample_documents_round_trip_in_order(spark, sample_dir, destination, ids_of):
    tokens_by_doc = {
        row["doc_id"]: ids_of(row["text"]) for row in read_parquet_rows(sample_dir)
    }
    doc_ids = sorted(tokens_by_doc)
    offsets = accumulate((len(tokens_by_doc[n]) for n in doc_ids), initial=0)
    checksums = {
        n: zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        for n, ids in tokens_by_doc.items()
    }
    with settings(spark, NO_COALESCE_SETTINGS):
        actual = sorted(collect_rows(stored_tokens(spark, sample_dir, destination)))
    assert actual == [
        (n, start, len(tokens_by_doc[n]), checksums[n])
        for n, start in zip(doc_ids, offsets)
    ]

    files = list_token_files(destination)
    stored_rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1
    assert [(row["doc_id"], row["token_ids"]) for row in stored_rows] == sorted(
        tokens_by_doc.items()
    )


def test_edge_case_long_and_duplicate_rows_round_trip(
    spark, destination, vocabulary, ids_of
):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, generate_text(200_000, 0)),
        *[(60, "a")] * 2,
        (60, "b"),
    ]
    docs = with_conflicting_columns(documents(spark, reversed(rows)))
    result = (
        write_token_store(docs, destination, vocabulary, 1).documents().orderBy("start")
    )
    assert collect_rows(result, "doc_id", "token_ids") == [
        (n, ids_of(text)) for n, text in rows
    ]


@pytest.mark.parametrize(
    ("encoding", "name"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_encoding_row_groups_and_page_index(
    spark, destination, vocabulary, ids_of, encoding, name
):
    texts = [generate_text(150, seed) for seed in range(600)]
    layout = TokenStoreLayout(encoding, row_group_bytes=100_000, page_rows=10)
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        store = write_token_store(
            make_numbered_documents(spark, texts), destination, vocabulary, 1, layout
        )
    (metadata,) = map(pq.read_metadata, list_token_files(destination))
    row_groups = [metadata.row_group(i) for i in range(metadata.num_row_groups)]
    assert len(row_groups) > 2
    for row_group in row_groups:
        doc_ids = row_group.column(1)
        token_ids = row_group.column(4)
        assert (
            name in token_ids.encodings and "DELTA_BINARY_PACKED" in doc_ids.encodings
        )
        assert doc_ids.has_column_index and token_ids.has_offset_index
        assert token_ids.total_compressed_size < 1.2 * layout.row_group_bytes

    assert collect_rows(store.documents().filter("doc_id = 333"), "token_ids") == [
        (ids_of(texts[333]),)
    ]
    assert "EqualTo(doc_id,333)" in get_physical_plan(
        store.documents().filter("doc_id = 333")
    )
    assert "token_ids" not in get_physical_plan(store.index())

    filtered_df = spark.read.parquet(f"{destination}/tokens").filter("doc_id = 333")
    filtered_df.collect()
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= layout.page_rows


def test_spans_match_token_stream_slices(spark, destination, vocabulary, ids_of):
    texts = [generate_text(seed % 7, seed) for seed in range(80)]
    stream = [token for text in texts for token in ids_of(text)]
    with settings(spark, NO_COALESCE_SETTINGS):
        store = write_token_store(
            make_numbered_documents(spark, texts), destination, vocabulary, 1
        )
    for start, stop in (
        (0, 1),
        (5, 5),
        (137, 420),
        (len(stream) - 3, 10**6),
        (10**6, 10**7),
    ):
        span_rows = collect_rows(store.span(start, stop).orderBy("start"), "token_ids")
        assert [token for (ids,) in span_rows for token in ids] == stream[start:stop]


def test_empty_store_is_readable_and_not_overwritten(spark, destination, vocabulary):
    store = write_token_store(
        make_numbered_documents(spark, []), destination, vocabulary, 1
    )
    assert store.documents().isEmpty() and store.span(0, 9).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(
            make_numbered_documents(spark, ["new"]), destination, vocabulary, 1
        )
