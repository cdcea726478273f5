"""Test that shards are evenly sized and preserve the corpus's source distribution."""

from collections import Counter
from pathlib import Path
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_row_counts, collect_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    read_parquet_rows,
    untouched,
    with_conflicting_columns,
)
from tiergate.llm.expressions import seeded_uniform
from tiergate.llm.queries import document_shards
from tiergate.llm.sharding import interleave, write_shards

SOURCE_ROW_COUNTS = {"hot": 1203, "middle": 410, None: 77, "small": 9, "single": 1}


@pytest.fixture
def mixed(spark):
    sources = Counter(SOURCE_ROW_COUNTS).elements()
    return documents(
        spark, [(n, f"text {n}", "en", source) for n, source in enumerate(sources)]
    )


def assert_balanced_and_contiguous(sharded_df, num_shards):
    assignments = collect_rows(sharded_df, "shard", "slot")
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert sorted(assignments) == [
        (n, slot) for n, size in enumerate(sizes) for slot in range(size)
    ]


def test_rows_are_ordered_by_fractional_rank(mixed, either_size):
    random_cols = seeded_uniform(3, "doc_id", "text").alias("draw"), seeded_uniform(
        3, F.xxhash64("source")
    )
    source_counts, fractional_ranks = Counter(), []
    for _, phase, source, doc_id in sorted(
        collect_rows(mixed.select(*random_cols, "source", "doc_id"))
    ):
        fractional_ranks.append(
            ((source_counts[source] + phase) / SOURCE_ROW_COUNTS[source], doc_id)
        )
        source_counts[source] += 1
    sharded_df = interleave(mixed, 7, seed=3)
    ordered_ids = [
        doc_id
        for _, _, doc_id in sorted(collect_rows(sharded_df, "shard", "slot", "doc_id"))
    ]
    assert ordered_ids == [doc_id for _, doc_id in sorted(fractional_ranks)]
    assert_balanced_and_contiguous(sharded_df, 7)


def test_every_shard_preserves_source_distribution(mixed):
    actual = collect_row_counts(interleave(mixed, 10), "shard", "source")
    assert all(
        abs(actual[n, name] - SOURCE_ROW_COUNTS[name] / 10) < 2
        for n in range(10)
        for name in SOURCE_ROW_COUNTS
    )


def test_order_depends_on_seed_but_not_partitioning(spark, mixed):
    expected = collect_row_counts(interleave(mixed, 5))
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_row_counts(interleave(mixed.repartition(5), 5)) == expected
    assert collect_row_counts(interleave(mixed, 5, seed=1)) != expected


def test_single_row_sources_are_distributed_across_shards(spark):
    docs = documents(
        spark, [(n, "", "en", "big" if n % 2 else str(n)) for n in range(2000)]
    )
    big_source_counts = collect_row_counts(
        interleave(docs, 4).filter("source = 'big'"), "shard"
    )
    assert all(200 < big_source_counts[(shard,)] < 300 for shard in range(4))


def test_sharding_preserves_sample_document_contents(spark, sample_dir):
    result = document_shards(spark, sample_dir)
    contents = {
        row["doc_id"]: row["text"].encode() for row in read_parquet_rows(sample_dir)
    }
    expected = [
        (n, len(text) + 16, crc32(text), "rows", None) for n, text in contents.items()
    ]
    assert collect_row_counts(
        result, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(expected)
    assert_balanced_and_contiguous(result, 40)


def test_handles_edge_case_long_and_duplicate_rows_with_more_shards_than_rows(spark):
    rows = [
        *((None, text, None, None) for text in EDGE_CASE_TEXTS),
        *[(1, "same")] * 4,
        (2, "x" * 10**6),
    ]
    docs = documents(spark, rows)
    sharded_df = interleave(with_conflicting_columns(docs), 20)
    assert collect_row_counts(sharded_df, *docs.columns) == collect_row_counts(docs)
    assert_balanced_and_contiguous(sharded_df, 20)
    assert untouched(sharded_df, "shard", "slot")


def test_written_shards_are_in_slot_order(spark, mixed, destination):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_shards(interleave(mixed, 2), destination)
    for shard in range(2):
        files = sorted(Path(destination, f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(850))


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert interleave(make_numbered_documents(spark, []), 4).isEmpty()
    with pytest.raises(ValueError):
        interleave(make_numbered_documents(spark, ["a"]), 0)
