"""Test that each stage of the corpus pipeline is applied. Credentials in the test data are fake."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import collect_row_counts, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_numbered_documents,
    get_physical_plan,
    generate_text,
    untouched,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(30, 100)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_pipeline_packs_only_clean_text(spark, data_dir, ids_of):
    clean_texts = {n: generate_text(100 * (1 + n % 9), n) for n in range(30)}
    dirty_texts = {
        30: "12 34 !!",
        31: None,
        32: clean_texts[3],
        33: apply_random_edits(clean_texts[4], 5, 0),
        34: f"{generate_text(60, 50)} {apply_random_edits(BENCHMARK_ITEM, 3, 0)} {generate_text(60, 51)}",
        35: f"{generate_text(60, 52)} password = made-up-value",
    }
    documents(spark, (clean_texts | dirty_texts).items()).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    tokens_by_doc = {}
    for doc_id, _, token_bytes in sorted(
        collect_rows(
            corpus_pipeline.run(spark, data_dir), "doc_id", "start", "token_ids"
        )
    ):
        tokens_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, "<u4").tolist()
        )
    expected = clean_texts | {35: f"{generate_text(60, 52)} password = [REDACTED]"}
    assert tokens_by_doc == {doc_id: ids_of(text) for doc_id, text in expected.items()}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_long_and_duplicate_rows(spark, data_dir, name):
    text_rows = [
        *enumerate(EDGE_CASE_TEXTS[3:]),
        (None, "no id"),
        (20, generate_text(50_000, 0)),
        (21, "twice"),
    ]
    blank_rows = [(10 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS[:3])]
    rows = [*text_rows, (21, "twice"), *blank_rows]
    docs = with_conflicting_columns(
        documents(spark, [(*rows[0], None, None), *rows[1:]])
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    if name == "packing":
        assert collect_row_counts(result_df.filter("start = 0"), "doc_id") == Counter(
            (n,) for n, _ in rows
        )
        return
    expected = {
        "language_id": [*text_rows, (21, "twice")],
        "ngram_jaccard_join": text_rows + blank_rows,
    }
    assert collect_row_counts(result_df, "doc_id", "text") == Counter(
        expected.get(name, rows)
    )
    assert result_df.dtypes == docs.dtypes and untouched(result_df)


def test_redaction_recomputes_n_chars_only_for_redacted_rows(spark, data_dir):
    docs = make_numbered_documents(
        spark, ["é secret=made-up", "clean", None]
    ).withColumn("n_chars", F.lit(-1))
    redacted_df = corpus_pipeline.redact(spark, docs, data_dir)
    expected = [("é secret=[REDACTED]", 19), ("clean", -1), (None, -1)]
    assert collect_rows(redacted_df, "text", "n_chars") == expected
    assert get_physical_plan(redacted_df).count("by_chunk(") == 1


def test_handles_empty_corpus(spark, data_dir):
    make_numbered_documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    corpus_pipeline.main([data_dir, f"{data_dir}/packed"])
    assert spark.read.parquet(f"{data_dir}/packed").isEmpty()
