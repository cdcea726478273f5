"""Test the array helpers used in Spark tasks against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tiergate.errors import GateError
from tiergate.llm import tokenizing
from tiergate.llm.bloom import build_bloom_filter, might_contain
from tiergate.llm.execution import chunks, to_python_strings
from tiergate.llm.tokenizing import Encoder, resolve_tokenizer_path
from tiergate.llm.words import WordSplitter, mix64, unspaced

TEXTS = st.lists(
    st.none() | st.text("abAB é\n\t\x00🎁", max_size=30), min_size=1, max_size=6
)


def make_text_batch(texts) -> pa.RecordBatch:
    return pa.record_batch({"text": pa.array(texts, pa.string())})


def encode_texts(encoder, texts) -> list[list[int]]:
    return [
        ids.tolist()
        for _, batch_ids in encoder.encode([make_text_batch(texts)])
        for ids in batch_ids.split()
    ]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(Tokenizer.from_file(vocabulary).to_str(), end_id=1)


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None)
def test_ngram_hashes_are_consistent_and_collision_free(texts, size):
    words = WordSplitter(unspaced).words(pa.array(texts, pa.string()))
    matches = [list(re.finditer(r"[^ \t\n]+", text or "")) for text in texts]
    assert words.starts.tolist() == [
        match.start() for text_matches in matches for match in text_matches
    ]

    pairs = set()
    for text_matches, hashes in zip(
        matches, words.hashes.ngrams(size).split(), strict=True
    ):
        tokens = tuple(match[0].lower() for match in text_matches)
        expected = [
            tokens[i : i + size]
            for i in range(max(len(tokens) - size + 1, bool(tokens)))
        ]
        pairs.update(zip(expected, hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({ngram_hash for _, ngram_hash in pairs})
    )


@given(TEXTS, st.integers(1, 40))
def test_chunking_preserves_rows_and_order(texts, size):
    batches = chunks([make_text_batch(texts), make_text_batch([])], size)
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts


def test_invalid_utf8_bytes_are_replaced():
    assert to_python_strings(pa.array([b"a\xffb", None]).view(pa.string())) == [
        "a�b",
        "",
    ]


@given(st.lists(st.text() | st.text("aÉ's \n\x1c\x85\xa0́1Σ."), max_size=5))
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    texts = [*texts, *EDGE_CASE_TEXTS]
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_encodes_trailing_punctuation_after_any_character(encoder, ids_of):
    texts = [f"A{chr(code_point)}. {chr(code_point)}," for code_point in range(0x3000)]
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(tokenizing, "_MEMO_BYTES", 1000)
    monkeypatch.setattr(tokenizing, "_CHUNK_BYTES", 500)
    texts = [generate_text(50, seed) for seed in range(20)]
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    expected = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 7]
        for t in EDGE_CASE_TEXTS
    ]
    assert (
        encode_texts(Encoder(tokenizer.to_str(), end_id=7), EDGE_CASE_TEXTS) == expected
    )


def test_unset_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(GateError, match="TOKENIZER_DIR"):
        resolve_tokenizer_path("any.json")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix64(np.arange(1, 200_001, dtype=np.uint64))
    bloom_filter = build_bloom_filter(
        spark.createDataFrame(pa.table({"key": hashes[:5000].view(np.int64)}))
    )
    assert might_contain(bloom_filter, hashes[:5000]).all()
    assert might_contain(bloom_filter, hashes[5000:]).sum() < 10
