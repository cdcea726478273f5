"""Test language identification for held-out accuracy and against a reference scoring formula."""

from collections import Counter
from math import log
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_row_counts, collect_rows
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    generate_text,
    read_parquet_rows,
    untouched,
    with_conflicting_columns,
)
from tiergate.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tiergate.llm.queries import document_languages
from tiergate.sources.tables import read_table

# Syllables for two synthetic languages, with one syllable shared between them.
SYLLABLES = {"aa": "ka lo mi ne", "bb": "zür öst ch ne"}
TRAINING_TEXTS = {
    lang: generate_text(300, 0, syllables=syllables)
    for lang, syllables in SYLLABLES.items()
}


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        documents(spark, [(0, text, lang) for lang, text in TRAINING_TEXTS.items()])
    )


def features(word, size):
    if not size:
        return [word]
    padded = f" {word} " if size > 1 else word
    return [padded[i : i + size] for i in range(max(len(padded) - size + 1, 1))]


def reference_word_scores(word):
    """Return mean log frequencies per language at the first backoff level with a known feature."""
    for size in (0, 4, 3, 2, 1):
        lang_counts = [
            Counter(f for w in text.split() for f in features(w, size))
            for text in TRAINING_TEXTS.values()
        ]
        unseen_prob = 0.1 / max(counts.total() for counts in lang_counts)
        if known := [
            f for f in features(word, size) if any(counts[f] for counts in lang_counts)
        ]:
            return [
                np.mean([log(counts[f] / counts.total() or unseen_prob) for f in known])
                for counts in lang_counts
            ]
    return [0, 0]


def test_scores_match_reference_backoff_model(spark, model):
    texts = ["nene", "kalo xxzürxx", "qkaq", "qöq ω", "nenenenenene lomi chch", "l"]
    for text, (language, score) in zip(
        texts,
        collect_rows(
            identify_languages(make_numbered_documents(spark, texts), model),
            "lang_pred",
            "score",
        ),
    ):
        likelihoods = np.exp(
            np.mean([reference_word_scores(word) for word in text.split()], axis=0)
        )
        assert language == list(TRAINING_TEXTS)[likelihoods.argmax()]
        assert score == pytest.approx(likelihoods.max() / likelihoods.sum(), abs=1e-5)


def test_held_out_accuracy(spark, larger_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_parquet_rows(larger_dir)}
    predictions = collect_rows(document_languages(spark, larger_dir))
    assert {row[:2] for row in predictions} == {
        (n, crc32(str(n).encode()) % 4 == 2) for n in labels
    }
    assert (
        np.mean(
            [
                labels[n] == language
                for n, held_out, language, _ in predictions
                if held_out
            ]
        )
        > 0.97
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_predictions_ignore_held_out_labels_and_source_column(
    spark, sample_dir, tmp_path
):
    masked_lang = F.expr("if(crc32(cast(doc_id AS string)) % 4 = 2, 'xx', lang)")
    docs = read_table(spark, sample_dir, "documents").withColumns(
        {"lang": masked_lang, "source": F.lit("")}
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_row_counts(
        document_languages(spark, str(tmp_path))
    ) == collect_row_counts(document_languages(spark, sample_dir))


def test_handles_edge_case_long_tied_and_duplicate_rows(spark, model):
    mostly_bb = f"{TRAINING_TEXTS['aa'] * 3} {generate_text(200_000, 1, syllables=SYLLABLES['bb'])}"
    texts = [None, "", "12 🎁 ́ _", "ωω", "KALO, MILO!", "KALO, MILO!", mostly_bb]
    docs = with_conflicting_columns(
        documents(spark, [(None, text, None, None) for text in texts])
    )
    result_df = identify_languages(docs, model)
    languages, scores = zip(*collect_rows(result_df, "lang_pred", "score"), strict=True)
    assert languages == ("und", "und", "und", "aa", "aa", "aa", "bb")
    assert scores[:4] == (0, 0, 0, 0.5) and min(scores[4:]) > 0.9
    assert untouched(result_df, "lang_pred", "score")

    filtered_df = filter_by_language_score(docs, model, least_score=0.6)
    assert collect_rows(filtered_df, "text") == [
        (text,) for text in texts[4:]
    ] and untouched(filtered_df)


def test_training_sample_is_bounded_and_covers_every_language(spark):
    rows = [(n, f"{generate_text(1, n)}{'k' * n}", "aa") for n in range(300)] + [
        (-1, "zür " * 500, "bb")
    ]
    docs = documents(
        spark, [*rows, (-2, "unlabelled", None), (-3, "123", "cc"), (-4, None, "dd")]
    )
    sampled_model = train_language_model(docs, sample_bytes=1000)
    assert sampled_model.languages == ("aa", "bb")
    assert len(sampled_model.frequencies[0].features) < 20
    assert len(train_language_model(docs).frequencies[0].features) == 301


def test_handles_unlabelled_or_empty_corpus(spark, model):
    docs = documents(spark, [(1, "words", None), (2, "42", None)])
    empty_model = train_language_model(docs)
    assert (
        collect_rows(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_rows(filter_by_language_score(docs, empty_model), "doc_id") == [(1,)]
    assert identify_languages(make_numbered_documents(spark, []), model).isEmpty()
