"""Test that the Jaccard join finds exactly the same links as a brute-force pairwise comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import helpers
from tests.helpers import collect_rows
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
from tiergate.llm.bucket_links import (
    TILE_DOCUMENTS,
    _compare_with_anchors,
    _find_skewed_comparisons,
    _split_comparisons_by_edits,
)
from tiergate.llm.execution import materialize_to_storage
from tiergate.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tiergate.llm.parity_sketch import JaccardThreshold, compute_block_keys, folded
from tiergate.llm.queries import near_duplicate_groups
from tiergate.llm.words import RaggedArray, mix64


def shingles(text, size):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = tuple(re.findall(r"[^\x20\x09-\x0D]+", lowered))
    return {words[i : i + size] for i in range(max(len(words) - size + 1, bool(words)))}


def brute_force_links(sets, similarity):
    threshold = Fraction(str(similarity))
    for a, b in combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and (jaccard := Fraction(overlap, len(sets[a] | sets[b]))) >= threshold
        ):
            yield a, b, float(jaccard)


def components(texts, size, similarity):
    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    labels = {doc_id: doc_id for doc_id in sets}
    for a, b, _ in brute_force_links(sets, similarity):
        if (low := min(labels[a], labels[b])) != (high := max(labels[a], labels[b])):
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return sorted((doc_id, len(sets[doc_id]), labels[doc_id]) for doc_id in sets)


def make_edge_case_corpus():
    """Build near-threshold clusters, a chain, boilerplate, tiny sets and band-boundary sizes."""
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two words", "É", "é"]
    for seed, length in enumerate((12, 30, 64, 66, 130, 258, 700)):
        texts += [
            apply_random_edits(
                generate_text(length, seed), rng.randint(0, 2 + length // 25), n
            )
            for n in range(14)
        ]
    texts += [
        apply_random_edits(generate_text(100, 20), rng.randint(0, 6), 100 + n)
        for n in range(120)
    ]
    chain_words = generate_text(400, 21).split()
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 120, 3)]
    texts += [" ".join(chain_words[200 : 200 + length]) for length in range(1, 80)]
    texts += [
        f"{generate_text(80, 22)} {generate_text(rng.randint(1, 30), 200 + n)}"
        for n in range(60)
    ]
    texts += [" ".join(rng.choices("aB", k=rng.randint(1, 14))) for _ in range(60)]
    rng.shuffle(texts)
    return {n - 50: text for n, text in enumerate(texts)}


@given(
    st.integers(1, 600),
    st.integers(0, 70),
    st.integers(0, 70),
    st.sampled_from([0.3, 0.8, 0.9, 1]),
)
@settings(deadline=None, max_examples=500)
def test_similar_sets_satisfy_all_pruning_bounds(overlap, only_a, only_b, similarity):
    threshold = JaccardThreshold.at(similarity)
    hashes = mix64(np.arange(1, overlap + only_a + only_b + 1, dtype=np.uint64))
    a = np.sort(hashes[: only_a + overlap])
    b = np.sort(hashes[only_a:])
    sketches = folded(RaggedArray.of_arrays([a, b], np.uint64))
    assert np.bitwise_count(sketches[0] ^ sketches[1]).sum() <= only_a + only_b
    if threshold.is_met(overlap, len(a) + len(b)):
        band = min(len(a), len(b)).bit_length()
        num_blocks = threshold.block_count(band)
        differing_blocks = np.sum(
            compute_block_keys(a, band, num_blocks)
            != compute_block_keys(b, band, num_blocks)
        )
        for size in (len(a), len(b)):
            assert band in threshold.bands(size)
            assert (
                differing_blocks
                <= only_a + only_b
                <= threshold.reach(size, band)
                < num_blocks
            )


@pytest.mark.parametrize(
    ("size", "similarity"), [(3, 0.9), (5, 0.8), (1, 0.45), (2, 1.0)]
)
def test_components_match_brute_force(spark, size, similarity):
    texts = make_edge_case_corpus()
    components_df = jaccard_join(
        documents(spark, texts.items()), size, similarity
    ).components()
    assert sorted(collect_rows(components_df)) == components(texts, size, similarity)


def test_small_tiles_and_salted_joins_preserve_components(spark, as_if_large):
    texts = make_edge_case_corpus()
    with helpers.settings(spark, {TILE_DOCUMENTS.key: "7"}):
        result = jaccard_join(
            with_conflicting_columns(documents(spark, texts.items())), 3, 0.9
        )
        assert sorted(collect_rows(result.components())) == components(texts, 3, 0.9)


def test_returns_all_links_between_distinct_sets(spark):
    texts, class_ids = make_edge_case_corpus(), {}
    for doc_id, text in texts.items():
        class_ids.setdefault(frozenset(shingles(text, 3)), doc_id)
    with helpers.settings(spark, {TILE_DOCUMENTS.key: "25"}):
        result = jaccard_join(documents(spark, texts.items()), 3, 0.8, all_links=True)
    expected_links = brute_force_links(
        {doc_id: shingle_set for shingle_set, doc_id in class_ids.items()}, 0.8
    )
    assert sorted(collect_rows(result.links)) == list(expected_links)
    expected_classes = {
        n: class_ids[frozenset(s)] if (s := shingles(t, 3)) else n
        for n, t in texts.items()
    }
    assert (
        dict(collect_rows(result.documents, "doc_id", "class_id")) == expected_classes
    )


def test_sample_documents_match_brute_force(spark, larger_dir):
    texts = {row["doc_id"]: row["text"] for row in read_parquet_rows(larger_dir)}
    assert sorted(collect_rows(near_duplicate_groups(spark, larger_dir))) == components(
        texts, 3, 0.9
    )


def test_large_near_duplicate_cluster_yields_spanning_tree(spark):
    texts = [f"{generate_text(200, 0)} x{n}" for n in range(3000)]
    result = jaccard_join(make_numbered_documents(spark, texts))
    assert result.links.count() == len(texts) - 1
    assert set(collect_rows(result.components(), "component_id")) == {(0,)}


def make_near_duplicates(count):
    """Generate edited copies of a base text, some derived from earlier copies."""
    rng = random.Random(0)
    texts = [generate_text(110, 0)]
    for seed in range(count):
        parent = texts[0] if seed % 3 else rng.choice(texts)
        texts.append(apply_random_edits(parent, rng.randint(1, 6), seed))
    return dict(enumerate(texts))


def test_many_near_duplicates_match_brute_force(spark):
    texts = make_near_duplicates(900)
    with helpers.settings(spark, {TILE_DOCUMENTS.key: "20"}):
        components_df = jaccard_join(documents(spark, texts.items())).components()
    assert sorted(collect_rows(components_df)) == components(texts, 5, 0.8)


def get_edit_candidate_pairs(spark, sets, similarity, role):
    """Split the sets by their edits from anchor set 0; return candidate pairs and core doc ids."""
    shingles_df = spark.createDataFrame(
        [(n, [*sets[n]]) for n in sets], ["doc_id", "shingles"]
    )
    members_df = shingles_df.selectExpr(
        "doc_id", "doc_id AS hub", "0L AS meeting", "0L AS anchor", f"{role} AS role"
    )
    threshold = JaccardThreshold.at(similarity)
    compared_df = materialize_to_storage(
        _compare_with_anchors(members_df, shingles_df, threshold)
    )
    flagged_df = compared_df.selectExpr(
        "*", "IF(role = 0, NOT is_core, role < 0) AS is_active"
    )
    with helpers.settings(spark, {TILE_DOCUMENTS.key: "40"}):
        split_ids_df, comparisons_df = _split_comparisons_by_edits(
            compared_df, _find_skewed_comparisons(flagged_df), threshold
        )
    assert collect_rows(split_ids_df) == [(0,)]
    swapped_df = comparisons_df.selectExpr(
        "doc_id AS partner", "party AS other", "other AS party"
    )
    candidates = set(
        collect_rows(
            comparisons_df.join(swapped_df, ["party", "other"]), "doc_id", "partner"
        )
    )
    return candidates, {
        doc_id for (doc_id,) in collect_rows(compared_df.filter("is_core"), "doc_id")
    }


@pytest.mark.parametrize(("size", "similarity"), [(3, 0.9), (1, 0.96)])
def test_edit_split_prunes_candidates_without_losing_links(spark, size, similarity):
    sets = {
        n: set(map(hash, shingles(text, size)))
        for n, text in make_near_duplicates(1200).items()
    }
    candidates, core_ids = get_edit_candidate_pairs(spark, sets, similarity, role="0")
    expected = {
        (a, b)
        for a, b, _ in brute_force_links(sets, similarity)
        if not {a, b} <= core_ids
    }
    assert (
        len(expected) > 100
        and expected <= candidates
        and len(candidates) < len(sets) ** 2 / 20
    )


def make_near_threshold_clusters(count, bridges):
    """Generate near-duplicates of two texts whose similarity is just below the threshold.

    The two clusters use even and odd ids. The last ``bridges`` documents are near-duplicates of
    intermediate texts.
    """
    words = generate_text(200, 0).split()

    def replace_words(num_edits):
        positions = range(10, 10 + 30 * num_edits, 30)
        return " ".join(
            f"y{i}" if i in positions else word for i, word in enumerate(words)
        )

    edit_counts = [(0, 6)[n % 2] for n in range(count)] + [
        (2, 5, 4, 3)[n % 4] for n in range(bridges)
    ]
    return {
        n: apply_random_edits(replace_words(num_edits), min(n, 1), n)
        for n, num_edits in enumerate(edit_counts)
    }


def test_bipartite_edit_split_prunes_candidates_without_losing_links(spark):
    sets = {
        n: set(map(hash, shingles(text, 5)))
        for n, text in make_near_threshold_clusters(1200, 24).items()
    }
    candidates, core_ids = get_edit_candidate_pairs(
        spark, sets, 0.8, role="IF(doc_id % 2 = 0, 1, -1)"
    )
    expected = {
        (a, b)
        for a, b, _ in brute_force_links(sets, 0.8)
        if (a + b) % 2 and not {a, b} <= core_ids
    }
    assert (
        len(expected) > 100
        and expected <= candidates
        and len(candidates) < len(sets) ** 2 / 20
    )
    assert all((a + b) % 2 for a, b in candidates)


@pytest.mark.parametrize(("bridges", "groups"), [(0, 2), (4, 1)])
def test_large_clusters_merge_only_through_bridge_documents(spark, bridges, groups):
    texts = make_near_threshold_clusters(500, bridges)
    with helpers.settings(spark, {TILE_DOCUMENTS.key: "20"}):
        actual = sorted(
            collect_rows(jaccard_join(documents(spark, texts.items())).components())
        )
    assert actual == components(texts, 5, 0.8)
    assert len({component_id for *_, component_id in actual}) == groups


def test_deduplication_keeps_one_row_per_cluster(spark):
    long_text = generate_text(100_000, 0)
    short_text = generate_text(40, 1)
    expected_rows = [
        (1, long_text),
        (3, short_text),
        (5, "z"),
        (6, None),
        (7, ""),
        (8, ""),
        *[(None, short_text)] * 2,
    ]
    duplicate_rows = [
        (2, apply_random_edits(long_text, 500, 0)),
        (3, short_text),
        (4, short_text.upper()),
        (5, "a"),
        (9, " Z"),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    )
    assert sorted(collect_rows(deduped_df, "doc_id", "text"), key=str) == sorted(
        expected_rows, key=str
    )
    assert untouched(deduped_df)


def test_handles_empty_corpus_and_rejects_invalid_parameters(spark):
    assert drop_near_duplicates(make_numbered_documents(spark, [])).isEmpty()
    for size, similarity in ((0, 0.8), (5, 0), (5, 1.1)):
        with pytest.raises(ValueError):
            jaccard_join(make_numbered_documents(spark, []), size, similarity)
