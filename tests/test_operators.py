"""Compare generic operators with brute-force results, using both small- and large-table plans."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import collect_row_counts, collect_rows, settings
from tiergate.operators.chains import resolve_chains
from tiergate.operators.clipping import sigma_clip
from tiergate.operators.components import connected_components
from tiergate.operators.edit_distance import one_edit_links, within_two_edits
from tiergate.operators.lookup import lookup
from tiergate.operators.ordered import with_previous, with_running_sums
from tiergate.operators.quantiles import quantile_cuts
from tiergate.operators.sampling import stratified_sample
from tiergate.operators.skew import hot_key_filter
from tiergate.profiling.queries import clipped_price_bounds
from tiergate.stewardship.queries import product_spelling_clusters

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_df(spark, columns, rows):
    return spark.createDataFrame(
        pa.table(list(zip(*rows, strict=True)), names=columns.split())
    )


def skewed(spark):
    """Build a DataFrame where a third of the rows share one key and a tenth have a null key."""
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 7 > 0, F.col("id"))
    return spark.range(0, 3000, 1, 8).select(key.alias("key"))


def add_typos(rng, text, num_edits):
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "🎁"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def test_hot_key_filter_matches_only_skewed_keys(spark, as_if_large):
    df = skewed(spark)
    assert collect_row_counts(df.filter(hot_key_filter(df, ["key"]))) == {(7,): 1000}
    assert hot_key_filter(spark.range(3000), ["id"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    lookup_df = spark.range(40).select(
        (F.col("id") % 30).cast("int").alias("key"), "id"
    )
    df = skewed(spark)
    assert collect_row_counts(
        lookup(df, lookup_df, ["key"], how)
    ) == collect_row_counts(df.join(lookup_df, "key", how))


def test_hot_key_is_spread_across_partitions(spark, as_if_large):
    joined_df = lookup(skewed(spark), spark.range(40).toDF("key"), ["key"])
    ranked_df = with_running_sums(skewed(spark), ["key"], ["key"], {"rows": F.lit(1)})
    with settings(spark, NO_COALESCE_SETTINGS):
        for df in (joined_df, ranked_df):
            rows = collect_rows(df.select(F.spark_partition_id(), "*"))
            assert (
                max(
                    Counter(
                        partition for partition, key, *_ in rows if key == 7
                    ).values()
                )
                <= 625
            )


def test_running_sums_and_previous_values(spark, either_size):
    rng = random.Random(1)
    keys = ["hot", "hot", None, None, "a", "b", "c"]
    rows = [
        (rng.choice(keys), n, n if rng.random() < 0.02 else None) for n in range(700)
    ]
    source_df = make_df(spark, "key place mark", rng.sample(rows, len(rows)))
    sums_df = with_running_sums(
        source_df, ["key"], [F.desc("place")], {"place": F.col("place")}
    )
    previous_df = with_previous(
        source_df, ["key"], ["place"], F.col("mark"), "previous"
    )

    expected_sums = Counter()
    expected_previous = Counter()
    for key in set(keys):
        group = [row for row in rows if row[0] == key]
        positions = [position for _, position, _ in reversed(group)]
        expected_sums.update(
            (p, s, sum(positions))
            for p, s in zip(positions, accumulate(positions), strict=True)
        )
        last_non_null = None
        for _, position, value in group:
            expected_previous[position, last_non_null] += 1
            last_non_null = last_non_null if value is None else value
    assert (
        collect_row_counts(sums_df, "place", "running_place", "total_place")
        == expected_sums
    )
    assert collect_row_counts(previous_df, "place", "previous") == expected_previous


def test_quantile_cuts_match_nearest_rank_values(spark, either_size):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.choices(range(40), k=size)) for size in (1, 2, 9, 10, 11, 300)
    }
    counts = [
        (size, *entry) for size in groups for entry in Counter(groups[size]).items()
    ]
    cuts_df = quantile_cuts(
        make_df(spark, "size value count", counts), ["size"], "value", 10
    )
    assert {
        (size, value): num_cuts for size, value, num_cuts, _ in collect_rows(cuts_df)
    } == Counter(
        (size, groups[size][(k * size + 9) // 10 - 1])
        for size in groups
        for k in range(1, 10)
    )


def test_connected_components_on_chain_star_and_random_edges(spark, either_size):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:], strict=False), *((300, n) for n in range(301, 450))]
    edges += [tuple(rng.sample(range(500, 600), 2)) for _ in range(50)] * 2
    actual = defaultdict(list)
    for node, component in collect_rows(
        connected_components(make_df(spark, "x y", [*edges, (999, 999)]))
    ):
        actual[component].append(node)
    expected = set(
        brute_force.clusters({n for edge in edges for n in edge}, edges).values()
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    pointers = [(n, n + 1) for n in range(20)] + [
        (50, 50),
        (60, 61),
        (61, 62),
        (62, 61),
    ]
    assert collect_row_counts(
        resolve_chains(make_df(spark, "node target", pointers))
    ).keys() == {
        *((n, 20, 20 - n) for n in range(20)),
        *((n, None, None) for n in (50, 60, 61, 62)),
    }


def test_within_two_edits_finds_all_matches(spark):
    rng = random.Random(4)
    vocabulary = sorted(
        {"".join(rng.choices("abé🎁", k=size)) for size in [*range(20), 40] * 2}
    )
    queries = sorted(
        {add_typos(rng, text, rng.randint(1, 3)) for text in vocabulary * 12}
    )
    matches_df = within_two_edits(
        make_df(spark, "query", zip(queries)),
        "query",
        make_df(spark, "text", zip(vocabulary)),
        "text",
    )
    pairs = (
        pair
        for pair in product(queries, vocabulary)
        if abs(len(pair[0]) - len(pair[1])) <= 2
    )
    distances = ((*pair, brute_force.edit_distance(*pair)) for pair in pairs)
    assert collect_row_counts(matches_df, "query", "text", "distance").keys() == {
        d for d in distances if d[2] <= 2
    }


def test_one_edit_links_match_brute_force_clusters(spark):
    rng = random.Random(5)
    base_texts = ["".join(rng.choices("abé🎁", k=size)) for size in range(1, 16)]
    texts = sorted(
        {add_typos(rng, text, rng.randint(0, 2)) for text in base_texts * 12}
    )
    edges = collect_rows(
        one_edit_links(make_df(spark, "id text", enumerate(texts)), "id", "text")
    )
    nodes = range(len(texts))
    pairs = combinations(nodes, 2)
    one_edit_pairs = {
        (a, b) for a, b in pairs if brute_force.edit_distance(texts[a], texts[b]) == 1
    }
    assert {tuple(sorted(edge)) for edge in edges} <= one_edit_pairs
    assert brute_force.clusters(nodes, edges) == brute_force.clusters(
        nodes, one_edit_pairs
    )


def test_one_edit_links_find_typo_in_middle_of_long_string(spark):
    half = "é🎁ab" * 15_000
    texts = [half + half, half + "x" + half, half + "yyy" + half]
    edges_df = one_edit_links(make_df(spark, "id text", enumerate(texts)), "id", "text")
    assert collect_rows(edges_df) == [(1, 0)]


def test_spelling_clusters_use_most_frequent_spelling(spark, odd_dir, either_size):
    names = (
        brute_force.normalize_text(r["product_name"] or "")
        for r in brute_force.load_audited_rows(odd_dir)
    )
    counts = Counter(filter(None, names))
    one_edit_pairs = (
        pair
        for pair in combinations(counts, 2)
        if brute_force.edit_distance(*pair) == 1
    )
    assert collect_row_counts(product_spelling_clusters(spark, odd_dir)) == Counter(
        (name, counts[name], min(cluster, key=lambda s: (-counts[s], s)), len(cluster))
        for name, cluster in brute_force.clusters(counts, one_edit_pairs).items()
    )


def test_sigma_clip_is_exact_at_threshold_and_for_large_values(spark, either_size):
    groups = {
        "on the limit": [0] * 9 + [10**18 - 1],
        "past the limit": [0] * 10 + [1],
        "constant": [5] * 4,
        "many passes": [-3, 3] * 10 + [4**power for power in range(2, 30)],
    }
    counts = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    assert collect_row_counts(
        sigma_clip(make_df(spark, "key value count", counts), "key")
    ) == Counter(
        (key, *brute_force.sigma_clip(values)) for key, values in groups.items()
    )


@pytest.mark.parametrize("tables", ["larger_dir", "odd_dir", "empty_dir"])
def test_clipped_price_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    product_prices = defaultdict(list)
    for row in brute_force.load_audited_rows(data_dir):
        if not row["reason"]:
            product_prices[brute_force.normalize_text(row["product_name"])].append(
                row["unit_price"]
            )
    assert collect_row_counts(clipped_price_bounds(spark, data_dir)) == Counter(
        (name, *brute_force.sigma_clip(prices))
        for name, prices in product_prices.items()
        if len(prices) >= 20
    )


def test_stratified_sample_is_order_independent_and_unbiased_for_duplicates(spark):
    rows = [(stratum, max(n, 9)) for stratum in range(200) for n in range(20)] + [
        (-1, 0)
    ] * 2
    sampled = collect_row_counts(
        stratified_sample(make_df(spark, "stratum value", rows), "stratum", 4, seed=1)
    )
    reordered_df = make_df(spark, "stratum value", rows[::-1]).repartition(3)
    resampled_df = stratified_sample(reordered_df, "stratum", 4, seed=1)
    assert collect_row_counts(resampled_df) == sampled
    assert sampled.pop((-1, 0, 2)) == 2
    assert Counter(row[:2] for row in sampled.elements()) <= Counter(rows)
    assert Counter((s, size) for s, _, size in sampled.elements()) == {
        (s, 20): 4 for s in range(200)
    }
    # Duplicates of one row make up half of each stratum, so expect about half of the 800 samples.
    assert 340 < sum(value == 9 for _, value, _ in sampled.elements()) < 460
