"""Test pair, set similarity and frequent itemset operators against brute-force implementations."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, expr, flatten, sort_array

from silverreel.operators import pairs, similarity
from silverreel.operators.itemsets import find_frequent_itemsets
from silverreel.operators.pairs import find_recurring_pairs
from silverreel.operators.similarity import (
    find_nearest_sets,
    cluster_similar_sets,
    find_similar_pairs,
)
from silverreel.workspace import materialize_with_metrics, create_local_df
from tests.comparing import assert_same_rows

HALF = Fraction(1, 2)


def generate_similar_sets(seed):
    """Generate sets of varying sizes by randomly dropping and adding tokens in copies of a few base sets."""
    rng = random.Random(seed)
    unique_tokens = itertools.count(1000)
    sizes = [0, 1, 2, 4, 5, 5, 6, 7, 9, 12, 15, 17, 20, 30, 120, 140]
    base_sets = [set(rng.sample(range(2 * size + 8), size)) for size in sizes]
    sets = []
    for base_set in rng.choices(base_sets, k=220):
        drop_rate = rng.choice([0, 0, 0.1, 0.4])
        retained_tokens = {token for token in base_set if rng.random() >= drop_rate}
        sets.append(
            retained_tokens
            | {
                rng.choice([next(unique_tokens), rng.randrange(20)])
                for _ in range(rng.choice([0, 0, 1, 3]))
            }
        )
    return dict(zip(rng.sample(range(-500, 500), len(sets)), sets))


def make_sets_df(spark, sets):
    return create_local_df(
        spark,
        [(key, list(tokens)) for key, tokens in sets.items()],
        "id bigint, tokens array<int>",
    )


def reference_similar_pairs(sets, threshold, min_size):
    eligible_sets = [
        (key, tokens) for key, tokens in sets.items() if len(tokens) >= min_size
    ]
    return [
        (set_id, other_id, len(a & b), len(a & b) / len(a | b))
        for (set_id, a), (other_id, b) in itertools.permutations(eligible_sets, 2)
        if Fraction(len(a & b), len(a | b)) >= threshold
    ]


@pytest.mark.parametrize(
    ("threshold", "min_size", "rare"),
    [("1/2", 5, 0), ("1/2", 5, 32), ("3/10", 1, 4), ("1", 2, 0)],
)
def test_similar_pairs_match_brute_force(spark, threshold, min_size, rare):
    sets, threshold = generate_similar_sets(rare), Fraction(threshold)
    expected = [
        pair
        for pair in reference_similar_pairs(sets, threshold, min_size)
        if pair[0] < pair[1]
    ]
    assert_same_rows(
        find_similar_pairs(make_sets_df(spark, sets), threshold, min_size, rare),
        expected,
    )


def reference_nearest_neighbours(sets, k):
    ranked = sorted(
        reference_similar_pairs(sets, HALF, 5),
        key=lambda pair: (pair[0], -pair[3], pair[1]),
    )
    return [
        (set_id, rank, *pair[1:])
        for set_id, neighbour_pairs in itertools.groupby(ranked, lambda pair: pair[0])
        for rank, pair in zip(range(1, k + 1), neighbour_pairs)
    ]


@pytest.mark.parametrize(("k", "rare"), [(5, 1), (1, 32)])
def test_nearest_sets_match_brute_force(spark, k, rare):
    sets = generate_similar_sets(k)
    assert_same_rows(
        find_nearest_sets(make_sets_df(spark, sets), k, HALF, 5, rare),
        reference_nearest_neighbours(sets, k),
    )


def test_large_near_duplicate_group_avoids_pairwise_comparison(spark):
    near_duplicates_df = spark.range(50_000).selectExpr(
        "id", "array(-1L, -2L, -3L, -4L, -5L, id) AS tokens"
    )
    nearest_df = find_nearest_sets(near_duplicates_df, 2, HALF, 5)
    assert_same_rows(
        nearest_df.groupBy("other_id").count(), [(0, 49_999), (1, 49_999), (2, 2)]
    )


def test_near_duplicates_with_shared_rare_tokens_avoid_pairwise_comparison(spark):
    paired_sets_df = spark.range(50_000).selectExpr(
        "id", "array(-1L, -2L, -3L, -4L, -5L, id div 2) AS tokens"
    )
    nearest_df = find_nearest_sets(paired_sets_df, 2, HALF, 5).withColumn(
        "is_partner", expr("id div 2 = other_id div 2")
    )
    summary_df = nearest_df.groupBy("place", "shared", "is_partner").agg(
        count("*"), F.max("other_id")
    )
    assert_same_rows(
        summary_df, [(1, 6, True, 50_000, 49_999), (2, 5, False, 50_000, 2)]
    )


def test_nearest_sets_match_brute_force_when_all_tokens_are_common(spark):
    rng = random.Random(8)
    sets = {
        key: {int(14 * rng.random() ** 1.5) for _ in range(rng.randint(5, 10))}
        for key in range(500)
    }
    assert_same_rows(
        find_nearest_sets(make_sets_df(spark, sets), 2, HALF, 5, rare=0),
        reference_nearest_neighbours(sets, 2),
    )


def reference_clusters(sets):
    edges = [pair[:2] for pair in reference_similar_pairs(sets, HALF, 5)]
    labels = {set_id: set_id for set_id, _ in edges}
    while updates := {
        set_id: labels[other_id]
        for set_id, other_id in edges
        if labels[other_id] < labels[set_id]
    }:
        labels |= updates
    return list(labels.items())


@pytest.mark.parametrize("crowded_meetings", [0, 10**9], ids=["in steps", "at once"])
def test_similar_sets_are_clustered_transitively(spark, monkeypatch, crowded_meetings):
    monkeypatch.setattr(similarity, "_CROWDED_MEETINGS", crowded_meetings)
    sets = generate_similar_sets(3)
    assert_same_rows(
        cluster_similar_sets(make_sets_df(spark, sets), HALF, 5),
        reference_clusters(sets),
    )


def test_highly_overlapping_sets_do_not_generate_all_pairs(spark, monkeypatch):
    rng = random.Random(0)
    pair_counts = []
    original_matches = similarity._matches
    sets = {key: set(rng.sample(range(24), 18)) for key in range(400)}

    def matches_spy(*args, **kwargs):
        matches_df, metrics = materialize_with_metrics(
            original_matches(*args, **kwargs)
        )
        pair_counts.append(metrics["rows"])
        return matches_df

    monkeypatch.setattr(similarity, "_matches", matches_spy)
    assert_same_rows(
        find_nearest_sets(make_sets_df(spark, sets), 5, HALF, 5),
        reference_nearest_neighbours(sets, 5),
    )
    assert sum(pair_counts) < 400 * 399 / 5
    pair_counts.clear()
    assert_same_rows(
        cluster_similar_sets(make_sets_df(spark, sets), HALF, 5),
        [(key, 0) for key in sets],
    )
    assert sum(pair_counts) < 400 * 399 / 5


@pytest.mark.parametrize("small_group", [0, 32])
def test_recurring_pairs_list_every_shared_group(spark, small_group):
    rng = random.Random(small_group)
    sizes = [0, 1, 3, 9, 20, 150]
    casts = {
        key: {int(rng.random() ** 3 * 900) for _ in range(rng.choice(sizes))}
        for key in range(40)
    }
    casts |= {100 + key: casts[key] | {1000 + key} for key in range(8)}
    groups_by_pair = defaultdict(list)
    for key, cast in casts.items():
        for pair in itertools.combinations(sorted(cast), 2):
            groups_by_pair[pair].append(key)
    groups_df = make_sets_df(spark, casts)
    aggregations = {"ids": lambda name: sort_array(flatten(collect_list(name)))}
    actual_df = find_recurring_pairs(
        groups_df,
        "id",
        "tokens",
        groups_df.selectExpr("id", "array(id) AS ids"),
        aggregations,
        small_group,
    )
    assert_same_rows(
        actual_df,
        [
            (*pair, len(keys), keys)
            for pair, keys in groups_by_pair.items()
            if len(keys) > 1
        ],
    )


@pytest.fixture
def pairs_formed(monkeypatch):
    """Return a function that counts the intermediate pairs generated."""
    expanded_dfs = []
    original_expand = pairs._with_later_members

    def expand_spy(*args):
        expanded_dfs.append(original_expand(*args))
        return expanded_dfs[-1]

    monkeypatch.setattr(pairs, "_with_later_members", expand_spy)
    return lambda: sum(df.count() for df in expanded_dfs)


def test_large_group_does_not_generate_all_pairs(spark, pairs_formed):
    groups_df = make_sets_df(
        spark,
        {
            -1: range(20_000),
            **{pair_id: (2 * pair_id, 2 * pair_id + 1) for pair_id in range(10_000)},
        },
    )
    assert (
        find_recurring_pairs(
            groups_df, "id", "tokens", groups_df.select("id"), {}
        ).count()
        == 10_000
    )
    assert pairs_formed() == 20_000


def test_near_duplicate_groups_generate_pairs_once(spark, pairs_formed):
    groups_df = spark.range(5000).selectExpr(
        "id", "array_append(sequence(-100L, -1L), id) AS tokens"
    )
    actual_df = find_recurring_pairs(
        groups_df, "id", "tokens", groups_df.select("id"), {}
    )
    assert_same_rows(actual_df.groupBy("groups").count(), [(5000, 4950)])
    assert pairs_formed() == 4950


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(5)
    baskets = [
        (rng.sample("abcdefghijkl", rng.randrange(8)), rng.choice([None, 1.0, 4.0]))
        for _ in range(300)
    ]
    counts, amounts = Counter(), defaultdict(list)
    for items, amount in baskets:
        for itemset in (
            subset
            for size in (2, 3, 4)
            for subset in itertools.combinations(sorted(items), size)
        ):
            counts[itemset] += 1
            amounts[itemset] += [amount] if amount else []
    min_support = sum(1 for items, _ in baskets if items) / 40
    expected = [
        (list(key), n, len(amounts[key]), sum(amounts[key]) or None)
        for key, n in counts.items()
        if n >= min_support
    ]
    df = create_local_df(spark, baskets, "tags array<string>, amount double")
    assert {len(row[0]) for row in expected} == {2, 3, 4}
    assert_same_rows(
        find_frequent_itemsets(df, "tags", "amount", Fraction(1, 40), 2, 4), expected
    )
