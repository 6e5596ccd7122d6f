"""Test the basket operators against brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from tests.support import assert_rows, create_df, plan_metric
from trophylake.operators.baskets import find_frequent_pairs, find_similar_baskets


@pytest.fixture(scope="module")
def baskets():
    """Build random, oversized, duplicate and near-duplicate baskets in two scopes with overlapping IDs."""
    rng = random.Random(9)
    itemsets = [set(rng.sample(range(-5, 20), rng.randint(1, 12))) for _ in range(120)]
    itemsets += [set(range(size)) for size in range(60, 74)]
    itemsets += [itemsets[0]] * 8 + [
        items ^ {rng.randrange(25)} for items in itemsets[:60]
    ]
    return {("ab"[i % 2], i // 2): items for i, items in enumerate(itemsets)}


@pytest.fixture
def rows(spark, baskets):
    basket_items = [
        (scope, basket, item)
        for (scope, basket), items in baskets.items()
        for item in items
    ]
    return create_df(spark, "scope string, basket long, item long", basket_items)


@pytest.mark.parametrize(
    ("min_count", "splitting"),
    [(5, {}), (5, {"tile_items": 4, "salt_rows": 7}), (1, {"tile_items": 16})],
)
def test_frequent_pairs_match_brute_force(rows, baskets, min_count, splitting):
    item_counts = Counter(
        (scope, item) for (scope, _), items in baskets.items() for item in items
    )
    pair_counts = Counter(
        (scope, *pair)
        for (scope, _), items in baskets.items()
        for pair in combinations(sorted(items), 2)
    )
    frequent_pairs = {pair: n for pair, n in pair_counts.items() if n >= min_count}
    assert_rows(
        find_frequent_pairs(rows, min_count, **splitting),
        [
            (scope, a, b, n, item_counts[scope, a], item_counts[scope, b])
            for (scope, a, b), n in frequent_pairs.items()
        ],
    )


def test_counts_oversized_basket_without_self_join(spark):
    large_df = spark.range(200_000).selectExpr(
        "'a' AS scope", "0L AS basket", "id AS item"
    )
    small_df = spark.range(1, 5).selectExpr("'a'", "id", "explode(array(7L, 8L))")
    assert_rows(
        find_frequent_pairs(large_df.union(small_df), 5), [("a", 7, 8, 5, 5, 5)]
    )


@pytest.mark.parametrize(
    ("threshold", "min_size"),
    [(Fraction(4, 5), 5), (Fraction(1, 2), 1), (Fraction(1), 1)],
)
@pytest.mark.parametrize("tile_baskets", [3, 2_000])
def test_similar_baskets_match_brute_force(
    rows, baskets, threshold, min_size, tile_baskets
):
    expected = [
        (scope, id_a, id_b, len(a & b), len(a & b) / len(a | b))
        for ((scope, id_a), a), ((other_scope, id_b), b) in combinations(
            sorted(baskets.items()), 2
        )
        if scope == other_scope
        and min(len(a), len(b)) >= min_size
        and len(a & b) >= threshold * len(a | b)
    ]
    assert expected
    assert_rows(find_similar_baskets(rows, threshold, min_size, tile_baskets), expected)


def test_prunes_infrequent_pairs_before_hash_aggregation(spark):
    # Each basket is a row or column of a grid, so items co-occur at most once, except for the pair in one extra basket.
    grid_df = spark.range(3_600).selectExpr(
        "'a' AS scope", "explode(array(id % 60, 60 + id div 60)) basket", "id AS item"
    )
    pairs_df = find_frequent_pairs(
        grid_df.union(spark.range(2).selectExpr("'a'", "-1L", "id + 100")), 2
    )
    n_cooccurrences = 120 * 60 * 59 // 2
    assert (
        plan_metric(pairs_df, "HashAggregateExec", "numOutputRows")
        < n_cooccurrences / 5
    )
    assert_rows(pairs_df, [("a", 100, 101, 2, 3, 3)])


def test_salting_skewed_items_preserves_pair_counts(rows, monkeypatch):
    expected = find_frequent_pairs(rows, 5).collect()
    monkeypatch.setattr("trophylake.operators.baskets._SALT_PARTNERS", 200)
    assert_rows(find_frequent_pairs(rows, 5), expected)
