"""Test frequent pair and itemset mining against brute-force counts of all combinations."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from crashlens.operators.item_pairs import find_frequent_pairs
from crashlens.operators.item_sets import find_frequent_itemsets
from crashlens.sources.tables import create_local_dataframe
from tests.support import to_multiset, collect_tuples


def generate_random_baskets(count, items, sizes):
    rng = random.Random(3)
    item_names = [f"it'em\\{number}" for number in range(items)]
    return [sorted(rng.sample(item_names, rng.choice(sizes))) for _ in range(count)]


def make_basket_items_df(spark, baskets, marked_ids=()):
    item_rows = [
        (basket_id, item, None)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    marker_rows = [(basket_id, None, True) for basket_id in marked_ids]
    return create_local_dataframe(
        spark,
        item_rows + item_rows[:9] + marker_rows,
        "basket int, item string, marked boolean",
    )


def test_pairs_match_brute_force_for_small_and_large_baskets(spark):
    baskets = generate_random_baskets(60, items=40, sizes=[1, 2, 3, 4, 9, 14])
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (
            a,
            b,
            count,
            item_counts[a],
            item_counts[b],
            count * len(baskets) / (item_counts[a] * item_counts[b]),
        )
        for (a, b), count in pair_counts.items()
        if count > 1
    ]
    assert to_multiset(
        find_frequent_pairs(make_basket_items_df(spark, baskets), max_listed_items=4)
    ) == to_multiset(expected)


def test_huge_basket_avoids_quadratic_pair_enumeration(spark):
    items_df = spark.range(50_000).selectExpr("id", "lpad(id, 5, '0') AS item")
    basket_items_df = items_df.selectExpr(
        "explode(array(-1L, id div 2)) AS basket", "item"
    )
    assert collect_tuples(
        find_frequent_pairs(basket_items_df).groupBy("baskets_both").count()
    ) == [(2, 25_000)]


def test_huge_basket_overlapping_many_large_baskets_avoids_full_pair_enumeration(spark):
    items_df = spark.range(60_000).selectExpr("id", "lpad(id, 5, '0') AS item")
    basket_items_df = items_df.selectExpr(
        "explode(array(-1L, id div 3)) AS basket", "item"
    )
    pairs_df = find_frequent_pairs(basket_items_df, max_listed_items=2)
    assert collect_tuples(pairs_df.groupBy("baskets_both").count()) == [(2, 60_000)]


@pytest.mark.parametrize("max_listed_subsets", [0, 400, 10**6])
def test_itemsets_match_brute_force_regardless_of_enumeration_limit(
    spark, max_listed_subsets
):
    baskets = generate_random_baskets(200, items=7, sizes=[0, 1, 2, 3, 5])
    marked_ids = range(0, 200, 7)
    basket_ids_by_itemset = {}
    for basket_id, basket in enumerate(baskets):
        for size in range(1, len(basket) + 1):
            for itemset in combinations(basket, size):
                basket_ids_by_itemset.setdefault(itemset, []).append(basket_id)
    min_support_count = Fraction(1, 20) * sum(map(bool, baskets))
    expected = [
        (itemset, len(basket_ids), len(set(basket_ids).intersection(marked_ids)))
        for itemset, basket_ids in basket_ids_by_itemset.items()
        if len(basket_ids) >= min_support_count
    ]
    itemsets_df = find_frequent_itemsets(
        make_basket_items_df(spark, baskets, marked_ids),
        2,
        Fraction(1, 20),
        max_listed_subsets,
    )
    assert to_multiset(
        [(tuple(items), *counts) for items, *counts in collect_tuples(itemsets_df)]
    ) == to_multiset(expected)


def test_basket_with_many_frequent_items_avoids_subset_enumeration(spark):
    item_names = [f"{number:03d}" for number in range(200)]
    baskets = [
        item_names,
        *(item_names[start : start + 2] for start in range(0, 200, 2)),
    ]
    itemsets_df = find_frequent_itemsets(
        make_basket_items_df(spark, baskets), 2, Fraction(0)
    )
    assert to_multiset(itemsets_df.selectExpr("size(items)", "baskets")) == {
        (1, 2): 200,
        (2, 2): 100,
    }
