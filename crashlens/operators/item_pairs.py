"""Exact counts of item pairs that co-occur in at least two baskets, for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.broadcasts import join_lookup
from crashlens.operators.grouping import sum_by_key
from crashlens.operators.joins import lookup_join, salted_join
from crashlens.sources.workspace import materialize

# Baskets up to this size have all pairs enumerated. Larger ones are probed for candidate pairs.
MAX_ENUMERATED_ITEMS = 64


def find_frequent_pairs(
    items: DataFrame, max_listed_items: int = MAX_ENUMERATED_ITEMS
) -> DataFrame:
    """Find item pairs that occur in two or more baskets, given non-null ``basket`` and ``item``.

    Returns ``item_a`` < ``item_b``, their joint and individual basket counts, and ``lift``. Items
    in only one basket, as most free-text values are, can't form such a pair and are pruned first.
    """
    basket_items = materialize(items.select("basket", "item").distinct())
    # An entry is a struct of an item and its support count (the number of baskets containing it).
    entry = F.struct("item", F.col("count").alias("baskets")).alias("entry")
    entries = materialize(
        join_lookup(
            basket_items, _count_repeated_values(basket_items, "item"), ["item"]
        ).select("basket", entry)
    )
    basket_sizes = _count_repeated_values(entries, "basket")
    is_small = F.col("count") <= max_listed_items

    pair_counts = _count_small_basket_pairs(
        lookup_join(entries, basket_sizes.filter(is_small), ["basket"], "left_semi")
    )
    if not basket_sizes.filter(~is_small).isEmpty():
        large_entries = salted_join(
            entries, basket_sizes.filter(~is_small), ["basket"], "left_semi"
        )
        pair_counts = _add_large_baskets(
            materialize(pair_counts), materialize(large_entries)
        )

    total_baskets = basket_items.select(
        F.count_distinct("basket").cast("double")
    ).scalar()
    support_product = F.col("a.baskets").cast("double") * F.col("b.baskets")
    return pair_counts.filter(F.col("baskets_both") > 1).select(
        F.col("a.item").alias("item_a"),
        F.col("b.item").alias("item_b"),
        "baskets_both",
        F.col("a.baskets").alias("baskets_a"),
        F.col("b.baskets").alias("baskets_b"),
        (F.col("baskets_both") * total_baskets / support_product).alias("lift"),
    )


def _count_repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Return the values of ``column`` that occur more than once, with their ``count``."""
    return df.groupBy(column).count().filter(F.col("count") > 1)


def _count_small_basket_pairs(small_entries: DataFrame) -> DataFrame:
    """Count the small baskets that contain each pair of entries ``a`` and ``b``."""
    later_entries = F.slice("entries", F.col("index") + 2, F.size("entries"))
    return (
        small_entries.groupBy("basket")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select("entries", F.posexplode("entries").alias("index", "a"))
        .select("a", F.explode(later_entries).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("baskets_both"))
    )


def _add_large_baskets(pair_counts: DataFrame, large_entries: DataFrame) -> DataFrame:
    """Add large-basket occurrences to ``pair_counts`` for pairs that may occur in a second basket.

    That second basket is either small, so the pair is already in ``pair_counts``, or large. Each
    candidate pair is checked against the large baskets that contain its rarer item.
    """
    is_a_rarer = F.col("a.baskets") <= F.col("b.baskets")
    probe_cols = {
        "rarer": F.when(is_a_rarer, F.col("a")).otherwise(F.col("b")),
        "other": F.when(is_a_rarer, F.col("b")).otherwise(F.col("a")),
    }
    candidates = (
        pair_counts.select("a", "b")
        .union(_find_large_basket_pairs(large_entries))
        .distinct()
    )
    probes = salted_join(
        materialize(candidates).withColumns(probe_cols),
        large_entries.toDF("basket", "rarer"),
        ["rarer"],
    )
    matches = lookup_join(
        probes, large_entries.toDF("basket", "other"), ["basket", "other"], "semi"
    )
    return sum_by_key(
        [pair_counts, matches.select("a", "b", F.lit(1).alias("baskets_both"))],
        ["a", "b"],
    )


def _find_large_basket_pairs(entries: DataFrame) -> DataFrame:
    """Return candidate pairs ``a`` < ``b``, a superset of those that occur in two large baskets.

    Such a pair lies in the baskets' intersection. Each basket uses the cheaper of two exact
    strategies, based on counts: pair the items within each intersection or, if those are many and
    large, pair all its shared items. A huge basket with small intersections is never fully paired.
    """
    shared_entries = materialize(
        lookup_join(entries, _count_repeated_values(entries, "entry"), ["entry"])
    )
    costs = materialize(
        shared_entries.groupBy("basket").agg(
            (F.count("*") ** 2).alias("as_whole"),
            F.sum(F.col("count") - 1).alias("to_search"),
        )
    )
    baskets_to_search = costs.filter(F.col("to_search") < F.col("as_whole"))
    partner_entries = shared_entries.select("entry", F.col("basket").alias("partner"))
    intersections = materialize(
        lookup_join(shared_entries, baskets_to_search, ["basket"], "semi")
        .join(partner_entries, "entry")
        .filter(F.col("basket") != F.col("partner"))
        .select("basket", "partner", "entry")
    )
    baskets_to_split = (
        intersections.groupBy("basket", "partner")
        .count()
        .groupBy("basket")
        .agg(F.sum(F.col("count") ** 2).alias("in_parts"))
        .join(costs, "basket")
        .filter(F.col("in_parts") < F.col("as_whole"))
    )
    basket_groups = lookup_join(
        shared_entries, baskets_to_split, ["basket"], "anti"
    ).select("basket", F.col("basket").alias("partner"), "entry")
    intersection_groups = lookup_join(
        intersections, baskets_to_split, ["basket"], "semi"
    ).select(*intersections.columns)
    groups = materialize(intersection_groups.union(basket_groups))
    group_keys = ["basket", "partner"]
    pairs = salted_join(
        groups.toDF(*group_keys, "a"), groups.toDF(*group_keys, "b"), group_keys
    )
    return pairs.filter(F.col("a") < F.col("b")).select("a", "b")
