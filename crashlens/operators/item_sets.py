"""Exact frequent itemset mining for itemsets of any size."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.aggregates import total
from crashlens.operators.grouping import sum_by_key
from crashlens.operators.joins import lookup_join
from crashlens.operators.ranking import top_k
from crashlens.sources.workspace import materialize

# Up to this many frequent items are collected to prune the others before baskets are built. If the
# limit is reached, early pruning is skipped.
MAX_COLLECTED_ITEMS = 10_000

# All remaining subsets are enumerated in one pass once their count is within this limit.
MAX_ENUMERATED_SUBSETS = 2_000_000

_COUNT_COLUMNS = ("baskets", "marked_baskets")


def find_frequent_itemsets(
    items: DataFrame,
    min_baskets: int,
    min_support: Fraction,
    max_enumerated_subsets: int = MAX_ENUMERATED_SUBSETS,
) -> DataFrame:
    """Find itemsets in at least ``min_baskets`` baskets and ``min_support`` of non-empty baskets.

    ``items`` has columns ``basket``, ``item`` (string) and ``marked``. A basket is marked if any of
    its rows is, even one with a null item. Returns the sorted ``items``, ``baskets`` and
    ``marked_baskets``. MLlib's FP-growth isn't used because it can't produce the second count.

    Identical baskets are aggregated first. While there are too many subsets to enumerate, itemsets
    are extended by one item per pass and infrequent ones are pruned.
    """
    threshold, may_be_frequent = _build_support_filter(items, min_baskets, min_support)
    is_frequent = F.col("baskets") >= threshold

    # Each row has a prefix (``items``) and the sorted suffix (``rest``) following it in some baskets.
    prefixes = materialize(_distinct_baskets(items, may_be_frequent))
    frequent_by_level = []
    while _count_subsets(prefixes) > max_enumerated_subsets:
        candidates = materialize(_extend_by_one_item(prefixes))
        frequent = sum_by_key([candidates.drop("rest")], ["items"]).filter(is_frequent)
        frequent_by_level.append(frequent)
        prefixes = materialize(
            lookup_join(candidates, frequent, ["items"], "left_semi")
        )
    return sum_by_key(
        [*frequent_by_level, _extend_by_all_subsets(prefixes)], ["items"]
    ).filter(is_frequent)


def _build_support_filter(
    items: DataFrame, min_baskets: int, min_support: Fraction
) -> tuple[int, Column]:
    """Return the minimum support count and a predicate that every frequent item satisfies."""
    non_null_items = items.filter(F.isnotnull("item"))
    counts = non_null_items.rollup("item").agg(
        F.count_distinct("basket").alias("baskets")
    )
    # The rollup's grand total has a null item and sorts first.
    top_counts = dict(
        top_k(counts, "baskets", 1 + MAX_COLLECTED_ITEMS, tie="item").collect()
    )
    threshold = max(min_baskets, math.ceil(min_support * top_counts.pop(None, 0)))
    frequent_items = [
        item for item, basket_count in top_counts.items() if basket_count >= threshold
    ]
    if len(frequent_items) == MAX_COLLECTED_ITEMS:
        return threshold, F.lit(True)
    return threshold, F.col("item").isin(frequent_items)


def _distinct_baskets(items: DataFrame, item_filter: Column) -> DataFrame:
    return (
        items.filter(F.col("marked") | item_filter)
        .groupBy("basket")
        .agg(
            F.sort_array(F.collect_set(F.when(item_filter, F.col("item")))).alias(
                "rest"
            ),
            F.bool_or("marked").alias("marked"),
        )
        .groupBy("rest")
        .agg(
            F.count("*").alias("baskets"), F.count_if("marked").alias("marked_baskets")
        )
        .withColumn("items", F.array().cast("array<string>"))
    )


def _count_subsets(prefixes: DataFrame) -> float:
    return prefixes.select(total(F.pow(F.lit(2), F.size("rest")) - 1)).first()[0]


def _extend_by_one_item(prefixes: DataFrame) -> DataFrame:
    extended = prefixes.select("*", F.posexplode("rest").alias("index", "item")).select(
        F.array_append("items", F.col("item")).alias("items"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        *_COUNT_COLUMNS,
    )
    return sum_by_key([extended], ["items", "rest"])


def _extend_by_all_subsets(prefixes: DataFrame) -> DataFrame:
    """Extend each prefix with every non-empty subset of ``rest``, using ``choice`` as a bitmask."""
    bitmasks = F.sequence(F.lit(1), F.pow(F.lit(2), F.size("rest")).cast("int") - 1)
    subset = F.filter("rest", lambda _, index: F.getbit("choice", index) == 1)
    return (
        prefixes.filter(F.size("rest") > 0)
        .withColumn("choice", F.explode(bitmasks))
        .select(F.concat("items", subset).alias("items"), *_COUNT_COLUMNS)
    )
