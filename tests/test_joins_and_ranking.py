"""Tests that join and ranking operators match plain Spark equivalents and mitigate key skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.operators import broadcasts, joins, ranking
from crashlens.operators.grouping import sum_by_key, count_by_key, merge_flags
from crashlens.sources.tables import create_local_dataframe
from tests.support import to_multiset, get_executed_plan, collect_tuples

ROW_COUNT = 9_000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the keys are 0 and a tenth of the rest are null."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id % 700 END AS key"
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(key_expr, "id AS fact")


@pytest.fixture
def lookup(spark):
    return spark.range(-50, 600).selectExpr("nullif(id, -1) AS key", "id * 2 AS detail")


@pytest.fixture
def scores(spark):
    rows = zip("xxxxyy", ["b", None, "a", "c", "d", "e"], [5, 5, 5, 3, 1, 2])
    return create_local_dataframe(spark, rows, "team string, name string, score int")


def max_partition_rows(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


def max_partition_share(df, key):
    """Return the largest fraction of a key's rows in any one partition."""
    key_partitions = collect_tuples(df.select("key", F.spark_partition_id()))
    partition_counts = Counter(
        partition_id for row_key, partition_id in key_partitions if row_key == key
    )
    return max(partition_counts.values()) / partition_counts.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [joins.lookup_join, joins.salted_join])
def test_join_operators_match_plain_join(as_if_large, facts, lookup, join, how):
    expected_df = facts.join(lookup, "key", how)
    actual_df = join(facts, lookup, ["key"], how)
    assert actual_df.columns == expected_df.columns
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_salting_spreads_hot_key_across_partitions(as_if_large, facts, lookup):
    assert max_partition_rows(facts.join(lookup, "key", "left")) > ROW_COUNT / 3
    assert (
        max_partition_rows(joins.salted_join(facts, lookup, ["key"], "left"))
        < ROW_COUNT / 4
    )


def test_lookup_join_allows_aqe_skew_optimization(
    as_if_large, configure, facts, lookup
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    counts_df = lookup.groupBy("key").count()
    assert "skew=true" not in get_executed_plan(facts.join(counts_df, "key"))
    assert "skew=true" in get_executed_plan(
        joins.lookup_join(facts, counts_df, ["key"])
    )


@pytest.mark.parametrize(
    ("limit", "has_hot_key"), [("10m", False), ("1k", True), ("-1", True)]
)
def test_skew_detection_skips_tables_below_broadcast_threshold(
    configure, facts, lookup, limit, has_hot_key
):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    assert (
        joins.SkewAwarePartitioner.measured(["key"], facts, lookup.limit(1)).has_hot_key
        == has_hot_key
    )


def test_with_match_returns_each_matching_row_once(facts, lookup):
    duplicated_lookup_df = lookup.union(lookup)
    for has_hot_key in (True, False):
        matched_df = joins.SkewAwarePartitioner(["key"], has_hot_key).with_match(
            facts, duplicated_lookup_df
        )
        assert to_multiset(matched_df) == to_multiset(facts.filter("key < 600"))


@pytest.mark.parametrize("key_count", [650, broadcasts.MAX_BROADCAST_KEYS + 1])
@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_by_keys_broadcasts_only_within_key_limit(
    as_if_large, facts, lookup, how, key_count
):
    actual_df = broadcasts.filter_by_keys(facts, lookup.select("key"), key_count, how)
    assert to_multiset(actual_df) == to_multiset(facts.join(lookup, "key", how))
    assert ("Broadcast" in get_executed_plan(actual_df)) == (
        key_count <= broadcasts.MAX_BROADCAST_KEYS
    )


def test_full_outer_join_with_hot_keys_on_both_sides(spark, as_if_large, facts):
    key_expr = "CASE WHEN id % 3 = 1 THEN 5 WHEN id % 3 = 2 THEN -7 WHEN id % 30 <> 3 THEN id END AS key"
    right_df = spark.range(3_000).selectExpr(key_expr, "id AS other")
    expected_df = facts.join(right_df, "key", "full")
    actual_df = joins.distinct_full_join(
        facts.union(facts), right_df.union(right_df), ["key"]
    )
    assert actual_df.columns == expected_df.columns
    assert to_multiset(actual_df) == to_multiset(expected_df)
    for hot_key in (0, 5, -7):
        assert max_partition_share(expected_df, hot_key) == 1
        assert max_partition_share(actual_df, hot_key) < 0.6


def test_full_outer_join_without_hot_keys_shuffles_each_side_once(
    spark, as_if_large, lookup
):
    right_df = spark.range(500, 700).toDF("key")
    actual_df = joins.distinct_full_join(
        lookup.union(lookup), right_df.union(right_df), ["key"]
    )
    assert to_multiset(actual_df) == to_multiset(lookup.join(right_df, "key", "full"))
    assert get_executed_plan(actual_df).count("Exchange") == 2


@pytest.mark.parametrize("limit", [50_000, broadcasts.MAX_BROADCAST_BYTES])
def test_lookup_is_broadcast_only_within_size_limit(
    as_if_large, monkeypatch, facts, lookup, limit
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", limit)
    wide_lookup_df = lookup.filter("key BETWEEN 0 AND 9").withColumn(
        "text", F.lit("x" * 5_000)
    )
    actual_df = broadcasts.join_lookup(facts, wide_lookup_df, ["key"], "left").drop(
        "text"
    )
    assert to_multiset(actual_df) == to_multiset(
        facts.join(wide_lookup_df, "key", "left").drop("text")
    )
    assert ("Broadcast" in get_executed_plan(actual_df)) == (limit > 50_000)


def test_prepared_join_shuffles_only_left_side(as_if_large, facts, lookup):
    with joins.prepared_left_join(lookup, ["key"]) as join:
        assert to_multiset(join(facts)) == to_multiset(
            facts.join(lookup, "key", "left")
        )
        assert get_executed_plan(join(facts)).count("ENSURE_REQUIREMENTS") == 1


def test_group_totals_match_window_sum(as_if_large, facts):
    non_null_df = facts.dropna()
    expected_df = non_null_df.selectExpr("*", "sum(fact) OVER (PARTITION BY key)")
    assert to_multiset(
        joins.with_group_totals(non_null_df, ["key"], F.sum("fact"))
    ) == to_multiset(expected_df)


def test_sum_by_key_aligns_totals_and_fills_missing_with_zero(spark):
    left_df = create_local_dataframe(
        spark, [("a", 1), ("a", 2), (None, 4)], "key string, x int"
    )
    right_df = create_local_dataframe(spark, [("b", 7), (None, 8)], "key string, y int")
    assert to_multiset(sum_by_key([left_df, right_df], ["key"])) == to_multiset(
        [("a", 3, 0), ("b", 0, 7), (None, 4, 8)]
    )


def test_count_by_key_and_merge_flags_treat_null_as_key(spark):
    left_df = create_local_dataframe(
        spark, [("a", False), ("a", True), (None, None)], "key string, x boolean"
    )
    right_df = create_local_dataframe(spark, [(None, True)], "key string, y boolean")
    assert to_multiset(
        count_by_key(["key"], left=left_df, right=right_df)
    ) == to_multiset([("a", 2, 0), (None, 1, 1)])
    flags_df = merge_flags([left_df, right_df], ["key"])
    assert to_multiset(flags_df) == to_multiset(
        [("a", True, False), (None, False, True)]
    )


def test_top_k_breaks_ties_ascending_with_nulls_first(scores):
    assert [
        row.name for row in ranking.top_k(scores, "score", 2, "name").collect()
    ] == [None, "a"]


def test_top_k_per_group_assigns_row_numbers(scores):
    top_df = ranking.top_k_per_group(scores, ["team"], "score", 2, "name").select(
        "name", "place"
    )
    assert to_multiset(top_df) == to_multiset([(None, 1), ("a", 2), ("e", 1), ("d", 2)])


def test_filter_by_dense_rank_keeps_ties(scores):
    assert to_multiset(
        ranking.filter_by_dense_rank(scores, "score", 2, 3).select("name")
    ) == to_multiset([("c",), ("e",)])
    assert ranking.filter_by_dense_rank(scores, "score", 1, 1, ["team"]).count() == 4


def test_dense_rank_matches_window_function(scores):
    ranks = dict(
        collect_tuples(ranking.with_dense_rank(scores, "score").select("name", "rank"))
    )
    assert ranks == {None: 1, "a": 1, "b": 1, "c": 2, "e": 3, "d": 4}


def test_top_k_values_includes_counts(scores):
    assert collect_tuples(ranking.top_k_values(scores, "score", 2, "times")) == [
        (5, 3),
        (1, 1),
    ]
