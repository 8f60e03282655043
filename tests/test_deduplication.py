"""Tests that fingerprint-based deduplication matches full-row comparison."""

from itertools import product

from pyspark.sql import functions as F

from crashlens.operators.deduplication import (
    deduplicate_rows,
    deduplicate_within_batches,
)
from crashlens.sources.tables import create_local_dataframe
from tests.support import to_multiset, collect_tuples


def test_deduplication_distinguishes_null_positions_and_column_boundaries(spark):
    texts = [None, "", "A", "AA", "null"]
    rows = list(product([0, None], texts, texts, texts, [0, None]))
    df = create_local_dataframe(
        spark, rows * 2, "n int, a string, b string, c string, m int"
    )
    assert to_multiset(deduplicate_rows(df, ["a"])) == to_multiset(
        [(row[1],) for row in rows]
    )


def test_output_alias_does_not_shadow_source_column(spark):
    df = spark.range(6).union(spark.range(3))
    assert to_multiset(deduplicate_rows(df, [(F.col("id") % 2).alias("id")])) == {
        (0,): 3,
        (1,): 3,
    }


def test_batch_deduplication_reduces_duplicates_and_preserves_distinct_rows(spark):
    sparse_id = F.when(F.col("id") % 100 == 0, F.col("id"))
    df = spark.range(80_000, numPartitions=4).select(
        sparse_id.alias("n"), F.lit("x").alias("text")
    )
    deduplicated_rows = collect_tuples(deduplicate_within_batches(df))
    assert set(deduplicated_rows) == set(collect_tuples(df.distinct()))
    assert deduplicated_rows.count((None, "x")) <= 8
